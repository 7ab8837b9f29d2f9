"""What the text classifiers share: bounded training samples and applying linear models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of the documents that is never trained on, by checksum of the id; null ids are in it."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(True))


def known_labels(labels: DataFrame, label: str) -> DataFrame:
    """``doc_id, label`` of all labelled documents that aren't held out; of several labels the larger counts."""
    return labels.where(F.col(label).isin(0, 1) & ~held_out()).groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))


def training_texts(docs: DataFrame, labels: DataFrame, label: str, rows: int, per_class: bool = False) -> DataFrame:
    """``doc_id, text, label`` of at most ``rows`` labelled documents (of each label, if ``per_class``).

    Documents are chosen by a hash of their id, so the choice is even and the same in every run.  A document
    with more than one label counts with the larger.
    """
    known = known_labels(labels, label).join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    order = F.xxhash64("doc_id")
    if per_class:
        chosen = known.where("label = 1").orderBy(order).limit(rows).union(known.where("label = 0").orderBy(order).limit(rows))
    else:
        chosen = known.orderBy(order).limit(rows)
    # bounded by ``rows``, whatever the size of the corpus
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
