"""Ingesting a JSON-lines export as a stream into the typed document collection.

Each micro-batch is validated and typed exactly as the batch load does.  The
collection keeps the ``line_no`` each document came from, so merging a batch
keeps, per ``_id``, the line with the greatest number, whatever order the
batches arrive in; rejected lines are appended once per ``line_no``.  A
replayed batch therefore changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from docshift import schema as S
from docshift.operators.split import resolve_by_key
from docshift.sources.hits import hit_quarantine, parse_hits, typed_hits
from docshift.sources.store import Collection
from docshift.streaming.feed_merge import append_new
from docshift.session import remove_own_folder
from docshift.streaming.sources import run_to_end, staged

LINE = "line_no"


def run_hits_ingest(lines: DataFrame, docs: Collection, quarantine: Collection, checkpoint: str) -> None:
    """Consume the stream of export ``lines`` into ``docs`` (with its ``line_no``) and ``quarantine``."""

    def ingest(batch: DataFrame, batch_id: int) -> None:
        parsed, folder = staged(parse_hits(batch), "parsed_hits_batch")
        try:
            append_new(quarantine, hit_quarantine(parsed), LINE)
            incoming = typed_hits(parsed)
            docs.create(T.StructType([*S.SALE_DOC.fields, T.StructField(LINE, T.LongType())]))
            known = docs.read().join(incoming.select("_id").distinct(), "_id", "left_semi")
            docs.put_beside(resolve_by_key(known.unionByName(incoming), "_id", [LINE], S.SALE_COLUMNS + [LINE]), batch_id)
        finally:
            remove_own_folder(batch.sparkSession, folder)

    run_to_end(lines.writeStream.foreachBatch(ingest), checkpoint)
    docs.settle()


def documents(docs: Collection) -> DataFrame:
    """The ingested documents without their line number."""
    return docs.read().select(*S.SALE_COLUMNS)
