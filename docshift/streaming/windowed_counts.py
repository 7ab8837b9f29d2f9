"""Feed changes per 15-minute event-time window and action, maintained as a stream.

Redelivered copies are dropped by ``change_id``, however much later they
come.  There is no watermark: every row counts however late it arrives and
in whatever order files land, and a late row updates its window.  The stream keeps
per-(window, action, document) counts in state and mirrors them into a
table, from which the per-window totals and distinct documents are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docshift.sources.feed import action_or_unknown
from docshift.sources.store import Collection
from docshift.streaming.sources import once_per_batch, run_to_end

WINDOW = "15 minutes"


def per_document_counts(changes: DataFrame, width: str = WINDOW) -> DataFrame:
    rows = changes.dropDuplicates(["change_id"]).where(F.col("event_ts").isNotNull())
    return rows.groupBy(
        F.window("event_ts", width).alias("w"), action_or_unknown(F.col("action")).alias("action"), "_id"
    ).agg(F.count(F.lit(1)).alias("changes")).select(F.col("w.start").alias("window_start"), "action", "_id", "changes")


def run_windowed_counts(changes: DataFrame, counts: Collection, checkpoint: str) -> None:
    """Consume ``changes`` and keep the collection ``counts`` equal to the per-document window counts."""
    counts.create(per_document_counts(changes).schema)

    def mirror(batch: DataFrame, batch_id: int) -> None:
        counts.put_beside(batch, batch_id, ("window_start", "action", "_id"))

    stream = per_document_counts(changes)
    run_to_end(stream.writeStream.outputMode("update").foreachBatch(once_per_batch(mirror)), checkpoint)
    counts.settle()


def window_totals(per_doc: DataFrame) -> DataFrame:
    return per_doc.groupBy("window_start", "action").agg(
        F.sum("changes").cast("long").alias("changes"), F.count(F.lit(1)).alias("docs")
    )
