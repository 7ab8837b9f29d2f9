"""Keeping the replica current from the change feed read as a stream.

The fold of :mod:`docshift.operators.changes` is a streaming aggregation by
``_id``: its state holds, per document, the extremes that decide the folded
document.  A late change with an earlier event time only moves those
extremes, so it lands where it belongs, and a redelivered copy leaves them
as they are.  In update mode each micro-batch emits the documents whose
extremes moved; the sink folds them over the replica as it was when the
stream started and puts them beside the replica, which takes them in at the end.
Invalid rows go to a side table keyed by ``change_id``; creates of documents that exist and updates of missing ones go
to another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from docshift.operators.changes import change_extremes, conditional_rejects, fold_into
from docshift.sources.feed import parse_feed, quarantined_changes, valid_changes
from docshift.sources.store import Collection
from docshift.session import remove_own_folder
from docshift.streaming.sources import once_per_batch, run_to_end, staged


def append_new(side: Collection, rows: DataFrame, key: str) -> None:
    """Add to the side collection the rows of ``rows`` whose ``key`` it lacks.

    The side collection's next generation is written from its current one
    plus the new rows, so a replayed micro-batch finds its rows present and
    adds nothing.
    """
    fresh = rows.dropDuplicates([key])
    if side.exists():
        current = side.read()
        side.commit(current.unionByName(fresh.join(current.select(key), key, "left_anti")))
    else:
        side.commit(fresh)


def parse_into(parsed_folder: str, rejects: Collection):
    """``foreachBatch`` function: parse raw feed rows once, keep rejects aside, land valid changes.

    The batch is parsed as one batch plan written straight to Parquet, so the
    JSON work runs once per row.  Valid changes land in ``parsed_folder``
    under a name fixed by the batch id, so a replayed batch rewrites its own
    file instead of adding another.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed, folder = staged(parse_feed(batch, dedupe=False), "parsed_feed_batch")
        try:
            append_new(rejects, quarantined_changes(parsed), "change_id")
            valid_changes(parsed).write.mode("overwrite").parquet(f"{parsed_folder}/batch={batch_id}")
        finally:
            remove_own_folder(batch.sparkSession, folder)

    return handle


def parsed_changes(changes: DataFrame, rejects: Collection, checkpoint: str) -> tuple[DataFrame, DataFrame]:
    """Parse the raw change stream into a folder of valid typed changes: ``(a stream of them, all of them as a table)``."""
    spark, folder = changes.sparkSession, f"{checkpoint}/parsed"
    run_to_end(changes.writeStream.foreachBatch(parse_into(folder, rejects)), f"{checkpoint}/parse")
    schema = valid_changes(parse_feed(spark.createDataFrame([], changes.schema), dedupe=False)).schema
    stream, table = (r.schema(schema).option("recursiveFileLookup", "true").parquet(folder) for r in (spark.readStream, spark.read))
    return stream, table


def run_feed_merge(
    changes: DataFrame, base: DataFrame, replica: Collection, rejects: Collection, checkpoint: str, conflicts: Collection | None = None
) -> None:
    """Consume the change stream ``changes`` into ``replica``; ``base`` is the replica before the stream.

    Two checkpointed hops: raw rows are parsed into a folder of valid typed
    changes (and a side collection of rejects); that folder is streamed into
    the per-document aggregation whose updates are folded over ``base``.
    """
    typed, stored = parsed_changes(changes, rejects, checkpoint)
    extremes = change_extremes(typed)

    def fold(batch: DataFrame, batch_id: int) -> None:
        replica.put_beside(fold_into(base.join(batch.select("_id"), "_id", "left_semi"), batch), batch_id)

    run_to_end(extremes.writeStream.outputMode("update").foreachBatch(once_per_batch(fold)), f"{checkpoint}/fold")
    replica.settle()
    if conflicts is not None:  # whether a change applies depends on all those of its document, so it is known only now
        conflicts.commit(conditional_rejects(base, stored))
