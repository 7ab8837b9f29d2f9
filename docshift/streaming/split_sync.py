"""Keeping the market-split documents in step with their sales, from the change feed read as a stream.

Each micro-batch folds its changes into the sales that they belong to.  The new ids that these sales had
claimed before, or claim now, are then settled anew: the winner among all present sales is written, and an id
that nobody claims any more is removed.  So a market document goes when its sale loses the entry, and the next
in line takes over a shared id.  All steps are named by their micro-batch and look at the state before it, so
one that is repeated after a stop gives what its first attempt gave.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docshift import schema as S
from docshift.operators import split as X
from docshift.operators.changes import change_extremes, conditional_rejects, fold_into, not_in_snapshot
from docshift.session import remove_own_folder
from docshift.sources.store import Collection
from docshift.streaming.feed_merge import parsed_changes
from docshift.streaming.sources import once_per_batch, run_to_end, staged


def claimed_ids(docs: DataFrame) -> DataFrame:
    """The new ids that the market entries of ``docs`` ask for."""
    return X.market_children(docs).where("new_id IS NOT NULL").select("new_id")


def winners_of(sales: DataFrame, ids: DataFrame) -> DataFrame:
    """The market documents with one of the new ``ids``, given all sales.

    A new id is a sale's id plus a market's offset, so only few sales can claim it; no others are taken apart.
    """
    offsets = F.array(*[F.lit(o).cast("long") for o in X.MARKET_OFFSETS.values()])
    claimants = ids.select(F.explode(F.transform(offsets, lambda o: F.try_subtract(F.col("new_id"), o))).alias("id"))
    children = X.market_children(sales.join(claimants, "id", "left_semi"))
    return X.split_winners(children.join(ids, "new_id", "left_semi"))


def run_split_sync(changes: DataFrame, snapshot: DataFrame, sales: Collection, markets: Collection, rejects: Collection,
                   conflicts: Collection, checkpoint: str) -> None:
    """Consume the change stream ``changes`` into ``sales`` and their market documents ``markets``.

    ``snapshot`` is the sale collection before the stream; changes that it holds already are left out.  ``markets`` is
    first filled from it, unless an earlier call has done so.  Invalid changes go to ``rejects``, those that can't
    be applied to ``conflicts``.
    """
    if not markets.exists():
        markets.commit(X.split_winners(X.market_children(snapshot)))
    typed, stored = parsed_changes(changes, rejects, checkpoint)

    def follow(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        after, docs_folder = staged(fold_into(snapshot.join(batch.select("_id"), "_id", "left_semi"), batch, S.SALE_DOC), "changed_sales")
        before = sales.before(batch_id).join(after.select("_id"), "_id", "left_semi")
        ids, ids_folder = staged(claimed_ids(before).union(claimed_ids(after)).distinct(), "claimed_ids")
        try:
            sales.put_beside(after, batch_id)
            won, won_folder = staged(winners_of(sales.read(), ids), "market_winners")
            try:
                lost = ids.select(F.col("new_id").cast("string").alias("_id")).join(won, "_id", "left_anti")
                markets.put_beside(won, batch_id, gone=lost)
            finally:
                remove_own_folder(spark, won_folder)
        finally:
            remove_own_folder(spark, ids_folder)
            remove_own_folder(spark, docs_folder)

    extremes = change_extremes(not_in_snapshot(snapshot, typed))
    run_to_end(extremes.writeStream.outputMode("update").foreachBatch(once_per_batch(follow)), f"{checkpoint}/follow")
    sales.settle()
    markets.settle()
    conflicts.commit(conditional_rejects(snapshot, not_in_snapshot(snapshot, stored)))
