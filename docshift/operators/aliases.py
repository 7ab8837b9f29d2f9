"""Replaying the alias request log: which indexes an alias names, and when.

The log is replayed in ``action_id`` order per (alias, index).  An ``add``
gives the alias to the index and a repeated add changes nothing; a
``remove`` takes it away if held and otherwise does nothing.  So the holding
state after any request is simply "the request was an add", and every
question here is a window over the requests of one (alias, index) pair or of
one alias, never over the whole log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ADD = "add"
REMOVE = "remove"


def effective_changes(log: DataFrame) -> DataFrame:
    """Requests that change the holding state, with ``delta`` +1 (granted) or -1 (taken away)."""
    w = Window.partitionBy("alias", "index_name").orderBy("action_id")
    held_before = F.coalesce(F.lag("action").over(w) == F.lit(ADD), F.lit(False))
    delta = (
        F.when((F.col("action") == ADD) & ~held_before, F.lit(1))
        .when((F.col("action") == REMOVE) & held_before, F.lit(-1))
        .otherwise(F.lit(0))
    )
    return log.withColumn("delta", delta).where(F.col("delta") != 0)


def holdings(log: DataFrame) -> DataFrame:
    """(alias, index_name, since) held after replaying ``log``; ``since`` is when the holding began."""
    granted = effective_changes(log)
    last = granted.groupBy("alias", "index_name").agg(
        F.max_by(F.struct("delta", "acted_at"), F.col("action_id")).alias("_last")
    )
    return last.where(F.col("_last.delta") == 1).select("alias", "index_name", F.col("_last.acted_at").alias("since"))


def holdings_as_of(log: DataFrame, at) -> DataFrame:
    """Holdings according to the requests made at or before ``at``."""
    return holdings(log.where(F.col("acted_at") <= F.lit(at).cast("timestamp")))


def overlap_periods(log: DataFrame) -> DataFrame:
    """Maximal periods in which an alias named two or more indexes at once.

    ``end_at`` is NULL while the overlap still holds; ``max_indexes`` is the
    greatest number of indexes named during the period.
    """
    changes = effective_changes(log)
    w = Window.partitionBy("alias").orderBy("action_id")
    counted = changes.withColumn("n", F.sum("delta").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    counted = counted.withColumn("n_before", F.coalesce(F.lag("n").over(w), F.lit(0)))
    starts = (F.col("n") >= 2) & (F.col("n_before") < 2)
    period = F.sum(F.when(starts, 1).otherwise(0)).over(w.rowsBetween(Window.unboundedPreceding, 0))
    tagged = counted.withColumn("period", period)
    inside = tagged.where(F.col("period") > 0)
    agg = inside.groupBy("alias", "period").agg(
        F.min_by("acted_at", F.when((F.col("n") >= 2) & (F.col("n_before") < 2), F.col("action_id"))).alias("start_at"),
        F.min_by("acted_at", F.when((F.col("n") < 2) & (F.col("n_before") >= 2), F.col("action_id"))).alias("end_at"),
        F.max("n").cast("int").alias("max_indexes"),
    )
    return agg.select("alias", "start_at", "end_at", "max_indexes")


def switch_alias(log: DataFrame, alias: str, target: str) -> DataFrame:
    """Holdings after replaying ``log`` and then pointing ``alias`` at ``target`` only.

    Returns (alias, index_name).  Other aliases keep what they held.
    """
    held = holdings(log).select("alias", "index_name")
    others = held.where(F.col("alias") != F.lit(alias))
    spark = log.sparkSession
    mine = spark.range(1).select(F.lit(alias).alias("alias"), F.lit(target).alias("index_name"))
    return others.unionByName(mine)
