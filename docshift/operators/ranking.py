"""Exact global positions in key order, for page-by-page runs.

A plain ``row_number()`` over the whole table runs in a single task.  Here the
table is range-partitioned on the key and sorted within each partition; the
row's position inside its partition comes from ``monotonically_increasing_id``
and the partition's starting offset from a count per partition.  The
partitioned rows are checkpointed once so that both passes see the same
partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docshift.session import ensure_checkpoint_dir


def _partitions(df: DataFrame) -> int:
    spark = df.sparkSession
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)


def with_global_rank(df: DataFrame, key: str, rank_col: str = "rank", partitions: int | None = None) -> DataFrame:
    """Add the 0-based position of each row in ascending ``key`` order (``key`` must be unique)."""
    ensure_checkpoint_dir(df.sparkSession)
    n = partitions or _partitions(df)
    staged = (
        df.repartitionByRange(n, F.col(key))
        .sortWithinPartitions(key)
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
        .withColumn("_part", F.shiftright("_mid", 33))
    )
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = staged.groupBy("_part").count().select("_part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_start"))
    local = F.col("_mid") - F.shiftleft("_part", 33)
    # one row per partition of this session's shuffles, whatever the size of the table
    ranked = staged.join(F.broadcast(starts), "_part")
    return ranked.select(*[F.col(f"`{c}`") for c in df.columns], (F.col("_start") + local).alias(rank_col))


def page_of(rank_col: str, page_size: int):
    return F.floor(F.col(rank_col) / F.lit(page_size)).cast("long")


def page_slice(df: DataFrame, key: str, page: int, page_size: int, rank_col: str = "rank") -> DataFrame:
    """Rows at positions ``[page * page_size, (page + 1) * page_size)`` in ``key`` order, with their rank."""
    if page < 0 or page_size < 1:
        raise ValueError("page must be >= 0 and page_size >= 1")
    ranked = with_global_rank(df, key, rank_col)
    return ranked.where((F.col(rank_col) >= page * page_size) & (F.col(rank_col) < (page + 1) * page_size))
