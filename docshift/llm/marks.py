"""Telling by a bitmap which rows a join can concern, so that the others need no shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FILTER_BITS = 1 << 27


def with_mark(rows: DataFrame, key: Column, among: DataFrame) -> DataFrame:
    """``rows`` with ``__marked``, which is true wherever ``key`` is in the one column of ``among``, and seldom elsewhere.

    A bitmap of fixed size, 16 MiB, holds a bit for each value; others may share it, so a join still has to decide.
    Both are hashes, or longs that spread over the bitmap by themselves.
    """
    slot = lambda value: value.bitwiseAND(FILTER_BITS - 1) + 1
    known = slot(F.col(f"`{among.columns[0]}`"))
    bits = among.groupBy(F.bitmap_bucket_number(known).alias("__bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(known)).alias("__bits"))
    place = F.bitmap_bit_position(slot(key))
    byte = F.conv(F.hex(F.substring("__bits", (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    marked = F.coalesce(F.getbit(byte, (place % 8).cast("int")) == 1, F.lit(False))
    found = rows.withColumn("__bucket", F.bitmap_bucket_number(slot(key))).join(F.broadcast(bits), "__bucket", "left")
    return found.withColumn("__marked", marked).drop("__bucket", "__bits")


def without(rows: DataFrame, key: str, others: DataFrame) -> DataFrame:
    """``rows`` whose long ``key`` is not in ``others``, which has that one column; rows without a key stay.

    ``rows`` is read twice, and only those that are likely in ``others`` are shuffled.
    """
    marked = with_mark(rows, F.xxhash64(F.col(key).cast("long")), others.select(F.xxhash64(F.col(key).cast("long"))))
    left = marked.where("__marked").join(others, key, "left_anti")
    return marked.where("NOT __marked").select(rows.columns).union(left.select(rows.columns))
