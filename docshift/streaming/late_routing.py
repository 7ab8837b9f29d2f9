"""Routing change-feed rows that arrive long after their event to a side table, as a stream.

Redelivered copies are dropped by ``change_id``, in whatever order files land.  Rows with an event time are then
split by their delay into two exactly-once Parquet file sinks: late rows and
on-time rows, each with its own checkpoint.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docshift.streaming.sources import run_to_end

MICROS_PER_SECOND = 1_000_000


def delay_micros() -> Column:
    return F.unix_micros(F.col("ingest_ts")) - F.unix_micros(F.col("event_ts"))


def timed_changes(changes: DataFrame) -> DataFrame:
    rows = changes.dropDuplicates(["change_id"])
    return rows.where(F.col("event_ts").isNotNull()).withColumn(
        "delay_s", F.floor(delay_micros() / F.lit(MICROS_PER_SECOND)).cast("long")
    )


def run_late_routing(changes: DataFrame, late_path: str, on_time_path: str, checkpoint: str,
                     max_delay_s: int = 2 * 3600) -> None:
    """Write late rows (delay strictly above ``max_delay_s``) to ``late_path``, the others to ``on_time_path``."""
    rows = timed_changes(changes)
    is_late = delay_micros() > F.lit(max_delay_s * MICROS_PER_SECOND)
    late = rows.where(is_late).select("change_id", "_id", "event_ts", "ingest_ts", "delay_s")
    on_time = rows.where(~is_late).drop("delay_s")
    run_to_end(late.writeStream.format("parquet").option("path", late_path), f"{checkpoint}/late")
    run_to_end(on_time.writeStream.format("parquet").option("path", on_time_path), f"{checkpoint}/on_time")
