"""Shared pieces of the jobs: table readers, run databases and default parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docshift.session import new_run_database
from docshift.sources.store import Collection
from docshift.sources.tables import read_table, table_path

# Run time used when a job that stamps documents is given none, so that a
# rerun gives the same result.  Pass ``run_time`` to use the real clock.
DEFAULT_RUN_TIME = "2026-07-01 00:00:00"

# Version recorded by the criteria migration.
CRITERIA_VERSION_CODE = 1


def sale_docs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "sale_docs")


def replica_docs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "replica_docs")


def run_database(spark: SparkSession, run: str | None = None) -> str:
    return new_run_database(spark, run=run)


# Spark refuses tables with more buckets than spark.sql.sources.bucketing.maxBuckets, 100,000 unless raised.
MAX_BUCKETS = 65_536


def key_buckets(spark: SparkSession) -> int:
    """Bucket count for collections merged by ``_id``: the session's shuffle partitions, within Spark's limit."""
    return min(max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1), MAX_BUCKETS)


def attach(spark: SparkSession, db: str, name: str, root: str, table: str | None = None, bucketed: bool = True) -> Collection:
    """Attach the store table ``table`` (default ``name``) as collection ``db.name``.

    Generations the jobs commit are bucketed by ``_id`` unless ``bucketed`` is False.
    A collection that an earlier call of the same run has left is taken up as it is.
    """
    coll = Collection(spark, f"{db}.{name}", key_buckets(spark) if bucketed else None)
    return coll if coll.exists() else coll.attach(table_path(root, table or name))
