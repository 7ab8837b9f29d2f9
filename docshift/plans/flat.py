"""Stamping the flat collection, and word matching on its text field.

A stamp sets ``far`` to a fixed prefix plus the key and ``DT`` to the run
time as text.  The run time is one value for the whole run, passed in, so a
rerun or a retried task writes the same values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docshift.functions.predicates import shares_token
from docshift.plans.common import DEFAULT_RUN_TIME, attach, run_database
from docshift.sources.tables import read_table

# Prefix written before the key in the ``far`` stamp.
FAR_PREFIX = "FAAAAAAR"
# Text format of the ``DT`` stamp.
STAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"


def far_stamp(key: Column) -> Column:
    return F.concat(F.lit(FAR_PREFIX), key)


def time_stamp(run_time: str) -> Column:
    """The run time, given as UTC wall-clock text, formatted as the stamp (independent of session zone)."""
    return F.date_format(F.to_timestamp_ntz(F.lit(run_time)), STAMP_FORMAT)


def edit_fields(spark: SparkSession, root: str, run_time: str = DEFAULT_RUN_TIME) -> DataFrame:
    """Flat documents with ``far`` and ``DT`` set and ``foo`` removed, without writing."""
    docs = read_table(spark, root, "flat_docs")
    return docs.withColumns({"far": far_stamp(F.col("_id")), "DT": time_stamp(run_time)}).drop("foo").select("_id", "far", "DT")


def stamp(docs: DataFrame, run_time: str, only_pending: bool = False) -> DataFrame:
    """``docs`` with ``far`` and ``DT`` stamped; with ``only_pending`` only rows missing either one."""
    pending = F.col("far").isNull() | F.col("DT").isNull() if only_pending else F.lit(True)
    return docs.select(
        "_id",
        "foo",
        F.when(pending, far_stamp(F.col("_id"))).otherwise(F.col("far")).alias("far"),
        F.when(pending, time_stamp(run_time)).otherwise(F.col("DT")).alias("DT"),
    )


def flat_stamp_in_place(spark: SparkSession, root: str, run_time: str = DEFAULT_RUN_TIME) -> DataFrame:
    """Stamp every flat document in place: the new generation is written, then the collection switched."""
    coll = attach(spark, run_database(spark), "flat_docs", root, bucketed=False)
    coll.commit(stamp(coll.read(), run_time))
    return coll.read()


def flat_stamp_resume(spark: SparkSession, root: str, run_time: str = DEFAULT_RUN_TIME) -> DataFrame:
    """Finish an interrupted stamping run: stamp only documents missing ``far`` or ``DT``."""
    coll = attach(spark, run_database(spark), "flat_docs", root, bucketed=False)
    coll.commit(stamp(coll.read(), run_time, only_pending=True))
    return coll.read()


def match_field(spark: SparkSession, root: str, query: str = "beach hotel") -> DataFrame:
    """Flat documents whose ``foo`` shares a word with ``query`` (case and punctuation ignored)."""
    docs = read_table(spark, root, "flat_docs")
    return docs.where(shares_token(F.col("foo"), query)).select("_id")
