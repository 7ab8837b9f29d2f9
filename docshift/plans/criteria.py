"""The criteria migration: rewrite board and destination filters once per document.

Version 1 exchanges code and label of board filters (name exactly 'c.pe')
and renames the destination filter name '_c.de' to '_c_de'.  A document
whose history already holds the version passes through unchanged, so the
migration can be run again, or resumed, without changing anything twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docshift import schema as S
from docshift.functions.nested import CRITERIA_V1_LABEL, append_version, rewrite_criteria
from docshift.functions.predicates import holds_version
from docshift.operators.profiles import rewritten_criteria
from docshift.plans.common import CRITERIA_VERSION_CODE, attach, run_database, sale_docs


def apply_once_columns(code: int, label: str) -> tuple[Column, Column]:
    done = holds_version(F.col("tech_histo"), code)
    history = F.when(done, F.col("tech_histo")).otherwise(append_version(F.col("tech_histo"), code, label))
    return done, history


def migrate_criteria(docs: DataFrame, code: int = CRITERIA_VERSION_CODE, label: str = CRITERIA_V1_LABEL) -> DataFrame:
    """Documents after criteria version ``code``: rewritten and recorded once, others unchanged."""
    done, history = apply_once_columns(code, label)
    return docs.select(
        "_id",
        "id",
        F.when(done, F.col("bus")).otherwise(rewrite_criteria(F.col("bus"))).alias("bus"),
        history.alias("tech_histo"),
        "updated_at",
    )


def nested_rewrite(spark: SparkSession, root: str) -> DataFrame:
    """Every criteria filter with its positions, after the version 1 rewrite (history not consulted)."""
    return rewritten_criteria(sale_docs(spark, root))


def apply_once(spark: SparkSession, root: str, code: int = CRITERIA_VERSION_CODE, label: str = CRITERIA_V1_LABEL) -> DataFrame:
    """Per document: whether the version was applied already, and the history after applying it once."""
    done, history = apply_once_columns(code, label)
    return sale_docs(spark, root).select("_id", done.alias("done"), history.alias("tech_histo_after"))


def criteria_version_migration(
    spark: SparkSession, root: str, code: int = CRITERIA_VERSION_CODE, label: str = CRITERIA_V1_LABEL
) -> DataFrame:
    """Apply the criteria version in place on the sale collection: stage a generation, then switch."""
    coll = attach(spark, run_database(spark), "sale_docs", root, bucketed=False)
    coll.commit(migrate_criteria(coll.read(), code, label).select(*S.SALE_COLUMNS))
    return coll.read()
