"""Stable pages of the sale collection, for page-by-page and trial runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docshift.operators.ranking import page_of, page_slice as slice_page, with_global_rank
from docshift.plans.common import sale_docs
from docshift.sources.tables import read_table

TRIAL_MIGRATION = "trial_page"


def page_numbering(spark: SparkSession, root: str, page_size: int = 500) -> DataFrame:
    """Every document's page in ``_id`` order (byte order of the key text)."""
    ranked = with_global_rank(sale_docs(spark, root).select("_id"), "_id")
    return ranked.select("_id", page_of("rank", page_size).alias("page"))


def trial_page_settings(spark: SparkSession, root: str, migration: str = TRIAL_MIGRATION) -> tuple[int, int]:
    """Page number and length configured for a one-page migration."""
    row = read_table(spark, root, "migrations").where(F.col("migration") == F.lit(migration)).select("page_nb", "page_len").first()
    if row is None or row["page_nb"] is None or row["page_len"] is None:
        raise ValueError(f"migration {migration} configures no single page")
    return int(row["page_nb"]), int(row["page_len"])


def page_slice(spark: SparkSession, root: str, page: int | None = None, page_size: int | None = None) -> DataFrame:
    """One page of documents in ``_id`` order with their rank; defaults to the trial migration's page."""
    if page is None or page_size is None:
        page, page_size = trial_page_settings(spark, root)
    return slice_page(sale_docs(spark, root).select("_id"), "_id", page, page_size)
