"""Jobs over a raw JSON-lines export of a sale index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docshift.plans.common import run_database
from docshift.sources import hits as H
from docshift.sources.store import Collection
from docshift import schema as S
from docshift.sources.tables import read_table


def hit_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "hit_lines")


def json_hits_load(spark: SparkSession, root: str) -> DataFrame:
    """Load the export into a typed collection keyed by ``_id``; unfit lines go to quarantine."""
    db = run_database(spark)
    docs, quarantined = H.load_hits(hit_lines(spark, root))
    quarantined.write.format("parquet").saveAsTable(f"{db}.hit_quarantine")
    coll = Collection(spark, f"{db}.sale_import")
    coll.create(S.SALE_DOC)
    coll.commit(docs)
    return coll.read()


def hits_duplicate_ids(spark: SparkSession, root: str) -> DataFrame:
    """Ids on two or more lines of the export, with the number of distinct line texts."""
    return H.duplicate_ids(hit_lines(spark, root))


def hits_schema_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Paths under ``_source`` whose JSON type varies between lines."""
    return H.schema_conflicts(hit_lines(spark, root))
