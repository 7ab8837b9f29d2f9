"""Reading the input tables of a store laid out as one Parquet dataset per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from the store folder ``root``.

    Parquet keeps the declared schema, so no inference runs; filters and
    column selections made later are pushed into the scan by the optimizer.
    """
    return spark.read.parquet(table_path(root, name))
