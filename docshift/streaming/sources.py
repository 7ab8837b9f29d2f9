"""Reading a store table as a stream of files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from docshift.session import remove_own_folder, run_folder


def folder_stream(spark: SparkSession, folder: str, schema: T.StructType, pattern: str | None = None,
                  max_files: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``folder`` (optionally only names matching ``pattern``).

    Files are taken oldest first; ``max_files`` bounds each micro-batch.
    """
    reader = spark.readStream.schema(schema)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def table_stream(spark: SparkSession, root: str, table: str, max_files: int | None = None) -> DataFrame:
    """Stream the store table ``table`` kept as ``<root>/<table>.parquet``, a file or a folder of part files."""
    place = f"{root.rstrip('/')}/{table}.parquet"
    schema = spark.read.parquet(place).schema
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(place)
    if path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(path).isDirectory():
        return folder_stream(spark, place, schema, max_files=max_files)
    return folder_stream(spark, root, schema, f"{table}.parquet", max_files)


def once_per_batch(fn, purpose: str = "micro_batch"):
    """Wrap a ``foreachBatch`` function so the micro-batch is computed once, however often ``fn`` uses it.

    The batch is written to a fresh folder under the shared root, ``fn``
    reads it from there, and the folder, made by this call, is removed
    afterwards.  (Caching the batch of a stateful query is not reliable.)
    """

    def run(batch, batch_id):
        spark = batch.sparkSession
        folder = run_folder(spark, f"{purpose}_{batch_id}")
        batch.write.parquet(folder)
        try:
            fn(spark.read.parquet(folder), batch_id)
        finally:
            remove_own_folder(spark, folder)

    return run


def staged(df, purpose: str):
    """Write ``df`` to a fresh folder; return the rows read back and the folder (to remove later)."""
    folder = run_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder), folder


def run_to_end(writer, checkpoint: str) -> None:
    """Start a stream writer on everything available now and wait for it to finish."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
