"""Where jobs keep what they write: run databases, staging tables and checkpoints.

Everything a job writes goes under one shared folder that every executor can
reach.  It is read from the session: ``spark.checkpoint.dir`` when the cluster
names one, else the SQL warehouse folder the catalog already writes to.  Jobs
never fall back to a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def recommended_conf(executor_cores_total: int, input_bytes: int) -> dict[str, str]:
    """Session settings for running the jobs at scale.

    Shuffle partitions are sized to about 128 MiB of input each (at least two
    per core); adaptive execution then coalesces small partitions, splits
    skewed join partitions and turns a join into a broadcast only when the
    measured size of a side is below the threshold.
    """
    target = 128 * 1024 * 1024
    partitions = max(2 * executor_cores_total, input_bytes // target)
    return {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target),
        "spark.sql.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
        "spark.sql.shuffle.partitions": str(int(partitions)),
        "spark.sql.files.maxPartitionBytes": str(target),
    }


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job outputs and checkpoints, as named by the session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` usable: reuse the session's folder, set one only if unset."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    folder = f"{shared_root(spark)}/checkpoints"
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def materialize(df, purpose: str = "stage"):
    """Compute ``df`` once into Parquet under the shared folder and return a reader of the result.

    Later plans read the written rows instead of recomputing them, and a
    lost executor cannot take them away.  (A reliable ``checkpoint()`` would
    compute the plan twice, once to count and once to save.)
    """
    path = run_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def spread(df):
    """Spread ``df`` over at least as many partitions as there are cores, before CPU-heavy work.

    A small input file is read as one partition, which would leave JSON
    parsing or a Python function to a single task.  Inputs that already
    have enough partitions (any large input) are returned unchanged.
    Streams are always spread, as a micro-batch may come from one file.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def run_id() -> str:
    return uuid.uuid4().hex[:12]


def new_run_database(spark: SparkSession, prefix: str = "docshift", run: str | None = None) -> str:
    """The database of one run, located under the shared folder: a fresh one, or that of the named ``run``."""
    name = f"{prefix}_{run or run_id()}"
    location = f"{shared_root(spark)}/databases/{name}.db"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{location}'")
    return name


def run_folder(spark: SparkSession, purpose: str, run: str | None = None) -> str:
    """A folder path under the shared root for the files of a fresh or the named ``run`` (not created here)."""
    return f"{shared_root(spark)}/runs/{purpose}_{run or run_id()}"


def write_line(spark: SparkSession, path: str, line: str) -> None:
    """Write a file of one line at ``path``, for records too small and too frequent for a Spark job each."""
    jvm = spark.sparkContext._jvm
    file = jvm.org.apache.hadoop.fs.Path(path)
    out = file.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(file, True)
    out.write(f"{line}\n".encode())
    out.close()


def remove_own_folder(spark: SparkSession, folder: str) -> None:
    """Delete ``folder``, which the caller created in this run."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
