"""Streams consumed in several runs with restarts end equal to the batch jobs, counting nothing twice."""

import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from docshift.plans.feed import merge_feed
from docshift.session import new_run_database
from docshift.sources.hits import load_hits
from docshift.sources.store import Collection
from docshift.streaming.feed_merge import run_feed_merge
from docshift.streaming.hits_ingest import documents, run_hits_ingest
from docshift.streaming.late_routing import run_late_routing
from docshift.streaming.sources import folder_stream
from docshift.streaming.windowed_counts import run_windowed_counts, window_totals

from .compare import norm
from .conftest import store


def land(table, folder, parts, order):
    """Write ``table`` (an Arrow table) into ``folder`` as ``parts`` files in ``order``; return file paths."""
    table = table.sort_by([(c, "ascending") for c in order])
    n = table.num_rows
    paths = []
    for i in range(parts):
        lo, hi = i * n // parts, (i + 1) * n // parts
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(lo, hi - lo), path)
        paths.append(path)
    return paths


def rows(df):
    return sorted((tuple(norm(r[c]) for c in df.columns) for r in df.collect()), key=repr)


def feed_folders(spark):
    root = store("sf0.001")
    # the newest arrivals land first
    feed = pq.read_table(os.path.join(root, "doc_changes.parquet")).sort_by([("ingest_ts", "descending"), ("change_id", "descending")])
    first, later = tempfile.mkdtemp(dir="/tmp"), tempfile.mkdtemp(dir="/tmp")
    land(feed.slice(0, feed.num_rows // 2), first, 2, ["ingest_ts", "change_id"])
    # the second half arrives later, together with copies of rows already delivered
    land(feed.slice(feed.num_rows // 2), later, 2, ["ingest_ts", "change_id"])
    pq.write_table(feed.slice(0, 40), os.path.join(later, "redelivered.parquet"))
    return root, feed, first, later


def grow(folder, extra):
    for name in sorted(os.listdir(extra)):
        os.replace(os.path.join(extra, name), os.path.join(folder, f"late-{name}"))


def test_feed_merge_stream_equals_batch(spark):
    root, feed, folder, later = feed_folders(spark)
    schema = spark.read.parquet(os.path.join(root, "doc_changes.parquet")).schema
    db = new_run_database(spark, "test")
    base = spark.read.parquet(os.path.join(root, "replica_docs.parquet"))
    replica = Collection(spark, f"{db}.replica").attach(os.path.join(root, "replica_docs.parquet"))
    ckpt = tempfile.mkdtemp(dir="/tmp")
    side = Collection(spark, f"{db}.rejects")
    run_feed_merge(folder_stream(spark, folder, schema, max_files=1), base, replica, side, ckpt)
    grow(folder, later)
    run_feed_merge(folder_stream(spark, folder, schema, max_files=1), base, replica, side, ckpt)
    expected, rejected = merge_feed(base, spark.read.parquet(os.path.join(root, "doc_changes.parquet")))
    assert rows(replica.read()) == rows(expected)
    side = side.read()
    assert side.count() == side.select("change_id").distinct().count()
    invalid = rejected.where(~F.col("reason").isin("exists", "missing"))
    assert sorted(r.change_id for r in side.collect()) == sorted(r.change_id for r in invalid.collect())


def test_windowed_counts_stream_equals_batch(spark):
    root, feed, folder, later = feed_folders(spark)
    schema = spark.read.parquet(os.path.join(root, "doc_changes.parquet")).schema
    db = new_run_database(spark, "test")
    counts = Collection(spark, f"{db}.counts")
    ckpt = tempfile.mkdtemp(dir="/tmp")
    run_windowed_counts(folder_stream(spark, folder, schema, max_files=1), counts, ckpt)
    grow(folder, later)
    run_windowed_counts(folder_stream(spark, folder, schema, max_files=1), counts, ckpt)
    batch = spark.read.parquet(os.path.join(root, "doc_changes.parquet")).dropDuplicates(["change_id"]).where("event_ts is not null")
    expected = batch.groupBy(
        F.window("event_ts", "15 minutes")["start"].alias("window_start"),
        F.coalesce(F.lower(F.trim("action")), F.lit("unknown")).alias("action"),
    ).agg(F.count(F.lit(1)).alias("changes"), F.countDistinct("_id").alias("docs"))
    assert rows(window_totals(counts.read())) == rows(expected)


def test_late_routing_is_exactly_once(spark):
    root, feed, folder, later = feed_folders(spark)
    schema = spark.read.parquet(os.path.join(root, "doc_changes.parquet")).schema
    out = tempfile.mkdtemp(dir="/tmp")
    ckpt = tempfile.mkdtemp(dir="/tmp")
    run_late_routing(folder_stream(spark, folder, schema, max_files=1), f"{out}/late", f"{out}/on_time", ckpt)
    grow(folder, later)
    run_late_routing(folder_stream(spark, folder, schema, max_files=1), f"{out}/late", f"{out}/on_time", ckpt)
    late = spark.read.parquet(f"{out}/late")
    on_time = spark.read.parquet(f"{out}/on_time")
    batch = spark.read.parquet(os.path.join(root, "doc_changes.parquet")).dropDuplicates(["change_id"]).where("event_ts is not null")
    delay = F.unix_micros("ingest_ts") - F.unix_micros("event_ts")
    assert sorted(r.change_id for r in late.collect()) == sorted(r.change_id for r in batch.where(delay > 7_200_000_000).collect())
    assert late.count() + on_time.count() == batch.count()
    assert all(r.delay_s > 7200 for r in late.collect())


def test_hits_ingest_stream_equals_batch(spark):
    root = store("sf0.001")
    lines = pq.read_table(os.path.join(root, "hit_lines.parquet"))
    folder, later = tempfile.mkdtemp(dir="/tmp"), tempfile.mkdtemp(dir="/tmp")
    land(lines.slice(0, lines.num_rows // 2), folder, 2, ["line_no"])
    land(lines.slice(lines.num_rows // 2), later, 2, ["line_no"])
    pq.write_table(lines.slice(0, 10), os.path.join(later, "again.parquet"))
    schema = spark.read.parquet(os.path.join(root, "hit_lines.parquet")).schema
    db = new_run_database(spark, "test")
    docs = Collection(spark, f"{db}.docs")
    ckpt = tempfile.mkdtemp(dir="/tmp")
    side = Collection(spark, f"{db}.quarantine")
    run_hits_ingest(folder_stream(spark, folder, schema, max_files=1), docs, side, ckpt)
    grow(folder, later)
    run_hits_ingest(folder_stream(spark, folder, schema, max_files=1), docs, side, ckpt)
    expected, quarantined = load_hits(spark.read.parquet(os.path.join(root, "hit_lines.parquet")))
    assert rows(documents(docs)) == rows(expected)
    q = side.read()
    assert sorted(r.line_no for r in q.collect()) == sorted(r.line_no for r in quarantined.collect())


def test_tables_kept_as_folders_are_streamed(spark):
    from docshift.plans import streams

    whole, parted = store("sf0.001"), tempfile.mkdtemp(dir="/tmp")
    spark.read.parquet(f"{whole}/doc_changes.parquet").repartition(3).write.parquet(f"{parted}/doc_changes.parquet")
    assert rows(streams.change_counts_windowed(spark, parted)) == rows(streams.change_counts_windowed(spark, whole))
