import json
import math
import os

from pyspark.sql import functions as F

from docshift.operators.sketches import heavy_hitters
from docshift.plans import feed, hits, market_split, sale_docs

from .conftest import store


def test_heavy_hitters_bounds_on_skewed_keys(spark):
    # one key holds a third of the rows, a few more hold 1-2 %, the rest are rare
    n = 30000
    df = spark.range(0, n, 1, 6).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot"))
        .when(F.col("id") % 61 == 1, F.lit("warm1"))
        .when(F.col("id") % 97 == 2, F.lit("warm2"))
        .otherwise(F.concat(F.lit("k"), (F.col("id") % 5000).cast("string")))
        .alias("_id")
    )
    exact = {r["_id"]: r["count"] for r in df.groupBy("_id").count().collect()}
    got = {r["_id"]: r.est for r in heavy_hitters(df, "_id", 0.01, 0.005).collect()}
    for key, c in exact.items():
        if c >= 0.01 * n:
            assert key in got
        if key in got:
            assert c >= 0.005 * n
            assert c <= got[key] <= c + 0.005 * n


def test_hot_docs_of_the_feed(spark):
    root = store("sf0.01")
    rows = spark.read.parquet(os.path.join(root, "doc_changes.parquet")).dropDuplicates(["change_id"])
    n = rows.count()
    exact = {r["_id"]: r["count"] for r in rows.groupBy("_id").count().collect()}
    got = {r["_id"]: r.est for r in feed.approx_hot_docs(spark, root).collect()}
    assert {k for k, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[k] >= 0.005 * n and exact[k] <= e <= exact[k] + 0.005 * n for k, e in got.items())


def test_distinct_estimates_within_error(spark):
    root = store("sf0.01")
    est = {r.day: r.docs_est for r in feed.approx_distinct_changed_docs(spark, root).collect()}
    rows = spark.read.parquet(os.path.join(root, "doc_changes.parquet")).where("event_ts is not null")
    exact = {r.day: r.n for r in rows.groupBy(F.to_date("event_ts").alias("day")).agg(F.countDistinct("_id").alias("n")).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[d] - exact[d]) <= 0.05 * exact[d] for d in exact)
    split = market_split.approx_distinct_split_ids(spark, root).first()
    kids = market_split.fan_out_rekey(spark, root).where("new_id is not null")
    distinct = kids.select("new_id").distinct().count()
    assert split.children == kids.count() and abs(split.distinct_est - distinct) <= 0.02 * distinct


def test_quantiles_within_rank_error(spark):
    root = store("sf0.01")
    got = {r.action: r for r in feed.approx_body_size_quantiles(spark, root).collect()}
    rows = spark.read.parquet(os.path.join(root, "doc_changes.parquet")).dropDuplicates(["change_id"]).where("body is not null")
    rows = rows.select(F.coalesce(F.lower(F.trim("action")), F.lit("unknown")).alias("action"), F.length("body").alias("n"))
    lengths = {}
    for r in rows.collect():
        lengths.setdefault(r.action, []).append(r.n)
    for action, values in lengths.items():
        values.sort()
        n = len(values)
        assert got[action].n == n
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            ranks = [i + 1 for i, v in enumerate(values) if v == got[action][col]]
            target = math.ceil(q * n)
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def test_sample_is_repeatable_and_sized(spark):
    root = store("sf0.1")
    a = sale_docs.sample_docs(spark, root, 0.05, 3).select("_id").collect()
    b = sale_docs.sample_docs(spark, root, 0.05, 3).select("_id").collect()
    n = spark.read.parquet(os.path.join(root, "sale_docs.parquet")).count()
    assert sorted(a) == sorted(b) and len(set(a)) == len(a)
    assert abs(len(a) - n * 0.05) <= 4 * math.sqrt(n * 0.05 * 0.95)


def kind(v):
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, (int, float)):
        return "number"
    if isinstance(v, str):
        return "string"
    return "array" if isinstance(v, list) else "object"


def walk(v, path, out):
    out.setdefault(path, set()).add(kind(v))
    if isinstance(v, dict):
        for k, x in v.items():
            walk(x, f"{path}.{k}", out)
    elif isinstance(v, list):
        for x in v:
            walk(x, f"{path}[]", out)


def test_schema_conflicts_against_brute_force(spark):
    root = store("sf0.01")
    types, lines = {}, {}
    for r in spark.read.parquet(os.path.join(root, "hit_lines.parquet")).collect():
        try:
            hit = json.loads(r.line.strip())
        except ValueError:
            continue
        if not isinstance(hit, dict) or "_source" not in hit:
            continue
        seen = {}
        walk(hit["_source"], "_source", seen)
        for p, ks in seen.items():
            ks = ks - {"null"}
            if ks:
                types.setdefault(p, set()).update(ks)
                lines[p] = lines.get(p, 0) + 1
    expected = {p: (sorted(t), lines[p]) for p, t in types.items() if len(t) > 1}
    got = {r.path: (list(r.types), r.lines) for r in hits.hits_schema_conflicts(spark, root).collect()}
    assert got == expected


def test_delay_quantiles_are_close_in_rank(spark):
    root = store("sf0.001")
    rows = spark.read.parquet(os.path.join(root, "doc_changes.parquet")).dropDuplicates(["change_id"]).where("event_ts IS NOT NULL")
    delays = {}
    for r in rows.select(F.unix_micros("ingest_ts").alias("i"), F.unix_micros("event_ts").alias("e")).collect():
        delays.setdefault(r.i // 3_600_000_000, []).append((r.i - r.e) // 1_000_000)
    got = feed.feed_delay_quantiles(spark, root).withColumn("hour", F.unix_seconds("arrival_hour") / 3600).collect()
    assert {r.hour: r.n for r in got} == {h: len(d) for h, d in delays.items()}
    for r in got:
        d = sorted(delays[int(r.hour)])
        for q, value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            near = d[max(0, math.ceil(q * len(d)) - 2) : math.ceil(q * len(d)) + 1]
            assert near[0] <= value <= near[-1] and value in d
