"""Jobs over the change feed: parse, merge into the replica, and diagnose the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docshift import schema as S
from docshift.functions.nested import with_image_counts
from docshift.operators import changes as C
from docshift.operators.sketches import approx_distinct, approx_quantiles, heavy_hitters
from docshift.plans.common import attach, run_database, sale_docs
from docshift.session import materialize
from docshift.sources.feed import action_or_unknown, distinct_changes, parse_changes
from docshift.sources.store import write_table
from docshift.sources.tables import read_table


def doc_changes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "doc_changes")


def parse_change_bodies(spark: SparkSession, root: str) -> DataFrame:
    """Valid changes as typed partial documents; invalid rows are written to a quarantine table."""
    db = run_database(spark)
    valid, quarantined = parse_changes(doc_changes(spark, root))
    quarantined.write.format("parquet").saveAsTable(f"{db}.change_quarantine")
    return valid


def merge_feed(base: DataFrame, feed: DataFrame):
    """Return ``(replica_after, rejected)`` for the whole feed applied to ``base`` in event order.

    The feed is parsed once and checkpointed, as both results read it.
    """
    valid, quarantined = parse_changes(feed)
    after, conditional = C.apply_changes(base, valid)
    rejected = quarantined.select("change_id", "_id", F.col("action"), "event_ts", "reason").unionByName(conditional)
    return after, rejected


def change_feed_merge(spark: SparkSession, root: str) -> DataFrame:
    """Apply the change feed to the replica and commit it; rejected changes are kept with a reason."""
    db = run_database(spark)
    coll = attach(spark, db, "replica_docs", root)
    after, rejected = merge_feed(coll.read(), doc_changes(spark, root))
    coll.commit(after)
    rejected.write.format("parquet").saveAsTable(f"{db}.change_rejects")
    return coll.read()


def rebuild_with_catch_up(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the sale collection with image counts from its snapshot and the changes that came since.

    A change that its document's snapshot holds already is left out, so the copy may take as long as it
    needs while changes keep arriving.  Changes that can't be applied are kept with a reason.
    """
    db = run_database(spark)
    snapshot = sale_docs(spark, root)
    valid, quarantined = parse_changes(doc_changes(spark, root))
    later = materialize(C.not_in_snapshot(snapshot, valid), "later_changes")
    after, conditional = C.apply_changes(snapshot, later, S.SALE_DOC)
    write_table(after.withColumn("bus", with_image_counts(F.col("bus"))), f"{db}.sale_rebuilt")
    rejected = quarantined.select("change_id", "_id", "action", "event_ts", "reason").unionByName(conditional)
    rejected.write.format("parquet").saveAsTable(f"{db}.change_rejects")
    return spark.table(f"{db}.sale_rebuilt")


def document_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version that each replica document has had under the change feed, whole, with its period."""
    base = read_table(spark, root, "replica_docs")
    valid, quarantined = parse_changes(doc_changes(spark, root))
    rejected = quarantined.select("change_id", "_id", "action", "event_ts", "reason").unionByName(C.conditional_rejects(base, valid))
    rejected.write.format("parquet").saveAsTable(f"{run_database(spark)}.change_rejects")
    return C.document_versions(base, valid)


def changes_latest_state(spark: SparkSession, root: str) -> DataFrame:
    """Per document, its latest valid change and the number of valid changes."""
    return C.latest_valid_change(doc_changes(spark, root))


def change_redelivery_dupes(spark: SparkSession, root: str) -> DataFrame:
    """Change ids delivered more than once, with their number of copies."""
    return C.redelivered(doc_changes(spark, root))


def hot_docs_topk(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` documents with most distinct changes, ranked."""
    return C.top_changed(doc_changes(spark, root), k)


def out_of_order_changes(spark: SparkSession, root: str) -> DataFrame:
    """Changes that arrive after a later event of the same document."""
    return C.out_of_order(doc_changes(spark, root))


def approx_distinct_changed_docs(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day of event time: exact distinct changes and an estimate of distinct documents."""
    rows = distinct_changes(doc_changes(spark, root)).where(F.col("event_ts").isNotNull())
    day = F.date_from_unix_date(F.floor(F.unix_seconds(F.col("event_ts")) / F.lit(86400)).cast("int"))
    return rows.groupBy(day.alias("day")).agg(
        F.count(F.lit(1)).alias("changes"), approx_distinct("_id", 14).alias("docs_est")
    )


def approx_body_size_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per normalised action: the exact number of bodies and approximate p50, p90, p99 of their length."""
    rows = distinct_changes(doc_changes(spark, root)).where(F.col("body").isNotNull())
    q = approx_quantiles(F.length("body"), [0.5, 0.9, 0.99])
    agg = rows.groupBy(action_or_unknown(F.col("action")).alias("action")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("q")
    )
    return agg.select(
        "action", "n", *[F.col("q")[i].cast("long").alias(name) for i, name in enumerate(["p50", "p90", "p99"])]
    )


def approx_hot_docs(spark: SparkSession, root: str, share: float = 0.01, slack: float = 0.005) -> DataFrame:
    """Documents receiving at least ``share`` of all distinct changes, with an upper count estimate."""
    rows = distinct_changes(doc_changes(spark, root)).select("_id")
    return heavy_hitters(rows, "_id", share, slack)


def feed_delay_profile(spark: SparkSession, root: str, late_after_s: int = 2 * 3600) -> DataFrame:
    """Per UTC day of arrival: changes, late changes, and the mean and largest arrival delay in seconds.

    Redelivered copies count once; rows without an event time are left out.
    Used to choose the lateness limit and redelivery horizon of the streams.
    """
    rows = distinct_changes(doc_changes(spark, root)).where(F.col("event_ts").isNotNull())
    micros = F.unix_micros("ingest_ts") - F.unix_micros("event_ts")
    delay = micros / F.lit(1_000_000)
    day = F.date_from_unix_date(F.floor(F.unix_seconds(F.col("ingest_ts")) / F.lit(86400)).cast("int"))
    return rows.groupBy(day.alias("day")).agg(
        F.count(F.lit(1)).alias("changes"),
        F.count_if(delay > F.lit(late_after_s)).alias("late_changes"),
        (F.avg(micros) / F.lit(1_000_000)).alias("mean_delay_s"),
        F.floor(F.max(delay)).cast("long").alias("max_delay_s"),
    )


def feed_delay_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC hour of arrival: changes, and approximate p50, p90 and p99 of their delay in whole seconds.

    Redelivered copies count once.  A quantile is a delay of that hour whose
    rank is off by at most a ten-thousandth of the hour's changes.
    """
    rows = distinct_changes(doc_changes(spark, root)).where("event_ts IS NOT NULL AND ingest_ts IS NOT NULL")
    delay = F.floor((F.unix_micros("ingest_ts") - F.unix_micros("event_ts")) / F.lit(1_000_000))
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("ingest_ts") / F.lit(3600)) * 3600)
    agg = rows.groupBy(hour.alias("arrival_hour")).agg(
        F.count(F.lit(1)).alias("n"), approx_quantiles(delay, [0.5, 0.9, 0.99]).alias("q")
    )
    return agg.select("arrival_hour", "n", *[F.col("q")[i].cast("long").alias(p) for i, p in enumerate(["p50", "p90", "p99"])])
