"""Jobs that read, select, copy, profile and enrich the sale collection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docshift import schema as S
from docshift.functions import predicates as P
from docshift.functions.nested import BOARD_FILTER, DESTINATION_FILTER
from docshift.functions.search_body import search_condition
from docshift.operators import profiles as R
from docshift.operators.writers import compare_rows
from docshift.plans.common import attach, key_buckets, replica_docs, run_database, sale_docs
from docshift.session import run_folder
from docshift.sources.hits import load_hits
from docshift.sources.store import Collection, publish_view, write_table
from docshift.sources.tables import read_table


def scan_collection(spark: SparkSession, root: str) -> DataFrame:
    """Every sale document with its key, as stored: nothing filtered, deduplicated or changed."""
    return sale_docs(spark, root).select(*S.SALE_COLUMNS)


def copy_to_json_lines(docs: DataFrame, folder: str) -> DataFrame:
    """Write ``docs`` as JSON lines under ``folder`` and read them back with the declared schema.

    Timestamps are written with microseconds and an explicit offset, and the
    read declares the schema, so the copy reads back exactly: same ids,
    nulls, empty arrays, array order and non-ASCII text.
    """
    fmt = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
    docs.write.option("timestampFormat", fmt).option("ignoreNullFields", "false").json(folder)
    return docs.sparkSession.read.schema(S.SALE_DOC).option("timestampFormat", fmt).option("mode", "FAILFAST").json(folder)


def copy_collection(spark: SparkSession, root: str) -> DataFrame:
    """Copy the whole sale collection to a folder of JSON-lines files and read the copy back."""
    return copy_to_json_lines(scan_collection(spark, root), run_folder(spark, "sale_copy_json"))


def unpublished_copy(spark: SparkSession, root: str) -> DataFrame:
    """Copy every document with an entry that is not exactly 'published' into a separate target table."""
    db = run_database(spark)
    selected = sale_docs(spark, root).where(P.has_unpublished_entry(F.col("bus")))
    target = Collection(spark, f"{db}.sale_unpublished")
    target.create(S.SALE_DOC)
    target.commit(selected.select(*S.SALE_COLUMNS))
    return target.read()


def select_docs(
    spark: SparkSession, root: str, start: str = "2026-04-01 00:00:00", end: str = "2026-05-01 00:00:00"
) -> DataFrame:
    """Documents with ``start <= updated_at < end``, projected to ``_id``, ``id``, ``updated_at``."""
    return sale_docs(spark, root).where(P.in_time_range(F.col("updated_at"), start, end)).select("_id", "id", "updated_at")


def must_not(spark: SparkSession, root: str, code: int = 1) -> DataFrame:
    """Documents that do not yet hold version ``code`` in their history."""
    return sale_docs(spark, root).where(P.must_not(P.holds_version(F.col("tech_histo"), code))).select("_id")


def nested_any(spark: SparkSession, root: str) -> DataFrame:
    """Documents with at least one market entry that is not exactly 'published'."""
    return sale_docs(spark, root).where(P.has_unpublished_entry(F.col("bus"))).select("_id")


# Sales that the criteria migration still has to take: not at version 1, with a filter that it changes.
CRITERIA_SEARCH = {
    "bool": {
        "must_not": {"match": {"tech_histo.code": 1}},
        "must": {
            "nested": {
                "path": "bus.locales.criteria_filters",
                "query": {
                    "bool": {
                        "should": [
                            {"match": {"bus.locales.criteria_filters.name": BOARD_FILTER}},
                            {"match": {"bus.locales.criteria_filters.name": DESTINATION_FILTER}},
                        ]
                    }
                },
            }
        },
    }
}


def select_by_search_body(spark: SparkSession, root: str, body: dict | str = CRITERIA_SEARCH) -> DataFrame:
    """Keys of the sale documents that a search body with nested, bool and match conditions selects."""
    docs = sale_docs(spark, root)
    return docs.where(search_condition(body, docs.schema)).select("_id")


def newest_versions(versions: dict[str, DataFrame]) -> DataFrame:
    """One whole document per ``_id`` from several collections: the latest by ``updated_at``.

    ``versions`` maps an origin to its collection; where times are equal or missing, the earlier origin wins.
    Adds ``origin``, and ``versions``, how many of the collections hold the ``_id``.
    """
    rows = None
    for place, (origin, docs) in enumerate(versions.items()):
        one = docs.select(*S.SALE_COLUMNS, F.lit(origin).alias("origin"), F.lit(-place).alias("_place"))
        rows = one if rows is None else rows.unionByName(one)
    names = [*S.SALE_COLUMNS[1:], "origin"]
    # a null time is the smallest in a struct
    newest = F.max_by(F.struct(*names), F.struct("updated_at", "_place")).alias("_newest")
    found = rows.groupBy("_id").agg(newest, F.count("*").cast("int").alias("versions"))
    return found.select("_id", *[F.col(f"_newest.{n}").alias(n) for n in names], "versions")


def environment_merge(spark: SparkSession, root: str) -> DataFrame:
    """Consolidate the sales of source, replica and raw export into one collection of newest versions."""
    db = run_database(spark)
    exported, unfit = load_hits(read_table(spark, root, "hit_lines"))
    unfit.select("line_no", "reason").write.format("parquet").saveAsTable(f"{db}.hit_quarantine")
    replica = S.conform_frame(replica_docs(spark, root), S.SALE_DOC)
    merged = Collection(spark, f"{db}.sale_consolidated", key_buckets(spark))
    merged.commit(newest_versions({"source": sale_docs(spark, root), "replica": replica, "export": exported}))
    return merged.read()


def sample_docs(spark: SparkSession, root: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A Bernoulli sample by a hash of the key and the seed, so it is the same however the table is split."""
    chance = F.pmod(F.xxhash64("_id", F.lit(seed)), F.lit(1 << 53)) / F.lit(float(1 << 53))
    return sale_docs(spark, root).select(*S.SALE_COLUMNS).where(chance < fraction)


def nested_count(spark: SparkSession, root: str) -> DataFrame:
    """Per market entry, the number of images of its first locale."""
    return R.image_counts_per_entry(sale_docs(spark, root))


def bu_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per market code as stored: entries, documents, published entries and first-locale images."""
    return R.market_profile(sale_docs(spark, root))


def criteria_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Distinct criteria filter values as stored, with element and document counts."""
    return R.criteria_inventory(sale_docs(spark, root))


def version_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per migration version code, documents holding it and documents holding it twice or more."""
    return R.version_coverage(sale_docs(spark, root))


def id_consistency_check(spark: SparkSession, root: str) -> DataFrame:
    """Documents whose ``id`` is missing or disagrees with their key."""
    return R.id_problems(sale_docs(spark, root))


ENRICH_FIELDS = ["title", "supplier_code", "start_at", "end_at", "price_from", "currency"]


def enrich(docs: DataFrame, db_rows: DataFrame) -> DataFrame:
    """Left join of documents with production rows on ``id = sale_id``; ``sale_id`` must be unique.

    The planner checks the size of the production side at run time and
    broadcasts it only when it is small enough; otherwise both sides are
    shuffled on the key.  Documents without a match keep NULLs.
    """
    right = db_rows.select(F.col("sale_id"), *ENRICH_FIELDS)
    return docs.join(right, docs["id"] == right["sale_id"], "left").drop("sale_id")


def enrich_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Each sale document's key and id with title, supplier, dates, price and currency from the database."""
    docs = sale_docs(spark, root).select("_id", "id")
    return enrich(docs, read_table(spark, root, "sale_db"))


def enriched_rebuild(spark: SparkSession, root: str, alias: str = "sale_read") -> DataFrame:
    """Build an enriched sale table completely, then switch the read alias to it in one step."""
    db = run_database(spark)
    table = f"{db}.sale_enriched"
    rows = enrich(sale_docs(spark, root).select(*S.SALE_COLUMNS), read_table(spark, root, "sale_db"))
    write_table(rows, table)
    publish_view(spark, f"{db}.{alias}", table)
    return spark.table(f"{db}.{alias}")


def store_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Per ``_id`` of source or replica: only_source, only_replica, same or differs (counts ignored)."""
    src = sale_docs(spark, root)
    rep = replica_docs(spark, root)
    rep_cmp = rep.withColumn("bus", F.transform("bus", lambda b: b.dropFields("nr_of_images")))
    cmp = compare_rows(src, rep_cmp, ["id", "tech_histo", "updated_at", "bus"])
    status = (
        F.when(~F.col("in_right"), F.lit("only_source"))
        .when(~F.col("in_left"), F.lit("only_replica"))
        .when(F.col("equal"), F.lit("same"))
        .otherwise(F.lit("differs"))
    )
    return cmp.select("_id", status.alias("status"))


def attach_sale(spark: SparkSession, root: str) -> Collection:
    return attach(spark, run_database(spark), "sale_docs", root)


DRIFT_FIELDS = ["id", "bus", "tech_histo", "updated_at"]


def replica_field_drift(spark: SparkSession, root: str) -> DataFrame:
    """Per top-level field, how many documents present in both collections differ in it.

    ``bus`` is compared without the replica's ``nr_of_images``; NULL equals
    only NULL and arrays compare in order.  Sizes a backfill before running it.
    """
    src = sale_docs(spark, root).select("_id", *[F.col(f).alias(f"s_{f}") for f in DRIFT_FIELDS])
    rep = replica_docs(spark, root).withColumn("bus", F.transform("bus", lambda b: b.dropFields("nr_of_images")))
    rep = rep.select("_id", *[F.col(f).alias(f"r_{f}") for f in DRIFT_FIELDS])
    both = src.join(rep, "_id")
    counts = both.agg(
        F.count(F.lit(1)).alias("compared"),
        *[F.count_if(~F.col(f"s_{f}").eqNullSafe(F.col(f"r_{f}"))).alias(f) for f in DRIFT_FIELDS],
    )
    rows = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("differing")) for f in DRIFT_FIELDS])
    return counts.select("compared", F.explode(rows).alias("d")).select("d.field", F.col("compared").alias("docs_compared"), F.col("d.differing").alias("docs_differing"))
