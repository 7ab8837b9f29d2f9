"""Writing sale documents into the replica collection: upsert, create, update and image-count backfills.

The replica is attached as a collection; each job computes the replica's
next state with one merge by ``_id`` and commits it as a new generation.
Rejected changes are written beside it with their reason.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docshift.functions.nested import with_image_counts
from docshift.functions.predicates import nested_any
from docshift.operators import writers as W
from docshift.operators.ranking import page_of, with_global_rank
from docshift.operators.writers import compare_rows
from docshift.plans.common import attach, run_database, sale_docs
from docshift.session import run_folder, run_id, shared_root, write_line
from docshift.sources.store import Collection


def with_counts(docs: DataFrame) -> DataFrame:
    """Sale documents with ``nr_of_images`` set on every market entry, in replica shape."""
    return docs.select("_id", "id", with_image_counts(F.col("bus")).alias("bus"), "tech_histo", "updated_at")


def _write_rejects(rejected: DataFrame, table: str) -> None:
    rejected.write.format("parquet").saveAsTable(table)


def _replica(spark: SparkSession, root: str, run: str | None = None) -> tuple[str, Collection]:
    db = run_database(spark, run)
    return db, attach(spark, db, "replica_docs", root)


def require(coll: Collection) -> None:
    if not coll.exists():
        raise ValueError(f"target collection {coll.name} does not exist")


def write_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Upsert every sale document into the replica: new ids inserted, existing ones wholly replaced."""
    db, coll = _replica(spark, root)
    merged, _ = W.upsert(coll.read(), sale_docs(spark, root), unique=True)
    coll.commit(merged)
    return coll.read()


def write_create(spark: SparkSession, root: str) -> DataFrame:
    """Insert only sale documents whose id the replica lacks; the others are rejected ('exists')."""
    db, coll = _replica(spark, root)
    merged, rejected = W.create(coll.read(), sale_docs(spark, root), unique=True)
    coll.commit(merged)
    _write_rejects(rejected, f"{db}.replica_rejects")
    return coll.read()


def write_update(spark: SparkSession, root: str) -> DataFrame:
    """Patch existing replica documents field by field; patches for unknown ids are rejected ('missing').

    Sale document keys are unique, so the repeated-key check is skipped.
    """
    db, coll = _replica(spark, root)
    merged, rejected = W.update(coll.read(), sale_docs(spark, root), unique=True)
    coll.commit(merged)
    _write_rejects(rejected, f"{db}.replica_rejects")
    return coll.read()


def backfill_into(coll: Collection, docs: DataFrame) -> None:
    """Upsert ``docs`` with image counts into the existing collection ``coll``.

    ``docs`` must hold each ``_id`` once, as a collection does.
    """
    require(coll)
    merged, _ = W.upsert(coll.read(), with_counts(docs), unique=True)
    coll.commit(merged)


def image_count_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Copy every sale document, with per-entry image counts, into the replica by ``_id``."""
    _, coll = _replica(spark, root)
    backfill_into(coll, sale_docs(spark, root))
    return coll.read()


def incremental_backfill(spark: SparkSession, root: str, mark: str = "2026-06-01 00:00:00") -> DataFrame:
    """Backfill only documents changed after ``mark``; store the new high-water mark with the run."""
    db, coll = _replica(spark, root)
    selected = sale_docs(spark, root).where(F.col("updated_at") > F.lit(mark).cast("timestamp"))
    backfill_into(coll, selected)
    marks = selected.agg(
        F.lit(run_id()).alias("run"),
        F.lit(mark).cast("timestamp").alias("previous_mark"),
        F.coalesce(F.max("updated_at"), F.lit(mark).cast("timestamp")).alias("mark"),
    )
    marks.write.format("parquet").saveAsTable(f"{db}.backfill_marks")
    return coll.read()


def rewrite_in_place(spark: SparkSession, root: str) -> DataFrame:
    """Recompute image counts on replica documents holding any NULL count; the others stay untouched."""
    coll = attach(spark, run_database(spark), "replica_docs", root, bucketed=False)
    current = coll.read()
    stale = nested_any(F.col("bus"), lambda b: b["nr_of_images"].isNull())
    fixed = current.select(
        "_id", "id", F.when(stale, with_image_counts(F.col("bus"))).otherwise(F.col("bus")).alias("bus"), "tech_histo", "updated_at"
    )
    coll.commit(fixed)
    return coll.read()


def upsert_dry_run(spark: SparkSession, root: str) -> DataFrame:
    """What the image-count backfill would do per ``_id``: insert, unchanged, replace or keep."""
    result = with_counts(sale_docs(spark, root))
    replica = attach(spark, run_database(spark), "replica_docs", root).read()
    cmp = compare_rows(result, replica, ["id", "bus", "tech_histo", "updated_at"])
    action = (
        F.when(~F.col("in_left"), F.lit("keep"))
        .when(~F.col("in_right"), F.lit("insert"))
        .when(F.col("equal"), F.lit("unchanged"))
        .otherwise(F.lit("replace"))
    )
    return cmp.select("_id", action.alias("action"))


PROGRESS_SCHEMA = "page long, last_id string"


def stage_pages(docs: DataFrame, page_size: int, max_pages: int | None = None) -> tuple[str, list]:
    """Write ``docs`` once, with a folder ``page=N`` for each page in ``_id`` order.

    Returns the folder of all pages and, in order, a row ``page, last_id`` for each.
    """
    spark = docs.sparkSession
    pages = with_global_rank(docs.select("_id"), "_id").select("_id", page_of("rank", page_size).alias("page"))
    if max_pages is not None:
        pages = pages.where(F.col("page") < max_pages)
    folder = run_folder(spark, "backfill_pages")
    docs.join(pages, "_id").repartition("page").write.partitionBy("page").parquet(folder)
    return folder, pages.groupBy("page").agg(F.max("_id").alias("last_id")).orderBy("page").collect()


def paged_backfill(
    source: DataFrame, coll: Collection, progress_table: str, page_size: int = 500, max_pages: int | None = None
) -> bool:
    """Backfill ``source`` into ``coll`` page by page in ``_id`` order, resuming after the last commit.

    The documents after the recorded ``_id`` are dealt into pages of
    ``page_size`` once, so that a page reads nothing but its own documents.
    Each page is put beside the collection and then its last ``_id`` recorded,
    before the next one starts: a run stopped anywhere redoes at most one page,
    redoing a page changes nothing, and a page costs the same however large the
    source and the collection are.  Returns True once no page is left and all
    are settled, False if stopped by ``max_pages``.
    """
    spark = source.sparkSession
    require(coll)
    records = f"{shared_root(spark)}/progress/{progress_table}"
    if not spark.catalog.tableExists(progress_table):
        spark.sql(f"CREATE TABLE {progress_table} ({PROGRESS_SCHEMA}) USING json LOCATION '{records}'")
    spark.catalog.refreshTable(progress_table)  # a stopped call may have left records that this session hasn't seen
    last = spark.table(progress_table).agg(F.max("page").alias("page"), F.max("last_id").alias("last_id")).first()
    todo = source if last["last_id"] is None else source.where(F.col("_id") > F.lit(last["last_id"]))
    first = 0 if last["page"] is None else last["page"] + 1
    folder, pages = stage_pages(todo, page_size, max_pages)
    for page in pages:
        number = first + page["page"]
        docs = spark.read.schema(source.schema).parquet(f"{folder}/page={page['page']}")
        coll.put_beside(with_counts(docs), number)
        write_line(spark, f"{records}/{number}.json", json.dumps({"page": number, "last_id": page["last_id"]}))
    spark.catalog.refreshTable(progress_table)
    if max_pages is not None and len(pages) >= max_pages:
        return False
    coll.settle()
    return True


def resumable_scan_migration(
    spark: SparkSession, root: str, page_size: int = 500, run: str | None = None, max_pages: int | None = None
) -> DataFrame:
    """The image-count backfill committed page by page.

    Called again with the same ``run`` name, it goes on after the last page
    recorded; without a name every call is a new run.  ``max_pages`` ends a call early.
    """
    db, coll = _replica(spark, root, run)
    paged_backfill(sale_docs(spark, root), coll, f"{db}.backfill_progress", page_size, max_pages)
    return coll.read()
