"""The configured migration: source collection, selection, per-document function, target, write action.

A migration config names a source and a target collection, a write action
(``index`` to upsert, ``create`` to insert only new ids, ``update`` to patch)
and optionally one page to migrate.  :func:`run_migration` builds one plan from
the selection and the function, fits the results to the target's mapping,
merges them into the target by ``_id`` and commits the target.  The selection
is a Spark ``Column`` (see :mod:`docshift.functions.search_body` for one given
as configuration) and the function a ``DataFrame -> DataFrame`` transform.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docshift import schema as S
from docshift.functions.nested import with_image_counts
from docshift.functions.predicates import has_unpublished_entry
from docshift.operators import mappings as MP
from docshift.operators import writers as W
from docshift.operators.mapping_udf import count_first_locale_images, map_documents
from docshift.operators.ranking import page_slice
from docshift.operators.split import empty_parents, market_children, reject_reasons, split_winners
from docshift.plans.common import DEFAULT_RUN_TIME, attach, run_database, sale_docs
from docshift.plans.criteria import migrate_criteria
from docshift.plans.definitions import apply_definition
from docshift.plans.flat import stamp
from docshift.session import materialize
from docshift.sources.store import Collection
from docshift.sources.tables import read_table

WRITE_ACTIONS = ("index", "create", "update")


@dataclass
class MigrationResult:
    """The target afterwards, the documents that were not written (``_id``, ``reason``), and what happened to how many.

    ``counts`` has the source documents ``matched``, the results ``kept``, and the difference as ``skipped``.
    ``written`` has the distinct ids ``inserted`` and ``replaced``: those that the target lacked and held before.
    """

    target: DataFrame
    rejected: DataFrame
    counts: dict
    written: dict


def run_migration(
    source: DataFrame,
    target,
    action: str = "index",
    where: Column | None = None,
    transform: Callable[[DataFrame], DataFrame] | None = None,
    page: tuple[int, int] | None = None,
    keep_empty: bool = False,
    schema: T.StructType | None = None,
) -> MigrationResult:
    """Migrate ``source`` into the existing collection ``target`` with write ``action``.

    ``where`` selects documents at the source (pushed into the scan where it
    can be); ``transform`` reshapes them (identity when None); ``page``
    restricts the run to one (page number, page length) slice in ``_id``
    order.  Without ``keep_empty``, documents whose result is all NULL apart
    from the key are skipped.

    ``schema`` is what the target's mapping asks for from now on (by default,
    its present schema).  Documents already there are brought into it, or the
    run fails before it writes if they can't be; new ones that don't fit are
    rejected with the field that doesn't.
    """
    if action not in WRITE_ACTIONS:
        raise ValueError(f"unsupported write action {action!r}")
    if not target.exists():
        raise ValueError(f"target collection {target.name} does not exist")
    current = target.read()
    schema = schema or current.schema
    if schema != current.schema:
        unfit = S.fit_frame(current, schema).where("reason IS NOT NULL").select("reason").first()
        if unfit:
            raise ValueError(f"documents in {target.name} can't take the new mapping: {unfit['reason']}")
        current = S.conform_frame(current, schema)

    docs = source if where is None else source.where(where)
    if page is not None:
        # written first, so that a short page is broadcast instead of shuffling the source
        chosen = materialize(page_slice(docs.select("_id"), "_id", page[0], page[1]).select("_id"), "page")
        docs = docs.join(chosen, "_id", "left_semi")
    seen, kept = Observation("matched"), Observation("kept")
    docs = docs.observe(seen, F.count(F.lit(1)).alias("matched"))
    out = docs if transform is None else transform(docs)
    if not keep_empty:
        out = out.where(reduce(Column.__or__, [F.col(f"`{c}`").isNotNull() for c in out.columns if c != "_id"]))
    out = out.observe(kept, F.count(F.lit(1)).alias("kept"))
    # written once: read for the merge, the rejects and the counts
    fitted = materialize(S.fit_frame(out, schema), "migrated")
    ready = fitted.where("reason IS NULL").drop("reason")
    if action == "update":
        # fields that the documents don't have are left alone
        ready = ready.select(*[c for c in ready.columns if c in out.columns])

    keys = W.compare_keys(current, ready)
    merge = {"index": W.upsert, "create": W.create, "update": W.update}[action]
    merged, rejected = merge(current, ready, unique=keys.unique, keys=keys)
    if target.buckets:
        merged = merged.repartition(target.buckets, "_id")
    rejected = materialize(rejected.union(fitted.where("reason IS NOT NULL").select("_id", "reason")), "migration_rejects")
    target.commit(merged)
    counts = {**seen.get, **kept.get}
    counts["skipped"] = counts["matched"] - counts["kept"]
    written = {"inserted": 0 if action == "update" else keys.counts["changes"], "replaced": 0 if action == "create" else keys.counts["both"]}
    return MigrationResult(target.read(), rejected, counts, written)


def image_count_transform(docs: DataFrame) -> DataFrame:
    return docs.withColumn("bus", with_image_counts(F.col("bus")))


# The store table that holds each index; an index with no table of its own is empty.
INDEX_TABLES = {
    "sale_details_v3": "sale_docs",
    "sale_review": "replica_docs",
    "sale_by_market": "market_docs",
    "flat_store_v1": "flat_docs",
}

# The per-document work of the migrations that do more than copy.
TRANSFORMS = {
    "count_images": image_count_transform,
    "criteria_v1": migrate_criteria,
    "stamp_flat": lambda docs: stamp(docs, DEFAULT_RUN_TIME),
}
SPLIT = "split_by_market"
SELECTIONS = {"copy_unpublished": lambda: has_unpublished_entry(F.col("bus"))}


def split_by_market(docs: DataFrame, keep_empty: bool) -> DataFrame:
    """The children that the market split writes; with ``keep_empty``, parents without any give an empty document."""
    children = split_winners(market_children(docs))
    return children.unionByName(empty_parents(docs).select("_id"), allowMissingColumns=True) if keep_empty else children


def run_configured(spark: SparkSession, root: str, cfg, db: str, mappings: Collection) -> MigrationResult:
    """Run the valid config row ``cfg`` on the store's tables, with its target in the database ``db``.

    The target's definition becomes the source's, merged with the overrides of the migration, before data is
    written.  An existing target keeps the fields that only it has.
    """
    name = cfg["migration"]
    source_table, target_table = INDEX_TABLES.get(cfg["from_index"]), INDEX_TABLES.get(cfg["to_index"])
    source = read_table(spark, root, source_table) if source_table else spark.createDataFrame([], S.SALE_DOC)
    if target_table:
        target = attach(spark, db, f"{name}__{cfg['to_index']}", root, target_table, bucketed=False)  # merged only once
    else:
        target = Collection(spark, f"{db}.{name}__{cfg['to_index']}")
        target.create(S.SPLIT_DOC if name == SPLIT else source.schema)
    definition = MP.index_rows(mappings.read(), cfg["from_index"], cfg["from_type"])
    overrides = read_table(spark, root, "mapping_overrides").where(F.col("migration") == F.lit(name))
    merged = materialize(MP.merge_overrides(definition, overrides), "mapping")
    apply_definition(mappings, merged, cfg["to_index"], cfg["to_type"])
    schema = MP.schema_from_mapping(spark, target.read().schema, merged)

    keep_empty, work = bool(cfg["keep_empty"]), TRANSFORMS.get(name)
    paged = cfg["page_len"] is not None and not cfg["with_scroll"]
    select = SELECTIONS.get(name)
    result = run_migration(
        source,
        target,
        action=cfg["bulk_action"],
        where=select and select(),
        transform=(lambda docs: split_by_market(docs, keep_empty)) if name == SPLIT else work,
        page=(int(cfg["page_nb"] or 0), int(cfg["page_len"])) if paged else None,
        keep_empty=True,  # a document that is copied or edited counts whatever it holds
        schema=schema,
    )
    if name == SPLIT:
        unkeyed = reject_reasons(market_children(source)).select(F.concat_ws("/", "parent_id", "pos").alias("_id"), "reason")
        result.rejected = result.rejected.union(unkeyed)
    return result


def migrate(spark: SparkSession, root: str, migration: str = "count_images") -> DataFrame:
    """Run a migration of the ``migrations`` table as its row says; return the target collection afterwards.

    The row names source, target, write action and page (which a full scan
    ignores); the migration's name fixes its selection and per-document work.
    The target is an attached copy, also when it is the source itself.  An
    invalid row, or one whose source has no table, raises ``ValueError``.
    """
    row = read_table(spark, root, "migrations").where(F.col("migration") == F.lit(migration))
    cfg = row.first()
    if cfg is None:
        raise ValueError(f"no migration named {migration}")
    problems = MP.config_problems(row).collect()
    if problems or cfg["from_index"] not in INDEX_TABLES:
        raise ValueError(f"migration {migration} can't run: {problems or 'no table for its source'}")
    db = run_database(spark)
    return run_configured(spark, root, cfg, db, attach(spark, db, "index_mappings", root, bucketed=False)).target


REPORT = "migration string, status string, read long, inserted long, replaced long, target_docs long"


def configured_migrations(spark: SparkSession, root: str) -> DataFrame:
    """Run every migration of the config table on the tables as they are; report what each one read and wrote.

    Invalid rows are reported as such and write nothing.  What a migration could not write is in the table
    ``migration_rejects`` of the run, with the migration and the reason.
    """
    db = run_database(spark)
    configs = read_table(spark, root, "migrations")
    invalid = {r["migration"] for r in MP.config_problems(configs).select("migration").distinct().collect()}
    report = []
    for cfg in configs.collect():
        name = cfg["migration"]
        if name in invalid:
            report.append((name, "invalid", None, None, None, None))
            continue
        # each on its own copy of the definitions, as no migration sees another's
        mappings = attach(spark, db, f"{name}__mappings", root, "index_mappings", bucketed=False)
        result = run_configured(spark, root, cfg, db, mappings)
        rejected = result.rejected.select(F.lit(name).alias("migration"), "_id", "reason")
        rejected.write.mode("append").format("parquet").saveAsTable(f"{db}.migration_rejects")
        written = result.written
        report.append((name, "done", result.counts["matched"], written["inserted"], written["replaced"], result.target.count()))
    return spark.createDataFrame(report, REPORT)


def map_docs(spark: SparkSession, root: str) -> DataFrame:
    """One document in, one out, through a Python function; the result keeps the source key."""
    return map_documents(sale_docs(spark, root), count_first_locale_images, S.REPLICA_DOC)
