"""The market split: one document per market entry, re-keyed with a per-market id offset.

Each sale document becomes one child per market entry (entries of the
skipped market excepted).  A child's id is the parent id plus its market's
offset; children without an id are rejected with a reason; when several
children get the same id the one with the greatest (parent ``_id``, position)
is written.  The run writes into an empty target and reconciles its counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docshift import schema as S
from docshift.operators import split as X
from docshift.operators.mapping_udf import register_split, split_by_market
from docshift.operators.ranking import page_of, with_global_rank
from docshift.operators.sketches import approx_distinct
from docshift.operators.writers import update
from docshift.plans.common import attach, run_database, sale_docs
from docshift.session import materialize, run_folder, spread
from docshift.sources.store import Collection
from docshift.sources.tables import read_table


def fan_out_rekey(spark: SparkSession, root: str) -> DataFrame:
    """Every child of the split with its new id; colliding and NULL ids all appear."""
    children = X.market_children(sale_docs(spark, root))
    return children.select("parent_id", "pos", "bu", "new_id", "old_id")


def write_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Children that cannot be written (no new id), with the reason."""
    return X.reject_reasons(X.market_children(sale_docs(spark, root)))


def skip_empty(spark: SparkSession, root: str) -> DataFrame:
    """Parents that yield no child and are therefore skipped by the split."""
    return X.empty_parents(sale_docs(spark, root)).select("_id")


def keep_empty_split(spark: SparkSession, root: str) -> DataFrame:
    """The split with the keep-empty flag: an empty parent adds one empty row under its own id."""
    docs = sale_docs(spark, root)
    children = X.market_children(docs).select(
        "parent_id",
        "pos",
        "bu",
        "old_id",
        F.col("new_id").alias("id"),
        F.col("new_id").cast("string").alias("_id"),
    )
    empties = X.empty_parents(docs).select(
        F.col("_id").alias("parent_id"),
        F.lit(None).cast("int").alias("pos"),
        F.lit(None).cast("string").alias("bu"),
        F.lit(None).cast("long").alias("old_id"),
        F.lit(None).cast("long").alias("id"),
        F.col("_id"),
    )
    return children.unionByName(empties)


def split_key_collisions(spark: SparkSession, root: str) -> DataFrame:
    """New ids that two or more children would receive."""
    children = X.market_children(sale_docs(spark, root)).where(F.col("new_id").isNotNull())
    return (
        children.groupBy("new_id")
        .agg(F.count(F.lit(1)).alias("n_children"), F.count_distinct("parent_id").alias("n_parents"))
        .where(F.col("n_children") >= 2)
    )


def approx_distinct_split_ids(spark: SparkSession, root: str) -> DataFrame:
    """Children with a new id (exact) and an estimate of their distinct new ids (HLL sketch)."""
    children = X.market_children(sale_docs(spark, root)).where(F.col("new_id").isNotNull())
    return children.agg(F.count(F.lit(1)).alias("children"), approx_distinct("new_id", 16).alias("distinct_est"))


def split_counts(docs: DataFrame) -> DataFrame:
    """One row of counts reconciling a split with upsert into an empty target.

    matched = kept + skipped and emitted = rejected + superseded + written.
    Per-parent counts are taken inside each row; only the count of distinct
    new ids needs a shuffle, and both parts are single rows combined by a
    union and one more aggregate.
    """
    kids = F.filter(F.col("bus"), lambda b: X.is_split_child(b))
    offsets = X.offset_map(X.MARKET_OFFSETS)
    no_id = F.size(F.filter(kids, lambda b: F.col("id").isNull() | offsets[b["bu"]].isNull()))
    per_parent = docs.select(F.coalesce(F.size(kids), F.lit(0)).alias("c"), F.coalesce(no_id, F.lit(0)).alias("r"))
    parents = per_parent.agg(
        F.count(F.lit(1)).alias("matched"),
        F.count_if(F.col("c") > 0).alias("kept"),
        F.sum("c").cast("long").alias("emitted"),
        F.sum("r").cast("long").alias("rejected"),
        F.lit(None).cast("long").alias("written"),
    )
    ids = X.market_children(docs).where(F.col("new_id").isNotNull())
    written = ids.agg(
        *[F.lit(None).cast("long").alias(c) for c in ["matched", "kept", "emitted", "rejected"]],
        F.count_distinct("new_id").alias("written"),
    )
    both = parents.unionByName(written).agg(*[F.max(c).alias(c) for c in ["matched", "kept", "emitted", "rejected", "written"]])
    return both.select(
        "matched",
        "kept",
        (F.col("matched") - F.col("kept")).alias("skipped"),
        F.coalesce("emitted", F.lit(0)).alias("emitted"),
        F.coalesce("rejected", F.lit(0)).alias("rejected"),
        (F.coalesce("emitted", F.lit(0)) - F.coalesce("rejected", F.lit(0)) - F.col("written")).alias("superseded"),
        "written",
    )


def migration_counts(spark: SparkSession, root: str) -> DataFrame:
    """Counts that reconcile one run of the market split into an empty target."""
    return split_counts(sale_docs(spark, root))


def run_split(docs: DataFrame, target: Collection):
    """Split ``docs`` into ``target`` (created if absent) by new ``_id``; return the rejected children.

    An empty target is written directly; a non-empty one gets an upsert.
    """
    from docshift.operators.writers import upsert

    spark = docs.sparkSession
    created = target.create(S.SPLIT_DOC)
    children = X.market_children(docs)
    winners = X.split_winners(children)
    if created:
        target.commit(winners)
    else:
        merged, _ = upsert(target.read(), winners, unique=True)
        target.commit(merged)
    return X.reject_reasons(children)


def bu_split_migration(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Split every sale document by market into a new target collection and read it back.

    The rejected children and the counts of the run are stored beside it.
    """
    db = run_database(spark)
    coll = Collection(spark, target or f"{db}.sale_by_market")
    docs = sale_docs(spark, root)
    rejected = run_split(docs, coll)
    rejected.write.format("parquet").saveAsTable(f"{db}.sale_by_market_rejects")
    split_counts(docs).write.format("parquet").saveAsTable(f"{db}.sale_by_market_counts")
    return coll.read()


def page_counts(spark: SparkSession, root: str, page_size: int = 500) -> DataFrame:
    """Per page of ``page_size`` documents in ``_id`` order: documents, children, rejected children."""
    docs = sale_docs(spark, root)
    kids = F.filter(F.col("bus"), lambda b: X.is_split_child(b))
    offsets = X.offset_map(X.MARKET_OFFSETS)
    no_id = F.filter(kids, lambda b: F.col("id").isNull() | offsets[b["bu"]].isNull())
    per_doc = docs.select("_id", F.coalesce(F.size(kids), F.lit(0)).alias("c"), F.coalesce(F.size(no_id), F.lit(0)).alias("r"))
    ranked = with_global_rank(per_doc, "_id")
    return ranked.groupBy(page_of("rank", page_size).alias("page")).agg(
        F.count(F.lit(1)).alias("docs"), F.sum("c").cast("long").alias("children"), F.sum("r").cast("long").alias("rejected")
    )


def split_docs(spark: SparkSession, root: str) -> DataFrame:
    """The generic one-to-many split, run with the market splitter: children keyed by ``_id`` else ``id``."""
    return X.split_docs(sale_docs(spark, root), X.market_split_function())


def split_in_sql(spark: SparkSession, root: str) -> DataFrame:
    """The market split by a Python table function in a lateral join, for splits that are kept as SQL scripts.

    Each child comes with the time its sale was last changed, which the split itself drops.
    """
    docs = sale_docs(spark, root)
    children = X.split_docs(docs, X.market_split_function()).schema
    register_split(spark, "split_by_market", split_by_market, type(children)(children.fields[2:]))
    return spark.sql("SELECT c.*, s.updated_at FROM {sales} s, LATERAL split_by_market(struct(s._id, s.id, s.bus)) c", sales=spread(docs))


def reconcile_split(docs: DataFrame, target: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Compare a split target with what its parents would give now: ``(counts per parent, target rows without a parent)``.

    Counts of a parent's children: ``emitted = rejected + superseded + missing + same + differs``.  ``leftover``
    counts target rows that no child would be written to any more, by the parent that their id points to.
    """
    children = X.market_children(docs)
    emitted = children.groupBy("parent_id").agg(
        F.count(F.lit(1)).alias("emitted"), F.count_if(F.col("new_id").isNull()).alias("rejected")
    )
    written = X.child_document(children.where(F.col("new_id").isNotNull()))
    winners = X.resolve_by_key(written, "id", ["parent_id", "pos"], ["_id", "id", "bus", "parent_id"])
    held = target.select("_id", F.struct("id", "bus").alias("held"))
    both = winners.select("_id", "parent_id", F.struct("id", "bus").alias("child")).join(held, "_id", "full_outer")

    own = F.expr("try_cast(_id AS BIGINT)") - X.offset_map(X.MARKET_OFFSETS)[F.col("held.bus.bu")]
    state = (
        F.when(F.col("parent_id").isNull(), "leftover").when(F.col("held").isNull(), "missing")
        .when(F.col("child").eqNullSafe(F.col("held")), "same").otherwise("differs")
    )
    found = materialize(both.select("_id", "parent_id", own.alias("own"), state.alias("state")), "split_states")
    count = lambda name: F.count_if(F.col("state") == name).alias(name)
    by_parent = found.where("state != 'leftover'").groupBy("parent_id").agg(count("missing"), count("same"), count("differs"))
    leftover = found.where("state = 'leftover'").groupBy(F.col("own").alias("id")).agg(count("leftover"))
    # a parent is found by its id, which only one document has
    counts = (
        docs.select(F.col("_id").alias("parent_id"), "id").join(emitted, "parent_id", "left")
        .join(by_parent, "parent_id", "left").join(leftover, "id", "left")
        .na.fill(0, ["emitted", "rejected", "missing", "same", "differs", "leftover"])
    )
    superseded = F.col("emitted") - F.col("rejected") - F.col("missing") - F.col("same") - F.col("differs")
    known = docs.select(F.col("id").alias("own")).where("own IS NOT NULL")
    orphans = found.where("state = 'leftover'").join(known, "own", "left_anti").select("_id")
    return counts.select(
        "parent_id", "emitted", "rejected", superseded.alias("superseded"), "missing", "same", "differs", "leftover"
    ), orphans


def split_target_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Per sale document, how the market-split target of earlier runs agrees with it; rows without a parent are stored."""
    counts, orphans = reconcile_split(sale_docs(spark, root), read_table(spark, root, "market_docs"))
    orphans.write.format("parquet").saveAsTable(f"{run_database(spark)}.market_docs_without_parent")
    return counts


def market_edits_merge_back(spark: SparkSession, root: str) -> DataFrame:
    """Bring edits of the market-split documents back into the sale documents, in place.

    ``active`` and ``locales`` of a market entry are taken from its split document.  The collection is switched
    once its next state is complete; split documents that belong to no entry are stored.
    """
    db = run_database(spark)
    coll = attach(spark, db, "sale_docs", root, bucketed=False)
    after, unclaimed = X.merge_children_back(coll.read(), read_table(spark, root, "market_docs"), ["active", "locales"])
    coll.commit(after)
    unclaimed.write.format("parquet").saveAsTable(f"{db}.market_docs_without_entry")
    return coll.read()


def market_partial_update(spark: SparkSession, root: str) -> DataFrame:
    """Refresh the market-split documents that exist from their sales, by partial updates.

    Patches of one document apply in the order of their parents and positions; those without an id, or for a
    document that isn't there, are stored with a reason.
    """
    db = run_database(spark)
    coll = attach(spark, db, "market_docs", root)
    children = X.market_children(sale_docs(spark, root))
    patches = X.child_document(children.where(F.col("new_id").isNotNull()))
    after, missing = update(coll.read(), patches, order=["parent_id", "pos"])
    coll.commit(after)
    rejected = X.reject_reasons(children).select(F.concat_ws("/", "parent_id", "pos").alias("patch"), "reason")
    rejected.union(missing).write.format("parquet").saveAsTable(f"{db}.market_docs_rejects")
    return coll.read()


def write_bulk_requests(docs: DataFrame, folder: str, size: int = 500) -> None:
    """Write the children of the market split as bulk requests under ``folder``, one file for ``size`` parents.

    Parents with a child are taken in ``_id`` order.  A child takes two lines: the action with its new id, then the
    document.  Children without an id are left out; superseded ones stay, as a later line replaces an earlier one.
    """
    parents = with_global_rank(docs.join(X.empty_parents(docs).select("_id"), "_id", "left_anti"), "_id", "place")
    places = parents.select(F.col("_id").alias("parent_id"), "place")
    children = X.child_document(X.market_children(docs).where(F.col("new_id").isNotNull())).join(places, "parent_id")
    action = F.to_json(F.struct(F.struct("_id").alias("index")))
    lines = F.concat(action, F.lit("\n"), F.to_json(F.struct("id", "bus")))
    requests = children.select(page_of("place", size).alias("request"), "place", "pos", lines.alias("value"))
    ordered = requests.repartition("request").sortWithinPartitions("request", "place", "pos")
    ordered.select("request", "value").write.partitionBy("request").text(folder)


def read_bulk_requests(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of bulk request files: ``request``, ``pos`` in it from 0, ``_id`` and the document."""
    files = spark.read.schema("value string, request long").text(folder, wholetext=True)
    lines = F.split("value", "\n")
    pairs = F.transform(F.sequence(F.lit(0), F.size("lines") - 3, F.lit(2)), lambda i: F.struct(F.get("lines", i).alias("action"), F.get("lines", i + 1).alias("doc")))
    rows = files.select("request", lines.alias("lines")).select("request", F.posexplode(pairs).alias("pos", "pair"))
    document = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in S.SPLIT_DOC.fields if f.name != "_id")
    return rows.select(
        "request", F.col("pos").cast("long").alias("pos"), F.from_json("pair.action", "index struct<_id:string>")["index"]["_id"].alias("_id"),
        F.from_json("pair.doc", document).alias("doc"),
    ).select("request", "pos", "_id", "doc.*")


def bulk_request_export(spark: SparkSession, root: str) -> DataFrame:
    """Export the market split as bulk request files for a document store elsewhere, and read them back."""
    docs, folder = sale_docs(spark, root), run_folder(spark, "bulk_requests")
    write_bulk_requests(docs, folder)
    rejected = X.reject_reasons(X.market_children(docs))
    rejected.write.format("parquet").saveAsTable(f"{run_database(spark)}.bulk_request_rejects")
    return read_bulk_requests(spark, folder)
