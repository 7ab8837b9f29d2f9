"""Folding a change feed into a collection, and feed diagnostics.

Applying bulk actions in event order per document looks sequential, but its
result is fixed by a handful of extremes per document, all associative:

* the earliest ``index`` or ``create`` (it makes an absent document exist),
* the latest ``index`` (it replaces the whole document),
* for each field, the latest ``update`` that names it.

A ``create`` only takes effect when it is the earliest of those and the
document was absent; an ``update`` only when the document exists at its point
in the order.  So the fold is one ``groupBy(_id)`` with ``min_by`` /
``max_by`` (partially aggregated before the shuffle, which keeps a document
that receives a large share of the feed from landing whole in one task),
followed by one join with the collection.  The same aggregation runs
unchanged as a stateful streaming aggregation, and because exact copies of a
change give the same extremes, redelivered rows cannot change the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docshift import schema as S
from docshift.schema import conform
from docshift.session import materialize
from docshift.sources.feed import ACTIONS, BODY_FIELDS, normal_action

REASON_EXISTS = "exists"
REASON_MISSING = "missing"


def order_key() -> Column:
    """Position of a change in a document's history: event time, then change id."""
    return F.struct(F.col("event_ts").alias("ts"), F.col("change_id").alias("cid"))


def change_extremes(valid: DataFrame) -> DataFrame:
    """Per ``_id``, the extremes of its valid changes that decide the folded document."""
    k = order_key()
    doc = F.struct(*[F.col(f) for f in BODY_FIELDS])
    is_reset = F.col("action").isin("index", "create")
    aggs = [
        F.min_by(F.struct(k.alias("k"), F.col("action").alias("action"), doc.alias("doc")), F.when(is_reset, k)).alias(
            "first_mat"
        ),
        F.max_by(F.struct(k.alias("k"), doc.alias("doc")), F.when(F.col("action") == "index", k)).alias("last_index"),
    ]
    for f in BODY_FIELDS:
        named = (F.col("action") == "update") & F.col(f"has_{f}")
        aggs.append(F.max_by(F.struct(k.alias("k"), F.col(f).alias("v")), F.when(named, k)).alias(f"upd_{f}"))
    return valid.groupBy("_id").agg(*aggs)


def fold_into(base: DataFrame, extremes: DataFrame, target_schema=S.REPLICA_DOC) -> DataFrame:
    """The collection after applying the changes summarised by :func:`change_extremes`.

    ``base`` is the collection before any of the changes.  Documents without
    changes are returned unchanged.
    """
    fields = [f for f in target_schema.fieldNames() if f != "_id"]
    types = {f.name: f.dataType for f in target_schema.fields}
    body_types = {f.name: f.dataType for f in S.SALE_BODY.fields}
    b = base.select("_id", F.struct(*[F.col(f) for f in fields]).alias("_b"))
    j = b.join(extremes, "_id", "full_outer")

    base_exists = F.col("_b").isNotNull()
    mat = F.col("first_mat")
    last = F.col("last_index")
    mat_k = mat["k"]
    take_last = last.isNotNull() & (mat.isNull() | (last["k"] > mat_k))
    reset_k = F.when(base_exists, last["k"]).when(take_last, last["k"]).otherwise(mat_k)
    reset_doc = F.when(base_exists, last["doc"]).when(take_last, last["doc"]).otherwise(mat["doc"])
    exists_after = base_exists | mat.isNotNull()

    out = []
    for f in fields:
        if f in body_types:
            u = F.col(f"upd_{f}")
            effective = u.isNotNull() & (base_exists | (mat.isNotNull() & (u["k"] > mat_k)))
            from_update = conform(u["v"], body_types[f], types[f])
            from_reset = conform(reset_doc[f], body_types[f], types[f])
            value = (
                F.when(effective & (reset_k.isNull() | (u["k"] > reset_k)), from_update)
                .when(reset_k.isNotNull(), from_reset)
                .otherwise(F.col(f"_b.{f}"))
            )
        else:
            value = F.when(reset_k.isNotNull(), F.lit(None).cast(types[f])).otherwise(F.col(f"_b.{f}"))
        out.append(value.alias(f))
    return j.where(exists_after).select("_id", *out)


def _with_first_reset(base: DataFrame, valid: DataFrame, rows: DataFrame) -> DataFrame:
    """``rows`` of changes, with ``mat_k``, the first of all changes that make their document exist, and ``base_exists``.

    What decides is one narrow row per changed document.  These rows are
    written first, so both sides of the join are shuffled for it and adaptive
    execution can split a document with a large share of the changes.
    """
    k = order_key()
    resets = F.when(F.col("action").isin("index", "create"), k)
    info = (
        valid.groupBy("_id").agg(F.min(resets).alias("mat_k"))
        .join(base.select("_id", F.lit(True).alias("base_exists")), "_id", "left")
        .select("_id", "mat_k", F.coalesce("base_exists", F.lit(False)).alias("base_exists"))
    )
    return rows.join(materialize(info, "first_resets"), "_id")


def conditional_rejects(base: DataFrame, valid: DataFrame) -> DataFrame:
    """Valid changes that do not apply: a create for an existing document, an update for an absent one."""
    conditional = valid.where(F.col("action").isin("create", "update"))
    j = _with_first_reset(base, valid, conditional.select("change_id", "_id", "action", "event_ts", order_key().alias("k")))
    create_rejected = (F.col("action") == "create") & (F.col("base_exists") | (F.col("k") != F.col("mat_k")))
    update_rejected = (F.col("action") == "update") & ~F.col("base_exists") & (
        F.col("mat_k").isNull() | (F.col("k") < F.col("mat_k"))
    )
    reason = F.when(create_rejected, F.lit(REASON_EXISTS)).when(update_rejected, F.lit(REASON_MISSING))
    return j.select("change_id", "_id", "action", "event_ts", reason.alias("reason")).where(F.col("reason").isNotNull())


def apply_changes(base: DataFrame, valid: DataFrame, target_schema=S.REPLICA_DOC):
    """Return ``(collection_after, rejected)`` for valid typed changes applied to ``base``."""
    return fold_into(base, change_extremes(valid), target_schema), conditional_rejects(base, valid)


def not_in_snapshot(snapshot: DataFrame, valid: DataFrame) -> DataFrame:
    """The changes that ``snapshot`` doesn't hold yet: later than their document's ``updated_at``.

    Every change counts for a document that the snapshot lacks or that has no ``updated_at``.
    """
    cut_off = snapshot.select("_id", F.col("updated_at").alias("_seen"))
    later = F.col("_seen").isNull() | (F.col("event_ts") > F.col("_seen"))
    return valid.join(cut_off, "_id", "left").where(later).drop("_seen")


def document_versions(base: DataFrame, valid: DataFrame, target_schema=S.REPLICA_DOC, width_s: int = 86_400) -> DataFrame:
    """Every version of every document: ``base`` as version 0, and one more for each change that takes effect.

    Columns: the document, ``version``, ``change_id`` of the change that made it, and the period in which it was
    valid.  A field has the value that the last change naming it gave it.  That is looked up within stretches of
    ``width_s`` seconds and, from what earlier stretches end with, across them, so a document with a large share
    of all changes is spread over many tasks.
    """
    fields = [f for f in target_schema.fields if f.name != "_id"]
    body = {f.name: f.dataType for f in S.SALE_BODY.fields}
    changes = _with_first_reset(base, valid, valid.withColumn("k", order_key()))
    exists = F.col("base_exists") | (F.col("k") > F.col("mat_k"))
    effective = F.when(F.col("action") == "index", True).when(F.col("action") == "create", ~F.col("base_exists") & (F.col("k") == F.col("mat_k"))).otherwise(exists)

    def given(f) -> Column:
        """The value that a change gives to a field, in a struct; NULL where it leaves the field alone."""
        if f.name not in body:
            return F.when(F.col("action") != "update", F.struct(F.lit(None).cast(f.dataType).alias("v")))
        value = F.struct(conform(F.col(f.name), body[f.name], f.dataType).alias("v"))
        return F.when((F.col("action") != "update") | F.col(f"has_{f.name}"), value)

    made = changes.where(F.coalesce(effective, F.lit(False))).select("_id", "event_ts", "change_id", "base_exists", *[given(f).alias(f.name) for f in fields])
    first = base.select("_id", F.lit(None).cast("timestamp").alias("event_ts"), F.lit(None).cast("long").alias("change_id"), F.lit(True).alias("base_exists"),
                        *[F.struct(F.col(f.name).alias("v")).alias(f.name) for f in fields])
    stretch = F.coalesce(F.floor(F.unix_seconds("event_ts") / width_s), F.lit(-(1 << 40))).alias("stretch")
    rows = materialize(first.unionByName(made).select("*", stretch), "versions")

    order = Window.partitionBy("_id", "stretch").orderBy(F.asc_nulls_first("event_ts"), F.asc_nulls_first("change_id"))
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    within = rows.select("_id", "stretch", "event_ts", "change_id", "base_exists", F.row_number().over(order).alias("n"), F.lead("event_ts").over(order).alias("next"),
                         *[F.last(f.name, ignorenulls=True).over(so_far).alias(f.name) for f in fields])
    ends = rows.groupBy("_id", "stretch").agg(F.count("*").alias("n_all"), F.min("event_ts").alias("start"), *[
        F.max_by(f.name, F.when(F.col(f.name).isNotNull(), F.struct("event_ts", "change_id"))).alias(f.name) for f in fields
    ])
    by_time = Window.partitionBy("_id").orderBy("stretch")
    earlier = by_time.rowsBetween(Window.unboundedPreceding, -1)
    ends = ends.select("_id", "stretch", F.coalesce(F.sum("n_all").over(earlier), F.lit(0)).alias("n_before"), F.lead("start").over(by_time).alias("next_start"),
                       *[F.last(f.name, ignorenulls=True).over(earlier).alias(f"before_{f.name}") for f in fields])
    version = F.col("n") + F.col("n_before") - F.col("base_exists").cast("int")
    return within.join(ends, ["_id", "stretch"]).select(
        "_id", version.cast("long").alias("version"), "change_id", F.col("event_ts").alias("valid_from"), F.coalesce("next", "next_start").alias("valid_to"),
        *[F.coalesce(f.name, f"before_{f.name}")["v"].alias(f.name) for f in fields],
    )


def latest_valid_change(feed: DataFrame) -> DataFrame:
    """Per document, the latest change with a supported action and an event time.

    Redelivered copies count once; ties on event time go to the greater
    change id.  ``n_changes`` counts the document's valid distinct changes.
    """
    rows = feed.dropDuplicates(["change_id"]).withColumn("action", normal_action(F.col("action")))
    valid = rows.where(F.col("action").isin(*ACTIONS) & F.col("event_ts").isNotNull())
    latest = F.max_by(F.struct("change_id", "action", "event_ts"), order_key())
    return valid.groupBy("_id").agg(latest.alias("_l"), F.count(F.lit(1)).alias("n_changes")).select(
        "_id", "_l.change_id", "_l.action", "_l.event_ts", "n_changes"
    )


def redelivered(feed: DataFrame) -> DataFrame:
    """Change ids delivered more than once, with the number of copies."""
    return (
        feed.groupBy("change_id")
        .agg(F.first("_id").alias("_id"), F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def changes_per_doc(feed: DataFrame) -> DataFrame:
    """Distinct change ids per document, every action included."""
    return feed.dropDuplicates(["change_id"]).groupBy("_id").agg(F.count(F.lit(1)).alias("changes"))


def top_changed(feed: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents with most changes; ties go to the smaller ``_id``.  ``rank`` is 1-based."""
    top = changes_per_doc(feed).orderBy(F.col("changes").desc(), F.col("_id").asc()).limit(k)
    w = Window.orderBy(F.col("changes").desc(), F.col("_id").asc())
    return top.withColumn("rank", F.row_number().over(w).cast("int"))


def max_of_earlier(
    df: DataFrame, key: str, order: list[str], value: str, bucket: Column, out: str = "max_earlier"
) -> DataFrame:
    """Add, per row, the greatest ``value`` among rows of the same ``key`` that come earlier in ``order``.

    ``bucket`` must not decrease along ``order`` (an hour of the arrival time,
    say).  Rows are windowed per (key, bucket) only, and the maxima of earlier
    buckets come from a per-bucket aggregate, so one key with a very large
    share of the rows is still spread over many tasks.
    """
    rows = df.withColumn("_bucket", bucket)
    w_in = Window.partitionBy(key, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    within = rows.withColumn("_in", F.max(value).over(w_in))
    per_bucket = rows.groupBy(key, "_bucket").agg(F.max(value).alias("_bmax"))
    w_b = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = per_bucket.withColumn("_before", F.max("_bmax").over(w_b)).select(key, "_bucket", "_before")
    joined = within.join(before, [key, "_bucket"])
    best = F.greatest(F.col("_in"), F.col("_before"))
    return joined.withColumn(out, best).drop("_in", "_before", "_bucket")


def out_of_order(feed: DataFrame, bucket_width: str = "1 hour") -> DataFrame:
    """Changes that arrive after a change of the same document with a strictly later event time."""
    rows = feed.dropDuplicates(["change_id"]).where(F.col("event_ts").isNotNull())
    bucket = F.window(F.col("ingest_ts"), bucket_width)["start"]
    marked = max_of_earlier(rows, "_id", ["ingest_ts", "change_id"], "event_ts", bucket, "max_earlier_event_ts")
    return marked.where(F.col("max_earlier_event_ts") > F.col("event_ts")).select(
        "change_id", "_id", "event_ts", "ingest_ts", "max_earlier_event_ts"
    )
