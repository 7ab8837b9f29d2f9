"""Merging a change set into a target collection by ``_id``.

Every merge is one full outer join on ``_id`` (both sides hashed on the key,
each read once), so the cost is one shuffle of target and changes.  Keys are
unique on both sides after change resolution, so the join itself cannot skew.
Repeated keys in a change set are resolved first with an aggregation on the
key (``min_by`` / ``max_by``), which combines map-side.

Where both sides are large and the result needn't be bucketed, compare their ids
first (:func:`compare_keys`): documents that only one side has then stay where
they are.

Each merge returns ``(result, rejected)``: the target rows afterwards and the
changes that were not applied, with a reason.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docshift.schema import conform_frame
from docshift.session import run_folder

KEY = "_id"
REASON_EXISTS = "exists"
REASON_MISSING = "missing"
REASON_REPEATED = "repeated"


def _resolve(changes: DataFrame, order: list[str] | None, keep: str, unique: bool = False) -> DataFrame:
    """One change per key: the first or the last in ``order``.

    Without an order, keys declared ``unique`` are left alone; otherwise
    repeated keys are resolved deterministically by comparing whole rows, so
    the result still holds one row per key.
    """
    if not order and unique:
        return changes
    cols = [c for c in changes.columns]
    packed = F.struct(*[F.col(f"`{c}`") for c in cols])
    rank = F.struct(*[F.col(c) for c in order]) if order else packed
    pick = F.max_by if keep == "last" else F.min_by
    return changes.groupBy(KEY).agg(pick(packed, rank).alias("_c")).select(*[F.col(f"_c.`{c}`").alias(c) for c in cols])


def _tagged(df: DataFrame, flag: str) -> DataFrame:
    return df.select(F.col(KEY), F.struct(*[F.col(f"`{c}`") for c in df.columns if c != KEY]).alias(flag))


def _outer(target: DataFrame, changes: DataFrame) -> DataFrame:
    return _tagged(target, "_t").join(_tagged(changes, "_c"), KEY, "full_outer")


@dataclass
class Keys:
    """The ids of a target and its changes by who has them: ``target``, ``changes`` or ``both``."""

    spark: SparkSession
    folder: str
    counts: dict[str, int]
    unique: bool  # no id is changed twice

    def having(self, side: str) -> DataFrame:
        """The ids of ``side``, read from its own folder, so that the planner knows how short the list is."""
        if not self.counts[side]:
            return self.spark.createDataFrame([], f"{KEY} string")
        return self.spark.read.schema(f"{KEY} string").parquet(f"{self.folder}/side={side}")

    def only(self, docs: DataFrame, side: str) -> DataFrame:
        """Those documents of the target or the changes, ``side``, that the other lacks; joined to the shorter list of ids."""
        if not self.counts[side] or not self.counts["both"]:
            return docs.where(F.lit(self.counts[side] > 0))
        if self.counts[side] > self.counts["both"]:
            return docs.join(self.having("both"), KEY, "left_anti")
        ids = self.having(side).withColumnRenamed(KEY, "_own")
        return docs.join(ids, F.col(KEY).eqNullSafe(F.col("_own")), "left_semi")


def compare_keys(target: DataFrame, changes: DataFrame) -> Keys:
    """Find which ids ``target`` and ``changes`` share, without moving their documents."""
    spark, folder = target.sparkSession, run_folder(target.sparkSession, "keys")
    changed = changes.groupBy(KEY).agg(F.count(F.lit(1)).alias("times"))
    both = changed.join(target.select(KEY, F.lit(True).alias("held")), KEY, "full_outer")
    side = F.when(F.col("times").isNull(), "target").when(F.col("held").isNull(), "changes").otherwise("both")
    both.select(KEY, "times", side.alias("side")).write.partitionBy("side").parquet(folder)
    ids = spark.read.schema(f"{KEY} string, times long, side string").parquet(folder)
    found = {r["side"]: r for r in ids.groupBy("side").agg(F.count(F.lit(1)).alias("n"), F.max("times").alias("times")).collect()}
    counts = {name: found[name]["n"] if name in found else 0 for name in ("target", "changes", "both")}
    return Keys(spark, folder, counts, all((r["times"] or 1) == 1 for r in found.values()))


def _reject_rows(joined: DataFrame, cond, reason: str) -> DataFrame:
    return joined.where(cond).select(F.col(KEY), F.lit(reason).alias("reason"))


def upsert(target: DataFrame, changes: DataFrame, order: list[str] | None = None, unique: bool = False, keys: Keys | None = None):
    """Insert new ids and wholly replace existing ones; other target rows stay.

    ``changes`` is conformed to the target's schema by name, so fields it
    lacks become NULL in replaced rows.  With ``order``, repeated change keys
    keep the last row in that order; ``unique=True`` declares the change keys
    unique and skips resolution.  Nothing is rejected.
    """
    schema: T.StructType = target.schema
    changes = conform_frame(_resolve(changes, order, "last", unique), schema)
    if keys:
        none = keys.having("both").where(F.lit(False)).select(KEY, F.lit(None).cast("string").alias("reason"))
        return keys.only(target, "target").unionByName(changes), none
    joined = _outer(target, changes)
    cols = [c for c in schema.fieldNames() if c != KEY]
    out = joined.select(
        F.col(KEY),
        *[F.when(F.col("_c").isNotNull(), F.col(f"_c.`{c}`")).otherwise(F.col(f"_t.`{c}`")).alias(c) for c in cols],
    )
    rejected = joined.where(F.lit(False)).select(F.col(KEY), F.lit(None).cast("string").alias("reason"))
    return out, rejected


def create(target: DataFrame, changes: DataFrame, order: list[str] | None = None, unique: bool = False, keys: Keys | None = None):
    """Insert only ids the target lacks; a change for an existing id is rejected ('exists').

    Repeated change keys keep the first row in ``order`` (see :func:`upsert`).
    """
    schema: T.StructType = target.schema
    changes = conform_frame(_resolve(changes, order, "first", unique), schema)
    if keys:
        return target.unionByName(keys.only(changes, "changes")), keys.having("both").select(KEY, F.lit(REASON_EXISTS).alias("reason"))
    joined = _outer(target, changes)
    cols = [c for c in schema.fieldNames() if c != KEY]
    out = joined.select(
        F.col(KEY),
        *[F.when(F.col("_t").isNotNull(), F.col(f"_t.`{c}`")).otherwise(F.col(f"_c.`{c}`")).alias(c) for c in cols],
    )
    rejected = _reject_rows(joined, F.col("_t").isNotNull() & F.col("_c").isNotNull(), REASON_EXISTS)
    return out, rejected


def merge_value(target: Column, patch: Column, dtype: T.DataType) -> Column:
    """``target`` patched by ``patch``: objects merge field by field at every depth, other non-NULL values replace."""
    if not isinstance(dtype, T.StructType):
        return F.coalesce(patch, target)
    fields = [merge_value(target[f.name], patch[f.name], f.dataType).alias(f.name) for f in dtype.fields]
    return F.when(patch.isNull(), target).when(target.isNull(), patch).otherwise(F.struct(*fields))


def _latest_leaves(col: Column, dtype: T.DataType, order: Column, name: str, aggregates: dict) -> Callable[[], Column]:
    """Collect in ``aggregates`` the last non-NULL value of every leaf; return what builds ``col`` anew from them."""
    if not isinstance(dtype, T.StructType):
        aggregates[name] = F.max_by(col, F.when(col.isNotNull(), order))
        return lambda: F.col(f"`{name}`")
    aggregates[name] = F.max(col.isNotNull())
    inner = [(f.name, _latest_leaves(col[f.name], f.dataType, order, f"{name}.{f.name}", aggregates)) for f in dtype.fields]
    return lambda: F.when(F.col(f"`{name}`"), F.struct(*[build().alias(field) for field, build in inner]))


def merge_patches(patches: DataFrame, order: list[str]) -> DataFrame:
    """One patch per id that has the effect of all its patches applied one after another in ``order``.

    What decides is the last non-NULL value of every leaf, so patches are combined before the shuffle.
    """
    rank, aggregates = F.struct(*[F.col(c) for c in order]), {}
    fields = [f for f in patches.schema.fields if f.name != KEY and f.name not in order]
    built = [(f.name, _latest_leaves(F.col(f"`{f.name}`"), f.dataType, rank, f.name, aggregates)) for f in fields]
    merged = patches.groupBy(KEY).agg(*[value.alias(name) for name, value in aggregates.items()])
    return merged.select(KEY, *[build().alias(name) for name, build in built])


def update(
    target: DataFrame, patches: DataFrame, unique: bool = False, order: list[str] | None = None, keys: Keys | None = None
):
    """Patch existing ids: a non-NULL patch value wins, NULL keeps the target's.

    Objects merge field by field at every depth; arrays and scalars are
    replaced whole.  Patches for ids the target lacks are rejected
    ('missing') and nothing is inserted, so the key set of the target does
    not change.  Patches repeating an id are applied one after another in
    ``order`` (columns that are not part of the patch); without one they are
    all rejected ('repeated'), as their order would be arbitrary.  Pass
    ``unique=True`` when the patch keys are known to be unique to skip that
    check.
    """
    schema: T.StructType = target.schema
    if order:
        patches, unique = merge_patches(patches, order), True
    patch_cols = set(patches.columns)
    repeated_rejects = None
    if not unique:
        repeats = patches.groupBy(KEY).count().where(F.col("count") > 1).select(KEY)
        repeated_rejects = patches.join(repeats, KEY, "left_semi").select(F.col(KEY), F.lit(REASON_REPEATED).alias("reason"))
        patches = patches.join(repeats, KEY, "left_anti")
    patches = conform_frame(patches, schema)
    joined = _outer(target, patches)
    cols = [c for c in schema.fieldNames() if c != KEY]

    def merged(c: str):
        if c not in patch_cols:
            return F.col(f"_t.`{c}`")
        return merge_value(F.col(f"_t.`{c}`"), F.col(f"_c.`{c}`"), schema[c].dataType)

    out = joined.where(F.col("_t").isNotNull()).select(F.col(KEY), *[merged(c).alias(c) for c in cols])
    if keys and unique:
        rejected = keys.having("changes").select(KEY, F.lit(REASON_MISSING).alias("reason"))
    else:
        rejected = _reject_rows(joined, F.col("_t").isNull(), REASON_MISSING)
    if repeated_rejects is not None:
        rejected = rejected.unionByName(repeated_rejects)
    return out, rejected


def compare_rows(left: DataFrame, right: DataFrame, columns: list[str]) -> DataFrame:
    """Per key, whether it is only left, only right, or present in both with equal ``columns``.

    Equality is NULL-safe and arrays compare element by element in order.
    Returns ``_id``, ``in_left``, ``in_right``, ``equal``.
    """
    lt = left.select(F.col(KEY), F.struct(*[F.col(c) for c in columns]).alias("_l"))
    rt = right.select(F.col(KEY), F.struct(*[F.col(c) for c in columns]).alias("_r"))
    j = lt.join(rt, KEY, "full_outer")
    return j.select(
        KEY,
        F.col("_l").isNotNull().alias("in_left"),
        F.col("_r").isNotNull().alias("in_right"),
        F.col("_l").eqNullSafe(F.col("_r")).alias("equal"),
    )
