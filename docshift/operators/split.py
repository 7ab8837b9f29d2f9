"""Splitting documents into children and resolving their new keys.

A split turns each parent into zero or more children.  Children are produced
with ``posexplode`` (no shuffle); when several children receive the same new
key, one winner is chosen by an aggregation on that key, which combines
partially before the shuffle, so a key shared by very many children is still
reduced map-side instead of being gathered into one task.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docshift.session import materialize

# Id offsets of the market split: a child of market ``bu`` gets the parent id
# plus this offset.  Matching is exact and case-sensitive.
MARKET_OFFSETS: dict[str, int] = {
    "fr": 0,
    "uk": 100000,
    "it": 200000,
    "es": 300000,
    "pl": 400000,
    "ch": 500000,
    "be": 600000,
    "nl": 700000,
    "de": 800000,
}

# Market whose entries the split leaves out.
SKIPPED_MARKET = "br"

REASON_NO_PARENT_ID = "no parent id"
REASON_UNKNOWN_MARKET = "unknown market"


def offset_map(offsets: Mapping[str, int]) -> Column:
    pairs = []
    for market, offset in offsets.items():
        pairs += [F.lit(market), F.lit(offset).cast("long")]
    return F.create_map(*pairs)


def is_split_child(entry: Column, skipped: str = SKIPPED_MARKET) -> Column:
    return ~entry["bu"].eqNullSafe(F.lit(skipped))


def market_children(
    docs: DataFrame, offsets: Mapping[str, int] = MARKET_OFFSETS, skipped: str = SKIPPED_MARKET
) -> DataFrame:
    """One row per market entry that the split turns into a child.

    Columns: ``parent_id`` (parent ``_id``), ``parent_doc_id`` (parent ``id``),
    ``pos`` (0-based position in ``bus``), ``bu``, ``new_id`` (NULL when the
    parent id is NULL or the market has no offset), ``old_id`` and ``entry``.
    Nothing is deduplicated.
    """
    exploded = docs.select(
        F.col("_id").alias("parent_id"),
        F.col("id").alias("parent_doc_id"),
        F.posexplode("bus").alias("pos", "entry"),
    )
    kept = exploded.where(is_split_child(F.col("entry"), skipped))
    offset = offset_map(offsets)[F.col("entry.bu")]
    return kept.select(
        "parent_id",
        "parent_doc_id",
        F.col("pos").cast("int").alias("pos"),
        F.col("entry.bu").alias("bu"),
        F.try_add(F.col("parent_doc_id"), offset).alias("new_id"),
        F.col("entry.id").alias("old_id"),
        "entry",
    )


def child_document(children: DataFrame) -> DataFrame:
    """The written form of each child: ``_id`` and ``id`` from the new id, ``bus`` the re-keyed entry."""
    entry = F.col("entry")
    bus = entry.withField("id", F.col("new_id")).withField("oldId", entry["id"])
    return children.select(
        "parent_id",
        "pos",
        F.col("new_id").cast("string").alias("_id"),
        F.col("new_id").alias("id"),
        bus.alias("bus"),
    )


def reject_reasons(children: DataFrame) -> DataFrame:
    """Children that cannot be written because their new id is NULL, with the reason."""
    reason = F.when(F.col("parent_doc_id").isNull(), F.lit(REASON_NO_PARENT_ID)).otherwise(
        F.lit(REASON_UNKNOWN_MARKET)
    )
    return children.where(F.col("new_id").isNull()).select("parent_id", "pos", "bu", reason.alias("reason"))


def resolve_by_key(rows: DataFrame, key: str, order: list[str], value_cols: list[str]) -> DataFrame:
    """Keep one row per ``key``: the one with the greatest ``order`` tuple.

    ``max_by`` is an aggregate, so rows sharing a key are combined on each
    partition before the shuffle; a hot key never lands whole in one task.
    """
    packed = F.struct(*[F.col(c) for c in value_cols])
    rank = F.struct(*[F.col(c) for c in order])
    return rows.groupBy(key).agg(F.max_by(packed, rank).alias("_winner")).select(
        *[F.col(f"_winner.{c}").alias(c) for c in value_cols]
    )


def split_winners(children: DataFrame) -> DataFrame:
    """Written children of the market split: one per new id, the greatest (parent ``_id``, pos) wins."""
    docs = child_document(children.where(F.col("new_id").isNotNull()))
    won = resolve_by_key(docs, "id", ["parent_id", "pos"], ["_id", "id", "bus", "parent_id", "pos"])
    return won.select("_id", "id", "bus")


def merge_children_back(docs: DataFrame, children: DataFrame, fields: list[str]) -> tuple[DataFrame, DataFrame]:
    """Bring ``fields`` of edited split children back into the market entries they came from.

    A child belongs to an entry if its ``_id`` is the entry's new id and its ``bus.oldId`` the entry's own id.
    Entries keep their place, and those without a child stay as they are.  Returns the documents afterwards and
    the children that belong to no entry.  Children are joined to entries by key and gathered per parent as a
    map from position to values, so ``bus`` itself is neither taken apart nor shuffled.
    """
    entries = market_children(docs).select("parent_id", "pos", F.col("new_id").cast("string").alias("_id"), F.col("old_id").alias("own"))
    edits = children.select("_id", F.col("bus.oldId").alias("own"), F.struct(*[F.col(f"bus.{f}").alias(f) for f in fields]).alias("edit"))
    found = materialize(entries.join(edits, ["_id", "own"]), "merged_back")
    by_parent = found.groupBy("parent_id").agg(F.map_from_entries(F.collect_list(F.struct("pos", "edit"))).alias("_edits"))

    def edited(entry: Column, pos: Column) -> Column:
        edit = F.col("_edits")[pos]
        changed = entry
        for f in fields:
            changed = changed.withField(f, edit[f])
        return F.when(edit.isNull(), entry).otherwise(changed)

    bus = F.when(F.col("_edits").isNull(), F.col("bus")).otherwise(F.transform("bus", edited))
    merged = docs.join(by_parent, docs["_id"] == by_parent["parent_id"], "left")
    after = merged.select(*[bus.alias(c) if c == "bus" else docs[c] for c in docs.columns])
    return after, children.join(found.select("_id").distinct(), "_id", "left_anti")


def empty_parents(docs: DataFrame, skipped: str = SKIPPED_MARKET) -> DataFrame:
    """Parents the split skips: NULL or empty ``bus``, or every entry in the skipped market."""
    has_child = F.exists(F.col("bus"), lambda b: is_split_child(b, skipped))
    return docs.where(~F.coalesce(has_child, F.lit(False)))


def split_docs(docs: DataFrame, splitter: Callable[[DataFrame], Column], key_col: str = "_id") -> DataFrame:
    """Generic one-to-many split: ``splitter`` maps the row to an array of child structs.

    Each child is keyed by its own ``_id`` if set, else by its ``id`` as text;
    the parent itself is not written.  Output columns: ``parent_id``, ``pos``,
    ``_id`` and the child's fields.
    """
    exploded = docs.select(F.col(key_col).alias("parent_id"), F.posexplode(splitter(docs)).alias("pos", "child"))
    child_fields = exploded.schema["child"].dataType.fieldNames()
    key = F.col("child._id") if "_id" in child_fields else F.lit(None).cast("string")
    if "id" in child_fields:
        key = F.coalesce(key, F.col("child.id").cast("string"))
    others = [F.col(f"child.`{f}`").alias(f) for f in child_fields if f != "_id"]
    return exploded.select("parent_id", F.col("pos").cast("int").alias("pos"), key.alias("_id"), *others)


def market_split_function(offsets: Mapping[str, int] = MARKET_OFFSETS, skipped: str = SKIPPED_MARKET):
    """The market split written as a splitter for :func:`split_docs`."""

    def splitter(docs: DataFrame) -> Column:
        m = offset_map(offsets)
        kept = F.filter(F.col("bus"), lambda b: is_split_child(b, skipped))
        return F.transform(
            kept,
            lambda b: F.struct(
                F.try_add(F.col("id"), m[b["bu"]]).alias("id"),
                b.withField("id", F.try_add(F.col("id"), m[b["bu"]])).withField("oldId", b["id"]).alias("bus"),
            ),
        )

    return splitter
