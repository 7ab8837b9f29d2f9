"""Joining documents whose sets of word n-grams overlap, by a blocked sparse matrix product.

The overlap counts of all documents are the product of the document by n-gram incidence matrix with
its own transpose.  Almost all of its cells are zero or far too small, so the product is taken only
over blocks of documents that may reach the similarity: documents that agree on one of many min-hash
keys, and whatever those lead to.  Within a block, overlap counts are exact sums over column blocks.
A pair is dropped as soon as its set sizes and the columns to come can't lift it to the threshold.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docshift.llm.components import connected_components
from docshift.llm.marks import with_mark, without
from docshift.llm.text import chunks, column, mix, shingle_sets
from docshift.llm.units import map_groups
from docshift.session import materialize
from docshift.udf import ship_by_value

ship_by_value(__name__)

# A pair at Jaccard 0.8 shares none of the keys with probability (1 - 0.8**ROWS)**KEYS = 4e-8.
KEYS, ROWS = 56, 6
SLOTS = KEYS * ROWS
BLOCK_ROWS = 1024
BLOCK_SHINGLES = 3_000_000
COLUMNS = 4096
FREQUENT = 32  # a shingle is frequent in a group if one in so many documents of its first block has it

_rng = np.random.default_rng(7)
_BORROW = np.argsort(_rng.random((SLOTS, SLOTS)), axis=0).astype(np.uint16)
_MIX = _rng.integers(0, 1 << 63, (KEYS, ROWS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def min_hash_keys(shingles: np.ndarray) -> np.ndarray:
    """``KEYS`` hashes, each equal for two non-empty sets with probability Jaccard ** ``ROWS``.

    Shingles are dealt to slots and the smallest of each slot is kept.  An empty slot borrows from
    the filled slot that comes first in an order of its own, so small sets work like large ones.
    """
    slot = (shingles % np.uint64(SLOTS)).astype(np.int64)
    least = np.zeros(SLOTS, np.uint64)
    least[slot[::-1]] = shingles[::-1]  # ascending input: the smallest is written last
    filled = np.zeros(SLOTS, bool)
    filled[slot] = True
    if not filled.all():
        have, lack = np.flatnonzero(filled), np.flatnonzero(~filled)
        least[lack] = least[have[np.argmin(_BORROW[np.ix_(have, lack)], axis=0)]]
    return mix((least.reshape(KEYS, ROWS) * _MIX).sum(axis=1))


def _sign(words: int):
    def run(batches):
        for batch in batches:
            n, low, high, keys = [], [], [], []
            for _, _, data, offsets in chunks(column(batch, "text")):
                for found in shingle_sets(data, offsets, words):
                    n.append(len(found))
                    low.append(found.sum(dtype=np.uint64))
                    high.append(mix(found).sum(dtype=np.uint64))
                    keys.append(min_hash_keys(found).view(np.int64) if len(found) else np.zeros(0, np.int64))
            offsets = np.concatenate([[0], np.cumsum([len(k) for k in keys])]).astype(np.int32)
            flat = np.concatenate([*keys, np.zeros(0, np.int64)])
            yield pa.RecordBatch.from_arrays(
                [
                    column(batch, "doc_id"),
                    pa.array(n, pa.int64()),
                    pa.array(np.array(low, np.uint64).view(np.int64)),
                    pa.array(np.array(high, np.uint64).view(np.int64)),
                    pa.ListArray.from_arrays(offsets, pa.array(flat)),
                ],
                ["doc_id", "n_shingles", "low", "high", "keys"],
            )

    return run


def linked_pairs(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Square boolean matrix of the sets that overlap by ``percent`` of their union or more."""
    sizes = np.array([len(s) for s in sets], np.int64)
    small, large = np.minimum.outer(sizes, sizes), np.maximum.outer(sizes, sizes)
    total = small + large
    alive = (100 * small >= percent * large) & (small > 0)
    np.fill_diagonal(alive, False)
    _, cols, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rows = np.repeat(np.arange(len(sets)), sizes)
    shared = uses[cols] > 1
    number = np.cumsum(uses > 1) - 1
    rows, cols = rows[shared], number[cols[shared]]
    order = np.argsort(cols, kind="stable")
    rows, cols = rows[order], cols[order]
    counts = np.zeros((len(sets), len(sets)), np.float32)
    left = np.bincount(rows, minlength=len(sets))
    width = int(number[-1]) + 1 if len(number) else 0
    for start in range(0, width, COLUMNS):
        # still possible: what is counted so far and the columns to come reach the needed overlap
        alive &= (100 + percent) * (counts + np.minimum.outer(left, left)) >= percent * total
        if not alive.any():
            break
        lo, hi = np.searchsorted(cols, [start, start + COLUMNS])
        r, c = rows[lo:hi], cols[lo:hi] - start
        left = left - np.bincount(r, minlength=len(sets))
        used = np.flatnonzero(alive.any(axis=1))
        place = np.full(len(sets), -1)
        place[used] = np.arange(len(used))
        keep = place[r] >= 0
        block = np.zeros((len(used), min(COLUMNS, width - start)), np.float32)
        block[place[r[keep]], c[keep]] = 1
        counts[np.ix_(used, used)] += block @ block.T
    return alive & ((100 + percent) * counts.astype(np.int64) >= percent * total)


def smallest_reached(links: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix, the smallest id that it can reach."""
    label = ids.copy()
    some = np.flatnonzero(links.any(axis=1))
    part = links[np.ix_(some, some)]
    while len(some):
        near = np.where(part, label[some][None, :], np.iinfo(np.int64).max).min(axis=1)
        new = np.minimum(label[some], near)
        if (new == label[some]).all():
            break
        label[some] = new
    return label


def _multiply(words: int, percent: int):
    def run(table: pa.Table):
        ids = table.column("doc_id").to_numpy()
        if len(ids) < 2:
            return
        texts = table.column("text").combine_chunks()
        sets = [s for _, _, data, offsets in chunks(texts) for s in shingle_sets(data, offsets, words)]
        root = smallest_reached(linked_pairs(sets, percent), ids)
        far = root != ids
        yield pa.RecordBatch.from_arrays([pa.array(ids[far]), pa.array(root[far])], ["a", "b"])

    return run


def rarest(found: np.ndarray, frequent: np.ndarray, percent: int) -> np.ndarray:
    """So many of a set's rarest shingles that any set it overlaps by ``percent`` of their union has one among its own.

    The overlap holds at least ``percent`` of each set, so its rarest shingle comes early in both.  ``frequent``
    lists a group's frequent shingles, the rarer first; all others count as rarer still, in the order of their hashes.
    """
    by_hash = np.argsort(frequent)
    at = np.searchsorted(frequent, found, sorter=by_hash)
    place = by_hash[np.minimum(at, len(frequent) - 1)] if len(frequent) else at
    usual = frequent[place] == found if len(frequent) else np.zeros(len(found), bool)
    ordered = np.concatenate([found[~usual], frequent[np.sort(place[usual])]])
    return ordered[: len(found) + percent * len(found) // -100 + 1]


def _shingles(words: int):
    def run(batches):
        for batch in batches:
            groups = column(batch, "component")
            for first, _, data, offsets in chunks(column(batch, "text")):
                for i, found in enumerate(shingle_sets(data, offsets, words), first):
                    yield pa.RecordBatch.from_arrays([pa.repeat(groups[i], len(found)), pa.array(found.view(np.int64))], ["component", "shingle"])

    return run


def _rarest(words: int, percent: int):
    def run(table: pa.Table):
        frequent = np.zeros(0, np.uint64)
        for given in table.column("frequent").drop_null():
            frequent = given.values.to_numpy(zero_copy_only=False).view(np.uint64)
        table = table.filter(table.column("node").is_valid())
        ids, texts = table.column("node").to_numpy(), table.column("text").combine_chunks()
        keys = [rarest(found, frequent, percent) for _, _, data, offsets in chunks(texts) for found in shingle_sets(data, offsets, words)]
        if keys:
            group = pa.repeat(table.column("component")[0], sum(map(len, keys)))
            yield pa.RecordBatch.from_arrays(
                [group, pa.array(np.repeat(ids, [len(k) for k in keys])), pa.array(np.concatenate(keys).view(np.int64))], ["component", "node", "shingle"]
            )

    return run


def group_by_keys(keyed: DataFrame) -> DataFrame:
    """Put nodes together that share a key, directly or through others: ``node, component``, for groups of two or more."""
    shared = materialize(keyed.groupBy("key").agg(F.min("node").alias("first"), F.count("*").alias("n")).where("n > 1"), "keys")
    likely = with_mark(keyed, F.col("key"), shared.select("key")).where("__marked")  # most keys stand alone
    found = connected_components(materialize(likely.join(shared, "key").where("node != first").select("node", "first"), "alike"))
    return found.union(found.select(F.col("component").alias("node"), "component").distinct())


def deal(members: DataFrame) -> DataFrame:
    """Deal the ``members`` (``node, component, n``) of each group to blocks of bounded size."""
    groups = members.groupBy("component").agg(F.count("*").alias("rows"), F.sum("n").alias("size"))
    blocks = F.ceil(F.greatest(F.col("rows") / BLOCK_ROWS, F.col("size") / BLOCK_SHINGLES)).cast("int")
    return materialize(
        members.join(groups.withColumn("blocks", blocks), "component").select(
            "node", "component", "n", "blocks", F.pmod(F.xxhash64("node"), "blocks").cast("int").alias("block")
        ),
        "blocks",
    )


def divide_large_groups(dealt: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Regroup the documents of groups larger than a block by their rarest shingles; returns ``node, component, n``.

    Pages that share a template, but less than ``percent``, have none of these in common and part.  Documents that
    resemble no other drop out.  What is frequent is learnt from a group's first block; a wrong guess costs time
    only, as any order of the shingles that the whole group keeps to gives the same links.
    """
    large = dealt.where("blocks > 1")
    rows = texts.join(large, "node")
    sample = large.where("block = 0").groupBy("component").agg(F.count("*").alias("rows"))
    counts = rows.where("block = 0").mapInArrow(_shingles(words), "component long, shingle long").groupBy("component", "shingle").count()
    usual = counts.join(sample, "component").where(F.col("count") >= F.greatest(F.lit(2), F.col("rows") / FREQUENT))
    frequent = materialize(usual.groupBy("component").agg(F.sort_array(F.collect_list(F.struct("count", "shingle")))["shingle"].alias("frequent")), "frequent")
    per_block = large.select("component", "block").distinct().join(frequent, "component")
    units = rows.select(_unit("component", "block"), "component", "node", "text").unionByName(
        per_block.select(_unit("component", "block"), "component", "frequent"), allowMissingColumns=True
    )
    keys = map_groups(units, "unit", _rarest(words, percent), "component long, node long, shingle long")
    found = group_by_keys(materialize(keys.select("node", F.xxhash64("component", "shingle").alias("key")), "rarest"))
    return found.join(large.select("node", "n"), "node")


def _unit(*parts: str):
    return F.xxhash64(*parts).alias("unit")


def _each(count: str):
    return F.explode(F.sequence(F.lit(0), F.col(count) - 1))


def jaccard_components(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents linked by n-gram similarity: ``doc_id, n_shingles, component_id`` for each row.

    ``docs`` has ``doc_id`` (an integer) and ``text``; other columns are ignored.  A document's set
    holds its distinct ``words``-word shingles over A-Z in lower case, or its whole word sequence if
    that is shorter.  Two documents link when their intersection is ``percent`` per cent of their union
    or more; ``component_id`` is the smallest ``doc_id`` reachable by links.  Null and word-less texts have
    no shingles and link with nothing.  A row without a ``doc_id`` has no component either.  Repeated
    ids give one row each and count as one node.  An empty table gives an empty result.

    Documents with equal sets are compared as one.  A large block group is multiplied in blocks: the
    first with all others, then only what is outside the largest component found so far with the rest,
    so thousands of near copies need no product of all with all.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = materialize(
        docs.mapInArrow(_sign(words), "doc_id long, n_shingles long, low long, high long, keys array<long>"), "signatures"
    )
    same = ["n_shingles", "low", "high"]
    usable = signed.where("n_shingles > 0 AND doc_id IS NOT NULL")
    sets = materialize(usable.groupBy(*same).agg(F.min("doc_id").alias("node")), "sets")

    copies = usable.select("doc_id").join(sets.select(F.col("node").alias("doc_id")), "doc_id", "left_anti").distinct()
    keyed = without(usable, "doc_id", materialize(copies, "copies")).select(F.col("doc_id").alias("node"), F.explode("keys").alias("key"))
    sizes = signed.select(F.col("doc_id").alias("node"), "n_shingles")
    found = group_by_keys(keyed).join(sizes, "node")
    members = materialize(found.groupBy("node", "component").agg(F.max("n_shingles").alias("n")), "members")
    # most documents resemble no other, so only a small part of the text is kept for the products
    marked = with_mark(docs.withColumnRenamed("doc_id", "node"), F.xxhash64("node"), members.select(F.xxhash64("node")))
    texts = materialize(marked.where("__marked").drop("__marked"), "texts")
    dealt = deal(members)
    if not dealt.where("blocks > 1").isEmpty():
        divided = divide_large_groups(dealt, texts, words, percent)
        dealt = deal(materialize(dealt.where("blocks = 1").select("node", "component", "n").unionByName(divided), "members"))

    def multiply(units: DataFrame) -> DataFrame:
        rows = texts.join(units, "node").select("unit", F.col("node").alias("doc_id"), "text")
        return materialize(map_groups(rows, "unit", _multiply(words, percent), "a long, b long"), "links")

    first = dealt.where("block > 0 OR blocks = 1").select("node", _unit("component", "block")).union(
        dealt.where("block = 0 AND blocks > 1")
        .select("node", "component", F.explode(F.sequence(F.lit(1), F.col("blocks") - 1)).alias("other"))
        .select("node", _unit("component", "other"))
    )
    links = multiply(first)

    large = dealt.where("blocks > 1")
    if not large.isEmpty():
        so_far = connected_components(links).withColumnRenamed("component", "reached")
        large = materialize(large.join(so_far, "node", "left").withColumn("reached", F.coalesce("reached", "node")), "reached")
        parts = large.groupBy("component", "reached").agg(F.count("*").alias("rows"))
        main = parts.groupBy("component").agg(F.max_by("reached", F.struct("rows", "reached")).alias("main"), F.sum("rows").alias("all"), F.max("rows").alias("most"))
        main = main.withColumn("others", F.ceil((F.col("all") - F.col("most")) / BLOCK_ROWS).cast("int"))
        parted = large.join(main.where("others > 0"), "component")
        rest = parted.where("reached != main").withColumn("other", F.pmod(F.xxhash64("node", F.lit(1)), "others").cast("int"))
        second = (
            parted.select("node", "component", "block", _each("others").alias("other"))
            .union(rest.select("node", "component", _each("blocks").alias("block"), "other"))
            .select("node", _unit("component", "block", "other", F.lit(2)))
            .distinct()
        )
        links = links.union(multiply(second))

    joined = connected_components(links)
    components = materialize(
        sets.join(joined, "node", "left").select(*same, F.coalesce("component", "node").alias("component_id")), "components"
    )
    return signed.join(components, same, "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")
    )
