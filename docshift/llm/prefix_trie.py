"""The trie of conversation prefixes, with totals of every subtree, by time-forward processing.

Conversations that start with the same turns share a path from the root, which tells how much text is stored or
computed again and again.  A node is known by its depth and two hashes that combine the turns on its path.

Subtree totals go from the leaves to the root.  In a task, nodes come sorted by falling depth; each takes the totals
that its children have sent from a priority queue, which spills to disk when it grows, and sends its own to its
parent.  Whole subtrees of limited weight make a shard, so shards run side by side; the totals of their roots are
summed for the nodes above, which are few and are then processed in the same way.
"""

from __future__ import annotations

import heapq
import pickle
import tempfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docshift.session import materialize
from docshift.udf import ship_by_value

ship_by_value(__name__)

STRETCH = 1000  # turn numbers of a conversation that are numbered and hashed together
SHARD_STEPS = 100_000  # largest weight of a shard: its prefixes, each counted once per conversation
QUEUE_ITEMS = 200_000  # messages kept in memory

NODE = ["depth", "high", "low"]


class SpillingQueue:
    """A priority queue of tuples; when it outgrows its limit, its items move to a sorted temporary file.

    The files belong to the task and have no name, so they vanish with it, also when it fails.
    """

    def __init__(self, limit: int = QUEUE_ITEMS):
        self.limit = limit
        self.items: list[tuple] = []
        self.runs: list[tuple] = []  # the next item of each file, a number that settles ties, and the file
        self.files = 0

    def push(self, item: tuple) -> None:
        heapq.heappush(self.items, item)
        if len(self.items) > self.limit:
            file = tempfile.TemporaryFile()
            for one in sorted(self.items):
                pickle.dump(one, file)
            file.seek(0)
            self.items, self.files = [], self.files + 1
            self._advance(self.files, file)

    def _advance(self, number: int, file) -> None:
        try:
            heapq.heappush(self.runs, (pickle.load(file), number, file))
        except EOFError:
            file.close()

    def pop_before(self, end: tuple) -> Iterator[tuple]:
        """Remove and yield, in order, all items below ``end``."""
        while True:
            if self.runs and (not self.items or self.runs[0][0] < self.items[0]):
                if self.runs[0][0] >= end:
                    return
                item, number, file = heapq.heappop(self.runs)
                self._advance(number, file)
                yield item
            elif self.items and self.items[0] < end:
                yield heapq.heappop(self.items)
            else:
                return


def subtree_totals(nodes: Iterator[tuple], queue: SpillingQueue) -> Iterator[tuple[int, int, int]]:
    """``(children, leaves, saved)`` of each node; nodes come by falling depth, then in the order of their hashes.

    A node is ``(depth, high, low, parent_high, parent_low, own, children, leaves, saved)``; the last three are
    what it has received from other shards.  Messages to nodes that don't come are dropped.
    """
    for depth, high, low, parent_high, parent_low, own, children, leaves, saved in nodes:
        for message in queue.pop_before((-depth, high, low + 1)):
            if message[:3] == (-depth, high, low):
                children, leaves, saved = children + 1, leaves + message[3], saved + message[4]
        leaves, saved = leaves or 1, saved + own
        queue.push((1 - depth, parent_high, parent_low, leaves, saved))
        yield children, leaves, saved


TOTALS = ["n_children", "n_leaves", "saved_chars"]
_SENT = [*NODE, "parent_high", "parent_low", "own", *TOTALS]
_KEPT = [*NODE, "parent_high", "parent_low", "conv_id", "n_convs", "top"]


def _sweep(limit: int):
    def run(batches):
        at_work = []

        def nodes():
            for batch in batches:
                if batch.num_rows:
                    at_work[:] = [batch]
                    yield from zip(*(batch.column(c).to_pylist() for c in _SENT))

        totals = subtree_totals(nodes(), SpillingQueue(limit))
        for first in totals:
            batch = at_work[0]
            rows = [first, *(next(totals) for _ in range(batch.num_rows - 1))]
            columns = [batch.column(c) for c in _KEPT] + [pa.array(c, pa.int64()) for c in zip(*rows)]
            yield pa.RecordBatch.from_arrays(columns, _KEPT + TOTALS)

    return run


def _running(rows: DataFrame, order: list, aggregates: dict) -> DataFrame:
    """Add running ``aggregates`` (name: function and column) over each conversation in ``order``.

    They are worked out by stretch, and what the stretches before amount to is joined on, so that a conversation
    with a large share of all turns is spread over many tasks.  ``function`` must combine its own results.
    """
    within = Window.partitionBy("conv_id", "stretch").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    rows = materialize(rows.select("*", *(fn(F.col(c)).over(within).alias(name) for name, (fn, c) in aggregates.items())), "turns")
    before = Window.partitionBy("conv_id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("conv_id", "stretch").agg(*(fn(F.col(c)).alias(name) for name, (fn, c) in aggregates.items()))
    parts = parts.select("conv_id", "stretch", *(fn(F.col(name)).over(before).alias(f"{name}_before") for name, (fn, _) in aggregates.items()))
    return rows.join(parts, ["conv_id", "stretch"])


def conversation_prefixes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every prefix of every conversation: ``conv_id``, ``depth``, the ``high`` and ``low`` hash of its node and its parent's, ``chars`` of the last turn, ``turns`` in all.

    ``turns`` has ``conv_id, turn, role, text``; other columns are ignored.  Turns are ordered by ``turn``, null first,
    and by a hash of their content where it is equal; null roles and texts count as empty.  Rows without ``conv_id``
    are left out.  ``conversations`` may name further ones by ``conv_id``, which have no turns but the empty prefix.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), F.lit(1).cast("long").alias("one"),
        F.length(text).cast("long").alias("chars"), F.xxhash64(F.length(role), role, text).alias("a"), F.xxhash64(text, F.length(role), role).alias("b"),
        F.coalesce(F.floor(F.col("turn") / STRETCH), F.lit(-(1 << 62))).cast("long").alias("stretch"),
    )
    numbered = _running(rows, [F.asc_nulls_first("turn"), "a", "b"], {"place": (F.sum, "one")})
    depth = F.col("place") + F.coalesce("place_before", F.lit(0))
    numbered = numbered.select("conv_id", "stretch", "chars", depth.alias("depth"), F.xxhash64(depth, "a").alias("a"), F.xxhash64("b", depth).alias("b"))
    hashed = _running(numbered, ["depth"], {"high": (F.bit_xor, "a"), "low": (F.bit_xor, "b")})
    high, low = (F.col(c).bitwiseXOR(F.coalesce(f"{c}_before", F.lit(0))) for c in ("high", "low"))
    steps = hashed.select("conv_id", "depth", high.alias("high"), low.alias("low"), high.bitwiseXOR(F.col("a")).alias("parent_high"),
                          low.bitwiseXOR(F.col("b")).alias("parent_low"), "chars")
    lengths = steps.groupBy("conv_id").agg(F.max("depth").alias("turns"))
    if conversations is not None:
        others = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id"), F.lit(0).cast("long").alias("turns"))
        lengths = lengths.union(others).groupBy("conv_id").agg(F.max("turns").alias("turns"))
    lengths = materialize(lengths, "conversations")
    zero = F.lit(0).cast("long")
    starts = lengths.select("conv_id", *(zero.alias(c) for c in [*NODE, "parent_high", "parent_low", "chars"]), "turns")
    return materialize(steps.join(lengths, "conv_id").union(starts), "prefixes")


def prefix_trie(prefixes: DataFrame) -> DataFrame:
    """One row per distinct prefix among ``prefixes``, as :func:`conversation_prefixes` gives them.

    Columns: ``depth``, ``high`` and ``low``, which name the node; ``conv_id``, its smallest conversation, and
    ``parent_conv_id``, its parent's (null for the empty prefix); ``n_convs``, the conversations that start with it;
    ``n_children``; ``n_leaves``, the nodes without children in its subtree, itself included; and ``saved_chars``, the
    characters in its subtree that conversations share instead of having their own.  Without conversations there is no row.
    """
    weight = F.sum(F.col("turns") - F.col("depth") + 1)
    nodes = prefixes.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("parent_high").alias("parent_high"),
        F.max("parent_low").alias("parent_low"), F.max("chars").alias("chars"), weight.alias("weight"),
    )
    # weights fall along every path, and so do tiers; a shard starts where the tier changes
    tier = F.greatest(F.ceil(F.log(float(SHARD_STEPS), "weight")) - 1, F.lit(0)).cast("int")
    nodes = materialize(nodes.withColumn("tier", tier).drop("weight"), "nodes")
    upper = nodes.where("tier > 0").select(*NODE, "tier")
    tiers = prefixes.join(upper, NODE, "left").select("conv_id", F.coalesce("tier", F.lit(0)).alias("tier"), *NODE)
    tops = tiers.groupBy("conv_id", "tier").agg(F.min_by(F.struct(*NODE), "depth").alias("shard"))
    own = ((F.col("n_convs") - 1) * F.col("chars")).alias("own")
    nodes = materialize(
        nodes.join(tops, ["conv_id", "tier"]).select(*_KEPT[:-1], own, "tier", "shard", (F.struct(*NODE) == F.col("shard")).alias("top")), "shards"
    )

    schema = ", ".join([*(f"{c} long" for c in _KEPT[:-1]), "top boolean", *(f"{c} long" for c in TOTALS)])
    done = None
    for number in range((nodes.agg(F.max("tier")).first()[0] or 0) + 1):
        level = nodes.where(F.col("tier") == number)
        if done is None:
            level = level.select("*", *(F.lit(0).cast("long").alias(c) for c in TOTALS))
        else:
            sent = done.where("top").groupBy((F.col("depth") - 1).alias("depth"), F.col("parent_high").alias("high"), F.col("parent_low").alias("low"))
            sent = sent.agg(F.count("*").alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_chars").alias("saved_chars"))
            level = level.join(sent, NODE, "left").na.fill(0, TOTALS)
        ordered = level.repartition("shard").sortWithinPartitions(F.desc("depth"), "high", "low")
        swept = materialize(ordered.select(*_SENT, *_KEPT[5:]).mapInArrow(_sweep(QUEUE_ITEMS), schema), "totals")
        done = swept if done is None else done.union(swept)

    parents = done.select((F.col("depth") + 1).alias("depth"), F.col("high").alias("parent_high"), F.col("low").alias("parent_low"), F.col("conv_id").alias("parent_conv_id"))
    return done.join(parents, ["depth", "parent_high", "parent_low"], "left").select(*NODE, "conv_id", "parent_conv_id", "n_convs", *TOTALS)
