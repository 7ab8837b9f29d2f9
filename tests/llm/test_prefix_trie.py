"""The prefix trie against one built from dictionaries."""

import random

from pyspark.sql import functions as F

from docshift.llm import prefix_trie as P

SCHEMA = "conv_id long, turn long, role string, text string"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_chars"]


def expected(rows, others=()):
    paths = {c: [] for c in others if c is not None}
    for c, turn, role, text in sorted(rows, key=lambda r: (r[0] or 0, r[1] is not None, r[1])):
        if c is not None:
            paths.setdefault(c, []).append((role or "", text or ""))
    members = {}
    for c, path in paths.items():
        for d in range(len(path) + 1):
            members.setdefault(tuple(path[:d]), []).append(c)
    children = {}
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)

    out = {}
    for node in sorted(members, key=len, reverse=True):
        below = [out[child] for child in children.get(node, [])]
        saved = (len(members[node]) - 1) * (len(node[-1][1]) if node else 0)
        leaves = sum(row[5] for row in below) or 1
        parent = min(members[node[:-1]]) if node else None
        out[node] = (min(members[node]), len(node), parent, len(members[node]), len(below), leaves, saved + sum(row[6] for row in below))
    return sorted(out.values(), key=str)


def found(spark, rows, others=None):
    turns = rows if hasattr(rows, "columns") else spark.createDataFrame(rows, SCHEMA)
    more = others and spark.createDataFrame([(c,) for c in others], "conv_id long")
    trie = P.prefix_trie(P.conversation_prefixes(turns, more))
    return sorted((tuple(r[c] for c in COLUMNS) for r in trie.collect()), key=str)


def random_rows(rng, conversations, turns):
    """Made-up chats of few different turns, so that many start alike."""
    return [
        (c, 3 * t - 5, rng.choice(["user", None]), rng.choice(["hi", "é!", "", "go on"]))
        for c in range(conversations) for t in range(rng.choice([1, 2, turns]))
    ]


def test_equal_to_a_trie_of_dictionaries(spark):
    rows = random_rows(random.Random(1), 300, 6)
    assert found(spark, rows, [5, 1000, -3]) == expected(rows, [5, 1000, -3])


def test_many_shards_stretches_and_a_small_queue(spark, monkeypatch):
    monkeypatch.setattr(P, "SHARD_STEPS", 12)
    monkeypatch.setattr(P, "STRETCH", 7)
    monkeypatch.setattr(P, "QUEUE_ITEMS", 3)
    rng = random.Random(2)
    long = [(900 + i, t, "user", "on and on" if t < 60 else rng.choice("ab")) for i in range(3) for t in range(70)]
    rows = random_rows(rng, 200, 5) + long
    assert found(spark, rows) == expected(rows)


def test_odd_rows(spark):
    rows = [(None, 1, "user", "x"), (1, None, None, None), (1, 0, "user", "a" * 200_000), (2, None, "", ""), (2, 0, "user", "a" * 200_000), (3, 1, "u", "serx"), (4, 1, "us", "erx")]
    extra = spark.createDataFrame(rows, SCHEMA).withColumns({c: F.lit(7) for c in ["depth", "high", "low", "chars", "one", "a", "b", "stretch", "tier"]})
    assert found(spark, extra) == expected(rows)
    assert found(spark, extra.limit(0)) == []


def test_equal_turn_numbers_give_one_order(spark):
    rows = [(1, 0, "user", "a"), (1, 0, "user", "b"), (2, 0, "user", "b"), (2, 0, "user", "a"), (3, 0, "user", "a"), (3, 0, "user", "a")]
    nodes = found(spark, rows)
    assert max(n[1] for n in nodes) == 2 and sum(n[4] == 0 for n in nodes) == 2


def test_queue_gives_its_items_in_order():
    rng, queue, held, out = random.Random(3), P.SpillingQueue(4), [], []
    for step in range(500):
        item = (step // 5 + rng.randrange(40), rng.randrange(3))
        queue.push(item)
        held.append(item)
        if step % 5 == 0:
            out += queue.pop_before((step // 5, 0))
    out += queue.pop_before((10**9,))
    assert out == sorted(held)
