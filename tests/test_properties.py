"""Properties: results do not depend on how the input is partitioned; writers are idempotent."""

import os

from hypothesis import given, settings
from hypothesis import strategies as st

from docshift.operators import writers as W
from docshift.operators import split as X
from docshift.operators.changes import apply_changes
from docshift.sources.feed import parse_changes

from .conftest import store


def rows(df):
    return sorted(map(str, df.collect()))


def test_split_does_not_depend_on_partitioning(spark):
    docs = spark.read.parquet(os.path.join(store("sf0.001"), "sale_docs.parquet"))
    one = X.split_winners(X.market_children(docs.coalesce(1)))
    many = X.split_winners(X.market_children(docs.repartition(13)))
    assert rows(one) == rows(many)


def test_fold_does_not_depend_on_partitioning(spark):
    root = store("sf0.001")
    base = spark.read.parquet(os.path.join(root, "replica_docs.parquet"))
    feed = spark.read.parquet(os.path.join(root, "doc_changes.parquet"))
    a, _ = apply_changes(base, parse_changes(feed.coalesce(1))[0])
    b, _ = apply_changes(base.repartition(5), parse_changes(feed.repartition(11))[0])
    assert rows(a) == rows(b)


SCHEMA = "_id string, x int"


@settings(max_examples=8, deadline=None)
@given(
    st.lists(st.tuples(st.sampled_from("abcdef"), st.integers(0, 9)), max_size=6, unique_by=lambda t: t[0]),
    st.lists(st.tuples(st.sampled_from("abcdef"), st.integers(0, 9)), max_size=6, unique_by=lambda t: t[0]),
)
def test_create_and_upsert_are_idempotent(spark, target, changes):
    t = spark.createDataFrame(target, SCHEMA)
    c = spark.createDataFrame(changes, SCHEMA)
    for write in (W.create, W.upsert):
        once, _ = write(t, c)
        twice, _ = write(once, c)
        assert rows(once) == rows(twice)
        assert {r["_id"] for r in once.collect()} == {k for k, _ in target} | {k for k, _ in changes}


histories = st.one_of(
    st.none(),
    st.lists(st.one_of(st.none(), st.fixed_dictionaries({"code": st.one_of(st.none(), st.integers(0, 3)), "label": st.just("v")})), max_size=4),
)


@settings(max_examples=6, deadline=None)
@given(st.lists(histories, min_size=1, max_size=12))
def test_version_selection_matches_brute_force(spark, hs):
    from pyspark.sql import functions as F

    from docshift import schema as S
    from docshift.functions import predicates as P

    docs = spark.createDataFrame(
        [{"_id": str(i), "id": i, "bus": None, "tech_histo": h, "updated_at": None} for i, h in enumerate(hs)], S.SALE_DOC
    )
    got = {r["_id"] for r in docs.where(P.must_not(P.holds_version(F.col("tech_histo"), 1))).collect()}
    expected = {str(i) for i, h in enumerate(hs) if not any(e is not None and e["code"] == 1 for e in (h or []))}
    assert got == expected


@settings(max_examples=5, deadline=None)
@given(st.sets(st.text(alphabet="0123456789abcÉé", min_size=1, max_size=6), min_size=1, max_size=60), st.integers(1, 7))
def test_global_rank_and_pages_match_sorting(spark, keys, size):
    from pyspark.sql import functions as F

    from docshift.operators.ranking import page_of, with_global_rank

    df = spark.createDataFrame([(k,) for k in keys], "_id string").repartition(3)
    got = {r["_id"]: (r["rank"], r["page"]) for r in with_global_rank(df, "_id", partitions=4).withColumn("page", page_of("rank", size)).collect()}
    ordered = sorted(keys, key=lambda k: k.encode("utf-8"))
    assert got == {k: (i, i // size) for i, k in enumerate(ordered)}
