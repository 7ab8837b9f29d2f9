from pyspark.sql import functions as F

from docshift.operators import split as X
from docshift.plans import market_split
from docshift.plans.market_split import reconcile_split, split_counts
from docshift.operators.ranking import page_slice, with_global_rank

from .conftest import store
from .rows import sales


def test_children_and_new_ids(spark):
    kids = X.market_children(sales(spark)).select("parent_id", "pos", "bu", "new_id", "old_id").collect()
    got = sorted((r.parent_id, r.pos, r.new_id, r.old_id) for r in kids)
    assert got == sorted([
        ("1", 0, 1, 11), ("1", 1, 100001, 12),
        ("4", 0, 800004, 41), ("4", 1, 800004, 42),
        ("6", 0, None, 61), ("100001", 0, 100001, 51),
    ])


def test_winners_rejects_and_counts(spark):
    docs = sales(spark)
    kids = X.market_children(docs)
    won = {r["_id"]: r["bus"]["oldId"] for r in X.split_winners(kids).collect()}
    # the greatest parent _id as text wins: "100001" > "1"; position 1 beats 0 within "4"
    assert won == {"1": 11, "100001": 51, "800004": 42}
    rejects = [(r.parent_id, r.reason) for r in X.reject_reasons(kids).collect()]
    assert rejects == [("6", "unknown market")]
    c = split_counts(docs).first().asDict()
    assert c == {"matched": 6, "kept": 4, "skipped": 2, "emitted": 6, "rejected": 1, "superseded": 2, "written": 3}
    assert c["matched"] == c["kept"] + c["skipped"]
    assert c["emitted"] == c["rejected"] + c["superseded"] + c["written"]


def test_child_document_shape(spark):
    won = X.split_winners(X.market_children(sales(spark))).where(F.col("_id") == "800004").first()
    assert won["id"] == 800004 and won["bus"]["id"] == 800004 and won["bus"]["oldId"] == 42
    assert won["bus"]["bu"] == "de"


def test_no_parent_id_is_rejected_with_reason(spark):
    rows = [{"_id": "9", "id": None, "bus": [{"id": 1, "bu": "fr", "active": None, "locales": None}], "tech_histo": None, "updated_at": None}]
    assert [r.reason for r in X.reject_reasons(X.market_children(sales(spark, rows))).collect()] == ["no parent id"]


def test_empty_parents(spark):
    assert sorted(r["_id"] for r in X.empty_parents(sales(spark)).collect()) == ["2", "3"]


def test_generic_split_keys_children_by_id(spark):
    out = X.split_docs(sales(spark), X.market_split_function()).select("parent_id", "_id").collect()
    assert ("6", None) in [(r.parent_id, r["_id"]) for r in out]
    assert ("4", "800004") in [(r.parent_id, r["_id"]) for r in out]


def test_table_function_equals_the_column_form(spark):
    expected = X.split_docs(market_split.sale_docs(spark, store("sf0.001")), X.market_split_function())
    found = market_split.split_in_sql(spark, store("sf0.001"))
    assert found.columns == [*expected.columns, "updated_at"]
    text = lambda rows: sorted(str(r.asDict(recursive=True)) for r in rows.collect())
    assert text(found.drop("updated_at")) == text(expected) != []


def test_page_slice_orders_keys_as_text(spark):
    docs = sales(spark).select("_id")
    assert [r["_id"] for r in page_slice(docs, "_id", 1, 2).orderBy("rank").collect()] == ["2", "3"]


def test_global_rank_matches_sorted_order(spark):
    df = spark.range(0, 5000, 1, 7).select(F.format_string("k%05d", (F.col("id") * 7919) % 5000).alias("_id"))
    ranked = with_global_rank(df, "_id", partitions=5).collect()
    got = sorted((r["rank"], r["_id"]) for r in ranked)
    assert [r for r, _ in got] == list(range(5000))
    assert [k for _, k in got] == sorted(k for _, k in got)


def test_pages_partition_the_collection(spark):
    df = spark.range(0, 97, 1, 3).select(F.col("id").cast("string").alias("_id"))
    seen = []
    for p in range(0, 10):
        seen += [r["_id"] for r in page_slice(df, "_id", p, 10).collect()]
    assert sorted(seen) == sorted(str(i) for i in range(97))


def test_target_is_reconciled_with_its_parents(spark):
    docs = sales(spark)
    won = X.split_winners(X.market_children(docs))
    older = won.where("_id = '100001'").withColumn("bus", F.col("bus").withField("active", F.lit("made up")))
    # 200001 is a market entry that parent 1 no longer has; 900 points to no parent
    gone = won.where("_id = '1'").withColumn("bus", F.col("bus").withField("bu", F.lit("it"))).withColumn("_id", F.lit("200001"))
    lost = won.where("_id = '1'").withColumn("_id", F.lit("900"))
    counts, orphans = reconcile_split(docs, won.where("_id = '1'").union(older).union(gone).union(lost))
    got = {r["parent_id"]: tuple(r)[1:] for r in counts.collect()}
    assert got == {
        "1": (2, 0, 1, 0, 1, 0, 1), "4": (2, 0, 1, 1, 0, 0, 0), "6": (1, 1, 0, 0, 0, 0, 0), "100001": (1, 0, 0, 0, 0, 1, 0),
        "2": (0,) * 7, "3": (0,) * 7,
    }
    assert [r["_id"] for r in orphans.collect()] == ["900"]
