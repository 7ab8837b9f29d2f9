import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docshift import schema as S
from docshift.plans import market_split, sale_docs
from docshift.plans.migrate import configured_migrations, image_count_transform, migrate, run_migration
from docshift.session import new_run_database
from docshift.sources.store import Collection
from docshift.sources.tables import read_table

from .conftest import store
from .rows import sales


def target(spark, rows):
    coll = Collection(spark, f"{new_run_database(spark, 'test')}.t")
    coll.create(S.REPLICA_DOC)
    coll.commit(spark.createDataFrame(rows, S.REPLICA_DOC))
    return coll


def test_index_with_selection_and_counts(spark):
    coll = target(spark, [])
    res = run_migration(sales(spark), coll, "index", where=F.col("id") > 3, transform=image_count_transform)
    assert sorted(r["_id"] for r in res.target.collect()) == ["100001", "4", "6"]
    assert res.counts == {"matched": 3, "kept": 3, "skipped": 0}


def test_create_and_update_actions(spark):
    old = [{"_id": "1", "id": 7, "bus": None, "tech_histo": None, "updated_at": None}]
    created = run_migration(sales(spark), target(spark, old), "create")
    assert {r["_id"]: r["id"] for r in created.target.collect()}["1"] == 7
    assert [r["_id"] for r in created.rejected.collect()] == ["1"]
    updated = run_migration(sales(spark), target(spark, old), "update")
    assert [(r["_id"], r["id"]) for r in updated.target.collect()] == [("1", 1)]
    assert len(updated.rejected.collect()) == 5


def test_one_page_and_empty_results(spark):
    coll = target(spark, [])
    blank = lambda df: df.select("_id", *[F.when(F.col("_id") == "2", None).otherwise(F.col(c)).alias(c) for c in ["id", "bus", "tech_histo", "updated_at"]])
    res = run_migration(sales(spark), coll, "index", transform=blank, page=(1, 2))
    # page 1 of size 2 in key order is "2", "3"; "2" becomes empty and is skipped
    assert [r["_id"] for r in res.target.collect()] == ["3"]
    assert res.counts == {"matched": 2, "kept": 1, "skipped": 1}
    kept = run_migration(sales(spark), target(spark, []), "index", transform=blank, page=(1, 2), keep_empty=True)
    assert sorted(r["_id"] for r in kept.target.collect()) == ["2", "3"]


@pytest.mark.parametrize("name, table, grows", [
    ("count_images", "replica_docs", True), ("criteria_v1", "sale_docs", False), ("copy_unpublished", None, True),
    ("split_by_market", "market_docs", True), ("stamp_flat", "flat_docs", False), ("trial_page", "replica_docs", True),
])
def test_configured_migrations_use_their_own_tables(spark, name, table, grows):
    root = store("sf0.001")
    result = migrate(spark, root, name)
    before = {r["_id"] for r in read_table(spark, root, table).select("_id").collect()} if table else set()
    after = {r["_id"] for r in result.select("_id").collect()}
    assert before <= after and (grows or before == after)
    if name == "copy_unpublished":
        assert len(after) == sale_docs.nested_any(spark, root).count() > 1
    if name == "stamp_flat":
        assert result.where("far is null").isEmpty()


@pytest.mark.parametrize("name", ["broken_target", "bad_action", "no such migration"])
def test_invalid_configs_raise(spark, name):
    with pytest.raises(ValueError):
        migrate(spark, store("sf0.001"), name)


def test_documents_that_do_not_fit_the_mapping_are_kept_aside(spark):
    coll = target(spark, [{"_id": "9", "id": 9, "bus": None, "tech_histo": None, "updated_at": None}])
    fields = {f.name: f.dataType for f in S.REPLICA_DOC.fields}
    entry = T.StructType([T.StructField(f.name, T.IntegerType() if f.name in ("id", "bu") else f.dataType) for f in S.REPLICA_BUS_ENTRY.fields])
    narrow = T.StructType([T.StructField(n, T.ArrayType(entry) if n == "bus" else t) for n, t in fields.items()])
    res = run_migration(sales(spark), coll, schema=narrow)
    # only documents without any market entry have no text where a number is asked for
    assert {r["_id"]: r["reason"] for r in res.rejected.collect()} == {k: "does not fit bus.bu" for k in ["1", "2", "4", "6", "100001"]}
    assert sorted(r["_id"] for r in res.target.collect()) == ["3", "9"]
    assert res.target.schema["bus"].dataType.elementType["id"].dataType == T.IntegerType()
    assert res.written == {"inserted": 1, "replaced": 0}


def test_documents_already_there_must_fit_the_new_mapping(spark):
    coll = target(spark, [{"_id": "9", "id": 1 << 40, "bus": None, "tech_histo": None, "updated_at": None}])
    narrow = T.StructType([T.StructField(f.name, T.IntegerType() if f.name == "id" else f.dataType) for f in S.REPLICA_DOC.fields])
    with pytest.raises(ValueError, match="does not fit id"):
        run_migration(sales(spark), coll, schema=narrow)
    assert [r["id"] for r in coll.read().collect()] == [1 << 40]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_report_of_all_configured_migrations(spark, scale):
    root = store(scale)
    keys = {t: {r["_id"] for r in read_table(spark, root, t).select("_id").collect()} for t in ["sale_docs", "replica_docs", "market_docs", "flat_docs"]}
    sale, replica, flat = keys["sale_docs"], keys["replica_docs"], keys["flat_docs"]
    split = {r["_id"] for r in market_split.bu_split_migration(spark, root).select("_id").collect()}
    page = set(sorted(sale, key=str.encode)[60:80])
    unpublished = sale_docs.nested_any(spark, root).count()

    def done(read, written, held):
        return ("done", read, len(written - held), len(written & held), len(written | held))

    expected = {
        "count_images": done(len(sale), sale, replica), "criteria_v1": done(len(sale), sale, sale), "rebuild_v4": done(len(sale), sale, set()),
        "copy_unpublished": ("done", unpublished, unpublished, 0, unpublished), "split_by_market": done(len(sale), split, keys["market_docs"]),
        "stamp_flat": done(len(flat), flat, flat), "patch_review": ("done", len(sale), 0, len(sale & replica), len(replica)),
        "trial_page": done(len(page), page, replica), "broken_target": ("invalid", *[None] * 4), "bad_action": ("invalid", *[None] * 4),
    }
    assert {r[0]: tuple(r[1:]) for r in configured_migrations(spark, root).collect()} == expected
