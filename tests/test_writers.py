import pytest
from pyspark.sql import functions as F

from docshift.operators import writers as W
from docshift.plans.backfill import image_count_backfill, paged_backfill, resumable_scan_migration, with_counts
from docshift.session import new_run_database, run_id
from docshift.sources.store import Collection

from .conftest import store
from .rows import sales

SCHEMA = "_id string, x int, y int"


def frames(spark):
    target = spark.createDataFrame([("a", 1, 1), ("b", 2, 2)], SCHEMA)
    changes = spark.createDataFrame([("b", 9, None), ("c", 3, 3)], SCHEMA)
    return target, changes


def as_set(df):
    return {tuple(r) for r in df.collect()}


def test_upsert(spark):
    out, rej = W.upsert(*frames(spark))
    assert as_set(out) == {("a", 1, 1), ("b", 9, None), ("c", 3, 3)} and rej.count() == 0


def test_create(spark):
    out, rej = W.create(*frames(spark))
    assert as_set(out) == {("a", 1, 1), ("b", 2, 2), ("c", 3, 3)}
    assert as_set(rej) == {("b", "exists")}


def test_update(spark):
    out, rej = W.update(*frames(spark))
    assert as_set(out) == {("a", 1, 1), ("b", 9, 2)}
    assert as_set(rej) == {("c", "missing")}


def test_repeated_change_keys_keep_last_or_first(spark):
    target = spark.createDataFrame([("a", 1, 1)], SCHEMA)
    changes = spark.createDataFrame([("c", 1, 10), ("c", 2, 20)], SCHEMA).withColumn("seq", F.col("x"))
    up, _ = W.upsert(target, changes, order=["seq"])
    cr, _ = W.create(target, changes, order=["seq"])
    assert ("c", 2, 20) in as_set(up) and ("c", 1, 10) in as_set(cr)


def test_upsert_is_idempotent(spark):
    once, _ = W.upsert(*frames(spark))
    twice, _ = W.upsert(once, frames(spark)[1])
    assert as_set(once) == as_set(twice)


def test_failed_commit_leaves_collection_unchanged(spark):
    db = new_run_database(spark, "test")
    coll = Collection(spark, f"{db}.c")
    coll.commit(frames(spark)[0])
    before, gen = as_set(coll.read()), coll.generation()
    broken = coll.read().withColumn("x", F.when(F.col("_id") == "b", F.raise_error(F.lit("made-up failure"))).otherwise(F.col("x")))
    with pytest.raises(Exception):
        coll.commit(broken)
    assert coll.generation() == gen and as_set(coll.read()) == before


def test_paged_backfill_resumes_after_a_stop(spark):
    db = new_run_database(spark, "test")
    docs = sales(spark)
    target = Collection(spark, f"{db}.replica")
    target.commit(with_counts(docs.limit(0)))
    assert paged_backfill(docs, target, f"{db}.progress", page_size=2, max_pages=1) is False
    assert target.read().count() == 2
    assert paged_backfill(docs, target, f"{db}.progress", page_size=2) is True
    assert as_set(target.read().select("_id")) == {(i,) for i in ["1", "100001", "2", "3", "4", "6"]}
    assert [r.page for r in spark.table(f"{db}.progress").orderBy("page").collect()] == [0, 1, 2]


def test_a_page_reads_only_its_own_documents(spark, monkeypatch):
    db, read = new_run_database(spark, "test"), []
    docs = sales(spark).repartition(1)
    target = Collection(spark, f"{db}.replica")
    target.commit(with_counts(docs.limit(0)))
    put = Collection.put_beside

    def looked_at(self, rows, part):
        read.append(sum(spark.read.parquet(f).count() for f in rows.inputFiles()))
        put(self, rows, part)
        assert target.read().count() == sum(read)  # readers see every page before the next one starts

    monkeypatch.setattr(Collection, "put_beside", looked_at)
    assert paged_backfill(docs, target, f"{db}.progress", page_size=4) is True
    assert read == [4, 2]


def test_own_intermediate_generations_are_dropped(spark):
    db = new_run_database(spark, "test")
    first = Collection(spark, f"{db}.c")
    first.commit(frames(spark)[0])
    earlier = first.generation()
    coll = Collection(spark, f"{db}.c", keep_own=2)
    made = [coll.commit(frames(spark)[0]) for _ in range(4)]
    assert spark.catalog.tableExists(earlier)
    assert [spark.catalog.tableExists(g) for g in made] == [False, False, True, True]
    assert coll.generation() == made[-1]


def test_clone_definition_copies_schema_and_properties(spark):
    from docshift.sources.store import clone_definition

    db = new_run_database(spark, "test")
    spark.sql(f"CREATE TABLE {db}.src (_id STRING, x INT) USING parquet TBLPROPERTIES ('owner.team' = 'sales')")
    assert clone_definition(spark, f"{db}.src", f"{db}.dst") is True
    assert clone_definition(spark, f"{db}.src", f"{db}.dst") is False
    assert spark.table(f"{db}.dst").schema == spark.table(f"{db}.src").schema
    props = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {db}.dst").collect()}
    assert props.get("owner.team") == "sales"


def test_update_rejects_repeated_patch_ids(spark):
    target = spark.createDataFrame([("a", 1, 1), ("b", 2, 2)], SCHEMA)
    patches = spark.createDataFrame([("a", 5, None), ("a", 6, None), ("b", 9, None)], SCHEMA)
    out, rej = W.update(target, patches)
    assert as_set(out) == {("a", 1, 1), ("b", 9, 2)}
    assert sorted(tuple(r) for r in rej.collect()) == [("a", "repeated"), ("a", "repeated")]


def test_every_kept_document_is_written(spark):
    from docshift.plans.migrate import run_migration
    from docshift import schema as S

    rows = [{"_id": str(i), "id": i if i not in (3, 7) else None, "bus": None, "tech_histo": None, "updated_at": None} for i in range(10)]
    docs = spark.createDataFrame(rows, S.SALE_DOC)
    coll = Collection(spark, f"{new_run_database(spark, 'test')}.t")
    coll.create(S.SALE_DOC)
    res = run_migration(docs, coll, "index")
    # two of ten documents have an empty result and are skipped; the other eight are all written
    assert res.target.count() == 8 and res.counts == {"matched": 10, "kept": 8, "skipped": 2}


def test_repeated_keys_without_order_still_give_one_row_per_key(spark):
    target = spark.createDataFrame([("a", 1, 1)], SCHEMA)
    changes = spark.createDataFrame([("c", 1, 10), ("c", 2, 20), ("a", 7, 7)], SCHEMA)
    for write in (W.upsert, W.create):
        out, _ = write(target, changes)
        keys = [r["_id"] for r in out.collect()]
        assert sorted(keys) == ["a", "c"]


def test_named_run_goes_on_after_a_stop(spark):
    root, name = store("sf0.001"), run_id()
    resumable_scan_migration(spark, root, page_size=30, run=name, max_pages=1)
    progress = f"docshift_{name}.backfill_progress"
    first = spark.table(progress).first()
    done = resumable_scan_migration(spark, root, page_size=30, run=name)
    assert first in spark.table(progress).collect() and spark.table(progress).where("page = 0").count() == 1
    whole = F.to_json(F.struct("*"))
    assert as_set(done.select(whole)) == as_set(image_count_backfill(spark, root).select(whole))


def test_changes_beside_a_collection(spark):
    db = new_run_database(spark, "test")
    coll = Collection(spark, f"{db}.t")
    coll.commit(spark.createDataFrame([(str(i), 0) for i in range(1000)], "_id string, v int"))
    first = coll.generation()
    change = lambda rows: spark.createDataFrame(rows, "_id string, v int")
    coll.put_beside(change([("1", 1), ("2", 1), ("new", 1)]), 0)
    coll.put_beside(change([("2", 2)]), 1)
    coll.put_beside(change([("1", 3), ("2", 3), ("new", 3)]), 0)  # part 0 again, as after a stop
    expected = {str(i): 0 for i in range(1000)} | {"1": 3, "2": 2, "new": 3}
    read = lambda c: {r["_id"]: r["v"] for r in c.read().collect()}
    assert read(coll) == expected and coll.read().count() == 1001
    # nothing of the generation was written again, and another object finds the changes
    assert [t.name for t in spark.catalog.listTables(db) if "__g" in t.name] == [first.split(".")[1]]
    later = Collection(spark, coll.name)
    later.put_beside(change([("3", 4)]), 2)
    later.settle()
    assert read(coll) == expected | {"3": 4} and coll.generation() != first
    later.settle()
    later.put_beside(change([("3", 5)]), 0)
    assert read(coll) == expected | {"3": 5}


def test_in_place_edits_write_few_files(spark):
    from docshift.plans.backfill import rewrite_in_place

    frame = rewrite_in_place(spark, store("sf0.01"))
    assert len(frame.inputFiles()) <= 8


@pytest.mark.parametrize("write", [W.upsert, W.create, W.update])
def test_merges_by_compared_ids(spark, write):
    target = spark.createDataFrame([("a", 1, 1), ("b", 2, None), ("c", 3, 3)], SCHEMA)
    for more, lacked in (([], 1), ([("d", 5, 5), ("e", 6, 6), ("f", 7, 7)], 4), ([("b", 8, 8)], 1)):
        changes = spark.createDataFrame([("b", None, 20), ("new", 9, 9), *more], SCHEMA)
        keys = W.compare_keys(target, changes)
        assert keys.unique == (more != [("b", 8, 8)]) and keys.counts == {"target": 2, "both": 1, "changes": lacked}
        found, expected = write(target, changes, unique=keys.unique, keys=keys), write(target, changes)
        assert [sorted(map(str, f.collect())) for f in found] == [sorted(map(str, e.collect())) for e in expected]


def test_configured_runs_dont_shuffle_documents_of_one_side(spark, monkeypatch):
    from docshift.plans.migrate import run_migration

    plans, commit = [], Collection.commit

    def look(self, rows):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        return commit(self, rows)

    coll = Collection(spark, f"{new_run_database(spark, 'test')}.t")
    coll.commit(sales(spark))
    monkeypatch.setattr(Collection, "commit", look)
    for action in ("index", "create"):
        run_migration(sales(spark), coll, action)
    assert len(plans) == 2 and not any("hashpartitioning" in p for p in plans)
