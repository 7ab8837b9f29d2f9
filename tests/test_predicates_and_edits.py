from pyspark.sql import functions as F

from docshift.functions import predicates as P
from docshift.functions.nested import CRITERIA_V1_LABEL, rewrite_criteria, with_image_counts
from docshift.operators.mapping_udf import count_first_locale_images, map_documents
from docshift.plans.criteria import migrate_criteria
from docshift import schema as S

from .rows import sales


def ids(df):
    return sorted(r["_id"] for r in df.collect())


def test_nested_any_some_entry_not_published(spark):
    assert ids(sales(spark).where(P.has_unpublished_entry(F.col("bus")))) == ["1", "4"]


def test_must_not_lets_missing_history_pass(spark):
    assert ids(sales(spark).where(P.must_not(P.holds_version(F.col("tech_histo"), 1)))) == ["1", "100001", "2", "3", "6"]


def test_image_counts_first_locale_only(spark):
    out = sales(spark).select("_id", with_image_counts(F.col("bus")).alias("bus")).collect()
    got = {r["_id"]: [b["nr_of_images"] for b in r["bus"]] for r in out}
    assert got == {"1": [2, 0, 0], "2": [0], "3": [], "4": [1, 0], "6": [0], "100001": [0]}


def test_criteria_migration_once(spark):
    once = migrate_criteria(sales(spark), 1, CRITERIA_V1_LABEL)
    twice = migrate_criteria(once, 1, CRITERIA_V1_LABEL)
    assert sorted(map(str, once.collect())) == sorted(map(str, twice.collect()))
    one = {r["_id"]: r for r in once.collect()}
    a = one["1"]["bus"][0]["locales"][0]["criteria_filters"]
    assert [(f.name, f.code, f.label) for f in a] == [("c.pe", "HB", "Half board"), ("_c_de", "es", "Spain")]
    assert one["4"]["bus"] == sales(spark).where("_id = '4'").first()["bus"]
    assert [h.code for h in one["3"]["tech_histo"]] == [1]


def test_tokens_ignore_case_and_punctuation_but_not_accents(spark):
    # texts made up for the test
    df = spark.createDataFrame([("1", "Hotel, by the BEACH!"), ("2", "été"), ("3", None), ("4", "")], "_id string, foo string")
    assert ids(df.where(P.shares_token(F.col("foo"), "beach"))) == ["1"]
    assert ids(df.where(P.shares_token(F.col("foo"), "ete"))) == []
    assert ids(df.where(P.shares_token(F.col("foo"), "ÉTÉ"))) == ["2"]
    assert ids(df.where(P.shares_token(F.col("foo"), "!!"))) == []


def test_python_and_column_forms_agree(spark):
    docs = sales(spark)
    column = docs.select("_id", "id", with_image_counts(F.col("bus")).alias("bus"), "tech_histo", "updated_at")
    python = map_documents(docs, count_first_locale_images, S.REPLICA_DOC)
    assert sorted(map(str, column.collect())) == sorted(map(str, python.collect()))


def test_python_map_keeps_source_key(spark):
    out = map_documents(sales(spark), lambda d, k: {**d, "_id": "changed"}, S.SALE_DOC)
    assert ids(out) == ids(sales(spark))


def test_edits_keep_order_and_nulls(spark):
    rows = [{"_id": "n", "id": 1, "bus": [None, {"id": 1, "bu": "fr", "active": None, "locales": None}], "tech_histo": None, "updated_at": None}]
    out = sales(spark, rows).select(rewrite_criteria(F.col("bus")).alias("b"), with_image_counts(F.col("bus")).alias("c")).first()
    assert out.b[0] is None and out.b[1]["locales"] is None
    assert out.c[0] is None and out.c[1]["nr_of_images"] == 0


def test_exact_match_for_unanalysed_fields(spark):
    df = spark.createDataFrame([("1", "published"), ("2", "Published"), ("3", None)], "_id string, a string")
    assert ids(df.where(P.matches(F.col("a"), "published", analyzed=False))) == ["1"]
    assert ids(df.where(P.matches(F.col("a"), "published"))) == ["1", "2"]


def market_split_in_python(doc, key):
    offsets = {"fr": 0, "uk": 100000, "it": 200000, "es": 300000, "pl": 400000, "ch": 500000, "be": 600000, "nl": 700000, "de": 800000}
    children = []
    for entry in doc["bus"] or []:
        if entry is None or entry["bu"] != "br":
            bu = None if entry is None else entry["bu"]
            new = doc["id"] + offsets[bu] if doc["id"] is not None and bu in offsets else None
            e = dict(entry or {}, id=new, oldId=None if entry is None else entry["id"])
            children.append({"id": new, "bus": e})
    return children


def test_python_and_column_splits_agree(spark):
    from docshift.operators.mapping_udf import split_documents
    from docshift.operators.split import market_split_function, split_docs

    column = split_docs(sales(spark), market_split_function())
    python = split_documents(sales(spark), market_split_in_python, S.SPLIT_DOC)
    cols = ["parent_id", "pos", "_id", "id", "bus"]
    assert sorted(map(str, column.select(*cols).collect())) == sorted(map(str, python.select(*cols).collect()))


def test_python_functions_hold_few_documents_at_once(spark):
    import weakref

    from pyspark.sql import types as T

    def count_alive(doc, key, alive=[]):
        class Text(str):
            pass

        text = Text(key)
        alive[:] = [r for r in alive if r() is not None] + [weakref.ref(text)]
        return {"text": text, "alive": len(alive)}

    docs = spark.range(8000).selectExpr("string(id) AS _id")
    schema = T.StructType().add("_id", "string").add("text", "string").add("alive", "integer")
    found = map_documents(docs, count_alive, schema).selectExpr("count(distinct _id) AS n", "count_if(text = _id) AS same", "max(alive) AS alive").first()
    assert found.n == found.same == 8000 and found.alive < 600
