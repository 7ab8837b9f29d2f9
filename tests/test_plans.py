"""Plan shape: filters reach the scan, only needed columns are read, edits stay in the JVM without shuffles."""

from docshift.plans import criteria, flat, sale_docs

from .conftest import store


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_time_filter_is_pushed_and_columns_pruned(spark):
    p = plan(sale_docs.select_docs(spark, store()))
    assert "PushedFilters: [IsNotNull(updated_at), GreaterThanOrEqual(updated_at" in p
    assert "ReadSchema: struct<_id:string,id:bigint,updated_at:timestamp>" in p


def test_nested_edits_have_no_shuffle_and_no_python(spark):
    for df in [criteria.apply_once(spark, store()), sale_docs.nested_count(spark, store()), flat.edit_fields(spark, store())]:
        p = plan(df)
        assert "Exchange" not in p and "Python" not in p and "ArrowEval" not in p


def test_image_count_reads_only_what_it_needs(spark):
    p = plan(sale_docs.nested_count(spark, store()))
    assert "criteria_filters" not in p.split("ReadSchema:")[1].split("\n")[0]


def test_merge_into_bucketed_generation_shuffles_only_changes(spark):
    from docshift.operators import writers as W
    from docshift.plans.common import attach, run_database, sale_docs

    coll = attach(spark, run_database(spark), "replica_docs", store())
    first, _ = W.upsert(coll.read(), sale_docs(spark, store()), unique=True)
    coll.commit(first)
    second, _ = W.upsert(coll.read(), sale_docs(spark, store()), unique=True)
    assert plan(second).count("Exchange") == 1
