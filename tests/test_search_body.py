"""Selections given as search bodies, against evaluating them document by document."""

import pytest

from docshift.functions.search_body import search_condition
from docshift.plans import sale_docs
from docshift.sources.tables import read_table

from .conftest import store


def values(doc, names):
    """All values at a field path, through lists."""
    if isinstance(doc, list):
        return [v for one in doc for v in values(one, names)]
    if not names:
        return [doc]
    return values(doc[names[0]], names[1:]) if isinstance(doc, dict) and names[0] in doc else []


def holds(query, doc):
    (kind, content), = query.items()
    if kind == "match":
        (field, value), = content.items()
        return value is not None and any(type(v) is type(value) and v == value for v in values(doc, field.split(".")))
    if kind == "nested":
        names = content["path"].split(".")
        found = [e for e in values(doc, names)]

        def alone(element):  # the document, with this element as the only one at the path
            for name in reversed(names):
                element = {name: element}
            return element

        return any(holds(content["query"], alone(e)) for e in found)
    parts = {k: c if isinstance(c, list) else [c] for k, c in content.items()}
    return (
        all(holds(q, doc) for q in parts.get("must", [])) and not any(holds(q, doc) for q in parts.get("must_not", []))
        and (not parts.get("should") or bool(parts.get("must")) or any(holds(q, doc) for q in parts["should"]))
    )


BOARD = {"match": {"bus.locales.criteria_filters.name": "c.pe"}}
HALF = {"match": {"bus.locales.criteria_filters.code": "HB"}}
BODIES = [
    sale_docs.CRITERIA_SEARCH,
    {"match": {"bus.bu": "fr"}},
    {"match": {"bus.bu": None}},
    {"match": {"id": "1"}},
    {"match": {"no.such.field": 1}},
    {"bool": {"must": [BOARD, HALF]}},
    {"nested": {"path": "bus.locales.criteria_filters", "query": {"bool": {"must": [BOARD, HALF]}}}},
    {"nested": {"path": "bus", "query": {"bool": {"must": {"match": {"bus.bu": "uk"}}, "must_not": {"nested": {"path": "bus.locales.criteria_filters", "query": BOARD}}}}}},
    {"bool": {"should": [{"match": {"bus.bu": "de"}}, {"match": {"tech_histo.code": 1}}], "must_not": []}},
    {"bool": {"should": {"match": {"bus.bu": "de"}}, "must": {"match": {"tech_histo.code": 0}}}},
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_selects_what_evaluating_each_document_does(spark, scale):
    docs = read_table(spark, store(scale), "sale_docs")
    plain = {r["_id"]: r.asDict(recursive=True) for r in docs.collect()}
    for body in BODIES:
        found = {r["_id"] for r in docs.where(search_condition(body, docs.schema)).collect()}
        assert found == {key for key, doc in plain.items() if holds(body, doc)}, body


def test_unpublished_entries_as_a_search_body(spark):
    root = store("odd")
    body = '{"query": {"nested": {"path": "bus", "query": {"bool": {"must_not": {"match": {"bus.active": "published"}}}}}}}'
    ids = lambda frame: {r["_id"] for r in frame.collect()}
    assert ids(sale_docs.select_by_search_body(spark, root, body)) == ids(sale_docs.nested_any(spark, root)) != set()
    assert sale_docs.select_by_search_body(spark, root, {}).count() == read_table(spark, root, "sale_docs").count()


@pytest.mark.parametrize("body", [
    {"range": {"id": {"gte": 1}}}, {"match": {"id": {"query": 1}}}, {"match": {}}, {"bool": {"filter": []}}, {"bool": [], "match": {}},
    {"nested": {"path": "bus"}}, {"nested": {"path": "none", "query": {"term": {"id": 1}}}}, {"query": {"match": {"id": 1}}, "size": 5}, {"bool": {"must": ["x"]}}, [1],
])
def test_other_conditions_are_refused(spark, body):
    with pytest.raises(ValueError):
        search_condition(body, read_table(spark, store("sf0.001"), "sale_docs").schema)


def test_selection_reads_only_the_columns_it_names(spark):
    plan = sale_docs.select_by_search_body(spark, store("sf0.001"), {"match": {"tech_histo.code": 1}})._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning" not in plan and "ReadSchema: struct<_id:string,tech_histo:array<" in plan and "bus" not in plan
