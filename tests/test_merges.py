"""Jobs that merge documents from several collections, against plain Python over whole stores."""

import random

import pytest
from pyspark.sql import functions as F

from docshift import schema as S
from docshift.operators.split import MARKET_OFFSETS
from docshift.plans import feed, market_split, sale_docs
from docshift.plans.hits import json_hits_load
from docshift.sources.tables import read_table

from .conftest import store

SCALES = ["sf0.001", "odd"]


def rows(frame):
    return {r["_id"]: r.asDict(recursive=True) for r in frame.collect()}


def table(spark, scale, name):
    return rows(read_table(spark, store(scale), name))


def new_id(sale, entry):
    offset = MARKET_OFFSETS.get(entry["bu"])
    return None if offset is None or sale["id"] is None else sale["id"] + offset


@pytest.mark.parametrize("scale", SCALES)
def test_market_edits_go_back_into_their_entries(spark, scale):
    sales, split = table(spark, scale, "sale_docs"), table(spark, scale, "market_docs")
    changed = 0
    for sale in sales.values():
        for entry in sale["bus"] or []:
            child = (split.get(str(new_id(sale, entry))) or {}).get("bus")
            if child and child["oldId"] is not None and child["oldId"] == entry["id"]:
                changed += entry["active"] != child["active"] or entry["locales"] != child["locales"]
                entry.update(active=child["active"], locales=child["locales"])
    assert changed and rows(market_split.market_edits_merge_back(spark, store(scale))) == sales


def patched(target, patch):
    if isinstance(target, dict) and isinstance(patch, dict):
        return {k: patched(v, patch.get(k)) for k, v in target.items()}
    return target if patch is None else patch


@pytest.mark.parametrize("scale", SCALES)
def test_partial_updates_of_market_documents(spark, scale):
    sales, split = table(spark, scale, "sale_docs"), table(spark, scale, "market_docs")
    before = {k: dict(v) for k, v in split.items()}
    for _, sale in sorted(sales.items(), key=lambda s: s[0].encode()):
        for entry in sale["bus"] or []:
            key = new_id(sale, entry)
            if str(key) in split:
                patch = {"id": key, "bus": {**entry, "id": key, "oldId": entry["id"]}}
                split[str(key)] = {"_id": str(key), **patched({k: split[str(key)][k] for k in patch}, patch)}
    assert split != before and rows(market_split.market_partial_update(spark, store(scale))) == split


@pytest.mark.parametrize("scale", SCALES)
def test_newest_version_of_three_environments(spark, scale):
    found = {}
    exported = rows(json_hits_load(spark, store(scale)))
    for place, (origin, docs) in enumerate([("source", table(spark, scale, "sale_docs")), ("replica", table(spark, scale, "replica_docs")), ("export", exported)]):
        for key, doc in docs.items():
            for entry in doc["bus"] or []:
                entry.pop("nr_of_images", None)
            found.setdefault(key, []).append(((doc["updated_at"] is not None, doc["updated_at"], -place), {**doc, "origin": origin}))
    expected = {key: {**max(v, key=lambda one: one[0])[1], "versions": len(v)} for key, v in found.items()}
    assert {r["origin"] for r in expected.values()} == {"source", "replica", "export"}
    assert rows(sale_docs.environment_merge(spark, store(scale))) == expected


@pytest.mark.parametrize("scale", SCALES)
def test_rebuild_equals_replaying_changes_one_by_one(spark, scale):
    docs = table(spark, scale, "sale_docs")
    seen = {key: doc["updated_at"] for key, doc in docs.items()}
    changes = [r.asDict(recursive=True) for r in feed.parse_change_bodies(spark, store(scale)).collect()]
    random.Random(0).shuffle(changes)
    ignored = 0
    for c in sorted(changes, key=lambda c: (c["event_ts"], c["change_id"])):
        key, body = c["_id"], {f: c[f] for f in S.SALE_BODY.fieldNames()}
        if seen.get(key) and c["event_ts"] <= seen[key]:
            ignored += 1
        elif c["action"] == "index" or (c["action"] == "create" and key not in docs):
            docs[key] = {"_id": key, **body}
        elif c["action"] == "update" and key in docs:
            docs[key] = {**docs[key], **{f: v for f, v in body.items() if c[f"has_{f}"]}}
    for doc in docs.values():
        for entry in doc["bus"] or []:
            first = (entry["locales"] or [None])[0] or {}
            entry["nr_of_images"] = len(first.get("images") or [])
    assert ignored and rows(feed.rebuild_with_catch_up(spark, store(scale))) == docs


def test_merging_back_twice_changes_nothing(spark):
    from docshift.operators.split import merge_children_back

    root = store("sf0.001")
    split = read_table(spark, root, "market_docs")
    once, _ = merge_children_back(read_table(spark, root, "sale_docs"), split, ["active", "locales"])
    twice, unclaimed = merge_children_back(once, split, ["active", "locales"])
    assert rows(twice) == rows(once)
    assert 0 < unclaimed.count() < split.count() and set(unclaimed.columns) == set(split.columns)


def test_objects_merge_at_every_depth(spark):
    from docshift.operators.writers import update

    inner = "o struct<x:int,y:int,deep:struct<z:string,list:array<int>>>"
    target = spark.createDataFrame([("a", ((1, 2, ("p", [1, 2])))), ("b", None), ("c", (5, 6, None))], f"_id string, {inner}")
    patches = spark.createDataFrame(
        [("a", 1, (9, None, (None, [3]))), ("a", 2, (None, None, ("q", None))), ("b", 1, (None, 7, None)), ("x", 1, None), ("c", 1, None)],
        f"_id string, n int, {inner}",
    )
    after, rejected = update(target, patches, order=["n"])
    found = {r["_id"]: r["o"] and r["o"].asDict(recursive=True) for r in after.collect()}
    assert found == {
        "a": {"x": 9, "y": 2, "deep": {"z": "q", "list": [3]}},
        "b": {"x": None, "y": 7, "deep": None},
        "c": {"x": 5, "y": 6, "deep": None},
    }
    assert [tuple(r) for r in rejected.collect()] == [("x", "missing")]
    single = patches.where(F.col("n") == 1).drop("n")
    assert {r["_id"]: r["o"] and r["o"]["y"] for r in update(target, single)[0].collect()} == {"a": 2, "b": 7, "c": 6}


@pytest.mark.parametrize("scale", SCALES)
def test_history_equals_replaying_changes_one_by_one(spark, scale):
    docs, expected = table(spark, scale, "replica_docs"), {}
    for key, doc in docs.items():
        expected[key] = [{**doc, "change_id": None, "valid_from": None}]
    changes = [r.asDict(recursive=True) for r in feed.parse_change_bodies(spark, store(scale)).collect()]
    for c in sorted(changes, key=lambda c: (c["event_ts"], c["change_id"])):
        key, body = c["_id"], {f: c[f] for f in S.SALE_BODY.fieldNames()}
        for entry in body["bus"] or []:
            entry["nr_of_images"] = None
        if c["action"] == "index" or (c["action"] == "create" and key not in docs):
            docs[key] = {"_id": key, **body}
        elif c["action"] == "update" and key in docs:
            docs[key] = {**docs[key], **{f: v for f, v in body.items() if c[f"has_{f}"]}}
        else:
            continue
        expected.setdefault(key, [None]).append({**docs[key], "change_id": c["change_id"], "valid_from": c["event_ts"]})
    found = {(r["_id"], r["version"]): r.asDict(recursive=True) for r in feed.document_history(spark, store(scale)).collect()}
    rebuilt = {}
    for key, versions in expected.items():
        for n, doc in enumerate(versions):
            if doc:
                after = versions[n + 1]["valid_from"] if n + 1 < len(versions) else None
                rebuilt[key, n] = {**doc, "version": n, "valid_to": after}
    assert len(found) > len(docs) and found == rebuilt


@pytest.mark.parametrize("scale", SCALES)
def test_bulk_requests_read_back_in_order(spark, scale):
    expected, place = {}, 0
    for _, sale in sorted(table(spark, scale, "sale_docs").items(), key=lambda s: s[0].encode()):
        children = [e for e in sale["bus"] or [] if e["bu"] != "br"]
        for entry in children:
            key = new_id(sale, entry)
            if key is not None:
                expected.setdefault(place // 500, []).append({"_id": str(key), "id": key, "bus": {**entry, "id": key, "oldId": entry["id"]}})
        place += bool(children)
    found = market_split.bulk_request_export(spark, store(scale))
    assert len(found.select("request").distinct().collect()) == len(expected)
    rows_found = {(r["request"], r["pos"]): {k: v for k, v in r.asDict(recursive=True).items() if k not in ("request", "pos")} for r in found.collect()}
    assert rows_found == {(request, pos): doc for request, docs in expected.items() for pos, doc in enumerate(docs)}
