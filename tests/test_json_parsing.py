"""Validation and typing of change bodies and export lines, on made-up odd rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from docshift import schema as S
from docshift.functions import json as J

from docshift.sources.feed import parse_changes
from docshift.sources.hits import load_hits

FEED_SCHEMA = "change_id long, _id string, action string, event_ts timestamp, ingest_ts timestamp, body string"
T0 = dt.datetime(2026, 3, 1, 10, 0, 0)

GOOD = '{"id": 5, "bus": [{"id": 7, "bu": "fr", "active": "published", "locales": [{"images": ["x"], "criteria_filters": []}]}], "tech_histo": null, "updated_at": "2026-03-01T10:00:00Z", "extra": {"a": [1]}}'

# Bodies made up for the test, several deliberately broken.
FEED = [
    (1, "a", "index", T0, T0, GOOD),
    (2, "a", " UPDATE ", T0, T0, '{"bus": null}'),
    (3, "a", "index", T0, T0, '{"id": "5"}'),
    (4, "a", "index", T0, T0, '{"id": 5, "bus": {"id": 1}}'),
    (5, "a", "index", T0, T0, '{"bus": [{"id": "7", "bu": "fr"}]}'),
    (6, "a", "index", T0, T0, '{"id": 5, "bus": [{"id": 7'),
    (7, "a", "index", T0, T0, None),
    (8, "a", "delete", T0, T0, "{}"),
    (9, "a", "create", None, T0, "{}"),
    (10, "a", "create", T0, T0, "{}"),
    (11, "a", "update", T0, T0, '{"updated_at": "not a time"}'),
    (12, "a", None, T0, T0, "{}"),
    (13, "a", "index", T0, T0, "[1, 2]"),
    (14, "a", "update", T0, T0, '{"tech_histo": [{"code": 1, "label": "v1"}], "updated_at": "2026-03-01T12:00:00.5+02:00"}'),
    (1, "a", "index", T0, T0, GOOD),
]


def test_change_bodies(spark):
    valid, quarantined = parse_changes(spark.createDataFrame(FEED, FEED_SCHEMA))
    v = {r.change_id: r for r in valid.collect()}
    q = {r.change_id: r.reason for r in quarantined.collect()}
    assert sorted(v) == [1, 2, 10, 14]
    assert v[1]["id"] == 5 and v[1]["bus"][0]["id"] == 7 and v[1]["updated_at"] == dt.datetime(2026, 3, 1, 10, 0, 0)
    assert v[1].has_id and v[1].has_bus and v[1].has_tech_histo and v[1].has_updated_at
    assert v[2].action == "update" and v[2].has_bus and v[2]["bus"] is None and not v[2].has_id
    assert not any([v[10].has_id, v[10].has_bus, v[10].has_tech_histo, v[10].has_updated_at])
    assert v[14]["updated_at"] == dt.datetime(2026, 3, 1, 10, 0, 0, 500000)
    assert q == {
        3: "bad field id",
        4: "bad field bus",
        5: "bad field bus",
        6: "body is not a JSON object",
        7: "no body",
        8: "unsupported action",
        9: "no event time",
        11: "bad field updated_at",
        12: "unsupported action",
        13: "body is not a JSON object",
    }


HIT = '{"_index": "i", "_type": "t", "_id": "%s", "_score": 1.0, "_source": %s}'

# Export lines made up for the test, several deliberately broken.
LINES = [
    (1, "s", HIT % ("10", '{"id": 10, "bus": [], "tech_histo": null, "updated_at": "2026-03-01T00:00:00Z"}')),
    (2, "s", "   " + HIT % ("11", '{"id": 11, "bus": null, "label": "caf\\u00e9"}') + "\r"),
    (3, "s", ""),
    (4, "s", HIT % ("12", '{"id": "12"}')),
    (5, "s", '{"_id": "13"}'),
    (6, "s", '{"_source": {"id": 1}}'),
    (7, "s", HIT % ("14", '{"id": 14, "bus": {"id": 1}}')),
    (8, "s", HIT % ("10", '{"id": 99, "bus": [{"id": 1, "bu": "été", "active": null, "locales": null}]}')),
    (9, "s", HIT % ("15", '{"id": 15, "bus": [{"id": "x"}]}')),
    (10, "s", '{"_id": "16", "_source": {"id": 16'),
]


def test_export_lines(spark):
    docs, quarantined = load_hits(spark.createDataFrame(LINES, "line_no long, shard string, line string"))
    d = {r["_id"]: r for r in docs.collect()}
    assert sorted(d) == ["10", "11"]
    # line 8 repeats id 10 and wins as the greater line number
    assert d["10"]["id"] == 99 and d["10"]["bus"][0]["bu"] == "été"
    assert d["11"]["bus"] is None and d["11"]["updated_at"] is None
    q = {r.line_no: r.reason for r in quarantined.collect()}
    assert sorted(q) == [3, 4, 5, 6, 7, 9, 10]
    assert q[4] == "bad field _source.id" and q[7] == "bad field _source.bus" and q[9] == "bad field _source.bus"
    assert q[5] == "missing or non-object _source" and q[6] == "missing or non-string _id"


@pytest.mark.parametrize("body, misfit", [
    ('{"bus": [{"locales": [{"images": [5]}]}]}', "bus"),
    ('{"bus": [{"locales": [{"images": "x"}]}]}', "bus"),
    ('{"bus": [{"locales": ["oops"]}]}', "bus"),
    ('{"bus": [{"locales": [{"images": ["a", null], "criteria_filters": [{"name": "n"}]}, null]}]}', None),
    ('{"bus": [{"new": 1, "locales": [{"images": ["a"]}]}]}', None),
    ('{"updated_at": "10:30"}', "updated_at"),
    ('{"updated_at": "2026-03-01T10:30:00Z"}', None),
])
def test_every_level_is_checked(spark, body, misfit):
    parsed = spark.createDataFrame([(body,)], "b string").select(F.try_parse_json("b").alias("v"))
    assert parsed.select(J.first_misfit(F.col("v"), S.SALE_BODY)).first()[0] == misfit
