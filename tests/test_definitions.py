import datetime as dt
from pyspark.sql import types as T
from docshift.operators import aliases as A

LOG = "action_id long, acted_at timestamp, alias string, index_name string, action string"
t = lambda d: dt.datetime(2026, 3, d)


def test_alias_replay_and_overlaps(spark):
    log = spark.createDataFrame(
        [
            (1, t(1), "r", "v1", "add"),
            (2, t(2), "r", "v1", "add"),
            (3, t(3), "r", "v9", "remove"),
            (4, t(4), "r", "v2", "add"),
            (5, t(5), "r", "v3", "add"),
            (6, t(6), "r", "v1", "remove"),
            (7, t(7), "r", "v2", "remove"),
            (8, t(8), "r", "v4", "add"),
            (9, t(9), "w", "x", "add"),
        ],
        LOG,
    )
    held = {(r.alias, r.index_name): r.since for r in A.holdings(log).collect()}
    assert held == {("r", "v3"): t(5), ("r", "v4"): t(8), ("w", "x"): t(9)}
    assert {(r.alias, r.index_name) for r in A.holdings_as_of(log, "2026-03-04 12:00:00").collect()} == {("r", "v1"), ("r", "v2")}
    periods = sorted((r.start_at, r.end_at, r.max_indexes) for r in A.overlap_periods(log).collect())
    assert periods == [(t(4), t(7), 3), (t(8), None, 2)]
    switched = {(r.alias, r.index_name) for r in A.switch_alias(log, "r", "v9").collect()}
    assert switched == {("r", "v9"), ("w", "x")}


MAP = "entry_id long, index_name string, doc_type string, field_path string, field_type string, index_opt string"
