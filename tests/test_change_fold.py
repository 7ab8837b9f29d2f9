"""The aggregation-based fold equals applying every change one at a time in event order."""

import datetime as dt
import random

from pyspark.sql import types as T

from docshift import schema as S
from docshift.operators.changes import apply_changes

FIELDS = ["id", "bus", "tech_histo", "updated_at"]

VALID = T.StructType(
    [
        T.StructField("change_id", T.LongType()),
        T.StructField("_id", T.StringType()),
        T.StructField("action", T.StringType()),
        T.StructField("event_ts", T.TimestampType()),
    ]
    + list(S.SALE_BODY.fields)
    + [T.StructField(f"has_{f}", T.BooleanType()) for f in FIELDS]
)


def bus(rng, with_count):
    if rng.random() < 0.2:
        return None
    out = []
    for _ in range(rng.randint(0, 2)):
        e = {"id": rng.randint(1, 9), "bu": rng.choice(["fr", "de", None]), "active": "draft", "locales": []}
        if with_count:
            e["nr_of_images"] = rng.choice([None, 3])
        out.append(e)
    return out


def value(rng, f, with_count=False):
    if rng.random() < 0.2:
        return None
    if f == "id":
        return rng.randint(1, 99)
    if f == "bus":
        return bus(rng, with_count)
    if f == "tech_histo":
        return [{"code": rng.randint(0, 2), "label": "v"}]
    return dt.datetime(2026, 3, 1) + dt.timedelta(hours=rng.randint(0, 5))


def scenario(rng, tag):
    ids = [f"{tag}-{i}" for i in range(3)]
    base = {}
    for i in ids:
        if rng.random() < 0.5:
            base[i] = {f: value(rng, f, True) for f in FIELDS}
    changes = []
    for n in range(rng.randint(1, 9)):
        action = rng.choice(["index", "create", "update", "update"])
        named = [f for f in FIELDS if action != "update" or rng.random() < 0.5]
        ch = {"change_id": rng.randint(1, 10**9), "_id": rng.choice(ids), "action": action,
              "event_ts": dt.datetime(2026, 3, 1) + dt.timedelta(minutes=rng.randint(0, 4))}
        for f in FIELDS:
            ch[f] = value(rng, f) if f in named else None
            ch[f"has_{f}"] = f in named
        changes.append(ch)
    return base, changes


def strip_counts(b):
    return None if b is None else [dict(e, nr_of_images=None) for e in b]


def sequential(base, changes):
    state = {k: dict(v) for k, v in base.items()}
    rejected = set()
    for ch in sorted(changes, key=lambda c: (c["event_ts"], c["change_id"])):
        doc = state.get(ch["_id"])
        fresh = {f: ch[f] for f in FIELDS}
        fresh["bus"] = strip_counts(fresh["bus"])
        if ch["action"] == "index":
            state[ch["_id"]] = fresh
        elif ch["action"] == "create":
            if doc is None:
                state[ch["_id"]] = fresh
            else:
                rejected.add(ch["change_id"])
        else:
            if doc is None:
                rejected.add(ch["change_id"])
            else:
                for f in FIELDS:
                    if ch[f"has_{f}"]:
                        doc[f] = strip_counts(ch[f]) if f == "bus" else ch[f]
    return state, rejected


def plain(v):
    if hasattr(v, "asDict"):
        return {k: plain(x) for k, x in v.asDict().items()}
    if isinstance(v, list):
        return [plain(x) for x in v]
    return v


def test_fold_equals_sequential_application(spark):
    rng = random.Random(7)
    base_rows, change_rows, expected, expected_rejects = [], [], {}, set()
    for s in range(60):
        base, changes = scenario(rng, f"s{s}")
        # change ids unique across scenarios
        for c in changes:
            c["change_id"] = c["change_id"] * 100 + s
        base_rows += [dict(_id=k, **v) for k, v in base.items()]
        change_rows += changes
        state, rej = sequential(base, changes)
        expected.update(state)
        expected_rejects |= rej
    base_df = spark.createDataFrame(base_rows, S.REPLICA_DOC) if base_rows else spark.createDataFrame([], S.REPLICA_DOC)
    valid_df = spark.createDataFrame(change_rows, VALID)
    after, rejected = apply_changes(base_df, valid_df)
    got = {r["_id"]: {f: plain(r[f]) for f in FIELDS} for r in after.collect()}
    assert got == expected
    assert {r.change_id for r in rejected.collect()} == expected_rejects


def test_late_create_takes_the_place_of_a_later_one(spark):
    t = lambda m: dt.datetime(2026, 3, 1, 0, m)
    mk = lambda cid, action, m, i: dict(change_id=cid, _id="x", action=action, event_ts=t(m), id=i, bus=None, tech_histo=None,
                                       updated_at=None, has_id=True, has_bus=True, has_tech_histo=True, has_updated_at=True)
    # the create with the later event arrived first; the earlier one arrived late
    changes = spark.createDataFrame([mk(2, "create", 5, 20), mk(1, "create", 1, 10)], VALID)
    after, rejected = apply_changes(spark.createDataFrame([], S.REPLICA_DOC), changes)
    assert [r["id"] for r in after.collect()] == [10]
    assert [(r.change_id, r.reason) for r in rejected.collect()] == [(2, "exists")]
