"""Small hand-built sale documents for tests, including odd ones (NULLs, empty arrays, unknown markets)."""

from __future__ import annotations

import datetime as dt

from docshift import schema as S


def entry(id, bu, active, locales):
    return {"id": id, "bu": bu, "active": active, "locales": locales}


def locale(images, filters):
    return {"images": images, "criteria_filters": [{"name": n, "code": c, "label": l} for n, c, l in filters] if filters is not None else None}


A = locale(["a", "b"], [("c.pe", "Half board", "HB"), ("_c.de", "es", "Spain")])
B = locale(["c"], [("c.pe", "Full board", "FB")])
C = locale(None, [])
D = locale(["d"], [("c.pe", "BB", "Breakfast")])

TS = dt.datetime(2026, 4, 1, 12, 0, 0)

SALES = [
    {"_id": "1", "id": 1, "bus": [entry(11, "fr", "published", [A, B]), entry(12, "uk", "draft", []), entry(13, "br", "published", None)], "tech_histo": None, "updated_at": TS},
    {"_id": "2", "id": 2, "bus": [entry(21, "br", "published", [C])], "tech_histo": [{"code": 0, "label": "v0"}], "updated_at": None},
    {"_id": "3", "id": 3, "bus": [], "tech_histo": None, "updated_at": TS},
    {"_id": "4", "id": 4, "bus": [entry(41, "de", None, [D]), entry(42, "de", "published", [])], "tech_histo": [{"code": 1, "label": "v1"}], "updated_at": TS},
    {"_id": "6", "id": 6, "bus": [entry(61, "xx", "published", [])], "tech_histo": None, "updated_at": TS},
    {"_id": "100001", "id": 100001, "bus": [entry(51, "fr", "published", [])], "tech_histo": None, "updated_at": TS},
]


def sales(spark, rows=None):
    return spark.createDataFrame(rows if rows is not None else SALES, S.SALE_DOC)
