"""Comparing Spark results with DuckDB results of reference SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = [
    "sale_docs", "replica_docs", "doc_changes", "hit_lines", "flat_docs", "sale_db",
    "index_mappings", "mapping_overrides", "migrations", "alias_log",
]


def duck(root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    """A comparable, hashable form of a value from Spark or DuckDB."""
    if v is None:
        return None
    if hasattr(v, "asDict"):
        return tuple(sorted((k, norm(x)) for k, x in v.asDict(recursive=False).items()))
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return ("L",) + tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("T", v.isoformat())
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("F", round(v, 3), v)
    return v


def close(a, b) -> bool:
    """Equality of normalised values, with floats compared to a relative 1e-9."""
    if isinstance(a, tuple) and isinstance(b, tuple) and len(a) == len(b):
        if len(a) == 3 and a[:1] == ("F",) and b[:1] == ("F",):
            return math.isclose(a[2], b[2], rel_tol=1e-9, abs_tol=1e-9)
        return all(close(x, y) for x, y in zip(a, b))
    return a == b


def spark_rows(df):
    cols = df.columns
    return sorted((tuple(norm(r[c]) for c in cols) for r in df.collect()), key=repr), cols


def duck_rows(con, sql: str, cols):
    rel = con.sql(sql)
    names = rel.columns
    got = rel.fetchall()
    idx = [names.index(c) for c in cols]
    return sorted((tuple(norm(r[i]) for i in idx) for r in got), key=repr)


def assert_same(df, con, sql: str):
    left, cols = spark_rows(df)
    right = duck_rows(con, sql, cols)
    assert len(left) == len(right), f"row counts differ: spark {len(left)} vs sql {len(right)}"
    for a, b in zip(left, right):
        assert close(a, b), f"first difference:\nspark {a}\nsql   {b}"
