"""Selecting documents by a search body: nested ``bool``, ``match`` and ``nested`` conditions as one Spark condition.

A migration's selection can be written down as configuration::

    {"bool": {"must_not": {"match": {"tech_histo.code": 1}},
              "must": {"nested": {"path": "bus", "query": {"match": {"bus.active": "draft"}}}}}}

The result is an ordinary ``Column`` of higher-order functions, so the selection runs in the scan's stage without
a shuffle, and only the columns that it names are read.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docshift.functions.predicates import is_true

CLAUSES = ("must", "must_not", "should")


@dataclass(frozen=True)
class Scope:
    """What the field paths below ``path`` mean: the document itself, or one element of a nested array in it."""

    path: str
    value: Column | None
    type: T.DataType


def search_condition(body: dict | str | None, schema: T.StructType) -> Column:
    """The condition that ``body``, a search body or its JSON text, sets for documents of ``schema``; never NULL.

    ``match`` holds if the field equals the value exactly, below an array in any element; NULL and missing fields
    never match.  ``nested`` holds if one single element at ``path`` meets the inner query, whose fields below
    ``path`` then mean that element's.  ``bool`` holds if all of ``must`` and none of ``must_not`` hold and, where
    there is a ``should`` but no ``must``, at least one of ``should``.  An empty body selects everything; any other
    condition raises ``ValueError``.
    """
    body = json.loads(body) if isinstance(body, str) else body
    if isinstance(body, dict) and "query" in body:
        if len(body) > 1:
            raise ValueError(f"unsupported search options {sorted(set(body) - {'query'})}")
        body = body["query"]
    return _condition(body, [Scope("", None, schema)]) if body else F.lit(True)


def _condition(query, scopes: list[Scope]) -> Column:
    if not isinstance(query, dict) or len(query) != 1:
        raise ValueError(f"not a single condition: {json.dumps(query)}")
    (kind, content), = query.items()
    if kind not in ("bool", "match", "nested") or not isinstance(content, dict):
        raise ValueError(f"unsupported condition {json.dumps(query)}")
    return {"bool": _bool, "match": _match, "nested": _nested}[kind](content, scopes)


def _bool(content: dict, scopes: list[Scope]) -> Column:
    if unknown := set(content) - set(CLAUSES):
        raise ValueError(f"unsupported bool clauses {sorted(unknown)}")
    given = {name: content.get(name, []) for name in CLAUSES}
    parts = {name: [_condition(q, scopes) for q in (c if isinstance(c, list) else [c])] for name, c in given.items()}
    needed = parts["must"] + [~c for c in parts["must_not"]]
    if parts["should"] and not parts["must"]:
        needed.append(reduce(Column.__or__, parts["should"]))
    return reduce(Column.__and__, needed, F.lit(True))


def _match(content: dict, scopes: list[Scope]) -> Column:
    if len(content) != 1:
        raise ValueError(f"match takes one field: {json.dumps(content)}")
    (field, value), = content.items()
    if isinstance(value, (dict, list)):
        raise ValueError(f"match takes a plain value: {json.dumps(content)}")
    return _any_at(field, scopes, lambda found, dtype: _equals(found, dtype, value))


def _nested(content: dict, scopes: list[Scope]) -> Column:
    if set(content) != {"path", "query"} or not isinstance(content["path"], str):
        raise ValueError(f"nested takes a path and a query: {json.dumps(content)}")
    path, query = content["path"], content["query"]

    def test(element: Column, dtype: T.DataType) -> Column:
        return _condition(query, [*scopes, Scope(path, element, dtype)]) if query else F.lit(True)

    found = _any_at(path, scopes, test, elements=True)
    _condition(query, scopes) if query else None  # a path that no document has must not hide a wrong query
    return found


def _any_at(path: str, scopes: list[Scope], test: Callable[[Column, T.DataType], Column], elements: bool = False) -> Column:
    """True if ``test`` holds for a value at ``path``, looked for in the innermost scope that holds the path."""
    scope = next(s for s in reversed(scopes) if not s.path or path.startswith(s.path + "."))
    names = path[len(scope.path) + 1 :].split(".") if scope.path else path.split(".")

    def walk(value, dtype: T.DataType, names: list[str]) -> Column:
        if isinstance(dtype, T.ArrayType):
            return is_true(F.exists(value, lambda e: is_true(walk_element(e, dtype.elementType, names))))
        if not names:
            return value.isNotNull() & test(value, dtype) if elements else test(value, dtype)
        if not isinstance(dtype, T.StructType) or names[0] not in dtype.fieldNames():
            return F.lit(False)
        inner = F.col(f"`{names[0]}`") if value is None else value.getField(names[0])
        return walk(inner, dtype[names[0]].dataType, names[1:])

    def walk_element(value: Column, dtype: T.DataType, names: list[str]) -> Column:
        # an element is one even if it is null: it then lacks every field
        return test(value, dtype) if elements and not names and not isinstance(dtype, T.ArrayType) else walk(value, dtype, names)

    return walk(scope.value, scope.type, names)


def _equals(field: Column, dtype: T.DataType, value) -> Column:
    if isinstance(value, bool):
        fits = isinstance(dtype, T.BooleanType)
    elif isinstance(value, (int, float)):
        fits = isinstance(dtype, T.NumericType)
    else:
        fits = isinstance(value, str) and isinstance(dtype, (T.StringType, T.TimestampType, T.DateType))
    if not fits:
        return F.lit(False)
    wanted = F.lit(value)
    return is_true(field == (wanted if isinstance(dtype, (T.StringType, T.NumericType, T.BooleanType)) else wanted.try_cast(dtype)))
