"""Null-safe document predicates.

Each predicate returns a boolean Column that is never NULL, so it can be
negated and combined with ``&`` and ``|`` under two-valued logic: a document
that lacks a field behaves as if the inner test were false.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of Unicode letters or digits.
TOKEN_PATTERN = r"[\p{L}\p{Nd}]+"


def tokens(text: Column) -> Column:
    """Lower-cased word tokens of ``text`` as an array; NULL text gives NULL."""
    return F.transform(F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0), F.lower)


def shares_token(text: Column, query: str) -> Column:
    """True when ``text`` and the query text have a word in common."""
    wanted = F.array_distinct(tokens(F.lit(query)))
    return F.coalesce(F.arrays_overlap(F.array_distinct(tokens(text)), wanted), F.lit(False))


def matches(text: Column, query: str, analyzed: bool = True) -> Column:
    """Field match: shared word tokens for analysed text, exact NULL-safe equality otherwise."""
    if analyzed:
        return shares_token(text, query)
    return text.eqNullSafe(F.lit(query))


def is_true(cond: Column) -> Column:
    """Two-valued view of ``cond``: NULL counts as false."""
    return F.coalesce(cond, F.lit(False))


def must_not(cond: Column) -> Column:
    """Negation in which a document missing the tested field passes."""
    return ~is_true(cond)


def nested_any(array: Column, test: Callable[[Column], Column]) -> Column:
    """True if some element of ``array`` satisfies ``test``; false for a NULL or empty array."""
    return is_true(F.exists(array, lambda e: is_true(test(e))))


def not_exactly(value: Column, literal: str) -> Column:
    """True unless ``value`` equals ``literal`` exactly; NULL counts as different."""
    return ~value.eqNullSafe(F.lit(literal))


def has_unpublished_entry(bus: Column) -> Column:
    """Some market entry's ``active`` is not exactly 'published' (NULL included)."""
    return nested_any(bus, lambda b: not_exactly(b["active"], "published"))


def holds_version(history: Column, code: int) -> Column:
    """The migration history holds an element with this version code."""
    return nested_any(history, lambda h: h["code"] == F.lit(code))


def in_time_range(ts: Column, start, end) -> Column:
    """``start <= ts < end``; a NULL ``ts`` never matches.

    Written without ``coalesce`` so the optimizer can push the bounds into
    the Parquet scan; the explicit NULL test keeps the result two-valued.
    """
    return ts.isNotNull() & (ts >= F.lit(start).cast("timestamp")) & (ts < F.lit(end).cast("timestamp"))
