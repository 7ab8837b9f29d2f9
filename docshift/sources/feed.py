"""The change feed: bulk actions on sale documents, validated and parsed.

Rows sharing a ``change_id`` are redelivered copies of one change and are
identical, so they are reduced to one by ``change_id``.  Actions are compared
trimmed and lower-cased.  A valid change has a supported action, an event time
and a body that is a JSON object whose known fields fit the sale document
types; the others go to quarantine with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docshift import schema as S
from docshift.functions import json as J
from docshift.session import materialize, spread

ACTIONS = ["index", "create", "update"]
UNKNOWN_ACTION = "unknown"

REASON_BAD_ACTION = "unsupported action"
REASON_NO_EVENT_TIME = "no event time"
REASON_NO_BODY = "no body"
REASON_NOT_OBJECT = "body is not a JSON object"

BODY_FIELDS = [f.name for f in S.SALE_BODY.fields]


def normal_action(action: Column) -> Column:
    """Action trimmed and lower-cased; NULL stays NULL."""
    return F.lower(F.trim(action))


def action_or_unknown(action: Column) -> Column:
    return F.coalesce(normal_action(action), F.lit(UNKNOWN_ACTION))


def distinct_changes(feed: DataFrame) -> DataFrame:
    """One row per ``change_id``: redelivered copies are identical, so any one is kept."""
    return feed.dropDuplicates(["change_id"])


def classify(feed: DataFrame) -> DataFrame:
    """Add ``action_n`` (normalised), the parsed ``_body`` VARIANT and ``reason`` (NULL when valid).

    The parse and the shape check each get their own column, so each runs
    once per row however often later expressions refer to it.
    """
    reason = (
        F.when(~F.coalesce(F.col("action_n").isin(*ACTIONS), F.lit(False)), F.lit(REASON_BAD_ACTION))
        .when(F.col("event_ts").isNull(), F.lit(REASON_NO_EVENT_TIME))
        .when(F.col("body").isNull(), F.lit(REASON_NO_BODY))
        .when(F.col("_body").isNull() | ~J.is_object(F.col("_body")), F.lit(REASON_NOT_OBJECT))
        .when(F.col("_misfit").isNotNull(), F.concat(F.lit("bad field "), F.col("_misfit")))
    )
    return (
        feed.withColumn("action_n", normal_action(F.col("action")))
        .withColumn("_body", J.parse(F.col("body")))
        .withColumn("_misfit", J.first_misfit(F.col("_body"), S.SALE_BODY))
        .withColumn("reason", reason)
    )


def parse_feed(feed: DataFrame, dedupe: bool = True) -> DataFrame:
    """One frame with every change: its ``reason`` (NULL when valid) and, for valid ones, the typed body.

    The JSON body is parsed and checked once here; keep this frame (or
    checkpoint it) when both the valid changes and the quarantine are needed.
    Columns: change_id, _id, action (normalised), raw_action, event_ts,
    ingest_ts, body, reason, the body fields and ``has_<field>`` flags.
    """
    rows = distinct_changes(feed) if dedupe else spread(feed)
    v = F.col("_body")
    valid = F.col("reason").isNull()
    classified = classify(rows).withColumn("_doc", F.when(valid, J.typed(v, S.SALE_BODY)))
    doc = F.col("_doc")
    cols = [
        "change_id",
        "_id",
        F.col("action_n").alias("action"),
        F.col("action").alias("raw_action"),
        "event_ts",
        "ingest_ts",
        "body",
        "reason",
    ]
    cols += [doc[f].alias(f) for f in BODY_FIELDS]
    cols += [(valid & J.field(v, f).isNotNull()).alias(f"has_{f}") for f in BODY_FIELDS]
    return classified.select(*cols)


def valid_changes(parsed: DataFrame) -> DataFrame:
    """Valid changes as typed partial documents, with ``has_<field>`` naming the fields the body sets."""
    return parsed.where(F.col("reason").isNull()).select(
        "change_id", "_id", "action", "event_ts", *BODY_FIELDS, *[f"has_{f}" for f in BODY_FIELDS]
    )


def quarantined_changes(parsed: DataFrame) -> DataFrame:
    """Invalid rows with their reason, as delivered."""
    return parsed.where(F.col("reason").isNotNull()).select(
        "change_id", "_id", F.col("raw_action").alias("action"), "event_ts", "ingest_ts", "body", "reason"
    )


def parse_changes(feed: DataFrame, dedupe: bool = True):
    """Return ``(valid, quarantined)`` for a change feed, parsed once into staged Parquet.

    Filtering the parsed frame on ``reason`` directly would let the optimizer
    push the whole check below the parse and run it twice; reading both
    results from the staged rows avoids that.
    """
    parsed = materialize(parse_feed(feed, dedupe), "parsed_feed")
    return valid_changes(parsed), quarantined_changes(parsed)
