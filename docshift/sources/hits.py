"""Raw JSON-lines search exports: validate, type and key each hit.

A line holds one search hit ``{"_index", "_type", "_id", "_score",
"_source"}``.  It is trimmed, parsed once into a VARIANT and checked against
the declared sale schema in the JVM (see :mod:`docshift.functions.json`), so
no schema is inferred and a value of the wrong JSON type is refused instead
of being coerced.  Rejected lines keep their ``line_no`` and a reason.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docshift import schema as S
from docshift.functions import json as J
from docshift.operators.split import resolve_by_key
from docshift.session import materialize, spread

from docshift.udf import ship_by_value

ship_by_value(__name__)

REASON_NOT_JSON = "not a JSON object"
REASON_NO_ID = "missing or non-string _id"
REASON_NO_SOURCE = "missing or non-object _source"


def classify_hits(lines: DataFrame) -> DataFrame:
    """Add ``_hit`` (parsed VARIANT), ``_src`` (its ``_source``) and ``reason`` (NULL when valid)."""
    hit = F.col("_hit")
    src = J.field(hit, "_source")
    doc_id = J.field(hit, "_id")
    misfit = F.col("_misfit")
    reason = (
        F.when(hit.isNull() | ~J.is_object(hit), F.lit(REASON_NOT_JSON))
        .when(doc_id.isNull() | (J.kind(doc_id) != F.lit("STRING")), F.lit(REASON_NO_ID))
        .when(F.col("_src").isNull() | ~J.is_object(F.col("_src")), F.lit(REASON_NO_SOURCE))
        .when(misfit.isNotNull(), F.concat(F.lit("bad field _source."), misfit))
    )
    return (
        spread(lines).withColumn("_hit", J.parse(F.col("line")))
        .withColumn("_src", src)
        .withColumn("_misfit", J.first_misfit(F.col("_src"), S.SALE_BODY))
        .withColumn("reason", reason)
    )


def parse_hits(lines: DataFrame) -> DataFrame:
    """One frame per line: ``reason`` (NULL when valid) and, for valid lines, the typed document.

    Each line is parsed and checked once; keep or checkpoint this frame when
    both the documents and the quarantine are needed.
    """
    valid = F.col("reason").isNull()
    classified = classify_hits(lines).withColumn("_doc", F.when(valid, J.typed(F.col("_src"), S.SALE_BODY)))
    doc = F.col("_doc")
    return classified.select(
        "line_no",
        "shard",
        "line",
        "reason",
        F.when(valid, F.try_variant_get(F.col("_hit"), "$._id", "string")).alias("_id"),
        *[doc[f].alias(f) for f in S.SALE_BODY.fieldNames()],
    )


def typed_hits(parsed: DataFrame) -> DataFrame:
    """Valid hits as sale documents, with their ``line_no``."""
    return parsed.where(F.col("reason").isNull()).select(*S.SALE_COLUMNS, "line_no")


def hit_quarantine(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select("line_no", "shard", "line", "reason")


def latest_per_id(docs: DataFrame) -> DataFrame:
    """One document per ``_id``: the one from the greatest ``line_no``."""
    return resolve_by_key(docs, "_id", ["line_no"], S.SALE_COLUMNS + ["line_no"]).select(*S.SALE_COLUMNS)


def load_hits(lines: DataFrame):
    """Return ``(documents, quarantined)``; a repeated ``_id`` keeps the line with the greatest ``line_no``."""
    parsed = materialize(parse_hits(lines), "parsed_hits")
    return latest_per_id(typed_hits(parsed)), hit_quarantine(parsed)


def duplicate_ids(lines: DataFrame) -> DataFrame:
    """Ids found on two or more lines that are JSON objects with a string ``_id``, and their distinct texts.

    Texts are compared by their SHA-256 digest, so only digests are shuffled.
    """
    text = F.trim(F.col("line"), F.lit(J.WHITESPACE))
    hit = J.parse(F.col("line"))
    doc_id = J.field(hit, "_id")
    keyed = lines.select(
        F.when(J.is_object(hit) & (J.kind(doc_id) == F.lit("STRING")), F.try_variant_get(hit, "$._id", "string")).alias(
            "_id"
        ),
        text.alias("text"),
    ).where(F.col("_id").isNotNull())
    return (
        keyed.groupBy("_id")
        .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct(F.sha2("text", 256)).alias("variants"))
        .where(F.col("lines") >= 2)
    )


def _json_kind(value) -> str:
    if value is None:
        return "null"
    if isinstance(value, bool):
        return "boolean"
    if isinstance(value, (int, float)):
        return "number"
    if isinstance(value, str):
        return "string"
    if isinstance(value, list):
        return "array"
    return "object"


def _paths(value, path: str, out: set) -> None:
    out.add((path, _json_kind(value)))
    if isinstance(value, dict):
        for k, v in value.items():
            _paths(v, f"{path}.{k}", out)
    elif isinstance(value, list):
        for v in value:
            _paths(v, f"{path}[]", out)


@F.pandas_udf(T.ArrayType(T.StringType()))
def source_path_types(texts: pd.Series) -> pd.Series:
    """Distinct ``path<TAB>json type`` pairs of every value under ``_source`` of each hit."""
    def one(text):
        try:
            hit = json.loads(text)
        except ValueError:
            return []
        out: set = set()
        if isinstance(hit, dict) and "_source" in hit:
            _paths(hit["_source"], "_source", out)
        return [f"{p}\t{k}" for p, k in sorted(out)]

    return texts.map(one)


def schema_conflicts(lines: DataFrame) -> DataFrame:
    """Field paths under ``_source`` whose non-null JSON type varies between lines."""
    hit = J.parse(F.col("line"))
    objects = spread(lines).where(J.is_object(hit)).select(
        "line_no", F.trim(F.col("line"), F.lit(J.WHITESPACE)).alias("text")
    )
    pairs = objects.select("line_no", F.explode(source_path_types(F.col("text"))).alias("pt"))
    typed = pairs.select(
        "line_no", F.split_part(F.col("pt"), F.lit("\t"), F.lit(1)).alias("path"), F.split_part(F.col("pt"), F.lit("\t"), F.lit(2)).alias("type")
    ).where(F.col("type") != F.lit("null"))
    return (
        typed.groupBy("path")
        .agg(F.array_sort(F.collect_set("type")).alias("types"), F.count_distinct("line_no").alias("lines"))
        .where(F.size("types") > 1)
    )
