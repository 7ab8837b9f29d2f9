"""Profiles of a sale collection taken before planning a migration.

Nested arrays are flattened with ``posexplode`` (narrow, no shuffle) and
counted with one aggregation per question; per-document facts such as "this
document holds that code" are worked out inside the row first, so no
(document, value) grouping has to be shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docshift.functions.nested import first_locale_image_count, rewrite_filter


def market_entries(docs: DataFrame) -> DataFrame:
    """One row per market entry: ``_id``, ``pos``, ``entry``."""
    return docs.select("_id", F.posexplode("bus").alias("pos", "entry")).withColumn("pos", F.col("pos").cast("int"))


def image_counts_per_entry(docs: DataFrame) -> DataFrame:
    return market_entries(docs).select(
        "_id", "pos", F.col("entry.bu").alias("bu"), first_locale_image_count(F.col("entry")).alias("nr_of_images")
    )


def market_profile(docs: DataFrame) -> DataFrame:
    """Per ``bu`` exactly as stored: entries, distinct documents, published entries, first-locale images."""
    bus_codes = F.transform(F.col("bus"), lambda b: b["bu"])
    rows = docs.select("_id", "bus", F.posexplode("bus").alias("pos", "entry"))
    # An entry is the first of its market in the document when no earlier entry has the same bu.
    first_in_doc = ~F.exists(F.slice(bus_codes, 1, F.col("pos")), lambda c: c.eqNullSafe(F.col("entry.bu")))
    first_in_doc = F.when(F.col("pos") == 0, F.lit(True)).otherwise(first_in_doc)
    return rows.groupBy(F.col("entry.bu").alias("bu")).agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_if(first_in_doc).alias("docs"),
        F.count_if(F.coalesce(F.col("entry.active") == F.lit("published"), F.lit(False))).alias("published"),
        F.sum(first_locale_image_count(F.col("entry"))).cast("long").alias("images"),
    )


def criteria_elements(docs: DataFrame) -> DataFrame:
    """One row per criteria filter with its positions: _id, bus_pos, locale_pos, filter_pos, filter."""
    b = docs.select("_id", F.posexplode("bus").alias("bus_pos", "entry"))
    loc = b.select("_id", "bus_pos", F.posexplode("entry.locales").alias("locale_pos", "locale"))
    flt = loc.select(
        "_id", "bus_pos", "locale_pos", F.posexplode("locale.criteria_filters").alias("filter_pos", "filter")
    )
    return flt.select(
        "_id",
        F.col("bus_pos").cast("int"),
        F.col("locale_pos").cast("int"),
        F.col("filter_pos").cast("int"),
        "filter",
    )


def rewritten_criteria(docs: DataFrame) -> DataFrame:
    f = rewrite_filter(F.col("filter"))
    return criteria_elements(docs).select(
        "_id", "bus_pos", "locale_pos", "filter_pos", f["name"].alias("name"), f["code"].alias("code"), f["label"].alias("label")
    )


def criteria_inventory(docs: DataFrame) -> DataFrame:
    """Per (name, code, label) exactly as stored: elements and distinct documents."""
    flt = criteria_elements(docs)
    return flt.groupBy(
        F.col("filter.name").alias("name"), F.col("filter.code").alias("code"), F.col("filter.label").alias("label")
    ).agg(F.count(F.lit(1)).alias("n"), F.count_distinct("_id").alias("docs"))


def version_coverage(docs: DataFrame) -> DataFrame:
    """Per history code: documents holding it, and documents holding it more than once."""
    codes = F.array_distinct(F.transform(F.col("tech_histo"), lambda h: h["code"]))
    per_doc = docs.select("tech_histo", F.explode(codes).alias("code"))
    occurrences = F.size(F.filter(F.col("tech_histo"), lambda h: h["code"].eqNullSafe(F.col("code"))))
    return per_doc.groupBy("code").agg(
        F.count(F.lit(1)).alias("docs"), F.count_if(occurrences > 1).alias("repeated")
    )


def id_problems(docs: DataFrame) -> DataFrame:
    """Documents whose ``id`` is missing or disagrees with the key read as a base-10 integer."""
    digits = F.coalesce(F.col("_id").rlike("^[0-9]+\\z"), F.lit(False))
    as_number = F.when(digits, F.col("_id").try_cast("decimal(38,0)"))
    same = F.coalesce(as_number == F.col("id").cast("decimal(38,0)"), F.lit(False))
    problem = F.when(F.col("id").isNull(), F.lit("missing id")).when(~digits | ~same, F.lit("mismatch"))
    return docs.select("_id", "id", problem.alias("problem")).where(F.col("problem").isNotNull())
