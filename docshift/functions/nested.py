"""Edits of nested sale documents expressed with higher-order functions.

Arrays are rewritten with ``transform``, never by exploding and regrouping,
so order and length are kept, NULL arrays stay NULL and no shuffle is needed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from docshift import schema as S

# Name of the board filter whose code and label are exchanged, and the
# destination filter name with its renamed form, as used by criteria version 1.
BOARD_FILTER = "c.pe"
DESTINATION_FILTER = "_c.de"
DESTINATION_FILTER_RENAMED = "_c_de"

# Label recorded with criteria version 1 in the migration history.
CRITERIA_V1_LABEL = "Version 1: board code and label exchanged, destination filter renamed"


def first_locale_image_count(entry: Column) -> Column:
    """Number of images of the entry's first locale; 0 when any level is missing."""
    return F.coalesce(F.array_size(F.get(entry["locales"], 0)["images"]), F.lit(0)).cast("int")


def with_image_counts(bus: Column) -> Column:
    """Set ``nr_of_images`` on every market entry from its first locale."""
    return F.transform(bus, lambda b: b.withField("nr_of_images", first_locale_image_count(b)))


def rewrite_filter(f: Column) -> Column:
    """Criteria version 1 on one filter: swap code and label of board filters, rename destinations."""
    swapped = F.struct(f["name"].alias("name"), f["label"].alias("code"), f["code"].alias("label"))
    renamed = f.withField("name", F.lit(DESTINATION_FILTER_RENAMED))
    return (
        F.when(f["name"] == F.lit(BOARD_FILTER), swapped)
        .when(f["name"] == F.lit(DESTINATION_FILTER), renamed)
        .otherwise(f)
    )


def rewrite_criteria(bus: Column) -> Column:
    """Apply :func:`rewrite_filter` to every filter of every locale of every market entry."""
    return F.transform(
        bus,
        lambda b: b.withField(
            "locales",
            F.transform(
                b["locales"],
                lambda loc: loc.withField("criteria_filters", F.transform(loc["criteria_filters"], rewrite_filter)),
            ),
        ),
    )


def version_struct(code: int, label: str) -> Column:
    return F.struct(F.lit(code).cast("int").alias("code"), F.lit(label).cast("string").alias("label"))


def append_version(history: Column, code: int, label: str) -> Column:
    """History with ``{code, label}`` appended; a NULL history becomes a one-element array."""
    empty = F.array().cast(S.HISTORY)
    return F.array_append(F.coalesce(history, empty), version_struct(code, label))
