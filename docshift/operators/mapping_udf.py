"""Per-document Python functions over a DataFrame, batched through Arrow.

When a transform cannot be written as Column expressions, a plain Python
function ``fn(doc: dict, key: str) -> dict`` is applied with ``mapInArrow``:
rows cross into Python one Arrow batch at a time and come back with a
declared schema.  The source key is always written back over whatever key
the function's result holds.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from docshift.operators.split import MARKET_OFFSETS, SKIPPED_MARKET
from docshift.session import spread
from docshift.udf import ship_by_value

ship_by_value(__name__)

# Documents that are Python objects at the same time: as such they take many times their size in Arrow.
ROWS_AT_ONCE = 256


def _slices(batches):
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield batch.slice(start, ROWS_AT_ONCE)


def map_documents(
    docs: DataFrame, fn: Callable[[dict, str], dict], schema: T.StructType, key: str = "_id"
) -> DataFrame:
    """Apply ``fn`` to every document; the result keeps the source ``key``."""
    arrow_schema = to_arrow_schema(schema)
    names = schema.fieldNames()

    def run(batches):
        for batch in _slices(batches):
            out = []
            for doc in batch.to_pylist():
                result = dict(fn(dict(doc), doc[key]) or {})
                result[key] = doc[key]
                out.append({n: result.get(n) for n in names})
            yield pa.RecordBatch.from_pylist(out, schema=arrow_schema)

    return spread(docs).mapInArrow(run, schema)


def _child_schema(schema: T.StructType) -> T.StructType:
    return T.StructType(
        [T.StructField("parent_id", T.StringType()), T.StructField("pos", T.IntegerType())]
        + [T.StructField(f.name, f.dataType, True) for f in schema.fields]
    )


def _keyed_children(doc: dict, fn: Callable[[dict, str], list], names: list[str], key: str):
    for pos, child in enumerate(fn(dict(doc), doc[key]) or []):
        child = dict(child)
        if child.get(key) is None and child.get("id") is not None:
            child[key] = str(child["id"])
        yield {"parent_id": doc[key], "pos": pos} | {n: child.get(n) for n in names}


def split_documents(
    docs: DataFrame, fn: Callable[[dict, str], list], schema: T.StructType, key: str = "_id"
) -> DataFrame:
    """Apply ``fn`` returning a list of child documents; one output row per child.

    Each child is keyed by its own ``_id`` if set, else by its ``id`` as
    text; ``parent_id`` and the 0-based ``pos`` in the returned list are added.
    The parent itself is not written.
    """
    out_schema = _child_schema(schema)
    arrow_schema = to_arrow_schema(out_schema)
    names = schema.fieldNames()

    def run(batches):
        for batch in _slices(batches):
            out = [row for doc in batch.to_pylist() for row in _keyed_children(doc, fn, names, key)]
            yield pa.RecordBatch.from_pylist(out, schema=arrow_schema)

    return spread(docs).mapInArrow(run, out_schema)


def register_split(
    spark: SparkSession, name: str, fn: Callable[[dict, str], list], schema: T.StructType, key: str = "_id"
) -> None:
    """Make a splitting function callable in SQL as the table function ``name``, with the rows of :func:`split_documents`.

    It takes the fields that ``fn`` reads as a struct: ``SELECT c.* FROM sales s, LATERAL name(struct(s._id, s.bus)) c``.  Columns of the
    document can stand beside those of its children, and filters on it are applied before ``fn`` runs.
    """
    out_schema, names = _child_schema(schema), schema.fieldNames()

    class Split:
        def eval(self, doc):
            for child in _keyed_children(doc.asDict(recursive=True), fn, names, key):
                yield tuple(child.values())

    spark.udtf.register(name, F.udtf(Split, returnType=out_schema, useArrow=False))


def split_by_market(doc: dict, key: str) -> list[dict]:
    """The market split as a plain function: one child for each market entry, with its new id."""
    children = []
    for entry in doc.get("bus") or []:
        market = entry and entry["bu"]
        if market == SKIPPED_MARKET:
            continue
        known = doc.get("id") is not None and market in MARKET_OFFSETS
        new_id = doc["id"] + MARKET_OFFSETS[market] if known else None
        if new_id is not None and new_id >= 2**63:
            new_id = None
        children.append({"id": new_id, "bus": entry and entry | {"id": new_id, "oldId": entry["id"]}})
    return children


def count_first_locale_images(doc: dict, key: str) -> dict:
    """Python form of the image-count backfill, used to check it against the Column form."""
    bus = doc.get("bus")
    if bus is not None:
        new_bus = []
        for entry in bus:
            if entry is None:
                new_bus.append(None)
                continue
            entry = dict(entry)
            locales = entry.get("locales") or []
            images = locales[0].get("images") if locales and locales[0] is not None else None
            entry["nr_of_images"] = len(images) if images is not None else 0
            new_bus.append(entry)
        doc["bus"] = new_bus
    return doc
