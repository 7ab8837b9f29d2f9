"""Declared types of the sale document collections and schema conforming.

The sale document is nested three levels deep.  Source and replica
collections differ only in the ``nr_of_images`` count that backfills add to
each market entry, so both are derived from one definition here.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

CRITERIA_FILTER = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("code", T.StringType()),
        T.StructField("label", T.StringType()),
    ]
)

LOCALE = T.StructType(
    [
        T.StructField("images", T.ArrayType(T.StringType())),
        T.StructField("criteria_filters", T.ArrayType(CRITERIA_FILTER)),
    ]
)

BUS_ENTRY = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("bu", T.StringType()),
        T.StructField("active", T.StringType()),
        T.StructField("locales", T.ArrayType(LOCALE)),
    ]
)

REPLICA_BUS_ENTRY = T.StructType(BUS_ENTRY.fields + [T.StructField("nr_of_images", T.IntegerType())])

SPLIT_BUS_ENTRY = T.StructType(BUS_ENTRY.fields + [T.StructField("oldId", T.LongType())])

VERSION = T.StructType([T.StructField("code", T.IntegerType()), T.StructField("label", T.StringType())])

HISTORY = T.ArrayType(VERSION)

# Body of a sale document, without its key.
SALE_BODY = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("bus", T.ArrayType(BUS_ENTRY)),
        T.StructField("tech_histo", HISTORY),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

SALE_DOC = T.StructType([T.StructField("_id", T.StringType(), False)] + SALE_BODY.fields)

REPLICA_DOC = T.StructType(
    [
        T.StructField("_id", T.StringType(), False),
        T.StructField("id", T.LongType()),
        T.StructField("bus", T.ArrayType(REPLICA_BUS_ENTRY)),
        T.StructField("tech_histo", HISTORY),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

SPLIT_DOC = T.StructType(
    [
        T.StructField("_id", T.StringType(), False),
        T.StructField("id", T.LongType()),
        T.StructField("bus", SPLIT_BUS_ENTRY),
    ]
)

SALE_COLUMNS = [f.name for f in SALE_DOC.fields]


def conform(col: Column, source: T.DataType, target: T.DataType, lenient: bool = False) -> Column:
    """Reshape ``col`` of type ``source`` into ``target`` by field name.

    Struct fields are matched by name at every depth, fields missing from the
    source become NULL, and extra source fields are dropped.  Arrays are mapped
    element by element, so order and length are kept and a NULL array stays
    NULL.  Leaves of a different type are cast; a value that the new type
    can't hold is an error, or NULL if ``lenient``, where :func:`misfit` tells.
    """
    if source == target:
        return col
    if isinstance(target, T.StructType):
        if not isinstance(source, T.StructType):
            if lenient:
                return F.lit(None).cast(target)
            raise TypeError(f"cannot conform {source.simpleString()} to {target.simpleString()}")
        have = {f.name: f.dataType for f in source.fields}
        parts = []
        for f in target.fields:
            if f.name in have:
                parts.append(conform(col.getField(f.name), have[f.name], f.dataType, lenient).alias(f.name))
            else:
                parts.append(F.lit(None).cast(f.dataType).alias(f.name))
        return F.when(col.isNull(), F.lit(None).cast(target)).otherwise(F.struct(*parts))
    if isinstance(target, T.ArrayType):
        if not isinstance(source, T.ArrayType):
            if lenient:
                return F.lit(None).cast(target)
            raise TypeError(f"cannot conform {source.simpleString()} to {target.simpleString()}")
        if source.elementType == target.elementType:
            return col
        return F.transform(col, lambda e: conform(e, source.elementType, target.elementType, lenient))
    if lenient:
        return F.lit(None).cast(target) if isinstance(source, (T.StructType, T.ArrayType)) else col.try_cast(target)
    return col.cast(target)


def misfit(col: Column, source: T.DataType, target: T.DataType, path: str) -> Column | None:
    """Dotted path of the first value in ``col`` that a lenient :func:`conform` to ``target`` would lose, else NULL.

    None means that types alone show that nothing can be lost, so no value need be looked at.
    """
    if source == target:
        return None
    if isinstance(source, T.StructType) and isinstance(target, T.StructType):
        wanted = {f.name: f.dataType for f in target.fields}
        inner = [misfit(col.getField(f.name), f.dataType, wanted[f.name], f"{path}.{f.name}") for f in source.fields if f.name in wanted]
        inner = [found for found in inner if found is not None]
        return F.coalesce(*inner) if inner else None
    if isinstance(source, T.ArrayType) and isinstance(target, T.ArrayType):
        if misfit(F.lit(None), source.elementType, target.elementType, path) is None:
            return None
        found = F.transform(col, lambda e: misfit(e, source.elementType, target.elementType, path))
        return F.get(F.array_compact(found), F.lit(0))
    nested = isinstance(source, (T.StructType, T.ArrayType)) or isinstance(target, (T.StructType, T.ArrayType))
    lost = F.lit(True) if nested else col.try_cast(target).isNull()
    return F.when(col.isNotNull() & lost, F.lit(path))


def conform_frame(df, target: T.StructType):
    """Select the columns of ``target`` from ``df`` by name, conforming nested types."""
    have = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for f in target.fields:
        if f.name in have:
            cols.append(conform(F.col(f"`{f.name}`"), have[f.name], f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def fit_frame(df, target: T.StructType, reason: str = "reason"):
    """The columns of ``target`` from ``df``, and ``reason``: the first value that doesn't fit its type, else NULL.

    Where there is a reason the row is incomplete and must not be written.
    """
    have = {f.name: f.dataType for f in df.schema.fields}
    cols, found = [], []
    for f in target.fields:
        if f.name in have:
            col = F.col(f"`{f.name}`")
            cols.append(conform(col, have[f.name], f.dataType, lenient=True).alias(f.name))
            found.append(misfit(col, have[f.name], f.dataType, f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    found = [path for path in found if path is not None]
    first = F.coalesce(*found) if found else F.lit(None).cast("string")
    return df.select(*cols, F.concat(F.lit("does not fit "), first).alias(reason))
