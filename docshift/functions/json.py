"""Checking parsed JSON against a declared Spark type, in the JVM.

Text is parsed once with ``try_parse_json`` into a VARIANT.  :func:`fits`
builds a boolean expression that is true when a variant value has the shape
of a declared type: strings are strings, integers are JSON integers (a digit
string is refused), arrays and objects have the declared structure at every
depth, and timestamps are ISO-8601 text.  A JSON ``null`` fits any type and
absent object fields are allowed.  Only then is the value cast to the typed
struct, so a cast can no longer silently turn text into a number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

INTEGER_KINDS = ["TINYINT", "SMALLINT", "INT", "BIGINT"]

# Characters trimmed from both ends of a line before parsing.
WHITESPACE = " \t\r\n\f\v"


def parse(text: Column) -> Column:
    """VARIANT of ``text`` trimmed of white space; NULL when it is not valid JSON."""
    return F.try_parse_json(F.trim(text, F.lit(WHITESPACE)))


def field(v: Column, name: str) -> Column:
    """Value of object field ``name`` as a VARIANT; SQL NULL when absent, JSON null kept."""
    escaped = name.replace("\\", "\\\\").replace("'", "\\'")
    return F.try_variant_get(v, f"$['{escaped}']", "variant")


def is_json_null(v: Column) -> Column:
    """True for a JSON null; false for any other value and for an absent (SQL NULL) one."""
    return F.is_variant_null(v)


def absent_or_null(v: Column) -> Column:
    return v.isNull() | F.is_variant_null(v)


def is_object(v: Column) -> Column:
    """True for a JSON object (a cast to an empty struct only checks the kind)."""
    return F.try_variant_get(v, "$", "struct<>").isNotNull()


def as_array(v: Column) -> Column:
    return F.try_variant_get(v, "$", "array<variant>")


def kind(v: Column) -> Column:
    """Type name of a scalar variant (``STRING``, ``BIGINT``, ``VOID`` for null, ...)."""
    return F.schema_of_variant(v)


def json_type(v: Column) -> Column:
    """JSON type of a variant: object, array, string, number, boolean or null."""
    k = kind(v)
    return (
        F.when(is_json_null(v), F.lit("null"))
        .when(is_object(v), F.lit("object"))
        .when(as_array(v).isNotNull(), F.lit("array"))
        .when(k == F.lit("STRING"), F.lit("string"))
        .when(k == F.lit("BOOLEAN"), F.lit("boolean"))
        .otherwise(F.lit("number"))
    )


# A date, with or without a time and zone; a time alone would get the day of the run.
ISO_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?)?\z"


def _allowed(v: Column, kinds: list[str]) -> Column:
    """True when ``v`` is absent, JSON null, or a scalar of one of ``kinds``."""
    return F.coalesce(kind(v).isin(*kinds, "VOID"), F.lit(True))


def _usual_shape(dtype: T.DataType) -> str | None:
    """Pattern of the variant schemas that surely fit ``dtype``, or None where values must be looked at."""
    if isinstance(dtype, T.LongType):
        return "(BIGINT|VOID)"
    if isinstance(dtype, T.StringType):
        return "(STRING|VOID)"
    if isinstance(dtype, T.ArrayType):
        inner = _usual_shape(dtype.elementType)
        return inner and f"(ARRAY<{inner}>|VOID)"
    if isinstance(dtype, T.StructType):
        inner = {f.name: _usual_shape(f.dataType) for f in dtype.fields}
        if all(inner.values()):
            return "(OBJECT<" + "".join(f"(,? ?{name}: {inner[name]})?" for name in sorted(inner)) + ">|VOID)"
    return None


def fits(v: Column, dtype: T.DataType) -> Column:
    """True when the variant ``v`` is absent, JSON null, or has the shape of ``dtype`` at every level.

    Walking nested values takes a higher-order function per level, so
    containers whose schema as a whole is a usual one are accepted by that,
    and only the others are walked.
    """
    if isinstance(dtype, (T.StructType, T.ArrayType)) and (usual := _usual_shape(dtype)):
        return F.when(F.schema_of_variant(v).rlike(f"^{usual}$"), F.lit(True)).otherwise(_fits_within(v, dtype))
    return _fits_within(v, dtype)


def _fits_within(v: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StructType):
        shape = is_object(v)
        for f in dtype.fields:
            shape = shape & _fits_within(field(v, f.name), f.dataType)
        return absent_or_null(v) | shape
    if isinstance(dtype, T.ArrayType):
        arr = as_array(v)
        return absent_or_null(v) | (arr.isNotNull() & F.forall(arr, lambda e: _fits_within(e, dtype.elementType)))
    if isinstance(dtype, T.LongType):
        return _allowed(v, INTEGER_KINDS)
    if isinstance(dtype, (T.IntegerType, T.ShortType, T.ByteType)):
        return _allowed(v, INTEGER_KINDS) & (absent_or_null(v) | F.try_variant_get(v, "$", dtype.simpleString()).isNotNull())
    if isinstance(dtype, T.StringType):
        return _allowed(v, ["STRING"])
    if isinstance(dtype, T.BooleanType):
        return _allowed(v, ["BOOLEAN"])
    if isinstance(dtype, (T.DoubleType, T.FloatType, T.DecimalType)):
        return absent_or_null(v) | kind(v).isin(*INTEGER_KINDS, "DOUBLE", "FLOAT") | kind(v).startswith("DECIMAL")
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType, T.DateType)):
        text = F.try_variant_get(v, "$", "string")
        return _allowed(v, ["STRING"]) & (absent_or_null(v) | (text.rlike(ISO_TIME) & F.try_to_timestamp(text).isNotNull()))
    raise TypeError(f"no JSON shape rule for {dtype.simpleString()}")


def typed(v: Column, dtype: T.DataType) -> Column:
    """Cast a variant that :func:`fits` ``dtype`` to it; fields are matched by name."""
    return F.try_variant_get(v, "$", dtype.simpleString())


def first_misfit(v: Column, struct: T.StructType) -> Column:
    """Name of the first top-level field of ``struct`` whose value does not fit at some level, else NULL."""
    out = F.lit(None).cast("string")
    for f in reversed(struct.fields):
        out = F.when(~fits(field(v, f.name), f.dataType), F.lit(f.name)).otherwise(out)
    return out
