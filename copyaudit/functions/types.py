"""Type families and name helpers shared by every comparison.

Two columns are comparable when they belong to the same family; inside a
family Spark's own type coercion lines the values up (``int`` against
``bigint``, ``decimal(10,2)`` against ``decimal(38,2)``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
FRACTIONAL = (T.FloatType, T.DoubleType, T.DecimalType)
FLOATING = (T.FloatType, T.DoubleType)
TIMESTAMPS = (T.TimestampType, T.TimestampNTZType)
TEXT = (T.StringType, T.CharType, T.VarcharType)


def type_family(dtype: T.DataType) -> str:
    """Family of a Spark type: integer, fractional, text, boolean, date, timestamp or other."""
    if isinstance(dtype, INTEGRAL):
        return "integer"
    if isinstance(dtype, FRACTIONAL):
        return "fractional"
    if isinstance(dtype, TEXT):
        return "text"
    if isinstance(dtype, T.BooleanType):
        return "boolean"
    if isinstance(dtype, T.DateType):
        return "date"
    if isinstance(dtype, TIMESTAMPS):
        return "timestamp"
    return "other"


def same_family(a: T.DataType, b: T.DataType) -> bool:
    """True when both types share a family; types of family ``other`` must be identical."""
    fa, fb = type_family(a), type_family(b)
    if fa != fb:
        return False
    if fa == "other":
        return a.simpleString() == b.simpleString()
    return True


def common_type(a: T.DataType, b: T.DataType) -> T.DataType:
    """The type both sides of a key are cast to before keys from the two sides meet."""
    if a == b:
        return a
    if isinstance(a, INTEGRAL) and isinstance(b, INTEGRAL):
        order = [T.ByteType, T.ShortType, T.IntegerType, T.LongType]
        rank = max(order.index(type(a)), order.index(type(b)))
        return order[rank]()
    if isinstance(a, T.DecimalType) and isinstance(b, T.DecimalType):
        scale = max(a.scale, b.scale)
        whole = max(a.precision - a.scale, b.precision - b.scale)
        return T.DecimalType(min(38, whole + scale), scale)
    if isinstance(a, TEXT) and isinstance(b, TEXT):
        return T.StringType()
    if isinstance(a, TIMESTAMPS) and isinstance(b, TIMESTAMPS):
        return T.TimestampType()
    return a


def col(name: str) -> Column:
    """A column reference that survives dots, spaces and backticks in the name."""
    return F.col("`" + name.replace("`", "``") + "`")


def field_map(df: DataFrame) -> dict[str, T.StructField]:
    """Top-level fields keyed by lower-cased name (Spark resolves names case-insensitively)."""
    return {f.name.lower(): f for f in df.schema.fields}


def resolve(df: DataFrame, name: str) -> str | None:
    """The column's actual name in ``df`` matched case-insensitively, or None."""
    f = field_map(df).get(name.lower())
    return f.name if f is not None else None


def dedupe(names: Sequence[str]) -> list[str]:
    """Names in first-seen order without case-insensitive repeats."""
    seen: set[str] = set()
    out = []
    for n in names:
        if n.lower() not in seen:
            seen.add(n.lower())
            out.append(n)
    return out


def leaves_as_text(value: Column, dtype: T.DataType) -> Column:
    """A value whose simple parts are text in full precision, as JSON alone would cut times to milliseconds."""
    if isinstance(dtype, T.ArrayType):
        return F.transform(value, lambda v: leaves_as_text(v, dtype.elementType))
    if isinstance(dtype, T.MapType):
        return F.transform(F.map_entries(value), lambda e: F.struct(
            leaves_as_text(e["key"], dtype.keyType).alias("key"), leaves_as_text(e["value"], dtype.valueType).alias("value")))
    if isinstance(dtype, T.StructType):
        return F.when(value.isNotNull(), F.struct(*[leaves_as_text(value[f.name], f.dataType).alias(f.name) for f in dtype]))
    return value.cast("string")
