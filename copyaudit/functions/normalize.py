"""Column normalisation that makes two copies of a table comparable.

All rules are built-in Spark expressions assembled into a single ``select``
from the schema, so they stay inside whole-stage code generation and never
leave the JVM.

* NULL text becomes the text ``'null'``; NULL or NaN numbers become 0.
* Fractional numbers (float, double, decimal) become ``decimal(38,2)``,
  rounded half-up from the value's shortest decimal text (1.005 -> 1.01).
  A value that cannot be represented (infinity, overflow) raises unless the
  policy says ``on_loss="null"``; it never silently turns into NULL.
* Integers stay exact.
* Timestamps named as kept become second-precision text; every other
  timestamp column is dropped and reported as skipped.
* Maps become sorted entry arrays so that entry order never matters.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from copyaudit.functions.types import FLOATING, FRACTIONAL, INTEGRAL, TEXT, TIMESTAMPS, col

SECOND_TEXT = "yyyy-MM-dd HH:mm:ss"
SENTINEL_CUTOFF = "1950-01-01 00:00:00"


@dataclass(frozen=True)
class Policy:
    """How a side is normalised before comparison."""

    fill_nulls: bool = True
    string_fill: str = "null"
    number_fill: int = 0
    precision: int = 38
    scale: int = 2
    timestamp_pattern: str = SECOND_TEXT
    keep_timestamps: tuple[str, ...] = field(default_factory=tuple)
    on_loss: str = "raise"


DEFAULT_POLICY = Policy()
STRICT_POLICY = Policy(fill_nulls=False)


def fill_string(c: Column, value: str = "null") -> Column:
    return F.coalesce(c, F.lit(value))


def fill_number(c: Column, dtype: T.DataType, value: int = 0) -> Column:
    """NULL (and NaN for floating types) becomes ``value`` in the column's own type."""
    zero = F.lit(value).cast(dtype)
    if isinstance(dtype, FLOATING):
        return F.coalesce(F.nanvl(c, zero), zero)
    return F.coalesce(c, zero)


def nan_to_null(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, FLOATING):
        return F.nanvl(c, F.lit(None).cast(dtype))
    return c


def to_decimal(c: Column, dtype: T.DataType, precision: int = 38, scale: int = 2,
               on_loss: str = "raise") -> Column:
    """Round a fractional value half-up to ``decimal(precision, scale)``.

    NaN becomes NULL. Any other non-NULL value that does not fit raises,
    unless ``on_loss="null"``.
    """
    target = T.DecimalType(precision, scale)
    value = nan_to_null(c, dtype)
    cast = value.try_cast(target)
    if on_loss == "null":
        return cast
    message = F.concat(F.lit(f"value does not fit decimal({precision},{scale}): "), value.cast("string"))
    return F.when(value.isNull(), F.lit(None).cast(target)).otherwise(F.coalesce(cast, F.raise_error(message)))


def format_timestamp(c: Column, pattern: str = SECOND_TEXT) -> Column:
    """Wall-clock text of a timestamp with the fraction of a second dropped, not rounded."""
    return F.date_format(c, pattern)


def mask_sentinel(text: Column, cutoff: str = SENTINEL_CUTOFF) -> Column:
    """Replace formatted timestamps earlier than ``cutoff`` by the text 'null'; NULL stays NULL."""
    return F.when(text < F.lit(cutoff), F.lit("null")).otherwise(text)


def _has_map(dtype: T.DataType) -> bool:
    if isinstance(dtype, T.MapType):
        return True
    if isinstance(dtype, T.ArrayType):
        return _has_map(dtype.elementType)
    if isinstance(dtype, T.StructType):
        return any(_has_map(f.dataType) for f in dtype.fields)
    return False


def comparable(c: Column, dtype: T.DataType) -> Column:
    """An equality-comparable form of ``c``: maps, at any depth, become sorted entry arrays."""
    if not _has_map(dtype):
        return c
    if isinstance(dtype, T.MapType):
        entries = F.transform(
            F.map_entries(c),
            lambda e: F.struct(comparable(e["key"], dtype.keyType).alias("key"),
                               comparable(e["value"], dtype.valueType).alias("value")))
        return F.array_sort(entries)
    if isinstance(dtype, T.ArrayType):
        return F.transform(c, lambda x: comparable(x, dtype.elementType))
    fields = [comparable(c[f.name], f.dataType).alias(f.name) for f in dtype.fields]
    return F.when(c.isNull(), F.lit(None)).otherwise(F.struct(*fields))


def fill_nulls(df: DataFrame, string_value: str = "null", number_value: int = 0) -> DataFrame:
    """Fill NULL top-level text with ``string_value`` and NULL or NaN numbers with ``number_value``."""
    out = []
    for f in df.schema.fields:
        c = col(f.name)
        if isinstance(f.dataType, TEXT):
            c = fill_string(c, string_value)
        elif isinstance(f.dataType, INTEGRAL + FRACTIONAL):
            c = fill_number(c, f.dataType, number_value)
        out.append(c.alias(f.name))
    return df.select(*out)


def round_numbers(df: DataFrame, precision: int = 38, scale: int = 2, on_loss: str = "raise",
                  columns: Iterable[str] | None = None) -> DataFrame:
    """Round every fractional column (or those named) half-up to ``decimal(precision, scale)``."""
    wanted = None if columns is None else {c.lower() for c in columns}
    out = []
    for f in df.schema.fields:
        c = col(f.name)
        if isinstance(f.dataType, FRACTIONAL) and (wanted is None or f.name.lower() in wanted):
            c = to_decimal(c, f.dataType, precision, scale, on_loss)
        out.append(c.alias(f.name))
    return df.select(*out)


def normalize(df: DataFrame, policy: Policy = DEFAULT_POLICY,
              keep_timestamps: Iterable[str] = ()) -> tuple[DataFrame, list[str]]:
    """Apply fill, rounding and timestamp rules in one projection.

    Returns the normalised frame and the names of timestamp columns dropped
    because they were not kept.
    """
    kept = {k.lower() for k in keep_timestamps} | {k.lower() for k in policy.keep_timestamps}
    out, dropped = [], []
    for f in df.schema.fields:
        c, dt = col(f.name), f.dataType
        if isinstance(dt, TIMESTAMPS):
            if f.name.lower() not in kept:
                dropped.append(f.name)
                continue
            c = format_timestamp(c, policy.timestamp_pattern)
        elif isinstance(dt, TEXT):
            if policy.fill_nulls:
                c = fill_string(c, policy.string_fill)
        elif isinstance(dt, INTEGRAL):
            if policy.fill_nulls:
                c = fill_number(c, dt, policy.number_fill)
        elif isinstance(dt, FRACTIONAL):
            if policy.fill_nulls:
                c = fill_number(c, dt, policy.number_fill)
            c = to_decimal(c, dt, policy.precision, policy.scale, policy.on_loss)
        out.append(c.alias(f.name))
    return df.select(*out), dropped
