"""Side preparation: filter, drop, rename and project before comparing.

The order matters: filter first (so a predicate sees real NULLs and reaches
the scan), then drop, rename and normalise.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from copyaudit.functions.types import col


def drop_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Remove the named columns, matched case-insensitively; unknown and empty names are ignored."""
    gone = {c.strip().lower() for c in columns if c and c.strip()}
    return df.select(*[col(f.name) for f in df.schema.fields if f.name.lower() not in gone])


def filter_rows(df: DataFrame, predicates: str | Sequence[str] | None) -> DataFrame:
    """Keep rows satisfying every SQL predicate, each passed to Spark untouched."""
    if predicates is None:
        return df
    if isinstance(predicates, str):
        predicates = [predicates]
    for p in predicates:
        if p and p.strip():
            df = df.where(F.expr(p))
    return df


def rename_columns(df: DataFrame, mapping: Mapping[str, str] | None) -> DataFrame:
    """Rename all columns at once (so ``{a: b, b: a}`` swaps); unknown old names are ignored."""
    if not mapping:
        return df
    lower = {k.lower(): v for k, v in mapping.items()}
    return df.select(*[col(f.name).alias(lower.get(f.name.lower(), f.name)) for f in df.schema.fields])
