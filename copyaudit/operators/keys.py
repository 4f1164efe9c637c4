"""Finding the keys of tables whose key nobody knows."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from copyaudit.sources.sinks import kept

#: Rows in which repeats are looked for first. What repeats there is no key of the whole table either.
FIRST_LOOK = 100_000


def _with_repeats(rows: DataFrame, candidates: Sequence[tuple[str, ...]]) -> set[int]:
    """Numbers of the candidates in whose columns at least two rows agree. NULL agrees with NULL, NaN with NaN.

    All candidates share one pass: a row comes once for each, with the other columns blank.
    """
    if not candidates:
        return set()
    columns = rows.columns
    versions = F.array(*[F.struct(F.lit(i).alias("candidate"), *[
        (F.col(c) if c in some else F.lit(None).cast(rows.schema[c].dataType)).alias(c) for c in columns])
        for i, some in enumerate(candidates)])
    repeated = rows.select(F.inline(versions)).groupBy("candidate", *columns).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return {r.candidate for r in repeated.select("candidate").distinct().collect()}


def minimal_keys(sides: Sequence[DataFrame], columns: Sequence[str]) -> list[tuple[str, ...]]:
    """Every set of columns that tells all distinct rows of each side apart and has no column to spare.

    Sets are tried by size. One that holds a known key is left out, as it has a column to spare. The others are first
    tried on some rows of each side, which rules most of them out, and then on all.
    """
    wholes = [kept(side.select(*columns).distinct(), "distinct-rows") for side in sides]
    looks = [kept(whole.limit(FIRST_LOOK), "first-look") for whole in wholes if whole.count() > FIRST_LOOK]
    found: list[tuple[str, ...]] = []
    for size in range(1, len(columns) + 1):
        candidates = [c for c in combinations(columns, size) if not any(set(key) <= set(c) for key in found)]
        for rows in [*looks, *wholes]:
            repeated = _with_repeats(rows, candidates)
            candidates = [c for i, c in enumerate(candidates) if i not in repeated]
        found += candidates
    return found
