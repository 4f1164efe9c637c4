"""The exact difference of two sets from summaries that grow with the difference, not with the sets.

Each side puts every element into a few cells of a table, adding it to the
cell by exclusive or. In the difference of both tables, elements that the
sides share cancel out. A cell left with one element gives it away; taking it
out of its other cells frees more. Such tables are invertible Bloom filters.

The table falls into buckets by hash, each sized for a bounded number of
differences, so that buckets are solved side by side. How many buckets are
needed follows from a small summary of fixed size. A bucket that turns out to
hold too many differences is summed up again with more cells.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from copyaudit.sources.sinks import kept

#: Cells that each element is in, one in each part of a bucket.
PLACES = 3
#: Differences that a bucket is meant for, and its cells: three for each, where 1.3 would do on average.
PER_BUCKET, CELLS = 200, 600
#: Levels of the estimate; each level holds half as many elements as the one before.
LEVELS, LEVEL_CELLS = 40, 120
HASH_DIGITS = 15


def _hash(text: Column, part: int) -> Column:
    """One of two 60-bit numbers from the MD5 of ``text``."""
    return F.conv(F.substring(F.md5(text), 1 + part * HASH_DIGITS, HASH_DIGITS), 16, 10).cast("long")


def _hashes(values: Sequence[int]) -> tuple[int, int]:
    digits = hashlib.md5(",".join(map(str, values)).encode()).hexdigest()
    return int(digits[:HASH_DIGITS], 16), int(digits[HASH_DIGITS:2 * HASH_DIGITS], 16)


def _cells(h: int, cells: int) -> list[int]:
    part = cells // PLACES
    return [i * part + (h >> 20 * i) % (1 << 20) % part for i in range(PLACES)]


def elements(df: DataFrame) -> DataFrame:
    """The distinct rows of ``df`` as 64-bit integers ``v0``, ``v1``..., with two hashes.

    Integers stand for themselves, decimals for their digits. One more integer says which values are NULL.
    """
    def whole(f: T.StructField) -> Column:
        c = F.col(f.name)
        if isinstance(f.dataType, T.DecimalType):
            c = c.cast(T.DecimalType(38, f.dataType.scale)) * F.lit(10 ** f.dataType.scale)
        elif not isinstance(f.dataType, T.IntegralType):
            raise ValueError(f"{f.name}: only integers and decimals can be summed up")
        return F.coalesce(c.cast("long"), F.lit(0))

    nulls = sum((F.col(c).isNull().cast("long") * (1 << i) for i, c in enumerate(df.columns)), F.lit(0).cast("long"))
    values = [*map(whole, df.schema.fields), nulls]
    rows = df.distinct().select(*[v.alias(f"v{i}") for i, v in enumerate(values)])
    text = F.concat_ws(",", *rows.columns)
    return rows.select("*", _hash(text, 0).alias("h"), _hash(text, 1).alias("g"))


def summary(rows: DataFrame, bucket: Column, cells: int) -> DataFrame:
    """One side's table: for each cell how many elements it holds, and the exclusive or of their values and hash."""
    values = [c for c in rows.columns if c[0] == "v"]
    part = cells // PLACES
    places = F.array(*[F.lit(i * part) + F.shiftright("g", 20 * i) % (1 << 20) % part for i in range(PLACES)])
    return rows.select(bucket.alias("bucket"), F.explode(places.cast("array<int>")).alias("cell"), "h", *values) \
        .groupBy("bucket", "cell").agg(F.count(F.lit(1)).alias("n"), *[F.bit_xor(c).alias(c) for c in ["h", *values]])


def subtract(source: DataFrame, target: DataFrame) -> DataFrame:
    """The difference of two summaries; cells in which nothing is left are gone."""
    values = [c for c in source.columns if c not in ("bucket", "cell", "n")]
    both = source.unionByName(target.withColumn("n", -F.col("n")))
    cells = both.groupBy("bucket", "cell").agg(F.sum("n").alias("n"), *[F.bit_xor(c).alias(c) for c in values])
    return cells.where((F.col("n") != 0) | (F.col("h") != 0))


def solve(table: pd.DataFrame, cells: int) -> tuple[list[tuple[int, ...]], bool]:
    """Elements in the difference of two summaries of one bucket, as (1 or -1, values...), and whether these are all."""
    names = [c for c in table.columns if c[0] == "v"]
    left = {cell: [n, h, *values] for cell, n, h, *values in table[["cell", "n", "h", *names]].itertuples(index=False)}
    found, waiting = [], list(left)
    while waiting:
        entry = left.get(waiting.pop())
        if entry is None or abs(entry[0]) != 1:
            continue
        side, h, *values = entry
        own, places = _hashes(values)
        if own != h:
            continue
        found.append((side, *values))
        for cell in _cells(places, cells):
            other = left.setdefault(cell, [0] * len(entry))
            other[0] -= side
            other[1:] = [a ^ b for a, b in zip(other[1:], (h, *values))]
            if any(other):
                waiting.append(cell)
            else:
                del left[cell]
        if len(found) > cells:
            break
    return found, not left


def estimated_difference(source: DataFrame, target: DataFrame) -> int:
    """About how many elements differ, from summaries of fixed size.

    Level k holds one element in 2^(k+1). The levels are solved from the smallest on; the first that holds too many
    differences tells how many there are in all.
    """
    level = F.least(F.lit(LEVELS - 1), F.length(F.regexp_extract(F.bin("h"), "(0*)$", 1)))
    table = subtract(*(summary(side, level, LEVEL_CELLS) for side in (source, target))).toPandas()
    found = 0
    for k in reversed(range(LEVELS)):
        some, complete = solve(table[table["bucket"] == k], LEVEL_CELLS)
        if not complete:
            return max(found, LEVEL_CELLS // PLACES) << (k + 1)
        found += len(some)
    return found


def _bucket_solver(cells: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Solves one bucket: a row for each element with its side, or a single row with side 0 if some can't be told apart."""
    def solve_bucket(table: pd.DataFrame) -> pd.DataFrame:
        names = [c for c in table.columns if c[0] == "v"]
        found, complete = solve(table, cells)
        rows = found if complete else [(0, *[0] * len(names))]
        out = pd.DataFrame(rows, columns=["side", *names])
        out.insert(0, "bucket", table["bucket"].iloc[0])
        return out

    return solve_bucket


def remote_difference(source: DataFrame, target: DataFrame) -> DataFrame:
    """Rows that only one of two sets holds, with ``side`` 'source' or 'target'; both have the same columns and types.

    Each side is summed up by itself and only summaries meet. The result is complete: buckets that cannot be solved are
    summed up again with more cells until all are. Repeated rows count once.
    """
    fields = source.schema.fields
    if [(f.name, f.dataType) for f in fields] != [(f.name, f.dataType) for f in target.schema.fields]:
        raise ValueError("both sets need the same columns and types")
    sides = [kept(elements(side), "elements") for side in (source, target)]
    names = [c for c in sides[0].columns if c[0] == "v"]
    buckets = 1 + 5 * estimated_difference(*sides) // (4 * PER_BUCKET)
    bucket = F.shiftright("h", 8) % buckets
    schema = ", ".join(["bucket long", "side int", *[f"{v} long" for v in names]])
    cells, solved = CELLS, []
    while True:
        table = subtract(*(summary(side, bucket, cells) for side in sides))
        found = kept(table.groupBy("bucket").applyInPandas(_bucket_solver(cells), schema), "difference")
        solved.append(found.where("side != 0"))
        unsolved = found.where("side = 0").select(F.col("bucket").alias("again"))
        if unsolved.isEmpty():
            break
        sides = [side.join(unsolved, bucket == F.col("again"), "left_semi") for side in sides]
        cells *= 4
    everything = solved[0]
    for more in solved[1:]:
        everything = everything.unionByName(more)

    def value(i: int, f: T.StructField) -> Column:
        c = F.col(f"v{i}")
        if isinstance(f.dataType, T.DecimalType):
            c = c.cast(T.DecimalType(38, 0)) / F.lit(10 ** f.dataType.scale)
        is_null = F.shiftright(names[-1], i) % 2 == 1
        return F.when(~is_null, c.cast(f.dataType)).alias(f.name)

    return everything.select(F.when(F.col("side") == 1, "source").otherwise("target").alias("side"),
                             *[value(i, f) for i, f in enumerate(fields)])
