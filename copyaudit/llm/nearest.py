"""Exact top-k search by inner product with vector approximations.

The approximation of a vector has one byte for each component: the number of
the cell that the component falls into. These small numbers, packed into
blocks, are a table of their own. A query scans all of it, which gives a lower
and an upper bound of every score. Only vectors whose upper bound reaches the
k-th best lower bound can be among the best k; of these alone the exact
vectors are then read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from copyaudit.llm.stored import stored

CELLS = 256
VECTOR_BLOCK = 8192
QUERY_BLOCK = 256


def scaled_integers(vector: Column, scale: int = 64) -> Column:
    """floor(scale * x) for every component; NULL for a vector that is null, empty or has a null or non-finite one."""
    as_double = F.transform(vector, lambda x: x.cast("double"))
    unusable = F.exists(as_double, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when((F.size(vector) > 0) & ~unusable, F.transform(as_double, lambda x: F.floor(x * scale)))


def _blocks_of_cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Turn rows (row, id, vector) into blocks of row numbers, ids and quantised vectors."""
    for batch in batches:
        for at in range(0, len(batch), VECTOR_BLOCK):
            rows = batch.iloc[at:at + VECTOR_BLOCK]
            cells = Cells(_matrix(rows["vector"]))
            yield pd.DataFrame({name: [np.ascontiguousarray(values, kind).tobytes()] for name, values, kind in (
                ("rows", rows["row"], "<i8"), ("ids", rows["id"], "<i8"), ("cells", cells.cell, "u1"),
                ("low", cells.low, "<i8"), ("step", cells.step, "<i8"))})


def _matrix(vectors: pd.Series, width: int = 0) -> np.ndarray:
    """Vectors as rows, short ones filled up with zeros."""
    exact = np.zeros((len(vectors), max([width, *map(len, vectors)])), np.int64)
    for row, vector in zip(exact, vectors):
        row[:len(vector)] = vector
    return exact


class Cells:
    """The quantised form of a block of vectors: per component, equal steps between its extremes."""

    def __init__(self, exact: np.ndarray):
        low, high = exact.min(0), exact.max(0)
        self.step = np.maximum(1, -(-(high - low + 1) // CELLS))
        self.low = low
        self.cell = ((exact - low) // self.step).astype(np.uint8)

    @classmethod
    def stored(cls, cells: bytes, low: bytes, step: bytes) -> Cells:
        own = cls.__new__(cls)
        own.low, own.step = np.frombuffer(low, "<i8"), np.frombuffer(step, "<i8")
        own.cell = np.frombuffer(cells, np.uint8).reshape(-1, len(own.low))
        return own

    def bounds(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Lower and upper bounds of every query's inner product with every vector."""
        half = (self.step - 1) / 2
        middle = queries @ (self.low + self.cell * self.step + half).T
        reach = (np.abs(queries) @ half)[:, None] + 1e-9 * np.abs(middle)
        return middle - reach, middle + reach


class Candidates:
    """Vectors that can still be among a query's best ``k``, as blocks of cells are scanned one after another."""

    def __init__(self, k: int):
        self.k = k
        self.lower, self.upper, self.rows = np.empty(0), np.empty(0), np.empty(0, np.int64)

    def add(self, lower: np.ndarray, upper: np.ndarray, rows: np.ndarray) -> None:
        lower, upper, rows = (np.concatenate(both) for both in (
            (self.lower, lower), (self.upper, upper), (self.rows, rows)))
        sure = np.partition(lower, -self.k)[-self.k] if len(lower) >= self.k else -np.inf
        likely = upper >= sure
        self.lower, self.upper, self.rows = lower[likely], upper[likely], rows[likely]


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """Each query's ``k`` highest integer inner products: query_id, rank (from 1), vec_id, score.

    Both tables have ``id`` and ``vector`` (an array of integers). Ties go to
    the smaller id. Vectors with a query's own id are not among its results;
    rows with a null vector or id take no part. Where lengths differ, missing
    components count as zero. With fewer than ``k`` other vectors, all come
    back. Ids may repeat: each query row has a ranking of its own, and each
    vector row a place in it.
    """
    exact, asked = (stored(df.where("id IS NOT NULL AND vector IS NOT NULL").select(
        F.monotonically_increasing_id().alias("row"), F.col("id").cast("long").alias("id"), F.col("vector").cast(
            "array<long>").alias("vector")), name) for df, name in ((vectors, "exact-vectors"), (queries, "queries")))
    cells = stored(exact.mapInPandas(_blocks_of_cells, "rows binary, ids binary, cells binary, low binary, step binary"), "cells")
    tasks = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    block = F.floor(F.row_number().over(Window.partitionBy("part").orderBy("row")) / QUERY_BLOCK)
    questions = asked.withColumn("part", F.pmod(F.xxhash64("row"), F.lit(tasks))).withColumn("block", block).groupBy(
        "part", "block").agg(F.collect_list(F.struct("row", "id", "vector")).alias("queries"))

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[int, Candidates] = {}
        for batch in batches:
            for pair in batch.itertuples():
                approximate = Cells.stored(pair.cells, pair.low, pair.step)
                width, rows, ids = len(approximate.low), np.frombuffer(pair.rows, "<i8"), np.frombuffer(pair.ids, "<i8")
                wanted = _matrix(pd.Series([q["vector"] for q in pair.queries]), width)[:, :width]
                for query, low, high in zip(pair.queries, *approximate.bounds(wanted.astype(float))):
                    other = ids != query["id"]
                    found.setdefault(query["row"], Candidates(k)).add(low[other], high[other], rows[other])
        for query, candidates in found.items():
            yield pd.DataFrame({"query": query, "row": candidates.rows})

    likely = questions.crossJoin(cells).mapInPandas(scan, "query long, row long")
    score = F.aggregate(F.zip_with("wanted", "vector", lambda a, b: F.coalesce(a * b, F.lit(0))), F.lit(0).cast("long"),
                        lambda total, product: total + product)
    scored = likely.join(exact, "row").join(asked.select(F.col("row").alias("query"), F.col("id").alias("query_id"),
                                                         F.col("vector").alias("wanted")), "query") \
        .select("query", "query_id", "row", F.col("id").alias("vec_id"), score.alias("score"))
    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id", "row")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")
