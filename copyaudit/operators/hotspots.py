"""Combinations of attributes in which a problem gathers far more than chance allows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _part(count: Column, expected: Column) -> Column:
    return F.when(count == 0, 0.0).otherwise(count * F.log(count / expected))


def hotspots(cells: DataFrame, attributes: Sequence[str], least_score: float = 15.0) -> DataFrame:
    """The combinations of ``attributes`` that best say where each problem gathers.

    ``cells`` has problem, the attributes (none of them null), lines and
    problem_lines; rows of the same cell are summed. The score is twice the log
    likelihood ratio of a combination's own problem rate against the overall
    rate, and 0 where its rate is no higher. A combination is returned if it
    scores at least ``least_score``, more than each one with a condition fewer
    and no less than any with a condition more. Attributes it leaves free are
    null. Only combinations that score enough are compared with each other.
    """
    leaves = cells.groupBy("problem", *attributes).agg(F.sum("lines").alias("n"), F.sum("problem_lines").alias("k"))
    total = leaves.groupBy("problem").agg((F.sum("k") / F.sum("n")).alias("p"))
    free = F.grouping_id()
    sums = leaves.cube("problem", *attributes).agg(F.sum("n").alias("n"), F.sum("k").alias("k"), free.alias("free")) \
        .where(F.col("free") < (1 << len(attributes)) - 1)
    n, k, p = F.col("n"), F.col("k"), F.col("p")
    score = F.when(k <= n * p, 0.0).otherwise(2 * (_part(k, n * p) + _part(n - k, n * (1 - p))))
    scored = sums.join(F.broadcast(total), "problem").withColumn("score", score).where(F.col("score") >= least_score)

    def cell(without: str | None = None) -> Column:
        return F.struct("problem", *[(F.lit(None).cast(scored.schema[a].dataType) if a == without else F.col(a)).alias(a)
                                     for a in attributes])

    scored = scored.withColumn("cell", cell())
    wider = F.array_compact(F.array(*[F.when(F.col(a).isNotNull(), cell(a)) for a in attributes]))
    steps = scored.select(F.col("cell").alias("narrow"), F.col("score").alias("narrow_score"), F.explode(wider).alias("cell"))
    beaten = steps.join(scored.select("cell", "score"), "cell").where(F.col("score") >= F.col("narrow_score")) \
        .select(F.col("narrow").alias("cell"))
    outdone = steps.groupBy("cell").agg(F.max("narrow_score").alias("best_narrow"))
    return scored.join(beaten, "cell", "left_anti").join(outdone, "cell", "left") \
        .where(F.coalesce(F.col("best_narrow") <= F.col("score"), F.lit(True))) \
        .select("problem", *attributes, n.alias("lines"), k.alias("problem_lines"), "score")
