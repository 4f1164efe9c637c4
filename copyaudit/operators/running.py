"""Running sums within groups of any size, over ranges of rows instead of one window per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from copyaudit.sources.sinks import kept

RANGE = "__range"


def range_split(df: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """``df`` stored in ranges of ``order``, numbered in ``RANGE``, so that rows keep their range when read again."""
    return kept(df.repartitionByRange(*order).withColumn(RANGE, F.spark_partition_id()), name)


def running_sum(split: DataFrame, group: Sequence[str], order: str, value: Column, name: str) -> DataFrame:
    """Add the sum of ``value`` over a group's rows up to each row, for rows from :func:`range_split`.

    Each range sums its own rows; what the ranges before it hold comes from a table with one row per group and range.
    """
    rows = split.withColumn(name, value)
    before = rows.groupBy(*group, RANGE).agg(F.sum(name).alias("__sum")).select(
        *group, RANGE, F.coalesce(F.sum("__sum").over(Window.partitionBy(*group).orderBy(RANGE).rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("__before"))
    within = Window.partitionBy(*group, RANGE).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return rows.withColumn(name, F.sum(name).over(within)).join(before, [*group, RANGE]).withColumn(
        name, F.col(name) + F.col("__before")).drop("__before")
