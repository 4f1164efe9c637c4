"""When the serving store was behind the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from copyaudit.operators.running import range_split, running_sum
from copyaudit.plans.receipts import source_table, target_table

LINE = ["storeid", "receipt_no", "line_no"]


def line_waits(source: DataFrame, target: DataFrame) -> DataFrame:
    """Per receipt line on both sides: from when (last load) until when (first write) it waited. Others never waited."""
    loaded = source.groupBy(*LINE).agg(F.max("load_ts").alias("loaded"))
    written = target.groupBy(F.col("store_id").cast("int").alias("storeid"), *LINE[1:]).agg(F.min("load_ts").alias("written"))
    return loaded.join(written, LINE).where("written > loaded")


def busy_periods(intervals: DataFrame, group: str, start: str, end: str) -> DataFrame:
    """Per group the longest unbroken periods covered by half-open intervals: start_ts, end_ts, lines and peak_lines.

    No two intervals are compared. Each is a step up at its start and a step
    down at its end; a period lasts as long as the running sum of steps is
    above zero. Both running sums work on ranges of (group, time), so that a
    group with a large share of all intervals spreads over many tasks.
    """
    steps = intervals.select(group, F.inline(F.array(
        F.struct(F.col(start).alias("at"), F.lit(1).alias("opened"), F.lit(0).alias("closed")),
        F.struct(F.col(end).alias("at"), F.lit(0).alias("opened"), F.lit(1).alias("closed")))))
    moments = steps.groupBy(group, "at").agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed"))
    split = range_split(moments, [group, "at"], "busy-periods")
    open_now = running_sum(split, [group], "at", F.col("opened") - F.col("closed"), "open")
    begins = (F.col("open") - F.col("opened") + F.col("closed") == 0).cast("int")
    return running_sum(open_now, [group], "at", begins, "period").groupBy(group, "period").agg(
        F.min("at").alias("start_ts"), F.max("at").alias("end_ts"), F.sum("opened").alias("lines"),
        F.max("open").alias("peak_lines")).drop("period")


def stale_store_periods(spark: SparkSession, folder: str) -> DataFrame:
    """For each store the exact periods in which at least one loaded receipt line had not been written yet.

    ``lines`` waited at some time within the period, ``peak_lines`` at most at one moment. Lines that the serving store
    never received don't count; the ledger of missing lines keeps them.
    """
    waits = line_waits(source_table(spark, folder), target_table(spark, folder))
    return busy_periods(waits, "storeid", "loaded", "written")
