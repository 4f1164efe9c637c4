"""What lies behind missing and extra receipt lines: false alarms, money, and how long a loss stayed open."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from copyaudit.plans.receipts import KEYS, source_table, target_table
from copyaudit.plans.span import DAY, span_comparison
from copyaudit.plans.state import source_latest_per_key
from copyaudit.sources.sinks import read_report, replace_partitions, write_report
from copyaudit.sources.storage import job_folder
from copyaudit.sources.tables import read_parquet_table

LINE = ["storeid", "receipt_no", "line_no"]
FIRST_RUN, LAST_RUN, RUN_HOUR = _dt.date(2016, 8, 2), _dt.date(2016, 9, 6), 6


def key_difference_causes(spark: SparkSession, folder: str) -> DataFrame:
    """Every missing or extra key of the daily comparisons, and whether the other side has the line after all.

    ``absent``: it has not. ``other_time``: it has it on the same day with
    another sale time. ``other_day``: it has it on other days only.
    """
    def days_of(lines: DataFrame, store: str, day: Column) -> DataFrame:
        return lines.groupBy(F.col(store).cast("bigint").alias("storeid"), *LINE[1:]).agg(
            F.collect_set(day).alias("days"))

    found = span_comparison(spark, folder).census().withColumn("storeid", F.col("storeid").cast("bigint"))
    cause = F.when(F.col("days").isNull(), "absent").when(F.array_contains("days", F.col(DAY)), "other_time") \
        .otherwise("other_day")
    sides = [("missing", "target_n", days_of(target_table(spark, folder), "store_id", F.col("sale_day"))),
             ("extra", "source_n", days_of(source_table(spark, folder), "storeid", F.to_date("dt")))]
    missing, extra = (found.where(F.col(absent) == 0).join(days, LINE, "left").select(
        DAY, F.lit(kind).alias("kind"), *KEYS, cause.alias("cause")) for kind, absent, days in sides)
    return missing.unionByName(extra)


def revenue_gap_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue by region and sale day on both sides, and the gap as missing, extra and changed lines.

    The warehouse counts with its latest loads, the serving store without
    repeated rows. All sums are exact: target less source is always extra
    less missing plus changed.
    """
    def lines(rows: DataFrame, store: str, day: Column, amount: str, side: str) -> DataFrame:
        value = F.when(~F.isnan(F.col(amount).cast("double")), F.col(amount).cast("decimal(28,4)"))
        return rows.select(F.col(store).cast("bigint").alias("storeid"), day.alias(DAY), *LINE[1:],
                           F.lit(side).alias("side"), F.coalesce(value, F.lit(0)).alias("amount"))

    both = lines(source_latest_per_key(spark, folder), "storeid", F.to_date("saledt"), "amount", "s").unionByName(
        lines(target_table(spark, folder).distinct(), "store_id", F.col("sale_day"), "amt", "t"))
    s, t = (F.sum(F.when(F.col("side") == side, F.col("amount"))) for side in "st")
    by_line = both.groupBy("storeid", DAY, *LINE[1:]).agg(s.alias("s"), t.alias("t"))
    regions = read_parquet_table(spark, folder, "src_stores").select(F.col("storeid").cast("bigint").alias("storeid"), "region")
    s, t = F.col("s"), F.col("t")
    totals = {"source_amount": s, "target_amount": t, "missing_amount": F.when(t.isNull(), s),
              "extra_amount": F.when(s.isNull(), t), "changed_amount": t - s}
    return by_line.join(regions, "storeid", "left").groupBy("region", DAY).agg(
        *[F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(38,4)").alias(name) for name, amount in totals.items()])


def record_open_lines(spark: SparkSession, folder: str, store: str, runs: list[_dt.date]) -> None:
    """Store the receipt lines open at each of ``runs``: loaded before that morning, and not yet written by then."""
    loaded = source_table(spark, folder).groupBy(*LINE).agg(F.max("load_ts").alias("loaded"))
    written = target_table(spark, folder).groupBy(F.col("store_id").cast("int").alias("storeid"), *LINE[1:]).agg(
        F.min("load_ts").alias("written"))
    mornings = F.array(*[F.lit(d) for d in runs])
    is_open = F.filter(mornings, lambda day: _is_open(day))
    open_lines = loaded.join(written, LINE, "left").select(*LINE, F.explode(is_open).alias("run_day"))
    replace_partitions(open_lines, store, "run_day", runs)
    write_report(spark.createDataFrame([(d,) for d in runs], "run_day date"), f"{store}_runs", mode="append")


def _is_open(day: Column) -> Column:
    run = F.timestamp_add("HOUR", F.lit(RUN_HOUR), day.cast("timestamp_ntz"))
    return (F.col("loaded") < run) & (F.col("written").isNull() | (F.col("written") >= run))


def missing_line_ledger(spark: SparkSession, folder: str, store: str | None = None,
                        runs: list[_dt.date] | None = None) -> DataFrame:
    """When each line that the serving store lacked was first reported, for how many runs, and when it was resolved.

    The ledger is what the stored runs say, each kept as its own partition, so
    runs may come one by one, together, or again. A line is resolved by the first
    stored run that no longer finds it open, and still open if there is none. By default all daily runs
    from 2 August to 6 September 2016 are recorded.
    """
    store = store or job_folder(spark, "missing_lines", folder)
    record_open_lines(spark, folder, store, runs or [
        FIRST_RUN + _dt.timedelta(days=i) for i in range((LAST_RUN - FIRST_RUN).days + 1)])
    stored = read_report(spark, store, "storeid int, receipt_no bigint, line_no int, run_day date")
    # One date per run, also of runs that found nothing.
    done = sorted({r.run_day for r in read_report(spark, f"{store}_runs", "run_day date").collect()})
    later = F.filter(F.array(*[F.lit(d) for d in done]), lambda day: day > F.col("last_run"))
    return stored.groupBy(*LINE).agg(F.min("run_day").alias("first_run"), F.count(F.lit(1)).alias("runs_open"),
                                     F.max("run_day").alias("last_run")).select(
        *LINE, "first_run", "runs_open", F.array_min(later).alias("resolved_run"))
