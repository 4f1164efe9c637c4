"""A current-state table of warehouse receipt lines, kept by upserting load partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from copyaudit.plans.receipts import source_table
from copyaudit.plans.span import source_latest_rows
from copyaudit.sources.sinks import read_report, replace_partitions, write_report
from copyaudit.sources.storage import job_folder

NATURAL_KEY = ["storeid", "saledt", "receipt_no", "line_no"]
SALE_DAY = "__sale_day"


def upsert_loads(spark: SparkSession, state_dir: str, batch: DataFrame) -> None:
    """Merge warehouse rows into the state: per key, the rows with the latest ``load_ts``.

    The sale time is part of the key, so only the sale days in the batch are
    read and rewritten. Merging the same rows again changes nothing.
    """
    batch = batch.withColumn(SALE_DAY, F.to_date("saledt"))
    days = [r[0] for r in batch.select(SALE_DAY).distinct().collect()]
    current = read_report(spark, f"{state_dir}/rows", batch.schema)
    if current is not None:
        batch = batch.unionByName(current.where(F.col(SALE_DAY).isin(days)))
    replace_partitions(source_latest_rows(batch, NATURAL_KEY), f"{state_dir}/rows", SALE_DAY, days)


def source_latest_per_key(spark: SparkSession, folder: str, state_dir: str | None = None,
                          loads_at_once: int = 7) -> DataFrame:
    """The warehouse receipt state after applying every ``dt`` partition in load order.

    Partitions applied before are skipped; the others are merged ``loads_at_once`` at a time.
    """
    state_dir = state_dir or job_folder(spark, "receipt_state", folder)
    source = source_table(spark, folder)
    applied = read_report(spark, f"{state_dir}/applied", "dt string")
    done = set() if applied is None else {r.dt for r in applied.collect()}
    loads = sorted(r.dt for r in source.select("dt").distinct().collect() if r.dt not in done)
    for at in range(0, len(loads), loads_at_once):
        some = loads[at:at + loads_at_once]
        upsert_loads(spark, state_dir, source.where(F.col("dt").isin(some)))
        write_report(spark.createDataFrame([(d,) for d in some], "dt string"), f"{state_dir}/applied", mode="append")
    state = read_report(spark, f"{state_dir}/rows", source.withColumn(SALE_DAY, F.to_date("saledt")).schema)
    return source.limit(0) if state is None else state.select(*source.columns)
