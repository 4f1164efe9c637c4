"""Stock snapshot reconciliation: warehouse ``src_stock_daily`` against the
serving-store copy ``tgt_stock_daily``.

The key is (storeid, ean, snap_date); the 13-digit ``ean`` stays an exact
64-bit integer. ``on_order`` is ignored because the serving store keeps it
as text; timestamps are skipped.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from copyaudit.operators.comparison import Comparison
from copyaudit.operators.keys import minimal_keys
from copyaudit.operators.prepare import rename_columns
from copyaudit.operators.schema import type_drift
from copyaudit.plans.receipts import RUN_DAY
from copyaudit.sources.tables import date_slice, read_parquet_table

SOURCE_TABLE = "src_stock_daily"
TARGET_TABLE = "tgt_stock_daily"
SOURCE_COLUMNS = ["storeid", "ean", "snap_date", "on_hand", "on_order", "unit_cost", "shelf"]
TARGET_RENAME = {"store_id": "storeid"}
KEYS = ["storeid", "ean", "snap_date"]
IGNORE = ["on_order"]


def stock_comparison(spark: SparkSession, folder: str, day: str | _dt.date = RUN_DAY) -> Comparison:
    """The validated comparison of one day of stock snapshots."""
    source = date_slice(read_parquet_table(spark, folder, SOURCE_TABLE), "dt", day).select(*SOURCE_COLUMNS)
    target = rename_columns(date_slice(read_parquet_table(spark, folder, TARGET_TABLE), "snap_date", day),
                            TARGET_RENAME)
    return Comparison(source, target, KEYS, "*", IGNORE)


def stock_daily_reconcile(spark: SparkSession, folder: str, day: str | _dt.date = RUN_DAY) -> DataFrame:
    """One verdict row for a day of stock snapshots."""
    return stock_comparison(spark, folder, day).summary()


def stock_changed_rows(spark: SparkSession, folder: str, day: str | _dt.date = RUN_DAY) -> DataFrame:
    """Matched snapshot pairs differing in on-hand, cost or shelf, with per-field flags."""
    return stock_comparison(spark, folder, day).changed()


def stock_missing_keys(spark: SparkSession, folder: str, day: str | _dt.date = RUN_DAY) -> DataFrame:
    """Keys on exactly one side: 'missing' (warehouse only) or 'extra' (serving store only)."""
    census = stock_comparison(spark, folder, day).census()
    one_sided = census.where((F.col("source_n") == 0) | (F.col("target_n") == 0))
    side = F.when(F.col("target_n") == 0, F.lit("missing")).otherwise(F.lit("extra"))
    return one_sided.select(side.alias("side"), *KEYS)


def stock_type_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Columns on both sides with their types and how many warehouse values a conversion would lose."""
    source = read_parquet_table(spark, folder, SOURCE_TABLE)
    target = rename_columns(read_parquet_table(spark, folder, TARGET_TABLE), TARGET_RENAME)
    return type_drift(spark, source, target)


KEY_CANDIDATES = ["storeid", "ean", "snap_date", "on_hand", "on_order", "unit_cost", "shelf", "count_ts"]


def stock_key_search(spark: SparkSession, folder: str) -> DataFrame:
    """Every smallest set of columns that identifies a stock row on both sides, to write a comparison case with."""
    sides = [read_parquet_table(spark, folder, "src_stock_daily"),
             read_parquet_table(spark, folder, "tgt_stock_daily").withColumnRenamed("store_id", "storeid")]
    return spark.createDataFrame([(",".join(key), len(key)) for key in minimal_keys(sides, KEY_CANDIDATES)],
                                 "key_columns string, size int")
