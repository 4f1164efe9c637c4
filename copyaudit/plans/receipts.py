"""Receipt-line reconciliation jobs: warehouse ``src_receipt_lines`` against the
serving-store export ``tgt_receipt_lines``.

Every job takes the session, the folder holding the tables and (where it
works on one day) the run day; each returns a lazy DataFrame.

* The source side of day D is the warehouse partition ``dt = D`` less the
  load bookkeeping columns ``dt`` and ``load_ts``.
* The target side of day D is the export partition ``sale_day = D`` with
  ``store_id`` and ``amt`` renamed to the warehouse names.
* Rows compare on the natural key (storeid, saledt, receipt_no, line_no),
  ``saledt`` as second-precision text, over every other column except the
  free-text ``remark`` and timestamps.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from copyaudit.functions.normalize import DEFAULT_POLICY, STRICT_POLICY, Policy, fill_nulls as fill_frame
from copyaudit.functions.normalize import format_timestamp, mask_sentinel, to_decimal
from copyaudit.functions.types import col
from copyaudit.operators.comparison import Comparison
from copyaudit.operators.order import rank_all, top_n
from copyaudit.operators.prepare import drop_columns, rename_columns
from copyaudit.operators.schema import column_roles_by_type, schema_alignment as align
from copyaudit.sources.tables import date_slice, read_parquet_table

RUN_DAY = "2016-08-18"
"""Day the receipt jobs reconcile when no day is given (the store-1001 outage day)."""

SOURCE_TABLE = "src_receipt_lines"
TARGET_TABLE = "tgt_receipt_lines"
SOURCE_DROP = ["dt", "load_ts"]
TARGET_RENAME = {"store_id": "storeid", "amt": "amount"}
KEYS = ["storeid", "saledt", "receipt_no", "line_no"]
IGNORE = ["remark"]
FOCUS = "storeid"
SPOT_CHECK_SIZE = 1000
PREVIEW_SIZE = 20


def source_table(spark: SparkSession, folder: str) -> DataFrame:
    return read_parquet_table(spark, folder, SOURCE_TABLE)


def target_table(spark: SparkSession, folder: str) -> DataFrame:
    return read_parquet_table(spark, folder, TARGET_TABLE)


def source_day_slice(spark: SparkSession, folder: str, day: str | _dt.date | None = None) -> DataFrame:
    """Warehouse receipt lines loaded on ``day`` (partition ``dt``), yesterday by default, less ``dt`` and ``load_ts``."""
    return drop_columns(date_slice(source_table(spark, folder), "dt", day), SOURCE_DROP)


def outage_day_slice(spark: SparkSession, folder: str) -> DataFrame:
    """The warehouse receipt lines loaded on the day of the outage at store 1001."""
    return source_day_slice(spark, folder, RUN_DAY)


def target_day_slice(spark: SparkSession, folder: str, day: str | _dt.date = RUN_DAY) -> DataFrame:
    """Serving-store receipt lines of sale day ``day``, under warehouse column names.

    The day filter applies to raw values, before any filling; the rename
    happens at once.
    """
    return rename_columns(date_slice(target_table(spark, folder), "sale_day", day), TARGET_RENAME)


def receipt_comparison(spark: SparkSession, folder: str, day: str | _dt.date = RUN_DAY,
                       policy: Policy = DEFAULT_POLICY) -> Comparison:
    """The validated comparison of one day of receipt lines."""
    return Comparison(source_day_slice(spark, folder, day), target_day_slice(spark, folder, day),
                      KEYS, "*", IGNORE, policy=policy)


def receipt_prepared_source(spark: SparkSession, folder: str, day: str | _dt.date = RUN_DAY) -> DataFrame:
    """The warehouse side of ``day`` filled, rounded and with ``saledt`` as text; repeats kept."""
    return receipt_comparison(spark, folder, day).prepared_source


def receipt_prepared_target(spark: SparkSession, folder: str, day: str | _dt.date = RUN_DAY) -> DataFrame:
    """The serving-store side of ``day`` prepared like the warehouse side; repeats kept."""
    return receipt_comparison(spark, folder, day).prepared_target


def receipt_row_counts(spark: SparkSession, folder: str, day: str | _dt.date = RUN_DAY) -> DataFrame:
    """Prepared row counts per side, with the default (at least) and the strict (equal) count check."""
    return receipt_comparison(spark, folder, day).row_counts()


def receipt_key_census(spark: SparkSession, folder: str, day: str | _dt.date = RUN_DAY) -> DataFrame:
    """Every key seen on either side with its row count on each side."""
    return receipt_comparison(spark, folder, day).census()


def receipt_missing_keys(spark: SparkSession, folder: str, day: str | _dt.date = RUN_DAY) -> DataFrame:
    """Distinct keys the warehouse has for ``day`` that the serving store lacks."""
    return receipt_comparison(spark, folder, day).missing_keys()


def receipt_extra_keys(spark: SparkSession, folder: str, day: str | _dt.date = RUN_DAY) -> DataFrame:
    """Distinct keys the serving store has for ``day`` that the warehouse lacks."""
    return receipt_comparison(spark, folder, day).extra_keys()


def receipt_duplicate_keys(spark: SparkSession, folder: str, day: str | _dt.date = RUN_DAY) -> DataFrame:
    """Keys repeated within either side, which multiply the pairs compared."""
    return receipt_comparison(spark, folder, day).duplicate_keys()


def receipt_match_cardinality(spark: SparkSession, folder: str, day: str | _dt.date = RUN_DAY) -> DataFrame:
    """Warehouse keys matching no serving-store row ('missing') or several ('multiple')."""
    return receipt_comparison(spark, folder, day).match_cardinality()


def missing_focus_values(spark: SparkSession, folder: str, day: str | _dt.date = RUN_DAY) -> DataFrame:
    """Distinct stores with at least one missing receipt line key."""
    return receipt_missing_keys(spark, folder, day).select(FOCUS).distinct()


def missing_key_report(spark: SparkSession, folder: str, day: str | _dt.date = RUN_DAY) -> DataFrame:
    """All missing keys ordered by store, then key, with their 1-based rank."""
    return rank_all(receipt_missing_keys(spark, folder, day), KEYS)


def extra_key_report(spark: SparkSession, folder: str, day: str | _dt.date = RUN_DAY) -> DataFrame:
    """All extra keys ordered by store, then key, with their 1-based rank."""
    return rank_all(receipt_extra_keys(spark, folder, day), KEYS)


def receipt_matched_pairs(spark: SparkSession, folder: str, day: str | _dt.date = RUN_DAY) -> DataFrame:
    """Every warehouse line paired with every serving-store line of the same key, values side by side."""
    return receipt_comparison(spark, folder, day).pairs()


def receipt_diff_flags(spark: SparkSession, folder: str, day: str | _dt.date = RUN_DAY) -> DataFrame:
    """Per matched pair, a 0/1 flag for each compared field."""
    return receipt_comparison(spark, folder, day).flags()


def receipt_changed_rows(spark: SparkSession, folder: str, day: str | _dt.date = RUN_DAY) -> DataFrame:
    """Matched pairs differing in at least one compared field, with their flags."""
    return receipt_comparison(spark, folder, day).changed()


def receipt_changed_preview(spark: SparkSession, folder: str, day: str | _dt.date = RUN_DAY,
                            n: int = PREVIEW_SIZE) -> DataFrame:
    """The first ``n`` changed pairs in key-then-flag order, as a quick look."""
    cmp = receipt_comparison(spark, folder, day)
    return top_n(cmp.changed(), [*cmp.keys, *cmp.fields], n)


def receipt_lines_reconcile(spark: SparkSession, folder: str, day: str | _dt.date = RUN_DAY) -> DataFrame:
    """One verdict row: did day ``day`` of receipt lines arrive complete and unchanged?"""
    return receipt_comparison(spark, folder, day).summary()


def _diff_counts(summary: DataFrame) -> DataFrame:
    return summary.select(
        "missing_keys", "extra_keys", "changed_pairs", "same_pairs",
        ((F.col("missing_keys") > 0) | (F.col("extra_keys") > 0) | (F.col("changed_pairs") > 0)).alias("has_errors"))


def receipt_diff_counts(spark: SparkSession, folder: str, day: str | _dt.date = RUN_DAY) -> DataFrame:
    """Missing, extra, changed and same counts with an error verdict."""
    return _diff_counts(receipt_lines_reconcile(spark, folder, day))


def strict_receipt_diff_counts(spark: SparkSession, folder: str, day: str | _dt.date = RUN_DAY) -> DataFrame:
    """As :func:`receipt_diff_counts` without filling NULLs: NULL (or NaN) equals only NULL."""
    return _diff_counts(receipt_comparison(spark, folder, day, STRICT_POLICY).summary())


def receipt_field_mismatch_counts(spark: SparkSession, folder: str, day: str | _dt.date = RUN_DAY) -> DataFrame:
    """For each compared field, the number of matched pairs that differ in it (zeros included)."""
    return receipt_comparison(spark, folder, day).field_mismatch_counts()


def receipt_value_diffs(spark: SparkSession, folder: str, day: str | _dt.date = RUN_DAY) -> DataFrame:
    """Each differing field of each matched pair with both prepared values as text."""
    return receipt_comparison(spark, folder, day).value_diffs()


def key_text(keys: list[str]) -> F.Column:
    """The '|'-joined text of a key tuple, the input of key hashes used for sampling and ranges."""
    return F.concat_ws("|", *[col(k).cast("string") for k in keys])


def receipt_spot_check(spark: SparkSession, folder: str, day: str | _dt.date = RUN_DAY,
                       n: int = SPOT_CHECK_SIZE) -> DataFrame:
    """Check the ``n`` source keys with the smallest key-text md5 against the serving store.

    The sample is a bounded top-n, so broadcasting it into both sides is
    safe; only the sampled keys are then aggregated.
    """
    cmp = receipt_comparison(spark, folder, day)
    keys = cmp.prepared_source.select(*[col(k) for k in KEYS]).distinct()
    sample = keys.withColumn("__h", F.md5(key_text(KEYS))).orderBy("__h").limit(n).drop("__h")
    stats = cmp.restricted(sample, broadcast=True).key_stats()
    src_types = [cmp.source_types[k] for k in KEYS]
    changed = F.when(F.col("target_n") == 0, F.lit(None).cast("boolean")).otherwise(
        F.col("same_n") < F.col("source_n") * F.col("target_n"))
    return stats.where(F.col("source_n") > 0).select(
        *[col(k).cast(t).alias(k) for k, t in zip(KEYS, src_types)], "target_n", changed.alias("changed"))


# -- column-level views over all rows -------------------------------------------------------------


def fill_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """All warehouse receipt lines with NULL text as 'null' and NULL or NaN numbers as 0."""
    return fill_frame(source_table(spark, folder))


def _both_sides(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return source_table(spark, folder), rename_columns(target_table(spark, folder), TARGET_RENAME)


def round_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Fractional receipt columns of both sides rounded half-up to two decimals (NaN as NULL)."""
    out = []
    for side, df in zip(("source", "target"), _both_sides(spark, folder)):
        types = {f.name: f.dataType for f in df.schema.fields}
        out.append(df.select(F.lit(side).alias("side"), "receipt_no", "line_no",
                             *[to_decimal(col(c), types[c]).alias(c) for c in ("unit_price", "amount", "discount")]))
    return out[0].unionByName(out[1])


def format_key_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """``saledt`` of every row of both sides as second-precision text (fraction dropped)."""
    out = []
    for side, df in zip(("source", "target"), _both_sides(spark, folder)):
        out.append(df.select(F.lit(side).alias("side"), col("storeid").cast("bigint").alias("storeid"),
                             "receipt_no", "line_no", format_timestamp(col("saledt")).alias("saledt")))
    return out[0].unionByName(out[1])


def mask_sentinel_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Refund dates as text with placeholder dates before 1950 shown as 'null'."""
    return source_table(spark, folder).select(
        "storeid", "receipt_no", "line_no", mask_sentinel(format_timestamp(col("refund_dt"))).alias("refund_text"))


def drop_unkept_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Each column of both sides with its type and whether normalisation keeps it."""
    src, tgt = _both_sides(spark, folder)
    return column_roles_by_type(spark, {"source": src, "target": tgt}, keep=["saledt"])


def schema_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Receipt columns of both sides lined up by name, flagging one-sided columns and type-family clashes."""
    src, tgt = _both_sides(spark, folder)
    return align(spark, src, tgt)
