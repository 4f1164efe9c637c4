"""Cheaper, approximate and diagnostic receipt checks.

* :func:`sketch_missing_keys` probes warehouse keys against a blocked Bloom
  filter of serving-store keys: eight bits of one 64-bit word for each key.
* :func:`sampled_mismatch_rate` estimates the changed-pair share from keys
  drawn in proportion to their pairs, enough of them to meet a stated bound.
* :func:`column_mapping_inference` proposes a rename map from the values.
* :func:`mismatch_cause_labels` explains each differing field.
"""

from __future__ import annotations

import datetime as _dt
import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from copyaudit.functions.normalize import DEFAULT_POLICY, format_timestamp, normalize
from copyaudit.functions.types import TIMESTAMPS, col, type_family
from copyaudit.operators.comparison import Comparison
from copyaudit.operators.prepare import rename_columns
from copyaudit.plans.receipts import KEYS, RUN_DAY, TARGET_RENAME, key_text, receipt_comparison, source_table, \
    target_table
from copyaudit.sources.tables import date_slice

KEYS_PER_WORD, BITS_PER_KEY = 2, 8


def sketch_missing_keys(spark: SparkSession, folder: str, day: str | _dt.date = RUN_DAY) -> DataFrame:
    """Warehouse keys of ``day`` that a Bloom filter of serving-store keys says are absent.

    Never lists a key the serving store has, as the filter has no false
    negatives; omits a missing key where other keys happen to set all its bits
    (fewer than one in a thousand). All bits of a key lie in one word, so one
    join probes the filter, and it takes four bytes a key instead of the key.
    """
    cmp = receipt_comparison(spark, folder, day)
    target = cmp.prepared_target.select(*[col(k).cast("bigint") if k == "storeid" else col(k) for k in KEYS])
    words = target.count() // KEYS_PER_WORD + 1
    text = key_text(KEYS)
    word = F.pmod(F.xxhash64(text), F.lit(words))
    bits = reduce(lambda a, b: a.bitwiseOR(b), [
        F.call_function("shiftleft", F.lit(1).cast("bigint"), F.pmod(F.xxhash64(text, F.lit(i)), F.lit(64)).cast("int"))
        for i in range(BITS_PER_KEY)])
    bloom = target.select(word.alias("word"), bits.alias("bits")).groupBy("word").agg(F.bit_or("bits").alias("set"))
    probe = cmp.prepared_source.select(*KEYS).distinct().withColumns({"word": word, "bits": bits})
    held = F.coalesce(F.col("set").bitwiseAND(F.col("bits")) == F.col("bits"), F.lit(False))
    return probe.join(bloom, "word", "left").where(~held).select(*KEYS)


Z95 = 1.959964


def sampled_mismatch_rate(spark: SparkSession, folder: str, day: str | _dt.date = RUN_DAY,
                          tolerance: float = 0.005, seed: int = 17) -> DataFrame:
    """Estimate the share of changed pairs of ``day``; see :func:`estimate_changed_share`."""
    return estimate_changed_share(receipt_comparison(spark, folder, day), tolerance, seed)


def estimate_changed_share(cmp: Comparison, tolerance: float, seed: int) -> DataFrame:
    """Estimate the share of changed pairs from keys drawn in proportion to their pairs.

    The sample aims at ``max(1.96^2 / (4 tol^2), 10000, 1% of pairs)`` draws,
    enough for ``|estimate - rate| <= tol`` with 95% confidence even at a rate
    of one half. A key with so many pairs that it is sure to be drawn counts
    whole; the others are weighted by how unlikely their draw was. Values are
    compared for drawn keys only, and no pair is formed.
    """
    matched = cmp.census().agg(F.sum(F.col("source_n") * F.col("target_n"))).first()[0] or 0
    wanted = max(math.ceil(Z95 ** 2 / (4 * tolerance ** 2)), 10000, math.ceil(0.01 * matched))
    share = (wanted + 5 * math.sqrt(wanted)) / max(1, matched)
    pairs = F.col("source_n") * F.col("target_n")
    weight = 1 / F.least(F.lit(1.0), pairs * share)
    return cmp.sampled(share, seed).key_stats().agg(
        F.coalesce(F.sum(pairs), F.lit(0)).alias("sampled_pairs"),
        F.coalesce(F.sum((pairs - F.col("same_n")) * weight) / F.sum(pairs * weight), F.lit(0.0)).alias("rate_est"))


def _mapping_family(dtype: T.DataType) -> str:
    return "text" if isinstance(dtype, (T.DateType, *TIMESTAMPS)) else type_family(dtype)


def column_mapping_inference(spark: SparkSession, folder: str, threshold: float = 0.9) -> DataFrame:
    """For each serving-store receipt column, the warehouse column whose values agree most often.

    Rows pair on (receipt_no, line_no) across all days, repeats included;
    values are prepared as for reconciliation, with dates and timestamps
    as text. All candidate agreements come from one aggregate over the pairs.
    """
    def prepared(df: DataFrame, prefix: str) -> tuple[DataFrame, dict[str, str]]:
        kinds = {f.name: _mapping_family(f.dataType) for f in df.schema.fields}
        texts = df.select(*[(format_timestamp(col(f.name)) if isinstance(f.dataType, TIMESTAMPS)
                             else F.date_format(col(f.name), "yyyy-MM-dd") if isinstance(f.dataType, T.DateType)
                             else col(f.name)).alias(f.name) for f in df.schema.fields])
        norm, _ = normalize(texts, DEFAULT_POLICY)
        return norm.select(*[col(c).alias(prefix + c) for c in norm.columns]), kinds
    s, skinds = prepared(source_table(spark, folder), "s.")
    t, tkinds = prepared(target_table(spark, folder), "t.")
    pairs = s.join(t, (col("s.receipt_no") == col("t.receipt_no")) & (col("s.line_no") == col("t.line_no")))
    cands = [(tc, sc) for tc in tkinds for sc in skinds if tkinds[tc] == skinds[sc]]
    aggs = [F.avg(F.when(col("s." + sc).eqNullSafe(col("t." + tc)), 1.0).otherwise(0.0)).alias(f"a{i}")
            for i, (tc, sc) in enumerate(cands)]
    agg = pairs.agg(*aggs)
    entries = agg.select(F.inline(F.array(*[
        F.struct(F.lit(tc).alias("target_column"), F.lit(sc).alias("source_column"), F.col(f"a{i}").alias("agreement"))
        for i, (tc, sc) in enumerate(cands)])))
    score = F.coalesce(F.col("agreement"), F.lit(-1.0))
    best = entries.groupBy("target_column").agg(F.max(score).alias("__best"))
    ranked = entries.join(best, "target_column").where(score == F.col("__best")) \
        .groupBy("target_column").agg(F.min("source_column").alias("source_column"),
                                      F.max("agreement").alias("agreement"))
    everyone = target_table(spark, folder).columns
    cols = spark.createDataFrame([(c,) for c in everyone], "target_column string")
    out = cols.join(ranked, "target_column", "left")
    return out.select("target_column",
                      F.when(F.col("agreement") >= threshold, F.col("source_column")).alias("source_column"),
                      F.col("agreement").cast("double").alias("agreement"))


def _cause(source: Column, target: Column, dtype: T.DataType) -> Column:
    """Why two raw values of a field differ; NULL where reconciliation counts them as equal."""
    if isinstance(dtype, T.StringType):
        filled_s, filled_t = F.coalesce(source, F.lit("null")), F.coalesce(target, F.lit("null"))
        shorter = F.least(F.length(source), F.length(target))
        return F.when(filled_s == filled_t, F.lit(None)) \
            .when(source.isNull() | target.isNull(), F.lit("value_lost")) \
            .when(F.lower(source) == F.lower(target), F.lit("letter_case")) \
            .when(F.trim(source) == F.trim(target), F.lit("spacing")) \
            .when(F.lower(F.trim(source)) == F.lower(F.trim(target)), F.lit("letter_case_and_spacing")) \
            .when((shorter > 0) & (F.left(source, shorter) == F.left(target, shorter)), F.lit("truncation")) \
            .otherwise(F.lit("real_change"))
    if isinstance(dtype, TIMESTAMPS):
        seconds = F.timestamp_diff("SECOND", F.date_trunc("second", source), F.date_trunc("second", target))
        return F.when(F.date_trunc("second", source).eqNullSafe(F.date_trunc("second", target)), F.lit(None)) \
            .when(source.isNull() | target.isNull(), F.lit("value_lost")) \
            .when((seconds % 3600 == 0) & (F.abs(seconds) <= 14 * 3600), F.lit("time_shift")) \
            .when(F.abs(seconds) <= 1, F.lit("rounding")) \
            .otherwise(F.lit("real_change"))
    if isinstance(dtype, T.BooleanType):
        return F.when(source.eqNullSafe(target), F.lit(None)) \
            .when(source.isNull() | target.isNull(), F.lit("value_lost")).otherwise(F.lit("real_change"))
    # Numbers: NaN, which only doubles have, stands for a missing one.
    s, t = (F.when(~F.isnan(c.cast("double")), c.cast("decimal(38,6)")) for c in (source, target))
    same = F.round(F.coalesce(s, F.lit(0)), 2) == F.round(F.coalesce(t, F.lit(0)), 2)
    return F.when(same, F.lit(None)) \
        .when(s.isNull() | t.isNull(), F.lit("value_lost")) \
        .when(F.lit(not isinstance(dtype, (T.IntegerType, T.LongType))) & (F.abs(s - t) <= 0.01), F.lit("rounding")) \
        .otherwise(F.lit("real_change"))


def mismatch_cause_labels(spark: SparkSession, folder: str, day: str | _dt.date = RUN_DAY) -> DataFrame:
    """Every field of ``day`` in which a receipt line differs between the sides, with a likely cause.

    Lines pair by store, receipt and line number, so that a changed sale time
    shows too, and repeated rows count once. Causes are judged on the values as
    stored: ``value_lost`` (one side is NULL or NaN, the other not its fill
    value), ``letter_case``, ``spacing``, both of these, ``truncation`` (text
    cut short), ``time_shift`` (whole hours), ``rounding`` (a cent, or a
    second), else ``real_change``. Returns storeid, receipt_no, line_no, field,
    source_value, target_value and cause.
    """
    source = date_slice(source_table(spark, folder), "dt", day)
    target = rename_columns(date_slice(target_table(spark, folder), "sale_day", day), TARGET_RENAME)
    line = ["storeid", "receipt_no", "line_no"]
    fields = [f for f in source.schema.fields if f.name not in (*line, "dt", "load_ts")]
    s = source.select(F.col("storeid").cast("bigint").alias("storeid"), *line[1:],
                      *[col(f.name).alias(f"s_{f.name}") for f in fields]).distinct()
    t = target.select(*line, *[col(f.name).alias(f"t_{f.name}") for f in fields]).distinct()
    found = F.array(*[F.struct(
        F.lit(f.name).alias("field"), F.col(f"s_{f.name}").cast("string").alias("source_value"),
        F.col(f"t_{f.name}").cast("string").alias("target_value"),
        _cause(F.col(f"s_{f.name}"), F.col(f"t_{f.name}"), f.dataType).cast("string").alias("cause")) for f in fields])
    return s.join(t, line).select(*line, F.inline(F.filter(found, lambda x: x["cause"].isNotNull())))
