"""Receipt reconciliation across the whole data span, every day in one pass.

Instead of looping over days, the run day becomes the leading key column:
the warehouse day is its ``dt`` partition, the serving-store day its
``sale_day``. One aggregation then yields what a per-day loop would, for
all days at once, and per-store or per-day breakdowns are further
groupings of the same key statistics.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from copyaudit.functions.normalize import DEFAULT_POLICY, Policy
from copyaudit.functions.types import col
from copyaudit.operators.comparison import Comparison
from copyaudit.operators.order import top_n
from copyaudit.operators.prepare import drop_columns, rename_columns
from copyaudit.plans.receipts import IGNORE, KEYS, SOURCE_DROP, TARGET_RENAME, key_text, source_table, target_table
from copyaudit.sources.sinks import kept, read_report, replace_partition
from copyaudit.sources.storage import job_folder

DAY = "day"
SPAN_KEYS = [DAY, *KEYS]


def span_sides(spark: SparkSession, folder: str, days: Sequence[_dt.date] | None = None,
               target: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Both receipt sides with a ``day`` column, optionally limited to ``days`` (pushed to the scans).

    ``target`` replaces the serving-store table (for example rows staged from a stream).
    """
    src = source_table(spark, folder)
    tgt = target if target is not None else target_table(spark, folder)
    if days is not None:
        src = src.where(F.col("dt").isin([d.isoformat() for d in days]))
        tgt = tgt.where(F.col("sale_day").isin(list(days)))
    src = drop_columns(src.withColumn(DAY, F.to_date("dt")), SOURCE_DROP)
    tgt = rename_columns(tgt, TARGET_RENAME).withColumn(DAY, F.col("sale_day"))
    return src, tgt


def span_comparison(spark: SparkSession, folder: str, days: Sequence[_dt.date] | None = None,
                    policy: Policy = DEFAULT_POLICY, target: DataFrame | None = None) -> Comparison:
    """The receipt comparison of every day (or of ``days``), the day leading the key."""
    src, tgt = span_sides(spark, folder, days, target)
    return Comparison(src, tgt, SPAN_KEYS, "*", IGNORE, policy=policy)


def store_day_counts(cmp: Comparison) -> DataFrame:
    """Per day and store of a span comparison: rows, missing and extra keys, changed pairs."""
    counts = cmp.counts([DAY, "storeid"])

    def z(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint")
    return counts.select(DAY, "storeid", z("source_rows").alias("source_rows"),
                         z("target_rows").alias("target_rows"), z("missing_keys").alias("missing_keys"),
                         z("extra_keys").alias("extra_keys"),
                         (z("matched_pairs") - z("same_pairs")).alias("changed_pairs"))


def span_days(spark: SparkSession, folder: str) -> DataFrame:
    """Every day that is a warehouse ``dt`` or a serving-store ``sale_day``."""
    return source_table(spark, folder).select(F.to_date("dt").alias(DAY)).unionByName(
        target_table(spark, folder).select(F.col("sale_day").alias(DAY))).distinct()


def store_day_reconcile_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per day and store: rows on each side, missing and extra keys and changed pairs."""
    return store_day_counts(span_comparison(spark, folder))


def top_mismatch_stores(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The ``n`` stores with the most missing, extra and changed findings over the span."""
    per_store = store_day_reconcile_summary(spark, folder).groupBy("storeid").agg(
        F.sum(F.col("missing_keys") + F.col("extra_keys") + F.col("changed_pairs")).alias("problems"))
    return top_n(per_store.where(F.col("problems") > 0), [F.desc("problems"), F.asc("storeid")], n,
                 rank_type="int")


def field_mismatch_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """Changed pairs per store and field over the span (fields with no change are absent)."""
    return span_comparison(spark, folder).field_mismatch_counts(["storeid"], keep_zero=False)


KIND_ORDER = {"missing": 0, "extra": 1, "changed": 2}


def first_mismatch_per_store(spark: SparkSession, folder: str) -> DataFrame:
    """Each store's earliest problem line (by saledt text, then kind, receipt and line).

    Problems come from the per-key statistics: a key absent from a side is
    missing or extra, a key with fewer equal pairs than pairs has changed
    pairs. The earliest is a min over structs, a partial aggregate, so a
    large store never lands whole in one task.
    """
    stats = span_comparison(spark, folder).key_stats()
    kind = (F.when(F.col("target_n") == 0, F.lit(0)).when(F.col("source_n") == 0, F.lit(1))
            .when(F.col("same_n") < F.col("source_n") * F.col("target_n"), F.lit(2)))
    problems = stats.select("storeid", "saledt", "receipt_no", "line_no", kind.alias("k")).where(F.col("k").isNotNull())
    first = problems.groupBy("storeid").agg(F.min(F.struct("saledt", "k", "receipt_no", "line_no")).alias("p"))
    names = F.element_at(F.array(*[F.lit(k) for k in KIND_ORDER]), F.col("p.k") + 1)
    return first.select("storeid", F.col("p.saledt").alias("first_saledt"), F.col("p.receipt_no").alias("receipt_no"),
                        F.col("p.line_no").alias("line_no"), names.alias("kind"))


def partition_checksum_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Store-day partitions whose multisets of prepared rows differ between the sides.

    Each distinct row is counted on both sides in one aggregation; a
    partition differs when any of its rows has unequal counts. This is
    exact -- no checksum collisions can hide a difference.
    """
    rows = span_comparison(spark, folder).value_multisets()
    return rows.groupBy(DAY, "storeid").agg(
        F.sum("source_n").alias("source_rows"), F.sum("target_n").alias("target_rows"),
        F.max((F.col("source_n") != F.col("target_n")).cast("int")).alias("__d")
    ).where(F.col("__d") == 1).drop("__d")


def hash_range_diff(spark: SparkSession, folder: str, day: str | _dt.date | None = None, digits: int = 3
                    ) -> DataFrame:
    """Key-hash leaves (first ``digits`` hex digits of the key md5) whose rows differ on ``day``.

    The leaf of every distinct row is computed once and rows are compared
    per leaf as multisets, which is what a top-down refinement of agreeing
    ranges converges to, without the rounds.
    """
    from copyaudit.plans.receipts import RUN_DAY, receipt_comparison
    rows = receipt_comparison(spark, folder, day or RUN_DAY).value_multisets()
    leaf = F.substring(F.md5(key_text(KEYS)), 1, digits)
    return rows.withColumn("leaf", leaf).groupBy("leaf").agg(
        F.sum("source_n").alias("source_rows"), F.sum("target_n").alias("target_rows"),
        F.max((F.col("source_n") != F.col("target_n")).cast("int")).alias("__d")
    ).where(F.col("__d") == 1).drop("__d")


def target_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (storeid, receipt_no, line_no) of the serving store, any day."""
    return target_table(spark, folder).select(F.col("store_id").cast("bigint").alias("storeid"),
                                              "receipt_no", "line_no").distinct()


def late_arrival_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Warehouse lines loaded into a later day partition than their sale, and whether the store has them."""
    src = source_table(spark, folder)
    late = src.where(F.to_date("dt") > F.to_date("saledt")).select(
        "storeid", "saledt", "receipt_no", "line_no", "dt",
        F.datediff(F.to_date("dt"), F.to_date("saledt")).alias("days_late"))
    found = target_lines(spark, folder).withColumn("__found", F.lit(True))
    joined = late.join(found, [late["storeid"].cast("bigint") == found["storeid"],
                               late["receipt_no"] == found["receipt_no"], late["line_no"] == found["line_no"]], "left")
    return joined.select(late["storeid"], late["saledt"], late["receipt_no"], late["line_no"], "dt", "days_late",
                         F.coalesce(F.col("__found"), F.lit(False)).alias("target_found"))


def missing_key_episodes(spark: SparkSession, folder: str, min_lines: int = 5, partitions: int | None = None
                         ) -> DataFrame:
    """Per-store runs of at least ``min_lines`` consecutive warehouse lines missing from the serving store.

    Lines are range-partitioned on (store, sale time, receipt, line), so a
    store with a large share of all lines spreads over many tasks. Within
    a partition a running maximum finds the last present line before each
    missing one; the carry from earlier partitions comes from a small table
    with one row per (partition, store). A run is then the set of missing
    lines sharing the same last present line.
    """
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = ["storeid", "saledt", "receipt_no", "line_no"]
    lines = source_table(spark, folder).select(*order).distinct()
    present = target_lines(spark, folder).withColumn("__present", F.lit(1))
    flagged = lines.join(present, [lines["storeid"].cast("bigint") == present["storeid"],
                                   lines["receipt_no"] == present["receipt_no"],
                                   lines["line_no"] == present["line_no"]], "left").select(
        *[lines[c] for c in order], F.coalesce(F.col("__present"), F.lit(0)).alias("__present"))
    ranged = kept(flagged.repartitionByRange(n, *order).sortWithinPartitions(*order)
                  .withColumn("__mid", F.monotonically_increasing_id())
                  .withColumn("__part", F.shiftright("__mid", 33)), "episodes")
    present_mid = F.when(F.col("__present") == 1, F.col("__mid"))
    local = ranged.withColumn("__last", F.max(present_mid).over(
        Window.partitionBy("__part", "storeid").orderBy("__mid").rowsBetween(Window.unboundedPreceding, 0)))
    carry_src = ranged.groupBy("__part", "storeid").agg(F.max(present_mid).alias("__pm"))
    carry = carry_src.select("__part", "storeid", F.max("__pm").over(
        Window.partitionBy("storeid").orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)).alias("__carry"))
    runs = local.join(carry, ["__part", "storeid"]).where(F.col("__present") == 0).withColumn(
        "__run", F.coalesce(F.col("__last"), F.col("__carry"), F.lit(-1)))
    episodes = runs.groupBy("storeid", "__run").agg(
        F.min(F.struct("__mid", "receipt_no", "line_no")).alias("__first"),
        F.min("saledt").alias("start_saledt"), F.max("saledt").alias("end_saledt"),
        F.count(F.lit(1)).alias("lines"))
    return episodes.where(F.col("lines") >= min_lines).select(
        "storeid", F.col("__first.receipt_no").alias("first_receipt_no"),
        F.col("__first.line_no").alias("first_line_no"), "start_saledt", "end_saledt", "lines")


def saledt_offset_detection(spark: SparkSession, folder: str, max_hours: int = 14) -> DataFrame:
    """Per store, the whole-hour shift between serving-store and warehouse sale times that matches most lines."""
    src = source_table(spark, folder).select("storeid", "receipt_no", "line_no", "saledt").distinct() \
        .withColumn("s_sec", F.date_trunc("second", "saledt"))
    tgt = target_table(spark, folder).select(
        F.col("store_id").cast("bigint").alias("t_store"), F.col("receipt_no").alias("t_receipt"),
        F.col("line_no").alias("t_line"), F.date_trunc("second", "saledt").alias("t_sec")).distinct()
    pairs = src.join(tgt, [src["storeid"].cast("bigint") == tgt["t_store"], src["receipt_no"] == tgt["t_receipt"],
                           src["line_no"] == tgt["t_line"]])
    diff = F.expr("timestampdiff(SECOND, s_sec, t_sec)")
    hits = pairs.select("storeid", "receipt_no", "line_no", "saledt", diff.alias("__d")).where(
        (F.col("__d") % 3600 == 0) & (F.abs(F.col("__d")) <= max_hours * 3600)).select(
        "storeid", "receipt_no", "line_no", "saledt", (F.col("__d") / 3600).cast("int").alias("h")).distinct()
    per_h = hits.groupBy("storeid", "h").agg(F.count(F.lit(1)).alias("matches"))
    best = per_h.groupBy("storeid").agg(F.max(F.struct(
        "matches", (-F.abs(F.col("h"))).alias("__near"), (-F.col("h")).alias("__neg"))).alias("b"))
    lines = src.groupBy("storeid").agg(F.count(F.lit(1)).alias("lines"))
    out = lines.join(best, "storeid", "left")
    return out.select("storeid", "lines", F.coalesce(-F.col("b.__neg"), F.lit(0)).cast("int").alias("best_offset_h"),
                      F.coalesce(F.col("b.matches"), F.lit(0)).cast("bigint").alias("matches"))


def replication_lag_quantiles(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Per store: lines on both sides and approximate median and 95th percentile of the copy lag in seconds."""
    s = source_table(spark, folder).groupBy(F.col("storeid").cast("bigint").alias("storeid"), "receipt_no",
                                            "line_no").agg(F.max("load_ts").alias("s_load"))
    t = target_table(spark, folder).groupBy(F.col("store_id").cast("bigint").alias("storeid"), "receipt_no",
                                            "line_no").agg(F.max("load_ts").alias("t_load"))
    lag = s.join(t, ["storeid", "receipt_no", "line_no"]).select(
        "storeid", (F.expr("timestampdiff(MICROSECOND, s_load, t_load)") / F.lit(1e6)).alias("lag"))
    return lag.groupBy("storeid").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.percentile_approx("lag", 0.5, accuracy).cast("double").alias("p50_lag_s"),
        F.percentile_approx("lag", 0.95, accuracy).cast("double").alias("p95_lag_s"))


QUANTILES = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]


def amount_quantile_drift(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of line amounts on each side (NULL and NaN left out)."""
    out = []
    for side, df, c in (("source", source_table(spark, folder), "amount"),
                        ("target", target_table(spark, folder), "amt")):
        v = F.col(c).cast("double")
        q = df.where(v.isNotNull() & ~F.isnan(v)).agg(F.percentile_approx(v, QUANTILES, accuracy).alias("q"))
        out.append(q.select(F.lit(side).alias("side"), F.inline(F.arrays_zip(
            F.array(*[F.lit(p) for p in QUANTILES]).alias("p"), F.col("q").alias("value")))))
    return out[0].unionByName(out[1])


def column_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per side and column: rows, NULLs, NaNs, 'null' texts, blanks and zeros (one aggregate per side)."""
    from copyaudit.functions.types import FLOATING, INTEGRAL, FRACTIONAL, TEXT
    out = []
    for side, df in (("source", source_table(spark, folder)), ("target", target_table(spark, folder))):
        aggs, names = [F.count(F.lit(1)).alias("__rows")], []
        for i, f in enumerate(df.schema.fields):
            c, dt = col(f.name), f.dataType
            zero = F.lit(0).cast("bigint")
            nans = F.count_if(F.isnan(c)) if isinstance(dt, FLOATING) else zero
            texts = F.count_if(c == "null") if isinstance(dt, TEXT) else zero
            blanks = F.count_if(F.regexp_replace(c, r"[ \t\r\n]", "") == "") if isinstance(dt, TEXT) else zero
            zeros = F.count_if(c == 0) if isinstance(dt, INTEGRAL + FRACTIONAL) else zero
            aggs += [F.count_if(c.isNull()).alias(f"n{i}"), nans.alias(f"a{i}"), texts.alias(f"t{i}"),
                     blanks.alias(f"b{i}"), zeros.alias(f"z{i}")]
            names.append(f.name)
        agg = df.agg(*aggs)
        entries = F.array(*[F.struct(F.lit(n).alias("column_name"), F.col(f"n{i}").alias("nulls"),
                                     F.col(f"a{i}").alias("nans"), F.col(f"t{i}").alias("null_texts"),
                                     F.col(f"b{i}").alias("blanks"), F.col(f"z{i}").alias("zeros"))
                            for i, n in enumerate(names)])
        out.append(agg.select(F.lit(side).alias("side"), F.col("__rows").alias("rows"), F.inline(entries)))
    cols = ["side", "column_name", "rows", "nulls", "nans", "null_texts", "blanks", "zeros"]
    return out[0].select(*cols).unionByName(out[1].select(*cols))


def store_day_amount_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Line counts and quantity and amount totals per store and sale day on both sides, without keys.

    Amounts are added as decimals, so that the order of the rows never shows in a total.
    """
    def amount(c: Column) -> Column:
        return F.when(~F.isnan(c.cast("double")), c.cast("decimal(28,10)"))
    s = source_table(spark, folder).select(F.col("storeid").cast("bigint").alias("storeid"),
                                           F.to_date("saledt").alias(DAY), "qty", amount(F.col("amount")).alias("a"),
                                           F.lit(1).alias("__s"), F.lit(0).alias("__t"))
    t = target_table(spark, folder).select(F.col("store_id").alias("storeid"), F.col("sale_day").alias(DAY), "qty",
                                           amount(F.col("amt")).alias("a"), F.lit(0).alias("__s"), F.lit(1).alias("__t"))
    g = s.unionByName(t).groupBy("storeid", DAY).agg(
        F.sum("__s").cast("bigint").alias("s_lines"), F.sum("__t").cast("bigint").alias("t_lines"),
        F.coalesce(F.sum(F.when(F.col("__s") == 1, F.col("qty"))), F.lit(0)).cast("bigint").alias("s_qty"),
        F.coalesce(F.sum(F.when(F.col("__t") == 1, F.col("qty"))), F.lit(0)).cast("bigint").alias("t_qty"),
        F.coalesce(F.sum(F.when(F.col("__s") == 1, F.col("a"))), F.lit(0)).cast("double").alias("s_amount"),
        F.coalesce(F.sum(F.when(F.col("__t") == 1, F.col("a"))), F.lit(0)).cast("double").alias("t_amount"))
    return g.withColumn("amount_diff", F.col("t_amount") - F.col("s_amount"))


def receipt_reconcile_backfill(spark: SparkSession, folder: str, store: str | None = None,
                               days_at_once: int = 4) -> DataFrame:
    """One summary row per day of the span. Each day is stored as soon as it is done, and a restart skips it."""
    store = store or job_folder(spark, "receipt_backfill", folder)
    days = [r[DAY] for r in span_days(spark, folder).orderBy(DAY).collect()]
    schema = span_comparison(spark, folder, days[:1]).summary([DAY]).schema
    stored = read_report(spark, store, schema)
    done = set() if stored is None else {r[DAY] for r in stored.select(DAY).collect()}

    def run(day: _dt.date) -> None:
        only = spark.createDataFrame([(day,)], f"{DAY} date")
        replace_partition(span_comparison(spark, folder, [day]).summary([DAY], groups=only).drop(DAY), store, day=day)

    with ThreadPoolExecutor(days_at_once) as pool:
        list(pool.map(run, [d for d in days if d not in done]))
    return spark.read.schema(schema).parquet(store).select(*schema.names)


def approx_key_counts(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Per day and side: exact prepared rows and a HyperLogLog estimate of distinct keys; a day a side lacks has 0."""
    cmp = span_comparison(spark, folder)
    out = []
    for side, df in (("source", cmp.prepared_source), ("target", cmp.prepared_target)):
        h = F.xxhash64(*[col(k) for k in KEYS])
        found = df.groupBy(DAY).agg(F.count(F.lit(1)).alias("rows"),
                                    F.approx_count_distinct(h, rsd).cast("double").alias("keys_est"))
        out.append(span_days(spark, folder).join(found, DAY, "left").select(
            DAY, F.lit(side).alias("side"), F.coalesce("rows", F.lit(0)).alias("rows"),
            F.coalesce("keys_est", F.lit(0.0)).alias("keys_est")))
    return out[0].unionByName(out[1])


def source_latest_rows(df: DataFrame, key: Sequence[Column | str]) -> DataFrame:
    """Per key, the rows with the greatest ``load_ts``; exact repeats collapse, ties of different rows stay.

    NULL is a key like any other. Repeats go first, so that the join back
    carries fewer rows; Spark splits it where one key has very many loads.
    """
    df = df.distinct()
    kcols = [F.col(k) if isinstance(k, str) else k for k in key]
    latest = df.groupBy(*[c.alias(f"__k{i}") for i, c in enumerate(kcols)]).agg(F.max("load_ts").alias("__latest"))
    same = reduce(lambda a, b: a & b, [c.eqNullSafe(latest[f"__k{i}"]) for i, c in enumerate(kcols)])
    return df.join(latest, same & F.col("load_ts").eqNullSafe(F.col("__latest")), "left_semi")


def receipt_reconcile_last_write(spark: SparkSession, folder: str) -> DataFrame:
    """The receipt verdict over all rows after upsert semantics: latest warehouse load per key,
    serving-store export repeats collapsed."""
    src = source_table(spark, folder)
    key = [F.col("storeid"), F.date_trunc("second", "saledt"), F.col("receipt_no"), F.col("line_no")]
    src = drop_columns(source_latest_rows(src, key), SOURCE_DROP)
    tgt = rename_columns(target_table(spark, folder).distinct(), TARGET_RENAME)
    return Comparison(src, tgt, KEYS, "*", IGNORE).summary()
