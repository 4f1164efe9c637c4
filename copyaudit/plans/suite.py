"""The daily reconciliation suite over configured cases, its stored findings and history.

* :func:`suite_summaries` computes verdict rows for any set of run days and
  cases. For each case, the day slices of all requested days are unioned
  and compared with the run day as a leading key, so one aggregation
  pipeline per case covers every day.
* :func:`run_daily_suite` runs the cases of one day, writes each case's
  missing, extra and changed details and then its summary (the summary
  marks the case as done), and on a restart skips cases already done.
* :func:`write_findings` reruns a day from scratch, replacing only that
  day's partitions, and reports what was stored by reading it back.
* :func:`upsert_history` merges suite rows into a history keyed by
  (run_day, case_name).
"""

from __future__ import annotations

import datetime as _dt
import logging
from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from copyaudit.functions.types import col
from copyaudit.operators.comparison import Comparison
from copyaudit.plans.cases import Case, TargetReader, case_comparison, case_sides, catalog_target, collect_cases, \
    column_roles, for_day, parse_cases
from copyaudit.sources.sinks import kept, merge_by_key, read_report, replace_partition
from copyaudit.sources.storage import job_folder
from copyaudit.plans.receipts import RUN_DAY
from copyaudit.sources.tables import as_date, read_parquet_table, register_tables

log = logging.getLogger(__name__)

RETAIL_TABLES = ["src_receipt_lines", "tgt_receipt_lines", "src_stock_daily", "tgt_stock_daily",
                 "src_stores", "tgt_stores"]
CASES_TABLE = "check_cases"
COUNT_COLUMNS = ["source_rows", "target_rows", "missing_keys", "extra_keys", "duplicate_keys",
                 "matched_pairs", "changed_pairs", "same_pairs"]
SUITE_SCHEMA = T.StructType(
    [T.StructField("case_name", T.StringType()), T.StructField("valid", T.BooleanType())]
    + [T.StructField(c, T.LongType()) for c in COUNT_COLUMNS]
    + [T.StructField("skipped_columns", T.StringType()), T.StructField("count_ok", T.BooleanType()),
       T.StructField("passed", T.BooleanType()), T.StructField("error", T.StringType())])
DATASETS = ["summary", "missing", "extra", "changed"]
RUN_DAY_KEY = "__run_day"
CASES_AT_ONCE = 4


def prepare_catalog(spark: SparkSession, folder: str) -> None:
    """Register the retail tables so case queries and target names resolve."""
    register_tables(spark, folder, RETAIL_TABLES)


def load_cases(spark: SparkSession, folder: str, day: str | _dt.date) -> list[Case]:
    return collect_cases(parse_cases(read_parquet_table(spark, folder, CASES_TABLE), day))


def check_case_parse(spark: SparkSession, folder: str, day: str | _dt.date = RUN_DAY) -> DataFrame:
    """The raw case rows turned into one validated case per name for ``day``."""
    return parse_cases(read_parquet_table(spark, folder, CASES_TABLE), day)


def compared_fields(spark: SparkSession, folder: str, day: str | _dt.date = RUN_DAY) -> DataFrame:
    """Each column of either side of every valid case with its role."""
    prepare_catalog(spark, folder)
    return column_roles(spark, load_cases(spark, folder, day))


def _rows_without_counts(spark: SparkSession, rows: list[tuple], valid: bool = False) -> DataFrame:
    """Rows for cases that cannot run, or failed although ``valid``: NULL counts, not passed."""
    schema = T.StructType([T.StructField("run_day", T.DateType())] + SUITE_SCHEMA.fields)
    data = [(d, name, valid, *([None] * len(COUNT_COLUMNS)), None, False, False, err) for d, name, err in rows]
    return spark.createDataFrame(data, schema)


def _tagged(summary: DataFrame, case_name: str) -> DataFrame:
    return summary.select(F.col(RUN_DAY_KEY).alias("run_day"), F.lit(case_name).alias("case_name"),
                          F.lit(True).alias("valid"), *COUNT_COLUMNS, "skipped_columns", "count_ok", "passed",
                          F.lit(None).cast("string").alias("error"))


def _multi_day_comparison(spark: SparkSession, folder: str, case_rows: dict[_dt.date, Case],
                          read_target: TargetReader) -> Comparison:
    """One comparison covering several run days of a case, the run day leading the key."""
    sources, targets = [], []
    for d, case in case_rows.items():
        s, t = case_sides(spark, case, read_target)
        sources.append(s.select(F.lit(d).alias(RUN_DAY_KEY), *[col(c) for c in s.columns]))
        targets.append(t.select(F.lit(d).alias(RUN_DAY_KEY), *[col(c) for c in t.columns]))
    first = next(iter(case_rows.values()))
    union = (lambda frames: frames[0] if len(frames) == 1 else
             frames[0].unionByName(union(frames[1:])))
    return case_comparison(spark, first, read_target, sides=(union(sources), union(targets)),
                           lead_keys=[RUN_DAY_KEY])


def suite_summaries(spark: SparkSession, folder: str, days: Sequence[str | _dt.date],
                    read_target: TargetReader = catalog_target) -> DataFrame:
    """Verdict rows for every (run day, case): ``run_day`` plus the suite columns.

    All cases are parsed and validated before any comparison is planned;
    a case that cannot run yields a row with ``valid`` false and the reason.
    Cases run side by side, each as a job of its own, when this is called.
    """
    prepare_catalog(spark, folder)
    run_days = sorted({as_date(d) for d in days})
    cases = collect_cases(parse_cases(read_parquet_table(spark, folder, CASES_TABLE), None))
    invalid, planned = [], []
    for case in cases:
        name = case.case_name
        rows = {d: for_day(case, d) for d in run_days}
        try:
            cmp = _multi_day_comparison(spark, folder, rows, read_target)
        except Exception as exc:  # an unreadable or invalid case must not stop the others
            invalid += [(d, name, str(exc)) for d in run_days]
            continue
        planned.append((name, cmp))
    days_frame = spark.createDataFrame([(d,) for d in run_days], f"{RUN_DAY_KEY} date")

    def run(plan: tuple[str, Comparison]) -> DataFrame:
        name, cmp = plan
        try:
            return kept(_tagged(cmp.summary([RUN_DAY_KEY], groups=days_frame), name), "verdicts")
        except Exception as exc:  # nor must one that fails while it runs
            log.warning("case %s failed: %s", name, exc)
            return _rows_without_counts(spark, [(d, name, str(exc)) for d in run_days], valid=True)

    with ThreadPoolExecutor(CASES_AT_ONCE) as pool:
        frames = list(pool.map(run, planned))
    if invalid:
        frames.append(_rows_without_counts(spark, invalid))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _key_json(keys: Sequence[str]) -> F.Column:
    return F.to_json(F.struct(*[col(k) for k in keys])).alias("key")


def _case_details(cmp: Comparison, stats: DataFrame) -> dict[str, DataFrame]:
    keys = cmp.keys
    missing = stats.where(F.col("target_n") == 0).select(_key_json(keys))
    extra = stats.where(F.col("source_n") == 0).select(_key_json(keys))
    flags = F.create_map(*[x for f in cmp.fields for x in (F.lit(f), col(f))]) if cmp.fields \
        else F.create_map().cast("map<string,int>")
    changed = cmp.changed().select(_key_json(keys), flags.alias("flags"))
    return {"missing": missing, "extra": extra, "changed": changed}


def _run_case(store: str, day: _dt.date, name: str, plan: Comparison) -> None:
    """Store a case's details, then its summary, which marks the case as done."""
    stats = plan.key_stats().persist()
    try:
        for dataset, frame in _case_details(plan, stats).items():
            replace_partition(frame, f"{store}/{dataset}", run_day=day, case_name=name)
        summary = plan.summary(stats=stats).select(
            F.lit(True).alias("valid"), *COUNT_COLUMNS, "skipped_columns", "count_ok", "passed",
            F.lit(None).cast("string").alias("error"))
        replace_partition(summary, f"{store}/summary", run_day=day, case_name=name)
    finally:
        stats.unpersist()


def run_daily_suite(spark: SparkSession, folder: str, day: str | _dt.date, store: str, resume: bool = True,
                    read_target: TargetReader = catalog_target) -> DataFrame:
    """Run every case for ``day``, storing summary and detail datasets under ``store``.

    Cases are validated before any runs, then run side by side, each as jobs
    of its own. A case that fails while it runs stops no other: its row says
    so, but nothing marks it as done, so that the next call tries it again.
    With ``resume``, cases whose summary for ``day`` is stored are not rerun.
    """
    d = as_date(day)
    prepare_catalog(spark, folder)
    plans: dict[str, Comparison | str] = {}
    for case in load_cases(spark, folder, d):
        try:
            plans[case.case_name] = case_comparison(spark, case, read_target)
        except Exception as exc:  # validation failures are reported per case
            plans[case.case_name] = str(exc)
    done = {r.case_name for r in stored_findings(spark, store, "summary", d).select("case_name").collect()} if resume \
        else set()

    def run(name: str) -> tuple | None:
        plan = plans[name]
        try:
            if isinstance(plan, str):
                invalid = _rows_without_counts(spark, [(d, name, plan)]).drop("run_day", "case_name")
                replace_partition(invalid, f"{store}/summary", run_day=d, case_name=name)
            else:
                _run_case(store, d, name, plan)
        except Exception as exc:
            log.warning("case %s failed for %s: %s", name, d, exc)
            return name, True, *[None] * len(COUNT_COLUMNS), None, False, False, str(exc)
        return None

    with ThreadPoolExecutor(CASES_AT_ONCE) as pool:
        failed = [row for row in pool.map(run, [name for name in plans if name not in done]) if row]
    columns = [c.name for c in SUITE_SCHEMA.fields]
    ran = stored_findings(spark, store, "summary", d).where(
        F.col("case_name").isin([n for n in plans if n not in {f[0] for f in failed}]))
    return ran.select(*columns).unionByName(spark.createDataFrame(failed, SUITE_SCHEMA))


def stored_findings(spark: SparkSession, store: str, dataset: str, day: str | _dt.date) -> DataFrame:
    """The stored rows of one dataset (summary, missing, extra or changed) for ``day``."""
    columns = {"summary": SUITE_SCHEMA.fields[1:], "changed": [
        T.StructField("key", T.StringType()), T.StructField("flags", T.MapType(T.StringType(), T.IntegerType()))]}
    schema = T.StructType([*columns.get(dataset, [T.StructField("key", T.StringType())]),
                           T.StructField("run_day", T.DateType()), T.StructField("case_name", T.StringType())])
    stored = read_report(spark, f"{store}/{dataset}", schema)
    return spark.createDataFrame([], schema) if stored is None else stored.where(F.col("run_day") == F.lit(as_date(day)))


def daily_reconcile_suite(spark: SparkSession, folder: str, day: str | _dt.date = RUN_DAY) -> DataFrame:
    """One verdict row per configured case for ``day``; results are stored and a rerun resumes."""
    return run_daily_suite(spark, folder, day, job_folder(spark, "daily_suite", folder), resume=True)


def write_findings(spark: SparkSession, folder: str, day: str | _dt.date, store: str) -> DataFrame:
    """Rerun ``day`` from scratch, replacing its partitions, and report rows stored per dataset and case."""
    d = as_date(day)
    summary = run_daily_suite(spark, folder, d, store, resume=False)
    names = summary.select("case_name")
    counts = []
    for ds in DATASETS:
        per_case = stored_findings(spark, store, ds, d).groupBy("case_name").agg(F.count(F.lit(1)).alias("rows_written"))
        counts.append(names.join(per_case, "case_name", "left").select(
            F.lit(ds).alias("dataset"), "case_name",
            F.coalesce(F.col("rows_written"), F.lit(0)).cast("bigint").alias("rows_written")))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def reconcile_findings_write(spark: SparkSession, folder: str, day: str | _dt.date = RUN_DAY) -> DataFrame:
    """Store one day's findings for all cases and report what was written."""
    return write_findings(spark, folder, day, job_folder(spark, "findings", folder))


def upsert_history(spark: SparkSession, folder: str, runs: Iterable[Sequence[str | _dt.date]], store: str
                   ) -> DataFrame:
    """Run the suite for each batch of days in ``runs`` and merge its rows into the history at ``store``.

    The history holds one row per (run_day, case_name); a rerun replaces
    the rows it recomputes and leaves everything else alone.
    """
    for days in runs:
        rows = suite_summaries(spark, folder, list(days))
        merge_by_key(spark, store, rows, ["run_day", "case_name"], ["run_day"])
    history = spark.read.parquet(store)
    return history.select("run_day", *[c.name for c in SUITE_SCHEMA.fields if c.name != "error"])


def reconcile_history_upsert(spark: SparkSession, folder: str,
                             first: str | _dt.date = "2016-08-01", last: str | _dt.date = "2016-08-31"
                             ) -> DataFrame:
    """Keep a history of suite verdicts for every day from ``first`` to ``last``.

    The days run in two batches -- every day, latest first, then the
    first week again -- to show that rerunning a day replaces its rows.
    """
    a, b = as_date(first), as_date(last)
    days = [a + _dt.timedelta(days=i) for i in range((b - a).days + 1)]
    runs = [list(reversed(days)), days[:7]]
    return upsert_history(spark, folder, runs, job_folder(spark, "history", folder))
