"""Stock, store master, suite, span, estimate and streaming jobs: laws and brute-force checks."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from copyaudit.operators.comparison import Comparison
from copyaudit.plans import estimates, receipts, span, state, stock, stores, suite
from copyaudit.streaming import receipts as streaming

DAY = "2016-08-18"


def _pd(folder: str, table: str) -> pd.DataFrame:
    return pd.read_parquet(f"{folder}/{table}.parquet")


def test_stock_laws(spark, sf001):
    s = stock.stock_daily_reconcile(spark, sf001, DAY).first()
    assert s.skipped_columns == "count_ts,on_order,write_ts"
    sides = Counter(r.side for r in stock.stock_missing_keys(spark, sf001, DAY).collect())
    assert (sides["missing"], sides["extra"]) == (s.missing_keys, s.extra_keys)
    assert stock.stock_changed_rows(spark, sf001, DAY).count() == s.changed_pairs


def test_stock_type_drift_counts_lossy_costs(spark, sf001):
    rows = {r.column_name: r for r in stock.stock_type_drift(spark, sf001).collect()}
    import pyarrow.parquet as pq
    cost = [v for v in pq.read_table(f"{sf001}/src_stock_daily.parquet").column("unit_cost").to_pylist()
            if v is not None]
    lossy = sum(1 for v in cost if v != v or round(v, 4) != v)
    assert rows["unit_cost"].lossy_values == lossy
    assert rows["on_hand"].lossy_values == 0 and rows["storeid"].same_type


def test_store_master_laws(spark, sf001):
    s = stores.store_master_reconcile(spark, sf001).first()
    assert s.skipped_columns == "updated_at"
    sides = Counter(r.side for r in stores.store_master_key_diffs(spark, sf001).collect())
    assert (sides["missing"], sides["extra"]) == (s.missing_keys, s.extra_keys)
    changed_stores = {r.storeid for r in stores.store_master_value_diffs(spark, sf001).collect()}
    assert len(changed_stores) == s.changed_pairs


def test_orphan_store_lines_brute_force(spark, sf001):
    got = {(r.side, r.storeid): r.lines for r in stores.orphan_store_lines(spark, sf001).collect()}
    want = {}
    for side, lines, key, master, mkey in (("source", "src_receipt_lines", "storeid", "src_stores", "storeid"),
                                            ("target", "tgt_receipt_lines", "store_id", "tgt_stores", "store_id")):
        known = set(_pd(sf001, master)[mkey])
        for sid, n in _pd(sf001, lines)[key].value_counts().items():
            if sid not in known:
                want[(side, int(sid))] = int(n)
    assert got == want


def test_case_parse(spark, sf001):
    rows = {r.case_name: r for r in suite.check_case_parse(spark, sf001, DAY).collect()}
    assert len(rows) == 6
    assert rows["stock_daily"].position == 5 and rows["stock_daily"].keys == ["storeid", "ean", "snap_date"]
    assert rows["stock_daily"].renames == {"store_id": "storeid"}
    assert rows["stores_by_region"].valid is False and rows["stores_by_region"].error
    assert rows["receipt_lines"].source_sql.endswith(f"'{DAY}'")
    assert rows["store_master"].target_filter is None
    assert all(r.valid == (r.error is None) for r in rows.values())


def test_suite_rows_equal_single_jobs(spark, sf001):
    rows = {r.case_name: r for r in suite.daily_reconcile_suite(spark, sf001, DAY).collect()}
    cols = ["source_rows", "target_rows", "missing_keys", "extra_keys", "duplicate_keys", "matched_pairs",
            "changed_pairs", "same_pairs", "skipped_columns", "count_ok", "passed"]
    for case, job in (("receipt_lines", receipts.receipt_lines_reconcile), ("stock_daily", stock.stock_daily_reconcile)):
        want = job(spark, sf001, DAY).first()
        assert [rows[case][c] for c in cols] == [want[c] for c in cols]
    want = stores.store_master_reconcile(spark, sf001).first()
    assert [rows["store_master"][c] for c in cols] == [want[c] for c in cols]
    assert rows["stores_by_region"].valid is False and rows["stores_by_region"].source_rows is None


def test_findings_counts_match_summary(spark, sf001):
    written = {(r.dataset, r.case_name): r.rows_written for r in suite.reconcile_findings_write(spark, sf001, DAY).collect()}
    summary = {r.case_name: r for r in suite.daily_reconcile_suite(spark, sf001, DAY).collect()}
    for name, s in summary.items():
        assert written[("summary", name)] == 1
        if s.valid:
            assert written[("missing", name)] == s.missing_keys
            assert written[("extra", name)] == s.extra_keys
            assert written[("changed", name)] == s.changed_pairs
        else:
            assert written[("missing", name)] == 0


def test_backfill_and_store_day_agree(spark, sf001):
    back = {r.day: r for r in span.receipt_reconcile_backfill(spark, sf001).collect()}
    again = {r.day: r for r in span.receipt_reconcile_backfill(spark, sf001).collect()}
    assert back == again
    assert sum(r.source_rows for r in back.values()) == len(_pd(sf001, "src_receipt_lines"))
    assert sum(r.target_rows for r in back.values()) == len(_pd(sf001, "tgt_receipt_lines"))
    one = receipts.receipt_lines_reconcile(spark, sf001, DAY).first()
    assert back[dt.date(2016, 8, 18)].asDict() == {"day": dt.date(2016, 8, 18), **one.asDict()}
    per = Counter()
    for r in span.store_day_reconcile_summary(spark, sf001).collect():
        per[(r.day, "m")] += r.missing_keys
        per[(r.day, "e")] += r.extra_keys
        per[(r.day, "c")] += r.changed_pairs
    for d, r in back.items():
        assert (per[(d, "m")], per[(d, "e")], per[(d, "c")]) == (r.missing_keys, r.extra_keys, r.changed_pairs)


def test_partition_diff_covers_problem_partitions(spark, sf001):
    diff = {(r.day, r.storeid) for r in span.partition_checksum_diff(spark, sf001).collect()}
    for r in span.store_day_reconcile_summary(spark, sf001).collect():
        if r.missing_keys or r.extra_keys or r.changed_pairs:
            assert (r.day, r.storeid) in diff


def test_late_arrivals_brute_force(spark, sf001):
    got = span.late_arrival_lines(spark, sf001).collect()
    src = _pd(sf001, "src_receipt_lines")
    late = src[pd.to_datetime(src["dt"]).dt.date > src["saledt"].dt.date]
    assert len(got) == len(late)
    tgt = _pd(sf001, "tgt_receipt_lines")
    present = set(zip(tgt["store_id"], tgt["receipt_no"], tgt["line_no"]))
    found = sum((a, b, c) in present for a, b, c in zip(late["storeid"], late["receipt_no"], late["line_no"]))
    assert sum(r.target_found for r in got) == found


def test_missing_key_episodes_brute_force(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    got = sorted((r.storeid, r.first_receipt_no, r.first_line_no, r.lines)
                 for r in span.missing_key_episodes(spark, folder).collect())
    src = _pd(folder, "src_receipt_lines")[["storeid", "saledt", "receipt_no", "line_no"]].drop_duplicates()
    tgt = _pd(folder, "tgt_receipt_lines")
    present = set(zip(tgt["store_id"], tgt["receipt_no"], tgt["line_no"]))
    want = []
    for sid, g in src.sort_values(["storeid", "saledt", "receipt_no", "line_no"]).groupby("storeid"):
        run = []
        for row in list(g.itertuples()) + [None]:
            if row is not None and (row.storeid, row.receipt_no, row.line_no) not in present:
                run.append(row)
                continue
            if len(run) >= 5:
                want.append((int(sid), int(run[0].receipt_no), int(run[0].line_no), len(run)))
            run = []
    assert got == sorted(want)
    assert got


def test_sketch_is_subset_of_exact(spark, sf001):
    exact = {tuple(r) for r in receipts.receipt_missing_keys(spark, sf001, DAY).collect()}
    sketch = {tuple(r) for r in estimates.sketch_missing_keys(spark, sf001, DAY).collect()}
    assert sketch <= exact and len(exact - sketch) <= max(1, -(-len(exact) // 100))


def test_sampled_rate_exact_on_small_days(spark, sf001):
    s = receipts.receipt_lines_reconcile(spark, sf001, DAY).first()
    r = estimates.sampled_mismatch_rate(spark, sf001, DAY).first()
    assert r.sampled_pairs == s.matched_pairs
    assert r.rate_est == pytest.approx(s.changed_pairs / s.matched_pairs)


def test_sampled_rate_counts_a_key_with_most_pairs(spark):
    single = spark.range(100_000).select(F.col("id").alias("k"), F.lit(0).alias("v"))
    hot = spark.range(1000).select(F.lit(-1).cast("long").alias("k"), F.lit(0).alias("v"))
    changed = F.when((F.col("k") == -1) | (F.col("k") % 4 == 0), 1).otherwise(0)
    source = single.unionByName(hot)
    r = estimates.estimate_changed_share(Comparison(source, source.withColumn("v", changed), ["k"]), 0.005, 17).first()
    assert r.rate_est == pytest.approx(1_025_000 / 1_100_000, abs=0.005)
    assert 1_000_000 < r.sampled_pairs < 1_100_000


def test_approx_key_counts_within_five_percent(spark, sf001):
    exact = {}
    for side, df in (("source", receipts.receipt_prepared_source), ("target", receipts.receipt_prepared_target)):
        for d in ("2016-08-18", "2016-08-07"):
            exact[(dt.date.fromisoformat(d), side)] = df(spark, sf001, d).select(*receipts.KEYS).distinct().count()
    got = {(r.day, r.side): r.keys_est for r in span.approx_key_counts(spark, sf001).collect()}
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v


def test_amount_quantiles_within_rank_band(spark, sf001):
    rows = span.amount_quantile_drift(spark, sf001).collect()
    values = {"source": _pd(sf001, "src_receipt_lines")["amount"].astype(float),
              "target": _pd(sf001, "tgt_receipt_lines")["amt"].astype(float)}
    for r in rows:
        v = values[r.side].dropna()
        n = len(v)
        rank = (v <= r.value).sum()
        assert (r.p - 0.01) * n <= rank <= (r.p + 0.01) * n + 1


def test_source_latest_per_key_brute_force(spark, sf001):
    got = state.source_latest_per_key(spark, sf001)
    again = state.source_latest_per_key(spark, sf001)
    src = spark.read.parquet(f"{sf001}/src_receipt_lines.parquet")
    key = ["storeid", "saledt", "receipt_no", "line_no"]
    latest = src.groupBy(*key).agg(F.max("load_ts").alias("m"))
    want = src.join(latest, key).where(F.col("load_ts") == F.col("m")).drop("m").distinct()
    assert got.exceptAll(want.select(*got.columns)).count() == 0
    assert want.select(*got.columns).exceptAll(got).count() == 0
    assert again.count() == got.count()


def test_column_null_profile_brute_force(spark, sf001):
    import pyarrow.compute as pc
    import pyarrow.parquet as pq
    rows = {(r.side, r.column_name): r for r in span.column_null_profile(spark, sf001).collect()}
    table = pq.read_table(f"{sf001}/src_receipt_lines.parquet")
    amount = table.column("amount")
    assert rows[("source", "amount")].nulls == amount.null_count
    assert rows[("source", "amount")].nans == pc.sum(pc.is_nan(amount)).as_py()
    assert rows[("source", "sku")].nulls == table.column("sku").null_count
    remark = table.column("remark").to_pylist()
    assert rows[("source", "remark")].blanks == sum(1 for x in remark if x is not None and x.strip(" \t\r\n") == "")
    assert rows[("source", "remark")].null_texts == sum(1 for x in remark if x == "null")


def test_streams_equal_batch_results(spark, sf001):
    a = sorted(map(tuple, streaming.streaming_store_day_summary(spark, sf001).collect()))
    b = sorted(map(tuple, span.store_day_reconcile_summary(spark, sf001).collect()))
    assert a == b
    diff = streaming.streaming_receipt_key_diff(spark, sf001)
    mine = {(r.kind, r.storeid, r.saledt, r.receipt_no, r.line_no) for r in diff.where(F.col("day") == DAY).collect()}
    want = {("missing", *r) for r in receipts.receipt_missing_keys(spark, sf001, DAY).collect()} | \
        {("extra", *r) for r in receipts.receipt_extra_keys(spark, sf001, DAY).collect()}
    assert mine == want
    dedup = streaming.streaming_source_dedup(spark, sf001)
    assert dedup.count() == spark.read.parquet(f"{sf001}/src_receipt_lines.parquet").distinct().count()
    late = {(r.storeid, r.sale_day): r.writes for r in streaming.streaming_late_writes(spark, sf001).collect()}
    tgt = _pd(sf001, "tgt_receipt_lines")
    assert sum(late.values()) == len(tgt)


def test_streams_do_not_depend_on_batches(spark, sf001, tmp_path):
    split = str(tmp_path / "target_files")
    spark.read.parquet(f"{sf001}/tgt_receipt_lines.parquet").repartition(5).write.parquet(split)
    got = streaming.stream_store_day_summary(spark, sf001, str(tmp_path / "work"), target_path=split,
                                             max_files_per_trigger=1)
    want = span.store_day_reconcile_summary(spark, sf001)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    keys = streaming.stream_key_diff(spark, sf001, str(tmp_path / "keys"), target_path=split, max_files_per_trigger=2)
    once = streaming.streaming_receipt_key_diff(spark, sf001)
    assert sorted(map(tuple, keys.collect())) == sorted(map(tuple, once.collect()))
