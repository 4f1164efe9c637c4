"""Physical plan checks: filters reach the scan, no Python UDFs, no cartesian products."""

from __future__ import annotations

import pytest

from copyaudit.plans import receipts, span, stock

DAY_JOBS = [receipts.receipt_lines_reconcile, receipts.receipt_missing_keys, receipts.receipt_changed_rows,
            receipts.receipt_value_diffs, receipts.receipt_spot_check, stock.stock_daily_reconcile]
SPAN_JOBS = [span.store_day_reconcile_summary, span.partition_checksum_diff, span.missing_key_episodes,
             span.first_mismatch_per_store, span.receipt_reconcile_last_write, span.saledt_offset_detection]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", DAY_JOBS, ids=lambda f: f.__name__)
def test_day_filter_reaches_scan(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scans and all("PushedFilters: [IsNotNull" in s and "EqualTo" in s for s in scans)


@pytest.mark.parametrize("job", DAY_JOBS + SPAN_JOBS, ids=lambda f: f.__name__)
def test_no_python_udf_or_cartesian(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_free_text_not_read_by_verdict(spark, sf001):
    plan = _plan(receipts.receipt_lines_reconcile(spark, sf001))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert all("remark" not in s and "refund_dt" not in s for s in scans)


def test_verdict_never_joins_pairs(spark, sf001):
    plan = _plan(receipts.receipt_lines_reconcile(spark, sf001))
    assert "Join" not in plan
