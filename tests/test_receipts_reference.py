"""Every receipt job against brute-force reference SQL run by DuckDB, on two days."""

from __future__ import annotations

import pytest

from copyaudit.plans import receipts, receipts_reference as ref
from tests import oracle

JOBS = {
    "receipt_lines_reconcile": ref.RECEIPT_LINES_RECONCILE,
    "receipt_row_counts": ref.RECEIPT_ROW_COUNTS,
    "receipt_diff_counts": ref.RECEIPT_DIFF_COUNTS,
    "strict_receipt_diff_counts": ref.STRICT_RECEIPT_DIFF_COUNTS,
    "receipt_key_census": ref.RECEIPT_KEY_CENSUS,
    "receipt_missing_keys": ref.RECEIPT_MISSING_KEYS,
    "receipt_extra_keys": ref.RECEIPT_EXTRA_KEYS,
    "receipt_duplicate_keys": ref.RECEIPT_DUPLICATE_KEYS,
    "receipt_match_cardinality": ref.RECEIPT_MATCH_CARDINALITY,
    "missing_focus_values": ref.MISSING_FOCUS_VALUES,
    "missing_key_report": ref.MISSING_KEY_REPORT,
    "extra_key_report": ref.EXTRA_KEY_REPORT,
    "receipt_matched_pairs": ref.RECEIPT_MATCHED_PAIRS,
    "receipt_diff_flags": ref.RECEIPT_DIFF_FLAGS,
    "receipt_changed_rows": ref.RECEIPT_CHANGED_ROWS,
    "receipt_changed_preview": ref.RECEIPT_CHANGED_PREVIEW,
    "receipt_field_mismatch_counts": ref.RECEIPT_FIELD_MISMATCH_COUNTS,
    "receipt_value_diffs": ref.RECEIPT_VALUE_DIFFS,
    "receipt_prepared_source": ref.RECEIPT_PREPARED_SOURCE,
    "receipt_prepared_target": ref.RECEIPT_PREPARED_TARGET,
    "receipt_spot_check": ref.RECEIPT_SPOT_CHECK,
    "source_day_slice": ref.SOURCE_DAY_SLICE,
    "target_day_slice": ref.TARGET_DAY_SLICE,
}
ALL_ROWS = {
    "fill_nulls": ref.FILL_NULLS,
    "round_numbers": ref.ROUND_NUMBERS,
    "format_key_timestamps": ref.FORMAT_KEY_TIMESTAMPS,
    "mask_sentinel_dates": ref.MASK_SENTINEL_DATES,
}
ORDERED = {"missing_key_report", "extra_key_report", "receipt_changed_preview"}


@pytest.fixture(scope="module")
def duck(sf001):
    return oracle.duck(sf001)


@pytest.mark.parametrize("day", ["2016-08-18", "2016-08-07"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_day_job_matches_reference(spark, sf001, duck, name, day):
    got = getattr(receipts, name)(spark, sf001, day)
    want = oracle.rows_of_duck(duck, ref.for_day(JOBS[name], day))
    assert oracle.diff(oracle.rows_of_spark(got), want, ordered=name in ORDERED) is None


@pytest.mark.parametrize("name", sorted(ALL_ROWS))
def test_all_row_job_matches_reference(spark, sf001, duck, name):
    got = getattr(receipts, name)(spark, sf001)
    assert oracle.diff(oracle.rows_of_spark(got), oracle.rows_of_duck(duck, ALL_ROWS[name])) is None


def test_reconcile_finds_problems(spark, sf001):
    row = receipts.receipt_lines_reconcile(spark, sf001, "2016-08-18").first()
    assert row.missing_keys > 0 and row.extra_keys > 0 and row.changed_pairs > 0
    assert row.skipped_columns == "load_ts,refund_dt,remark,sale_day"
    assert row.passed is False


ODD_JOBS = ["receipt_lines_reconcile", "strict_receipt_diff_counts", "receipt_key_census", "receipt_value_diffs",
            "receipt_spot_check", "missing_key_report"]


@pytest.mark.parametrize("name", ODD_JOBS)
def test_odd_tables_match_reference(spark, data_dir, name):
    """The copy of the tables with extra NULLs, repeated rows and repeated keys."""
    folder = f"{data_dir}/odd"
    got = getattr(receipts, name)(spark, folder, "2016-08-26")
    want = oracle.rows_of_duck(oracle.duck(folder), ref.for_day(JOBS[name], "2016-08-26"))
    assert oracle.diff(oracle.rows_of_spark(got), want, ordered=name in ORDERED) is None
