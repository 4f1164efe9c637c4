"""Stock, store master and whole-span jobs against reference SQL run by DuckDB."""

from __future__ import annotations

import pytest

from copyaudit.plans import receipts_reference as rr, span, stock, stock_reference as sr, stores
from tests import oracle

DAY = "2016-08-18"
CASES = {
    "stock_daily_reconcile": (lambda s, f: stock.stock_daily_reconcile(s, f, DAY), sr.STOCK_DAILY_RECONCILE),
    "stock_missing_keys": (lambda s, f: stock.stock_missing_keys(s, f, DAY), sr.STOCK_MISSING_KEYS),
    "stock_changed_rows": (lambda s, f: stock.stock_changed_rows(s, f, DAY), sr.STOCK_CHANGED_ROWS),
    "store_master_key_diffs": (stores.store_master_key_diffs, sr.STORE_MASTER_KEY_DIFFS),
    "orphan_store_lines": (stores.orphan_store_lines, sr.ORPHAN_STORE_LINES),
    "store_day_reconcile_summary": (span.store_day_reconcile_summary, rr.STORE_DAY_RECONCILE_SUMMARY),
    "late_arrival_lines": (span.late_arrival_lines, rr.LATE_ARRIVAL_LINES),
    "store_day_amount_totals": (span.store_day_amount_totals, rr.STORE_DAY_AMOUNT_TOTALS),
}


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference(spark, data_dir, name, folder_name):
    folder = f"{data_dir}/{folder_name}"
    job, sql = CASES[name]
    got = oracle.rows_of_spark(job(spark, folder))
    want = oracle.rows_of_duck(oracle.duck(folder), rr.for_day(sql, DAY))
    assert oracle.diff(got, want) is None
