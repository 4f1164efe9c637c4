"""Jobs on missing and extra receipt lines against reference SQL, and their laws."""

from __future__ import annotations

import datetime as dt

import pytest

from copyaudit.plans import losses, losses_reference as ref
from tests import oracle


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [
    (losses.key_difference_causes, ref.KEY_DIFFERENCE_CAUSES), (losses.revenue_gap_by_region, ref.REVENUE_GAP_BY_REGION),
    (losses.missing_line_ledger, ref.MISSING_LINE_LEDGER)], ids=["causes", "revenue", "ledger"])
def test_matches_reference(spark, data_dir, folder_name, job, sql):
    folder = f"{data_dir}/{folder_name}"
    assert oracle.diff(oracle.rows_of_spark(job(spark, folder)), oracle.rows_of_duck(oracle.duck(folder), sql)) is None


def test_ledger_does_not_depend_on_how_runs_come(spark, sf0001, tmp_path):
    days = [losses.FIRST_RUN + dt.timedelta(days=i) for i in range(36)]
    for part in (days[:20], days[20:], days[5:8]):
        ledger = losses.missing_line_ledger(spark, sf0001, str(tmp_path / "ledger"), part)
    want = losses.missing_line_ledger(spark, sf0001)
    assert sorted(map(tuple, ledger.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_lines_stay_open_until_a_run_finds_them_written(spark, sf0001, tmp_path):
    runs = [losses.FIRST_RUN + dt.timedelta(days=i) for i in range(20)]
    so_far = {r[:3]: r for r in losses.missing_line_ledger(spark, sf0001, str(tmp_path / "ledger"), runs).collect()}
    in_the_end = losses.missing_line_ledger(spark, sf0001).collect()
    for line in in_the_end:
        if line.first_run <= runs[-1]:
            known = line.resolved_run if line.resolved_run and line.resolved_run <= runs[-1] else None
            assert so_far[line[:3]].resolved_run == known
    assert any(r.resolved_run is None for r in so_far.values())
