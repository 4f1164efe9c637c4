"""Jobs that follow single receipt lines: stale periods and differences found from summaries."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from copyaudit.operators import remote_difference as remote
from copyaudit.operators.remote_difference import elements, estimated_difference, remote_difference
from copyaudit.plans import lines_reference as ref
from copyaudit.plans.remote import remote_line_diff
from copyaudit.plans.staleness import busy_periods, stale_store_periods
from tests.oracle import diff, duck, rows_of_duck, rows_of_spark


@pytest.mark.parametrize("job, sql", [(stale_store_periods, ref.STALE_STORE_PERIODS), (remote_line_diff, ref.REMOTE_LINE_DIFF)])
def test_jobs_equal_reference_sql(spark, sf001, job, sql):
    expected = rows_of_duck(duck(sf001), sql)
    assert expected and diff(rows_of_spark(job(spark, sf001)), expected) is None


def test_periods_equal_a_count_of_every_moment(spark):
    draw, start = random.Random(4), dt.datetime(2020, 1, 1)
    lines = [(draw.choice("aaab"), a := draw.randint(0, 900), a + draw.randint(1, 9)) for _ in range(160)]
    frame = spark.createDataFrame([(g, start + dt.timedelta(microseconds=a), start + dt.timedelta(microseconds=b))
                                   for g, a, b in lines], "shop string, a timestamp_ntz, b timestamp_ntz")
    expected = []
    for shop in "ab":
        open_at = [sum(g == shop and a <= t < b for g, a, b in lines) for t in range(1000)]
        for t in range(1000):
            if open_at[t] and (t == 0 or not open_at[t - 1]):
                end = next(u for u in range(t, 1000) if not open_at[u])
                expected.append((shop, start + dt.timedelta(microseconds=t), start + dt.timedelta(microseconds=end),
                                 sum(g == shop and t <= a < end for g, a, b in lines), max(open_at[t:end])))
    assert sorted(map(tuple, busy_periods(frame, "shop", "a", "b").collect())) == sorted(expected)


def sets(spark, shared: int, only_left: int, only_right: int):
    rows = spark.range(shared + only_left + only_right).selectExpr(
        "id * 7919 - 5000 AS a", "CAST(IF(id % 9 = 0, NULL, id % 50) AS int) AS b", "CAST(id / 4 AS decimal(12,2)) AS c", "id")
    return (rows.where(f"id < {shared + only_left}").drop("id"),
            rows.where(f"id < {shared} OR id >= {shared + only_left}").drop("id"))


@pytest.mark.parametrize("sizes", [(5000, 0, 0), (5000, 3, 2), (20_000, 900, 1500), (0, 4000, 0), (0, 0, 3000), (0, 500, 700)])
def test_difference_is_exact(spark, sizes):
    left, right = sets(spark, *sizes)
    found = remote_difference(left.union(left.limit(50)), right)
    assert found.where("side = 'source'").drop("side").exceptAll(left.exceptAll(right)).isEmpty()
    assert found.groupBy("side").count().orderBy("side").rdd.map(tuple).collect() == [
        (side, n) for side, n in (("source", sizes[1]), ("target", sizes[2])) if n]


def test_estimate_and_retry(spark, monkeypatch):
    sides = sets(spark, 3000, 4000, 4000)
    assert 4000 < estimated_difference(*map(elements, sides)) < 20_000
    monkeypatch.setattr(remote, "estimated_difference", lambda *_: 900)  # far too few buckets
    assert remote_difference(*sides).count() == 8000
