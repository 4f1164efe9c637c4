"""Where differences gather, against a plain search over all combinations."""

from __future__ import annotations

import itertools
import math
from collections import Counter

import pytest

from copyaudit.operators.hotspots import hotspots
from copyaudit.plans.hotspots import ATTRIBUTES, difference_hotspots, line_problems
from tests.oracle import duck


def plain_search(cells: list[tuple[tuple, int, int]]) -> dict[tuple, tuple[int, int, float]]:
    """Score every combination of (attributes, lines, problem lines) and keep those no neighbour beats."""
    lines, bad = Counter(), Counter()
    for values, n, k in cells:
        for kept in itertools.product([True, False], repeat=len(values)):
            key = tuple(v if keep else None for v, keep in zip(values, kept))
            lines[key] += n
            bad[key] += k
    everything = (None,) * len(cells[0][0])
    p, score = bad[everything] / lines[everything], {}
    for key, n in lines.items():
        k = bad[key]
        score[key] = 0.0 if k <= n * p or key == everything else 2 * (
            k * math.log(k / (n * p)) + ((n - k) * math.log((n - k) / (n * (1 - p))) if n > k else 0))
    narrower = Counter()
    for key, own in score.items():
        for i, value in enumerate(key):
            if value is not None:
                wide = (*key[:i], None, *key[i + 1:])
                narrower[wide] = max(narrower[wide], own)
    return {key: (lines[key], bad[key], own) for key, own in score.items() if own >= 15 and own >= narrower[key] and all(
        own > score[(*key[:i], None, *key[i + 1:])] for i, v in enumerate(key) if v is not None)}


def test_planted_combination(spark):
    # Made-up lines: nearly all problems are card payments in shop 3.
    cells = [((shop, tender), 500, 200 if (shop, tender) == (3, "CARD") else 2)
             for shop in range(8) for tender in ("CARD", "CASH", "NULL")]
    frame = spark.createDataFrame([("lost", *v, n, k) for v, n, k in cells],
                                  "problem string, shop int, tender string, lines long, problem_lines long")
    found = {(r.shop, r.tender): (r.lines, r.problem_lines) for r in hotspots(frame, ["shop", "tender"]).collect()}
    assert found == {(3, "CARD"): (500, 200)} == {k: v[:2] for k, v in plain_search(cells).items()}
    assert hotspots(frame.limit(0), ["shop", "tender"]).count() == 0


def test_receipts_equal_a_plain_search(spark, sf001):
    cells = line_problems(spark, sf001).collect()
    found = difference_hotspots(spark, sf001).collect()
    for problem in ("missing", "changed"):
        want = plain_search([(tuple(c[a] for a in ATTRIBUTES), c.lines, c[problem]) for c in cells])
        got = {tuple(r[a] for a in ATTRIBUTES): (r.lines, r.problem_lines, r.score) for r in found if r.problem == problem}
        assert want and got.keys() == want.keys()
        assert all(got[key] == pytest.approx(want[key]) for key in want)


def test_missing_lines_equal_sql(spark, data_dir):
    for name in ("sf0.01", "odd"):
        want = duck(f"{data_dir}/{name}").execute("""
            WITH s AS (SELECT DISTINCT * FROM src_receipt_lines), latest AS (
                SELECT *, max(load_ts) OVER (PARTITION BY storeid, saledt, receipt_no, line_no) AS last FROM s)
            SELECT count(*), count(*) FILTER (NOT EXISTS (FROM tgt_receipt_lines t WHERE coalesce(t.store_id, 0) =
                coalesce(l.storeid, 0) AND coalesce(t.receipt_no, 0) = coalesce(l.receipt_no, 0)
                AND coalesce(t.line_no, 0) = coalesce(l.line_no, 0)))
            FROM latest l WHERE load_ts IS NOT DISTINCT FROM last""").fetchone()
        assert line_problems(spark, f"{data_dir}/{name}").selectExpr("sum(lines)", "sum(missing)").first() == want
