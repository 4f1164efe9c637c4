"""Breaks in receipt flow: the cheapest cut against all cuts, and planted outages and shifts."""

from __future__ import annotations

import datetime as dt
import math
import random
from itertools import combinations

import numpy as np

from copyaudit.plans.flow import FIRST_HOUR, HOURS, cheapest_cut, flow_breaks, receipt_flow_breaks


def cost(counts: list, norms: list) -> float:
    y, e = sum(counts), sum(norms)
    return 15 - (2 * y * math.log(y / e) if y else 0)


def test_cut_is_the_cheapest_of_all():
    draw = random.Random(2)
    for _ in range(60):
        n = draw.randint(1, 9)
        norms = [draw.choice([5, 10, 20]) for _ in range(n)]
        counts = [int(x * draw.choice([0, 1, 1, 3])) for x in norms]
        cuts = [[0, *some] for k in range(n) for some in combinations(range(1, n), k)]
        best = min(cuts, key=lambda c: (round(sum(cost(counts[a:b], norms[a:b]) for a, b in zip(c, [*c[1:], n])), 7), len(c), c))
        assert cheapest_cut(np.array(counts, float), np.array(norms, float)) == best


def test_planted_breaks(spark):
    draw = np.random.default_rng(1)
    flows = draw.poisson(20, (30, HOURS))
    flows[3, 200:230] = 0
    flows[4, 400:] = draw.poisson(35, HOURS - 400)
    rows = [("source", store, hour, int(n)) for store, flow in enumerate(flows) for hour, n in enumerate(flow) if n]
    found = flow_breaks(spark.createDataFrame(rows, "side string, storeid bigint, hour int, receipts bigint")).collect()
    by_store = {s: sorted(r for r in found if r.storeid == s) for s in range(30)}
    assert [r.receipts == 0 for r in by_store[3]] == [False, True, False]
    shifted = by_store[4][-1]
    assert abs(shifted.start_ts - FIRST_HOUR - dt.timedelta(hours=400)) <= dt.timedelta(hours=2) and shifted.level > 1.2
    assert sum(len(r) for s, r in by_store.items() if s not in (3, 4)) <= 30
    assert all(sum(r.receipts for r in by_store[s]) == flows[s].sum() for s in range(30))


def test_every_store_is_covered(spark, sf0001):
    found = receipt_flow_breaks(spark, sf0001).collect()
    for key in {(r.side, r.storeid) for r in found}:
        own = sorted((r for r in found if (r.side, r.storeid) == key), key=lambda r: r.start_ts)
        assert [r.end_ts for r in own[:-1]] == [r.start_ts for r in own[1:]]
        assert (own[-1].end_ts - own[0].start_ts).days == HOURS // 24
