"""Pairing mistyped keys, against all pairs and a greedy choice one by one; numbers are made up for the test."""

from __future__ import annotations

import datetime as dt
import random

from copyaudit.operators.mistyped import mistyped_receipts

START = dt.datetime(2020, 1, 1)


def one_error(a: str, b: str) -> bool:
    if a == b:
        return False
    shorter, longer = sorted((a, b), key=len)
    if len(shorter) < len(longer):
        return any(longer[:i] + longer[i + 1:] == shorter for i in range(len(longer)))
    off = [i for i in range(len(a)) if a[i] != b[i]]
    return len(a) == len(b) and (len(off) == 1 or len(off) == 2 and off[1] == off[0] + 1 and
                                 a[off[0]] == b[off[1]] and a[off[1]] == b[off[0]])


def test_pairs_equal_a_greedy_choice(spark):
    draw = random.Random(8)
    sides = [{(draw.choice([1, 1, 2]), int("".join(draw.choices("0112", k=draw.choice([4, 5]))) or 0)): START + dt.timedelta(
        seconds=draw.randint(0, 50)) for _ in range(70)} for _ in range(2)]
    missing, extra = ({k: v for k, v in own.items() if k not in other} for own, other in (sides, sides[::-1]))
    candidates = sorted((abs(a - b), m, e, shop) for (shop, m), a in missing.items() for (there, e), b in extra.items()
                        if shop == there and one_error(str(m), str(e)))
    expected, taken = set(), set()
    for _, m, e, shop in candidates:
        if (shop, "m", m) not in taken and (shop, "e", e) not in taken:
            taken |= {(shop, "m", m), (shop, "e", e)}
            expected.add((shop, m, e))
    frames = [spark.createDataFrame([(shop, number, at) for (shop, number), at in side.items() for _ in range(2)],
                                    "storeid int, receipt_no bigint, saledt timestamp_ntz") for side in sides]
    found = mistyped_receipts(*frames).collect()
    assert len(candidates) > len(expected) > 10
    assert len(found) == len(expected) and set(map(tuple, found)) == expected
    assert mistyped_receipts(frames[0], frames[0]).count() == 0
