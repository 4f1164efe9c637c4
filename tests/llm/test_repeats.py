"""Periodic runs against a brute-force search, and on odd texts."""

from __future__ import annotations

import random
import re

import numpy as np

from copyaudit.llm import repeats
from copyaudit.llm.repeats import find_runs, periodic_runs, run_digests, word_codes


def by_definition(words: list) -> list[tuple[int, int, int]]:
    """Every stretch with its smallest period that no neighbour extends, by trying all of them."""
    found, n = {}, len(words)
    for period in range(1, n // 2 + 1):
        start = 0
        while start < n - period:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            if end - start >= period and end + period - start >= 12:
                found.setdefault((start, end + period - start), period)
            start = end + 1
    return sorted(((s, length, q) for (s, length), q in found.items()), key=lambda r: (r[0], r[2]))


def made_up_text(draw: random.Random) -> list[bytes]:
    """Words of a small vocabulary, with passages that repeat, also within one another."""
    words: list[int] = []
    while len(words) < draw.randint(5, 120):
        if words and draw.random() < 0.5:
            period = draw.randint(1, min(len(words), 20))
            words += (words[-period:] * draw.randint(1, 9))[:draw.randint(1, 90)]
        else:
            words += draw.choices(range(draw.choice([1, 2, 3, 50])), k=draw.randint(1, 12))
    return [b"w%d" % w for w in words]


def test_both_searches_find_all_runs(monkeypatch):
    draw = random.Random(5)
    for _ in range(1500):
        words = made_up_text(draw)
        expected, codes = by_definition(words), word_codes(words)
        monkeypatch.setattr(repeats, "FOLLOWED", 10**9)
        assert find_runs(codes) == expected, words
        monkeypatch.setattr(repeats, "FOLLOWED", -1)
        monkeypatch.setattr(repeats, "COMPARED", draw.choice([1, 50, 10**6]))
        assert find_runs(codes) == expected, words


def test_very_repetitive_long_text():
    words = [b"again"] * 200_000
    assert find_runs(word_codes(words)) == [(0, 200_000, 1)]
    line = [b"%d" % i for i in range(40)] * 5_000
    assert find_runs(word_codes(line)) == [(0, 200_000, 40)]
    assert find_runs(np.arange(200_000)) == []


def test_rows_with_odd_texts(spark):
    chant = " ".join(["la"] * 20)
    texts = [(1, None), (2, ""), (3, " \t\n"), (4, f"so it goes {chant} end"), (4, f"so it goes {chant} end"),
             (None, chant), (6, "a b c d e f " * 2 + "g"), (7, "é\x0bé\x0c" * 6)]
    docs = spark.createDataFrame([(*t, "x") for t in texts], "doc_id long, text string, runs string")
    rows = periodic_runs(docs).collect()
    assert len(rows) == len(texts)
    for (doc_id, text), row in zip(texts, sorted(rows, key=lambda r: [t[0] for t in texts].index(r.doc_id))):
        words = [w for w in re.split("[\x20\x09-\x0D]+", text or "") if w]
        runs = by_definition(words)
        dropped = {i for s, length, q in runs for i in range(s + q, s + length)}
        assert [tuple(r) for r in row.runs] == runs
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)
    found = {r.doc_id: r for r in run_digests(periodic_runs(docs)).collect()}
    assert found[1].n_runs == 0 and found[1].start is None and found[1].runs_sha256 == found[2].collapsed_sha256
    assert (found[4].start, found[4].length, found[4].period, found[4].exponent_milli) == (2, 20, 1, 20_000)
    assert periodic_runs(docs.limit(0)).count() == 0
