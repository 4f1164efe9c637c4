"""Syncmer fingerprints: anchors that depend on their own characters alone, and likeness that follows edits."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from copyaudit.llm.syncmers import INNER, anchors, anchors_of, compare_versions, fingerprint, fingerprint_likeness, \
    fingerprint_of, likeness, matched_share, numbered


def words(seed: int, count: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghijklmnop", k=draw.randint(2, 9))) for _ in range(count))


def test_a_passage_keeps_its_anchors_anywhere():
    passage = words(1, 200)
    alone, inside = (dict(zip(*map(np.ndarray.tolist, anchors_of(t)))) for t in (passage, words(2, 50) + passage + words(3, 9)))
    shift = len(words(2, 50))
    assert all(inside[place + shift] == found for place, found in alone.items())
    assert 0.2 < len(alone) / len(passage) < 0.4


def test_likeness_follows_shared_text():
    text = words(1, 400)
    edited = text[:len(text) * 3 // 4] + words(7, 100)
    assert likeness(fingerprint_of(text), fingerprint_of(text)) == 1
    assert 0.4 < likeness(fingerprint_of(text), fingerprint_of(edited)) < 0.8
    assert likeness(fingerprint_of(text), fingerprint_of(words(9, 400))) < 0.1


def test_columns_with_odd_texts(spark):
    texts = [None, "", "a", "ab", "x" * 2 * INNER, "long " * 50_000]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, text string").select(
        "id", fingerprint(F.col("text")).alias("f"), F.size(anchors(F.col("text"))).alias("n")).orderBy("id")
    found = rows.collect()
    assert found[0].f == found[1].f == "00" * 128 and found[0].n == 0
    assert found[2].f != found[3].f and found[2].n == 1
    assert rows.select(F.min(fingerprint_likeness(F.col("f"), F.col("f")))).first()[0] == 1


def plain_anchors(text: str) -> list[int]:
    """Positions by the definition: the smallest inner run, by the hash of a text of its own, is the first or last one."""
    inner = [int(anchors_hash(text[i:i + INNER])) for i in range(len(text) - INNER + 1)]
    return [i for i in range(len(text) - 2 * INNER + 1)
            if min(inner[i:i + INNER + 1]) in (inner[i], inner[i + INNER])]


def anchors_hash(run: str) -> int:
    """Hash of one inner run, in plain integers."""
    value, bits = 0, (1 << 64) - 1
    for letter in run:
        value = (value * 0x9E3779B97F4A7C15 + ord(letter) + 1) & bits
    value = ((value ^ value >> 31) * 0x9E3779B97F4A7C15) & bits
    return value ^ value >> 29


def test_anchors_equal_their_definition():
    for text in (words(4, 60), "ab" * 40, "é日😀" * 9, "x" * 2 * INNER):
        assert anchors_of(text)[0].tolist() == plain_anchors(text)


def shared(a: str | None, b: str | None) -> float:
    return matched_share(numbered(*anchors_of(a)), numbered(*anchors_of(b)))


def test_matched_share_follows_positions():
    text, other = words(1, 4000), words(2, 4000)
    passage = words(5, 30)
    assert 0.6 < shared(text + passage, passage + other) / (len(passage) / len(text)) < 1.4  # under 1 % of either text
    assert shared(text, text) == 1 == shared("", None) and shared("ab" * 500, "ab" * 500) == 1
    cut = len(text) * 3 // 4
    assert abs(shared(text, text[:cut] + other[:len(text) - cut]) - 0.75) < 0.02
    assert shared(text, text * 2) < 0.7  # a repeat counts once


def test_versions_of_odd_texts(spark):
    texts = [(None, "", "a"), ("", None, None), ("a", "a", "b"), ("a b", "a b", "")]
    rows = spark.createDataFrame(texts, "a string, b string, c string").select(
        compare_versions(F.col("a"), F.col("b"), F.col("c")).alias("f")).select("f.*").collect()
    assert [(r.near_edited, r.near_next) for r in rows] == [(1, 0), (1, 1), (1, 0), (1, 0)]
    assert all(r.fingerprint == r.edited_fingerprint for r in rows)
