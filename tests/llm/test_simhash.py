"""SimHash groups against a comparison of all pairs; masks must find every link for any data."""

from __future__ import annotations

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from copyaudit.llm import simhash
from copyaudit.llm.simhash import choose_masks, fingerprint_of, near_duplicate_groups, spanning_links


def groups_of(values: list[int], max_bits: int) -> list[int]:
    """The first position that links lead to, by comparing all pairs."""
    label = list(range(len(values)))
    while True:
        new = [min(label[j] for j, w in enumerate(values) if (v ^ w).bit_count() <= max_bits) for v in values]
        if new == label:
            return label
        label = new


def test_fingerprint_is_the_majority_of_shingle_hashes():
    text = "The cat\tsat on\nthe mat the cat sat on the mat"
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]).encode(), 42) for i in range(len(words) - 3)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert fingerprint_of(text) == want
    assert fingerprint_of("one two") == xxhash.xxh64_intdigest(b"one two", 42)
    assert fingerprint_of(None) == fingerprint_of(" \n") == 0


@settings(max_examples=30, deadline=None)
@given(st.integers(0, 2 ** 32 - 1), st.integers(0, 5), st.sampled_from([10, 10 ** 4, 10 ** 7, 10 ** 10]))
def test_masks_miss_no_link(seed, max_bits, total):
    random = np.random.default_rng(seed)
    sample = random.integers(0, 2 ** 64, 50, dtype=np.uint64)
    masks = choose_masks(sample, total, max_bits)
    for value in sample.tolist():
        flipped = value ^ sum(1 << int(b) for b in random.choice(64, max_bits, replace=False))
        assert any(value & m == flipped & m for m in masks)


@settings(max_examples=50, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 2), st.integers(0, 255)), unique=True, max_size=40), st.integers(0, 3))
def test_spanning_links_connect_like_all_links(rows, max_bits):
    groups, values = np.array([g for g, _ in rows], np.int64), np.array([v for _, v in rows], np.uint64)
    a, b = spanning_links(groups, values, max_bits)
    assert all((int(x) ^ int(y)).bit_count() <= max_bits for x, y in zip(a, b))
    parts = sum(len(set(groups_of([v for g, v in rows if g == group], max_bits))) for group in {g for g, _ in rows})
    assert len(a) == len(rows) - parts


@pytest.mark.parametrize("block", [1_000_000, 7])
def test_groups_equal_all_pairs(spark, sf0001, monkeypatch, block):
    monkeypatch.setattr(simhash, "BLOCK", block)
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text")
    odd = spark.createDataFrame([(9001, None), (9002, ""), (9003, " "), (9004, "a b"), (9005, "a b")], docs.schema)
    rows = sorted(near_duplicate_groups(docs.unionByName(odd)).collect(), key=lambda r: r.doc_id)
    want = groups_of([int(r.fingerprint, 16) for r in rows], 4)
    assert [r.component_id for r in rows] == [rows[w].doc_id for w in want]


def test_empty_table(spark):
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
