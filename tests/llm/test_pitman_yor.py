"""Language model: base scores by direct counting, better scores on held-out texts, probabilities that add up to one."""

from __future__ import annotations

import random
from collections import Counter
from dataclasses import replace
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F

from copyaudit.llm import pitman_yor
from copyaudit.llm.pitman_yor import WordRestaurant, score_texts, seat, words_of


def test_scores(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", F.lit(1).alias("score"))
    docs = docs.unionByName(spark.createDataFrame([(9001, None, 1), (9002, "", 1), (None, "the the", 1)], docs.schema))
    learn = F.col("doc_id") % 5 != 0
    rows = {r.doc_id: r for r in score_texts(docs, learn).collect()}
    texts = {r.doc_id: words_of(r.text) for r in docs.collect()}
    counts = Counter(w for i, words in texts.items() if i is not None and i % 5 for w in words)
    total = sum(counts.values())
    for doc_id, words in texts.items():
        base = sum(log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in words)
        row = rows[doc_id]
        assert (row.n_tokens, row.train_tokens, row.n_known) == (len(words), total, sum(w in counts for w in words))
        assert row.base_score == pytest.approx(base)
    held = [r for r in rows.values() if r.held_out]
    assert sum(r.score for r in held) > 0.95 * sum(r.base_score for r in held)


def test_nothing_learnt_and_nothing_to_score(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    rows = score_texts(docs, F.lit(False)).collect()
    assert all(r.train_tokens == 0 and r.n_known == 0 and np.isfinite(r.score) for r in rows) and len(rows) == 2
    assert score_texts(docs.limit(0), F.lit(True)).count() == 0


def test_word_probabilities_add_up_to_one():
    words, customers = np.arange(4, dtype=np.uint64), np.array([1, 5, 100, 40])
    state = WordRestaurant(146.0, 4.0, 0.0, 0.5, 4, 0)
    tables = state.seat(words, customers)
    state = replace(state, opened=float(tables.sum()))
    unknown = state.chance(np.array([0]), np.array([0]))[0]
    assert state.chance(customers, tables).sum() + unknown == pytest.approx(1)


def test_pairs_of_rare_words_are_learnt(spark, monkeypatch):
    # 3,000 words, each always followed by the same other one, in an order that differs between documents; made up.
    monkeypatch.setattr(pitman_yor, "PART_TOKENS", 5000)
    draw = random.Random(5)
    couples = [f"left{i} right{i}" for i in range(3000)]
    docs = spark.createDataFrame([(i, " ".join(draw.sample(couples, 3000))) for i in range(6)], "doc_id long, text string")
    rows = score_texts(docs.repartition(3), F.col("doc_id") > 0).collect()
    held = next(r for r in rows if r.held_out)
    # The second word of a couple is nearly sure after the first, so that about half of the base score goes.
    assert held.n_known == 6001 and held.score > 0.65 * held.base_score


def test_probabilities_after_each_word_add_up_to_one(spark):
    words = ["a", "b", "c", "unknown"]
    texts = ["", *words, *(f"{v} {w}" for v in words for w in words)]
    docs = spark.createDataFrame([(-1, "a b a b a c b b a b a a c"), (-2, "a b"), *enumerate(texts)], "doc_id long, text string")
    chance = {texts[r.doc_id]: 10 ** r.score for r in score_texts(docs, F.col("doc_id") < 0).collect() if r.doc_id >= 0}
    # The matrix of P(w | v), rescaled so that every word is surely followed by the end; its largest eigenvalue stays 1.
    rows = [[chance[""], *(chance[w] for w in words)], *([1, *(chance[f"{v} {w}"] / chance[v] for w in words)] for v in words)]
    assert max(abs(np.linalg.eigvals(np.array(rows)))) == pytest.approx(1)


def test_more_pull_opens_more_tables():
    customers, keys = np.full(2000, 50), np.arange(2000)
    few, many = (seat(customers, np.full(2000, pull), 0.0, keys, 1).mean() for pull in (0.5, 5.0))
    # Without a discount the expected number of tables is the sum of pull / (pull + customers before).
    assert few == pytest.approx(1 + sum(0.5 / (0.5 + i) for i in range(1, 50)), rel=0.05)
    assert many == pytest.approx(1 + sum(5 / (5 + i) for i in range(1, 50)), rel=0.05)
