"""Mixing: targets by water-filling one source at a time, and what each source takes."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from copyaudit.llm import mixing
from copyaudit.llm.mixing import letter_share, mix_sources, word_count


def filled(sizes: list[int], weights: list[float], budget: float) -> list[float]:
    """Share by weight, fix whoever is above twice its size, and share the rest again."""
    targets: list[float | None] = [None] * len(sizes)
    while None in targets:
        free = [i for i, t in enumerate(targets) if t is None]
        rest = budget - sum(t for t in targets if t is not None)
        share = {i: rest * weights[i] / sum(weights[j] for j in free) for i in free}
        over = [i for i in free if share[i] > 2 * sizes[i]]
        for i in over or free:
            targets[i] = 2.0 * sizes[i] if over else share[i]
    return targets


def test_targets_and_taken_words(spark):
    draw = random.Random(5)
    rows = [(i, source, " ".join("w" * draw.randint(1, 30)), "clash") for i, source in enumerate(
        draw.choices(["b", "a", "ä", None, "B", "tiny"], [50, 10, 20, 5, 30, 0.3], k=3000))]
    docs = spark.createDataFrame([*rows, (5000, "a", None, ""), (5001, "b", " ", "")],
                                 "doc_id long, source string, text string, copies string")
    found = mix_sources(docs, word_count(F.col("text")), F.lit(1.0)).join(docs.select("doc_id", "source"), "doc_id").collect()
    assert len(found) == 3002
    names = [*sorted({r.source for r in found if r.source is not None}), None]
    sizes = [sum(r["size"] for r in found if r.source == name) for name in names]
    want = filled(sizes, [(3, 1, 2)[i % 3] for i in range(len(names))], 1.5 * sum(sizes))
    for name, size, target in zip(names, sizes, want):
        own = [r for r in found if r.source == name]
        assert {r.source_size for r in own} == {size}
        assert own[0].target == pytest.approx(target)
        assert abs(sum(r.taken for r in own) - target) <= 15
    assert all(r.taken <= 2 * r["size"] for r in found)


def test_empty_table_and_texts_without_words(spark):
    docs = spark.createDataFrame([(1, "a", None), (2, None, "")], "doc_id long, source string, text string")
    assert [r.taken for r in mix_sources(docs, word_count(F.col("text")), F.lit(1.0)).collect()] == [0, 0]
    assert mix_sources(docs.limit(0), word_count(F.col("text")), F.lit(1.0)).count() == 0


def test_texts_without_visible_characters_have_the_least_quality(spark):
    docs = spark.createDataFrame([(1, "a", ""), (2, "a", " \t\n"), (3, "a", None), (4, "a", "two words")],
                                 "doc_id long, source string, text string")
    assert [r[0] for r in docs.orderBy("doc_id").select(letter_share(F.col("text"))).collect()] == [0.1, 0.1, 0.1, 1.0]
    found = mix_sources(docs, word_count(F.col("text")), letter_share(F.col("text"))).collect()
    assert {r.doc_id: r["size"] for r in found} == {1: 0, 2: 0, 3: 0, 4: 2}


def test_slices_stay_small_whatever_the_quality(spark, monkeypatch):
    kept = []
    monkeypatch.setattr(mixing, "stored", lambda df, name: kept.append(df) or df)
    docs = spark.range(200_000).select(F.col("id").alias("doc_id"), F.lit("one").alias("source"), F.when(
        F.col("id") % 4 == 0, "words").otherwise("1234 5").alias("text"))  # three quarters have no letter
    mix_sources(docs, word_count(F.col("text")), letter_share(F.col("text")))
    assert kept[0].groupBy("slice").count().agg(F.max("count")).first()[0] < 60


def test_better_documents_enter_more_often(spark):
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("one").alias("source"))
    quality = F.when(F.col("doc_id") % 2 == 0, 1.0).when(F.col("doc_id") % 4 == 1, 0.25)
    taken = mix_sources(docs, F.lit(1), quality, budget_share=0.5).groupBy((F.col("doc_id") % 4).alias("kind")) \
        .agg(F.avg("taken").alias("share")).collect()
    share = {r.kind: r.share for r in taken}
    # Drawn until half are taken: 1 - exp(-t) of the best, 1 - exp(-t / 4) of the others, none of those without quality.
    t = 1.737
    assert share[0] == pytest.approx(1 - 2.718281828 ** -t, abs=0.03) and share[3] < 0.01
    assert share[1] == pytest.approx(1 - 2.718281828 ** (-t / 4), abs=0.03)
