"""Each document gets the text of the next one, and the work stays even however ids are spread."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from copyaudit.llm.neighbours import with_next_text


@pytest.mark.parametrize("runs", [1, 2, 7])
def test_next_text_with_odd_ids(spark, runs):
    draw = random.Random(3)
    # Made-up ids: crowded, repeated, missing, negative and one far off.
    ids = [*range(300), 7, 7, 50, None, None, -5, 1 << 60]
    rows = [(i, draw.choice([None, "", "tie", f"text {n}"]), "clash") for n, i in enumerate(ids)]
    draw.shuffle(rows)
    found = with_next_text(spark.createDataFrame(rows, "doc_id long, text string, run string"), runs).collect()
    ordered = sorted(((i is not None, i or 0, t or "") for i, t, _ in rows))
    want = [(i if known else None, text, after[2]) for (known, i, text), after in zip(ordered, ordered[1:] + ordered[:1])]
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, want))


def test_small_tables(spark):
    one = spark.createDataFrame([(4, "alone")], "doc_id long, text string")
    assert [tuple(r) for r in with_next_text(one).collect()] == [(4, "alone", "alone")]
    assert with_next_text(one.limit(0)).count() == 0


def test_one_far_off_id_leaves_tasks_even(spark):
    docs = spark.range(8000).select(F.when(F.col("id") == 0, 1 << 60).otherwise(F.col("id")).alias("doc_id"),
                                    F.col("id").cast("string").alias("text"))
    sizes = [r["count"] for r in with_next_text(docs, 8).groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 8000 and max(sizes) < 1200
