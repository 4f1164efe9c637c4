"""Quality classification: held-out accuracy on the labelled documents, and odd rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from copyaudit.llm.quality import learn_quality, predict_quality


def test_held_out_labels(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet")
    held_out = F.xxhash64("doc_id") % 4 == 0
    model = learn_quality(docs, labels.where(~held_out))
    rows = docs.join(labels.where(held_out), "doc_id").select("quality", "toxic", predict_quality(
        model, F.col("text"), F.col("source"), F.col("lang"))["keep"].alias("keep")).collect()
    clean = [r.keep for r in rows if r.quality == 1 and r.toxic == 0]
    bad = [r.keep for r in rows if r.quality == 0 or r.toxic == 1]
    assert sum(clean) / len(clean) > 0.98
    assert sum(bad) / len(bad) < 0.1


def test_odd_rows_and_missing_labels(spark):
    docs = spark.createDataFrame([(1, None, None, None), (2, " ", "s", "en"), (3, "word " * 50_000, "s", None)],
                                 "doc_id long, text string, source string, lang string")
    none = learn_quality(docs, spark.createDataFrame([(3, None, 1)], "doc_id long, quality int, toxic int"))
    assert none is None
    rows = docs.select("doc_id", predict_quality(none, F.col("text"), F.col("source"), F.col("lang"))["score"].alias("s"))
    assert {r.doc_id: r.s for r in rows.collect()} == {1: 0.0, 2: 0.0, 3: 1.0}


def test_other_columns_may_have_any_name(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").withColumns({"good": F.lit("x"), "toxic": F.lit(None)})
    assert learn_quality(docs, spark.read.parquet(f"{sf0001}/labels.parquet")) is not None
