"""The corpus pipeline stage by stage on a small corpus with nulls and repeated rows."""

from __future__ import annotations

from corpus_pipeline import STAGES, run
from copyaudit.llm.stored import stored


def test_stages_keep_columns_and_survive_odd_rows(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    odd = spark.createDataFrame([(9001, None, None, None, None), (None, "words without an id", "en", "src1", 19)], docs.schema)
    docs = docs.unionByName(odd).unionByName(docs.limit(5))
    columns = docs.columns
    for name, stage in STAGES:
        before, docs = docs.count(), stored(stage(spark, docs, sf0001), f"test-{name}")
        assert docs.count() > before / 2
        assert name == "encode" or docs.columns == columns
        if name == "near-duplicates":
            assert docs.count() == docs.select("doc_id").distinct().count()
    assert docs.where("not restored").count() == 0


def test_empty_corpus(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").limit(0)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf0001), f"empty-{name}")
        assert docs.count() == 0


def test_run(spark, sf0001):
    assert run(spark, sf0001).columns == ["doc_id", "n_tokens", "token_ids", "restored"]
