"""Language identification: held-out accuracy, texts that say nothing, and tables without labels."""

from __future__ import annotations

from pyspark.sql import functions as F

from copyaudit.llm.language import learn_languages, predict_language
from copyaudit.llm.queries import document_languages


def test_held_out_documents_are_recognised(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    rows = document_languages(spark, sf001).where("held_out").join(docs, "doc_id").collect()
    assert sum(r.lang == r.lang_pred for r in rows) / len(rows) > 0.97
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_texts_have_defined_results(spark, sf001):
    model = learn_languages(spark.read.parquet(f"{sf001}/documents.parquet"))
    texts = [(1, None), (2, ""), (3, "12 + 3 !"), (4, "the house and the garden of the king " * 20_000)]
    rows = spark.createDataFrame(texts, "doc_id long, text string").select(
        "doc_id", predict_language(model, F.col("text")).alias("p")).collect()
    found = {r.doc_id: r.p for r in rows}
    assert [found[i].lang_pred for i in (1, 2, 3, 4)] == ["und", "und", "und", "en"]
    assert not found[1].reliable and found[1].score == 0 and found[4].reliable


def test_without_labels_everything_is_undetermined(spark):
    docs = spark.createDataFrame([(1, "some words", None)], "doc_id long, text string, lang string")
    model = learn_languages(docs)
    assert model.languages == ()
    assert docs.select(predict_language(model, F.col("text"))["lang_pred"]).first()[0] == "und"


def test_a_shared_opening_teaches_nothing_wrong(spark):
    opening = "terms of use apply to this text in every country and language " * 60
    bodies = {"en": "the house and the garden were there when they came with what was left ",
              "de": "das haus und der garten waren schon da als sie mit dem rest kamen "}
    rows = [(i, opening + bodies[lang] * (40 + i % 7), lang) for i in range(40) for lang in bodies]
    model = learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    texts = spark.createDataFrame([(lang, body) for lang, body in bodies.items()], "lang string, text string")
    assert texts.select((predict_language(model, F.col("text"))["lang_pred"] == F.col("lang")).alias("ok")).where("ok").count() == 2


def test_mixed_texts_are_less_sure(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    model = learn_languages(docs.where("doc_id % 2 = 0"))
    english, french = ([r.text[:400] for r in docs.where(f"doc_id % 2 = 1 AND length(text) > 500 AND lang = '{lang}'").orderBy("doc_id").collect()]
                       for lang in ("en", "fr"))
    pairs = [(a + " " + b, a + " " + c) for a, b, c in zip(english, french, english[1:])]
    mixed, plain = (spark.createDataFrame([(p[i],) for p in pairs], "text string").select(
        predict_language(model, F.col("text"))["margin"].alias("m")).agg(F.median("m")).first()[0] for i in (0, 1))
    assert mixed < 0.6 * plain and plain > model.min_margin
