"""Prepare a corpus for training: keep good documents in a known language, one of each near-duplicate group, mix and encode.

``STAGES`` lists the steps in order. Each takes (spark, docs, folder), where
``docs`` is what the step before has kept, and returns a DataFrame. All but
the last return documents with all their columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from copyaudit.llm.language import UNDETERMINED, learn_languages, predict_language
from copyaudit.llm.mixing import letter_share, mix_sources, word_count
from copyaudit.llm.pieces import encode_pieces
from copyaudit.llm.quality import learn_quality, predict_quality
from copyaudit.llm.simhash import near_duplicate_groups
from copyaudit.llm.stored import stored

#: Column names for passing results, which no table of documents is expected to have.
_FOUND, _COPIES = "__found", "__copies"


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that the quality classifier accepts; those without a word go."""
    model = learn_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    found = predict_quality(model, F.col("text"), F.col("source"), F.col("lang"))
    return docs.withColumn(_FOUND, found).where(F.col(_FOUND)["keep"]).drop(_FOUND)


def keep_known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents whose text shows its language clearly."""
    found = predict_language(learn_languages(docs), F.col("text"))
    kept = (F.col(_FOUND)["lang_pred"] != UNDETERMINED) & F.col(_FOUND)["reliable"]
    return docs.withColumn(_FOUND, found).where(kept).drop(_FOUND)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group.

    Repeated rows of a document count as one. Documents without an id give way
    to any with one; among themselves only equal texts fall together.
    """
    groups = near_duplicate_groups(docs, shingle_words=4, max_bits=4)
    first = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias(_FOUND)).distinct()
    return docs.join(first, docs["doc_id"].eqNullSafe(first[_FOUND]), "left_semi").dropDuplicates(["doc_id", "text"])


def mix_by_source(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mix the sources to their target sizes: a document comes as often as the mix takes it, or not at all.

    Documents that share an id, or have none, come equally often.
    """
    text = F.col("text")
    copies = mix_sources(docs, word_count(text), letter_share(text)).groupBy(F.col("doc_id").alias(_FOUND)) \
        .agg(F.max("copies").alias(_COPIES)).where(F.col(_COPIES) > 0)
    return docs.join(copies, docs["doc_id"].eqNullSafe(copies[_FOUND])).drop(_FOUND).select(
        *docs.columns, F.explode(F.sequence(F.lit(1), F.col(_COPIES))).alias(_FOUND)).drop(_FOUND)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of every document of the mix."""
    return encode_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("quality", keep_good),
    ("language", keep_known_language),
    ("near-duplicates", keep_one_of_each_group),
    ("mix", mix_by_source),
    ("encode", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is written and read again."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
