"""The corpus operators applied to the tables of a corpus folder, each over its whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from copyaudit.llm.alignment import align_tokens, with_link_counts
from copyaudit.llm.extraction import extract_main_text, learn_extractor
from copyaudit.llm.language import learn_languages, predict_language
from copyaudit.llm.mixing import letter_share, mix_sources, word_count
from copyaudit.llm.nearest import scaled_integers, top_k
from copyaudit.llm.page_samples import labelled_pages
from copyaudit.llm.pieces import encode_pieces
from copyaudit.llm.pitman_yor import score_texts
from copyaudit.llm.quality import learn_quality, predict_quality
from copyaudit.llm.simhash import near_duplicate_groups
from copyaudit.llm.stored import new_folder, stored
from copyaudit.llm.token_files import read_token_files, write_token_files


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from three quarters of them; the rest measures accuracy."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = learn_languages(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), predict_language(model, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", "found.*")


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files and report, from the files, where each document lies in them."""
    target = new_folder(spark, "tokens")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    parts = stored(write_token_files(_table(spark, folder, "documents"), target, tokenizer, end_id=2), "token-parts")
    return read_token_files(spark, parts, target)


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents: four-word shingles, at most four differing fingerprint bits."""
    return near_duplicate_groups(_table(spark, folder, "documents"), shingle_words=4, max_bits=4)


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all documents by source, weights 3, 1, 2 in turn, to 150 % of their words and at most two epochs."""
    text = F.col("text")
    return mix_sources(_table(spark, folder, "documents"), word_count(text), letter_share(text))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors, by inner product of scaled integers, of every twentieth embedding."""
    vectors = stored(_table(spark, folder, "embeddings").select(
        F.col("vec_id").alias("id"), scaled_integers(F.col("embedding")).alias("vector")), "vectors")
    return top_k(vectors, vectors.where("id % 20 = 0"), k=20)


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as ids of a SentencePiece vocabulary, checked by decoding them again."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_pieces(_table(spark, folder, "documents"), vocabulary)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, by a classifier trained on the labelled ones."""
    docs = _table(spark, folder, "documents")
    model = learn_quality(docs, _table(spark, folder, "labels"))
    found = predict_quality(model, F.col("text"), F.col("source"), F.col("lang"))
    return docs.select("doc_id", found.alias("found")).select("doc_id", "found.*")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language model scores of every document; nine tenths are learnt from, the rest measures perplexity."""
    return score_texts(_table(spark, folder, "documents"), F.crc32(F.col("doc_id").cast("string")) % 10 != 0)


def document_token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How a byte-level and a SentencePiece vocabulary cut every document, and how common its links of ids are."""
    vocabularies = os.environ["TOKENIZER_DIR"]
    aligned = align_tokens(_table(spark, folder, "documents"), os.path.join(vocabularies, "byte_bpe_50k.json"),
                           os.path.join(vocabularies, "piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", F.lit("")).otherwise(F.sha2("groups", 256))
    return with_link_counts(aligned.withColumn("groups_sha256", digest).drop("groups"))


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every page, by weights learnt from a thousand labelled pages of many layouts."""
    return extract_main_text(_table(spark, folder, "pages"), learn_extractor(labelled_pages(1000)))
