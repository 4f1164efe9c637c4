"""SentencePiece encoding against the library's own, and decoding back to the text."""

from __future__ import annotations

import os
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from copyaudit.llm import pieces
from copyaudit.llm.pieces import SPACE, PieceVocabulary, encode_pieces

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def vocabulary():
    return PieceVocabulary(MODEL), SentencePieceProcessor(model_file=MODEL)


@settings(max_examples=200, deadline=None)
@given(st.text(alphabet=st.sampled_from("abethnrs  \n\t.é日😀▁\0"), max_size=60))
def test_same_ids_as_the_library(vocabulary, text):
    own, library = vocabulary
    ids = np.frombuffer(own.encode([text])[0], "<i4").tolist()
    assert ids == library.encode(text)
    assert own.decode(ids) == text.replace(SPACE, " ")


def test_table_with_odd_rows(spark, vocabulary):
    texts = [(1, "hello world"), (2, None), (3, ""), (3, "x" * 5000), (None, "words " * 20_000)]
    docs = spark.createDataFrame([(*t, 0) for t in texts], "doc_id long, text string, token_ids int")
    rows = encode_pieces(docs, MODEL).collect()
    want = sorted((str(i), vocabulary[1].encode(t or "")) for i, t in texts)
    assert sorted((str(r.doc_id), r.token_ids) for r in rows) == want
    assert all(r.restored and r.n_tokens == len(r.token_ids) for r in rows)
    assert encode_pieces(docs.limit(0), MODEL).count() == 0


def test_new_words_are_indexed_in_small_groups(vocabulary, monkeypatch):
    own, library = PieceVocabulary(MODEL), vocabulary[1]
    sizes, occurrences = [], own.occurrences
    monkeypatch.setattr(own, "occurrences", lambda points: sizes.append(len(points)) or occurrences(points))
    text = " ".join(f"w{i}" for i in range(40_000))
    assert np.frombuffer(own.encode([text])[0], "<i4").tolist() == library.encode(text)
    assert max(sizes) < 100_000 < sum(sizes)


def test_cache_is_bounded_by_characters(vocabulary):
    own, library = PieceVocabulary(MODEL), vocabulary[1]
    draw = random.Random(3)
    for _ in range(12):
        text = " ".join("".join(draw.choices("abcdeinorst", k=5000)) for _ in range(10))
        assert np.frombuffer(own.encode([text])[0], "<i4").tolist() == library.encode(text)
        assert sum(map(len, own.words)) == own.characters <= 500_000


def test_forgotten_pairs_are_judged_again(vocabulary, monkeypatch):
    own, library = PieceVocabulary(MODEL), vocabulary[1]
    monkeypatch.setattr(pieces, "PAIRS", 50)
    for i in range(20):
        text = " ".join(f"w{i * j}ing" for j in range(50))
        assert np.frombuffer(own.encode([text])[0], "<i4").tolist() == library.encode(text)


def test_portions_of_limited_size(monkeypatch):
    monkeypatch.setattr(pieces, "TEXT_AT_ONCE", 10)
    texts = ["abcd", None, "", "efgh", "é" * 20, "x", "y" * 9, "z"]
    found = [texts[a:a + n] for a, n in pieces.portions(pa.array(texts))]
    assert [t for some in found for t in some] == texts
    assert all(sum(len((t or "").encode()) for t in some[1:]) < 10 for some in found) and len(found) == 3
    assert not list(pieces.portions(pa.array([], pa.string())))


@pytest.mark.parametrize("letters", ["x", "abcdeinorst", "ab日é😀\0"])
def test_long_words_in_pieces(vocabulary, monkeypatch, letters):
    own, library = vocabulary
    word = "".join(random.Random(2).choices(letters, k=30_000))
    monkeypatch.setattr(pieces, "INDEXED", 1009)
    assert np.frombuffer(own.encode(["a " + word + " b"])[0], "<i4").tolist() == library.encode("a " + word + " b")
    assert not any(len(w) > pieces.LONG for w in own.words)


def test_memory_of_a_long_word(vocabulary, monkeypatch):
    monkeypatch.setattr(pieces, "INDEXED", 10_000)
    word = "".join(random.Random(2).choices("abcdeinorst", k=200_000))
    tracemalloc.start()
    ids = vocabulary[0].encode([word])[0]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert vocabulary[0].decode(np.frombuffer(ids, "<i4").tolist()) == word
    assert peak < 100 * len(word)
