"""Alignment of two tokenizers against a plain version that works on whole texts, one token at a time."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from copyaudit.llm import alignment
from copyaudit.llm.alignment import align_tokens, overlap_links, with_link_counts

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
TEXTS = [(1, "plain words here"), (2, None), (3, ""), (4, "  two  gaps\n\n and lines\t"), (5, "é 日本 😀 don't 100 %%%"),
         (6, "words here again"), (6, "words here again"), (None, "no id here"), (7, "a\n b \n c\xa0 d"), (8, " "),
         (9, "a text with ▁ in it"), (10, "<|endoftext|> and </s> are plain <s>"), (11, "unbrokenword" * 3_000),
         (12, "many words here " * 4_000), (13, "zero\0byte words"), (14, "trailing space "), (15, "thnterble ouxaneau***")]


def by_definition(text: str | None) -> tuple[list, list, list]:
    """Tokens as (id, start, end) of both sides and groups as (ids of A, ids of B); nothing where bytes differ."""
    a, b = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    a.encode_special_tokens = True
    if not text:
        return [], [], []
    levels = alignment.byte_level_tokenizer(FILES[0]).token_bytes
    whole, sides = (" " + text).encode(), []
    for ids, raw in ((a.encode(" " + text, add_special_tokens=False).ids, levels.__getitem__),
                     (b.encode(text), lambda i: bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else
                      b.id_to_piece(i).replace("▁", " ").encode())):
        parts = [raw(i) for i in ids]
        if b"".join(parts) != whole:
            return [], [], []
        sides.append(list(zip(ids, np.cumsum([len(p) for p in parts]).tolist())))
    groups, low = [], [0, 0]
    for cut in sorted({e for _, e in sides[0]} & {e for _, e in sides[1]}):
        high = [next(i for i in range(at, len(side)) if side[i][1] == cut) + 1 for at, side in zip(low, sides)]
        groups.append(tuple([i for i, _ in side[x:y]] for side, x, y in zip(sides, low, high)))
        low = high
    return *sides, groups


def test_counts_equal_the_plain_version(spark):
    docs = spark.createDataFrame([(*t, "x") for t in TEXTS], "doc_id long, text string, block string").repartition(3)
    found = with_link_counts(align_tokens(docs, *FILES)).collect()
    plain = {t: by_definition(t[1]) for t in TEXTS}
    links = {t: [(a, b) for of_a, of_b in groups for a in of_a for b in of_b] for t, (_, _, groups) in plain.items()}
    counts = Counter(p for t in TEXTS for p in set(links[t]))
    best: dict[int, int] = {}
    for (a, _), n in counts.items():
        best[a] = max(n, best.get(a, 0))
    assert len(found) == len(TEXTS)
    for row in found:
        t = next(t for t in TEXTS if t[0] == row.doc_id)
        a, b, groups = plain[t]
        assert (row.n_a, row.n_b, row.n_groups, row.n_links) == (len(a), len(b), len(groups), len(links[t])), t[1][:50]
        assert row.groups == ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        assert row.count_sum == sum(counts[p] for p in links[t])
        assert row.n_best == sum(counts[p] == best[p[0]] for p in links[t])


def test_white_space_at_the_ends_of_texts_joins_no_neighbour(spark):
    texts = ["ends in a space ", "\n", " ", "starts", "\u2028 \u3000", "x\n", "\tends  ", "  starts\n", " \n ", "two  ", "\r\n", " end"]
    docs = spark.createDataFrame(list(enumerate(texts * 2)), "doc_id long, text string").coalesce(1)
    found = {r.doc_id: r.groups for r in align_tokens(docs, *FILES).where("groups IS NOT NULL").collect()}
    for i, text in enumerate(texts * 2):
        groups = by_definition(text)[2]
        assert found[i] == ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups), repr(text)


def test_blocks_do_not_matter(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    whole = with_link_counts(align_tokens(docs, *FILES))
    parts = with_link_counts(align_tokens(docs.repartition(5), *FILES))
    assert whole.exceptAll(parts).count() == 0 and parts.count() == docs.count()
    assert whole.where("n_links > 0").count() > 0.9 * docs.count()


def test_overlaps_count_shared_bytes():
    links = overlap_links(np.array([3, 5, 9]), np.array([2, 5, 6, 9]))
    assert [links.columns[a:b].tolist() for a, b in zip(links.starts, links.starts[1:])] == [[0, 1], [1], [2, 3]]
    assert links.values.tolist() == [2, 1, 2, 1, 3]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert with_link_counts(align_tokens(docs, *FILES)).count() == 0
