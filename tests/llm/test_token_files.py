"""Token files: an exact round trip against the tokenizer, with odd rows."""

from __future__ import annotations

import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from copyaudit.llm.stored import new_folder, stored
from copyaudit.llm.token_files import read_token_files, write_token_files

TEXTS = [(5, "plain words here"), (2, None), (9, ""), (1, "  two  gaps\n\n and lines\t"), (7, "é 日本 😀 don't"),
         (3, "same"), (4, "same"), (8, " lead"), (6, "word " * 30_000), (None, "no id"), (10, "a\n b \n c")]


def test_files_hold_the_ids_of_every_text(spark):
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.createDataFrame([(*t, "x") for t in TEXTS], "doc_id long, text string, n_tokens string")
    folder = new_folder(spark, "test-tokens")
    rows = read_token_files(spark, stored(write_token_files(docs, folder, tokenizer, 2), "test-parts"), folder).collect()
    found = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in rows}
    whole, start = Tokenizer.from_file(tokenizer), 0
    for doc_id, text in sorted(TEXTS, key=lambda t: -1 if t[0] is None else t[0]):
        ids = [*whole.encode(text or "", add_special_tokens=False).ids, 2]
        assert found[doc_id] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())), text
        start += len(ids)
    assert len(rows) == len(TEXTS)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    folder = new_folder(spark, "test-tokens")
    parts = stored(write_token_files(docs, folder, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), 2), "none")
    assert read_token_files(spark, parts, folder).count() == 0
