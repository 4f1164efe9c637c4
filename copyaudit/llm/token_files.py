"""Token ids as flat binary files.

Documents are encoded in ascending id order into parts. Each part is three
little-endian files: ``.tokens`` (unsigned 16-bit ids, 32-bit where the
vocabulary needs it), ``.offsets`` (64-bit position of every document's first
token, then the total) and ``.ids`` (64-bit document ids). A part's place in
the whole sequence is the prefix sum of the sizes of the parts before it, so
parts are written in parallel and read by memory map.
"""

from __future__ import annotations

import os
import uuid
import zlib
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

PARTS = "part long, documents long, tokens long, width int"
KINDS = ("tokens", "offsets", "ids")
TEXTS_AT_ONCE = 500
WORDS_JOINED = 2000
#: Stands for a null document id in the ``.ids`` files.
NO_ID = np.iinfo(np.int64).min


def _file_system(folder: str) -> tuple[fs.FileSystem, str]:
    system, path = fs.FileSystem.from_uri(folder)
    return (fs.LocalFileSystem(use_mmap=True) if isinstance(system, fs.LocalFileSystem) else system), path


class Recent:
    """Computed values by key, of which those go that were not asked for since the last ``limit`` new ones."""

    def __init__(self, compute: Callable[[list[str]], Iterable[bytes | None]], limit: int):
        self.compute, self.limit = compute, limit
        self.values: dict[str, bytes | None] = {}
        self.older: dict[str, bytes | None] = {}

    def holding(self, keys: set[str]) -> dict[str, bytes | None]:
        """A mapping with all of ``keys``."""
        if len(self.values) > self.limit:
            self.values, self.older = {}, self.values
        new = keys - self.values.keys()
        self.values.update((k, self.older[k]) for k in new & self.older.keys())
        new = list(new - self.older.keys())
        self.values.update(zip(new, self.compute(new)))
        return self.values


class TextEncoder:
    """Encodes whole texts, each space-separated word only once while it stays in a bounded cache.

    A byte-level vocabulary's split pattern always starts a new unit at a
    space before a visible character, so the ids of such words, joined, are
    the ids of the text. Texts with longer gaps are encoded in one piece.
    """

    def __init__(self, tokenizer_file: str, cached_words: int = 1_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.dtype = np.dtype("<u2") if self.tokenizer.get_vocab_size() <= 1 << 16 else np.dtype("<u4")
        # Every character of an entry stands for one byte.
        self.sizes = np.array([len(self.tokenizer.id_to_token(i) or "") for i in range(self.tokenizer.get_vocab_size())])
        self.words = Recent(self._encode_words, cached_words)

    def _whole(self, texts: list[str]) -> list[bytes]:
        return [array(self.dtype.char, e.ids).tobytes()
                for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_words(self, words: list[str]) -> list[bytes | None]:
        """Encode words with a space before each, many in one text. None for what begins with white space or is empty:
        it belongs to a longer gap."""
        ids: dict[str, bytes | None] = dict.fromkeys(words)
        plain = [w for w in words if w and not w[0].isspace()]
        for at in range(0, len(plain), WORDS_JOINED):
            some = plain[at:at + WORDS_JOINED]
            text = " " + " ".join(some)
            found = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, self.dtype)
            ends = np.cumsum([len(w) + 1 for w in (some if text.isascii() else map(str.encode, some))])
            cuts = ((np.searchsorted(np.cumsum(self.sizes[found]), ends) + 1) * self.dtype.itemsize).tolist()
            raw = found.tobytes()
            ids.update(zip(some, [raw[a:b] for a, b in zip([0, *cuts], cuts)]))
        return list(ids.values())

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as raw integers of ``dtype``."""
        split = [t.split(" ") for t in texts]
        ids = self.words.holding(set().union(*(s[1:] for s in split)))
        done = []
        for text, head, parts in zip(texts, self._whole([s[0] for s in split]), split):
            try:
                done.append(head + b"".join(map(ids.__getitem__, parts[1:])))
            except TypeError:  # None: a word after a longer gap
                done.append(self._whole([text])[0])
        return done


@lru_cache(maxsize=1)
def _encoder(tokenizer_file: str) -> TextEncoder:
    """One encoder per Python process, so that its words serve all tasks that follow there."""
    return TextEncoder(tokenizer_file)


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int, id_column: str = "doc_id",
                      text_column: str = "text") -> DataFrame:
    """Encode every text, append ``end_id`` and write the parts to ``folder``; one row per part.

    A null text counts as empty and so has the end id alone. A null id comes
    first. Equal ids stay separate documents, ordered by text. An empty table
    gives no part. A part is written under a passing name and then renamed, so
    a repeated task leaves the same files.
    """

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        batches = (b for b in batches if len(b))
        first = next(batches, None)
        if first is None:
            return
        encoder, passing, part = _encoder(tokenizer_file), uuid.uuid4().hex, TaskContext.get().partitionId()
        system, path = _file_system(folder)
        system.create_dir(path, recursive=True)
        streams = {kind: system.open_output_stream(f"{path}/{passing}.{kind}") for kind in KINDS}
        end = np.array([end_id], dtype=encoder.dtype).tobytes()
        documents = tokens = 0
        for batch in chain([first], batches):
            for at in range(0, len(batch), TEXTS_AT_ONCE):
                encoded = encoder.encode(list(batch["text"].iloc[at:at + TEXTS_AT_ONCE]))
                sizes = np.array([len(e) // encoder.dtype.itemsize + 1 for e in encoded], dtype="<i8")
                streams["tokens"].write(b"".join(e + end for e in encoded))
                streams["offsets"].write((tokens + np.cumsum(sizes) - sizes).astype("<i8").tobytes())
                tokens += int(sizes.sum())
            streams["ids"].write(batch["id"].to_numpy(dtype="<i8").tobytes())
            documents += len(batch)
        streams["offsets"].write(np.array([tokens], dtype="<i8").tobytes())
        for kind, stream in streams.items():
            stream.close()
            system.move(f"{path}/{passing}.{kind}", f"{path}/{part:08d}.{kind}")
        yield pd.DataFrame({"part": [part], "documents": [documents], "tokens": [tokens],
                            "width": [encoder.dtype.itemsize]})

    rows = docs.select(F.coalesce(F.col(id_column).cast("long"), F.lit(int(NO_ID))).alias("id"),
                       F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    return rows.repartitionByRange("id").sortWithinPartitions("id", "text").mapInPandas(write, PARTS)


def read_token_files(spark: SparkSession, parts: DataFrame, folder: str) -> DataFrame:
    """One row per document from the files: id, place of its first token in the whole, number of ids, their crc32.

    The checksum is over the ids as little-endian unsigned 32-bit integers.
    """
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    based = parts.withColumn("base", F.coalesce(F.sum("tokens").over(before), F.lit(0)))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, path = _file_system(folder)

        def mapped(part: int, kind: str, dtype: str) -> np.ndarray:
            with system.open_input_file(f"{path}/{part:08d}.{kind}") as file:
                return np.frombuffer(file.read_buffer(), dtype=dtype)

        for batch in batches:
            for row in batch.itertuples():
                tokens, offsets = mapped(row.part, "tokens", f"<u{row.width}"), mapped(row.part, "offsets", "<i8")
                ids = mapped(row.part, "ids", "<i8")
                for at in range(0, len(ids), 10_000):
                    bounds = offsets[at:at + 10_001]
                    yield pd.DataFrame({
                        "doc_id": pd.array([None if i == NO_ID else i for i in ids[at:at + 10_000].tolist()], "Int64"),
                        "start": row.base + bounds[:-1], "n_tokens": np.diff(bounds),
                        "ids_crc32": [zlib.crc32(tokens[a:b].astype("<u4").tobytes())
                                      for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]})

    # An explicit number, as Spark would merge these few small rows into one task, which would read all files.
    return based.repartition(max(1, parts.count()), "part").mapInPandas(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
