"""Alignment of two tokenizers over the same text, by products of sparse matrices.

Each token covers some bytes of the text. With tokens as rows and bytes as
columns, the product of one tokenizer's matrix with the other's transposed
links the tokens that overlap. Where tokens of both end at the same byte, the
text falls into groups; the product of the two token-by-group matrices links
all tokens that share a group.

How often a pair of ids is linked needs the whole corpus. Documents come in
blocks of bounded size, and every block has its own numbers for its words and
pairs. So a pair crosses the network once per block, not once per document,
and comes back to its block with the corpus-wide count. There two more
products, document by word and word by pair, give each document its sums.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_schema

from copyaudit.llm.stored import stored

#: Characters of texts, and distinct words, after which a block is closed.
BLOCK_CHARACTERS, BLOCK_VOCABULARY = 40_000_000, 400_000
DOCUMENTS_AT_ONCE = 500
#: New words that are tokenized and aligned together.
WORDS_AT_ONCE = 2_000
#: How many pairs one row carries.
PAIRS_A_ROW = 50_000
NO_PAIRS = np.empty(0, np.int64)
#: A row is a document of a block, or holds the block's words by pair, or some of the block's pairs.
ALIGNED = pa.schema([
    ("block", pa.int64()), ("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()),
    ("n_links", pa.int64()), ("groups", pa.string()), ("words", pa.binary()), ("word_starts", pa.binary()),
    ("word_pairs", pa.binary()), ("first_pair", pa.int64()), ("pairs", pa.list_(pa.int64())),
    ("pair_documents", pa.list_(pa.int64()))])
INNER_COLUMNS = {"block", "words", "word_starts", "word_pairs", "first_pair", "pairs", "pair_documents"}


@dataclass
class Csr:
    """A sparse matrix: row ``i`` has its columns at ``columns[starts[i]:starts[i + 1]]``, with ``values`` beside them."""

    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray | None = None

    def expand(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of the entries of ``rows``, one row after another, and for each the index in ``rows`` it belongs to."""
        sizes = np.diff(self.starts)[rows]
        owner = np.repeat(np.arange(len(rows)), sizes)
        return np.arange(len(owner)) + (self.starts[:-1][rows] - np.cumsum(sizes) + sizes)[owner], owner

    def times(self, other: Csr) -> Csr:
        """The product by rows: each entry of a row brings in the row of ``other`` that its column names.

        Values count how many entries met.
        """
        places, owner = other.expand(self.columns)
        row = np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))[owner]
        width = int(other.columns.max(initial=0)) + 1
        keys, counts = np.unique(row * width + other.columns[places], return_counts=True)
        return Csr(np.searchsorted(keys, np.arange(len(self.starts)) * width), keys % width, counts)


def _by_bytes(ends: np.ndarray) -> Csr:
    """Tokens by bytes, from the byte at which each token ends."""
    return Csr(np.concatenate([[0], ends]), np.arange(ends[-1] if len(ends) else 0))


def _transposed_rows(ends: np.ndarray) -> Csr:
    """Bytes by tokens: every byte belongs to one token."""
    sizes = np.diff(ends, prepend=0)
    return Csr(np.arange(ends[-1] + 1 if len(ends) else 1), np.repeat(np.arange(len(ends)), sizes))


def overlap_links(a_ends: np.ndarray, b_ends: np.ndarray) -> Csr:
    """For each token of A the tokens of B that share bytes with it, and how many bytes."""
    return _by_bytes(a_ends).times(_transposed_rows(b_ends))


def token_groups(overlaps: Csr, b_tokens: int) -> tuple[np.ndarray, np.ndarray]:
    """The group of every token of A and of B: a group ends where the next token of A overlaps none of its tokens."""
    first, last = overlaps.columns[overlaps.starts[:-1]], overlaps.columns[overlaps.starts[1:] - 1]
    opens = np.concatenate([[False], first[1:] > last[:-1]])
    of_b = np.zeros(b_tokens, np.int64)
    of_b[first[opens]] = 1
    return np.cumsum(opens), np.cumsum(of_b)


def group_links(a_groups: np.ndarray, b_groups: np.ndarray) -> Csr:
    """For each token of A the tokens of B in its group."""
    by_group = Csr(np.searchsorted(b_groups, np.arange((b_groups[-1] if len(b_groups) else -1) + 2)),
                   np.arange(len(b_groups)))
    return Csr(np.arange(len(a_groups) + 1), a_groups).times(by_group)


class Tokenizer:
    """Ids of joined chunks of text, and the bytes that every id stands for."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], token_bytes: list[bytes]):
        self.encode, self.token_bytes = encode, token_bytes
        self.sizes = np.array([len(t) for t in token_bytes])


def byte_level_tokenizer(path: str) -> Tokenizer:
    """A byte-level vocabulary file of the tokenizers library. Special tokens in texts are plain text."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer as Library
    library = Library.from_file(path)
    library.encode_special_tokens = True
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    # Bytes without a visible character of their own are written as the characters from 256 on, in order.
    byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(shown)))}
    entries = [library.id_to_token(i) or "" for i in range(library.get_vocab_size())]
    plain = [bytes(byte_of[c] for c in e) if all(c in byte_of for c in e) else e.encode() for e in entries]
    return Tokenizer(lambda texts: [e.ids for e in library.encode_batch_fast(texts, add_special_tokens=False)], plain)


def piece_tokenizer(path: str) -> Tokenizer:
    """A SentencePiece model that puts a space before every text."""
    from sentencepiece import SentencePieceProcessor
    library = SentencePieceProcessor(model_file=path)
    ids = range(library.get_piece_size())
    if any("▁" in library.id_to_piece(i).lstrip("▁") for i in ids):
        raise ValueError("the vocabulary has pieces that reach over several words")
    plain = [bytes([int(library.id_to_piece(i)[3:5], 16)]) if library.is_byte(i) else
             library.id_to_piece(i).replace("▁", " ").encode() for i in ids]
    return Tokenizer(lambda texts: library.encode([t[1:] for t in texts], num_threads=1), plain)


@dataclass
class Aligned:
    """A chunk of text in both tokenizers."""

    n_a: int
    n_b: int
    n_groups: int
    text: str
    """Groups as ``a1,a2|b1;a3|b2,b3``."""
    pairs: np.ndarray
    """Each link as id of A * 2**32 + id of B."""


def align_chunks(a: Tokenizer, b: Tokenizer, chunks: list[str]) -> list[Aligned | None]:
    """Align chunks that each begin with a space; None for one that a tokenizer does not give back unchanged.

    The chunks must be such that no token reaches over several of them when they are joined.
    """
    joined = "".join(chunks)
    raw = joined.encode("utf-8", "surrogatepass")
    ids, ends = [], []
    for side in (a, b):
        found = np.array(side.encode([joined])[0], np.int64)
        if b"".join(map(side.token_bytes.__getitem__, found.tolist())) != raw:
            half = len(chunks) // 2
            return align_chunks(a, b, chunks[:half]) + align_chunks(a, b, chunks[half:]) if half else [None]
        ids.append(found)
        ends.append(np.cumsum(side.sizes[found]))
    overlaps = overlap_links(*ends)
    a_groups, b_groups = token_groups(overlaps, len(ids[1]))
    links = group_links(a_groups, b_groups)
    pairs = (np.repeat(ids[0], np.diff(links.starts)) << 32) | ids[1][links.columns]
    cuts = np.cumsum([len(c.encode("utf-8", "surrogatepass")) for c in chunks])
    a_cuts, b_cuts = (np.concatenate([[0], np.searchsorted(e, cuts, side="right")]) for e in ends)
    groups = np.concatenate([[0], a_groups[a_cuts[1:] - 1] + 1])
    link_cuts = links.starts[a_cuts]
    a_text, b_text = (list(map(str, i.tolist())) for i in ids)
    n_groups = int(groups[-1])
    a_at, b_at = (np.searchsorted(g, np.arange(n_groups + 1)).tolist() for g in (a_groups, b_groups))
    texts = [",".join(a_text[i:j]) + "|" + ",".join(b_text[k:m])
             for i, j, k, m in zip(a_at, a_at[1:], b_at, b_at[1:])]
    return [Aligned(int(a_cuts[i + 1] - a_cuts[i]), int(b_cuts[i + 1] - b_cuts[i]), int(groups[i + 1] - groups[i]),
                    ";".join(texts[groups[i]:groups[i + 1]]), pairs[link_cuts[i]:link_cuts[i + 1]])
            for i in range(len(chunks))]


def chunks_of(text: str) -> list[str]:
    """Cut a text, with a space put in front, at its spaces, where both kinds of vocabulary start a new token.

    A text with longer gaps or white space around a space stays whole.
    """
    words = text.split(" ")
    if all(words) and not any(map(str.isspace, [w[0] for w in words])):
        return words
    return [text]


def stands_alone(chunk: str) -> bool:
    """Whether white space at an end of the chunk could form a token with that of a neighbour."""
    return not chunk or chunk[0].isspace() or chunk[-1] == " "


class Block:
    """Documents by word and words by pair, of a bounded number of documents."""

    def __init__(self, a: Tokenizer, b: Tokenizer):
        self.a, self.b = a, b
        self.number: dict[str, int] = {}
        self.aligned: list[Aligned | None] = []
        self.odd: set[int] = set()
        self.documents: list[np.ndarray] = []
        self.characters = 0

    def add(self, texts: list[str]) -> list[np.ndarray]:
        """The numbers of each text's words; none for a text that a tokenizer does not give back unchanged."""
        cut = [chunks_of(t) if t else [] for t in texts]
        new = [w for w in dict.fromkeys(chain.from_iterable(cut)) if w not in self.number]
        new.sort(key=stands_alone)
        joined = len(new) - sum(map(stands_alone, new))
        self.number.update(zip(new, range(len(self.number), len(self.number) + len(new))))
        for at in range(0, joined, WORDS_AT_ONCE):
            self.aligned += align_chunks(self.a, self.b, [" " + w for w in new[at:min(at + WORDS_AT_ONCE, joined)]])
        for word in new[joined:]:
            self.aligned += align_chunks(self.a, self.b, [" " + word])
        found = [np.fromiter(map(self.number.__getitem__, words), np.int32, len(words)) for words in cut]
        self.odd |= {i for i in range(len(self.aligned) - len(new), len(self.aligned)) if self.aligned[i] is None}
        if self.odd:
            found = [f if self.odd.isdisjoint(f.tolist()) else f[:0] for f in found]
        self.documents += found
        self.characters += sum(map(len, texts))
        return found

    def is_full(self) -> bool:
        return self.characters > BLOCK_CHARACTERS or len(self.number) > BLOCK_VOCABULARY

    def links(self) -> tuple[Csr, np.ndarray, np.ndarray]:
        """Words by pair, the pairs, and in how many documents of the block each is linked."""
        by_word = [found.pairs if found else NO_PAIRS for found in self.aligned]
        pairs, places = np.unique(np.concatenate([NO_PAIRS, *by_word]), return_inverse=True)
        words = Csr(_starts([len(p) for p in by_word]), places.astype(np.int64))
        documents = np.zeros(len(pairs), np.int64)
        for at in range(0, len(self.documents), DOCUMENTS_AT_ONCE):
            some = self.documents[at:at + DOCUMENTS_AT_ONCE]
            linked = Csr(_starts([len(d) for d in some]), np.concatenate(some)).times(words)
            documents += np.bincount(linked.columns, minlength=len(pairs))
        return words, pairs, documents


def align_tokens(docs: DataFrame, byte_level_file: str, piece_file: str, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """Encode every text with both tokenizers and align them.

    One row per document: doc_id, n_a, n_b, n_groups, n_links and ``groups``, as ids in the form ``a1,a2|b1;a3|b2,b3``.
    The columns that remain, and rows without groups, are what :func:`with_link_counts` needs. A null or empty text,
    and one that a tokenizer does not give back byte for byte, has no tokens. Null and repeated ids stay separate rows.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a = b = block = None
        first = TaskContext.get().partitionId() << 24
        for batch in batches:
            for at in range(0, batch.num_rows, DOCUMENTS_AT_ONCE):
                if a is None:
                    a, b = byte_level_tokenizer(byte_level_file), piece_tokenizer(piece_file)
                block = block or Block(a, b)
                rows = batch.slice(at, DOCUMENTS_AT_ONCE)
                words = block.add([t or "" for t in rows["text"].to_pylist()])
                found = [[block.aligned[w] for w in d.tolist()] for d in words]
                yield _rows(len(rows), block=[first] * len(rows), doc_id=rows["doc_id"],
                            n_a=[sum(w.n_a for w in d) for d in found], n_b=[sum(w.n_b for w in d) for d in found],
                            n_groups=[sum(w.n_groups for w in d) for d in found],
                            n_links=[sum(len(w.pairs) for w in d) for d in found],
                            groups=[";".join([w.text for w in d]) for d in found], words=[d.tobytes() for d in words])
                if block.is_full():
                    yield from _closing_rows(block, first)
                    block, first = None, first + 1
        if block:
            yield from _closing_rows(block, first)

    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    return rows.mapInArrow(align, from_arrow_schema(ALIGNED))


def _rows(count: int, **columns: object) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([
        pa.nulls(count, f.type) if f.name not in columns else
        columns[f.name] if isinstance(columns[f.name], pa.Array) else pa.array(columns[f.name], f.type)
        for f in ALIGNED], schema=ALIGNED)


def _closing_rows(block: Block, number: int) -> Iterator[pa.RecordBatch]:
    """What is known once a block is complete: its words by pair, and its pairs."""
    words, pairs, documents = block.links()
    yield _rows(1, block=[number], word_starts=[words.starts.astype(np.int32).tobytes()],
                word_pairs=[words.columns.astype(np.int32).tobytes()])
    for at in range(0, len(pairs), PAIRS_A_ROW):
        some = slice(at, at + PAIRS_A_ROW)
        yield _rows(1, block=[number], first_pair=[at], pairs=[pairs[some]], pair_documents=[documents[some]])


def with_link_counts(aligned: DataFrame) -> DataFrame:
    """Add to each document of :func:`align_tokens` how common its links are in the whole corpus.

    The count of a pair of ids is the number of documents that link them. ``count_sum`` adds up the counts of all links,
    ``n_best`` counts the links whose pair is the most common one of its id of A. Columns added to ``aligned`` are kept;
    ``groups`` may be dropped before, so that it is not stored.
    """
    aligned = stored(aligned, "aligned")
    pairs = aligned.where(F.col("pairs").isNotNull()).select(
        "block", "first_pair", F.posexplode(F.arrays_zip("pairs", "pair_documents"))).select(
        "block", (F.col("first_pair") + F.col("pos")).cast("int").alias("place"), "col.pairs", "col.pair_documents")
    a = F.shiftright("pairs", 32).cast("int").alias("a")
    counts = pairs.groupBy("pairs").agg(F.sum("pair_documents").alias("count"))
    # One row per id of the vocabulary at most.
    best = F.broadcast(counts.groupBy(a).agg(F.max("count").alias("best")))
    counted = pairs.withColumn("count", F.sum("pair_documents").over(Window.partitionBy("pairs"))) \
        .withColumn("a", a).join(best, "a").select(
            F.col("block").alias("of_block"), "place", "count", (F.col("count") == F.col("best")).alias("is_best"))
    kept = [f for f in aligned.schema.fields if f.name not in INNER_COLUMNS]
    result = T.StructType([*kept, T.StructField("n_best", T.LongType()), T.StructField("count_sum", T.LongType())])

    def add_up(documents: pa.Table, counts: pa.Table) -> pa.Table:
        is_word_row = pc.is_valid(documents["word_starts"])
        of_words = documents.filter(is_word_row)
        starts, columns = (np.frombuffer(of_words[c][0].as_py(), np.int32) for c in ("word_starts", "word_pairs"))
        documents = documents.filter(pc.invert(is_word_row))
        words = [np.frombuffer(w, np.int32) for w in documents["words"].to_pylist()]
        ends, every = _starts([len(w) for w in words]), np.concatenate([np.empty(0, np.int32), *words])
        out = documents.select([f.name for f in kept])
        for name, column in (("n_best", "is_best"), ("count_sum", "count")):
            value = np.zeros(len(counts), np.int64)
            value[counts["place"].to_numpy()] = counts[column].to_numpy()
            of_word = np.diff(_running(value[columns])[starts])
            out = out.append_column(name, pa.array(np.diff(_running(of_word[every])[ends])))
        return out

    return aligned.where(F.col("pairs").isNull()).groupBy("block").cogroup(counted.groupBy("of_block")).applyInArrow(
        add_up, result)


def _starts(sizes: list[int]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(np.array(sizes, np.int64))])


def _running(values: np.ndarray) -> np.ndarray:
    """Sums of the first 0, 1, 2, ... values."""
    return np.concatenate([[0], np.cumsum(values)])
