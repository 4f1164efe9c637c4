"""Encoding with a SentencePiece vocabulary, and decoding back.

A batch's new words are put into one text, whose suffixes are sorted. Binary
search then gives every vocabulary piece the range of suffixes that begin with
it, hence all places where it occurs. These occurrences are the edges of a
graph over character positions. Sorted by the position they lead to, they are
relaxed from left to right: a piece is the last one of the best encoding up to
its end exactly if it does not merge with the last piece before it.

A word longer than ``LONG`` characters is indexed and relaxed piecewise: an edge
needs to know only which piece ends where it starts.

This gives the encoding that merging pairs by score gives, which is how
vocabularies of the BPE kind are meant to be used.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
#: Characters of new words that are indexed together.
INDEXED = 60_000
LONG = 10_000
#: Bytes of text, beside one text of any size, whose words are looked up together.
TEXT_AT_ONCE = 200_000
#: Pairs of pieces of which it is remembered whether they merge.
PAIRS = 1 << 18


class PieceVocabulary:
    """The pieces of a SentencePiece model file and what is needed to encode and decode with them."""

    def __init__(self, model_file: str, cached_characters: int = 500_000):
        from sentencepiece import SentencePieceProcessor
        model = SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        self.unknown = model.unk_id()
        self.bytes = {int(model.id_to_piece(i)[3:5], 16): i for i in ids if model.is_byte(i)}
        plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        self.pieces = {model.id_to_piece(i): i for i in plain}
        self.text = {i: piece for piece, i in self.pieces.items()}
        by_score = sorted(plain, key=lambda i: (-model.get_score(i), i))
        self.rank = {self.text[i]: r for r, i in enumerate(by_score) if len(self.text[i]) > 1}
        if any(SPACE in piece.lstrip(SPACE) or "\n" in piece for piece in self.pieces):
            raise ValueError("the vocabulary has pieces that reach over several words")
        raw = {i: self.text[i].replace(SPACE, " ").encode() for i in plain} | {i: bytes([b]) for b, i in self.bytes.items()}
        self.raw = [raw.get(i, b"") for i in ids]
        # A piece that pairwise merging never builds cannot be part of an encoding.
        built = sorted(piece for piece in self.pieces if self.merged(piece) == [piece])
        self.width = max(map(len, built)) + 1
        self.sorted_pieces = np.array(built, dtype=f"<U{self.width}")
        self.after_pieces = np.array([p + "\U0010ffff" for p in built], dtype=f"<U{self.width}")
        self.sorted_ids = np.array([self.pieces[p] for p in built])
        self.lengths = np.array([len(p) for p in built])
        self.apart: dict[int, bool] = {}
        self.slot_key = np.full(1 << 20, -1, np.int64)
        self.slot_apart = np.zeros(1 << 20, bool)
        self.words: dict[str, bytes] = {}
        self.characters, self.cached_characters = 0, cached_characters

    def merged(self, text: str) -> list[str]:
        """Merge neighbours by score until none can be: the definition of the encoding, for short texts."""
        parts = list(text)
        while True:
            ranks = [self.rank.get(a + b, len(self.text)) for a, b in zip(parts, parts[1:])]
            best = min(ranks, default=len(self.text))
            if best == len(self.text):
                return parts
            at = ranks.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether each pair of neighbouring pieces is left as it is by merging."""
        if len(self.apart) > PAIRS:
            self.apart.clear()
            self.slot_key.fill(-1)
        keys = left * len(self.raw) + right
        slots = (keys * 0x9E3779B1 >> 7) & (len(self.slot_key) - 1)
        for key in np.unique(keys[self.slot_key[slots] != keys]).tolist():
            if key not in self.apart:
                a, b = (self.text[i] for i in divmod(key, len(self.raw)))
                self.apart[key] = self.merged(a + b) == [a, b]
            slot = (key * 0x9E3779B1 >> 7) & (len(self.slot_key) - 1)
            self.slot_key[slot], self.slot_apart[slot] = key, self.apart[key]
        answer = self.slot_apart[slots]
        for at in np.nonzero(self.slot_key[slots] != keys)[0].tolist():  # two keys of this call share a slot
            answer[at] = self.apart[int(keys[at])]
        return answer

    def occurrences(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, length and id of every piece wherever it occurs in the text, by its sorted suffixes."""
        padded = np.concatenate([points, np.zeros(self.width - 1, "<u4")])
        windows = np.lib.stride_tricks.sliding_window_view(padded, self.width)
        suffixes = np.ascontiguousarray(windows).view(f"<U{self.width}").ravel()
        order = np.argsort(suffixes, kind="stable")
        suffixes = suffixes[order]
        low = np.searchsorted(suffixes, self.sorted_pieces)
        counts = np.searchsorted(suffixes, self.after_pieces) - low
        which = np.repeat(np.arange(len(counts)), counts)
        starts = order[np.arange(len(which)) - np.repeat(np.cumsum(counts) - counts, counts) + low[which]]
        return starts, self.lengths[which], self.sorted_ids[which]

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of each word as raw 32-bit integers."""
        sizes = np.array([len(w) for w in words])
        points = np.frombuffer("\0".join(words).encode("utf-32-le", "surrogatepass"), dtype="<u4")
        begins = np.cumsum(sizes + 1) - sizes - 1
        word_of = np.repeat(np.arange(len(words)), sizes + 1)[:len(points)]
        starts, lengths, ids = self.occurrences(points)
        known = np.zeros(len(points), bool)
        known[starts[lengths == 1]] = True
        odd = np.nonzero(~known & (np.arange(len(points)) - begins[word_of] < sizes[word_of]))[0]
        starts, lengths = np.concatenate([starts, odd]), np.concatenate([lengths, np.ones(len(odd), np.int64)])
        ids = np.concatenate([ids, np.full(len(odd), self.unknown)])
        ends = starts + lengths - begins[word_of[starts]]
        order = np.argsort(ends, kind="stable")
        starts, lengths, ids = starts[order], lengths[order], ids[order]
        steps = np.searchsorted(ends[order], np.arange(1, sizes.max() + 2))
        # By position: the last piece of the encoding that ends there, and where that piece starts.
        last, origin = np.full(len(points) + 1, -1), np.zeros(len(points) + 1, np.int64)
        first = np.zeros(len(points) + 1, bool)
        first[begins] = True
        for a, b in zip(steps[:-1].tolist(), steps[1:].tolist()):
            start, piece = starts[a:b], ids[a:b]
            before = last[start]
            free = first[start] | (before == self.unknown) | (piece == self.unknown)
            check = np.nonzero(~free)[0]
            free[check] = self.stay_apart(before[check], piece[check])
            end = (start + lengths[a:b])[free]
            last[end], origin[end] = piece[free], start[free]
            # The position after a word is the separator's: the next word starts one further on.
        word, at = np.arange(len(words)), begins + sizes
        path = []
        while len(word):
            more = at > begins[word]
            word, at = word[more], at[more]
            path.append((word, last[at], origin[at]))
            at = origin[at]
        word, piece, start = (np.concatenate([p[i] for p in reversed(path)]) for i in range(3))
        order = np.argsort(word, kind="stable")
        piece, start = piece[order].astype("<i4"), start[order]
        cuts = np.searchsorted(word[order], np.arange(len(words) + 1)).tolist()
        raw, odd_words = piece.tobytes(), set(word_of[odd].tolist())
        return [self._with_bytes(piece[a:b], points[start[a:b]]) if i in odd_words else raw[4 * a:4 * b]
                for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]

    def encode_long(self, word: str) -> bytes:
        """Ids of one long word as raw 32-bit integers, with at most ``INDEXED`` of its characters indexed at a time."""
        points = np.frombuffer(word.encode("utf-32-le", "surrogatepass"), dtype="<u4")
        last = array("i", [-1]) * (len(points) + 1)
        apart, unknown, base = self.apart, self.unknown, len(self.raw)
        for begin in range(0, len(points), INDEXED):
            size = min(INDEXED, len(points) - begin)
            starts, lengths, ids = self.occurrences(points[begin:begin + size + self.width])
            inside = starts < size
            starts, lengths, ids = starts[inside], lengths[inside], ids[inside]
            odd = np.setdiff1d(np.arange(size), starts[lengths == 1])
            starts, lengths = np.concatenate([starts, odd]) + begin, np.concatenate([lengths, np.ones(len(odd), np.int64)])
            ids = np.concatenate([ids, np.full(len(odd), unknown)])
            order = np.argsort(starts + lengths, kind="stable")
            for at in range(0, len(order), INDEXED):
                some = order[at:at + INDEXED]
                for start, length, piece in zip(starts[some].tolist(), lengths[some].tolist(), ids[some].tolist()):
                    before = last[start]
                    if start and before != unknown and piece != unknown:
                        free = apart.get(before * base + piece)
                        if free is None:
                            a, b = self.text[before], self.text[piece]
                            free = apart[before * base + piece] = self.merged(a + b) == [a, b]
                        if not free:
                            continue
                    last[start + length] = piece
        path, begins, at = array("i"), array("q"), len(points)
        while at:
            path.append(last[at])
            at -= 1 if last[at] == unknown else len(self.text[last[at]])
            begins.append(at)
        pieces, starts = np.frombuffer(path, "i")[::-1].astype("<i4"), np.frombuffer(begins, "q")[::-1]
        return self._with_bytes(pieces, points[starts]) if (pieces == unknown).any() else pieces.tobytes()

    def _with_bytes(self, pieces: np.ndarray, points: np.ndarray) -> bytes:
        """Spell characters that no piece has by their UTF-8 bytes, where the vocabulary has pieces for bytes."""
        spelled: list[int] = []
        for piece, point in zip(pieces.tolist(), points.tolist()):
            spelled += [self.bytes.get(b, self.unknown) for b in chr(point).encode("utf-8", "replace")] \
                if piece == self.unknown and self.bytes else [piece]
        return np.array(spelled, "<i4").tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as raw 32-bit integers.

        Words are encoded once while they stay in a cache, which holds ``cached_characters`` or the words of one call.
        """
        split = [words_of(t) for t in texts]
        wanted = set().union(*split)
        new = wanted - self.words.keys()
        self.characters += sum(map(len, new))
        if self.characters > self.cached_characters:
            self.words.clear()
            new, self.characters = wanted, sum(map(len, wanted))
        long = {word for word in new if len(word) > LONG}
        self.words.update((word, self.encode_long(word)) for word in long)
        group, size = [], 0
        for word in sorted(new - long):
            group.append(word)
            size += len(word) + 1
            if size >= INDEXED:
                self.words.update(zip(group, self.encode_words(group)))
                group, size = [], 0
        if group:
            self.words.update(zip(group, self.encode_words(group)))
        encoded = [b"".join(map(self.words.__getitem__, words)) for words in split]
        for word in long:
            del self.words[word]
            self.characters -= len(word)
        return encoded

    def decode(self, ids: list[int]) -> str:
        """The text of the ids, without the space that encoding puts in front."""
        return b"".join(map(self.raw.__getitem__, ids)).decode("utf-8", "replace")[1:]


def words_of(text: str) -> list[str]:
    """Cut a text, with a space put in front, into words that no piece reaches over."""
    if not text:
        return []
    if "  " in text or SPACE in text or "\0" in text or text[0] == " ":
        return re.findall(f"\n|{SPACE}*[^{SPACE}\n]+|{SPACE}+", SPACE + text.replace(" ", SPACE))
    return [w for w in (SPACE + text).replace(" ", "\0" + SPACE).replace("\n", "\0\n\0").split("\0") if w]


def portions(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """First row and number of rows of each portion: one text and the next ones with less than ``TEXT_AT_ONCE`` bytes."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    cuts = [0, *(np.nonzero(np.diff(ends // TEXT_AT_ONCE))[0] + 1).tolist(), len(texts)]
    return ((a, b - a) for a, b in zip(cuts, cuts[1:]) if a < b)


def encode_pieces(docs: DataFrame, model_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: doc_id, n_tokens, token_ids and restored.

    ``restored`` says whether decoding the ids gives the text again; the one
    loss is that a text's own U+2581 becomes a space. A null or empty text has
    no ids. Null and repeated document ids are kept as they are. A word may be
    of any length; it takes a few bytes a character.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = None
        for batch in batches:
            vocabulary = vocabulary or PieceVocabulary(model_file)
            for at, count in portions(batch["text"]):
                rows = batch.slice(at, count)
                texts = [t or "" for t in rows["text"].to_pylist()]
                encoded = vocabulary.encode(texts)
                counts = np.array([len(e) // 4 for e in encoded], dtype=np.int64)
                restored = [vocabulary.decode(np.frombuffer(e, "<i4").tolist()) == t.replace(SPACE, " ")
                            for e, t in zip(encoded, texts)]
                offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
                ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(encoded), "<i4")))
                yield pa.RecordBatch.from_arrays([rows["doc_id"], pa.array(counts), ids, pa.array(restored)],
                                                 names=["doc_id", "n_tokens", "token_ids", "restored"])

    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(encode, "doc_id long, n_tokens long, token_ids array<int>, restored boolean")
