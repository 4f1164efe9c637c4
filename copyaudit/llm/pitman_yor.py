"""Scoring texts with a hierarchical Pitman-Yor language model.

Every context is a restaurant in which each token is a customer, and every
table sends one customer on to the parent context:

* words after the word before them (one restaurant per learnt word),
* words without context, the parent of all those; its own parent gives every
  learnt word, and any unknown one, the same probability.

Gibbs sweeps seat the customers anew, level by level, given the other level.
Predictive probabilities are averaged over the last sweeps.

Neither the corpus nor the model passes through one place; the driver holds
only totals and the few hottest words. Texts are encoded in blocks. Word pairs
are dealt into parts by context, those of hot contexts by both words, and each
word has a home that keeps its count and seats it without context. Blocks,
parts and homes send each other packed arrays; answers keep the order of the
question. A pair seen once has one table whatever the sweep, so that only
repeated pairs are seated. Words go by a 48-bit hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from copyaudit.llm.stored import stored

#: Stands for the end of a document, and for what is before one; no word has white space in it.
END = b"\n"
BLOCK_CHARACTERS = 10_000_000
PART_TOKENS = 4_000_000
HASH_BYTES = 6
SWEEPS, KEPT = 4, 2
WORD_STRENGTH = 10.0
CONTEXT_STRENGTH, CONTEXT_DISCOUNT = 5.0, 0.5


def words_of(text: str | None) -> list[bytes]:
    """Lower-case (A-Z) words between ASCII white space, then the end."""
    return [*(text or "").encode("utf-8", "replace").lower().split(), END]


def _uniform(keys: np.ndarray, salt: int) -> np.ndarray:
    """A number from 0 to 1 for each key, the same in every run."""
    mixed = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(salt * 0xD1B54A32D192ED03 % (1 << 64))
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    return ((mixed ^ (mixed >> np.uint64(31))) >> np.uint64(11)) / float(1 << 53)


def seat(customers: np.ndarray, pull: np.ndarray, discount: float, keys: np.ndarray, salt: int) -> np.ndarray:
    """Seat the customers of each dish in turn and return its number of tables.

    ``pull`` is the weight of a new table: (strength + discount * tables of the
    restaurant) * the parent's probability of the dish. Where many sit already,
    up to a twentieth of their number are seated at once.
    """
    tables = np.minimum(customers, 1).astype(float)
    seated, left, step = tables.copy(), np.nonzero(customers > 1)[0], 0
    while len(left):
        present = seated[left] - discount * tables[left] + pull[left]
        group = np.clip(np.floor(present / 20), 1, customers[left] - seated[left])
        tables[left] += np.minimum(group, np.floor(group * pull[left] / present + _uniform(keys[left], salt * 7919 + step)))
        seated[left] += group
        left, step = left[seated[left] < customers[left]], step + 1
    return tables


@dataclass(frozen=True)
class WordRestaurant:
    """Words without context. Its customers are the tables of the context restaurants, ``total`` in all. ``kinds``
    counts the learnt words, ``tables`` those of the sweep before and ``opened`` those of this one."""

    total: float
    tables: float
    opened: float
    discount: float
    kinds: int
    salt: int

    def _pull(self, tables: float) -> float:
        return (WORD_STRENGTH + self.discount * tables) / (self.kinds + 1)

    def seat(self, words: np.ndarray, customers: np.ndarray) -> np.ndarray:
        """Tables of each word."""
        return seat(customers, np.full(len(words), self._pull(self.tables)), self.discount, words, self.salt)

    def chance(self, customers: np.ndarray, tables: np.ndarray) -> np.ndarray:
        """Probability of each word."""
        return (customers - self.discount * tables + self._pull(self.opened)) / (WORD_STRENGTH + self.total)


def hash_of(word: bytes) -> int:
    """The number by which a word goes, of ``HASH_BYTES`` bytes."""
    return xxhash.xxh64_intdigest(word) >> 64 - 8 * HASH_BYTES


def _pack(values: np.ndarray) -> bytes:
    """An array as compressed bytes. Unsigned 64-bit numbers are hashes of words, whose upper bytes are empty."""
    values = np.ascontiguousarray(values)
    if values.dtype == np.uint64:
        values = np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES])
    return zstandard.compress(values.tobytes(), 1)


def _unpack(packed: bytes, kind: type) -> np.ndarray:
    raw = zstandard.decompress(packed)
    if kind is not np.uint64:
        return np.frombuffer(raw, kind)
    wide = np.zeros((len(raw) // HASH_BYTES, 8), np.uint8)
    wide[:, :HASH_BYTES] = np.frombuffer(raw, np.uint8).reshape(-1, HASH_BYTES)
    return wide.view(np.uint64).ravel()


def _join(packed: pd.Series, kind: type) -> np.ndarray:
    return np.concatenate([np.empty(0, kind), *(_unpack(p, kind) for p in packed)])


def _split(place: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """The numbers in ``place``, ascending, each with the rows where it stands."""
    order = np.argsort(place, kind="stable")
    cuts = np.nonzero(np.diff(place[order]))[0] + 1
    return [(int(place[rows[0]]), rows) for rows in np.split(order, cuts) if len(rows)]


def _part_of(context: np.ndarray, word: np.ndarray, hot: np.ndarray, parts: int) -> np.ndarray:
    return (np.where(np.isin(context, hot), context + word, context) % np.uint64(parts)).astype(np.int64)


def _encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Turn texts into blocks of word numbers; a word's number is the rank of its hash within the block."""
    first, made = TaskContext.get().partitionId() << 32, 0
    ids, learns, sizes, codes, number, held = [], [], [], [], {}, 0

    def block() -> pd.DataFrame:
        words = np.array([hash_of(w) for w in number], np.uint64)
        order = np.argsort(words)
        rank = np.empty(len(order), np.int32)
        rank[order] = np.arange(len(order))
        at = rank[np.concatenate(codes)]
        learnt = np.repeat(np.array(learns, bool), sizes)
        return pd.DataFrame({"block": [first + made], "ids": [ids], "learns": [learns], "sizes": [sizes], "codes": [_pack(at)],
                             "words": [_pack(words[order])], "tokens": [len(at)], "learnt": [int(learnt.sum())]})

    for batch in batches:
        for doc_id, text, learn in zip(batch["doc_id"], batch["text"], batch["learn"]):
            words = words_of(text)
            codes.append(np.array([number.setdefault(w, len(number)) for w in words], np.int32))
            ids.append(doc_id)
            learns.append(bool(learn))
            sizes.append(len(words))
            held += len(text) + 1
            if held >= BLOCK_CHARACTERS:
                yield block()
                ids, learns, sizes, codes, number, held, made = [], [], [], [], {}, 0, made + 1
    if ids:
        yield block()


ENCODED = ("block long, ids array<string>, learns array<boolean>, sizes array<int>, codes binary, words binary, "
           "tokens long, learnt long")


class _Block:
    """An encoded block: its words, its distinct pairs in the order of their hashes, and the pair of each token."""

    def __init__(self, row):
        self.words, self.codes = _unpack(row.words, np.uint64), _unpack(row.codes, np.int32)
        self.learnt = np.repeat(np.array(row.learns, bool), row.sizes)
        before = np.concatenate([self.codes[-1:], self.codes[:-1]]).astype(np.int64)  # the last token is an end
        pairs, self.pair = np.unique(before * len(self.words) + self.codes, return_inverse=True)
        self.context, self.word = np.divmod(pairs, len(self.words))


def _merge_words(group: pd.DataFrame, hot_from: float) -> pd.DataFrame:
    """Add up the blocks' counts of a home's words, and keep where each block's words stand."""
    sent = [_unpack(w, np.uint64) for w in group["words"]]
    words, place = np.unique(np.concatenate(sent), return_inverse=True)
    n = np.bincount(place, _join(group["n"], np.int32)).astype(np.int64)
    return pd.DataFrame({"home": [group["home"].iloc[0]], "words": [_pack(words)], "n": [_pack(n)], "blocks": [list(group["block"])],
                         "sizes": [[len(w) for w in sent]], "place": [_pack(np.diff(place, prepend=0).astype(np.int32))],
                         "kinds": [int((n > 0).sum())], "once": [int((n == 1).sum())], "twice": [int((n == 2).sum())],
                         "hot": [words[n > hot_from].view(np.int64).tolist()]})


def _merge_pairs(group: pd.DataFrame) -> pd.DataFrame:
    """Add up the blocks' counts of a part's pairs; repeated pairs keep their words, which ``kinds`` holds once each."""
    context, word = _join(group["context"], np.uint64), _join(group["word"], np.uint64)
    order = np.lexsort((word, context))
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(context[order]) != 0) | (np.diff(word[order]) != 0)
    place = np.empty(len(order), np.int64)
    place[order] = np.cumsum(new) - 1
    n = np.bincount(place, _join(group["n"], np.int32)).astype(np.int64)
    many = order[new][n > 1]
    kinds, at = np.unique(np.concatenate([context[many], word[many]]), return_inverse=True)
    return pd.DataFrame({"part": [group["part"].iloc[0]], "n": [_pack(n)], "many": [_pack(n[n > 1])], "kinds": [_pack(kinds)],
                         "sides": [_pack(at.astype(np.int32))], "blocks": [list(group["block"])], "sizes": [list(group["size"])],
                         "place": [_pack(np.diff(place, prepend=0).astype(np.int32))]})


def _seat_pairs(part: pd.DataFrame, answers: pd.DataFrame | None, restaurant: WordRestaurant | None, parts: int) -> pd.DataFrame:
    """Seat a part's repeated pairs, at first with one table each; tell each home how many fewer tables than customers
    its words have, as contexts and as words. The row of home -1 keeps the tables."""
    row = part.iloc[0]
    many, kinds = _unpack(row.many, np.int64), _unpack(row.kinds, np.uint64)
    context, word = np.split(_unpack(row.sides, np.int32), 2)
    homes = _split((kinds % np.uint64(parts)).astype(np.int64))
    tables = np.ones(len(many))
    if restaurant:
        opened, chance, given = np.empty(len(kinds)), np.empty(len(kinds)), {a.home: a for a in answers.itertuples()}
        for home, rows in homes:
            opened[rows] = _unpack(given[home].opened, np.int64)
            chance[rows] = restaurant.chance(_unpack(given[home].customers, np.int64), _unpack(given[home].tables, np.int64))
        pull = (CONTEXT_STRENGTH + CONTEXT_DISCOUNT * opened[context]) * chance[word]
        tables = seat(many, pull, CONTEXT_DISCOUNT, kinds[context] * np.uint64(3) + kinds[word], restaurant.salt)
    fewer = many - tables
    as_context, as_word = (np.bincount(at, fewer, len(kinds)).astype(np.int64) for at in (context, word))
    rows = [(row.part, -1, _pack(tables.astype(np.int64)), None, None, None, float(fewer.sum()))]
    rows += [(row.part, home, None, _pack(kinds[at]), _pack(as_context[at]), _pack(as_word[at]), 0.0) for home, at in homes]
    return pd.DataFrame(rows, columns=["part", "home", "tables", "words", "as_context", "as_word", "fewer"])


def _seat_words(home: pd.DataFrame, sent: pd.DataFrame, restaurant: WordRestaurant) -> pd.DataFrame:
    """Seat a home's words and answer each part; ``opened`` are a word's tables as a context. The row of part -1 has all words."""
    row = home.iloc[0]
    words, n = _unpack(row.words, np.uint64), _unpack(row.n, np.int64)
    opened, customers, asked = n.copy(), n.copy(), []
    for message in sent.itertuples():
        at = np.searchsorted(words, _unpack(message.words, np.uint64))
        opened[at] -= _unpack(message.as_context, np.int64)
        customers[at] -= _unpack(message.as_word, np.int64)
        asked.append((message.part, at))
    tables = restaurant.seat(words, customers).astype(np.int64)
    rows = [(part, row.home, _pack(opened[at]), _pack(customers[at]), _pack(tables[at]), float(tables.sum()) if part < 0 else 0.0)
            for part, at in [(-1, slice(None)), *asked]]
    return pd.DataFrame(rows, columns=["part", "home", "opened", "customers", "tables", "all_tables"])


def _to_blocks(row, **values: np.ndarray) -> Iterator[dict]:
    """Deal values out to the blocks that asked, in the order of their questions."""
    place, start = np.cumsum(_unpack(row.place, np.int32), dtype=np.int64), 0
    for block, size in zip(row.blocks, row.sizes):
        yield {"block": block} | {k: _pack(v[place[start:start + size]]) for k, v in values.items()}
        start += size


def score_texts(docs: DataFrame, learn: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score all texts with a model of those where ``learn`` holds.

    Returns doc_id, held_out, n_tokens, n_known (tokens seen in learnt texts),
    train_tokens, base_score (a unigram model with 0.1 added to each count),
    score (log10 probability under the model) and perplexity. A null text is
    empty and has the end as its only token; a null ``learn`` counts as false.
    Rows with equal or null ids are scored one by one. If nothing is learnt,
    every word counts as the one unknown word.
    """
    rows = docs.select(F.col(id_column).cast("long").cast("string").alias("doc_id"),
                       F.coalesce(F.col(text_column), F.lit("")).alias("text"),
                       F.coalesce(learn, F.lit(False)).alias("learn"))
    encoded = stored(rows.mapInPandas(_encode, ENCODED), "encoded-texts")
    every, tokens = (int(t or 0) for t in encoded.agg(F.sum("tokens"), F.sum("learnt")).first())
    parts = every // PART_TOKENS + 1
    homes = stored(_count_words(encoded, parts, tokens / parts / 4), "word-homes")
    kinds, once, twice = (int(t or 0) for t in homes.agg(F.sum("kinds"), F.sum("once"), F.sum("twice")).first())
    hot = np.array([r[0] for r in homes.select(F.explode("hot")).collect()], np.int64).view(np.uint64)
    pairs = stored(_count_pairs(encoded, parts, hot), "word-pairs")
    answers = _sweep(homes, pairs, parts, tokens, kinds, once / (once + 2 * twice) if once and twice else 0.5)

    def score(group: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        row, given = group.iloc[0], {(a.own is None, a.sender): a for a in answers.itertuples()}
        block = _Block(row)
        words, own = block.words, np.empty(len(block.context))
        n, opened, chance = np.empty((3, len(words)))
        for part, at in _split(_part_of(words[block.context], words[block.word], hot, parts)):
            own[at] = _unpack(given[False, part].own, np.float64)
        for home, at in _split((words % np.uint64(parts)).astype(np.int64)):
            answer = given[True, home]
            n[at], opened[at] = _unpack(answer.n, np.int64), _unpack(answer.opened, np.float64)
            chance[at] = _unpack(answer.chance, np.float64)
        passed = (CONTEXT_STRENGTH + CONTEXT_DISCOUNT * opened)[block.context] * chance[block.word]
        likely = np.log10((own + passed) / (n[block.context] + CONTEXT_STRENGTH))
        base = np.log10((n + 0.1) / (tokens + 0.1 * (kinds + 1)))
        sizes = np.array(row.sizes)
        starts = np.cumsum(sizes) - sizes
        total = np.add.reduceat(likely[block.pair], starts)
        return pd.DataFrame({
            "doc_id": row.ids, "held_out": ~np.array(row.learns, bool), "n_tokens": sizes,
            "n_known": np.add.reduceat((n > 0).astype(np.int64)[block.codes], starts), "train_tokens": tokens,
            "base_score": np.add.reduceat(base[block.codes], starts), "score": total,
            "perplexity": 10 ** np.minimum(300.0, -total / sizes)})

    return encoded.groupBy("block").cogroup(answers.groupBy("block")).applyInPandas(score, SCORES) \
        .withColumn("doc_id", F.col("doc_id").cast("long"))


SCORES = ("doc_id string, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, "
          "score double, perplexity double")


def _count_words(encoded: DataFrame, parts: int, hot_from: float) -> DataFrame:
    """A row for each home: its words, how often they were learnt, and which of them are hot."""

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for row in (r for batch in batches for r in batch.itertuples()):
            words, learnt = _unpack(row.words, np.uint64), np.repeat(np.array(row.learns, bool), row.sizes)
            n = np.bincount(_unpack(row.codes, np.int32)[learnt], minlength=len(words)).astype(np.int32)
            yield pd.DataFrame([(home, row.block, _pack(words[at]), _pack(n[at])) for home, at in
                                _split((words % np.uint64(parts)).astype(np.int64))], columns=["home", "block", "words", "n"])

    return encoded.mapInPandas(send, "home long, block long, words binary, n binary").groupBy("home").applyInPandas(
        lambda group: _merge_words(group, hot_from),
        "home long, words binary, n binary, blocks array<long>, sizes array<long>, place binary, kinds long, once long, "
        "twice long, hot array<long>")


def _count_pairs(encoded: DataFrame, parts: int, hot: np.ndarray) -> DataFrame:
    """A row for each part: how often each of its pairs was learnt."""

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for row in (r for batch in batches for r in batch.itertuples()):
            block = _Block(row)
            n = np.bincount(block.pair[block.learnt], minlength=len(block.context)).astype(np.int32)
            context, word = block.words[block.context], block.words[block.word]
            yield pd.DataFrame([(part, row.block, len(at), _pack(context[at]), _pack(word[at]), _pack(n[at])) for part, at in
                                _split(_part_of(context, word, hot, parts))],
                               columns=["part", "block", "size", "context", "word", "n"])

    return encoded.mapInPandas(send, "part long, block long, size long, context binary, word binary, n binary") \
        .groupBy("part").applyInPandas(_merge_pairs, "part long, n binary, many binary, kinds binary, sides binary, "
                                                     "blocks array<long>, sizes array<long>, place binary")


def _sweep(homes: DataFrame, pairs: DataFrame, parts: int, tokens: int, kinds: int, discount: float) -> DataFrame:
    """Gibbs sweeps over both levels; what the last ones tell the blocks about their pairs and words."""
    repeated, words = pairs.select("part", "many", "kinds", "sides"), homes.select("home", "words", "n")
    tables, restaurant, answers, kept = float(kinds), None, None, []
    for sweep in range(SWEEPS + 1):
        schema = "part long, home long, tables binary, words binary, as_context binary, as_word binary, fewer double"
        if restaurant is None:
            seated = repeated.groupBy("part").applyInPandas(lambda part: _seat_pairs(part, None, None, parts), schema)
        else:
            seated = repeated.groupBy("part").cogroup(answers.where("part >= 0").groupBy("part")).applyInPandas(
                partial(_seat_pairs, restaurant=restaurant, parts=parts), schema)
        seated = stored(seated, "seated-pairs")
        total = tokens - (seated.agg(F.sum("fewer")).first()[0] or 0.0)
        restaurant = WordRestaurant(total, tables, tables, discount, kinds, sweep)
        answers = stored(words.groupBy("home").cogroup(seated.where("home >= 0").groupBy("home")).applyInPandas(
            partial(_seat_words, restaurant=restaurant),
            "part long, home long, opened binary, customers binary, tables binary, all_tables double"), "seated-words")
        tables = answers.agg(F.sum("all_tables")).first()[0] or 0.0
        restaurant = replace(restaurant, opened=tables)
        kept.append((seated.where("home < 0").select("part", "tables"), restaurant, answers.where("part < 0").select(
            "home", "opened", "customers", "tables", F.lit(sweep).alias("sweep"))))
    kept = kept[-KEPT:]
    restaurants = {r.salt: r for _, r, _ in kept}

    def tell_pairs(part: pd.DataFrame, states: pd.DataFrame) -> pd.DataFrame:
        row = part.iloc[0]
        n = _unpack(row.n, np.int64)
        own = np.where(n > 0, n - CONTEXT_DISCOUNT, 0)
        own[n > 1] = n[n > 1] - CONTEXT_DISCOUNT * np.mean([_unpack(t, np.int64) for t in states["tables"]], axis=0)
        return pd.DataFrame(_to_blocks(row, own=own)).assign(sender=row.part, n=None, opened=None, chance=None)[TOLD]

    def tell_words(home: pd.DataFrame, states: pd.DataFrame) -> pd.DataFrame:
        row = home.iloc[0]
        chance = np.mean([restaurants[s.sweep].chance(_unpack(s.customers, np.int64), _unpack(s.tables, np.int64))
                          for s in states.itertuples()], axis=0)
        opened = np.mean([_unpack(o, np.int64) for o in states["opened"]], axis=0)
        return pd.DataFrame(_to_blocks(row, n=_unpack(row.n, np.int64), opened=opened, chance=chance)).assign(
            sender=row.home, own=None)[TOLD]

    schema = "block long, sender long, own binary, n binary, opened binary, chance binary"
    states, word_states = (reduce(DataFrame.unionByName, frames) for frames in ([s for s, _, _ in kept], [w for _, _, w in kept]))
    return pairs.select("part", "n", "blocks", "sizes", "place").groupBy("part").cogroup(states.groupBy("part")) \
        .applyInPandas(tell_pairs, schema).unionByName(
            homes.select("home", "n", "blocks", "sizes", "place").groupBy("home").cogroup(word_states.groupBy("home"))
            .applyInPandas(tell_words, schema))


TOLD = ["block", "sender", "own", "n", "opened", "chance"]
