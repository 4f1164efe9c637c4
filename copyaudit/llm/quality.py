"""Quality classification by co-training.

Two classifiers look at a document from different sides: one reads its words,
the other its page metadata, that is source, language, length and layout. Each
labels the unlabelled documents it is surest of for the other one, over some
rounds. Labelled documents that neither has seen then calibrate and combine
both, and the combination scores every document.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_SLOTS, NAME_SLOTS = 1 << 20, 64
#: A word counts if it stands in so many of the learnt texts, and so many standard deviations off its expected share.
WORD_TEXTS, CLEAR = 5, 3.0
_EDGES = re.compile(rb"[!-/:-@[-`{-~]+")
#: Kind of each byte: 0 letters and others, 1 capitals, 2 digits, 3 symbols, 4 white space, 5 line ends.
_KIND = np.zeros(256, np.uint8)
for _bytes, _kind in ((range(65, 91), 1), (range(48, 58), 2), (b"!\"#$%&'()*+-/:;<=>?@[\\]^_`{|}~", 3), (b" \t\r\x0b\x0c", 4),
                      (b"\n", 5)):
    _KIND[list(_bytes)] = _kind


def word_slots(text: str | None) -> np.ndarray:
    """The slots of a text's distinct words, in any letter case and without punctuation, and of its punctuation marks."""
    raw = (text or "").encode("utf-8", "replace")
    words = set(_EDGES.sub(b" ", raw.lower()).split())
    marks = set(_EDGES.findall(raw))
    return np.unique(np.array([zlib.crc32(w) % WORD_SLOTS for w in words | marks], dtype=np.int64))


def page_measures(text: str | None, names: tuple[str | None, ...]) -> np.ndarray:
    """Length and layout as numbers near one, then one slot for each of ``names`` (source, language)."""
    raw = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    kinds = np.bincount(_KIND[raw], minlength=6) / max(1, len(raw))
    words = (text or "").split()
    measures = np.zeros(10 + NAME_SLOTS)
    measures[:10] = [1.0, np.log1p(len(raw)) / 10, *(np.sqrt(kinds[1:4]) * 2), kinds[4] * 3, np.sqrt(kinds[5]) * 5,
                     len(set(words)) / max(1, len(words)), np.log1p(len(words)) / 8,
                     min(3.0, len(raw) / max(1, len(words)) / 8)]
    for at, name in enumerate(names):
        measures[10 + zlib.crc32(f"{at}={name}".encode("utf-8", "replace")) % NAME_SLOTS] = 0.3
    return measures


@dataclass
class Examples:
    """Documents as both classifiers see them, with their labels where known."""

    slots: list[np.ndarray]
    pages: np.ndarray
    good: np.ndarray
    toxic: np.ndarray

    def pick(self, rows: np.ndarray) -> Examples:
        return Examples([self.slots[r] for r in rows], self.pages[rows], self.good[rows], self.toxic[rows])


def _squash(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def _descend(weights: np.ndarray, gradient, steps: int, rate: float) -> np.ndarray:
    """Gradient steps whose length adapts to each weight."""
    weights, seen = weights.copy(), np.full_like(weights, 1e-8)
    for _ in range(steps):
        slope = gradient(weights)
        seen += slope ** 2
        weights -= rate * slope / np.sqrt(seen)
    return weights


def fit_words(slots: list[np.ndarray], label: np.ndarray, steps: int = 200) -> np.ndarray:
    """Logistic regression on the words that stand clearly more, or less, often in texts with the label.

    The result has a weight per slot, then the constant.
    """
    row = np.repeat(np.arange(len(slots)), [len(s) for s in slots])
    column = np.concatenate(slots)
    texts, share = np.bincount(column, minlength=WORD_SLOTS), np.clip(label.mean(), 1e-6, 1 - 1e-6)
    surplus = np.bincount(column, label[row], WORD_SLOTS) - texts * share
    telling = np.nonzero((texts >= WORD_TEXTS) & (np.abs(surplus) > CLEAR * np.sqrt(texts * share * (1 - share))))[0]
    place = np.full(WORD_SLOTS, -1)
    place[telling] = np.arange(len(telling))
    used = place[column] >= 0
    row, column = row[used], place[column[used]]

    def gradient(weights: np.ndarray) -> np.ndarray:
        off = _squash(np.bincount(row, weights[column], len(slots)) + weights[-1]) - label
        slope = np.bincount(column, off[row], len(weights)) / len(slots)
        slope[-1] = off.mean()
        return slope + 1e-5 * weights

    weights = _descend(np.zeros(len(telling) + 1), gradient, steps, 0.3)
    every = np.zeros(WORD_SLOTS + 1, np.float32)
    every[telling], every[-1] = weights[:-1], weights[-1]
    return every


def fit_pages(pages: np.ndarray, good: np.ndarray, start: np.ndarray, steps: int = 150) -> np.ndarray:
    """Logistic regression on dense measures."""
    return _descend(start, lambda w: pages.T @ (_squash(pages @ w) - good) / len(good) + 1e-5 * w, steps, 0.5)


@dataclass(frozen=True)
class QualityModel:
    """Weights of both classifiers, of their combination (words, pages, constant), and of words for toxicity."""

    words: np.ndarray
    pages: np.ndarray
    both: np.ndarray
    toxic: np.ndarray

    def margins(self, slots: list[np.ndarray], pages: np.ndarray) -> np.ndarray:
        """Log odds of good quality by words and by pages."""
        by_words = [self.words[s].sum() + self.words[-1] for s in slots]
        return np.clip(np.column_stack([by_words, pages @ self.pages]), -10, 10)

    def scores(self, slots: list[np.ndarray], pages: np.ndarray) -> np.ndarray:
        """Probabilities: good and not toxic, good by words, good by pages, toxic."""
        margins = self.margins(slots, pages)
        toxic = _squash(np.array([self.toxic[s].sum() + self.toxic[-1] for s in slots]))
        good = _squash(margins @ self.both[:2] + self.both[2])
        return np.column_stack([good * (1 - toxic), _squash(margins), toxic])


def co_train(labelled: Examples, unlabelled: Examples, rounds: int = 3, exchanged: float = 0.1) -> QualityModel:
    """Train both classifiers on quality. In each round either one labels its surest ``exchanged`` share of the
    unlabelled documents, in the proportion of the labels, for the other. Toxicity shows in words alone and is
    learnt from labels only."""
    check = np.arange(len(labelled.good)) % 4 == 0
    seen, held = labelled.pick(np.nonzero(~check)[0]), labelled.pick(np.nonzero(check)[0])
    words, pages = fit_words(seen.slots, seen.good), fit_pages(seen.pages, seen.good, np.zeros(seen.pages.shape[1]))
    model = QualityModel(words, pages, np.array([0.5, 0.5, 0.0]), fit_words(labelled.slots, labelled.toxic))
    given: list[dict[int, float]] = [{}, {}]  # pseudo-labels for the classifier of words, and of pages
    for _ in range(rounds if len(unlabelled.slots) else 0):
        margins = model.margins(unlabelled.slots, unlabelled.pages)
        for teacher, pupil in ((0, 1), (1, 0)):
            order = [int(r) for r in np.argsort(margins[:, teacher], kind="stable") if int(r) not in given[pupil]]
            count = int(exchanged * len(unlabelled.slots))
            bad = round(count * (1 - seen.good.mean()))
            given[pupil] |= {r: 0.0 for r in order[:bad] if margins[r, teacher] < -2} \
                | {r: 1.0 for r in order[::-1][:count - bad] if margins[r, teacher] > 2}
        by_words, by_pages = (np.array(list(g), dtype=np.int64) for g in given)
        words = fit_words(seen.slots + [unlabelled.slots[r] for r in by_words],
                          np.concatenate([seen.good, list(given[0].values())]))
        pages = fit_pages(np.vstack([seen.pages, unlabelled.pages[by_pages]]),
                          np.concatenate([seen.good, list(given[1].values())]), model.pages, 100)
        model = replace(model, words=words, pages=pages)
    margins = np.column_stack([model.margins(held.slots, held.pages), np.ones(len(held.good))])
    return replace(model, both=fit_pages(margins, held.good, model.both, 300))


def _examples(rows: DataFrame) -> Examples:
    """Turn a bounded table (id, text, source, lang, good, toxic) into examples, on the executors."""

    def see(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({
                "id": batch["id"], "good": batch["good"], "toxic": batch["toxic"],
                "slots": [word_slots(t) for t in batch["text"]],
                "pages": [page_measures(t, (s, g)) for t, s, g in zip(batch["text"], batch["source"], batch["lang"])]})

    seen = rows.mapInPandas(see, "id long, good double, toxic double, slots array<int>, pages array<double>").toPandas()
    seen = seen.sort_values(["id", "good"], kind="stable")
    return Examples([np.asarray(s, dtype=np.int64) for s in seen["slots"]],
                    np.stack(seen["pages"]) if len(seen) else np.empty((0, 10 + NAME_SLOTS)), seen["good"].to_numpy(float),
                    seen["toxic"].to_numpy(float))


def learn_quality(docs: DataFrame, labels: DataFrame, labelled: int = 8000, unlabelled: int = 4000) -> QualityModel | None:
    """Learn from documents (doc_id, text, source, lang) and labels (doc_id, quality, toxic).

    A label with a null teaches nothing. Repeated rows teach as often as they
    stand there, and other columns are not read, whatever their names.
    ``labelled`` and ``unlabelled`` bound the documents learnt from, picked by
    a hash of the id. None if the labels do not show both good and bad.
    """
    shuffled = F.xxhash64("doc_id")
    marked = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL AND toxic IS NOT NULL").select(
        "doc_id", (F.col("quality") == 1).cast("double").alias("good"), (F.col("toxic") == 1).cast("double").alias("toxic"))
    others = docs.select("doc_id").where("doc_id IS NOT NULL").join(marked, "doc_id", "left_anti") \
        .select("doc_id", F.lit(None).cast("double").alias("good"), F.lit(None).cast("double").alias("toxic"))
    few = marked.orderBy(shuffled, "doc_id").limit(labelled).unionByName(
        others.orderBy(shuffled, "doc_id").limit(unlabelled))
    seen = _examples(docs.select("doc_id", "text", "source", "lang").join(F.broadcast(few), "doc_id").select(
        F.col("doc_id").alias("id"), "text", "source", "lang", "good", "toxic"))
    has_label = ~np.isnan(seen.good)
    known = seen.pick(np.nonzero(has_label)[0])
    if len(known.good) < 8 or known.good.min() == known.good.max():
        return None
    return co_train(known, seen.pick(np.nonzero(~has_label)[0]))


def predict_quality(model: QualityModel | None, text: Column, source: Column, lang: Column,
                    threshold: float = 0.5) -> Column:
    """A struct (score, word_score, page_score, toxic_score, keep) for each document.

    ``score`` is the probability of a good document that is not toxic, and
    ``keep`` says whether it reaches ``threshold``. A text without a word scores 0. Without a model every
    other document scores 1. Null names count as a name of their own.
    """

    @F.pandas_udf("score double, word_score double, page_score double, toxic_score double, keep boolean")
    def predict(texts: pd.Series, sources: pd.Series, langs: pd.Series) -> pd.DataFrame:
        scores = np.tile([1.0, 1.0, 1.0, 0.0], (len(texts), 1))
        if model is not None and len(texts):
            scores = model.scores([word_slots(t) for t in texts],
                                  np.stack([page_measures(t, (s, g)) for t, s, g in zip(texts, sources, langs)]))
        scores[[not (t and t.strip()) for t in texts]] = 0.0
        return pd.DataFrame({"score": scores[:, 0], "word_score": scores[:, 1], "page_score": scores[:, 2],
                             "toxic_score": scores[:, 3], "keep": scores[:, 0] >= threshold})

    return predict(text, source, lang)
