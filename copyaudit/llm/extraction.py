"""The main text of web pages, by a linear-chain conditional random field over their text blocks.

Every block is article or not. What speaks for either are its enclosing elements, how they are named, and the look of
its text; the chain adds that neighbouring blocks tend to belong together. Weights are learnt from pages whose article
is known, and the most likely labelling of a page is found by Viterbi's algorithm.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from copyaudit.llm.page_blocks import Element, TextBlock, text_blocks

PAGES_AT_ONCE = 500


@lru_cache(maxsize=20_000)
def _path_features(path: tuple[Element, ...]) -> tuple[str, ...]:
    """Names and tags of enclosing elements, the nearest ones also by their distance."""
    near = [f"{i}:{e.tag}" for i, e in enumerate(reversed(path[-3:]))] + [f"{i}:.{w}" for i, e in enumerate(
        reversed(path[-2:])) for w in e.words]
    return tuple(dict.fromkeys([e.tag for e in path] + [f".{w}" for e in path for w in e.words] + near + [f"depth {min(len(path), 8)}"]))


def _text_features(block: TextBlock) -> tuple[str, ...]:
    text = block.text
    return (f"length {len(text).bit_length()}", f"links {4 * block.linked // len(text)}", f"ends {text[-1] in '.!?:;\"”»…'}",
            f"commas {min(text.count(','), 3)}", f"starts {'upper' if text[0].isupper() else 'word' if text[0].isalnum() else 'mark'}",
            f"copyright {'©' in text[:40]}")


@dataclass
class Extractor:
    """Weights in favour of article text by feature, and of neighbouring labels (0: other, 1: article)."""

    weights: dict[str, float] = field(default_factory=dict)
    steps: tuple[tuple[float, float], tuple[float, float]] = ((0.0, 0.0), (0.0, 0.0))

    def score(self, block: TextBlock) -> float:
        return sum(self.weights.get(f, 0.0) for f in (*_path_features(block.path), *_text_features(block)))

    def is_article(self, blocks: list[TextBlock]) -> list[bool]:
        """The most likely labels of a page's blocks."""
        (stay, start), (end, go_on) = self.steps
        other = article = 0.0
        came_from: list[tuple[bool, bool]] = []
        for i, block in enumerate(blocks):
            score = self.score(block)
            if i:
                came_from.append((article + end > other + stay, article + go_on > other + start))
                other, article = max(other + stay, article + end), max(other + start, article + go_on)
            article += score
        labels = [article > other]
        for back in reversed(came_from):
            labels.append(back[labels[-1]])
        return labels[::-1] if blocks else []

    def main_text(self, html: str | None) -> str:
        """The article's blocks in page order, one line each; empty where there is none."""
        blocks = text_blocks(html)
        return "\n".join(b.text for b, keep in zip(blocks, self.is_article(blocks)) if keep)


def block_labels(blocks: list[TextBlock], text: str) -> list[bool]:
    """Which blocks are the lines of a page's known ``text``, in order."""
    lines, at, labels = text.split("\n"), 0, []
    for block in blocks:
        labels.append(at < len(lines) and block.text == lines[at])
        at += labels[-1]
    return labels


def learn_extractor(pages: Iterable[tuple[str, str]], rounds: int = 80, prior: float = 0.3) -> Extractor:
    """Fit the weights to pages given as HTML and known main text, by the gradient of their likelihood.

    ``prior`` holds weights near zero, so that rare names count for little. Without any page with text, every block is
    as likely as not and nothing is extracted.
    """
    read = [(blocks, block_labels(blocks, text)) for html, text in pages if (blocks := text_blocks(html))]
    if not read:
        return Extractor()
    sizes = np.array([len(blocks) for blocks, _ in read])
    number: dict[str, int] = {}
    features = [[number.setdefault(f, len(number)) for f in (*_path_features(b.path), *_text_features(b))]
                for blocks, _ in read for b in blocks]
    place = np.flatnonzero(np.arange(sizes.max()) < sizes[:, None])  # of each block among pages of equal length
    shape = (int(sizes.max()), len(read))
    block_of = np.repeat(np.arange(len(features)), [len(f) for f in features])
    feature = np.concatenate(features)
    known = np.concatenate([labels for _, labels in read]).astype(float)
    inside, label, score = np.zeros(shape, bool), np.zeros(shape, int), np.zeros(shape)
    inside.T.flat[place] = True
    label.T.flat[place] = known
    both = inside[1:]
    seen_steps = np.bincount((2 * label[:-1] + label[1:])[both], minlength=4)
    weights = np.zeros(len(number) + 4)
    speed = np.zeros_like(weights)
    for _ in range(rounds):
        score.T.flat[place] = np.bincount(block_of, weights[feature], len(features))
        (stay, start), (end, go_on) = weights[-4:].reshape(2, 2)
        # By place and page: log weights of all labellings up to a block and after it, which is other text or article.
        other, article = np.zeros(shape), score.copy()
        other_after, article_after = np.zeros(shape), np.zeros(shape)
        for t in range(1, len(score)):
            other[t] = np.logaddexp(other[t - 1] + stay, article[t - 1] + end)
            article[t] += np.logaddexp(other[t - 1] + start, article[t - 1] + go_on)
        for t in range(len(score) - 2, -1, -1):
            next_article = score[t + 1] + article_after[t + 1]
            other_after[t] = inside[t + 1] * np.logaddexp(stay + other_after[t + 1], start + next_article)
            article_after[t] = inside[t + 1] * np.logaddexp(end + other_after[t + 1], go_on + next_article)
        total = np.logaddexp(other + other_after, article + article_after)
        likely = np.exp(article + article_after - total).T.flat[place]
        steps = [np.exp(before[:-1] + step + after[1:] - total[1:])[both].sum() for before, step, after in (
            (other, stay, other_after), (other, start, score + article_after),
            (article, end, other_after), (article, go_on, score + article_after))]
        gradient = np.concatenate([np.bincount(feature, (known - likely)[block_of], len(number)),
                                   seen_steps - steps]) - prior * weights
        speed += gradient ** 2
        weights += gradient / np.sqrt(speed + 1e-9)
    learnt = weights.tolist()
    return Extractor(dict(zip(number, learnt)), ((learnt[-4], learnt[-3]), (learnt[-2], learnt[-1])))


def extract_main_text(pages: DataFrame, extractor: Extractor, id_column: str = "page_id", url_column: str = "url",
                      html_column: str = "html") -> DataFrame:
    """One row per page: page_id, url, text and n_chars, the text's code points.

    White space within a block becomes one space and blocks are joined by line ends. A null or empty page has an empty
    text. Null and repeated ids and repeated pages stay separate rows; other columns are not read.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, PAGES_AT_ONCE):
                rows = batch.slice(at, PAGES_AT_ONCE)
                texts = [extractor.main_text(html) for html in rows["html"].to_pylist()]
                yield pa.RecordBatch.from_arrays([rows["page_id"], rows["url"], pa.array(texts, pa.string()),
                                                  pa.array(map(len, texts), pa.int64())],
                                                 names=["page_id", "url", "text", "n_chars"])

    rows = pages.select(F.col(id_column).cast("long").alias("page_id"), F.col(url_column).cast("string").alias("url"),
                        F.col(html_column).cast("string").alias("html"))
    return rows.mapInArrow(extract, "page_id long, url string, text string, n_chars long")
