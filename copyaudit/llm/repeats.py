"""Repeated passages within a text: maximal runs of words that recur at a fixed distance.

A run of period q is a stretch in which every word equals the word q places
before it. Texts are read once, from left to right. Each place looks up where
its window of words stood before; every earlier occurrence is a distance, and
the count of consecutive matches at that distance grows by one. A distance
that stops matching is dropped, and emits a run if it matched for long enough.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The fewest words of a run. It also has at least two periods.
SHORTEST = 12
#: Words that match at least in every run: SHORTEST less a period, or a period, whichever is more.
WINDOW = SHORTEST // 2
#: Earlier occurrences followed, a word on average. Texts with more, such as one word said over and over, are searched
#: by distance instead, which finds the same runs.
FOLLOWED = 50
#: Pairs of places compared at once when searching by distance.
COMPARED = 1_000_000

Run = tuple[int, int, int]
"""Start, length and period, in words."""


def word_codes(words: list[bytes]) -> np.ndarray:
    """A number for each word, equal for equal words."""
    codes = {word: code for code, word in enumerate(dict.fromkeys(words))}
    return np.fromiter(map(codes.__getitem__, words), np.int64, len(words))


def _repeated_windows(codes: np.ndarray) -> tuple[np.ndarray, int]:
    """Where windows start that may occur more than once, and the number of pairs of them."""
    mixed = codes.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    hashes = np.zeros(len(codes) - WINDOW + 1, np.uint64)
    for i in range(WINDOW):
        hashes = hashes * np.uint64(0xBF58476D1CE4E5B9) + mixed[i:i + len(hashes)]
    order = np.argsort(hashes, kind="stable")
    new = np.flatnonzero(np.diff(hashes[order], prepend=hashes[order[0]] + np.uint64(1)))
    counts = np.diff(np.append(new, len(order)))
    return np.sort(order[np.repeat(counts > 1, counts)]), int((counts * (counts - 1) // 2).sum())


def find_runs(codes: np.ndarray) -> list[Run]:
    """All runs of a text given as word codes, by start and then period."""
    if len(codes) < SHORTEST:
        return []
    places, pairs = _repeated_windows(codes)
    if pairs > FOLLOWED * len(codes):
        return _runs_by_distance(codes)
    found: list[Run] = []

    def end(matched: dict[int, int], last: int) -> None:
        """Emit what matched up to the window at ``last``; of several periods of one stretch the smallest counts."""
        periods: dict[int, int] = {}
        for lag, windows in matched.items():
            words = windows + WINDOW - 1
            if words >= lag and words + lag >= SHORTEST:
                start = last + WINDOW - words - lag
                periods[start] = min(lag, periods.get(start, lag))
        found.extend((start, last + WINDOW - start, lag) for start, lag in periods.items())

    matched: dict[int, int] = {}
    earlier: dict[bytes, list[int]] = defaultdict(list)
    last, longest_lag = -1, len(codes) // 2
    for place in places.tolist():
        if place != last + 1:
            end(matched, last)
            matched = {}
        occurrences = earlier[codes[place:place + WINDOW].tobytes()]
        going_on = {}
        for before in reversed(occurrences):
            lag = place - before
            if lag > longest_lag:
                break
            going_on[lag] = matched.pop(lag, 0) + 1
        if matched:
            end(matched, last)
        occurrences.append(place)
        matched, last = going_on, place
    end(matched, last)
    return sorted(found, key=lambda run: (run[0], run[2]))


def _block_ranks(codes: np.ndarray) -> list[np.ndarray]:
    """For each power of two, a number for the block of so many words at each place, equal for equal blocks."""
    ranks = [codes.astype(np.int32)]
    while 2 << (len(ranks) - 1) <= len(codes):
        half, last = 1 << (len(ranks) - 1), ranks[-1].astype(np.int64)
        both = last[:-half] * (len(codes) + 1) + last[half:]
        ranks.append(np.unique(both, return_inverse=True)[1].astype(np.int32))
    return ranks


def _runs_by_distance(codes: np.ndarray) -> list[Run]:
    """The same runs, found by comparing, for each distance, the places a multiple of it apart.

    A run has at least two periods, so one of these places lies in it; how far the text matches to both sides follows
    from the ranks of blocks. The work grows with n log(n) places however repetitive a text is.
    """
    n, ranks = len(codes), _block_ranks(codes)
    found: dict[tuple[int, int], int] = {}
    lag = 1
    while lag <= n // 2:
        lags = np.arange(lag, max(lag + 1, min(n // 2 + 1, lag + lag * COMPARED // n)))
        steps = (n - 1) // lags
        period = np.repeat(lags, steps)
        left = (np.arange(len(period)) - np.repeat(np.cumsum(steps) - steps, steps)) * period
        ahead, behind = np.zeros_like(left), np.zeros_like(left)
        for k in reversed(range(len(ranks))):
            rank, top = ranks[k], len(ranks[k]) - 1
            at = left + ahead + period
            same = (at <= top) & (rank[np.minimum(at, top)] == rank[np.minimum(at - period, top)])
            ahead += same.astype(np.int64) << k
            at = left - behind - (1 << k)
            same = (at >= 0) & (rank[np.maximum(at, 0)] == rank[np.clip(at + period, 0, top)])
            behind += same.astype(np.int64) << k
        words = ahead + behind
        is_run = (ahead > 0) & (words >= period) & (words + period >= SHORTEST)
        for start, end, q in set(zip((left - behind)[is_run].tolist(), (left + period + ahead)[is_run].tolist(),
                                     period[is_run].tolist())):
            found[start, end] = min(q, found.get((start, end), q))
        lag = int(lags[-1]) + 1
    return sorted(((start, end - start, q) for (start, end), q in found.items()), key=lambda run: (run[0], run[2]))


def periodic_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: doc_id, runs (start, length and period of each, in words) and the text without repeats.

    Words are what white space of ASCII separates. ``collapsed`` keeps the first period of every run and joins the words
    left by single spaces. A null or empty text has no runs and an empty ``collapsed``. Repeated rows and null ids are
    kept as they are, other columns are not read, and an empty table gives an empty result.
    """
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                rows = batch.slice(at, 1000)
                runs, collapsed = [], []
                for text in rows["text"].cast(pa.binary()).to_pylist():
                    words = (text or b"").split()
                    found = find_runs(word_codes(words))
                    if found:
                        keep = np.ones(len(words), bool)
                        for start, length, period in found:
                            keep[start + period:start + length] = False
                        words = [words[i] for i in np.flatnonzero(keep).tolist()]
                    runs.append([dict(zip(("start", "length", "period"), r)) for r in found])
                    collapsed.append(b" ".join(words))
                yield pa.RecordBatch.from_arrays(
                    [rows["doc_id"], pa.array(runs, pa.list_(run)), pa.array(collapsed, pa.binary()).cast(pa.string())],
                    names=["doc_id", "runs", "collapsed"])

    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    return rows.mapInArrow(
        search, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def run_digests(runs: DataFrame) -> DataFrame:
    """One row per document of :func:`periodic_runs`: how many runs it has, its longest one, and digests of all results.

    Of runs of equal length the first counts, then that of the smaller period. ``exponent_milli`` is how often the
    longest run says its period, in thousandths.
    """
    longest = F.array_min(F.transform("runs", lambda r: F.struct(-r.length, r.start, r.period, r.length)))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r.start, r.length, r.period))
    text = F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, F.lit("\n")).otherwise(F.lit("")))
    return runs.select("doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("longest"),
                       F.sha2(text, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")).select(
        "doc_id", "n_runs", "longest.start", "longest.length", "longest.period",
        F.expr("1000 * longest.length div longest.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
