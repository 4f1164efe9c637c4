"""Document fingerprints from closed syncmers.

A run of ``2 * INNER`` characters is an anchor when the smallest hash among
its inner runs of ``INNER`` characters is its first or its last one. Whether a
run is an anchor depends on its own characters alone, so the same passage has
the same anchors wherever it stands, and an edit disturbs only those it
touches. A fingerprint keeps the smallest anchor hash of each of ``BINS`` bins.

Where both texts are at hand, :func:`compare_versions` matches all their anchors and
says, from the anchors' positions, how much of the two texts they share. That
also finds a passage too small to leave a trace in a fingerprint.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

INNER = 6
BINS = 128
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that near ones have unlike hashes."""
    values = (values ^ (values >> np.uint64(31))) * _FACTOR
    return values ^ (values >> np.uint64(29))


def anchors_of(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of a text's anchors. A text too short for one is its own anchor; an empty one has none."""
    points = np.frombuffer((text or "").encode("utf-32-le", "replace"), dtype="<u4").astype(np.uint64)
    if not len(points):
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    inner = np.zeros(max(1, len(points) - INNER + 1), np.uint64)
    for at in range(min(INNER, len(points))):
        inner = inner * _FACTOR + points[at:at + len(inner)] + np.uint64(1)
    inner = _mix(inner)
    if len(points) < 2 * INNER:
        return np.zeros(1, np.int64), _mix(np.bitwise_xor.reduce(inner * np.arange(1, len(inner) + 1, dtype=np.uint64),
                                                                 keepdims=True))
    count = len(inner) - INNER
    least = inner[:count]
    for at in range(1, INNER + 1):
        least = np.minimum(least, inner[at:at + count])
    first, last = inner[:count], inner[INNER:]
    places = np.nonzero((first == least) | (last == least))[0]
    return places, _mix(first[places] * _FACTOR + last[places])


def fingerprint_of(text: str | None) -> np.ndarray:
    """The fingerprint of a text; see :func:`fingerprint_from`."""
    return fingerprint_from(anchors_of(text)[1])


def fingerprint_from(hashes: np.ndarray) -> np.ndarray:
    """One byte per bin of anchor hashes: 1 to 255 from the smallest hash in it, 0 for an empty bin."""
    smallest = np.full(BINS, np.iinfo(np.uint64).max, np.uint64)
    bins = (hashes % np.uint64(BINS)).astype(np.int64)
    np.minimum.at(smallest, bins, hashes)
    filled = np.zeros(BINS, bool)
    filled[bins] = True
    return np.where(filled, (_mix(smallest) >> np.uint64(20)) % np.uint64(255) + np.uint64(1), 0).astype(np.uint8)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of equal bins among those that either fingerprint fills, an estimate of shared anchors; 1 for two empty ones."""
    either = (a > 0) | (b > 0)
    return float((a == b)[either].mean()) if either.any() else 1.0


def covered(places: np.ndarray) -> int:
    """Characters that lie in at least one of the anchors at these ascending positions."""
    return int(np.minimum(places[1:] - places[:-1], 2 * INNER).sum()) + 2 * INNER if len(places) else 0


def numbered(places: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Positions and hashes in the order of the hashes, and the characters covered; repeats of a hash get new ones."""
    order = np.argsort(hashes, kind="stable")
    hashes = hashes[order]
    again = hashes[1:] == hashes[:-1]
    if again.any():
        at = np.arange(len(hashes))
        first = np.maximum.accumulate(np.where(np.concatenate([[False], again]), 0, at))
        hashes = hashes + (at - first).astype(np.uint64) * _FACTOR
        resort = np.argsort(hashes)
        order, hashes = order[resort], hashes[resort]
    return places[order], hashes, covered(places)


def matched_share(a: tuple[np.ndarray, np.ndarray, int], b: tuple[np.ndarray, np.ndarray, int]) -> float:
    """Share, 0 to 1, of two texts' anchored characters that lie in anchors of both; 1 for two empty texts.

    Takes :func:`numbered` anchors. The first anchor with some hash in one text
    matches the first with that hash in the other, the second the second, and so on.
    """
    if not len(a[0]) or not len(b[0]):
        return float(len(a[0]) == len(b[0]))
    found = np.minimum(np.searchsorted(b[1], a[1]), len(b[1]) - 1)
    same = b[1][found] == a[1]
    return (covered(np.sort(a[0][same])) + covered(np.sort(b[0][found[same]]))) / (a[2] + b[2])


def compare_versions(text: Column, edited: Column, other: Column) -> Column:
    """Fingerprints of a text and its edited version, and what share of the text the edited and another one keep.

    A record of fingerprint, edited_fingerprint, near_edited and near_next. A null text counts as empty.
    """

    @F.pandas_udf("fingerprint string, edited_fingerprint string, near_edited double, near_next double")
    def compare(texts: pd.Series, edits: pd.Series, others: pd.Series) -> pd.DataFrame:
        rows = []
        for found in zip(*(map(anchors_of, column) for column in (texts, edits, others))):
            own, changed, after = (numbered(*anchors) for anchors in found)
            rows.append((fingerprint_from(found[0][1]).tobytes().hex(), fingerprint_from(found[1][1]).tobytes().hex(),
                         matched_share(own, changed), matched_share(own, after)))
        return pd.DataFrame(rows, columns=["fingerprint", "edited_fingerprint", "near_edited", "near_next"])

    return compare(text, edited, other)


def anchors(text: Column) -> Column:
    """Each text's anchors as an array of (position, hash), in text order."""

    @F.pandas_udf("array<struct<position: int, hash: long>>")
    def find(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"position": int(p), "hash": int(h)} for p, h in zip(at, found.view(np.int64))]
                          for at, found in map(anchors_of, texts)])

    return find(text)


def fingerprint(text: Column) -> Column:
    """Each text's fingerprint as lowercase hex, two digits per bin. A null text counts as empty."""

    @F.pandas_udf("string")
    def compute(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_of(t).tobytes().hex() for t in texts], dtype=object)

    return compute(text)


def fingerprint_likeness(a: Column, b: Column) -> Column:
    """Likeness, 0 to 1, of two fingerprints in hex; null where either is null."""

    @F.pandas_udf("double")
    def compare(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series([None if x is None or y is None else likeness(
            np.frombuffer(bytes.fromhex(x), np.uint8), np.frombuffer(bytes.fromhex(y), np.uint8))
            for x, y in zip(left, right)], dtype="Float64")

    return compare(a, b)
