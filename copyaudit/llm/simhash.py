"""Near-duplicate groups by SimHash fingerprints.

A text's fingerprint has one bit per position of a 64-bit hash, set where more
than half of the text's word shingles set it. Two texts are linked when their
fingerprints differ in at most ``max_bits`` bits, and linked texts form groups.

Links are found without comparing everything with everything. The 64 bits are
dealt into m parts with thresholds t_1..t_m that sum to ``max_bits`` - m + 1
(-1 leaves a part out). Two fingerprints within ``max_bits`` must then agree to
within t_i bits in some part i, so only fingerprints that share that part, up
to t_i masked bits, are compared. Parts and thresholds are chosen for the data;
every choice finds every link.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from copyaudit.llm.groups import connected
from copyaudit.llm.stored import stored

BITS = 64
#: Fingerprints compared with each other in one task at most; a larger set is cut into blocks.
BLOCK = 1_000_000
#: Fingerprints the driver receives to choose parts and thresholds by.
PLAN_SAMPLE = 2000


def fingerprint_of(text: str | None, shingle_words: int = 4) -> int:
    """The fingerprint of one text; 0 where it has no word."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts, ends[shingle_words - 1:].tolist())]
                      or [digest(joined, 42)], dtype="<u8")
    ones = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):
        chunk = hashes[at:at + (1 << 16)]
        ones += np.unpackbits(chunk.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """The fingerprint of each text as a signed 64-bit integer."""

    @F.pandas_udf("long")
    def compute(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint_of(t, shingle_words) for t in texts], dtype=np.uint64).view(np.int64))

    return compute(text)


def choose_masks(sample: np.ndarray, total: int, max_bits: int) -> list[int]:
    """Bit masks such that any two fingerprints within ``max_bits`` bits agree under one of them.

    ``sample`` holds some of the ``total`` distinct fingerprints. Bits that are
    set together are put in one part. For each number of parts, a dynamic
    programme picks the thresholds with the fewest expected comparisons and
    probes; the cheapest number of parts wins.
    """
    bits = np.unpackbits(sample.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(float)
    centred = bits - bits.mean(0)
    spread = np.sqrt((centred ** 2).sum(0))
    alike = np.abs(centred.T @ centred) / np.maximum(np.outer(spread, spread), 1e-9)
    pairs = total * (total - 1) / 2
    best_cost, best = float("inf"), []
    for count in range(1, max_bits + 2):
        parts, free = [], list(range(BITS))
        for left in range(count, 0, -1):
            part = [free.pop(0)]
            while len(part) < (len(free) + len(part)) // left:
                part.append(free.pop(int(np.argmax(alike[np.ix_(free, part)].sum(1)))))
            parts.append(part)
        costs = [_costs(sample, part, pairs, total, max_bits) for part in parts]
        budget = max_bits - count + 1
        plans = {0: (0.0, [])}  # sum of thresholds + parts so far: cost, thresholds
        for cost in costs:
            grown: dict[int, tuple[float, list[int]]] = {}
            for spent, (so_far, chosen) in plans.items():
                for threshold, more in cost.items():
                    key = spent + threshold + 1
                    if key <= budget + count and so_far + more < grown.get(key, (float("inf"),))[0]:
                        grown[key] = so_far + more, [*chosen, threshold]
            plans = grown
        cost, thresholds = plans.get(budget + count, (float("inf"), []))
        if cost < best_cost:
            best_cost, best = cost, [
                sum(1 << b for b in part if b not in dropped)
                for part, threshold in zip(parts, thresholds) if threshold >= 0
                for dropped in combinations(part, threshold)]
    return best


def _costs(sample: np.ndarray, part: list[int], pairs: float, total: int, max_bits: int) -> dict[int, float]:
    """Expected cost by threshold: rows to deal out, each worth 30 comparisons, and comparisons."""
    mask = np.uint64(sum(1 << b for b in part))
    near = np.zeros(max_bits + 2)
    for row in sample:
        near += np.bincount(np.minimum(np.bitwise_count((sample ^ row) & mask), max_bits + 1), minlength=max_bits + 2)
    near[0] -= len(sample)
    share = near.cumsum() / max(1, len(sample) * (len(sample) - 1))
    costs = {-1: 0.0}
    for threshold in range(0, min(max_bits, len(part), 3) + 1):
        by_chance = sum(comb(len(part), k) for k in range(threshold + 1)) / 2 ** len(part)
        costs[threshold] = 30.0 * total * comb(len(part), threshold) + pairs * max(share[threshold], by_chance)
    return costs


def spanning_links(groups: np.ndarray, values: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links within ``max_bits`` bits that connect each group's values just as all such links would.

    Every round takes one reached value of each group and compares it with the
    group's values not reached yet, so a dense group of n takes about n
    comparisons and gives at most n - 1 links.
    """
    _, left = np.unique(groups, return_inverse=True)
    rest, count = values.astype(np.uint64), int(left.max()) + 1 if len(left) else 0
    queue_of, queue = np.empty(0, np.int64), np.empty(0, np.uint64)
    found: list[tuple[np.ndarray, np.ndarray]] = []
    while len(rest):
        pivot, has = np.zeros(count, np.uint64), np.zeros(count, bool)
        _, at = np.unique(queue_of, return_index=True)
        pivot[queue_of[at]], has[queue_of[at]] = queue[at], True
        waiting = np.ones(len(queue), bool)
        waiting[at] = False
        ids, start = np.unique(left, return_index=True)
        start = start[~has[ids]]  # groups with nothing reached begin anew
        pivot[left[start]] = rest[start]
        keep = np.ones(len(rest), bool)
        keep[start] = False
        left, rest = left[keep], rest[keep]
        hit = np.bitwise_count(rest ^ pivot[left]) <= max_bits
        found.append((pivot[left[hit]], rest[hit]))
        queue_of = np.concatenate([queue_of[waiting], left[hit]])
        queue = np.concatenate([queue[waiting], rest[hit]])
        left, rest = left[~hit], rest[~hit]
        alive = np.zeros(count, bool)
        alive[left] = True
        queue, queue_of = queue[alive[queue_of]], queue_of[alive[queue_of]]
    if not found:
        return np.empty(0, np.uint64), np.empty(0, np.uint64)
    return np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found])


def fingerprint_links(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that connect the distinct values of column ``fingerprint`` within ``max_bits`` bits."""
    total = fingerprints.count()
    share = min(1.0, 1.2 * PLAN_SAMPLE / max(1, total))
    picked = fingerprints.where(F.abs(F.xxhash64("fingerprint") % 1_000_000) < int(share * 1_000_000) + 1)
    sample = np.array([r[0] for r in picked.limit(PLAN_SAMPLE).collect()], dtype=np.int64).view(np.uint64)
    masks = choose_masks(sample, total, max_bits) if len(sample) > 1 else [0]
    signed = np.array(masks, dtype=np.uint64).view(np.int64).tolist()
    keys = fingerprints.select("fingerprint", F.posexplode(F.array(
        *(F.col("fingerprint").bitwiseAND(F.lit(m)) for m in signed))).alias("mask", "shared"))
    # Few sets pass BLOCK, as each holds that many rows: their table is small enough to send to every task.
    large = keys.groupBy("mask", "shared").count().where(F.col("count") > BLOCK) \
        .select("mask", "shared", F.ceil(F.col("count") / BLOCK).cast("long").alias("blocks"))
    blocks = F.coalesce("blocks", F.lit(1))
    own = F.pmod(F.xxhash64("fingerprint"), blocks)
    dealt = keys.join(F.broadcast(large), ["mask", "shared"], "left").select(
        "fingerprint", "mask", "shared", own.alias("own"),
        F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("other")) \
        .select("fingerprint", F.xxhash64("mask", "shared", F.least("own", "other"), F.greatest("own", "other"))
                .alias("key"))

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        carried = pd.DataFrame({"fingerprint": [], "key": []}, dtype=np.int64)

        def found(rows: pd.DataFrame) -> pd.DataFrame:
            a, b = spanning_links(rows["key"].to_numpy(), rows["fingerprint"].to_numpy().view(np.uint64), max_bits)
            return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

        for batch in batches:
            rows = pd.concat([carried, batch], ignore_index=True)
            whole = rows["key"] != rows["key"].iloc[-1] if len(rows) else []
            carried = rows[~whole] if len(rows) else rows
            if len(rows) and whole.any():
                yield found(rows[whole])
        if len(carried):
            yield found(carried)

    return dealt.repartition("key").sortWithinPartitions("key").mapInPandas(link, "a long, b long").distinct()


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                          shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits) and component_id.

    ``component_id`` is the smallest id that links lead to, the document's own
    included. Lower-casing covers A-Z; words end at ASCII white space. A text
    of fewer words than a shingle counts as one shingle; a null text or one
    without words has fingerprint zero and is linked like any other. Rows with
    a null id come back too, but never name a group unless all ids in it are
    null. An empty table gives an empty result.
    """
    marked = stored(docs.select(F.col(id_column).alias("doc_id"),
                                fingerprint(F.col(text_column), shingle_words).alias("fingerprint")), "fingerprints")
    smallest = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("smallest"))
    members = connected(fingerprint_links(marked.select("fingerprint").distinct(), max_bits))
    rooted = smallest.join(members, smallest["fingerprint"] == members["node"], "left").select(
        "fingerprint", "smallest", F.coalesce("root", "fingerprint").alias("root"))
    roots = rooted.groupBy("root").agg(F.min("smallest").alias("component_id"))
    named = rooted.join(roots, "root").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
