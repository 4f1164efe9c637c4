"""Reconcile any two DataFrames: the general entry point behind the retail jobs.

``reconcile`` prepares both sides in the fixed order filter, drop, rename,
normalise, validates them, and returns lazy result frames; nothing runs
until one of them is used.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from copyaudit.functions.normalize import DEFAULT_POLICY, Policy
from copyaudit.functions.types import col
from copyaudit.operators.comparison import Comparison, ReconcileError
from copyaudit.operators.order import rank_all, top_n
from copyaudit.operators.prepare import drop_columns, filter_rows, rename_columns


@dataclass
class Reconciliation:
    """The lazy results of one reconciliation."""

    comparison: Comparison
    summary: DataFrame
    missing: DataFrame
    extra: DataFrame
    changed: DataFrame


def reconcile(source: DataFrame, target: DataFrame, keys: Sequence[str], *, fields: Sequence[str] | str = "*",
              ignore: Iterable[str] = (), drop: Iterable[str] = (), where: str | Sequence[str] | None = None,
              rename: Mapping[str, str] | None = None, policy: Policy = DEFAULT_POLICY,
              keep_timestamps: Iterable[str] = (), ignore_containing: Iterable[str] = (),
              count_mode: str = "at_least") -> Reconciliation:
    """Compare ``source`` with ``target`` on ``keys``.

    ``drop`` removes source columns; ``where`` filters the target on its
    raw values before anything else; ``rename`` gives target columns the
    source's names, all at once. A failed check never skips the others:
    the summary carries every count, and ``passed`` needs all of them clean.
    """
    source = drop_columns(source, drop)
    target = rename_columns(filter_rows(target, where), rename)
    cmp = Comparison(source, target, keys, fields, ignore, policy=policy, keep_timestamps=keep_timestamps,
                     ignore_containing=ignore_containing, count_mode=count_mode)
    return Reconciliation(cmp, cmp.summary(), cmp.missing_keys(), cmp.extra_keys(), cmp.changed())


def count_check(source: DataFrame, target: DataFrame, mode: str = "at_least") -> DataFrame:
    """Row counts of both sides and whether they pass: ``at_least`` (a larger target passes) or ``equal``."""
    counts = source.select(F.lit(1).alias("s"), F.lit(0).alias("t")).unionByName(
        target.select(F.lit(0).alias("s"), F.lit(1).alias("t"))).agg(
        F.coalesce(F.sum("s"), F.lit(0)).cast("bigint").alias("source_rows"),
        F.coalesce(F.sum("t"), F.lit(0)).cast("bigint").alias("target_rows"))
    if mode not in ("at_least", "equal"):
        raise ReconcileError(f"unknown count mode {mode!r}")
    ok = (F.col("source_rows") <= F.col("target_rows")) if mode == "at_least" \
        else (F.col("source_rows") == F.col("target_rows"))
    return counts.withColumn("count_ok", ok)


def missing_focus_values(result: Reconciliation, focus: str | None = None) -> DataFrame:
    """Distinct values of the focus key column (the first key by default) among missing keys."""
    focus = focus or result.comparison.keys[0]
    if focus.lower() not in {k.lower() for k in result.comparison.keys}:
        raise ReconcileError(f"focus {focus!r} is not a key column")
    return result.missing.select(col(focus)).distinct()


def key_report(result: Reconciliation, side: str = "missing", focus: str | None = None,
               limit: int | None = None) -> DataFrame:
    """Missing or extra keys ordered by the focus column, then the other keys, with a 1-based rank."""
    keys = result.comparison.keys
    focus = focus or keys[0]
    order = [focus, *[k for k in keys if k != focus]]
    frame = result.missing if side == "missing" else result.extra
    return top_n(frame, order, limit) if limit is not None else rank_all(frame, order)


def changed_preview(result: Reconciliation, n: int = 20) -> DataFrame:
    """The first ``n`` changed pairs in key-then-flag order."""
    cmp = result.comparison
    return top_n(result.changed, [*cmp.keys, *cmp.fields], n)


def spot_check(result: Reconciliation, n: int) -> DataFrame:
    """At most ``n`` source keys, chosen by the smallest md5 of their '|'-joined text, checked on the target.

    The sample is a bounded top-n and is broadcast into both sides; only
    the sampled keys are aggregated.
    """
    cmp = result.comparison
    keys = cmp.keys
    text = F.concat_ws("|", *[col(k).cast("string") for k in keys])
    sample = cmp.prepared_source.select(*[col(k) for k in keys]).distinct() \
        .withColumn("__h", F.md5(text)).orderBy("__h").limit(n).drop("__h")
    stats = cmp.restricted(sample, broadcast=True).key_stats()
    changed = F.when(F.col("target_n") == 0, F.lit(None).cast("boolean")).otherwise(
        F.col("same_n") < F.col("source_n") * F.col("target_n"))
    return stats.where(F.col("source_n") > 0).select(*keys, "target_n", changed.alias("changed"))
