"""The comparison of two prepared sides of a copied table.

:class:`Comparison` validates the pair up front (schema only, no Spark job)
and then exposes every check as a lazy DataFrame:

* the **key census** -- one row per key with its row count on each side,
  from one shuffle of key columns with map-side partial aggregation;
* **key statistics** -- the census plus the number of *equal* pairs per key,
  from a two-level aggregation over (key, compared values).  Because equal
  pairs of a key are ``sum(source_count(v) * target_count(v))`` over its
  distinct value tuples ``v``, the summary never materialises the
  ``m x n`` pairs of a repeated key, so a hot key cannot blow up a task;
* the **value join** -- the actual pairs with per-field flags, used only for
  detail listings (changed rows, value differences, per-field counts).

Keys compare null-safely and by value: an ``int`` key meets a ``bigint`` key
after both are cast to their common type.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from copyaudit.functions.normalize import DEFAULT_POLICY, Policy, comparable, normalize
from copyaudit.functions.types import col, common_type, dedupe, field_map, leaves_as_text, same_family, type_family

SUMMARY_COLUMNS = ["source_rows", "target_rows", "missing_keys", "extra_keys", "duplicate_keys",
                   "matched_pairs", "changed_pairs", "same_pairs", "skipped_columns", "count_ok", "passed"]


class ReconcileError(ValueError):
    """A comparison that cannot run: unknown keys or fields, or mixed type families."""


def _is_star(fields: Sequence[str] | str | None) -> bool:
    return fields is None or fields == "*" or list(fields) == ["*"]


class Comparison:
    """Compare a source and a target DataFrame on ``keys``.

    ``source`` and ``target`` are already filtered, dropped and renamed;
    normalisation (fill, rounding, timestamp text) happens here so that the
    timestamps named in ``keys`` or ``fields`` are kept as text.
    """

    def __init__(self, source: DataFrame, target: DataFrame, keys: Sequence[str],
                 fields: Sequence[str] | str = "*", ignore: Iterable[str] = (), *,
                 policy: Policy = DEFAULT_POLICY, keep_timestamps: Iterable[str] = (),
                 ignore_containing: Iterable[str] = (), count_mode: str = "at_least"):
        if not keys:
            raise ReconcileError("at least one key column is required")
        if count_mode not in ("at_least", "equal"):
            raise ReconcileError(f"unknown count mode {count_mode!r}")
        self.count_mode = count_mode
        self.policy = policy
        raw_s, raw_t = field_map(source), field_map(target)
        for side, fm in (("source", raw_s), ("target", raw_t)):
            for k in keys:
                if k.lower() not in fm:
                    raise ReconcileError(f"key {k!r} is absent from the {side}")
        self.keys = list(keys)
        ignored = {i.lower() for i in ignore if i}
        patterns = [p.lower() for p in ignore_containing]
        listed = [] if _is_star(fields) else [f for f in fields if f]
        keep = [*self.keys, *listed, *keep_timestamps]
        self.prepared_source, dropped_s = normalize(source, policy, keep)
        self.prepared_target, dropped_t = normalize(target, policy, keep)
        ps, pt = field_map(self.prepared_source), field_map(self.prepared_target)
        key_set = {k.lower() for k in self.keys}
        candidates = [f.name for f in self.prepared_source.schema.fields] if _is_star(fields) else listed
        chosen = [n for n in dedupe(candidates)
                  if n.lower() not in key_set and n.lower() not in ignored
                  and not any(p in n.lower() for p in patterns)]
        for n in chosen:
            for side, fm, raw in (("source", ps, raw_s), ("target", pt, raw_t)):
                if n.lower() not in fm:
                    why = "is a timestamp that is not kept" if n.lower() in raw else "is absent"
                    raise ReconcileError(f"compared field {n!r} {why} on the {side}")
        self.fields = [ps[n.lower()].name for n in chosen]
        for name in [*self.keys, *self.fields]:
            a, b = ps[name.lower()].dataType, pt[name.lower()].dataType
            if not same_family(a, b):
                raise ReconcileError(
                    f"column {name!r} mixes type families: {a.simpleString()} ({type_family(a)}) "
                    f"against {b.simpleString()} ({type_family(b)})")
        compared = {n.lower() for n in [*self.keys, *self.fields]}
        every = dedupe([f.name for f in source.schema.fields] + [f.name for f in target.schema.fields])
        self.skipped_columns = sorted((n for n in every if n.lower() not in compared), key=str.lower)
        self.dropped_timestamps = sorted(set(dropped_s) | set(dropped_t), key=str.lower)
        self.source_types = {k: ps[k.lower()].dataType for k in [*self.keys, *self.fields]}
        self.target_types = {k: pt[k.lower()].dataType for k in [*self.keys, *self.fields]}
        self.key_types = [common_type(ps[k.lower()].dataType, pt[k.lower()].dataType) for k in self.keys]
        self.field_types = [common_type(ps[f.lower()].dataType, pt[f.lower()].dataType) for f in self.fields]
        self._s = self._internal(self.prepared_source, "k", "v")
        self._t = self._internal(self.prepared_target, "k", "v")

    # -- internal projections -------------------------------------------------

    def _internal(self, df: DataFrame, kp: str, vp: str) -> DataFrame:
        fm = field_map(df)
        ks = [col(fm[k.lower()].name).cast(t).alias(f"__{kp}{i}") for i, (k, t) in
              enumerate(zip(self.keys, self.key_types))]
        vs = [comparable(col(fm[f.lower()].name).cast(t), t).alias(f"__{vp}{j}") for j, (f, t) in
              enumerate(zip(self.fields, self.field_types))]
        return df.select(*ks, *vs)

    @property
    def _kc(self) -> list[str]:
        return [f"__k{i}" for i in range(len(self.keys))]

    @property
    def _vc(self) -> list[str]:
        return [f"__v{j}" for j in range(len(self.fields))]

    def _named_keys(self, types: Sequence[T.DataType] | None = None) -> list[Column]:
        types = types or self.key_types
        return [F.col(f"__k{i}").cast(t).alias(k) for i, (k, t) in enumerate(zip(self.keys, types))]

    def restricted(self, keys: DataFrame, broadcast: bool = False) -> Comparison:
        """The same comparison limited to the key tuples in ``keys`` (a semi-join on both sides).

        Pass ``broadcast=True`` only when ``keys`` has a proven size bound.
        """
        import copy
        other = copy.copy(self)
        kdf = keys.select(*[col(k).cast(t).alias(f"__r{i}") for i, (k, t) in
                            enumerate(zip(self.keys, self.key_types))])
        if broadcast:
            kdf = F.broadcast(kdf)

        def semi(side: DataFrame) -> DataFrame:
            cond = reduce(lambda a, b: a & b,
                          [side[f"__k{i}"].eqNullSafe(kdf[f"__r{i}"]) for i in range(len(self.keys))])
            return side.join(kdf, cond, "left_semi")
        other._s, other._t = semi(self._s), semi(self._t)
        return other

    # -- key checks -----------------------------------------------------------

    def census(self) -> DataFrame:
        """One row per distinct key on either side: keys, ``source_n``, ``target_n``."""
        s = self._s.select(*self._kc, F.lit(1).alias("__sn"), F.lit(0).alias("__tn"))
        t = self._t.select(*self._kc, F.lit(0).alias("__sn"), F.lit(1).alias("__tn"))
        agg = s.unionByName(t).groupBy(*self._kc).agg(
            F.sum("__sn").cast("bigint").alias("source_n"), F.sum("__tn").cast("bigint").alias("target_n"))
        return agg.select(*self._named_keys(), "source_n", "target_n")

    def missing_keys(self) -> DataFrame:
        """Distinct source keys absent from the target, in the source's key types."""
        src_types = [self.source_types[k] for k in self.keys]
        return self.census().where(F.col("target_n") == 0).select(
            *[col(k).cast(t).alias(k) for k, t in zip(self.keys, src_types)])

    def extra_keys(self) -> DataFrame:
        """Distinct target keys absent from the source, in the target's key types."""
        tgt_types = [self.target_types[k] for k in self.keys]
        return self.census().where(F.col("source_n") == 0).select(
            *[col(k).cast(t).alias(k) for k, t in zip(self.keys, tgt_types)])

    def duplicate_keys(self) -> DataFrame:
        """Census rows of keys repeated within either side."""
        return self.census().where((F.col("source_n") > 1) | (F.col("target_n") > 1))

    def match_cardinality(self) -> DataFrame:
        """Source keys matching zero ('missing') or several ('multiple') target rows."""
        return self.census().where((F.col("source_n") > 0) & (F.col("target_n") != 1)).withColumn(
            "outcome", F.when(F.col("target_n") == 0, F.lit("missing")).otherwise(F.lit("multiple")))

    def key_stats(self) -> DataFrame:
        """Census plus ``same_n``, the number of equal pairs of each key, without forming pairs."""
        s = self._s.withColumn("__sn", F.lit(1)).withColumn("__tn", F.lit(0))
        t = self._t.withColumn("__sn", F.lit(0)).withColumn("__tn", F.lit(1))
        by_value = s.unionByName(t).groupBy(*self._kc, *self._vc).agg(
            F.sum("__sn").cast("bigint").alias("__sc"), F.sum("__tn").cast("bigint").alias("__tc"))
        by_key = by_value.groupBy(*self._kc).agg(
            F.sum("__sc").alias("source_n"), F.sum("__tc").alias("target_n"),
            F.sum(F.col("__sc") * F.col("__tc")).alias("same_n"))
        return by_key.select(*self._named_keys(), "source_n", "target_n", "same_n")

    # -- summary --------------------------------------------------------------

    def counts(self, group_by: Sequence[str] = (), stats: DataFrame | None = None) -> DataFrame:
        """Raw summary counts, overall or per ``group_by`` value (which must be key columns).

        ``stats`` may pass in an already computed (for example persisted) :meth:`key_stats`.
        """
        for g in group_by:
            if g.lower() not in {k.lower() for k in self.keys}:
                raise ReconcileError(f"summary group {g!r} is not a key column")
        stats = stats if stats is not None else self.key_stats()
        sn, tn = F.col("source_n"), F.col("target_n")
        aggs = [
            F.sum(sn).alias("source_rows"), F.sum(tn).alias("target_rows"),
            F.count_if(tn == 0).alias("missing_keys"), F.count_if(sn == 0).alias("extra_keys"),
            F.count_if((sn > 1) | (tn > 1)).alias("duplicate_keys"),
            F.sum(sn * tn).alias("matched_pairs"), F.sum("same_n").alias("same_pairs"),
        ]
        return stats.groupBy(*[col(g) for g in group_by]).agg(*aggs) if group_by else stats.agg(*aggs)

    def summary(self, group_by: Sequence[str] = (), groups: DataFrame | None = None,
                stats: DataFrame | None = None) -> DataFrame:
        """The verdict row, or one row per ``group_by`` value.

        ``groups`` (a frame of ``group_by`` values) adds zero-count rows for
        groups with no rows on either side.
        """
        out = self.counts(group_by, stats)
        if groups is not None and group_by:
            out = groups.join(out, list(group_by), "left")
        return self.verdict(out, list(group_by))

    def verdict(self, counts: DataFrame, lead: Sequence[str] = ()) -> DataFrame:
        """Turn aggregated counts into the summary columns with ``count_ok`` and ``passed``."""
        def z(name: str) -> Column:
            return F.coalesce(F.col(name), F.lit(0)).cast("bigint")
        src, tgt = z("source_rows"), z("target_rows")
        count_ok = (src <= tgt) if self.count_mode == "at_least" else (src == tgt)
        changed = z("matched_pairs") - z("same_pairs")
        out = counts.select(
            *[col(c) for c in lead],
            src.alias("source_rows"), tgt.alias("target_rows"), z("missing_keys").alias("missing_keys"),
            z("extra_keys").alias("extra_keys"), z("duplicate_keys").alias("duplicate_keys"),
            z("matched_pairs").alias("matched_pairs"), changed.alias("changed_pairs"),
            z("same_pairs").alias("same_pairs"),
            F.lit(",".join(self.skipped_columns)).alias("skipped_columns"))
        out = out.withColumn("count_ok", count_ok)
        problems = (F.col("missing_keys") + F.col("extra_keys") + F.col("duplicate_keys") + F.col("changed_pairs"))
        return out.withColumn("passed", F.col("count_ok") & (problems == 0))

    def row_counts(self) -> DataFrame:
        """Row counts of both prepared sides, with the at-least and the equal check."""
        s = self._s.select(F.lit(1).alias("__sn"), F.lit(0).alias("__tn"))
        t = self._t.select(F.lit(0).alias("__sn"), F.lit(1).alias("__tn"))
        c = s.unionByName(t).agg(F.sum("__sn").alias("s"), F.sum("__tn").alias("t"))
        src = F.coalesce(F.col("s"), F.lit(0)).cast("bigint")
        tgt = F.coalesce(F.col("t"), F.lit(0)).cast("bigint")
        return c.select(src.alias("source_rows"), tgt.alias("target_rows")).select(
            "source_rows", "target_rows", (F.col("source_rows") <= F.col("target_rows")).alias("at_least_ok"),
            (F.col("source_rows") == F.col("target_rows")).alias("equal_ok"))

    # -- value checks ---------------------------------------------------------

    def _joined(self) -> DataFrame:
        t = self._t.select(*[F.col(f"__k{i}").alias(f"__tk{i}") for i in range(len(self.keys))],
                           *[F.col(f"__v{j}").alias(f"__w{j}") for j in range(len(self.fields))])
        s = self._s
        cond = reduce(lambda a, b: a & b,
                      [s[f"__k{i}"].eqNullSafe(t[f"__tk{i}"]) for i in range(len(self.keys))])
        return s.join(t, cond, "inner")

    def pairs(self) -> DataFrame:
        """Every source row paired with every target row of the same key: keys, then s_f and t_f."""
        values = []
        for j, f in enumerate(self.fields):
            values += [F.col(f"__v{j}").alias(f"s_{f}"), F.col(f"__w{j}").alias(f"t_{f}")]
        return self._joined().select(*self._named_keys(), *values)

    def _flag(self, j: int) -> Column:
        return F.when(F.col(f"__v{j}").eqNullSafe(F.col(f"__w{j}")), F.lit(0)).otherwise(F.lit(1))

    def flags(self) -> DataFrame:
        """Keys and one 0/1 int flag per compared field for every pair."""
        return self._joined().select(*self._named_keys(),
                                     *[self._flag(j).alias(f) for j, f in enumerate(self.fields)])

    def changed(self) -> DataFrame:
        """The flag rows with at least one flag set."""
        flags = self.flags()
        if not self.fields:
            return flags.where(F.lit(False))
        return flags.where(F.greatest(*[col(f) for f in self.fields]) == 1) if len(self.fields) > 1 \
            else flags.where(col(self.fields[0]) == 1)

    def value_diffs(self) -> DataFrame:
        """One row per differing field of each pair: keys, field, source and target value as text."""
        if not self.fields:
            return self._joined().select(*self._named_keys(), F.lit(None).cast("string").alias("field"),
                                         F.lit(None).cast("string").alias("source_value"),
                                         F.lit(None).cast("string").alias("target_value")).where(F.lit(False))
        entries = F.array(*[
            F.struct(F.lit(f).alias("field"), F.col(f"__v{j}").cast("string").alias("source_value"),
                     F.col(f"__w{j}").cast("string").alias("target_value"), self._flag(j).alias("flag"))
            for j, f in enumerate(self.fields)])
        exploded = self._joined().select(*self._named_keys(),
                                         F.inline(F.filter(entries, lambda e: e["flag"] == 1)))
        return exploded.drop("flag")

    def field_mismatch_counts(self, group_by: Sequence[str] = (), keep_zero: bool = True) -> DataFrame:
        """Per compared field (and ``group_by`` key columns), the number of pairs whose flag is 1.

        No pair is formed: a key with m and n rows has m x n pairs, and those that
        agree in a field are the products of both sides' counts of each of its values.
        Keys whose rows are all alike, or stand on one side only, are left out early.
        """
        rows = self._s.withColumn("__sn", F.lit(1)).withColumn("__tn", F.lit(0)).unionByName(
            self._t.withColumn("__sn", F.lit(0)).withColumn("__tn", F.lit(1)))
        distinct = rows.groupBy(*self._kc, *self._vc).agg(F.sum("__sn").alias("__sn"), F.sum("__tn").alias("__tn"))
        mixed = distinct.groupBy(*self._kc).agg(F.count(F.lit(1)).alias("n"), F.sum("__sn").alias("s"),
                                                F.sum("__tn").alias("t")).where("n > 1 AND s > 0 AND t > 0")
        mixed = mixed.select(*[F.col(k).alias(f"__m{i}") for i, k in enumerate(self._kc)])
        same_key = reduce(lambda a, b: a & b, [distinct[k].eqNullSafe(mixed[f"__m{i}"]) for i, k in enumerate(self._kc)])
        values = F.array(*[F.struct(F.lit(j).alias("field"), self._as_text(j).alias("value"))
                           for j in range(len(self.fields))])
        by_value = distinct.join(mixed, same_key, "left_semi").select(*self._kc, "__sn", "__tn", F.inline(values)) \
            .groupBy(*self._kc, "field", "value").agg(F.sum("__sn").alias("s"), F.sum("__tn").alias("t"))
        by_key = by_value.groupBy(*self._kc, "field").agg(
            (F.sum("s") * F.sum("t") - F.sum(F.col("s") * F.col("t"))).alias("off")).select(*self._named_keys(), F.col("field").alias("__field"), F.col("off").alias("__off"))
        sums = [F.coalesce(F.sum(F.when(F.col("__field") == j, F.col("__off"))), F.lit(0)).cast("bigint").alias(f"__f{j}")
                for j in range(len(self.fields))]
        agg = by_key.groupBy(*[col(g) for g in group_by]).agg(*sums) if group_by else by_key.agg(*sums)
        counts = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f"__f{j}").alias("mismatches"))
                           for j, f in enumerate(self.fields)])
        out = agg.select(*[col(g) for g in group_by], F.inline(counts))
        return out if keep_zero else out.where(F.col("mismatches") > 0)

    def _as_text(self, j: int) -> Column:
        """A compared value as text that differs wherever the value does."""
        dtype = self._s.schema[f"__v{j}"].dataType
        text = leaves_as_text(F.col(f"__v{j}"), dtype)
        return F.to_json(F.struct(text), {"ignoreNullFields": "false"}) if isinstance(
            dtype, (T.ArrayType, T.StructType, T.MapType)) else text

    def sampled(self, share: float, seed: int) -> Comparison:
        """The same comparison limited to matched keys drawn by hash, each with chance ``share`` times its pairs."""
        drawn = F.pmod(F.xxhash64(F.lit(seed), *[col(k) for k in self.keys]), F.lit(1 << 30)) / (1 << 30)
        return self.restricted(self.census().where(drawn < F.col("source_n") * F.col("target_n") * share))

    def value_multisets(self) -> DataFrame:
        """Keys and values of both sides with row counts per distinct row (``source_n``, ``target_n``)."""
        s = self._s.withColumn("__sn", F.lit(1)).withColumn("__tn", F.lit(0))
        t = self._t.withColumn("__sn", F.lit(0)).withColumn("__tn", F.lit(1))
        agg = s.unionByName(t).groupBy(*self._kc, *self._vc).agg(
            F.sum("__sn").cast("bigint").alias("source_n"), F.sum("__tn").cast("bigint").alias("target_n"))
        return agg.select(*self._named_keys(), *[F.col(f"__v{j}").alias(f) for j, f in enumerate(self.fields)],
                          "source_n", "target_n")
