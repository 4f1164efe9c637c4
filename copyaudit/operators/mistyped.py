"""Pairing missing with extra keys that one typing error tells apart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from copyaudit.sources.sinks import kept


def with_deletions(df: DataFrame, text: Column) -> DataFrame:
    """Each row once with ``text`` as it is and once for every character left out.

    ``rest`` is what remains, ``at`` the place of the character left out (0: none), ``left_out`` the character.
    """
    places = F.sequence(F.lit(0), F.length(text))
    rest = F.transform(places, lambda i: F.struct(
        F.when(i == 0, text).otherwise(F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text)))).alias("rest"),
        i.alias("at"), F.when(i > 0, F.substring(text, i, F.lit(1))).alias("left_out")))
    return df.select("*", F.inline(rest))


def one_error_apart(missing: DataFrame, extra: DataFrame, within: str, key: str) -> DataFrame:
    """All pairs of a missing and an extra row in one group whose keys differ by a single typing error.

    That is a character added, left out or replaced, or two neighbours swapped. Such keys agree once a character is
    left out of one or both, so the pairs come from an equality join. Columns: ``within``, then ``m`` and ``e``, the
    two rows as records.
    """
    sides = [with_deletions(df.select(F.col(within).alias("__in"), F.struct(*df.columns).alias(name)),
                            F.col(f"{name}.{key}").cast("string")).select(
        "__in", name, "rest", F.col("at").alias(f"{name}_at"), F.col("left_out").alias(f"{name}_out"))
        for df, name in ((missing, "m"), (extra, "e"))]
    same_place, next_place = F.col("m_at") == F.col("e_at"), F.abs(F.col("m_at") - F.col("e_at")) == 1
    added_or_dropped = (F.col("m_at") == 0) | (F.col("e_at") == 0)
    swapped = next_place & (F.col("m_out") == F.col("e_out"))
    return sides[0].join(sides[1], ["__in", "rest"]).where(
        (F.col(f"m.{key}") != F.col(f"e.{key}")) & (same_place | added_or_dropped | swapped)).select(
        F.col("__in").alias(within), "m", "e").distinct()


def pair_off(candidates: DataFrame, left: list[str], right: list[str], order: list[str]) -> DataFrame:
    """Take candidates in ``order``, passing over those of which either side is already taken.

    A candidate that comes first for both of its sides is taken whatever happens elsewhere. So each round takes all
    of these at once and drops what they rule out, until nothing is left. ``order`` must not leave ties.
    """
    taken, open_ones = None, kept(candidates, "candidates")
    while not open_ones.isEmpty():
        rank = F.struct(*order)
        first = [F.min(rank).over(Window.partitionBy(*side)) == rank for side in (left, right)]
        marked = open_ones.withColumn("__taken", first[0] & first[1])
        gone = [F.max("__taken").over(Window.partitionBy(*side)) for side in (left, right)]
        marked = kept(marked.withColumn("__left", gone[0]).withColumn("__right", gone[1]), "candidates")
        new = marked.where("__taken").select(*candidates.columns)
        taken = new if taken is None else taken.unionByName(new)
        open_ones = marked.where("NOT __left AND NOT __right").select(*candidates.columns)
    return candidates.limit(0) if taken is None else taken


def mistyped_receipts(source: DataFrame, target: DataFrame) -> DataFrame:
    """Receipts that only the source has, paired with receipts that only the target has, by one error in the number.

    Both sides have storeid, receipt_no and saledt, one row or more for each receipt. Where several pairings are
    possible, receipts that were issued closer in time belong together, then those with smaller numbers.
    """
    source, target = (side.groupBy(F.col("storeid").cast("bigint").alias("storeid"), "receipt_no").agg(
        F.min("saledt").alias("issued")) for side in (source, target))
    receipt = ["storeid", "receipt_no"]
    missing, extra = source.join(target, receipt, "left_anti"), target.join(source, receipt, "left_anti")
    pairs = one_error_apart(missing, extra, "storeid", "receipt_no")
    gap = F.abs(F.timestamp_diff("MICROSECOND", "m.issued", "e.issued"))
    candidates = pairs.select("storeid", F.col("m.receipt_no").alias("receipt_no"), F.col("e.receipt_no").alias("typed_no"),
                              gap.alias("gap"))
    return pair_off(candidates, receipt, ["storeid", "typed_no"], ["gap", "receipt_no", "typed_no"]).drop("gap")
