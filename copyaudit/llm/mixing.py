"""Mixing sources to target weights.

Each source gets a share of the word budget by its weight, at most
``max_epochs`` times its own size; what it cannot take goes to the others by
weight. A source's target is met by complete epochs first. The fraction that
remains is drawn by weighted sampling without replacement: every document gets
an exponential key, divided by its quality weight, and the documents with the
smallest keys are taken until their sizes add up to the fraction.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from copyaudit.llm.stored import stored

#: Slices for each unit of a key's natural logarithm. Sizes are summed by slice first, so no task orders a whole source.
#: Whatever the quality weights, an exponential key falls into a given slice with a chance of at most 1 in e * SLICES.
SLICES = 4096
LEAST_QUALITY = 1e-6


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def letter_share(text: Column) -> Column:
    """A plain quality weight from 0.1 to 1: the share of letters among the visible characters, 0.1 where there are none."""
    visible = F.length(F.regexp_replace(text, r"[\x20\x09-\x0D]+", ""))
    letters = F.length(F.regexp_replace(text, r"\P{L}+", ""))
    return F.coalesce(F.greatest(F.lit(0.1), F.try_divide(letters, visible)), F.lit(0.1))


def source_targets(sizes: DataFrame, weights: Sequence[float], budget_share: float, max_epochs: float) -> DataFrame:
    """Add ``target`` to a table of one row per source (source, source_size).

    Sources in code point order, null last, take ``weights`` in turn. With
    sources ordered by size per weight, those before some point stop at their
    limit and the rest share what is left by weight.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    limit = F.col("source_size") * F.lit(float(max_epochs))
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    everything = Window.partitionBy()
    before = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last()) \
        .rowsBetween(Window.unboundedPreceding, -1)
    shared = sizes.withColumn("weight", weight).withColumn("limit", limit) \
        .withColumn("level", (F.sum("source_size").over(everything) * budget_share
                              - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
                    / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    # A source is below its limit from the first one on whose share of the rest fits.
    fits = F.min(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.struct(
        F.col("limit") / F.col("weight"), F.coalesce("source", F.lit("")), "level"))).over(everything)["level"]
    return shared.withColumn("target", F.least("limit", F.coalesce(fits * F.col("weight"), "limit"))) \
        .select("source", "source_size", "target")


def mix_sources(docs: DataFrame, size: Column, quality: Column, weights: Sequence[float] = (3, 1, 2),
                budget_share: float = 1.5, max_epochs: float = 2, seed: int = 7, id_column: str = "doc_id",
                source_column: str = "source") -> DataFrame:
    """How often each document enters the mix: doc_id, size, source_size, target, copies, taken.

    ``taken`` is ``copies`` times ``size``. Keys come from a hash of the id and
    ``seed``, so reruns agree; documents with equal keys follow each other by
    id, then size. The last document of a fraction is taken where that brings
    the total nearer to the target. A null source is a source of its own; a
    document of size 0 or null takes nothing from the budget. An empty table
    gives an empty result. A null, zero or negative quality counts as the
    smallest one, ``LEAST_QUALITY``.
    """
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_column)), 12) + 0.5) / float(1 << 52)
    quality = F.when(quality >= LEAST_QUALITY, quality).otherwise(LEAST_QUALITY)
    rows = stored(docs.select(F.col(id_column).alias("doc_id"), F.col(source_column).alias("source"),
                              F.coalesce(size, F.lit(0)).cast("long").alias("size"),
                              (-F.log(uniform) / quality).alias("key"))
                  .withColumn("slice", F.floor(F.log("key") * SLICES)), "mix")
    slices = rows.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    targets = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, budget_share,
                             max_epochs)
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    placed = slices.withColumn("before", F.coalesce(F.sum("slice_size").over(earlier), F.lit(0)))
    same_source = placed["source"].eqNullSafe(targets["source"])
    plan = placed.join(targets, same_source).select(
        placed["source"].alias("in_source"), placed["slice"].alias("in_slice"), "before", "source_size", "target")
    ahead = Window.partitionBy("source", "slice").orderBy("key", "doc_id", "size") \
        .rowsBetween(Window.unboundedPreceding, -1)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    middle = F.col("before") + F.coalesce(F.sum("size").over(ahead), F.lit(0)) + F.col("size") / 2
    joined = rows.join(plan, rows["source"].eqNullSafe(plan["in_source"]) & (rows["slice"] == plan["in_slice"]))
    return joined.withColumn("epochs", epochs).withColumn("middle", middle) \
        .withColumn("copies", (F.col("epochs") + F.when(
            F.col("middle") <= F.col("target") - F.col("epochs") * F.col("source_size"), 1).otherwise(0)).cast("int")) \
        .select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")
