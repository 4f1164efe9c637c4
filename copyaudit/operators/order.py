"""Ordered reports with a 1-based rank, without funnelling rows through one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from copyaudit.sources.sinks import kept

_SHIFT = 33  # monotonically_increasing_id keeps the partition index above bit 33


def rank_all(df: DataFrame, order: Sequence[Column | str], rank_col: str = "rank",
             partitions: int | None = None) -> DataFrame:
    """Every row of ``df`` with its 1-based position in ``order``.

    Rows are range-partitioned on the order and sorted within partitions;
    each row's position inside its partition comes from the partition-local
    row index, and the partition offsets from a table of per-partition
    sizes (one row per partition, so broadcasting it is bounded). The split
    is stored first, so that rows and offsets come from the same one. No window
    without a partition spec touches the data rows. ``order`` must be total
    (ties make positions arbitrary among equal rows).
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = df.columns
    ranged = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
              .withColumn("__mid", F.monotonically_increasing_id()))
    ranged = kept(ranged.withColumn("__part", F.shiftright("__mid", _SHIFT)).withColumn(
        "__pos", F.col("__mid") - F.shiftleft(F.col("__part"), _SHIFT) + 1), "ranged")
    sizes = ranged.groupBy("__part").agg(F.max("__pos").alias("__size"))
    offsets = sizes.select("__part", F.coalesce(F.sum("__size").over(
        Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("__offset"))
    out = ranged.join(F.broadcast(offsets), "__part")
    return out.select((F.col("__offset") + F.col("__pos")).cast("bigint").alias(rank_col),
                      *[F.col(f"`{c}`") for c in cols]).orderBy(rank_col)


def top_n(df: DataFrame, order: Sequence[Column | str], n: int, rank_col: str = "rank",
          rank_type: str = "bigint") -> DataFrame:
    """The first ``n`` rows in ``order`` with their 1-based rank (a bounded top-k)."""
    head = df.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return head.select(F.row_number().over(w).cast(rank_type).alias(rank_col), *[F.col(f"`{c}`") for c in df.columns])
