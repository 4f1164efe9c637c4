"""Where missing and changed receipt lines gather: by region, store, day, hour and tender."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from copyaudit.operators.comparison import Comparison
from copyaudit.operators.hotspots import hotspots
from copyaudit.operators.prepare import drop_columns, rename_columns
from copyaudit.plans.receipts import IGNORE, KEYS, SOURCE_DROP, TARGET_RENAME, source_table, target_table
from copyaudit.plans.span import source_latest_rows
from copyaudit.sources.tables import read_parquet_table

LINE = ["storeid", "receipt_no", "line_no"]
ATTRIBUTES = ["region", "storeid", "day", "hour", "tender"]


def line_problems(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, missing lines and changed lines of the warehouse's current state by :data:`ATTRIBUTES`.

    A line is missing if the serving store has no row of its store, receipt and
    line number, and changed if any such row differs in a compared field: it
    then differs from the least or the greatest of them, so no pair is formed.
    """
    source = drop_columns(source_latest_rows(source_table(spark, folder), KEYS), SOURCE_DROP)
    cmp = Comparison(source, rename_columns(target_table(spark, folder), TARGET_RENAME), KEYS, "*", IGNORE)
    rows = cmp.value_multisets().withColumn("fields", F.struct(*cmp.fields))
    written = rows.where("target_n > 0").groupBy(*LINE).agg(F.min("fields").alias("least"), F.max("fields").alias("greatest"))
    lines = rows.where("source_n > 0").join(written, LINE, "left")
    regions = read_parquet_table(spark, folder, "src_stores").groupBy("storeid").agg(F.min("region").alias("region"))
    n, missing = F.col("source_n"), F.col("least").isNull()
    changed = ~missing & ((F.col("least") != F.col("fields")) | (F.col("greatest") != F.col("fields")))
    return lines.groupBy("storeid", F.to_date(F.left("saledt", F.lit(10))).alias("day"),
                         F.substring("saledt", 12, 2).cast("int").alias("hour"),
                         F.upper(F.trim("tender")).alias("tender")).agg(
        F.sum(n).alias("lines"), F.sum(F.when(missing, n).otherwise(0)).alias("missing"),
        F.sum(F.when(changed, n).otherwise(0)).alias("changed")) \
        .join(F.broadcast(regions), "storeid", "left") \
        .withColumns({"region": F.coalesce("region", F.lit("NULL")), "storeid": F.col("storeid").cast("int")})


def difference_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    """The combinations in which missing or changed receipt lines gather far more than chance allows."""
    problems = F.array(*[F.struct(F.lit(p).alias("problem"), F.col(p).alias("problem_lines")) for p in ("missing", "changed")])
    return hotspots(line_problems(spark, folder).select(*ATTRIBUTES, "lines", F.inline(problems)), ATTRIBUTES)
