"""Store master reconciliation, including list, map and record columns.

Lists compare element by element in order, maps as sets of entries and
records field by field with NULL equal to NULL at every level. Text
compares by exact code points, so a name in decomposed Unicode differs from
its composed spelling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from copyaudit.operators.comparison import Comparison
from copyaudit.operators.prepare import drop_columns, rename_columns
from copyaudit.sources.tables import read_parquet_table

SOURCE_TABLE = "src_stores"
TARGET_TABLE = "tgt_stores"
KEYS = ["storeid"]
IGNORE = ["updated_at"]


def store_comparison(spark: SparkSession, folder: str) -> Comparison:
    source = drop_columns(read_parquet_table(spark, folder, SOURCE_TABLE), ["dt"])
    target = rename_columns(read_parquet_table(spark, folder, TARGET_TABLE), {"store_id": "storeid"})
    return Comparison(source, target, KEYS, "*", IGNORE)


def store_master_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """One verdict row for the store master."""
    return store_comparison(spark, folder).summary()


def store_master_key_diffs(spark: SparkSession, folder: str) -> DataFrame:
    """Stores in only one master: 'missing' from the serving store or 'extra' there."""
    census = store_comparison(spark, folder).census()
    side = F.when(F.col("target_n") == 0, F.lit("missing")).otherwise(F.lit("extra"))
    return census.where((F.col("source_n") == 0) | (F.col("target_n") == 0)).select(
        side.alias("side"), F.col("storeid").cast("int").alias("storeid"))


def store_master_value_diffs(spark: SparkSession, folder: str) -> DataFrame:
    """Every differing master-data field of each store present on both sides."""
    diffs = store_comparison(spark, folder).value_diffs()
    return diffs.select(F.col("storeid").cast("int").alias("storeid"), "field").distinct()


def orphan_store_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Receipt lines per store whose store has no row in the same side's store master.

    Lines are counted per store before the anti-join, so only one row per
    store meets the (small) master.
    """
    out = []
    for side, lines, key, master, mkey in (
            ("source", "src_receipt_lines", "storeid", SOURCE_TABLE, "storeid"),
            ("target", "tgt_receipt_lines", "store_id", TARGET_TABLE, "store_id")):
        per_store = read_parquet_table(spark, folder, lines).groupBy(F.col(key).cast("bigint").alias("storeid")) \
            .agg(F.count(F.lit(1)).alias("lines"))
        stores = read_parquet_table(spark, folder, master).select(F.col(mkey).cast("bigint").alias("storeid"))
        orphans = per_store.join(stores, per_store["storeid"].eqNullSafe(stores["storeid"]), "left_anti")
        out.append(orphans.select(F.lit(side).alias("side"), "storeid", "lines"))
    return out[0].unionByName(out[1])


def store_name_match(spark: SparkSession, folder: str, collation: str = "UNICODE_CI_AI") -> DataFrame:
    """Match the two store masters by name, ignoring case, accents and how characters are composed.

    Spark compares the names under ``collation``, also in the join itself. A store without a match has a row with the
    other id NULL; names that several stores share give all their pairs.
    """
    source, target = (read_parquet_table(spark, folder, table).select(
        id_column, F.col("store_name").alias(name), F.collate("store_name", collation).alias(f"{name}_any"))
        for table, id_column, name in (("src_stores", "storeid", "s"), ("tgt_stores", "store_id", "t")))
    return source.join(target, F.col("s_any") == F.col("t_any"), "full").select(
        "storeid", "store_id", (F.col("s") == F.col("t")).alias("same_text"))
