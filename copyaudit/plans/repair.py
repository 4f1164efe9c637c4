"""Repairing the serving store's receipt lines from the warehouse, on a copy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from copyaudit.functions.normalize import normalize
from copyaudit.plans.receipts import source_table, target_table
from copyaudit.sources.sinks import kept

KEY = ["store_id", "saledt", "receipt_no", "line_no"]
COMPARED = ["sku", "ean", "qty", "unit_price", "amt", "discount", "promo", "tender", "cashier_id", "member_id"]
VALUES = [*COMPARED, "remark", "refund_dt"]


def in_store_form(source: DataFrame, like: DataFrame) -> DataFrame:
    """Warehouse rows as the serving store would hold them: its names, types and precision."""
    def number(name: str) -> Column:
        return F.when(~F.isnan(F.col(name).cast("double")), F.col(name))

    milliseconds = F.date_trunc("millisecond", F.col("saledt") + F.expr("INTERVAL '0.0005' SECOND")).cast("timestamp_ntz")
    changed = {"store_id": F.col("storeid"), "saledt": milliseconds, "amt": number("amount"), "discount": number("discount"),
               "remark": F.left("remark", F.lit(1000))}
    return source.select(*[changed.get(name, F.col(name)).cast(like.schema[name].dataType).alias(name)
                           for name in [*KEY, *VALUES, "load_ts"]])


def _prepared(rows: DataFrame, *kept: str) -> DataFrame:
    """The columns ``kept`` as they are, and the compared ones as reconciliation prepares them (``compared``)."""
    ready, _ = normalize(rows.select(F.struct(*kept).alias("kept"), *COMPARED))
    return ready.select("kept.*", F.struct(*COMPARED).alias("compared"))


def _current_rows(source: DataFrame) -> DataFrame:
    """Per key the row with the greatest ``load_ts``, and whether several different rows have it.

    Rows cross the network once: the greatest and the smallest of the latest rows differ exactly if there are several.
    """
    row, epoch = F.struct(*VALUES).alias("row"), F.lit("1970-01-01").cast("timestamp_ntz")
    found = source.groupBy(F.struct(*KEY).alias("key")).agg(
        F.max(F.struct("load_ts", row))["row"].alias("row"),
        F.min(F.struct(F.col("load_ts").isNull(), epoch - F.col("load_ts"), row))["row"].alias("smallest"))
    return found.select("key", "row", (~F.col("row").eqNullSafe(F.col("smallest"))).alias("is_conflict"))


def find_repairs(source: DataFrame, target: DataFrame) -> DataFrame:
    """What makes ``target`` match ``source``: one row per key that needs an insert, update or delete.

    A key with several different latest rows in the warehouse is a conflict,
    which people must settle. Repeated equal rows need no repair.
    """
    latest = _current_rows(in_store_form(source, target))
    current = _prepared(latest.select("*", *[f"row.{c}" for c in COMPARED]), "key", "row", "is_conflict")
    held = _prepared(target.withColumn("held_key", F.struct(*KEY)), "held_key").groupBy("held_key") \
        .agg(F.collect_set("compared").alias("held"))
    action = F.when(F.col("is_conflict"), "conflict").when(F.col("held").isNull(), "insert") \
        .when(F.col("key").isNull(), "delete") \
        .when(F.exists("held", lambda old: ~old.eqNullSafe(F.col("compared"))), "update")
    found = current.join(held, current["key"] == held["held_key"], "full").select(
        action.alias("action"), F.coalesce("key", "held_key").alias("key"), "row").where("action IS NOT NULL")
    carried = F.when(F.col("action").isin("insert", "update"), F.col("row"))
    return found.select("action", F.col("key.store_id"), F.to_date("key.saledt").alias("sale_day"),
                        *[F.col(f"key.{k}") for k in KEY[1:]], *[carried[v].alias(v) for v in VALUES])


def apply_repairs(target: DataFrame, repairs: DataFrame) -> DataFrame:
    """``target`` with inserts, updates and deletes applied; conflicts stay as they are."""
    settled = repairs.where("action <> 'conflict'")
    untouched = target.join(settled.select(KEY), KEY, "left_anti").select(target.columns)
    written = settled.where("action <> 'delete'").withColumn("load_ts", F.localtimestamp())
    return untouched.unionByName(written.select(target.columns))


def serving_store_repair(spark: SparkSession, folder: str) -> DataFrame:
    """The repairs of all receipt lines, stored as a table, tried on a copy of the serving store and proved there."""
    source, target = source_table(spark, folder), target_table(spark, folder)
    repairs = kept(find_repairs(source, target), "repairs")
    repaired = kept(apply_repairs(target, repairs), "repaired-lines")
    left = find_repairs(source, repaired).where("action <> 'conflict'").count()
    if left:
        raise RuntimeError(f"{left} keys still differ in the repaired copy")
    return repairs
