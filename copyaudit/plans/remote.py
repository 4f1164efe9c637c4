"""Comparing receipt lines of two sites that exchange summaries only."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from copyaudit.operators.remote_difference import remote_difference
from copyaudit.plans.receipts import source_table, target_table
from copyaudit.plans.span import source_latest_rows
from copyaudit.plans.state import NATURAL_KEY

LINE_COLUMNS = {"storeid": "bigint", "receipt_no": "bigint", "line_no": "int", "ean": "bigint", "qty": "int",
                "unit_price": "decimal(18,4)"}


def remote_line_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Every receipt line, with its product, quantity and price, that only the warehouse or only the serving store holds.

    A line with a changed quantity appears once for each side. The warehouse counts with its latest loads.
    """
    source = source_latest_rows(source_table(spark, folder), NATURAL_KEY)
    target = target_table(spark, folder).withColumnRenamed("store_id", "storeid")
    return remote_difference(*(side.selectExpr(*[f"CAST({c} AS {t}) AS {c}" for c, t in LINE_COLUMNS.items()])
                               for side in (source, target)))
