"""Tracing missing rows of linked tables back to the few whose absence explains the rest."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from copyaudit.sources.sinks import kept


@dataclass(frozen=True)
class Linked:
    """A table among linked ones: its key, if it has one, and which table each of its referring columns points to."""

    key: str | None = None
    refers: Mapping[str, str] = field(default_factory=dict)


def root_causes(missing: Mapping[str, DataFrame], tables: Mapping[str, Linked]) -> DataFrame:
    """Per root and table how many missing rows the root explains: root_table, root_key, table_name, missing_rows.

    ``missing`` has the rows that each table lacks, ``tables`` the links, with every table after those it refers to. A
    root is a missing row that refers to no missing row. It explains itself and whatever refers to it, directly or
    through others. A row with several roots counts once under each; repeated rows each count. Tables without a key
    can't be referred to, and their rows only are roots with a NULL key.

    Rows that refer to the same rows have the same roots. So they are counted together before they are traced.
    """
    roots: dict[str, DataFrame] = {}
    counted = []
    for name, table in tables.items():
        own = [table.key] if table.key else []
        rows = missing[name].groupBy(*own, *table.refers).agg(F.count(F.lit(1)).alias("rows")) \
            .withColumn("__row", F.monotonically_increasing_id())
        rows = kept(rows.select("__row", "rows", (F.col(table.key) if table.key else F.lit(None)).cast("bigint").alias("__key"),
                                *[F.col(c).cast("bigint").alias(f"__{c}") for c in table.refers]), f"missing-{name}")
        through = [rows.join(roots[target].withColumnRenamed("of", f"__{c}"), f"__{c}").select(
            "__row", "rows", "__key", "root_table", "root_key") for c, target in table.refers.items()]
        explained = reduce(DataFrame.unionByName, through).distinct() if through else None
        first = rows if explained is None else rows.join(explained.select("__row").distinct(), "__row", "left_anti")
        first = first.select("__row", "rows", "__key", F.lit(name).alias("root_table"), F.col("__key").alias("root_key"))
        traced = kept(first if explained is None else first.unionByName(explained), f"roots-{name}")
        roots[name] = traced.select(F.col("__key").alias("of"), "root_table", "root_key").where("of IS NOT NULL").distinct()
        counted.append(traced.groupBy("root_table", "root_key").agg(F.sum("rows").alias("missing_rows")).select(
            "root_table", "root_key", F.lit(name).alias("table_name"), "missing_rows"))
    return reduce(DataFrame.unionByName, counted)
