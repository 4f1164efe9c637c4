"""Writing findings: tables whose partitions are replaced one by one, and keyed merges."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from copyaudit.sources.storage import exists, remove, storage_root


def write_report(result: DataFrame, path: str, format: str = "parquet", partition_by: Sequence[str] = (),
                 mode: str = "overwrite") -> None:
    """Write a result table. With ``partition_by`` and overwrite, only the partitions present in
    ``result`` are replaced; every other partition stays untouched."""
    writer = result.write.format(format).mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by).option("partitionOverwriteMode", "dynamic")
    writer.save(path)


def read_report(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame | None:
    """The stored table at ``path``, or None when nothing was written there yet.

    Pass ``schema`` where a table may hold no row at all.
    """
    if not exists(spark, path):
        return None
    return (spark.read.schema(schema) if schema else spark.read).parquet(path)


def partition_path(path: str, **values: object) -> str:
    """The folder of one partition, named as Spark names it."""
    def escaped(value: object) -> str:
        return re.sub(r"""[\x00-\x1f"#%'*/:=?\\\x7f{\[\]^]""", lambda m: f"%{ord(m[0]):02X}", str(value))
    return "/".join([path.rstrip("/"), *(f"{name}={escaped(value)}" for name, value in values.items())])


def replace_partition(result: DataFrame, path: str, **values: object) -> None:
    """Make ``result`` the whole content of one partition, also when it has no row."""
    result.write.mode("overwrite").parquet(partition_path(path, **values))


def replace_partitions(result: DataFrame, path: str, column: str, values: Iterable[object]) -> None:
    """Replace the partitions ``values`` of ``column``, also those for which ``result`` has no row.

    ``result`` is computed once, into a folder that this call makes and removes.
    """
    spark, staging = result.sparkSession, f"{path.rstrip('/')}_staging_{uuid.uuid4().hex}"
    result.write.parquet(staging)
    try:
        rows = spark.read.schema(result.schema).parquet(staging)
        filled = {r[0] for r in rows.select(column).distinct().collect()}
        write_report(rows, path, partition_by=[column])
        for value in set(values) - filled:
            replace_partition(rows.drop(column).limit(0), path, **{column: value})
    finally:
        remove(spark, staging)


def kept(df: DataFrame, name: str) -> DataFrame:
    """``df`` computed once into the session's shared folder, so that all who read it see the same rows."""
    path = f"{storage_root(df.sparkSession).rstrip('/')}/copyaudit/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def merge_by_key(spark: SparkSession, path: str, updates: DataFrame, keys: Sequence[str],
                 partition_by: Sequence[str]) -> None:
    """Upsert ``updates`` into the table at ``path`` on ``keys``.

    Rows with a key in ``updates`` are replaced, new keys inserted, all
    other rows kept. ``updates`` is computed once. Only partitions that it
    touches are rewritten: their merged rows are staged in a folder this call
    creates, then swapped in with a dynamic partition overwrite, so a
    failure part-way never leaves a partition half written.
    """
    if not set(partition_by) <= set(keys):
        raise ValueError("partition columns must be part of the merge key")
    staging = f"{path.rstrip('/')}_staging_{uuid.uuid4().hex}"
    write_report(updates, f"{staging}/updates")
    try:
        updates = spark.read.schema(updates.schema).parquet(f"{staging}/updates")
        current = read_report(spark, path)
        if current is None:
            write_report(updates, path, partition_by=partition_by)
            return
        touched = updates.select(*partition_by).distinct()
        kept = current.join(touched, list(partition_by), "left_semi").join(
            updates.select(*keys), list(keys), "left_anti")
        write_report(kept.unionByName(updates.select(*current.columns)), f"{staging}/merged", partition_by=partition_by)
        write_report(spark.read.schema(current.schema).parquet(f"{staging}/merged"), path, partition_by=partition_by)
    finally:
        remove(spark, staging)
