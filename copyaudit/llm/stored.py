"""Intermediate tables kept in the shared folder, so that lost executors never repeat long lineages."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from copyaudit.sources.storage import storage_root


def new_folder(spark: SparkSession, name: str) -> str:
    """A path under the session's shared checkpoint folder that nothing else uses."""
    return f"{storage_root(spark).rstrip('/')}/corpus-{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet in the shared folder and return it as read back."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
