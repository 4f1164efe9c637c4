"""Reading the two sides: catalog queries, connector tables and day slices."""

from __future__ import annotations

import datetime as _dt
import os
from collections.abc import Iterable, Mapping
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from copyaudit.functions.types import TIMESTAMPS, col, resolve

SERVING_STORE_FORMAT = "org.apache.spark.sql.cassandra"


def read_query(spark: SparkSession, sql: str, args: Mapping[str, object] | None = None) -> DataFrame:
    """Run a SQL query against the session catalog; named ``:parameters`` are bound from ``args``."""
    return spark.sql(sql, args=dict(args)) if args else spark.sql(sql)


def read_table(spark: SparkSession, format: str = "parquet", path: str | None = None,
               options: Mapping[str, str] | None = None) -> DataFrame:
    """Load a table through any Spark data source (Parquet, ORC, JDBC, a serving-store connector...)."""
    reader = spark.read.format(format).options(**dict(options or {}))
    return reader.load(path) if path else reader.load()


def read_serving_table(spark: SparkSession, keyspace: str, table: str, format: str = SERVING_STORE_FORMAT,
                       options: Mapping[str, str] | None = None) -> DataFrame:
    """Load a serving-store table by keyspace and table name through its Spark connector."""
    opts = {"keyspace": keyspace.replace(" ", ""), "table": table.replace(" ", ""), **dict(options or {})}
    return read_table(spark, format, options=opts)


def table_path(folder: str, name: str) -> str:
    """Path of a Parquet table named ``name`` inside ``folder``."""
    return os.path.join(folder, f"{name}.parquet")


def read_parquet_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def register_tables(spark: SparkSession, folder: str, names: Iterable[str]) -> None:
    """Expose Parquet tables of ``folder`` to SQL under their own names."""
    for name in names:
        read_parquet_table(spark, folder, name).createOrReplaceTempView(name)


def yesterday(spark: SparkSession) -> _dt.date:
    """Yesterday in the session time zone."""
    zone = ZoneInfo(spark.conf.get("spark.sql.session.timeZone") or "UTC")
    return _dt.datetime.now(zone).date() - _dt.timedelta(days=1)


def as_date(day: str | _dt.date | None, spark: SparkSession | None = None) -> _dt.date:
    if day is None:
        if spark is None:
            raise ValueError("a day or a session is required")
        return yesterday(spark)
    if isinstance(day, _dt.datetime):
        return day.date()
    if isinstance(day, _dt.date):
        return day
    return _dt.date.fromisoformat(str(day).strip())


def date_slice(df: DataFrame, column: str, day: str | _dt.date | None = None) -> DataFrame:
    """Rows of one day, yesterday by default.

    The predicate compares the raw column with a literal of its own type so
    that it reaches the scan as a pushed filter (and prunes partitions):
    text columns equal ``'yyyy-MM-dd'``, date columns equal the date, and
    timestamp columns fall in ``[day, day + 1)``.
    """
    name = resolve(df, column)
    if name is None:
        raise ValueError(f"slice column {column!r} is absent")
    d = as_date(day, df.sparkSession)
    dtype = df.schema[name].dataType
    c = col(name)
    if isinstance(dtype, T.StringType):
        return df.where(c == F.lit(d.isoformat()))
    if isinstance(dtype, T.DateType):
        return df.where(c == F.lit(d))
    if isinstance(dtype, TIMESTAMPS):
        start = _dt.datetime.combine(d, _dt.time())
        lit = (lambda v: F.lit(v).cast("timestamp_ntz")) if isinstance(dtype, T.TimestampNTZType) \
            else (lambda v: F.lit(v).cast("timestamp"))
        return df.where((c >= lit(start.isoformat(sep=" "))) &
                        (c < lit((start + _dt.timedelta(days=1)).isoformat(sep=" "))))
    raise ValueError(f"cannot slice by a {dtype.simpleString()} column")


def substitute_day(text: str | None, day: str | _dt.date, token: str = "fordtreplacement") -> str | None:
    """Replace every run-day placeholder in configuration text by the day as 'yyyy-MM-dd'."""
    if text is None:
        return None
    return text.replace(token, as_date(day).isoformat())
