"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ["src_receipt_lines", "tgt_receipt_lines", "src_stock_daily", "tgt_stock_daily", "src_stores",
          "tgt_stores", "check_cases"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return ("num", str(v.normalize()) if v == v.to_integral_value() else str(v))
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("num", repr(round(v, 9)))
    if isinstance(v, int):
        return ("num", str(v))
    if isinstance(v, dt.datetime):
        return ("ts", v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _dec_int(v):
    # Decimals with an integral value compare equal to ints: both normalise to their digits.
    if isinstance(v, tuple) and v and v[0] == "num":
        s = v[1]
        if "." in s:
            s = s.rstrip("0").rstrip(".") if "E" not in s else s
        return ("num", s)
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_dec_int(_norm(x)) for x in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> list[tuple]:
    return [tuple(_dec_int(_norm(x)) for x in r) for r in con.execute(sql).fetchall()]


def diff(spark_rows: list[tuple], duck_rows: list[tuple], ordered: bool = False) -> str | None:
    """None when the two results hold the same rows (as multisets, or in order when ``ordered``)."""
    if ordered:
        if spark_rows == duck_rows:
            return None
    elif Counter(spark_rows) == Counter(duck_rows):
        return None
    a, b = Counter(spark_rows), Counter(duck_rows)
    only_s = list((a - b).elements())[:5]
    only_d = list((b - a).elements())[:5]
    return (f"spark {len(spark_rows)} rows, duckdb {len(duck_rows)} rows; "
            f"only in spark: {only_s}; only in duckdb: {only_d}")
