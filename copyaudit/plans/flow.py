"""Breaks in the flow of receipts: outages and lasting shifts, found on each side alone."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from copyaudit.plans.receipts import source_table, target_table

FIRST_HOUR, HOURS, WEEK = _dt.datetime(2016, 8, 1), 672, 168
#: What one more period must gain in fit to be worth it.
PRICE = 15.0


def cheapest_cut(counts: np.ndarray, norms: np.ndarray, price: float = PRICE) -> list[int]:
    """Where to begin the periods of a series so that their total cost is least.

    A period with ``Y`` events where ``E`` were to be expected costs ``price - 2 * Y * log(Y / E)``, so that the level
    may change from one period to the next but each change has its price. Of equally cheap cuts the one with the fewest
    periods counts, then the one with each break as early as possible.
    """
    n = len(counts)
    events, expected = (np.concatenate([[0.0], np.cumsum(v)]) for v in (counts, norms))
    # From the end backwards, so that ties can prefer the earliest next break.
    cost, periods, after = np.zeros(n + 1), np.zeros(n + 1, int), np.full(n + 1, n)
    for start in reversed(range(n)):
        y, e = events[start + 1:] - events[start], expected[start + 1:] - expected[start]
        with np.errstate(divide="ignore", invalid="ignore"):
            gain = np.where(y > 0, 2 * y * np.log(y / e), 0.0)
        total = price - gain + cost[start + 1:]
        close = np.flatnonzero(total <= total.min() + 1e-9 * max(1.0, abs(total.min())))
        best = close[np.argmin(periods[start + 1 + close])]
        cost[start], periods[start], after[start] = total[best], 1 + periods[start + 1 + best], start + 1 + best
    starts, at = [], 0
    while at < n:
        starts.append(at)
        at = int(after[at])
    return starts


def flow_breaks(hourly: DataFrame) -> DataFrame:
    """Per side and store the periods of steady flow, from receipts by hour: side, storeid, hour and receipts.

    An hour's norm is what all stores of the side have on average at that hour of the week. A store's flow over four
    weeks is one row, so each store is cut in a single step of bounded size.
    """
    shape = "side string, storeid bigint, start_ts timestamp_ntz, end_ts timestamp_ntz, receipts bigint, level double"
    stores = hourly.groupBy("side").agg(F.count_distinct("storeid").alias("stores"))
    of_week = hourly.groupBy("side", (F.col("hour") % WEEK).alias("slot")).agg(F.sum("receipts").alias("receipts"))
    norms = of_week.join(stores, "side").groupBy("side").agg(F.map_from_entries(F.collect_list(F.struct(
        "slot", F.col("receipts") / F.col("stores") / (HOURS // WEEK)))).alias("norms"))
    flows = hourly.groupBy("side", "storeid").agg(F.map_from_entries(F.collect_list(F.struct("hour", "receipts"))).alias("flow"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for side, store, flow, norms in batch[["side", "storeid", "flow", "norms"]].itertuples(index=False):
                flow, norms = dict(flow), dict(norms)
                counts = np.array([flow.get(h, 0) for h in range(HOURS)], float)
                norm = np.array([norms.get(h % WEEK, 0.0) for h in range(HOURS)])
                starts = cheapest_cut(counts, norm)
                for a, b in zip(starts, [*starts[1:], HOURS]):
                    y, e = counts[a:b].sum(), norm[a:b].sum()
                    rows.append((side, store, FIRST_HOUR + _dt.timedelta(hours=a), FIRST_HOUR + _dt.timedelta(hours=b), int(y),
                                 float(y / e / (counts.sum() / norm.sum())) if e > 0 else None))
            yield pd.DataFrame(rows, columns=["side", "storeid", "start_ts", "end_ts", "receipts", "level"])

    # An explicit number, as Spark would merge these few but costly rows into one task.
    tasks = int(hourly.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return flows.join(F.broadcast(norms), "side").repartition(tasks, "side", "storeid").mapInPandas(cut, shape)


def receipt_flow_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """Outages and lasting shifts in each store's receipts, also those that both sides share and no comparison shows.

    ``level`` is the period's flow against the store's own average, hours of the week taken into account.
    """
    def by_hour(rows: DataFrame, side: str, store: str) -> DataFrame:
        hour = F.timestamp_diff("HOUR", F.lit(FIRST_HOUR).cast("timestamp_ntz"), "first")
        return rows.groupBy(F.col(store).cast("bigint").alias("storeid"), "receipt_no").agg(F.min("saledt").alias("first")) \
            .groupBy(F.lit(side).alias("side"), "storeid", hour.cast("int").alias("hour")).agg(F.count(F.lit(1)).alias("receipts"))

    return flow_breaks(by_hour(source_table(spark, folder), "source", "storeid").unionByName(
        by_hour(target_table(spark, folder), "target", "store_id")))
