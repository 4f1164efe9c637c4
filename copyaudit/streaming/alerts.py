"""Alerts for receipt lines that are overdue in the serving store, from two streams.

Loads and writes of a line may arrive in any order, with any delay. What is
known of each line is kept as state, by groups of lines, so that reading and
storing it takes one step a group. While lines are loaded and not written, a
timer waits for the moment the next one is due, measured by the data's own
clock: the latest time seen in either stream. Each change of a line's alert
becomes one row of a log that Spark appends to exactly once, also over restarts.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import (ExpiredTimerInfo, StatefulProcessor, StatefulProcessorHandle,
                                                      TimerValues)

from copyaudit.sources.storage import job_folder
from copyaudit.sources.tables import table_path
from copyaudit.streaming.receipts import FILES_AT_ONCE, file_stream, run_available, state_on_disk

LINE = ["storeid", "receipt_no", "line_no"]
#: Microseconds since 1970 of a time without time zone.
MICROSECONDS = """unix_date(CAST(load_ts AS date)) * 86400000000L + hour(load_ts) * 3600000000L + minute(load_ts) * 60000000L
+ CAST(extract(SECOND FROM load_ts) * 1000000 AS bigint)"""
GRACE = _dt.timedelta(hours=1)
LOG = "storeid int, receipt_no bigint, line_no int, revision int, due long, written long"
"""Times in microseconds since 1970. A row without ``due`` withdraws the line's alert."""

#: Into how many groups lines are dealt. A stream that has begun cannot change it.
GROUPS = 512
#: Times that are not known.
NONE, NOT_WRITTEN = np.iinfo(np.int64).min, np.iinfo(np.int64).max
#: What is kept of a line. The bits of ``nulls`` say which parts of its key are NULL.
STATE = np.dtype([("storeid", "i4"), ("receipt_no", "i8"), ("line_no", "i4"), ("nulls", "i1"), ("loaded", "i8"),
                  ("written", "i8"), ("alert_due", "i8"), ("late_write", "i8"), ("revision", "i4")])
KNOWN = STATE.names[4:]


class OverdueLines(StatefulProcessor):
    """Keeps a group of receipt lines: each one's last load, its first write, and the alert last reported."""

    def __init__(self, grace: _dt.timedelta = GRACE):
        self.grace = grace // _dt.timedelta(microseconds=1)

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.group = handle.getValueState("group", "lines binary, timer long")

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues: TimerValues) -> Iterator[pd.DataFrame]:
        lines, timer = self._known()
        arrived = pd.concat([lines, *(_as_lines(some) for some in rows)], ignore_index=True)
        lines = arrived.groupby([*LINE, "nulls"], sort=False, as_index=False).agg(
            {name: "min" if name == "written" else "max" for name in KNOWN})
        yield from self._update(lines, timer, timerValues.getCurrentWatermarkInMs())

    def handleExpiredTimer(self, key: tuple, timerValues: TimerValues,
                           expiredTimerInfo: ExpiredTimerInfo) -> Iterator[pd.DataFrame]:
        yield from self._update(self._known()[0], None, timerValues.getCurrentWatermarkInMs())

    def _known(self) -> tuple[pd.DataFrame, int | None]:
        stored, timer = self.group.get() or (b"", None)
        return pd.DataFrame(np.frombuffer(stored, STATE)), timer

    def _update(self, lines: pd.DataFrame, timer: int | None, clock: int) -> Iterator[pd.DataFrame]:
        """Report the alerts that changed, and set the timer for the line that is due next."""
        is_loaded, is_written = lines["loaded"] != NONE, lines["written"] != NOT_WRITTEN
        due = lines["loaded"].where(is_loaded, 0) + self.grace
        # A timer fires once the clock, in whole milliseconds, has passed it.
        fires = due // 1000 - 1
        waits = is_loaded & ~is_written
        is_alert = waits & (fires < clock) | is_loaded & is_written & (lines["written"] > due)
        alert_due, late_write = due.where(is_alert, NONE), lines["written"].where(is_alert & is_written, NONE)
        changed = (alert_due != lines["alert_due"]) | (late_write != lines["late_write"])
        lines = lines.assign(alert_due=alert_due, late_write=late_write, revision=lines["revision"] + changed)
        later = fires[waits & (fires >= clock)]
        wanted = int(later.min()) if len(later) else None
        if timer != wanted:
            if timer is not None:
                self.handle.deleteTimer(timer)
            if wanted is not None:
                self.handle.registerTimer(wanted)
        self.group.update((lines[list(STATE.names)].to_records(index=False).astype(STATE).tobytes(), wanted))
        if changed.any():
            out = lines[changed]
            yield pd.DataFrame({
                **{name: out[name].astype("Int64").mask(out["nulls"] & 1 << i > 0) for i, name in enumerate(LINE)},
                "revision": out["revision"],
                "due": out["alert_due"].astype("Int64").mask(out["alert_due"] == NONE),
                "written": out["late_write"].astype("Int64").mask(out["late_write"] == NONE)})

    def close(self) -> None:
        pass


def _as_lines(rows: pd.DataFrame) -> pd.DataFrame:
    """Loads and writes as lines of which nothing else is known yet."""
    return rows[[*LINE, "nulls"]].assign(
        loaded=rows["at"].where(~rows["is_write"], NONE), written=rows["at"].where(rows["is_write"], NOT_WRITTEN),
        alert_due=NONE, late_write=NONE, revision=0)


def overdue_alert_log(spark: SparkSession, source_path: str, target_path: str, out: str, checkpoint: str,
                      max_files_per_trigger: int = FILES_AT_ONCE) -> DataFrame:
    """Process what has arrived in both tables since the last call, and return the log of all alerts so far.

    Only a thinned copy of each stream moves the clock. The rows themselves carry no time by which they could be late,
    so that none is dropped.
    """
    def side(path: str, store: str, is_write: bool, clock_only: bool) -> DataFrame:
        rows = file_stream(spark, path, spark.read.parquet(path).schema, max_files_per_trigger)
        at = F.expr(MICROSECONDS)
        clock = F.timestamp_micros(at) if clock_only else F.lit(None).cast("timestamp")
        line = [F.col(store).cast("int"), F.col("receipt_no"), F.col("line_no")]
        nulls = sum((F.when(c.isNull(), 1 << i).otherwise(0) for i, c in enumerate(line)), F.lit(0))
        return rows.where("load_ts IS NOT NULL").select(
            clock.alias("clock"), F.pmod(F.xxhash64(*line), F.lit(GROUPS)).cast("int").alias("group"),
            *[F.coalesce(c, F.lit(0)).alias(name) for c, name in zip(line, LINE)], nulls.alias("nulls"),
            F.lit(is_write).alias("is_write"), at.alias("at"))

    def both(clock_only: bool) -> DataFrame:
        return side(source_path, "storeid", False, clock_only).unionByName(side(target_path, "store_id", True, clock_only))

    ticks = both(True).withWatermark("clock", "0 seconds").where(F.col("clock") < F.lit("0001-01-02").cast("timestamp"))
    changes = ticks.unionByName(both(False)).groupBy("group").transformWithStateInPandas(
        OverdueLines(), LOG, "Append", "EventTime")
    with state_on_disk(spark):
        run_available(changes.writeStream.format("parquet").option("path", out).outputMode("append"), checkpoint)
    return spark.read.schema(LOG).parquet(out)


def current_alerts(log: DataFrame) -> DataFrame:
    """Each line's last reported alert; ``written_ts`` is NULL while it is open. Withdrawn alerts are gone."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    last = log.groupBy(*LINE).agg(F.max_by(F.struct("due", "written"), "revision").alias("last")).where("last.due IS NOT NULL")
    return last.select(*LINE, *[F.timestamp_add("MICROSECOND", f"last.{c}", epoch).alias(f"{c}_ts") for c in ("due", "written")])


def overdue_line_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Receipt lines that reached the serving store over an hour after their warehouse load, or are overdue still."""
    work = job_folder(spark, "overdue_lines", folder)
    return current_alerts(overdue_alert_log(spark, table_path(folder, "src_receipt_lines"), table_path(
        folder, "tgt_receipt_lines"), f"{work}/log", f"{work}/checkpoint"))
