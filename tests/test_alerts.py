"""Overdue-line alerts: the reference SQL, and made-up lines that arrive out of order over several restarts."""

from __future__ import annotations

import datetime as dt
import random

import pandas as pd
from pyspark.sql import functions as F

from copyaudit.plans import lines_reference as ref
from copyaudit.streaming.alerts import OverdueLines, current_alerts, overdue_alert_log, overdue_line_alerts
from copyaudit.streaming.receipts import dedup_source_stream
from tests.oracle import diff, duck, rows_of_duck, rows_of_spark

START = dt.datetime(2020, 3, 29, 0, 0, 0, 250)


def test_alerts_equal_reference_sql(spark, sf0001):
    expected = rows_of_duck(duck(sf0001), ref.OVERDUE_LINE_ALERTS)
    assert expected and diff(rows_of_spark(overdue_line_alerts(spark, sf0001)), expected) is None


def test_restarts_neither_repeat_nor_lose_alerts(spark, tmp_path):
    draw = random.Random(3)
    loads = [(1, line, 1, START + dt.timedelta(minutes=draw.randint(0, 400))) for line in range(80) for _ in range(draw.choice([1, 1, 2]))]
    writes = [(1, line, 1, at + dt.timedelta(minutes=draw.randint(-30, 200))) for _, line, _, at in loads if draw.random() < 0.7]
    draw.shuffle(loads)
    draw.shuffle(writes)
    source, target, seen = str(tmp_path / "source"), str(tmp_path / "target"), 0
    for part in range(4):
        for path, rows, store in ((source, loads, "storeid"), (target, writes, "store_id")):
            spark.createDataFrame(rows[part::4], f"{store} int, receipt_no bigint, line_no int, load_ts timestamp_ntz") \
                .coalesce(1).write.mode("append").parquet(path)
        log = overdue_alert_log(spark, source, target, str(tmp_path / "log"), str(tmp_path / "progress"))
        assert log.count() >= seen
        seen = log.count()
        loaded, written = {}, {}
        for _, line, _, at in (r for p in range(part + 1) for r in loads[p::4]):
            loaded[line] = max(at, loaded.get(line, at))
        for _, line, _, at in (r for p in range(part + 1) for r in writes[p::4]):
            written[line] = min(at, written.get(line, at))
        now, hour = max([*loaded.values(), *written.values()]), dt.timedelta(hours=1)
        expected = {(1, line, 1, at + hour, written.get(line)) for line, at in loaded.items()
                    if (written[line] > at + hour if line in written else at + hour <= now)}
        assert set(map(tuple, current_alerts(log).collect())) == expected
    again = overdue_alert_log(spark, source, target, str(tmp_path / "log"), str(tmp_path / "progress"))
    assert again.count() == seen
    assert again.groupBy("receipt_no", "revision").count().where("count > 1").isEmpty()
    numbered = again.groupBy("receipt_no").agg(F.max("revision").alias("last"), F.count("revision").alias("n"))
    assert numbered.where("last != n").isEmpty()


class CountedState:
    """Stands for Spark's state of one group: keeps a value and a timer, and counts how often the value is used."""

    def __init__(self):
        self.value, self.timers, self.used = None, set(), 0

    def getValueState(self, name: str, schema: str):
        return self

    def get(self):
        self.used += 1
        return self.value

    def update(self, value: tuple) -> None:
        self.used += 1
        self.value = value

    def registerTimer(self, at: int) -> None:
        self.timers.add(at)

    def deleteTimer(self, at: int) -> None:
        self.timers.remove(at)


class Clock:
    def __init__(self, now: int):
        self.now = now

    def getCurrentWatermarkInMs(self) -> int:
        return self.now


def test_state_is_read_and_stored_once_for_many_lines():
    hour, n, state, lines = 3_600_000, 5_000, CountedState(), OverdueLines()
    lines.init(state)
    rows = pd.DataFrame({"storeid": 1, "receipt_no": range(n), "line_no": 1, "nulls": 0, "is_write": False,
                         "at": [1000 * i for i in range(n)]})
    assert not list(lines.handleInputRows((7,), iter([rows[:3000], rows[3000:]]), Clock(0)))
    assert state.used == 2 and state.timers == {hour - 1}
    reported = pd.concat(lines.handleExpiredTimer((7,), Clock(hour + 1000), None))
    assert reported["receipt_no"].tolist() == list(range(1001)) and reported["written"].isna().all()
    written = rows[:10].assign(is_write=True, at=5)
    withdrawn = pd.concat(lines.handleInputRows((7,), iter([written]), Clock(hour + 1000)))
    assert withdrawn["receipt_no"].tolist() == list(range(10)) and withdrawn["due"].isna().all()
    assert set(withdrawn["revision"]) == {2}


def test_null_is_a_key_like_any_other(spark, tmp_path):
    schema = "int, receipt_no bigint, line_no int, load_ts timestamp_ntz"
    late = START + dt.timedelta(hours=3)
    loads = [(None, 10 ** 16 + 1, 1, START), (0, 10 ** 16 + 1, 1, START), (1, None, None, START), (1, 0, 0, START), (1, 2, 3, None)]
    spark.createDataFrame(loads, f"storeid {schema}").write.parquet(str(tmp_path / "source"))
    spark.createDataFrame([(None, 10 ** 16 + 1, 1, late), (1, 0, 0, START), (1, 0, 0, None)], f"store_id {schema}") \
        .write.parquet(str(tmp_path / "target"))
    log = overdue_alert_log(spark, *(str(tmp_path / f) for f in ("source", "target", "log", "progress")))
    due = START + dt.timedelta(hours=1)
    assert set(map(tuple, current_alerts(log).collect())) == {
        (None, 10 ** 16 + 1, 1, due, late), (0, 10 ** 16 + 1, 1, due, None), (1, None, None, due, None)}


def test_rows_half_a_millisecond_apart_are_no_repeats(spark, tmp_path):
    rows = [(1, START), (1, START + dt.timedelta(microseconds=500)), (1, START), (None, START)]
    spark.createDataFrame(rows, "a int, at timestamp_ntz").write.parquet(str(tmp_path / "in"))
    out = dedup_source_stream(spark, str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "progress"))
    assert out.count() == 3
