"""Jobs over the whole span on a handful of receipt lines made up for the test, with answers worked out by hand."""

from __future__ import annotations

import datetime as dt
import hashlib
from decimal import Decimal

import pytest

from copyaudit.plans import estimates, receipts, span, suite
from copyaudit.streaming import receipts as streaming

DAY = dt.date(2016, 8, 18)
REST = {"sku": "x", "ean": 1, "unit_price": Decimal(1), "discount": 0.0, "promo": True, "tender": "cash", "cashier_id": 1,
        "member_id": 5, "remark": "ok", "refund_dt": None}


def at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(f"{DAY} {text}")


def source(store, sold, receipt, qty, amount, loaded="12:00:00", **other):
    return {**REST, "storeid": store, "saledt": at(sold), "receipt_no": receipt, "line_no": 1, "qty": qty,
            "amount": amount, "load_ts": at(loaded), "dt": str(DAY), **other}


def target(store, sold, receipt, qty, amount, loaded="12:10:00", **other):
    return {**REST, "store_id": store, "saledt": at(sold), "receipt_no": receipt, "line_no": 1, "qty": qty,
            "amt": Decimal(str(amount)), "load_ts": at(loaded), "sale_day": DAY, **other}


SOURCE = [source(1, "10:00:00", 11, 1, 10.0), source(1, "10:05:00", 12, 2, 5.0), source(2, "11:00:00", 13, 3, 7.5),
          source(2, "11:30:00", 14, 1, 2.0, tender="Cash", remark="a long remark")]
TARGET = [target(1, "10:00:00", 11, 1, 10.0), target(1, "10:05:00", 12, 9, 5.0, "12:01:00"),
          target(2, "12:30:00", 14, 1, 2.0, remark="a long"), target(2, "09:00:00", 19, 1, 1.0)]


def write(spark, folder, like, **tables):
    for name, rows in tables.items():
        schema = spark.read.parquet(f"{like}/{name}.parquet").schema
        data = [tuple(r[f.name] for f in schema.fields) for r in rows]
        spark.createDataFrame(data, schema).repartition(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def lines(spark, sf0001, tmp_path_factory):
    return write(spark, tmp_path_factory.mktemp("lines"), sf0001, src_receipt_lines=SOURCE, tgt_receipt_lines=TARGET)


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_where_copies_fail(spark, lines):
    assert rows(span.top_mismatch_stores(spark, lines)) == [(1, 2, 4), (2, 1, 1)]
    assert rows(span.first_mismatch_per_store(spark, lines)) == [
        (1, f"{DAY} 10:05:00", 12, 1, "changed"), (2, f"{DAY} 09:00:00", 19, 1, "extra")]
    assert rows(span.field_mismatch_by_store(spark, lines)) == [(1, "qty", 1)]
    keys = [(1, "10:05:00", 12), (2, "11:00:00", 13), (2, "11:30:00", 14), (2, "12:30:00", 14), (2, "09:00:00", 19)]
    leaves = {hashlib.md5(f"{s}|{DAY} {t}|{r}|1".encode()).hexdigest()[:3] for s, t, r in keys}
    assert {r.leaf for r in span.hash_range_diff(spark, lines, DAY).collect()} == leaves


def test_times_and_last_writes(spark, lines):
    assert rows(span.saledt_offset_detection(spark, lines)) == [(1, 2, 0, 2), (2, 2, 1, 1)]
    assert rows(span.replication_lag_quantiles(spark, lines)) == [(1, 2, 60.0, 600.0), (2, 1, 600.0, 600.0)]
    last = span.receipt_reconcile_last_write(spark, lines).first()
    assert (last.source_rows, last.missing_keys, last.extra_keys, last.changed_pairs) == (4, 2, 2, 1)


def test_causes(spark, lines):
    found = {(r.receipt_no, r.field): r.cause for r in estimates.mismatch_cause_labels(spark, lines, DAY).collect()}
    assert found == {(12, "qty"): "real_change", (14, "saledt"): "time_shift", (14, "tender"): "letter_case",
                     (14, "remark"): "truncation"}


def test_zero_is_a_value_and_one_is_no_prefix_of_twelve(spark, sf0001, tmp_path):
    folder = write(spark, tmp_path, sf0001, src_receipt_lines=[
        source(1, "10:00:00", 1, -1, 0.0), source(1, "10:00:00", 2, 1, None), source(1, "10:00:00", 3, 1, 1.0)],
        tgt_receipt_lines=[target(1, "10:00:00", 1, 0, 0), target(1, "10:00:00", 2, 12, 0), target(1, "10:00:00", 3, 1, 1.01)])
    found = {(r.receipt_no, r.field): r.cause for r in estimates.mismatch_cause_labels(spark, folder, DAY).collect()}
    assert found == {(1, "qty"): "real_change", (2, "qty"): "real_change", (3, "amount"): "rounding"}


def test_days_absent_from_a_side_count_zero(spark, sf0001, tmp_path):
    folder = write(spark, tmp_path, sf0001, src_receipt_lines=[source(1, "10:00:00", 1, 1, 0.1)] * 3, tgt_receipt_lines=[
        target(1, "10:00:00", 1, 1, 1, sale_day=DAY + dt.timedelta(1))])
    counts = {(r.day, r.side): (r.rows, round(r.keys_est)) for r in span.approx_key_counts(spark, folder).collect()}
    assert counts == {(DAY, "source"): (3, 1), (DAY, "target"): (0, 0), (DAY + dt.timedelta(1), "source"): (0, 0),
                      (DAY + dt.timedelta(1), "target"): (1, 1)}
    totals = {r.day: (r.s_lines, r.s_amount, r.t_amount) for r in span.store_day_amount_totals(spark, folder).collect()}
    assert totals[DAY] == (3, 0.3, 0.0)  # 0.1 + 0.1 + 0.1 as doubles is 0.30000000000000004


def test_hot_key_is_counted_without_pairs(spark, sf0001, tmp_path):
    many = spark.range(100_000)
    folder = write(spark, tmp_path, sf0001, src_receipt_lines=SOURCE[:1], tgt_receipt_lines=TARGET[:1])
    for table in ("src_receipt_lines", "tgt_receipt_lines"):
        one = spark.read.parquet(f"{folder}/{table}.parquet").drop("qty")
        one.crossJoin(many.selectExpr("cast(id as int) as qty")).write.parquet(f"{folder}/hot/{table}.parquet")
    counts = dict(rows(receipts.receipt_field_mismatch_counts(spark, f"{folder}/hot", DAY)))
    assert counts["qty"] == 100_000 ** 2 - 100_000 and sum(counts.values()) == counts["qty"]


def test_columns_and_roles(spark, sf0001):
    kept = {(r.side, r.column_name): r.kept for r in receipts.drop_unkept_timestamps(spark, sf0001).collect()}
    assert {k for k, v in kept.items() if not v} == {(s, c) for s in ("source", "target") for c in ("refund_dt", "load_ts")}
    aligned = {r.column_name: (r.source_type, r.target_type, r.same_family) for r in
               receipts.schema_alignment(spark, sf0001).collect()}
    assert aligned["amount"] == ("double", "decimal(18,4)", True) and aligned["dt"] == ("string", None, False)
    roles = {(r.case_name, r.column_name): r.role for r in suite.compared_fields(spark, sf0001, DAY).collect()}
    assert roles[("receipt_lines", "receipt_no")] == "key" and roles[("receipt_lines", "qty")] == "compared"
    names = {r.target_column: r.source_column for r in estimates.column_mapping_inference(spark, sf0001).collect()}
    assert names["store_id"] == "storeid" and names["amt"] == "amount"


def test_stream_forgets_differences_that_later_files_settle(spark, sf0001, tmp_path):
    same = [{**{k: v for k, v in s.items() if k not in ("storeid", "amount", "dt")}, "store_id": s["storeid"],
             "amt": Decimal(str(s["amount"])), "sale_day": DAY} for s in SOURCE]
    folder = write(spark, tmp_path, sf0001, src_receipt_lines=SOURCE, tgt_receipt_lines=same[:2])
    stream, work = f"{folder}/tgt_receipt_lines.parquet", str(tmp_path / "work")
    first = streaming.stream_key_diff(spark, folder, work, target_path=stream)
    assert {(r.kind, r.receipt_no) for r in first.collect()} == {("missing", 13), ("missing", 14)}
    schema = spark.read.parquet(stream).schema
    spark.createDataFrame([tuple(r[f.name] for f in schema.fields) for r in same[2:]], schema).write.mode("append").parquet(stream)
    assert streaming.stream_key_diff(spark, folder, work, target_path=stream).count() == 0
