"""Stored findings follow the tables: repaired copies, first runs without differences, failures and changed inputs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from copyaudit.plans import suite
from copyaudit.plans.cases import catalog_target
from copyaudit.sources.sinks import merge_by_key
from copyaudit.sources.storage import job_folder
from copyaudit.sources.tables import read_table

DAY = "2016-08-18"


@pytest.fixture(scope="module")
def repaired(spark, sf0001, tmp_path_factory):
    """A folder whose serving store holds exactly the warehouse rows of the day, each key once."""
    folder = str(tmp_path_factory.mktemp("repaired"))
    lines = spark.read.parquet(f"{sf0001}/src_receipt_lines.parquet").where(F.col("dt") == DAY).dropDuplicates(
        ["storeid", "saledt", "receipt_no", "line_no"]).where("amount IS NOT NULL")
    stock = spark.read.parquet(f"{sf0001}/src_stock_daily.parquet").where(F.col("dt") == DAY).dropDuplicates(["storeid", "ean"])
    stores = spark.read.parquet(f"{sf0001}/src_stores.parquet")
    for name, df in {
            "src_receipt_lines": lines, "src_stock_daily": stock, "src_stores": stores,
            "tgt_receipt_lines": lines.withColumnsRenamed({"storeid": "store_id", "amount": "amt"}).withColumn("sale_day", F.to_date("dt")).drop("dt"),
            "tgt_stock_daily": stock.withColumnRenamed("storeid", "store_id").withColumn("write_ts", F.col("count_ts")).drop("dt"),
            "tgt_stores": stores.withColumnRenamed("storeid", "store_id").drop("dt"),
            "check_cases": spark.read.parquet(f"{sf0001}/check_cases.parquet")}.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return folder


def differences(report) -> dict[str, int]:
    found: dict[str, int] = {}
    for row in report.collect():
        found[row.dataset] = found.get(row.dataset, 0) + row.rows_written
    return found


def test_findings_of_a_repaired_copy_replace_the_old_ones(spark, sf0001, repaired, tmp_path):
    store = str(tmp_path / "findings")
    before = differences(suite.write_findings(spark, sf0001, DAY, store))
    assert before["missing"] and before["changed"]
    after = differences(suite.write_findings(spark, repaired, DAY, store))
    assert after == {"summary": before["summary"], "missing": 0, "extra": 0, "changed": 0}


def test_first_run_without_differences(spark, repaired, tmp_path):
    found = differences(suite.write_findings(spark, repaired, DAY, str(tmp_path / "findings")))
    assert found["summary"] and found["missing"] == found["extra"] == found["changed"] == 0


def test_failed_case_runs_again_and_stops_no_other(spark, repaired, tmp_path):
    def broken(session, table):
        rows = catalog_target(session, table)
        return rows if table != "tgt_stores" else rows.withColumn("region", F.when(
            F.col("store_id") >= 0, F.raise_error(F.lit("the store is away\nfor now"))).otherwise(F.col("region")))

    store = str(tmp_path / "suite")
    first = {r.case_name: r for r in suite.run_daily_suite(spark, repaired, DAY, store, read_target=broken).collect()}
    assert "the store is away\nfor now" in first["store_master"].error and not first["store_master"].passed
    assert first["receipt_lines"].passed
    second = {r.case_name: r for r in suite.run_daily_suite(spark, repaired, DAY, store).collect()}
    assert second["store_master"].error is None and second["store_master"].source_rows > 0
    assert set(first) == set(second)


def test_changed_tables_get_another_folder(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "t.parquet"))
    before = job_folder(spark, "job", str(tmp_path))
    assert job_folder(spark, "job", str(tmp_path)) == before
    spark.range(4).write.mode("overwrite").parquet(str(tmp_path / "t.parquet"))
    assert job_folder(spark, "job", str(tmp_path)) != before


def test_history_keeps_one_row_per_day_and_case(spark, sf0001, tmp_path):
    days = [dt.date(2016, 8, 17), dt.date(2016, 8, 18)]
    history = suite.upsert_history(spark, sf0001, [days, days[1:]], str(tmp_path / "history")).collect()
    assert len(history) == len({(r.run_day, r.case_name) for r in history})
    one = {r.case_name: r.missing_keys for r in suite.run_daily_suite(spark, sf0001, days[1], str(tmp_path / "s")).collect()}
    assert {r.case_name: r.missing_keys for r in history if r.run_day == days[1]} == one


def test_merge_computes_its_updates_once(spark, tmp_path):
    computed = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            computed.add(len(batch))
            yield batch

    path = str(tmp_path / "merged")
    for start in (0, 5):
        updates = spark.range(start, start + 10).selectExpr("id", "id % 2 as part", f"{start} as v").mapInPandas(
            count, "id long, part long, v int")
        merge_by_key(spark, path, updates, ["id", "part"], ["part"])
    assert computed.value == 20
    assert sorted((r.id, r.v) for r in spark.read.parquet(path).collect()) == [(i, 0 if i < 5 else 5) for i in range(15)]


@pytest.mark.parametrize("format", ["orc", "json"])
def test_other_formats_read_the_same(spark, sf0001, tmp_path, format):
    rows = spark.read.parquet(f"{sf0001}/tgt_stores.parquet").select("store_id", "region")
    rows.write.format(format).save(str(tmp_path / "stores"))
    assert sorted(read_table(spark, format, str(tmp_path / "stores")).select(rows.columns).collect()) == sorted(rows.collect())
