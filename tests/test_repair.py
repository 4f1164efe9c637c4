"""Repairs of the serving store on lines made up for the test, and the law that a repaired copy needs none."""

from __future__ import annotations

import pytest

from copyaudit.plans.receipts import source_table, target_table
from copyaudit.plans.repair import apply_repairs, find_repairs, serving_store_repair
from tests.test_hand_made_lines import DAY, at, source, target, write


def test_actions(spark, sf0001, tmp_path):
    folder = write(spark, tmp_path, sf0001, src_receipt_lines=[
        source(1, "10:00:00.000400", 1, 1, 1.00004), source(1, "10:00:00", 2, 1, float("nan")),
        source(1, "10:00:00", 2, 5, 2.0, "13:00:00"), source(1, "10:00:00", 3, 1, 1.0), source(1, "10:00:00", 4, 1, 1.0),
        source(1, "10:00:00", 4, 2, 1.0), source(1, "23:59:59.999700", 5, 1, 1.0, remark="r" * 1500)],
        tgt_receipt_lines=[target(1, "10:00:00", 1, 1, 1), target(1, "10:00:00", 1, 1, 1), target(1, "10:00:00", 2, 1, 2),
                           target(1, "10:00:00", 4, 1, 1), target(1, "10:00:00", 9, 1, 1)])
    found = {r.receipt_no: r for r in serving_store_repair(spark, folder).collect()}
    assert {k: r.action for k, r in found.items()} == {2: "update", 3: "insert", 4: "conflict", 5: "insert", 9: "delete"}
    assert found[2].qty == 5 and found[4].qty is None and found[9].sku is None and found[9].sale_day == DAY
    assert (found[5].saledt - at("00:00:00")).days == 1 and found[5].sale_day.day == DAY.day + 1
    assert len(found[5].remark) == 1000


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_a_repaired_copy_needs_no_repair(spark, data_dir, folder_name):
    folder = f"{data_dir}/{folder_name}"
    lines, store = source_table(spark, folder), target_table(spark, folder)
    repairs = find_repairs(lines, store)
    actions = {r.action: r["count"] for r in repairs.groupBy("action").count().collect()}
    assert actions["insert"] and actions["update"] and actions["delete"]
    again = find_repairs(lines, apply_repairs(store, repairs)).groupBy("action").count().collect()
    assert {r.action: r["count"] for r in again} == {k: v for k, v in actions.items() if k == "conflict"}


def test_each_table_crosses_the_network_once(spark, sf0001):
    plan = find_repairs(source_table(spark, sf0001), target_table(spark, sf0001))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2
