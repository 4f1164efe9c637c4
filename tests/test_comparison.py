"""Unit tests of the comparison core on small frames built here, plus a drifted copy of ``orders``."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from copyaudit import Comparison, Policy, ReconcileError
from copyaudit.operators.prepare import filter_rows, rename_columns
from copyaudit.sources.tables import read_parquet_table

SALES_SOURCE = """
SELECT storeid, CAST(saledt AS TIMESTAMP) AS saledt, item, qty, CAST(amount AS DOUBLE) AS amount, promo, width,
       TIMESTAMP '2016-08-16 01:00:00' AS load_ts, '2016-08-15' AS dt
FROM (VALUES
  (1, '2016-08-15 10:00:00.999', 'tea', 1,    '2.5',   true, 1),
  (2, '2016-08-15 10:00:00',     NULL,  NULL, 'NaN',   true, 1),
  (3, '2016-08-15 10:00:00',     'tea', 1,    '1.004', true, 1),
  (4, '2016-08-15 10:00:00',     'tea', 1,    '1.005', true, 1),
  (5, '2016-08-15 10:00:00',     'tea', 1,    '2.5',   NULL, 1),
  (6, '2016-08-15 10:00:00',     'tea', 1,    '2.5',   true, 1),
  (7, '2016-08-15 10:00:00',     'tea', 1,    '2.5',   true, 1),
  (9, '2016-08-15 10:00:00',     'tea', 1,    '2.5',   true, 1)
) AS v(storeid, saledt, item, qty, amount, promo, width)
"""

SALES_TARGET = """
SELECT store_id, TIMESTAMP '2016-08-15 10:00:00' AS saledt, item, qty, CAST(amt AS DECIMAL(18,4)) AS amt, promo,
       width, TIMESTAMP '2016-08-16 02:00:00' AS load_ts
FROM (VALUES
  (1, 'tea',  1, '2.5', true, 1),
  (2, 'null', 0, '0',   true, 1),
  (3, 'tea',  1, '1',   true, 1),
  (4, 'tea',  1, '1',   true, 1),
  (5, 'tea',  1, '2.5', NULL, 1),
  (6, 'tea',  1, '2.5', true, 2),
  (8, 'tea',  1, '2.5', true, 1),
  (9, 'tea',  1, '2.5', true, 1),
  (9, 'tea',  2, '2.5', true, 1)
) AS v(store_id, item, qty, amt, promo, width)
"""


@pytest.fixture(scope="module")
def sales(spark):
    src = spark.sql(SALES_SOURCE).drop("dt")
    tgt = rename_columns(spark.sql(SALES_TARGET), {"store_id": "storeid", "amt": "amount"})
    return Comparison(src, tgt, ["storeid", "saledt"])


def test_sales_summary(sales):
    r = sales.summary().first().asDict()
    assert r == dict(source_rows=8, target_rows=9, missing_keys=1, extra_keys=1, duplicate_keys=1, matched_pairs=8,
                     changed_pairs=3, same_pairs=5, skipped_columns="load_ts", count_ok=True, passed=False)


def test_sales_changed_fields(sales):
    diffs = {(r.storeid, r.field) for r in sales.value_diffs().collect()}
    assert diffs == {(4, "amount"), (6, "width"), (9, "qty")}
    assert {r.storeid for r in sales.missing_keys().collect()} == {7}
    assert {r.storeid for r in sales.extra_keys().collect()} == {8}


def test_sales_value_text(sales):
    row = [r for r in sales.value_diffs().collect() if r.field == "amount"][0]
    assert (row.source_value, row.target_value) == ("1.01", "1.00")


ORDERS_TARGET = """
SELECT o_orderkey AS order_id, o_custkey,
       CASE WHEN o_orderkey % 71 = 0 THEN 'X' ELSE o_orderstatus END AS o_orderstatus,
       CASE WHEN o_orderkey % 53 = 0 THEN o_totalprice + 1
            WHEN o_orderkey % 59 = 0 THEN o_totalprice + 0.001 ELSE o_totalprice END AS total,
       o_orderdate,
       CASE WHEN o_orderkey % 89 = 0 THEN NULL ELSE o_orderpriority END AS o_orderpriority
FROM orders WHERE o_orderkey % 97 <> 0
UNION ALL
SELECT o_orderkey + 10000000, o_custkey, o_orderstatus, o_totalprice, o_orderdate, o_orderpriority
FROM orders WHERE o_orderkey % 101 = 0
"""


@pytest.mark.parametrize("scale,expected,fields", [
    ("sf0.001", (1500, 1499, 16, 15, 0, 1484, 65, 1419), (0, 21, 28, 16)),
    ("sf0.01", (15000, 14994, 155, 149, 0, 14845, 649, 14196), (0, 209, 281, 167)),
])
def test_orders_drifted_copy(spark, data_dir, scale, expected, fields):
    orders = read_parquet_table(spark, f"{data_dir}/{scale}", "orders")
    orders.createOrReplaceTempView("orders")
    target = rename_columns(spark.sql(ORDERS_TARGET), {"order_id": "o_orderkey", "total": "o_totalprice"})
    cmp = Comparison(orders, target, ["o_orderkey"])
    r = cmp.summary().first()
    assert (r.source_rows, r.target_rows, r.missing_keys, r.extra_keys, r.duplicate_keys, r.matched_pairs,
            r.changed_pairs, r.same_pairs) == expected
    counts = {x.field: x.mismatches for x in cmp.field_mismatch_counts().collect()}
    assert counts == dict(zip(["o_custkey", "o_orderstatus", "o_totalprice", "o_orderpriority"], fields))
    assert "o_orderdate" in r.skipped_columns


def test_empty_sides_give_zero_counts(spark):
    empty = spark.createDataFrame([], "k int, v string")
    r = Comparison(empty, empty, ["k"]).summary().first()
    assert r.source_rows == 0 and r.matched_pairs == 0 and r.changed_pairs == 0 and r.passed is True


def test_null_keys_match_without_fill(spark):
    df = spark.createDataFrame([(None, "a")], "k string, v string")
    r = Comparison(df, df, ["k"], policy=Policy(fill_nulls=False)).summary().first()
    assert (r.missing_keys, r.extra_keys, r.matched_pairs, r.changed_pairs) == (0, 0, 1, 0)


def test_large_integer_keys_stay_distinct(spark):
    s = spark.createDataFrame([(100000000000,), (100000000001,)], "k bigint")
    t = spark.createDataFrame([(100000000000,)], "k bigint")
    r = Comparison(s, t, ["k"]).summary().first()
    assert (r.source_rows, r.missing_keys, r.matched_pairs) == (2, 1, 1)


def test_infinity_is_an_error_not_a_match(spark):
    s = spark.createDataFrame([(1, float("inf"))], "k int, x double")
    t = spark.createDataFrame([(1, float("-inf"))], "k int, x double")
    with pytest.raises(PySparkException):
        Comparison(s, t, ["k"]).summary().collect()


def test_nested_values_compare_by_value(spark):
    s = spark.sql("SELECT 1 AS k, DATE'2020-01-01' AS d, X'01' AS b, array(1, 2) AS a, "
                  "named_struct('x', 1, 'y', CAST(NULL AS STRING)) AS s, map('a', 1, 'b', 2) AS m")
    t = spark.sql("SELECT 1 AS k, DATE'2020-01-01' AS d, X'01' AS b, array(1, 2) AS a, "
                  "named_struct('x', 1, 'y', CAST(NULL AS STRING)) AS s, map('b', 2, 'a', 1) AS m")
    r = Comparison(s, t, ["k"]).summary().first()
    assert (r.matched_pairs, r.changed_pairs) == (1, 0)
    t2 = spark.sql("SELECT 1 AS k, DATE'2020-01-01' AS d, X'01' AS b, array(2, 1) AS a, "
                   "named_struct('x', 1, 'y', 'z') AS s, map('b', 2, 'a', 3) AS m")
    diffs = {r.field for r in Comparison(s, t2, ["k"]).value_diffs().collect()}
    assert diffs == {"a", "s", "m"}


def test_mixed_type_families_rejected_before_running(spark):
    s = spark.createDataFrame([(1, 5)], "k int, v int")
    t = spark.createDataFrame([(1, "5")], "k int, v string")
    with pytest.raises(ReconcileError):
        Comparison(s, t, ["k"])


def test_filters_keep_sql_meaning(spark):
    df = spark.createDataFrame([("X", 3, True, False, False), ("brand", 9, False, True, True)],
                               "brand string, q int, a boolean, b boolean, c boolean")
    assert filter_rows(df, "brand = 'X'").count() == 1
    assert filter_rows(df, "q BETWEEN 1 AND 5").count() == 1
    assert filter_rows(df, "a OR b AND c").count() == 2
    assert filter_rows(df, None).count() == 2


def test_rename_swaps(spark):
    df = spark.createDataFrame([(1, 2)], "a int, b int")
    r = rename_columns(df, {"a": "b", "b": "a"}).first()
    assert (r.a, r.b) == (2, 1)


def test_key_only_table(spark):
    s = spark.createDataFrame([(1,), (2,)], "k int")
    t = spark.createDataFrame([(1,)], "k int")
    cmp = Comparison(s, t, ["k"])
    r = cmp.summary().first()
    assert (r.missing_keys, r.changed_pairs) == (1, 0)
    assert cmp.changed().count() == 0


def test_awkward_column_names(spark):
    s = spark.createDataFrame([(1, "x", 2)], "`Key.Id` int, `a b` string, `we``ird` int")
    t = spark.createDataFrame([(1, "y", 2)], "`key.id` int, `A B` string, `we``ird` int")
    cmp = Comparison(s, t, ["key.id"])
    assert {r.field for r in cmp.value_diffs().collect()} == {"a b"}


def test_strict_policy_separates_null_from_fill(spark):
    s = spark.createDataFrame([(1, None, None)], "k int, v string, x double")
    t = spark.createDataFrame([(1, "null", 0.0)], "k int, v string, x double")
    assert Comparison(s, t, ["k"]).summary().first().changed_pairs == 0
    strict = Comparison(s, t, ["k"], policy=Policy(fill_nulls=False))
    assert {r.field for r in strict.value_diffs().collect()} == {"v", "x"}


def test_duplicate_keys_multiply_pairs(spark):
    s = spark.createDataFrame([(1, "a"), (1, "a"), (1, "b")], "k int, v string")
    t = spark.createDataFrame([(1, "a"), (1, "c")], "k int, v string")
    cmp = Comparison(s, t, ["k"])
    r = cmp.summary().first()
    assert (r.matched_pairs, r.same_pairs, r.changed_pairs, r.duplicate_keys) == (6, 2, 4, 1)
    assert cmp.changed().count() == 4
    assert cmp.pairs().where(F.col("s_v") == F.col("t_v")).count() == 2


def test_general_reconcile_api(spark, sales):
    from copyaudit.plans.reconcile import changed_preview, count_check, key_report, missing_focus_values, \
        reconcile, spot_check
    src = spark.sql(SALES_SOURCE)
    tgt = spark.sql(SALES_TARGET)
    result = reconcile(src, tgt, ["storeid", "saledt"], drop=["dt"], rename={"store_id": "storeid", "amt": "amount"},
                       where="store_id <> 8")
    r = result.summary.first()
    assert (r.missing_keys, r.extra_keys, r.changed_pairs) == (1, 0, 3)
    assert [x.storeid for x in missing_focus_values(result).collect()] == [7]
    assert [(x.rank, x.storeid) for x in key_report(result).collect()] == [(1, 7)]
    assert changed_preview(result, 2).count() == 2
    assert count_check(src, tgt).first().count_ok is True
    assert count_check(src, tgt, "equal").first().count_ok is False
    checked = {x.storeid: (x.target_n, x.changed) for x in spot_check(result, 100).collect()}
    assert checked[7] == (0, None) and checked[9] == (2, True) and checked[1] == (1, False)
    q3 = reconcile(src, tgt, ["storeid", "saledt"], drop=["dt"], rename={"store_id": "storeid", "amt": "amount"},
                   ignore_containing=["dt"])
    assert "width" not in q3.comparison.fields
