"""Reference SQL for the stock snapshot and store master jobs, written for DuckDB over the same tables.

``:day`` stands for the run day as 'yyyy-MM-dd' (see ``receipts_reference.for_day``).
"""

from __future__ import annotations

_STOCK_SIDES = """
WITH s AS (
  SELECT storeid, ean, snap_date, coalesce(on_hand, 0) AS on_hand,
         CAST(CAST(CASE WHEN unit_cost IS NULL OR isnan(unit_cost) THEN 0 ELSE unit_cost END AS VARCHAR)
              AS DECIMAL(38,2)) AS unit_cost,
         coalesce(shelf, 'null') AS shelf
  FROM src_stock_daily WHERE dt = ':day'),
t AS (
  SELECT store_id AS storeid, ean, snap_date, coalesce(on_hand, 0) AS on_hand,
         CAST(CAST(coalesce(unit_cost, 0) AS VARCHAR) AS DECIMAL(38,2)) AS unit_cost, coalesce(shelf, 'null') AS shelf
  FROM tgt_stock_daily WHERE snap_date = DATE ':day'),
c AS (
  SELECT storeid, ean, snap_date, sum(sn) AS source_n, sum(tn) AS target_n
  FROM (SELECT storeid, ean, snap_date, 1 AS sn, 0 AS tn FROM s UNION ALL SELECT storeid, ean, snap_date, 0, 1 FROM t)
  GROUP BY storeid, ean, snap_date),
f AS (
  SELECT s.storeid, s.ean, s.snap_date,
         CAST(s.on_hand IS DISTINCT FROM t.on_hand AS INTEGER) AS on_hand,
         CAST(s.unit_cost IS DISTINCT FROM t.unit_cost AS INTEGER) AS unit_cost,
         CAST(s.shelf IS DISTINCT FROM t.shelf AS INTEGER) AS shelf
  FROM s JOIN t ON s.storeid = t.storeid AND s.ean = t.ean AND s.snap_date = t.snap_date)
"""

STOCK_DAILY_RECONCILE = _STOCK_SIDES + """
SELECT *, 'count_ts,on_order,write_ts' AS skipped_columns, source_rows <= target_rows AS count_ok,
       source_rows <= target_rows AND missing_keys + extra_keys + duplicate_keys + changed_pairs = 0 AS passed
FROM (
  SELECT CAST(coalesce(sum(source_n), 0) AS BIGINT) AS source_rows,
         CAST(coalesce(sum(target_n), 0) AS BIGINT) AS target_rows,
         count(*) FILTER (WHERE target_n = 0) AS missing_keys, count(*) FILTER (WHERE source_n = 0) AS extra_keys,
         count(*) FILTER (WHERE source_n > 1 OR target_n > 1) AS duplicate_keys,
         (SELECT count(*) FROM f) AS matched_pairs,
         (SELECT count(*) FROM f WHERE on_hand + unit_cost + shelf > 0) AS changed_pairs,
         (SELECT count(*) FROM f WHERE on_hand + unit_cost + shelf = 0) AS same_pairs
  FROM c)
"""

STOCK_MISSING_KEYS = _STOCK_SIDES + """
SELECT CASE WHEN target_n = 0 THEN 'missing' ELSE 'extra' END AS side, storeid, ean, snap_date
FROM c WHERE source_n = 0 OR target_n = 0
"""

STOCK_CHANGED_ROWS = _STOCK_SIDES + "SELECT * FROM f WHERE on_hand + unit_cost + shelf > 0"

STORE_MASTER_KEY_DIFFS = """
SELECT 'missing' AS side, storeid FROM src_stores WHERE storeid NOT IN (SELECT store_id FROM tgt_stores)
UNION ALL
SELECT 'extra', store_id FROM tgt_stores WHERE store_id NOT IN (SELECT storeid FROM src_stores)
"""

ORPHAN_STORE_LINES = """
SELECT 'source' AS side, CAST(storeid AS BIGINT) AS storeid, count(*) AS lines FROM src_receipt_lines
WHERE storeid NOT IN (SELECT storeid FROM src_stores) GROUP BY storeid
UNION ALL
SELECT 'target', store_id, count(*) FROM tgt_receipt_lines
WHERE store_id NOT IN (SELECT store_id FROM tgt_stores) GROUP BY store_id
"""

STORE_NAME_MATCH = """
SELECT s.storeid, t.store_id, s.store_name = t.store_name AS same_text
FROM src_stores s FULL JOIN tgt_stores t
ON lower(strip_accents(nfc_normalize(s.store_name))) = lower(strip_accents(nfc_normalize(t.store_name)))"""
