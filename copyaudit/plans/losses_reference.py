"""Reference SQL (DuckDB) for the jobs on missing and extra receipt lines, stated plainly and without regard to cost."""

KEY_DIFFERENCE_CAUSES = """
WITH s AS (SELECT DISTINCT CAST(dt AS DATE) AS day, CAST(storeid AS BIGINT) AS storeid,
                  strftime(saledt, '%Y-%m-%d %H:%M:%S') AS saledt, receipt_no, line_no FROM src_receipt_lines),
t AS (SELECT DISTINCT sale_day AS day, store_id AS storeid,
             strftime(saledt, '%Y-%m-%d %H:%M:%S') AS saledt, receipt_no, line_no FROM tgt_receipt_lines),
d AS (SELECT 'missing' AS kind, * FROM (SELECT * FROM s EXCEPT SELECT * FROM t)
      UNION ALL SELECT 'extra', * FROM (SELECT * FROM t EXCEPT SELECT * FROM s)),
o AS (SELECT 'missing' AS kind, * FROM t UNION ALL SELECT 'extra', * FROM s)
SELECT day, kind, storeid, saledt, receipt_no, line_no,
       CASE WHEN NOT EXISTS (SELECT 1 FROM o WHERE o.kind = d.kind AND o.storeid = d.storeid
                             AND o.receipt_no = d.receipt_no AND o.line_no = d.line_no) THEN 'absent'
            WHEN EXISTS (SELECT 1 FROM o WHERE o.kind = d.kind AND o.storeid = d.storeid
                         AND o.receipt_no = d.receipt_no AND o.line_no = d.line_no AND o.day = d.day) THEN 'other_time'
            ELSE 'other_day' END AS cause
FROM d
"""

REVENUE_GAP_BY_REGION = """
WITH latest AS (SELECT DISTINCT * FROM src_receipt_lines s WHERE load_ts = (
    SELECT max(load_ts) FROM src_receipt_lines m WHERE m.storeid = s.storeid AND m.saledt = s.saledt
    AND m.receipt_no = s.receipt_no AND m.line_no = s.line_no)),
s AS (SELECT CAST(storeid AS BIGINT) AS storeid, CAST(saledt AS DATE) AS day, receipt_no, line_no,
             sum(CASE WHEN amount IS NULL OR isnan(amount) THEN 0 ELSE CAST(amount AS DECIMAL(28,4)) END) AS a
      FROM latest GROUP BY ALL),
t AS (SELECT store_id AS storeid, sale_day AS day, receipt_no, line_no, sum(coalesce(amt, 0)) AS a
      FROM (SELECT DISTINCT * FROM tgt_receipt_lines) GROUP BY ALL)
SELECT region, day, CAST(coalesce(sum(s.a), 0) AS DECIMAL(38,4)) AS source_amount,
       CAST(coalesce(sum(t.a), 0) AS DECIMAL(38,4)) AS target_amount,
       CAST(coalesce(sum(s.a) FILTER (t.a IS NULL), 0) AS DECIMAL(38,4)) AS missing_amount,
       CAST(coalesce(sum(t.a) FILTER (s.a IS NULL), 0) AS DECIMAL(38,4)) AS extra_amount,
       CAST(coalesce(sum(t.a - s.a), 0) AS DECIMAL(38,4)) AS changed_amount
FROM s FULL JOIN t USING (storeid, day, receipt_no, line_no) LEFT JOIN src_stores USING (storeid)
GROUP BY region, day
"""

MISSING_LINE_LEDGER = """
WITH runs AS (SELECT CAST(r AS DATE) AS run FROM range(DATE '2016-08-02', DATE '2016-09-07', INTERVAL 1 DAY) x(r)),
s AS (SELECT storeid, receipt_no, line_no, max(load_ts) AS loaded FROM src_receipt_lines GROUP BY ALL),
t AS (SELECT store_id AS storeid, receipt_no, line_no, min(load_ts) AS written FROM tgt_receipt_lines GROUP BY ALL),
o AS (SELECT storeid, receipt_no, line_no, run FROM s LEFT JOIN t USING (storeid, receipt_no, line_no), runs
      WHERE loaded < run + INTERVAL 6 HOUR AND (written IS NULL OR written >= run + INTERVAL 6 HOUR))
SELECT CAST(storeid AS INTEGER) AS storeid, receipt_no, line_no, min(run) AS first_run, count(*) AS runs_open,
       (SELECT min(run) FROM runs WHERE run > max(o.run)) AS resolved_run
FROM o GROUP BY storeid, receipt_no, line_no
"""
