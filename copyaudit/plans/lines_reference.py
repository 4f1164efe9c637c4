"""Reference SQL (DuckDB) for jobs that follow single receipt lines."""

_WAITS = """waits AS (
    SELECT storeid, loaded, written FROM
        (SELECT storeid, receipt_no, line_no, max(load_ts) AS loaded FROM src_receipt_lines GROUP BY ALL)
        JOIN (SELECT store_id AS storeid, receipt_no, line_no, min(load_ts) AS written FROM tgt_receipt_lines GROUP BY ALL)
        USING (storeid, receipt_no, line_no)
    WHERE written > loaded)"""

STALE_STORE_PERIODS = f"""
WITH {_WAITS},
opening AS (
    SELECT *, loaded > max(written) OVER (PARTITION BY storeid ORDER BY loaded, written
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) IS NOT FALSE AS opens FROM waits),
numbered AS (
    SELECT *, sum(CASE WHEN opens THEN 1 ELSE 0 END) OVER (PARTITION BY storeid ORDER BY loaded, written
        ROWS UNBOUNDED PRECEDING) AS period FROM opening),
waiting AS (
    SELECT a.storeid, a.period, a.loaded, count(*) AS open_now FROM
        (SELECT DISTINCT storeid, period, loaded FROM numbered) a
        JOIN numbered b ON a.storeid = b.storeid AND a.period = b.period AND b.loaded <= a.loaded AND a.loaded < b.written
    GROUP BY ALL)
SELECT storeid, min(loaded) AS start_ts, max(written) AS end_ts, count(*) AS lines, any_value(peak_lines) AS peak_lines
FROM numbered JOIN (SELECT storeid, period, max(open_now) AS peak_lines FROM waiting GROUP BY ALL) USING (storeid, period)
GROUP BY storeid, period"""

REMOTE_LINE_DIFF = """
WITH s AS (
    SELECT DISTINCT CAST(storeid AS BIGINT) AS storeid, receipt_no, line_no, ean, qty, CAST(unit_price AS DECIMAL(18,4)) AS unit_price
    FROM (SELECT *, max(load_ts) OVER (PARTITION BY storeid, saledt, receipt_no, line_no) AS latest FROM src_receipt_lines)
    WHERE load_ts = latest),
t AS (SELECT DISTINCT store_id AS storeid, receipt_no, line_no, ean, qty, unit_price FROM tgt_receipt_lines)
SELECT 'source' AS side, * FROM (FROM s EXCEPT FROM t) UNION ALL SELECT 'target', * FROM (FROM t EXCEPT FROM s)"""

OVERDUE_LINE_ALERTS = """
WITH lines AS (
    SELECT storeid, receipt_no, line_no, loaded + INTERVAL 1 HOUR AS due_ts, written_ts FROM
        (SELECT storeid, receipt_no, line_no, max(load_ts) AS loaded FROM src_receipt_lines GROUP BY ALL)
        LEFT JOIN (SELECT store_id AS storeid, receipt_no, line_no, min(load_ts) AS written_ts FROM tgt_receipt_lines GROUP BY ALL)
        USING (storeid, receipt_no, line_no)),
clock AS (SELECT greatest((SELECT max(load_ts) FROM src_receipt_lines), (SELECT max(load_ts) FROM tgt_receipt_lines)) AS now)
SELECT lines.* FROM lines, clock WHERE written_ts > due_ts OR (written_ts IS NULL AND due_ts <= now)"""
