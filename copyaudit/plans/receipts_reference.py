"""Reference SQL for the receipt jobs, written for DuckDB over the same tables.

Each constant states what one receipt job returns, by brute force (explicit
pair joins, no shortcuts), so tests can compare the Spark jobs with an
independent engine. ``:day`` stands for the run day as 'yyyy-MM-dd'; use
:func:`for_day` to fill it in. Tables are referenced by their own names.
"""

from __future__ import annotations

FIELDS = ["sku", "ean", "qty", "unit_price", "amount", "discount", "promo", "tender", "cashier_id", "member_id"]


def _dec(expr: str, fill: bool) -> str:
    inner = f"CASE WHEN {expr} IS NULL OR isnan({expr}) THEN 0 ELSE {expr} END" if fill \
        else f"CASE WHEN isnan({expr}) THEN NULL ELSE {expr} END"
    return f"CAST(CAST({inner} AS VARCHAR) AS DECIMAL(38,2))"


def _dec_exact(expr: str, fill: bool) -> str:
    inner = f"coalesce({expr}, 0)" if fill else expr
    return f"CAST(CAST({inner} AS VARCHAR) AS DECIMAL(38,2))"


def _text(expr: str, fill: bool) -> str:
    return f"coalesce({expr}, 'null')" if fill else expr


def _int(expr: str, fill: bool) -> str:
    return f"coalesce({expr}, 0)" if fill else expr


def _prepared(fill: bool, span: bool = False) -> str:
    s_day = "CAST(dt AS DATE) AS day, " if span else ""
    t_day = "sale_day AS day, " if span else ""
    s_where = "" if span else "WHERE dt = ':day'"
    t_where = "" if span else "WHERE sale_day = DATE ':day'"
    return f"""
s AS (
  SELECT {s_day}storeid, strftime(saledt, '%Y-%m-%d %H:%M:%S') AS saledt, receipt_no, line_no,
         {_text('sku', fill)} AS sku, {_int('ean', fill)} AS ean, {_int('qty', fill)} AS qty,
         {_dec_exact('unit_price', fill)} AS unit_price, {_dec('amount', fill)} AS amount,
         {_dec('discount', fill)} AS discount, promo, {_text('tender', fill)} AS tender,
         {_int('cashier_id', fill)} AS cashier_id, {_int('member_id', fill)} AS member_id,
         {_text('remark', fill)} AS remark
  FROM src_receipt_lines {s_where}),
t AS (
  SELECT {t_day}store_id AS storeid, sale_day, strftime(saledt, '%Y-%m-%d %H:%M:%S') AS saledt, receipt_no, line_no,
         {_text('sku', fill)} AS sku, {_int('ean', fill)} AS ean, {_int('qty', fill)} AS qty,
         {_dec_exact('unit_price', fill)} AS unit_price, {_dec_exact('amt', fill)} AS amount,
         {_dec('discount', fill)} AS discount, promo, {_text('tender', fill)} AS tender,
         {_int('cashier_id', fill)} AS cashier_id, {_int('member_id', fill)} AS member_id,
         {_text('remark', fill)} AS remark
  FROM tgt_receipt_lines {t_where})"""


_KEY_JOIN = ("CAST(s.storeid AS BIGINT) = t.storeid AND s.saledt IS NOT DISTINCT FROM t.saledt "
             "AND s.receipt_no = t.receipt_no AND s.line_no = t.line_no")
_FLAGS = ", ".join(f"CAST(s.{f} IS DISTINCT FROM t.{f} AS INTEGER) AS {f}" for f in FIELDS)
_ANY_FLAG = " + ".join(FIELDS) + " > 0"


def _common(fill: bool) -> str:
    return "WITH" + _prepared(fill) + f""",
c AS (
  SELECT storeid, saledt, receipt_no, line_no,
         CAST(sum(sn) AS BIGINT) AS source_n, CAST(sum(tn) AS BIGINT) AS target_n
  FROM (SELECT CAST(storeid AS BIGINT) AS storeid, saledt, receipt_no, line_no, 1 AS sn, 0 AS tn FROM s
        UNION ALL SELECT storeid, saledt, receipt_no, line_no, 0, 1 FROM t)
  GROUP BY storeid, saledt, receipt_no, line_no),
f AS (
  SELECT CAST(s.storeid AS BIGINT) AS storeid, s.saledt, s.receipt_no, s.line_no, {_FLAGS}
  FROM s JOIN t ON {_KEY_JOIN})
"""


COMMON = _common(True)
STRICT_COMMON = _common(False)

_SUMMARY_BODY = f"""
SELECT CAST(coalesce(sum(source_n), 0) AS BIGINT) AS source_rows,
       CAST(coalesce(sum(target_n), 0) AS BIGINT) AS target_rows,
       count(*) FILTER (WHERE target_n = 0) AS missing_keys,
       count(*) FILTER (WHERE source_n = 0) AS extra_keys,
       count(*) FILTER (WHERE source_n > 1 OR target_n > 1) AS duplicate_keys,
       (SELECT count(*) FROM f) AS matched_pairs,
       (SELECT count(*) FROM f WHERE {_ANY_FLAG}) AS changed_pairs,
       (SELECT count(*) FROM f WHERE NOT ({_ANY_FLAG})) AS same_pairs
FROM c
"""

RECEIPT_LINES_RECONCILE = COMMON + f"""
SELECT *, 'load_ts,refund_dt,remark,sale_day' AS skipped_columns, source_rows <= target_rows AS count_ok,
       source_rows <= target_rows AND missing_keys + extra_keys + duplicate_keys + changed_pairs = 0 AS passed
FROM ({_SUMMARY_BODY})
"""

RECEIPT_DIFF_COUNTS = COMMON + f"""
SELECT missing_keys, extra_keys, changed_pairs, same_pairs,
       missing_keys > 0 OR extra_keys > 0 OR changed_pairs > 0 AS has_errors
FROM ({_SUMMARY_BODY})
"""

STRICT_RECEIPT_DIFF_COUNTS = STRICT_COMMON + f"""
SELECT missing_keys, extra_keys, changed_pairs, same_pairs,
       missing_keys > 0 OR extra_keys > 0 OR changed_pairs > 0 AS has_errors
FROM ({_SUMMARY_BODY})
"""

RECEIPT_ROW_COUNTS = "WITH" + _prepared(True) + """
SELECT source_rows, target_rows, source_rows <= target_rows AS at_least_ok, source_rows = target_rows AS equal_ok
FROM (SELECT (SELECT count(*) FROM s) AS source_rows, (SELECT count(*) FROM t) AS target_rows)
"""

RECEIPT_KEY_CENSUS = COMMON + "SELECT * FROM c"

RECEIPT_MISSING_KEYS = COMMON + """
SELECT CAST(storeid AS INTEGER) AS storeid, saledt, receipt_no, line_no FROM c WHERE target_n = 0"""

RECEIPT_EXTRA_KEYS = COMMON + "SELECT storeid, saledt, receipt_no, line_no FROM c WHERE source_n = 0"

RECEIPT_DUPLICATE_KEYS = COMMON + "SELECT * FROM c WHERE source_n > 1 OR target_n > 1"

RECEIPT_MATCH_CARDINALITY = COMMON + """
SELECT *, CASE WHEN target_n = 0 THEN 'missing' ELSE 'multiple' END AS outcome
FROM c WHERE source_n > 0 AND target_n <> 1"""

MISSING_FOCUS_VALUES = COMMON + "SELECT DISTINCT CAST(storeid AS INTEGER) AS storeid FROM c WHERE target_n = 0"

MISSING_KEY_REPORT = COMMON + """
SELECT row_number() OVER (ORDER BY storeid, saledt, receipt_no, line_no) AS rank,
       CAST(storeid AS INTEGER) AS storeid, saledt, receipt_no, line_no
FROM c WHERE target_n = 0"""

EXTRA_KEY_REPORT = COMMON + """
SELECT row_number() OVER (ORDER BY storeid, saledt, receipt_no, line_no) AS rank, storeid, saledt, receipt_no, line_no
FROM c WHERE source_n = 0"""

_PAIR_VALUES = ", ".join(f"s.{f} AS s_{f}, t.{f} AS t_{f}" for f in FIELDS)

RECEIPT_MATCHED_PAIRS = COMMON + f"""
SELECT CAST(s.storeid AS BIGINT) AS storeid, s.saledt, s.receipt_no, s.line_no, {_PAIR_VALUES}
FROM s JOIN t ON {_KEY_JOIN}"""

RECEIPT_DIFF_FLAGS = COMMON + "SELECT * FROM f"

RECEIPT_CHANGED_ROWS = COMMON + f"SELECT * FROM f WHERE {_ANY_FLAG}"

RECEIPT_CHANGED_PREVIEW = COMMON + f"""
SELECT row_number() OVER (ORDER BY storeid, saledt, receipt_no, line_no, {', '.join(FIELDS)}) AS rank, *
FROM f WHERE {_ANY_FLAG}
ORDER BY rank LIMIT 20"""

RECEIPT_FIELD_MISMATCH_COUNTS = COMMON + " UNION ALL ".join(
    f"SELECT '{f}' AS field, CAST(coalesce(sum({f}), 0) AS BIGINT) AS mismatches FROM f" for f in FIELDS)


def _txt(side: str, f: str) -> str:
    return f"CAST({side}.{f} AS VARCHAR)"


RECEIPT_VALUE_DIFFS = COMMON + " UNION ALL ".join(
    f"""SELECT CAST(s.storeid AS BIGINT) AS storeid, s.saledt, s.receipt_no, s.line_no, '{f}' AS field,
       {_txt('s', f)} AS source_value, {_txt('t', f)} AS target_value
FROM s JOIN t ON {_KEY_JOIN} WHERE s.{f} IS DISTINCT FROM t.{f}""" for f in FIELDS)

RECEIPT_PREPARED_SOURCE = "WITH" + _prepared(True) + " SELECT * FROM s"

RECEIPT_PREPARED_TARGET = "WITH" + _prepared(True) + " SELECT * FROM t"

RECEIPT_SPOT_CHECK = COMMON + f""",
k AS (SELECT DISTINCT storeid, saledt, receipt_no, line_no FROM s),
sample AS (
  SELECT * FROM k
  ORDER BY md5(concat_ws('|', CAST(storeid AS VARCHAR), saledt, CAST(receipt_no AS VARCHAR),
                         CAST(line_no AS VARCHAR)))
  LIMIT 1000),
ch AS (SELECT storeid, saledt, receipt_no, line_no, bool_or({_ANY_FLAG}) AS changed FROM f
       GROUP BY storeid, saledt, receipt_no, line_no)
SELECT sample.storeid, sample.saledt, sample.receipt_no, sample.line_no, c.target_n,
       CASE WHEN c.target_n = 0 THEN NULL ELSE coalesce(ch.changed, false) END AS changed
FROM sample
JOIN c ON CAST(sample.storeid AS BIGINT) = c.storeid AND sample.saledt = c.saledt
      AND sample.receipt_no = c.receipt_no AND sample.line_no = c.line_no
LEFT JOIN ch ON CAST(sample.storeid AS BIGINT) = ch.storeid AND sample.saledt = ch.saledt
      AND sample.receipt_no = ch.receipt_no AND sample.line_no = ch.line_no"""

SOURCE_DAY_SLICE = "SELECT * EXCLUDE (dt, load_ts) FROM src_receipt_lines WHERE dt = ':day'"

TARGET_DAY_SLICE = """
SELECT * RENAME (store_id AS storeid, amt AS amount) FROM tgt_receipt_lines WHERE sale_day = DATE ':day'"""

FILL_NULLS = """
SELECT storeid, saledt, receipt_no, line_no, coalesce(sku, 'null') AS sku, coalesce(ean, 0) AS ean,
       coalesce(qty, 0) AS qty, coalesce(unit_price, 0) AS unit_price,
       CASE WHEN amount IS NULL OR isnan(amount) THEN 0 ELSE amount END AS amount,
       CASE WHEN discount IS NULL OR isnan(discount) THEN 0 ELSE discount END AS discount,
       promo, coalesce(tender, 'null') AS tender, coalesce(cashier_id, 0) AS cashier_id,
       coalesce(member_id, 0) AS member_id, coalesce(remark, 'null') AS remark, refund_dt, load_ts,
       coalesce(dt, 'null') AS dt
FROM src_receipt_lines"""

ROUND_NUMBERS = f"""
SELECT 'source' AS side, receipt_no, line_no, CAST(CAST(unit_price AS VARCHAR) AS DECIMAL(38,2)) AS unit_price,
       {_dec('amount', False)} AS amount, {_dec('discount', False)} AS discount
FROM src_receipt_lines
UNION ALL
SELECT 'target', receipt_no, line_no, CAST(CAST(unit_price AS VARCHAR) AS DECIMAL(38,2)),
       CAST(CAST(amt AS VARCHAR) AS DECIMAL(38,2)), {_dec('discount', False)}
FROM tgt_receipt_lines"""

FORMAT_KEY_TIMESTAMPS = """
SELECT 'source' AS side, CAST(storeid AS BIGINT) AS storeid, receipt_no, line_no,
       strftime(saledt, '%Y-%m-%d %H:%M:%S') AS saledt FROM src_receipt_lines
UNION ALL
SELECT 'target', store_id, receipt_no, line_no, strftime(saledt, '%Y-%m-%d %H:%M:%S') FROM tgt_receipt_lines"""

MASK_SENTINEL_DATES = """
SELECT storeid, receipt_no, line_no,
       CASE WHEN strftime(refund_dt, '%Y-%m-%d %H:%M:%S') < '1950-01-01 00:00:00' THEN 'null'
            ELSE strftime(refund_dt, '%Y-%m-%d %H:%M:%S') END AS refund_text
FROM src_receipt_lines"""


_SPAN_JOIN = "s.day = t.day AND " + _KEY_JOIN

STORE_DAY_RECONCILE_SUMMARY = "WITH" + _prepared(True, span=True) + f""",
c AS (
  SELECT day, storeid, saledt, receipt_no, line_no, sum(sn) AS source_n, sum(tn) AS target_n
  FROM (SELECT day, CAST(storeid AS BIGINT) AS storeid, saledt, receipt_no, line_no, 1 AS sn, 0 AS tn FROM s
        UNION ALL SELECT day, storeid, saledt, receipt_no, line_no, 0, 1 FROM t)
  GROUP BY ALL),
f AS (
  SELECT s.day, CAST(s.storeid AS BIGINT) AS storeid, {_FLAGS} FROM s JOIN t ON {_SPAN_JOIN}),
k AS (
  SELECT day, storeid, CAST(sum(source_n) AS BIGINT) AS source_rows, CAST(sum(target_n) AS BIGINT) AS target_rows,
         count(*) FILTER (WHERE target_n = 0) AS missing_keys, count(*) FILTER (WHERE source_n = 0) AS extra_keys
  FROM c GROUP BY day, storeid),
ch AS (SELECT day, storeid, count(*) AS changed_pairs FROM f WHERE {_ANY_FLAG} GROUP BY day, storeid)
SELECT k.day, k.storeid, source_rows, target_rows, missing_keys, extra_keys, coalesce(changed_pairs, 0) AS changed_pairs
FROM k LEFT JOIN ch ON k.day = ch.day AND k.storeid = ch.storeid
"""

LATE_ARRIVAL_LINES = """
WITH t AS (SELECT DISTINCT store_id, receipt_no, line_no FROM tgt_receipt_lines)
SELECT s.storeid, s.saledt, s.receipt_no, s.line_no, s.dt,
       CAST(date_diff('day', CAST(s.saledt AS DATE), CAST(s.dt AS DATE)) AS INTEGER) AS days_late,
       t.store_id IS NOT NULL AS target_found
FROM src_receipt_lines s
LEFT JOIN t ON s.storeid = t.store_id AND s.receipt_no = t.receipt_no AND s.line_no = t.line_no
WHERE CAST(s.dt AS DATE) > CAST(s.saledt AS DATE)
"""

STORE_DAY_AMOUNT_TOTALS = """
WITH u AS (
  SELECT CAST(storeid AS BIGINT) AS storeid, CAST(saledt AS DATE) AS day, 1 AS sl, 0 AS tl, qty AS sq, 0 AS tq,
         CASE WHEN amount IS NULL OR isnan(amount) THEN 0 ELSE CAST(amount AS DECIMAL(28,10)) END AS sa,
         CAST(0 AS DECIMAL(28,10)) AS ta
  FROM src_receipt_lines
  UNION ALL
  SELECT store_id, sale_day, 0, 1, 0, qty, 0, coalesce(amt, 0) FROM tgt_receipt_lines)
SELECT storeid, day, CAST(sum(sl) AS BIGINT) AS s_lines, CAST(sum(tl) AS BIGINT) AS t_lines,
       CAST(sum(sq) AS BIGINT) AS s_qty, CAST(sum(tq) AS BIGINT) AS t_qty, CAST(sum(sa) AS DOUBLE) AS s_amount,
       CAST(sum(ta) AS DOUBLE) AS t_amount, CAST(sum(ta) AS DOUBLE) - CAST(sum(sa) AS DOUBLE) AS amount_diff
FROM u GROUP BY storeid, day
"""


def for_day(sql: str, day: str) -> str:
    """The SQL with the run day filled in."""
    return sql.replace(":day", day)
