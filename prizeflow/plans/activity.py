"""Activity and audit jobs over user, scan, points, tracing, reward and prize logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.values import folder_day_as_date
from ..layouts import PAGE_LOSS, POINTS, SCAN, USER
from ..operators import activity as A
from ..operators import audits as U
from ..sources.tables import read_table
from .common import (
    log_rows,
    prize_rows,
    sql_fields,
    sql_local_time,
    with_arrival_day,
)
from .details import reward_rows

KEY = ("src_file", "line_no")


def user_first_sex(spark: SparkSession, root: str) -> DataFrame:
    users = log_rows(spark, root, "user_lines", USER, columns=("open_id", "log_time", "logid", "sex"))
    return A.first_known_attribute(users)


def first_known_attribute(spark: SparkSession, root: str) -> DataFrame:
    """Each user's first recorded sex from the user log."""
    return user_first_sex(spark, root)


def first_scan_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per scan log id, the rows that carry an isFirst value."""
    scans = log_rows(spark, root, "scan_lines", SCAN, columns=("logid", "is_first"))
    return A.first_scan_counts(scans)


def scan_code_counts(spark: SparkSession, root: str) -> DataFrame:
    """Scans by tenant, year, month, hour, the scanning user's sex and product."""
    scans = log_rows(spark, root, "scan_lines", SCAN,
                     columns=("ecode", "open_id", "scan_time", "product_id", "product_name"))
    return A.scan_code_counts(scans, user_first_sex(spark, root))


def member_points_summary(spark: SparkSession, root: str) -> DataFrame:
    """Points and rows per tenant, day, activity, source and region of the member's address."""
    lines = read_table(spark, root, "points_lines").select("line").distinct()
    from ..sources.logs import parse_valid

    points = parse_valid(lines, POINTS,
                         columns=("ecode", "time", "activity_id", "source", "score", "ip"))
    return A.member_points_summary(points, read_table(spark, root, "ip_ranges"))


def tracing_summary(spark: SparkSession, root: str) -> DataFrame:
    """Boxes and bottles looked up per tracing group."""
    return A.tracing_summary(read_table(spark, root, "trace_lookups"))


def reward_summary(spark: SparkSession, root: str) -> DataFrame:
    """Redeemed scan-count rewards per tenant, day and prize."""
    return A.reward_summary(reward_rows(spark, root))


def activity_totals(spark: SparkSession, root: str) -> DataFrame:
    """Prize-log lines per tenant and prize type."""
    rows = prize_rows(spark, root, columns=("ecode", "prize_type", "prize_type_name"))
    return A.activity_totals(rows)


def merge_page_loss(spark: SparkSession, root: str) -> DataFrame:
    """Latest funnel figures per page key, replacing count and lost on reload."""
    rows = log_rows(spark, root, "page_loss_lines", PAGE_LOSS, keep=("src_file",))
    rows = rows.withColumn("load_date", F.date_format(folder_day_as_date("src_file"), "yyyy-MM-dd"))
    return A.merge_page_loss(rows)


def new_players_daily(spark: SparkSession, root: str) -> DataFrame:
    """New players per tenant and day, next to all players drawing that day."""
    rows = prize_rows(spark, root, columns=("ecode", "open_id", "is_status", "create_time"))
    return U.new_players_daily(rows)


def approx_daily_players(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct players per tenant and day."""
    rows = prize_rows(spark, root, columns=("ecode", "open_id", "is_status", "create_time"))
    return U.approx_daily_players(rows)


def redemption_latency(spark: SparkSession, root: str) -> DataFrame:
    """Per tenant and prize: redeemed orders and their mean and greatest wait."""
    rows = prize_rows(spark, root, columns=("ecode", "prize_order_id", "prize_id", "logid",
                                            "is_status", "accept_time", "get_time"))
    return U.redemption_latency(rows)


def late_arrival_audit(spark: SparkSession, root: str) -> DataFrame:
    """Prize lines per tenant by days between their log day and their file's arrival day."""
    rows = prize_rows(spark, root, keep=("src_file",), columns=("ecode", "log_time"))
    return U.late_arrival_audit(rows)


def duplicate_line_audit(spark: SparkSession, root: str) -> DataFrame:
    """Exact repeats and re-logged draws per tenant and arrival day."""
    rows = prize_rows(spark, root, keep=(*KEY, "line"),
                      columns=("ecode", "prize_order_id", "is_status"))
    return U.duplicate_line_audit(with_arrival_day(rows))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

FIRST_KNOWN_ATTRIBUTE_SQL = f"""
WITH p AS ({sql_fields('user_lines', 27)})
SELECT f[16] AS open_id, min_by(f[25], [f[2], f[3], f[25]]) AS first_sex
FROM p WHERE f[25] NOT IN ('', 'null') GROUP BY f[16]
"""

FIRST_SCAN_COUNTS_SQL = f"""
WITH p AS ({sql_fields('scan_lines', 23)})
SELECT f[3] AS logid, CAST(count(*) FILTER (WHERE f[19] NOT IN ('', 'null')) AS BIGINT) AS first_count
FROM p GROUP BY f[3]
"""

SCAN_CODE_COUNTS_SQL = f"""
WITH u AS ({sql_fields('user_lines', 27)}),
fs AS (SELECT f[16] AS open_id, min_by(f[25], [f[2], f[3], f[25]]) AS first_sex
       FROM u WHERE f[25] NOT IN ('', 'null') GROUP BY f[16]),
s AS (SELECT f[5] AS ecode, f[16] AS open_id, f[9] AS product_id, f[10] AS product_name,
             {sql_local_time('f[11]')} AS ts FROM ({sql_fields('scan_lines', 23)})),
j AS (SELECT s.*, coalesce(fs.first_sex, 'unknown') AS sex_number
      FROM s LEFT JOIN fs ON s.open_id = fs.open_id WHERE ts IS NOT NULL)
SELECT ecode, strftime(ts, '%Y') || strftime(ts, '%m') || strftime(ts, '%H') || sex_number || product_id AS id,
       strftime(ts, '%Y') AS year, strftime(ts, '%m') AS month, strftime(ts, '%H') AS hour,
       sex_number, product_id, product_name, CAST(count(*) AS BIGINT) AS count
FROM j GROUP BY ALL
"""

MEMBER_POINTS_SUMMARY_SQL = f"""
WITH l AS (SELECT DISTINCT line FROM points_lines),
p AS ({sql_fields('l', 14)}),
q AS (SELECT f[4] AS ecode, strftime({sql_local_time('f[11]')}, '%Y-%m-%d') AS date,
             f[7] AS activity_id, f[8] AS source,
             coalesce(TRY_CAST(f[10] AS DECIMAL(28,8)), 0) AS score,
             CASE WHEN regexp_matches(f[14], '^\\d{{1,3}}\\.\\d{{1,3}}\\.\\d{{1,3}}\\.\\d{{1,3}}$')
                   AND list_max(list_transform(string_split(f[14], '.'), lambda x: CAST(x AS BIGINT))) <= 255
                  THEN list_reduce(list_transform(string_split(f[14], '.'), lambda x: CAST(x AS BIGINT)),
                                   lambda a, b: a * 256 + b) END AS addr
      FROM p)
SELECT ecode, date, activity_id, source, r.province, r.city, r.district,
       CAST(sum(score) AS DOUBLE) AS count, CAST(count(*) AS BIGINT) AS person_count
FROM q LEFT JOIN ip_ranges r ON q.addr BETWEEN r.ip_from AND r.ip_to
GROUP BY ALL
"""

TRACING_SUMMARY_SQL = """
SELECT ecode, search_date, search_area, search_province, product_code, ascription_area,
       ascription_province, ascription_agency, valid, property, sys_order_id, out_time,
       CAST(sum(coalesce(box_num, 0)) AS BIGINT) AS box_num,
       CAST(sum(coalesce(bottle_num, 0)) AS BIGINT) AS bottle_num
FROM trace_lookups GROUP BY ALL
"""

REWARD_SUMMARY_SQL = f"""
WITH m AS (SELECT DISTINCT ON (topic, partition_no, msg_offset) * FROM log_messages),
p AS ({sql_fields('m', 23, column='value')}),
r AS (SELECT f[5] AS ecode, strftime({sql_local_time('f[21]')}, '%Y-%m-%d') AS date,
             f[8] AS prize_id, coalesce(TRY_CAST(f[15] AS DECIMAL(28,8)), 0) AS amount,
             TRY_CAST(f[14] AS DOUBLE) IN (2, 6) AS cash
      FROM p WHERE f[22] = '1')
SELECT ecode, date, prize_id, CAST(count(*) AS BIGINT) AS count_pat_mode,
       CAST(sum(amount) / 100 AS DOUBLE) AS prize_amount,
       CAST(sum(CASE WHEN cash THEN amount ELSE 0 END) / 100 AS DOUBLE) AS red_paper_amount
FROM r GROUP BY ALL
"""

ACTIVITY_TOTALS_SQL = f"""
WITH p AS ({sql_fields('prize_lines', 42)})
SELECT f[5] AS ecode, f[15] AS type_code, f[16] AS type_name, CAST(count(*) AS DOUBLE) AS count
FROM p GROUP BY ALL
"""

MERGE_PAGE_LOSS_SQL = f"""
WITH p AS ({sql_fields('page_loss_lines', 8, 'src_file')}),
q AS (SELECT f[1] AS ecode, f[2] AS activity_id, f[3] AS prize_id, f[4] AS flow_code,
             f[5] AS page_code, f[6] AS month,
             strftime(strptime(split_part(src_file, '/', 2), '%Y%m%d'), '%Y-%m-%d') AS load_date,
             TRY_CAST(f[7] AS BIGINT) AS c, TRY_CAST(f[8] AS BIGINT) AS l
      FROM p WHERE regexp_matches(f[7], '^[+-]?\\d+$') AND regexp_matches(f[8], '^[+-]?\\d+$'))
SELECT concat_ws('|', ecode, activity_id, prize_id, flow_code, page_code, month) AS id,
       ecode, activity_id, prize_id, flow_code, page_code, month, min(load_date) AS date,
       arg_max(c, [load_date, CAST(c AS VARCHAR), CAST(l AS VARCHAR)]) AS count,
       arg_max(l, [load_date, CAST(c AS VARCHAR), CAST(l AS VARCHAR)]) AS lost
FROM q WHERE c IS NOT NULL AND l IS NOT NULL GROUP BY ecode, activity_id, prize_id, flow_code, page_code, month
"""

NEW_PLAYERS_DAILY_SQL = f"""
WITH p AS ({sql_fields('prize_lines', 42)}),
d AS (SELECT DISTINCT f[5] AS ecode, f[21] AS open_id,
             strftime({sql_local_time('f[28]')}, '%Y-%m-%d') AS day
      FROM p WHERE TRY_CAST(f[22] AS DOUBLE) = 0 AND f[21] NOT IN ('', 'null')
        AND {sql_local_time('f[28]')} IS NOT NULL),
fd AS (SELECT ecode, open_id, min(day) AS first_day FROM d GROUP BY ALL)
SELECT d.ecode, d.day, CAST(count(*) FILTER (WHERE d.day = fd.first_day) AS BIGINT) AS new_players,
       CAST(count(*) AS BIGINT) AS players
FROM d JOIN fd USING (ecode, open_id) GROUP BY d.ecode, d.day
"""

REDEMPTION_LATENCY_SQL = f"""
WITH p AS ({sql_fields('prize_lines', 42)}),
r AS (SELECT f[5] AS ecode, f[7] AS order_id, f[26] AS prize_id, f[3] AS logid,
             {sql_local_time('f[29]')} AS acc, {sql_local_time('f[30]')} AS got
      FROM p WHERE TRY_CAST(f[22] AS DOUBLE) = 2),
o AS (SELECT ecode, order_id, arg_min(prize_id, (got, logid)) AS prize_id,
             arg_min(epoch(got) - epoch(acc), (got, logid)) AS wait
      FROM r WHERE acc IS NOT NULL AND got IS NOT NULL GROUP BY ecode, order_id)
SELECT ecode, prize_id, CAST(count(*) AS BIGINT) AS orders, avg(wait) AS mean_wait_s,
       CAST(max(wait) AS BIGINT) AS max_wait_s
FROM o GROUP BY ALL
"""

LATE_ARRIVAL_AUDIT_SQL = f"""
WITH p AS ({sql_fields('prize_lines', 42, 'src_file')})
SELECT f[5] AS ecode,
       CAST(date_diff('day', CAST({sql_local_time('f[2]')} AS DATE),
                      CAST(strptime(split_part(src_file, '/', 2), '%Y%m%d') AS DATE)) AS INTEGER) AS lag_days,
       CAST(count(*) AS BIGINT) AS lines
FROM p GROUP BY ALL
"""

DUPLICATE_LINE_AUDIT_SQL = f"""
WITH p AS ({sql_fields('prize_lines', 42, 'src_file, line_no, line')}),
o AS (SELECT f[5] AS ecode, split_part(src_file, '/', 2) AS arrival_day, f[22] AS status,
             row_number() OVER (PARTITION BY line
                                ORDER BY split_part(src_file, '/', 2), src_file, line_no) AS ln,
             row_number() OVER (PARTITION BY f[5], f[7], f[22]
                                ORDER BY split_part(src_file, '/', 2), src_file, line_no) AS kn
      FROM p)
SELECT ecode, arrival_day, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE ln > 1) AS BIGINT) AS repeats,
       CAST(count(*) FILTER (WHERE ln = 1 AND kn > 1 AND TRY_CAST(status AS DOUBLE) IN (0, 4))
            AS BIGINT) AS relogs
FROM o GROUP BY ALL
"""
