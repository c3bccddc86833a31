"""Log-level jobs: validating, parsing, routing and typing raw lines, and adding keys."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.keys import draw_id, fingerprint, short_fingerprint
from ..functions.timekeys import add_elapsed as _add_elapsed
from ..functions.timekeys import add_time_keys as _add_time_keys
from ..functions.values import cents, local_time, nullify, of_days, whole_number
from ..layouts import PRIZE, REWARD
from ..sources.logs import route_logs as _route_logs, tag_field_count
from ..sources.tables import read_table
from .common import prize_rows, sql_fields, sql_local_time

KEY = ("src_file", "line_no")


def filter_field_count(spark: SparkSession, root: str) -> DataFrame:
    """Every prize line with its field count and whether it has the prize layout's 42."""
    lines = read_table(spark, root, "prize_lines")
    return tag_field_count(lines, PRIZE).select(*KEY, "n_fields", "accepted")


def rejected_prize_lines(spark: SparkSession, root: str) -> DataFrame:
    """The quarantine output: prize lines without exactly 42 fields."""
    lines = read_table(spark, root, "prize_lines")
    return tag_field_count(lines, PRIZE).where(~F.col("accepted")).select(*KEY, "n_fields", "line")


def parse_log(spark: SparkSession, root: str) -> DataFrame:
    """Valid prize lines split into the 42 named text columns."""
    return prize_rows(spark, root, keep=KEY)


def clean_log(spark: SparkSession, root: str) -> DataFrame:
    """The typed view of prize rows: codes as ints, money in yuan, local times, NULL for missing."""
    rows = prize_rows(
        spark, root, keep=KEY,
        columns=("is_status", "is_prize", "prize_type", "prize_amount", "create_time",
                 "accept_time", "get_time", "shop_id", "dealer_id"),
    )
    return rows.select(
        *KEY,
        whole_number(nullify("is_status")).alias("is_status"),
        whole_number(nullify("is_prize")).alias("is_prize"),
        whole_number(nullify("prize_type")).alias("prize_type"),
        (cents(nullify("prize_amount")) / F.lit(100)).cast("double").alias("amount"),
        local_time(nullify("create_time")).alias("create_ts"),
        local_time(nullify("accept_time")).alias("accept_ts"),
        local_time(nullify("get_time")).alias("get_ts"),
        nullify("shop_id").alias("shop_id"),
        nullify("dealer_id").alias("dealer_id"),
    )


def route_logs(spark: SparkSession, root: str) -> DataFrame:
    """Each stream record tagged prize (42 fields), reward (23) or rejected."""
    msgs = read_table(spark, root, "log_messages")
    routed = _route_logs(msgs, {"prize": PRIZE, "reward": REWARD})
    return routed.select("topic", "partition_no", "msg_offset", "log_type")


def read_log_day(spark: SparkSession, root: str, run_date: str = "2024-01-02") -> DataFrame:
    """Lines of the prize files in the folder of the day before ``run_date``."""
    lines = read_table(spark, root, "prize_lines")
    day = date.fromisoformat(run_date) - timedelta(days=1)
    return lines.where(of_days("src_file", "prize", [f"{day:%Y%m%d}"])).select(*KEY, "line")


def add_record_keys(spark: SparkSession, root: str) -> DataFrame:
    """Report draw ids and MD5 content fingerprints of prize lines."""
    rows = prize_rows(spark, root, keep=(*KEY, "line"),
                      columns=("create_time", "activity_id", "product_id"))
    return rows.select(
        *KEY,
        draw_id("create_time", "activity_id", "product_id").alias("draw_id"),
        fingerprint("line").alias("fingerprint"),
        short_fingerprint("line").alias("short_fingerprint"),
    )


def add_time_keys(spark: SparkSession, root: str, run_date: str = "2024-02-01") -> DataFrame:
    """Day, hour and minute buckets of logTime, and today/yesterday flags against ``run_date``."""
    rows = prize_rows(spark, root, keep=KEY, columns=("log_time",))
    return _add_time_keys(rows, "log_time", run_date).select(
        *KEY, "day", "day_key", "hour_key", "minute_key", "is_today", "is_yesterday"
    )


def add_elapsed(spark: SparkSession, root: str) -> DataFrame:
    """Order flags and whole seconds between redemption (a) and acceptance (b) times."""
    rows = prize_rows(spark, root, keep=KEY, columns=("get_time", "accept_time"))
    return _add_elapsed(rows, "get_time", "accept_time").select(
        *KEY, "a_before_b", "a_after_b", "elapsed_s"
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

FILTER_FIELD_COUNT_SQL = """
SELECT src_file, line_no, CAST(len(string_split(line, '|')) AS INTEGER) AS n_fields,
       len(string_split(line, '|')) = 42 AS accepted
FROM prize_lines
"""

PARSE_LOG_SQL = f"""
WITH p AS ({sql_fields('prize_lines', 42, 'src_file, line_no')})
SELECT src_file, line_no, f[5] AS ecode, f[3] AS logid, f[7] AS prize_order_id,
       f[22] AS is_status, f[28] AS create_time, f[42] AS tyopen_id
FROM p
"""


def _sql_whole(expr: str) -> str:
    d = f"TRY_CAST(CASE WHEN {expr} IN ('', 'null') THEN NULL ELSE {expr} END AS DOUBLE)"
    return f"CASE WHEN {d} = floor({d}) THEN CAST({d} AS INTEGER) END"


def _sql_nt(expr: str) -> str:
    return f"CASE WHEN {expr} IN ('', 'null') THEN NULL ELSE {expr} END"


CLEAN_LOG_SQL = f"""
WITH p AS ({sql_fields('prize_lines', 42, 'src_file, line_no')})
SELECT src_file, line_no, {_sql_whole('f[22]')} AS is_status, {_sql_whole('f[24]')} AS is_prize,
       {_sql_whole('f[15]')} AS prize_type,
       CAST(TRY_CAST({_sql_nt('f[11]')} AS DECIMAL(28,8)) / 100 AS DOUBLE) AS amount,
       {sql_local_time(_sql_nt('f[28]'))} AS create_ts,
       {sql_local_time(_sql_nt('f[29]'))} AS accept_ts,
       {sql_local_time(_sql_nt('f[30]'))} AS get_ts,
       {_sql_nt('f[40]')} AS shop_id, {_sql_nt('f[38]')} AS dealer_id
FROM p
"""

ROUTE_LOGS_SQL = """
SELECT topic, partition_no, msg_offset,
       CASE WHEN value IS NULL THEN 'rejected'
            WHEN len(string_split(value, '|')) = 42 THEN 'prize'
            WHEN len(string_split(value, '|')) = 23 THEN 'reward'
            ELSE 'rejected' END AS log_type
FROM log_messages
"""

READ_LOG_DAY_SQL = """
SELECT src_file, line_no, line FROM prize_lines WHERE split_part(src_file, '/', 2) = '20240101'
"""

ADD_RECORD_KEYS_SQL = f"""
WITH p AS ({sql_fields('prize_lines', 42, 'src_file, line_no, line')})
SELECT src_file, line_no,
       coalesce(strftime({sql_local_time("CASE WHEN f[28] IN ('', 'null') THEN '2016-02-12 12:12:12' ELSE f[28] END")}, '%Y%m%d'), 'null') || f[9] || f[13] AS draw_id,
       upper(md5(line)) AS fingerprint, substr(upper(md5(line)), 9, 16) AS short_fingerprint
FROM p
"""

ADD_TIME_KEYS_SQL = f"""
WITH p AS ({sql_fields('prize_lines', 42, 'src_file, line_no')}),
t AS (SELECT src_file, line_no, {sql_local_time('f[2]')} AS ts FROM p)
SELECT src_file, line_no, strftime(ts, '%Y-%m-%d') AS day, strftime(ts, '%Y%m%d') AS day_key,
       strftime(ts, '%Y-%m-%d_%H') AS hour_key, strftime(ts, '%Y%m%d%H%M') AS minute_key,
       strftime(ts, '%Y-%m-%d') = '2024-02-01' AS is_today,
       strftime(ts, '%Y-%m-%d') = '2024-01-31' AS is_yesterday
FROM t
"""

ADD_ELAPSED_SQL = f"""
WITH p AS ({sql_fields('prize_lines', 42, 'src_file, line_no')}),
t AS (SELECT src_file, line_no, date_trunc('second', {sql_local_time('f[30]')}) AS a,
             date_trunc('second', {sql_local_time('f[29]')}) AS b FROM p)
SELECT src_file, line_no, coalesce(a < b, false) AS a_before_b, coalesce(a > b, false) AS a_after_b,
       CAST(coalesce(epoch(a) - epoch(b), 0) AS BIGINT) AS elapsed_s
FROM t
"""
