"""Detail jobs: the projections shown to tenants and the recent-detail view."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..layouts import REWARD, USER
from ..operators import details as D
from ..sources.tables import read_table
from .common import log_rows, prize_rows, sql_fields, sql_nullify

KEY = ("src_file", "line_no")
MESSAGE_KEY = ("topic", "partition_no", "msg_offset")


def prize_details(spark: SparkSession, root: str) -> DataFrame:
    """The ten prize detail columns per valid prize line."""
    return D.prize_details(prize_rows(spark, root, keep=KEY), keep=KEY)


def account_details(spark: SparkSession, root: str) -> DataFrame:
    """Account detail columns per valid prize line, money in yuan."""
    return D.account_details(prize_rows(spark, root, keep=KEY), keep=KEY)


def paid_account_details(spark: SparkSession, root: str) -> DataFrame:
    """Account details of redeemed prizes, with the user id for a missing user name."""
    out = D.paid_account_details(prize_rows(spark, root, keep=KEY), keep=KEY)
    return out.select(*KEY, "user_name", "money", "user_id", "ecode", "create_time")


def reward_rows(spark: SparkSession, root: str) -> DataFrame:
    """Reward records of the stream table, each delivery (topic, partition, offset) once."""
    msgs = read_table(spark, root, "log_messages").dropDuplicates(list(MESSAGE_KEY))
    from ..sources.logs import parse_valid

    return parse_valid(msgs, REWARD, line="value", keep=MESSAGE_KEY)


def reward_details(spark: SparkSession, root: str) -> DataFrame:
    """The fifteen reward detail columns per reward record."""
    out = D.reward_details(reward_rows(spark, root), keep=MESSAGE_KEY)
    return out


def user_details(spark: SparkSession, root: str) -> DataFrame:
    """Nine profile columns per valid user line, keyed by tenant and log time."""
    return D.user_details(log_rows(spark, root, "user_lines", USER))


def latest_details(spark: SparkSession, root: str) -> DataFrame:
    """Each tenant's 1,000 newest prize detail records."""
    rows = prize_rows(spark, root, keep=KEY)
    details = D.prize_details(rows, keep=(*KEY, "logid"))
    return D.latest_details(details)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

PRIZE_DETAILS_SQL = f"""
WITH p AS ({sql_fields('prize_lines', 42, 'src_file, line_no')})
SELECT src_file, line_no, {sql_nullify('f[7]')} AS prize_order_id,
       {sql_nullify('f[14]')} AS product_name, {sql_nullify('f[10]')} AS activity_name,
       {sql_nullify('f[27]')} AS prize_name, {sql_nullify('f[23]')} AS is_status_name,
       {sql_nullify('f[20]')} AS user_name, {sql_nullify('f[21]')} AS open_id,
       {sql_nullify('f[31]')} AS is_first_get, {sql_nullify('f[28]')} AS create_time,
       {sql_nullify('f[5]')} AS ecode
FROM p
"""

ACCOUNT_DETAILS_SQL = f"""
WITH p AS ({sql_fields('prize_lines', 42, 'src_file, line_no')})
SELECT src_file, line_no, {sql_nullify('f[14]')} AS product_name,
       {sql_nullify('f[10]')} AS activity_name, {sql_nullify('f[28]')} AS create_time,
       {sql_nullify('f[21]')} AS open_id, {sql_nullify('f[20]')} AS user_name,
       coalesce(CAST(TRY_CAST(f[11] AS DECIMAL(28,8)) / 100 AS DOUBLE), 0.0) AS money,
       {sql_nullify('f[19]')} AS user_id, {sql_nullify('f[22]')} AS is_status,
       {sql_nullify('f[5]')} AS ecode
FROM p
"""

PAID_ACCOUNT_DETAILS_SQL = f"""
WITH p AS ({sql_fields('prize_lines', 42, 'src_file, line_no')})
SELECT src_file, line_no,
       CASE WHEN f[20] IN ('', 'null') THEN {sql_nullify('f[19]')} ELSE f[20] END AS user_name,
       coalesce(CAST(TRY_CAST(f[11] AS DECIMAL(28,8)) / 100 AS DOUBLE), 0.0) AS money,
       {sql_nullify('f[19]')} AS user_id, {sql_nullify('f[5]')} AS ecode,
       {sql_nullify('f[28]')} AS create_time
FROM p WHERE TRY_CAST(f[22] AS DOUBLE) = 2
"""

REWARD_DETAILS_SQL = f"""
WITH m AS (SELECT DISTINCT ON (topic, partition_no, msg_offset) * FROM log_messages),
p AS ({sql_fields('m', 23, 'topic, partition_no, msg_offset', column='value')})
SELECT topic, partition_no, msg_offset, {sql_nullify('f[7]')} AS scan_code_order_id,
       {sql_nullify('f[10]')} AS user_id, {sql_nullify('f[11]')} AS status,
       {sql_nullify('f[15]')} AS scan_time_prize_amount, {sql_nullify('f[20]')} AS create_time,
       {sql_nullify('f[21]')} AS update_time, {sql_nullify('f[22]')} AS duijiang_status,
       {sql_nullify('f[5]')} AS ecode
FROM p
"""

USER_DETAILS_SQL = f"""
WITH p AS ({sql_fields('user_lines', 27)})
SELECT f[5] || '|' || f[2] AS detail_key, {sql_nullify('f[14]')} AS create_time,
       {sql_nullify('f[13]')} AS type, {sql_nullify('f[16]')} AS open_id,
       {sql_nullify('f[10]')} AS phone, {sql_nullify('f[20]')} AS birth_year,
       {sql_nullify('f[25]')} AS sex, {sql_nullify('f[23]')} AS province_name,
       {sql_nullify('f[24]')} AS city_name, {sql_nullify('f[12]')} AS activity_name
FROM p
"""

LATEST_DETAILS_SQL = f"""
WITH p AS ({sql_fields('prize_lines', 42, 'src_file, line_no')}),
d AS (SELECT src_file, line_no, f[3] AS logid, {sql_nullify('f[5]')} AS ecode,
             {sql_nullify('f[7]')} AS prize_order_id, {sql_nullify('f[28]')} AS create_time FROM p),
r AS (SELECT *, row_number() OVER (PARTITION BY ecode ORDER BY
        CASE WHEN create_time IS NULL THEN 0 ELSE 1 END DESC, create_time DESC,
        logid DESC, src_file DESC, line_no DESC) AS rank FROM d)
SELECT ecode, CAST(rank AS INTEGER) AS rank, src_file, line_no, prize_order_id, create_time
FROM r WHERE rank <= 1000
"""
