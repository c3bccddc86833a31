"""Report jobs over a data root: the daily prize reports and the views built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import reports as R
from .common import prize_rows, sql_day_key, sql_fields, sql_report_day


def prize_facts(spark: SparkSession, root: str) -> DataFrame:
    return R.prize_facts(prize_rows(spark, root, columns=R.FACT_SOURCE_COLUMNS))


def draw_summary(spark: SparkSession, root: str) -> DataFrame:
    """Daily draws and losing draws per tenant, activity and product (by createTime)."""
    return R.draw_summary(prize_facts(spark, root))


def redeemed_summary(spark: SparkSession, root: str) -> DataFrame:
    """Daily redemptions and redeemed amount per tenant, activity, product and prize (by getTime)."""
    return R.redeemed_summary(prize_facts(spark, root))


def won_summary(spark: SparkSession, root: str) -> DataFrame:
    """Daily wins and won amount per tenant, activity, product and prize (by acceptTime)."""
    return R.won_summary(prize_facts(spark, root))


def conversion_summary(spark: SparkSession, root: str) -> DataFrame:
    """Wins and redemptions side by side, each dated by its own time field."""
    return R.conversion_summary(prize_facts(spark, root))


def shop_summary(spark: SparkSession, root: str) -> DataFrame:
    """Daily redemptions per shop (rows without a shop are left out)."""
    return R.shop_summary(prize_facts(spark, root))


def dealer_summary(spark: SparkSession, root: str) -> DataFrame:
    """Daily dealer redemptions and cash paid (rows without a dealer are left out)."""
    return R.dealer_summary(prize_facts(spark, root))


def account_summary(spark: SparkSession, root: str) -> DataFrame:
    """Daily cash reconciliation: total cash paid, split into whole and change amounts."""
    return R.account_summary(prize_facts(spark, root))


def dealer_cash_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Cash per account key against the dealer report's cash; the gap is cash without a dealer."""
    return R.dealer_cash_reconciliation(prize_facts(spark, root))


def tenant_daily_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Per tenant and day: draws, wins, redemptions, and win and redemption rates."""
    return R.tenant_daily_funnel(prize_facts(spark, root))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

PRIZE_FACTS_SQL = f"""
p AS ({sql_fields('prize_lines', 42)}),
r AS (
  SELECT f[5] AS ecode, f[9] AS activity_id, f[13] AS product_id, f[26] AS prize_id,
         f[40] AS shop_id, f[38] AS dealer_id,
         TRY_CAST(f[22] AS DOUBLE) AS status, TRY_CAST(f[24] AS DOUBLE) AS prize_flag,
         TRY_CAST(f[15] AS DOUBLE) AS type_code, TRY_CAST(f[40] AS DOUBLE) AS shop_code,
         TRY_CAST(f[38] AS DOUBLE) AS dealer_code,
         coalesce(TRY_CAST(f[11] AS DECIMAL(28,8)), 0) AS cents,
         TRY_CAST(f[11] AS DECIMAL(28,8)) AS raw_cents,
         {sql_report_day('f[28]')} AS create_day,
         {sql_report_day('f[29]')} AS accept_day,
         {sql_report_day('f[30]')} AS get_day
  FROM p)"""

DRAW_SUMMARY_SQL = f"""
WITH {PRIZE_FACTS_SQL}
SELECT ecode, {sql_day_key('create_day')} || activity_id || product_id AS id,
       create_day AS date, activity_id, product_id,
       CAST(sum(CASE WHEN status = 0 THEN 1 ELSE 0 END) AS BIGINT) AS prize_draw_count,
       CAST(sum(CASE WHEN status = 0 AND prize_flag = 0 THEN 1 ELSE 0 END) AS BIGINT)
         AS not_winning_count
FROM r GROUP BY ecode, create_day, activity_id, product_id
"""

REDEEMED_SUMMARY_SQL = f"""
WITH {PRIZE_FACTS_SQL}
SELECT ecode, {sql_day_key('get_day')} || activity_id || product_id || prize_id AS id,
       get_day AS date, activity_id, product_id, prize_id,
       CAST(sum(CASE WHEN status = 2 THEN 1 ELSE 0 END) AS BIGINT) AS count_pat_mode,
       CAST(sum(CASE WHEN status = 2 THEN cents ELSE 0 END) / 100 AS DOUBLE) AS sum_prize_amount
FROM r GROUP BY ecode, get_day, activity_id, product_id, prize_id
"""

WON_SUMMARY_SQL = f"""
WITH {PRIZE_FACTS_SQL}
SELECT ecode, {sql_day_key('accept_day')} || activity_id || product_id || prize_id AS id,
       accept_day AS date, activity_id, product_id, prize_id,
       CAST(sum(CASE WHEN status = 1 THEN 1 ELSE 0 END) AS BIGINT) AS count_drawn_mode,
       CAST(sum(CASE WHEN status = 1 THEN cents ELSE 0 END) / 100 AS DOUBLE) AS sum_possess_amount
FROM r GROUP BY ecode, accept_day, activity_id, product_id, prize_id
"""

CONVERSION_SUMMARY_SQL = f"""
WITH {PRIZE_FACTS_SQL},
s AS (
  SELECT ecode, accept_day AS date, activity_id, product_id, prize_id,
         CASE WHEN status = 1 THEN 1 ELSE 0 END AS won, 0 AS red,
         CASE WHEN status = 1 THEN cents ELSE 0 END AS won_c, 0 AS red_c FROM r
  UNION ALL
  SELECT ecode, get_day, activity_id, product_id, prize_id,
         0, CASE WHEN status = 2 THEN 1 ELSE 0 END, 0, CASE WHEN status = 2 THEN cents ELSE 0 END
  FROM r)
SELECT ecode, {sql_day_key('date')} || activity_id || product_id || prize_id AS id,
       date, activity_id, product_id, prize_id,
       CAST(sum(won) AS BIGINT) AS count_drawn_mode, CAST(sum(red) AS BIGINT) AS count_pat_mode,
       CAST(sum(won_c) / 100 AS DOUBLE) AS sum_possess_amount,
       CAST(sum(red_c) / 100 AS DOUBLE) AS sum_prize_amount
FROM s GROUP BY ecode, date, activity_id, product_id, prize_id
"""

SHOP_SUMMARY_SQL = f"""
WITH {PRIZE_FACTS_SQL}
SELECT ecode, {sql_day_key('get_day')} || activity_id || product_id || prize_id || shop_id AS id,
       get_day AS date, activity_id, product_id, prize_id, shop_id,
       CAST(sum(CASE WHEN status = 2 AND shop_code > 0 THEN 1 ELSE 0 END) AS BIGINT)
         AS count_pat_mode
FROM r WHERE shop_id NOT IN ('', 'null')
GROUP BY ecode, get_day, activity_id, product_id, prize_id, shop_id
"""

DEALER_SUMMARY_SQL = f"""
WITH {PRIZE_FACTS_SQL}
SELECT ecode, {sql_day_key('get_day')} || activity_id || product_id || prize_id || dealer_id AS id,
       get_day AS date, activity_id, product_id, prize_id, dealer_id,
       CAST(sum(CASE WHEN status = 2 AND dealer_code > 0 THEN 1 ELSE 0 END) AS BIGINT)
         AS count_pat_mode,
       CAST(sum(CASE WHEN status = 2 AND type_code IN (2, 6) THEN cents ELSE 0 END) / 100
            AS DOUBLE) AS sum_prize_amount
FROM r WHERE dealer_id NOT IN ('', 'null')
GROUP BY ecode, get_day, activity_id, product_id, prize_id, dealer_id
"""

ACCOUNT_SUMMARY_SQL = f"""
WITH {PRIZE_FACTS_SQL}
SELECT ecode, {sql_day_key('get_day')} || activity_id || product_id AS id,
       get_day AS date, activity_id, product_id,
       CAST(sum(CASE WHEN status = 2 AND type_code IN (2, 6) THEN cents ELSE 0 END) / 100
            AS DOUBLE) AS sum_money,
       CAST(sum(CASE WHEN status = 2 AND type_code IN (2, 6) AND raw_cents >= 100
                THEN cents ELSE 0 END) / 100 AS DOUBLE) AS tidy_money,
       CAST(sum(CASE WHEN status = 2 AND type_code IN (2, 6) AND raw_cents < 100
                THEN cents ELSE 0 END) / 100 AS DOUBLE) AS change_money
FROM r GROUP BY ecode, get_day, activity_id, product_id
"""

DEALER_CASH_RECONCILIATION_SQL = f"""
WITH {PRIZE_FACTS_SQL},
a AS (SELECT ecode, get_day AS date, activity_id, product_id,
             sum(CASE WHEN status = 2 AND type_code IN (2, 6) THEN cents ELSE 0 END) AS m
      FROM r GROUP BY ALL),
d AS (SELECT ecode, get_day AS date, activity_id, product_id, dealer_id,
             sum(CASE WHEN status = 2 AND type_code IN (2, 6) THEN cents ELSE 0 END) AS m
      FROM r WHERE dealer_id NOT IN ('', 'null') GROUP BY ALL),
dd AS (SELECT ecode, date, activity_id, product_id, sum(m) AS m FROM d GROUP BY ALL)
SELECT a.ecode, a.date, a.activity_id, a.product_id,
       CAST(a.m / 100 AS DOUBLE) AS account_money,
       CAST(coalesce(dd.m, 0) / 100 AS DOUBLE) AS dealer_money,
       CAST((a.m - coalesce(dd.m, 0)) / 100 AS DOUBLE) AS gap
FROM a LEFT JOIN dd
  ON a.ecode = dd.ecode AND a.date IS NOT DISTINCT FROM dd.date
 AND a.activity_id = dd.activity_id AND a.product_id = dd.product_id
"""

TENANT_DAILY_FUNNEL_SQL = f"""
WITH {PRIZE_FACTS_SQL},
s AS (
  SELECT ecode, create_day AS date, CASE WHEN status = 0 THEN 1 ELSE 0 END AS d, 0 AS w, 0 AS x FROM r
  UNION ALL SELECT ecode, accept_day, 0, CASE WHEN status = 1 THEN 1 ELSE 0 END, 0 FROM r
  UNION ALL SELECT ecode, get_day, 0, 0, CASE WHEN status = 2 THEN 1 ELSE 0 END FROM r),
t AS (SELECT ecode, date, CAST(sum(d) AS BIGINT) AS draws, CAST(sum(w) AS BIGINT) AS wins,
             CAST(sum(x) AS BIGINT) AS redemptions FROM s GROUP BY ecode, date)
SELECT ecode, date, draws, wins, redemptions,
       CASE WHEN draws <> 0 THEN wins / draws END AS win_rate,
       CASE WHEN wins <> 0 THEN redemptions / wins END AS redeem_rate
FROM t
"""
