"""Jobs on users: nightly profiles and points balances, and profiles, rings and retention over all logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.values import cents_or_zero, folder_day, of_days, present
from ..layouts import POINTS, SCAN, USER, Layout
from ..operators import activity as A
from ..operators import players as P
from ..session import new_work_dir
from ..sources.batchstore import path_exists
from ..sources.logs import has_layout, parse_valid
from ..sources.mergedtable import MergedTable
from ..sources.tables import read_table, stored
from .common import log_rows, prize_rows, sql_local_time, sql_missing

REPORT_KEY = ["ecode", "date", "activity_id", "source", "province", "city", "district"]


def _arrived(spark: SparkSession, root: str, kind: str, run_date: str | None) -> DataFrame:
    """The lines of one arrival day (yyyyMMdd; none: every day) with that day."""
    lines = read_table(spark, root, f"{kind}_files")
    lines = lines if run_date is None else lines.where(of_days("src_file", kind, [run_date]))
    return lines.withColumn("run_day", folder_day("src_file"))


def _write_days(rows: DataFrame, path: str, days: DataFrame) -> None:
    """Replaces what the table at ``path`` has of the given days.

    Each day gets a marker, a row of NULLs, so that a day without rows is replaced too.
    """
    markers = days.select(*(F.lit(None).cast(f.dataType).alias(f.name) if f.name != "run_day" else "run_day" for f in rows.schema.fields))
    (
        rows.unionByName(markers).hint("rebalance", F.col("run_day"))
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_day").parquet(path)
    )


def _read_days(spark: SparkSession, path: str, schema: str, key: str) -> DataFrame:
    schema = f"{schema}, run_day string"
    found = spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)
    return found.where(F.col(key).isNotNull())


def _store_rejects(lines: DataFrame, layout: Layout, path: str, days: DataFrame) -> None:
    _write_days(lines.where(~has_layout("line", layout)).select("src_file", "line_no", "line", "run_day"), path, days)


def daily_user_merge(spark: SparkSession, root: str, run_date: str | None = None, store: str | None = None) -> DataFrame:
    """Merges the user lines that arrived on ``run_date`` (yyyyMMdd; default: every day) into the stored profiles.

    Days may come in any order and again: each field keeps the value of its newest line. Malformed lines
    are kept in ``rejected`` beside the profiles. Returns the profiles.
    """
    store = store or new_work_dir(spark, "user-profiles")
    lines = _arrived(spark, root, "user", run_date)
    table = MergedTable(spark, f"{store}/profiles", P.PROFILE_STATE, ["ecode", "open_id"], P.merged_profiles)
    table.apply(P.profile_states(parse_valid(lines, USER)))
    _store_rejects(lines, USER, f"{store}/rejected", lines.select("run_day").distinct())
    return P.profiles(table.read())


def daily_points_ledger(spark: SparkSession, root: str, run_date: str | None = None, store: str | None = None) -> DataFrame:
    """Credits the points lines that arrived on ``run_date`` (yyyyMMdd; default: every day), each entry once ever.

    An entry is a line's text. The ledger keeps a digest of each with the day that credited it, and a day credits what no other
    day has, so days may run in any order and again. Balances and the points report are kept as each day's share and summed.
    Malformed lines are kept in ``rejected``. Returns the balances of all members.
    """
    store = store or new_work_dir(spark, "points-ledger")
    lines = _arrived(spark, root, "points", run_date)
    days = stored(lines.select("run_day").distinct(), "days")
    _store_rejects(lines, POINTS, f"{store}/rejected", days)

    others = _read_days(spark, f"{store}/ledger", "entry binary", "entry").join(days, "run_day", "left_anti").select("entry")
    entries = lines.where(has_layout("line", POINTS)).groupBy(F.unhex(F.md5("line")).alias("entry")).agg(F.min("line").alias("line"), F.min("run_day").alias("run_day"))
    new = stored(entries.join(others, "entry", "left_anti"), "entries")
    rows = parse_valid(new, POINTS, keep=("run_day",))

    balances = rows.where(present("user_id")).groupBy("run_day", "ecode", "user_id").agg(F.count("*").alias("entries"), F.sum(cents_or_zero("score")).cast("decimal(38,8)").alias("balance"))
    report = A.member_points_summary(rows, read_table(spark, root, "ip_ranges"), ("run_day",)).withColumn("count", F.col("count").cast("decimal(38,8)"))
    _write_days(balances, f"{store}/balances", days)
    _write_days(report, f"{store}/report", days)
    _write_days(new.select("entry", "run_day"), f"{store}/ledger", days)  # last: a run that fails before is made up for by the next
    shares = _read_days(spark, f"{store}/balances", "ecode string, user_id string, entries long, balance decimal(38,8)", "ecode")
    return shares.groupBy("ecode", "user_id").agg(F.sum("entries").alias("entries"), F.sum("balance").cast("double").alias("balance"))


def points_report(spark: SparkSession, store: str) -> DataFrame:
    """The stored points report: points and entries by tenant, day, activity, source and region."""
    schema = ", ".join(f"{c} string" for c in REPORT_KEY) + ", count decimal(38,8), person_count long"
    shares = _read_days(spark, f"{store}/report", schema, "ecode")
    return shares.groupBy(*REPORT_KEY).agg(F.sum("count").cast("double").alias("count"), F.sum("person_count").alias("person_count"))


def consumer_profiles(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Writes one row for each tenant and user with what all four logs say, and returns it."""
    prizes = prize_rows(spark, root, columns=("ecode", "open_id", "is_status", "prize_order_id", "prize_type", "prize_amount"))
    scans = log_rows(spark, root, "scan_lines", SCAN, columns=("ecode", "open_id", "logid"))
    points = log_rows(spark, root, "points_lines", POINTS, columns=("ecode", "openid", "score"), keep=("line",))
    users = log_rows(spark, root, "user_lines", USER, columns=("ecode", "open_id", "sex", "log_time", "logid"))
    found = P.consumer_profiles(prizes, scans, points, users, A.first_known_attribute(users))
    store = store or new_work_dir(spark, "consumer-profiles")
    found.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(store)
    return spark.read.schema(found.schema).parquet(store)


def account_rings(spark: SparkSession, root: str) -> DataFrame:
    """The ring of each user account: those it shares a phone or payee with, however far."""
    return P.account_rings(log_rows(spark, root, "user_files", USER, columns=("open_id", "phone", "pay_open_id")))


def player_retention(spark: SparkSession, root: str) -> DataFrame:
    """New players of each week and tenant, and how many draw again in later weeks."""
    return P.player_retention(prize_rows(spark, root, columns=("ecode", "open_id", "is_status", "create_time")))


def scan_to_draw(spark: SparkSession, root: str) -> DataFrame:
    """The scan that led to each draw, and how long the player took."""
    prizes = prize_rows(spark, root, columns=("ecode", "prize_order_id", "open_id", "is_status", "create_time"))
    return P.scan_to_draw(prizes, log_rows(spark, root, "scan_lines", SCAN, columns=("ecode", "open_id", "logid", "scan_time")))


def product_affinity(spark: SparkSession, root: str) -> DataFrame:
    """Which products the same players draw on, and how much more often than by chance."""
    return P.product_affinity(prize_rows(spark, root, columns=("ecode", "open_id", "is_status", "product_id")))


def open_prizes(spark: SparkSession, root: str) -> DataFrame:
    """Prizes and cash that each tenant still owes its winners, day by day."""
    return P.open_prizes(prize_rows(spark, root, columns=("ecode", "prize_order_id", "is_status", "prize_type", "prize_amount", "accept_time", "get_time")))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

_NEW = lambda n: f"arg_max(f[{n}], {{'a': coalesce({sql_local_time('f[2]')}, TIMESTAMP '0001-01-01'), 'b': f[3], 'c': f[{n}]}}) FILTER (NOT {sql_missing(f'f[{n}]')})"

DAILY_USER_MERGE_SQL = f"""
WITH u AS (SELECT string_split(line, '|') AS f FROM user_files WHERE len(string_split(line, '|')) = 27)
SELECT f[5] AS ecode, f[16] AS open_id, {_NEW(10)} AS phone, {_NEW(20)} AS birth_year, {_NEW(25)} AS sex, {_NEW(19)} AS nick_name,
       {_NEW(23)} AS province, {_NEW(24)} AS city, strftime(min({sql_local_time('f[2]')}), '%Y-%m-%d') AS first_day,
       strftime(max({sql_local_time('f[2]')}), '%Y-%m-%d') AS last_day
FROM u WHERE NOT {sql_missing('f[16]')} GROUP BY ALL
"""

DAILY_POINTS_LEDGER_SQL = f"""
WITH p AS (SELECT DISTINCT line FROM points_files WHERE len(string_split(line, '|')) = 14),
f AS (SELECT string_split(line, '|') AS f FROM p)
SELECT f[4] AS ecode, f[6] AS user_id, count(*) AS entries,
       CAST(coalesce(sum(TRY_CAST(f[10] AS DECIMAL(28, 8))), 0) AS DOUBLE) AS balance
FROM f WHERE NOT {sql_missing('f[6]')} GROUP BY ALL
"""

CONSUMER_PROFILES_SQL = f"""
WITH p AS (SELECT string_split(line, '|') AS f FROM prize_lines WHERE len(string_split(line, '|')) = 42),
s AS (SELECT string_split(line, '|') AS f FROM scan_lines WHERE len(string_split(line, '|')) = 23),
m AS (SELECT DISTINCT line, string_split(line, '|') AS f FROM points_lines WHERE len(string_split(line, '|')) = 14),
u AS (SELECT string_split(line, '|') AS f FROM user_lines WHERE len(string_split(line, '|')) = 27),
everyone AS (SELECT f[5] AS ecode, f[21] AS open_id FROM p UNION SELECT f[5], f[16] FROM s UNION SELECT f[4], f[12] FROM m UNION SELECT f[5], f[16] FROM u),
ps AS (SELECT f[5] AS ecode, f[21] AS open_id, count(DISTINCT f[7]) FILTER (TRY_CAST(f[22] AS DOUBLE) = 0) AS draws,
       count(DISTINCT f[7]) FILTER (TRY_CAST(f[22] AS DOUBLE) = 1) AS wins, count(DISTINCT f[7]) FILTER (TRY_CAST(f[22] AS DOUBLE) = 2) AS redemptions FROM p GROUP BY ALL),
paid AS (SELECT f[5] AS ecode, f[21] AS open_id, f[7] AS o, max(coalesce(TRY_CAST(f[11] AS DECIMAL(28, 8)), 0)) AS c FROM p
         WHERE TRY_CAST(f[22] AS DOUBLE) = 2 AND TRY_CAST(f[15] AS DOUBLE) IN (2, 6) GROUP BY ALL),
cash AS (SELECT ecode, open_id, CAST(sum(c) AS DOUBLE) / 100 AS cash FROM paid GROUP BY ALL),
sc AS (SELECT f[5] AS ecode, f[16] AS open_id, count(DISTINCT f[3]) AS scans FROM s GROUP BY ALL),
pt AS (SELECT f[4] AS ecode, f[12] AS open_id, CAST(coalesce(sum(TRY_CAST(f[10] AS DECIMAL(28, 8))), 0) AS DOUBLE) AS points FROM m GROUP BY ALL),
sx AS (SELECT f[16] AS open_id, arg_min(f[25], [f[2], f[3], f[25]]) AS sex FROM u WHERE NOT {sql_missing('f[25]')} GROUP BY ALL)
SELECT ecode, open_id, coalesce(scans, 0) AS scans, coalesce(draws, 0) AS draws, coalesce(wins, 0) AS wins, coalesce(redemptions, 0) AS redemptions,
       coalesce(cash, 0) AS cash, coalesce(points, 0) AS points, sex
FROM everyone LEFT JOIN ps USING (ecode, open_id) LEFT JOIN cash USING (ecode, open_id) LEFT JOIN sc USING (ecode, open_id)
LEFT JOIN pt USING (ecode, open_id) LEFT JOIN sx USING (open_id) WHERE NOT {sql_missing('open_id')}
"""

PLAYER_RETENTION_SQL = f"""
WITH p AS (SELECT string_split(line, '|') AS f FROM prize_lines WHERE len(string_split(line, '|')) = 42),
d AS (SELECT DISTINCT f[5] AS ecode, f[21] AS open_id, CAST(date_trunc('week', {sql_local_time('f[28]')}) AS DATE) AS week FROM p
      WHERE TRY_CAST(f[22] AS DOUBLE) = 0 AND NOT {sql_missing('f[21]')}),
c AS (SELECT *, min(week) OVER (PARTITION BY ecode, open_id) AS cohort FROM d WHERE week IS NOT NULL),
n AS (SELECT ecode, cohort, CAST((week - cohort) / 7 AS INTEGER) AS weeks_later, count(*) AS players FROM c GROUP BY ALL)
SELECT ecode, strftime(cohort, '%Y-%m-%d') AS cohort_week, weeks_later, players,
       max(players) FILTER (weeks_later = 0) OVER (PARTITION BY ecode, cohort) AS cohort_size,
       players / max(players) FILTER (weeks_later = 0) OVER (PARTITION BY ecode, cohort) AS retention
FROM n
"""

SCAN_TO_DRAW_SQL = f"""
WITH p AS (SELECT string_split(line, '|') AS f FROM prize_lines WHERE len(string_split(line, '|')) = 42),
s AS (SELECT string_split(line, '|') AS f FROM scan_lines WHERE len(string_split(line, '|')) = 23),
d AS (SELECT f[5] AS ecode, f[7] AS prize_order_id, f[21] AS open_id, min({sql_local_time('f[28]')}) AS t FROM p
      WHERE TRY_CAST(f[22] AS DOUBLE) = 0 AND NOT {sql_missing('f[21]')} GROUP BY ALL),
c AS (SELECT f[5] AS ecode, f[16] AS open_id, {sql_local_time('f[11]')} AS t, max(f[3]) AS logid FROM s GROUP BY ALL)
SELECT d.ecode, prize_order_id, d.open_id, c.logid AS scan_logid, (epoch_us(d.t) - epoch_us(c.t)) / 1e6 AS wait_s
FROM (SELECT * FROM d WHERE t IS NOT NULL) d ASOF LEFT JOIN (SELECT * FROM c WHERE t IS NOT NULL) c
ON d.ecode = c.ecode AND d.open_id = c.open_id AND d.t >= c.t
"""

PRODUCT_AFFINITY_SQL = f"""
WITH p AS (SELECT string_split(line, '|') AS f FROM prize_lines WHERE len(string_split(line, '|')) = 42),
d AS (SELECT DISTINCT f[5] AS ecode, f[21] AS u, f[13] AS product FROM p
      WHERE TRY_CAST(f[22] AS DOUBLE) = 0 AND NOT {sql_missing('f[21]')} AND NOT {sql_missing('f[13]')}),
n AS (SELECT ecode, product, count(*) AS players FROM d GROUP BY ALL),
t AS (SELECT ecode, count(DISTINCT u) AS players FROM d GROUP BY ALL),
b AS (SELECT x.ecode, x.product AS product_a, y.product AS product_b, count(*) AS players_both
      FROM d x JOIN d y ON x.ecode = y.ecode AND x.u = y.u AND x.product < y.product GROUP BY ALL)
SELECT b.ecode, product_a, product_b, na.players AS players_a, nb.players AS players_b, players_both,
       players_both * t.players / (na.players * nb.players) AS lift
FROM b JOIN t USING (ecode) JOIN n na ON b.ecode = na.ecode AND product_a = na.product JOIN n nb ON b.ecode = nb.ecode AND product_b = nb.product
"""

OPEN_PRIZES_SQL = f"""
WITH p AS (SELECT string_split(line, '|') AS f FROM prize_lines WHERE len(string_split(line, '|')) = 42),
r AS (SELECT f[5] AS ecode, f[7] AS o, TRY_CAST(f[22] AS DOUBLE) AS status, {sql_local_time('f[29]')} AS won, {sql_local_time('f[30]')} AS got,
             CASE WHEN TRY_CAST(f[15] AS DOUBLE) IN (2, 6) THEN coalesce(TRY_CAST(f[11] AS DECIMAL(28, 8)), 0) END AS cash FROM p),
o AS (SELECT ecode, CAST(min(won) AS DATE) AS won, max(status) = 2 AS redeemed, CAST(min(got) FILTER (status = 2) AS DATE) AS got, coalesce(max(cash), 0) AS cash
      FROM r WHERE status IN (1, 2) GROUP BY ecode, o),
q AS (SELECT ecode, won, CASE WHEN redeemed THEN greatest(won, coalesce(got, won)) END AS gone, cash FROM o WHERE won IS NOT NULL),
days AS (SELECT ecode, won AS day FROM q UNION SELECT ecode, gone FROM q WHERE gone IS NOT NULL)
SELECT d.ecode, strftime(d.day, '%Y-%m-%d') AS day, count(*) FILTER (won = d.day) AS won, count(*) FILTER (gone = d.day) AS redeemed,
       count(*) FILTER (gone IS NULL OR gone > d.day) AS open_prizes, CAST(coalesce(sum(cash) FILTER (gone IS NULL OR gone > d.day), 0) AS DOUBLE) / 100 AS open_cash
FROM days d JOIN q ON q.ecode = d.ecode AND q.won <= d.day GROUP BY d.ecode, d.day
"""
