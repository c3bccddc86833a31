"""Jobs on the lake's catalog tables: setting them up, and filing each day's rows by event day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.values import folder_day
from ..layouts import PRIZE, REWARD, SCAN
from ..session import new_work_dir
from ..sources.laketables import ARRIVAL, Lake, lake_tables
from ..sources.logs import parse_valid
from ..sources.tables import read_table


def arrived_rows(spark: SparkSession, root: str, log: str) -> DataFrame:
    """The valid rows of the prize, reward or scan log with the day they arrived on.

    Reward rows come from the message stream, where a record may be delivered again under its offset.
    """
    if log == "reward":
        records = read_table(spark, root, "log_messages").dropDuplicates(["topic", "partition_no", "msg_offset"])
        return parse_valid(records.withColumn(ARRIVAL, F.date_format("arrived_at", "yyyyMMdd")), REWARD, "value", (ARRIVAL,))
    table, layout = ("prize_lines", PRIZE) if log == "prize" else ("scan_lines", SCAN)
    return parse_valid(read_table(spark, root, table).withColumn(ARRIVAL, folder_day("src_file")), layout, "line", (ARRIVAL,))


def open_lake(spark: SparkSession, path: str | None, database: str | None) -> Lake:
    """The lake at ``path``, its tables set up; by default a new one in a database of its own."""
    path = path or new_work_dir(spark, "lake")
    lake = Lake(spark, path, database or path.rsplit("/", 1)[-1].replace("-", "_"))
    lake.create()
    return lake


def create_tables(spark: SparkSession, root: str, path: str | None = None, database: str | None = None) -> DataFrame:
    """Sets up the six lake tables, files all rows there and returns what SQL finds: columns, and rows of each tenant."""
    lake, out = open_lake(spark, path, database), None
    for log, pair in lake_tables().items():
        lake.file_days(arrived_rows(spark, root, log), pair[0])
        lake.promote(log)
        for table in pair:
            width = len(spark.catalog.listColumns(lake.sql_name(table)))
            rows = spark.sql(f"SELECT '{table.name}' AS table_name, ecode AS tenant, {width} AS column_count, count(*) AS rows FROM {lake.sql_name(table)} GROUP BY ecode")
            out = rows if out is None else out.union(rows)
    return out


def daily_reward_refile(
    spark: SparkSession, root: str, run_date: str | None = None, path: str | None = None, database: str | None = None
) -> DataFrame:
    """Files the reward rows that arrived on ``run_date`` (yyyyMMdd; default: every day) by their creation day.

    Running a day again replaces what it gave before. Returns the final table's rows and distinct log ids by tenant and day.
    """
    lake, days = open_lake(spark, path, database), [run_date] if run_date else None
    staging, final = lake_tables()["reward"]
    lake.file_days(arrived_rows(spark, root, "reward"), staging, days)
    lake.promote("reward", days)
    rows = spark.table(lake.sql_name(final))
    return rows.groupBy(F.col("ecode").alias("ee"), "dt").agg(F.count("*").alias("rows"), F.count_distinct("logid").alias("distinct_logids"))


def _promoted_day(spark: SparkSession, root: str, log: str, run_date: str | None, path: str | None, database: str | None) -> DataFrame:
    """Stages and promotes one arrival day, by default the first; returns what the final table has of it."""
    lake, rows = open_lake(spark, path, database), arrived_rows(spark, root, log)
    run_date = run_date or rows.agg(F.min(ARRIVAL)).first()[0]
    staging, final = lake_tables()[log]
    lake.file_days(rows, staging, [run_date])
    lake.promote(log, [run_date])
    return lake.rows(final).where(F.col(ARRIVAL) == run_date)


def promote_prize_day(
    spark: SparkSession, root: str, run_date: str | None = None, path: str | None = None, database: str | None = None
) -> DataFrame:
    """Files the prize rows that arrived on ``run_date`` (yyyyMMdd) by their creation day; running again replaces them."""
    rows = _promoted_day(spark, root, "prize", run_date, path, database)
    return rows.groupBy(F.col("ecode").alias("ee"), "dt").agg(F.count("*").alias("rows"))


def promote_scan_day(
    spark: SparkSession, root: str, run_date: str | None = None, path: str | None = None, database: str | None = None
) -> DataFrame:
    """Files the scans that arrived on ``run_date`` (yyyy-MM-dd) by the day in their scan time; running again replaces them."""
    rows = _promoted_day(spark, root, "scan", run_date, path, database)
    return rows.groupBy(F.col("ecode").alias("ecode_id"), F.substring("scan_time", 1, 10).alias("date")).agg(F.count("*").alias("rows"))


def daily_refile(
    spark: SparkSession, root: str, run_date: str | None = None, path: str | None = None, database: str | None = None
) -> DataFrame:
    """Files the prize and scan rows that arrived on ``run_date`` (yyyyMMdd; default: each day there is) by event day.

    Partitions that get rows are written anew and thereby compacted. Returns the final tables' rows by kind, tenant and event day.
    """
    lake, out = open_lake(spark, path, database), []
    for log, event_day in (("prize", F.col("dt")), ("scan", F.substring("scan_time", 1, 10))):
        day = run_date if log == "prize" or not run_date else f"{run_date[:4]}-{run_date[4:6]}-{run_date[6:]}"
        staging, final = lake_tables()[log]
        lake.file_days(arrived_rows(spark, root, log), staging, [day] if day else None)
        lake.promote(log, [day] if day else None)
        out.append(spark.table(lake.sql_name(final)).select(F.lit(log).alias("kind"), F.col("ecode").alias("tenant"), event_day.alias("event_day")))
    return out[0].union(out[1]).groupBy("kind", "tenant", "event_day").agg(F.count("*").alias("rows"))


CREATE_TABLES_SQL = """
WITH p AS (SELECT string_split(line, '|')[5] AS tenant FROM prize_lines WHERE len(string_split(line, '|')) = 42),
s AS (SELECT string_split(line, '|')[5] AS tenant FROM scan_lines WHERE len(string_split(line, '|')) = 23),
m AS (SELECT DISTINCT topic, partition_no, msg_offset, value FROM log_messages),
r AS (SELECT string_split(value, '|')[5] AS tenant FROM m WHERE len(string_split(value, '|')) = 23),
t AS (SELECT unnest(['prize_details_tmp', 'prize_details']) AS table_name, tenant, 44 AS column_count FROM p
      UNION ALL SELECT unnest(['prize_number_details_tmp', 'prize_number_details']), tenant, 25 FROM r
      UNION ALL SELECT unnest(['tmp_scan_details', 'scan_details']), tenant, 25 FROM s)
SELECT table_name, tenant, column_count, count(*) AS rows FROM t GROUP BY ALL
"""

DAILY_REWARD_REFILE_SQL = r"""
WITH m AS (SELECT DISTINCT topic, partition_no, msg_offset, value FROM log_messages),
r AS (SELECT string_split(value, '|') AS f FROM m WHERE len(string_split(value, '|')) = 23)
SELECT f[5] AS ee,
       CASE WHEN regexp_matches(f[20], '^\s*\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?\s*$')
            THEN strftime(TRY_CAST(f[20] AS TIMESTAMP), '%Y%m%d') END AS dt,
       count(*) AS rows, count(DISTINCT f[3]) AS distinct_logids
FROM r GROUP BY ALL
"""

_PRIZE_DAY = r"""
CASE WHEN regexp_matches(f[28], '^\s*\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?\s*$')
     THEN strftime(TRY_CAST(f[28] AS TIMESTAMP), '%Y%m%d') END"""

PROMOTE_PRIZE_DAY_SQL = f"""
WITH p AS (SELECT string_split(line, '|') AS f, src_file FROM prize_lines
           WHERE len(string_split(line, '|')) = 42
             AND split_part(src_file, '/', 2) = (SELECT min(split_part(src_file, '/', 2)) FROM prize_lines))
SELECT f[5] AS ee, {_PRIZE_DAY} AS dt, CAST(count(*) AS BIGINT) AS rows FROM p GROUP BY ALL
"""

PROMOTE_SCAN_DAY_SQL = """
WITH p AS (SELECT string_split(line, '|') AS f FROM scan_lines
           WHERE len(string_split(line, '|')) = 23
             AND split_part(src_file, '/', 2) = (SELECT min(split_part(src_file, '/', 2)) FROM scan_lines))
SELECT f[5] AS ecode_id, substr(f[11], 1, 10) AS date, CAST(count(*) AS BIGINT) AS rows
FROM p GROUP BY ALL
"""

DAILY_REFILE_SQL = f"""
WITH p AS (SELECT string_split(line, '|') AS f FROM prize_lines WHERE len(string_split(line, '|')) = 42),
s AS (SELECT string_split(line, '|') AS f FROM scan_lines WHERE len(string_split(line, '|')) = 23)
SELECT 'prize' AS kind, f[5] AS tenant, {_PRIZE_DAY} AS event_day, CAST(count(*) AS BIGINT) AS rows
FROM p GROUP BY ALL
UNION ALL
SELECT 'scan', f[5], substr(f[11], 1, 10), CAST(count(*) AS BIGINT) FROM s GROUP BY ALL
"""
