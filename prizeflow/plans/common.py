"""Shared inputs of the jobs: validated, parsed log rows read from a data root.

Also holds the SQL fragments the jobs' reference SQL is written with. That SQL
states each result in plain DuckDB SQL over the same tables (registered as
views under their table names) and is used by the test suite as an
independent check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..functions.values import folder_day
from ..layouts import Layout, PRIZE
from ..sources.logs import parse_valid
from ..sources.tables import read_table


def log_rows(
    spark: SparkSession,
    root: str,
    table: str,
    layout: Layout,
    columns: tuple[str, ...] | list[str] | None = None,
    keep: tuple[str, ...] | list[str] = (),
    line: str = "line",
) -> DataFrame:
    return parse_valid(read_table(spark, root, table), layout, line, keep, columns)


def prize_rows(
    spark: SparkSession,
    root: str,
    columns: tuple[str, ...] | list[str] | None = None,
    keep: tuple[str, ...] | list[str] = (),
) -> DataFrame:
    """Prize-log rows (exactly 42 fields), named fields as raw text."""
    return log_rows(spark, root, "prize_lines", PRIZE, columns, keep)


def with_arrival_day(df: DataFrame, src_file: str = "src_file") -> DataFrame:
    """Adds ``arrival_day`` (yyyyMMdd), the day folder of the file a line arrived in."""
    return df.withColumn("arrival_day", folder_day(src_file))


# ---------------------------------------------------------------------------
# SQL fragments (DuckDB dialect) for reference SQL.

SQL_TIME_SHAPE = r"^\s*\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?\s*$"


def sql_fields(table: str, size: int, extra: str = "", column: str = "line") -> str:
    """Rows of ``table`` with exactly ``size`` fields, as list ``f`` (1-based)."""
    more = f", {extra}" if extra else ""
    return (
        f"SELECT string_split({column}, '|') AS f{more} FROM {table} "
        f"WHERE len(string_split({column}, '|')) = {size}"
    )


def sql_local_time(expr: str) -> str:
    return (
        f"CASE WHEN regexp_matches({expr}, '{SQL_TIME_SHAPE}') "
        f"THEN TRY_CAST({expr} AS TIMESTAMP) END"
    )


def sql_report_day(expr: str) -> str:
    t = f"(CASE WHEN {expr} IN ('', 'null') THEN '2016-02-12 12:12:12' ELSE {expr} END)"
    return f"strftime({sql_local_time(t)}, '%Y-%m-%d')"


def sql_missing(expr: str) -> str:
    return f"({expr} IS NULL OR {expr} IN ('', 'null'))"


def sql_nullify(expr: str) -> str:
    return f"CASE WHEN {sql_missing(expr)} THEN NULL ELSE {expr} END"


def sql_day_key(expr: str) -> str:
    return f"coalesce(replace({expr}, '-', ''), 'null')"


def folder_day_sql(expr: str = "src_file") -> str:
    return f"split_part({expr}, '/', 2)"
