"""Exports and ad-hoc queries: paged CSV exports, JSON of the first row of a query."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.values import day_text, local_time
from ..layouts import PRIZE
from ..operators import details as D
from ..operators.ordering import number_within_groups
from ..session import new_work_dir
from ..sources.tables import read_table
from .common import prize_rows

PAGE_ROWS = 60_000


def paged_details(details: DataFrame, page_rows: int = PAGE_ROWS, partitions: int = 8) -> DataFrame:
    """Adds ``page``: rows numbered within (tenant, day) by logid, file and line, 60,000 a page."""
    numbered = number_within_groups(
        details, ["ecode", "day"], [F.col("logid"), F.col("src_file"), F.col("line_no")],
        partitions,
    )
    return numbered.withColumn(
        "page", (F.floor((F.col("number") - 1) / page_rows) + 1).cast("int")
    )


EXPORT_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in D.PRIZE_DETAIL_COLUMNS if c != "ecode"]
    + [T.StructField("ecode", T.StringType()), T.StructField("day", T.StringType()),
       T.StructField("page", T.IntegerType())]
)


def export_paged(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Writes prize details as quoted CSV, one folder per tenant, day and page; returns page sizes."""
    rows = prize_rows(spark, root, keep=("src_file", "line_no"))
    details = D.prize_details(rows, keep=("src_file", "line_no", "logid")).withColumn(
        "day", day_text(local_time("create_time"))
    )
    paged = paged_details(details, partitions=spark.sparkContext.defaultParallelism)
    path = out or f"{new_work_dir(spark, 'export')}/prize_details"
    cols = [c for c in D.PRIZE_DETAIL_COLUMNS if c != "ecode"]
    (
        paged.select(*cols, "ecode", "day", "page")
        .hint("rebalance", F.col("ecode"), F.col("day"), F.col("page"))
        .write.mode("overwrite")
        .option("quoteAll", True)
        .option("escape", '"')
        .option("header", True)
        .partitionBy("ecode", "day", "page")
        .csv(path)
    )
    back = spark.read.schema(EXPORT_SCHEMA).option("header", True).option("escape", '"').csv(path)
    return back.groupBy("ecode", "day", "page").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))


def first_row_json(spark: SparkSession, query: str, args: dict | None = None) -> DataFrame:
    """Runs a parameterized query and returns its first row as JSON text (no row if empty)."""
    return spark.sql(query, args=args or {}).limit(1).select(F.to_json(F.struct("*")).alias("json"))


def sql_to_json(spark: SparkSession, root: str, ecode: str | None = None) -> DataFrame:
    """The first redeemed prize row of a tenant, by logTime then logid, as JSON.

    Without ``ecode`` the tenant is the first in text order among redeemed rows.
    """
    rows = prize_rows(spark, root)
    view = rows.select(*[F.col(c).alias(f) for c, f in zip(PRIZE.columns, PRIZE.fields)])
    view.createOrReplaceTempView("prize_rows")
    if ecode is None:
        first = view.where(F.col("isStatus") == "2").select(F.min("ecode").alias("e")).first()
        ecode = first.e if first else ""
    return first_row_json(
        spark,
        "SELECT * FROM prize_rows WHERE ecode = :ecode AND isStatus = '2' ORDER BY logTime, logid",
        {"ecode": ecode},
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

EXPORT_PAGED_SQL = """
WITH p AS (SELECT string_split(line, '|') AS f, src_file, line_no FROM prize_lines
           WHERE len(string_split(line, '|')) = 42),
d AS (SELECT CASE WHEN f[5] IN ('', 'null') THEN NULL ELSE f[5] END AS ecode,
             CASE WHEN regexp_matches(f[28], '^\\s*\\d{4}-\\d{2}-\\d{2}[ T]\\d{2}:\\d{2}:\\d{2}(\\.\\d{1,9})?\\s*$')
                  THEN strftime(TRY_CAST(f[28] AS TIMESTAMP), '%Y-%m-%d') END AS day,
             f[3] AS logid, src_file, line_no FROM p),
n AS (SELECT *, row_number() OVER (PARTITION BY ecode, day ORDER BY logid, src_file, line_no) AS k FROM d)
SELECT ecode, day, CAST((k - 1) // 60000 + 1 AS INTEGER) AS page, CAST(count(*) AS BIGINT) AS rows
FROM n GROUP BY ALL
"""
