"""Staged prize rows by tenant (``ee``) and arrival day (``dt``): landing, and compaction.

Partition values are read back with an explicit schema, so tenant codes such as ``007`` stay text.
The tables that stand in the catalog, and their daily jobs, are in ``plans.catalog``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.values import folder_day
from ..layouts import PRIZE
from ..session import new_work_dir
from ..sources.logs import has_layout, parse_layout
from ..sources.tables import read_table

PRIZE_STAGING = T.StructType(
    [T.StructField("src_file", T.StringType()), T.StructField("line_no", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in PRIZE.columns]
    + [T.StructField("ee", T.StringType()), T.StructField("dt", T.StringType())]
)

SMALL_FILE = 64 << 20

# What Spark's binaryFile source tells of each file; it reads the content only where that column is used.
FILE_LISTING = T.StructType().add("path", "string").add("modificationTime", "timestamp").add("length", "long").add("content", "binary")


def staged_prize_rows(lines: DataFrame) -> DataFrame:
    """Valid prize lines as staging rows: raw fields, ``ee`` = tenant, ``dt`` = arrival day."""
    rows = parse_layout(lines.where(has_layout("line", PRIZE)), PRIZE, keep=("src_file", "line_no"))
    return rows.withColumns({"ee": F.col("ecode"), "dt": folder_day("src_file")})


def land(rows: DataFrame, path: str) -> None:
    """Appends staging rows under ``ee``/``dt`` without touching other partitions."""
    spread(rows, "ee", "dt").write.mode("append").partitionBy("ee", "dt").parquet(path)


def spread(rows: DataFrame, *partitions: str) -> DataFrame:
    """Brings the rows of a partition together, in several tasks where they are many."""
    return rows.hint("rebalance", *map(F.col, partitions))


def read_staging(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(PRIZE_STAGING).parquet(path)


def write_final(rows: DataFrame, path: str, partitions: tuple[str, ...]) -> None:
    """Dynamic partition overwrite: replaces only the partitions these rows fall in."""
    (
        spread(rows, *partitions)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partitions)
        .parquet(path)
    )


def crowded_partitions(spark: SparkSession, path: str, schema: T.StructType, partitions: tuple[str, ...], small: int) -> DataFrame:
    """Partitions with several files that are smaller than ``small`` bytes on average, by the files' sizes alone: none is opened."""
    listed = T.StructType([*FILE_LISTING, *(schema[c] for c in partitions)])
    files = spark.read.format("binaryFile").schema(listed).load(path).groupBy(*partitions).agg(F.count("*").alias("files"), F.avg("length").alias("size"))
    return files.where((F.col("files") > 1) & (F.col("size") < small)).select(*partitions)


def compact(spark: SparkSession, path: str, schema: T.StructType, partitions: tuple[str, ...], small: int = SMALL_FILE) -> None:
    """Rewrites partitions of several small files into fewer, rows unchanged; others are not read.

    A staged copy (a checkpoint in the shared folder) is taken first, since
    the table being overwritten is also the input.
    """
    rows = spark.read.schema(schema).parquet(path)
    crowded = crowded_partitions(spark, path, schema, partitions, small).toDF(*(f"_{c}" for c in partitions))
    same = F.lit(True)
    for c in partitions:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    write_final(rows.join(crowded, same, "left_semi").checkpoint(), path, partitions)


# ---------------------------------------------------------------------------
# Jobs over a data root.


def land_partitioned(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Lands valid prize lines in the staging table; returns rows and distinct logids per partition."""
    path = f"{lake or new_work_dir(spark, 'lake')}/prize_staging"
    land(staged_prize_rows(read_table(spark, root, "prize_lines")), path)
    staged = read_staging(spark, path)
    return staged.groupBy("ee", "dt").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_distinct("logid").cast("bigint").alias("distinct_logids"),
    )


def row_hash_summary(rows: DataFrame) -> DataFrame:
    """Rows and the sum of a 64-bit hash of (src_file, line_no) per partition."""
    return rows.groupBy("ee", "dt").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.sum(F.xxhash64("src_file", "line_no").cast("decimal(38,0)")).cast("decimal(38,0)").alias(
            "row_hash_sum"
        ),
    )


def compact_partitions(spark: SparkSession, root: str) -> DataFrame:
    """Lands prize lines as many small files, compacts them, and returns per-partition checks."""
    path = f"{new_work_dir(spark, 'lake')}/prize_staging"
    staged = staged_prize_rows(read_table(spark, root, "prize_lines"))
    # Several landing batches, each adding its own files to every partition.
    for part in range(3):
        land(staged.where(F.pmod(F.col("line_no"), F.lit(3)) == part), path)
    compact(spark, path, PRIZE_STAGING, ("ee", "dt"))
    return row_hash_summary(read_staging(spark, path))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

LAND_PARTITIONED_SQL = """
WITH p AS (SELECT string_split(line, '|') AS f, src_file FROM prize_lines
           WHERE len(string_split(line, '|')) = 42)
SELECT f[5] AS ee, split_part(src_file, '/', 2) AS dt, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT f[3]) AS BIGINT) AS distinct_logids
FROM p GROUP BY ALL
"""
