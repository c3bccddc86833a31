"""Delimited log lines: reading files, validating field counts, parsing and routing.

A line is split on every ``|``; trailing empty fields count, so a line's field
count is the number of delimiters plus one. The CSV reader is not used: its
quoting rules would swallow delimiters inside quotes.
"""

from __future__ import annotations

from datetime import date, timedelta

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from ..functions.values import col, folder_day
from ..layouts import Layout

DELIMITER = r"\|"

LINES_SCHEMA = T.StructType(
    [
        T.StructField("src_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)


def fields(line: str | Column) -> Column:
    """All fields of a line, keeping trailing empty fields."""
    return F.split(col(line), DELIMITER, -1)


def field_count(line: str | Column) -> Column:
    """Number of fields: delimiters plus one (NULL for a NULL line)."""
    return F.size(fields(line)).cast("int")


def has_layout(line: str | Column, layout: Layout) -> Column:
    return F.coalesce(field_count(line) == layout.size, F.lit(False))


def tag_field_count(df: DataFrame, layout: Layout, line: str = "line") -> DataFrame:
    """Adds ``n_fields`` and ``accepted`` (exactly the layout's field count)."""
    return df.withColumns(
        {"n_fields": field_count(line), "accepted": has_layout(line, layout)}
    )


def filter_field_count(
    df: DataFrame, layout: Layout, line: str = "line"
) -> tuple[DataFrame, DataFrame]:
    """Splits lines into (accepted, rejected); rejected lines are the quarantine output."""
    ok = has_layout(line, layout)
    return df.where(ok), df.where(~ok)


def parse_layout(
    df: DataFrame,
    layout: Layout,
    line: str = "line",
    keep: tuple[str, ...] | list[str] = (),
    columns: tuple[str, ...] | list[str] | None = None,
) -> DataFrame:
    """Names the fields of lines already validated against ``layout``.

    Returns ``keep`` columns followed by the layout columns (snake case), all raw
    text. ``columns`` limits the output to some layout columns; Catalyst prunes
    the rest, and the line is split once per row.
    """
    wanted = list(columns) if columns is not None else list(layout.columns)
    parts = fields(line)
    return df.select(
        *keep,
        *[F.get(parts, layout.index(c)).alias(c) for c in wanted],
    )


def parse_valid(
    df: DataFrame,
    layout: Layout,
    line: str = "line",
    keep: tuple[str, ...] | list[str] = (),
    columns: tuple[str, ...] | list[str] | None = None,
) -> DataFrame:
    """Keeps lines with exactly the layout's field count and names their fields."""
    accepted, _ = filter_field_count(df, layout, line)
    return parse_layout(accepted, layout, line, keep, columns)


def route_logs(
    df: DataFrame, layouts: dict[str, Layout], value: str = "value", into: str = "log_type"
) -> DataFrame:
    """Tags each record with the name of the layout whose field count it has.

    Records matching no layout, and NULL records, are tagged ``rejected``.
    """
    n = field_count(value)
    tag = F.lit("rejected")
    for name, layout in reversed(list(layouts.items())):
        tag = F.when(n == layout.size, F.lit(name)).otherwise(tag)
    return df.withColumn(into, F.when(col(value).isNull(), F.lit("rejected")).otherwise(tag))


def in_day_folder(src_file: str | Column, run_date: str, depth: int = 1) -> Column:
    """True for files in the folder of the day before ``run_date`` (yyyy-MM-dd).

    Log files land under ``<prefix>/<yyyyMMdd>/``; a nightly run on ``run_date``
    reads the previous day's folder.
    """
    return folder_day(src_file, depth) == previous_day_key(run_date)


def previous_day_key(run_date: str) -> str:
    return (date.fromisoformat(run_date) - timedelta(days=1)).strftime("%Y%m%d")


# ---------------------------------------------------------------------------
# Reading log files.


def _qualified(spark: SparkSession, path: str) -> str:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(hpath).toString().rstrip("/")


def _path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def _positions_in_split():
    """Per partition: position of each line within its file split (rows arrive in file order).

    Built as a closure so tasks receive it by value and need no package install.
    """

    def positions(batches):
        counts: dict = {}
        for pdf in batches:
            pos = pdf.groupby(["file", "block"], sort=False).cumcount().astype("int64")
            base = [counts.get((f, b), 0) for f, b in zip(pdf["file"], pdf["block"])]
            out = pd.DataFrame(
                {"file": pdf["file"], "block": pdf["block"], "pos": pos + base, "line": pdf["line"]}
            )
            for (f, b), n in pdf.groupby(["file", "block"], sort=False).size().items():
                counts[(f, b)] = counts.get((f, b), 0) + int(n)
            yield out

    return positions


def read_log_dir(
    spark: SparkSession,
    path: str,
    relative_to: str | None = None,
    broadcast_rows: int = 200_000,
) -> DataFrame:
    """Every line of every file under ``path`` as (src_file, line_no, line).

    Splits on line feeds only, so a carriage return stays part of its line, and
    empty lines are kept. Works on any Hadoop file system (local, HDFS, object
    stores). Large files are read in parallel splits: each split numbers its own
    lines in one pass, and only files that span several splits need an offset
    from a small per-split count table (joined by broadcast when its size is
    under ``broadcast_rows``, else by a shuffle join).
    ``src_file`` is the file path relative to ``relative_to`` (default ``path``).
    """
    base = _qualified(spark, relative_to or path) + "/"
    raw = (
        spark.read.option("lineSep", "\n")
        .option("recursiveFileLookup", "true")
        .text(path)
        .select(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("block"),
            F.col("value").alias("line"),
        )
    )
    numbered = raw.mapInPandas(
        _positions_in_split(), "file string, block long, pos long, line string"
    )
    # Lines per split; the line offset of a split is the sum over earlier splits.
    splits = raw.groupBy("file", "block").agg(F.count(F.lit(1)).alias("n"))
    w = F.sum("n").over(
        Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = splits.withColumn("offset", F.coalesce(w, F.lit(0))).where("block > 0")
    offsets = offsets.select("file", "block", "offset")
    if offsets.count() <= broadcast_rows:
        offsets = F.broadcast(offsets)
    lines = numbered.join(offsets, ["file", "block"], "left")
    return lines.select(
        F.expr(f"substring(file, {len(base) + 1})").alias("src_file"),
        (F.coalesce(F.col("offset"), F.lit(0)) + F.col("pos") + 1).cast("long").alias("line_no"),
        "line",
    )


def read_log_day(
    spark: SparkSession, root: str, run_date: str, prefix: str = "prize"
) -> DataFrame:
    """The lines of folder ``<root>/<prefix>/<yyyyMMdd of run_date minus one day>``.

    A day without a folder gives no rows. ``src_file`` is relative to ``root``.
    """
    folder = f"{root.rstrip('/')}/{prefix}/{previous_day_key(run_date)}"
    if not _path_exists(spark, folder):
        return spark.createDataFrame([], LINES_SCHEMA)
    return read_log_dir(spark, folder, relative_to=root)
