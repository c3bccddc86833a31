"""Wide-column cell tables: current values, rows, ranges, lookups and deletes.

A cell table has one row per cell write: ``table_name, row_key, family,
qualifier, value, written_at``. The current value of a cell is its latest
write; among writes at the same time the greatest value wins, so applying
writes in any order or batching gives the same result, and exact duplicate
writes change nothing. All operations are aggregations and joins on the key
columns, so they partition by row key with map-side combining.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CELL_KEY = ("table_name", "row_key", "family", "qualifier")
CELL_COLUMNS = CELL_KEY + ("value", "written_at")


def current_cells(cells: DataFrame) -> DataFrame:
    """The current value of every cell (latest write, ties by greatest value)."""
    latest = F.max(F.struct("written_at", "value")).alias("w")
    return cells.groupBy(*CELL_KEY).agg(latest).select(
        *CELL_KEY, F.col("w.value").alias("value"), F.col("w.written_at").alias("written_at")
    )


def wide_rows(current: DataFrame, table: str, family: str) -> DataFrame:
    """One row per row key of a table and family, with a qualifier-to-value map."""
    return (
        current.where((F.col("table_name") == table) & (F.col("family") == family))
        .groupBy("row_key")
        .agg(F.map_from_entries(F.collect_list(F.struct("qualifier", "value"))).alias("cells"))
    )


def key_range(
    current: DataFrame, table: str, begin: str, end: str, family: str | None = None
) -> DataFrame:
    """Current cells of rows with ``begin <= row_key <= end`` (binary text order)."""
    cond = (F.col("table_name") == table) & F.col("row_key").between(begin, end)
    if family is not None:
        cond = cond & (F.col("family") == family)
    return current.where(cond)


def rows_with_value(
    current: DataFrame,
    table: str,
    family: str,
    qualifier: str,
    value: str,
    include_missing: bool = False,
) -> DataFrame:
    """All current cells of rows whose cell at (family, qualifier) equals ``value``.

    With ``include_missing``, rows that lack that cell match too.
    """
    in_table = current.where(F.col("table_name") == table)
    at_cell = (F.col("family") == family) & (F.col("qualifier") == qualifier)
    keys = in_table.where(at_cell & (F.col("value") == value)).select("row_key")
    if include_missing:
        having = in_table.where(at_cell).select("row_key")
        lacking = in_table.select("row_key").join(having, "row_key", "left_anti")
        keys = keys.unionByName(lacking)
    return in_table.join(keys.distinct(), "row_key", "left_semi").select(*CELL_COLUMNS)


def written_between(
    cells: DataFrame, start=None, until=None, reverse: bool = False
) -> DataFrame:
    """Cell writes with ``start <= written_at < until`` (either end optional)."""
    out = cells
    if start is not None:
        out = out.where(F.col("written_at") >= F.lit(start))
    if until is not None:
        out = out.where(F.col("written_at") < F.lit(until))
    if reverse:
        out = out.orderBy(F.col("row_key").desc())
    return out


def lookup_rows(current: DataFrame, keys: DataFrame, table: str) -> DataFrame:
    """Current cells of the requested row keys of one table; unknown keys give nothing."""
    wanted = keys.select("row_key").distinct()
    return current.where(F.col("table_name") == table).join(wanted, "row_key", "left_semi").select(
        *CELL_COLUMNS
    )


def delete_rows(current: DataFrame, keys: DataFrame, table: str) -> DataFrame:
    """Current cells without the rows of ``table`` whose keys are listed."""
    doomed = keys.select("row_key").distinct().withColumn("table_name", F.lit(table))
    return current.join(doomed, ["table_name", "row_key"], "left_anti").select(*CELL_COLUMNS)


def cells_from_records(
    records: DataFrame, key: str, columns: list[str] | tuple[str, ...], family: str = "info"
) -> DataFrame:
    """One cell per record and non-NULL field: (row_key, family, qualifier, value)."""
    pairs = F.array(
        *[F.struct(F.lit(c).alias("qualifier"), F.col(c).cast("string").alias("value")) for c in columns]
    )
    return records.select(
        F.col(key).alias("row_key"),
        F.lit(family).alias("family"),
        F.inline(F.filter(pairs, lambda p: p["value"].isNotNull())),
    )
