"""The lake's catalog tables: logs by tenant and day, staged by arrival and filed by event.

SQL users see a log's fields as text and two partition columns. The files also hold the
day on which a row arrived. That lets a job replace exactly what one arrival day gave, wherever its rows stand,
and rewrite only the partitions that this touches, which also merges their small files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.values import day_key, local_time
from ..layouts import PRIZE, REWARD, SCAN, Layout
from .batchstore import path_exists

ARRIVAL = "arrival_day"


@dataclass(frozen=True)
class LakeTable:
    """A table partitioned by tenant and by ``day``, an expression over the log's columns; without one by arrival day."""

    name: str
    layout: Layout
    partitions: tuple[str, str] = ("ee", "dt")
    day: Column | str | None = None

    @property
    def columns(self) -> list[str]:
        return [*self.layout.columns, *self.partitions]

    @property
    def file_schema(self) -> str:
        return ", ".join(f"`{c}` string" for c in [*self.layout.columns, ARRIVAL, *self.partitions])


def lake_tables() -> dict[str, tuple[LakeTable, LakeTable]]:
    """The staging and the final table of each log."""
    created = day_key(local_time("create_time"))
    scans = ("ecodeId", "date")
    return {
        "prize": (LakeTable("prize_details_tmp", PRIZE), LakeTable("prize_details", PRIZE, day=created)),
        "reward": (LakeTable("prize_number_details_tmp", REWARD), LakeTable("prize_number_details", REWARD, day=created)),
        "scan": (LakeTable("tmp_scan_details", SCAN, scans), LakeTable("scan_details", SCAN, scans, F.substring("scan_time", 1, 10))),
    }


class Lake:
    """The tables of one catalog database; their files lie under ``path`` unless a table was there before."""

    def __init__(self, spark: SparkSession, path: str, database: str):
        self.spark, self.path, self.database = spark, path.rstrip("/"), database

    def create(self) -> None:
        """Sets up what is missing; never drops or empties a table."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{self.path}'")
        for pair in lake_tables().values():
            for table in pair:
                columns = ", ".join(f"`{c}` string" for c in table.columns)
                parts = ", ".join(f"`{c}`" for c in table.partitions)
                self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.sql_name(table)} ({columns}) USING parquet PARTITIONED BY ({parts}) LOCATION '{self.path}/{table.name}'")

    def sql_name(self, table: LakeTable) -> str:
        return f"`{self.database}`.`{table.name}`"

    def location(self, table: LakeTable) -> str:
        """Where the catalog says that the table's files are."""
        return self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.sql_name(table)}").where("col_name = 'Location'").first().data_type

    def rows(self, table: LakeTable) -> DataFrame:
        """The table with its rows' arrival day."""
        at = self.location(table)
        found = self.spark.read.schema(table.file_schema)
        return found.parquet(at) if path_exists(self.spark, at) else self.spark.createDataFrame([], table.file_schema)

    def file_days(self, rows: DataFrame, table: LakeTable, days: list[str] | None = None) -> None:
        """Replaces all that the table has of the arrival days in ``days`` (default: those in ``rows``) by ``rows``.

        ``rows`` has the log's columns and ``arrival_day``; rows without a day are left out.
        Other days' rows stay, also in partitions that are written anew.
        """
        tenant, day = table.partitions
        named = lambda c: F.nullif(c, F.lit(""))  # an empty name can't be told from none in a folder's name
        rows = rows.select(*table.layout.columns, ARRIVAL).withColumns({tenant: named(F.col("ecode")), day: named(F.col(ARRIVAL) if table.day is None else table.day)})
        rows = rows.where(F.col(ARRIVAL).isNotNull() if days is None else F.col(ARRIVAL).isin(days))
        stored = self.rows(table)
        if stored.isEmpty():  # nothing to keep or replace, so the rows can be written as they are read
            self.write(rows, table)
        else:
            self.replace_days(rows, stored, table, days)
        self.spark.catalog.refreshTable(self.sql_name(table))

    def write(self, rows: DataFrame, table: LakeTable) -> None:
        """Replaces the partitions that ``rows`` fall in, and makes them known to the catalog."""
        (
            rows.hint("rebalance", *map(F.col, table.partitions)).write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic").partitionBy(*table.partitions).parquet(self.location(table))
        )
        self.spark.sql(f"MSCK REPAIR TABLE {self.sql_name(table)}")

    def replace_days(self, rows: DataFrame, stored: DataFrame, table: LakeTable, days: list[str] | None) -> None:
        """Writes ``rows`` in place of what is ``stored`` of their days, and empties partitions that lose their last row."""
        tenant, day = table.partitions
        rows = rows.checkpoint()
        filled = rows.select(tenant, day, ARRIVAL).distinct().checkpoint()
        if days is None:
            days = [r[0] for r in filled.select(ARRIVAL).distinct().collect()]  # a small row for each day
        again, filled = F.col(ARRIVAL).isin(days), filled.select(tenant, day)
        gone = stored.where(again).select(tenant, day).distinct().checkpoint()  # the files it comes from are replaced
        if table.day is not None:  # partitions by arrival day have no other day's rows to keep
            touched = filled.union(gone).distinct().toDF("t", "d")
            same = F.col(tenant).eqNullSafe(F.col("t")) & F.col(day).eqNullSafe(F.col("d"))
            kept = stored.where(~again).join(touched, same, "left_semi").checkpoint()
            rows, filled = rows.unionByName(kept), filled.union(kept.select(tenant, day))
        self.write(rows, table)
        for one in gone.subtract(filled).toLocalIterator():
            spec = ", ".join(f"`{c}` = " + ("null" if v is None else "'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'") for c, v in zip(table.partitions, one))
            nothing = ", ".join(["CAST(NULL AS string)"] * table.layout.size)
            self.spark.sql(f"INSERT OVERWRITE TABLE {self.sql_name(table)} PARTITION ({spec}) SELECT {nothing} WHERE false")

    def promote(self, log: str, days: list[str] | None = None) -> None:
        """Files the staged rows of some arrival days (default: all) in the log's final table."""
        staging, final = lake_tables()[log]
        self.file_days(self.rows(staging), final, days)
