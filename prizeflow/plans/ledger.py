"""Letting each log line through once ever, against a persistent ledger of seen keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.values import folder_day
from ..layouts import PRIZE
from ..session import new_work_dir
from ..sources.batchstore import BatchStore, path_exists
from ..sources.logs import has_layout
from ..sources.tables import read_table

ACCEPTED = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("src_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("batch_id", T.StringType()),
    ]
)


class SeenLedger:
    """Accepted lines per batch; their keys (SHA-256 of the line) form the ledger."""

    def __init__(self, spark: SparkSession, path: str):
        self.store = BatchStore(spark, path, ACCEPTED)

    def accept(self, lines: DataFrame, batch_id: str) -> None:
        """Accepts the first occurrence (by arrival day, file, line) of each line not seen before.

        Keys recorded by this same batch are ignored, so a rerun of a batch
        gives the same rows.
        """
        key = F.unhex(F.sha2("line", 256))
        pos = F.struct(folder_day("src_file").alias("day"), "src_file", "line_no")
        firsts = lines.withColumn("key", key).groupBy("key").agg(F.min(pos).alias("p"), F.first("line").alias("line"))
        firsts = firsts.select("key", "p.src_file", "p.line_no", "line")
        if path_exists(self.store.spark, self.store.data_path):
            seen = self.store.read().where(F.col("batch_id") != batch_id).select("key")
            firsts = firsts.join(seen, "key", "left_anti")
        self.store.write(firsts.withColumn("batch_id", F.lit(batch_id)), [batch_id], replace=True)

    def accepted(self) -> DataFrame:
        return self.store.read().select("src_file", "line_no", "line")


def filter_unseen(spark: SparkSession, root: str) -> DataFrame:
    """First occurrence of each distinct valid prize line, via the ledger."""
    lines = read_table(spark, root, "prize_lines").where(has_layout("line", PRIZE))
    ledger = SeenLedger(spark, new_work_dir(spark, "seen"))
    ledger.accept(lines, "all")
    return ledger.accepted()


# Reference SQL (DuckDB).
FILTER_UNSEEN_SQL = """
WITH p AS (SELECT src_file, line_no, line,
                  row_number() OVER (PARTITION BY line
                                     ORDER BY split_part(src_file, '/', 2), src_file, line_no) AS n
           FROM prize_lines WHERE len(string_split(line, '|')) = 42)
SELECT src_file, line_no, line FROM p WHERE n = 1
"""
