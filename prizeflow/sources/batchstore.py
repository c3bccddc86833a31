"""Tables kept as batches: each batch is a partition that a replay replaces.

Plain Parquet has no MERGE. Additive tables are therefore stored as their
increments, partitioned by batch id: writing a batch overwrites only that
batch's partitions (dynamic partition overwrite), so applying a batch twice
gives the same table, and totals are an aggregation over the increments. A
ledger of applied batch ids lets jobs skip batches that are already in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("applied_at", T.TimestampType()),
        T.StructField("batch_id", T.StringType()),
    ]
)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


class BatchStore:
    """Increments at ``<path>/data`` partitioned by ``partitions`` + ``batch_id``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: T.StructType,
        partitions: tuple[str, ...] = (),
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.partitions = partitions

    @property
    def data_path(self) -> str:
        return f"{self.path}/data"

    @property
    def ledger_path(self) -> str:
        return f"{self.path}/ledger"

    def applied(self) -> set[str]:
        """Batch ids already applied (one small row per batch)."""
        if not path_exists(self.spark, self.ledger_path):
            return set()
        rows = self.spark.read.schema(LEDGER_SCHEMA).parquet(self.ledger_path).select("batch_id")
        return {r.batch_id for r in rows.distinct().collect()}

    def write(
        self, increments: DataFrame, batch_ids: list[str] | None = None, replace: bool = False
    ) -> list[str]:
        """Writes the increments of batches not applied yet; returns the batch ids written.

        ``increments`` has a ``batch_id`` column. ``batch_ids`` lists the batches
        present (so the ledger check needs no pass over the data). With
        ``replace`` the listed batches are rewritten even if applied before.
        """
        done = set() if replace else self.applied()
        todo = [b for b in (batch_ids or []) if b not in done]
        if batch_ids is not None and not todo:
            return []
        rows = increments
        if batch_ids is not None:
            rows = rows.where(F.col("batch_id").isin(todo))
        cols = [f.name for f in self.schema.fields]
        (
            rows.select(*cols)
            .hint("rebalance", *map(F.col, self.partitions), F.col("batch_id"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*self.partitions, "batch_id")
            .parquet(self.data_path)
        )
        ledger = self.spark.createDataFrame([(b,) for b in todo], "batch_id string").select(
            F.current_timestamp().alias("applied_at"), "batch_id"
        )
        ledger.write.mode("append").parquet(self.ledger_path)
        return todo

    def read(self) -> DataFrame:
        if not path_exists(self.spark, self.data_path):
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self.data_path)
