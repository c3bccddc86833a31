"""A wide-column cell table kept as Parquet, merged by last write per cell.

Cells are partitioned by ``table_name`` and a hash bucket of ``row_key``. A
batch of writes touches only the buckets of its row keys: those partitions are
read, merged with the batch (latest write per cell, ties by greatest value),
checkpointed to cut the lineage to the files being replaced, and overwritten
with dynamic partition overwrite. Other partitions are never rewritten.
The first batch of a store has nothing to merge with, so it is written at once.
When stored rows are replaced, every touched partition keeps a marker row (NULL ``row_key``) so that a
partition whose rows were all deleted is still replaced; readers skip it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.cells import CELL_COLUMNS, current_cells

CELL_SCHEMA = T.StructType(
    [
        T.StructField("row_key", T.StringType()),
        T.StructField("family", T.StringType()),
        T.StructField("qualifier", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("written_at", T.TimestampNTZType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("bucket", T.IntegerType()),
    ]
)

DEFAULT_BUCKETS = 64


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


class CellStore:
    """Cell table at ``path`` with ``buckets`` row-key buckets per table name."""

    def __init__(self, spark: SparkSession, path: str, buckets: int = DEFAULT_BUCKETS):
        self.spark = spark
        self.path = path.rstrip("/")
        self.buckets = buckets

    def _bucket(self) -> F.Column:
        return F.pmod(F.xxhash64("row_key"), F.lit(self.buckets)).cast("int")

    def exists(self) -> bool:
        return _exists(self.spark, self.path)

    def _stored(self) -> DataFrame:
        return self.spark.read.schema(CELL_SCHEMA).parquet(self.path)

    def read(self) -> DataFrame:
        """Current cells: one row per (table_name, row_key, family, qualifier)."""
        if not self.exists():
            return self.spark.createDataFrame([], CELL_SCHEMA).select(*CELL_COLUMNS)
        return self._stored().where(F.col("row_key").isNotNull()).select(*CELL_COLUMNS)

    def _replace(self, merged: DataFrame, touched: DataFrame) -> None:
        markers = touched.select(
            F.lit(None).cast("string").alias("row_key"),
            *[F.lit(None).cast(t).alias(c) for c, t in
              (("family", "string"), ("qualifier", "string"), ("value", "string"),
               ("written_at", "timestamp_ntz"))],
            "table_name", "bucket",
        )
        out = merged.select(*[f.name for f in CELL_SCHEMA.fields]).unionByName(markers)
        self._write(out.checkpoint())

    def _write(self, cells: DataFrame) -> None:
        (
            cells.hint("rebalance", F.col("table_name"), F.col("bucket"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("table_name", "bucket")
            .parquet(self.path)
        )

    def _touched_rows(self, touched: DataFrame) -> DataFrame:
        if not self.exists():
            return self.spark.createDataFrame([], CELL_SCHEMA)
        return self._stored().join(F.broadcast(touched), ["table_name", "bucket"], "left_semi")

    def apply(self, writes: DataFrame, distinct: bool = False) -> None:
        """Merges a batch of cell writes: last write wins per cell, other cells stay.

        ``distinct`` says that the batch writes no cell twice, which saves a first batch the merge within itself.
        """
        batch = writes.select(*CELL_COLUMNS).withColumn("bucket", self._bucket())
        if not self.exists():
            self._write(batch if distinct else current_cells(batch).withColumn("bucket", self._bucket()))
            return
        # Distinct partitions of the batch: at most (tables x buckets) rows.
        touched = batch.select("table_name", "bucket").distinct()
        old = self._touched_rows(touched).where(F.col("row_key").isNotNull())
        merged = current_cells(old.select(*CELL_COLUMNS).unionByName(batch.select(*CELL_COLUMNS)))
        self._replace(merged.withColumn("bucket", self._bucket()), touched)

    def delete_rows(self, keys: DataFrame, table: str) -> None:
        """Removes whole rows of ``table`` by key, rewriting only their buckets."""
        doomed = keys.select("row_key").distinct().withColumn("table_name", F.lit(table))
        doomed = doomed.withColumn("bucket", self._bucket())
        touched = doomed.select("table_name", "bucket").distinct()
        old = self._touched_rows(touched).where(F.col("row_key").isNotNull())
        kept = old.join(doomed.select("table_name", "row_key"), ["table_name", "row_key"], "left_anti")
        self._replace(kept, touched)
