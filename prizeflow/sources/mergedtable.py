"""Stored rows that new rows are merged into by key, in any order and as often as needed.

For merges that don't mind repetition, such as the latest value of a field, no ledger of
applied batches is needed: merging a batch again changes nothing. Rows are spread over hash buckets
by key, and a batch rewrites only the buckets that its keys fall in.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .batchstore import path_exists
from .tables import stored


class MergedTable:
    """A table at ``path`` with the columns ``schema``; ``merge`` brings rows of equal ``keys`` together."""

    def __init__(self, spark: SparkSession, path: str, schema: str, keys: list[str], merge: Callable[[DataFrame], DataFrame], buckets: int = 64):
        self.spark, self.path, self.schema, self.keys, self.merge, self.buckets = spark, path, schema, keys, merge, buckets

    def read(self) -> DataFrame:
        return self._stored().drop("bucket")

    def _stored(self) -> DataFrame:
        schema = f"{self.schema}, bucket int"
        return self.spark.read.schema(schema).parquet(self.path) if path_exists(self.spark, self.path) else self.spark.createDataFrame([], schema)

    def apply(self, rows: DataFrame) -> None:
        bucket = F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")
        rows = stored(self.merge(rows).withColumn("bucket", bucket), "merge-rows")
        touched = [r.bucket for r in rows.select("bucket").distinct().collect()]  # at most ``buckets``
        old = self._stored().where(F.col("bucket").isin(touched)).drop("bucket")
        merged = stored(self.merge(old.unionByName(rows.drop("bucket"))), "merged")  # the old files are replaced
        (
            merged.withColumn("bucket", bucket).hint("rebalance", F.col("bucket"))
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(self.path)
        )
