"""Intermediate tables in the cluster's shared folder.

Writing a table cuts its lineage: a lost executor costs only the tasks it was
running, and several later steps read the rows instead of computing them again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..session import new_work_dir


def stored(df: DataFrame, label: str) -> DataFrame:
    """Writes ``df`` as Parquet under ``spark.checkpoint.dir`` and reads it back."""
    spark = df.sparkSession
    path = new_work_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
