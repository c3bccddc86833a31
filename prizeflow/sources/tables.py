"""Reading the raw input tables of a data root.

A data root is a folder holding one Parquet dataset per input, named
``<table>.parquet`` (for example ``prize_lines.parquet``). Callers pass the
root; nothing here knows where data lives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import apply_job_conf, new_work_dir


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table, in a session with the settings that the jobs rely on."""
    apply_job_conf(spark)
    return spark.read.parquet(table_path(root, name))


def stored(df: DataFrame, label: str) -> DataFrame:
    """Writes ``df`` as Parquet in the cluster's shared folder and reads it back.

    That cuts its lineage: a lost executor costs only the tasks it was running, and several
    later steps read the rows instead of computing them again.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
