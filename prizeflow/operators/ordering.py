"""Numbering rows within groups without gathering a group in one task.

``row_number()`` over a window sends a whole group to one task. Here rows are
range-partitioned on (group, order) instead, so a large group spreads over
many partitions; each partition numbers its rows locally (a monotonically
increasing id, assigned in sorted order), and a small table of per-partition
group counts gives each partition's offset within the group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .enrich import broadcast_if_small

LOCAL_BITS = 33


def number_within_groups(
    df: DataFrame, groups: list[str], order: list[Column], partitions: int, into: str = "number"
) -> DataFrame:
    """Adds ``into``: 1-based position of each row within its group by ``order`` (a total order)."""
    g = [F.col(c) for c in groups]
    ranged = df.repartitionByRange(partitions, *g, *order).sortWithinPartitions(*g, *order)
    mid = F.monotonically_increasing_id()
    local = ranged.withColumns(
        {"_pid": F.shiftright(mid, LOCAL_BITS), "_pos": mid.bitwiseAND(F.lit((1 << LOCAL_BITS) - 1))}
    ).checkpoint()
    counts = local.groupBy("_pid", *groups).agg(
        F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    before = F.sum("_n").over(
        Window.partitionBy(*groups).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = counts.withColumn("_offset", F.coalesce(before, F.lit(0))).drop("_n")
    offsets = broadcast_if_small(
        offsets.select("_pid", "_first", "_offset", *[F.col(c).alias(f"_g_{c}") for c in groups])
    )
    # Group values may be NULL, which is a group of its own: null-safe equality.
    cond = local["_pid"] == offsets["_pid"]
    for c in groups:
        cond = cond & local[c].eqNullSafe(offsets[f"_g_{c}"])
    joined = local.join(offsets, cond).drop(offsets["_pid"]).drop(*[f"_g_{c}" for c in groups])
    number = F.col("_offset") + (F.col("_pos") - F.col("_first")) + 1
    return joined.withColumn(into, number.cast("bigint")).drop("_pid", "_pos", "_first", "_offset")
