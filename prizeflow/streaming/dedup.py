"""Expiring deduplication of stream records by key, on arrival time.

A record is accepted when no accepted record with the same key arrived less
than the TTL before it; dropped copies do not extend the window (arrivals at
0, 400 and 800 s with a 600 s TTL keep 0 and 800). Neither a window function
nor Spark's watermark deduplication gives that rule. Each micro-batch is compared with the
records accepted before it, by a join on key and time, so that one that comes in late is held against
those on both sides of it, however late it is. What is left is sorted by key and arrival, and one pass over
each partition keeps the records that are far enough apart. The accepted records are the only state; a batch
reads those that arrived near its own.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..layouts import PRIZE
from ..sources.batchstore import path_exists
from ..sources.logs import field_count, fields

DEFAULT_TTL_SECONDS = 600
UNIT_SECONDS = {"m": 60, "h": 3600, "d": 86400}


def ttl_seconds(setting: str | None) -> int:
    """A TTL written unit first (``m5``, ``h2``, ``d1``); anything else means 600 s."""
    m = re.fullmatch(r"([mhd])(\d+)", setting or "")
    if not m:
        return DEFAULT_TTL_SECONDS
    return UNIT_SECONDS[m.group(1)] * int(m.group(2))


ACCEPTED_COLUMNS = "topic string, partition_no int, msg_offset bigint, arrived_ts timestamp, value string, key binary"


def _spaced(ttl_us: int):
    """Keeps, of rows sorted by key and arrival, those that came at least the TTL after the last one kept of their key."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of, last = None, 0
        for batch in batches:
            kept = []
            for key, at in zip(batch.column("key").to_pylist(), batch.column("arrived_ts").cast(pa.int64()).to_pylist()):
                kept.append(key != of or at - last >= ttl_us)
                if kept[-1]:
                    of, last = key, at
            yield batch.filter(pa.array(kept, pa.bool_()))

    return keep


def accepted_within_ttl(records: DataFrame, earlier: DataFrame, ttl: int = DEFAULT_TTL_SECONDS) -> DataFrame:
    """The records (ACCEPTED_COLUMNS) that the TTL rule accepts after the ``earlier`` accepted ones.

    A delivery repeated under one offset has the key and time of the first, so it is dropped too.
    """
    ttl_us = ttl * 1_000_000
    # accepted records of a key are at least the TTL apart, so a span of that length has one at most
    span = F.floor(F.unix_micros("arrived_ts") / F.lit(max(ttl_us, 1)))
    near = earlier.select(
        F.col("key").alias("k"), F.unix_micros("arrived_ts").alias("t"), F.explode(F.array(span - 1, span, span + 1)).alias("s")
    )
    close = (F.col("key") == F.col("k")) & (span == F.col("s")) & (F.abs(F.unix_micros("arrived_ts") - F.col("t")) < ttl_us)
    fresh = records.join(near, close, "left_anti")
    in_order = fresh.repartition("key").sortWithinPartitions("key", "arrived_ts", "topic", "partition_no", "msg_offset")
    return in_order.mapInArrow(_spaced(ttl_us), ACCEPTED_COLUMNS)


class AcceptedRecords:
    """The records that a deduplicated stream has accepted, in a folder for each micro-batch."""

    def __init__(self, path: str, key: Column, ttl: int = DEFAULT_TTL_SECONDS):
        self.path, self.key, self.ttl = path.rstrip("/"), key, ttl

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        """Adds what is accepted of a batch with ``arrived_ts``; a batch that is replayed replaces its own rows."""
        spark = batch.sparkSession
        spark.conf.set("spark.sql.adaptive.enabled", "true")  # streams start without
        first, last = batch.agg(F.min("arrived_ts"), F.max("arrived_ts")).first()
        if first is None:
            return
        reach = F.expr(f"INTERVAL {self.ttl} SECONDS")
        at = F.col("arrived_ts")
        earlier = self.read(spark).where((F.col("batch") < batch_id) & (at >= F.lit(first) - reach) & (at <= F.lit(last) + reach))
        keyed = batch.withColumn("key", F.unhex(F.sha2(self.key, 256)))
        records = keyed.select("topic", "partition_no", "msg_offset", "arrived_ts", "value", "key")
        accepted = accepted_within_ttl(records, earlier, self.ttl)
        accepted.write.mode("overwrite").parquet(f"{self.path}/batch={batch_id}")

    def read(self, spark: SparkSession) -> DataFrame:
        schema = f"{ACCEPTED_COLUMNS}, batch long"
        if not path_exists(spark, self.path):
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(self.path)


def prize_event_key(value: str | Column = "value") -> Column:
    """Business key of a prize event: tenant, order, status; draws (status 0 or 4) add log time and first-get."""
    f = fields(value)
    status = F.get(f, PRIZE.index("isStatus"))
    base = F.array(
        F.get(f, PRIZE.index("ecode")), F.get(f, PRIZE.index("prizeOrderId")), status
    )
    draw = F.array(F.get(f, PRIZE.index("logTime")), F.get(f, PRIZE.index("isFirstGet")))
    key = F.when(status.isin("0", "4"), F.concat(base, draw)).otherwise(base)
    return F.to_json(key)


def is_prize_value(value: str | Column = "value") -> Column:
    return F.coalesce(field_count(value) == PRIZE.size, F.lit(False))
