"""Expiring deduplication of late and repeated records, made up for the tests."""

import datetime as dt
import random

from pyspark.sql import functions as F

from prizeflow.layouts import PRIZE
from prizeflow.streaming.dedup import AcceptedRecords


def test_batches_in_any_order_give_what_one_key_at_a_time_gives(spark, tmp_path):
    rng, start = random.Random(5), dt.datetime(2024, 3, 1)
    store, accepted, offset = AcceptedRecords(str(tmp_path / "accepted"), F.col("value")), {}, 0
    for batch_id in range(3):
        arrivals = sorted((rng.randrange(20_000), rng.choice("aaaabcd")) for _ in range(150))
        rows = [("t", 0, offset + k, start + dt.timedelta(seconds=s), value) for k, (s, value) in enumerate(arrivals)]
        offset += len(rows)
        batch = spark.createDataFrame(rows, "topic string, partition_no int, msg_offset long, arrived_ts timestamp, value string")
        for _ in range(2):  # the second time as after a failure
            store.handle(batch, batch_id)
        for s, value in arrivals:
            if all(abs(s - x) >= 600 for x in accepted.setdefault(value, [])):
                accepted[value].append(s)
    found = sorted((r.value, int((r.arrived_ts - start).total_seconds())) for r in store.read(spark).collect())
    assert found == sorted((value, s) for value, times in accepted.items() for s in times)


def prize(order, status, log_time="2024-03-01 00:00:00"):
    fields = dict.fromkeys(PRIZE.fields, "1") | {"prizeOrderId": order, "isStatus": status, "logTime": log_time, "acceptTime": "2024-03-01 10:00:00"}
    return "|".join(fields.values())
