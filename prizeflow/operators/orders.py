"""The current status of prize orders, kept as rows that merge in any order and any number of times."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.values import local_time, number, present

ORDER_STATE = "ecode string, prize_order_id string, status int, drawn_at timestamp_ntz, won_at timestamp_ntz, redeemed_at timestamp_ntz"
STEPS = {"drawn_at": "create_time", "won_at": "accept_time", "redeemed_at": "get_time"}  # by status: 0, 1, 2


def order_states(prizes: DataFrame) -> DataFrame:
    """Prize rows as mergeable states, one for each tenant and order; rows of other statuses are left out."""
    status = number("is_status")
    times = (F.when(status == k, local_time(field)).alias(name) for k, (name, field) in enumerate(STEPS.items()))
    rows = prizes.where(status.isin(0, 1, 2) & present("prize_order_id"))
    return merged_orders(rows.select("ecode", "prize_order_id", status.cast("int").alias("status"), *times))


def merged_orders(states: DataFrame) -> DataFrame:
    """One state for each order: its furthest status, and the earliest time of each step."""
    return states.groupBy("ecode", "prize_order_id").agg(F.max("status").alias("status"), *(F.min(c).alias(c) for c in STEPS))


def order_statuses(states: DataFrame) -> DataFrame:
    return states.select("ecode", "prize_order_id", "status", *(F.date_format(c, "yyyy-MM-dd HH:mm:ss").alias(c) for c in STEPS))
