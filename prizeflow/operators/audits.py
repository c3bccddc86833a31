"""Player and data-quality audits over prize rows.

All of these are written as aggregations (which combine map-side) rather than
windows, so a hot tenant, order or line never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.values import day_text, folder_day_as_date, local_time, number, present

# HyperLogLog sketch size for approximate distinct counts: 2^14 buckets give
# about 0.8% relative standard error; small sets are counted exactly.
HLL_LG_K = 14


def player_days(prizes: DataFrame) -> DataFrame:
    """Distinct (tenant, player, day) of draws with a readable draw time."""
    ts = local_time("create_time")
    return (
        prizes.where((number("is_status") == 0) & ts.isNotNull() & present("open_id"))
        .select("ecode", "open_id", day_text(ts).alias("day"))
    )


def new_players_daily(prizes: DataFrame) -> DataFrame:
    """New and active players per tenant and day; a player is new on the day of their first draw.

    One aggregation gathers each player's distinct draw days (bounded by the
    calendar and combined map-side), the least of which is the first day.
    """
    per_player = player_days(prizes).groupBy("ecode", "open_id").agg(
        F.collect_set("day").alias("days")
    )
    days = per_player.select(
        "ecode", F.array_min("days").alias("first_day"), F.explode("days").alias("day")
    )
    return days.groupBy("ecode", "day").agg(
        F.count_if(F.col("day") == F.col("first_day")).cast("bigint").alias("new_players"),
        F.count(F.lit(1)).cast("bigint").alias("players"),
    )


def approx_daily_players(prizes: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Approximate distinct players per tenant and day, from mergeable HLL sketches."""
    return player_days(prizes).groupBy("ecode", "day").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("open_id", lg_k)).cast("bigint").alias(
            "players_estimate"
        )
    )


def redemption_latency(prizes: DataFrame) -> DataFrame:
    """Per tenant and prize: redeemed orders, and their mean and greatest wait in seconds.

    Each order counts once, by its earliest redemption (ties by least logid).
    """
    acc, got = local_time("accept_time"), local_time("get_time")
    rows = prizes.where((number("is_status") == 2) & acc.isNotNull() & got.isNotNull()).select(
        "ecode", "prize_order_id", "prize_id", "logid",
        got.alias("got"), acc.alias("acc"),
    )
    first = rows.groupBy("ecode", "prize_order_id").agg(
        F.min(F.struct("got", "logid", "acc", "prize_id")).alias("r")
    )
    wait = F.timestamp_diff("SECOND", F.col("r.acc"), F.col("r.got"))
    waits = first.select("ecode", F.col("r.prize_id").alias("prize_id"), wait.alias("wait"))
    return waits.groupBy("ecode", "prize_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.avg("wait").cast("double").alias("mean_wait_s"),
        F.max("wait").cast("bigint").alias("max_wait_s"),
    )


def late_arrival_audit(prizes: DataFrame) -> DataFrame:
    """Lines per tenant by days between their own log day and their file's arrival day."""
    log_day = F.to_date(local_time("log_time"))
    lag = F.datediff(folder_day_as_date("src_file"), log_day)
    return prizes.groupBy("ecode", lag.cast("int").alias("lag_days")).agg(
        F.count(F.lit(1)).cast("bigint").alias("lines")
    )


def duplicate_line_audit(prizes: DataFrame) -> DataFrame:
    """Exact repeats and re-logged draws per tenant and arrival day.

    Lines are ordered by (arrival day, file, line number). A repeat is a line
    whose text appeared earlier; a re-log is a status 0 or 4 line, not a repeat,
    whose (tenant, order, status) appeared on an earlier line. Computed with
    aggregates only: the first position of each distinct text, then the first
    position of each draw key among those, counted per arrival day.
    """
    pos = F.struct("arrival_day", "src_file", "line_no")
    lines = prizes.select(
        "line", "ecode", "prize_order_id", "is_status",
        F.col("arrival_day"), F.col("src_file"), F.col("line_no"),
    )
    firsts = lines.groupBy("line").agg(
        F.min(pos).alias("pos"),
        F.first("ecode").alias("ecode"),
        F.first("prize_order_id").alias("prize_order_id"),
        F.first("is_status").alias("is_status"),
    )
    draw_like = firsts.where(number("is_status").isin(0, 4))
    key_firsts = draw_like.groupBy("ecode", "prize_order_id", "is_status").agg(
        F.min("pos").alias("pos")
    )
    zero = F.lit(0).cast("bigint")
    parts = (
        lines.select("ecode", "arrival_day", F.lit(1).cast("bigint").alias("lines"),
                     zero.alias("firsts"), zero.alias("draws"), zero.alias("key_firsts"))
        .unionByName(firsts.select("ecode", F.col("pos.arrival_day").alias("arrival_day"),
                                   zero.alias("lines"), F.lit(1).cast("bigint").alias("firsts"),
                                   F.when(number("is_status").isin(0, 4), 1).otherwise(0)
                                   .cast("bigint").alias("draws"),
                                   zero.alias("key_firsts")))
        .unionByName(key_firsts.select("ecode", F.col("pos.arrival_day").alias("arrival_day"),
                                       zero.alias("lines"), zero.alias("firsts"), zero.alias("draws"),
                                       F.lit(1).cast("bigint").alias("key_firsts")))
    )
    t = parts.groupBy("ecode", "arrival_day").agg(
        *[F.sum(c).alias(c) for c in ("lines", "firsts", "draws", "key_firsts")]
    )
    return t.select(
        "ecode", "arrival_day",
        F.col("lines").cast("bigint").alias("lines"),
        (F.col("lines") - F.col("firsts")).cast("bigint").alias("repeats"),
        (F.col("draws") - F.col("key_firsts")).cast("bigint").alias("relogs"),
    )
