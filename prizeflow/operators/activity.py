"""Activity summaries from user, scan, points, tracing and reward logs.

These feed the additive report tables; each is one aggregation with map-side
combining. Where a join is needed, the large side is aggregated first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.values import (
    cents,
    day_text,
    is_missing,
    local_time,
    money,
    number,
    present,
)
from .enrich import dotted_to_number, range_lookup

UNKNOWN_SEX = "unknown"


def first_known_attribute(users: DataFrame, attribute: str = "sex", key: str = "open_id") -> DataFrame:
    """Each user's first recorded value of an attribute (by logTime, then logid, then value).

    Users with no recorded value are absent.
    """
    first = F.min(F.struct("log_time", "logid", attribute)).alias("first")
    return (
        users.where(present(attribute))
        .groupBy(key)
        .agg(first)
        .select(F.col(key), F.col(f"first.{attribute}").alias(f"first_{attribute}"))
    )


def first_scan_counts(scans: DataFrame) -> DataFrame:
    """Per scan log id, the rows that carry an isFirst value, whatever it is."""
    return scans.groupBy("logid").agg(
        F.count_if(present("is_first")).cast("bigint").alias("first_count")
    )


def scan_code_counts(scans: DataFrame, first_sex: DataFrame) -> DataFrame:
    """Scans per tenant, year, month, hour, user sex and product.

    Scans are counted per user and bucket before the join with the users' first
    recorded sex, so the join moves one row per user and bucket, not per scan.
    """
    ts = local_time("scan_time")
    buckets = scans.where(ts.isNotNull()).select(
        "ecode", "open_id", "product_id", "product_name",
        F.date_format(ts, "yyyy").alias("year"),
        F.date_format(ts, "MM").alias("month"),
        F.date_format(ts, "HH").alias("hour"),
    )
    per_user = buckets.groupBy(
        "ecode", "open_id", "year", "month", "hour", "product_id", "product_name"
    ).agg(F.count(F.lit(1)).alias("n"))
    joined = per_user.join(first_sex, "open_id", "left")
    sex = F.coalesce(F.col("first_sex"), F.lit(UNKNOWN_SEX))
    out = joined.groupBy(
        "ecode", "year", "month", "hour", sex.alias("sex_number"), "product_id", "product_name"
    ).agg(F.sum("n").cast("bigint").alias("count"))
    return out.select(
        "ecode",
        F.concat("year", "month", "hour", "sex_number", "product_id").alias("id"),
        "year", "month", "hour", "sex_number", "product_id", "product_name", "count",
    )


def member_points_summary(points: DataFrame, ranges: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Points and rows per tenant, day, activity, source and region of the member's address.

    Identical lines count once. The region comes from the address range holding
    the member's dotted address (NULL when none does). ``by`` names columns to group by first.
    """
    located = range_lookup(points, dotted_to_number("ip"), ranges, ["province", "city", "district"])
    day = day_text(local_time("time"))
    score = F.coalesce(cents("score"), F.lit(0).cast("decimal(28,8)"))
    return (
        located.groupBy(
            *by, "ecode", day.alias("date"), "activity_id", "source", "province", "city", "district"
        )
        .agg(
            F.sum(score).cast("double").alias("count"),
            F.count(F.lit(1)).cast("bigint").alias("person_count"),
        )
    )


TRACE_DIMENSIONS = (
    "ecode", "search_date", "search_area", "search_province", "product_code", "ascription_area",
    "ascription_province", "ascription_agency", "valid", "property", "sys_order_id", "out_time",
)


def tracing_summary(lookups: DataFrame) -> DataFrame:
    """Boxes and bottles looked up per tracing group (NULL is a group value)."""
    return lookups.groupBy(*TRACE_DIMENSIONS).agg(
        F.sum(F.coalesce("box_num", F.lit(0))).cast("bigint").alias("box_num"),
        F.sum(F.coalesce("bottle_num", F.lit(0))).cast("bigint").alias("bottle_num"),
    )


def reward_summary(rewards: DataFrame) -> DataFrame:
    """Redeemed scan-count rewards per tenant, day and prize: count, amount and cash amount."""
    redeemed = rewards.where(F.col("duijiang_status") == "1")
    amount = F.coalesce(cents("scan_time_prize_amount"), F.lit(0).cast("decimal(28,8)"))
    is_cash = number("scan_time_prize_type").isin(2, 6)
    return redeemed.groupBy(
        "ecode",
        day_text(local_time("update_time")).alias("date"),
        F.col("scan_time_prize_id").alias("prize_id"),
    ).agg(
        F.count(F.lit(1)).cast("bigint").alias("count_pat_mode"),
        money(F.sum(amount)).alias("prize_amount"),
        money(F.sum(F.when(is_cash, amount).otherwise(F.lit(0).cast("decimal(28,8)")))).alias(
            "red_paper_amount"
        ),
    )


def activity_totals(prizes: DataFrame) -> DataFrame:
    """Undated running totals per tenant and prize type: prize-log lines."""
    return prizes.groupBy(
        "ecode", F.col("prize_type").alias("type_code"), F.col("prize_type_name").alias("type_name")
    ).agg(F.count(F.lit(1)).cast("double").alias("count"))


def merge_page_loss(lines: DataFrame) -> DataFrame:
    """Latest funnel figures per page key, keeping the first load date.

    ``lines`` has the page-loss fields and ``load_date``. On ties within one
    day the largest count, then the largest lost, wins. Lines whose count or
    lost is not an integer are left out.
    """
    whole = r"^[+-]?\d+$"
    ok = lines.where(F.col("count").rlike(whole) & F.col("lost").rlike(whole)).withColumns(
        {"count_n": F.col("count").try_cast("bigint"), "lost_n": F.col("lost").try_cast("bigint")}
    ).where(F.col("count_n").isNotNull() & F.col("lost_n").isNotNull())
    key = ["enterprise", "activity_id", "prize_id", "flow_code", "page_code", "month"]
    agg = ok.groupBy(*key).agg(
        F.min("load_date").alias("date"),
        F.max(F.struct("load_date", "count_n", "lost_n")).alias("last"),
    )
    return agg.select(
        F.concat_ws("|", *key).alias("id"),
        F.col("enterprise").alias("ecode"),
        "activity_id", "prize_id", "flow_code", "page_code", "month", "date",
        F.col("last.count_n").alias("count"),
        F.col("last.lost_n").alias("lost"),
    )


__all__ = [
    "first_known_attribute", "first_scan_counts", "scan_code_counts", "member_points_summary",
    "tracing_summary", "reward_summary", "activity_totals", "merge_page_loss", "is_missing",
]
