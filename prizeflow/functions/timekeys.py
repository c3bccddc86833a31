"""Time bucket columns and comparisons between two time fields."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .values import local_time


def add_time_keys(df: DataFrame, time_field: str, run_date: str) -> DataFrame:
    """Adds day, hour and minute buckets of a local time, and today/yesterday flags.

    ``run_date`` is the clock of the run (yyyy-MM-dd); it is an argument so a
    rerun on another day gives the same result. An unreadable time gives NULL in
    every added column.
    """
    ts = local_time(time_field)
    day = F.date_format(ts, "yyyy-MM-dd")
    yesterday = (date.fromisoformat(run_date) - timedelta(days=1)).isoformat()
    return df.withColumns(
        {
            "day": day,
            "day_key": F.date_format(ts, "yyyyMMdd"),
            "hour_key": F.date_format(ts, "yyyy-MM-dd_HH"),
            "minute_key": F.date_format(ts, "yyyyMMddHHmm"),
            "is_today": day == F.lit(run_date),
            "is_yesterday": day == F.lit(yesterday),
        }
    )


def whole_seconds_between(later: Column, earlier: Column) -> Column:
    """Seconds from ``earlier`` to ``later``, counting whole clock seconds."""
    return F.timestamp_diff(
        "SECOND", F.date_trunc("SECOND", earlier), F.date_trunc("SECOND", later)
    )


def add_elapsed(df: DataFrame, a_field: str, b_field: str) -> DataFrame:
    """Adds strict order flags of two local times and the seconds ``a - b``.

    Flags are false and the seconds 0 when either time is missing or unreadable.
    """
    a, b = local_time(a_field), local_time(b_field)
    return df.withColumns(
        {
            "a_before_b": F.coalesce(a < b, F.lit(False)),
            "a_after_b": F.coalesce(a > b, F.lit(False)),
            "elapsed_s": F.coalesce(whole_seconds_between(a, b), F.lit(0)).cast("bigint"),
        }
    )
