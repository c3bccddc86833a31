"""Column expressions that give raw log text a typed meaning.

Log fields are text. A value is *missing* when it is NULL, the empty string or
the lower-case word ``null`` (other spellings such as ``NULL`` are plain text).
Numbers and times are read leniently but never throw: anything unreadable
becomes NULL, so ANSI mode can stay on. All of these are built-in Spark
expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default report time for a missing time field (reports only, never the lake).
DEFAULT_REPORT_TIME = "2016-02-12 12:12:12"

# Local date-time text: yyyy-MM-dd, a space or T, HH:mm:ss, optional fraction;
# surrounding blanks are tolerated the way Spark and Hive casts tolerate them.
LOCAL_TIME_SHAPE = r"^\s*\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?\s*$"

# Exact cents: wide enough for any promotion amount, with fractional cents kept.
CENTS = "decimal(28,8)"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: str | Column) -> Column:
    """True for NULL, '' and 'null' (exact text, no trimming)."""
    c = col(c)
    return c.isNull() | c.isin("", "null")


def present(c: str | Column) -> Column:
    return ~is_missing(c)


def nullify(c: str | Column) -> Column:
    """Missing markers to SQL NULL; other text unchanged."""
    c = col(c)
    return F.when(present(c), c)


def number(c: str | Column) -> Column:
    """The field as a double, NULL when it is not a number (used for code comparisons)."""
    return col(c).try_cast("double")


def whole_number(c: str | Column) -> Column:
    """The field as an int when it is a whole number, else NULL."""
    d = number(c)
    return F.when(d == F.floor(d), d.try_cast("int"))


def cents(c: str | Column) -> Column:
    """An amount in cents as an exact decimal, NULL when it is not a number."""
    return col(c).try_cast(CENTS)


def cents_or_zero(c: str | Column) -> Column:
    """Cents for summing: non-numbers add nothing."""
    return F.coalesce(cents(c), F.lit(0).cast(CENTS))


def money(total_cents: Column) -> Column:
    """Exact cents to currency units as a double (divide once, after summing)."""
    return (total_cents / F.lit(100)).cast("double")


def local_time(c: str | Column) -> Column:
    """Zone-less local date-time text to TIMESTAMP_NTZ; NULL when unreadable or impossible."""
    c = col(c)
    return F.when(c.rlike(LOCAL_TIME_SHAPE), c.try_cast("timestamp_ntz"))


def report_time(c: str | Column, default: str = DEFAULT_REPORT_TIME) -> Column:
    """Report clock: a missing time becomes the default time, then it is read as local time."""
    c = col(c)
    return local_time(F.when(is_missing(c), F.lit(default)).otherwise(c))


def day_text(ts: Column) -> Column:
    return F.date_format(ts, "yyyy-MM-dd")


def day_key(ts: Column) -> Column:
    return F.date_format(ts, "yyyyMMdd")


def day_key_of_text(day: Column) -> Column:
    """'yyyy-MM-dd' to 'yyyyMMdd', and NULL to the text 'null' (report ids)."""
    return F.coalesce(F.regexp_replace(day, "-", ""), F.lit("null"))


def folder_day(path: str | Column, depth: int = 1) -> Column:
    """The day folder of a log file path such as ``prize/20240101/node-0.log`` (depth 1)."""
    return F.split_part(col(path), F.lit("/"), F.lit(depth + 1))


def folder_day_as_date(path: str | Column) -> Column:
    """Folder day (``yyyyMMdd``) as a DATE, NULL when the folder is not a day."""
    return F.try_to_date(folder_day(path), "yyyyMMdd")


def of_days(src_file: str, kind: str, days: list[str]) -> Column:
    """Whether a path lies in one of the day folders of ``kind``; a prefix test, which Parquet scans can skip by."""
    found = F.lit(False)
    for day in days:
        found = found | F.col(src_file).startswith(f"{kind}/{day}/")
    return found
