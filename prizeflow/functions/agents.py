"""Device classes from a web user agent.

The text between the first '(' and the next parenthesis is split on single
spaces; its first token, ignoring case, names the platform. The labels are the
ones the promotion reports have always used (including the spelling
``andriod``), so counts stay comparable across reports.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .values import col

# First token (lower case) to platform.
ANDROID_TOKEN = "linux;"
IPHONE_TOKEN = "iphone;"
DESKTOP_TOKENS = ("windows", "macintosh")

# Platform labels of the hit report.
PLATFORM_LABELS = {"android": "andriod", "iphone": "iphone", "desktop": "website", "other": "other"}

# Tokens dropped at the start and end of the parenthesis text to leave the model.
MODEL_TRIM = {"android": (3, 1), "iphone": (3, 4)}


def agent_tokens(ua: str | Column) -> Column:
    ua = col(ua)
    inner = F.when(ua.contains("("), F.regexp_extract(ua, r"\(([^()]*)", 1)).otherwise(F.lit("other"))
    return F.split(inner, " ", -1)


def platform(tokens: Column) -> Column:
    first = F.lower(F.get(tokens, 0))
    return (
        F.when(first == ANDROID_TOKEN, F.lit("android"))
        .when(first == IPHONE_TOKEN, F.lit("iphone"))
        .when(first.isin(*DESKTOP_TOKENS), F.lit("desktop"))
        .otherwise(F.lit("other"))
    )


def model_tokens(tokens: Column, kind: str) -> Column:
    head, tail = MODEL_TRIM[kind]
    n = F.size(tokens) - head - tail
    return F.slice(tokens, head + 1, F.greatest(n, F.lit(0)))


def platform_label(tokens: Column) -> Column:
    p = platform(tokens)
    out = F.lit(PLATFORM_LABELS["other"])
    for k in ("desktop", "iphone", "android"):
        out = F.when(p == k, F.lit(PLATFORM_LABELS[k])).otherwise(out)
    return out


def device_model(tokens: Column) -> Column:
    """Model for the hit report: model tokens joined by ':'."""
    p = platform(tokens)
    return (
        F.when(p == "android", F.array_join(model_tokens(tokens, "android"), ":"))
        .when(p == "iphone", F.array_join(model_tokens(tokens, "iphone"), ":"))
        .when(p == "desktop", F.lit("website"))
        .otherwise(F.lit("other"))
    )


def os_type(tokens: Column) -> Column:
    p = platform(tokens)
    return (
        F.when(p == "android", F.lit("android"))
        .when(p == "iphone", F.lit("os"))
        .when(p == "desktop", F.lit("win|mac"))
        .otherwise(F.lit("other"))
    )


def phone_model(tokens: Column) -> Column:
    """Model for device profiles: model tokens joined by '-'."""
    p = platform(tokens)
    return (
        F.when(p == "android", F.array_join(model_tokens(tokens, "android"), "-"))
        .when(p == "iphone", F.array_join(model_tokens(tokens, "iphone"), "-"))
        .when(p == "desktop", F.lit("win|mac"))
        .otherwise(F.lit("other"))
    )
