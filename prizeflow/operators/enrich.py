"""Enrichment joins: address ranges, sales regions and device classes.

Address lookups are range joins. Spark has no range join operator, so the
ranges are cut at /16 boundaries and joined on the /16 bucket of the address
(an equi-join), then checked with ``between``. Ranges are disjoint, so each
address matches at most one range, and the exploded range table is bounded by
the number of ranges plus 65,536. It is broadcast only when its counted size
is under a limit; beyond it the join shuffles, and adaptive execution splits
hot buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.values import col
from .cells import current_cells

BUCKET_BITS = 16
TWO_32 = 4294967296
DOTTED = r"^(\d{1,3})\.(\d{1,3})\.(\d{1,3})\.(\d{1,3})$"
SIGNED_INT = r"^-?\d{1,10}$"

# Largest dimension table (rows) that is broadcast to every task.
BROADCAST_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """Marks a dimension table for broadcast when its counted size is under ``limit``."""
    return F.broadcast(df) if df.count() <= limit else df


def dotted_to_number(c: str | Column) -> Column:
    """Dotted IPv4 text to its unsigned 32-bit value; NULL when not a valid address."""
    c = col(c)
    parts = [F.regexp_extract(c, DOTTED, i).try_cast("bigint") for i in range(1, 5)]
    valid = c.rlike(DOTTED)
    for p in parts:
        valid = valid & (p <= 255)
    value = parts[0] * 16777216 + parts[1] * 65536 + parts[2] * 256 + parts[3]
    return F.when(valid, value)


def signed_to_number(c: str | Column) -> Column:
    """A signed 32-bit integer text to the unsigned address value (negatives plus 2^32)."""
    c = col(c)
    n = F.when(c.rlike(SIGNED_INT), c.try_cast("bigint"))
    n = F.when(n < 0, n + TWO_32).otherwise(n)
    return F.when((n >= 0) & (n < TWO_32), n)


def address_number(c: str | Column) -> Column:
    """An address as dotted text or as a signed 32-bit integer text."""
    return F.coalesce(dotted_to_number(c), signed_to_number(c))


def number_to_dotted(n: Column) -> Column:
    return F.concat_ws(
        ".",
        *[F.shiftright(n, s).bitwiseAND(F.lit(255)).cast("string") for s in (24, 16, 8, 0)],
    )


def bucketed_ranges(ranges: DataFrame, start: str = "ip_from", end: str = "ip_to") -> DataFrame:
    """One row per range and /16 bucket it touches."""
    return ranges.withColumn(
        "_bucket",
        F.explode(F.sequence(F.shiftright(start, BUCKET_BITS), F.shiftright(end, BUCKET_BITS))),
    )


def range_lookup(
    df: DataFrame,
    address: Column,
    ranges: DataFrame,
    payload: list[str],
    start: str = "ip_from",
    end: str = "ip_to",
    limit: int = BROADCAST_ROWS,
) -> DataFrame:
    """Adds ``payload`` columns of the range holding ``address`` (NULL when none does)."""
    side = bucketed_ranges(ranges.select(start, end, *payload), start, end)
    side = broadcast_if_small(side.withColumnsRenamed({start: "_from", end: "_to"}), limit)
    left = df.withColumn("_addr", address).withColumn(
        "_abucket", F.shiftright(F.col("_addr"), BUCKET_BITS)
    )
    joined = left.join(
        side,
        (left["_abucket"] == side["_bucket"]) & left["_addr"].between(side["_from"], side["_to"]),
        "left",
    )
    return joined.drop("_abucket", "_bucket", "_from", "_to")


GEO_FIELDS = ["province_id", "city_id", "district_id", "province", "city", "district"]


def enrich_ip_geo(df: DataFrame, ip: str, ranges: DataFrame) -> DataFrame:
    """Adds ``geo``: six region values and the dotted address, joined by '#'.

    The address is dotted text or a signed 32-bit integer text. With no
    matching range, or an unreadable address, the six values are empty; the
    last part is then the address as given.
    """
    looked = range_lookup(df, address_number(ip), ranges, GEO_FIELDS)
    dotted = F.when(F.col("_addr").isNotNull(), number_to_dotted(F.col("_addr"))).otherwise(
        F.coalesce(F.col(ip), F.lit(""))
    )
    geo = F.concat_ws("#", *[F.coalesce(F.col(c), F.lit("")) for c in GEO_FIELDS], dotted)
    return looked.withColumn("geo", geo).drop("_addr")


# ---------------------------------------------------------------------------
# Sales regions from the area lookup cells.

RELATION_TABLE = "ent_area_sales_area_rela"
SALES_AREA_TABLE = "ent_sales_area"


def province_sales_areas(area_cells: DataFrame) -> DataFrame:
    """Province id to its sales area code: the relation row with the smallest row key."""
    cur = current_cells(area_cells.where(F.col("table_name") == RELATION_TABLE))
    rows = cur.groupBy("row_key").agg(
        F.max(F.when(F.col("qualifier") == "area_level1_id", F.col("value"))).alias("province_id"),
        F.max(F.when(F.col("qualifier") == "sales_area_code", F.col("value"))).alias("code"),
    )
    return (
        rows.where(F.col("province_id").isNotNull())
        .groupBy("province_id")
        .agg(F.min_by("code", "row_key").alias("sales_area_code"))
    )


def sales_area_parents(area_cells: DataFrame) -> DataFrame:
    """Row key ``ecode|sales_area_code`` to its parent code."""
    cur = current_cells(
        area_cells.where(
            (F.col("table_name") == SALES_AREA_TABLE) & (F.col("qualifier") == "parentCode")
        )
    )
    return cur.select(F.col("row_key").alias("_area_key"), F.col("value").alias("parent_code"))


def resolve_sales_region(
    requests: DataFrame, area_cells: DataFrame, ecode: str = "ecode", province: str = "province_id"
) -> DataFrame:
    """Adds ``sales_area_code`` and ``parent_code`` for (tenant, province) requests.

    Misses give the empty string. Both lookups are small dimension tables,
    broadcast behind a size check.
    """
    areas = broadcast_if_small(province_sales_areas(area_cells).withColumnRenamed("province_id", "_prov"))
    parents = broadcast_if_small(sales_area_parents(area_cells))
    with_area = requests.join(areas, requests[province] == areas["_prov"], "left").drop("_prov")
    key = F.concat(F.col(ecode), F.lit("|"), F.col("sales_area_code"))
    out = with_area.join(parents, key == parents["_area_key"], "left").drop("_area_key")
    return out.withColumns(
        {
            "sales_area_code": F.coalesce(F.col("sales_area_code"), F.lit("")),
            "parent_code": F.coalesce(F.col("parent_code"), F.lit("")),
        }
    )
