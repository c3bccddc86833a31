"""Enrichment jobs: address regions, sales areas, device classes, events and packed fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions import agents
from ..functions.packed import get_field, pack_fields, set_field
from ..functions.values import nullify
from ..layouts import ACCESS_AGENT_INDEX, ACCESS_MIN_FIELDS, SCAN, USER
from ..operators import cells as C
from ..operators import details as D
from ..operators import enrich as E
from ..operators import events as V
from ..session import new_work_dir
from ..sources.cellstore import CellStore
from ..sources.logs import field_count, fields
from ..sources.tables import read_table
from .common import log_rows

TOP = 100


def enrich_ip_geo(spark: SparkSession, root: str) -> DataFrame:
    """Province, city and district of each user row's creation address, as '#'-joined text."""
    users = log_rows(spark, root, "user_lines", USER, columns=("logid", "create_ip"))
    return E.enrich_ip_geo(users, "create_ip", read_table(spark, root, "ip_ranges")).select(
        "logid", "create_ip", "geo"
    )


def resolve_sales_region(spark: SparkSession, root: str, requests: DataFrame) -> DataFrame:
    """Sales area and parent code for (ecode, province_id) requests."""
    out = E.resolve_sales_region(requests, read_table(spark, root, "area_cells"))
    return out.select("ecode", "province_id", "sales_area_code", "parent_code")


def scan_region_counts(spark: SparkSession, root: str) -> DataFrame:
    """Scans per tenant, day, province and sales area, placing each scan by its address.

    Scans are placed in a province and counted per (tenant, day, province)
    first; only those groups are joined with the sales-area lookup.
    """
    scans = log_rows(spark, root, "scan_lines", SCAN, columns=("ecode", "scan_time", "ipaddress"))
    located = E.range_lookup(
        scans, E.dotted_to_number("ipaddress"), read_table(spark, root, "ip_ranges"), ["province_id"]
    )
    counted = located.groupBy(
        "ecode", F.substring("scan_time", 1, 10).alias("day"), "province_id"
    ).agg(F.count(F.lit(1)).cast("bigint").alias("scans"))
    resolved = E.resolve_sales_region(counted, read_table(spark, root, "area_cells"))
    return resolved.select("ecode", "day", "province_id", "sales_area_code", "scans")


def access_agents(spark: SparkSession, root: str) -> DataFrame:
    """User agents of access-log lines with at least six fields."""
    lines = read_table(spark, root, "access_lines")
    return lines.where(field_count("line") >= ACCESS_MIN_FIELDS).select(
        F.get(fields("line"), ACCESS_AGENT_INDEX).alias("ua")
    )


def _top(counts: DataFrame, label: str) -> DataFrame:
    top = counts.orderBy(F.col("hits").desc(), F.col(label)).limit(TOP)
    # At most TOP rows remain, so numbering them in one partition is bounded.
    rank = F.row_number().over(Window.orderBy(F.col("hits").desc(), F.col(label)))
    return top.select(rank.cast("int").alias("rank"), label, "hits")


def top_platforms(spark: SparkSession, root: str) -> DataFrame:
    """Hits per device platform, most frequent first, top 100."""
    ua = access_agents(spark, root)
    counts = ua.groupBy(agents.platform_label(agents.agent_tokens("ua")).alias("label")).agg(
        F.count(F.lit(1)).cast("bigint").alias("hits")
    )
    return _top(counts, "label")


def top_device_models(spark: SparkSession, root: str) -> DataFrame:
    """Hits per device model, most frequent first, top 100."""
    ua = access_agents(spark, root)
    counts = ua.groupBy(agents.device_model(agents.agent_tokens("ua")).alias("model")).agg(
        F.count(F.lit(1)).cast("bigint").alias("hits")
    )
    return _top(counts, "model")


def device_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Operating system type, phone model and user agent per access-log row."""
    ua = access_agents(spark, root)
    t = agents.agent_tokens("ua")
    return ua.select(
        agents.os_type(t).alias("os_type"), agents.phone_model(t).alias("phone_model"),
        F.col("ua").alias("user_agent"),
    )


def normalize_events(spark: SparkSession, root: str) -> DataFrame:
    """Generic events with parsed zoned times and reserved-name flags."""
    return V.normalize_events(read_table(spark, root, "entity_events"))


def flatten_properties(spark: SparkSession, root: str) -> DataFrame:
    """One row per event and top-level key of its JSON properties."""
    return V.flatten_properties(read_table(spark, root, "entity_events"))


def current_entity_properties(spark: SparkSession, root: str) -> DataFrame:
    """The properties that each entity has now, with the time of the event that set them."""
    return V.current_properties(read_table(spark, root, "entity_events"))


def rewrite_packed_fields(
    spark: SparkSession, root: str, table: str = "user_scores", key: str = "hyd", new_value: str = "0"
) -> DataFrame:
    """Packs each row's current cells as ``k=v|k=v`` text, reads fields back and updates one.

    Output per row: the packed text, the unpacked ``hyd`` and ``js`` values, and
    the text with ``key`` set to ``new_value`` (rows without the key unchanged).
    """
    cur = C.current_cells(read_table(spark, root, "kv_cells")).where(F.col("table_name") == table)
    rows = cur.groupBy("row_key").agg(
        F.array_sort(F.collect_list(F.struct("qualifier", "value"))).alias("pairs")
    )
    packed = rows.select("row_key", pack_fields(F.col("pairs")).alias("packed"))
    return packed.select(
        "row_key", "packed",
        get_field("packed", "hyd").alias("hyd"),
        get_field("packed", "js").alias("js"),
        set_field("packed", key, new_value).alias("updated"),
    )


def user_profile_ingest(spark: SparkSession, root: str) -> DataFrame:
    """User-log rows, with province and city from the creation address, stored as keyed cells."""
    lines = read_table(spark, root, "user_lines").select("line").distinct()
    from ..sources.logs import parse_valid

    users = parse_valid(lines, USER)
    located = E.range_lookup(
        users, E.address_number("create_ip"), read_table(spark, root, "ip_ranges"),
        ["province", "city"],
    )
    cols = ("ecode", "log_time") + D.USER_DETAIL_COLUMNS
    records = located.select(
        nullify("ecode").alias("ecode"), nullify("log_time").alias("log_time"),
        *[nullify(c).alias(c) for c in ("create_time", "type", "open_id", "phone", "birth_year", "sex")],
        F.col("province").alias("province_name"), F.col("city").alias("city_name"),
        nullify("activity_name").alias("activity_name"),
    ).select(*cols).distinct()
    from ..functions.keys import detail_row_key

    keyed = records.withColumn("row_key", detail_row_key("ecode", "log_time", *cols))
    cells = C.cells_from_records(keyed, "row_key", cols).withColumns(
        {"table_name": F.lit("user_detail"), "written_at": F.lit(None).cast("timestamp_ntz")}
    )
    CellStore(spark, new_work_dir(spark, "user-details")).apply(cells)
    return records


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

_UA = f"""
a AS (SELECT string_split(line, '|')[{ACCESS_AGENT_INDEX + 1}] AS ua FROM access_lines
      WHERE len(string_split(line, '|')) >= {ACCESS_MIN_FIELDS}),
t AS (SELECT ua, string_split(CASE WHEN contains(ua, '(') THEN regexp_extract(ua, '\\(([^()]*)', 1)
                                    ELSE 'other' END, ' ') AS tk FROM a),
c AS (SELECT ua, tk, CASE lower(tk[1]) WHEN 'linux;' THEN 'android' WHEN 'iphone;' THEN 'iphone'
                       WHEN 'windows' THEN 'desktop' WHEN 'macintosh' THEN 'desktop'
                       ELSE 'other' END AS p FROM t)"""

TOP_PLATFORMS_SQL = f"""
WITH {_UA},
h AS (SELECT CASE p WHEN 'android' THEN 'andriod' WHEN 'iphone' THEN 'iphone'
                    WHEN 'desktop' THEN 'website' ELSE 'other' END AS label,
             CAST(count(*) AS BIGINT) AS hits FROM c GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY hits DESC, label) AS INTEGER) AS rank, label, hits
FROM h ORDER BY hits DESC, label LIMIT 100
"""

TOP_DEVICE_MODELS_SQL = f"""
WITH {_UA},
h AS (SELECT CASE p WHEN 'android' THEN array_to_string(tk[4:len(tk) - 1], ':')
                    WHEN 'iphone' THEN array_to_string(tk[4:len(tk) - 4], ':')
                    WHEN 'desktop' THEN 'website' ELSE 'other' END AS model,
             CAST(count(*) AS BIGINT) AS hits FROM c GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY hits DESC, model) AS INTEGER) AS rank, model, hits
FROM h ORDER BY hits DESC, model LIMIT 100
"""

DEVICE_PROFILES_SQL = f"""
WITH {_UA}
SELECT CASE p WHEN 'android' THEN 'android' WHEN 'iphone' THEN 'os' WHEN 'desktop' THEN 'win|mac'
              ELSE 'other' END AS os_type,
       CASE p WHEN 'android' THEN array_to_string(tk[4:len(tk) - 1], '-')
              WHEN 'iphone' THEN array_to_string(tk[4:len(tk) - 4], '-')
              WHEN 'desktop' THEN 'win|mac' ELSE 'other' END AS phone_model,
       ua AS user_agent
FROM c
"""

NORMALIZE_EVENTS_SQL = """
SELECT event_id, event,
       CASE WHEN regexp_matches(event_time, '^\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}(\\.\\d{3})?(Z|[+-]\\d{2}:\\d{2})$')
            THEN TRY_CAST(event_time AS TIMESTAMPTZ) END AS event_ts,
       CASE WHEN regexp_matches(creation_time, '^\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}(\\.\\d{3})?(Z|[+-]\\d{2}:\\d{2})$')
            THEN TRY_CAST(creation_time AS TIMESTAMPTZ) END AS creation_ts,
       coalesce(starts_with(event, '$') OR starts_with(event, 'pio_'), false) AS reserved_name,
       coalesce(event IN ('$set', '$unset', '$delete'), false) AS special_event,
       coalesce(entity_type = 'pio_pr', false) AS builtin_entity
FROM entity_events
"""
