"""Generic entity events: zoned times, reserved names and JSON property bags."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# ISO-8601 with an offset (or Z), with or without milliseconds.
ZONED_TIME = "yyyy-MM-dd'T'HH:mm:ss[.SSS]XXX"
RESERVED_PREFIXES = ("$", "pio_")
SPECIAL_EVENTS = ("$set", "$unset", "$delete")
BUILTIN_ENTITY_TYPES = ("pio_pr",)


def normalize_events(events: DataFrame) -> DataFrame:
    """Parses event and creation times as instants and flags reserved names and types."""
    reserved = F.lit(False)
    for p in RESERVED_PREFIXES:
        reserved = reserved | F.startswith(F.col("event"), F.lit(p))
    return events.select(
        "event_id", "event",
        F.try_to_timestamp("event_time", F.lit(ZONED_TIME)).alias("event_ts"),
        F.try_to_timestamp("creation_time", F.lit(ZONED_TIME)).alias("creation_ts"),
        F.coalesce(reserved, F.lit(False)).alias("reserved_name"),
        F.coalesce(F.col("event").isin(*SPECIAL_EVENTS), F.lit(False)).alias("special_event"),
        F.coalesce(F.col("entity_type").isin(*BUILTIN_ENTITY_TYPES), F.lit(False)).alias(
            "builtin_entity"
        ),
    )


def flatten_properties(events: DataFrame, keep: tuple[str, ...] = ("event_id", "event")) -> DataFrame:
    """One row per event and top-level key of its JSON object properties.

    ``value`` is the property as compact JSON text (strings quoted, JSON null as
    ``null``). Invalid JSON and non-objects give no rows.
    """
    as_map = F.try_variant_get(F.try_parse_json("properties"), "$", "map<string,variant>")
    return events.select(*keep, F.explode(as_map).alias("key", "v")).select(
        *keep, "key", F.to_json("v").alias("value")
    )


def current_properties(events: DataFrame) -> DataFrame:
    """The properties that each entity has after its $set, $unset and $delete events.

    Only the last word on each property counts, and only if it is a $set that no $delete of the entity follows. Both are
    maxima, so an entity with very many events is no single task's work. Events follow each other by time, then by
    creation time, id, name and properties; what is missing or can't be read comes first. Events at an unreadable time don't count.
    """
    at, created = (F.try_to_timestamp(c, F.lit(ZONED_TIME)) for c in ("event_time", "creation_time"))
    entity = ["entity_type", "entity_id"]
    events = events.where(F.col("event").isin(*SPECIAL_EVENTS)).select(
        *entity, "event", "properties", F.struct(at.alias("at"), created.alias("created"), "event_id", "event", "properties").alias("order")
    ).where("order.at IS NOT NULL")
    words = flatten_properties(events.where("event != '$delete'"), (*entity, "event", "order"))
    last = words.groupBy(*entity, "key").agg(F.max(F.struct("order", "event", "value")).alias("last"))
    deleted = events.where("event = '$delete'").groupBy(*entity).agg(F.max("order").alias("deleted"))
    return (
        last.where("last.event = '$set'").join(deleted, entity, "left")
        .where(F.col("deleted").isNull() | (F.col("last.order") > F.col("deleted")))
        .select(*entity, "key", "last.value", F.col("last.order.at").alias("set_at"))
    )
