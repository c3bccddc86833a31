"""Delimited ``key=value`` text: reading, updating and packing fields.

Reading takes the first element that splits into exactly two parts with the
wanted key; an empty value reads as NULL. Updating changes the first element
with the key, never adds a key, and rejoins with the delimiter. These are
array expressions, so they run inside code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .values import col


def _parts(text: Column, delimiter: str) -> Column:
    return F.split(text, "\\" + delimiter if delimiter in "|.^$*+?()[]{}\\" else delimiter, -1)


def get_field(text: str | Column, key: str, delimiter: str = "|") -> Column:
    parts = _parts(col(text), delimiter)
    pairs = F.filter(
        F.transform(parts, lambda p: F.split(p, "=", -1)),
        lambda kv: (F.size(kv) == 2) & (F.get(kv, 0) == key) & (F.get(kv, 1) != ""),
    )
    return F.get(F.get(pairs, 0), 1)


def set_field(text: str | Column, key: str, value: str | Column, delimiter: str = "|") -> Column:
    parts = _parts(col(text), delimiter)
    keys = F.transform(parts, lambda p: F.split_part(p, F.lit("="), F.lit(1)))
    at = F.array_position(keys, key)
    new = F.concat(F.lit(key + "="), value if isinstance(value, Column) else F.lit(value))
    updated = F.transform(parts, lambda p, i: F.when(i + 1 == at, new).otherwise(p))
    return F.array_join(updated, delimiter)


def pack_fields(pairs: Column, delimiter: str = "|", key: str = "qualifier", value: str = "value") -> Column:
    """An array of (key, value) structs to ``k=v`` text, in array order."""
    return F.array_join(
        F.transform(
            pairs,
            lambda kv: F.concat(kv.getField(key), F.lit("="), F.coalesce(kv.getField(value), F.lit(""))),
        ),
        delimiter,
    )
