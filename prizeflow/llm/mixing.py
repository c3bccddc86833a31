"""Mixing the sources of a corpus to target weights.

Each source gets a target in words. Whole epochs come first: all its documents once, or twice. What is
then missing comes from a weighted sample: each document draws an exponential key that its
quality weight scales, and documents are taken in the order of their keys until the target
is met. Keys are cut into buckets of bounded size. Sums over buckets tell which are taken
in full; only the bucket in which a source's target falls is sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .stored import stored

BUCKET_ROWS = 50_000
MOST_EPOCHS = 2
WORD = r"[^\x20\x09-\x0D]+"


def text_weight(text: Column, size: Column) -> Column:
    """1 for texts of 50 words or more whose mean length is that of prose, else 1/2."""
    mean = F.char_length(text) / F.greatest(size, F.lit(1))
    return F.when((size >= 50) & mean.between(4, 11), 1.0).otherwise(0.5)


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float) -> DataFrame:
    """Adds ``target`` to one row for each source (columns source, words).

    ``weights`` go to the sources in the order of their names, null last, again and again. Together they
    get ``share`` times all words. No target exceeds MOST_EPOCHS times the source; what is cut
    off goes to the others by weight. As the level of words for each unit of weight rises, sources
    reach that limit in the order of limit to weight, so the level is found from sums in this order.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(by_name) - 1) % len(weights))
    rows = sizes.withColumn("weight", weight).withColumn("most", F.col("words") * float(MOST_EPOCHS)).withColumn("fills", F.col("most") / F.col("weight"))
    order = Window.orderBy("fills", F.col("source").isNull(), "source")
    turn = F.row_number().over(order)
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("words").over(whole) * share - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    level = left / F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    rows = rows.withColumn("level", level).withColumn("turn", turn)
    reached = F.min(F.when(F.col("level") <= F.col("fills"), F.struct("turn", "level"))).over(whole)["level"]
    target = F.least("most", F.coalesce(reached, F.lit(float("inf"))) * F.col("weight"))
    return rows.select("source", "words", target.alias("target"))


def measured(docs: DataFrame, seed: int = 0) -> DataFrame:
    """Adds ``size`` (words; null texts have none) and ``key``, the exponential draw, to each row.

    The draw depends on ``seed``, doc_id and text only. Columns of these names are replaced.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    chance = (F.shiftrightunsigned(F.xxhash64("doc_id", "text", F.lit(seed)), 11) + 0.5) / float(1 << 53)
    rows = docs.withColumn("size", size)
    return rows.withColumn("key", -F.log(chance) / F.coalesce(text_weight(F.col("text"), F.col("size")), F.lit(1.0)))


def mix_sources(rows: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5) -> DataFrame:
    """Adds how many of its words the mix takes to each row of ``measured`` documents.

    Needs the columns source, size and key. Adds ``source_size``, ``target`` (of the row's source, in words) and
    ``taken`` (words, counted again for each epoch), and drops key. The document in which a source's target
    falls is taken up to there. Null sources are one source. Columns of these names are replaced.
    """
    rows = rows.drop("source_size", "target", "taken")
    names = [c for c in rows.columns if c != "key"]
    # exp(-key / 2) spreads the keys of the lowest weight evenly, and those of others nearly so
    buckets = F.lit(1 + rows.count() // BUCKET_ROWS)
    rows = stored(rows.withColumn("bucket", F.floor(F.exp(-F.col("key") / 2) * buckets)), "measured")
    sources = source_targets(rows.groupBy("source").agg(F.sum("size").alias("words")), weights, share)
    plan = rows.groupBy("source", "bucket").agg(F.sum("size").alias("in_bucket"))
    earlier = Window.partitionBy("source").orderBy(F.desc("bucket")).rowsBetween(Window.unboundedPreceding, -1)
    plan = plan.withColumn("before", F.coalesce(F.sum("in_bucket").over(earlier), F.lit(0)))
    sources = sources.select(F.col("source").alias("of"), F.col("words").alias("source_size"), "target")
    plan = plan.join(sources, F.col("source").eqNullSafe(F.col("of")))
    epochs = F.floor(F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)))
    plan = plan.select(
        "of", F.col("bucket").alias("place"), "source_size", "target", epochs.alias("epochs"), "in_bucket",
        (F.round(F.col("target")).cast("long") - epochs * F.col("source_size") - F.col("before")).alias("missing"),
    )
    plan = stored(plan, "plan")  # Spark then knows how small it is, and doesn't shuffle the documents to join them
    rows = rows.join(plan, F.col("source").eqNullSafe(F.col("of")) & (F.col("bucket") == F.col("place")))
    edge = (F.col("missing") > 0) & (F.col("missing") < F.col("in_bucket"))
    in_order = Window.partitionBy("source", "bucket").orderBy("key", "size").rowsBetween(Window.unboundedPreceding, -1)
    left = F.col("missing") - F.coalesce(F.sum("size").over(in_order), F.lit(0))
    some = F.greatest(F.lit(0), F.least("size", left))
    taken = lambda more: (F.col("epochs") * F.col("size") + more).cast("long").alias("taken")
    columns = [*names, "source_size", "target"]
    return rows.where(edge).select(*columns, taken(some)).union(
        rows.where(~edge).select(*columns, taken(F.when(F.col("missing") > 0, F.col("size")).otherwise(0)))
    )
