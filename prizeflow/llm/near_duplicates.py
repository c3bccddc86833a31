"""Near-duplicate documents by sketches of their word shingles.

Each document becomes the set of its distinct shingles. A sketch of the set is made
in rounds: in one round every shingle is thrown into one bin, and a bin keeps its smallest
value of the earliest round that reached it; further rounds, and at last one for
each bin, fill those still empty. Two sets agree in a bin as often as they are
alike. Documents that agree in all bins of a band are compared on their full sets.

Documents with equal sets are one class, compared once. In a band's bucket of
few classes all pairs are compared. In a crowded one the first is compared with all others, then
some more members are, and so on until every member had its turn, the sooner the fewer pairs a turn leaves
to compare; pairs that earlier links already
connect, directly or through others, are passed over, and so are those whose shingles, counted
by a few bits of their hashes, cannot have enough in common. The groups are those that comparing
all pairs of each bucket gives.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.components import components
from .stored import stored
from .words import hashed_words, mix, shingles

BANDS, BAND_BINS = 30, 5
BINS = BANDS * BAND_BINS
SMALL_BUCKET = 12
TURN_GROWTH = 16  # members of a crowded bucket that have their turn, from one turn to the next, at least
PACK = 32  # members of a crowded bucket that are compared at once with as many others
SPREAD = 256  # counts that bound what two sets have in common
_SEEDS = mix(np.arange(1, 2 * BINS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_EMPTY = np.iinfo(np.uint64).max


def fast_sketch(items: np.ndarray) -> np.ndarray:
    """One value for each bin of a non-empty set of hashes; every bin is filled."""
    bins = np.full(BINS, _EMPTY, np.uint64)
    at, at_once = 0, max(1, min(BINS, 4 * BINS // len(items)))
    while at < 2 * BINS and bins.max() == _EMPTY:
        end = min(at + at_once, BINS if at < BINS else 2 * BINS)
        values = mix(items[None, :] ^ _SEEDS[at:end, None])
        if at < BINS:
            to = (values % np.uint64(BINS)).astype(np.int64)
        else:  # the last rounds serve one bin each
            to = np.broadcast_to(np.arange(at, end)[:, None] - BINS, values.shape)
        kept = (values >> np.uint64(10)) | (np.arange(at, end, dtype=np.uint64)[:, None] << np.uint64(54))
        np.minimum.at(bins, to.ravel(), kept.ravel())
        at = end
    return bins


def _sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    words, at = hashed_words(texts)
    for k in range(len(at) - 1):
        yield np.unique(shingles(words[at[k] : at[k + 1]], size))


def _digest(items: np.ndarray) -> bytes:
    return np.array([mix(items).sum(dtype=np.uint64), mix(~items).sum(dtype=np.uint64)]).tobytes()


def shingle_spread(items: np.ndarray) -> np.ndarray:
    """How many hashes of a set fall to each value of their lowest bits; 255 stands for any higher count."""
    return np.minimum(np.bincount((items % np.uint64(SPREAD)).astype(np.int64), minlength=SPREAD), 255).astype(np.uint8)


def most_common(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """For each set with a spread in ``x`` and each in ``y``: no fewer hashes than they share."""
    common = np.zeros((len(x), len(y)), np.float32)
    for k in range(1, int(min(x.max(), y.max())) + 1):  # the smaller of two counts is how many k neither is below
        common += (x >= k).astype(np.float32) @ (y >= k).astype(np.float32).T
        if k == 255:
            common[(x == k).astype(np.float32) @ (y == k).astype(np.float32).T > 0] = np.inf
    return common


def _sketches(docs: DataFrame, size: int) -> DataFrame:
    """n_shingles, a digest of the set (null: no words), a hash for each band, and the set's spread."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        steps = np.uint64(0xA0761D6478BD642F) ** np.arange(BAND_BINS, dtype=np.uint64)
        for batch in batches:
            sizes, digests, bands, spreads = [], [], [], []
            for items in _sets(batch.column("text"), size):
                sizes.append(len(items))
                digests.append(_digest(items) if len(items) else None)
                spreads.append(shingle_spread(items).tobytes() if len(items) else None)
                if len(items):
                    bins = fast_sketch(items).reshape(BANDS, BAND_BINS)
                    of_band = (bins * steps).sum(1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)
                    bands.append(mix(of_band).view(np.int64))
                else:
                    bands.append(None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(bands, pa.list_(pa.int64())), pa.array(spreads, pa.binary())],
                ["doc_id", "n_shingles", "digest", "bands", "spread"],
            )

    return docs.mapInArrow(sketch, "doc_id long, n_shingles long, digest binary, bands array<long>, spread binary")


def _full_sets(docs: DataFrame, size: int) -> DataFrame:
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                sets = list(_sets(part.column("text"), size))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array([_digest(s) for s in sets], pa.binary()), pa.array([s.tobytes() for s in sets], pa.binary())],
                    ["doc_id", "digest", "items"],
                )

    return docs.mapInArrow(collect, "doc_id long, digest binary, items binary")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets have the similarity that is asked for."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("items_a"), batch.column("items_b")):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = np.concatenate([x, y])
                both.sort()
                common = int((both[1:] == both[:-1]).sum())
                keep.append(100 * common >= percent * (len(both) - common))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(keep, pa.bool_()))

    side = lambda x: sets.select(F.col("doc_id").alias(x), F.col("items").alias(f"items_{x}"))
    return pairs.join(side("b"), "b").join(side("a"), "a").select("a", "b", "items_a", "items_b").mapInArrow(confirm, "a long, b long")


def _linked(pairs: DataFrame, docs: DataFrame, classes: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) that are similar enough."""
    wanted = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()
    # once it is stored Spark knows how small it is, and doesn't shuffle the texts to join them
    wanted = stored(classes.select("doc_id", "digest").join(wanted, "doc_id"), "wanted")
    sets = _full_sets(docs.join(wanted.select("doc_id").distinct(), "doc_id", "left_semi"), size)
    sets = stored(sets.join(wanted, ["doc_id", "digest"], "left_semi").dropDuplicates(["doc_id"]), "sets")
    return _confirmed(pairs, sets, percent)


def _possible(packs: DataFrame, members: int, percent: int) -> DataFrame:
    """The pairs (a, b) between packs x and y that no links connect and whose spreads allow the similarity."""

    def columns(pack: pa.StructArray) -> tuple[np.ndarray, ...]:
        numbers = (pack.field(k).to_numpy(zero_copy_only=False) for k in ("doc_id", "component", "n_shingles", "place"))
        return *numbers, np.frombuffer(b"".join(pack.field("spread").to_pylist()), np.uint8).reshape(-1, SPREAD)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for x, y in zip(batch.column("x"), batch.column("y")):
                (doc, component, size, _, spread), (docs, components_, sizes, places, spreads) = columns(x.values), columns(y.values)
                total = size[:, None] + sizes
                common = np.minimum(most_common(spread, spreads), np.minimum(size[:, None], sizes))
                fits = (component[:, None] != components_) & ((places >= members) | (docs > doc[:, None])) & (100 * common >= percent * (total - common))
                at, to = np.nonzero(fits)
                a.append(np.minimum(doc[at], docs[to]))
                b.append(np.maximum(doc[at], docs[to]))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])

    return packs.select("x", "y").mapInArrow(compare, "a long, b long")


def _open_buckets(crowded: DataFrame, reached: DataFrame, least: int) -> DataFrame:
    """Members from place ``least`` on of buckets in which links leave several components, with their component.

    Components only grow, so a bucket that is left out here stays out.
    """
    members = crowded.where(F.col("place") >= least).groupBy("doc_id", "n_shingles").agg(F.collect_list(F.struct("bucket", "size", "place")).alias("buckets"))
    left = members.join(reached.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    left = left.select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component"), F.inline("buckets"))
    several = left.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("bucket")
    return stored(left.join(several, "bucket", "left_semi"), "open-buckets")


def _turn_pairs(left: DataFrame, classes: DataFrame, members: int, percent: int) -> DataFrame:
    """Pairs of the members whose turn it is with others of their bucket that no links connect with them yet.

    ``place`` deals the members of a bucket over as many places as it has members, so about ``members`` of
    them are below that number. Those of earlier turns were compared with all others.
    """
    left = left.join(classes.select("doc_id", "spread"), "doc_id")
    pack = F.collect_list(F.struct("doc_id", "component", "n_shingles", "place", "spread"))
    packs = stored(left.groupBy("bucket", "size", F.expr(f"place div {PACK}").alias("pack")).agg(pack.alias("y")), "packs")
    turn = packs.where(F.col("pack") * PACK < members).select("bucket", "size", F.filter("y", lambda m: m["place"] < members).alias("x"))
    turn = turn.where("size(x) > 0").select("bucket", "x", F.explode(F.expr(f"sequence(0, (size - 1) div {PACK})")).alias("pack"))
    tasks = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # the packs are small, the work on them isn't
    turn, packs = (x.repartition(tasks, "bucket", "pack") for x in (turn, packs))
    return _possible(turn.join(packs, ["bucket", "pack"]), members, percent)


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """Groups documents linked by shared shingles, directly or through others.

    Two documents are linked if the common part of their sets of distinct
    ``shingle``-word shingles is at least ``percent`` hundredths of their union. A document with
    fewer words has them all as its one shingle; one without text or words is linked with
    nothing. Returns for each row of ``docs`` (columns doc_id and text; others are left out)
    ``doc_id``, ``n_shingles``, ``component_id`` (the smallest doc_id that links
    reach, its own included) and ``kept`` (whether that is its own). Rows that
    repeat a doc_id all appear; a row without doc_id is linked with nothing and kept.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    rows = stored(_sketches(docs, shingle), "sketches")
    classes = (
        rows.where("digest IS NOT NULL AND doc_id IS NOT NULL").groupBy("digest")
        .agg(F.min(F.struct("doc_id", "n_shingles", "bands", "spread")).alias("x")).select("digest", "x.*")
    )
    in_band = classes.select("doc_id", "n_shingles", F.explode("bands").alias("bucket"))
    shared = in_band.groupBy("bucket").agg(F.count("*").alias("size"), F.min(F.struct("doc_id", "n_shingles")).alias("first")).where("size > 1")
    in_band = stored(in_band.join(shared, "bucket"), "buckets")
    near = lambda x, y: F.least(x, y) * 100 >= F.greatest(x, y) * percent

    few = in_band.where(f"size <= {SMALL_BUCKET}").groupBy("bucket").agg(F.sort_array(F.collect_list(F.struct("doc_id", "n_shingles"))).alias("all"))
    few = few.select(F.posexplode("all").alias("at", "x"), "all").select("x", F.explode(F.expr("slice(all, at + 2, size(all))")).alias("y"))
    many = in_band.where(f"size > {SMALL_BUCKET}").select(F.col("first").alias("x"), F.struct("doc_id", "n_shingles").alias("y"))
    pairs = (
        few.union(many).where((F.col("x.doc_id") != F.col("y.doc_id")) & near(F.col("x.n_shingles"), F.col("y.n_shingles")))
        .select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b"))
    )
    pairs = stored(pairs.distinct(), "pairs")
    reached = components(pairs if pairs.isEmpty() else _linked(pairs, docs, classes, shingle, percent), "a", "b")

    crowded = in_band.where(f"size > {SMALL_BUCKET}").select("bucket", "size", "doc_id", "n_shingles", F.pmod(F.xxhash64("doc_id", "bucket"), "size").alias("place"))
    largest, done, members = in_band.agg(F.max("size")).first()[0] or 0, 0, TURN_GROWTH
    while largest > SMALL_BUCKET and done < largest:
        crowded = _open_buckets(crowded, reached, done)
        left = crowded.count()
        if not left:
            break
        pairs = stored(_turn_pairs(crowded, classes, members, percent).distinct(), "pairs")
        compared = pairs.count()
        if compared:
            reached = components(_linked(pairs, docs, classes, shingle, percent).union(reached), "a", "b")
        # the next turn may have TURN_GROWTH pairs to compare for each member left, as the first may
        done, members = members, members * TURN_GROWTH * max(1, left // max(compared, 1))

    found = classes.select("digest", F.col("doc_id").alias("node")).join(reached, "node", "left").select("digest", F.coalesce("component", "node").alias("component"))
    return (
        rows.drop("bands", "spread").join(found, "digest", "left")
        .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )
