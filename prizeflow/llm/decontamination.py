"""Documents that hold benchmark texts, whole, in part or with passages in another order.

Documents and benchmark texts that share a few consecutive words are compared by greedy
tiling: the longest run of words both have is marked in both, then the longest among what is
left, and so on. Runs of one length are compared by a hash that rolls over the words. The share of
the benchmark text under such tiles doesn't depend on where in the document they stand.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .stored import stored
from .words import hashed_words, mix, shingles

SEED_WORDS = 5
FILTER_BITS = 22  # of the filter for seeds, a fixed 4 million places

_BASE = np.uint64(0x9E3779B97F4A7C15)


def _runs(words: np.ndarray, marked: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of the unmarked runs of ``size`` words, and their hashes by a rolling polynomial."""
    if len(words) < size:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    powers = np.multiply.accumulate(np.append(np.uint64(1), np.full(len(words), _BASE)))
    sums = np.append(np.uint64(0), np.cumsum(words * powers[:-1], dtype=np.uint64))
    marks = np.append(0, np.cumsum(marked))
    free = np.flatnonzero(marks[size:] == marks[:-size])
    # brought to the same power instead of divided by their own
    return free, (sums[free + size] - sums[free]) * powers[len(words) - free]


def _shared(item: np.ndarray, doc: np.ndarray, marks: tuple[np.ndarray, np.ndarray], size: int) -> tuple[np.ndarray, ...]:
    in_item, of_item = _runs(item, marks[0], size)
    in_doc, of_doc = _runs(doc, marks[1], size)
    if len(doc) >= len(item):
        of_item = of_item * np.multiply.accumulate(np.append(np.uint64(1), np.full(len(doc) - len(item), _BASE)))[-1]
    else:
        of_doc = of_doc * np.multiply.accumulate(np.append(np.uint64(1), np.full(len(item) - len(doc), _BASE)))[-1]
    order = np.argsort(of_doc, kind="stable")
    left, right = (np.searchsorted(of_doc[order], of_item, s) for s in ("left", "right"))
    return in_item, in_doc[order], left, right


def tiles(item: np.ndarray, doc: np.ndarray, shortest: int = SEED_WORDS) -> list[tuple[int, int, int]]:
    """Runs that two texts share, longest first, none overlapping: start in item, start in doc, words."""
    shortest = max(1, min(shortest, len(item)))
    marks, found, most = (np.zeros(len(item), bool), np.zeros(len(doc), bool)), [], min(len(item), len(doc))
    while most >= shortest:
        low, high = shortest - 1, most
        while low < high:  # the longest size at which both still share a run
            size = (low + high + 1) // 2
            _, _, left, right = _shared(item, doc, marks, size)
            low, high = (size, high) if (right > left).any() else (low, size - 1)
        if low < shortest:
            break
        in_item, in_doc, left, right = _shared(item, doc, marks, low)
        for start, a, b in zip(in_item, left, right):
            if marks[0][start : start + low].any():
                continue
            for other in in_doc[a:b]:
                if not marks[1][other : other + low].any():
                    marks[0][start : start + low] = marks[1][other : other + low] = True
                    found.append((int(start), int(other), low))
                    break
        most = low
    return found


def _with_words(rows: DataFrame, key: str) -> DataFrame:
    """The words' hashes of each text, and the seeds in it."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, at = hashed_words(batch.column("text"))
            own = [words[a:b] for a, b in zip(at, at[1:])]
            seeds = [shingles(w, SEED_WORDS).view(np.int64) for w in own]
            yield pa.RecordBatch.from_arrays(
                [batch.column(key), pa.array([w.tobytes() for w in own], pa.binary()), pa.array(seeds, pa.list_(pa.int64()))], [key, "words", "seeds"]
            )

    return rows.select(F.col(key).cast("long").alias(key), "text").mapInArrow(read, f"{key} long, words binary, seeds array<long>")


def _hits(docs: DataFrame, places: np.ndarray, shortest: list[int]) -> DataFrame:
    """Documents with seeds that may be the benchmark's; short benchmark texts are one seed of fewer words."""
    sizes = [n for n in shortest if n < SEED_WORDS] + [SEED_WORDS]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        listed = np.zeros(1 << FILTER_BITS, bool)
        listed[places] = True
        for batch in batches:
            words, at = hashed_words(batch.column("text"))
            keep, kept_words, kept_seeds = [], [], []
            of_size = []
            for n in sizes:  # seeds of all texts at once, those across two texts left out below
                total = np.zeros(max(0, len(words) - n + 1), np.uint64)
                for k in range(n):
                    total = total * np.uint64(0xA0761D6478BD642F) + words[k : len(words) - n + 1 + k]
                seeds = mix(total + np.uint64(n))
                at_seed = np.flatnonzero(listed[(seeds & np.uint64((1 << FILTER_BITS) - 1)).astype(np.int64)])
                doc = np.searchsorted(at, at_seed, "right") - 1
                inside = at_seed + n <= at[doc + 1]
                of_size.append((doc[inside], seeds[at_seed[inside]]))
            doc, seeds = (np.concatenate(x) for x in zip(*of_size))
            order = np.argsort(doc, kind="stable")
            doc, seeds = doc[order], seeds[order]
            for k in np.unique(doc):
                a, b = np.searchsorted(doc, [k, k + 1])
                keep.append(k)
                kept_words.append(words[at[k] : at[k + 1]].tobytes())
                kept_seeds.append(np.unique(seeds[a:b]).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(keep, pa.int64())), pa.array(kept_words, pa.binary()), pa.array(kept_seeds, pa.list_(pa.int64()))],
                ["doc_id", "words", "seeds"],
            )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(read, "doc_id long, words binary, seeds array<long>")


def _tiled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        coverage, count = [], []
        for item, doc in zip(batch.column("item_words"), batch.column("words")):
            item, doc = np.frombuffer(item.as_buffer(), np.uint64), np.frombuffer(doc.as_buffer(), np.uint64)
            found = tiles(item, doc)
            coverage.append(sum(n for _, _, n in found) / len(item))
            count.append(len(found))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("item_id"), pa.array(coverage, pa.float64()), pa.array(count, pa.int32())],
            ["doc_id", "item_id", "coverage", "n_tiles"],
        )


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, coverage: float = 0.5) -> DataFrame:
    """Pairs of a document and a benchmark text of which it holds the share ``coverage`` or more.

    ``docs`` has the columns doc_id and text, ``benchmark`` item_id and text. Returns ``doc_id``, ``item_id``,
    ``coverage`` (share of the benchmark text's words) and ``n_tiles`` (in how many
    pieces). Pieces have five words, or all of a shorter benchmark text. Texts that
    are null or without words overlap with nothing.
    """
    items = stored(_with_words(benchmark, "item_id").where("size(seeds) > 0"), "items")
    # A text that is covered enough shares at least this many seeds, so the most common ones less one needn't be joined.
    enough = F.greatest(F.lit(1), F.ceil(F.octet_length("words") / 8 * coverage / (2 * SEED_WORDS)))
    seeds = items.select("item_id", enough.alias("enough"), F.posexplode("seeds").alias("at", "seed"))
    common = seeds.groupBy("seed").agg(F.count_distinct("item_id").alias("items"))
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("items"), "at"))
    seeds = seeds.join(common, "seed").withColumn("rank", rank).where("rank >= enough").select("item_id", "seed").distinct()
    seeds = stored(seeds, "seeds")
    places = seeds.select(F.col("seed").bitwiseAND((1 << FILTER_BITS) - 1).alias("place")).distinct().toPandas()["place"].to_numpy(np.int64)
    short = [r[0] for r in items.select((F.octet_length("words") / 8).cast("int")).where(f"octet_length(words) < {8 * SEED_WORDS}").distinct().collect()]
    hits = stored(_hits(docs, places, short).withColumn("row", F.monotonically_increasing_id()), "seed-hits")
    pairs = hits.select("row", F.explode("seeds").alias("seed")).join(seeds, "seed").select("row", "item_id").distinct()
    pairs = pairs.join(hits.select("row", "doc_id", "words"), "row").join(items.select("item_id", F.col("words").alias("item_words")), "item_id")
    found = pairs.select("doc_id", "item_id", "words", "item_words").mapInArrow(_tiled, "doc_id long, item_id long, coverage double, n_tiles int")
    return found.where(F.col("coverage") >= coverage)
