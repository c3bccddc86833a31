"""Corpus-wide figures for the items of large batches of documents.

A batch of documents asks about its distinct items, each a 64-bit key. The keys
are cut into ranges of about equal size, also within a frequent prefix, and sent
to the task of their range as one block for each batch. That task sees every
block of its range, and answers each with one value for each key. Shuffled rows are
blocks, each batch sends a key once, and no task holds more than its range.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEYS_IN_RANGE = 1_000_000
SAMPLED_BATCHES = 32  # these only set where ranges end, never what is counted


def packed(values: np.ndarray) -> bytes:
    """Unsigned integers by byte planes, which compress well where high bytes are alike."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T).tobytes()


def unpacked(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).ravel()


def packed_keys(keys: np.ndarray) -> bytes:
    """Rising keys by their differences."""
    return packed(np.diff(keys, prepend=np.uint64(0)))


def unpacked_keys(data: bytes) -> np.ndarray:
    return np.cumsum(unpacked(data, np.uint64), dtype=np.uint64)


def slices(batch: pa.RecordBatch, text: str, most_bytes: int) -> Iterator[pa.RecordBatch]:
    """Parts of the batch with about this much text each, or one longer row."""
    sizes = np.cumsum([len(x.as_buffer()) if x.is_valid else 0 for x in batch.column(text)])
    at = 0
    while at < batch.num_rows:
        before = sizes[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(sizes, before + most_bytes, "right")))
        yield batch.slice(at, end - at)
        at = end


Asked = Iterator[tuple[int, np.ndarray, np.ndarray]]  # batch, its distinct keys in order, and a value for each


def _stored_keys(batch: pa.RecordBatch) -> Asked:
    for number, keys, given in zip(*(batch.column(c) for c in ("batch", "keys", "given"))):
        yield number.as_py(), unpacked_keys(keys.as_py()), unpacked(given.as_py(), np.uint32)


def quantiles(batches: DataFrame, count: int, asks: Callable[[pa.RecordBatch], Asked]) -> np.ndarray:
    """Keys at even steps through those that ``asks`` gives for about SAMPLED_BATCHES of all ``count`` batches.

    The batches are picked by their number, from the whole input. A limit would send all of them to one task.
    """
    some = batches.where(F.pmod(F.xxhash64("batch"), F.lit(max(1, count // SAMPLED_BATCHES))) == 0)

    def read(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            for _, keys, _ in asks(batch):
                some = keys[np.linspace(0, len(keys) - 1, 2000).astype(np.int64)] if len(keys) else keys
                yield pa.RecordBatch.from_arrays([pa.array(some.view(np.int64), pa.int64())], ["key"])

    keys = some.mapInArrow(read, "key long").toPandas()["key"]
    return np.sort(keys.to_numpy(np.int64).view(np.uint64))


def answers(
    batches: DataFrame,
    total: int,
    answer: Callable[[list[np.ndarray], list[np.ndarray]], list[np.ndarray]],
    sample: np.ndarray | None = None,
    asks: Callable[[pa.RecordBatch], Asked] | None = None,
) -> DataFrame:
    """Answers about the keys of all batches.

    ``batches`` has the columns batch (long), keys (``packed_keys`` of distinct keys) and
    given (``packed`` uint32 values, one for each key), or ``asks`` derives these from its rows in the same
    Python worker that deals them out; ``total`` is about how many keys there are. Ranges
    are even, or follow the ``quantiles`` in ``sample`` where keys have frequent prefixes. ``answer`` gets the key and value
    arrays of one range, one pair for each batch, and returns an array of uint64 for each.
    Returns batch, part and answer (``packed``); in the order of part, a batch's answers
    follow its keys.
    """
    if asks is None:
        batches, asks = batches.select("batch", "keys", "given"), _stored_keys
    parts = max(1, -(-int(total) // KEYS_IN_RANGE))
    if sample is None:
        cuts = np.array([k * (1 << 64) // parts for k in range(1, parts)], np.uint64)
    else:
        cuts = np.unique(sample[np.linspace(0, len(sample) - 1, parts + 1).astype(np.int64)[1:-1]]) if len(sample) else sample

    def deal(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            for number, keys, given in asks(batch):
                ends = [0, *np.searchsorted(keys, cuts), len(keys)]
                blocks = [(k, a, b) for k, (a, b) in enumerate(zip(ends, ends[1:])) if b > a]
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array([k for k, _, _ in blocks], pa.int32()),
                    "batch": pa.array([number] * len(blocks), pa.int64()),
                    "keys": pa.array([packed_keys(keys[a:b]) for _, a, b in blocks], pa.binary()),
                    "given": pa.array([packed(given[a:b]) for _, a, b in blocks], pa.binary()),
                })

    def reply(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("batch")
        out = answer([unpacked_keys(k) for k in rows["keys"]], [unpacked(g, np.uint32) for g in rows["given"]])
        return pd.DataFrame({"batch": rows["batch"], "part": rows["part"], "answer": [packed(x.astype(np.uint64)) for x in out]})

    dealt = batches.mapInArrow(deal, "part int, batch long, keys binary, given binary")
    return dealt.groupBy("part").applyInPandas(reply, "batch long, part int, answer binary")


def totals(keys: list[np.ndarray], given: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys of several blocks, and the sum of what is given for each."""
    every, values = np.concatenate(keys), np.concatenate(given)
    order = np.argsort(every, kind="stable")
    every, values = every[order], values[order]
    first = np.flatnonzero(np.concatenate([[True], every[1:] != every[:-1]]))
    return every[first], np.add.reduceat(values.astype(np.int64), first)
