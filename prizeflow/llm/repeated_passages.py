"""Passages that occur more than once in a corpus, found by content-defined chunks.

A gear hash rolls over the words of a text, and a chunk ends wherever some of its bits
are zero. As those bits depend on the last few words only, equal passages fall into equal chunks
wherever they stand and whatever was inserted before. Chunks are compared by digest over
the whole corpus, and neighbouring chunks that occur elsewhere make up a passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .exchange import answers, packed, packed_keys, slices, totals, unpacked, unpacked_keys
from .stored import stored
from .words import hashed_words, mix, text_buffer

BATCH_BYTES = 8 << 20
GEAR_WORDS = 4  # that the deciding bits depend on
CUT_BITS = np.uint64(0b1100)  # one word in four ends a chunk
TELLING = 4  # words of a chunk that isn't repeated by chance
_FIRST = np.uint64(1 << 63)


def chunk_ends(words: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Where chunks end (exclusive) in the words of several texts; text k has words at[k] to at[k + 1]."""
    place = np.arange(len(words)) - np.repeat(at[:-1], np.diff(at))
    gear = words.copy()
    for k in range(1, GEAR_WORDS):
        gear[k:] += np.where(place[k:] >= k, words[:-k] << np.uint64(k), np.uint64(0))
    return np.union1d(np.flatnonzero((gear & CUT_BITS) == 0) + 1, at[at > 0])


def chunk_digests(words: np.ndarray, ends: np.ndarray) -> np.ndarray:
    if not len(ends):
        return np.zeros(0, np.uint64)
    starts = np.append(0, ends[:-1])
    place = (np.arange(len(words)) - np.repeat(starts, ends - starts)).astype(np.uint64)
    return mix(np.add.reduceat(mix(words + place * np.uint64(0x9E3779B97F4A7C15)), starts))


def _chunks(docs: DataFrame) -> DataFrame:
    def read(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in rows:
            for part in slices(batch, "text", BATCH_BYTES):
                words, at, begin, end = hashed_words(part.column("text"), positions=True)
                ends = chunk_ends(words, at)
                keys, codes = np.unique(chunk_digests(words, ends), return_inverse=True)
                starts = np.append(0, ends[:-1])[: len(ends)]
                data, text_at = text_buffer(part.column("text"))
                letters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
                doc = np.searchsorted(at, starts, "right") - 1
                chars = lambda x: (letters[text_at[doc] + x] - letters[text_at[doc]]).astype(np.uint32)
                one = lambda x, kind=pa.binary(): pa.array([x], kind)
                yield pa.RecordBatch.from_pydict({
                    "batch": one(number, pa.int64()),
                    "doc_ids": pa.array([part.column("doc_id").to_pylist()], pa.list_(pa.int64())),
                    "counts": one(packed(np.bincount(doc, minlength=part.num_rows).astype(np.uint32))),
                    "codes": one(packed(codes.astype(np.uint32))),
                    "sizes": one(packed((ends - starts).astype(np.uint32))),
                    "begins": one(packed(chars(begin[starts]))),
                    "ends": one(packed(chars(end[ends - 1]))),
                    "keys": one(packed_keys(keys)),
                    "given": one(packed(np.bincount(codes, minlength=len(keys)).astype(np.uint32))),
                })
                number += 1

    return docs.mapInArrow(
        read, "batch long, doc_ids array<long>, counts binary, codes binary, sizes binary, begins binary, ends binary, keys binary, given binary"
    )


def _occurrences(keys: list[np.ndarray], given: list[np.ndarray]) -> list[np.ndarray]:
    """How often each chunk occurs, marked in the first batch that has it."""
    every, counts = totals(keys, given)
    new, out = np.ones(len(every), bool), []
    for part in keys:
        at = np.searchsorted(every, part)
        out.append(counts[at].astype(np.uint64) | np.where(new[at], _FIRST, np.uint64(0)))
        new[at] = False
    return out


def _passages(least: int):
    def find(batch: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        row = batch.iloc[0]
        codes, sizes, begins, ends, counts = (unpacked(row[c], np.uint32).astype(np.int64) for c in ("codes", "sizes", "begins", "ends", "counts"))
        of_key = np.concatenate([unpacked(x, np.uint64) for x in found.sort_values("part")["answer"]]) if len(found) else np.zeros(0, np.uint64)
        again = (of_key & ~_FIRST)[codes] > 1
        first = np.zeros(len(codes), bool)
        first[np.unique(codes, return_index=True)[1]] = True
        first &= of_key[codes] >= _FIRST
        doc = np.repeat(np.arange(len(counts)), counts)
        edge = np.concatenate([[True], (again[1:] != again[:-1]) | (doc[1:] != doc[:-1])]) if len(codes) else np.zeros(0, bool)
        start = np.flatnonzero(edge)
        if not len(start):
            start = np.zeros(0, np.int64)
        total = lambda x: np.add.reduceat(x, start) if len(start) else start
        last = np.append(start[1:], len(codes))[: len(start)] - 1
        words = total(sizes)
        keep = np.flatnonzero(again[start] & (words >= least) & (2 * total(np.where(sizes >= TELLING, sizes, 0)) >= np.minimum(words, least)))
        ids = row["doc_ids"]
        return pd.DataFrame({
            "doc_id": pd.array([ids[k] for k in doc[start[keep]]], "Int64"), "start": begins[start[keep]], "end": ends[last[keep]],
            "n_words": words[keep], "first": 2 * total(np.where(first, sizes, 0))[keep] > words[keep],
        })

    return find


def repeated_passages(docs: DataFrame, least_words: int = 25) -> DataFrame:
    """Passages of ``docs`` (columns doc_id, text) that also occur elsewhere in the corpus or text.

    Returns a row for each with ``doc_id``, ``start`` and ``end`` (in characters, end exclusive), ``n_words`` and
    ``first``: whether this is the first copy, the one to keep. Case of A-Z and white
    space don't count. A passage is found from chunk to chunk, so a few words at either end may be
    missing; what is left has ``least_words`` at least, half of them in longer chunks. Null
    and empty texts have no passages; a row that is there twice repeats all of its text.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    batches = stored(_chunks(docs), "chunks")
    found = answers(batches, batches.agg(F.sum(F.length("keys") / 8)).first()[0] or 0, _occurrences)
    return (
        batches.drop("keys", "given").groupBy("batch").cogroup(found.groupBy("batch"))
        .applyInPandas(_passages(least_words), "doc_id long, start long, end long, n_words long, first boolean")
    )
