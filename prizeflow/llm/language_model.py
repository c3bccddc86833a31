"""An n-gram language model of the corpus, and the score it gives each text.

The corpus is read once into batches of word numbers. Batches ask for the count of
each of their words, then for the frequency of each pair of neighbouring words, which the
tasks of ``exchange`` hold in tries of compact levels (``elias_fano``). So the model grows
with the corpus and is spread over the cluster, and no process holds all of it.

A word's probability mixes how often it follows the word before it with how often
it occurs at all. The weight depends on how frequent the word before is; the weights
are those that best predict each word of the corpus from all its others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .elias_fano import SUCCESSOR_BITS, PairTrie, restored
from .exchange import Asked, answers, packed, packed_keys, quantiles, slices, totals, unpacked, unpacked_keys
from .stored import stored
from .words import hashed_words

BATCH_BYTES = 4 << 20
ADDED = 0.1  # to the count of every word
WEIGHTS = np.array([0.0, 0.03, 0.12, 0.4, 0.8], np.float32)
CLASSES = 10  # of contexts, by their count: below 4, 16, 64 and so on
_END = np.uint64(0x5851F42D4C957F2D)
_NEW = np.uint64(1 << 63)  # marks a word's count in the first batch that has it


def _pairs(stream: np.ndarray) -> np.ndarray:
    """A key for each word and the one before it: the text's end stands before its start."""
    before = np.concatenate([[_END], stream[:-1]])
    shift = np.uint64(SUCCESSOR_BITS)
    return ((before >> shift) << shift) | (stream >> np.uint64(64 - SUCCESSOR_BITS))


def _batches(docs: DataFrame) -> DataFrame:
    def read(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in rows:
            for part in slices(batch, "text", BATCH_BYTES):
                words, at = hashed_words(part.column("text"))
                stream = np.insert(words, at[1:], _END)
                sizes = np.diff(at) + 1
                held = part.column("held_out").to_numpy(zero_copy_only=False).astype(bool)
                learnt = np.repeat(~held, sizes)
                keys, codes = np.unique(stream, return_inverse=True)
                one = lambda x, kind=pa.binary(): pa.array([x], kind)
                yield pa.RecordBatch.from_pydict({
                    "batch": one(number, pa.int64()),
                    "doc_ids": pa.array([part.column("doc_id").to_pylist()], pa.list_(pa.int64())),
                    "held": one(held.tobytes()),
                    "sizes": one(packed(sizes.astype(np.uint32))),
                    "codes": one(packed(codes.astype(np.uint32))),
                    "tokens": one(len(stream), pa.int64()),
                    "learnt": one(int(learnt.sum()), pa.int64()),
                    "words": one(packed_keys(keys)),
                    "word_counts": one(packed(np.bincount(codes[learnt], minlength=len(keys)).astype(np.uint32))),
                })
                number += 1

    return docs.mapInArrow(
        read,
        "batch long, doc_ids array<long>, held binary, sizes binary, codes binary, tokens long, learnt long, words binary, word_counts binary",
    )


def _asked_pairs(batch: pa.RecordBatch) -> Asked:
    """The distinct pairs of each row's texts, and how often it has them in texts to learn from."""
    for number, words, codes, sizes, held in zip(*(batch.column(c) for c in ("batch", "words", "codes", "sizes", "held"))):
        keys = _pairs(unpacked_keys(words.as_py())[unpacked(codes.as_py(), np.uint32)])
        learnt = np.repeat(~np.frombuffer(held.as_py(), bool), unpacked(sizes.as_py(), np.uint32))
        pairs, which = np.unique(keys, return_inverse=True)
        yield number.as_py(), pairs, np.bincount(which[learnt], minlength=len(pairs)).astype(np.uint32)


def _word_counts(keys: list[np.ndarray], given: list[np.ndarray]) -> list[np.ndarray]:
    every, counts = totals(keys, given)
    new, out = np.ones(len(every), bool), []
    for part in keys:
        at = np.searchsorted(every, part)
        out.append(counts[at].astype(np.uint64) | np.where(new[at] & (counts[at] > 0), _NEW, np.uint64(0)))
        new[at] = False
    return out


def _pair_values(keys: list[np.ndarray], given: list[np.ndarray]) -> list[np.ndarray]:
    every, counts = totals(keys, given)
    values = PairTrie(every[counts > 0], counts[counts > 0]).lookup(every)
    return [values[np.searchsorted(every, part)] for part in keys]


def _distinct(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rows:
        n = sum(int((unpacked(x.as_py(), np.uint64) >= _NEW).sum()) for x in batch.column("answer"))
        yield pa.RecordBatch.from_arrays([pa.array([n], pa.int64())], ["n"])


def _scores(size: float):
    """Scores the texts of one batch; size: what a word's count is divided by."""

    def mixed(pair: np.ndarray, context: np.ndarray, word: np.ndarray) -> np.ndarray:
        follows = np.minimum(pair / np.maximum(context, 1), 1).astype(np.float32)
        alone = (np.maximum(word, ADDED) / size).astype(np.float32)
        return np.stack([np.log10(w * follows + (1 - w) * alone) for w in WEIGHTS])

    def score(batch: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        row = batch.iloc[0]
        joined = lambda kind: np.concatenate([unpacked(x, np.uint64) for x in found[found["kind"] == kind].sort_values("part")["answer"]])
        codes, sizes = unpacked(row["codes"], np.uint32), unpacked(row["sizes"], np.uint32)
        which = np.unique(_pairs(unpacked_keys(row["words"])[codes]), return_inverse=True)[1]
        word = (joined("word") & ~_NEW).astype(np.float64)
        ends = np.searchsorted(unpacked_keys(row["words"]), _END)
        count = word[codes]
        before = np.concatenate([[word[ends]], count[:-1]])
        pair = restored(joined("pair").astype(np.uint16))[which]
        classes = np.minimum(np.log2(np.maximum(before, 1)) / 2, CLASSES - 1).astype(np.int64)
        docs = np.repeat(np.arange(len(sizes)), sizes)
        cells, n = docs * CLASSES + classes, len(sizes)
        sums = np.stack([np.bincount(cells, x, n * CLASSES).reshape(n, CLASSES) for x in mixed(pair, before, count + ADDED)], 2)
        learnt = np.repeat(~np.frombuffer(row["held"], bool), sizes)
        without = mixed(np.maximum(pair - 1, 0)[learnt], before[learnt] - 1, (count - 1 + ADDED)[learnt])
        tuning = np.stack([np.bincount(classes[learnt], x, CLASSES) for x in without], 1)
        return pd.DataFrame({
            "doc_id": pd.array(row["doc_ids"], "Int64") if None not in row["doc_ids"] else pd.Series(list(row["doc_ids"]), dtype=object),
            "held_out": np.frombuffer(row["held"], bool),
            "n_tokens": sizes.astype(np.int64),
            "n_known": np.bincount(docs, count > 0, n).astype(np.int64),
            "base": np.bincount(docs, np.log10(count + ADDED), n),
            "sums": list(sums.reshape(n, -1).astype(np.float32)),
            "tuning": [tuning.ravel(), *[None] * (n - 1)],
        })

    return score


def language_model_scores(docs: DataFrame, held_out: Column) -> DataFrame:
    """Scores each whole text with a model learnt from the rows that are not held out.

    Words are runs of characters other than white space, A-Z lower-cased; each text ends with one more token.
    Returns for each row of ``docs`` (columns doc_id, text) ``doc_id``, ``held_out``, ``n_tokens``,
    ``n_known`` (tokens seen in learning), ``train_tokens``, ``base_score`` (log10 probability by
    word counts alone, 0.1 added to each) and ``score`` (that of the model). A null text
    counts as empty, a null condition as not held out. If nothing is learnt, every word counts as new.
    Pairs are told apart by 36 bits of the first word's hash and 28 of the second's.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    batches = stored(_batches(docs), "tokens")
    tokens, n, count = (x or 0 for x in batches.agg(F.sum("tokens"), F.sum("learnt"), F.count("*")).first())
    words = stored(answers(batches.select("batch", F.col("words").alias("keys"), F.col("word_counts").alias("given")), tokens // 4, _word_counts), "word-counts")
    distinct = words.select("answer").mapInArrow(_distinct, "n long").agg(F.sum("n")).first()[0] or 0
    size = n + ADDED * (distinct + 1)
    # frequent first words have many pairs, so ranges of pairs follow their distribution
    texts = batches.select("batch", "words", "codes", "sizes", "held")
    pairs = answers(texts, tokens, _pair_values, quantiles(texts, count, _asked_pairs), _asked_pairs)
    found = words.withColumn("kind", F.lit("word")).union(pairs.withColumn("kind", F.lit("pair")))
    scored = (
        batches.drop("word_counts").groupBy("batch").cogroup(found.groupBy("batch"))
        .applyInPandas(_scores(size), "doc_id long, held_out boolean, n_tokens long, n_known long, base double, sums array<float>, tuning array<double>")
    )
    scored = stored(scored, "scores")
    tuning = scored.where("tuning IS NOT NULL").select(F.posexplode("tuning")).groupBy("pos").agg(F.sum("col")).collect()
    best = np.zeros((CLASSES, len(WEIGHTS)))
    for pos, value in tuning:
        best.flat[pos] = value
    picked = [k * len(WEIGHTS) + int(g) for k, g in enumerate(best.argmax(1))]
    return scored.select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(n).cast("long").alias("train_tokens"),
        (F.col("base") - F.col("n_tokens") * float(np.log10(size))).alias("base_score"),
        sum((F.col("sums")[k].cast("double") for k in picked), F.lit(0.0)).alias("score"),
    )
