"""A text-quality classifier learnt from good examples and unlabelled text.

Bad text is not labelled: the corpus itself, a known share of which is good, takes the place of
negative examples. The risk of calling corpus text good, less the part that good text accounts for,
estimates the risk on bad text. It can't be negative, so a step that brings it below zero
is taken back instead of followed, which keeps the model from learning single texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .words import hashed_words, text_buffer

SAMPLE_ROWS = 10_000  # of good examples, and as many of the corpus, to fit the model on
STEPS, RATE, DECAY = 1000, 0.03, 2e-3


def _byte_kinds() -> np.ndarray:
    """Kinds of characters: each mark that is rare in prose has one of its own."""
    kinds = np.full(256, 1, np.int64)
    kinds[128:] = 2
    for kind, some in enumerate(["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " ", "\t\n\v\f\r", ".,;:?'\"()-", "!", "#$", "%&", "*", "|", "<>{}[]\\=_/@+"], 3):
        kinds[list(some.encode())] = kind
    return kinds


_KINDS = _byte_kinds()
KINDS = int(_KINDS.max()) + 1
FEATURES = KINDS * KINDS + KINDS + 5


def text_features(texts: pa.Array) -> np.ndarray:
    """For each whole text: shares of character kinds and of pairs of them, repetition, and size."""
    data, starts = text_buffer(texts)
    kinds = _KINDS[data]
    words, at = hashed_words(texts)
    out = np.zeros((len(starts) - 1, FEATURES), np.float32)
    for k, (a, b) in enumerate(zip(starts, starts[1:])):
        if a == b:
            continue
        one, own = kinds[a:b], words[at[k] : at[k + 1]]
        pairs = np.bincount(one[:-1] * KINDS + one[1:], minlength=KINDS * KINDS)
        n = max(len(own), 1)
        out[k, : KINDS * KINDS] = np.sqrt(pairs / (b - a))
        out[k, KINDS * KINDS : -5] = np.sqrt(np.bincount(one, minlength=KINDS) / (b - a))
        out[k, -5:] = [np.log1p(b - a) / 10, np.log1p(n) / 10, len(np.unique(own)) / n, (own[1:] == own[:-1]).sum() / n, min((b - a) / n, 50) / 10]
    return out


@dataclass
class QualityModel:
    """A linear model of the features; scores are probabilities of good text."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, features: np.ndarray) -> np.ndarray:
        margin = ((features - self.mean) / self.scale) @ self.weights + self.bias
        return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def fit(good: np.ndarray, corpus: np.ndarray, prior: float) -> QualityModel:
    """Minimises the non-negative risk of a logistic model; ``prior``: share of good text in the corpus."""
    prior = float(np.clip(prior, 0.01, 0.99))
    start = float(np.log(prior / (1 - prior)))
    if not len(good) or not len(corpus):
        return QualityModel(np.zeros(FEATURES), np.ones(FEATURES), np.zeros(FEATURES), start)
    mean, scale = corpus.mean(0), corpus.std(0) + 2e-2
    good, corpus = (good - mean) / scale, (corpus - mean) / scale
    x = np.zeros(FEATURES + 1)
    x[-1] = start
    first, second = np.zeros_like(x), np.zeros_like(x)
    chance = lambda rows: 1 / (1 + np.exp(-np.clip(rows @ x[:-1] + x[-1], -30, 30)))
    slope = lambda rows, weight: np.append(weight @ rows, weight.sum()) / len(rows)
    for step in range(1, STEPS + 1):
        p, u = chance(good), chance(corpus)
        if step <= STEPS // 2:  # the logistic loss leads there, the bounded one ignores outliers
            of_bad = -np.log1p(-u + 1e-9).mean() + prior * np.log1p(-p + 1e-9).mean()
            bad, missed = slope(corpus, u) - prior * slope(good, p), slope(good, 1 - p)
        else:
            of_bad = u.mean() - prior * p.mean()
            bad, missed = slope(corpus, u * (1 - u)) - prior * slope(good, p * (1 - p)), slope(good, p * (1 - p))
        change = -bad if of_bad < 0 else bad - prior * missed
        change[:-1] += DECAY * x[:-1]
        first, second = 0.9 * first + 0.1 * change, 0.999 * second + 0.001 * change**2
        x -= RATE * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return QualityModel(mean, scale, x[:-1], float(x[-1]))


def learn_quality(docs: DataFrame, labels: DataFrame, trusted: Column) -> QualityModel:
    """Fits a model on ``docs`` (doc_id, text) and the ``labels`` (doc_id, quality) that ``trusted`` picks.

    Only labels of 1 serve as examples; the share of 1 among the trusted labels
    estimates the class prior. The fit uses SAMPLE_ROWS examples and as many rows of
    the corpus at most, picked by hash. Without examples every text gets the prior.
    """
    some = labels.where(trusted & F.col("quality").isNotNull() & F.col("doc_id").isNotNull())
    prior = some.agg(F.avg(F.col("quality").cast("double"))).first()[0]
    ids = lambda rows, good: rows.select(F.col("doc_id")).orderBy(F.xxhash64("doc_id")).limit(SAMPLE_ROWS).select("doc_id", F.lit(good).alias("good"))
    picked = ids(some.where("quality = 1"), True).union(ids(docs.where("doc_id IS NOT NULL"), False))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = text_features(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("good"), pa.array([r.tobytes() for r in rows], pa.binary())], ["good", "features"])

    rows = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("good", "text").mapInArrow(features, "good boolean, features binary").toPandas()
    table = np.frombuffer(b"".join(rows["features"]), np.float32).reshape(-1, FEATURES)
    good = rows["good"].to_numpy(bool)
    return fit(table[good], table[~good], 0.5 if prior is None else prior)


def quality_scores(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Adds ``score`` (0 to 1, higher: better) and ``predicted`` (1 from 0.5 on, else 0) to each row.

    A null text counts as empty. Columns of these names are replaced.
    """
    docs = docs.drop("score", "predicted")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = model.score(text_features(batch.column("text")))
            added = [pa.array(found, pa.float64()), pa.array(found >= 0.5).cast(pa.int32())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], [*batch.schema.names, "score", "predicted"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields)
    return docs.mapInArrow(score, f"{fields}, score double, predicted int")
