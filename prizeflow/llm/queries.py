"""The corpus operators applied to whole tables of a data root."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .collocations import collocations
from .decontamination import benchmark_overlaps
from .language_model import language_model_scores
from .mixing import measured, mix_sources
from .near_duplicates import near_duplicates
from .quality import learn_quality, quality_scores
from .repeated_passages import repeated_passages
from .secret_scan import KINDS, find_secrets
from .stored import stored
from .vector_neighbours import vector_neighbours
from .whitening import identity_error, learn_whitening, whitened

QUERY_STEP = 20  # every so many vector ids are a query
TOKEN_BUDGET = 512


def _fold(folds: int) -> Column:
    """A number below ``folds`` that depends on the document's id alone."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def embedding_neighbours(spark: SparkSession, data_root: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth one, by inner product."""
    return vector_neighbours(read_table(spark, data_root, "embeddings"), F.col("vec_id") % QUERY_STEP == 0, 20)


def document_secrets(spark: SparkSession, data_root: str) -> DataFrame:
    """How many secrets of each kind a document has, and where.

    ``spans`` lists kind:start:end for all of them, ``base_sha256`` is a digest of this
    list without those found by entropy alone, which shows whether anything changed.
    """
    rows = find_secrets(read_table(spark, data_root, "documents").select("doc_id", "text"))
    names = F.array(*map(F.lit, KINDS))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == KINDS.index(kind))).cast("long")
    return rows.select(
        "doc_id", *(count(kind).alias(f"n_{kind}") for kind in KINDS[:3]),
        F.sha2(listed(F.filter("secrets", lambda s: s["kind"] != KINDS.index("random"))), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"), count("random").alias("n_random"),
    )


def text_probabilities(spark: SparkSession, data_root: str) -> DataFrame:
    """Every text's probability under a model learnt from nine tenths of the documents."""
    return language_model_scores(read_table(spark, data_root, "documents"), _fold(10) == 0)


def near_copies(spark: SparkSession, data_root: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    return near_duplicates(read_table(spark, data_root, "documents"), shingle=3, percent=85)


def text_quality(spark: SparkSession, data_root: str) -> DataFrame:
    """Every text's quality; a third of the labels is held out of the learning."""
    docs, held_out = read_table(spark, data_root, "documents").select("doc_id", "text"), _fold(3) == 1
    model = learn_quality(docs, read_table(spark, data_root, "labels"), ~held_out)
    scores = quality_scores(docs, model)
    return scores.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", "predicted")


def source_mix(spark: SparkSession, data_root: str) -> DataFrame:
    """Words that a mix of one and a half times the corpus takes from each document."""
    docs = read_table(spark, data_root, "documents").select("doc_id", "source", "text")
    return mix_sources(measured(docs).drop("text")).select("doc_id", "source", "size", "source_size", "target", "taken")


def benchmark_leaks(spark: SparkSession, data_root: str) -> DataFrame:
    """Documents that hold half of a benchmark text or more, with that text's id."""
    return benchmark_overlaps(read_table(spark, data_root, "documents"), read_table(spark, data_root, "benchmark"))


def repeated_text(spark: SparkSession, data_root: str) -> DataFrame:
    """Passages that stand in the documents more than once."""
    return repeated_passages(read_table(spark, data_root, "documents"))


def whitened_embeddings(spark: SparkSession, data_root: str) -> DataFrame:
    """The first eight uncorrelated components of every embedding, a row for each."""
    rows = read_table(spark, data_root, "embeddings").select("vec_id", "embedding")
    model = learn_whitening(rows, "embedding", 8)
    if not model:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    found = stored(whitened(rows, "embedding", model).drop("embedding"), "whitened")
    return found.select("vec_id", "deviation", F.posexplode("whitened").alias("pos", "whitened")).select(
        "vec_id", (F.col("pos") + 1).alias("component"), F.lit(model.count).cast("long").alias("n"), "deviation", "whitened",
        F.get(F.array(*(F.lit(float(x)) for x in model.explained)), F.col("pos")).alias("explained"), F.lit(identity_error(found)).alias("identity_error"),
    )


def telling_phrases(spark: SparkSession, data_root: str) -> DataFrame:
    """Each language's 2,000 strongest collocations of two to five words."""
    return collocations(read_table(spark, data_root, "documents"), least=100, most=2000)
