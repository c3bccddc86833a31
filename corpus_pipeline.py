"""From raw documents to a training mix, in five stages.

Each stage takes the documents that the one before has kept, and writes its own:
bad texts go, one of each group of near copies stays, documents with benchmark texts go,
secrets are blanked, and the sources are mixed to their weights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from prizeflow.llm.decontamination import benchmark_overlaps
from prizeflow.llm.mixing import measured, mix_sources
from prizeflow.llm.near_duplicates import near_duplicates
from prizeflow.llm.quality import learn_quality, quality_scores
from prizeflow.llm.secret_scan import redacted
from prizeflow.llm.stored import stored
from prizeflow.sources.tables import read_table


def good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = learn_quality(docs, read_table(spark, sf_dir, "labels"), F.lit(True))
    return quality_scores(docs, model).where("predicted = 1").select(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest doc_id of each group of near copies; repeated rows once."""
    found = stored(near_duplicates(docs), "groups")
    named = docs.where("doc_id IS NOT NULL").join(found.where("NOT kept").select("doc_id"), "doc_id", "left_anti")
    # rows are numbered where the join has put them, so that their texts are shuffled once
    turn = F.row_number().over(Window.partitionBy("doc_id").orderBy(F.xxhash64("text")))
    return named.withColumn("turn", turn).where("turn = 1").drop("turn").unionByName(docs.where("doc_id IS NULL"))


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold less than half of any benchmark text."""
    leaks = stored(benchmark_overlaps(docs, read_table(spark, sf_dir, "benchmark")).select("doc_id").distinct(), "leaks")
    return docs.join(leaks, "doc_id", "left_anti")


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with marks in the place of secrets."""
    rows = redacted(docs.withColumn("was", F.col("n_chars") - F.char_length("text")))
    return rows.withColumn("n_chars", F.coalesce(F.char_length("text") + F.col("was"), F.col("n_chars")).cast("long")).select(*docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents of the mix with the words that it takes from each, counted again for each epoch."""
    return mix_sources(measured(docs)).where("taken > 0 OR size = 0")


STAGES = [
    ("quality", good_texts),
    ("near duplicates", one_of_each),
    ("benchmark texts", without_benchmarks),
    ("secrets", without_secrets),
    ("mix", mixed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of ``sf_dir``; each result is written before the next reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
