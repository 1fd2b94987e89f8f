"""From raw documents to training sequences, in five stages.

Each stage takes (spark, docs, folder) and returns a DataFrame; ``run`` writes every
stage's result to the shared work folder before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelytics.llm.benchmark_leaks import drop_leaking
from reelytics.llm.packing import pack
from reelytics.llm.scratch import table
from reelytics.llm.simhash import drop_near_duplicates
from reelytics.llm.surrogates import surrogate_column, surrogate_key
from reelytics.llm.toxicity import trained_score
from reelytics.session import written


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with a toxicity score under 0.5."""
    return docs.filter(trained_score(docs, table(spark, folder, "labels")) < 0.5)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every group of near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def drop_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    return drop_leaking(docs, table(spark, folder, "benchmark"))


def replace_private(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with surrogates for personal data and secrets."""
    text = surrogate_column(F.col("text"), surrogate_key())["text"]
    changed = docs.withColumn("text", text)
    return changed.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else changed


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of documents, placed in training sequences of 2048 tokens."""
    return pack(docs, window=2048)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_copies),
    ("benchmark_leaks", drop_benchmark),
    ("surrogates", replace_private),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), f"pipeline-{name}")
    return docs
