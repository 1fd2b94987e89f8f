"""One function ``(spark, folder) -> DataFrame`` per operator, over its whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelytics.llm import benchmark_leaks as leaks
from reelytics.llm import (content_region, hilbert_shards, language_id, neighbours, packing, quality_cascade,
                           simhash, surrogates, toxicity, web_archive, whitening)
from reelytics.llm import collocations as phrases
from reelytics.llm.scratch import table


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and the smallest document it is linked to."""
    groups = simhash.near_duplicate_groups(table(spark, folder, "documents"), shingle_words=4, max_distance=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                         "component_id")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity score, learned from the labels of documents not held out."""
    return toxicity.toxicity_scores(table(spark, folder, "documents"), table(spark, folder, "labels"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark passage found in a document, with its number of edits."""
    return leaks.benchmark_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in training sequences of at most 2048 tokens."""
    return packing.pack(table(spark, folder, "documents"), window=2048)


def private_surrogates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text with surrogates for personal data and secrets."""
    return surrogates.with_surrogates(table(spark, folder, "documents"), surrogates.surrogate_key())


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, learned from the documents not held out."""
    return language_id.predicted_languages(table(spark, folder, "documents"))


def curve_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of equal row counts along a Hilbert curve."""
    placed = hilbert_shards.shard_rows(table(spark, folder, "documents"), shards=16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page, written to web archives and read back through the capture index."""
    return web_archive.archived_pages(spark, table(spark, folder, "pages")).drop("html")


def extracted_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return content_region.extracted_pages(table(spark, folder, "pages"))


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's counts and the verdict of the quality rules."""
    return quality_cascade.judged(table(spark, folder, "documents"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest other embeddings of every hundredth one."""
    vectors = table(spark, folder, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.filter("vec_id % 100 = 0"), k=10)


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest phrases of two to five words per language."""
    return phrases.collocations(table(spark, folder, "documents"), longest=5, min_uses=100, top=2000)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding along the four widest components, in standard deviations."""
    rows = whitening.whitened_embeddings(table(spark, folder, "embeddings"), components=4, scale=256)
    return rows.withColumn("deviation", F.col("deviation").try_cast("long"))
