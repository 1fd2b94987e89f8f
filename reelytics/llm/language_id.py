"""Language identification by the nearest of several centroids per language.

A text is a TF-IDF vector of hashed character trigrams, scaled to length one.  Each
language has a few centroids, clustered from a bounded sample of its texts.  A text
gets the language of the centroid with the largest cosine, and is marked as rejected
when it is farther from it than nearly all the texts the centroid was made from.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
BINS = 4096
LETTERS = np.array([ord(chr(c).lower()[0]) if chr(c).isalpha() else 32 for c in range(0x3000)], np.uint32)


def trigrams(text: str | None) -> np.ndarray | None:
    """How often each hashed trigram of letters and word breaks occurs; None without a letter."""
    codes = np.frombuffer(f" {text or ''} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    low = np.minimum(codes, len(LETTERS) - 1)
    codes = np.where(codes < len(LETTERS), LETTERS[low], codes)
    high = np.flatnonzero(codes >= len(LETTERS))
    if len(high):
        found, at = np.unique(codes[high], return_inverse=True)
        codes[high] = np.where([chr(c).isalpha() for c in found.tolist()], found, 32)[at]
    if (codes == 32).all():
        return None
    codes = codes[np.append(True, (codes[1:] != 32) | (codes[:-1] != 32))]
    mixed = (codes[:-2] * np.uint32(0x9E3779B1) + codes[1:-1]) * np.uint32(0x85EBCA6B) + codes[2:]
    return np.bincount((mixed * np.uint32(0xC2B2AE35)) >> 20, minlength=BINS)


def unit(counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    vector = (np.log1p(counts) * rarity).astype(np.float32)
    return vector / max(float(np.linalg.norm(vector)), 1e-9)


def trigram_rarity(docs: DataFrame) -> np.ndarray:
    """Inverse document frequency of each trigram bin over every row of ``docs`` (text)."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        holders, rows = np.zeros(BINS, np.int64), 0
        for batch in batches:
            for counts in filter(lambda c: c is not None, map(trigrams, batch["text"])):
                holders += counts > 0
                rows += 1
        yield pd.DataFrame({"bin": [-1, *range(BINS)], "n": [rows, *holders]})

    sums = docs.select("text").mapInPandas(count, "bin int, n long").groupBy("bin").agg(F.sum("n").alias("n"))
    n = dict(sums.toPandas().itertuples(index=False))
    return np.log((1 + n.get(-1, 0)) / (1 + np.array([n.get(b, 0) for b in range(BINS)]))) + 1e-3


def cluster(vectors: np.ndarray, centroids: int, rounds: int = 8) -> tuple[np.ndarray, np.ndarray]:
    """Spherical k-means from far-apart starts: centroids, and each one's rejection cosine."""
    centres = vectors[:1]
    while len(centres) < min(centroids, len(vectors)):
        centres = np.vstack([centres, vectors[np.argmin((vectors @ centres.T).max(1))]])
    for _ in range(rounds):
        nearest = np.argmax(vectors @ centres.T, axis=1)
        sums = np.array([vectors[nearest == k].sum(0) if (nearest == k).any() else centres[k]
                         for k in range(len(centres))])
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    cosines = vectors @ centres.T
    nearest = np.argmax(cosines, axis=1)
    limits = np.array([np.quantile(cosines[nearest == k, k], 0.01) if (nearest == k).any() else 0.0
                       for k in range(len(centres))])
    return centres, 0.5 * limits


def learn_centroids(labelled: DataFrame, rarity: np.ndarray, centroids: int = 4,
                    sample_rows: int = 2000) -> list[tuple[str, np.ndarray, float]]:
    """(language, centroid, rejection cosine) from about ``sample_rows`` texts per language.

    The texts are chosen by a hash of the text, and copies count once; a language with
    fewer gives them all.
    """
    texts = F.approx_count_distinct(F.xxhash64("text")).alias("n")
    sizes = {r["lang"]: max(1, r["n"]) for r in labelled.groupBy("lang").agg(texts).collect()}  # a row per language
    if not sizes:
        return []
    chance = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, sample_rows / n))])
    pick = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < 1_000_000 * chance[F.col("lang")]

    @F.pandas_udf("binary")
    def vectorised(texts: pd.Series) -> pd.Series:
        counts = [trigrams(t) for t in texts]
        return pd.Series([None if c is None else unit(c, rarity).tobytes() for c in counts])

    def centres(rows: pd.DataFrame) -> pd.DataFrame:
        vectors = np.array([np.frombuffer(v, np.float32) for v in sorted(rows["vector"])])
        made, limits = cluster(vectors, centroids)
        return pd.DataFrame({"lang": rows["lang"].iat[0], "centre": [c.astype(np.float32).tobytes() for c in made],
                             "limit": limits})

    chosen = labelled.filter(pick).select("lang", "text", F.xxhash64("text").alias("copy")).dropDuplicates(["lang", "copy"])
    sample = (chosen.select("lang", vectorised("text").alias("vector"))
              .filter("vector is not null"))
    rows = sample.groupBy("lang").applyInPandas(centres, "lang string, centre binary, limit double").collect()
    return sorted(((r.lang, np.frombuffer(r.centre, np.float32), r.limit) for r in rows), key=lambda r: (r[0], r[2]))


def language_column(text: Column, rarity: np.ndarray, model: list[tuple[str, np.ndarray, float]]) -> Column:
    """Struct (lang, score, rejected); lang is ``und`` for texts without a letter."""
    names = [lang for lang, _, _ in model]
    centres = np.array([c for _, c, _ in model], np.float32).reshape(len(model), BINS)
    limits = [limit for _, _, limit in model]

    def nearest(text: str | None) -> tuple[str, float, bool]:
        counts = trigrams(text)
        if counts is None or not names:
            return UNKNOWN, 0.0, True
        cosines = centres @ unit(counts, rarity)
        best = int(np.argmax(cosines))
        return names[best], float(min(1.0, max(0.0, cosines[best]))), bool(cosines[best] < limits[best])

    @F.pandas_udf("lang string, score double, rejected boolean")
    def language(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([nearest(t) for t in texts], columns=["lang", "score", "rejected"])

    return language(text)


def held_out(id_column: Column) -> Column:
    """Documents never learned from: crc32 of the id as text, mod 3, is 1."""
    return F.coalesce(F.crc32(id_column.cast("string")) % 3 == 1, F.lit(False))


def predicted_languages(docs: DataFrame, centroids: int = 4, sample_rows: int = 2000) -> DataFrame:
    """Per row of ``docs``: doc_id, held_out, lang_pred, score (cosine) and rejected.

    Learned from the text and lang of rows not held out; null languages are left out.
    Null texts and texts without a letter are ``und``, as is everything when no row has
    a language.  Repeated rows each give a row, and an empty table gives an empty table.
    """
    known = docs.select("doc_id", "text", "lang").filter("lang is not null").filter(~held_out(F.col("doc_id")))
    rarity = trigram_rarity(known)
    model = learn_centroids(known.select("text", "lang"), rarity, centroids, sample_rows)
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                        language_column(F.col("text"), rarity, model).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.rejected"))
