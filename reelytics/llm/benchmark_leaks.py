"""Find benchmark passages inside documents, also when slightly edited.

The search follows the q-gram lemma: a passage of m characters that occurs with at
most k edits shares at least m - q + 1 - k * q of its q-grams with the place where
it occurs, and those lie on k + 1 neighbouring diagonals.  Shared q-grams are
therefore counted in overlapping diagonal bands; only bands that reach the bound are
aligned, by a banded edit distance.  No occurrence within the budget is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelytics.session import written

Q = 10
BASE = 0x9E3779B1
FILTER_SHIFT = 10
BLOCK_CHARS = 2_000_000
HITS_AT_ONCE = 2_000_000
BAG = 256  # characters are counted by their code modulo this
LEAK_TYPE = "array<struct<item_id:long,edits:int,start:int,length:int>>"


def normalised(text: str | None) -> str:
    """Lower case, with every run of white space as one space."""
    return " ".join((text or "").lower().split())


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def gram_hashes(codes: np.ndarray, q: int) -> np.ndarray:
    """A 32-bit polynomial hash of every run of ``q`` codes."""
    if len(codes) < q:
        return np.empty(0, np.uint32)
    power, width, bit = BASE, 1, codes
    out, done = None, 0
    while True:
        if q & width:
            part = bit[done:]
            out = part if out is None else out[:len(part)] * np.uint32(power) + part
            done += width
        if done == q:
            return out[:len(codes) - q + 1]
        bit = bit[:-width] * np.uint32(power) + bit[width:]
        power, width = power * power % 2**32, 2 * width


def banded_edits(passage: np.ndarray, text: np.ndarray, low: int, high: int, budget: int) -> int | None:
    """Fewest edits that turn ``passage`` into a part of ``text``, or None if over ``budget``.

    Only cells whose diagonal (place in text minus place in passage) lies from ``low``
    to ``high`` are filled.
    """
    width = high - low + 1
    steps = np.arange(width)
    padded = np.full(len(passage) + width + 1, -1, np.int64)
    a, b = max(0, low), min(len(text), low + len(padded))
    if b > a:
        padded[a - low:b - low] = text[a:b]
    row = np.zeros(width, np.int64)
    for i, code in enumerate(passage.astype(np.int64)):
        across = row + (padded[i:i + width] != code)
        down = np.append(row[1:], budget + 1) + 1
        row = np.minimum(across, down)
        row = np.minimum.accumulate(row - steps) + steps
        if row.min() > budget:
            return None
    return int(row.min())


class PassageIndex:
    """q-grams of a block of benchmark passages, ready for searching texts."""

    def __init__(self, passages: list[tuple[int, str]], edit_share: float):
        self.ids = [i for i, _ in passages]
        self.texts = [t for _, t in passages]
        self.codes = [code_points(t) for t in self.texts]
        lengths = np.array([len(c) for c in self.codes], np.int64)
        # the largest budget for which the lemma still demands a shared q-gram
        self.budget = np.maximum(0, np.minimum((lengths * edit_share).astype(np.int64), (lengths - Q) // Q))
        self.needed = np.maximum(1, lengths - Q + 1 - self.budget * Q)
        grams = [gram_hashes(c, Q) for c in self.codes]
        hashes = np.concatenate(grams) if grams else np.empty(0, np.uint32)
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.first, self.many = np.unique(hashes[order], return_index=True, return_counts=True)
        self.item = np.repeat(np.arange(len(grams)), [len(g) for g in grams])[order]
        self.place = np.concatenate([np.arange(len(g)) for g in grams] or [np.empty(0, np.int64)])[order]
        self.filter = np.zeros(2**32 >> FILTER_SHIFT, bool)
        self.filter[self.hashes >> FILTER_SHIFT] = True
        self.longest = int(lengths.max(initial=0))
        self.bags = [np.bincount(c % BAG, minlength=BAG).astype(np.int32) for c in self.codes]

    def band_counts(self, at: np.ndarray, first: np.ndarray, many: np.ndarray, shift: int,
                    span: int) -> tuple[np.ndarray, np.ndarray]:
        """Shared q-grams in each diagonal band, as keys item * ``span`` + band and their counts.

        The q-gram at text position ``at`` is number ``first`` and following of the index,
        ``many`` times.  A repetitive text shares each with many places, so hits are
        counted in bounded portions.
        """
        keys, counts = np.empty(0, np.int64), np.empty(0, np.int64)
        portion = np.cumsum(many) // HITS_AT_ONCE
        for part in np.split(np.arange(len(at)), np.flatnonzero(np.diff(portion)) + 1):
            n = many[part]
            hit = np.repeat(first[part] - np.concatenate(([0], np.cumsum(n)[:-1])), n) + np.arange(n.sum())
            item, diagonal = self.item[hit], np.repeat(at[part], n) - self.place[hit]
            own, own_counts = np.unique(item * span + diagonal // (self.budget[item] + 1) + shift, return_counts=True)
            if len(keys):
                own, merged = np.unique(np.concatenate([keys, own]), return_inverse=True)
                own_counts = np.bincount(merged, np.concatenate([counts, own_counts])).astype(np.int64)
            keys, counts = own, own_counts
        return keys, counts

    def missing(self, item: int, region: np.ndarray) -> int:
        """How many characters of a passage a region lacks: each takes an edit at least."""
        return int(np.maximum(self.bags[item] - np.bincount(region % BAG, minlength=BAG), 0).sum())

    def search(self, text: str | None) -> list[tuple[int, int, int, int]]:
        """(item_id, edits, start, length) of the best occurrence of each passage found."""
        text = normalised(text)
        codes = code_points(text)
        grams = gram_hashes(codes, Q)
        at = np.flatnonzero(self.filter[grams >> FILTER_SHIFT])
        known = np.minimum(np.searchsorted(self.hashes, grams[at]), max(0, len(self.hashes) - 1))
        same = self.hashes[known] == grams[at]
        at, first, many = at[same], self.first[known[same]], self.many[known[same]]
        if not len(at):
            return []
        shift = self.longest
        span = len(codes) + 2 * shift + 2
        keys, counts = self.band_counts(at, first, many, shift, span)
        following = np.searchsorted(keys, keys + 1)
        beside = np.where(keys[np.minimum(following, len(keys) - 1)] == keys + 1,
                          counts[np.minimum(following, len(keys) - 1)], 0)
        best: dict[int, tuple[int, int]] = {}
        # a band and the next one cover every k + 1 neighbouring diagonals; one alone
        # at the lower end is covered with its own hits
        for key in keys[counts + beside >= self.needed[keys // span]]:
            i, band = divmod(int(key), span)
            k = int(self.budget[i])
            low, high = (band - shift) * (k + 1) - k, (band - shift + 2) * (k + 1) - 1 + k
            start = max(0, low)
            found = text.find(self.texts[i], start, high + len(self.texts[i]) + 1)
            if found < 0 and self.missing(i, codes[start:max(start, high + len(self.codes[i]) + 2)]) > k:
                continue
            edits = 0 if found >= 0 else banded_edits(self.codes[i], codes, low, high, k)
            if edits is not None and (i not in best or edits < best[i][0]):
                best[i] = (edits, found if found >= 0 else start)
        return [(self.ids[i], edits, start, len(self.texts[i])) for i, (edits, start) in sorted(best.items())]


def passage_blocks(benchmark: DataFrame, id_col: str, text_col: str) -> Iterator[list[tuple[int, str]]]:
    """The benchmark in blocks of at most ``BLOCK_CHARS`` characters (or one passage)."""
    block, size = [], 0
    rows = benchmark.filter(f"{id_col} is not null and {text_col} is not null").select(id_col, text_col).distinct()
    for item, text in rows.toLocalIterator():
        text = normalised(text)
        if len(text) < Q:
            continue
        if block and size + len(text) > BLOCK_CHARS:
            yield block
            block, size = [], 0
        block.append((item, text))
        size += len(text)
    if block:
        yield block


def leak_column(text: Column, block: list[tuple[int, str]], edit_share: float) -> Column:
    """The passages of one block found in ``text``: an array of (item_id, edits, start, length).

    ``start`` counts characters of the normalised text; for an edited passage it is
    where its diagonal band begins.
    """
    index: list[PassageIndex] = []  # built once per task

    @F.pandas_udf(LEAK_TYPE)
    def leaks(texts: pd.Series) -> pd.Series:
        if not index:
            index.append(PassageIndex(block, edit_share))
        return pd.Series([index[0].search(t) for t in texts])

    return leaks(text)


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    edit_share: float = 0.08) -> DataFrame:
    """One row (id, item_id, edits, start, length) per benchmark passage found in a document.

    A passage counts as found when at most ``edit_share`` of its characters are
    edited (fewer for passages under about 50 characters).  Letter case and the kind
    of white space are ignored.  Null and empty texts hold no passage; passages under
    ``Q`` characters are left out, since they say nothing; repeated rows each give
    their rows; an empty benchmark or table of documents gives an empty table.

    The benchmark is searched for block by block, and what a block finds is stored before
    the next one is loaded, so the driver never holds more than one block.
    """

    def leaks(block: list[tuple[int, str]]) -> DataFrame:
        leak = F.explode(leak_column(F.col(text_col), block, edit_share)).alias("leak")
        return docs.select(F.col(id_col).alias("doc_id"), leak).select(F.col("doc_id").alias(id_col), "leak.*")

    found = [written(leaks(block), "leaks") for block in passage_blocks(benchmark, "item_id", "text")]
    if not found:
        return docs.limit(0).select(F.col(id_col), *[F.lit(0).cast(t).alias(n) for n, t in (
            ("item_id", "long"), ("edits", "int"), ("start", "int"), ("length", "int"))])
    return reduce(DataFrame.unionByName, found)


def drop_leaking(docs: DataFrame, benchmark: DataFrame, text_col: str = "text",
                 edit_share: float = 0.08) -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage.

    The digests of their texts are stored for each block of the benchmark.  Rows without a
    text stay; an empty benchmark leaves all.
    """
    digest = F.sha2(F.col(text_col), 256)
    leaking = [written(docs.filter(F.size(leak_column(F.col(text_col), block, edit_share)) > 0)
                       .select(digest.alias("leaking_digest")).distinct(), "leaking-texts")
               for block in passage_blocks(benchmark, "item_id", "text")]
    if not leaking:
        return docs
    found = reduce(DataFrame.unionByName, leaking)
    return docs.join(found, digest == found["leaking_digest"], "left_anti")
