"""Pack documents into training sequences so that related documents share a window.

A document's token ids, closed by an end id, are cut into full windows and a rest.
Full windows are sequences of their own.  The rests are dealt to shards of similar
content, each with a BM25 inverted index.  The longest unused rest is the seed of a
sequence; the ranking of its unused neighbours is walked down, adding each that fits,
and what space remains is filled with the largest unused rests that fit, so that little
padding is left.
"""

from __future__ import annotations

import base64
import json
import os
import re
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelytics.session import written

# How the byte-level vocabulary splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_ID = 1
SHARD_ROWS = 2000
K1, B = 1.2, 0.75
MOST_WORDS = 800_000
SPACES = [c for c in map(chr, range(0x3001)) if c.isspace()]
PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "terms binary, uses binary")
PACKED = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long")


class TokenBytes:
    """Token ids of a text as little-endian 32-bit bytes, remembered word by word.

    The vocabulary never joins a character with a space that follows it.  A word
    between single spaces, with the space before it, has therefore the same ids in
    every text.  New words are encoded together; each starts at an id with a space.
    Special tokens that a text spells out get their own ids.
    """

    def __init__(self, vocabulary: str):
        import tiktoken

        with open(f"{vocabulary}.json", encoding="utf-8") as described:
            special = {t["content"]: t["id"] for t in json.load(described)["added_tokens"]}
        self.special = {token: array("I", [number]).tobytes() for token, number in special.items()}
        self.specials = re.compile("(" + "|".join(map(re.escape, sorted(special, key=len, reverse=True))) + ")")
        with open(f"{vocabulary}.tiktoken", "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.spaced = np.zeros(max(ranks.values()) + 1, bool)
        self.spaced[[rank for token, rank in ranks.items() if token[:1] == b" "]] = True
        self.known: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        return array("I", self.encoding.encode_ordinary(text)).tobytes()

    def learn(self, words: list[str]) -> None:
        if len(self.known) > MOST_WORDS:
            self.known.clear()
        data = self.encode(" " + " ".join(words))
        starts = 4 * np.flatnonzero(self.spaced[np.frombuffer(data, np.uint32)])
        for word, a, b in zip(words, starts.tolist(), [*starts[1:].tolist(), len(data)]):
            self.known[word] = data[a:b]

    def of(self, text: str) -> bytes:
        if self.special and self.specials.search(text):
            parts = self.specials.split(text)  # texts and special tokens in turn
            return b"".join(self.special[p] if i % 2 else self.of_plain(p) for i, p in enumerate(parts) if p)
        return self.of_plain(text)

    def of_plain(self, text: str) -> bytes:
        if " " not in text or any(c + " " in text for c in SPACES):
            return self.encode(text)
        first, *words, last = text.split(" ")
        if new := set(words).difference(self.known):
            if len(self.known) > MOST_WORDS:
                new = set(words)
            self.learn(list(new))
        return b"".join([self.encode(first), *map(self.known.__getitem__, words), self.encode(" " + last)])


def cut_documents(docs: DataFrame, vocabulary: str, window: int) -> DataFrame:
    """The full windows and the rest of every document, with checksums and term counts."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens = TokenBytes(vocabulary)
        end = np.array([END_ID], "<u4").tobytes()
        for batch in batches:
            out = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                data = tokens.of(text or "") + end
                total = len(data) // 4
                for start in range(0, total, window):
                    part = data[4 * start:4 * (start + window)]
                    terms = uses = b""
                    if len(part) < 4 * window:
                        ids, counts = np.unique(np.frombuffer(data, "<u4"), return_counts=True)
                        terms, uses = ids.astype("<u2").tobytes(), counts.astype("<u4").tobytes()
                    out.append((doc_id, start, len(part) // 4, zlib.crc32(part), total, terms, uses))
            frame = pd.DataFrame(out, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens",
                                               "terms", "uses"])
            frame["doc_id"] = frame["doc_id"].astype("Int64")
            yield frame

    return docs.mapInPandas(cut, PIECES)


def term_rarity(pieces: DataFrame) -> tuple[np.ndarray, float]:
    """BM25 inverse document frequency of each id over all rests, and their mean size."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        holders, rows, total = np.zeros(1 << 16, np.int64), 0, 0
        for batch in batches:
            rows += len(batch)
            total += int(batch["doc_tokens"].sum())
            holders += np.bincount(np.frombuffer(b"".join(batch["terms"]), "<u2"), minlength=1 << 16)
        seen = np.flatnonzero(holders)
        yield pd.DataFrame({"term": [-2, -1, *seen], "n": [rows, total, *holders[seen]]})

    sums = (pieces.filter("length(terms) > 0").select("doc_tokens", "terms").mapInPandas(count, "term long, n long")
            .groupBy("term").agg(F.sum("n").alias("n")).toPandas())
    found = dict(zip(sums["term"], sums["n"]))
    rows, total = found.pop(-2, 0), found.pop(-1, 0)
    holders = np.zeros(1 << 16)
    holders[list(found)] = list(found.values())
    return np.log1p((rows - holders + 0.5) / (holders + 0.5)).astype(np.float32), total / max(1, rows)


class Shard:
    """An inverted index over the rests of one shard.

    Rests are numbered by rising length, and so are a term's postings.  Seeds are taken
    from the longest down, so the rests that still fit beside them are a beginning of every
    posting list that only grows: ``ends`` marks it, and no seed looks at longer rests.
    """

    def __init__(self, rows: pd.DataFrame, rarity: np.ndarray, mean_tokens: float):
        self.rows = np.argsort(rows["length"].to_numpy(), kind="stable")
        rows = rows.iloc[self.rows]
        self.length = rows["length"].to_numpy(np.int64)
        self.terms = [np.frombuffer(t, "<u2") for t in rows["terms"]]
        uses = np.frombuffer(b"".join(rows["uses"]), "<u4").astype(np.float32)
        holder = np.repeat(np.arange(len(rows), dtype=np.int32), [len(t) for t in self.terms])
        flat = np.concatenate(self.terms) if self.terms else np.empty(0, np.uint16)
        size = K1 * (1 - B + B * rows["doc_tokens"].to_numpy(np.float32) / mean_tokens)
        weight = rarity[flat] * uses * (K1 + 1) / (uses + size[holder])
        order = np.argsort(flat, kind="stable")
        self.holder, self.weight = holder[order], weight[order]
        self.starts = np.concatenate(([0], np.cumsum(np.bincount(flat, minlength=1 << 16))))[:-1]
        self.ends = self.starts.copy()
        self.within = 0  # rests whose postings ``ends`` takes in
        self.unused = np.ones(len(rows), bool)

    def neighbours(self, seed: int, space: int) -> np.ndarray:
        """Unused rests of at most ``space`` ids, by falling BM25 score for all terms of the seed."""
        while self.within < len(self.length) and self.length[self.within] <= space:
            self.ends[self.terms[self.within]] += 1
            self.within += 1
        own = self.terms[seed]
        spans = [slice(a, b) for a, b in zip(self.starts[own].tolist(), self.ends[own].tolist()) if a < b]
        if not spans:
            return np.empty(0, np.int64)
        near = np.concatenate([self.holder[s] for s in spans])
        scores = np.bincount(near, np.concatenate([self.weight[s] for s in spans]), self.within)
        best = np.flatnonzero(self.unused[:self.within] & (scores > 0))
        return best[np.argsort(-scores[best], kind="stable")]

    def fill(self, window: int) -> Iterator[np.ndarray]:
        """Sequences, as row numbers, until every rest is used."""
        waiting = np.arange(len(self.length))
        for seed in waiting[::-1].tolist():
            if not self.unused[seed]:
                continue
            members, space = [seed], window - int(self.length[seed])
            self.unused[seed] = False
            for other in self.neighbours(seed, space).tolist() if space else ():
                if self.length[other] <= space:
                    self.unused[other] = False
                    members.append(other)
                    space -= int(self.length[other])
                    if not space:
                        break
            while space:
                waiting = waiting[self.unused[waiting]]
                fits = int(np.searchsorted(self.length[waiting], space, "right"))
                if not fits:
                    break
                other = int(waiting[fits - 1])
                self.unused[other] = False
                members.append(other)
                space -= int(self.length[other])
            yield self.rows[members]


def pack(docs: DataFrame, tokenizer_dir: str | None = None, window: int = 2048, id_col: str = "doc_id",
         text_col: str = "text") -> DataFrame:
    """One row per piece: doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset.

    Token ids are those of the vocabulary ``byte_bpe_50k`` in ``tokenizer_dir`` (default:
    the environment's TOKENIZER_DIR).  Every id of every row lies in exactly one piece.
    Null and empty texts are one end id; repeated rows are packed each; other columns
    are not read; an empty table gives an empty table.  A sequence shorter than the
    window is padded by its reader.
    """
    vocabulary = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k")
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    pieces = written(cut_documents(rows, vocabulary, window), "token-pieces")
    rarity, mean_tokens = term_rarity(pieces)

    def topic(terms: pd.Series) -> pd.Series:
        """The two rarest of a rest's common terms: similar texts tend to share them."""
        common = np.where(rarity < np.quantile(rarity[rarity > 0], 0.05) if (rarity > 0).any() else 0, rarity, 0)
        keys = []
        for data in terms:
            ids = np.frombuffer(data, "<u2")
            top = ids[np.argsort(-common[ids], kind="stable")[:2]].tolist() if len(ids) else []
            keys.append(sum(t << 16 * i for i, t in enumerate(top)))
        return pd.Series(keys, dtype="int64")

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sequence = TaskContext.get().partitionId() << 32
        held: list[pd.DataFrame] = []

        def packed(rows: pd.DataFrame) -> pd.DataFrame:
            nonlocal sequence
            whole = (rows["terms"].str.len() == 0).to_numpy()
            rest = np.flatnonzero(~whole)
            order, ids, offsets = [], [], []
            for members in [[i] for i in np.flatnonzero(whole)] + [
                    rest[m].tolist() for m in Shard(rows.iloc[rest], rarity, mean_tokens).fill(window)]:
                at = 0
                for i in members:
                    order.append(i)
                    ids.append(sequence)
                    offsets.append(at)
                    at += int(rows["length"].iat[i])
                sequence += 1
            out = rows.iloc[order].drop(columns=["terms", "uses", "topic"])
            return out.assign(sequence_id=ids, offset=offsets)

        for batch in batches:
            held.append(batch)
            while sum(map(len, held)) >= 2 * SHARD_ROWS:
                rows = pd.concat(held, ignore_index=True)
                held = [rows.iloc[SHARD_ROWS:]]
                yield packed(rows.iloc[:SHARD_ROWS].reset_index(drop=True))
        if held:
            yield packed(pd.concat(held, ignore_index=True))

    shards = max(1, round(pieces.count() / SHARD_ROWS))
    keyed = pieces.withColumn("topic", F.pandas_udf(topic, "long")("terms"))
    order = ["topic", "doc_id", "start"]  # sorted, so that a repeated task packs alike
    return keyed.repartitionByRange(shards, *order).sortWithinPartitions(*order).mapInPandas(fill, PACKED)
