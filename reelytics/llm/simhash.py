"""Near-duplicate groups by SimHash fingerprints and multi-index hashing.

A document's fingerprint is the bitwise majority over the 64-bit hashes of its
word shingles.  Two fingerprints are linked when they differ in at most
``max_distance`` bits.  To find the links without comparing all pairs, the 64
bits are cut into segments.  If every segment differed by more than its share of
the distance, the total would exceed the limit, so a linked pair agrees up to a
small Hamming ball in at least one segment.  Every fingerprint is therefore
entered once per segment into a table, and looked up there under each key of the
ball around its own segment; each match is verified on all 64 bits.
"""

from __future__ import annotations

import re
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelytics.operators.components import smallest_reachable
from reelytics.session import written

WORD = re.compile(rb"[^\x20\x09-\x0D]+")
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
HASH_SEED = 42
BLOCK = 65536


def fingerprint(text: str | None, shingle_words: int) -> int:
    """Unsigned 64-bit SimHash of the whole text; 0 when it has no word."""
    words = WORD.findall((text or "").encode("utf-8", "surrogatepass").translate(LOWER))
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    if len(words) > shingle_words:
        starts, ends = starts[:len(words) - shingle_words + 1], ends[shingle_words - 1:]
    else:
        starts, ends = starts[:1], ends[-1:]
    digest = xxhash.xxh64_intdigest
    set_bits = np.zeros(64, np.int64)
    for at in range(0, len(starts), BLOCK):
        spans = zip(starts[at:at + BLOCK].tolist(), ends[at:at + BLOCK].tolist())
        hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in spans], ">u8")
        set_bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(set_bits * 2 > len(starts)).tobytes(), "big")


def fingerprint_column(text, shingle_words: int = 4):
    """The fingerprint of a text column, as a (signed) long with the same 64 bits."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        prints = np.fromiter((fingerprint(t, shingle_words) for t in texts), np.uint64, len(texts))
        return pd.Series(prints.view(np.int64))

    return simhash(text)


def segment_plan(max_distance: int, segments: int) -> list[tuple[int, int, int]]:
    """(lowest bit, width, ball radius) of each segment that has to be searched.

    With d = segments * r + e, either one of the first e + 1 segments differs in at
    most r bits or one of the others in at most r - 1; a radius below 0 is left out.
    """
    radius, extra = divmod(max_distance, segments)
    edges = [64 * i // segments for i in range(segments + 1)]
    radii = [radius if i <= extra else radius - 1 for i in range(segments)]
    return [(lo, hi - lo, r) for lo, hi, r in zip(edges, edges[1:], radii) if r >= 0]


def hamming_ball(width: int, radius: int) -> list[int]:
    return [sum(1 << b for b in bits) for r in range(radius + 1) for bits in combinations(range(width), r)]


def best_segments(fingerprints: int, max_distance: int) -> int:
    """How many segments find the links of so many fingerprints with the fewest lookups and matches."""

    def work(segments: int) -> float:
        return sum(len(hamming_ball(width, radius)) * (1 + fingerprints / 2**width)
                   for _, width, radius in segment_plan(max_distance, segments) if width > 1)

    return min(range(2 if max_distance > 2 else 1, 9), key=work)


def keys_around(key: Column, masks: list[int]) -> Column:
    """``key`` with the bits of each mask turned."""
    return F.transform(F.array(*map(F.lit, masks)).cast("array<long>"), lambda mask: key.bitwiseXOR(mask))


def fingerprint_links(prints: DataFrame, max_distance: int = 4, segments: int = 3) -> DataFrame:
    """Pairs (a, b) of ``prints`` (fp), each held once, that differ in few enough bits.

    Any number of segments gives the same links.
    """
    entries, lookups = [], []
    for at, (low, width, radius) in enumerate(segment_plan(max_distance, segments)):
        part = F.shiftrightunsigned("fp", low).bitwiseAND(F.lit((1 << width) - 1))
        key = part.bitwiseOR(F.lit(at << 56))
        entries.append(key)
        lookups.append(keys_around(key, hamming_ball(width, radius)))
    stored = prints.select(F.explode(F.array(*entries)).alias("key"), F.col("fp").alias("b"))
    asked = prints.select(F.explode(F.flatten(F.array(*lookups))).alias("key"), F.col("fp").alias("a"))
    near = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance)
    return asked.join(stored, (asked.key == stored.key) & near).select("a", "b").distinct()


def fingerprint_groups(prints: DataFrame, max_distance: int, segments: int | None = None) -> DataFrame:
    """(fp, group) of every fingerprint in ``prints``: those that links connect share a group.

    Equal fingerprints are one node of the graph, so a group of copies of any size adds
    one node.  Without ``segments``, their number follows from that of the nodes.
    """
    nodes = written(prints.select("fp").distinct(), "fingerprint-nodes")
    links = fingerprint_links(nodes, max_distance, segments or best_segments(nodes.count(), max_distance))
    reach = smallest_reachable(links).withColumnRenamed("node", "fp")
    return written(nodes.join(reach, "fp", "left").select("fp", F.coalesce("label", "fp").alias("group")), "groups")


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = 4, max_distance: int = 4, segments: int | None = None) -> DataFrame:
    """Per row of ``docs``: its id, ``fingerprint`` (long) and ``component_id``.

    ``component_id`` is the smallest id reachable over links.  Null and empty texts have
    fingerprint 0 and are linked like any other; repeated rows each give a row; a null id
    gets the component of its fingerprint (null if no other id shares it).  Other columns
    of ``docs`` are not read.  Empty input gives an empty table.
    """
    prints = written(docs.select(F.col(id_col).alias("doc_id"),
                                 fingerprint_column(F.col(text_col), shingle_words).alias("fp")), "fingerprints")
    first = prints.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    grouped = fingerprint_groups(prints, max_distance, segments).join(first, "fp")
    smallest = grouped.groupBy("group").agg(F.min("first_id").alias("component_id"))
    components = written(grouped.join(smallest, "group").select(F.col("fp").alias("of_fp"), "component_id"), "components")
    return (prints.join(components, prints.fp == components.of_fp)
            .select(F.col("doc_id").alias(id_col), F.col("fp").alias("fingerprint"), "component_id"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4,
                         max_distance: int = 4) -> DataFrame:
    """``docs`` with one document left of every near-duplicate group: the smallest id.

    Repeated rows stay once, and different texts with one id are judged each for itself.
    Rows without an id cannot be named as copies and stay.  Empty input stays empty.
    """
    text_hash = F.xxhash64(F.col(text_col))
    named = docs.filter(F.col(id_col).isNotNull())
    prints = written(named.select(F.col(id_col).alias("doc_id"), text_hash.alias("text_hash"),
                                  fingerprint_column(F.col(text_col), shingle_words).alias("fp")), "fingerprints")
    first = (prints.join(fingerprint_groups(prints, max_distance), "fp").groupBy("group")
             .agg(F.min(F.struct("doc_id", "text_hash")).alias("first")).select("first.*"))
    is_first = (named[id_col] == first["doc_id"]) & (F.xxhash64(named[text_col]) == first["text_hash"])
    kept = named.join(first, is_first, "left_semi").dropDuplicates([id_col, text_col])
    return kept.unionByName(docs.filter(F.col(id_col).isNull()))
