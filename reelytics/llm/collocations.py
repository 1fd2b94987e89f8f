"""Mine collocations: phrases whose words keep company more often than chance has it.

Texts are read once and stored as blocks: the different words of many texts, and the
texts as numbers of those words.  Phrases are counted block by block, so a task's memory
depends on the size of a block and not on that of its input.

Single words are counted first, then phrases grow by one word at a time.  A phrase can only
be frequent when the phrases one word shorter are, so only those are counted whose parts are.
This count knows phrases by their hashes alone: a block sends a few bytes for each, however
rare it is.  Phrases with the same hash are counted together, so no frequent one is missed.
What may be frequent is marked in a bit table of a fixed size.

Most frequent phrases can't be among the strongest: a phrase scores at most 1000 n / u when
its first or last word is used u times.  So the texts of marked phrases are sent and counted
by Spark only where they begin or end with one of a language's seldom used words.  These are
all that is needed to score the phrases that begin and end with such words: their parts, and
the longer phrases around them, begin or end with the same words.  Words are taken until
these phrases are somewhat more than asked for, by a count of their hashes.  So the phrases
sent depend on how many are asked for and not on how many are frequent.  Where the last one
asked for does not score above what any other phrase can, more words are taken.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelytics.session import written

# Lower-cases A-Z, makes tabs spaces, and punctuation and line ends full stops.
PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz .........")
HASH_BITS = 32
FILTER_BITS = 26  # a bit for the hashes with the same first 26 bits: 8 MB
PART_BITS = 9  # hashes with the same first 9 bits are counted together
LEVEL_BITS = 24  # a byte for the words whose hashes have the same first 24 bits: 16 MB
BLOCK_CHARS = 1_000_000
BLOCK_WORDS = 1_000_000
BLOCKS = "lang string, words array<binary>, uses array<int>, ids binary, used long"
TALLIES = "part int, gaps binary, uses binary"
LEVEL_TALLIES = f"{TALLIES}, levels binary, lang string"
PHRASES = "lang string, size int, counted array<struct<phrase: binary, uses: long, closed: boolean>>"


def packed(numbers: np.ndarray) -> bytes:
    """Numbers below 2**31, their lowest bytes first, so that they compress well."""
    return numbers.astype(np.int32).view(np.uint8).reshape(-1, 4).T.tobytes()


def unpacked(data: bytes | memoryview) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(4, -1).T.copy().view(np.int32).ravel()


class Block:
    """Texts of one language as numbers of their words; number 0 is the end of a piece."""

    def __init__(self) -> None:
        self.numbers = {b".": 0}
        self.ids: list[np.ndarray] = []

    def add(self, texts: list[str]) -> int:
        """Append the texts' words, with a 0 after every piece, and return how many numbers that took."""
        pieces = " . ".join([*texts, ""]).encode("utf-8", "surrogatepass").translate(PLAIN)
        words = pieces.replace(b".", b" . ").split()
        new = sorted(set(words).difference(self.numbers))
        self.numbers.update(zip(new, range(len(self.numbers), len(self.numbers) + len(new))))
        self.ids.append(np.fromiter(map(self.numbers.__getitem__, words), np.int32, len(words)))
        return len(words)

    def packed(self) -> tuple[list[bytes], np.ndarray, bytes, int]:
        """The words, most used first; the uses of each; the packed numbers; all uses."""
        ids, words = np.concatenate(self.ids), list(self.numbers)
        uses = np.bincount(ids)
        uses[0] = len(ids) + 1  # the end of a piece stays number 0
        order = np.argsort(-uses, kind="stable")
        rank = np.empty(len(order), np.int32)
        rank[order] = np.arange(len(order))
        uses[0] = 0  # it is no word
        return [words[i] for i in order.tolist()], uses[order], packed(rank[ids]), np.count_nonzero(ids)


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def phrase_hashes(ids: np.ndarray, hashes: np.ndarray, lang: str, size: int, starts: np.ndarray) -> np.ndarray:
    """Hashes of the phrases of ``size`` words that begin at ``starts``."""
    mixed = np.full(len(starts), xxhash.xxh64_intdigest(lang), np.uint64)
    for i in range(size):
        mixed = (mixed ^ hashes[ids[starts + i]]) * np.uint64(0x9E3779B185EBCA87)
        mixed ^= mixed >> np.uint64(29)
    return (mixed >> np.uint64(64 - HASH_BITS)).astype(np.uint32)


def single_hashes(hashes: np.ndarray, lang: str) -> np.ndarray:
    """Hashes of words as phrases of their own."""
    numbers = np.arange(len(hashes))
    return phrase_hashes(numbers, hashes, lang, 1, numbers)


def marked(found: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Which of the hashes ``found`` have their bit set in ``table``."""
    bits = found >> (HASH_BITS - FILTER_BITS)
    return (table[bits >> 3] >> (bits & 7).astype(np.uint8) & 1).astype(bool)


def frequent_starts(ids: np.ndarray, hashes: np.ndarray, lang: str, tables: list[np.ndarray]) -> Iterator[np.ndarray]:
    """For 1 word, 2 words and so on, where phrases marked in their size's table begin."""
    starts = np.flatnonzero(ids)
    for size, table in enumerate(tables, 1):
        starts = starts[marked(phrase_hashes(ids, hashes, lang, size, starts), table)]
        yield starts
        starts = grown(starts)


def grown(starts: np.ndarray) -> np.ndarray:
    """Where phrases begin that are one word longer and whose first and last words are both phrases of ``starts``."""
    return starts[:-1][np.diff(starts) == 1]


def counted_phrases(ids: np.ndarray, size: int, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One place where each phrase of ``size`` words begins, and its count."""
    phrase = np.zeros(len(starts), np.int64)
    for i in range(size):  # numbers for phrases, exact: pairs of a shorter phrase and a word
        phrase = pd.factorize(phrase << 32 | ids[starts + i])[0]
    counts = np.bincount(phrase)
    places = np.empty(len(counts), np.int64)
    places[phrase] = starts
    return places, counts


def word_blocks(docs: DataFrame, block_words: int) -> DataFrame:
    """``docs`` (lang, text) as blocks of about ``block_words`` words, with the number of words in each."""

    def number(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = {}, 0

        def rows_of_held() -> Iterator[pd.DataFrame]:
            for lang, block in held.items():
                words, uses, ids, used = block.packed()
                yield pd.DataFrame({"lang": [lang], "words": [words], "uses": [uses], "ids": [ids], "used": [used]})

        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                for _, part in texts.groupby((texts.str.len().cumsum() // BLOCK_CHARS).to_numpy()):
                    size += held.setdefault(lang, Block()).add(part.tolist())
                    if size > block_words:
                        yield from rows_of_held()
                        held, size = {}, 0
        yield from rows_of_held()

    return docs.mapInPandas(number, BLOCKS)


def opened(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.Array, np.ndarray, np.ndarray]]:
    """Language, words, numbers and hashes of the words of every block."""
    for batch in batches:
        for lang, words, data in zip(*(batch.column(c) for c in ("lang", "words", "ids"))):
            yield lang.as_py(), words.values, unpacked(data.as_buffer()), word_hashes(words.values.to_pylist())


def deflated(*tables: np.ndarray) -> list[bytes]:
    """Bit tables as tasks get them: most bits are 0, so that little is left of 8 MB."""
    return [zlib.compress(table, 1) for table in tables]


def inflated(data: list[bytes]) -> list[np.ndarray]:
    return [np.frombuffer(zlib.decompress(own), np.uint8) for own in data]


def tallies(found: np.ndarray, **numbers: np.ndarray) -> pa.RecordBatch:
    """Sorted hashes and their ``numbers``, such as uses, packed by part."""
    part_size = HASH_BITS - PART_BITS
    parts, firsts = np.unique(found >> part_size, return_index=True)
    ends = [*firsts[1:], len(found)]
    inside = (found & (2**part_size - 1)).astype(np.int32)
    return pa.RecordBatch.from_pydict({
        "part": pa.array(parts, pa.int32()),
        "gaps": pa.array([packed(np.diff(inside[a:b], prepend=0)) for a, b in zip(firsts, ends)], pa.binary()),
        **{name: pa.array([packed(own[a:b]) for a, b in zip(firsts, ends)], pa.binary())
           for name, own in numbers.items()}})


def untallied(tallies: pd.DataFrame, *names: str) -> list[np.ndarray]:
    """The hashes within their part, and their numbers, of all ``tallies`` of one part."""
    return [np.concatenate([np.cumsum(unpacked(gaps), dtype=np.int32) for gaps in tallies["gaps"]]),
            *(np.concatenate([unpacked(own) for own in tallies[name]]) for name in names)]


def gathered(tallied: DataFrame, table_of: Callable[[pd.DataFrame], np.ndarray], part_bytes: int) -> np.ndarray:
    """A table of bytes, of which ``table_of`` makes each part from its tallies."""

    def make(tallies: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"part": tallies["part"].iloc[:1], "made": deflated(table_of(tallies))})

    parts = tallied.groupBy("part").applyInPandas(make, "part int, made binary").toPandas()
    table = np.zeros((2**PART_BITS, part_bytes), np.uint8)
    for part, made in zip(parts["part"], inflated(parts["made"])):
        table[part] = made
    return table.ravel()


def bit_table(tallied: DataFrame, min_uses: int) -> np.ndarray:
    """The bit table of the hashes with ``min_uses`` or more uses in all ``tallied`` rows together."""

    def mark(tallies: pd.DataFrame) -> np.ndarray:
        found, own = untallied(tallies, "uses")
        uses = pd.Series(own).groupby(found).sum()
        bits = np.zeros(2**(FILTER_BITS - PART_BITS), np.uint8)
        bits[uses.index[uses >= min_uses].to_numpy() >> (HASH_BITS - FILTER_BITS)] = 1
        return np.packbits(bits, bitorder="little")

    return gathered(tallied, mark, 2**(FILTER_BITS - PART_BITS) // 8)


def frequent_table(blocks: DataFrame, tables: list[np.ndarray], min_uses: int) -> np.ndarray:
    """The bit table of phrases one word longer than those of the last of ``tables``."""
    size, sent = len(tables) + 1, deflated(*tables)

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = inflated(sent)
        for lang, _, ids, hashes in opened(batches):
            starts = np.flatnonzero(ids)
            for known in frequent_starts(ids, hashes, lang, tables):
                starts = grown(known)
            found, uses = np.unique(phrase_hashes(ids, hashes, lang, size, starts), return_counts=True)
            yield tallies(found, uses=np.minimum(uses, min_uses))  # more make no difference

    return bit_table(blocks.select("lang", "words", "ids").mapInArrow(tally, TALLIES), min_uses)


def frequent_words(blocks: DataFrame, min_uses: int) -> DataFrame:
    """(lang, word, uses, level) of all words with ``min_uses`` or more uses; four levels up, uses are twice as many."""
    counted = blocks.select("lang", F.inline(F.arrays_zip(F.col("words").alias("word"), F.col("uses").alias("own"))))
    return (counted.groupBy("lang", "word").agg(F.sum("own").alias("uses"))
            .filter((F.col("uses") >= min_uses) & (F.col("uses") > 0))
            .withColumn("level", F.floor(4 * F.log2(F.col("uses") / max(min_uses, 1))).cast("int")))


def word_table(words: DataFrame) -> np.ndarray:
    """The bit table of ``words`` (lang, word)."""

    def tally(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, own in batch.groupby("lang")["word"]:
                found = np.unique(single_hashes(word_hashes(own.tolist()), lang))
                yield tallies(found, uses=np.ones(len(found))).to_pandas()

    return bit_table(words.select("lang", "word").mapInPandas(tally, TALLIES), 1)


def level_table(words: DataFrame) -> np.ndarray:
    """The levels of ``words`` by their hashes; of words that share a place, the highest."""

    def tally(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, own in batch.groupby("lang"):
                levels = own["level"].groupby(single_hashes(word_hashes(own["word"].tolist()), lang)).max()
                yield tallies(levels.index.to_numpy(), uses=levels.to_numpy()).to_pandas()

    def highest(tallies: pd.DataFrame) -> np.ndarray:
        found, levels = untallied(tallies, "uses")
        table = np.zeros(2**(LEVEL_BITS - PART_BITS), np.uint8)
        np.maximum.at(table, found >> (HASH_BITS - LEVEL_BITS), levels.astype(np.uint8))
        return table

    return gathered(words.select("lang", "word", "level").mapInPandas(tally, TALLIES), highest,
                    2**(LEVEL_BITS - PART_BITS))


def phrases_by_level(blocks: DataFrame, words: DataFrame, tables: list[np.ndarray], min_uses: int) -> DataFrame:
    """(lang, level, phrases): how many frequent phrases begin and end with words of up to that level.

    Phrases are counted by hash, so the numbers may be off by a few.
    """
    sent = deflated(level_table(words), *tables)

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels, *tables = inflated(sent)
        for lang, _, ids, hashes in opened(batches):
            own = levels[single_hashes(hashes, lang) >> (HASH_BITS - LEVEL_BITS)]
            for size, starts in enumerate(frequent_starts(ids, hashes, lang, tables), 1):
                if size == 1:
                    continue
                found, places, uses = np.unique(phrase_hashes(ids, hashes, lang, size, starts),
                                                return_index=True, return_counts=True)
                places = starts[places]
                tallied = tallies(found, uses=np.minimum(uses, min_uses),
                                  levels=np.maximum(own[ids[places]], own[ids[places + size - 1]]))
                yield tallied.append_column("lang", pa.array([lang] * len(tallied), pa.string()))

    def count(tallies: pd.DataFrame) -> pd.DataFrame:
        counted = []
        for lang, own in tallies.groupby("lang"):
            found, uses, levels = untallied(own, "uses", "levels")
            phrases = pd.DataFrame({"uses": uses, "level": levels}).groupby(found).agg({"uses": "sum", "level": "max"})
            frequent = phrases.loc[phrases["uses"] >= min_uses, "level"].value_counts()
            counted.append(pd.DataFrame({"lang": lang, "level": frequent.index, "phrases": frequent.to_numpy()}))
        return pd.concat(counted)

    counted = (blocks.select("lang", "words", "ids").mapInArrow(tally, LEVEL_TALLIES)
               .groupBy("part").applyInPandas(count, "lang string, level int, phrases long"))
    return counted.groupBy("lang", "level").agg(F.sum("phrases").alias("phrases")).withColumn(
        "phrases", F.sum("phrases").over(Window.partitionBy("lang").orderBy("level")))


def frequent_phrases(blocks: DataFrame, tables: list[np.ndarray], ends: np.ndarray, min_uses: int) -> DataFrame:
    """(lang, phrase, size, uses, closed) of phrases of two or more words with ``min_uses`` or more uses.

    Only those that begin or end with a word marked in ``ends``; ``closed`` ones do both.
    """
    sent = deflated(ends, *tables)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ends, *tables = inflated(sent)
        for lang, words, ids, hashes in opened(batches):
            is_end = marked(single_hashes(hashes, lang), ends)
            for size, starts in enumerate(frequent_starts(ids, hashes, lang, tables), 1):
                if size == 1:
                    continue
                starts = starts[is_end[ids[starts]] | is_end[ids[starts + size - 1]]]
                places, counts = counted_phrases(ids, size, starts)
                parts = [words.take(pa.array(ids[places + i])) for i in range(size)]
                phrases = pc.binary_join_element_wise(*parts, pa.scalar(b" ", words.type))
                closed = is_end[ids[places]] & is_end[ids[places + size - 1]]
                counted = pa.ListArray.from_arrays(
                    pa.array([0, len(places)], pa.int32()),
                    pa.StructArray.from_arrays([phrases, pa.array(counts, pa.int64()), pa.array(closed)],
                                               ["phrase", "uses", "closed"]))
                yield pa.RecordBatch.from_arrays([pa.array([lang]), pa.array([size], pa.int32()), counted],
                                                 ["lang", "size", "counted"])

    counted = (blocks.select("lang", "words", "ids").mapInArrow(count, PHRASES)
               .select("lang", "size", F.inline("counted")))
    return (counted.groupBy("lang", F.col("phrase").cast("string").alias("phrase"), "size", "closed")
            .agg(F.sum("uses").alias("uses")).filter(F.col("uses") >= min_uses))


def strongest(phrases: DataFrame, words: DataFrame, totals: DataFrame, top: int, contained_percent: int) -> DataFrame:
    """The ``top`` closed ones of ``phrases`` per language, scored and ranked."""
    inside = F.explode(F.expr("array(substring_index(phrase, ' ', size - 1), substring_index(phrase, ' ', 1 - size))"))
    longer = phrases.filter("size > 2").select("lang", inside.alias("phrase"), "uses").groupBy("lang", "phrase").agg(
        F.max("uses").alias("most"))
    kept = (phrases.filter("closed").join(longer, ["lang", "phrase"], "left")
            .filter(F.col("most").isNull() | (F.col("most") * 100 < F.col("uses") * contained_percent)))

    cuts = kept.select("lang", "phrase", "size", F.col("uses").alias("a"),
                       F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"))
    uses = (phrases.select("lang", "phrase", "uses")
            .union(words.select("lang", F.col("word").cast("string"), "uses"))
            .withColumn("uses", F.col("uses").cast("decimal(19,0)")))
    first = uses.select("lang", F.col("phrase").alias("first"), F.col("uses").alias("l"))
    last = uses.select("lang", F.col("phrase").alias("last"), F.col("uses").alias("r"))
    scored = (cuts.withColumn("first", F.expr("substring_index(phrase, ' ', cut)"))
              .withColumn("last", F.expr("substring_index(phrase, ' ', cut - size)"))
              .join(first, ["lang", "first"]).join(last, ["lang", "last"]).join(totals, "lang")
              .withColumn("score", F.expr("(cast(1000 * a as decimal(18,0)) * n) div (l * r)")))
    weakest = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("at"))
    best = Window.partitionBy("lang").orderBy(F.desc("at.score"), F.desc("a"), "phrase")
    return (weakest.withColumn("rank", F.row_number().over(best).cast("long")).filter(F.col("rank") <= top)
            .select("lang", "rank", "phrase", "a", F.col("at.l").cast("long").alias("l"),
                    F.col("at.r").cast("long").alias("r"), F.col("n").cast("long").alias("n"),
                    F.col("at.score").alias("score")))


def collocations(docs: DataFrame, longest: int = 5, min_uses: int = 100, top: int = 2000,
                 contained_percent: int = 100, text_col: str = "text", lang_col: str = "lang",
                 block_words: int = BLOCK_WORDS) -> DataFrame:
    """Per language, its ``top`` phrases of 2 to ``longest`` words: lang, rank, phrase, a, l, r, n, score.

    ``a`` counts the phrase, ``n`` all words of the language.  Each cut of the phrase into
    a first and a last part, used ``l`` and ``r`` times, gives floor(1000 a n / (l r)); the
    weakest cut is the score.  A phrase is left out when a longer frequent one that contains
    it has at least ``contained_percent`` of its uses.  Ties go to the more frequent phrase,
    then to the smaller one in byte order.

    Words end at spaces and tabs, and phrases at punctuation and line ends.  A null
    language is ``und``; null and empty texts have no words; repeated rows count again;
    other columns are not read; an empty table gives an empty table.
    """
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"),
                        F.col(text_col).alias("text")).filter("length(text) > 0")
    blocks = written(word_blocks(texts, block_words), "word-blocks")
    totals = blocks.groupBy("lang").agg(F.sum("used").cast("decimal(20,0)").alias("n"))
    words = written(frequent_words(blocks, min_uses), "frequent-words")
    tables = [word_table(words)]
    for _ in range(1, longest):
        tables.append(frequent_table(blocks, tables, min_uses))
    levels = written(phrases_by_level(blocks, words, tables, min_uses), "phrases-by-level")

    found, wanted = [], top + top // 2  # some give way to longer ones
    while True:
        # Up to the level that has as many phrases as wanted; all words of a language that has fewer.
        last = levels.filter(F.col("phrases") >= wanted).groupBy("lang").agg(F.min("level").alias("last"))
        ends = words.join(last, "lang", "left").withColumn("taken", F.expr("last is null or level <= last"))
        phrases = written(frequent_phrases(blocks, tables, word_table(ends.filter("taken")), min_uses),
                          "frequent-phrases")
        best = written(strongest(phrases, words, totals, top, contained_percent), "collocations")
        # A phrase with another first or last word scores at most 1000 n / uses of that word.
        others = ends.filter("not taken").groupBy("lang").agg(F.min("uses").alias("uses"))
        weakest = best.filter(F.col("rank") == top).select("lang", F.col("score").alias("weakest"))
        unsure = [row.lang for row in others.join(totals, "lang").join(weakest, "lang", "left")
                  .filter("weakest is null or weakest <= 1000 * n div uses").select("lang").collect()]
        found.append(best.filter(~F.col("lang").isin(unsure)))
        if not unsure:
            return reduce(DataFrame.union, found)
        blocks, words = (df.filter(F.col("lang").isin(unsure)) for df in (blocks, words))
        wanted *= 4
