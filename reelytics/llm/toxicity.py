"""Toxicity scores for texts that hide their words behind digits, gaps or repeats.

A disguised word ("1d10t", "s t u p i d", "mooooron") can be read in several ways.
Each piece of text that could be disguised becomes a lattice: a symbol may stand for
a letter it looks like, a repeated letter may be meant once or twice, a gap may be a
word break or nothing.  Viterbi decoding finds the most likely reading under a
character trigram model counted over the whole corpus.  Everything else has one
reading and stays as it is.  The restored text is scored with a lexicon of words and
word beginnings learned from labelled documents.  Some entries count wherever they
occur; others, which any long text may hold by chance, only where many words begin so.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelytics.session import written

# Letters that each symbol is used for in leetspeak.
LOOKALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "i", "+": "t"}
SYMBOLS = re.escape("".join(LOOKALIKES))
LETTER = r"[^\W\d_]"
WORDS = re.compile(LETTER + "{3,}")
SIGN = rf"(?:{LETTER}|[{SYMBOLS}])"
SPACED = re.compile(rf"(?<![\w{SYMBOLS}]){SIGN}(?:[ ._*-]{SIGN}){{3,}}(?![\w{SYMBOLS}])")
MAYBE_SPACED = re.compile(rf"[ ._*-][\w{SYMBOLS}][ ._*-][\w{SYMBOLS}][ ._*-]")
TRIPLED = re.compile(rf"({LETTER})\1\1")
LEET = re.compile(rf"[{SYMBOLS}](?={LETTER})|(?<={LETTER})[013457](?=[\s{SYMBOLS}])"
                  rf"|(?<={LETTER})[$@](?!\w)")
WORD_SIGN = re.compile(LETTER)
JOINED = re.compile(r"(?<!\w)\w*_\w*")
TOKEN = re.compile(rf"[\w{SYMBOLS}]*{LETTER}[\w{SYMBOLS}]*")
LONG_RUN = re.compile(r"(.)\1{3,}")
LONGEST_KEPT = 64
ALPHABET = 28  # word break, a to z, any other letter
BREAK, OTHER = 0, 27


def letter_class(char: str) -> int:
    """Index of a lower-case character in the model's alphabet; accents are ignored."""
    if not char.isalpha():
        return BREAK
    base = unicodedata.normalize("NFKD", char)[0]
    return ord(base) - 96 if "a" <= base <= "z" else OTHER


CLASSES = np.array([letter_class(chr(c).lower()[0]) for c in range(0x250)], np.uint8)


def trigram_counts(texts: Iterator[str | None]) -> np.ndarray:
    total = np.zeros(ALPHABET**3, np.int64)
    for text in texts:
        codes = np.frombuffer((" " + (text or "") + " ").encode("utf-32-le", "surrogatepass"), np.uint32)
        chars = np.where(codes < len(CLASSES), CLASSES[np.minimum(codes, len(CLASSES) - 1)], OTHER).astype(np.int32)
        grams = (chars[:-2] * ALPHABET + chars[1:-1]) * ALPHABET + chars[2:]
        total += np.bincount(grams, minlength=len(total))
    return total


def character_model(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Log-probability of a character after two others, counted over every text.

    Each task adds up its texts, so at most 28**3 rows leave a task or reach the driver.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(ALPHABET**3, np.int64)
        for batch in batches:
            total += trigram_counts(batch["text"])
        seen = np.flatnonzero(total)
        yield pd.DataFrame({"gram": seen, "n": total[seen]})

    rows = (docs.select(F.col(text_col).alias("text")).mapInPandas(count, "gram long, n long")
            .groupBy("gram").agg(F.sum("n").alias("n")).toPandas())
    counts = np.full(ALPHABET**3, 0.1)
    counts[rows["gram"].to_numpy(np.int64)] += rows["n"].to_numpy()
    counts = counts.reshape(ALPHABET, ALPHABET, ALPHABET)
    return np.log(counts / counts.sum(2, keepdims=True)).astype(np.float32)


def lattice(piece: str) -> list[list[str]]:
    """The possible readings of each position of a disguised piece, in order."""
    steps, at = [], 0
    while at < len(piece):
        char, end = piece[at], at + 1
        while end < len(piece) and piece[end] == char:
            end += 1
        run = end - at
        if char in LOOKALIKES:
            letters = list(LOOKALIKES[char])
            steps += [letters] * run if run < 3 else [letters + [c * 2 for c in letters]]
        elif char.isalpha():
            steps.append([char, char * 2] if run > 2 else [char * run])
        else:
            steps.append(["", " "])
        at = end
    return steps


def decode(piece: str, model: np.ndarray) -> str:
    """The likeliest reading of a lower-case piece, by Viterbi over its lattice.

    Readings are chained to those before them, so the time is linear in the length.
    """
    paths: dict[tuple[int, int], tuple[float, tuple]] = {(BREAK, BREAK): (0.0, ())}
    for step in [*lattice(piece), [" "]]:
        ahead: dict[tuple[int, int], tuple[float, tuple]] = {}
        for (a, b), (score, out) in paths.items():
            for reading in step:
                x, y, s = a, b, score
                for char in reading:
                    c = letter_class(char)
                    s, x, y = s + float(model[x, y, c]), y, c
                if (x, y) not in ahead or s > ahead[x, y][0]:
                    ahead[x, y] = (s, (out, reading))
        paths = ahead
    chain, readings = max(paths.values(), key=lambda path: path[0])[1], []
    while chain:
        chain, reading = chain
        readings.append(reading)
    return "".join(reversed(readings)).strip()


class Restorer:
    """Lower-cases a text and adds the likeliest reading of its disguised pieces."""

    def __init__(self, model: np.ndarray):
        self.model = model
        self.known: dict[str, str] = {}

    def read(self, piece: str) -> str:
        piece = LONG_RUN.sub(r"\1\1\1", piece.rstrip("!+ ._*-"))  # a longer run reads the same
        if len(piece) > LONGEST_KEPT:
            return decode(piece, self.model)
        if piece not in self.known:
            if len(self.known) > 100_000:
                self.known.clear()
            self.known[piece] = decode(piece, self.model)
        return self.known[piece]

    def __call__(self, text: str | None) -> str:
        text = (text or "").lower()
        chars = set(text)  # cheap checks first: most texts hide nothing
        found = [self.read(m[0]) for m in SPACED.finditer(text) if WORD_SIGN.search(m[0])] if MAYBE_SPACED.search(text) else []
        if (any(c * 3 in text for c in chars if c.isalpha())
                or not chars.isdisjoint(LOOKALIKES) and LEET.search(text)):
            for token in set(TOKEN.findall(text)):
                if TRIPLED.search(token) or LEET.search(token + " "):
                    found.append(self.read(token))
        if "_" in chars:  # joined words, which need no decoding
            found += [token.replace("_", " ") for token in set(JOINED.findall(text))]
        return " ".join([text, *found])


def is_frequent(uses: int, text: str) -> bool:
    """Whether at least two words, and one in a hundred, are such uses."""
    return uses >= 2 and 100 * uses > text.count(" ")


def beginnings(text: str) -> set[str]:
    """The words of a text, closed by a space, and their beginnings of 4 to 6 letters.

    A beginning that is frequent in the text is given a second time, closed by a star.
    """
    words = Counter(WORDS.findall(text))
    starts: Counter = Counter()
    for word, uses in words.items():
        for n in range(4, min(6, len(word)) + 1):
            starts[word[:n]] += uses
    return {w + " " for w in words} | set(starts) | {b + "*" for b, n in starts.items() if is_frequent(n, text)}


@dataclass
class Lexicon:
    """Word beginnings that mark toxic texts, each with the share of toxic texts it marks."""

    weights: dict[str, float]
    base: float

    def scorer(self) -> Callable[[str], float]:
        entries = [(k, re.compile(r"(?<!\w)" + re.escape(k[:-1]) + r"(?!\w)" if k[-1] == " "
                                  else r"(?<!\w)" + re.escape(k.rstrip("*"))), w) for k, w in self.weights.items()]

        def score(text: str) -> float:
            clean = 1 - self.base
            for key, pattern, weight in entries:
                if key.rstrip(" *") in text and (is_frequent(len(pattern.findall(text)), text) if key[-1] == "*"
                                                 else pattern.search(text)):
                    clean *= 1 - weight
            return 1 - clean

        return score


def choose_entries(toxic: list[list[str]], toxic_count: Counter, least_texts: int) -> list[str]:
    """Beginnings that together mark the toxic texts, and others that mark many of them.

    The cover always takes the beginning that marks most of the texts still unmarked.
    """
    where = defaultdict(set)
    for i, features in enumerate(toxic):
        for f in features:
            where[f].add(i)
    often = sorted((f for f in where if len(where[f]) >= max(least_texts, len(toxic) / 20)),
                   key=lambda f: (-len(where[f]), -len(f), f))
    chosen = []
    while where:
        best = max(where, key=lambda f: (len(where[f]), len(f), f))
        covered = where.pop(best)
        if len(covered) < least_texts:
            break
        chosen.append(best)
        where = {f: rest for f, texts in where.items() if len(rest := texts - covered) >= least_texts}
    for f in often:
        if not any(f.startswith(c.rstrip(" *")) or c.startswith(f.rstrip(" *")) for c in chosen):
            chosen.append(f)
    return chosen


def least_uses(features: int, toxic_share: float, least_texts: int, chance: float = 0.05) -> int:
    """Toxic texts a beginning must mark, and no clean ones, to be unlikely a coincidence."""
    if not features or not 0 < toxic_share < 1:
        return least_texts
    return max(least_texts, math.ceil(math.log(chance / features) / math.log(toxic_share)))


def learn_lexicon(labelled: DataFrame, model: np.ndarray, max_rows: int = 10_000, least_texts: int = 3) -> Lexicon:
    """Learn the lexicon from at most about ``max_rows`` rows of ``labelled`` (doc_id, text, toxic).

    The rows are chosen by a hash of their text, which also leaves one of equal texts.
    Rows without a label are left out.  With no toxic row the lexicon is empty.
    """
    rows = labelled.filter("toxic is not null and text is not null").withColumn("pick", F.xxhash64("text"))
    total = labelled.filter("toxic is not null").count()
    if total > max_rows:
        rows = rows.filter(F.pmod("pick", F.lit(1_000_000)) < int(1_000_000 * max_rows / total))
    rows = written(rows.dropDuplicates(["pick"]).select("text", "toxic"), "labelled-sample")

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        restore = Restorer(model)
        for batch in batches:
            yield pd.DataFrame({"features": [sorted(beginnings(restore(t))) for t in batch["text"]]})

    toxic = written(rows.filter("toxic = 1").mapInPandas(features, "features array<string>"), "toxic-features")
    common = (toxic.select(F.explode("features").alias("f")).groupBy("f").count()
              .filter(F.col("count") >= least_texts).toPandas())
    toxic_count = Counter(dict(zip(common["f"], common["count"].tolist())))

    def clean_uses(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        restore, uses, n = Restorer(model), Counter(), 0
        for batch in batches:
            n += len(batch)
            for text in batch["text"]:
                uses.update(f for f in beginnings(restore(text)) if f in toxic_count)
        yield pd.DataFrame({"f": ["", *uses], "n": [n, *uses.values()]})

    clean = (rows.filter("toxic = 0").mapInPandas(clean_uses, "f string, n long")
             .groupBy("f").agg(F.sum("n").alias("n")).toPandas())
    clean_count = Counter(dict(zip(clean["f"], clean["n"].tolist())))
    toxic_texts = toxic.count()
    least = least_uses(len(toxic_count), toxic_texts / max(1, toxic_texts + clean_count[""]), least_texts)
    pure = {f for f, n in toxic_count.items() if n >= max(least, (10 if f[-1] == "*" else 20) * clean_count[f])}

    def kept(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"features": [[f for f in fs if f in pure] for fs in batch["features"]]})

    texts = [list(r) for r in toxic.mapInPandas(kept, "features array<string>").toPandas()["features"]]
    chosen = choose_entries(texts, toxic_count, least_texts)
    weights = {f: (toxic_count[f] + 0.5) / (toxic_count[f] + clean_count[f] + 1) for f in chosen}
    missed = sum(not any(f in weights for f in fs) for fs in texts)
    return Lexicon(weights, min(0.4, (missed + 0.5) / (missed + clean_count[""] + 1)))


def toxicity_column(text: Column, model: np.ndarray, lexicon: Lexicon) -> Column:
    """Score from 0 to 1 of a text column; null and empty texts get the lexicon's base score."""

    @F.pandas_udf("double")
    def toxicity(texts: pd.Series) -> pd.Series:
        restore, score = Restorer(model), lexicon.scorer()
        return pd.Series([score(restore(t)) for t in texts], dtype="float64")

    return toxicity(text)


def held_out(id_column: Column) -> Column:
    """Documents whose labels are never learned: crc32 of the id as text, mod 5, is 0."""
    return F.coalesce(F.crc32(id_column.cast("string")) % 5 == 0, F.lit(False))


def trained_score(docs: DataFrame, labels: DataFrame, max_rows: int = 10_000) -> Column:
    """A toxicity column for ``docs.text``, learned from the labels of documents not held out.

    The character model counts every text.  Labels without a document, documents
    without a label, null labels and repeated rows do no harm.
    """
    known = (labels.select("doc_id", "toxic").filter("toxic is not null").filter(~held_out(F.col("doc_id")))
             .dropDuplicates(["doc_id"]))
    model = character_model(docs)
    lexicon = learn_lexicon(docs.select("doc_id", "text").join(known, "doc_id"), model, max_rows)
    return toxicity_column(F.col("text"), model, lexicon)


def toxicity_scores(docs: DataFrame, labels: DataFrame, max_rows: int = 10_000) -> DataFrame:
    """Per row of ``docs``: doc_id, held_out, score and predicted (1 from a score of 0.5).

    Null and empty texts get the base score; repeated rows each give a row; an empty table
    gives an empty table.
    """
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                         trained_score(docs, labels, max_rows).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
