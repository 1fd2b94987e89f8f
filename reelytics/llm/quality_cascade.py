"""Quality rules as a short-circuit cascade, ordered by rejections per cost.

Every rule rejects a document by a condition on its text.  A document is kept when no
rule rejects it, so the rules' order changes the work and not the result.  Each rule
is timed and its rejections are counted on a sample; the rules that reject most per
second come first, and a later rule is only evaluated where all earlier ones passed.
Everything is built from SQL functions.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelytics.session import written

SPACES = " \t\n\x0b\f\r"
WORD_LINE = r"[^\x20\x09-\x0D]"
SYMBOLS = "#*$%&|<>"
WINDOW = 8


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def split_words(text: Column) -> Column:
    return F.array_remove(F.split(F.translate(text, SPACES, " " * len(SPACES)), " "), "")


def repeated_words(words: Column) -> Column:
    """Words that lie in a window of 8 words found at least twice in the text."""

    def covered(starts: Column) -> Column:
        gaps = F.transform(starts, lambda s, i: F.coalesce(F.least(F.get(starts, i + 1) - s, F.lit(WINDOW)),
                                                           F.lit(WINDOW)))
        return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)

    def repeats(windows: Column) -> Column:
        ordered = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = let(ordered, lambda o: F.filter(
            o, lambda w, k: F.coalesce(w["h"] == F.get(o, k + 1)["h"], F.lit(False))
            | (F.when(k > 0, w["h"] == F.get(o, k - 1)["h"]).otherwise(False))))
        return let(F.array_sort(F.transform(twice, lambda w: w["i"])), covered)

    def windows(hashes: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(hashes) - WINDOW)
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW)]))

    def count(hashes: Column) -> Column:
        return let(windows(hashes), lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), repeats(w)).otherwise(0))

    return F.when(F.size(words) > WINDOW,
                  let(F.transform(words, lambda w: F.xxhash64(w)), count)).otherwise(0).cast("long")


def measures(text: Column) -> Column:
    """Struct of the counts that the rules use, each over the whole text."""

    def counted(words: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_LINE))
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.translate(text, SPACES, "")).cast("long").alias("word_chars"),
            (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
            let(lines, lambda ls: F.size(ls) - F.size(F.array_distinct(ls))).cast("long").alias("n_dup_lines"),
            repeated_words(words).alias("n_repeat_words"))

    return let(split_words(text), counted)


#: Rule name -> SQL condition on the text and its counts under which a document is rejected.
RULES = {
    "short_or_long_words": "word_chars / n_words not between 2 and 20",
    "symbols": "n_symbols > 0.3 * n_words",
    "repeated_lines": r"n_dup_lines > 0.5 * size(split(text, '\n'))",
    "few_letters": r"length(regexp_replace(text, '[^\\p{L}]', '')) < 0.6 * word_chars",
    "few_different_words": f"size(array_distinct(array_remove(split(translate(lower(text), '{SPACES}', "
                           f"'{' ' * len(SPACES)}'), ' '), ''))) < 0.3 * least(n_words, 400)",
}


def cascade_order(sample: DataFrame, rules: dict[str, str]) -> list[str]:
    """Rule names by falling rejections per second, measured on ``sample``.

    The time of a run that evaluates no rule is taken off.  Ties keep the given order.
    """

    def run(rule: Column) -> tuple[float, int]:
        began = time.perf_counter()
        rejected = sample.agg(F.count_if(rule)).first()[0]
        return time.perf_counter() - began, rejected

    run(F.lit(False))  # compiles and reads once
    idle, _ = run(F.lit(False))
    rates = {}
    for name, rule in rules.items():
        seconds, rejected = run(F.expr(rule))
        rates[name] = rejected / max(seconds - idle, 1e-3)
    return sorted(rules, key=lambda name: -rates[name])


def first_rejection(rules: dict[str, str], order: list[str]) -> Column:
    """Name of the first rule in ``order`` that rejects, or null; later ones are not evaluated."""
    chain = F.lit(None).cast("string")
    for name in reversed(order):
        chain = F.when(F.expr(rules[name]), F.lit(name)).otherwise(chain)
    return chain


def judged(docs: DataFrame, rules: dict[str, str] | None = None, sample_rows: int = 2000) -> DataFrame:
    """Per row of ``docs``: doc_id, its counts, base_failed, kept and rejected_by.

    ``base_failed`` holds for texts under 20 words or with over 30% repeated words; the
    cascade judges the rest.  Null texts count as empty.  Repeated rows are judged
    each; an empty table gives an empty table.
    """
    rules = rules or RULES
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    # the generator keeps the counts from being computed again by each of their uses
    counted = texts.select("doc_id", "text", F.inline(F.array(measures(F.col("text")))))
    share = sample_rows / max(1, docs.count())
    sample = texts.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1_000_000 * min(1, share)))
    sample = written(sample.select("text", F.inline(F.array(measures(F.col("text"))))), "rule-sample")
    base = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    order = cascade_order(sample.filter(~base), rules)
    verdict = F.when(base, F.lit("base")).otherwise(first_rejection(rules, order))
    return (counted.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                           base.alias("base_failed"), F.explode(F.array(verdict)).alias("rejected_by"))
            .withColumn("kept", F.col("rejected_by").isNull()))
