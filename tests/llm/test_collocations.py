"""Collocations compared with a count of every phrase in plain Python."""

import random
import re
from collections import Counter

import numpy as np

from reelytics.llm import collocations as module
from reelytics.llm.collocations import (collocations, frequent_phrases, frequent_table, word_blocks,
                                          word_table)


def brute_force(rows, longest, min_uses, top):
    uses, totals = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", low):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            uses.update((lang, *words[i:i + size]) for size in range(1, longest + 1)
                        for i in range(len(words) - size + 1))
    frequent = {p: n for p, n in uses.items() if n >= min_uses}
    contained = {part for (lang, *words), n in frequent.items() for size in range(2, len(words))
                 for i in range(len(words) - size + 1) if uses[part := (lang, *words[i:i + size])] <= n}
    found = {}
    for phrase, a in frequent.items():
        lang, *words = phrase
        if len(words) < 2 or phrase in contained:
            continue
        n = totals[lang]
        score, _, l, r = min((1000 * a * n // (uses[(lang, *words[:k])] * uses[(lang, *words[k:])]), k,
                              uses[(lang, *words[:k])], uses[(lang, *words[k:])]) for k in range(1, len(words)))
        found.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), l, r, n))
    return sorted((lang, rank, phrase.decode(), -a, l, r, n, -score) for lang, own in found.items()
                  for rank, (score, a, phrase, l, r, n) in enumerate(sorted(own)[:top], 1))


def rows_of(df):
    return sorted(tuple(r) for r in df.select("lang", "rank", "phrase", "a", "l", "r", "n", "score").collect())


def test_phrases_match_a_plain_count(spark, documents):
    random.seed(5)
    words = ["New", "york", "new", "été", "\x0b", "a", "b", "c", "d e", "City,", "x.", "y!\n", "漢字", "\t", ""]
    texts = [(i, " ".join(random.choices(words, range(15, 0, -1), k=random.randint(0, 60))),
              random.choice(["en", "de", None, "und"])) for i in range(200)]
    texts += [(300, None, "en"), (301, "", "en"), (302, "only once here", "fr"), (303, "a b a b " * 3000, "en"),
              (304, "\x00 \x00 . \x00 \x00", None), texts[0], texts[1]]
    want = brute_force([(lang, text) for _, text, lang in texts], 5, 6, 40)
    assert len(want) > 80
    assert rows_of(collocations(documents(texts), longest=5, min_uses=6, top=40)) == want
    want = brute_force([(lang, text) for _, text, lang in texts], 3, 9, 2000)
    assert rows_of(collocations(documents(texts), longest=3, min_uses=9, block_words=20)) == want


def test_a_phrase_gives_way_to_a_longer_one_that_holds_most_of_its_uses(spark, documents):
    docs = documents([(1, "big red bus. " * 9 + "big red. x. y. z", "en")])
    assert [r.phrase for r in collocations(docs, min_uses=3).collect()] == ["big red", "big red bus"]
    assert [r.phrase for r in collocations(docs, min_uses=3, contained_percent=80).collect()] == ["big red bus"]


def test_no_text_has_no_phrases(spark, documents):
    for rows in ([], [(1, None), (2, ""), (3, ". . ,")]):
        assert collocations(documents(rows), min_uses=1).count() == 0


def test_a_task_holds_one_block_at_a_time(spark, documents):
    docs = documents([(i, "a b c. d " * 40_000, "en") for i in range(12)]).coalesce(1)
    used = [r.used for r in word_blocks(docs.select("lang", "text"), 300_000).select("used").collect()]
    assert sum(used) == 12 * 160_000 and len(used) >= 3 and max(used) <= 800_000


def test_rare_phrases_of_frequent_words_are_sorted_out_by_hash(spark, documents):
    words = [f"w{i}" for i in range(60)]
    rare = ". ".join(f"{a} {b}" for a in words for b in words)  # every word 120 times, every pair once
    blocks = word_blocks(documents([(1, rare, "en"), (2, "w1 w2. " * 30, "en")]).select("lang", "text"), 1000)
    tables = [frequent_table(blocks, [], 30)]
    tables.append(frequent_table(blocks, tables, 30))
    assert [int(np.unpackbits(t).sum()) for t in tables] == [60, 1]


def test_more_words_are_taken_until_no_other_phrase_can_be_among_the_strongest(spark, documents):
    random.seed(8)
    words = [f"w{i}" for i in range(40)]
    texts = [(i, " ".join(random.choices(words, [1 / (k + 1) for k in range(40)], k=80)), lang)
             for i in range(60) for lang in ("en", "de")]
    texts += [(i, "rare pair. odd couple of rare things. w0 w1 w2 rare pair", "en") for i in range(9)]
    rows = [(lang, text) for _, text, lang in texts]
    for top in (1, 3, 12):
        assert rows_of(collocations(documents(texts), longest=4, min_uses=5, top=top)) == brute_force(rows, 4, 5, top)


def test_only_phrases_that_begin_or_end_with_a_seldom_used_word_are_sent_as_text(spark, documents):
    docs = documents([(1, "the big red bus. the big. of the bus. " * 9, "en")])
    blocks = word_blocks(docs.select("lang", "text"), 1000)
    tables = [frequent_table(blocks, [], 5)]
    tables.append(frequent_table(blocks, tables, 5))
    ends = word_table(spark.createDataFrame([("en", b"red"), ("en", b"bus"), ("de", b"of")], "lang string, word binary"))
    sent = {(r.phrase, r.uses, r.closed) for r in frequent_phrases(blocks, tables, ends, 5).collect()}
    assert sent == {("big red", 9, False), ("red bus", 9, True), ("the bus", 9, False)}


def test_phrases_sent_as_text_depend_on_how_many_are_asked_for(spark, documents, monkeypatch):
    rare = [f"a{i} b{i}. " * (10 + i) for i in range(30)]
    common = [f"c{i} d{k}. " * 20 for i in range(12) for k in range(12)]
    sent = []

    def counted(*args):
        phrases = frequent_phrases(*args)
        sent.append(phrases.count())
        return phrases

    monkeypatch.setattr(module, "frequent_phrases", counted)
    text = "".join(rare + common)
    assert rows_of(collocations(documents([(1, text, "en")]), min_uses=10, top=20)) == brute_force(
        [("en", text)], 5, 10, 20)
    assert sent == [30]  # of 174 frequent ones
