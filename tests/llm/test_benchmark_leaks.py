import random
import tracemalloc

from pyspark.sql import functions as F

from reelytics.llm.benchmark_leaks import Q, PassageIndex, banded_edits, benchmark_leaks, code_points, drop_leaking


def fewest_edits(passage: str, text: str) -> int:
    """Edit distance of a passage to the closest part of a text, over the whole table."""
    row = [0] * (len(text) + 1)
    for i, p in enumerate(passage, 1):
        above, row = row, [i]
        for j, t in enumerate(text, 1):
            row.append(min(above[j - 1] + (p != t), above[j] + 1, row[-1] + 1))
    return min(row)


def test_finds_every_edited_passage_and_nothing_else():
    rng = random.Random(3)

    def make(n: int) -> str:
        return "".join(rng.choice("abcdef gh") for _ in range(n))

    passages = [(i, " ".join(make(rng.randrange(60, 200)).split())) for i in range(15)]
    index = PassageIndex(passages, 0.08)
    for case in range(60):
        i = rng.randrange(15)
        chars = list(passages[i][1])
        for _ in range(rng.randrange(int(index.budget[i]) + 4)):
            at = rng.randrange(len(chars))
            chars[at:at + rng.randrange(2)] = rng.choice(["x", "", "yz"])
        text = " ".join((make(80) + "".join(chars) + make(80)).split())
        found = {item: edits for item, edits, _, _ in index.search(text)}
        for (item, passage), budget in zip(passages, index.budget):
            edits = fewest_edits(passage, text)
            assert (item in found) == (edits <= budget), (case, item, edits, budget)
            assert item not in found or found[item] == edits


def test_banded_alignment_leaves_the_band_out():
    assert banded_edits(code_points("abcdef"), code_points("xxabcdefxx"), 1, 3, 2) == 0
    assert banded_edits(code_points("abcdef"), code_points("xxabcdefxx"), 6, 8, 2) is None


def test_odd_rows(spark, documents):
    passage = "A passage of the benchmark that nobody should train on."
    docs = documents([(1, f"Before.  {passage.upper()} After."), (2, "clean text"), (3, None), (4, ""),
                      (1, f"Before.  {passage.upper()} After.")])
    benchmark = spark.createDataFrame([(7, passage), (8, None), (9, "x" * (Q - 1)), (7, passage)],
                                      "item_id long, text string")
    assert [(r.doc_id, r.item_id, r.edits) for r in benchmark_leaks(docs, benchmark).collect()] == [(1, 7, 0)] * 2
    assert sorted(r.doc_id for r in drop_leaking(docs, benchmark).collect()) == [2, 3, 4]
    assert benchmark_leaks(docs, benchmark.filter(F.lit(False))).count() == 0
    assert drop_leaking(docs.filter(F.lit(False)), benchmark).count() == 0


def test_every_block_of_a_large_benchmark_is_searched(spark, documents, monkeypatch):
    passages = [(i, f"passage number {i} says that {i * 7919} is not a prime of this test") for i in range(9)]
    docs = documents([*[(i, f"before {text} after") for i, text in passages], (90, "clean text"), (91, None),
                      (92, f"{passages[0][1]} and {passages[8][1]}")])
    benchmark = spark.createDataFrame(passages, "item_id long, text string")
    whole = {tuple(r) for r in benchmark_leaks(docs, benchmark).collect()}
    monkeypatch.setattr("reelytics.llm.benchmark_leaks.BLOCK_CHARS", 150)
    assert {tuple(r) for r in benchmark_leaks(docs, benchmark).collect()} == whole and len(whole) >= 11
    assert sorted(r.doc_id for r in drop_leaking(docs, benchmark).collect()) == [90, 91]


def test_a_repetitive_text_is_searched_in_bounded_memory():
    passages = [(i, f"{'-' * 25} passage number {i} between two lines of the same sign {'-' * 25}") for i in range(3)]
    index = PassageIndex(passages, 0.08)
    tracemalloc.start()
    found = index.search("-" * 100_000 + passages[1][1].replace("between", "betwen") + "-" * 100_000)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert {item: edits for item, edits, _, _ in found}[1] == 1 and peak < 300_000_000
