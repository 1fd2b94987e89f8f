import random

from pyspark.sql import functions as F

from reelytics.llm import simhash


def reachable(prints: dict[int, int], distance: int) -> dict[int, int]:
    """Smallest id reachable from each id, by comparing all pairs."""
    label = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= distance and label[b] < label[a]:
                    label[a], changed = label[b], True
    return label


def test_components_equal_brute_force(spark):
    rng = random.Random(5)
    centres = [rng.getrandbits(64) for _ in range(12)]
    prints = {}
    for i in range(300):  # chains of fingerprints that drift away from their centre
        value = rng.choice(centres)
        for _ in range(rng.randrange(7)):
            value ^= 1 << rng.randrange(64)
        prints[i] = value
    signed = {i: v - 2**64 if v >= 2**63 else v for i, v in prints.items()}
    nodes = spark.createDataFrame([(v,) for v in set(signed.values())], "fp long")
    for distance, segments in ((4, 3), (4, 4), (4, 2), (2, 3), (3, 2)):
        want = reachable(prints, distance)
        links = simhash.fingerprint_links(nodes, distance, segments)
        got = {r.node: r.label for r in simhash.smallest_reachable(links).collect()}
        groups = {(want[i], got.get(v, v)) for i, v in signed.items()}
        assert len(groups) == len({a for a, _ in groups}) == len({b for _, b in groups}), (distance, segments)


def test_lookups_stay_level_as_the_table_grows():
    def matches(rows):
        plan = simhash.segment_plan(4, simhash.best_segments(rows, 4))
        return sum(len(simhash.hamming_ball(width, radius)) * rows / 2**width for _, width, radius in plan)

    assert all(matches(10**n) < 300 for n in range(3, 10))


def test_odd_rows_and_one_kept_of_each_group(spark, documents):
    text = " ".join(f"word{i}" for i in range(300))
    docs = documents([(5, text), (3, text.upper()), (9, text + " end"), (9, text + " end"), (7, None), (8, ""),
                      (1, "something else entirely, of few words"), (None, "no id here at all")])
    got = {(r.doc_id, r.fingerprint, r.component_id) for r in simhash.near_duplicate_groups(docs).collect()}
    component = {i: c for i, _, c in got}
    assert component[5] == component[3] == component[9] == 3
    assert component[7] == component[8] == 7 and component[1] == 1 and component[None] is None
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 3, 7]
    assert simhash.drop_near_duplicates(docs.filter(F.lit(False))).count() == 0
    twice = documents([(1, text), (1, "another text with the same id"), (1, text), (2, text + " end")])
    assert sorted(r.text for r in simhash.drop_near_duplicates(twice).collect()) == ["another text with the same id", text]


def test_fingerprint_of_short_texts():
    import xxhash
    assert simhash.fingerprint(" \t\n", 4) == 0
    assert simhash.fingerprint("One  TWO", 4) == xxhash.xxh64_intdigest(b"one two", 42)
