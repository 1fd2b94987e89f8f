"""Operators that give one row per document keep every row of an odd table, and make none of an empty one."""

import pytest

from reelytics.llm import hilbert_shards, language_id, quality_cascade, simhash, surrogates, toxicity

LONG = "Some words, then a very long one. " * 20_000 + "x" * 700_000
ROWS = [(1, None), (2, ""), (3, LONG, "en", "web"), (4, "Ein kurzer Text.", "de"), (4, "Ein kurzer Text.", "de"),
        (4, "Another text with the same id.", "en"), (5, " \t\n "), (6, "\x00 \U0001f600 \u0301")]
LABELS = [(1, 0), (3, 0), (4, 1), (4, 1), (5, None), (99, 1)]

OPERATORS = {
    "toxicity": lambda docs: toxicity.toxicity_scores(docs, docs.sparkSession.createDataFrame(LABELS, "doc_id long, toxic int")),
    "languages": language_id.predicted_languages,
    "surrogates": lambda docs: surrogates.with_surrogates(docs, "a key made up for this test"),
    "quality": quality_cascade.judged,
    "shards": hilbert_shards.shard_rows,
    "near-duplicates": simhash.near_duplicate_groups,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_every_row_gives_a_row(documents, name):
    docs = documents(ROWS)
    got = OPERATORS[name](docs)
    assert sorted(r.doc_id for r in got.select("doc_id").collect()) == [r[0] for r in ROWS]
    none = OPERATORS[name](docs.limit(0))
    assert none.columns == got.columns and none.count() == 0
