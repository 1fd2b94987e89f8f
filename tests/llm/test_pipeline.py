"""The corpus pipeline, stage by stage, on a small made-up corpus with odd rows."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

PASSAGE = "Which of these planets has the longest day, measured from one noon to the next noon there?"


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Clean texts, insults, copies, a benchmark passage and a private number, with labels for some."""
    rng = random.Random(8)
    words = [f"{a}{b}" for a in ("mar", "tol", "ven", "sor", "lin", "pas", "dor") for b in ("a", "en", "is", "o", "um", "ter", "el")]

    def prose(n):
        return " ".join(rng.choices(words, k=n))

    rows = [(i, prose(80)) for i in range(120)] + [(i, f"{prose(40)} you stupid idiot moron {prose(30)}") for i in range(200, 260)]
    rows += [(300, rows[5][1]), (301, rows[6][1] + " end"), (302, f"{prose(30)} {PASSAGE} {prose(30)}"),
             (303, f"{prose(30)} write to anna.berg@example.com today {prose(30)}"), (304, None), (305, ""), (7, rows[7][1]),
             (8, prose(90))]  # the id of another text
    folder = str(tmp_path_factory.mktemp("corpus"))
    docs = spark.createDataFrame([(i, t, "en", "s", 0, "x", "x", "x") for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long, fp string, group string, _hash string")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, int(200 <= i < 260)) for i, _ in rows if i < 260 and i != 8],
                          "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, PASSAGE)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_every_stage_takes_effect_and_keeps_clean_documents(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    kept, columns = {}, docs.columns
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, corpus).checkpoint()
        kept[name] = sorted(r[0] for r in docs.select("doc_id").collect())
        if name == "packing":
            break
        assert docs.columns == columns, name
        texts = {r.doc_id: r.text for r in docs.select("doc_id", "text").collect()}
    clean = set(range(120))
    assert clean <= set(kept["toxicity"]) and len(set(kept["toxicity"]) & set(range(200, 260))) <= 3
    assert clean <= set(kept["near_duplicates"]) and 300 not in kept["near_duplicates"]
    assert kept["near_duplicates"].count(7) == 1 and kept["near_duplicates"].count(8) == 2
    assert set(kept["near_duplicates"]) - set(kept["benchmark_leaks"]) == {302}
    assert kept["surrogates"] == kept["benchmark_leaks"] and "anna.berg" not in texts[303]
    assert set(kept["packing"]) == set(kept["surrogates"])


def test_no_documents_make_no_sequences(spark, corpus, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{corpus}/{name}.parquet").filter(F.lit(False)).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
