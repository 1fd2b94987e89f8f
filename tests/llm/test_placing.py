import itertools
import os
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from reelytics.llm import hilbert_shards, packing


def test_the_curve_visits_every_cell_by_single_steps():
    for bits, dims in ((2, 2), (3, 3), (5, 3)):
        cells = np.array(list(itertools.product(range(2**bits), repeat=dims)))
        index = hilbert_shards.hilbert_index(cells, bits)
        assert sorted(index) == list(range(len(cells)))
        assert np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(1).max() == 1


def test_shards_are_even_gapless_and_prunable(spark, documents):
    rows = [(i, "x" * (i * 7 % 50), "en", f"https://source/{i % 8}") for i in range(500)]
    docs = documents([*rows, (600, None), (601, ""), rows[3]])
    got = hilbert_shards.shard_rows(docs, 16).toPandas()
    counts = got.groupby("shard").size()
    assert len(got) == 503 and counts.max() - counts.min() <= 1 and len(counts) == 16
    assert all(sorted(g) == list(range(len(g))) for _, g in got.groupby("shard")["slot"])
    source = got["doc_id"].map({r[0]: r[3] for r in rows})
    assert got.groupby(source)["shard"].nunique().mean() <= 6  # a filter on a source skips most shards
    assert hilbert_shards.shard_rows(docs.filter(F.lit(False))).count() == 0
    assert sorted(hilbert_shards.shard_rows(docs.limit(3)).toPandas()["slot"]) == [0, 0, 0]


def test_every_token_lies_in_one_piece(spark, documents):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = {1: "A short text, isn't it?", 2: None, 3: "", 4: "words and  double  spaces \n here " * 90,
             5: " leading\tand trailing ", 6: "<|endoftext|> é ñ 漢字 123", 10: "a <|endoftext|><|endoftext|>b  <|endoftext|> <|endof", 7: "long text of words " * 700,
             8: "x\n y  z", 9: "a b"}
    got = packing.pack(documents([*texts.items(), (9, "a b")]), window=256).toPandas()
    assert got.groupby("sequence_id")["length"].sum().max() <= 256
    placed = got.sort_values(["sequence_id", "offset"])
    assert (placed.groupby("sequence_id")["length"].cumsum() - placed["length"] == placed["offset"]).all()
    for doc_id, text in texts.items():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END_ID], "<u4")
        pieces = got[got["doc_id"] == doc_id].sort_values("start")
        if doc_id == 9:  # the repeated row
            assert len(pieces) == 2
            pieces = pieces[:1]
        assert pieces["length"].sum() == len(ids) == pieces["doc_tokens"].iat[0]
        for p in pieces.itertuples():
            assert zlib.crc32(ids[p.start:p.start + p.length].tobytes()) == p.ids_crc32
    assert packing.pack(documents([])).count() == 0


def test_related_documents_share_a_window(spark, documents):
    topics = ["whales swim in the cold ocean near islands", "compilers translate source code into machine programs"]
    rows = [(i, f"{topics[i % 2]} {i} " * 8) for i in range(40)]
    got = packing.pack(documents(rows), window=512).toPandas()
    groups = got.groupby("sequence_id")["doc_id"].agg(lambda ids: (ids % 2).mean())
    assert (groups.isin([0, 1])).mean() >= 0.6


def test_neighbours_are_ranked_as_by_a_plain_bm25():
    rng = np.random.default_rng(2)
    docs = [rng.zipf(1.3, rng.integers(5, 300)).clip(0, 500) for _ in range(120)]
    docs[7] = np.concatenate([docs[3], np.full(400, 9)])  # one id hundreds of times
    counted = [np.unique(d, return_counts=True) for d in docs]
    rows = pd.DataFrame({"length": [len(d) for d in docs], "doc_tokens": [len(d) for d in docs],
                         "terms": [t.astype("<u2").tobytes() for t, _ in counted],
                         "uses": [n.astype("<u4").tobytes() for _, n in counted]})
    holders = np.bincount(np.concatenate([t for t, _ in counted]), minlength=1 << 16)
    rarity = np.log1p((len(docs) - holders + 0.5) / (holders + 0.5))
    mean = rows["length"].mean()

    def score(seed, other):
        uses = dict(zip(*(c.tolist() for c in counted[other])))
        size = 1.2 * (0.25 + 0.75 * len(docs[other]) / mean)
        return sum(rarity[t] * uses[t] * 2.2 / (uses[t] + size) for t in counted[seed][0].tolist() if t in uses)

    shard = packing.Shard(rows, rarity, mean)
    for seed, space in ((110, 40), (60, 150), (7, 800)):
        number = int(np.flatnonzero(shard.rows == seed)[0])
        shard.unused[number] = False
        want = {i: score(seed, i) for i in range(len(docs)) if shard.unused[shard.rows == i][0] and len(docs[i]) <= space}
        got = shard.rows[shard.neighbours(number, space)].tolist()
        assert set(got) == {i for i, s in want.items() if s > 0} and len(got) > 5
        assert np.all(np.diff([want[i] for i in got]) <= 1e-4)
