"""Nearest neighbours against a comparison with every vector, and whitening against numpy's eigenvectors."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelytics.llm.neighbours import nearest_neighbours
from reelytics.llm.whitening import principal_components, whitened_embeddings

SCHEMA = "vec_id long, embedding array<float>, label int, id string, vector string, rank string, n string"
ODD = [(None, None), (9001, None), (9002, []), (9003, [0.0] * 24), (9004, [1.0] * 23 + [None]),
       (9005, [1.0] * 23 + [math.nan]), (9006, [math.inf] + [1.0] * 23), (9100, [0.5, 0.5])]


@pytest.fixture
def embeddings(spark):
    """Makes an embeddings table from (vec_id, embedding) rows, with extra columns."""
    return lambda rows: spark.createDataFrame([(i, v, 1, "x", "x", "x", "x") for i, v in rows], SCHEMA)


def brute_force(vectors, queries, k):
    found = {}
    for q in queries:
        apart = sorted((float(np.sqrt(((v - vectors[q]) ** 2).sum())), i) for i, v in vectors.items() if i != q)
        found[q] = apart[:k]
    return found


def searched(df):
    found = {}
    for r in sorted(df.collect(), key=lambda r: (r.query_id, r["rank"])):
        found.setdefault(r.query_id, []).append((r.score, r.vec_id))
        assert r["rank"] == len(found[r.query_id])
    return found


@pytest.mark.parametrize("spread", [0.15, 100.0])  # in groups, and all over the place
def test_nearly_all_nearest_vectors_are_found(embeddings, spread):
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((12, 24))
    drawn = (centres[rng.integers(0, 12, 1500)] + spread * rng.standard_normal((1500, 24))).astype(np.float32)
    drawn[700:1200] = drawn[7]  # copies of one vector
    rows = [(i, v.tolist()) for i, v in enumerate(drawn)]
    table = embeddings([*rows, *rows[:5], *ODD])
    got = searched(nearest_neighbours(table, table.filter("vec_id % 50 = 0"), k=10, block_rows=400))
    want = brute_force(dict(enumerate(drawn.astype(np.float64))), range(0, 1500, 50), 10)
    want_ids = {q: {i for _, i in own} for q, own in want.items()}
    assert got.keys() - {9100} == want.keys() and 9100 not in got  # no other vector is as short
    assert all(len(own) == 10 for own in got.values())
    assert np.mean([len(want_ids[q] & {i for _, i in got[q]}) / 10 for q in want]) >= 0.98
    for q, own in got.items():
        assert own == sorted(own)
        assert all(s == pytest.approx(math.dist(drawn[q].tolist(), drawn[i].tolist()), abs=1e-12) for s, i in own)
    assert got[750] == [(0.0, i) for i in [7, *range(700, 709)]]  # ties go to the smaller id


def test_a_small_table_is_searched_whole(embeddings):
    rows = [(i, [float(i % 4), 1.0]) for i in range(7)]
    table = embeddings([*rows, (3, [3.0, 1.0])])
    got = searched(nearest_neighbours(table, table, k=10))
    assert got == brute_force({i: np.array(v) for i, v in rows}, range(7), 10)
    assert nearest_neighbours(table, table.filter("vec_id = 99")).count() == 0
    assert nearest_neighbours(table.limit(0), table).count() == 0


def test_components_are_uncorrelated_and_of_unit_width(embeddings):
    rng = np.random.default_rng(4)
    drawn = (rng.standard_normal((400, 24)) @ rng.standard_normal((24, 24)) * 0.3 + 2).astype(np.float32)
    drawn[200:300] = drawn[5]
    rows = [(i, v.tolist()) for i, v in enumerate(drawn)]
    got = whitened_embeddings(embeddings([*rows, rows[0], *(r for r in ODD if r[0] != 9003)]), components=3).toPandas()
    assert len(got) == 3 * 401 and set(got["vec_id"]) == set(range(400))
    x = np.floor(256 * drawn.astype(np.float64))
    fit = np.unique(x, axis=0)
    n, sums = len(fit), [int(s) for s in fit.sum(0)]
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert (got["n"] == n).all() and (got["identity_error"] < 1e-12).all()
    for component in (1, 2, 3):
        own = got[got["component"] == component].drop_duplicates("vec_id").sort_values("vec_id")
        want = (x - fit.mean(0)) @ vectors[:, -component] / np.sqrt(values[-component])
        want *= np.sign(want[0] * own["whitened"].iat[0])
        assert np.allclose(own["whitened"], want, atol=1e-9)
        assert np.allclose(own["explained"], values[-component] / values.sum(), rtol=1e-12)
        assert [int(d) for d in own["deviation"]] == [
            sum((n * int(c) - s) ** 2 for c, s in zip(row, sums)) for row in x]


def test_there_are_as_many_components_as_directions(embeddings):
    line = embeddings([(i, [i * 0.5, i * 1.0, 3.0]) for i in range(5)])
    got = whitened_embeddings(line).toPandas()
    assert set(got["component"]) == {1} and np.allclose(sorted(got["whitened"]), [-2**.5, -.5**.5, 0, .5**.5, 2**.5])
    assert whitened_embeddings(line.filter("vec_id = 2")).count() == 0
    assert whitened_embeddings(line.filter(F.lit(False))).count() == 0


def test_eigenvectors_of_a_wide_matrix():
    data = np.random.default_rng(1).standard_normal((300, 129)) * np.geomspace(1, 1e-4, 129)
    scatter = data.T @ data
    values, units = principal_components(scatter)
    assert np.allclose(values, np.linalg.eigvalsh(scatter)[::-1], rtol=1e-9)
    assert np.allclose(units.T @ units, np.eye(129), atol=1e-9)
    assert np.allclose(scatter @ units, units * values, atol=1e-12 * values[0])
