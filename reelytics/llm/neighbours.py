"""Find nearest neighbours by counting collisions in many one-dimensional projections.

Vectors are projected on random directions, and each projection is a sorted array.  A
window around the query's own value opens in every array, as wide as the distance that
is searched; the distance then grows step by step, so all its windows are read from the
same arrays.  A vector near the query falls into nearly every window, a distant one into
fewer, so only vectors that collide with the query often enough are compared with it.
The search ends when the k nearest found lie within the searched distance.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PROJECTIONS = 64
# Half a window's width, per searched distance: 90% of the vectors at that distance fall into it.
HALF_WIDTH = 1.645
# A vector is compared when it lies in this share of the windows.
THRESHOLD = 0.8
GROWTH = 2.0
FOUND = "query_id long, vec_id long, score double"


class ProjectedVectors:
    """A block of vectors, sorted along every projection."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.directions = np.random.default_rng(7).standard_normal((vectors.shape[1], PROJECTIONS))
        places = (vectors @ self.directions).T
        self.order = np.argsort(places, axis=1, kind="stable").astype(np.int32)
        self.places = np.take_along_axis(places, self.order, axis=1)

    def first_distance(self, centre: float, k: int) -> float:
        """A distance whose window in the first array holds about ``k`` vectors."""
        at = int(np.searchsorted(self.places[0], centre))
        near = np.abs(self.places[0, max(0, at - k):at + k] - centre)
        return float(near.max(initial=0)) / HALF_WIDTH or 1e-6

    def nearest(self, own_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and distances of the ``k`` nearest vectors but the query's own, ties by smaller id."""
        centres = query @ self.directions
        low = np.array([np.searchsorted(p, c) for p, c in zip(self.places, centres)])
        high = low.copy()
        hits = np.zeros(len(self.ids), np.uint8)
        waiting = self.ids != own_id
        ids, distances = np.empty(0, np.int64), np.empty(0)
        distance = self.first_distance(centres[0], k)
        while True:
            for i, (places, order, centre) in enumerate(zip(self.places, self.order, centres)):
                left, right = np.searchsorted(places, (centre - HALF_WIDTH * distance, centre + HALF_WIDTH * distance))
                hits[order[left:low[i]]] += 1
                hits[order[high[i]:right]] += 1
                low[i], high[i] = min(left, low[i]), max(right, high[i])
            near = np.flatnonzero((hits >= THRESHOLD * PROJECTIONS) & waiting)
            if len(near):
                waiting[near] = False
                apart = self.vectors[near] - query
                ids = np.concatenate([ids, self.ids[near]])
                distances = np.concatenate([distances, np.sqrt((apart * apart).sum(1))])
                best = np.lexsort((ids, distances))[:k]
                ids, distances = ids[best], distances[best]
            if (len(ids) == k and distances[-1] <= distance) or not waiting.any():
                return ids, distances
            distance *= GROWTH
            if len(ids) == k:  # no farther than what is already found
                distance = min(distance, float(distances[-1]))


def usable_vector(vector: Column) -> Column:
    """Whether a vector has entries, all of them finite and not all zero."""
    entries = vector.cast("array<double>")
    return (F.forall(entries, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
            & F.exists(entries, lambda c: c != 0))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "vec_id",
                       vector_col: str = "embedding", block_rows: int = 10_000) -> DataFrame:
    """The ``k`` nearest of ``vectors`` to each of ``queries``: query_id, rank, vec_id, score.

    ``score`` is the Euclidean distance in double precision; ties go to the smaller id.
    A query's own id is no neighbour of it.  Both tables are cut into blocks of about
    ``block_rows`` rows by a hash of the id, and every block of queries meets every block
    of vectors in a task of its own, so no task or broadcast grows with the tables.

    Null and zero vectors, vectors with a null or non-finite entry and rows with a null id
    take no part; vectors only meet others with as many entries.  Repeated rows count
    once; of different vectors with one id, one counts.  Other columns are not read.  An
    empty table gives an empty table.
    """

    def blocks(df: DataFrame) -> tuple[DataFrame, Column, int]:
        rows = df.filter(F.col(id_col).isNotNull() & usable_vector(F.col(vector_col))).select(
            F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
        many = max(1, round(rows.count() / block_rows))
        return rows.withColumn("entries", F.size("vector")), F.pmod(F.xxhash64("id"), F.lit(many)), many

    candidates, candidate_block, candidate_blocks = blocks(vectors)
    asked, query_block, query_blocks = blocks(queries)

    def every(many: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(many - 1)))

    keys = ["entries", "query_block", "vector_block"]
    candidates = (candidates.withColumn("vector_block", candidate_block.cast("int"))
                  .withColumn("query_block", every(query_blocks)))
    asked = asked.withColumn("query_block", query_block.cast("int")).withColumn("vector_block", every(candidate_blocks))

    def search(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(rows):
            queries, rows = (one_per_id(df) for df in (queries, rows))
            index = ProjectedVectors(rows["id"].to_numpy(), np.stack(rows["vector"]))
            for own_id, vector in zip(queries["id"], queries["vector"]):
                ids, distances = index.nearest(own_id, vector, k)
                found.append(pd.DataFrame({"query_id": own_id, "vec_id": ids, "score": distances}))
        return pd.concat(found) if found else pd.DataFrame(columns=["query_id", "vec_id", "score"])

    found = asked.groupBy(*keys).cogroup(candidates.groupBy(*keys)).applyInPandas(search, FOUND)
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def one_per_id(rows: pd.DataFrame) -> pd.DataFrame:
    """One row of each id: of different vectors, the smallest in byte order."""
    if rows["id"].is_unique:
        return rows
    return (rows.assign(data=[v.tobytes() for v in rows["vector"]]).sort_values(["id", "data"])
            .drop_duplicates("id"))
