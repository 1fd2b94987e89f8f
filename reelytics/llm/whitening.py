"""Whiten embeddings: turn them so that their components are uncorrelated and equally wide.

The scatter of the centred vectors is summed by Spark.  What remains has only the size of
one vector by one vector: a pivoted Cholesky factor of the scatter, whose columns one-sided
Jacobi rotations make orthogonal.  Their lengths are then the eigenvalues' roots and their
directions the components.

Vectors are first rounded down to multiples of 1 / ``scale``, and equal ones are fitted
once, so a vector that half the table repeats doesn't bend the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelytics.session import written

WHITENED = ("component int, n long, deviation decimal(38,0), whitened double, explained double, "
            "identity_error double")


def pivoted_cholesky(matrix: np.ndarray, tolerance: float = 1e-13) -> np.ndarray:
    """Columns whose outer products sum to ``matrix``, largest remaining diagonal entry first.

    Each column has zeros at the pivots before it.  It ends when nothing above
    ``tolerance`` times the first pivot remains, which is the matrix's rank.
    """
    rest, columns = matrix.copy(), []
    least = tolerance * rest.diagonal().max(initial=0)
    for _ in range(len(rest)):
        pivot = int(rest.diagonal().argmax())
        if rest[pivot, pivot] <= least:
            break
        column = rest[:, pivot] / np.sqrt(rest[pivot, pivot])
        rest -= np.outer(column, column)
        rest[pivot] = rest[:, pivot] = 0
        columns.append(column)
    return np.array(columns).reshape(-1, len(matrix)).T


def orthogonal_columns(factor: np.ndarray, tolerance: float = 1e-15, sweeps: int = 60) -> np.ndarray:
    """``factor`` times the rotation that makes its columns orthogonal.

    Columns meet as in a tournament: each step rotates disjoint pairs, each sweep has
    every pair once.
    """
    turned = factor.copy()
    order = np.arange(factor.shape[1])
    if len(order) % 2:
        order = np.append(order, -1)  # sits out
    for _ in range(sweeps if factor.shape[1] > 1 else 0):
        worst = 0.0
        for _ in range(len(order) - 1):
            pairs = np.stack([order[:len(order) // 2], order[:len(order) // 2 - 1:-1]])
            a, b = pairs[:, (pairs >= 0).all(0)]
            x, y = turned[:, a], turned[:, b]
            xx, yy, xy = (x * x).sum(0), (y * y).sum(0), (x * y).sum(0)
            worst = max(worst, float((np.abs(xy) / np.sqrt(xx * yy)).max()))
            ratio = (yy - xx) / np.where(xy == 0, 1, 2 * xy)
            tangent = np.where(xy == 0, 0, np.where(ratio < 0, -1, 1) / (np.abs(ratio) + np.hypot(1, ratio)))
            cosine = 1 / np.hypot(1, tangent)
            turned[:, a], turned[:, b] = cosine * (x - tangent * y), cosine * (tangent * x + y)
            order = np.concatenate([order[:1], order[-1:], order[1:-1]])
        if worst <= tolerance * len(factor):
            break
    return turned


def principal_components(scatter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues above zero of a scatter matrix, largest first, and their unit vectors as columns.

    Of each vector and its opposite, that with a positive largest entry is taken.
    """
    turned = orthogonal_columns(pivoted_cholesky(scatter))
    lengths = np.sqrt((turned * turned).sum(0))
    order = np.argsort(-lengths, kind="stable")
    units = turned[:, order] / lengths[order]
    largest = np.abs(units).argmax(0) if units.size else np.empty(0, int)
    return lengths[order] ** 2, units * np.sign(units[largest, np.arange(len(largest))])


def scatter_matrix(rows: DataFrame, vector: str, centre: np.ndarray) -> np.ndarray:
    """Sum over ``rows`` of (vector - centre) times its transpose."""

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((len(centre), len(centre)))
        for batch in batches:
            if len(batch):
                centred = np.stack(batch[vector]) - centre
                total += centred.T @ centred
        yield pd.DataFrame({"cell": np.arange(total.size), "part": total.ravel()})

    cells = (rows.select(vector).mapInPandas(partial, "cell int, part double")
             .groupBy("cell").agg(F.sum("part").alias("total")).toPandas())
    sums = np.zeros(len(centre) ** 2)
    sums[cells["cell"]] = cells["total"]
    return sums.reshape(len(centre), len(centre))


def whitened_column(vector: Column, mean: np.ndarray, weights: np.ndarray) -> Column:
    """(``vector`` - ``mean``) times ``weights``, as an array."""

    @F.pandas_udf("array<double>")
    def whitened(vectors: pd.Series) -> pd.Series:
        return pd.Series(list((np.stack(vectors) - mean) @ weights) if len(vectors) else [], dtype="object")

    return whitened(vector)


def whitened_embeddings(embeddings: DataFrame, components: int = 4, scale: int = 256, id_col: str = "vec_id",
                        vector_col: str = "embedding") -> DataFrame:
    """One row per vector and component: id, component, n, deviation, whitened, explained, identity_error.

    ``n`` is the number of different rounded vectors, ``deviation`` the exact squared
    distance of n times the vector from the sum of all, ``whitened`` the vector's place
    along the component in standard deviations, ``explained`` the component's share of
    the variance, and ``identity_error`` how far the covariance of the whitened vectors is
    from that of independent unit ones.

    Rows without a vector, with a null or non-finite entry, or with another number of
    entries than most vectors are left out.  Repeated rows each give their rows.  There
    are fewer components when the vectors vary in fewer directions, and none, hence no
    rows, when they are all equal or the table is empty.
    """
    entries = F.col(vector_col).cast("array<double>")
    usable = F.forall(entries, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    rows = (embeddings.filter(usable)
            .select(F.col(id_col).alias("_id"), F.transform(entries, lambda c: F.floor(c * scale)).alias("x")))
    fit = written(rows.select("x").distinct(), "whitening-fit")
    sizes = fit.groupBy(F.size("x").alias("entries")).agg(F.count("*").alias("n"))
    common = sizes.filter("entries > 0").orderBy(F.desc("n"), "entries").first()
    if common is None:
        return embeddings.limit(0).select(F.col(id_col), *[F.lit(None).cast(t).alias(c) for c, t in
                                                           (f.rsplit(" ", 1) for f in WHITENED.split(", "))])
    size, n = common
    rows, fit = rows.filter(F.size("x") == size), fit.filter(F.size("x") == size)
    sums = fit.select(F.posexplode("x")).groupBy("pos").agg(F.sum(F.col("col").cast("decimal(28,0)")).alias("total"))
    totals = [int(total) for _, total in sorted(sums.collect())]  # one row per entry of a vector
    mean = np.array([t / n for t in totals])
    scatter = scatter_matrix(fit, "x", mean)
    values, units = principal_components(scatter)
    values, units = values[:components], units[:, :components]
    weights = units / np.sqrt(values / n)
    check = scatter_matrix(fit.select(whitened_column(F.col("x"), mean, weights).alias("w")), "w", np.zeros(len(values)))
    error = float(np.abs(check / n - np.eye(len(values))).max(initial=0))

    total_of = F.array(*[F.lit(t).cast("decimal(38,0)") for t in totals])
    off = F.zip_with("x", total_of, lambda x, t: x.cast("decimal(19,0)") * F.lit(n).cast("decimal(18,0)") - t)
    deviation = F.aggregate(off, F.lit(0).cast("decimal(38,0)"),
                            lambda total, d: (total + (d * d).cast("decimal(38,0)")).cast("decimal(38,0)"))
    shares = F.array(*[F.lit(float(v)) for v in values / scatter.trace()])
    return (rows.withColumn("deviation", deviation).withColumn("w", whitened_column(F.col("x"), mean, weights))
            .select(F.col("_id").alias(id_col), "deviation", F.posexplode("w").alias("at", "whitened"))
            .select(id_col, (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation",
                    "whitened", shares[F.col("at")].alias("explained"), F.lit(error).alias("identity_error")))
