"""Approximate aggregates with stated error bounds.

* ``heavy_hitters``: frequent keys of a weighted stream.  Every task keeps a
  Misra-Gries summary of at most ``k`` counters of its own partition; the
  summaries are then summed per key by an ordinary shuffle aggregate.  A
  summary underestimates a count by at most ``N_p / (k + 1)`` for a
  partition of total weight ``N_p``, so the sum of the summaries is off by at
  most ``N / (k + 1)``.  With ``k = ceil(1 / eps)`` every estimate is within
  ``eps * N`` below the truth, and keeping estimates of at least
  ``(phi - eps) * N`` returns every key of true weight ``phi * N`` or more and
  none below ``(phi - eps) * N``.
* Quantiles and distinct counts use Spark's own mergeable sketches
  (``percentile_approx`` and ``approx_count_distinct``), which also combine
  map-side.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _summarize(keys: Sequence[str], weight: str, k: int):
    """The per-task summariser, built as a closure so tasks need only pandas."""
    cols = list(keys)

    def prune(counts: pd.DataFrame) -> pd.DataFrame:
        # Misra-Gries reduction: subtract the (k+1)-th largest count, keep positives.
        if len(counts) <= k:
            return counts
        cut = counts["_est"].nlargest(k + 1).iloc[-1]
        counts = counts.assign(_est=counts["_est"] - cut)
        return counts[counts["_est"] > 0]

    def combine(pdf: pd.DataFrame) -> pd.DataFrame:
        return pdf.groupby(cols, dropna=False, sort=False, as_index=False)["_est"].sum()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary: pd.DataFrame | None = None
        for pdf in batches:
            if pdf.empty:
                continue
            part = combine(pdf.rename(columns={weight: "_est"}))
            if summary is not None:
                part = combine(pd.concat([summary, part], ignore_index=True))
            summary = prune(part)
        if summary is not None and len(summary):
            yield summary.astype({"_est": "int64"})[[*cols, "_est"]]
    return run


def heavy_hitters(df: DataFrame, keys: Sequence[str], weight: str, phi: float, eps: float) -> DataFrame:
    """Keys whose total ``weight`` is at least ``phi`` of the whole, with estimates.

    Returns ``keys`` plus ``est`` (bigint); see the module text for the bounds.
    """
    if not 0 < eps < phi <= 1:
        raise ValueError("need 0 < eps < phi <= 1")
    k = math.ceil(1.0 / eps)
    fields = [f for f in df.schema.fields if f.name in keys]
    schema = T.StructType([*fields, T.StructField("_est", T.LongType())])
    summaries = df.select(*keys, F.col(weight).cast("long").alias(weight)).mapInPandas(
        _summarize(keys, weight, k), schema)
    merged = summaries.groupBy(*keys).agg(F.sum("_est").alias("est"))
    total = df.agg(F.sum(weight)).scalar()
    return merged.where(F.col("est") >= total * F.lit(phi - eps))
