"""Ordering, top-k and dense-rank operators that stay distributed.

Order specs are lists of ``Key`` items.  Every operator here avoids pulling
an unbounded set of rows into a single task:

* ``top_k`` is a sort plus limit, which Spark runs as a per-partition top-k
  followed by a merge of at most ``k`` rows per partition.
* ``top_one_per_group`` is a hash aggregate taking the minimum of a sort-key
  struct, so it combines map-side and a hot group costs one row per task.
* ``keep_top_dense`` keeps the rows whose measure is among the ``n`` largest
  distinct values.  The threshold comes from a scalar subquery over the
  distinct values, not from a window over all rows.
* ``dense_rank_all`` numbers the distinct measure values in range-partitioned
  order, adds per-partition offsets, and joins the ranks back.
* ``keep_top_dense_per_group`` is a partitioned dense-rank filter; Spark adds
  a partial group limit before the shuffle, so each task sends only its own
  top rows of each group.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Key:
    """One sort key: column name, direction and where nulls go."""

    col: str
    descending: bool = False
    nulls_first: bool = False

    def column(self) -> Column:
        c = F.col(self.col)
        if self.descending:
            return c.desc_nulls_first() if self.nulls_first else c.desc_nulls_last()
        return c.asc_nulls_first() if self.nulls_first else c.asc_nulls_last()

    def min_parts(self) -> list[Column]:
        """Struct fields whose ascending minimum realises this key.

        Numeric measures only for descending keys (they are negated).
        """
        c = F.col(self.col)
        null_rank = c.isNotNull() if self.nulls_first else c.isNull()
        return [null_rank, -c if self.descending else c]


def desc(col: str, nulls_first: bool = False) -> Key:
    return Key(col, descending=True, nulls_first=nulls_first)


def asc(col: str, nulls_first: bool = False) -> Key:
    return Key(col, descending=False, nulls_first=nulls_first)


def sort_by(df: DataFrame, order: Sequence[Key]) -> DataFrame:
    return df.orderBy(*[k.column() for k in order])


def top_k(df: DataFrame, order: Sequence[Key], k: int) -> DataFrame:
    """The first ``k`` rows in ``order``; ties at the cut are broken by ``order`` alone."""
    return sort_by(df, order).limit(k)


def top_one_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Key],
                      payload: Sequence[str]) -> DataFrame:
    """For each group, the single row that comes first in ``order``.

    Output: the group columns plus ``payload`` columns.  Implemented as one
    aggregate of ``min(struct(sort keys..., payload...))``.
    """
    parts: list[Column] = []
    for i, key in enumerate(order):
        a, b = key.min_parts()
        parts += [a.alias(f"_k{i}a"), b.alias(f"_k{i}b")]
    parts += [F.col(p).alias(f"_p_{p}") for p in payload]
    best = df.groupBy(*group).agg(F.min(F.struct(*parts)).alias("_best"))
    return best.select(*group, *[F.col(f"_best._p_{p}").alias(p) for p in payload])


def dense_threshold(df: DataFrame, measure: str, n: int) -> Column:
    """Scalar subquery: the ``n``-th largest distinct non-null value of ``measure``."""
    distinct_values = df.select(measure).where(F.col(measure).isNotNull()).distinct()
    return distinct_values.orderBy(F.col(measure).desc()).limit(n).agg(F.min(measure)).scalar()


def keep_top_dense(df: DataFrame, measure: str, n: int) -> DataFrame:
    """Rows whose ``measure`` is among the ``n`` largest distinct values (ties kept)."""
    if n < 1:
        return df.limit(0)
    return df.where(F.col(measure) >= dense_threshold(df, measure, n))


def keep_top_dense_per_group(df: DataFrame, group: Sequence[str], measure: str, n: int) -> DataFrame:
    """Within each group, rows whose ``measure`` has dense rank at most ``n`` (descending)."""
    w = Window.partitionBy(*group).orderBy(F.col(measure).desc())
    return df.withColumn("_rank", F.dense_rank().over(w)).where(F.col("_rank") <= n).drop("_rank")


def running_totals(values: DataFrame, order: Column, partitions: int | None = None) -> DataFrame:
    """(_value, _upto): the sum of ``_weight`` over all values up to and including each one.

    ``values`` holds each ``_value`` once, with its ``_weight``.  Fully
    distributed: the values are range-partitioned in ``order`` and summed
    within their partition; each partition's offset is the sum of the
    partitions before it (a table of one row per partition).  No step gathers
    the values in one task.

    Sums and offsets must come from one set of range boundaries, which
    are drawn from a sample.  Both are computed from the same exchange,
    which Spark runs once per query and reuses; the exchange has a fixed
    partition count, so adaptive execution neither coalesces it nor reads it
    locally.  If exchange reuse is switched off, the summed values are
    pinned with ``checkpoint()`` instead.
    """
    spark = values.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    inside = Window.partitionBy("_part").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    summed = (values.repartitionByRange(parts, order)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_pos", F.sum("_weight").over(inside)))
    if spark.conf.get("spark.sql.exchange.reuse", "true").lower() != "true":
        summed = summed.checkpoint()
    sizes = summed.groupBy("_part").agg(F.max("_pos").alias("_n"))
    offsets = sizes.select("_part", F.coalesce(
        F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("_offset"))
    return (summed.join(F.broadcast(offsets), "_part")
            .select("_value", (F.col("_offset") + F.col("_pos")).cast("bigint").alias("_upto")))


def dense_rank_all(df: DataFrame, measure: str, rank_col: str, nulls_first: bool = False,
                   partitions: int | None = None) -> DataFrame:
    """Add ``rank_col``: dense rank of ``measure`` descending over all rows.

    The distinct values are numbered by ``running_totals``; rows pick up their
    rank through a null-safe equi-join on the value.
    """
    value = F.col("_value")
    order = value.desc_nulls_first() if nulls_first else value.desc_nulls_last()
    values = df.select(F.col(measure).alias("_value")).distinct().withColumn("_weight", F.lit(1))
    ranked = running_totals(values, order, partitions).withColumnRenamed("_upto", rank_col)
    return df.join(ranked, df[measure].eqNullSafe(ranked["_value"]), "inner").drop("_value")


def share_score(df: DataFrame, measure: str, shares: int = 5) -> Column:
    """Score from 1 (lowest) to ``shares`` of ``measure`` among all rows of ``df``.

    A score is 1 + floor(shares * L / N) for L of N rows with a strictly smaller
    value, so equal values share a score.  Only the bounds between the scores,
    one row, are looked up per row.  ``measure`` must not be null.
    """
    values = df.groupBy(F.col(measure).alias("_value")).agg(F.count(F.lit(1)).alias("_weight"))
    rows = df.agg(F.count(F.lit(1))).scalar()
    bounds = running_totals(values, F.col("_value").asc()).agg(F.struct(*[
        F.min(F.when(F.col("_upto") * shares >= rows * s, F.col("_value"))).alias(f"b{s}")
        for s in range(1, shares)]).alias("bounds")).scalar()
    above = [F.when(F.col(measure) > bounds[f"b{s}"], 1).otherwise(0) for s in range(1, shares)]
    return sum(above, F.lit(1)).cast("bigint")
