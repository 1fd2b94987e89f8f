"""Deal documents to shards along a Hilbert curve through their metadata.

Source, language and size are each cut into equally full ranges.  The ranges' numbers
are a cell of a cube, and a Hilbert curve visits its cells so that neighbours on the
curve are neighbours in every dimension.  Shards are runs of the curve with equal
numbers of rows: each covers a small box, so readers can skip most shards for a filter
on any of the dimensions.
"""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelytics.session import written

BITS = 5
GROUP_ROWS = 20_000


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position on the Hilbert curve of each row of ``cells`` (coordinates under 2**bits).

    The curve is followed from the coarsest bit down: every level reflects and swaps
    the axes below it, then the Gray code of the bits is undone.
    """
    axes = cells.astype(np.int64).T.copy()
    dims = len(axes)
    for level in range(bits - 1, 0, -1):
        below = (1 << level) - 1
        for d in range(dims):
            high = (axes[d] >> level & 1).astype(bool)
            swap = np.where(high, 0, (axes[0] ^ axes[d]) & below)
            axes[0] ^= np.where(high, below, swap)
            axes[d] ^= swap
    for d in range(1, dims):
        axes[d] ^= axes[d - 1]
    flip = np.zeros_like(axes[0])
    for level in range(bits - 1, 0, -1):
        flip ^= np.where(axes[-1] >> level & 1, (1 << level) - 1, 0)
    axes ^= flip
    index = np.zeros_like(axes[0])
    for level in range(bits - 1, -1, -1):
        for d in range(dims):
            index = index << 1 | axes[d] >> level & 1
    return index


def text_rank(column: Column, least: str | None, greatest: str | None) -> Column:
    """A number that orders texts by their first seven bytes after what all have in common; null comes first.

    ``least`` and ``greatest`` are the column's extremes: all values begin as both do.
    """
    common = len(os.path.commonprefix([(t or "").encode("utf-8", "surrogatepass") for t in (least, greatest)]))
    digits = F.substring(F.rpad(F.hex(column), 2 * common + 14, "0"), 2 * common + 1, 14)
    return F.coalesce(F.conv(digits, 16, 10).cast("long"), F.lit(-1))


def curve_column(docs: DataFrame, dimensions: list[Column], bits: int = BITS) -> Column:
    """Curve position of each row, with every dimension cut into 2**bits equally full ranges."""
    shares = [i / 2**bits for i in range(1, 2**bits)]
    cuts = docs.select(*[F.percentile_approx(d, shares, 10_000).alias(f"cuts{i}")
                         for i, d in enumerate(dimensions)]).first()
    cells = [sum(((d > F.lit(cut)).cast("int") for cut in own or []), F.lit(0))
             for d, own in zip(dimensions, cuts)]

    @F.pandas_udf("long")
    def curve(*axes: pd.Series) -> pd.Series:
        return pd.Series(hilbert_index(np.column_stack(axes), bits))

    return curve(*cells)


def shard_rows(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Per row of ``docs``: doc_id, size, text_crc32, curve, shard and slot.

    Shards differ by one row at most, and slots count from 0 in each.  Rows are numbered
    along the curve without sorting them in one place: cells are split into groups of
    about ``GROUP_ROWS`` rows by a hash of the id, so a cell that holds most rows is
    numbered by many tasks; only the groups' sizes are added up in order.  Null texts count
    as empty, null sources and languages come first in their dimension, repeated rows
    each get a slot, an empty table gives an empty table.
    """
    text = F.coalesce("text", F.lit(""))
    size = F.octet_length(text).cast("long") + 1
    seen = docs.agg(F.count("*"), *[f(c) for c in ("source", "lang") for f in (F.min, F.max)]).first()
    total = seen[0]
    curve = curve_column(docs, [text_rank(F.col("source"), *seen[1:3]), text_rank(F.col("lang"), *seen[3:5]), size])
    groups = max(1, total // GROUP_ROWS)
    rows = written(docs.select("doc_id", size.alias("size"), F.crc32(text).alias("text_crc32"), curve.alias("curve"),
                               F.pmod(F.xxhash64("doc_id"), F.lit(groups)).alias("part")), "curve-rows")
    sizes = rows.groupBy("curve", "part").agg(F.count("*").alias("n"))
    cells = sizes.groupBy("curve").agg(F.sum("n").alias("cell_n"))  # at most 2**15 rows
    before = Window.orderBy("curve").rowsBetween(Window.unboundedPreceding, -1)
    cells = cells.select(F.col("curve").alias("cell"), F.coalesce(F.sum("cell_n").over(before), F.lit(0)).alias("first"))
    inside = Window.partitionBy("curve").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (sizes.withColumn("skip", F.coalesce(F.sum("n").over(inside), F.lit(0)))
              .join(cells, F.col("curve") == F.col("cell"))
              .select(F.col("curve").alias("of_curve"), F.col("part").alias("of_part"),
                      (F.col("first") + F.col("skip")).alias("start")))
    number = F.row_number().over(Window.partitionBy("curve", "part").orderBy("doc_id", "text_crc32"))
    small, larger = divmod(total, shards)
    edge = larger * (small + 1)
    at = F.col("at")
    shard = F.when(at < edge, F.floor(at / (small + 1))).otherwise(larger + F.floor((at - edge) / max(1, small)))
    first = F.col("shard") * small + F.least("shard", F.lit(larger))
    return (rows.withColumn("number", number)
            .join(starts, (F.col("curve") == F.col("of_curve")) & (F.col("part") == F.col("of_part")))
            .withColumn("at", F.col("start") + F.col("number") - 1)
            .withColumn("shard", shard.cast("int"))
            .select("doc_id", "size", "text_crc32", "curve", "shard", (at - first).cast("long").alias("slot")))
