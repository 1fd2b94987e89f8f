"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import written


def smallest_reachable(links: DataFrame) -> DataFrame:
    """For every node of ``links`` (a, b: long), the smallest node it can reach.

    Each round points every node to its smallest neighbour's smallest neighbour and
    merges it into that node.  Links inside a merged node vanish, so the graph shrinks
    until no link is left; only the question whether any is left reaches the driver.
    Returns (node, label); an empty table of links gives an empty table.
    """
    links = written(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                    .filter("a < b").distinct(), "links")
    ends = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    labels = ends.select("node", F.col("node").alias("label"))
    while not links.isEmpty():
        both = links.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"),
                                                                         F.col("a").alias("b")))).alias("l"))
        near = written(both.groupBy(F.col("l.a").alias("node"))
                       .agg(F.least(F.first("l.a"), F.min("l.b")).alias("near")), "nearest")
        next_near = near.select(F.col("node").alias("via"), F.col("near").alias("root"))
        merged = written(near.join(next_near, near.near == next_near.via).select("node", "root"), "merged")
        of_a = merged.select(F.col("node").alias("a"), F.col("root").alias("root_a"))
        of_b = merged.select(F.col("node").alias("b"), F.col("root").alias("root_b"))
        of_label = merged.select(F.col("node").alias("label"), "root")
        labels = written(labels.join(of_label, "label", "left")
                         .select("node", F.coalesce("root", "label").alias("label")), "labels")
        links = written(links.join(of_a, "a").join(of_b, "b").filter("root_a <> root_b")
                        .select(F.least("root_a", "root_b").alias("a"), F.greatest("root_a", "root_b").alias("b"))
                        .distinct(), "links")
    return labels
