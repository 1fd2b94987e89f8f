"""Aggregate helpers with the null and exactness rules the reports need."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

REVENUE_TYPE = "decimal(22,2)"


def count_where(cond: Column) -> Column:
    """Rows where ``cond`` is true; 0 (never null) when none is."""
    return F.count(F.when(cond, F.lit(1)))


def conditional_counts(conditions: Mapping[str, Column]) -> list[Column]:
    """One filtered count per named condition, computed in a single pass."""
    return [count_where(cond).alias(name) for name, cond in conditions.items()]


def revenue(col: str | Column) -> Column:
    """A money total in the published revenue type."""
    return (F.col(col) if isinstance(col, str) else col).cast(REVENUE_TYPE)
