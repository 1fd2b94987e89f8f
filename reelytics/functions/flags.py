"""The renter activity flag: 1 is active, 0 inactive, anything else neither."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_active(col: str | Column = "active") -> Column:
    return _col(col) == 1


def is_inactive(col: str | Column = "active") -> Column:
    return _col(col) == 0


def is_other_activity(col: str | Column = "active") -> Column:
    """True for null or any value other than 0 and 1."""
    c = _col(col)
    return c.isNull() | ~c.isin(0, 1)


def mark(cond: Column) -> Column:
    """1 where ``cond`` holds, null otherwise (a CASE without ELSE)."""
    return F.when(cond, F.lit(1))
