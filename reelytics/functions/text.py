"""Text expressions: display names and code-point pattern matching."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default city segments: label -> LIKE pattern ('%' is any run of characters).
DEFAULT_SEGMENTS: dict[str, str] = {"A% condition": "A%", "%-% condition": "%-%"}


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def display_name(first: str | Column = "first_name", last: str | Column = "last_name") -> Column:
    """``first + ' ' + last`` with a null part taken as empty; the space is always there."""
    return F.concat(F.coalesce(_col(first), F.lit("")), F.lit(" "), F.coalesce(_col(last), F.lit("")))


def like_pattern(col: str | Column, pattern: str) -> Column:
    """Case-sensitive LIKE on stored code points; no trimming or normalization.

    ``_`` and ``%`` keep their LIKE meaning.  A null value never matches.
    """
    return _col(col).like(pattern)


def matching_labels(col: str | Column, segments: Mapping[str, str]) -> Column:
    """Array of the segment labels whose pattern ``col`` matches (possibly empty).

    A value may match several segments; it then carries all their labels, so
    exploding the array keeps the overlap while a one-pass join feeds every
    segment.
    """
    if not segments:
        return F.array().cast("array<string>")
    tags = [F.when(like_pattern(col, pat), F.lit(label)) for label, pat in segments.items()]
    return F.array_compact(F.array(*tags))
