"""Rental durations as built-in column expressions.

Rental and return times are wall-clock values without zone, so elapsed time
is plain subtraction: no daylight-saving shift applies.  Everything is
computed from whole microseconds; hours are never truncated to whole units,
and totals are summed exactly before the one division that makes them hours.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600_000_000

# Exact micro-second totals are summed as decimals: a 64-bit sum would
# overflow past about 2.5 billion rental hours in one group.
EXACT_MICROS = "decimal(20,0)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _interval_micros(interval: Column) -> Column:
    return (interval.cast("decimal(20,6)") * F.lit(MICROS_PER_SECOND)).cast(EXACT_MICROS)


def duration_micros(start: str | Column = "rental_date", end: str | Column = "return_date") -> Column:
    """Elapsed microseconds from ``start`` to ``end``; negative if ``end`` is earlier, null if either is null.

    Computed from the day-time interval ``end - start``, which for
    timestamps without zone is plain wall-clock arithmetic.  (``timestamp_diff``
    would first convert both values through the session time zone and shift
    wall-clock times that fall in a daylight-saving gap.)
    """
    return _interval_micros(duration_interval(start, end)).cast("bigint")


def duration_interval(start: str | Column = "rental_date", end: str | Column = "return_date") -> Column:
    """``end - start`` as a day-to-second interval with microsecond precision."""
    return _col(end) - _col(start)


def duration_seconds(start: str | Column = "rental_date", end: str | Column = "return_date") -> Column:
    """Exact elapsed seconds with six decimals, as ``decimal(20,6)``."""
    return duration_interval(start, end).cast("decimal(20,6)")


def duration_hours(start: str | Column = "rental_date", end: str | Column = "return_date") -> Column:
    """Elapsed hours as a double: 90 minutes gives 1.5."""
    return duration_micros(start, end) / F.lit(float(MICROS_PER_HOUR))


def exact_micros(start: str | Column = "rental_date", end: str | Column = "return_date") -> Column:
    """Elapsed microseconds typed for exact summation."""
    return _interval_micros(duration_interval(start, end))


def micros_to_hours(total: str | Column) -> Column:
    """Turn an exact micro-second total into hours (double), dividing once."""
    return _col(total).cast("double") / F.lit(float(MICROS_PER_HOUR))


MICROS_PER_DAY = 86_400_000_000


def wall_clock_micros(ts: str | Column) -> Column:
    """Micro-seconds from 1970-01-01 00:00 to a wall-clock timestamp (no zone)."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return duration_micros(epoch, _col(ts))


def event_time(ts: str | Column) -> Column:
    """A wall-clock timestamp as a zoned event time, read as UTC.

    Streaming watermarks need zoned timestamps.  Reading the wall clock as
    UTC keeps calendar-day windows on wall-clock midnights whatever the
    session time zone, and no daylight-saving shift enters.
    """
    return F.timestamp_micros(wall_clock_micros(ts))


def event_day(ts: str | Column) -> Column:
    """The calendar day of an ``event_time`` value."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))
