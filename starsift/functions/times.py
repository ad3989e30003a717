"""Timestamp parsing and bucketing for review dates. Always uses UTC, regardless of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    lit,
    timestamp_add,
    timestamp_seconds,
    unix_seconds,
    when,
    year,
)

from starsift.functions.text import strip

WINDOW_MINUTES = 5

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MINUTES_PER_DAY = 24 * 60

_DAY = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME = r"[ T]\d\d:\d\d:\d\d(?:\.\d+)?"
_ZONE = r"(?:Z|[+-]\d\d:\d\d)"


def review_time(date: Column) -> Column:
    """Parse an ISO date with optional time, fractional seconds and offset as a timestamp, or null if invalid.

    The time defaults to midnight and the offset to UTC. Leading and trailing whitespace is ignored.
    """
    trimmed = strip(date)
    with_offset = (
        # Fast path: nearly every date matches the first branch, which skips trimming.
        when(date.rlike(rf"^{_DAY}{_TIME}\z"), concat(date, lit("Z")))
        .when(trimmed.rlike(rf"^{_DAY}{_TIME}\z"), concat(trimmed, lit("Z")))
        .when(trimmed.rlike(rf"^{_DAY}\z"), concat(trimmed, lit("T00:00:00Z")))
        .when(trimmed.rlike(rf"^{_DAY}{_TIME}{_ZONE}\z"), trimmed)
    )
    return with_offset.try_cast("timestamp")


def period_index(timestamp: Column, minutes: int) -> Column:
    """Return the index of the ``minutes``-long period containing ``timestamp``, counted from the Unix epoch."""
    return floor(unix_seconds(timestamp) / (60 * minutes))


def period_start(index: Column, minutes: int) -> Column:
    """Return the start timestamp of the period with the given `period_index`."""
    return timestamp_seconds(index * (60 * minutes))


def window_start(timestamp: Column, minutes: int = WINDOW_MINUTES) -> Column:
    """Round ``timestamp`` down to a multiple of ``minutes``."""
    return period_start(period_index(timestamp, minutes), minutes)


def utc_day(timestamp: Column) -> Column:
    return date_from_unix_date(period_index(timestamp, MINUTES_PER_DAY).cast("int"))


def utc_year(timestamp: Column) -> Column:
    return year(utc_day(timestamp))


def review_year(date: Column) -> Column:
    """Return the calendar year of a review date, or null if it cannot be parsed."""
    return utc_year(review_time(date))


def format_utc_timestamp(timestamp: Column) -> Column:
    """Format ``timestamp`` as ``yyyy-MM-dd HH:mm:ss``."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_add("SECOND", unix_seconds(timestamp), epoch).cast("string")
