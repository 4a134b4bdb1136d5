"""Expressions for ``timestamp_ntz`` columns that hold UTC timestamps.

``date_format``, ``date_trunc`` and ``timestampdiff`` convert through the session time zone and
shift timestamps that fall in a daylight saving gap. These expressions avoid that conversion.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    floor,
    left,
    length,
    lit,
    replace,
    substring,
    substring_index,
    timestamp_add,
    when,
    window,
)

EPOCH = datetime(1970, 1, 1)
MICROSECOND = timedelta(microseconds=1)
MILLISECOND = timedelta(milliseconds=1)

RFC_3339_PATTERN = (
    r"\A\d{4}-\d\d-\d\d[Tt]\d\d:\d\d:\d\d(\.\d+)?([Zz]|[+-]([01]\d|2[0-3]):[0-5]\d)\z"
)


def timestamp_literal(timestamp: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def epoch_millis(timestamp: datetime) -> int:
    """Convert a UTC datetime to milliseconds since the Unix epoch."""
    return (timestamp - EPOCH) // MILLISECOND


def interval_to_micros(interval: Column) -> Column:
    """Convert an interval to microseconds."""
    return (interval.cast("decimal(19,6)") * 1_000_000).cast("long")


def interval_to_millis(interval: Column) -> Column:
    """Convert an interval to whole milliseconds, rounding down."""
    return floor(interval.cast("decimal(19,6)") * 1_000).cast("long")


def days(interval: Column) -> Column:
    """Convert an interval to fractional days."""
    return interval_to_micros(interval) / (timedelta(days=1) // MICROSECOND)


def from_epoch_micros(micros: Column) -> Column:
    """Convert microseconds since the Unix epoch to a UTC timestamp."""
    return timestamp_add("MICROSECOND", micros, timestamp_literal(EPOCH))


def to_epoch_micros(timestamp: Column) -> Column:
    """Convert a UTC timestamp to microseconds since the Unix epoch."""
    return interval_to_micros(timestamp - timestamp_literal(EPOCH))


def format_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark windows, watermarks and triggers."""
    return f"{duration // MICROSECOND} microseconds"


def window_start(
    timestamp: Column, duration: timedelta, slide: timedelta | None = None
) -> Column:
    """Return the start of the timestamp's window. Sliding windows yield one row per window."""
    return window(
        timestamp, format_interval(duration), format_interval(slide or duration)
    )["start"]


def format_timestamp_seconds(timestamp: Column, separator: str = "T") -> Column:
    """Format a timestamp truncated to seconds, e.g. 2022-01-01T00:00:05."""
    truncated = substring_index(timestamp.cast("string"), ".", 1)
    return replace(truncated, lit(" "), lit(separator))


def parse_rfc3339(text: Column) -> Column:
    """Parse an RFC 3339 string into a UTC timestamp. Any other input yields null."""
    is_utc = substring(text, -1, 1).isin("Z", "z")
    local_text = left(text, length(text) - when(is_utc, 1).otherwise(6))
    local_time = replace(local_text, lit("t"), lit("T")).try_cast("timestamp_ntz")
    hours, minutes = (substring(text, start, 2).try_cast("int") for start in (-5, -2))
    offset = hours * 60 + minutes
    minutes_to_utc = (
        when(is_utc, 0).when(substring(text, -6, 1) == "-", offset).otherwise(-offset)
    )
    return when(
        text.rlike(RFC_3339_PATTERN),
        timestamp_add("MINUTE", minutes_to_utc, local_time),
    )
