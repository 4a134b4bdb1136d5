"""Conversion of local timestamps to UTC using per-row time zone names."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import col, convert_timezone, expr, lit, when

FIXED_OFFSET_PATTERN = r"\A[+-]((0\d|1[0-7]):[0-5]\d|18:00)\z"

# tz database zones that Java accepts but omits from `ZoneId.getAvailableZoneIds()`.
UNLISTED_ZONES = ("EST", "HST", "MST")


@cache
def zone_names() -> tuple[str, ...]:
    """Return the time zone names supported by Spark's JVM."""
    zone_ids = (
        SparkSession.active()._jvm.java.time.ZoneId.getAvailableZoneIds().toString()
    )
    return (*sorted(zone_ids.strip("[]").split(", ")), *UNLISTED_ZONES)


def local_to_utc(timestamp: Column, zone_column: str) -> Column:
    """Convert a local timestamp to UTC. An unknown zone yields null instead of failing the job."""
    zone = col(zone_column)
    is_valid_zone = expr(f"`{zone_column}` IN {zone_names()}") | zone.rlike(
        FIXED_OFFSET_PATTERN
    )
    return convert_timezone(when(is_valid_zone, zone), lit("UTC"), timestamp)
