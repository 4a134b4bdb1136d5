"""Build feed poll requests and audit polls for coverage gaps and missed events."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    count_distinct,
    count_if,
    lit,
    timestamp_add,
    when,
)

from millrace.functions.times import format_timestamp_seconds, window_start
from millrace.functions.zones import local_to_utc
from millrace.operators.ordered import RangeBuckets, running_max
from millrace.operators.records import accepted
from millrace.quakes.feed import flatten, parse_responses
from millrace.sources.web import build_url

# Defaults for pollers that don't record a lookback or time zone.
DEFAULT_LOOKBACK_S = 5
DEFAULT_ZONE = "Asia/Shanghai"


def local_start() -> Column:
    """Return the start of a poll's lookback window in the poller's local time."""
    lookback = coalesce("lookback_s", lit(DEFAULT_LOOKBACK_S)).cast("long")
    return timestamp_add("SECOND", -lookback, "host_time")


def add_utc_time(polls: DataFrame, output_column: str, local_time: Column) -> DataFrame:
    """Add ``local_time`` converted to UTC, or null if the poller's time zone is unrecognized."""
    with_zone = polls.withColumn("_zone", coalesce("host_zone", lit(DEFAULT_ZONE)))
    return with_zone.withColumn(output_column, local_to_utc(local_time, "_zone")).drop(
        "_zone"
    )


def compute_start_times(polls: DataFrame) -> DataFrame:
    """Return the ``start_time`` each poll sends to the feed, as a UTC string to the second."""
    with_start = add_utc_time(polls, "start", local_start())
    return with_start.select(
        "poll_id", format_timestamp_seconds(col("start")).alias("start_time")
    )


def with_urls(polls: DataFrame) -> DataFrame:
    """Add the ``url`` that queries the feed at ``address`` for each poll's lookback window.

    Feed ranges include both bounds, so the window ends one millisecond before the poll's own
    second, where the next window starts. No range can be built for an unrecognized time zone.
    """
    with_bounds = add_utc_time(
        add_utc_time(polls, "_start", local_start()), "_now", col("host_time")
    )
    last_second = format_timestamp_seconds(col("_now") - timedelta(seconds=1))
    url = build_url(
        concat("address", lit("/query")),
        format="geojson",
        starttime=format_timestamp_seconds(col("_start")),
        endtime=concat(last_second, lit(".999")),
    )
    return with_bounds.withColumn("url", url).drop("_start", "_now")


def count_records_per_poll(polls: DataFrame) -> DataFrame:
    """Return each poll's outcome and feature count: 0 if empty, null if failed or unreadable."""
    return parse_responses(polls).select(
        "poll_id",
        col("verdict").alias("outcome"),
        array_size("features").cast("long").alias("records"),
    )


def find_coverage_gaps(polls: DataFrame) -> DataFrame:
    """Return the local time intervals, per poller, that no successful poll covered."""
    intervals = (
        accepted(parse_responses(polls))
        .filter(local_start() <= col("host_time"))
        .withColumn("gap_end", window_start(local_start(), timedelta(seconds=1)))
        .select("poller_id", "gap_end", "poll_id", "host_time")
    )
    intervals, buckets = RangeBuckets.stage(
        intervals, ["poller_id"], ["gap_end", "poll_id"]
    )
    return (
        buckets.running(intervals, gap_start=running_max(col("host_time")).before())
        .filter(col("gap_start") < col("gap_end"))
        .select("poller_id", "gap_start", "gap_end")
    )


def find_mispublished_events(polls: DataFrame) -> DataFrame:
    """Return events that are missed or duplicated by publishing only each response's last feature."""
    responses = parse_responses(polls, ["event_id", "mag"])
    responses = responses.withColumn("last_no", array_size("features") - 1)
    times_published = col("times_published")
    return (
        flatten(responses, keep=["poll_id", "last_no"])
        .filter(col("event_id").isNotNull())
        .groupBy("event_id")
        .agg(
            count_distinct("poll_id").alias("polls_seen"),
            count_if(col("feature_no") == col("last_no")).alias("times_published"),
            F.max("mag").alias("max_mag"),
        )
        .filter(times_published != 1)
        .withColumn(
            "verdict", when(times_published == 0, "missed").otherwise("repeated")
        )
    )
