"""Reports on deduplicated earthquake events."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat_ws,
    count,
    count_if,
    floor,
    greatest,
    least,
    lit,
    when,
)

from millrace.functions.geo import is_valid_coordinate
from millrace.functions.text import escape_newlines, fill_null_text
from millrace.functions.times import MILLISECOND, epoch_millis, from_epoch_micros
from millrace.operators.ordered import RangeBuckets, running_sum
from millrace.quakes.backfill import SLICE_KEY, EventService, filter_complete_slices
from millrace.quakes.feed import events, flatten, get_latest_events, parse_responses
from millrace.session import materialize

REPORT_FIELDS = ("time_ms", "place", "cdi", "tsunami")
SEVERE_LEVELS = ("orange", "red")
CELL_KEY = ("lat_cell", "lon_cell")


def alert_report(
    polls: DataFrame, level: str, start: date, run_date: date
) -> DataFrame:
    """Return events currently at alert ``level`` between the two dates' UTC midnights, inclusive."""
    start_ms = _midnight_ms(start)
    end_ms = _midnight_ms(run_date)
    return (
        events(polls, *REPORT_FIELDS, "alert")
        .filter((col("alert") == level) & col("time_ms").between(start_ms, end_ms))
        .withColumn("tsunami", col("tsunami").try_cast("int"))
        .drop("alert")
    )


def write_alert_report(
    polls: DataFrame, output_path: str, level: str, start: date, run_date: date
) -> DataFrame:
    """Write the alert report for recorded polls as text and return its rows."""
    return write_report_lines(alert_report(polls, level, start, run_date), output_path)


def fetch_alerts(
    spark: SparkSession,
    service: EventService,
    level: str,
    start: date,
    run_date: date,
    slice_length: timedelta = timedelta(hours=6),
) -> DataFrame:
    """Build the alert report by querying the feed directly. Raise if any slice is incomplete.

    Returns one row per event, with the alert level and time range of a request that returned it.
    """
    start_ms = _midnight_ms(start)
    end_ms = _midnight_ms(run_date)
    step_ms = slice_length // MILLISECOND
    slice_end = least(col("id") + step_ms - 1, lit(end_ms))
    slices = (
        spark.range(start_ms, end_ms + 1, step_ms)
        .select("id", slice_end)
        .toDF(*SLICE_KEY)
    )
    raw_responses = materialize(service.fetch(slices, alertlevel=level))
    if (
        missing_count := len(range(start_ms, end_ms + 1, step_ms))
        - filter_complete_slices(raw_responses).count()
    ):
        raise RuntimeError(f"{missing_count} slices of the report could not be fetched")
    responses = parse_responses(
        raw_responses, ["event_id", "updated_ms", *REPORT_FIELDS]
    )
    features = flatten(
        responses.withColumnRenamed("offset", "poll_id"), keep=[*SLICE_KEY, "poll_id"]
    )
    request_start, request_end = (
        from_epoch_micros(col(name) * 1_000) for name in SLICE_KEY
    )
    return (
        get_latest_events(features, [*REPORT_FIELDS, *SLICE_KEY])
        .select("event_id", *REPORT_FIELDS, lit(level), request_start, request_end)
        .toDF("event_id", *REPORT_FIELDS, "asked_level", "asked_from", "asked_to")
        .withColumn("tsunami", col("tsunami").try_cast("int"))
    )


def write_report_lines(report: DataFrame, output_path: str) -> DataFrame:
    """Write an alert report to a new directory, one line per event, and return its rows."""
    report = materialize(report)
    fields = [fill_null_text(col(name).cast("string")) for name in REPORT_FIELDS]
    report.select(escape_newlines(concat_ws(" ", *fields))).write.text(output_path)
    return report


def summarize_by_grid_cell(polls: DataFrame) -> DataFrame:
    """Return event counts and the maximum and exact median magnitude per one-degree grid cell.

    The median is computed from cumulative counts per magnitude, so no single task has to hold
    all of a cell's events.
    """
    counts_by_magnitude = (
        events(polls, "latitude", "longitude", "mag", "alert", "tsunami")
        .filter(is_valid_coordinate(col("latitude"), col("longitude")))
        .groupBy(
            floor("latitude").cast("int").alias("lat_cell"),
            floor("longitude").cast("int").alias("lon_cell"),
            "mag",
        )
        .agg(
            count("*").alias("events"),
            count("mag").alias("measured"),
            count_if(col("alert").isin(*SEVERE_LEVELS)).alias("severe"),
            count_if(col("tsunami") == 1).alias("tsunamis"),
        )
    )
    staged, buckets = RangeBuckets.stage(counts_by_magnitude, CELL_KEY, ["mag"])
    cumulative_count = running_sum(col("measured"))
    ranked = buckets.running(
        staged, up_to=cumulative_count, total=cumulative_count.overall()
    )
    count_below = col("up_to") - col("measured")
    count_above = col("total") - col("up_to")
    is_median = 2 * greatest(count_below, count_above) <= col("total")
    return ranked.groupBy(*CELL_KEY).agg(
        F.sum("events").alias("events"),
        F.max("mag").alias("max_mag"),
        avg(when(is_median, col("mag"))).alias("median_mag"),
        F.sum("severe").alias("severe"),
        F.sum("tsunamis").alias("tsunamis"),
    )


def _midnight_ms(day: date) -> int:
    return epoch_millis(datetime.combine(day, time()))
