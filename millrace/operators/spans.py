"""Gap-based sessionization: group events into activity spans, which late events may merge."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from millrace.functions.times import window_start


def build_partial_spans(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap: timedelta,
    *aggregates: Column,
) -> DataFrame:
    """Pre-aggregate events into one partial span per key and tumbling window of length ``gap``.

    Events in the same window are always within the gap, so a plain aggregation is enough. Even a
    skewed key produces at most one row per window in its time range.
    """
    return (
        events.withColumn("_window", window_start(col(time_col), gap))
        .groupBy(*keys, "_window")
        .agg(
            F.min(time_col).alias("span_start"),
            F.max(time_col).alias("span_end"),
            *aggregates,
        )
        .drop("_window")
    )


def merge_spans(
    spans: DataFrame, keys: Sequence[str], gap: timedelta, *aggregates: Column
) -> DataFrame:
    """Merge a key's partial or existing spans that overlap or are at most ``gap`` apart."""
    window = Window.partitionBy(*keys).orderBy("span_start", "span_end")
    prev_max_end = F.max("span_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_span = prev_max_end.isNull() | (col("span_start") - prev_max_end > gap)
    return (
        spans.withColumn("_opening", when(is_new_span, col("span_start")))
        .withColumn("span_start", F.max("_opening").over(window))
        .groupBy(*keys, "span_start")
        .agg(F.max("span_end").alias("span_end"), *aggregates)
    )
