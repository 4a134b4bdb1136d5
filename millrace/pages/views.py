"""Page view decoding and the aggregations built on it."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    struct,
    when,
    xxhash64,
)

from millrace.functions.times import window_start
from millrace.operators.graphs import page_rank
from millrace.operators.ordered import RangeBuckets, last_seen, running_count
from millrace.operators.records import JsonField, JsonRecordSchema, accepted

PAGE_VIEW_RECORD = JsonRecordSchema(
    page_id=JsonField("id", "string", nullable=False),
    user_name=JsonField("user", "string"),
)

VIEW_ORDER = ("msg_time", "partition_no", "msg_offset")
SESSION_GAP = timedelta(minutes=30)

# 2^14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
HLL_LG_CONFIG_K = 14


def decode_views(messages: DataFrame) -> DataFrame:
    """Decode messages into page views with ``page_id`` and ``user_name``, dropping invalid ones."""
    return accepted(PAGE_VIEW_RECORD.decode(messages)).select(
        *VIEW_ORDER, *PAGE_VIEW_RECORD.columns
    )


def view_counts(views: DataFrame) -> DataFrame:
    """Count views per page in a batch or streaming DataFrame."""
    return views.groupBy("page_id").agg(count("*").alias("views"))


def add_view_counts(counts: DataFrame) -> DataFrame:
    """Sum partial view counts per page."""
    return counts.groupBy("page_id").agg(F.sum("views").alias("views"))


def build_count_changelog(views: DataFrame) -> DataFrame:
    """Return each view with its page's running count, including the view itself."""
    staged, buckets = RangeBuckets.stage(
        views.select("page_id", *VIEW_ORDER), ["page_id"], VIEW_ORDER
    )
    running_counts = buckets.running(staged, views=running_count())
    return running_counts.select(
        "partition_no", "msg_offset", "page_id", "msg_time", "views"
    )


def count_views_by_sliding_window(
    views: DataFrame, window_duration: timedelta, slide_duration: timedelta
) -> DataFrame:
    """Count views per page and sliding window.

    Views are pre-aggregated per slide interval before being expanded into overlapping windows.
    """
    if window_duration % slide_duration:
        raise ValueError("the window's length must be a multiple of its slide")
    slide_counts = (
        views.withColumn("slide_start", window_start(col("msg_time"), slide_duration))
        .groupBy("page_id", "slide_start")
        .agg(count("*").alias("views"))
    )
    window_starts = window_start(col("slide_start"), window_duration, slide_duration)
    return add_window_counts(slide_counts.withColumn("window_start", window_starts))


def add_window_counts(counts: DataFrame) -> DataFrame:
    """Sum partial view counts per page and window."""
    return counts.groupBy("page_id", "window_start").agg(F.sum("views").alias("views"))


def daily_audience(views: DataFrame) -> DataFrame:
    """Compute the exact view count and a HyperLogLog sketch of users per page and date."""
    # Hash user names first because the sketch ignores empty strings.
    user_hash = when(col("user_name").isNotNull(), xxhash64("user_name"))
    return views.groupBy(
        "page_id", col("msg_time").cast("date").alias("view_date")
    ).agg(
        count("*").alias("views"),
        hll_sketch_agg(user_hash, HLL_LG_CONFIG_K).alias("sketch"),
    )


def estimate_audience(daily_sketches: DataFrame, period: Column) -> DataFrame:
    """Sum views and estimate distinct users per page and period. Periods must span whole days."""
    return daily_sketches.groupBy("page_id", period.alias("period")).agg(
        F.sum("views").alias("views"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("users"),
    )


def compute_page_rank(
    views: DataFrame, session_gap: timedelta = SESSION_GAP, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank over the observed page transitions, weighted by frequency.

    A transition is two consecutive views by the same user, of different pages and at most
    ``session_gap`` apart.
    """
    staged, buckets = RangeBuckets.stage(views, ["user_name"], VIEW_ORDER)
    previous_view = last_seen(struct("page_id", "msg_time")).before()
    edges = (
        buckets.running(
            staged.filter(col("user_name").isNotNull()), previous=previous_view
        )
        .filter(col("previous.page_id") != col("page_id"))
        .filter(col("msg_time") - col("previous.msg_time") <= session_gap)
        .groupBy(
            col("previous.page_id").alias("source"), col("page_id").alias("target")
        )
        .agg(count("*").alias("weight"))
    )
    nodes = staged.select(col("page_id").alias("node")).distinct()
    return page_rank(nodes, edges, damping).withColumnRenamed("node", "page_id")
