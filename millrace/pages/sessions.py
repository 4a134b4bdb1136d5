"""Sessionization: group each user's page views into sessions separated by an inactivity gap.

Spark's ``session_window`` needs a watermark on a stream, which would drop late views and withhold
open sessions. Instead, stored sessions are merged with each micro-batch, however late its views.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from millrace.operators.spans import build_partial_spans, merge_spans
from millrace.pages.views import VIEW_ORDER

VIEW_TYPE = "struct<msg_time: timestamp_ntz, partition_no: bigint, msg_offset: bigint, page_id: string>"
SESSION_SCHEMA = (
    "user_name string, span_start timestamp_ntz, span_end timestamp_ntz, views bigint, "
    f"first_view {VIEW_TYPE}, last_view {VIEW_TYPE}, deleted boolean"
)
SESSION_KEY = ("user_name", "span_start")


def build_partial_sessions(views: DataFrame, gap: timedelta) -> DataFrame:
    """Pre-aggregate views into partial sessions, skipping views without a user."""
    view = struct(*VIEW_ORDER, "page_id")
    return build_partial_spans(
        views.filter(col("user_name").isNotNull()),
        ["user_name"],
        "msg_time",
        gap,
        count("*").alias("views"),
        F.min(view).alias("first_view"),
        F.max(view).alias("last_view"),
    )


def compute_session_changes(
    existing_df: DataFrame, partial_df: DataFrame, gap: timedelta
) -> DataFrame:
    """Merge existing and partial sessions into upserts, with tombstones for superseded sessions."""
    merged_df = merge_spans(
        existing_df.unionByName(partial_df),
        ["user_name"],
        gap,
        F.sum("views").alias("views"),
        F.min("first_view").alias("first_view"),
        F.max("last_view").alias("last_view"),
    )
    tombstones = existing_df.join(merged_df, list(SESSION_KEY), "left_anti").withColumn(
        "deleted", lit(True)
    )
    return merged_df.withColumn("deleted", lit(False)).unionByName(tombstones)


def format_sessions(sessions: DataFrame) -> DataFrame:
    """Project stored sessions to the output schema, including entry and exit pages."""
    return sessions.select(
        "user_name",
        col("span_start").alias("session_start"),
        col("span_end").alias("session_end"),
        "views",
        col("first_view.page_id").alias("entry_page"),
        col("last_view.page_id").alias("exit_page"),
    )
