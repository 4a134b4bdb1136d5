"""Streaming jobs over a topic of page views."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from millrace.pages import sessions
from millrace.pages.views import (
    PAGE_VIEW_RECORD,
    VIEW_ORDER,
    SESSION_GAP,
    add_view_counts,
    add_window_counts,
    count_views_by_sliding_window,
    view_counts,
)
from millrace.sources.topics import Topic, republish
from millrace.streaming.job import BatchWriter, Job
from millrace.streaming.upserts import KeyedTable, get_column_bounds


def count_views(messages: DataFrame, job: Job) -> KeyedTable:
    """Maintain a running view count per page by upserting each micro-batch's counts.

    Decoding dominates the cost. A streaming aggregation would need a second query for the
    quarantine, and would therefore decode every message twice.
    """
    counts_table = job.table(
        "view_counts", "page_id string, views bigint", ["page_id"], add_view_counts
    )

    def upsert_batch(views: DataFrame, batch_id: int) -> None:
        counts_table.upsert(view_counts(views), batch_id)

    _run_view_consumer(messages, job, upsert_batch, ["page_id"])
    return counts_table


def count_recent_views(
    messages: DataFrame,
    job: Job,
    length: timedelta = timedelta(hours=1),
    slide: timedelta = timedelta(minutes=15),
) -> KeyedTable:
    """Maintain view counts per page in sliding windows.

    The table itself is the state, so arbitrarily late views are counted, and old windows are kept
    in Parquet instead of in a state store that could never evict them.
    """
    job.pin(length=length, slide=slide)
    windows_table = job.table(
        "view_windows",
        "page_id string, window_start timestamp_ntz, views bigint",
        ["page_id", "window_start"],
        combine=add_window_counts,
    )

    def upsert_batch(views: DataFrame, batch_id: int) -> None:
        windows_table.upsert(
            count_views_by_sliding_window(views, length, slide), batch_id
        )

    _run_view_consumer(messages, job, upsert_batch, ["page_id", "msg_time"])
    return windows_table


def rekey_views(
    messages: DataFrame, job: Job, key_field: str = "id", partitions: int = 8
) -> Topic:
    """Republish views unchanged but keyed by ``key_field``, so equal values share a partition."""
    columns_by_field = {
        field.name: column for column, field in PAGE_VIEW_RECORD.members.items()
    }
    if key_field not in columns_by_field:
        raise ValueError(f"a page view has no member {key_field!r}")
    job.pin(member=key_field)
    topic = job.topic(f"views_by_{key_field}", partitions)

    def republish_batch(views: DataFrame, batch_id: int) -> None:
        republish(
            views.withColumn("msg_key", col(columns_by_field[key_field])),
            topic,
            batch_id,
        )

    _run_view_consumer(
        messages,
        job,
        republish_batch,
        [*VIEW_ORDER, "msg_value", columns_by_field[key_field]],
    )
    return topic


def keep_sessions(
    messages: DataFrame, job: Job, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Maintain a table of user sessions, deleting those that a late view merges into others."""
    job.pin(pause=gap)
    table = job.table("sessions", sessions.SESSION_SCHEMA, sessions.SESSION_KEY)

    def upsert_batch(views: DataFrame, batch_id: int) -> None:
        def filter_merge_candidates(stored_df: DataFrame) -> DataFrame:
            # Sessions only grow, so if an older version passes this filter, newer ones do too.
            earliest, latest = get_column_bounds(views, "msg_time", margin=gap)
            in_range_df = stored_df.filter(
                (col("span_end") >= earliest) & (col("span_start") <= latest)
            )
            return in_range_df.join(
                views.select("user_name").distinct(), "user_name", "left_semi"
            )

        existing_df = table.read(before=batch_id, prune=filter_merge_candidates)
        partial_df = sessions.build_partial_sessions(views, gap)
        table.upsert(
            sessions.compute_session_changes(existing_df, partial_df, gap), batch_id
        )

    _run_view_consumer(
        messages, job, upsert_batch, [*VIEW_ORDER, *PAGE_VIEW_RECORD.columns]
    )
    return sessions.format_sessions(table.read())


def _run_view_consumer(
    messages: DataFrame, job: Job, write_batch: BatchWriter, required_cols: list[str]
) -> None:
    job.run(
        [
            job.screened(
                "views",
                PAGE_VIEW_RECORD.decode(messages),
                messages.columns,
                write_batch,
                required_cols,
            )
        ]
    )
