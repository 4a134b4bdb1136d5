"""Streaming jobs that detect missing acknowledgements and inactive workers.

Both update their tables when late data arrives, so neither needs a watermark or drops late rows.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lead, lit, when

from millrace.functions.times import interval_to_micros
from millrace.operators.ordered import RangeBuckets, last_seen
from millrace.operators.spans import build_partial_spans, merge_spans
from millrace.streaming.job import Job, Step
from millrace.streaming.upserts import KeyedTable, get_column_bounds
from millrace.telemetry.callbacks import is_kind, filter_by_kind

MESSAGE_KEY = ("worker_id", "topic", "partition_no", "msg_offset")
MESSAGE_SCHEMA = (
    "seq bigint, worker_id bigint, topic string, partition_no bigint, msg_offset bigint"
)

ACK_DEADLINE = timedelta(seconds=60)
MAX_IDLE_TIME = timedelta(minutes=10)


def acknowledgement_latencies(
    messages_df: DataFrame, deadline: timedelta = ACK_DEADLINE
) -> DataFrame:
    """Return each ``message_in`` with the latency to its next ``message_out``, in microseconds.

    The latency is null if the message is not acknowledged within ``deadline``.
    """
    # On a timestamp tie the acknowledgement sorts last, so the reverse scan sees it first.
    messages_df, range_buckets = RangeBuckets.stage(
        messages_df, MESSAGE_KEY, ["ts", "kind", "seq"]
    )
    next_ack_ts = last_seen(when(is_kind("message_out"), col("ts")))
    latency = col("ack_ts") - col("ts")
    return (
        range_buckets.running(
            messages_df, reverse=True, distinct=True, ack_ts=next_ack_ts
        )
        .filter(is_kind("message_in"))
        .select(
            "seq",
            *MESSAGE_KEY,
            when(latency <= deadline, interval_to_micros(latency)).alias("latency_us"),
        )
    )


def track_acknowledgements(
    telemetry_df: DataFrame, job: Job, deadline: timedelta = ACK_DEADLINE
) -> KeyedTable:
    """Maintain a table of received messages and their latencies, null while unacknowledged."""
    job.pin(deadline=deadline)
    history = job.history(
        "traffic", f"{MESSAGE_SCHEMA}, kind string, ts timestamp_ntz", "ts"
    )
    latencies = job.table(
        "latencies",
        f"{MESSAGE_SCHEMA}, latency_us bigint",
        ["seq"],
        combine=_min_ack_latencies,
    )

    def upsert_latencies(batch_df: DataFrame, batch_id: int) -> None:
        history_df = history.near(batch_df, batch_id, margin=deadline)
        related_df = history_df.join(
            batch_df.select(*MESSAGE_KEY).distinct(), list(MESSAGE_KEY)
        )
        latencies.upsert(
            acknowledgement_latencies(batch_df.unionByName(related_df), deadline),
            batch_id,
        )
        history.append(batch_df, batch_id)

    messages_df = filter_by_kind(telemetry_df, ["message_in", "message_out"]).dropna(
        subset=MESSAGE_KEY
    )
    job.run(
        [
            Step(
                "acknowledgements",
                messages_df.select(*history.columns),
                upsert_latencies,
            )
        ]
    )
    return latencies


def _min_ack_latencies(matches: DataFrame) -> DataFrame:
    """Keep each message's minimum latency, since late data can only reveal an earlier acknowledgement."""
    return matches.groupBy("seq", *MESSAGE_KEY).agg(
        F.min("latency_us").alias("latency_us")
    )


def silences(
    spans_df: DataFrame, max_idle_time: timedelta = MAX_IDLE_TIME
) -> DataFrame:
    """Return the gaps between each worker's activity spans.

    Includes an open-ended gap for any worker that has been idle for over ``max_idle_time``.
    """
    _, max_event_time = get_column_bounds(spans_df, "span_end")
    resumed_at = lead("span_start").over(
        Window.partitionBy("worker_id").orderBy("span_start")
    )
    return spans_df.select(
        "worker_id",
        col("span_end").alias("silent_from"),
        resumed_at.alias("resumed_at"),
    ).filter(
        col("resumed_at").isNotNull()
        | (max_event_time - col("silent_from") > max_idle_time)
    )


def track_silences(
    telemetry_df: DataFrame, job: Job, max_idle_time: timedelta = MAX_IDLE_TIME
) -> KeyedTable:
    """Maintain a table of worker inactivity alerts, closing or retracting them as rows arrive.

    The state holds one row per continuous span of a worker's activity.
    """
    job.pin(longest=max_idle_time)
    activity_state = job.memory(
        "activity", "worker_id bigint, span_start timestamp_ntz, span_end timestamp_ntz"
    )
    alert_key = ["worker_id", "silent_from"]
    alerts = job.table(
        "silence_alerts",
        "worker_id bigint, silent_from timestamp_ntz, resumed_at timestamp_ntz, deleted boolean",
        alert_key,
    )

    def upsert_alerts(batch_df: DataFrame, batch_id: int) -> None:
        spans_df = build_partial_spans(batch_df, ["worker_id"], "ts", max_idle_time)
        spans_df = spans_df.unionByName(activity_state.read(before=batch_id))
        activity_state.store(
            merge_spans(spans_df, ["worker_id"], max_idle_time), batch_id
        )
        current_df = silences(activity_state.read(), max_idle_time)
        stored_df = alerts.read(before=batch_id)
        changed_df = current_df.subtract(stored_df).withColumn("deleted", lit(False))
        retracted_df = stored_df.join(current_df, alert_key, "left_anti").withColumn(
            "deleted", lit(True)
        )
        alerts.upsert(changed_df.unionByName(retracted_df), batch_id)

    job.run([Step("silences", telemetry_df.select("worker_id", "ts"), upsert_alerts)])
    return alerts
