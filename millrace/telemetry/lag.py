"""Consumer lag, based on the latest reported offsets rather than the largest, as offsets can rewind."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, max_by, struct, when

from millrace.functions.times import window_start
from millrace.operators.joins import forward_fill
from millrace.operators.ordered import RangeBuckets, last_seen, running_max
from millrace.session import materialize
from millrace.telemetry.callbacks import is_kind, filter_by_kind

PARTITION_KEY = ("topic", "partition_no")


def current_lag(telemetry_df: DataFrame) -> DataFrame:
    """Return the end, committed and read offsets and lag of each partition with a known end offset."""
    offset_kinds = {
        "end_offset": "tp_end_offset",
        "committed_offset": "tp_commit",
        "read_offset": "message_in",
    }
    return (
        _filter_offset_reports(telemetry_df, *offset_kinds.values())
        .groupBy(*PARTITION_KEY)
        .agg(
            *[
                max_by("msg_offset", _seq_if_kind(kind)).alias(name)
                for name, kind in offset_kinds.items()
            ]
        )
        .filter(col("end_offset").isNotNull())
        .withColumn("offset_lag", col("end_offset") - col("committed_offset"))
    )


def lag_history(
    telemetry_df: DataFrame, interval: timedelta = timedelta(minutes=5)
) -> DataFrame:
    """Return each topic's lag at the end of every interval in which any offset was reported."""
    kinds = ("tp_end_offset", "tp_commit")
    latest_reports = [
        struct(
            F.max(_seq_if_kind(kind)),
            max_by("msg_offset", _seq_if_kind(kind)).alias("offset"),
        )
        for kind in kinds
    ]
    interval_offsets_df = materialize(
        _filter_offset_reports(telemetry_df, *kinds)
        .withColumn("mark_time", window_start(col("ts"), interval) + interval)
        .groupBy(*PARTITION_KEY, "mark_time")
        .agg(*[report.alias(kind) for report, kind in zip(latest_reports, kinds)])
    )
    running_window = Window.partitionBy(*PARTITION_KEY).orderBy("mark_time")
    end_offset, committed_offset = (
        F.max(kind).over(running_window)["offset"] for kind in kinds
    )
    return (
        forward_fill(
            interval_offsets_df,
            PARTITION_KEY,
            "mark_time",
            lag=end_offset - committed_offset,
        )
        .filter(col("lag").isNotNull())
        .groupBy("topic", "mark_time")
        .agg(
            count("*").alias("partition_count"),
            F.sum("lag").alias("total_lag"),
            F.max("lag").alias("max_lag"),
        )
    )


def reprocessing_stats(telemetry_df: DataFrame) -> DataFrame:
    """Count messages, rereads, offset rewinds and worker handovers per partition.

    A message counts as reread if its offset is at or below the highest offset read before it.
    """
    offset = col("msg_offset")
    worker_id = col("worker_id")
    reads_df = _filter_offset_reports(telemetry_df, "message_in").select(
        *PARTITION_KEY, "seq", offset, worker_id
    )
    with_previous_df = RangeBuckets.fit(reads_df, PARTITION_KEY, ["seq"]).running(
        reads_df,
        distinct=True,
        furthest=running_max(offset).before(),
        last_offset=last_seen(offset).before(),
        last_worker=last_seen(worker_id).before(),
    )
    return with_previous_df.groupBy(*PARTITION_KEY).agg(
        count("*").alias("messages"),
        count_if(offset <= col("furthest")).alias("reread_messages"),
        count_if(offset <= col("last_offset")).alias("rewinds"),
        count_if(worker_id != col("last_worker")).alias("handovers"),
    )


def _filter_offset_reports(telemetry_df: DataFrame, *kinds: str) -> DataFrame:
    return filter_by_kind(telemetry_df, kinds).dropna(
        subset=[*PARTITION_KEY, "msg_offset"]
    )


def _seq_if_kind(kind: str) -> Column:
    return when(is_kind(kind), col("seq"))
