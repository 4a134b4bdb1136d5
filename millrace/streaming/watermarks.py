"""Tumbling window aggregations with watermark-based expiry."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, timestamp_micros, unix_micros, window

from millrace.functions.times import from_epoch_micros, format_interval, to_epoch_micros

# By default, a window is 10 seconds long and expires one minute after it ends.
WINDOW_LENGTH = timedelta(seconds=10)
WINDOW_EXPIRY = timedelta(seconds=60)


def aggregate_tumbling_windows(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    *aggregates: Column,
    length: timedelta = WINDOW_LENGTH,
    expiry: timedelta = WINDOW_EXPIRY,
) -> DataFrame:
    """Aggregate rows per key and ``window_start``.

    On a stream in append mode, a window is emitted and evicted from state once the latest event
    time across all keys is ``expiry`` past its end; later batches can't update it. On a static
    DataFrame, windows never expire.
    """
    event_time = timestamp_micros(to_epoch_micros(col(time_col)))
    return (
        df.withColumn("_instant", event_time)
        .withWatermark("_instant", format_interval(expiry))
        .groupBy(
            *keys, window("_instant", format_interval(length)).alias("window_start")
        )
        .agg(*aggregates)
        .withColumn(
            "window_start", from_epoch_micros(unix_micros("window_start.start"))
        )
    )
