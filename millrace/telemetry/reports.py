"""Reports on stored telemetry, aggregated fleet-wide or over each worker's ordered callbacks."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    min_by,
    percentile_approx,
    struct,
    try_divide,
    when,
)

from millrace.functions.literals import translate
from millrace.functions.numbers import finite_or_null
from millrace.functions.times import interval_to_micros, window_start
from millrace.operators.ordered import RangeBuckets, running_max, running_sum
from millrace.telemetry.callbacks import (
    TABLE_OPERATIONS,
    get_distinct_callbacks,
    is_kind,
    filter_by_kind,
    add_prefix,
    stream_label,
)
from millrace.telemetry.catalog import IN_FLIGHT_GAUGES, NAMED_COUNTS
from millrace.telemetry.metrics import cast_total_to_long

SEND_OUTCOMES = {
    "send_initiated": "attempts",
    "send_completed": "completed",
    "send_error": "errors",
}
REBALANCE_KINDS = (
    "rebalance_start",
    "rebalance_return",
    "rebalance_end",
    "assignment_error",
)
QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}


def message_counts(telemetry: DataFrame) -> DataFrame:
    """Count received messages per topic and ``minute``, per ``topic``, and overall (``all``)."""
    per_minute_df = (
        get_distinct_callbacks(telemetry, ["message_in"], "topic", "ts")
        .withColumn("minute_start", window_start(col("ts"), timedelta(minutes=1)))
        .groupBy("topic", "minute_start")
        .agg(count("*").alias("messages"))
    )
    # Unlike a rollup, this produces the grand total row even if there are no messages.
    levels = expr(
        "stack(3, 'minute', topic, minute_start, 'topic', topic, NULL, 'all', NULL, NULL)"
    )
    zero_total_df = telemetry.sparkSession.sql("SELECT 'all' AS level, 0 AS messages")
    return (
        per_minute_df.select(levels.alias("level", "topic", "minute_start"), "messages")
        .unionByName(zero_total_df, allowMissingColumns=True)
        .groupBy("level", "topic", "minute_start")
        .agg(F.sum("messages").alias("messages"))
    )


def stream_event_counts(telemetry: DataFrame) -> DataFrame:
    """Return the started and active event counts and the mean runtime per stream label."""
    runtime = when(is_kind("event_out"), finite_or_null(col("duration_ms")))
    per_name_df = (
        get_distinct_callbacks(
            telemetry, ["event_in", "event_out"], "item_name", "duration_ms"
        )
        .filter(col("item_name").isNotNull())
        .groupBy("item_name")
        .agg(
            count_if(is_kind("event_in")).alias("started"),
            count_if(is_kind("event_out")).alias("ended"),
            count(runtime).alias("timed"),
            F.sum(runtime).alias("runtime_ms"),
        )
    )
    return per_name_df.groupBy(
        stream_label(col("item_name")).alias("stream_label")
    ).agg(
        F.sum("started").alias("events"),
        (F.sum("started") - F.sum("ended")).alias("active"),
        try_divide(F.sum("runtime_ms"), F.sum("timed")).alias("mean_runtime_ms"),
    )


def table_operation_counts(telemetry: DataFrame) -> DataFrame:
    """Count reads, updates and deletes per state table."""
    return _counts_by_kind(telemetry, TABLE_OPERATIONS, "item_name", "table")


def send_outcomes(telemetry: DataFrame) -> DataFrame:
    """Count attempted, completed, failed and unresolved sends per topic, with the error rate."""
    resolved = col("completed") + col("errors")
    return _counts_by_kind(telemetry, SEND_OUTCOMES, "topic", "topic").withColumns(
        {
            "unresolved": col("attempts") - resolved,
            "error_rate": try_divide("errors", resolved),
        }
    )


def status_counts(
    telemetry: DataFrame, window_duration: timedelta = timedelta(minutes=5)
) -> DataFrame:
    """Count web responses per window and status code, with each code's share of its window."""
    window_total = F.sum("responses").over(Window.partitionBy("window_start"))
    return (
        get_distinct_callbacks(telemetry, ["web_request_end"], "ts", "status_code")
        .filter(col("status_code").isNotNull())
        .withColumn("window_start", window_start(col("ts"), window_duration))
        .groupBy("window_start", "status_code")
        .agg(count("*").alias("responses"))
        .withColumn("share", col("responses") / window_total)
    )


def latency_quantiles(telemetry: DataFrame, accuracy: int = 5_000) -> DataFrame:
    """Estimate median and tail latencies per kind and hour, to a rank error of ``1 / accuracy``."""
    approx_quantiles = percentile_approx(
        "duration_ms", list(QUANTILES.values()), accuracy
    )
    return (
        telemetry.filter(finite_or_null(col("duration_ms")).isNotNull())
        .withColumn("hour_start", window_start(col("ts"), timedelta(hours=1)))
        .select("seq", "kind", "hour_start", "duration_ms")
        .distinct()
        .groupBy("kind", "hour_start")
        .agg(count("*").alias("observations"), approx_quantiles.alias("quantiles"))
        .withColumns(
            {name: col("quantiles")[index] for index, name in enumerate(QUANTILES)}
        )
        .drop("quantiles")
    )


def in_flight_peaks(telemetry: DataFrame) -> DataFrame:
    """Return each worker's peak in-flight messages and events, and when each first occurred."""
    gauge_by_kind = {
        kind: gauge.name for gauge in IN_FLIGHT_GAUGES for kind in gauge.kinds
    }
    weight_by_kind = {
        kind: weight
        for gauge in IN_FLIGHT_GAUGES
        for kind, weight in gauge.kinds.items()
    }
    deltas_df = filter_by_kind(telemetry, gauge_by_kind).select(
        "worker_id",
        "seq",
        translate("kind", gauge_by_kind).alias("gauge"),
        translate("kind", weight_by_kind, "int").alias("change"),
    )
    range_buckets = _fit_worker_slices(deltas_df).within("gauge")
    # Bitwise NOT reverses the sort order of seq, so max breaks ties by the earliest peak.
    peak = F.max(struct("level", bitwise_not("seq").alias("inverted")))
    return (
        range_buckets.running(
            deltas_df, distinct=True, level=running_sum(col("change"))
        )
        .groupBy("worker_id", "gauge")
        .agg(
            peak["level"].alias("peak"),
            bitwise_not(peak["inverted"]).alias("peak_seq"),
            F.sum("change").alias("final_value"),
        )
    )


def rebalance_status(telemetry: DataFrame) -> DataFrame:
    """Count each worker's assignments by outcome and its running and recovering rebalances."""
    kinds = (*REBALANCE_KINDS, "assignment_completed")
    started, returned, ended, failed, completed = (
        count_if(is_kind(kind)) for kind in kinds
    )
    return (
        get_distinct_callbacks(telemetry, kinds, "worker_id")
        .groupBy("worker_id")
        .agg(
            completed.alias("assignments_completed"),
            failed.alias("assignment_errors"),
            (started - returned).alias("rebalancing"),
            (returned - ended).alias("recovering"),
        )
    )


def named_counters(telemetry: DataFrame) -> DataFrame:
    """Return fleet-wide totals for each application counter and the KPI, whose name is null."""
    is_named = is_kind("count")
    increment = coalesce(when(is_named, col("n")), lit(1)).cast("decimal(20,0)")
    totals_df = (
        get_distinct_callbacks(telemetry, ["count", "customer_hit"], "item_name", "n")
        .filter(~is_named | col("item_name").isNotNull())
        .groupBy(
            when(is_named, NAMED_COUNTS.name).otherwise("kpi").alias("metric"),
            when(is_named, col("item_name")).alias("name"),
        )
        .agg(F.sum(increment).alias("total"))
    )
    return cast_total_to_long(totals_df, "total")


def rebalance_episodes(telemetry: DataFrame) -> DataFrame:
    """Return the status and durations of each rebalance, up to the worker's next rebalance."""

    def first_timestamp(kind: str) -> Column:
        return min_by("ts", when(is_kind(kind), col("seq")))

    started_at, returned_at, ended_at = map(first_timestamp, REBALANCE_KINDS[:3])
    status = when(ended_at.isNotNull(), "done").when(
        returned_at.isNotNull(), "recovering"
    )
    last_start_seq = running_max(when(is_kind("rebalance_start"), col("seq")))
    events_df = filter_by_kind(telemetry, REBALANCE_KINDS).select(
        "worker_id", "seq", "kind", "ts"
    )
    return (
        _fit_worker_slices(events_df)
        .running(events_df, distinct=True, start_seq=last_start_seq)
        .filter(col("start_seq").isNotNull())
        .groupBy("start_seq", "worker_id")
        .agg(
            started_at.alias("started_at"),
            interval_to_micros(returned_at - started_at).alias("return_us"),
            interval_to_micros(ended_at - started_at).alias("end_us"),
            count_if(is_kind("assignment_error")).alias("assignment_errors"),
            status.otherwise("started").alias("status"),
        )
    )


def _fit_worker_slices(telemetry: DataFrame) -> RangeBuckets:
    return RangeBuckets.fit(telemetry, ["worker_id"], ["seq"])


def _counts_by_kind(
    telemetry: DataFrame, column_by_kind: dict[str, str], name_column: str, prefix: str
) -> DataFrame:
    """Return one row per prefixed name, with a count column for each callback kind."""
    return (
        get_distinct_callbacks(telemetry, column_by_kind, name_column)
        .filter(col(name_column).isNotNull())
        .groupBy(add_prefix(prefix, name_column).alias(f"{prefix}_label"))
        .agg(
            *[
                count_if(is_kind(kind)).alias(column)
                for kind, column in column_by_kind.items()
            ]
        )
    )
