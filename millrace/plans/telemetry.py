"""Stream worker telemetry queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.session import new_scratch_path
from millrace.sources.tables import TELEMETRY
from millrace.streaming.job import Job
from millrace.telemetry import exposition, lag, liveness, reports
from millrace.telemetry.catalog import Catalog, Metric
from millrace.telemetry.monitor import Monitor

# Example user-defined metrics, one of each metric type.
CUSTOM_METRICS = Catalog(
    counters=[Metric("heartbeats", "Heartbeats of the worker.", {"heartbeat": 1})],
    gauges=[
        Metric(
            "last_http_status",
            "The status of the last web response.",
            {"web_request_end": 1},
            measure="status_code",
            keeps_last=True,
        )
    ],
    histograms=[
        Metric(
            "topic_runtime_ms",
            "Milliseconds spent on an event, by topic.",
            {"event_out": 1},
            {"topic": "topic"},
            measure="duration_ms",
            bounds=[1, 10, 100],
        )
    ],
)


def monitor_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each worker's ten counters and business KPI at the end of the stream."""
    monitor = Monitor(Job.scratch(spark, "monitor_counters"), ["counters"])
    return monitor.run(TELEMETRY.stream_in(spark, data_dir)).counters()


def monitor_gauges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each worker's eight gauges at the end of the stream."""
    monitor = Monitor(Job.scratch(spark, "monitor_gauges"), ["gauges"])
    return monitor.run(TELEMETRY.stream_in(spark, data_dir)).gauges()


def monitor_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each worker's eight cumulative latency histograms at the end of the stream."""
    monitor = Monitor(Job.scratch(spark, "monitor_histograms"), ["histograms"])
    return monitor.run(TELEMETRY.stream_in(spark, data_dir)).histograms()


def monitor_metrics_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each worker's full metrics page as text and return its numbered lines."""
    output_path = new_scratch_path(spark, "metrics_pages")
    return exposition.write_worker_pages(
        TELEMETRY.read_in(spark, data_dir), output_path
    )


def monitor_custom_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the samples of the three custom metrics from each worker's final metrics page."""
    job = Job.scratch(spark, "monitor_custom_metrics")
    monitor = Monitor(job, added=CUSTOM_METRICS).run(
        TELEMETRY.stream_in(spark, data_dir)
    )
    lines_df = monitor.write_pages(new_scratch_path(spark, "metrics_pages"))
    return exposition.parse_samples(
        lines_df.filter(
            lines_df.metric.isin([metric.name for metric in CUSTOM_METRICS])
        )
    )


def metrics_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write fleet-wide named counters and end offsets as Prometheus text and return the lines."""
    output_path = new_scratch_path(spark, "fleet_metrics")
    return exposition.write_fleet_gauges(
        TELEMETRY.read_in(spark, data_dir), output_path
    )


def message_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count received messages per topic and minute, with per-topic and overall rollups."""
    return reports.message_counts(TELEMETRY.read_in(spark, data_dir))


def stream_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return started and active event counts and mean runtime per stream label."""
    return reports.stream_event_counts(TELEMETRY.read_in(spark, data_dir))


def table_op_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reads, updates and deletes per state table."""
    return reports.table_operation_counts(TELEMETRY.read_in(spark, data_dir))


def send_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count attempted, completed and failed sends per topic."""
    return reports.send_outcomes(TELEMETRY.read_in(spark, data_dir))


def http_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count HTTP responses per status code in five-minute tumbling windows."""
    return reports.status_counts(TELEMETRY.read_in(spark, data_dir))


def latency_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate median and tail latencies per callback kind and hour."""
    return reports.latency_quantiles(TELEMETRY.read_in(spark, data_dir))


def in_flight_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of in-flight messages and events per worker."""
    return reports.in_flight_peaks(TELEMETRY.read_in(spark, data_dir))


def named_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fleet-wide totals for application-defined counters and the business KPI."""
    return reports.named_counters(TELEMETRY.read_in(spark, data_dir))


def rebalance_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count assignment outcomes and running or recovering rebalances per worker."""
    return reports.rebalance_status(TELEMETRY.read_in(spark, data_dir))


def rebalance_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status and duration of each rebalance on each worker."""
    return reports.rebalance_episodes(TELEMETRY.read_in(spark, data_dir))


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current consumer lag per partition."""
    return lag.current_lag(TELEMETRY.read_in(spark, data_dir))


def consumer_lag_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return consumer lag per topic at five-minute intervals."""
    return lag.lag_history(TELEMETRY.read_in(spark, data_dir))


def partition_rereads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count offset rewinds, worker reassignments and reprocessed messages per partition."""
    return lag.reprocessing_stats(TELEMETRY.read_in(spark, data_dir))


def message_ack_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each received message's ack latency, or null if it is not acked within a minute."""
    job = Job.scratch(spark, "message_ack_latency")
    return liveness.track_acknowledgements(
        TELEMETRY.stream_in(spark, data_dir), job
    ).read()


def worker_silence_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for workers that sent no telemetry for more than ten minutes."""
    job = Job.scratch(spark, "worker_silence_alerts")
    return liveness.track_silences(TELEMETRY.stream_in(spark, data_dir), job).read()
