"""Streaming job that incrementally updates per-worker metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from millrace.session import cached
from millrace.streaming.job import Job, Step
from millrace.telemetry import metrics
from millrace.telemetry.catalog import BUILT_IN_METRICS, DEFAULT_BUCKET_BOUNDS, Catalog
from millrace.telemetry.exposition import write_pages
from millrace.telemetry.metrics import (
    BUCKET_SCHEMA,
    BUCKET_KEY,
    SERIES_SCHEMA,
    SERIES_KEY,
)

# Maps each metric family to the function that aggregates callbacks into updates for its table.
METRIC_AGGREGATORS = {
    "counters": metrics.series_values,
    "gauges": metrics.series_values,
    "histograms": metrics.histogram_buckets,
}


class Monitor:
    """Upserts the ``counters``, ``gauges`` and ``histograms`` affected by each callback batch.

    Custom metrics passed as ``added`` are stored in the same tables as the built-in ones.

    Callbacks are deduplicated no matter how late a duplicate arrives. Processed sequence numbers
    are stored in a Parquet column, and only a batch's late callbacks are looked up in it; a state
    store would need an entry for every callback ever received.
    """

    def __init__(
        self,
        job: Job,
        families: Sequence[str] = tuple(METRIC_AGGREGATORS),
        bounds: Sequence[float] = DEFAULT_BUCKET_BOUNDS,
        added: Catalog = Catalog(),
    ) -> None:
        if not families or not set(families) <= METRIC_AGGREGATORS.keys():
            raise ValueError(
                f"choose families of metrics from: {', '.join(METRIC_AGGREGATORS)}"
            )
        self._job = job
        self._catalog = (BUILT_IN_METRICS + added).bounded(bounds)
        self._kept = {family: vars(self._catalog)[family] for family in families}
        self._pinned = {
            "families": sorted(families),
            "bounds": metrics.format_bucket_labels(bounds),
        }
        self._pinned |= {f"added_{metric.name}": metric for metric in added}
        self._seen = job.history("seen_callbacks", "seq bigint", "seq")
        self._workers = job.table(
            "workers", "worker_id bigint", ["worker_id"], _distinct_workers
        )
        self._tables = {
            "counters": job.table(
                "counters", SERIES_SCHEMA, SERIES_KEY, metrics.merge_series
            ),
            "gauges": job.table(
                "gauges", SERIES_SCHEMA, SERIES_KEY, metrics.merge_series
            ),
            "histograms": job.table(
                "histograms", BUCKET_SCHEMA, BUCKET_KEY, metrics.merge_buckets
            ),
        }

    def run(self, telemetry: DataFrame) -> Monitor:
        """Consume a stream of callbacks.

        If all metric families are enabled, also record the worker IDs for the metrics pages.
        """

        def upsert_workers(batch_df: DataFrame, batch_id: int) -> None:
            self._workers.upsert(_distinct_workers(batch_df), batch_id)

        self._job.pin(**self._pinned)
        tracked_metrics = [
            metric for family in self._kept.values() for metric in family
        ]
        steps = [
            Step(
                "metrics",
                metrics.select_metric_inputs(telemetry, tracked_metrics),
                self._absorb,
            )
        ]
        if self._kept.keys() == METRIC_AGGREGATORS.keys():
            steps.append(Step("workers", telemetry.select("worker_id"), upsert_workers))
        self._job.run(steps)
        return self

    def counters(self) -> DataFrame:
        """Return the integer ``total`` of each counter series."""
        return self._series("counters", "total")

    def gauges(self) -> DataFrame:
        """Return the integer ``reading`` of each gauge series."""
        return self._series("gauges", "reading")

    def histograms(self) -> DataFrame:
        """Return each cumulative bucket with its histogram's count and sum."""
        buckets_df = self._tables["histograms"].read()
        has_labels = any(metric.labels for metric in self._catalog.histograms)
        return buckets_df if has_labels else buckets_df.drop("label1", "label2")

    def write_pages(self, target: str) -> DataFrame:
        """Write each worker's metrics page from the stored tables, without reading callbacks."""
        series_df = (
            self._tables["counters"].read().unionByName(self._tables["gauges"].read())
        )
        buckets_df = self._tables["histograms"].read()
        metric_workers_df = series_df.select("worker_id").union(
            buckets_df.select("worker_id")
        )
        workers_df = self._workers.read().union(metric_workers_df)
        return write_pages(workers_df, series_df, buckets_df, target, self._catalog)

    def _series(self, family: str, value_column: str) -> DataFrame:
        series_df = (
            self._tables[family]
            .read()
            .select(*SERIES_KEY, col("value").alias(value_column))
        )
        if all(metric.measure == "calls" for metric in vars(self._catalog)[family]):
            return series_df.withColumn(value_column, col(value_column).cast("long"))
        return metrics.cast_total_to_long(series_df, value_column)

    def _absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            self._seen.unseen(batch_df, before=batch_id).distinct()
        ) as new_callbacks_df:
            for family, family_metrics in self._kept.items():
                self._tables[family].upsert(
                    METRIC_AGGREGATORS[family](new_callbacks_df, family_metrics),
                    batch_id,
                )
            self._seen.append(new_callbacks_df, batch_id)


def _distinct_workers(rows: DataFrame) -> DataFrame:
    return rows.select("worker_id").distinct()
