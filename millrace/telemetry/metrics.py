"""Compute metric values from callbacks. Results from separate sets of callbacks can be merged.

Every function here expects deduplicated callbacks; see ``get_distinct_callbacks``.
"""

from __future__ import annotations

import logging
import math
from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    inline,
    lit,
    map_from_arrays,
    max_by,
    when,
)

from millrace.functions.literals import translate
from millrace.functions.numbers import finite_or_null
from millrace.session import materialize_measured
from millrace.telemetry.callbacks import (
    TABLE_OPERATIONS,
    filter_by_kind,
    add_prefix,
    stream_label,
)
from millrace.telemetry.catalog import Metric

LOGGER = logging.getLogger(__name__)

SERIES_KEY = ("worker_id", "metric", "label1", "label2")
SERIES_KEY_SCHEMA = "worker_id bigint, metric string, label1 string, label2 string"
SERIES_SCHEMA = f"{SERIES_KEY_SCHEMA}, value decimal(38,6), seq bigint"
BUCKET_KEY = (*SERIES_KEY, "le")
BUCKET_SCHEMA = f"{SERIES_KEY_SCHEMA}, le string, bucket_count bigint, total_count bigint, sum_ms double"

OPERATIONS = {
    **TABLE_OPERATIONS,
    "assignment_completed": "completed",
    "assignment_error": "error",
}

# Maps each derived label column to its source column.
LABEL_SOURCES = {
    "topic_label": "topic",
    "table_label": "item_name",
    "stream_label": "item_name",
    "operation": "kind",
}


def get_callback_kinds(metrics: Iterable[Metric]) -> list[str]:
    """Return the callback kinds that update any of the metrics."""
    return sorted({kind for metric in metrics for kind in metric.kinds})


def select_metric_inputs(
    telemetry_df: DataFrame, metrics: Sequence[Metric]
) -> DataFrame:
    """Select only the rows and columns the metrics need, to reduce the deduplication shuffle."""
    measure_cols = sorted({metric.measure for metric in metrics} - {"calls"})
    columns = dict.fromkeys(["seq", *_get_grouping_columns(metrics), *measure_cols])
    return filter_by_kind(telemetry_df, get_callback_kinds(metrics)).select(*columns)


def series_values(callbacks: DataFrame, metrics: Sequence[Metric]) -> DataFrame:
    """Compute the ``value`` of each counter or gauge series, plus ``seq`` for last-value gauges.

    Callbacks are pre-aggregated by their raw columns, so labels are built once per group rather
    than once per callback. A callback with a null label or measure is ignored by any series that
    requires it.
    """
    aggregates = {
        name: agg
        for metric in metrics
        for name, agg in _build_aggregates(metric).items()
    }
    aggregated_df = (
        filter_by_kind(callbacks, get_callback_kinds(metrics))
        .groupBy(*_get_grouping_columns(metrics))
        .agg(*[agg.alias(name) for name, agg in aggregates.items()])
    )
    contributions = expr(f"array({', '.join(map(_build_contribution_sql, metrics))})")
    contributions_df = _add_label_columns(aggregated_df, metrics).select(
        "worker_id", inline(contributions)
    )
    return merge_series(contributions_df.dropna(subset=["label1", "label2", "value"]))


def merge_series(rows: DataFrame) -> DataFrame:
    """Merge rows per series: sum the values, or keep the latest by ``seq`` for last-value gauges."""
    value = coalesce(max_by("value", "seq"), F.sum("value"))
    return rows.groupBy(*SERIES_KEY).agg(
        value.alias("value"), F.max("seq").alias("seq")
    )


def cast_total_to_long(rows: DataFrame, total_col: str) -> DataFrame:
    """Cast an exact total to a long. Values that overflow become null and trigger a warning."""
    long_total = col(total_col).try_cast("long")
    rows, stats = materialize_measured(rows, too_large=count_if(long_total.isNull()))
    if stats["too_large"]:
        LOGGER.warning(
            "%d totals exceed 64 bits; metrics pages have them", stats["too_large"]
        )
    return rows.withColumn(total_col, long_total)


def format_bucket_labels(bounds: Iterable[float]) -> list[str]:
    """Return the ``le`` labels of a histogram with the given bounds, ending in +Inf."""
    return [*map(repr, sorted({float(bound) for bound in bounds} - {math.inf})), "+Inf"]


def histogram_buckets(callbacks: DataFrame, histograms: Sequence[Metric]) -> DataFrame:
    """Compute cumulative bucket counts per series and bound, ignoring non-finite observations.

    Histograms that differ only in their callback kinds are computed in a single pass.
    """
    histogram_groups = defaultdict(list)
    for metric in histograms:
        histogram_groups[
            metric.measure, *_build_label_sql(metric), *metric.bounds
        ].append(metric)
    return reduce(
        DataFrame.unionByName,
        (_aggregate_buckets(callbacks, group) for group in histogram_groups.values()),
    )


def merge_buckets(rows: DataFrame) -> DataFrame:
    """Merge rows per bucket by summing their counts and totals."""
    totals = [
        F.sum(name).alias(name) for name in ("bucket_count", "total_count", "sum_ms")
    ]
    return rows.groupBy(*BUCKET_KEY).agg(*totals)


def _get_grouping_columns(metrics: Sequence[Metric]) -> list[str]:
    source_cols = {
        LABEL_SOURCES.get(name, name)
        for metric in metrics
        for name in metric.labels.values()
    }
    return sorted({"worker_id", "kind", *source_cols})


def _add_label_columns(rows: DataFrame, metrics: Sequence[Metric]) -> DataFrame:
    """Add the derived label columns that the metrics use."""
    labels = {
        "topic_label": add_prefix("topic", "topic"),
        "table_label": add_prefix("table", "item_name"),
        "stream_label": stream_label(col("item_name")),
        "operation": translate("kind", OPERATIONS),
    }
    required_cols = {name for metric in metrics for name in metric.labels.values()}
    return rows.withColumns(
        {name: label for name, label in labels.items() if name in required_cols}
    )


def _build_label_sql(metric: Metric) -> list[str]:
    """Build SQL expressions for a metric's two labels, padding unused ones with empty strings."""
    labels = [f"string({column})" for column in metric.labels.values()]
    return labels + ["''"] * (2 - len(labels))


def _build_aggregates(metric: Metric) -> dict[str, Column]:
    """Build a metric's aggregate expressions: its value, plus ``seq`` for a last-value gauge."""
    measure = metric.measure
    if measure == "calls":
        return {measure: count("*")}
    value = col(measure).try_cast("decimal(28,6)")
    if metric.keeps_last:
        value_seq = when(value.isNotNull(), col("seq"))
        return {
            f"last_{measure}": max_by(value, value_seq),
            f"seq_of_{measure}": F.max(value_seq),
        }
    return {
        f"sum_{measure}": F.sum(coalesce(value, lit(1)) if measure == "n" else value)
    }


def _build_contribution_sql(metric: Metric) -> str:
    """Build SQL for a pre-aggregated row's contribution to a metric.

    The value is null if the row's callback kind doesn't update the metric.
    """
    label1, label2 = _build_label_sql(metric)
    value_col, seq_expr, *_ = *_build_aggregates(metric), "bigint(NULL)"
    weight_cases = " ".join(
        f"WHEN '{kind}' THEN {weight}" for kind, weight in metric.kinds.items()
    )
    return (
        f"named_struct('metric', '{metric.name}', 'label1', {label1}, 'label2', {label2}, "
        f"'value', cast(CASE kind {weight_cases} END * `{value_col}` AS decimal(38,6)), 'seq', {seq_expr})"
    )


def _aggregate_buckets(callbacks: DataFrame, histograms: Sequence[Metric]) -> DataFrame:
    kinds = get_callback_kinds(histograms)
    observation = col(histograms[0].measure).cast("double")
    names_by_kind = {
        kind: [metric.name for metric in histograms if kind in metric.kinds]
        for kind in kinds
    }
    bounds = format_bucket_labels(histograms[0].bounds)
    bucket_counts = array(*[count_if(observation <= float(bound)) for bound in bounds])
    return (
        _add_label_columns(
            filter_by_kind(callbacks, kinds).filter(
                finite_or_null(observation).isNotNull()
            ),
            histograms,
        )
        .withColumn(
            "metric", explode(translate("kind", names_by_kind, "array<string>"))
        )
        .withColumns(
            dict(zip(SERIES_KEY[2:], map(expr, _build_label_sql(histograms[0]))))
        )
        .dropna(subset=SERIES_KEY[2:])
        .groupBy(*SERIES_KEY)
        .agg(
            map_from_arrays(lit(bounds), bucket_counts).alias("buckets"),
            count("*").alias("total_count"),
            F.sum(observation).alias("sum_ms"),
        )
        .select(
            *SERIES_KEY,
            explode("buckets").alias("le", "bucket_count"),
            "total_count",
            "sum_ms",
        )
    )
