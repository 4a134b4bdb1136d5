"""Render metrics in the Prometheus text exposition format."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    inline,
    lit,
    map_from_arrays,
    printf,
    regexp_extract,
    regexp_replace,
    when,
)

from millrace.functions.literals import collection_literal, translate
from millrace.functions.text import backslash_escape
from millrace.operators.ordered import RangeBuckets, running_count
from millrace.session import materialize
from millrace.telemetry.catalog import (
    BUILT_IN_METRICS,
    DEFAULT_BUCKET_BOUNDS,
    END_OFFSETS,
    NAMED_COUNTS,
    Catalog,
    Metric,
)
from millrace.telemetry.metrics import (
    BUCKET_KEY,
    SERIES_KEY,
    format_bucket_labels,
    histogram_buckets,
    select_metric_inputs,
    merge_buckets,
    merge_series,
    series_values,
)

# Sort order of a metric's lines. Only histogram rows set the label columns, which group each series.
HELP, TYPE, SAMPLE, COUNT, SUM = range(5)
LINE_ORDER = ("metric", "label1", "label2", "part", "bound", "line")


def write_fleet_gauges(
    telemetry_df: DataFrame,
    output_path: str,
    gauges: Sequence[Metric] = (NAMED_COUNTS, END_OFFSETS),
) -> DataFrame:
    """Write fleet-wide gauges as text, and return the ``metric`` and ``line`` of each series.

    Read in filename order, the output lists each metric's samples after its HELP and TYPE lines.
    """
    fleet_df = select_metric_inputs(
        telemetry_df.withColumn("worker_id", lit(0)), gauges
    ).distinct()
    series_df = series_values(fleet_df, gauges)
    samples_df = materialize(
        series_df.select(
            "metric", _format_series_sample(Catalog(gauges=gauges)).alias("line")
        )
    )
    metadata_df = telemetry_df.sparkSession.tvf.inline(
        _format_metadata_lines(Catalog(gauges=gauges))
    )
    page_df = samples_df.withColumn("part", lit(SAMPLE)).unionByName(metadata_df)
    page_df.orderBy("metric", "part", "line").select("line").write.text(output_path)
    return samples_df


def write_worker_pages(
    telemetry_df: DataFrame,
    output_path: str,
    bounds: Sequence[float] = DEFAULT_BUCKET_BOUNDS,
) -> DataFrame:
    """Compute every worker's metrics from stored callbacks, and write them with ``write_pages``."""
    catalog = BUILT_IN_METRICS.bounded(bounds)
    scalar_metrics = (*catalog.counters, *catalog.gauges)
    histograms = catalog.histograms
    series_df = series_values(
        select_metric_inputs(telemetry_df, scalar_metrics).distinct(), scalar_metrics
    )
    buckets_df = histogram_buckets(
        select_metric_inputs(telemetry_df, histograms).distinct(), histograms
    )
    return write_pages(telemetry_df, series_df, buckets_df, output_path, catalog)


def write_pages(
    workers_df: DataFrame,
    series_df: DataFrame,
    buckets_df: DataFrame,
    output_path: str,
    catalog: Catalog,
) -> DataFrame:
    """Write each worker's metrics page to ``output_path/worker_id=N`` and return numbered lines.

    Every page declares every metric. Unlabelled metrics with no data default to 0.
    """
    workers_df = materialize(workers_df.select("worker_id").distinct())
    metadata_df = workers_df.select(
        "worker_id", inline(_format_metadata_lines(catalog))
    )
    lines_df = (
        _format_histogram_lines(buckets_df, workers_df, catalog)
        .unionByName(
            _format_series_lines(series_df, workers_df, catalog),
            allowMissingColumns=True,
        )
        .unionByName(metadata_df, allowMissingColumns=True)
    )
    lines_df, range_buckets = RangeBuckets.stage(lines_df, ["worker_id"], LINE_ORDER)
    pages_df = lines_df.orderBy("worker_id", *LINE_ORDER).select("worker_id", "line")
    pages_df.write.partitionBy("worker_id").text(output_path)
    numbered_df = range_buckets.running(lines_df, line_no=running_count())
    return numbered_df.select("worker_id", "line_no", "metric", "line")


def parse_samples(lines_df: DataFrame) -> DataFrame:
    """Parse sample lines into ``head`` (metric name and labels) and ``reading`` (sample value)."""
    series_id, value = (
        regexp_extract("line", r"(?s)(.*) (\S+)", group) for group in (1, 2)
    )
    return lines_df.filter(~col("line").startswith("#")).select(
        "worker_id",
        "metric",
        series_id.alias("head"),
        value.cast("double").alias("reading"),
    )


def _unlabelled_series_keys(
    workers_df: DataFrame, metrics: Sequence[Metric]
) -> DataFrame:
    """Return one series key per worker and unlabelled metric."""
    names = collection_literal(
        [metric.name for metric in metrics if not metric.labels], "array<string>"
    )
    return workers_df.select("worker_id", explode(names), lit(""), lit("")).toDF(
        *SERIES_KEY
    )


def _format_series_lines(
    series_df: DataFrame, workers_df: DataFrame, catalog: Catalog
) -> DataFrame:
    defaults_df = _unlabelled_series_keys(
        workers_df, (*catalog.counters, *catalog.gauges)
    ).withColumn("value", lit(0))
    return merge_series(
        series_df.unionByName(defaults_df, allowMissingColumns=True)
    ).select(
        "worker_id",
        "metric",
        lit(SAMPLE).alias("part"),
        _format_series_sample(catalog).alias("line"),
    )


def _format_histogram_lines(
    buckets_df: DataFrame, workers_df: DataFrame, catalog: Catalog
) -> DataFrame:
    bucket_labels = {
        metric.name: format_bucket_labels(metric.bounds)
        for metric in catalog.histograms
    }
    defaults_df = (
        _unlabelled_series_keys(workers_df, catalog.histograms)
        .withColumn("le", explode(translate("metric", bucket_labels, "array<string>")))
        .selectExpr(*BUCKET_KEY, "0 AS bucket_count", "0 AS total_count", "0 AS sum_ms")
    )
    buckets_df = merge_buckets(buckets_df.unionByName(defaults_df))
    is_inf_bucket = col("le") == "+Inf"
    lines_by_type = {
        SAMPLE: _format_sample_line(
            catalog, col("bucket_count"), "_bucket", bound=col("le")
        ),
        COUNT: when(
            is_inf_bucket, _format_sample_line(catalog, col("total_count"), "_count")
        ),
        SUM: when(is_inf_bucket, _format_sample_line(catalog, col("sum_ms"), "_sum")),
    }
    line_map = map_from_arrays(lit(list(lines_by_type)), array(*lines_by_type.values()))
    return buckets_df.select(
        *SERIES_KEY,
        col("le").cast("double").alias("bound"),
        explode(line_map).alias("part", "line"),
    ).filter(col("line").isNotNull())


def _format_series_sample(catalog: Catalog) -> Column:
    """Format the sample line for a counter or gauge series."""
    return _format_sample_line(
        catalog, regexp_replace(col("value").cast("string"), r"\.?0*$", "")
    )


def _format_sample_line(
    catalog: Catalog, value: Column, suffix: str = "", bound: Column | None = None
) -> Column:
    """Format a sample line with its labels sorted by name."""

    def build_template(metric: Metric) -> str:
        positions = dict(zip(metric.labels, (1, 2))) | (
            {} if bound is None else {"le": 3}
        )
        labels = ",".join(
            f'{name}="%{position}$s"' for name, position in sorted(positions.items())
        )
        return (
            catalog.exposed_name(metric)
            + suffix
            + (labels and f"{{{labels}}}")
            + " %4$s"
        )

    templates = {metric.name: build_template(metric) for metric in catalog}
    escaped_labels = [
        backslash_escape(col(name), {'"': '"', "\n": "n"})
        for name in ("label1", "label2")
    ]
    string_args = [lit(arg).cast("string") for arg in (bound, value)]
    return printf(translate("metric", templates), *escaped_labels, *string_args)


def _format_metadata_lines(catalog: Catalog) -> Column:
    """Return an array column of the HELP and TYPE lines for every metric in the catalog."""

    def build_metadata_row(
        metric: Metric, line_type: int, keyword: str, text: str
    ) -> dict:
        escaped = text.replace("\\", "\\\\").replace("\n", "\\n")
        line = f"# {keyword} {catalog.exposed_name(metric)} {escaped}"
        return {"metric": metric.name, "part": line_type, "line": line}

    lines = [
        build_metadata_row(metric, *line_spec)
        for metric_type, metrics in vars(catalog).items()
        for metric in metrics
        for line_spec in (
            (HELP, "HELP", metric.description),
            (TYPE, "TYPE", metric_type[:-1]),
        )
    ]
    return collection_literal(
        lines, "array<struct<metric: string, part: int, line: string>>"
    )
