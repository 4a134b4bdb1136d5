"""Telemetry tests that SQL alone can't express: approximations and Prometheus exposition output."""

import re
from bisect import bisect_left, bisect_right
from collections import Counter
from pathlib import Path

import pytest

from millrace.plans import telemetry, telemetry_sql
from millrace.sources.tables import TELEMETRY
from millrace.telemetry.catalog import Catalog
from millrace.telemetry.exposition import write_fleet_gauges, write_worker_pages
from millrace.telemetry.monitor import Monitor
from millrace.telemetry.reports import named_counters
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    fetch_sql_rows,
)

LABEL_PATTERN = r'(\w+)="((?:[^"\\\n]|\\["\\n])*)"'
SAMPLE_PATTERN = re.compile(
    rf"(?P<name>\w+)(?:\{{{LABEL_PATTERN}(?:,{LABEL_PATTERN})*\}})? (?P<value>\S+)"
)


def read_exposition_lines(directory):
    files = sorted(Path(directory).glob("part-*"))
    return "".join(file.read_text() for file in files).split("\n")[:-1]


def parse_exposition(lines):
    """Return a page's metric types and samples. Each metric must be declared once, before its samples."""
    types, samples, family = {}, [], None
    for line in lines:
        if line.startswith("# HELP "):
            family = line.split()[2]
            assert family not in types
        elif line.startswith(f"# TYPE {family} "):
            types[family] = line.split()[3]
        else:
            sample = SAMPLE_PATTERN.fullmatch(line)
            suffixes = (
                ["_bucket", "_count", "_sum"] if types[family] == "histogram" else [""]
            )
            assert sample["name"].removeprefix(family) in suffixes
            samples.append(
                (
                    sample["name"],
                    dict(re.findall(LABEL_PATTERN, line)),
                    float(sample["value"]),
                )
            )
    return types, samples


def test_worker_pages_contain_all_metrics_and_values(
    spark, awkward_dir, folder, sliced
):
    lines = write_worker_pages(TELEMETRY.read_in(spark, awkward_dir), folder.path)
    values_sql = f"""
    SELECT worker_id, metric || '_total', total::DOUBLE AS v FROM ({telemetry_sql.WORKER_COUNTERS})
    UNION ALL SELECT worker_id, metric, reading FROM ({telemetry_sql.WORKER_GAUGES})
    UNION ALL SELECT worker_id, metric || unnest(if(le = '+Inf', ['_bucket', '_count', '_sum'],
                                                                 ['_bucket'])),
                     unnest([bucket_count, total_count, sum_ms][:if(le = '+Inf', 3, 1)])
              FROM ({telemetry_sql.WORKER_HISTOGRAMS})
    """
    scraped = []
    for (worker_id,) in fetch_sql_rows(
        awkward_dir, "SELECT DISTINCT worker_id FROM telemetry"
    ):
        page = read_exposition_lines(f"{folder.path}/worker_id={worker_id}")
        worker_lines = lines.filter(lines.worker_id == worker_id).orderBy("line_no")
        assert page == [row.line for row in worker_lines.collect()]
        types, samples = parse_exposition(page)
        assert Counter(types.values()) == {"counter": 11, "gauge": 8, "histogram": 8}
        bounds = [
            float(labels["le"])
            for name, labels, _ in samples
            if name == "http_latency_bucket"
        ]
        assert len(bounds) == 15 and bounds == sorted(bounds)
        scraped += [(worker_id, name, value) for name, _, value in samples if value]
    assert_same_rows(
        scraped,
        fetch_sql_rows(awkward_dir, f"SELECT * FROM ({values_sql}) WHERE v <> 0"),
    )


def test_fleet_gauges_are_written_after_help_and_type_lines(spark, awkward_dir, folder):
    series = write_fleet_gauges(TELEMETRY.read_in(spark, awkward_dir), folder.path)
    types, samples = parse_exposition(read_exposition_lines(folder.path))
    assert types == {"metrics_by_name": "gauge", "topic_partition_end_offset": "gauge"}
    assert len(samples) == series.count()


def test_monitor_tracks_all_metric_types_with_custom_bucket_bounds(
    spark, awkward_dir, job, tmp_path
):
    monitor = Monitor(job, bounds=[10, 1]).run(TELEMETRY.stream_in(spark, awkward_dir))
    assert_matches_sql(monitor.counters(), awkward_dir, telemetry_sql.WORKER_COUNTERS)
    assert_matches_sql(monitor.gauges(), awkward_dir, telemetry_sql.WORKER_GAUGES)
    buckets_sql = (
        f"FROM ({telemetry_sql.WORKER_HISTOGRAMS}) WHERE le IN ('1.0', '10.0', '+Inf')"
    )
    assert_matches_sql(monitor.histograms(), awkward_dir, buckets_sql)
    batch_pages = write_worker_pages(
        TELEMETRY.read_in(spark, awkward_dir), f"{tmp_path}/all", [1, 10]
    )
    streaming_pages = monitor.write_pages(f"{tmp_path}/live")
    # Skip the sums: the last digits of a floating-point sum depend on the order of addition.
    is_exact = r"line NOT RLIKE '^\\w+_sum '"
    assert_same_rows(
        streaming_pages.filter(is_exact), collect_rows(batch_pages.filter(is_exact))
    )


def test_custom_metrics_are_added_without_changing_built_in_metrics(
    spark, awkward_dir, job, folder
):
    def make_metric(name, kind, measure, **fields):
        return dict(
            name=name,
            description="two\nlines",
            kinds={kind: 1},
            measure=measure,
            **fields,
        )

    labels = {"stream": "stream_label", "a": "partition_no"}
    custom_metrics = {
        "counters": [make_metric("busy_ms", "event_out", "duration_ms", labels=labels)],
        "gauges": [
            make_metric(
                "last_commit_ms", "commit_completed", "duration_ms", keeps_last=True
            )
        ],
        "histograms": [make_metric("steps", "count", "n", labels=labels, bounds=[0])],
    }
    monitor = Monitor(job, added=Catalog.from_json(custom_metrics))
    monitor.run(TELEMETRY.stream_in(spark, awkward_dir)).write_pages(folder.path)
    built_in = monitor.counters().filter("metric != 'busy_ms'")
    assert_matches_sql(built_in, awkward_dir, telemetry_sql.WORKER_COUNTERS)

    types, samples = parse_exposition(
        read_exposition_lines(f"{folder.path}/worker_id=7")
    )
    assert Counter(types.values()) == {"counter": 12, "gauge": 9, "histogram": 9}
    names = ("busy_ms_total", "last_commit_ms", "steps_count")
    totals = [
        sum(value for name, _, value in samples if name == target_name)
        for target_name in names
    ]
    expected_sql = """
    SELECT sum(ms) FILTER (kind = 'event_out' AND labelled),
           arg_max(ms, seq) FILTER (kind = 'commit_completed'),
           count(n) FILTER (kind = 'count' AND labelled)
    FROM (SELECT DISTINCT *, if(isfinite(duration_ms), duration_ms, NULL) AS ms,
                 item_name IS NOT NULL AND partition_no IS NOT NULL AS labelled
          FROM telemetry WHERE worker_id = 7)
    """
    assert totals == pytest.approx(fetch_sql_rows(awkward_dir, expected_sql)[0])
    with pytest.raises(ValueError, match="name of its own"):
        Monitor(
            job, added=Catalog.from_json({"gauges": [make_metric("kpi", "count", "n")]})
        )


def test_int64_overflow_yields_null_total_and_is_logged(spark, caplog):
    counts = spark.range(2).selectExpr(
        "id seq", "'count' kind", "'x' item_name", f"{2**62}L n"
    )
    assert collect_rows(named_counters(counts)) == [("metrics_by_name", "x", None)]
    assert "1 totals exceed 64 bits" in caplog.text


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, any_dir):
    durations_sql = """
    SELECT kind, date_trunc('hour', ts), list(duration_ms ORDER BY duration_ms)
    FROM (SELECT DISTINCT * FROM telemetry) WHERE isfinite(duration_ms) GROUP BY ALL
    """
    groups = {row[:2]: row[2] for row in fetch_sql_rows(any_dir, durations_sql)}
    quantiles = telemetry.latency_quantiles_approx(spark, any_dir)
    for kind, hour, count, *estimates in collect_rows(quantiles):
        observed = groups.pop((kind, hour))
        assert count == len(observed) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
            min_rank = bisect_left(observed, estimate) + 1
            max_rank = bisect_right(observed, estimate)
            tolerance = 0.001 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )
    assert not groups
