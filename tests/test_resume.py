"""Test that streaming job results are independent of micro-batch boundaries and restarts."""

import random
import threading
from functools import cache, partial
from pathlib import Path

import pytest
from pyarrow import parquet
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit

from millrace.plans import market, messaging, pages, quakes, telemetry, words
from millrace.sources import tables
from millrace.sources.files import Location
from millrace.sources.sql import Database
from millrace.streaming import backlog, upserts
from millrace.streaming.job import Job
from tests.compare import (
    assert_contiguous_offsets,
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
)
from tests.statements import SQL_BY_PLAN

ORDER_INDEPENDENT_SOURCES = {
    words.word_count_app: tables.POSTS,
    pages.page_view_count_app: tables.PAGE_VIEWS,
    pages.page_view_rekey: tables.PAGE_VIEWS,
    pages.page_view_sessions: tables.PAGE_VIEWS,
    pages.page_view_sliding_counts: tables.PAGE_VIEWS,
    quakes.feed_poll: tables.QUAKE_POLLS,
    quakes.quake_feed_publish: tables.QUAKE_POLLS,
    quakes.quake_alert_notify: tables.QUAKE_MESSAGES,
    quakes.quake_snapshot_sync: tables.QUAKE_MESSAGES,
    quakes.quake_watch_app: tables.QUAKE_POLLS,
    quakes.quake_catalog_upsert: tables.QUAKE_POLLS,
    market.bars_feed_publish: tables.BAR_POLLS,
    market.latest_bar: tables.BAR_POLLS,
    market.bar_tumbling_window: tables.BAR_POLLS,
    market.order_dispatch_log: tables.STOCK_ORDERS,
    market.bar_history_merge: tables.PRICE_BARS,
    telemetry.monitor_counters: tables.TELEMETRY,
    telemetry.monitor_gauges: tables.TELEMETRY,
    telemetry.monitor_histograms: tables.TELEMETRY,
    telemetry.monitor_custom_metrics: tables.TELEMETRY,
    telemetry.message_ack_latency: tables.TELEMETRY,
    telemetry.worker_silence_alerts: tables.TELEMETRY,
    messaging.greeting_log: tables.TOPIC_MESSAGES,
    messaging.forward_and_suffix: tables.TOPIC_MESSAGES,
    messaging.http_fanout: tables.TOPIC_MESSAGES,
    messaging.user_schema_publish: tables.TOPIC_MESSAGES,
    messaging.framed_topic_ingest: tables.TOPIC_MESSAGES,
    messaging.user_table_upsert: tables.TOPIC_MESSAGES,
    messaging.state_scan: tables.STOCK_ORDERS,
    messaging.custom_flat_map: tables.POSTS,
    messaging.leader_publish: tables.TELEMETRY,
}
ORDER_DEPENDENT_SOURCES = {
    market.bar_window_expiry: tables.BAR_POLLS,
    market.market_signal_app: tables.BAR_POLLS,
    messaging.topic_replay: tables.TOPIC_MESSAGES,
    messaging.topic_retry_dedup: tables.QUAKE_MESSAGES,
    messaging.custom_keyed_state: tables.STOCK_ORDERS,
}
SOURCES = ORDER_INDEPENDENT_SOURCES | ORDER_DEPENDENT_SOURCES

# Order-dependent plans, mapped to the steps that split their own backlog into chunks.
ORDERED_STEPS = {
    market.market_signal_app: ["polls", "signals"],
    market.bar_window_expiry: ["polls"],
    market.window_expiry: ["orders"],
    messaging.topic_replay: ["archive"],
    messaging.topic_retry_dedup: ["cleaned"],
    messaging.custom_keyed_state: ["states"],
}
ROWS_PER_BATCH = 90

# Columns that may legitimately differ between runs.
NONDETERMINISTIC_COLUMNS = ("msg_offset", "drawn", "line")


@pytest.fixture
def crashing(monkeypatch):
    """Return a mutable set of directories whose jobs crash once per output, right after a commit."""
    original_rename = Location.rename
    crash_dirs = set()
    crashed_outputs = set()

    def commit_then_crash(staging_path, batch_path):
        original_rename(staging_path, batch_path)
        output_dir = Path(batch_path.path).parent
        can_crash = (
            batch_path.name.startswith("batch=") and output_dir not in crashed_outputs
        )
        if can_crash and not crash_dirs.isdisjoint(output_dir.parents):
            crashed_outputs.add(output_dir)
            raise OSError("planned crash")

    monkeypatch.setattr(Location, "rename", commit_then_crash)
    return crash_dirs


@pytest.fixture
def homes(spark, tmp_path, monkeypatch):
    """Make every run of a plan resume the same job, stored in `<returned path>/<plan name>`."""
    create_database = Database.embedded
    get_thread_database = cache(lambda _: create_database(spark))

    def create_resumable_job(_, name):
        return Job(spark, f"{tmp_path}/{name}/target", f"{tmp_path}/{name}/state")

    monkeypatch.setattr(Job, "scratch", create_resumable_job)
    monkeypatch.setattr(
        Database, "embedded", lambda _: get_thread_database(threading.get_ident())
    )
    return tmp_path


@pytest.fixture(scope="module")
def in_one_batch(spark, awkward_dir):
    """Return baseline results from an uninterrupted run of each plan that has no reference SQL."""
    return {
        plan: plan(spark, awkward_dir) for plan in SOURCES if plan not in SQL_BY_PLAN
    }


@pytest.mark.parametrize("plan", SOURCES, ids=lambda plan: plan.__name__)
def test_four_batches_with_crashes(
    spark, awkward_dir, in_one_batch, homes, crashing, monkeypatch, side_by_side, plan
):
    # Make the batch that crashes also the one that compacts the upsert tables.
    monkeypatch.setattr(upserts, "PARTS_PER_MERGE", 2)

    def check(plan):
        result = run_in_batches(
            plan, spark, awkward_dir, homes / plan.__name__, crashing
        )
        if plan in SQL_BY_PLAN:
            assert_matches_sql(result, awkward_dir, SQL_BY_PLAN[plan])
        else:
            expected = collect_rows(in_one_batch[plan].drop(*NONDETERMINISTIC_COLUMNS))
            assert_same_rows(result.drop(*NONDETERMINISTIC_COLUMNS), expected)
            if "msg_offset" in result.columns:
                assert_contiguous_offsets(result)

    side_by_side(check)


@pytest.mark.parametrize("plan", ORDERED_STEPS, ids=lambda plan: plan.__name__)
def test_backlog_of_interleaved_files_is_processed_in_chunks(
    spark, awkward_dir, homes, crashing, monkeypatch, side_by_side, plan
):
    monkeypatch.setattr(backlog, "_row_bytes", lambda _: lit(1))
    monkeypatch.setattr(backlog, "batch_bytes", lambda _: ROWS_PER_BATCH)
    monkeypatch.setattr(tables, "BATCH_BYTES_PER_CORE", 1)

    def check(plan):
        job_dir = homes / plan.__name__
        table = SOURCES.get(plan, tables.STOCK_ORDERS)
        table.read_in(spark, awkward_dir).repartition(4).write.parquet(
            table.path_in(job_dir)
        )
        crashing.add(job_dir)
        result = retry_until_complete(partial(plan, spark, str(job_dir)))
        assert_matches_sql(result, awkward_dir, SQL_BY_PLAN[plan])
        for step in ORDERED_STEPS[plan]:
            assert len(list(job_dir.glob(f"state/pieces/{step}/done/*.json"))) > 1

    side_by_side(check)


def retry_until_complete(run_job):
    for _ in range(20):
        try:
            return run_job()
        except StreamingQueryException as exc:
            assert "planned crash" in str(exc)
    raise AssertionError("the job makes no progress")


def run_in_batches(plan, spark, awkward_dir, job_dir, crash_dirs):
    file_name = f"{SOURCES[plan].name}.parquet"
    source_table = parquet.read_table(Path(awkward_dir, file_name))
    indices = list(range(len(source_table)))
    if plan in ORDER_INDEPENDENT_SOURCES:
        random.Random(1).shuffle(indices)
    input_dir = job_dir / "input"
    (input_dir / file_name).mkdir(parents=True)
    (input_dir / "subject_schemas.parquet").symlink_to(
        Path(awkward_dir, "subject_schemas.parquet")
    )

    def write_batch(start, stop):
        batch_indices = indices[int(start * len(indices)) : int(stop * len(indices))]
        parquet.write_table(
            source_table.take(batch_indices), input_dir / file_name / f"{start}.parquet"
        )

    run_job = partial(plan, spark, str(input_dir))
    write_batch(0, 0.08)
    run_job()
    write_batch(0.08, 0.3)
    run_job()
    write_batch(0.3, 0.55)
    crash_dirs.add(job_dir)
    retry_until_complete(run_job)
    crash_dirs.remove(job_dir)
    write_batch(0.55, 1)
    return run_job()
