"""Test properties that matter on a cluster but don't show up in results on small data."""

import re

import pytest
from pyspark.sql.functions import col, sha2, unhex

from millrace.plans import market, messaging, pages, quakes, telemetry, words
from millrace.sources.tables import POSTS
from tests.compare import assert_contiguous_offsets, assert_matches_sql
from tests.statements import SQL_BY_PLAN


def get_physical_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize(
    ("plan", "shuffles"),
    [
        (words.split_words, 0),
        (quakes.geojson_flatten, 0),
        (market.bars_normalize, 0),
        (messaging.raw_decode, 0),
        (words.word_count, 1),
        (pages.page_view_count, 1),
        (market.sma, 1),
        (market.trade_ledger, 1),
        (market.crossover_parameter_sweep, 1),
        (telemetry.consumer_lag, 1),
        (messaging.topic_offset_audit, 1),
        (telemetry.table_op_counts, 2),
    ],
    ids=lambda value: getattr(value, "__name__", None),
)
def test_plans_avoid_python_udfs_and_extra_shuffles(
    spark, awkward_dir, capsys, plan, shuffles
):
    physical_plan = get_physical_plan(plan(spark, awkward_dir), capsys)
    operators = re.findall(r"^\(\d+\) (\w+)", physical_plan, re.MULTILINE)
    assert operators.count("Exchange") == shuffles
    assert not [name for name in operators if re.search("Python|Arrow|Pandas", name)]
    assert "SinglePartition" not in physical_plan


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, awkward_dir, capsys):
    physical_plan = get_physical_plan(
        telemetry.table_op_counts(spark, awkward_dir), capsys
    )
    assert "In(kind, [table_del,table_get,table_set])" in physical_plan
    assert (
        "ReadSchema: struct<seq:bigint,kind:string,item_name:string>" in physical_plan
    )


def test_filters_do_not_duplicate_json_parsing(spark, awkward_dir, capsys):
    assert (
        get_physical_plan(pages.page_view_count(spark, awkward_dir), capsys).count(
            "parseJson"
        )
        == 1
    )


@pytest.mark.parametrize(("files", "is_spread"), [(1, True), (8, False)])
def test_table_is_repartitioned_only_when_cores_would_be_idle(
    spark, folder, capsys, monkeypatch, files, is_spread
):
    monkeypatch.setattr("millrace.sources.tables.cores", lambda _: 8)
    payload = unhex(sha2(col("id").cast("string"), 512)).alias("msg_value")
    spark.range(0, 20_000, 1, files).select(payload).write.parquet(folder.path)
    assert (
        "Exchange" in get_physical_plan(POSTS.read(spark, folder.path), capsys)
    ) == is_spread


@pytest.fixture
def lost_caches(spark, monkeypatch):
    """Disable `persist` so that every action recomputes its rows, simulating executor loss."""
    monkeypatch.setattr(type(spark.range(0)), "persist", lambda df: df)


@pytest.mark.parametrize(
    "plan",
    [
        market.market_signal_app,
        market.bar_window_expiry,
        quakes.quake_watch_app,
        telemetry.monitor_gauges,
        messaging.topic_retry_dedup,
    ],
    ids=lambda plan: plan.__name__,
)
def test_results_do_not_depend_on_cached_rows(spark, awkward_dir, lost_caches, plan):
    assert_matches_sql(plan(spark, awkward_dir), awkward_dir, SQL_BY_PLAN[plan])


def test_offsets_do_not_depend_on_cached_rows(spark, awkward_dir, lost_caches, sliced):
    assert_contiguous_offsets(messaging.topic_publish(spark, awkward_dir))
