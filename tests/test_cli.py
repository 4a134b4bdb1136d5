"""Test that the CLI passes the correct paths and options to each job."""

import subprocess
import sys
from contextlib import nullcontext
from threading import Lock

import pytest

from millrace import commands
from millrace.cli import build_parser, main
from millrace.plans import messaging_sql, pages_sql, words_sql
from millrace.session import configured
from millrace.sources.sql import SETTING_PREFIX, Database
from millrace.sources.web import RecordingTransport
from tests.compare import assert_matches_sql, fetch_sql_rows

ENDPOINT_OPTION = "--endpoint http://endpoint.example"
REGISTRY_OPTION = "--registry {}/subject_schemas.parquet"

# Commands that read a source, mapped to (extra options, output expected to be non-empty).
COMMAND_CASES = {
    "track-frequent-words": ("", "word_summaries"),
    "count-views": ("", "view_counts"),
    "count-recent-views": ("", "view_windows"),
    "rekey-views": ("--member user --partitions 2", "views_by_user"),
    "keep-sessions": ("--pause 600", "sessions"),
    "watch-quakes": (f"{ENDPOINT_OPTION} --latitude-first", "deliveries"),
    "publish-quakes": ("--declare quakes=tremors:5", "tremors"),
    "push-alerts": (ENDPOINT_OPTION, "deliveries"),
    "sync-snapshots": ("--table counts", "skipped_locations"),
    "keep-catalog": ("", "features_without_id"),
    "backfill-snapshots": ("--dates 2022-01-01 2022-01-02", "snapshot_date=2022-01-02"),
    "trade": ("--fast 2 --slow 3", "dispatch_log"),
    "publish-bars": ("", "polls_rejects"),
    "keep-latest-bars": ("", "latest_bars"),
    "roll-up-bars": ("--length 60", "window_bars"),
    "expire-windows": ("--expiry 1", "late_bars"),
    "dispatch-orders": ("", "orders_rejects"),
    "track-order-flow": ("--length 3600 --expiry 0", "order_flow"),
    "merge-history": ("", "loads_rejects"),
    "backtest": ("--fast 3 --slow 9 --cash 50 --commission 0", "summary"),
    "mark-to-market": ("--fast 3 --slow 9 --cash 50 --commission 0", ""),
    "monitor": ("--families histograms --bounds 1 5", "histograms"),
    "track-acknowledgements": ("--deadline 5", "latencies"),
    "track-silences": ("--longest 60", "silence_alerts"),
    "log-messages": ("--topic greetings --prefix >", "entries"),
    "forward": ("--topic greetings --suffix !", "stage_2"),
    "fan-out": (f"--topic numbers {ENDPOINT_OPTION}", "outcomes"),
    "publish-valid": (f"--topic users --subject users {REGISTRY_OPTION}", "framed"),
    "ingest-framed": (
        f"--topic users_framed --subject users {REGISTRY_OPTION}",
        "records",
    ),
    "keep-users": ("--topic users", "changes_rejects"),
    "archive": ("--topic users --since 2022-01-01T00:01", "archive/topic=users"),
    "remove-retries": ("--max-files 1", "cleaned"),
}


@pytest.fixture
def offline(spark, folder, monkeypatch):
    """Configure commands to use an embedded database and a fake HTTP transport."""
    monkeypatch.setattr(commands, "HttpTransport", lambda _: RecordingTransport(folder))
    spark.conf.set(f"{SETTING_PREFIX}url", Database.embedded(spark).url)
    yield
    spark.conf.unset(f"{SETTING_PREFIX}url")


def test_every_command_prints_help(capsys):
    for name in commands.COMMANDS:
        with pytest.raises(SystemExit, match="0"):
            build_parser().parse_args([name, "--help"])
        assert name in capsys.readouterr().out


@pytest.mark.parametrize("name", COMMAND_CASES)
def test_command_writes_its_output(
    spark, awkward_dir, tmp_path, offline, side_by_side, name
):
    database_lock = Lock()

    def check(name):
        (options, output), work_dir = COMMAND_CASES[name], tmp_path / name
        source = f"{awkward_dir}/{commands.COMMANDS[name].source.name}.parquet"
        cmd = f"{name} --source {source} --target {work_dir}/target {options.format(awkward_dir)}"
        if name not in ("backfill-snapshots", "backtest", "mark-to-market"):
            cmd += f" --state {work_dir}/state"
        with (
            database_lock
            if name in ("watch-quakes", "sync-snapshots")
            else nullcontext()
        ):
            main(cmd.split(), spark)
        assert not spark.read.parquet(f"{work_dir}/target/{output}").isEmpty()

    side_by_side(check)


def test_sent_messages_are_counted_and_looked_up(
    spark, awkward_dir, tmp_path, pytestconfig
):
    count_cmd = f"count-words --source {tmp_path}/posts --target {tmp_path}/t --state {tmp_path}/s"
    for text in ("a A a", "a"):
        main(["send", "--to", f"{tmp_path}/posts", "--value", text], spark)
        main(count_cmd.split(), spark)
    lookup_cmd = (
        f"look-up-words --source {awkward_dir}/count_requests.parquet "
        f"--counts {tmp_path}/t/word_counts --target {tmp_path}/answers"
    )
    main(lookup_cmd.split(), spark)
    replies = {row.reply for row in spark.read.parquet(f"{tmp_path}/answers").collect()}
    assert {'{"a":3}', '{"A":1}', '{"unseen":0}'} < replies

    serve_cmd = f"{lookup_cmd.replace('look-up-words', 'serve-counts')}_live --state {tmp_path}/serving"
    main(serve_cmd.split(), spark)
    served_df = spark.read.parquet(f"{tmp_path}/answers_live/answers")
    assert {row.reply for row in served_df.collect()} == replies

    # List the state from a separate process that has never run a streaming query.
    path_options = (
        f"--target {tmp_path}/t --state {tmp_path}/s --listing {tmp_path}/listing"
    )
    args = f"-m millrace list-state --step word_counts {path_options}".split()
    subprocess.run(
        [sys.executable, *args], cwd=pytestconfig.rootpath, check=True, timeout=300
    )
    assert dict(spark.read.parquet(f"{tmp_path}/listing").collect()) == {"a": 3, "A": 1}


def test_exports_materialized_table(spark, awkward_dir, tmp_path):
    path_options = (
        f"--target {tmp_path}/target --state {tmp_path}/state --export {tmp_path}/rows"
    )
    main(
        f"count-views --source {awkward_dir}/page_views.parquet {path_options}".split(),
        spark,
    )
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/rows"), awkward_dir, pages_sql.VIEW_COUNTS
    )


def test_producers_share_declared_topic_directory(spark, awkward_dir, tmp_path):
    cmd = (
        f"publish-all --quake-polls {awkward_dir}/quake_polls.parquet "
        f"--bar-polls {awkward_dir}/bar_polls.parquet --orders {awkward_dir}/stock_orders.parquet "
        f"--declare quakes=q:1 orders=o:4 --target {tmp_path}/t --state {tmp_path}/s --export"
    )
    with configured(spark, {commands.TOPIC_FOLDER_SETTING: f"{tmp_path}/topics"}):
        for run in ("first", "second"):
            main([*cmd.split(), f"{tmp_path}/{run}"], spark)
    first_df, second_df = (
        spark.read.parquet(f"{tmp_path}/{run}") for run in ("first", "second")
    )
    assert dict(first_df.groupBy("topic").count().collect()) == {
        "q": 1,
        "bars": 2,
        "o": 4,
    }
    assert sorted(first_df.collect()) == sorted(second_df.collect())
    assert not spark.read.parquet(f"{tmp_path}/topics/o").isEmpty()


def test_replays_quarantined_records_once_schemas_are_registered(
    spark, awkward_dir, tmp_path
):
    (tmp_path / "no_schemas").mkdir()
    cmds = [
        f"ingest-framed --source {awkward_dir}/topic_messages.parquet --topic users_framed "
        f"--registry {tmp_path}/no_schemas --target {tmp_path}/t --state {tmp_path}/s",
        f"replay-quarantine --quarantine {tmp_path}/t/records_rejects "
        f"{REGISTRY_OPTION.format(awkward_dir)} --target {tmp_path}/t/records",
    ]
    for cmd in cmds:
        main([*cmd.split(), "--subject", "users"], spark)
    ingested_count = spark.read.parquet(f"{tmp_path}/t/records").count()
    assert ingested_count == len(
        fetch_sql_rows(awkward_dir, messaging_sql.LANDED_RECORDS)
    )


def test_schema_registration_is_idempotent(spark, tmp_path, capsys):
    (tmp_path / "user.json").write_text('{"required": ["first_name"]}')
    path_options = f"--registry {tmp_path}/registry --schema-file {tmp_path}/user.json"
    for _ in range(2):
        main(f"register-schema --subject users {path_options}".split(), spark)
    assert capsys.readouterr().out.split() == ["1", "1"]


def test_runs_query_by_name_and_rejects_unknown_name(spark, awkward_dir, folder):
    main(
        f"query --name word_count --data-dir {awkward_dir} --target {folder.path}".split(),
        spark,
    )
    assert_matches_sql(
        spark.read.parquet(folder.path), awkward_dir, words_sql.DOCUMENT_WORD_COUNTS
    )
    with pytest.raises(SystemExit, match="choose from"):
        main(f"query --name nothing --data-dir {awkward_dir}".split(), spark)
