"""Test what the messaging jobs write in addition to the rows their plans return."""

import statistics
import time
import uuid
from datetime import datetime, timedelta
from itertools import accumulate

import pytest

from millrace.messaging import consumers, producers, registry, users
from millrace.messaging.framed import FramedTable
from millrace.plans import market_sql, messaging, messaging_sql, quakes_sql
from millrace.quakes.locations import QUAKE_RECORD
from millrace.sources.clock import Clock
from millrace.sources.tables import QUAKE_MESSAGES, SUBJECT_SCHEMAS, TOPIC_MESSAGES
from millrace.sources.web import Response, Transport
from tests.awkward import write_table
from tests.compare import (
    assert_contiguous_offsets,
    assert_same_rows,
    collect_rows,
    fetch_sql_rows,
)

START = datetime(2022, 1, 1)


def make_clock_until(seconds):
    return Clock.between(
        START - timedelta(seconds=3), START + timedelta(seconds=seconds)
    )


def test_second_stage_receives_forwarded_messages(spark, tmp_path, job):
    message = {"partition_no": 0, "msg_offset": 4, "msg_value": b"hey"}
    write_table(tmp_path / "one [1].parquet", TOPIC_MESSAGES, [message])
    stream = TOPIC_MESSAGES.stream(spark, f"{tmp_path}/one [1].parquet")
    results = [
        collect_rows(log.read()) for log in consumers.forward_with_suffix(stream, job)
    ]
    assert results == [[(0, 4, "hey")], [(0, 4, "heyYOLO")]]


def test_text_log_contains_exactly_the_prefixed_lines(spark, awkward_dir, job):
    greetings = TOPIC_MESSAGES.stream_in(spark, awkward_dir).filter(
        "topic = 'greetings'"
    )
    log = consumers.log_messages(greetings, job, prefix="> ")
    expected = [
        (f"> {line}",)
        for *_, line in fetch_sql_rows(awkward_dir, messaging_sql.GREETING_LINES)
    ]
    assert_same_rows(spark.read.text(log.lines.folder.path).select("value"), expected)


@pytest.mark.parametrize(("files", "count"), [(1, 40), (8, 400)])
def test_fan_out_respects_concurrency_limit(spark, tmp_path, job, files, count):
    class TimingTransport(Transport):
        def send(self, request):
            start_time = time.time()
            time.sleep(0.05)
            (tmp_path / f"{uuid.uuid4()}.span").write_text(
                f"{start_time} {time.time()}"
            )
            return Response(200)

    value_expr = "binary(to_json(struct(id AS value))) AS msg_value"
    numbers = spark.range(0, count, 1, files).selectExpr(
        "id % 8 AS partition_no", value_expr
    )
    numbers.write.parquet(f"{tmp_path}/numbers")
    stream = TOPIC_MESSAGES.stream(spark, f"{tmp_path}/numbers")
    consumers.fan_out(
        stream, job, TimingTransport(), "http://search.example/", consumers=2
    )
    spans = [file.read_text().split() for file in tmp_path.glob("*.span")]
    events = sorted(
        (float(ts), delta) for span in spans for ts, delta in zip(span, (1, -1))
    )
    assert (
        len(spans) == count
        and 1 < max(accumulate(delta for _, delta in events)) <= 2 * 10
    )


def test_declared_topics_contain_all_produced_messages(spark, any_dir):
    count_queries = {
        ("earthquake_topic", 3): f"SELECT count(*) FROM ({quakes_sql.LAST_FEATURES})",
        (
            "stockmarket-topic",
            2,
        ): f"WITH {market_sql.POLLED_BARS_CTE} SELECT sum(is_watched) FROM polled",
        ("stock-order-topic", 10): "SELECT count(*) FROM stock_orders",
    }
    metadata_df = messaging.declared_topics_publish(spark, any_dir)
    rows = collect_rows(metadata_df.orderBy("partition_no"))
    assert len(rows) == 15
    for (name, partitions), query in count_queries.items():
        [(message_count,)], topic_rows = fetch_sql_rows(any_dir, query), [
            row for row in rows if row[0] == name
        ]
        assert [row[1:4] for row in topic_rows] == [
            (n, partitions, message_count) for n in range(partitions)
        ]
        assert sum(row[4] for row in topic_rows) == message_count


def test_timers_resume_at_next_unpublished_tick(job):
    for seconds in (12, 14, 60):
        topics = producers.run_timers(job, make_clock_until(seconds))
    ticks = [START + timedelta(seconds=second) for second in range(0, 61, 5)]
    greetings = [(None, tick, f"hello {tick}".encode()) for tick in ticks] * 2
    numbers = [
        (None, tick, b'{"value":%d}' % n) for tick in ticks[::12] for n in range(10)
    ]
    for name, expected in {"greetings": greetings, "numbers": numbers}.items():
        assert_same_rows(
            topics[name].read().select("msg_key", "msg_time", "msg_value"), expected
        )
        assert_contiguous_offsets(topics[name].read())


def test_restart_does_not_regenerate_random_numbers(job):
    first_run = collect_rows(
        producers.publish_random_numbers(job, make_clock_until(10)).entries.read()
    )
    second_run = collect_rows(
        producers.publish_random_numbers(job, make_clock_until(20)).entries.read()
    )
    assert (len(first_run), len(second_run)) == (3, 5) and set(first_run) < set(
        second_run
    )
    assert len({line for *_, line in second_run}) == 5


def test_leader_publishes_one_uniform_sample_per_active_tick(spark, data_dir):
    samples = collect_rows(messaging.leader_publish(spark, data_dir))
    active_ticks_sql = (
        "SELECT DISTINCT time_bucket(INTERVAL 5 SECOND, ts) FROM telemetry"
    )
    assert_same_rows(
        [row[:1] for row in samples], fetch_sql_rows(data_dir, active_ticks_sql)
    )
    for _, value, line in samples:
        assert 0 <= value < 1 and float(line.removeprefix("Rec:")) == value
    assert (
        len(samples) > 1_000
        and 0.45 < statistics.mean(row[1] for row in samples) < 0.55
    )


def test_valid_records_are_framed_once_and_invalid_records_quarantined(
    spark, awkward_dir, job
):
    messages = TOPIC_MESSAGES.stream_in(spark, awkward_dir).filter("topic = 'users'")
    schemas = SUBJECT_SCHEMAS.read_in(spark, awkward_dir)
    for _ in range(2):
        users.publish_valid(messages, job, schemas, "users")
    decoded_df = registry.decode_framed(job.topic("framed", 8).read(), schemas, "users")
    published_df = decoded_df.selectExpr(
        "bigint(headers.source_offset)", "verdict", "schema_id"
    )
    rejected_df = spark.read.parquet(job.output("records_rejects").path)
    combined_df = published_df.union(
        rejected_df.selectExpr("msg_offset", "verdict", "NULL")
    )
    assert_same_rows(
        combined_df,
        [row[1:] for row in fetch_sql_rows(awkward_dir, messaging_sql.USER_VERDICTS)],
    )


def test_interrupted_replay_matches_single_pass_with_full_registry(
    spark, awkward_dir, job, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    schemas = SUBJECT_SCHEMAS.read_in(spark, awkward_dir)
    stale_schemas = schemas.subtract(registry.get_latest_version(schemas, "users"))
    messages = TOPIC_MESSAGES.stream_in(spark, awkward_dir).filter(
        "topic = 'users_framed'"
    )
    initial_df = (
        FramedTable.of_job(job, stale_schemas, "users")
        .ingest(messages, job)
        .records.read()
    )
    verdicts = [
        (*row[:2], row[3])
        for row in fetch_sql_rows(awkward_dir, messaging_sql.FRAMED_RECORDS)
    ]
    expected_records = [
        row[5:7] for row in fetch_sql_rows(awkward_dir, messaging_sql.LANDED_RECORDS)
    ]
    assert initial_df.count() < len(expected_records)

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(FramedTable, "_typed", interrupt)
        FramedTable.of_job(job, schemas, "users").replay()
    for _ in range(2):
        table = FramedTable.of_job(job, schemas, "users").replay()
        assert_same_rows(
            table.records.read().select("payload", "first_name"), expected_records
        )
        quarantined_df = table.quarantined().select(
            "partition_no", "msg_offset", "verdict"
        )
        assert_same_rows(quarantined_df, [row for row in verdicts if row[2] != "ok"])


def test_subject_without_schema_returns_no_rows(spark, awkward_dir):
    messages = TOPIC_MESSAGES.read_in(spark, awkward_dir)
    assert registry.validate_messages(
        messages, SUBJECT_SCHEMAS.read_in(spark, awkward_dir), "x"
    ).isEmpty()


def test_registered_schema_validation_matches_record_decoding(
    spark, awkward_dir, folder
):
    registrations = [
        ("quakes", users.USER_RECORD),
        ("users", users.USER_RECORD),
        ("quakes", QUAKE_RECORD),
        ("quakes", QUAKE_RECORD),
    ]
    schema_ids = [
        registry.register(folder, subject, record.json_schema())
        for subject, record in registrations
    ]
    schemas = SUBJECT_SCHEMAS.read(spark, folder.path)
    assert schema_ids == [1, 2, 3, 3]
    assert_same_rows(
        schemas.select("schema_id", "version_no"), [(1, 1), (2, 1), (3, 2)]
    )

    messages = QUAKE_MESSAGES.read_in(spark, awkward_dir)
    validated_df = registry.validate_messages(messages, schemas, "quakes").select(
        "msg_offset", "verdict"
    )
    decoded_df = QUAKE_RECORD.decode(messages.dropna(subset="msg_value")).select(
        "msg_offset", "verdict"
    )
    assert_same_rows(validated_df, collect_rows(decoded_df))
