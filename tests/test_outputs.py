"""Test idempotent batch writes to logs, tables and topics, and validation of job paths."""

import random
import re
import threading
import time
from datetime import date, datetime, timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException, StreamingQueryException
from pyspark.sql.functions import col, least, lit, localtimestamp, when

from millrace.session import configured, new_scratch_path, shared_folder
from millrace.sources import tables
from millrace.sources.topics import (
    Declaration,
    FileTopic,
    FileTopicProvider,
    to_messages,
)
from millrace.streaming import upserts
from millrace.streaming.job import STREAM_SETTINGS, Job, Step
from millrace.streaming.outputs import BatchLog, PartitionedTable, BatchStateStore
from millrace.streaming.upserts import PARTS_PER_MERGE, HistoryTable, KeyedTable
from millrace.words.jobs import get_word_count_table, count_words
from tests.awkward import write_table
from tests.compare import (
    assert_contiguous_offsets,
    assert_one_partition_per_key,
    assert_same_rows,
    collect_rows,
)


def test_batch_log_append_is_idempotent_and_atomic(spark, folder):
    log = BatchLog(folder, "id long")
    log.append(spark.range(3), 0)
    log.append(spark.range(100), 0)
    failing_df = spark.range(0, 8, 1, 8).selectExpr("if(id < 7, 1, raise_error('x'))")
    with pytest.raises(PySparkException):
        log.append(failing_df.toDF("id"), 1)
    assert log.read().count() == spark.read.parquet(folder.path).count() == 3
    log.append(spark.range(2), 1)
    assert (
        log.read().count(),
        log.read_batch(1).count(),
        log.read_batch(0).count(),
    ) == (5, 2, 3)


def test_rename_fails_when_destination_exists(folder):
    for name in ("mine", "theirs"):
        (folder / name).make_folder()
    with pytest.raises(FileExistsError):
        (folder / "mine").rename(folder / "theirs")


def test_compaction_preserves_upserts_and_deletes(spark, folder):
    schema = "key int, value int, deleted boolean"
    table, expected, rng = KeyedTable(folder, schema, ["key"]), {}, random.Random(0)
    for batch_id in range(2 * PARTS_PER_MERGE + 3):
        keys = rng.sample([None, *range(12)], 3)
        changes = [
            (key, rng.choice([None, batch_id]), rng.random() < 0.3) for key in keys
        ]
        table.upsert(spark.createDataFrame(changes, schema).coalesce(1), batch_id)
        expected |= {row[0]: row for row in changes}
    assert_same_rows(table.read(), [row[:2] for row in expected.values() if not row[2]])
    active_parts = {Path(file).parent.name for file in table.read().inputFiles()}
    assert len(active_parts) <= PARTS_PER_MERGE
    assert table.superseded() and not active_parts & {
        Path(path).name for path in table.superseded()
    }


def test_history_returns_only_earlier_rows_in_range(spark, folder):
    history = HistoryTable(folder, "id long", "id")
    for batch_id in range(PARTS_PER_MERGE + 3):
        history.append(spark.range(batch_id * 10, batch_id * 10 + 10, 1, 1), batch_id)
    in_range_df = history.near(spark.range(8, 200), before=PARTS_PER_MERGE + 2)
    assert_same_rows(in_range_df, [(n,) for n in range(8, (PARTS_PER_MERGE + 2) * 10)])


def test_late_row_lookup_does_not_shuffle_history(spark, folder, capsys):
    history = HistoryTable(folder, "id long", "id")
    num_batches = PARTS_PER_MERGE + 5
    for batch_id in range(num_batches):
        history.append(spark.range(batch_id * 10, batch_id * 10 + 10, 2, 1), batch_id)
    new_df = spark.range(200, 203)
    assert history.unseen(new_df, before=num_batches) is new_df
    with_late_df = new_df.union(spark.range(2, 4))
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        unseen_df = history.unseen(with_late_df, before=num_batches)
        unseen_df.explain("formatted")
    query_plan = capsys.readouterr().out
    assert "Exchange" not in re.findall(r"^\(\d+\) (\w+)", query_plan, re.MULTILINE)
    assert "GreaterThanOrEqual(id,2), LessThanOrEqual(id,3)" in query_plan
    assert_same_rows(unseen_df, [(3,), (200,), (201,), (202,)])


def test_state_store_deletes_superseded_state_only_from_current_run(spark, folder):
    BatchStateStore(folder, "id long").store(spark.range(1), 0)
    (folder / "notes.json").write_json({})
    state_store = BatchStateStore(folder, "id long")
    for batch_id in (1, 2, 3, 4, 4, 3):
        state_store.store(spark.range(0, batch_id + 1, 1, 1), batch_id)
    assert folder.children() == ["batch=0", "batch=3", "batch=4", "notes.json"]
    assert (state_store.read().count(), state_store.read(before=4).count()) == (5, 4)


@pytest.mark.parametrize("grace_hours", [0, 1])
def test_compacted_parts_are_retained_for_reader_grace_period(
    spark, folder, monkeypatch, grace_hours
):
    monkeypatch.setattr(upserts, "READER_GRACE", timedelta(hours=grace_hours))
    table = KeyedTable(folder, "id long, value int", ["id"])
    for batch_id in range(PARTS_PER_MERGE + 2):
        table.upsert(spark.sql(f"SELECT {batch_id}L AS id, 1 AS value"), batch_id)
    assert len(table.superseded()) == (PARTS_PER_MERGE if grace_hours else 0)
    assert table.read().count() == PARTS_PER_MERGE + 2


def test_partition_overwrite_preserves_other_partitions(spark, folder):
    day1, day2 = date(2022, 1, 1), date(2022, 1, 2)
    table = PartitionedTable(folder, "day date, n int", "day")
    table.replace(
        spark.createDataFrame([(day1, 1), (day2, 2), (day2, 3)], table.schema)
    )
    table.replace(spark.createDataFrame([(day1, 8), (day2, 9)], table.schema), [day2])
    assert_same_rows(table.read(), [(day1, 1), (day2, 9)])
    table.replace(spark.createDataFrame([(day2, 4)], table.schema))
    assert_same_rows(table.read(), [(day2, 4)])


def test_topic_append_continues_offsets_and_ignores_retries(spark, folder, sliced):
    def make_messages(start, stop):
        id_col = col("id")
        key = when(id_col % 5 > 0, least(id_col % 5, lit(2)).cast("string"))
        timestamp = lit("2022-01-01").cast("timestamp_ntz")
        df = spark.range(start, stop)
        return to_messages(df, time=timestamp, key=key, value=id_col.cast("string"))

    FileTopic(folder, 3).append(make_messages(0, 60), ["id"], sequence=0)
    topic = FileTopic(folder, 3)
    topic.append(make_messages(60, 80), ["id"], sequence=0, producer="other")
    topic.append(make_messages(0, 60), ["id"], sequence=0)
    topic.append(make_messages(80, 99), ["id"], sequence=1)

    stored_df = topic.read().withColumn(
        "number", col("msg_value").cast("string").cast("int")
    )
    assert_same_rows(stored_df.select("number"), [(n,) for n in range(99)])
    assert_contiguous_offsets(stored_df)
    assert_one_partition_per_key(stored_df.dropna(subset="msg_key"), "msg_key")
    rows_by_offset = collect_rows(
        stored_df.orderBy(*tables.POSITION_COLUMNS).select("partition_no", "number")
    )
    assert rows_by_offset == sorted(rows_by_offset)
    with pytest.raises(ValueError, match="3 partitions"):
        FileTopic(folder, 4).append(make_messages(0, 1), ["id"], sequence=2)


def test_jobs_on_same_broker_share_topics_only_by_name(spark, tmp_path):
    def publish(job_name, topic_spec, count):
        paths = f"{tmp_path}/{job_name}/target", f"{tmp_path}/{job_name}/state"
        job = Job(
            spark,
            *paths,
            broker=FileTopicProvider(f"{tmp_path}/all"),
            topics={"out": topic_spec},
        )
        df = spark.range(count)
        topic = job.topic("out", 1)
        messages = to_messages(df, time=localtimestamp(), key=None, value=lit(""))
        topic.append(messages, ["id"], sequence=0)
        return topic.name, topic.partitions, topic.read().count()

    assert publish("first", Declaration("a", 3), 5) == ("a", 3, 5)
    assert publish("second", Declaration("b", 2), 7) == ("b", 2, 7)
    assert publish("third", Declaration("a", 9), 1) == ("a", 3, 6)
    assert publish("first", Declaration("a", 3), 5) == ("a", 3, 6)
    with pytest.raises(ValueError, match="plain name"):
        Declaration("../a", 1)


def write_post(path, offset, value):
    row = {"partition_no": 0, "msg_offset": offset, "msg_time": datetime(2022, 1, 1)}
    write_table(
        path / f"_{offset}.parquet", tables.POSTS, [{**row, "msg_value": value}]
    )
    (path / f"_{offset}.parquet").rename(path / f"{offset}.parquet")


def test_word_count_accumulates_across_batches_and_quarantines_raw_bytes(
    spark, tmp_path, job
):
    # The second post is deliberately invalid UTF-8.
    for offset, value in enumerate(
        [b"a b  a", b"\xff", b" A\ta, ", None, "a\xa0b".encode()]
    ):
        write_post(tmp_path / "posts", offset, value)
    counts = count_words(
        tables.POSTS.stream(spark, f"{tmp_path}/posts", max_files=1), job
    )
    assert_same_rows(counts.read(), [("a", 3), ("b", 2), ("A", 1), ("a,", 1)])
    rejected_df = spark.read.parquet(job.output("posts_rejects").path)
    expected = [(1, b"\xff", "invalid"), (3, None, "no_value")]
    assert_same_rows(rejected_df.select("msg_offset", "msg_value", "verdict"), expected)
    assert all(spark.conf.get(key, None) is None for key in STREAM_SETTINGS)


def test_job_rejects_target_written_with_different_state(spark, tmp_path, job):
    job.run()
    with pytest.raises(ValueError, match="not written with the state"):
        Job(spark, job.target, f"{tmp_path}/other_state").run()


def test_job_rejects_changes_to_pinned_parameters(job):
    for _ in range(2):
        job.pin(pause=timedelta(minutes=30))
    with pytest.raises(ValueError, match="0:30:00"):
        job.pin(pause=timedelta(minutes=5))


@pytest.mark.parametrize(("in_order", "batches"), [(False, 3), (True, 1)])
def test_backlog_is_split_into_batches_unless_ordered(
    spark, tmp_path, job, monkeypatch, in_order, batches
):
    monkeypatch.setattr(tables, "BATCH_BYTES_PER_CORE", 1)
    for offset in range(3):
        write_post(tmp_path / "posts", offset, b"a")
    posts = tables.POSTS.stream(spark, f"{tmp_path}/posts", in_order=in_order)
    batch_sizes = []
    job.run(
        [Step("sizes", posts, lambda batch_df, _: batch_sizes.append(batch_df.count()))]
    )
    assert (len(batch_sizes), sum(batch_sizes)) == (batches, 3)


def test_ordered_step_processes_chunks_in_order_and_retries_only_failed_chunk(
    spark, tmp_path, job, monkeypatch
):
    monkeypatch.setattr("millrace.streaming.backlog.batch_bytes", lambda _: 700)
    source_path, chunks = f"{tmp_path}/ids", []
    spark.range(300).repartition(4).write.parquet(source_path)

    def write_chunk(chunk_df, chunk_id):
        chunks.append((chunk_id, sorted(row.id for row in chunk_df.collect())))
        if len(chunks) == 2:
            raise OSError("planned crash")

    step = job.ordered(
        "ids",
        spark.readStream.schema("id long").parquet(source_path),
        "id",
        write_chunk,
    )
    with pytest.raises(StreamingQueryException, match="planned crash"):
        job.run([step])
    monkeypatch.undo()
    job.run([step])
    spark.range(300, 302).write.mode("append").parquet(source_path)
    job.run([step])
    assert [chunk_id for chunk_id, _ in chunks] == [0, 1, 1, 2, 3, 4] and chunks[
        1
    ] == chunks[2]
    assert sum(dict(chunks).values(), []) == list(range(302))
    assert max(len(ids) for _, ids in chunks) < 100


def test_stopped_job_drains_all_stages(spark, tmp_path):
    job = Job(spark, f"{tmp_path}/target", f"{tmp_path}/state", follow=True)
    job.stop.set()
    write_post(tmp_path / "posts", 0, b"a")
    posts = tables.POSTS.stream(spark, f"{tmp_path}/posts")
    first_log, second_log = (
        job.log(name, posts.schema) for name in ("first", "second")
    )
    job.run(
        [Step("first", posts, first_log.append)],
        [Step("second", first_log.stream(), second_log.append)],
    )
    assert second_log.read().count() == 1


def test_follow_mode_processes_new_files_until_stopped(spark, tmp_path):
    job = Job(spark, f"{tmp_path}/target", f"{tmp_path}/state", follow=True)
    write_post(tmp_path / "posts", 0, b"a")
    posts = tables.POSTS.stream(spark, f"{tmp_path}/posts")
    job_thread = threading.Thread(target=count_words, args=(posts, job))
    job_thread.start()
    try:
        for count in (1, 2):
            deadline = time.monotonic() + 60
            while collect_rows(
                get_word_count_table(job.output("word_counts")).read()
            ) != [("a", count)]:
                assert time.monotonic() < deadline and job_thread.is_alive()
                time.sleep(0.2)
            write_post(tmp_path / "posts", count, b"a")
    finally:
        job.stop.set()
        job_thread.join()
    assert not spark.streams.active


def test_step_failure_stops_job_in_follow_mode(spark, tmp_path):
    write_post(tmp_path / "posts", 0, b"a")
    posts = tables.POSTS.stream(spark, f"{tmp_path}/posts")
    steps = [
        Step("fine", posts, lambda *_: None),
        Step("broken", posts, lambda *_: 1 / 0),
    ]
    with pytest.raises(StreamingQueryException, match="ZeroDivisionError"):
        Job(spark, f"{tmp_path}/target", f"{tmp_path}/state", follow=True).run(steps)
    assert not spark.streams.active


def mock_cluster_session(conf):
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=print
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_cluster_scratch_path_requires_shared_checkpoint_dir():
    session = mock_cluster_session({"spark.checkpoint.dir": "hdfs://shared/work/"})
    assert new_scratch_path(session, "x").startswith("hdfs://shared/work/x-")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(mock_cluster_session({}))
