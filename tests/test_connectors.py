"""Test the SQL, HTTP and Kafka connectors without external servers or network access."""

import io
import threading
import time
import urllib.error
import urllib.request
from dataclasses import replace
from datetime import UTC, datetime
from unittest.mock import MagicMock

import pytest
from pyspark.sql.functions import col, lit, localtimestamp, spark_partition_id

from millrace.market.jobs import dispatch_orders
from millrace.sources.kafka import (
    Broker,
    drop_replays,
    from_kafka,
    build_message_ids,
    to_kafka,
)
from millrace.sources.sql import Database, export_table
from millrace.sources.topics import Declaration, to_messages
from millrace.sources.web import (
    HttpTransport,
    Request,
    Response,
    Transport,
    send_requests,
    build_url,
)
from millrace.streaming.snapshots import SnapshotTable
from millrace.words.jobs import count_words
from tests.compare import assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def database(spark):
    return Database.embedded(spark)


@pytest.mark.parametrize("scheme", ["", "file:", "file://"])
def test_embedded_database_uses_local_shared_dir(spark, monkeypatch, tmp_path, scheme):
    shared_dir = tmp_path / "100% shared"
    monkeypatch.setattr(
        "millrace.session.shared_folder", lambda _: f"{scheme}{shared_dir}"
    )
    database = Database.embedded(spark)
    database.append(spark.range(3), "numbers")
    assert_same_rows(database.read("numbers"), [(0,), (1,), (2,)])
    assert len(list(shared_dir.glob("database-*/data"))) == 1


def test_embedded_database_uses_temp_dir_when_shared_dir_is_remote(
    spark, monkeypatch, tmp_path
):
    mount_key = "fs.viewfs.mounttable.remote.link./shared"
    spark._jsc.hadoopConfiguration().set(mount_key, f"file://{tmp_path}/remote")
    monkeypatch.setattr(
        "millrace.session.shared_folder", lambda _: "viewfs://remote/shared"
    )
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    database = Database.embedded(spark)
    database.append(spark.range(3), "numbers")
    assert_same_rows(database.read("numbers"), [(0,), (1,), (2,)])
    assert len(list(tmp_path.glob("millrace-database-*/data"))) == 1


def test_export_preserves_rows_and_writes_column_metadata(spark, database, tmp_path):
    database.query(
        'CREATE TABLE staff (name VARCHAR(20), "id" BIGINT NOT NULL, pay DOUBLE)'
    )
    staff = [
        ("", -(2**63), None),
        (None, 0, -1.5),
        (" Zoë 😀 ", 0, 2.0),
        ("z", 2**63 - 1, 0.1),
    ]
    for row in staff:
        database.query("INSERT INTO staff VALUES (?, ?, ?)", *row)
    exported_df = export_table(
        replace(database, rows_per_read=1), "staff", str(tmp_path)
    )
    assert_same_rows(exported_df, staff)
    assert_same_rows(
        spark.read.json(f"{tmp_path}/columns").select(
            "position", "name", "type", "nullable"
        ),
        [
            (1, "NAME", "VARCHAR", True),
            (2, "id", "BIGINT", False),
            (3, "PAY", "DOUBLE", True),
        ],
    )


def test_skewed_keys_are_read_in_balanced_partitions(spark, database):
    keys = [(None,), (None,), (-(2**60),), (2**60,), *[(n,) for n in range(200)]]
    database.append(spark.createDataFrame(keys, "k long"), "clustered")
    df = replace(database, rows_per_read=40).read("clustered")
    assert_same_rows(df, keys)
    assert (
        max(
            count for _, count in collect_rows(df.groupBy(spark_partition_id()).count())
        )
        <= 42
    )


def test_range_partitioning_limits_queries_and_connections(
    spark, database, monkeypatch
):
    database.append(spark.range(3_000).selectExpr("id * id AS k"), "squares")
    original_query, calls = Database.query, []
    monkeypatch.setattr(
        Database, "query", lambda *args: calls.append(args) or original_query(*args)
    )
    limited_db = replace(database, rows_per_read=30, connections=3)
    ranges = limited_db._ranges("squares", '"k"', "1 = 1")
    assert 100 <= len(ranges) <= 200 and len(calls) <= 4
    df = limited_db.read("squares")
    assert df.distinct().count() == df.count() == 3_000
    assert df.select(spark_partition_id()).distinct().count() == 3


@pytest.mark.parametrize("interruption", ["stop", "repeated_task"])
def test_interrupted_snapshot_is_written_exactly_once(
    spark, database, monkeypatch, interruption
):
    table = SnapshotTable(database, f"after_{interruption}", {"id": "BIGINT"}, ["id"])
    table.append(spark.range(2), "first")
    original_append = Database.append

    def interrupted_append(self, df, table_name):
        monkeypatch.undo()
        original_append(self, df.filter("id < 3"), table_name)
        if interruption == "stop":
            raise InterruptedError
        original_append(self, df, table_name)

    monkeypatch.setattr(Database, "append", interrupted_append)
    if interruption == "stop":
        with pytest.raises(InterruptedError):
            table.append(spark.range(5), "second")
        assert table.latest().count() == 2
    table.append(spark.range(5), "second")
    table.append(spark.range(9), "second")
    counts_df = database.read(table.name).groupBy("snapshot_no", "query_time").count()
    assert_same_rows(counts_df.drop("query_time"), [(1, 2), (2, 5)])


def test_send_requests_limits_concurrency_and_retries_failures(spark):
    class SlowFlakyTransport(Transport):
        def __init__(self):
            self.open, self.tried = [], set()

        def send(self, request):
            if request.url not in self.tried or request.url.endswith("=0"):
                self.tried.add(request.url)
                raise TimeoutError("no answer")
            self.open.append(threading.get_ident())
            time.sleep(0.05)
            concurrency = len(self.open)
            self.open.pop()
            return Response(200, str(concurrency))

    url = build_url("http://x.example", q=col("id"))
    urls_df = spark.range(0, 20, 1, 1).select(url.alias("url"))
    results = send_requests(
        urls_df, SlowFlakyTransport(), in_flight=4, attempts=2
    ).collect()
    assert results[0] == ("http://x.example?q=0", None, None, "TimeoutError: no answer")
    assert {(row.http_status, row.error) for row in results[1:]} == {(200, None)}
    assert 1 < max(int(row.body) for row in results[1:]) <= 4


def test_large_responses_stay_aligned_with_rows_across_chunks(spark, monkeypatch):
    class EchoTransport(Transport):
        def send(self, request):
            return Response(200, request.url * 50)

    monkeypatch.setattr("millrace.sources.web.MAX_HELD_CHARACTERS", 500)
    urls_df = spark.range(0, 200, 1, 1).selectExpr("string(id) AS url")
    responses_df = send_requests(urls_df, EchoTransport(), in_flight=3).select(
        "url", "body"
    )
    assert_same_rows(responses_df, [(str(n), str(n) * 50) for n in range(200)])


def test_http_transport_posts_idempotency_key_and_returns_http_errors(monkeypatch):
    def raise_http_error(request, timeout):
        key = request.headers["Idempotency-key"]
        body = f"{request.get_method()} {request.data.decode()} {key}"
        raise urllib.error.HTTPError(
            request.full_url, 418, "", {}, io.BytesIO(body.encode())
        )

    monkeypatch.setattr(urllib.request, "urlopen", raise_http_error)
    assert HttpTransport().send(Request("https://x.example", "é", "0/7")) == (
        418,
        "POST é 0/7",
    )
    with pytest.raises(ValueError):
        HttpTransport().send(Request("file:///etc/hostname", None, None))


def test_broker_options():
    # Dummy credentials.
    broker = Broker("kafka.example:9092", tls=True, user="someone", password='not"real')
    options = broker.subscription(["a", "b"], since=datetime(2022, 1, 1))
    assert options["kafka.security.protocol"] == "SASL_SSL"
    assert options["kafka.sasl.jaas.config"].endswith(
        'username="someone" password="not\\"real";'
    )
    assert (options["subscribe"], options["startingTimestamp"]) == (
        "a,b",
        "1640995200000",
    )
    assert "real" not in repr(broker)
    assert (
        Broker("kafka.example:9092").options()["kafka.security.protocol"] == "PLAINTEXT"
    )


def test_kafka_round_trip_preserves_timestamp_and_headers(spark):
    headers = [("poll_id", b"5"), ("poll_id", b"6")]
    records_df = spark.createDataFrame(
        [
            (b"k", b"v", "t", 2, 7, datetime(2022, 1, 1, tzinfo=UTC), headers),
            (None, None, "t", 2, 8, datetime(2022, 1, 2, tzinfo=UTC), None),
        ],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, "
        "headers array<struct<key: string, value: binary>>",
    )
    republished_df = to_kafka(from_kafka(records_df), lit("main-0")).selectExpr(
        "*", "'t' AS topic", "0 AS partition", "0L AS offset", "now() AS timestamp"
    )
    assert_same_rows(
        from_kafka(republished_df).select(
            "msg_key", "msg_time", "headers.poll_id", "headers.message_id"
        ),
        [
            (b"k", datetime(2022, 1, 1), "5", "main-0"),
            (None, datetime(2022, 1, 2), None, "main-0"),
        ],
    )


def test_consumers_deduplicate_replayed_batch(spark, tmp_path, job):
    def publish_batch(sequence, first_offset):
        orders_df = to_messages(
            spark.range(0, 3, 1, 1),
            time=localtimestamp(),
            key=lit("X"),
            value=lit("buy"),
        )
        offset_expr = f"{first_offset} + monotonically_increasing_id() AS offset"
        records_df = to_kafka(
            orders_df, build_message_ids(f"job/{sequence}", ["id"])
        ).selectExpr(
            "*", "'t' AS topic", "0 AS partition", offset_expr, "now() AS timestamp"
        )
        records_df.write.mode("append").parquet(f"{tmp_path}/broker")
        return spark.readStream.schema(records_df.schema).parquet(f"{tmp_path}/broker")

    for i, (sequence, expected_count) in enumerate([(0, 3), (0, 3), (1, 6)]):
        messages_df = drop_replays(
            from_kafka(publish_batch(sequence, first_offset=3 * i))
        )
        assert dispatch_orders(messages_df, job).read().count() == expected_count
    assert collect_rows(count_words(messages_df, job).read()) == [("buy", 6)]


@pytest.mark.parametrize(("existing", "partitions"), [([], 3), (["quakes"], 5)])
def test_creates_topic_only_if_missing(existing, partitions):
    mock_spark = MagicMock()
    admin_client_cls = mock_spark._jvm.org.apache.kafka.clients.admin.AdminClient
    admin = admin_client_cls.create.return_value
    admin.listTopics().names().get.return_value = existing
    admin.describeTopics().allTopicNames().get()["quakes"].partitions.return_value = (
        range(5)
    )
    admin.createTopics.return_value.numPartitions().get.return_value = 3
    topic = Broker("kafka.example:9092").declare(mock_spark, Declaration("quakes", 3))
    assert (topic.name, topic.partitions) == ("quakes", partitions)
    assert admin.createTopics.called != bool(existing) and admin.close.called
    assert (
        admin_client_cls.create.call_args.args[0]["bootstrap.servers"]
        == "kafka.example:9092"
    )
