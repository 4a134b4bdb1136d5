"""Queries for topics, schemas and user-defined functions."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, length, lit, substr

from millrace.functions.strict_json import as_string
from millrace.functions.text import to_hex, decode_utf8
from millrace.market.orders import ORDER_PARTITIONS, decode_orders
from millrace.messaging import (
    consumers,
    producers,
    registry,
    shared_broker,
    upkeep,
    users,
)
from millrace.messaging.examples import HOLDINGS_FOLD, FakeSearchEndpoint, hashtags
from millrace.messaging.framed import FramedTable
from millrace.operators.records import accepted, decode_text, write_by_verdict
from millrace.operators.user_code import flat_map
from millrace.session import new_scratch_path
from millrace.sources.tables import (
    BAR_POLLS,
    PAGE_VIEWS,
    POSITION_COLUMNS,
    POSTS,
    QUAKE_MESSAGES,
    QUAKE_POLLS,
    STOCK_ORDERS,
    SUBJECT_SCHEMAS,
    TELEMETRY,
    TOPIC_MESSAGES,
)
from millrace.sources.topics import (
    Declaration,
    FileTopicProvider,
    get_header,
    republish,
)
from millrace.streaming import keyed_state
from millrace.streaming.job import Job, Step

SEARCH_ENDPOINT = "http://search.example/"
DECLARED_TOPICS = {
    "quakes": Declaration("earthquake_topic", 3),
    "bars": Declaration("stockmarket-topic", 2),
    "orders": Declaration("stock-order-topic", 10),
}
USER_FIELDS = {
    "first_name": "string",
    "last_name": "string",
    "nickname": "string",
    "age": "integer",
    "active": "boolean",
}


def raw_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode all topic payloads as text, flagging invalid bytes in ``verdict`` without failing."""
    return decode_text(TOPIC_MESSAGES.read_in(spark, data_dir)).select(
        "topic",
        *POSITION_COLUMNS,
        length("msg_value").cast("long").alias("n_bytes"),
        "verdict",
        col("text").alias("decoded"),
    )


def greeting_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log line written for each greeting."""
    job = Job.scratch(spark, "greeting_log")
    log = consumers.log_messages(_read_topic_stream(spark, data_dir, "greetings"), job)
    return log.entries.read().select(*POSITION_COLUMNS, "line")


def forward_and_suffix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the output of two chained stages that forward each greeting, then append a suffix."""
    job = Job.scratch(spark, "forward_and_suffix")
    outputs = consumers.forward_with_suffix(
        _read_topic_stream(spark, data_dir, "greetings"), job
    )
    forwarded, suffixed = (
        output.read().select(*POSITION_COLUMNS, lit(stage).alias("stage"), "result")
        for stage, output in enumerate(outputs, 1)
    )
    return forwarded.unionByName(suffixed)


def http_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send one HTTP request per number record and return the results."""
    numbers = _read_topic_stream(spark, data_dir, "numbers")
    job = Job.scratch(spark, "http_fanout")
    return consumers.fan_out(numbers, job, FakeSearchEndpoint(), SEARCH_ENDPOINT).read()


def leader_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one random number and its log line per five-second interval with an active worker."""
    job = Job.scratch(spark, "leader_publish")
    log = producers.publish_random_numbers_while_active(
        TELEMETRY.stream_in(spark, data_dir), job
    )
    random_value = substr("line", lit(len(producers.RECEIPT_PREFIX) + 1)).cast("double")
    return log.entries.read().select(
        col("msg_time").alias("tick_time"), random_value.alias("drawn"), "line"
    )


def topic_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish the stock orders to a ten-partition topic and read them back."""
    topic = Job.scratch(spark, "topic_publish").topic("orders", ORDER_PARTITIONS)
    republish(STOCK_ORDERS.read_in(spark, data_dir), topic, sequence=0)
    source_position = get_header("source_partition", "long"), get_header(
        "source_offset", "long"
    )
    return topic.read().select(
        *source_position, _hex("key"), _hex("value"), *POSITION_COLUMNS
    )


def declared_topics_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish to three declared topics on a shared broker and describe their partitions."""
    job = Job.scratch(spark, "declared_topics_publish")
    job = replace(
        job, broker=FileTopicProvider(job.output("broker").path), topics=DECLARED_TOPICS
    )
    streams = [
        table.stream_in(spark, data_dir)
        for table in (QUAKE_POLLS, BAR_POLLS, STOCK_ORDERS)
    ]
    return shared_broker.describe_topics(shared_broker.publish_all(*streams, job))


def topic_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all topics from the start of 2022 onward and read the archive back."""
    job = Job.scratch(spark, "topic_replay")
    messages = TOPIC_MESSAGES.stream_in(spark, data_dir, in_order=True)
    archive = upkeep.archive_since(messages, job, datetime(2022, 1, 1))
    return archive.select(
        "topic", *POSITION_COLUMNS, "msg_time", _hex("key"), _hex("value")
    )


def topic_retry_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate producer retries in the earthquake topic and read the result back."""
    job = Job.scratch(spark, "topic_retry_dedup")
    deduplicated = upkeep.remove_retries(
        QUAKE_MESSAGES.stream_in(spark, data_dir, in_order=True), job
    )
    return deduplicated.read().select(*POSITION_COLUMNS, "msg_time", _hex("value"))


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report offset gaps and late messages for each topic partition."""
    return upkeep.audit_offsets(TOPIC_MESSAGES.read_in(spark, data_dir))


def user_schema_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish user records that match the latest schema and return all validation results."""
    messages = _read_topic_stream(spark, data_dir, "users")
    schemas = _registry(spark, data_dir)
    job = Job.scratch(spark, "user_schema_publish")
    return users.publish_valid(messages, job, schemas, "users").read()


def framed_record_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each framed user record against its writer schema, quarantining invalid records."""
    messages = TOPIC_MESSAGES.read_in(spark, data_dir).filter(
        col("topic") == "users_framed"
    )
    decoded = registry.decode_framed(messages, _registry(spark, data_dir), "users")
    user_columns = {
        name: expr(as_string(f"members.{name}")) for name in users.USER_RECORD.columns
    }
    records = decoded.withColumns(user_columns).drop("members", "declared")
    stored = write_by_verdict(records, new_scratch_path(spark, "framed_records"))
    return stored.select(*POSITION_COLUMNS, "schema_id", "verdict", *user_columns)


def framed_topic_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest valid framed user records from all schema versions into one typed table."""
    job = Job.scratch(spark, "framed_topic_ingest")
    table = FramedTable.of_job(job, _registry(spark, data_dir), "users", USER_FIELDS)
    ingested = table.ingest(
        _read_topic_stream(spark, data_dir, "users_framed"), job
    ).records.read()
    return ingested.select(
        *POSITION_COLUMNS,
        "msg_time",
        "schema_id",
        "version_no",
        "payload",
        *USER_FIELDS,
    )


def schema_version_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count validation results for stored messages under each schema version of their subject."""
    messages = _read_topics_and_views(spark, data_dir).withColumnRenamed(
        "topic", "subject"
    )
    return registry.audit_versions(messages, _registry(spark, data_dir))


def topic_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and types in each topic's JSON messages to detect schema drift."""
    return registry.profile_members(_read_topics_and_views(spark, data_dir))


def user_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current users after applying all upserts and deletes."""
    job = Job.scratch(spark, "user_table_upsert")
    return (
        users.keep_users(_read_topic_stream(spark, data_dir, "users"), job)
        .read()
        .drop(*POSITION_COLUMNS)
    )


def state_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders per key and read the running counts from the saved state."""
    job = Job.scratch(spark, "state_scan")
    keys = STOCK_ORDERS.stream_in(spark, data_dir).select(
        decode_utf8(col("msg_key")).alias("state_key")
    )
    keyed_state.count_by_key(keys.dropna(), job, "state_key")
    return keyed_state.read_saved_counts(job)


def custom_flat_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract hashtags by flat-mapping a plain Python function over the stream of posts."""
    texts = accepted(decode_text(POSTS.stream_in(spark, data_dir)))
    results = flat_map(
        texts, hashtags, "result string", value="text", keep=POSITION_COLUMNS
    )
    job = Job.scratch(spark, "custom_flat_map")
    log = job.log("results", results.schema)
    job.run([Step("results", results, log.append)])
    return log.read()


def custom_keyed_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track holdings per partition and symbol with a plain Python fold applied in offset order."""
    orders = decode_orders(STOCK_ORDERS.stream_in(spark, data_dir, in_order=True))
    return keyed_state.fold_stream(
        orders.select(*POSITION_COLUMNS, "symbol", "action").dropna(subset="symbol"),
        Job.scratch(spark, "custom_keyed_state"),
        HOLDINGS_FOLD,
        keys=["partition_no", "symbol"],
        order=["msg_offset"],
        value="action",
    ).read()


def _read_topic_stream(spark: SparkSession, data_dir: str, topic: str) -> DataFrame:
    return TOPIC_MESSAGES.stream_in(spark, data_dir).filter(col("topic") == topic)


def _read_topics_and_views(spark: SparkSession, data_dir: str) -> DataFrame:
    views = PAGE_VIEWS.read_in(spark, data_dir).withColumn(
        "topic", lit(PAGE_VIEWS.name)
    )
    return TOPIC_MESSAGES.read_in(spark, data_dir).unionByName(views)


def _registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return SUBJECT_SCHEMAS.read_in(spark, data_dir)


def _hex(field: str) -> Column:
    return to_hex(col(f"msg_{field}")).alias(f"{field}_hex")
