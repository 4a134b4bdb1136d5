"""Kafka topics with the same schema as file-backed topics. Requires Spark's Kafka connector."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import closing
from dataclasses import dataclass, field
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    concat_ws,
    create_map,
    lit,
    map_concat,
    map_entries,
    map_from_entries,
    now,
    to_json,
    unix_micros,
    when,
    xxhash64,
)

from millrace.functions.times import epoch_millis, from_epoch_micros, format_interval
from millrace.session import cores, get_settings_by_prefix
from millrace.sources.topics import Declaration

SETTING_PREFIX = "spark.millrace.broker."

BATCH_MESSAGES_PER_CORE = 5_000_000

LOGIN_MODULES = {
    "PLAIN": "org.apache.kafka.common.security.plain.PlainLoginModule",
    "SCRAM-SHA-256": "org.apache.kafka.common.security.scram.ScramLoginModule",
    "SCRAM-SHA-512": "org.apache.kafka.common.security.scram.ScramLoginModule",
}

# Spark's Kafka writer can't set a record's timestamp, so the producer time is sent in a header.
TIME_HEADER = "msg_time"
# Deduplication key: a message that is resent after a restart keeps the same ID.
ID_HEADER = "message_id"

# How long a running consumer retains message IDs in its deduplication state.
DEDUPLICATION_WINDOW = timedelta(days=1)


@dataclass(frozen=True)
class Broker:
    """Connection and authentication settings for a Kafka cluster."""

    servers: str
    tls: bool = False
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    mechanism: str = "PLAIN"
    certificates: str | None = None

    @classmethod
    def configured(cls, spark: SparkSession) -> Broker | None:
        """Return the broker configured by ``spark.millrace.broker.*``, or None if unset."""
        settings = get_settings_by_prefix(spark, SETTING_PREFIX)
        tls = settings.pop("tls", "false").lower() == "true"
        return cls(tls=tls, **settings) if "servers" in settings else None

    def options(self) -> dict[str, str]:
        """Return the Kafka connector options. ``certificates`` is a path to a PEM truststore."""
        protocol = "SSL" if self.tls else "PLAINTEXT"
        options = {
            "kafka.bootstrap.servers": self.servers,
            "kafka.security.protocol": protocol,
        }
        if self.user is not None:
            login = (
                f"username={_quoted(self.user)} password={_quoted(self.password or '')}"
            )
            options |= {
                "kafka.security.protocol": f"SASL_{protocol}",
                "kafka.sasl.mechanism": self.mechanism,
                "kafka.sasl.jaas.config": f"{LOGIN_MODULES[self.mechanism]} required {login};",
            }
        if self.certificates is not None:
            options |= {
                "kafka.ssl.truststore.type": "PEM",
                "kafka.ssl.truststore.location": self.certificates,
            }
        return options

    def declare(
        self, spark: SparkSession, spec: Declaration, client: str = ""
    ) -> KafkaTopic:
        """Get or create a topic. An existing topic keeps its partition count and messages."""
        admin_api = spark._jvm.org.apache.kafka.clients.admin
        name = spec.name
        settings = {
            key.removeprefix("kafka."): value for key, value in self.options().items()
        }
        with closing(admin_api.AdminClient.create(settings)) as admin:
            if name not in admin.listTopics().names().get():
                optional = spark._jvm.java.util.Optional
                new_topic = admin_api.NewTopic(
                    name, optional.of(spec.partitions), optional.empty()
                )
                count = admin.createTopics([new_topic]).numPartitions(name).get()
            else:
                count = len(
                    admin.describeTopics([name])
                    .allTopicNames()
                    .get()[name]
                    .partitions()
                )
        return KafkaTopic(spark, self, name, count, client)

    def subscription(
        self, topics: Sequence[str], since: datetime | None = None
    ) -> dict[str, str]:
        """Return options for reading topics from the earliest offsets or from a UTC timestamp."""
        options = {
            **self.options(),
            "subscribe": ",".join(topics),
            "includeHeaders": "true",
        }
        if since is None:
            return {**options, "startingOffsets": "earliest"}
        return {
            **options,
            "startingTimestamp": str(epoch_millis(since)),
            "startingOffsetsByTimestampStrategy": "latest",
        }

    def stream(
        self, spark: SparkSession, topics: Sequence[str], since: datetime | None = None
    ) -> DataFrame:
        """Read topics as a stream. High-volume partitions are split across multiple tasks."""
        reader = spark.readStream.format("kafka").options(
            **self.subscription(topics, since)
        )
        tasks = cores(spark)
        limits = {
            "minPartitions": tasks,
            "maxOffsetsPerTrigger": tasks * BATCH_MESSAGES_PER_CORE,
        }
        return from_kafka(reader.options(**limits).load())


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic with the same interface as ``FileTopic``."""

    spark: SparkSession
    broker: Broker
    name: str
    partitions: int
    client: str = ""

    def append(
        self,
        messages: DataFrame,
        order: Sequence[str],
        sequence: int,
        producer: str = "main",
    ) -> None:
        """Publish messages, writing each key from a single task to preserve per-key ordering.

        Replaying an append writes duplicates to the broker, but they keep their original IDs.
        """
        null_key_salt = when(col("msg_key").isNull(), xxhash64(*order))
        ordered = messages.repartition(
            col("msg_key"), null_key_salt
        ).sortWithinPartitions(*order)
        message_ids = build_message_ids(f"{self.client}{producer}/{sequence}", order)
        writer = to_kafka(ordered, message_ids).write.format("kafka")
        writer.options(**self.broker.options(), topic=self.name).save()

    def read(self) -> DataFrame:
        """Read all retained messages as a batch DataFrame."""
        reader = self.spark.read.format("kafka").options(
            **self.broker.subscription([self.name])
        )
        return from_kafka(reader.load())

    def stream(self, in_order: bool = False) -> DataFrame:
        """Return a deduplicated stream. Micro-batches always follow per-partition offset order."""
        return drop_replays(self.broker.stream(self.spark, [self.name]))


def build_message_ids(append_id: str, id_columns: Sequence[str]) -> Column:
    """Build message IDs from the append ID and the columns that uniquely identify a message."""
    return to_json(array(lit(append_id), *(col(c).cast("string") for c in id_columns)))


def drop_replays(
    messages: DataFrame, retention: timedelta = DEDUPLICATION_WINDOW
) -> DataFrame:
    """Deduplicate a stream by message ID. Messages without an ID are always kept.

    The watermark uses processing time, so no message is ever dropped as late data.
    """
    fallback_id = concat_ws("/", "partition_no", "msg_offset")
    dedup_cols = {
        "_id": coalesce(col("headers")[ID_HEADER], fallback_id),
        "_read_at": now(),
    }
    return (
        messages.withColumns(dedup_cols)
        .withWatermark("_read_at", format_interval(retention))
        .dropDuplicatesWithinWatermark(["topic", "_id"])
        .drop(*dedup_cols)
    )


def from_kafka(records: DataFrame) -> DataFrame:
    """Convert Kafka records to the message schema, keeping the first value of each header key."""
    entries = col("headers")
    deduped = F.filter(
        entries, lambda x, i: array_position(entries["key"], x["key"]) == i + 1
    )
    headers = coalesce(
        map_from_entries(deduped).cast("map<string,string>"), create_map()
    )
    msg_time = coalesce(
        headers[TIME_HEADER].try_cast("timestamp_ntz"),
        from_epoch_micros(unix_micros("timestamp")),
    )
    return records.select(
        "topic",
        col("offset").alias("msg_offset"),
        col("partition").cast("long").alias("partition_no"),
        msg_time.alias("msg_time"),
        col("key").alias("msg_key"),
        col("value").alias("msg_value"),
        headers.alias("headers"),
    )


def to_kafka(messages: DataFrame, message_ids: Column) -> DataFrame:
    """Convert messages to the Kafka sink schema, adding timestamp and ID headers."""
    msg_time = col("msg_time").cast("string")
    extra_headers = create_map(lit(TIME_HEADER), msg_time, lit(ID_HEADER), message_ids)
    headers = map_concat("headers", extra_headers).cast("map<string,binary>")
    return messages.select(
        col("msg_key").alias("key"),
        col("msg_value").alias("value"),
        map_entries(headers).alias("headers"),
    )


def _quoted(text: str) -> str:
    return '"' + text.replace("\\", "\\\\").replace('"', '\\"') + '"'
