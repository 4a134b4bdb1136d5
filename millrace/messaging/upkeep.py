"""Topic maintenance: archiving from a timestamp, deduplicating retries and auditing offsets."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, sha2, struct, to_json, unhex

from millrace.functions.times import interval_to_millis, timestamp_literal
from millrace.operators.joins import broadcast_if_small, total_bytes
from millrace.operators.ordered import RangeBuckets, running_max
from millrace.session import cached
from millrace.sources.tables import MESSAGE_SCHEMA, TOPIC_MESSAGES
from millrace.streaming.job import Job
from millrace.streaming.outputs import BatchLog, PartitionedTable

PARTITION_KEY = ("topic", "partition_no")
RETRY_DEDUP_KEY = ("partition_no", "msg_time", "msg_key", "msg_value")


def archive_since(messages: DataFrame, job: Job, since: datetime) -> DataFrame:
    """Archive each partition, byte for byte, from its first message at or after ``since``.

    As when a consumer seeks to a timestamp, all later offsets are included even if their timestamps
    are earlier. Each partition must arrive in offset order. The archive is partitioned by topic.
    """
    start_offsets = job.memory(
        "starts", "topic string, partition_no bigint, start_offset bigint"
    )
    archive = PartitionedTable(job.output("archive"), TOPIC_MESSAGES.schema, "topic")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        candidates_df = batch_df.filter(
            col("msg_time") >= timestamp_literal(since)
        ).select(*PARTITION_KEY, col("msg_offset").alias("start_offset"))
        start_offsets.store(
            candidates_df.unionByName(start_offsets.read(before=batch_id))
            .groupBy(*PARTITION_KEY)
            .agg(F.min("start_offset").alias("start_offset")),
            batch_id,
        )
        offsets_df = start_offsets.read()
        row_count, text_bytes = offsets_df.agg(count("*"), total_bytes("topic")).first()
        joined_df = batch_df.join(
            broadcast_if_small(offsets_df, row_count, text_bytes), list(PARTITION_KEY)
        )
        archive.append(
            joined_df.filter(col("msg_offset") >= col("start_offset")), batch_id
        )

    job.run([job.ordered("archive", messages, "msg_offset", write_batch)])
    # Spark reads an empty-string partition value back as null.
    return archive.read().fillna({"topic": ""})


def deduplicate_retries(messages: DataFrame) -> DataFrame:
    """Deduplicate messages by partition, timestamp, key and value, keeping the lowest offset."""
    return messages.groupBy(*RETRY_DEDUP_KEY).agg(
        F.min("msg_offset").alias("msg_offset")
    )


def remove_retries(messages: DataFrame, job: Job) -> BatchLog:
    """Copy a topic without duplicates from producer retries, preserving partitions and offsets.

    Messages from earlier batches are tracked by SHA-256 digest. The lookup is skipped for messages
    newer than any seen so far. Each partition must arrive in offset order.
    """
    output = job.log("cleaned", MESSAGE_SCHEMA)
    seen_digests = job.history(
        "sent", "msg_time timestamp_ntz, digest binary", "msg_time"
    )
    digest_input = to_json(struct("partition_no", "msg_key", "msg_value"))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        deduplicated_df = deduplicate_retries(batch_df).withColumn(
            "digest", unhex(sha2(digest_input, 256))
        )
        with cached(
            seen_digests.unseen(deduplicated_df, before=batch_id)
        ) as new_messages_df:
            output.append(new_messages_df, batch_id)
            seen_digests.append(new_messages_df, batch_id)

    job.run([job.ordered("cleaned", messages, "msg_offset", write_batch)])
    return output


def audit_offsets(
    messages: DataFrame, tolerance: timedelta = timedelta(seconds=60)
) -> DataFrame:
    """Report offset gaps and the lateness of out-of-order messages for each partition."""
    offsets_df = messages.select(*PARTITION_KEY, "msg_offset", "msg_time")
    running_max_df = RangeBuckets.fit(
        offsets_df, PARTITION_KEY, ["msg_offset"]
    ).running(
        offsets_df,
        previous=running_max(col("msg_offset")).before(),
        newest=running_max(col("msg_time")),
    )
    first_offset = F.min("msg_offset")
    last_offset = F.max("msg_offset")
    message_count = count("*")
    delay = col("newest") - col("msg_time")
    return running_max_df.groupBy(*PARTITION_KEY).agg(
        message_count.alias("messages"),
        first_offset.alias("first_offset"),
        last_offset.alias("last_offset"),
        (last_offset - first_offset - (message_count - 1)).alias("missing_offsets"),
        count_if(col("msg_offset") > col("previous") + 1).alias("holes"),
        count_if(delay > tolerance).alias("late_messages"),
        interval_to_millis(F.max(delay)).alias("max_delay_ms"),
    )
