"""Streaming jobs over a topic of user records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from millrace.functions.text import decode_utf8
from millrace.messaging.registry import encode_framed, validate_messages
from millrace.operators.records import (
    OK,
    JsonField,
    JsonRecordSchema,
    accepted,
    filter_rejected,
)
from millrace.session import cached
from millrace.sources.tables import POSITION_COLUMNS
from millrace.sources.topics import republish
from millrace.streaming.job import Job, Step
from millrace.streaming.outputs import BatchLog
from millrace.streaming.upserts import KeyedTable

USER_RECORD = JsonRecordSchema(
    first_name=JsonField("first_name", "string", nullable=False),
    last_name=JsonField("last_name", "string", nullable=False),
)
USER_CHANGE_SCHEMA = (
    "user_key string, first_name string, last_name string, updated_at timestamp_ntz, "
    "partition_no bigint, msg_offset bigint, deleted boolean"
)


def publish_valid(
    messages: DataFrame,
    job: Job,
    registry: DataFrame,
    subject: str,
    partitions: int = 8,
) -> BatchLog:
    """Publish messages that are valid under a subject's latest schema, framed with its schema id.

    Valid messages go to the ``framed`` topic and invalid ones are quarantined. Returns the log of
    all verdicts.
    """
    validated_df = validate_messages(messages, registry, subject)
    write_quarantine = job.quarantine("records", validated_df, messages.columns).write
    topic = job.topic("framed", partitions)
    verdict_log = job.log(
        "verdicts",
        "partition_no bigint, msg_offset bigint, verdict string, schema_id bigint",
    )

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        framed_value = encode_framed(col("schema_id"), col("msg_value"))
        with cached(batch_df):
            verdict_log.append(batch_df, batch_id)
            write_quarantine(filter_rejected(batch_df), batch_id)
            republish(
                accepted(batch_df).withColumn("msg_value", framed_value),
                topic,
                batch_id,
            )

    job.run([Step("records", validated_df, publish_batch)])
    return verdict_log


def decode_user_changes(messages: DataFrame) -> DataFrame:
    """Decode messages into change events keyed by user. A null value is a tombstone (delete)."""
    is_tombstone = col("msg_value").isNull()
    user_key = decode_utf8(col("msg_key"))
    verdict = (
        when(user_key.isNull(), "bad_key")
        .when(is_tombstone, OK)
        .otherwise(col("verdict"))
    )
    return USER_RECORD.decode(messages).withColumns(
        {
            "user_key": user_key,
            "updated_at": col("msg_time"),
            "deleted": is_tombstone,
            "verdict": verdict,
        }
    )


def last_changes(changes: DataFrame) -> DataFrame:
    """Return each user's latest change, including deletes, by timestamp, partition and offset."""
    latest_change = F.max(
        struct("updated_at", *POSITION_COLUMNS, *USER_RECORD.columns, "deleted")
    ).alias("_last")
    return changes.groupBy("user_key").agg(latest_change).select("user_key", "_last.*")


def keep_users(messages: DataFrame, job: Job) -> KeyedTable:
    """Upsert changes into the users table, retaining tombstones so stale updates can't undo deletes."""
    users_table = job.table(
        "users", USER_CHANGE_SCHEMA, ["user_key"], combine=last_changes
    )

    def upsert_batch(changes: DataFrame, batch_id: int) -> None:
        users_table.upsert(last_changes(changes), batch_id)

    changes = decode_user_changes(messages)
    job.run(
        [
            job.screened(
                "changes", changes, messages.columns, upsert_batch, users_table.columns
            )
        ]
    )
    return users_table
