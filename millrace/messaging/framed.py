"""Ingest a schema-framed topic into one typed table, and replay quarantined messages."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    explode,
    expr,
    lit,
    max_by,
    posexplode,
    struct,
    substr,
    when,
)
from pyspark.sql.types import StructType

from millrace.functions import strict_json
from millrace.messaging.registry import HEADER_BYTES, decode_framed, with_schema_rules
from millrace.operators.records import accepted, filter_rejected
from millrace.session import cached
from millrace.sources.files import Location
from millrace.sources.tables import MESSAGE_SCHEMA, POSITION_COLUMNS
from millrace.streaming.job import Job, Step
from millrace.streaming.outputs import BATCH_COL, BatchLog

# Maps each JSON Schema type to its Spark column type and the parser for fields of that type.
COLUMN_TYPES = {
    "string": ("string", strict_json.as_string),
    "number": ("double", strict_json.as_number),
    "integer": ("long", strict_json.as_integer),
    "boolean": ("boolean", strict_json.as_boolean),
}
ENVELOPE_SCHEMA = (
    "partition_no bigint, msg_offset bigint, msg_time timestamp_ntz, "
    "schema_id bigint, version_no int, payload string"
)
REJECT_SCHEMA = f"{MESSAGE_SCHEMA}, verdict string"


class FramedTable:
    """A table of valid records across a subject's schema versions, with a quarantine for rejects.

    In addition to ``payload``, a record has a column for each primitive field declared by any
    version. The column takes its type from the oldest declaration so that stored rows stay
    readable, unless ``members`` overrides it with another JSON Schema type. It is null if the
    message's own schema doesn't declare the field or the value has a different type.
    """

    def __init__(
        self,
        records: Location,
        quarantine: Location,
        registry: DataFrame,
        subject: str,
        members: Mapping[str, str] | None = None,
    ) -> None:
        self._registry, self._subject = registry, subject
        schema = StructType.fromDDL(ENVELOPE_SCHEMA)
        self._members = {}
        for name, json_type in {
            **get_declared_types(registry, subject),
            **(members or {}),
        }.items():
            if name.isidentifier() and name.lower() not in [
                BATCH_COL,
                *map(str.lower, schema.names),
            ]:
                schema.add(name, COLUMN_TYPES[json_type][0])
                self._members[name] = json_type
        self.records = BatchLog(records, schema)
        self._rejects = BatchLog(quarantine, REJECT_SCHEMA)
        self._replays = BatchLog(
            Location(quarantine.spark, f"{quarantine.path}_replays"), REJECT_SCHEMA
        )

    @classmethod
    def of_job(
        cls,
        job: Job,
        registry: DataFrame,
        subject: str,
        members: Mapping[str, str] | None = None,
    ) -> FramedTable:
        """Create a table backed by a job's ``records`` and ``records_rejects`` outputs."""
        return cls(
            job.output("records"),
            job.output("records_rejects"),
            registry,
            subject,
            members,
        )

    def ingest(self, messages: DataFrame, job: Job) -> FramedTable:
        """Consume a stream, validating each message against the schema named in its frame header."""

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            with cached(self._judged(batch_df)) as validated_df:
                self._rejects.append(filter_rejected(validated_df), batch_id)
                self.records.append(self._typed(accepted(validated_df)), batch_id)

        job.run([Step("records", messages, write_batch)])
        return self

    def replay(self) -> FramedTable:
        """Revalidate the quarantined messages and store those that the registry now accepts.

        Changed verdicts are committed first, atomically. Recovered records are derived from them
        and written with batch ids counting down from -1, so the next replay completes an
        interrupted one.
        """
        self._store_recovered()
        revalidated_df = self._judged(
            self.quarantined().withColumnRenamed("verdict", "before")
        )
        changed_df = revalidated_df.filter(col("verdict") != col("before"))
        self._replays.append(changed_df, len(self._replays.batch_ids()))
        self._store_recovered()
        return self

    def history(self) -> DataFrame:
        """Return every message ever quarantined, with its ``first_verdict`` and latest ``verdict``."""
        latest_verdicts_df = (
            self._replays.read_batches(self._replays.batch_ids())
            .groupBy(*POSITION_COLUMNS)
            .agg(max_by("verdict", BATCH_COL).alias("verdict"))
        )
        rejects_df = self._rejects.read().withColumnRenamed("verdict", "first_verdict")
        joined_df = rejects_df.join(latest_verdicts_df, list(POSITION_COLUMNS), "left")
        return joined_df.withColumn("verdict", coalesce("verdict", "first_verdict"))

    def quarantined(self) -> DataFrame:
        """Return the messages still in quarantine, with their raw bytes and latest verdict."""
        return filter_rejected(self.history()).drop("first_verdict")

    def _store_recovered(self) -> None:
        for replay_id in self._replays.batch_ids():
            if not self.records.batch(-1 - replay_id).exists():
                recovered_df = accepted(self._replays.read_batch(replay_id)).drop(
                    "verdict"
                )
                self.records.append(
                    self._typed(self._judged(recovered_df)), -1 - replay_id
                )

    def _judged(self, messages: DataFrame) -> DataFrame:
        return decode_framed(messages, self._registry, self._subject)

    def _typed(self, records: DataFrame) -> DataFrame:
        def extract_field(name: str, json_type: str) -> Column:
            value = expr(COLUMN_TYPES[json_type][1](f"members['{name}']"))
            return when(array_contains("declared", name), value).alias(name)

        payload = substr("msg_value", lit(HEADER_BYTES + 1)).cast("string")
        field_columns = [
            extract_field(name, json_type) for name, json_type in self._members.items()
        ]
        envelope_columns = StructType.fromDDL(ENVELOPE_SCHEMA).names
        return records.withColumn("payload", payload).select(
            *envelope_columns, *field_columns
        )


def get_declared_types(registry: DataFrame, subject: str) -> dict[str, str]:
    """Return the first primitive type a subject's versions declare for each field, oldest first."""
    declarations_df = (
        with_schema_rules(registry.filter(col("subject") == subject))
        .select("version_no", "schema_id", explode("allowed").alias("name", "kinds"))
        .select("*", posexplode("kinds").alias("place", "kind"))
        .filter(col("kind").isin(*COLUMN_TYPES))
        .groupBy("name")
        .agg(F.min(struct("version_no", "schema_id", "place", "kind")).alias("first"))
    )
    return dict(
        declarations_df.orderBy("first.version_no", "name")
        .select("name", "first.kind")
        .collect()
    )
