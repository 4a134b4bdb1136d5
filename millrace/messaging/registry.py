"""Validate messages against the flat JSON Schemas in a schema registry table.

Validation rules are joined to the messages as data, so a new schema needs no code change.
The supported JSON Schema keywords are ``required`` and the ``type`` of each top-level property.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_except,
    array_size,
    coalesce,
    col,
    concat,
    conv,
    count,
    desc,
    exists,
    expr,
    from_json,
    inline,
    length,
    lit,
    lpad,
    map_keys,
    raise_error,
    substring,
    transform_values,
    try_element_at,
    unhex,
    when,
    zeroifnull,
)

from millrace.functions.strict_json import allow_duplicate_keys, parse_object, type_name
from millrace.operators.joins import broadcast_if_small, total_bytes
from millrace.operators.records import OK, add_columns_with_pushdown_barrier
from millrace.sources.files import StagingDirectory, Location
from millrace.sources.tables import SUBJECT_SCHEMAS

VERDICTS = ("not_object", "missing_member", "wrong_type", OK)

# The frame header is a zero magic byte followed by the four-byte, big-endian schema id.
MAGIC_BYTE = b"\x00"
HEADER_BYTES = 5


def register(registry_dir: Location, subject: str, json_schema: str) -> int:
    """Return the id of a subject's schema, registering it as the next version if it is new.

    If two callers register concurrently, one fails and can safely retry.
    """
    registry_dir.make_folder()
    in_subject = col("subject") == subject
    existing_id, last_id, last_version = (
        SUBJECT_SCHEMAS.read(registry_dir.spark, registry_dir.path)
        .agg(
            F.max(
                when(in_subject & (col("json_schema") == json_schema), col("schema_id"))
            ),
            zeroifnull(F.max("schema_id")),
            zeroifnull(F.max(when(in_subject, col("version_no")))),
        )
        .first()
    )
    if existing_id is not None:
        return existing_id
    entry = [(last_id + 1, subject, last_version + 1, json_schema)]
    staging_dir = StagingDirectory(registry_dir)
    registry_dir.spark.createDataFrame(entry, SUBJECT_SCHEMAS.schema).write.parquet(
        staging_dir.folder.path
    )
    staging_dir.commit(registry_dir / f"entry={last_id + 1}")
    return last_id + 1


def get_latest_version(registry: DataFrame, subject: str) -> DataFrame:
    """Return the row for a subject's latest version, breaking ties by highest schema id."""
    versions_df = registry.filter(col("subject") == subject)
    return versions_df.orderBy(desc("version_no"), desc("schema_id")).limit(1)


def with_schema_rules(registry: DataFrame) -> DataFrame:
    """Parse each registered schema into its ``required`` fields and ``allowed`` types per field.

    The result gets a broadcast hint if its measured size is small; otherwise joins with it shuffle.
    """
    schema = from_json(
        "json_schema",
        "required array<string>, properties map<string, struct<type: variant>>",
    )

    def get_allowed_types(_: Column, field_schema: Column) -> Column:
        single_type, type_array = (
            field_schema["type"].try_cast(dtype)
            for dtype in ("string", "array<string>")
        )
        declared_types = coalesce(
            type_array, when(single_type.isNotNull(), array(single_type))
        )
        with_integers = array_append(declared_types, "integer")
        return when(array_contains(declared_types, "number"), with_integers).otherwise(
            declared_types
        )

    rules_df = registry.select(
        "schema_id",
        "subject",
        "version_no",
        schema["required"].alias("required"),
        transform_values(schema["properties"], get_allowed_types).alias("allowed"),
    )
    row_count, text_bytes = registry.agg(count("*"), total_bytes("json_schema")).first()
    return broadcast_if_small(rules_df, row_count, text_bytes)


def parse_members_sql(bytes_expr: str) -> str:
    """Build SQL that parses bytes into a JSON object's fields, or null for any other content."""
    return parse_object(f"try_validate_utf8(string({bytes_expr}))")


def member_types(members: str) -> Column:
    """Return a parsed object's shape: an array of field names (``key``) and types (``value``)."""
    return expr(
        f"map_entries(transform_values({members}, (_, value) -> {type_name('value')}))"
    )


def verdict(shape: Column) -> Column:
    """Validate a shape against the rules in the same row, returning the first error or ``OK``."""

    def has_wrong_type(field: Column) -> Column:
        return ~array_contains(try_element_at("allowed", field["key"]), field["value"])

    return (
        when(shape.isNull(), "not_object")
        .when(array_size(array_except("required", shape["key"])) > 0, "missing_member")
        .when(exists(shape, has_wrong_type), "wrong_type")
        .otherwise(OK)
    )


def validate_messages(
    messages: DataFrame, registry: DataFrame, subject: str
) -> DataFrame:
    """Validate messages with non-null values against a subject's latest schema.

    Adds ``verdict`` and, for valid messages, ``schema_id``. Returns no rows if the subject has no
    schema. Supports both batch and streaming DataFrames.
    """
    allow_duplicate_keys(messages.sparkSession)
    latest_rules_df = with_schema_rules(get_latest_version(registry, subject))
    parsed_df = add_columns_with_pushdown_barrier(
        messages.filter(col("msg_value").isNotNull()),
        subject=lit(subject),
        shape=member_types(parse_members_sql("msg_value")),
    )
    validated_df = parsed_df.join(latest_rules_df, "subject").withColumn(
        "verdict", verdict(col("shape"))
    )
    schema_id = when(col("verdict") == OK, col("schema_id")).alias("schema_id")
    return validated_df.select(*messages.columns, "verdict", schema_id)


def encode_framed(schema_id: Column, payload: Column) -> Column:
    """Prepend the frame header to a payload. Fails if the schema id doesn't fit in four bytes."""
    hex_id = when(schema_id.between(0, 2**32 - 1), lpad(F.hex(schema_id), 8, "0"))
    hex_id = hex_id.otherwise(raise_error("a schema id must fit four bytes"))
    return concat(lit(MAGIC_BYTE), unhex(hex_id), payload)


def decode_framed(messages: DataFrame, registry: DataFrame, subject: str) -> DataFrame:
    """Decode framed messages and validate each against the schema named in its header.

    Adds ``schema_id``, ``verdict`` (which may also be ``bad_frame`` or ``unknown_schema``) and,
    for valid messages, the payload's fields as ``members``. Also adds the schema's ``version_no``
    and its ``declared`` field names.
    """
    allow_duplicate_keys(messages.sparkSession)
    value = col("msg_value")
    is_framed = (length(value) >= HEADER_BYTES) & (
        substring(value, 1, 1) == lit(MAGIC_BYTE)
    )
    header_schema_id = conv(F.hex(substring(value, 2, HEADER_BYTES - 1)), 16, 10).cast(
        "long"
    )
    decoded_df = add_columns_with_pushdown_barrier(
        messages,
        schema_id=when(is_framed, header_schema_id),
        members=expr(parse_members_sql(f"substr(msg_value, {HEADER_BYTES + 1})")),
    )
    validation_result = (
        when(col("schema_id").isNull(), "bad_frame")
        .when(col("subject").isNull(), "unknown_schema")
        .otherwise(verdict(col("shape")))
    )
    payload_fields = when(col("verdict") == OK, col("members")).alias("members")
    declared_fields = map_keys("allowed").alias("declared")
    return (
        decoded_df.withColumn("shape", member_types("members"))
        .join(
            with_schema_rules(registry.filter(col("subject") == subject)),
            "schema_id",
            "left",
        )
        .withColumn("verdict", validation_result)
        .select(
            *messages.columns,
            "schema_id",
            "verdict",
            payload_fields,
            "version_no",
            declared_fields,
        )
    )


def audit_versions(messages: DataFrame, registry: DataFrame) -> DataFrame:
    """Count the ``(subject, msg_value)`` rows per verdict for every registered schema.

    Values are pre-aggregated by shape, so each is parsed once regardless of the number of versions.
    """
    allow_duplicate_keys(messages.sparkSession)
    rules_df = with_schema_rules(registry)
    shape = member_types(parse_members_sql("msg_value"))
    shape_counts_df = (
        messages.filter(col("msg_value").isNotNull())
        .join(rules_df, "subject", "left_semi")
        .groupBy("subject", shape.alias("shape"))
        .agg(count("*").alias("messages"))
    )
    version_key = ["schema_id", "subject", "version_no"]
    validated_df = shape_counts_df.join(rules_df, "subject").select(
        *version_key, verdict(col("shape")).alias("verdict"), "messages"
    )
    verdict_counts = [
        F.sum(when(col("verdict") == name, col("messages")).otherwise(0)).alias(name)
        for name in VERDICTS
    ]
    all_versions_df = validated_df.unionByName(
        registry.select(*version_key), allowMissingColumns=True
    )
    return all_versions_df.groupBy(*version_key).agg(*verdict_counts)


def profile_members(messages: DataFrame) -> DataFrame:
    """Profile the JSON fields of each ``topic``: types, counts, and first and last seen times.

    Useful for writing a topic's initial schema and for detecting schema drift in a producer.
    """
    allow_duplicate_keys(messages.sparkSession)
    return (
        messages.select(
            "topic", "msg_time", inline(member_types(parse_members_sql("msg_value")))
        )
        .groupBy("topic", col("key").alias("member"), col("value").alias("json_type"))
        .agg(
            count("*").alias("messages"),
            F.min("msg_time").alias("first_seen"),
            F.max("msg_time").alias("last_seen"),
        )
    )
