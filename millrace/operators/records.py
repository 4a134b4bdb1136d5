"""Decode messages into typed rows, and encode rows as messages.

Decoders never drop or fail on a message. They add a ``verdict`` column, which is ``ok`` or the
rejection reason, and leave quarantining rejected messages to the job.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    expr,
    inline,
    regexp_replace,
    split,
    struct,
    to_json,
    when,
)

from millrace.functions import strict_json
from millrace.functions.numbers import finite_or_null
from millrace.functions.text import decode_utf8

OK = "ok"


class FieldType(NamedTuple):
    """A field type: its variant reader, a fast-path regex, and SQL to convert the regex match."""

    read: Callable[[str, str], str]
    plain: str
    read_plain: str


FIELD_TYPES = {
    "string": FieldType(
        strict_json.as_string,
        plain=r'"[^"\\\x00-\x1f]*+"',
        read_plain="""if({0} = 'null', NULL, btrim({0}, '"'))""",
    ),
    "number": FieldType(
        strict_json.as_number,
        plain=r"(?:-?[1-9]\d{0,17}|0|-0(?=\.))(?:\.\d{1,20})?(?:[eE][+-]?\d\d?)?",
        read_plain="try_cast({0} AS double)",
    ),
    "integer": FieldType(
        strict_json.as_integer,
        plain=r"-?[1-9]\d{0,17}|0",
        read_plain="try_cast({0} AS bigint)",
    ),
}


def accepted(df: DataFrame) -> DataFrame:
    """Return the decoded rows that passed validation."""
    return df.filter(col("verdict") == OK)


def filter_rejected(df: DataFrame) -> DataFrame:
    """Return the decoded rows that failed validation."""
    return df.filter(col("verdict") != OK)


def write_by_verdict(decoded_df: DataFrame, output_path: str) -> DataFrame:
    """Write decoded messages to Parquet in one pass, partitioned by verdict, and read them back.

    Only rejected messages keep their raw key and value, so they can be inspected and replayed.
    """
    raw_cols = {
        name: when(col("verdict") != OK, col(name)) for name in ("msg_key", "msg_value")
    }
    decoded_df.withColumns(raw_cols).write.partitionBy("verdict").parquet(output_path)
    return decoded_df.sparkSession.read.schema(decoded_df.schema).parquet(output_path)


def add_columns_with_pushdown_barrier(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that downstream filters reuse them instead of recomputing them.

    Catalyst inlines a column's expression into every filter that it pushes below the projection,
    which would parse a document once per condition. A single-row generator blocks the pushdown.
    """
    passthrough_cols = [name for name in df.columns if name not in columns]
    return df.withColumns(columns).select(
        *passthrough_cols, inline(array(struct(*columns)))
    )


def decode_text(messages: DataFrame) -> DataFrame:
    """Decode each value as UTF-8 ``text``, with the verdict ``no_value``, ``invalid`` or ``ok``."""
    verdict = (
        when(col("msg_value").isNull(), "no_value")
        .when(col("text").isNull(), "invalid")
        .otherwise(OK)
    )
    return messages.withColumn("text", decode_utf8(col("msg_value"))).withColumn(
        "verdict", verdict
    )


@dataclass(frozen=True)
class JsonField:
    """One field of a JSON record.

    ``kind`` is ``string``, ``number`` or ``integer``. An optional field takes its default when it
    is absent; an explicit null stays null.
    """

    name: str
    kind: str
    required: bool = True
    default: str | float | None = None
    nullable: bool = True

    def __post_init__(self) -> None:
        if self.kind not in FIELD_TYPES:
            raise ValueError(f"member {self.name!r} has unknown kind {self.kind!r}")
        if not self.name or set(self.name) & set("\"'\\?"):
            raise ValueError(
                f"a variant path can't address the member name {self.name!r}"
            )

    @property
    def path(self) -> str:
        """The variant path of the field in a parsed message."""
        return f'{strict_json.DOCUMENT_PATH}["{self.name}"]'

    @property
    def plain_pattern(self) -> str:
        """The fast-path regex for the field, capturing a valid value in its common format."""
        or_null = "|null" if self.nullable else ""
        return f'"{re.escape(self.name)}": ?({FIELD_TYPES[self.kind].plain}{or_null})'


class JsonRecordSchema:
    """The schema of a JSON record: its fields in serialization order, keyed by column name."""

    def __init__(self, **members: JsonField) -> None:
        self.members = members
        self.columns = list(members)

    def decode(self, messages: DataFrame, source_col: str = "msg_value") -> DataFrame:
        """Add a column per field, all null unless the verdict is ``ok``.

        A rejected message gets the first applicable verdict of ``not_object``, ``missing_member``
        and ``wrong_type``. Types are not coerced, and undeclared fields are ignored.

        Producers mostly write only the declared fields, in order and without escapes. A regex
        fast path reads those messages twice as fast as the full parser, which handles the rest.
        """
        strict_json.allow_duplicate_keys(messages.sparkSession)
        is_fast_path = col("_plain")[0] != ""
        typed_cols, output_cols = {}, {}
        for index, (column, field) in enumerate(self.members.items()):
            field_type = FIELD_TYPES[field.kind]
            fast_path_sql = field_type.read_plain.format(f"_plain[{index}]")
            fallback_sql = field_type.read("_parsed", field.path)
            typed_cols[column] = when(is_fast_path, expr(fast_path_sql)).otherwise(
                expr(fallback_sql)
            )
            value = col(column)
            if not field.required:
                is_absent = (
                    ~is_fast_path & expr(strict_json.at("_parsed", field.path)).isNull()
                )
                value = when(is_absent, field.default).otherwise(value)
            output_cols[column] = when(col("verdict") == OK, value)
        validated_df = (
            messages.withColumn("_text", decode_utf8(col(source_col)))
            .withColumn("_plain", self._plain_values("_text"))
            .withColumn(
                "_parsed", when(~is_fast_path, expr(strict_json.parse_wrapped("_text")))
            )
            .withColumns(typed_cols)
            .withColumn(
                "verdict", when(is_fast_path, OK).otherwise(self._verdict("_parsed"))
            )
        )
        decoded_df = add_columns_with_pushdown_barrier(
            validated_df, verdict=col("verdict"), **output_cols
        )
        return decoded_df.drop("_text", "_plain", "_parsed")

    def encode(self) -> Column:
        """Serialize the record's columns as JSON. Null, NaN and infinity are written as null."""
        values = [
            (
                finite_or_null(col(column)) if field.kind == "number" else col(column)
            ).alias(field.name)
            for column, field in self.members.items()
        ]
        return to_json(struct(*values), {"ignoreNullFields": "false"})

    def json_schema(self) -> str:
        """Return a flat JSON Schema that accepts exactly the messages that ``decode`` accepts."""
        fields = self.members.values()
        properties = {
            field.name: {"type": [field.kind, "null"] if field.nullable else field.kind}
            for field in fields
        }
        required = [field.name for field in fields if field.required]
        return json.dumps(
            {"type": "object", "properties": properties, "required": required}
        )

    def _plain_values(self, text_col: str) -> Column:
        """Extract raw field values with the fast-path regex; empty strings if it doesn't match."""
        fields_pattern = ", ?".join(
            field.plain_pattern for field in self.members.values()
        )
        replacement = "\n".join(
            f"${index}" for index in range(1, len(self.members) + 1)
        )
        return split(
            regexp_replace(
                text_col, rf"(?s)\A(?:\{{{fields_pattern}\}}|.*+)\z", replacement
            ),
            "\n",
        )

    def _verdict(self, parsed_col: str) -> Column:
        """Return the verdict for a parsed message. Only fields decoded as null need checking."""
        missing_checks, type_checks = ["false"], []
        for column, field in self.members.items():
            raw = strict_json.at(parsed_col, field.path)
            is_allowed_null = f"is_variant_null({raw})" if field.nullable else "false"
            type_checks.append(
                f"(`{column}` IS NULL AND {raw} IS NOT NULL AND NOT {is_allowed_null})"
            )
            if field.required:
                missing_checks.append(f"(`{column}` IS NULL AND {raw} IS NULL)")
        return expr(
            f"CASE WHEN NOT {strict_json.is_json_object(parsed_col)} THEN 'not_object' "
            f"WHEN {' OR '.join(missing_checks)} THEN 'missing_member' "
            f"WHEN {' OR '.join(type_checks)} THEN 'wrong_type' ELSE '{OK}' END"
        )
