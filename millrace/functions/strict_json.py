"""Strict JSON parsing without type coercion. Functions take and return SQL expression strings.

``from_json`` coerces the number 7 to the string "7", can't distinguish a missing field from a null
one, and ignores trailing content after the first value. Message validation must detect all three,
and Spark's variant type handles the first two. For the third, the input is wrapped in an array and
followed by a sentinel, which is the second element only if the input was exactly one value.

For duplicate keys, the last value wins. Enable this per session with ``allow_duplicate_keys``.
"""

from __future__ import annotations

import secrets

from pyspark.sql import SparkSession
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    LongType,
    MapType,
    StructType,
)

# Randomized so that producers cannot forge the sentinel.
SENTINEL_KEY = f"s{secrets.token_hex(4)}"

# Path to the input document within the result of `parse_wrapped`.
DOCUMENT_PATH = "$[0]"

MEMBERS_TYPE = "map<string,variant>"
STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', "
    "'columnNameOfCorruptRecord', 'misfit')"
)

# Matches everything up to and including the next -0.0 outside a string literal.
NEGATIVE_ZERO_PATTERN = (
    r'\G(?:"(?:[^"\\]++|\\.)*+"|[^"-]++|-(?!0\.0++(?![\deE])))*+-0\.0++'
)


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Make variant parsing keep the last value for duplicate keys, as ``from_json`` does."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_wrapped(text: str) -> str:
    """Parse JSON into a variant with the document at ``DOCUMENT_PATH``, if ``is_json_object``."""
    # Variants store plain fractions as decimals, which have no negative zero. Adding an exponent
    # makes the number a double and preserves its sign.
    with_exponent = f"regexp_replace({text}, r'{NEGATIVE_ZERO_PATTERN}', '$0e0')"
    text = f"if(contains({text}, '-0.0'), {with_exponent}, {text})"
    return f"""try_parse_json(concat('[', {text}, ',{{"{SENTINEL_KEY}":1}}]'))"""


def is_json_object(wrapped: str) -> str:
    """Check that a ``parse_wrapped`` result came from exactly one JSON object."""
    return (
        f"({at(wrapped, f'$[1].{SENTINEL_KEY}')} IS NOT NULL "
        f"AND {at(wrapped, DOCUMENT_PATH, 'struct<>')} IS NOT NULL)"
    )


def parse_object(text: str) -> str:
    """Parse a JSON object into a map of variants. Any other input yields null."""
    members = at("sealed", DOCUMENT_PATH, MEMBERS_TYPE)
    return _let(
        "sealed",
        parse_wrapped(text),
        f"if({is_json_object('sealed')}, {members}, NULL)",
    )


def parse_typed(text: str, members: str) -> str:
    """Parse a large JSON object into a struct. Other input and mistyped values yield null.

    ``members`` is a DDL field list with ``double``, ``bigint`` and ``variant`` leaves, nested in
    structs, arrays and top-level maps. Declare strings as variants and read them with
    ``as_string``. Documents that match the schema take a fast path through ``from_json``, which
    is several times faster than variant parsing.
    """
    schema = StructType.fromDDL(f"struct<{members}>")
    wrapped_json = f"""concat('{{"items":[', {text}, ',{{"{SENTINEL_KEY}":1}}]}}')"""
    envelope_ddl = f"items array<struct<{members}, {SENTINEL_KEY}: int>>, misfit string"
    matches_schema = f"quick.misfit IS NULL AND get(quick.items, 1).{SENTINEL_KEY} = 1"
    # `from_json` retains duplicate keys in maps, so those documents must take the variant path.
    for name in [field.name for field in schema if isinstance(field.dataType, MapType)]:
        keys = f"map_keys(get(quick.items, 0).`{name}`)"
        matches_schema += (
            f" AND array_size(array_distinct({keys})) <=> array_size({keys})"
        )
    fields = ", ".join(f"quick.items[0].`{name}` AS `{name}`" for name in schema.names)
    fallback = f"if({is_json_object('sealed')}, {_coerce_variant('sealed', DOCUMENT_PATH, schema)}, NULL)"
    return _let(
        "quick",
        f"from_json({wrapped_json}, '{envelope_ddl}', {STRICT_JSON_OPTIONS})",
        f"if({matches_schema} AND get(quick.items, 0) IS NOT NULL, struct({fields}), "
        f"{_let('sealed', parse_wrapped(text), fallback)})",
    )


def at(value: str, path: str = "$", data_type: str = "variant") -> str:
    """Extract the value at a path in a variant, or null if the path is missing."""
    return f"try_variant_get({value}, '{path}', '{data_type}')"


def as_string(value: str, path: str = "$") -> str:
    """Extract a string, or null. Any variant casts to string, but only strings cast to binary."""
    return f"string({at(value, path, 'binary')})"


def as_number(value: str, path: str = "$") -> str:
    """Extract a number as a double, or null."""
    is_coerced = f"schema_of_variant({at(value, path)}) IN ('STRING', 'BOOLEAN')"
    return f"if({is_coerced}, NULL, {at(value, path, 'double')})"


def as_integer(value: str, path: str = "$") -> str:
    """Extract a 64-bit integer written in any numeric notation, or null."""
    variant_type = f"schema_of_variant({at(value, path)})"
    truncated = at(value, path, "bigint")
    return (
        f"if({variant_type} = 'BIGINT' OR {variant_type} LIKE 'DECIMAL(%,0)' OR "
        f"({variant_type} = 'DOUBLE' AND {at(value, path, 'double')} = {truncated}), "
        f"{truncated}, NULL)"
    )


def as_boolean(value: str, path: str = "$") -> str:
    """Extract a boolean, or null."""
    is_boolean = f"schema_of_variant({at(value, path)}) = 'BOOLEAN'"
    return f"if({is_boolean}, {at(value, path, 'boolean')}, NULL)"


def type_name(value: str) -> str:
    """Return the narrowest JSON Schema type of a variant."""
    return (
        f"CASE substring_index(schema_of_variant({value}), '<', 1) WHEN 'STRING' THEN 'string' "
        "WHEN 'VOID' THEN 'null' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'ARRAY' THEN 'array' "
        f"WHEN 'OBJECT' THEN 'object' ELSE if({as_integer(value)} IS NULL, 'number', 'integer') END"
    )


def _coerce_variant(value: str, path: str, target_type: DataType) -> str:
    """Recursively convert the variant at a path to ``target_type``, nulling mistyped values."""
    match target_type:
        case StructType():
            fields = ", ".join(
                f"{_coerce_variant(value, f'{path}.{field.name}', field.dataType)} AS `{field.name}`"
                for field in target_type
            )
            return f"if({at(value, path, 'struct<>')} IS NULL, NULL, struct({fields}))"
        case ArrayType():
            item = _coerce_variant("item", "$", target_type.elementType)
            return f"transform({at(value, path, 'array<variant>')}, item -> {item})"
        case MapType():
            item = _coerce_variant("item", "$", target_type.valueType)
            return f"transform_values({at(value, path, MEMBERS_TYPE)}, (_, item) -> {item})"
        case DoubleType():
            return as_number(value, path)
        case LongType():
            return as_integer(value, path)
    return at(value, path)


def _let(name: str, expr: str, body: str) -> str:
    """Bind ``expr`` to ``name`` in ``body`` so Spark evaluates it once, not once per branch."""
    return f"transform(array({expr}), {name} -> {body})[0]"
