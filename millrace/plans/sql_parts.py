"""DuckDB SQL expression builders shared across domains."""

from __future__ import annotations

from millrace.functions.text import WHITE_SPACE


def decode_utf8(bytes_expr: str) -> str:
    """Return SQL that decodes bytes as UTF-8, yielding null on invalid input."""
    return f"try(decode({bytes_expr}))"


def split_words(text_expr: str) -> str:
    """Return SQL that splits text on whitespace into a list of non-empty words."""
    return f"list_filter(regexp_split_to_array({text_expr}, '[{WHITE_SPACE}]'), lambda w: w <> '')"


def json_object_or_null(text_expr: str) -> str:
    """Return SQL that yields the text if it is a JSON object, otherwise null."""
    return f"(CASE WHEN try(json_type({text_expr})) = 'OBJECT' THEN {text_expr} END)"


def extract_json_string(json_expr: str, path: str) -> str:
    """Return SQL that extracts the string at a JSON path, or null if there is none."""
    return _typed(json_expr, path, "'VARCHAR'", "VARCHAR")


def extract_json_number(json_expr: str, path: str) -> str:
    """Return SQL that extracts the number at a JSON path, or null if there is none."""
    return _typed(json_expr, path, "'DOUBLE', 'BIGINT', 'UBIGINT'", "DOUBLE")


def extract_json_integer(json_expr: str, path: str) -> str:
    """Return SQL that extracts the integer at a JSON path, or null if there is none."""
    return _typed(json_expr, path, "'BIGINT', 'UBIGINT'", "BIGINT")


def extract_json_boolean(json_expr: str, path: str) -> str:
    """Return SQL that extracts the boolean at a JSON path, or null if there is none."""
    return _typed(json_expr, path, "'BOOLEAN'", "BOOLEAN")


def tumbling_window_start(time_expr: str, duration: str) -> str:
    """Return SQL for the start of the epoch-aligned tumbling window containing a timestamp."""
    return f"time_bucket(INTERVAL {duration}, {time_expr}, TIMESTAMP '1970-01-01')"


def _typed(json_expr: str, path: str, json_types: str, sql_type: str) -> str:
    return (
        f"(CASE WHEN json_type({json_expr}, '$.{path}') IN ({json_types}) "
        f"THEN try_cast(json_extract_string({json_expr}, '$.{path}') AS {sql_type}) END)"
    )
