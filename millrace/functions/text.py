"""Text expressions: decoding bytes, splitting words and escaping lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    lit,
    lower,
    replace,
    split,
    try_validate_utf8,
)

# Unicode White_Space plus the separators U+001C to U+001F, matching Python's str.split().
# Using category Z instead of listing its 19 characters makes the Java regex many times faster.
WHITE_SPACE = r"\t\n\x0B\f\r\x1C\x1D\x1E\x1F\x85\p{Z}"

# Placeholder for null values in log lines, alerts and string keys.
NULL_TEXT = "None"


def decode_utf8(raw_bytes: Column) -> Column:
    """Decode bytes as UTF-8. Invalid input yields null rather than replacement characters."""
    return try_validate_utf8(raw_bytes.cast("string"))


def words(text: Column) -> Column:
    """Split on whitespace into non-empty tokens, preserving case, punctuation and accents."""
    return array_remove(split(text, f"[{WHITE_SPACE}]"), "")


def to_hex(raw_bytes: Column) -> Column:
    """Encode bytes as lowercase hexadecimal."""
    return lower(F.hex(raw_bytes))


def fill_null_text(text: Column) -> Column:
    """Replace null text with ``NULL_TEXT``."""
    return coalesce(text, lit(NULL_TEXT))


def backslash_escape(text: Column, escapes: dict[str, str]) -> Column:
    """Escape backslashes, then replace each character in ``escapes`` with its escape sequence."""
    for character, letter in {"\\": "\\", **escapes}.items():
        text = replace(text, lit(character), lit("\\" + letter))
    return text


def escape_newlines(text: Column) -> Column:
    """Reversibly escape line breaks so the text fits on a single line."""
    return backslash_escape(text, {"\n": "n", "\r": "r"})
