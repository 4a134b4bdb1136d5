"""Helpers for filtering monitor callbacks and building their metric labels."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import btrim, col, concat, lit, lower, regexp_replace

# Maps each state table callback kind to its operation label.
TABLE_OPERATIONS = {
    "table_get": "keys_retrieved",
    "table_set": "keys_updated",
    "table_del": "keys_deleted",
}


def filter_by_kind(telemetry_df: DataFrame, kinds: Iterable[str]) -> DataFrame:
    """Return the rows of the given kinds, including duplicates."""
    return telemetry_df.filter(col("kind").isin(*kinds))


def get_distinct_callbacks(
    telemetry_df: DataFrame, kinds: Iterable[str], *columns: str
) -> DataFrame:
    """Return deduplicated callbacks of the given kinds, with ``seq``, ``kind`` and ``columns``.

    Rows sharing a ``seq`` are exact duplicates, so a distinct over the projection is sufficient.
    """
    return (
        filter_by_kind(telemetry_df, kinds).select("seq", "kind", *columns).distinct()
    )


def is_kind(kind: str) -> Column:
    """Return a predicate that matches callbacks of the given kind."""
    return col("kind") == kind


def add_prefix(prefix: str, column: str) -> Column:
    """Build a prefixed label such as ``topic.posts``, or null if the column is null."""
    return concat(lit(f"{prefix}."), column)


def stream_label(name: Column) -> Column:
    """A stream's name as a label: ``Stream: Topic: Posts`` gives ``stream.topic_posts.events``."""
    unprefixed = regexp_replace(name, r"\AStream:", "")
    normalized = btrim(regexp_replace(unprefixed, r"[\s<>:]+", "_"), lit("_"))
    return concat(lit("stream."), lower(normalized), lit(".events"))
