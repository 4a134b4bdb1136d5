"""Skew-tolerant joins: salted lookups, as-of joins and forward fill."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lead,
    lit,
    octet_length,
    pmod,
    sequence,
    zeroifnull,
)

from millrace.operators.ordered import RunningAggregate, RangeBuckets, running_count
from millrace.session import materialize_with_count

BROADCAST_BYTES = 16 * 1024 * 1024
NARROW_ROW_BYTES = 64


def broadcast_if_small(df: DataFrame, count: int, text_bytes: int = 0) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if its row count and text size fit the limit."""
    return (
        broadcast(df)
        if count * NARROW_ROW_BYTES + text_bytes <= BROADCAST_BYTES
        else df
    )


def total_bytes(column: str) -> Column:
    """Return an aggregate of a column's size in bytes as text, for ``broadcast_if_small``."""
    return zeroifnull(F.sum(octet_length(col(column).cast("string"))))


def salted_lookup_join(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    row_id_col: str,
    total: int | None = None,
) -> DataFrame:
    """Left-join ``df`` to a lookup table with one row per key, salting skewed keys.

    ``row_id_col`` distinguishes rows within a key. A skewed key's lookup row is replicated once
    per bucket boundary of that key, so the number of extra rows equals the number of boundaries.
    """
    buckets = RangeBuckets.fit(df, keys, [row_id_col], total)
    if not buckets.is_split:
        return df.join(table, list(keys), "left")
    num_salts = buckets.slice_count()
    salted_df = df.withColumn("_salt", pmod(F.hash(row_id_col), num_salts))
    replicated_df = table.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return salted_df.join(replicated_df, [*keys, "_salt"], "left").drop("_salt")


def as_of_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    time: str,
    left_id_col: str,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add to each left row aggregates of the right rows with the same key, up to and at its time.

    Both sides are unioned, sorted by time and scanned once, which avoids a many-to-many range
    join. Right rows should be unique per key and time. ``left_id_col`` is a tiebreaker that lets
    left rows with the same timestamp be spread across tasks.
    """
    right_columns = [
        name for name in right_df.columns if name not in (*keys, time, *aggregates)
    ]
    timeline = left_df.withColumn("_is_probe", lit(True)).unionByName(
        right_df.withColumn("_is_probe", lit(False)), allowMissingColumns=True
    )
    timeline, buckets = RangeBuckets.stage(
        timeline, keys, [time, "_is_probe", left_id_col]
    )
    return (
        buckets.running(timeline, **aggregates)
        .filter("_is_probe")
        .drop("_is_probe", *right_columns)
    )


def forward_fill(
    changes: DataFrame,
    keys: Sequence[str],
    period_col: str,
    marks: DataFrame | None = None,
    **cumulative_cols: Column,
) -> DataFrame:
    """Forward-fill each key's row into later periods, until the key's next change.

    Periods are calendar steps such as days. ``changes`` has at most one row per key and period, so
    the calendar bounds each key's size. It is read twice unless ``marks`` supplies the periods.
    ``cumulative_cols``, typically windows over a key's changes, are computed before filling.
    """
    marks = changes if marks is None else marks
    marks, count = materialize_with_count(marks.select(period_col).distinct())
    period_index = RangeBuckets.fit(marks, [], [period_col], count).running(
        marks, _mark_no=running_count()
    )
    period_index = broadcast_if_small(period_index, count)
    next_change = lead("_mark_no", 1, count + 1).over(
        Window.partitionBy(*keys).orderBy(period_col)
    )
    return (
        changes.join(period_index, period_col)
        .withColumns({**cumulative_cols, "_until": next_change - 1})
        .withColumn("_mark_no", explode(sequence("_mark_no", "_until")))
        .drop(period_col)
        .join(period_index, "_mark_no")
        .select(*dict.fromkeys([*changes.columns, *cumulative_cols]))
    )
