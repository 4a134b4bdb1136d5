"""Column helpers that keep evaluation linear in text length and avoid column name collisions."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    coalesce,
    col,
    explode,
    get,
    isnull,
    lit,
    log2,
    make_valid_utf8,
    sequence,
    size,
    transform,
    xxhash64,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and bind it for use in ``body``.

    Catalyst would otherwise inline the expression into a lambda and re-evaluate it per element.
    """
    return transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(
    array: Column, combine: Callable[[Column, Column], Column] = add
) -> Column:
    """Return the prefix sums, or other running aggregates, of an array of non-negative integers.

    Each pass doubles the stride (a Hillis-Steele scan), which avoids growing an array one element
    at a time.
    """

    def scan_step(acc: Column, step: Column) -> Column:
        stride = call_function("shiftleft", lit(1), step)
        return transform(
            acc, lambda x, i: combine(x, coalesce(get(acc, i - stride), lit(0)))
        )

    def scan(values: Column) -> Column:
        steps = sequence(lit(0), log2(size(values) + 1).cast("int"))
        return aggregate(steps, values, scan_step)

    return let(array.cast("array<int>"), scan)


def temp_column_name() -> str:
    """Return a unique temporary column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add or replace one column per struct field, evaluating the struct only once per row."""
    # Unlike a projection, a generator is never inlined into downstream filters and columns.
    temp_col = temp_column_name()
    return flatten_struct(
        df.select("*", explode(F.array(struct)).alias(temp_col)), temp_col
    )


def flatten_struct(df: DataFrame, struct_col: str) -> DataFrame:
    """Replace a struct column with one top-level column per field."""
    names = df.schema[struct_col].dataType.names
    return df.withColumns({name: col(struct_col)[name] for name in names}).drop(
        struct_col
    )


def hash128(*cols: Column | str) -> Column:
    """Return a 128-bit hash of the columns. A 64-bit hash would collide across billions of rows."""
    return F.struct(xxhash64(*cols).alias("high"), xxhash64(lit(1), *cols).alias("low"))


def row_key() -> Column:
    """Return a hash key of ``doc_id`` and ``text``. Only duplicate rows share a key."""
    return hash128(col("doc_id").cast("long"), isnull("doc_id"), "text")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce("text", lit(""))


def sanitize_utf8(name: str = "text") -> Column:
    """Replace invalid UTF-8 in a string column with U+FFFD so it is safe to pass to Python."""
    return make_valid_utf8(name).alias(name)
