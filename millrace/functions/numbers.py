"""Numeric expressions."""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, call_function, lit, when


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(number) < math.inf, number)


def is_positive(number: Column) -> Column:
    """Check that the number is finite and greater than zero. Spark orders NaN above infinity."""
    return (number > 0) & (number < math.inf)


def clamp(number: Column, low: float, high: float) -> Column:
    """Clamp the number to the range ``[low, high]``."""
    return when(number < low, low).when(number > high, high).otherwise(number)


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity. Exact over the full 64-bit range."""
    return call_function("div", dividend, lit(divisor)) - (dividend % divisor < 0).cast(
        "long"
    )


def format_double(number: Column) -> Column:
    """Format a double with the fewest digits that round-trip, e.g. 35.0, 0.0004, 1e-05.

    Uses a Python UDF because Java before version 19 sometimes emits an extra digit.
    """

    @arrow_udf("string")
    def format_batch(values: pa.Array) -> pa.Array:
        encoded = values.dictionary_encode()
        formatted = pa.array(map(repr, encoded.dictionary.to_pylist()), pa.string())
        return formatted.take(encoded.indices)

    return format_batch(number)
