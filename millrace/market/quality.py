"""Data quality checks on stored price history, for issues that would distort a backtest."""

from __future__ import annotations

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag, struct

from millrace.functions.numbers import is_positive
from millrace.functions.times import days
from millrace.market.series import BarSeries


def audit_history(bars: DataFrame, jump_factor: float = 2.0) -> DataFrame:
    """Report each symbol's time span, longest gap and counts of anomalous bars.

    A jump is a close that moves by a factor of at least ``jump_factor``, as with an unadjusted
    split. A range is bad unless the high and low are valid and bound both the open and the close.
    """

    def add_previous_bar(series: DataFrame, window: WindowSpec) -> DataFrame:
        return series.withColumn(
            "before", lag(struct("bar_time", "close_price")).over(window)
        )

    price_columns = ["open_price", "high_price", "low_price", "close_price"]
    open_price, high, low, close = map(col, price_columns)
    prev_close = col("before.close_price")
    is_jump = (close >= prev_close * jump_factor) | (prev_close >= close * jump_factor)
    is_within_range = open_price.between(low, high) & close.between(low, high)
    valid_range_count = count_if(is_positive(low) & is_positive(high) & is_within_range)
    return (
        BarSeries.of_loads(bars)
        .scan(price_columns, 1, add_previous_bar)
        .groupBy("symbol")
        .agg(
            count("*").alias("bars"),
            F.min("bar_time").alias("first_time"),
            F.max("bar_time").alias("last_time"),
            days(F.max(col("bar_time") - col("before.bar_time"))).alias(
                "longest_pause_days"
            ),
            count_if(is_jump).alias("jumps"),
            count_if(close == prev_close).alias("unchanged_closes"),
            (count("*") - valid_range_count).alias("bad_ranges"),
        )
    )
