"""Performance metrics for backtest trades, with a buy-and-hold benchmark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bitwise_not,
    col,
    count,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    stddev,
    struct,
    try_divide,
    zeroifnull,
)

from millrace.functions.times import days
from millrace.market.series import get_valid_bars


def trade_statistics(trades: DataFrame, bars: DataFrame) -> DataFrame:
    """Compute statistics for each symbol with valid bars, given the trades of a single rule variant.

    ``profit_factor`` is total gains divided by total losses, or null if there are no losses.
    ``exposure`` is the fraction of the series' time span during which a position was open.
    """
    ret = col("ret")
    holding_days = days(col("exit_time") - col("entry_time"))
    gains = F.sum(greatest(ret, lit(0)))
    losses = -F.sum(least(ret, lit(0)))
    trade_stats = trades.groupBy("symbol").agg(
        count("*").alias("trades"),
        F.max(ret).alias("best_return"),
        F.min(ret).alias("worst_return"),
        avg(ret).alias("mean_return"),
        stddev(ret).alias("return_deviation"),
        try_divide(gains, losses).alias("profit_factor"),
        F.max(holding_days).alias("longest_days"),
        F.sum(holding_days).alias("days_held"),
    )
    exposure = zeroifnull(try_divide("days_held", "days_listed"))
    return (
        _buy_and_hold_returns(bars)
        .join(trade_stats, "symbol", "left")
        .withColumns({"trades": zeroifnull("trades"), "exposure": exposure})
        .drop("days_held", "days_listed")
    )


def _buy_and_hold_returns(bars: DataFrame) -> DataFrame:
    """Compute each series' span in days and its return from the first close to the last."""
    # Bitwise NOT reverses the bar_id ordering, so min_by and max_by both pick the latest revision.
    first_close = min_by("close_price", struct("bar_time", bitwise_not("bar_id")))
    last_close = max_by("close_price", struct("bar_time", "bar_id"))
    span_days = days(F.max("bar_time") - F.min("bar_time"))
    return (
        get_valid_bars(bars)
        .groupBy("symbol")
        .agg(
            (last_close / first_close - 1).alias("buy_and_hold_return"),
            span_days.alias("days_listed"),
        )
    )
