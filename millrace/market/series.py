"""Build clean price series from loaded bars, and derive moving averages and resampled bars."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    max_by,
    min_by,
    row_number,
    trunc,
    when,
)

from millrace.functions.numbers import finite_or_null, is_positive
from millrace.operators.ordered import RangeBuckets, WindowTransform, greatest_revisions
from millrace.operators.records import OK

PRICES = ("open_price", "high_price", "low_price", "close_price", "volume")
PRICE_SCHEMA = ", ".join(f"{name} double" for name in PRICES)
BAR_KEY = ("symbol", "bar_time")


def validate_bars(bars: DataFrame) -> DataFrame:
    """Add a ``verdict``: ok if open and close are finite and positive, else ``bad_open`` or ``bad_close``."""
    has_open, has_close = (
        is_positive(col(name)) for name in ("open_price", "close_price")
    )
    validation_status = (
        when(has_open & has_close, OK).when(has_open, "bad_close").otherwise("bad_open")
    )
    return bars.withColumn("verdict", validation_status)


def get_latest_revisions(bars: DataFrame, revision_col: str) -> DataFrame:
    """Deduplicate by symbol and time, keeping the highest revision. Ties are assumed to be identical."""
    return greatest_revisions(
        bars.select(*BAR_KEY, revision_col, *PRICES), BAR_KEY, revision_col
    )


def get_valid_bars(bars: DataFrame) -> DataFrame:
    """Filter to bars with a valid open and close, so an invalid correction never replaces a valid bar."""
    return bars.filter(is_positive(col("open_price")) & is_positive(col("close_price")))


def build_price_series(bars: DataFrame) -> DataFrame:
    """Return each symbol's valid bars with corrections applied."""
    return get_latest_revisions(get_valid_bars(bars), "bar_id")


@dataclass(frozen=True)
class BarSeries:
    """Bars for multiple series, with range buckets for time-ordered scans.

    ``slices.keys`` identifies each series. If ``revision`` is set, a timestamp may have multiple
    rows, and the one with the highest revision is used.
    """

    bars: DataFrame
    slices: RangeBuckets
    revision: str | None = None

    @classmethod
    def of_loads(cls, bars: DataFrame, *extra_keys: str) -> BarSeries:
        """Build one series per symbol from loaded bars, further partitioned by any ``extra_keys``."""
        return cls(
            get_valid_bars(bars),
            RangeBuckets.fit(bars, ["symbol", *extra_keys], ["bar_time"]),
            "bar_id",
        )

    def scan(
        self, price_columns: Sequence[str], lookback: int, transform: WindowTransform
    ) -> DataFrame:
        """Apply a window transform to the given price columns, looking back at most ``lookback`` bars."""
        revision_columns = [] if self.revision is None else [self.revision]
        projected = self.bars.select(
            *self.slices.keys, *self.slices.order, *price_columns, *revision_columns
        )
        return self.slices.trailing(projected, lookback, transform, self.revision).drop(
            *revision_columns
        )


def moving_average(window: WindowSpec, period: int) -> Column:
    """Return the simple moving average of the close, or null until ``period`` bars are available."""
    frame = window.rowsBetween(1 - period, 0)
    return when(row_number().over(window) >= period, avg("close_price").over(frame))


def with_moving_averages(bars: DataFrame, **periods: int) -> DataFrame:
    """Return every bar with moving averages of the close, one column per ``name=period`` argument."""

    def add_averages(series: DataFrame, window: WindowSpec) -> DataFrame:
        return series.withColumns(
            {name: moving_average(window, n) for name, n in periods.items()}
        )

    return BarSeries.of_loads(bars).scan(
        ["close_price"], max(periods.values()), add_averages
    )


def resample_bars(series: DataFrame, period_col: str) -> DataFrame:
    """Aggregate to one OHLCV bar per symbol and period, with the input bar count in ``bars``."""
    return series.groupBy("symbol", period_col).agg(
        min_by("open_price", "bar_time").alias("open_price"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        max_by("close_price", "bar_time").alias("close_price"),
        F.sum("volume").alias("volume"),
        count("*").alias("bars"),
    )


def weekly_bars(bars: DataFrame) -> DataFrame:
    """Resample each series to weeks starting on Monday, ignoring invalid highs, lows and volumes."""
    high = col("high_price")
    low = col("low_price")
    cleaned_columns = {
        "high_price": when(is_positive(high), high),
        "low_price": when(is_positive(low), low),
        "volume": finite_or_null(col("volume")),
        "week_start": trunc(col("bar_time").cast("date"), "week"),
    }
    return resample_bars(
        build_price_series(bars).withColumns(cleaned_columns), "week_start"
    )
