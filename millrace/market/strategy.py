"""Trading rules that generate buy and sell signals from a symbol's recent bars."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    expr,
    get,
    lag,
    lit,
    struct,
    when,
    zeroifnull,
)

from millrace.market.series import BarSeries

# Close prices are summed as exact decimals with scale 4. Prices that overflow the type have no
# fractional part and are summed separately as doubles, scaled by a power of two to avoid overflow.
PRICE_DECIMAL_TYPE = "decimal(28,4)"
DOWNSCALE_FACTOR = 2.0**-64


class SignalRule(Protocol):
    """A trading rule, or several variants of one that are evaluated in a single pass."""

    @property
    def history(self) -> int:
        """The lookback: how many bars before the current one the rule reads."""

    def add_signals(self, series: DataFrame, window: WindowSpec) -> DataFrame:
        """Add ``signals``: an array with 1 (buy), -1 (sell) or 0 for each variant."""


@dataclass(frozen=True)
class Crossover:
    """Buy when the fast moving average crosses above the slow one, and sell on the reverse.

    Each pair of periods is a variant. Averages that are exactly equal give no signal on that bar
    or the next; they are compared as decimal sums so that floating-point error can't break a tie.
    """

    pairs: tuple[tuple[int, int], ...] = ((10, 20),)

    def __post_init__(self) -> None:
        if not self.pairs or not all(0 < fast < slow for fast, slow in self.pairs):
            raise ValueError(
                "each fast period must be positive and shorter than its slow one"
            )

    @classmethod
    def grid(
        cls, fast_periods: Iterable[int], slow_periods: Iterable[int]
    ) -> Crossover:
        """Build a rule that pairs each fast period with each longer slow one, in ascending order."""
        fast_values = sorted(set(fast_periods))
        slow_values = sorted(set(slow_periods))
        return cls(
            tuple(
                (fast, slow)
                for fast in fast_values
                for slow in slow_values
                if fast < slow
            )
        )

    @property
    def history(self) -> int:
        return max(slow for _, slow in self.pairs)

    def periods(self, variant: Column) -> dict[str, Column]:
        """Return the ``fast`` and ``slow`` period columns for a variant index."""
        fast_periods, slow_periods = map(list, zip(*self.pairs))
        return {
            "fast": get(lit(fast_periods), variant),
            "slow": get(lit(slow_periods), variant),
        }

    def add_signals(self, series: DataFrame, window: WindowSpec) -> DataFrame:
        decimal_close = col("close_price").try_cast(PRICE_DECIMAL_TYPE)
        scaled_close = (col("close_price") * DOWNSCALE_FACTOR).alias("size")
        overflow_close = when(decimal_close.isNull(), struct("_no", scaled_close))
        recent_overflows = collect_list("_own_huge").over(
            window.rowsBetween(1 - self.history, 0)
        )
        cumulative_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        running_total = col("_total")
        # A rolling sum is the difference of two running totals, regardless of the period length.
        rolling_sums = {
            f"_sum{period}": running_total - lag("_earlier", period - 1).over(window)
            for period in {period for pair in self.pairs for period in pair}
        }
        trends = {
            f"_trend{variant}": _trend(*pair) for variant, pair in enumerate(self.pairs)
        }
        crossovers = [
            when(lag(name).over(window) != col(name), col(name)).otherwise(0)
            for name in trends
        ]
        return (
            series.withColumn("_close", zeroifnull(decimal_close))
            .withColumns(
                {
                    "_total": F.sum("_close").over(cumulative_window),
                    "_no": count("*").over(cumulative_window),
                }
            )
            .withColumns(
                {"_earlier": running_total - col("_close"), "_own_huge": overflow_close}
            )
            .withColumns({**rolling_sums, "_huge": recent_overflows})
            .withColumns(trends)
            .select(*series.columns, array(*crossovers).alias("signals"))
        )


def _trend(fast: int, slow: int) -> Column:
    """Return 1 if the fast average is above the slow one, -1 if it is below, and null otherwise.

    Close prices that overflow the decimal type are taken relative to the most recent such price,
    so equal values cancel without rounding error.
    """
    fast_term = f"_sum{fast} * {slow}"
    slow_term = f"_sum{slow} * {fast}"
    weight = f"(if(_no - bar._no < {fast}, {slow}, 0) - if(_no - bar._no < {slow}, {fast}, 0))"
    baseline = "element_at(_huge, -1).size"
    difference = (
        f"aggregate(_huge, 0D, (total, bar) -> total + {weight} * (bar.size - {baseline})) "
        f"+ aggregate(_huge, 0L, (total, bar) -> total + {weight}) * {baseline} "
        f"+ double({fast_term} - {slow_term}) * {DOWNSCALE_FACTOR}D"
    )
    return expr(
        f"CASE WHEN size(_huge) > 0 THEN nullif(int(sign({difference})), 0) "
        f"WHEN {fast_term} > {slow_term} THEN 1 WHEN {fast_term} < {slow_term} THEN -1 END"
    )


def signals(series: BarSeries, rule: SignalRule) -> DataFrame:
    """Return the bars where the rule's first variant signals, with ``action`` set to buy or sell."""
    side = col("signals")[0]
    return (
        series.scan(["close_price"], rule.history, rule.add_signals)
        .filter(side != 0)
        .withColumn("action", when(side > 0, "buy").otherwise("sell"))
        .drop("signals")
    )
