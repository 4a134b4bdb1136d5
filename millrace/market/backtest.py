"""Backtest a trading rule on all symbols at once, using ordered scans instead of a per-bar loop.

One position is held at a time, fully invested. A signal fills at the next bar's open, which closes
the current trade and opens a long or short one. The last trade exits at the final close.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_repeat,
    array_size,
    avg,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline,
    lag,
    lead,
    lit,
    make_date,
    max_by,
    month,
    nullif,
    posexplode,
    row_number,
    struct,
    when,
    year,
    zeroifnull,
)

from millrace.market.series import BarSeries, validate_bars, get_valid_bars
from millrace.market.strategy import Crossover, SignalRule
from millrace.operators.joins import forward_fill
from millrace.operators.ordered import (
    RangeBuckets,
    last_seen,
    running_max,
    running_product,
    running_sum,
)
from millrace.operators.records import filter_rejected
from millrace.session import materialize, materialize_measured

TRADE_COLUMNS = (
    "trade_no",
    "side",
    "entry_time",
    "exit_time",
    "entry_price",
    "exit_price",
    "ret",
    "equity",
)

# A return this close to zero is floating-point noise and does not count as a win.
MIN_WINNING_RETURN = 1e-12


@dataclass(frozen=True)
class Account:
    """Starting cash per symbol and the commission rate charged on the value of each fill."""

    cash: float = 10_000.0
    commission: float = 0.002

    def __post_init__(self) -> None:
        if self.cash <= 0:
            raise ValueError("the starting cash must be positive")

    def net_return(
        self, side: Column, entry_price: Column, exit_price: Column
    ) -> Column:
        """Compute a trade's return on its entry price, net of entry and exit commissions."""
        return (
            side * (exit_price - entry_price)
            - self.commission * (entry_price + exit_price)
        ) / entry_price


@dataclass(frozen=True)
class Backtest:
    """Trade-level backtest results, from which the reports are derived.

    ``steps`` has one row per trade for each series and variant. Every series has at least one
    row, with side 0 if it is not a trade, so that series without trades still appear in reports.
    """

    steps: DataFrame
    slices: RangeBuckets
    account: Account

    @classmethod
    def of_bars(
        cls, bars: DataFrame, rule: SignalRule, account: Account = Account()
    ) -> Backtest:
        """Backtest a rule on each symbol's full history."""
        return cls.of_series(BarSeries.of_loads(bars), rule, account)

    @classmethod
    def of_series(
        cls, series: BarSeries, rule: SignalRule, account: Account
    ) -> Backtest:
        """Backtest a rule on each series independently."""
        fills, buckets = series.slices.within("variant").refit(
            _get_fill_bars(series, rule)
        )
        is_trade = col("side") != 0
        at_open, at_close = (
            struct(col("bar_time").alias("time"), col(price).alias("price"))
            for price in ("open_price", "close_price")
        )
        with_exits = buckets.running(
            fills,
            reverse=True,
            next_fill=last_seen(when(is_trade, at_open)).before(),
            final_close=running_max(at_close),
        )
        exit_fill = coalesce("next_fill", "final_close")
        entry_price = col("open_price")
        exit_price = exit_fill["price"]
        with_returns = with_exits.select(
            *buckets.keys,
            "variant",
            "bar_time",
            "side",
            exit_fill["time"].alias("exit_time"),
            entry_price.alias("entry_price"),
            exit_price.alias("exit_price"),
            when(
                is_trade, account.net_return(col("side"), entry_price, exit_price)
            ).alias("ret"),
        )
        cumulative_growth = running_product(greatest(1 + zeroifnull("ret"), lit(0.0)))
        steps = buckets.running(
            with_returns,
            trade_no=running_sum(is_trade.cast("long")),
            equity=cumulative_growth,
            entry_equity=cumulative_growth.before(),
        ).withColumns(
            {
                "entry_time": col("bar_time"),
                "equity": col("equity") * account.cash,
                "entry_equity": coalesce("entry_equity", lit(1.0)) * account.cash,
            }
        )
        return cls(steps, buckets, account)

    def materialized(self) -> Backtest:
        """Return a copy with ``steps`` materialized, so that multiple reports can reuse it."""
        return replace(self, steps=materialize(self.steps))

    def trades(self) -> DataFrame:
        """Return each trade with its entry and exit fills, net return and resulting equity."""
        return self.steps.filter(col("side") != 0).select(
            *self.slices.keys, "variant", *TRADE_COLUMNS
        )

    def outcomes(self) -> DataFrame:
        """Return the trade count and final equity per series and variant."""
        return self.steps.groupBy(*self.slices.keys, "variant").agg(
            count("ret").alias("trades"),
            max_by("equity", "bar_time").alias("final_equity"),
        )

    def summary(self) -> DataFrame:
        """Return the outcomes along with win rate, total return and maximum drawdown."""
        cash = float(self.account.cash)
        equity = col("equity")
        final_equity = max_by(equity, "bar_time")
        return (
            self.slices.running(self.steps, peak=running_max(equity))
            .groupBy(*self.slices.keys, "variant")
            .agg(
                count("ret").alias("trades"),
                avg((col("ret") > MIN_WINNING_RETURN).cast("int")).alias("win_rate"),
                final_equity.alias("final_equity"),
                (final_equity / cash - 1).alias("total_return"),
                F.max(1 - equity / greatest("peak", lit(cash))).alias("max_drawdown"),
            )
        )


def _get_fill_bars(series: BarSeries, rule: SignalRule) -> DataFrame:
    """Per variant, return the bars that follow a signal, plus each bucket's last bar for its close."""

    def flag_fills(bars: DataFrame, window: WindowSpec) -> DataFrame:
        no_signals = array_repeat(lit(0), array_size("signals"))
        return rule.add_signals(bars, window).withColumns(
            {
                "sides": coalesce(lag("signals").over(window), no_signals),
                "is_last": lead("bar_time").over(window).isNull(),
            }
        )

    return (
        series.scan(["open_price", "close_price"], rule.history + 1, flag_fills)
        .select("*", posexplode("sides").alias("variant", "side"))
        .filter((col("side") != 0) | col("is_last"))
        .select(
            *series.slices.keys,
            "variant",
            "bar_time",
            "side",
            "open_price",
            "close_price",
        )
    )


def write_backtest(
    bars: DataFrame,
    output_path: str,
    rule: SignalRule = Crossover(),
    account: Account = Account(),
) -> DataFrame:
    """Write the ``trades``, ``summary`` and ``unusable_bars`` tables and return the summary."""
    filter_rejected(validate_bars(bars)).write.parquet(f"{output_path}/unusable_bars")
    backtest = Backtest.of_bars(bars, rule, account).materialized()
    backtest.trades().write.parquet(f"{output_path}/trades")
    summary = backtest.summary()
    summary.write.parquet(f"{output_path}/summary")
    return bars.sparkSession.read.schema(summary.schema).parquet(
        f"{output_path}/summary"
    )


def mark_to_market(
    bars: DataFrame, rule: SignalRule = Crossover(), account: Account = Account()
) -> DataFrame:
    """Return each bar's ``side``, ``equity`` assuming an exit at its close, and running peak equity.

    The valuation is for reporting only: it never closes a trade, even when equity reaches zero.
    """

    def add_fills(prices: DataFrame, window: WindowSpec) -> DataFrame:
        side = nullif(lag(col("signals")[0]).over(window), lit(0))
        return rule.add_signals(prices, window).withColumn("side", side).drop("signals")

    def growth_factor(trade_col: str, price_col: str) -> Column:
        ret = account.net_return(
            col(trade_col)["side"], col(trade_col)["open_price"], col(price_col)
        )
        return greatest(1 + zeroifnull(ret), lit(0.0))

    series = BarSeries.of_loads(bars)
    scanned = series.scan(["open_price", "close_price"], rule.history + 1, add_fills)
    with_fills, buckets = series.slices.refit(scanned)
    is_fill = col("side").isNotNull()
    open_trade = last_seen(when(is_fill, struct("side", "open_price")))
    positions, buckets = buckets.refit(
        buckets.running(with_fills, trade=open_trade, earlier=open_trade.before())
    )
    realized_growth = running_product(
        when(is_fill, growth_factor("earlier", "open_price")).otherwise(1.0)
    )
    valuations, buckets = buckets.refit(
        buckets.running(positions, banked=realized_growth).select(
            "symbol",
            "bar_time",
            "close_price",
            zeroifnull("trade.side").alias("side"),
            (
                col("banked") * growth_factor("trade", "close_price") * account.cash
            ).alias("equity"),
        )
    )
    peak = running_max(greatest("equity", lit(float(account.cash))))
    return buckets.running(valuations, peak_equity=peak)


def write_equity_curves(
    bars: DataFrame,
    output_path: str,
    rule: SignalRule = Crossover(),
    account: Account = Account(),
) -> DataFrame:
    """Write each symbol's per-bar equity curve to Parquet and return the written table."""
    curves = mark_to_market(bars, rule, account)
    curves.write.parquet(output_path)
    return bars.sparkSession.read.schema(curves.schema).parquet(output_path)


def sweep_parameters(
    bars: DataFrame, grid: Crossover, account: Account = Account()
) -> DataFrame:
    """Backtest every (fast, slow) period pair on every symbol in a single pass over the bars."""
    outcomes = Backtest.of_bars(bars, grid, account).outcomes()
    with_periods = outcomes.withColumns(grid.periods(col("variant")))
    return with_periods.select("symbol", "fast", "slow", "trades", "final_equity")


def walk_forward(
    bars: DataFrame, grid: Crossover, account: Account = Account()
) -> DataFrame:
    """Select each symbol's best periods on one calendar half-year and evaluate them on the next.

    Each half-year is backtested independently, with moving averages and cash reset. Ties in equity,
    rounded to the cent, go to the shorter periods.
    """
    bar_date = col("bar_time").cast("date")
    half_year = make_date(
        year(bar_date), when(month(bar_date) > 6, 7).otherwise(1), lit(1)
    )
    series = BarSeries.of_loads(bars.withColumn("half", half_year), "half")
    outcomes = Backtest.of_series(series, grid, account).outcomes()

    # Each symbol now has one row per half-year and period pair, regardless of its bar count.
    rank_window = Window.partitionBy("symbol", "half").orderBy(
        F.round("final_equity", 2).desc(), "fast", "slow"
    )
    time_window = Window.partitionBy("symbol", "variant").orderBy("half")
    return (
        outcomes.withColumns(grid.periods(col("variant")))
        .withColumn("place", row_number().over(rank_window))
        .withColumn(
            "test", lead(struct("half", "final_equity", "trades")).over(time_window)
        )
        .filter((col("place") == 1) & (col("test.half") == add_months("half", 6)))
        .select(
            "symbol",
            col("test.half").alias("test_start"),
            "fast",
            "slow",
            col("final_equity").alias("train_equity"),
            col("test.final_equity").alias("test_equity"),
            col("test.trades").alias("test_trades"),
        )
    )


def equity_curve(
    bars: DataFrame, rule: SignalRule = Crossover(), account: Account = Account()
) -> DataFrame:
    """Return portfolio equity, open position counts and peak equity for each trading date.

    Per-symbol equity is forward-filled and summed for each date. A running sum of deltas would be
    cheaper, but a large swing in one symbol would destroy the floating-point precision of the rest.
    """
    dates = (
        get_valid_bars(bars)
        .select(col("bar_time").cast("date").alias("trade_date"))
        .distinct()
    )
    dates, date_stats = materialize_measured(
        dates, first=F.min("trade_date"), days=count("*")
    )
    steps = Backtest.of_bars(bars, rule, account).steps.filter(col("variant") == 0)

    def position_event(
        time: Column, event_seq: Column, equity: Column, side: Column
    ) -> Column:
        fields = {
            "trade_date": time.cast("date"),
            "turn": event_seq,
            "equity": equity,
            "side": side,
        }
        return struct(*[column.alias(name) for name, column in fields.items()])

    event_seq, flat = col("trade_no") * 2, lit(0)
    initial_event = position_event(
        lit(date_stats["first"]), lit(0), lit(float(account.cash)), flat
    )
    entry_event = position_event(
        col("entry_time"), event_seq, col("entry_equity"), col("side")
    )
    exit_event = position_event(col("exit_time"), event_seq + 1, col("equity"), flat)
    events = when(col("side") != 0, array(initial_event, entry_event, exit_event))
    eod_positions = (
        steps.select("symbol", inline(events.otherwise(array(initial_event))))
        .groupBy("symbol", "trade_date")
        .agg(
            max_by("equity", "turn").alias("equity"),
            max_by("side", "turn").alias("side"),
        )
    )
    curve = (
        forward_fill(eod_positions, ["symbol"], "trade_date", marks=dates)
        .groupBy("trade_date")
        .agg(
            F.sum("equity").alias("equity"),
            count_if(col("side") > 0).alias("longs"),
            count_if(col("side") < 0).alias("shorts"),
            (count("*") * float(account.cash)).alias("invested"),
        )
    )
    curve, date_buckets = RangeBuckets.fit(
        dates, [], ["trade_date"], date_stats["days"]
    ).refit(curve)
    peak = running_max(greatest("equity", "invested"))
    return date_buckets.running(curve, peak_equity=peak).drop("invested")
