"""Queries for price bars, orders and the moving-average crossover strategy."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

from millrace.functions.times import format_timestamp_seconds
from millrace.market import backtest, feed, jobs, orders, series, windows
from millrace.market.direction import predict_direction
from millrace.market.feed import BAR_RECORD
from millrace.market.performance import trade_statistics
from millrace.market.quality import audit_history
from millrace.market.series import BAR_KEY, PRICES
from millrace.market.strategy import Crossover, signals
from millrace.operators.records import accepted
from millrace.session import new_scratch_path
from millrace.sources.tables import (
    BAR_POLLS,
    POSITION_COLUMNS,
    PRICE_BARS,
    STOCK_ORDERS,
)
from millrace.sources.topics import get_header
from millrace.sources.web import ReplayTransport
from millrace.streaming.job import Job

BARS_ENDPOINT = "http://bars.example/latest"
PERIOD_GRID = Crossover.grid(fast_periods=(5, 10, 15), slow_periods=(20, 30, 50))


def bars_poll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each recorded poll against its recorded response and return the parsed bars."""
    transport = ReplayTransport(BAR_POLLS.path_in(data_dir))
    poller = jobs.build_bar_poller(
        Job.scratch(spark, "bars_poll"), transport, BARS_ENDPOINT
    )
    polls = poller.on_schedule(
        BAR_POLLS.stream_in(spark, data_dir).drop("http_status", "body")
    )
    bars = accepted(feed.polled_bars(polls.read()))
    return bars.select(
        "poll_id", "poller_id", "polled_at", "url", *BAR_KEY, "close_price"
    )


def bars_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse poll responses into one typed row per complete bar."""
    bars = accepted(feed.polled_bars(BAR_POLLS.read_in(spark, data_dir)))
    return bars.select("poll_id", *BAR_KEY, *PRICES)


def bar_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize feed responses, duplicate bars and staleness per poller and watchlist symbol."""
    return feed.summarize_feed_health(BAR_POLLS.read_in(spark, data_dir))


def bars_feed_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the bars of watchlist symbols to a topic, then read them back and decode them."""
    job = Job.scratch(spark, "bars_feed_publish")
    topic = jobs.publish_bars(BAR_POLLS.stream_in(spark, data_dir), job)
    return BAR_RECORD.decode(topic.read()).select(
        get_header("poll_id", "long"), *BAR_RECORD.columns, *POSITION_COLUMNS
    )


def latest_bar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest polled bar for each symbol."""
    job = Job.scratch(spark, "latest_bar")
    return jobs.keep_latest_bars(BAR_POLLS.stream_in(spark, data_dir), job).read()


def bar_tumbling_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the stream of one-second bars into ten-second tumbling windows."""
    job = Job.scratch(spark, "bar_tumbling_window")
    return windows.maintain_window_bars(
        BAR_POLLS.stream_in(spark, data_dir), job
    ).read()


def bar_window_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum volume in ten-second windows, allowing 60 seconds of lateness after each window ends."""
    job = Job.scratch(spark, "bar_window_expiry")
    return windows.ExpiringWindows(job).run(
        BAR_POLLS.stream_in(spark, data_dir, in_order=True)
    )


def market_signal_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end trading pipeline over the polled bars and return the dispatch log."""
    job = Job.scratch(spark, "market_signal_app")
    log = jobs.trade(BAR_POLLS.stream_in(spark, data_dir, in_order=True), job)
    return log.read().select(
        "symbol", col("msg_time").alias("bar_time"), "action", "line"
    )


def order_dispatch_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dispatch log entry for each stock order."""
    job = Job.scratch(spark, "order_dispatch_log")
    log = jobs.dispatch_orders(STOCK_ORDERS.stream_in(spark, data_dir), job)
    return log.read().select(*POSITION_COLUMNS, "line")


def window_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count buys and sells per symbol in ten-second windows finalized by the watermark."""
    job = Job.scratch(spark, "window_expiry")
    return jobs.track_order_flow(
        STOCK_ORDERS.stream_in(spark, data_dir, in_order=True), job
    ).read()


def order_price_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each order to the latest close at or before its timestamp."""
    bars = PRICE_BARS.read_in(spark, data_dir)
    return orders.price_orders(STOCK_ORDERS.read_in(spark, data_dir), bars)


def bar_record_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each loaded bar as a JSON message and return the payload with its decoded fields."""
    bars = (
        PRICE_BARS.read_in(spark, data_dir)
        .select("bar_id", *BAR_KEY, *PRICES)
        .distinct()
    )
    formatted_bars = bars.withColumn(
        "bar_datetime", concat(format_timestamp_seconds(bars.bar_time), lit("Z"))
    )
    topic = Job.scratch(spark, "bar_record_encode").topic("bars", jobs.BAR_PARTITIONS)
    topic.append(
        feed.encode_bar_messages(formatted_bars, col("bar_time"), "bar_id"),
        ["bar_id"],
        sequence=0,
    )
    payload = col("msg_value").cast("string").alias("payload")
    return BAR_RECORD.decode(topic.read()).select(
        get_header("bar_id", "long"), payload, *BAR_RECORD.columns
    )


def bar_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all loads into the cleaned price history and return the result."""
    job = Job.scratch(spark, "bar_history_merge")
    return jobs.merge_history(PRICE_BARS.stream_in(spark, data_dir), job).read()


def bar_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data quality issues that distort backtests, per symbol.

    Covers time gaps, price jumps, unchanged closes and invalid high/low ranges.
    """
    return audit_history(PRICE_BARS.read_in(spark, data_dir))


def bars_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each symbol's price history to weekly bars."""
    return series.weekly_bars(PRICE_BARS.read_in(spark, data_dir))


def sma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 10-bar and 20-bar simple moving averages of each symbol's close."""
    return series.with_moving_averages(
        PRICE_BARS.read_in(spark, data_dir), sma_fast=10, sma_slow=20
    )


def sma_cross_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the price history's crossover signals to the order topic and read them back."""
    history = series.BarSeries.of_loads(PRICE_BARS.read_in(spark, data_dir))
    topic = Job.scratch(spark, "sma_cross_signals").topic(
        "orders", orders.ORDER_PARTITIONS
    )
    orders.publish_orders(signals(history, Crossover()), topic, sequence=0)
    return orders.decode_orders(topic.read()).select(
        "symbol",
        col("msg_time").alias("bar_time"),
        "action",
        get_header("close_price", "double"),
    )


def trade_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all trades made by the 10/20 crossover strategy."""
    backtest_run = backtest.Backtest.of_bars(
        PRICE_BARS.read_in(spark, data_dir), Crossover()
    )
    return backtest_run.trades().drop("variant")


def crossover_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the 10/20 crossover on each symbol and return the stored summary."""
    output_path = new_scratch_path(spark, "backtest")
    return backtest.write_backtest(
        PRICE_BARS.read_in(spark, data_dir), output_path
    ).drop("variant")


def backtest_mark_to_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return position and equity per symbol and bar, marking open trades to market at the close."""
    output_path = new_scratch_path(spark, "equity_curves")
    return backtest.write_equity_curves(
        PRICE_BARS.read_in(spark, data_dir), output_path
    )


def crossover_trade_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize 10/20 crossover returns and holding periods per symbol, alongside buy-and-hold."""
    return trade_statistics(
        trade_ledger(spark, data_dir), PRICE_BARS.read_in(spark, data_dir)
    )


def crossover_parameter_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trade count and final equity per symbol for nine fast/slow period pairs."""
    return backtest.sweep_parameters(PRICE_BARS.read_in(spark, data_dir), PERIOD_GRID)


def crossover_walk_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each half-year using the best-performing periods from the previous half-year."""
    return backtest.walk_forward(PRICE_BARS.read_in(spark, data_dir), PERIOD_GRID)


def portfolio_equity_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the crossover strategy's daily equity and open positions across all symbols."""
    return backtest.equity_curve(PRICE_BARS.read_in(spark, data_dir))


def bar_direction_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a higher next close from September 2021 onward.

    The model is trained on the bars before that date.
    """
    output_path = new_scratch_path(spark, "direction_model")
    return predict_direction(
        PRICE_BARS.read_in(spark, data_dir), datetime(2021, 9, 1), output_path
    )
