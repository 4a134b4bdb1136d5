"""Streaming jobs for the trading pipeline, runnable individually or end to end."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    count_if,
    desc,
    greatest,
    lit,
    row_number,
)

from millrace.functions.times import parse_rfc3339, window_start
from millrace.market.feed import (
    BAR_RECORD,
    QUARANTINE_COLUMNS,
    POLLED_BAR_COLUMNS,
    POLLED_BAR_SCHEMA,
    encode_bar_messages,
    newest_bars,
    polled_bars,
)
from millrace.market.orders import (
    ACTIONS,
    ORDER_PARTITIONS,
    decode_orders,
    publish_orders,
    get_valid_orders,
)
from millrace.market.series import (
    BAR_KEY,
    PRICE_SCHEMA,
    BarSeries,
    validate_bars,
    get_latest_revisions,
)
from millrace.market.strategy import Crossover, SignalRule, signals
from millrace.operators.ordered import RangeBuckets, running_max
from millrace.operators.records import accepted
from millrace.sources.clock import Clock
from millrace.sources.tables import BAR_POLLS
from millrace.sources.topics import Topic, get_header
from millrace.sources.web import Transport, build_url
from millrace.streaming.job import Job, Step
from millrace.streaming.outputs import BatchLog
from millrace.streaming.polling import Poller
from millrace.streaming.upserts import KeyedTable, Transform
from millrace.streaming.watermarks import (
    WINDOW_EXPIRY,
    WINDOW_LENGTH,
    aggregate_tumbling_windows,
)

BAR_PARTITIONS = 2
POLL_INTERVAL = timedelta(seconds=1)

DISPATCH_SCHEMA = (
    "partition_no bigint, msg_offset bigint, msg_time timestamp_ntz, "
    "symbol string, action string, line string"
)


def poll_bars(
    watchlists: DataFrame,
    job: Job,
    transport: Transport,
    endpoint: str,
    clock: Clock,
    interval: timedelta = POLL_INTERVAL,
) -> BatchLog:
    """Poll the latest bars for each ``(poller_id, watchlist)`` on every clock tick."""
    return build_bar_poller(job, transport, endpoint).on_clock(
        watchlists, "polled_at", clock, interval
    )


def build_bar_poller(job: Job, transport: Transport, endpoint: str) -> Poller:
    """Build a poller that requests the symbols in each poll's ``watchlist``."""
    url = build_url(endpoint, symbols=array_join("watchlist", ","))
    return Poller(
        job, BAR_POLLS, lambda due_polls: due_polls.withColumn("url", url), transport
    )


def publish_bars(polls: DataFrame, job: Job) -> Topic:
    """Publish every polled bar whose symbol is on its poll's watchlist."""
    topic = job.topic("bars", BAR_PARTITIONS)
    job.run([build_publish_step(polls, job, topic)])
    return topic


def keep_latest_bars(polls: DataFrame, job: Job) -> KeyedTable:
    """Upsert the latest bar for each symbol. Revisions overwrite it; stale responses do not."""
    table = job.table("latest_bars", POLLED_BAR_SCHEMA, ["symbol"], combine=newest_bars)

    def upsert_batch(bars: DataFrame, batch_id: int) -> None:
        table.upsert(newest_bars(bars), batch_id)

    job.run(
        [
            job.screened(
                "polls",
                polled_bars(polls),
                QUARANTINE_COLUMNS,
                upsert_batch,
                POLLED_BAR_COLUMNS,
            )
        ]
    )
    return table


def merge_history(loads: DataFrame, job: Job) -> KeyedTable:
    """Upsert price loads into a history table, keeping the valid row with the highest ``bar_id`` per key."""

    def deduplicate(bars: DataFrame) -> DataFrame:
        return get_latest_revisions(bars, "bar_id")

    schema = f"symbol string, bar_time timestamp_ntz, bar_id bigint, {PRICE_SCHEMA}"
    history = job.table("history", schema, BAR_KEY, combine=deduplicate)

    def upsert_batch(bars: DataFrame, batch_id: int) -> None:
        history.upsert(deduplicate(bars), batch_id)

    validated = validate_bars(loads)
    upsert_step = Step(
        "history", accepted(validated).select(*history.columns), upsert_batch
    )
    job.run([upsert_step, job.quarantine("loads", validated, loads.columns)])
    return history


def dispatch_orders(orders: DataFrame, job: Job) -> BatchLog:
    """Write one dispatch log entry per order."""
    log = job.log("dispatch_log", DISPATCH_SCHEMA)
    job.run([_build_dispatch_step(orders, job, log)])
    return log


def track_order_flow(
    orders: DataFrame,
    job: Job,
    length: timedelta = WINDOW_LENGTH,
    expiry: timedelta = WINDOW_EXPIRY,
) -> BatchLog:
    """Append buy and sell counts per symbol and tumbling window once the window has expired.

    A watermark silently drops late rows, and reading a backlog in file order would make many rows
    late. The first step therefore processes orders in event-time order, routes those in closed
    windows to ``late_orders``, and forwards only partial counts that the watermark will accept.
    """
    job.pin(length=length, expiry=expiry)
    orders = get_valid_orders(orders)
    late_log = job.log("late_orders", orders.schema)
    counts_log = job.log(
        "tallies", "symbol string, msg_time timestamp_ntz, buys bigint, sells bigint"
    )
    window = window_start(col("msg_time"), length)

    def pre_aggregate_batch(batch: DataFrame, batch_id: int) -> None:
        prev_max_time = lit(counts_log.last_note(before=batch_id).get("clock")).cast(
            "timestamp_ntz"
        )
        is_late = coalesce(prev_max_time >= window + (length + expiry), lit(False))
        [max_time] = batch.agg(
            greatest(F.max("msg_time"), prev_max_time).cast("string")
        ).first()
        late_log.append(batch.filter(is_late), batch_id)
        count_exprs = [
            count_if(col("action") == action).alias(f"{action}s") for action in ACTIONS
        ]
        grouped = batch.filter(~is_late).groupBy("symbol", window)
        partial_counts = grouped.agg(F.max("msg_time").alias("msg_time"), *count_exprs)
        counts_log.append(partial_counts, batch_id, note={"clock": max_time})

    totals = [F.sum(name).alias(name) for name in ("buys", "sells")]
    order_flow = aggregate_tumbling_windows(
        counts_log.stream(),
        ["symbol"],
        "msg_time",
        *totals,
        length=length,
        expiry=expiry,
    )
    log = job.log("order_flow", order_flow.schema)
    job.run(
        [job.ordered("orders", orders, "msg_time", pre_aggregate_batch)],
        [Step("order_flow", order_flow, log.append)],
    )
    return log


def trade(polls: DataFrame, job: Job, rule: SignalRule = Crossover()) -> BatchLog:
    """Run the full pipeline: polls to a bar topic, signals to an order topic, orders to a dispatch log.

    Bar messages are keyed by symbol here so that the broker preserves per-symbol ordering.
    """

    def key_by_symbol(messages: DataFrame) -> DataFrame:
        return messages.withColumn("msg_key", col("symbol").cast("binary"))

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        build_publish_step(batch, job, bar_topic, key_by_symbol).run_once(batch_id)

    job.pin(bars_of_history=rule.history)
    bar_topic = job.topic("bars", BAR_PARTITIONS)
    order_topic = job.topic("orders", ORDER_PARTITIONS)
    log = job.log("dispatch_log", DISPATCH_SCHEMA)
    job.run(
        [job.ordered("polls", polls, "poll_id", publish_batch)],
        [_build_signal_step(bar_topic.stream(in_order=True), job, order_topic, rule)],
        [_build_dispatch_step(order_topic.stream(), job, log)],
    )
    return log


def watched(messages: DataFrame) -> DataFrame:
    """Filter to bars whose symbol is on their poll's watchlist."""
    return messages.filter("is_watched")


def build_publish_step(
    polls: DataFrame, job: Job, topic: Topic, transform: Transform = watched
) -> Step:
    """Build the step that publishes polled bars and quarantines failed polls and incomplete bars."""

    def publish_batch(bars: DataFrame, batch_id: int) -> None:
        messages = transform(encode_bar_messages(bars, col("polled_at"), "poll_id"))
        topic.append(messages, ["poll_id", "symbol"], batch_id)

    required_columns = ["poll_id", "polled_at", "is_watched", *BAR_RECORD.columns]
    return job.screened(
        "polls", polled_bars(polls), QUARANTINE_COLUMNS, publish_batch, required_columns
    )


def _build_signal_step(
    messages: DataFrame, job: Job, order_topic: Topic, rule: SignalRule
) -> Step:
    """Build the step that generates signals in poll order, dropping duplicate and out-of-order bars.

    The state holds the last ``rule.history`` bars of each symbol.
    """
    state = job.memory(
        "recent_bars", "symbol string, bar_time timestamp_ntz, close_price double"
    )
    recency_rank = row_number().over(
        Window.partitionBy("symbol").orderBy(desc("bar_time"))
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # Bars restored from state have a null poll_id, so they sort before all new bars.
        bars = _decode_close_prices(batch).unionByName(
            state.read(before=batch_id), allowMissingColumns=True
        )
        bars, buckets = RangeBuckets.stage(bars, ["symbol"], ["poll_id", "bar_time"])
        with_max_time = buckets.running(
            bars, clock=running_max(col("bar_time")).before()
        )
        in_order_bars = with_max_time.filter("clock IS NULL OR bar_time > clock").drop(
            "clock"
        )
        staged_bars, buckets = RangeBuckets.stage(
            in_order_bars, buckets.keys, buckets.order
        )
        publish_orders(
            signals(BarSeries(staged_bars, buckets), rule), order_topic, batch_id
        )
        state.store(
            staged_bars.withColumn("age", recency_rank).filter(
                col("age") <= rule.history
            ),
            batch_id,
        )

    with_poll_id = messages.select(get_header("poll_id", "long"), "msg_value")
    return job.ordered("signals", with_poll_id, "poll_id", process_batch)


def _decode_close_prices(messages: DataFrame) -> DataFrame:
    bar_time = parse_rfc3339(col("bar_datetime")).alias("bar_time")
    return accepted(BAR_RECORD.decode(messages)).select(
        "symbol", bar_time, "poll_id", "close_price"
    )


def _build_dispatch_step(orders: DataFrame, job: Job, log: BatchLog) -> Step:
    decoded = decode_orders(orders)
    return job.screened("orders", decoded, orders.columns, log.append, log.schema.names)
