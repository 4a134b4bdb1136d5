"""Test market job behavior not covered by SQL, and trading rules against hand-computed cases."""

import json
import math
import os
from collections import defaultdict
from datetime import datetime, timedelta
from statistics import fmean

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, dayofmonth, lag, when

from millrace.market.backtest import Account, Backtest, write_backtest
from millrace.market.direction import predict_direction
from millrace.market.feed import BAR_RECORD
from millrace.market.jobs import track_order_flow
from millrace.market.orders import publish_orders
from millrace.market.series import BarSeries
from millrace.market.strategy import Crossover, signals
from millrace.market.windows import ExpiringWindows
from millrace.plans import market
from millrace.plans.market_sql import POLLED_BARS_CTE, OHLCV_COLUMNS, PRICE_SERIES_CTE
from millrace.sources.tables import (
    BAR_POLLS,
    POSITION_COLUMNS,
    PRICE_BARS,
    STOCK_ORDERS,
)
from millrace.streaming.job import Job
from tests.awkward import write_table
from tests.compare import (
    assert_contiguous_offsets,
    assert_one_partition_per_key,
    assert_same_rows,
    collect_rows,
    fetch_sql_rows,
)

START = datetime(2022, 1, 1)
CUTOFF = datetime(2021, 9, 1)
FAST_CROSSOVER = Crossover(((2, 3),))


def make_daily_bars(spark, closes):
    """Build daily bars for one symbol, each opening at the previous close."""
    closes = list(map(float, closes))
    rows = [
        (
            day,
            "X",
            START + timedelta(days=day),
            open_price,
            None,
            None,
            close,
            None,
            START,
        )
        for day, (open_price, close) in enumerate(zip([closes[0], *closes], closes))
    ]
    return spark.createDataFrame(rows, PRICE_BARS.schema)


def test_backtest_matches_hand_computed_results(spark, folder):
    bars = make_daily_bars(spark, [12, 11, 10, 11, 14, 15, 12, 9, 8, 12, 16, 0])
    [summary] = write_backtest(bars, folder.path, FAST_CROSSOVER).collect()
    trades = spark.read.parquet(f"{folder.path}/trades")
    assert_same_rows(
        trades.select(
            "trade_no", "side", "entry_price", "exit_price", F.round("equity", 2)
        ),
        [
            (1, 1, 14.0, 12.0, 8534.29),
            (2, -1, 12.0, 12.0, 8500.15),
            (3, 1, 12.0, 16.0, 11293.86),
        ],
    )
    assert (summary.win_rate, summary.max_drawdown) == pytest.approx(
        (1 / 3, 0.149985), abs=1e-6
    )
    invalid_df = spark.read.parquet(f"{folder.path}/unusable_bars")
    assert collect_rows(invalid_df.select("bar_id", "verdict")) == [(11, "bad_close")]


def test_equal_moving_averages_produce_no_signal(spark):
    # Both averages are exactly 0.2 on the fourth bar, but would differ if computed as doubles.
    bars = make_daily_bars(spark, [0.9, 0.2, 0.1, 0.3, 0.7])
    assert signals(BarSeries.of_loads(bars), FAST_CROSSOVER).isEmpty()


@pytest.mark.parametrize("scale", [1, 1e23, 1e30, 1e307])
def test_signals_are_invariant_to_price_scale(spark, sliced, scale):
    closes = [12, 11, 10, 11, 14, 15, 12, 9, 8, 12, 16, 17, 17, 17, 17, 17, 3, 2]
    signals_df = signals(
        BarSeries.of_loads(make_daily_bars(spark, [close * scale for close in closes])),
        FAST_CROSSOVER,
    )
    expected = [(5, "buy"), (7, "sell"), (10, "buy")]
    assert_same_rows(signals_df.select(dayofmonth("bar_time"), "action"), expected)


def test_backtest_accepts_custom_strategy_and_account(spark):
    class ShortOnRiseStrategy:
        history = 1

        def add_signals(self, series, window):
            price_increased = col("close_price") > lag("close_price").over(window)
            return series.withColumn(
                "signals", array(when(price_increased, -1).otherwise(0))
            )

    backtest = Backtest.of_bars(
        make_daily_bars(spark, [1, 2, 8, 4]), ShortOnRiseStrategy(), Account(100, 0)
    )
    trades = backtest.trades().select("trade_no", "ret", "equity")
    assert_same_rows(trades, [(1, -3, 0.0), (2, 0.5, 0.0)])


def test_crossover_requires_fast_period_below_slow_period():
    with pytest.raises(ValueError):
        Crossover(((20, 10),))
    assert Crossover.grid([20, 5], [30, 10]).pairs == ((5, 10), (5, 30), (20, 30))


def test_orders_are_published_in_time_order_per_symbol(spark, awkward_dir, job, sliced):
    bars = PRICE_BARS.read_in(spark, awkward_dir)
    topic = job.topic("orders", 2)
    publish_orders(signals(BarSeries.of_loads(bars), FAST_CROSSOVER), topic, 0)
    assert_one_partition_per_key(topic.read(), "msg_key")
    orders = collect_rows(
        topic.read().orderBy("msg_key", "msg_offset").select("msg_key", "msg_time")
    )
    assert len(orders) > 100 and orders == sorted(orders)


def test_feed_publishes_only_watched_bars(spark, any_dir):
    topic_df = market.bars_feed_publish(spark, any_dir)
    watched_sql = f"SELECT poll_id, symbol, bar_datetime, {OHLCV_COLUMNS} FROM polled WHERE is_watched"
    assert_same_rows(
        topic_df.drop(*POSITION_COLUMNS),
        fetch_sql_rows(any_dir, f"WITH {POLLED_BARS_CTE} {watched_sql}"),
    )
    assert_contiguous_offsets(topic_df)
    assert_one_partition_per_key(topic_df, *BAR_RECORD.columns)


@pytest.mark.parametrize("plan", [market.bars_feed_publish, market.bar_record_encode])
def test_bar_message_key_equals_value(spark, awkward_dir, job, monkeypatch, plan):
    monkeypatch.setattr(Job, "scratch", lambda *_: job)
    plan(spark, awkward_dir)
    messages = spark.read.parquet(job.output("bars").path)
    assert collect_rows(messages.selectExpr("msg_key = msg_value").distinct()) == [
        (True,)
    ]


def test_bar_encoding_round_trips(spark, any_dir):
    bars_sql = (
        f"SELECT DISTINCT bar_id, symbol, bar_time, {OHLCV_COLUMNS} FROM price_bars"
    )
    expected = {
        bar_id: [
            symbol,
            f"{bar_time:%FT%T}Z",
            *(n if math.isfinite(n or 0) else None for n in ohlcv),
        ]
        for bar_id, symbol, bar_time, *ohlcv in fetch_sql_rows(any_dir, bars_sql)
    }
    encoded = collect_rows(market.bar_record_encode(spark, any_dir))
    assert len(encoded) == len(expected)
    for bar_id, payload, *decoded in encoded:
        record = json.loads(payload)
        assert list(record) == [
            "Name",
            "datetime",
            "Open",
            "High",
            "Low",
            "Close",
            "Volume",
        ]
        assert list(record.values()) == decoded == expected[bar_id]


@pytest.mark.parametrize("files_per_batch", [None, 2])
def test_expired_windows_are_written_once_and_evicted_from_state(
    spark, tmp_path, job, files_per_batch
):
    for poll_id, second in enumerate([0, 9, 69, 5, 70, 6, 15, 200]):
        bar = {
            "t": f"{START + timedelta(seconds=second):%FT%T}Z",
            **dict.fromkeys("ohlcv", 1),
        }
        poll = {
            "poll_id": poll_id,
            "http_status": 200,
            "body": json.dumps({"bars": {"X": bar}}),
        }
        write_table(tmp_path / "polls" / f"{poll_id}.parquet", BAR_POLLS, [poll])
        os.utime(tmp_path / "polls" / f"{poll_id}.parquet", (poll_id, poll_id))
    windows = ExpiringWindows(job)
    result = windows.run(BAR_POLLS.stream(spark, f"{tmp_path}/polls", files_per_batch))
    expected = [
        (0, 3, True),
        (10, 1, True),
        (60, 1, True),
        (70, 1, True),
        (200, 1, False),
    ]
    assert_same_rows(
        result.select("window_start", "bars", "expired"),
        [(START + timedelta(seconds=second), *rest) for second, *rest in expected],
    )
    assert collect_rows(windows.late.read()) == [("X", 1)]


@pytest.mark.parametrize("batches", [1, 6, 12])
def test_late_bar_count_is_independent_of_batching(
    spark, data_dir, tmp_path, side_by_side, batches
):
    late_count_sql = f"""WITH {POLLED_BARS_CTE} SELECT count(*) FROM (
        SELECT 1 FROM polled
        QUALIFY max(bar_time) OVER (PARTITION BY symbol ORDER BY poll_id)
                >= time_bucket(INTERVAL 10 SECOND, bar_time) + INTERVAL 70 SECOND)"""

    def check(batches):
        run_dir = tmp_path / str(batches)
        polls = BAR_POLLS.read_in(spark, data_dir).repartitionByRange(
            batches, "poll_id"
        )
        polls.write.parquet(f"{run_dir}/polls")
        for mtime, file in enumerate(sorted(run_dir.glob("polls/part-*"))):
            os.utime(file, (mtime, mtime))
        windows = ExpiringWindows(Job(spark, f"{run_dir}/target", f"{run_dir}/state"))
        windows.run(BAR_POLLS.stream(spark, f"{run_dir}/polls", max_files=1))
        assert len(windows.late.batch_ids()) == batches
        late_count_df = windows.late.read().agg(F.sum("late_bars"))
        assert collect_rows(late_count_df) == fetch_sql_rows(data_dir, late_count_sql)

    side_by_side(check)


def test_only_orders_in_closed_windows_are_stored_as_late(spark, tmp_path, job):
    order = {"msg_key": b"X", "msg_value": b"buy"}
    for file_index, seconds in enumerate([[0, 9, 10], [75], [76], [5, 15], [200]]):
        orders = [
            {**order, "msg_time": START + timedelta(seconds=second)}
            for second in seconds
        ]
        write_table(tmp_path / "orders" / f"{file_index}.parquet", STOCK_ORDERS, orders)
        os.utime(
            tmp_path / "orders" / f"{file_index}.parquet", (file_index, file_index)
        )
    order_flow = track_order_flow(
        STOCK_ORDERS.stream(spark, f"{tmp_path}/orders", max_files=1), job
    )
    assert_same_rows(
        order_flow.read(),
        [("X", START + timedelta(seconds=n), 2, 0) for n in (0, 10, 70)],
    )
    late_df = spark.read.parquet(job.output("late_orders").path)
    assert collect_rows(late_df.select("symbol", F.second("msg_time"))) == [("X", 5)]


def load_direction_examples(data_dir):
    """Return (symbol, bar_time, went_up, sign of the last close change, next_time) rows."""
    return fetch_sql_rows(
        data_dir,
        f"""WITH {PRICE_SERIES_CTE}
        SELECT symbol, bar_time, lead(close_price) OVER w > close_price,
               sign(close_price - lag(close_price) OVER w), lead(bar_time) OVER w AS next_time
        FROM series WINDOW w AS (PARTITION BY symbol ORDER BY bar_time)
        QUALIFY row_number() OVER w >= 20 AND next_time IS NOT NULL""",
    )


def log_loss(outcomes):
    return -fmean(math.log(p_up if went_up else 1 - p_up) for went_up, p_up in outcomes)


def test_direction_model_holdout_loss_is_no_worse_than_baseline(
    spark, large_data_dir, folder
):
    examples = load_direction_examples(large_data_dir)
    train_labels = defaultdict(list)
    for _, _, went_up, move, next_time in examples:
        if next_time < CUTOFF:
            train_labels[move].append(went_up)
    up_rates = {
        move: sum(labels) / len(labels) for move, labels in train_labels.items()
    }
    baseline_loss = log_loss(
        [(row[2], up_rates[row[3]]) for row in examples if row[1] >= CUTOFF]
    )

    predictions_df = predict_direction(
        PRICE_BARS.read_in(spark, large_data_dir), CUTOFF, folder.path
    )
    loss = log_loss(collect_rows(predictions_df.select("went_up", "p_up")))
    assert loss <= 1.005 * baseline_loss
    report = (folder / "report.json").read_json()
    assert report["log_loss"] == pytest.approx(loss, rel=1e-3)
    assert report["baseline_log_loss"] == pytest.approx(baseline_loss, rel=1e-3)


def test_direction_predictions_cover_all_examples_without_lookahead(
    spark, awkward_dir, tmp_path, sliced
):
    bars = PRICE_BARS.read_in(spark, awkward_dir)
    full_rows = collect_rows(predict_direction(bars, CUTOFF, f"{tmp_path}/full"))
    expected = [
        row[:3] for row in load_direction_examples(awkward_dir) if row[1] >= CUTOFF
    ]
    assert_same_rows([row[:3] for row in full_rows], expected)
    truncated_bars = bars.filter("bar_time < TIMESTAMP_NTZ '2021-11-01'")
    truncated_rows = collect_rows(
        predict_direction(truncated_bars, CUTOFF, f"{tmp_path}/short")
    )
    probabilities = {row[:2]: row[3] for row in full_rows}
    assert truncated_rows and all(0 < p_up < 1 for p_up in probabilities.values())
    assert all(
        row[3] == pytest.approx(probabilities[row[:2]]) for row in truncated_rows
    )
