"""DuckDB SQL reference implementations of the market queries."""

from millrace.plans.sql_parts import (
    extract_json_number,
    json_object_or_null,
    extract_json_string,
    decode_utf8,
    tumbling_window_start,
)

OHLCV_COLUMNS = "open_price, high_price, low_price, close_price, volume"

POLLED_BARS_CTE = f"""
entries AS (
    SELECT poll_id, poller_id, polled_at, e.key AS symbol,
           {extract_json_string("e.value", "t")} AS bar_datetime,
           {extract_json_number("e.value", "o")} AS open_price, {extract_json_number("e.value", "h")} AS high_price,
           {extract_json_number("e.value", "l")} AS low_price, {extract_json_number("e.value", "c")} AS close_price,
           {extract_json_number("e.value", "v")} AS volume, list_contains(watchlist, e.key) AS is_watched
    FROM (SELECT *, {json_object_or_null("body")} AS doc FROM bar_polls WHERE http_status = 200),
         json_each(doc, '$.bars') e
    WHERE json_type(doc, '$.bars') = 'OBJECT'),
polled AS (
    SELECT *, timezone('UTC', try_cast(bar_datetime AS TIMESTAMPTZ)) AS bar_time FROM entries
    WHERE regexp_full_match(bar_datetime, '[0-9-]{{10}}T[0-9:]{{8}}([.][0-9]+)?(Z|[+-]..:..)')
      AND bar_time IS NOT NULL
      AND open_price + high_price + low_price + close_price + volume IS NOT NULL)
"""

PRICE_SERIES_CTE = """
series AS (
    SELECT * FROM price_bars
    WHERE isfinite(open_price) AND open_price > 0 AND isfinite(close_price) AND close_price > 0
    QUALIFY row_number() OVER (PARTITION BY symbol, bar_time ORDER BY bar_id DESC) = 1)
"""

DEFAULT_PERIODS_SQL = "10 AS fast, 20 AS slow"
PERIOD_GRID_SQL = (
    "unnest([5, 5, 5, 10, 10, 10, 15, 15, 15]) AS fast, "
    "unnest([20, 30, 50, 20, 30, 50, 20, 30, 50]) AS slow"
)
HALF_YEAR_START_SQL = "make_date(year(bar_time), if(month(bar_time) > 6, 7, 1), 1)"
BACKTEST_KEY_COLUMNS = "symbol, piece, fast, slow"


def _build_signals_cte(
    periods_sql: str = DEFAULT_PERIODS_SQL, segment_sql: str = "0"
) -> str:
    return f"""
    runs AS (SELECT *, close_price::DECIMAL(28, 4) AS exact, {segment_sql} AS piece, {periods_sql} FROM series),
    spreads AS (
        SELECT *, CASE WHEN row_number() OVER w >= slow THEN
                      slow * sum(exact) OVER (w ROWS fast - 1 PRECEDING)
                      - fast * sum(exact) OVER (w ROWS slow - 1 PRECEDING) END AS d
        FROM runs WINDOW w AS (PARTITION BY {BACKTEST_KEY_COLUMNS} ORDER BY bar_time)),
    signalled AS (
        SELECT *, CASE WHEN lag(d) OVER v < 0 AND d > 0 THEN 1
                       WHEN lag(d) OVER v > 0 AND d < 0 THEN -1 END AS side
        FROM spreads WINDOW v AS (PARTITION BY {BACKTEST_KEY_COLUMNS} ORDER BY bar_time))
    """


def _build_trades_cte(
    periods_sql: str = DEFAULT_PERIODS_SQL, segment_sql: str = "0"
) -> str:
    return f"""
    {PRICE_SERIES_CTE}, {_build_signals_cte(periods_sql, segment_sql)},
    fills AS (
        SELECT {BACKTEST_KEY_COLUMNS}, side, lead(bar_time) OVER a AS entry_time,
               lead(open_price) OVER a AS entry_price, max(bar_time) OVER b AS final_time,
               arg_max(close_price, bar_time) OVER b AS final_price
        FROM signalled WINDOW a AS (PARTITION BY {BACKTEST_KEY_COLUMNS} ORDER BY bar_time), b AS (PARTITION BY {BACKTEST_KEY_COLUMNS})
        QUALIFY side IS NOT NULL AND entry_time IS NOT NULL),
    closed AS (
        SELECT *, coalesce(lead(entry_time) OVER c, final_time) AS exit_time,
               coalesce(lead(entry_price) OVER c, final_price) AS exit_price,
               (side * (exit_price - entry_price) - 0.002 * (entry_price + exit_price))
                   / entry_price AS ret
        FROM fills WINDOW c AS (PARTITION BY {BACKTEST_KEY_COLUMNS} ORDER BY entry_time)),
    ledger AS (
        SELECT *, row_number() OVER e AS trade_no,
               10000 * product(greatest(1 + ret, 0)) OVER e AS equity
        FROM closed WINDOW e AS (PARTITION BY {BACKTEST_KEY_COLUMNS} ORDER BY entry_time)),
    outcomes AS (
        SELECT {BACKTEST_KEY_COLUMNS}, count(ret) AS trades,
               coalesce(arg_max(equity, trade_no), 10000) AS final_equity
        FROM (SELECT DISTINCT {BACKTEST_KEY_COLUMNS} FROM runs) LEFT JOIN ledger USING ({BACKTEST_KEY_COLUMNS}) GROUP BY ALL)
    """


POLLED_BARS = f"WITH {POLLED_BARS_CTE} SELECT poll_id, symbol, bar_time, {OHLCV_COLUMNS} FROM polled"

REPOLLED_BARS = f"""
WITH {POLLED_BARS_CTE}
SELECT poll_id, poller_id, polled_at,
       'http://bars.example/latest?symbols=' || replace(
           url_encode(coalesce(array_to_string(watchlist, ','), '')), '%20', '+') AS url,
       symbol, bar_time, close_price
FROM polled JOIN bar_polls USING (poll_id, poller_id, polled_at)
"""

FEED_HEALTH = f"""
WITH {POLLED_BARS_CTE},
asked AS (SELECT DISTINCT poll_id, poller_id, unnest(watchlist) AS symbol FROM bar_polls)
SELECT poller_id, symbol, count(*) AS polls, count(bar_time) AS answered,
       count(DISTINCT bar_time) AS distinct_bars,
       floor(max(epoch_us(polled_at) - epoch_us(bar_time)) / 1000)::BIGINT AS max_age_ms
FROM asked LEFT JOIN polled USING (poll_id, poller_id, symbol)
WHERE symbol IS NOT NULL GROUP BY ALL
"""

LATEST_BARS = f"""
WITH {POLLED_BARS_CTE}
SELECT symbol, bar_time, poll_id, {OHLCV_COLUMNS} FROM polled
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY bar_time DESC, poll_id DESC) = 1
"""

TEN_SECOND_BARS = f"""
WITH {POLLED_BARS_CTE},
revised AS (
    SELECT * FROM polled QUALIFY poll_id = max(poll_id) OVER (PARTITION BY symbol, bar_time))
SELECT symbol, {tumbling_window_start("bar_time", "10 SECOND")} AS window_start,
       arg_min(open_price, bar_time) AS open_price, max(high_price) AS high_price,
       min(low_price) AS low_price, arg_max(close_price, bar_time) AS close_price,
       sum(volume) AS volume, count(*) AS bars
FROM revised GROUP BY ALL
"""

EXPIRING_WINDOWS = f"""
WITH {POLLED_BARS_CTE},
firsts AS (
    SELECT * FROM polled QUALIFY poll_id = min(poll_id) OVER (PARTITION BY symbol, bar_time)),
clocked AS (
    SELECT *, {tumbling_window_start("bar_time", "10 SECOND")} AS window_start,
           max(bar_time) OVER (PARTITION BY symbol ORDER BY poll_id) AS clock,
           max(bar_time) OVER (PARTITION BY symbol) AS final_clock
    FROM firsts)
SELECT symbol, window_start, count(*) AS bars, sum(volume) AS volume,
       final_clock >= window_start + INTERVAL 70 SECOND AS expired
FROM clocked WHERE clock < window_start + INTERVAL 70 SECOND GROUP BY ALL
"""

LIVE_ORDERS = f"""
WITH {POLLED_BARS_CTE},
series AS (
    SELECT * FROM polled
    QUALIFY coalesce(bar_time > max(bar_time) OVER (
        PARTITION BY symbol ORDER BY poll_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), true)),
{_build_signals_cte()}
SELECT symbol, bar_time, if(side = 1, 'buy', 'sell') AS action,
       'Send Order ' || symbol || ' to ' || action AS line
FROM signalled WHERE side IS NOT NULL
"""

ORDERS_CTE = f"""
decoded AS (
    SELECT *, {decode_utf8("msg_key")} AS symbol, {decode_utf8("msg_value")} AS action FROM stock_orders)
"""

DISPATCH_LINES = f"""
WITH {ORDERS_CTE}
SELECT partition_no, msg_offset,
       'Send Order ' || coalesce(symbol, 'None') || ' to ' || coalesce(action, 'None') AS line
FROM decoded WHERE (symbol IS NULL) = (msg_key IS NULL) AND (action IS NULL) = (msg_value IS NULL)
"""

EXPIRED_ORDER_FLOW = f"""
WITH {ORDERS_CTE},
traded AS (SELECT * FROM decoded WHERE symbol IS NOT NULL AND action IN ('buy', 'sell'))
SELECT symbol, {tumbling_window_start("msg_time", "10 SECOND")} AS window_start,
       count(*) FILTER (action = 'buy') AS buys, count(*) FILTER (action = 'sell') AS sells
FROM traded WHERE window_start + INTERVAL 70 SECOND <= (SELECT max(msg_time) FROM traded)
GROUP BY ALL
"""

PRICED_ORDERS = f"""
WITH {ORDERS_CTE}, {PRICE_SERIES_CTE}
SELECT partition_no, msg_offset, o.symbol, action, bar_time, close_price
FROM decoded o ASOF LEFT JOIN series s ON o.symbol = s.symbol AND o.msg_time >= s.bar_time
WHERE o.symbol IS NOT NULL AND action IN ('buy', 'sell')
"""

CLEAN_HISTORY = f"WITH {PRICE_SERIES_CTE} SELECT symbol, bar_time, bar_id, {OHLCV_COLUMNS} FROM series"

HISTORY_AUDIT = f"""
WITH {PRICE_SERIES_CTE},
paired AS (
    SELECT *, lag(close_price) OVER w AS previous,
           epoch_us(bar_time) - epoch_us(lag(bar_time) OVER w) AS pause_us
    FROM series WINDOW w AS (PARTITION BY symbol ORDER BY bar_time))
SELECT symbol, count(*) AS bars, min(bar_time) AS first_time, max(bar_time) AS last_time,
       max(pause_us) / 86400e6 AS longest_pause_days,
       count(*) FILTER (close_price >= 2 * previous OR previous >= 2 * close_price) AS jumps,
       count(*) FILTER (close_price = previous) AS unchanged_closes,
       count(*) FILTER ((isfinite(high_price) AND high_price >= greatest(open_price, close_price)
                         AND low_price > 0 AND low_price <= least(open_price, close_price)
                        ) IS NOT TRUE) AS bad_ranges
FROM paired GROUP BY symbol
"""

WEEKLY_BARS = f"""
WITH {PRICE_SERIES_CTE}
SELECT symbol, date_trunc('week', bar_time)::DATE AS week_start,
       arg_min(open_price, bar_time) AS open_price,
       max(high_price) FILTER (isfinite(high_price) AND high_price > 0) AS high_price,
       min(low_price) FILTER (isfinite(low_price) AND low_price > 0) AS low_price,
       arg_max(close_price, bar_time) AS close_price,
       sum(volume) FILTER (isfinite(volume)) AS volume, count(*) AS bars
FROM series GROUP BY ALL
"""

MOVING_AVERAGES = f"""
WITH {PRICE_SERIES_CTE}
SELECT symbol, bar_time, close_price,
       if(row_number() OVER w >= 10, avg(close_price) OVER (w ROWS 9 PRECEDING), NULL) AS sma_fast,
       if(row_number() OVER w >= 20, avg(close_price) OVER (w ROWS 19 PRECEDING), NULL) AS sma_slow
FROM series WINDOW w AS (PARTITION BY symbol ORDER BY bar_time)
"""

CROSSOVER_SIGNALS = f"""
WITH {PRICE_SERIES_CTE}, {_build_signals_cte()}
SELECT symbol, bar_time, if(side = 1, 'buy', 'sell') AS action, close_price
FROM signalled WHERE side IS NOT NULL
"""

TRADES = f"""
WITH {_build_trades_cte()}
SELECT symbol, trade_no, side, entry_time, exit_time, entry_price, exit_price, ret, equity
FROM ledger
"""

MARKED_EQUITY = f"""
WITH {_build_trades_cte()},
entered AS (
    SELECT *, lag(equity, 1, 10000) OVER (PARTITION BY symbol ORDER BY trade_no) AS stake
    FROM ledger),
valued AS (
    SELECT s.symbol, bar_time, close_price, coalesce(side, 0) AS side,
           coalesce(stake * greatest(1 + (side * (close_price - entry_price)
               - 0.002 * (entry_price + close_price)) / entry_price, 0), 10000) AS equity
    FROM series s ASOF LEFT JOIN entered e ON s.symbol = e.symbol AND s.bar_time >= e.entry_time)
SELECT *, greatest(10000, max(equity) OVER (PARTITION BY symbol ORDER BY bar_time)) AS peak_equity
FROM valued
"""

BACKTEST_SUMMARY = f"""
WITH {_build_trades_cte()},
peaks AS (
    SELECT symbol, ret, equity,
           greatest(10000, max(equity) OVER (PARTITION BY symbol ORDER BY trade_no)) AS peak
    FROM ledger)
SELECT symbol, trades, avg((ret > 1e-12)::INT) AS win_rate, final_equity,
       final_equity / 10000 - 1 AS total_return, coalesce(max(1 - equity / peak), 0) AS max_drawdown
FROM outcomes LEFT JOIN peaks USING (symbol) GROUP BY ALL
"""

TRADE_STATISTICS = f"""
WITH {_build_trades_cte()},
holding AS (
    SELECT symbol, epoch_us(max(bar_time)) - epoch_us(min(bar_time)) AS listed_us,
           arg_max(close_price, bar_time) / arg_min(close_price, bar_time) - 1
               AS buy_and_hold_return
    FROM series GROUP BY symbol),
timed AS (SELECT symbol, ret, epoch_us(exit_time) - epoch_us(entry_time) AS held_us FROM ledger)
SELECT symbol, buy_and_hold_return, count(ret) AS trades, max(ret) AS best_return,
       min(ret) AS worst_return, avg(ret) AS mean_return, stddev(ret) AS return_deviation,
       sum(greatest(ret, 0)) / -sum(ret) FILTER (ret < 0) AS profit_factor,
       max(held_us) / 86400e6 AS longest_days,
       coalesce(sum(held_us) / any_value(listed_us), 0) AS exposure
FROM holding LEFT JOIN timed USING (symbol) GROUP BY ALL
"""

SWEEP_OUTCOMES = f"""
WITH {_build_trades_cte(PERIOD_GRID_SQL)} SELECT symbol, fast, slow, trades, final_equity FROM outcomes
"""

WALK_FORWARD_OUTCOMES = f"""
WITH {_build_trades_cte(PERIOD_GRID_SQL, HALF_YEAR_START_SQL)},
best AS (
    SELECT * FROM outcomes QUALIFY row_number() OVER (
        PARTITION BY symbol, piece ORDER BY round(final_equity, 2) DESC, fast, slow) = 1)
SELECT symbol, test.piece AS test_start, fast, slow, best.final_equity AS train_equity,
       test.final_equity AS test_equity, test.trades AS test_trades
FROM best JOIN outcomes test USING (symbol, fast, slow)
WHERE test.piece = best.piece + INTERVAL 6 MONTH
"""

EQUITY_CURVE = f"""
WITH {_build_trades_cte()},
days AS (SELECT DISTINCT bar_time::DATE AS trade_date FROM series),
positions AS (
    SELECT trade_date, symbol,
           arg_max(equity, trade_no) FILTER (exit_time::DATE <= trade_date) AS equity,
           any_value(side) FILTER (exit_time::DATE > trade_date) AS side
    FROM days LEFT JOIN ledger ON entry_time::DATE <= trade_date GROUP BY ALL),
curve AS (
    SELECT trade_date,
           coalesce(sum(equity), 0) + 10000 * ((SELECT count(*) FROM outcomes) - count(equity))
               AS equity,
           count(*) FILTER (side = 1) AS longs, count(*) FILTER (side = -1) AS shorts
    FROM positions GROUP BY trade_date)
SELECT *, greatest(max(equity) OVER (ORDER BY trade_date), 10000 * (SELECT count(*) FROM outcomes))
              AS peak_equity
FROM curve
"""
