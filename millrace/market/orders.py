"""Stock order messages, with the symbol as the key and the action as the value."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, format_string, struct, when

from millrace.functions.text import fill_null_text, decode_utf8
from millrace.market.series import build_price_series
from millrace.operators.joins import as_of_join
from millrace.operators.ordered import last_seen
from millrace.operators.records import OK
from millrace.sources.tables import POSITION_COLUMNS
from millrace.sources.topics import Topic, to_messages

ORDER_PARTITIONS = 10
ACTIONS = ("buy", "sell")

# Dispatch log line, formatted with the symbol and the action.
DISPATCH_LINE_FORMAT = "Send Order %s to %s"


def decode_orders(messages: DataFrame) -> DataFrame:
    """Add ``symbol``, ``action`` and the dispatch ``line``. Only invalid UTF-8 is rejected."""
    symbol, action = col("symbol"), col("action")
    validation_status = (
        when(symbol.isNull() & col("msg_key").isNotNull(), "invalid_key")
        .when(action.isNull() & col("msg_value").isNotNull(), "invalid_value")
        .otherwise(OK)
    )
    line = format_string(
        DISPATCH_LINE_FORMAT, fill_null_text(symbol), fill_null_text(action)
    )
    decoded_columns = {
        "symbol": decode_utf8(col("msg_key")),
        "action": decode_utf8(col("msg_value")),
    }
    return messages.withColumns(decoded_columns).withColumns(
        {"verdict": validation_status, "line": line}
    )


def get_valid_orders(messages: DataFrame) -> DataFrame:
    """Return orders with a non-null symbol and an action of exactly ``buy`` or ``sell``."""
    return (
        decode_orders(messages)
        .filter(col("symbol").isNotNull() & col("action").isin(*ACTIONS))
        .select(*POSITION_COLUMNS, "symbol", "action", "msg_time")
    )


def publish_orders(signals: DataFrame, topic: Topic, sequence: int) -> None:
    """Publish signals as orders in time order, with the triggering close price as a header."""
    messages = to_messages(
        signals,
        time=col("bar_time"),
        key=col("symbol"),
        value=col("action"),
        headers=["close_price"],
    )
    topic.append(messages, ["bar_time", "symbol"], sequence)


def price_orders(messages: DataFrame, bars: DataFrame) -> DataFrame:
    """As-of join each buy or sell order to its symbol's last close at or before the order time."""
    orders = get_valid_orders(messages)
    closes = build_price_series(bars).select(
        "symbol", col("bar_time").alias("msg_time"), "close_price"
    )
    close = col("close_price")
    bar = when(close.isNotNull(), struct(col("msg_time").alias("bar_time"), close))
    priced_orders = as_of_join(
        orders, closes, ["symbol"], "msg_time", "msg_offset", bar=last_seen(bar)
    )
    return priced_orders.select(*POSITION_COLUMNS, "symbol", "action", "bar.*")
