"""Parse polled latest-bar responses and define the message schema for bar topics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_distinct,
    col,
    count,
    count_distinct,
    explode,
    explode_outer,
    expr,
    size,
    struct,
    try_element_at,
    when,
)

from millrace.functions.numbers import finite_or_null
from millrace.functions.strict_json import allow_duplicate_keys, as_string, parse_typed
from millrace.functions.times import interval_to_millis, parse_rfc3339
from millrace.market.series import PRICE_SCHEMA, PRICES
from millrace.operators.records import (
    OK,
    JsonField,
    JsonRecordSchema,
    add_columns_with_pushdown_barrier,
)
from millrace.sources.topics import to_messages

# Maps column names to the JSON fields of a bar message.
BAR_RECORD = JsonRecordSchema(
    symbol=JsonField("Name", "string"),
    bar_datetime=JsonField("datetime", "string"),
    open_price=JsonField("Open", "number"),
    high_price=JsonField("High", "number"),
    low_price=JsonField("Low", "number"),
    close_price=JsonField("Close", "number"),
    volume=JsonField("Volume", "number"),
)

POLLED_BAR_COLUMNS = ("symbol", "bar_time", "poll_id", *PRICES)
POLLED_BAR_SCHEMA = (
    f"symbol string, bar_time timestamp_ntz, poll_id bigint, {PRICE_SCHEMA}"
)

# The feed's field names for open, high, low, close and volume.
FEED_FIELD_NAMES = dict(zip(PRICES, "ohlcv"))
ENTRY_SCHEMA = ", ".join(
    ["t: variant", *(f"{name}: double" for name in FEED_FIELD_NAMES.values())]
)
RESPONSE_SCHEMA = f"bars: map<string, struct<{ENTRY_SCHEMA}>>"

# Columns written to quarantine for a rejected poll or entry.
QUARANTINE_COLUMNS = (
    "poll_id",
    "poller_id",
    "http_status",
    "body",
    *BAR_RECORD.columns,
)


def polled_bars(polls: DataFrame) -> DataFrame:
    """Explode responses into one row per entry, keeping one row for each response missing ``bars``.

    ``verdict`` is ``failed``, ``unreadable``, ``incomplete_bar`` or ok. ``is_watched`` flags an
    exact symbol match on the poll's watchlist. ``body`` is retained only on rows without an entry.
    """
    bars = col("bars")
    entries = (
        _with_parsed_bars(polls)
        .filter(bars.isNull() | (size(bars) > 0))
        .withColumn("body", when(bars.isNull(), col("body")))
        .select(*polls.columns, explode_outer(bars).alias("symbol", "entry"))
        .withColumn("is_watched", array_contains("watchlist", col("symbol")))
    )
    validation_status = (
        when(col("is_complete"), OK)
        .when(col("symbol").isNotNull(), "incomplete_bar")
        .when(col("http_status") == 200, "unreadable")
        .otherwise("failed")
    )
    return (
        _parse_entry(entries)
        .withColumn("verdict", validation_status)
        .drop("entry", "is_complete")
    )


def newest_bars(bars: DataFrame) -> DataFrame:
    """Return the latest bar for each symbol, breaking ties by the highest ``poll_id``."""
    latest = F.max(struct("bar_time", "poll_id", *PRICES)).alias("_newest")
    return bars.groupBy("symbol").agg(latest).select("symbol", "_newest.*")


def summarize_feed_health(polls: DataFrame) -> DataFrame:
    """Report poll, answered and distinct bar counts and maximum bar age per poller and watched symbol."""
    requested = _with_parsed_bars(polls).withColumn(
        "symbol", explode(array_distinct(array_compact("watchlist")))
    )
    entries = requested.select(
        "poller_id",
        "symbol",
        "polled_at",
        try_element_at("bars", "symbol").alias("entry"),
    )
    valid_bar_time = when(col("is_complete"), col("bar_time"))
    return (
        _parse_entry(entries)
        .groupBy("poller_id", "symbol")
        .agg(
            count("*").alias("polls"),
            count(valid_bar_time).alias("answered"),
            count_distinct(valid_bar_time).alias("distinct_bars"),
            interval_to_millis(F.max(col("polled_at") - valid_bar_time)).alias(
                "max_age_ms"
            ),
        )
    )


def encode_bar_messages(bars: DataFrame, time: Column, *headers: str) -> DataFrame:
    """Encode bars as messages, using the JSON record as both key and value."""
    encoded = bars.withColumn("record", BAR_RECORD.encode())
    record = col("record")
    return to_messages(encoded, time=time, key=record, value=record, headers=headers)


def _with_parsed_bars(polls: DataFrame) -> DataFrame:
    allow_duplicate_keys(polls.sparkSession)
    bars = expr(parse_typed("body", RESPONSE_SCHEMA))["bars"]
    return add_columns_with_pushdown_barrier(
        polls, bars=when(col("http_status") == 200, bars)
    )


def _parse_entry(entries: DataFrame) -> DataFrame:
    """Parse ``entry`` into typed columns and set ``is_complete`` when all of them are non-null."""
    entry = col("entry")
    price_columns = {
        name: finite_or_null(entry[key]) for name, key in FEED_FIELD_NAMES.items()
    }
    with_datetime = entries.withColumn("bar_datetime", expr(as_string("entry.t")))
    parsed = add_columns_with_pushdown_barrier(
        with_datetime, bar_time=parse_rfc3339(col("bar_datetime")), **price_columns
    )
    all_present = " AND ".join(f"{name} IS NOT NULL" for name in ("bar_time", *PRICES))
    return parsed.withColumn("is_complete", expr(all_present))
