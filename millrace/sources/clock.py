"""Clocks that generate fixed-interval ticks as DataFrame rows."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, least, lit, sequence

from millrace.functions.numbers import floor_div
from millrace.functions.times import (
    EPOCH,
    MICROSECOND,
    from_epoch_micros,
    to_epoch_micros,
)
from millrace.session import cores

MAX_TICKS_PER_BLOCK = 1_000


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, like all timestamps in this library."""
    return datetime.now(UTC).replace(tzinfo=None)


@dataclass(frozen=True)
class TickRange:
    """A range of consecutive ticks. Tick n occurs n intervals after the Unix epoch."""

    numbers: range
    interval: timedelta

    def rows(self, spark: SparkSession) -> DataFrame:
        """Return one row per tick, with a ``tick_time`` column."""
        return spark.range(self.numbers.start, self.numbers.stop).select(
            self._time(col("id"))
        )

    def repeat(self, df: DataFrame) -> DataFrame:
        """Repeat each row once per tick, adding ``tick_time``. Long ranges span multiple tasks."""
        first, last = (
            lit(bound).cast("long") for bound in (self.numbers[0], self.numbers[-1])
        )
        num_partitions = cores(df.sparkSession)
        block_size = min(MAX_TICKS_PER_BLOCK, len(self.numbers) // num_partitions + 1)
        block_starts = sequence(first, last, lit(block_size))
        block_ticks = sequence("_from", least(col("_from") + (block_size - 1), last))
        return (
            df.withColumn("_from", explode(block_starts))
            .repartition(num_partitions)
            .withColumn("_tick", explode(block_ticks))
            .select(*df.columns, self._time(col("_tick")))
        )

    def place(self, time: Column) -> Column:
        """Return the zero-based index, within this range, of the tick at ``time``."""
        return (
            floor_div(to_epoch_micros(time), self.interval // MICROSECOND)
            - self.numbers.start
        )

    def _time(self, tick_number: Column) -> Column:
        return from_epoch_micros(tick_number * (self.interval // MICROSECOND)).alias(
            "tick_time"
        )


@dataclass(frozen=True)
class Clock:
    """A clock that runs from ``start``. Defaults to wall-clock time, starting now."""

    start: datetime = field(default_factory=utc_now)
    now: Callable[[], datetime] = utc_now

    @classmethod
    def between(cls, start: datetime, end: datetime) -> Clock:
        """Return a frozen clock that covers ``start`` to ``end``, inclusive."""
        return cls(start, lambda: end)

    def ticks(self, interval: timedelta, first: int | None = None) -> TickRange:
        """Return the ticks due so far, starting at tick number ``first`` or the clock's start."""
        if first is None:
            first = -((EPOCH - self.start) // interval)
        return TickRange(
            range(first, max(first, (self.now() - EPOCH) // interval + 1)), interval
        )


def heartbeat(spark: SparkSession) -> DataFrame:
    """Return a stream of one row per micro-batch, to keep a query triggering on idle input."""
    reader = spark.readStream.format("rate-micro-batch")
    return reader.options(rowsPerBatch=1, numPartitions=1).load()
