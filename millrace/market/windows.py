"""Streaming jobs that gather polled bars into fixed windows of time."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, count_if, lit, min_by

from millrace.functions.times import window_start
from millrace.market.feed import (
    QUARANTINE_COLUMNS,
    POLLED_BAR_COLUMNS,
    POLLED_BAR_SCHEMA,
    polled_bars,
)
from millrace.market.series import (
    BAR_KEY,
    PRICE_SCHEMA,
    get_latest_revisions,
    resample_bars,
)
from millrace.operators.ordered import RangeBuckets, running_max
from millrace.session import cached
from millrace.streaming.job import Job
from millrace.streaming.upserts import KeyedTable
from millrace.streaming.watermarks import WINDOW_EXPIRY, WINDOW_LENGTH

WINDOW_KEY = ("symbol", "window_start")

MIN_POLL_ID = -(2**63)


def maintain_window_bars(
    polls: DataFrame, job: Job, length: timedelta = WINDOW_LENGTH
) -> KeyedTable:
    """Keep one bar per symbol and window, made of the latest revision of each polled bar.

    A revision can lower a high, so a window can't be updated from its own numbers. The polled
    bars are remembered, and each batch recomputes just the windows that it touches.
    """
    job.pin(length=length)
    history = job.history("polled_bars", POLLED_BAR_SCHEMA, "bar_time")
    windows = job.table(
        "window_bars",
        f"symbol string, window_start timestamp_ntz, {PRICE_SCHEMA}, bars bigint",
        WINDOW_KEY,
    )

    def windowed(bars: DataFrame) -> DataFrame:
        return bars.withColumn("window_start", window_start(col("bar_time"), length))

    def update(sightings: DataFrame, batch_id: int) -> None:
        with cached(get_latest_revisions(sightings, "poll_id")) as bars:
            earlier = windowed(history.near(bars, batch_id, margin=length))
            touched = earlier.join(
                windowed(bars).select(*WINDOW_KEY).distinct(), list(WINDOW_KEY)
            )
            both = bars.unionByName(touched.drop("window_start"))
            current = windowed(get_latest_revisions(both, "poll_id"))
            windows.upsert(resample_bars(current, "window_start"), batch_id)
            history.append(bars, batch_id)

    job.run(
        [
            job.screened(
                "polls",
                polled_bars(polls),
                QUARANTINE_COLUMNS,
                update,
                POLLED_BAR_COLUMNS,
            )
        ]
    )
    return windows


class ExpiringWindows:
    """Volume per symbol and window, where a window stops taking bars some time after its end.

    Each symbol has its own clock, the latest bar time it has had, which moves bar by bar. A
    watermark would move per batch and for all symbols, so results would depend on batch sizes.
    Polls must arrive in the order of their ids; of a bar's sightings the first counts.

    A window is appended to ``expired_windows`` once. Only bars of open windows are kept as state,
    and ``late_bars`` counts, per symbol and batch, every sighting of a bar whose window had expired
    at its turn. Repeats count too, so the total needs no expired state and no batch size shows.
    """

    def __init__(
        self,
        job: Job,
        length: timedelta = WINDOW_LENGTH,
        expiry: timedelta = WINDOW_EXPIRY,
    ) -> None:
        self._job = job
        self._length = length
        self._lifetime = length + expiry
        self.expired = job.log(
            "expired_windows",
            "symbol string, window_start timestamp_ntz, bars bigint, volume double",
        )
        self.late = job.log("late_bars", "symbol string, late_bars bigint")
        self._open = job.memory(
            "open_bars",
            "symbol string, window_start timestamp_ntz, bar_time timestamp_ntz, volume double",
        )

    def run(self, polls: DataFrame) -> DataFrame:
        """Consume polls, and return all windows with whether each has ``expired``."""
        self._job.pin(length=self._length, lifetime=self._lifetime)
        self._job.run([self._job.ordered("polls", polls, "poll_id", self._screen)])
        closed = self.expired.read().withColumn("expired", lit(True))
        return closed.unionByName(
            _aggregate_windows(self._open.read()).withColumn("expired", lit(False))
        )

    def _screen(self, polls: DataFrame, batch_id: int) -> None:
        bars = polled_bars(polls)
        needs = [*BAR_KEY, "poll_id", "volume"]
        self._job.screened(
            "polls", bars, QUARANTINE_COLUMNS, self._advance, needs
        ).run_once(batch_id)

    def _advance(self, bars: DataFrame, batch_id: int) -> None:
        # Bars from the state have no poll id, which puts them before all new ones.
        bars = bars.unionByName(
            self._open.read(before=batch_id), allowMissingColumns=True
        )
        bars = bars.withColumn("turn", coalesce("poll_id", lit(MIN_POLL_ID)))
        clock = running_max(col("bar_time"))
        slices = RangeBuckets.fit(bars, ["symbol"], ["turn", "bar_time"])
        clocked = slices.running(bars, clock_then=clock, clock_now=clock.overall())
        end_of_life = col("window_start") + self._lifetime
        is_late = col("clock_then") >= end_of_life
        fates = (
            clocked.withColumn(
                "window_start", window_start(col("bar_time"), self._length)
            )
            .groupBy(
                *WINDOW_KEY,
                "bar_time",
                (col("clock_now") >= end_of_life).alias("expired"),
            )
            .agg(
                min_by("volume", "turn").alias("volume"),
                bool_or(~is_late).alias("accepted"),
                count_if(is_late).alias("late_bars"),
            )
        )
        with cached(fates):
            late = fates.groupBy("symbol").agg(F.sum("late_bars").alias("late_bars"))
            self.late.append(late.filter("late_bars > 0"), batch_id)
            self.expired.append(
                _aggregate_windows(fates.filter("accepted AND expired")), batch_id
            )
            self._open.store(fates.filter("accepted AND NOT expired"), batch_id)


def _aggregate_windows(bars: DataFrame) -> DataFrame:
    totals = count("*").alias("bars"), F.sum("volume").alias("volume")
    return bars.groupBy(*WINDOW_KEY).agg(*totals)
