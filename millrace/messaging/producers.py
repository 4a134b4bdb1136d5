"""Timer-driven producer jobs that publish messages at fixed intervals."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, explode, lit, rand, struct, to_json

from millrace.functions.times import format_timestamp_seconds, window_start
from millrace.messaging.consumers import TextLog
from millrace.session import cached
from millrace.sources.clock import Clock, TickRange
from millrace.sources.topics import Topic, to_messages
from millrace.streaming.job import Job, Step
from millrace.streaming.timers import build_timer_step

# Log line prefix for each random number received.
RECEIPT_PREFIX = "Rec:"


@dataclass(frozen=True)
class Timer:
    """A producer that publishes ``per_tick`` messages to a topic on every tick.

    ``payload`` builds the message value from the tick time and the item number.
    """

    topic: str
    interval: timedelta
    per_tick: int
    payload: Callable[[Column, Column], Column]
    partitions: int = 8

    def __post_init__(self) -> None:
        if self.per_tick < 1 or self.interval <= timedelta(0):
            raise ValueError(
                "a timer needs a positive interval and at least one message per tick"
            )

    def topic_of(self, job: Job) -> Topic:
        """Return the timer's topic within a job."""
        return job.topic(self.topic, self.partitions)

    def publish(self, ticks: DataFrame, topic: Topic, sequence: int) -> None:
        """Append unkeyed messages for each ``tick_time`` row. Idempotent per sequence number."""
        tick_time = col("tick_time")
        item_numbers = F.sequence(lit(0), lit(self.per_tick - 1))
        items_df = ticks.withColumn("item_no", explode(item_numbers))
        value = self.payload(tick_time, col("item_no"))
        messages = to_messages(
            items_df, time=tick_time, key=None, value=value, headers=["item_no"]
        )
        topic.append(messages, ["tick_time", "item_no"], sequence)

    def step(self, job: Job, clock: Clock) -> Step:
        """Build the step that publishes on every clock tick."""
        topic = self.topic_of(job)

        def publish_batch(ticks: TickRange, batch_id: int) -> None:
            self.publish(ticks.rows(job.spark), topic, batch_id)

        return build_timer_step(
            job, f"{self.topic}_timer", clock, self.interval, publish_batch
        )


GREETINGS_TIMER = Timer(
    "greetings",
    timedelta(seconds=5),
    per_tick=2,
    payload=lambda tick_time, _: concat(
        lit("hello "), format_timestamp_seconds(tick_time, " ")
    ),
)
NUMBERS_TIMER = Timer(
    "numbers",
    timedelta(minutes=1),
    per_tick=10,
    payload=lambda _, item_no: to_json(struct(item_no.alias("value"))),
)
RANDOM_NUMBERS_TIMER = Timer(
    "draws", timedelta(seconds=5), per_tick=1, payload=lambda *_: rand().cast("string")
)


def run_timers(
    job: Job, clock: Clock, timers: Sequence[Timer] = (GREETINGS_TIMER, NUMBERS_TIMER)
) -> dict[str, Topic]:
    """Publish all due ticks for each timer, resuming from the first unpublished tick."""
    job.run([timer.step(job, clock) for timer in timers])
    return {timer.topic: timer.topic_of(job) for timer in timers}


def publish_random_numbers(job: Job, clock: Clock) -> TextLog:
    """Publish one random number per tick for the whole cluster, and log each on receipt."""
    log = TextLog(job, RECEIPT_PREFIX)
    job.run(
        [RANDOM_NUMBERS_TIMER.step(job, clock)],
        [log.step(RANDOM_NUMBERS_TIMER.topic_of(job).stream())],
    )
    return log


def publish_random_numbers_while_active(
    heartbeats: DataFrame, job: Job, time_col: str = "ts"
) -> TextLog:
    """Publish and log one random number for each tick that has at least one worker heartbeat."""
    log = TextLog(job, RECEIPT_PREFIX)
    topic = RANDOM_NUMBERS_TIMER.topic_of(job)
    published_ticks = job.history("drawn_ticks", "tick_time timestamp_ntz", "tick_time")

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            published_ticks.unseen(batch_df, before=batch_id).distinct()
        ) as new_ticks_df:
            RANDOM_NUMBERS_TIMER.publish(new_ticks_df, topic, batch_id)
            published_ticks.append(new_ticks_df, batch_id)

    ticks = heartbeats.select(
        window_start(col(time_col), RANDOM_NUMBERS_TIMER.interval).alias("tick_time")
    )
    job.run([Step("draws", ticks, publish_batch)], [log.step(topic.stream())])
    return log
