"""Streaming steps triggered by a timer instead of by input data."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame

from millrace.sources.clock import Clock, TickRange, heartbeat
from millrace.sources.files import Location
from millrace.streaming.job import Job, Step


def build_timer_step(
    job: Job,
    name: str,
    clock: Clock,
    interval: timedelta,
    write: Callable[[TickRange, int], None],
) -> Step:
    """Build a step that passes each clock tick to ``write`` in exactly one batch.

    Each batch's tick range is checkpointed before ``write`` is called, so a replay gets the same
    ticks. After a restart the step catches up from the next tick. It runs once per job rather than
    once per executor, so no leader election is needed.
    """

    def checkpoint_path(batch_id: int) -> Location:
        return Location(job.spark, f"{job.state}/ticks/{name}/{batch_id}.json")

    def process_batch(_: DataFrame, batch_id: int) -> None:
        if not checkpoint_path(batch_id).exists():
            first_tick = (
                checkpoint_path(batch_id - 1).read_json()["stop"] if batch_id else None
            )
            due_ticks = clock.ticks(interval, first_tick).numbers
            checkpoint_path(batch_id).write_json(
                {"start": due_ticks.start, "stop": due_ticks.stop}
            )
        checkpoint = checkpoint_path(batch_id).read_json()
        if checkpoint["start"] < checkpoint["stop"]:
            write(
                TickRange(range(checkpoint["start"], checkpoint["stop"]), interval),
                batch_id,
            )

    return Step(name, heartbeat(job.spark), process_batch, every=interval)
