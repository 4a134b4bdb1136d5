"""Poll HTTP endpoints and log every request with its response."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from millrace.operators.ordered import RangeBuckets, running_count
from millrace.session import materialize_with_count
from millrace.sources.clock import Clock, TickRange
from millrace.sources.tables import Table
from millrace.sources.web import Transport, send_requests
from millrace.streaming.job import Job, Step
from millrace.streaming.outputs import BatchLog
from millrace.streaming.timers import build_timer_step


@dataclass(frozen=True)
class Poller:
    """Sends one request per poll and logs the results using the schema of ``table``.

    ``ask`` takes the polls that are due and adds a ``url`` column. Failed polls are also logged,
    with their ``error``, so that audits can detect gaps in coverage.
    """

    job: Job
    table: Table
    ask: Callable[[DataFrame], DataFrame]
    transport: Transport

    @property
    def log(self) -> BatchLog:
        """The append-only log of all polls."""
        return self.job.log(
            self.table.name, f"{self.table.schema}, url string, error string"
        )

    def on_clock(
        self, pollers_df: DataFrame, time_col: str, clock: Clock, interval: timedelta
    ) -> BatchLog:
        """Poll once per poller per tick, storing the tick time in ``time_col``.

        Poll IDs are assigned by tick and then by ``poller_id``, continuing from the previous run.
        """
        pollers_df, num_pollers = materialize_with_count(pollers_df)
        buckets = RangeBuckets.fit(pollers_df, [], ["poller_id"], num_pollers)
        numbered_df = buckets.running(pollers_df, place=running_count())

        def poll(ticks: TickRange, batch_id: int) -> None:
            prior_polls = self.log.last_note(before=batch_id).get("polls", 0)
            poll_id = (
                prior_polls + ticks.place(col("tick_time")) * num_pollers + col("place")
            )
            due_df = ticks.repeat(numbered_df).withColumns(
                {"poll_id": poll_id, time_col: col("tick_time")}
            )
            self._record(
                due_df,
                batch_id,
                {"polls": prior_polls + len(ticks.numbers) * num_pollers},
            )

        self.job.run(
            [build_timer_step(self.job, self.table.name, clock, interval, poll)]
        )
        return self.log

    def on_schedule(self, due_df: DataFrame) -> BatchLog:
        """Poll once per row of a stream that supplies its own ``poll_id`` and timestamp."""
        self.job.run([Step(self.table.name, due_df, self._record)])
        return self.log

    def _record(
        self, due_df: DataFrame, batch_id: int, metadata: dict | None = None
    ) -> None:
        self.log.append(
            send_requests(self.ask(due_df), self.transport), batch_id, metadata
        )
