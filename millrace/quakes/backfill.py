"""Backfill a long time range from an FDSN event service using time slices and pagination."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    replace,
    sequence,
    zeroifnull,
)

from millrace.functions.strict_json import parse_typed
from millrace.functions.times import MILLISECOND, epoch_millis, from_epoch_micros
from millrace.operators.joins import broadcast_if_small
from millrace.quakes.feed import flatten, get_latest_events, parse_responses
from millrace.session import cores, materialize_with_count
from millrace.sources.web import Transport, send_requests, build_url
from millrace.streaming.job import Job

SLICE_KEY = ("start_ms", "end_ms")
LANDED_EVENT_SCHEMA = "event_id string, time_ms bigint, slice_start timestamp_ntz, mag double, place string"


@dataclass(frozen=True)
class EventService:
    """Client for the FDSN ``count`` and ``query`` methods. Time ranges include both bounds."""

    address: str
    transport: Transport
    page_size: int = 2_000
    attempts: int = 3

    def fetch(self, slices: DataFrame, **filters: str) -> DataFrame:
        """Fetch all pages of each time slice, with the slice's ``expected`` event count.

        Each slice is counted first so that the pages of a large slice can be spread across tasks.
        ``filters`` are extra query parameters added to every request.
        """
        num_partitions = cores(slices.sparkSession)
        count_responses = self._ask(
            slices.repartition(num_partitions, *SLICE_KEY), "count", **filters
        )
        expected_count = expr(parse_typed("body", "count: bigint"))["count"]
        offsets = sequence(lit(1), greatest("expected", lit(1)), lit(self.page_size))
        pages = (
            count_responses.filter(col("http_status") == 200)
            .select(*SLICE_KEY, expected_count.alias("expected"))
            .withColumn("offset", explode(offsets))
            .repartition(num_partitions, *SLICE_KEY, "offset")
        )
        pagination_params = {
            "orderby": "time-asc",
            "limit": self.page_size,
            "offset": col("offset"),
        }
        return self._ask(pages, "query", **filters, **pagination_params)

    def _ask(
        self, df: DataFrame, method: str, **query_params: Column | str | int
    ) -> DataFrame:
        start, end = (
            replace(_time(name).cast("string"), lit(" "), lit("T"))
            for name in SLICE_KEY
        )
        url = build_url(
            f"{self.address}/{method}",
            format="geojson",
            starttime=start,
            endtime=end,
            **query_params,
        )
        return send_requests(
            df.withColumn("url", url), self.transport, attempts=self.attempts
        )


def filter_complete_slices(responses: DataFrame) -> DataFrame:
    """Return the slices whose received event count matches the expected count."""
    return (
        parse_responses(responses)
        .groupBy(*SLICE_KEY, "expected")
        .agg(zeroifnull(F.sum(array_size("features"))).alias("received"))
        .filter(col("received") == col("expected"))
    )


class Backfill:
    """Resumable backfill that ingests each event in a time range once and tracks completed slices.

    Raw responses are persisted before parsing. A run interrupted during ingestion resumes from
    the stored responses, then requests only the pending slices.
    """

    def __init__(
        self, job: Job, start: datetime, end: datetime, slice_length: timedelta
    ) -> None:
        if slice_length < MILLISECOND:
            raise ValueError("a slice must last at least a millisecond")
        self._spark: SparkSession = job.spark
        self._starts = range(
            epoch_millis(start), epoch_millis(end), slice_length // MILLISECOND
        )
        self.events = job.log("events", LANDED_EVENT_SCHEMA)
        self.finished = job.log("finished_slices", "start_ms bigint, end_ms bigint")
        self._responses = job.log(
            "responses",
            "start_ms bigint, end_ms bigint, expected bigint, offset bigint, "
            "http_status int, body string",
        )
        if not job.output("_slices.json").claim({"starts": repr(self._starts)}):
            raise ValueError(f"{job.target} holds a backfill of other slices")

    def run(self, service: EventService, slices_per_batch: int = 2_000) -> DataFrame:
        """Fetch pending slices and return all ingested events. Raise if any slice is incomplete."""
        stored_batch_ids = self._responses.batch_ids()
        for batch_id in sorted(set(stored_batch_ids) - set(self.finished.batch_ids())):
            self._land(batch_id)
        batch_id = len(stored_batch_ids)
        for start_index in range(0, len(self._starts), slices_per_batch):
            pending_slices = self._open(
                self._starts[start_index : start_index + slices_per_batch]
            )
            if not stored_batch_ids or not pending_slices.isEmpty():
                self._responses.append(service.fetch(pending_slices), batch_id)
                self._land(batch_id)
                batch_id += 1
        pending_count = len(self._starts) - self.finished.read().count()
        if pending_count:
            raise RuntimeError(
                f"{pending_count} slices could not be fetched; run again to retry them"
            )
        return self.events.read()

    def _open(self, starts: range) -> DataFrame:
        end = least(col("id") + starts.step, lit(self._starts.stop))
        slices = self._spark.range(starts.start, starts.stop, starts.step).select(
            "id", end
        )
        return slices.toDF(*SLICE_KEY).join(
            self.finished.read(), list(SLICE_KEY), "left_anti"
        )

    def _land(self, batch_id: int) -> None:
        """Write the events of a batch's complete slices, then mark those slices as finished."""
        columns = ["time_ms", "mag", "place"]
        raw_responses = self._responses.read_batch(batch_id)
        responses = parse_responses(raw_responses, ["event_id", "updated_ms", *columns])
        complete_slices, slice_count = materialize_with_count(
            filter_complete_slices(raw_responses)
        )
        features = (
            flatten(responses, keep=[*SLICE_KEY, "offset"])
            .filter(col("time_ms").between(col("start_ms"), col("end_ms") - 1))
            .join(
                broadcast_if_small(complete_slices, slice_count),
                list(SLICE_KEY),
                "left_semi",
            )
            .withColumns({"poll_id": col("offset"), "slice_start": _time("start_ms")})
        )
        self.events.append(
            get_latest_events(features, [*columns, "slice_start"]), batch_id
        )
        self.finished.append(complete_slices, batch_id)


def _time(millis_column: str) -> Column:
    return from_epoch_micros(col(millis_column) * 1_000)
