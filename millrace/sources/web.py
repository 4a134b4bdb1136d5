"""Concurrent HTTP requests from executors, one per row, through a pluggable transport."""

from __future__ import annotations

import time
import urllib.error
import urllib.request
import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from threading import Lock
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs, parquet
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, concat_ws, lit, struct, url_encode
from pyspark.sql.types import StructType

from millrace.sources.files import Location

# A task yields its results to Spark once the buffered response bodies reach this size.
MAX_HELD_CHARACTERS = 16_000_000
INITIAL_BACKOFF_SECONDS = 0.1

# Unauthorized, Forbidden, Not Found, Method Not Allowed, Request Timeout, Too Many Requests.
ENDPOINT_FAILURE_STATUSES = (401, 403, 404, 405, 408, 429)


class Request(NamedTuple):
    """A GET request, or a POST if it has a body. ``key`` is the idempotency key for retries."""

    url: str
    body: str | None
    key: str | None
    enclosure: dict | None = None


class Response(NamedTuple):
    """The status and body of an HTTP response."""

    status: int
    body: str | None = None


# (status, body, error): either the response's status and body, or an error message.
RequestResult = tuple[int | None, str | None, str | None]


class Transport(ABC):
    """Sends requests to an endpoint. Each task gets a copy and calls it from multiple threads."""

    @abstractmethod
    def send(self, request: Request) -> Response:
        """Return the response regardless of its status. Raise if no response is received."""

    def enclose(self, df: DataFrame) -> DataFrame:
        """Add an ``enclosure`` column with optional transport-specific data for each request."""
        return df.withColumn("enclosure", lit(None).cast("string"))

    def flush(self) -> None:
        """Persist the side effects of all requests sent so far, before results are emitted."""
        return None


class HttpTransport(Transport):
    """Sends requests over HTTP, with optional headers such as an API key."""

    def __init__(
        self, headers: Mapping[str, str] | None = None, timeout_s: float = 30
    ) -> None:
        self.headers = dict(headers or {})
        self.timeout_s = timeout_s

    def send(self, request: Request) -> Response:
        if not request.url.startswith(("http://", "https://")):
            raise ValueError("only http and https addresses are fetched")
        headers = dict(self.headers)
        if request.key is not None:
            headers["Idempotency-Key"] = request.key
        body = None
        if request.body is not None:
            body = request.body.encode()
            headers.setdefault("Content-Type", "text/plain; charset=utf-8")
        http_request = urllib.request.Request(request.url, body, headers)
        try:
            response = urllib.request.urlopen(http_request, timeout=self.timeout_s)
        except urllib.error.HTTPError as http_error:
            response = http_error
        with response:
            return Response(response.status, response.read().decode(errors="replace"))


class RecordingTransport(Transport):
    """Dry-run transport that records requests in a shared directory and always returns 200."""

    def __init__(self, folder: Location) -> None:
        folder.make_folder()
        self.path, self.uri = folder.path, folder.uri
        self._unwritten: list[tuple] = []

    def send(self, request: Request) -> Response:
        self._unwritten.append((request.url, request.body, request.key))
        return Response(200)

    def flush(self) -> None:
        if not self._unwritten:
            return
        columns = [pa.array(values, pa.string()) for values in zip(*self._unwritten)]
        filesystem, folder = fs.FileSystem.from_uri(self.uri)
        filename = f"{uuid.uuid4().hex}.parquet"
        table = pa.table(columns, names=["url", "body", "key"])
        parquet.write_table(table, f"{folder}/_{filename}", filesystem=filesystem)
        filesystem.move(f"{folder}/_{filename}", f"{folder}/{filename}")
        self._unwritten = []

    def received(self, spark: SparkSession) -> DataFrame:
        """Return the recorded requests, deduplicated to mimic an idempotent endpoint."""
        recorded_df = spark.read.schema("url string, body string, key string").parquet(
            self.path
        )
        return recorded_df.distinct()


class ReplayTransport(Transport):
    """Replays a poller offline by returning the recorded response for each poll.

    Recorded responses are joined to the requests on ``poll_id``, so tasks need no lookups.
    """

    def __init__(self, recorded_polls_path: str) -> None:
        self.path = recorded_polls_path

    def enclose(self, df: DataFrame) -> DataFrame:
        reader = df.sparkSession.read.schema(
            "poll_id bigint, http_status int, body string"
        )
        min_id, max_id = df.agg(F.min("poll_id"), F.max("poll_id")).first()
        polls_df = reader.parquet(self.path).filter(
            col("poll_id").between(min_id, max_id)
        )
        response_df = polls_df.select(
            "poll_id", struct("http_status", "body").alias("enclosure")
        )
        return df.join(response_df, "poll_id", "left")

    def send(self, request: Request) -> Response:
        if request.enclosure is None or request.enclosure["http_status"] is None:
            raise TimeoutError("no answer was recorded")
        return Response(request.enclosure["http_status"], request.enclosure["body"])


def build_url(endpoint: Column | str, **query_params: Column | str | int) -> Column:
    """Build a URL from an endpoint and query parameters, URL-encoding the values."""
    pairs = [
        concat(lit(f"{name}="), url_encode(lit(value).cast("string")))
        for name, value in query_params.items()
    ]
    return concat(lit(endpoint), lit("?"), concat_ws("&", *pairs))


def send_requests(
    df: DataFrame,
    transport: Transport,
    *,
    body: Column | None = None,
    key: Column | None = None,
    in_flight: int = 10,
    attempts: int = 1,
) -> DataFrame:
    """Send a request to each row's ``url`` and add ``http_status``, ``body`` and ``error``.

    Each task runs at most ``in_flight`` concurrent requests. A request that raises never fails the
    job: its status is null and the exception is recorded in ``error``. Exceptions, 429s and 5xx
    responses are retried with exponential backoff, up to ``attempts`` tries in total. Spark may
    rerun a task, so requests with side effects should set an idempotency ``key``.
    """

    def send_with_retries(request: Request) -> RequestResult:
        for attempt in range(attempts):
            if attempt:
                time.sleep(INITIAL_BACKOFF_SECONDS * 2 ** (attempt - 1))
            try:
                result = (*transport.send(request), None)
            except Exception as exc:
                result = (None, None, f"{type(exc).__name__}: {exc}")
            if result[0] is not None and result[0] != 429 and result[0] < 500:
                break
        return result

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fields = (field.to_pylist() for field in batch["_request"].flatten())
            pending_rows = batch.drop_columns("_request")
            for results in _send_in_chunks(
                send_with_retries, map(Request, *fields), in_flight
            ):
                transport.flush()
                statuses, bodies, errors = zip(*results)
                yield (
                    pending_rows.slice(0, len(results))
                    .append_column("http_status", pa.array(statuses, pa.int32()))
                    .append_column("body", pa.array(bodies, pa.string()))
                    .append_column("error", pa.array(errors, pa.string()))
                )
                pending_rows = pending_rows.slice(len(results))

    request = struct(
        "url", lit(body).cast("string"), lit(key).cast("string"), "enclosure"
    )
    requests_df = transport.enclose(df).select(*df.columns, request.alias("_request"))
    schema = StructType(list(df.schema)).add("http_status", "integer")
    schema = schema.add("body", "string").add("error", "string")
    return requests_df.mapInArrow(process_batches, schema)


def _send_in_chunks(
    send: Callable[[Request], RequestResult],
    requests: Iterable[Request],
    in_flight: int,
) -> Iterator[list[RequestResult]]:
    """Send requests concurrently and yield size-bounded chunks of results in request order."""
    pending, lock, results, buffered_chars = enumerate(requests), Lock(), {}, 0

    def run_worker() -> None:
        nonlocal buffered_chars
        while buffered_chars < MAX_HELD_CHARACTERS:
            with lock:
                index, request = next(pending, (None, None))
            if request is None:
                return
            _, body, _ = results[index] = send(request)
            with lock:
                buffered_chars += len(body or "")

    with ThreadPoolExecutor(in_flight) as pool:
        while True:
            for future in [pool.submit(run_worker) for _ in range(in_flight)]:
                future.result()
            if not results:
                return
            yield [results.pop(index) for index in sorted(results)]
            buffered_chars = 0


def is_endpoint_failure() -> Column:
    """Check whether a ``send_requests`` result is a failure that would affect any request."""
    status = col("http_status")
    return status.isNull() | status.isin(*ENDPOINT_FAILURE_STATUSES) | (status >= 500)


def is_success() -> Column:
    """Check whether a ``send_requests`` result has a 2xx status."""
    return col("http_status").between(200, 299)
