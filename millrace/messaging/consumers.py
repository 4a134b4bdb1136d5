"""Consumer jobs that feed a topic into a text log, chained stages or HTTP requests."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit

from millrace.functions.text import escape_newlines
from millrace.operators.records import JsonField, JsonRecordSchema, decode_text
from millrace.sources.tables import POSITION_COLUMNS
from millrace.sources.web import Transport, send_requests, build_url
from millrace.streaming.job import BatchWriter, Job, Step
from millrace.streaming.outputs import BatchLog

NUMBER_RECORD = JsonRecordSchema(value=JsonField("value", "integer", nullable=False))

# Default suffix appended by the second stage of `forward_with_suffix`.
DEFAULT_SUFFIX = "YOLO"

DEFAULT_CONSUMERS = 4


class TextLog:
    """A sink that writes one text line per message to ``lines`` and its metadata to ``entries``."""

    def __init__(self, job: Job, prefix: str = "") -> None:
        self._job, self._prefix = job, prefix
        self.lines = job.log("lines", "line string", form="text")
        self.entries = job.log(
            "entries",
            "partition_no bigint, msg_offset bigint, msg_time timestamp_ntz, line string",
        )

    def step(self, messages: DataFrame) -> Step:
        """Build the step that logs a stream. Null and undecodable values are quarantined."""

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            lines_df = batch_df.withColumn(
                "line", concat(lit(self._prefix), escape_newlines(col("text")))
            )
            self.lines.append(lines_df, batch_id)
            self.entries.append(lines_df, batch_id)

        return _build_text_consumer_step(messages, self._job, write_batch)


def log_messages(messages: DataFrame, job: Job, prefix: str = "") -> TextLog:
    """Write every message as one line of text, with its line breaks escaped."""
    log = TextLog(job, prefix)
    job.run([log.step(messages)])
    return log


def chain_stages(
    messages: DataFrame, job: Job, stages: Sequence[Callable[[Column], Column]]
) -> list[BatchLog]:
    """Apply the stages to each message's text in sequence, storing the result of every stage.

    The outputs ``stage_1``, ``stage_2``, ... are keyed by the message's partition and offset.
    """
    outputs = [
        job.log(
            f"stage_{stage_no}", "partition_no bigint, msg_offset bigint, result string"
        )
        for stage_no in range(1, len(stages) + 1)
    ]

    def apply_stages(batch_df: DataFrame, batch_id: int) -> None:
        results_df = batch_df.withColumnRenamed("text", "result")
        for stage, output in zip(stages, outputs):
            results_df = results_df.withColumn("result", stage(col("result")))
            output.append(results_df, batch_id)

    job.run([_build_text_consumer_step(messages, job, apply_stages)])
    return outputs


def forward_with_suffix(
    messages: DataFrame, job: Job, suffix: str = DEFAULT_SUFFIX
) -> list[BatchLog]:
    """Run two chained stages: the first forwards the text unchanged, the second appends a suffix."""
    stages = [lambda text: text, lambda text: concat(text, lit(suffix))]
    return chain_stages(messages, job, stages)


def fan_out(
    messages: DataFrame,
    job: Job,
    transport: Transport,
    endpoint: str,
    in_flight: int = 10,
    consumers: int = DEFAULT_CONSUMERS,
) -> BatchLog:
    """Request ``endpoint?q=value`` for every number record, and store every outcome.

    Each topic partition is assigned to one of the ``consumers``, and each consumer makes at most
    ``in_flight`` concurrent requests, so load on the endpoint is bounded regardless of input size.
    """
    outcomes = job.log(
        "outcomes",
        "partition_no bigint, msg_offset bigint, url string, status_code int, error string",
    )

    def send_batch(batch_df: DataFrame, batch_id: int) -> None:
        requests_df = batch_df.select(
            *POSITION_COLUMNS, build_url(endpoint, q=col("value")).alias("url")
        )
        partitioned_df = requests_df.repartition(consumers, "partition_no")
        responses_df = send_requests(partitioned_df, transport, in_flight=in_flight)
        outcomes.append(
            responses_df.withColumnRenamed("http_status", "status_code"), batch_id
        )

    decoded_df = NUMBER_RECORD.decode(messages)
    job.run(
        [
            job.screened(
                "numbers",
                decoded_df,
                messages.columns,
                send_batch,
                [*POSITION_COLUMNS, "value"],
            )
        ]
    )
    return outcomes


def _build_text_consumer_step(
    messages: DataFrame, job: Job, write_batch: BatchWriter
) -> Step:
    decoded_df = decode_text(messages)
    return job.screened(
        "messages",
        decoded_df,
        messages.columns,
        write_batch,
        [*POSITION_COLUMNS, "msg_time", "text"],
    )
