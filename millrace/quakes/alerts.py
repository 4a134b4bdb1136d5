"""At-least-once delivery of earthquake alerts to an HTTP endpoint."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, concat_ws, count_if, lit

from millrace.functions.text import fill_null_text
from millrace.quakes.locations import QUAKE_RECORD
from millrace.session import cores
from millrace.sources.tables import POSITION_COLUMNS
from millrace.sources.web import (
    Transport,
    is_success,
    is_endpoint_failure,
    send_requests,
)
from millrace.streaming.job import Job, Step

LOGGER = logging.getLogger(__name__)

DELIVERY_SCHEMA = (
    "partition_no bigint, msg_offset bigint, alert_text string, http_status int"
)


class AlertSender:
    """Delivers each record's title at least once, with idempotency key ``job/partition/offset``.

    If the endpoint is down, missing or rejects the credentials, the batch fails and is retried when
    the job resumes. An individually rejected alert must not block the others, so it is written to
    the ``refused_alerts`` dead-letter log, from which it can be resent.
    """

    def __init__(self, job: Job, transport: Transport, endpoint: str) -> None:
        self._job = job
        self._transport = transport
        self._endpoint = endpoint
        self.deliveries = job.log("deliveries", DELIVERY_SCHEMA)
        self._refused = job.log("refused_alerts", DELIVERY_SCHEMA)
        self._resent = job.log("resent_alerts", DELIVERY_SCHEMA)

    def step(self, messages_df: DataFrame) -> Step:
        """Build the step that sends alerts for valid records and quarantines invalid messages."""
        decoded_df = QUAKE_RECORD.decode(messages_df)
        required_columns = [*POSITION_COLUMNS, "title"]
        return self._job.screened(
            "alerts", decoded_df, messages_df.columns, self._deliver, required_columns
        )

    def undelivered(self) -> DataFrame:
        """Return the rejected alerts that have not been successfully resent."""
        rejected_df = self._refused.read().dropDuplicates(list(POSITION_COLUMNS))
        return rejected_df.join(
            self._resent.read(), list(POSITION_COLUMNS), "left_anti"
        )

    def resend(self) -> DataFrame:
        """Retry the undelivered alerts and return those that still fail."""
        responses_df = self._pushed(self.undelivered())
        self._resent.append(
            responses_df.filter(is_success()), len(self._resent.batch_ids())
        )
        return self.undelivered()

    def _deliver(self, records_df: DataFrame, batch_id: int) -> None:
        if self.deliveries.batch(batch_id).exists():
            return
        observation = Observation()
        responses_df = self._pushed(
            records_df.withColumn("alert_text", fill_null_text(col("title")))
        ).observe(
            observation,
            count_if(is_endpoint_failure()).alias("failed"),
            count_if(~is_success()).alias("refused"),
        )
        staged_batch = self.deliveries.draft(responses_df)
        if observation.get["failed"]:
            staged_batch.discard()
            raise RuntimeError(
                f"{observation.get['failed']} alerts could not be delivered"
            )
        if not observation.get["refused"]:
            self.deliveries.commit(staged_batch, batch_id)
            return
        LOGGER.warning(
            "%d alerts refused; see %s",
            observation.get["refused"],
            self._refused.folder.path,
        )
        staged_df = records_df.sparkSession.read.schema(DELIVERY_SCHEMA).parquet(
            staged_batch.folder.path
        )
        self._refused.append(
            staged_df.filter(~is_success()), len(self._refused.batch_ids())
        )
        self.deliveries.append(staged_df.filter(is_success()), batch_id)
        staged_batch.discard()

    def _pushed(self, alerts_df: DataFrame) -> DataFrame:
        requests_df = alerts_df.select(
            *POSITION_COLUMNS, "alert_text", lit(self._endpoint).alias("url")
        )
        requests_df = requests_df.repartition(cores(self._job.spark), *POSITION_COLUMNS)
        idempotency_key = concat_ws("/", lit(self._job.identity()), *POSITION_COLUMNS)
        return send_requests(
            requests_df,
            self._transport,
            body=col("alert_text"),
            key=idempotency_key,
            attempts=3,
        )
