"""Streaming jobs for the earthquake watcher, runnable individually or as one pipeline."""

from __future__ import annotations

import logging
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from millrace.functions.numbers import finite_or_null
from millrace.operators.records import accepted
from millrace.quakes import feed
from millrace.quakes.alerts import AlertSender
from millrace.quakes.locations import LOCATION_KEY, QUAKE_RECORD, location_counts
from millrace.quakes.polls import with_urls, add_utc_time
from millrace.session import cached
from millrace.sources.clock import Clock, heartbeat
from millrace.sources.sql import Database
from millrace.sources.tables import QUAKE_POLLS
from millrace.sources.topics import Topic, to_messages
from millrace.sources.web import Transport
from millrace.streaming.job import Job, Step
from millrace.streaming.outputs import BatchLog
from millrace.streaming.polling import Poller
from millrace.streaming.snapshots import SnapshotTable
from millrace.streaming.upserts import KeyedTable

LOGGER = logging.getLogger(__name__)

TOPIC_PARTITIONS = 3
POLL_INTERVAL = timedelta(seconds=5)
SNAPSHOT_INTERVAL = timedelta(seconds=10)

CATALOG_FIELDS = (
    "updated_ms",
    "time_ms",
    "event_type",
    "mag",
    "place",
    "alert",
    "longitude",
    "latitude",
    "depth_km",
)
CATALOG_SCHEMA = (
    "event_id string, updated_ms bigint, time_ms bigint, event_type string, mag double, "
    "place string, alert string, longitude double, latitude double, depth_km double, "
    "first_poll_id bigint, poll_id bigint, feature_no int"
)


def poll_feeds(
    feeds: DataFrame,
    job: Job,
    transport: Transport,
    clock: Clock,
    interval: timedelta = POLL_INTERVAL,
) -> BatchLog:
    """Poll each feed ``(poller_id, address)`` on every tick for events since the previous tick."""
    seconds, remainder = divmod(interval, timedelta(seconds=1))
    if remainder:
        raise ValueError("feeds are asked for whole seconds")
    pollers = feeds.withColumns({"host_zone": lit("UTC"), "lookback_s": lit(seconds)})
    return build_feed_poller(job, transport).on_clock(
        pollers, "host_time", clock, interval
    )


def build_feed_poller(job: Job, transport: Transport) -> Poller:
    """Build a poller for rows with an ``address``, local time, time zone and lookback."""
    return Poller(job, QUAKE_POLLS, with_urls, transport)


def publish_feed(polls: DataFrame, job: Job, latitude_first: bool = False) -> Topic:
    """Publish each response's last feature, using the encoded record as message key and value."""
    topic = job.topic("quakes", TOPIC_PARTITIONS)
    job.run([publishing(polls, job, topic, latitude_first)])
    return topic


def push_alerts(
    messages: DataFrame, job: Job, transport: Transport, endpoint: str
) -> BatchLog:
    """Send each record's title to an endpoint at least once and return the delivery log."""
    sender = AlertSender(job, transport, endpoint)
    job.run([sender.step(messages)])
    return sender.deliveries


def sync_snapshots(
    messages: DataFrame, job: Job, database: Database, table: str = "earthquake"
) -> SnapshotTable:
    """Count records per location and periodically append a full snapshot to an SQL table."""
    snapshots = _build_snapshot_table(database, table)
    decoded = QUAKE_RECORD.decode(messages)
    quarantine_step = job.quarantine("records", decoded, messages.columns)
    job.run([_build_count_step(accepted(decoded), job, snapshots), quarantine_step])
    return snapshots


def run_watcher(
    polls: DataFrame,
    job: Job,
    transport: Transport,
    endpoint: str,
    database: Database,
    table: str = "earthquake",
    latitude_first: bool = False,
) -> SnapshotTable:
    """Run the full pipeline: publish responses to a topic that feeds alerts and SQL snapshots."""
    topic = job.topic("quakes", TOPIC_PARTITIONS)
    snapshots = _build_snapshot_table(database, table)
    job.run(
        [publishing(polls, job, topic, latitude_first)],
        [
            AlertSender(job, transport, endpoint).step(topic.stream()),
            _build_count_step(
                accepted(QUAKE_RECORD.decode(topic.stream())), job, snapshots
            ),
        ],
    )
    return snapshots


def keep_catalog(polls: DataFrame, job: Job) -> KeyedTable:
    """Upsert each event's latest revision into the catalog, tracking the poll that first saw it."""

    def deduplicate_events(features: DataFrame) -> DataFrame:
        first_poll_id = F.min("first_poll_id").alias("first_poll_id")
        return feed.get_latest_events(features, CATALOG_FIELDS, first_poll_id)

    catalog = job.table(
        "catalog", CATALOG_SCHEMA, ["event_id"], combine=deduplicate_events
    )
    missing_id_log = job.log("features_without_id", CATALOG_SCHEMA)

    def upsert_batch(responses: DataFrame, batch_id: int) -> None:
        features = feed.flatten(responses).withColumn("first_poll_id", col("poll_id"))
        missing_id_log.append(features.filter(col("event_id").isNull()), batch_id)
        catalog.upsert(deduplicate_events(features), batch_id)

    responses = feed.parse_responses(polls, ["event_id", *CATALOG_FIELDS])
    job.run(
        [
            job.screened(
                "polls", responses, polls.columns, upsert_batch, ["poll_id", "features"]
            )
        ]
    )
    return catalog


def publishing(
    polls: DataFrame, job: Job, topic: Topic, latitude_first: bool = False
) -> Step:
    """Build the step that publishes each response's last feature and quarantines failed polls."""
    metadata_columns = ["poll_id", "host_time", "host_zone"]

    def publish_batch(responses: DataFrame, batch_id: int) -> None:
        records = feed.get_last_features(responses, keep=metadata_columns).withColumn(
            "record", QUAKE_RECORD.encode()
        )
        messages = to_messages(
            add_utc_time(records, "polled_at", col("host_time")),
            time=coalesce("polled_at", "host_time"),
            key=col("record"),
            value=col("record"),
            headers=["poll_id"],
        )
        topic.append(messages, ["poll_id"], batch_id)

    responses = feed.parse_responses(polls, QUAKE_RECORD.columns, latitude_first)
    responses = responses.withColumn("features", F.slice("features", -1, 1))
    return job.screened(
        "polls",
        responses,
        polls.columns,
        publish_batch,
        [*metadata_columns, "features"],
    )


def _build_snapshot_table(database: Database, name: str) -> SnapshotTable:
    columns = dict.fromkeys(LOCATION_KEY, "DOUBLE PRECISION") | {"occurrence": "BIGINT"}
    return SnapshotTable(database, name, columns, LOCATION_KEY)


def _build_count_step(records: DataFrame, job: Job, snapshots: SnapshotTable) -> Step:
    skipped_log = job.log(
        "skipped_locations", "latitude double, longitude double, occurrence bigint"
    )
    is_finite = (
        finite_or_null(col("latitude")).isNotNull()
        & finite_or_null(col("longitude")).isNotNull()
    )

    def write_snapshot(counts: DataFrame, batch_id: int) -> None:
        with cached(counts):
            if skipped_count := counts.filter(~is_finite).count():
                LOGGER.warning(
                    "skipping %d locations; see %s",
                    skipped_count,
                    skipped_log.folder.path,
                )
                skipped_log.append(counts.filter(~is_finite), batch_id)
            snapshots.append(counts.filter(is_finite), f"{job.identity()}-{batch_id}")

    # The heartbeat adds no rows. It triggers a micro-batch snapshot even while the topic is idle.
    empty_heartbeat = heartbeat(job.spark).filter(lit(False)).select()
    counts = location_counts(
        records.select(*LOCATION_KEY).unionByName(
            empty_heartbeat, allowMissingColumns=True
        )
    )
    return Step(
        "location_counts",
        counts,
        write_snapshot,
        mode="complete",
        every=SNAPSHOT_INTERVAL,
    )
