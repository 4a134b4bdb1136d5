"""Earthquake queries.

Alerts are sent to a recording transport, so no requests leave the cluster. Snapshots are written to
a new table in the database configured on the session, falling back to an embedded database.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, lit, split

from millrace.functions.geo import location_key, split_location_key
from millrace.operators.records import write_by_verdict
from millrace.quakes import feed, jobs, locations, polls, reports
from millrace.quakes.hotspots import HotspotModel, add_unit_vectors
from millrace.quakes.intensity import estimate_intensity
from millrace.quakes.locations import LOCATION_KEY, QUAKE_RECORD
from millrace.quakes.sequences import sequences
from millrace.session import materialize, new_scratch_path
from millrace.sources.files import Location
from millrace.sources.sql import Database
from millrace.sources.tables import POSITION_COLUMNS, QUAKE_MESSAGES, QUAKE_POLLS
from millrace.sources.topics import get_header
from millrace.sources.web import RecordingTransport, ReplayTransport
from millrace.streaming.job import Job

ALERT_ENDPOINT = "http://alerts.example/quakes"
FEED_URL = "http://quakes.example/event/1"


def feed_poll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each poll against its recorded response and return the request and outcome."""
    transport = ReplayTransport(QUAKE_POLLS.path_in(data_dir))
    schedule_df = QUAKE_POLLS.stream_in(spark, data_dir).drop("http_status", "body")
    poller = jobs.build_feed_poller(Job.scratch(spark, "feed_poll"), transport)
    responses_df = poller.on_schedule(
        schedule_df.withColumn("address", lit(FEED_URL))
    ).read()
    record_count = array_size("features").cast("long").alias("records")
    return feed.parse_responses(responses_df).select(
        "poll_id", "poller_id", "url", "http_status", record_count
    )


def geojson_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten parseable feed responses into one typed record per GeoJSON feature."""
    polls_df = QUAKE_POLLS.read_in(spark, data_dir)
    return feed.flatten(
        feed.parse_responses(polls_df, ["event_id", *QUAKE_RECORD.columns])
    )


def last_per_poll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last feature of each non-empty response as a record."""
    polls_df = QUAKE_POLLS.read_in(spark, data_dir)
    return feed.get_last_features(feed.parse_responses(polls_df, QUAKE_RECORD.columns))


def poll_record_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome and response record count of each poll."""
    return polls.count_records_per_poll(QUAKE_POLLS.read_in(spark, data_dir))


def poll_start_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the UTC start time requested by each poll."""
    return polls.compute_start_times(QUAKE_POLLS.read_in(spark, data_dir))


def quake_poll_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the time ranges in each feed that no successful poll covered."""
    return polls.find_coverage_gaps(QUAKE_POLLS.read_in(spark, data_dir))


def quake_missed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events that are never published or are published more than once."""
    return polls.find_mispublished_events(QUAKE_POLLS.read_in(spark, data_dir))


def quake_record_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each message into a typed record with a validation verdict; also quarantine rejects."""
    decoded_df = QUAKE_RECORD.decode(QUAKE_MESSAGES.read_in(spark, data_dir))
    stored_df = write_by_verdict(decoded_df, new_scratch_path(spark, "quake_records"))
    return stored_df.select(*POSITION_COLUMNS, "verdict", *QUAKE_RECORD.columns)


def geo_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each record's ``latitude,longitude`` string key and parse it back into coordinates."""
    key = location_key(col("latitude"), col("longitude"))
    keyed_df = _read_records(spark, data_dir).select(
        *POSITION_COLUMNS, key.alias("location_key")
    )
    return keyed_df.withColumns(split_location_key(col("location_key")))


def location_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per exact location in one batch, including locations with a null coordinate."""
    return locations.location_counts(_read_records(spark, data_dir))


def quake_snapshot_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and return daily snapshots of cumulative counts per location."""
    output_path = new_scratch_path(spark, "daily_snapshots")
    return locations.backfill_snapshots(_read_records(spark, data_dir), output_path)


def quake_feed_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each response's last feature to a topic, then read and decode the topic."""
    job = Job.scratch(spark, "quake_feed_publish")
    topic = jobs.publish_feed(QUAKE_POLLS.stream_in(spark, data_dir), job)
    return QUAKE_RECORD.decode(topic.read()).select(
        get_header("poll_id", "long"), *QUAKE_RECORD.columns, *POSITION_COLUMNS
    )


def quake_alert_notify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send one alert per valid record and return the alerts the endpoint received."""
    job = Job.scratch(spark, "quake_alert_notify")
    transport = RecordingTransport(job.output("endpoint"))
    jobs.push_alerts(
        QUAKE_MESSAGES.stream_in(spark, data_dir), job, transport, ALERT_ENDPOINT
    )
    position = F.slice(split("key", "/"), -2, 2).cast("array<bigint>")
    received_df = transport.received(spark).select(position[0], position[1], "body")
    return received_df.toDF(*POSITION_COLUMNS, "alert_text")


def quake_snapshot_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync counts per location to a SQL table and read back the latest snapshot."""
    job = Job.scratch(spark, "quake_snapshot_sync")
    messages_df = QUAKE_MESSAGES.stream_in(spark, data_dir)
    return jobs.sync_snapshots(messages_df, job, *_create_sql_target(job)).latest()


def quake_watch_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the watcher end to end on the feed responses and return the latest SQL snapshot."""
    job = Job.scratch(spark, "quake_watch_app")
    transport = RecordingTransport(job.output("endpoint"))
    responses_df = QUAKE_POLLS.stream_in(spark, data_dir)
    return jobs.run_watcher(
        responses_df, job, transport, ALERT_ENDPOINT, *_create_sql_target(job)
    ).latest()


def quake_catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest revision of each event and return the resulting catalog."""
    job = Job.scratch(spark, "quake_catalog_upsert")
    catalog = jobs.keep_catalog(QUAKE_POLLS.stream_in(spark, data_dir), job)
    return catalog.read().drop("poll_id", "feature_no")


def quake_alert_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orange alerts from 1 January 2022 to the start of 7 January."""
    return reports.write_alert_report(
        QUAKE_POLLS.read_in(spark, data_dir),
        new_scratch_path(spark, "alert_report"),
        level="orange",
        start=date(2022, 1, 1),
        run_date=date(2022, 1, 7),
    )


def quake_grid_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate deduplicated events by one-degree grid cell."""
    return reports.summarize_by_grid_cell(QUAKE_POLLS.read_in(spark, data_dir))


def quake_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group earthquakes into connected components, linking pairs within 10 km and one hour."""
    events_df = feed.events(
        QUAKE_POLLS.read_in(spark, data_dir), "event_type", "time_ms", *LOCATION_KEY
    )
    return sequences(events_df.filter(col("event_type") == "earthquake"))


def quake_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each event to one of twelve clusters using the saved centroids."""
    points_df = materialize(
        add_unit_vectors(
            feed.events(QUAKE_POLLS.read_in(spark, data_dir), *LOCATION_KEY)
        )
    )
    model_path = Location(spark, new_scratch_path(spark, "hotspots")) / "centres.json"
    HotspotModel.fit(points_df).save(model_path)
    clustered_df = HotspotModel.load(model_path).assign(points_df)
    return clustered_df.select(
        "event_id", "cluster_no", "centre_latitude", "centre_longitude"
    )


def quake_intensity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict felt intensity with a model trained on reports before 3 January 2022."""
    model_path = new_scratch_path(spark, "intensity_model")
    return estimate_intensity(
        QUAKE_POLLS.read_in(spark, data_dir), datetime(2022, 1, 3), model_path
    )


def _read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return locations.decode_records(QUAKE_MESSAGES.read_in(spark, data_dir))


def _create_sql_target(job: Job) -> tuple[Database, str]:
    database = Database.configured(job.spark) or Database.embedded(job.spark)
    return database, f"earthquake_{job.identity()[:12]}"
