"""Earthquake message schema and record counts per exact location."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from millrace.operators.joins import forward_fill
from millrace.operators.records import JsonField, JsonRecordSchema, accepted
from millrace.session import materialize
from millrace.sources.files import Location
from millrace.streaming.outputs import PartitionedTable

# Maps each column to its JSON field in the message payload.
QUAKE_RECORD = JsonRecordSchema(
    title=JsonField("title", "string"),
    place=JsonField("place", "string"),
    event_type=JsonField("type", "string"),
    mag=JsonField("mag", "number"),
    mag_type=JsonField("magType", "string"),
    time_ms=JsonField("time", "integer"),
    latitude=JsonField("latitude", "number", required=False, default=0.0),
    longitude=JsonField("longitude", "number", required=False, default=0.0),
)

LOCATION_KEY = ("latitude", "longitude")
DAILY_SNAPSHOT_SCHEMA = (
    "snapshot_date date, latitude double, longitude double, occurrence bigint"
)


def decode_records(messages: DataFrame) -> DataFrame:
    """Decode messages into record columns, dropping malformed records."""
    return accepted(QUAKE_RECORD.decode(messages))


def location_counts(records: DataFrame, *group_columns: str) -> DataFrame:
    """Count batch or streaming records per exact coordinate pair. Spark groups -0.0 with 0.0."""
    return records.groupBy(*group_columns, *LOCATION_KEY).agg(
        count("*").alias("occurrence")
    )


def daily_snapshots(records: DataFrame) -> DataFrame:
    """Return every location's cumulative count at the end of each date that has records."""
    located_records = records.dropna(subset=LOCATION_KEY)
    daily_counts = location_counts(
        located_records.withColumn("snapshot_date", col("msg_time").cast("date")),
        "snapshot_date",
    )
    cumulative_count = F.sum("occurrence").over(
        Window.partitionBy(*LOCATION_KEY).orderBy("snapshot_date")
    )
    return forward_fill(
        materialize(daily_counts),
        LOCATION_KEY,
        "snapshot_date",
        occurrence=cumulative_count,
    )


def backfill_snapshots(
    records: DataFrame, output_path: str, dates: Sequence[date] | None = None
) -> DataFrame:
    """Write daily snapshots partitioned by date, overwriting all partitions or only ``dates``."""
    table = PartitionedTable(
        Location(records.sparkSession, output_path),
        DAILY_SNAPSHOT_SCHEMA,
        "snapshot_date",
    )
    table.replace(daily_snapshots(records), dates)
    return table.read()
