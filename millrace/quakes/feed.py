"""Parse GeoJSON feed responses into features and deduplicated events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    expr,
    lit,
    posexplode,
    struct,
    try_element_at,
    when,
)

from millrace.functions.strict_json import allow_duplicate_keys, as_string, parse_typed
from millrace.operators.records import OK, add_columns_with_pushdown_barrier

# Maps each output column to its GeoJSON property name and the type it is parsed as.
PROPERTIES = {
    "title": ("title", "variant"),
    "place": ("place", "variant"),
    "event_type": ("type", "variant"),
    "mag": ("mag", "double"),
    "mag_type": ("magType", "variant"),
    "time_ms": ("time", "bigint"),
    "updated_ms": ("updated", "bigint"),
    "alert": ("alert", "variant"),
    "cdi": ("cdi", "double"),
    "tsunami": ("tsunami", "bigint"),
}
COORDINATES = ("longitude", "latitude", "depth_km")
COORDINATES_LATITUDE_FIRST = ("latitude", "longitude", "depth_km")

# Sort key for features with the same id: the highest is the latest revision. Nulls sort first.
REVISION_ORDER = ("updated_ms", "poll_id", "feature_no")


def parse_responses(
    polls: DataFrame,
    columns: Sequence[str] = ("time_ms",),
    latitude_first: bool = False,
) -> DataFrame:
    """Add each response's ``features`` and a ``verdict`` of ``failed``, ``unreadable`` or ok.

    Only the fields in ``columns`` are parsed: any of ``event_id``, properties and coordinates.
    Missing or mistyped fields are null. GeoJSON puts longitude first; set ``latitude_first``
    for compatibility with feeds and stored results that use the opposite order.
    """
    allow_duplicate_keys(polls.sparkSession)
    coordinates = COORDINATES_LATITUDE_FIRST if latitude_first else COORDINATES
    properties_schema = ", ".join(
        "`{}`: {}".format(*PROPERTIES[n]) for n in columns if n in PROPERTIES
    )
    schema_parts = {
        "id: variant": "event_id" in columns,
        f"properties: struct<{properties_schema}>": properties_schema,
        "geometry: struct<coordinates: array<double>>": set(columns) & set(coordinates),
    }
    body_schema = f"features: array<struct<{', '.join(part for part in schema_parts if schema_parts[part])}>>"

    def build_field_expr(name: str) -> str:
        if name == "event_id":
            return as_string("feature.id")
        if name in coordinates:
            return f"get(feature.geometry.coordinates, {coordinates.index(name)})"
        property_name, data_type = PROPERTIES[name]
        value = f"feature.properties.`{property_name}`"
        return as_string(value) if data_type == "variant" else value

    field_exprs = ", ".join(f"{build_field_expr(name)} AS {name}" for name in columns)
    parsed = parse_typed("body", body_schema)
    features = expr(f"transform({parsed}.features, feature -> struct({field_exprs}))")
    succeeded = col("http_status").eqNullSafe(200)
    parse_status = (
        when(~succeeded, "failed")
        .when(col("features").isNull(), "unreadable")
        .otherwise(OK)
    )
    return add_columns_with_pushdown_barrier(
        polls, features=when(succeeded, features)
    ).withColumn("verdict", parse_status)


def flatten(responses: DataFrame, keep: Sequence[str] = ("poll_id",)) -> DataFrame:
    """Explode responses into one row per feature, with its fields and its index as ``feature_no``."""
    exploded = responses.select(
        *keep, posexplode("features").alias("feature_no", "feature")
    )
    return exploded.select(*keep, "feature_no", "feature.*")


def get_last_features(
    responses: DataFrame, keep: Sequence[str] = ("poll_id",)
) -> DataFrame:
    """Return the fields of the last feature in each non-empty response."""
    last_feature = try_element_at("features", lit(-1)).alias("feature")
    last_features = responses.filter(array_size("features") > 0).select(
        *keep, last_feature
    )
    return last_features.select(*keep, "feature.*")


def get_latest_events(
    features: DataFrame, columns: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Deduplicate features by event id, taking all of ``columns`` from the latest revision."""
    latest_revision = F.max(struct(*dict.fromkeys([*REVISION_ORDER, *columns]))).alias(
        "_newest"
    )
    aggregated = features.groupBy("event_id").agg(latest_revision, *aggregates)
    return (
        aggregated.filter(col("event_id").isNotNull())
        .select("*", "_newest.*")
        .drop("_newest")
    )


def events(polls: DataFrame, *columns: str) -> DataFrame:
    """Return deduplicated events from recorded polls, parsing and shuffling only needed columns."""
    features = flatten(parse_responses(polls, ["event_id", "updated_ms", *columns]))
    return get_latest_events(features, columns).select("event_id", *columns)
