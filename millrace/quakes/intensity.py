"""Estimate felt intensity from magnitude and depth using linear regression."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, count_if, sqrt

from millrace.functions.numbers import finite_or_null
from millrace.functions.times import epoch_millis
from millrace.operators.linear import LinearModel, fit_least_squares
from millrace.quakes.feed import events
from millrace.session import materialize_measured
from millrace.sources.files import Location

FEATURES = ("mag", "depth_km")


def estimate_intensity(
    polls: DataFrame, cutoff: datetime, output_path: str
) -> DataFrame:
    """Train on labelled events before ``cutoff`` and predict ``cdi`` for all other events.

    Writes the model to ``output_path/model.json`` and its RMSE on the held-out labelled events to
    ``output_path/report.json``. Returns an empty DataFrame if there is no training data.
    """
    output_dir = Location(polls.sparkSession, output_path)
    is_training = finite_or_null(col("cdi")).isNotNull() & (
        col("time_ms") < epoch_millis(cutoff)
    )
    valid_events, metrics = materialize_measured(
        events(polls, "time_ms", "cdi", *FEATURES)
        .withColumns({name: finite_or_null(col(name)) for name in FEATURES})
        .dropna(subset=["time_ms", *FEATURES]),
        training_events=count_if(is_training),
    )
    if not metrics["training_events"]:
        return valid_events.select(
            "event_id", "cdi", col("cdi").alias("predicted_cdi")
        ).limit(0)

    fit_least_squares(valid_events.filter(is_training), FEATURES, "cdi").save(
        output_dir / "model.json"
    )
    prediction = (
        LinearModel.load(output_dir / "model.json").value().alias("predicted_cdi")
    )
    predictions = valid_events.filter(~is_training).select(
        "event_id", "cdi", prediction
    )
    holdout_metrics = predictions.agg(
        count("cdi").alias("held_out_events"),
        sqrt(avg((col("predicted_cdi") - col("cdi")) ** 2)).alias("rmse"),
    ).first()
    (output_dir / "report.json").write_json({**metrics, **holdout_metrics.asDict()})
    return predictions
