"""Predict the probability that the next close is higher, as a trained alternative to the crossover rule."""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lag, log, struct, when

from millrace.functions.numbers import clamp
from millrace.functions.times import timestamp_literal
from millrace.market.series import BAR_KEY, BarSeries, moving_average
from millrace.operators.linear import LinearModel, fit_logistic
from millrace.session import materialize
from millrace.sources.files import Location

FAST, SLOW = 10, 20
FEATURES = ("rose", "fell", "last_move", "above_fast", "fast_above_slow")

# Clip log ratios to this magnitude so that a stock split doesn't dominate the fit.
MAX_LOG_RATIO = 0.1


def build_examples(bars: DataFrame) -> DataFrame:
    """Build features and a ``went_up`` label for each bar with a full slow average and a next bar."""

    def log_ratio(numerator: Column, denominator: Column) -> Column:
        return clamp(log(numerator) - log(denominator), -MAX_LOG_RATIO, MAX_LOG_RATIO)

    def add_features(series: DataFrame, window: WindowSpec) -> DataFrame:
        close, prev_close, fast, slow = map(
            col, ("close_price", "previous", "fast", "slow")
        )
        features = struct(
            "bar_time",
            (close > prev_close).cast("double").alias("rose"),
            (close < prev_close).cast("double").alias("fell"),
            log_ratio(close, prev_close).alias("last_move"),
            log_ratio(close, fast).alias("above_fast"),
            log_ratio(fast, slow).alias("fast_above_slow"),
        )
        lookback_columns = {
            "previous": lag(close).over(window),
            "fast": moving_average(window, FAST),
            "slow": moving_average(window, SLOW),
        }
        # Each bar supplies the label for the previous bar's features, so no lookahead is needed.
        return (
            series.withColumns(lookback_columns)
            .withColumn("own", when(slow.isNotNull(), features))
            .withColumn("example", lag("own").over(window))
        )

    return (
        BarSeries.of_loads(bars)
        .scan(["close_price"], SLOW, add_features)
        .filter(col("example").isNotNull())
        .select(
            "symbol",
            "example.*",
            col("bar_time").alias("next_time"),
            (col("close_price") > col("previous")).alias("went_up"),
        )
    )


def predict_direction(bars: DataFrame, cutoff: datetime, output_path: str) -> DataFrame:
    """Train on examples whose label was known before ``cutoff`` and score those at or after it.

    Writes the model to ``output_path/model.json`` and its held-out log loss to
    ``output_path/report.json``, along with that of a baseline using only the last move's direction.
    """
    output_dir = Location(bars.sparkSession, output_path)
    examples = materialize(build_examples(bars))
    is_training = col("next_time") < timestamp_literal(cutoff)
    is_held_out = col("bar_time") >= timestamp_literal(cutoff)
    fit_logistic(examples.filter(is_training), FEATURES, "went_up").save(
        output_dir / "model.json"
    )
    scored = examples.withColumn(
        "p_up", LinearModel.load(output_dir / "model.json").probability()
    )
    (output_dir / "report.json").write_json(
        _compute_loss_metrics(scored, is_training, is_held_out)
    )
    return scored.filter(is_held_out).select(*BAR_KEY, "went_up", "p_up")


def _compute_loss_metrics(
    scored: DataFrame, is_training: Column, is_held_out: Column
) -> dict:
    went_up = col("went_up")
    likelihood = when(went_up, col("p_up")).otherwise(1 - col("p_up"))
    stats_by_move = (
        scored.groupBy("rose", "fell")
        .agg(
            count_if(is_training).alias("trained"),
            count_if(is_training & went_up).alias("trained_up"),
            count_if(is_held_out).alias("tested"),
            count_if(is_held_out & went_up).alias("tested_up"),
            F.sum(when(is_held_out, -log(likelihood)).otherwise(0)).alias("loss"),
        )
        .collect()
    )
    test_count = sum(row.tested for row in stats_by_move)
    baseline_loss = 0.0
    for row in stats_by_move:
        smoothed_up_rate = (row.trained_up + 0.5) / (row.trained + 1)
        baseline_loss -= row.tested_up * math.log(smoothed_up_rate)
        baseline_loss -= (row.tested - row.tested_up) * math.log(1 - smoothed_up_rate)
    return {
        "training_examples": sum(row.trained for row in stats_by_move),
        "held_out_examples": test_count,
        "log_loss": (
            sum(row.loss for row in stats_by_move) / test_count if test_count else None
        ),
        "baseline_log_loss": baseline_loss / test_count if test_count else None,
    }
