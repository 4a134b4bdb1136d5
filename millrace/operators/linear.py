"""Linear models: fitted by MLlib, stored as a small JSON file, applied as a column expression."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.ml import Predictor
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, count_if, exp, lit

from millrace.functions.numbers import clamp
from millrace.sources.files import Location

# Keeps probabilities strictly between 0 and 1.
MAX_LOG_ODDS = 15.0


@dataclass(frozen=True)
class LinearModel:
    """An intercept and a weight per feature column."""

    intercept: float
    weights: dict[str, float]

    @classmethod
    def load(cls, path: Location) -> LinearModel:
        """Load a model from a JSON file."""
        return cls(**path.read_json())

    def save(self, path: Location) -> None:
        """Save the model as JSON. The file must not already exist."""
        path.write_json(asdict(self))

    def value(self) -> Column:
        """Return the linear predictor: the intercept plus the weighted sum of the features."""
        terms = (col(name) * weight for name, weight in self.weights.items())
        return sum(terms, lit(self.intercept))

    def probability(self) -> Column:
        """Return the sigmoid of the clamped linear predictor."""
        return 1 / (1 + exp(-clamp(self.value(), -MAX_LOG_ODDS, MAX_LOG_ODDS)))


def fit_least_squares(
    train_df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> LinearModel:
    """Fit a least-squares model with an intercept in one pass. Requires at least one row."""
    return _fit(LinearRegression(solver="normal"), train_df, feature_cols, label_col)


def fit_logistic(
    train_df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    reg_param: float = 1e-3,
) -> LinearModel:
    """Fit a ridge logistic regression, or use the smoothed base rate if either class is absent."""
    num_positives, num_rows = train_df.agg(count_if(label_col), count("*")).first()
    if num_positives in (0, num_rows):
        return LinearModel(
            math.log((num_positives + 1) / (num_rows - num_positives + 1)), {}
        )
    return _fit(
        LogisticRegression(regParam=reg_param, tol=1e-4),
        train_df,
        feature_cols,
        label_col,
    )


def _fit(
    estimator: Predictor,
    train_df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
) -> LinearModel:
    assembled_df = train_df.select(
        array_to_vector(array(*feature_cols)).alias("features"),
        col(label_col).cast("double").alias("label"),
    )
    model = estimator.fit(assembled_df)
    weights = model.coefficients.toArray().tolist()
    return LinearModel(model.intercept, dict(zip(feature_cols, weights)))
