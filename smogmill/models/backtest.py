"""Backtesting utilities: time-based train/test split, model fitting and evaluation."""

import logging
import math
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, coalesce, col, count, count_if, exp, lit

from smogmill.sources.scratch import checkpoint_rows
from smogmill.sources.warehouse import collect_distinct_dates

log = logging.getLogger(__name__)

TEST_SPLIT_DIVISOR = 5
# A small ridge penalty keeps the solution unique when features are collinear.
RIDGE_PENALTY = 1e-3

Features = Mapping[str, Column]
"""Feature columns by name, scaled so that 0 is the neutral value. Nulls are imputed as 0."""


@dataclass(frozen=True)
class Backtest:
    """A model's predictions and error, plus the error of a naive baseline on the same rows."""

    model: str
    predictions: DataFrame
    metric: str
    n_tested: int
    error: float | None
    baseline_error: float | None

    def __str__(self) -> str:
        if not self.n_tested:
            return f"{self.model}: no rows to test on"
        errors = f"{self.error:.4g} against {self.baseline_error:.4g} for the baseline"
        return f"{self.model}: {self.metric} {errors}, on {self.n_tested} test rows"


def first_test_date(hours: DataFrame) -> date:
    """Return the start of the test split: the latest fifth of the distinct dates, rounded up."""
    dates = sorted(collect_distinct_dates(hours))
    return dates[-math.ceil(len(dates) / TEST_SPLIT_DIVISOR)] if dates else date.max


def fit_linear(train_df: DataFrame, features: Features, label: Column) -> Column:
    """Fit least squares in one pass and return the prediction column (0 without training data)."""
    examples = _build_training_examples(train_df, features, label)
    if examples.isEmpty():
        return lit(0.0)
    return _weighted_sum(
        LinearRegression(solver="normal", regParam=RIDGE_PENALTY).fit(examples),
        features,
    )


def fit_logistic(train_df: DataFrame, features: Features, label: Column) -> Column:
    """Fit a logistic regression and return the predicted probability of `label`.

    Falls back to Laplace's rule of succession if either class is missing from the training data.
    """
    examples = _build_training_examples(train_df, features, label)
    n_examples, n_positive = examples.agg(
        count("*"), count_if(col("label") == 1)
    ).first()
    if n_positive in (0, n_examples):
        return lit((n_positive + 1) / (n_examples + 2))
    model = LogisticRegression(regParam=RIDGE_PENALTY).fit(examples)
    return 1 / (1 + exp(-_weighted_sum(model, features)))


def evaluate(
    model_name: str,
    predictions: DataFrame,
    metric: str,
    loss: Column,
    baseline_loss: Column,
) -> Backtest:
    """Checkpoint the predictions and average both losses over rows with a non-null baseline loss."""
    predictions = checkpoint_rows(predictions)
    test_df = predictions.where(baseline_loss.isNotNull())
    n_tested, error, baseline_error = test_df.agg(
        count("*"), avg(loss), avg(baseline_loss)
    ).first()
    return Backtest(model_name, predictions, metric, n_tested, error, baseline_error)


def evaluate_index_forecast(model_name: str, predictions: DataFrame) -> Backtest:
    """Evaluate `predicted_aqi` and `baseline_aqi` against `actual_aqi` by mean absolute error."""
    actual = col("actual_aqi")
    errors = (F.abs(col(name) - actual) for name in ("predicted_aqi", "baseline_aqi"))
    return evaluate(model_name, predictions, "mean absolute error", *errors)


def _fill_null_with_zero(feature: Column) -> Column:
    return coalesce(feature.cast("double"), lit(0.0))


def _build_training_examples(
    train_df: DataFrame, features: Features, label: Column
) -> DataFrame:
    vector = array_to_vector(array(*map(_fill_null_with_zero, features.values())))
    labelled_df = train_df.where(label.isNotNull())
    return checkpoint_rows(
        labelled_df.select(
            vector.alias("features"), label.cast("double").alias("label")
        )
    )


def _weighted_sum(model, features: Features) -> Column:
    """Convert a fitted linear model to a column expression so that scoring stays in codegen."""
    weights = dict(zip(features, map(float, model.coefficients)))
    log.debug("intercept %s, weights %s", model.intercept, weights)
    terms = (
        weights[name] * _fill_null_with_zero(feature)
        for name, feature in features.items()
    )
    return sum(terms, lit(model.intercept))
