"""Impute missing PM2.5 values from a station's other pollutants."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, cos, count, exp, hour, log, sin, when

from smogmill.functions import clock
from smogmill.models import backtest
from smogmill.models.backtest import Backtest
from smogmill.operators.joins import broadcast_if_small, join_null_safe
from smogmill.schema import STATION, TIME, VALUES
from smogmill.sources.scratch import checkpoint_rows

# Shrinkage strength: a station's own ratio gets half weight at this many readings.
SHRINKAGE_PRIOR_READINGS = 3


def estimate_pm25(hours: DataFrame) -> Backtest:
    """Estimate PM2.5 where only PM10 was reported ('missing'), and on the test dates ('test').

    The model predicts the PM2.5/PM10 ratio from the station's typical ratio, the time of day and
    each other pollutant's deviation from its station mean. PM2.5 values from test dates are
    excluded from training. The baseline uses PM10 as the PM2.5 estimate.
    """
    is_test_date = clock.measurement_date() >= backtest.first_test_date(hours)
    pm25, pm10 = col("pm25_avg"), col("pm10_avg")
    predictor_cols = [name for name in VALUES if name != "pm25_avg"]
    is_training = (pm25 > 0) & ~is_test_date
    log_ratio = log(pm25) - log(pm10)

    valid_df = hours.where(pm10 > 0)
    station_means = (
        valid_df.where(is_training)
        .groupBy(*STATION)
        .agg(
            (F.sum(log_ratio) / (count("*") + SHRINKAGE_PRIOR_READINGS)).alias(
                "usual_ratio"
            ),
            *(avg(log(name)).alias(f"usual_{name}") for name in predictor_cols),
        )
    )
    features_df = join_null_safe(
        valid_df, broadcast_if_small(checkpoint_rows(station_means)), STATION, "left"
    )

    hour_angle = hour(TIME) * (2 * math.pi / 24)
    features = {
        "usual_ratio": col("usual_ratio"),
        "morning": sin(hour_angle),
        "night": cos(hour_angle),
        **{name: log(name) - col(f"usual_{name}") for name in predictor_cols},
    }
    estimate = pm10 * exp(
        backtest.fit_linear(features_df.where(is_training), features, log_ratio)
    )

    row_kind = when(pm25 == 0, "missing").when((pm25 > 0) & is_test_date, "test")
    predictions = features_df.where(row_kind.isNotNull()).select(
        TIME,
        *STATION,
        pm10,
        pm25,
        row_kind.alias("row_kind"),
        estimate.alias("estimated_pm25"),
    )
    errors = (
        when(pm25 > 0, F.abs(prediction - pm25))
        for prediction in (col("estimated_pm25"), pm10)
    )
    return backtest.evaluate(
        "missing PM2.5", predictions, "mean absolute error", *errors
    )
