"""Model-based queries. Backtested models print their error on the test dates."""

import sys

from pyspark.sql import DataFrame, SparkSession

from smogmill.models import bias, faults, forecasts, imputation, profiles
from smogmill.models.backtest import Backtest
from smogmill.sources import inputs


def _report_backtest(backtest: Backtest) -> DataFrame:
    """Print the backtest metrics to stderr and return the predictions.

    The metrics are part of the result, so they are printed regardless of log level.
    """
    print(backtest, file=sys.stderr)
    return backtest.predictions


def forecast_station_aqi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return day-ahead forecasts of each station's hourly AQI alongside the actuals."""
    return _report_backtest(
        forecasts.station_index(inputs.STATION_HOURS.read(spark, data_dir))
    )


def forecast_city_day_aqi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return day-ahead forecasts of each city's daily AQI alongside the actuals."""
    return _report_backtest(
        forecasts.city_index(inputs.STATION_HOURS.read(spark, data_dir))
    )


def predict_bad_air_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each station's probability of reaching the red AQI bands, given the previous days."""
    return _report_backtest(
        forecasts.bad_air_day(inputs.STATION_HOURS.read(spark, data_dir))
    )


def warn_bad_air_tomorrow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each active station's probability of a red-band AQI the day after the data ends."""
    return forecasts.predict_bad_air_tomorrow(
        inputs.STATION_HOURS.read(spark, data_dir)
    )


def estimate_missing_pm25(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing PM2.5 values, plus held-out values to measure the imputation error."""
    return _report_backtest(
        imputation.estimate_pm25(inputs.STATION_HOURS.read(spark, data_dir))
    )


def station_bias_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each station's PM2.5 bias relative to its city."""
    return bias.estimate_bias_factors(inputs.STATION_HOURS.read(spark, data_dir))


def cluster_station_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stations into four site types by the shape of their daily AQI profile."""
    return profiles.cluster_stations(inputs.STATION_HOURS.read(spark, data_dir))


def detect_sensor_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hourly sensor anomalies relative to both the station's history and its neighbours."""
    return faults.detect_faults(inputs.STATION_HOURS.read(spark, data_dir))
