"""Point-in-time features for each location and date, computed from earlier dates only.

Pollution varies multiplicatively, so all features are on a log scale. Each location has a baseline
level, from which weather moves it and its neighbours for a few days at a time.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    date_add,
    lit,
    log,
    unix_date,
    when,
)

from smogmill.functions import clock
from smogmill.operators import transform
from smogmill.operators.joins import join_null_safe
from smogmill.operators.partitions import repartition_by_keys
from smogmill.schema import DATE, STATE_CITY, STATION
from smogmill.sources.scratch import checkpoint_rows

BASELINE_DAYS = 28
EVENING_START_HOUR = 21

STATION_REGIONS = {"city": STATE_CITY, "state": ("state",)}


def trailing_mean(
    value: Column | str, partition_keys: Sequence[str], days: int = BASELINE_DAYS
) -> Column:
    """Return the mean over the `days` days before each row. Expects one row per key and day."""
    window = Window.partitionBy(*partition_keys).orderBy(unix_date(DATE))
    return avg(value).over(window.rangeBetween(-days, -1))


def previous_day_value(value: Column | str, partition_keys: Sequence[str]) -> Column:
    """Return the value on the previous calendar day. Expects one row per key and day."""
    window = Window.partitionBy(*partition_keys).orderBy(unix_date(DATE))
    return F.max(value).over(window.rangeBetween(-1, -1))


def aggregate_hourly_aqi(hours: DataFrame) -> DataFrame:
    """Return the maximum `aqi` per station, date and hour of day."""
    scored_df = transform.filter_with_aqi(hours).withColumn(
        DATE, clock.measurement_date()
    )
    # Partition by station and date so names compress and daily aggregates need no second shuffle.
    partitioned_df = repartition_by_keys(
        scored_df, *STATION, DATE, n_rows=hours.count()
    )
    return partitioned_df.groupBy(*STATION, DATE, clock.measurement_hour()).agg(
        F.max("aqi").alias("aqi")
    )


def daily_level_aggregates() -> list[Column]:
    """Return aggregate expressions for the full-day and evening means of hourly log `aqi`."""
    evening_log_aqi = when(col("measurement_hour") >= EVENING_START_HOUR, log("aqi"))
    return [avg(log("aqi")).alias("level"), avg(evening_log_aqi).alias("evening_level")]


def with_forecast_features(
    daily_df: DataFrame,
    location_keys: Sequence[str],
    regions: Mapping[str, Sequence[str]],
    train_cutoff: date,
) -> DataFrame:
    """Add forecast features to each location's `daily_level_aggregates`.

    `regions` must be ordered from smallest to largest. `usual` is the location's trailing mean
    level. A new location falls back to the previous day's level of the smallest region that has
    one, then to the mean of all dates before `train_cutoff`. The columns listed by
    `anomaly_features` hold the previous day's deviations from baseline.
    """
    daily_df = checkpoint_rows(
        daily_df.withColumn("usual", trailing_mean("level", location_keys)).withColumns(
            {
                "anomaly": col("level") - col("usual"),
                "evening_anomaly": col("evening_level")
                - trailing_mean("evening_level", location_keys),
            }
        )
    )
    features_df = daily_df.withColumns(
        {
            "own_day": previous_day_value("anomaly", location_keys),
            "own_evening": previous_day_value("evening_anomaly", location_keys),
        }
    )
    for name, region_keys in regions.items():
        regional_lags = daily_df.groupBy(
            *region_keys, date_add(DATE, 1).alias(DATE)
        ).agg(
            avg("level").alias(f"{name}_level"),
            avg("anomaly").alias(f"{name}_day"),
            avg("evening_anomaly").alias(f"{name}_evening"),
        )
        features_df = join_null_safe(
            features_df, regional_lags, [*region_keys, DATE], "left"
        )

    global_mean = (
        daily_df.where(col(DATE) < train_cutoff).agg(avg("level")).first()[0] or 0.0
    )
    baseline = coalesce(
        "usual", *(f"{name}_level" for name in regions), lit(global_mean)
    )
    return checkpoint_rows(features_df.withColumn("usual", baseline))


def anomaly_features(regions: Mapping[str, Sequence[str]]) -> dict[str, Column]:
    """Return the previous day's full-day and evening anomalies for the location and each region."""
    names = (
        f"{scope}_{period}"
        for scope in ("own", *regions)
        for period in ("day", "evening")
    )
    return {name: col(name) for name in names}
