"""Estimates from fixed-size mergeable sketches, for groups too large to sort or deduplicate."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_percentile,
    col,
    count,
    lit,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
)

from smogmill.functions import clock, keys, numbers, shapes
from smogmill.operators import episodes, transform
from smogmill.operators.joins import join_null_safe
from smogmill.schema import DATE, POLLUTANTS, STATE_CITY, STATION

PERCENTILES = (50, 90, 98)
# A percentile's rank error is at most the group size divided by this value.
PERCENTILE_ACCURACY = 1000
# A theta sketch is exact up to 2 ** 14 stations, and has a standard error of 0.8% above that.
SKETCH_SIZE_LOG2 = 14
FREQUENT_PERCENT = 1


def compute_city_percentiles(
    station_hours: DataFrame, accuracy: int = PERCENTILE_ACCURACY
) -> DataFrame:
    """Compute the approximate median and upper percentiles of station AQI per city and month."""
    fractions = [percent / 100 for percent in PERCENTILES]
    estimates = (
        transform.filter_with_aqi(station_hours)
        .groupBy(clock.month_start(), *STATE_CITY)
        .agg(
            count("*").alias("n_rows"),
            approx_percentile("aqi", fractions, accuracy).alias("estimates"),
        )
    )
    percentile_cols = {
        f"p{percent}": col("estimates")[i] for i, percent in enumerate(PERCENTILES)
    }
    return estimates.withColumns(percentile_cols).drop("estimates")


def estimate_reporting_stations(
    readings: DataFrame, size_log2: int = SKETCH_SIZE_LOG2
) -> DataFrame:
    """Estimate distinct stations with numeric readings per pollutant: daily, monthly and overall.

    Sketches are built once at daily grain and unioned for longer periods. A theta sketch
    depends only on the set of stations, so duplicates and row order do not affect it.
    """
    is_known_pollutant = col("pollutant_id").isin(
        *(pollutant.feed_id for pollutant in POLLUTANTS)
    )
    station_hash = keys.row_hash(STATION)
    daily_sketches = (
        readings.where(is_known_pollutant & numbers.is_numeric(col("pollutant_avg")))
        .withColumn("state", transform.normalize_state())
        .groupBy("pollutant_id", clock.measurement_date())
        .agg(
            count("*").alias("n_rows"),
            theta_sketch_agg(station_hash, size_log2).alias("sketch"),
        )
    )
    period_starts = {
        "day": col(DATE),
        "month": clock.month_start(DATE),
        "all": lit(None).cast("date"),
    }
    periods = shapes.stack(
        {"period_kind": lit(kind), "period_start": start}
        for kind, start in period_starts.items()
    )
    return (
        daily_sketches.select("*", periods)
        .groupBy("pollutant_id", "period_kind", "period_start")
        .agg(
            F.sum("n_rows").alias("n_readings"),
            theta_sketch_estimate(theta_union_agg("sketch", size_log2)).alias(
                "n_stations"
            ),
        )
    )


def find_frequent_exceedance_cities(
    station_hours: DataFrame, min_percent: float = FREQUENT_PERCENT
) -> DataFrame:
    """Find cities that account for at least `min_percent` of their state's red-band readings.

    Per-city counts are already mergeable, so the result is exact.
    """
    by_city = episodes.filter_red_band_readings(station_hours).groupBy(*STATE_CITY)
    city_counts = by_city.agg(count("*").alias("n_exceedances"))
    state_totals = city_counts.groupBy("state").agg(
        F.sum("n_exceedances").alias("state_total")
    )
    counts_with_totals = join_null_safe(city_counts, state_totals, ["state"])
    return counts_with_totals.where(
        col("n_exceedances") * 100 >= col("state_total") * min_percent
    )
