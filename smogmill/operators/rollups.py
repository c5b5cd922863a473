"""City rollups. Missing values are filled with zero upstream, which lowers the means.

A mean of means can fall exactly on a rounding tie, so floating point is not precise enough. Means
are computed in integer millionths, which is exact and several times faster than decimal division.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, when

from smogmill.functions import clock, keys, scoring
from smogmill.operators import star
from smogmill.operators.joins import broadcast_if_small
from smogmill.operators.partitions import repartition_by_date
from smogmill.schema import CITY, COORDINATES, DATE, MEAN_TYPE, TIME, VALUES
from smogmill.sources.scratch import checkpoint_rows

CITY_HOUR_KEY = ("measurement_time", *CITY)
CITY_DAY_KEY = (DATE, *CITY)

# Facts are pre-aggregated if their location key maps to more cities than this.
_MAX_CITY_FANOUT = 4
_SUM_COLUMNS = ("n_rows", *VALUES)
_MILLION = 1_000_000


def compute_city_weights(locations: DataFrame) -> DataFrame:
    """Count the station names per location key and city, giving a fact's weight in that city."""
    return locations.groupBy("location_pk", *CITY).agg(count("*").alias("weight"))


def compute_city_hour_means(
    facts: DataFrame, locations: DataFrame, *, by_date: bool = False
) -> DataFrame:
    """Average the facts joined to `locations` per city and snapshot, to six decimal places.

    Station names are counted per key first, so a fact joins to one row per city, not one per name.
    With `by_date`, the result is partitioned by date for writing. That shuffle runs on the integer
    sums, which compress far better than means.
    """
    weights = checkpoint_rows(compute_city_weights(locations))
    city_totals = (
        _preaggregate_high_fanout_keys(facts, weights)
        .join(broadcast_if_small(weights), col("location_fk") == col("location_pk"))
        .groupBy(col(TIME).alias("measurement_time"), *CITY)
        .agg(*(F.sum(col(name) * col("weight")).alias(name) for name in _SUM_COLUMNS))
    )
    if by_date:
        city_totals = repartition_by_date(city_totals, "measurement_time")

    def mean(name: str) -> Column:
        # Scale the quotient and remainder separately so that large totals do not overflow.
        fraction = _rounded_quotient(f"{name} % n_rows * {_MILLION}", "n_rows")
        millionths = expr(f"{name} div n_rows * {_MILLION}") + fraction
        return (millionths * (Decimal(1) / _MILLION)).cast(MEAN_TYPE).alias(name)

    return city_totals.select(*CITY_HOUR_KEY, *map(mean, VALUES))


def aggregate_city_hours(
    facts: DataFrame,
    locations: DataFrame,
    *,
    whole_values: bool = True,
    by_date: bool = False,
) -> DataFrame:
    """Build the hourly city table by scoring `compute_city_hour_means`, not averaging station AQIs.

    The AQI is the largest mean, including its fractional part. Data sufficiency and the prominent
    pollutant are determined from the means rounded to integers, unless `whole_values` is False.
    """
    scoring_inputs = {
        f"_judged_{name}": F.round(name).cast("bigint") if whole_values else col(name)
        for name in VALUES
    }
    aqi = when(
        scoring.has_sufficient_data(list(scoring_inputs)), scoring.largest_value()
    ).otherwise(0)
    return (
        compute_city_hour_means(facts, locations, by_date=by_date)
        .withColumns(scoring_inputs)
        .select(
            *CITY_HOUR_KEY,
            *VALUES,
            scoring.prominent_pollutant(list(scoring_inputs)).alias(
                "prominent_pollutant"
            ),
            aqi.cast(MEAN_TYPE).alias("aqi"),
        )
    )


def aggregate_city_days(hourly: DataFrame) -> DataFrame:
    """Build the daily city table by scoring the rounded, unweighted mean of the hourly means."""

    def mean(name: str) -> Column:
        millionths = f"sum(cast({name} * {_MILLION} AS bigint))"
        return _rounded_quotient(millionths, f"count(*) * {_MILLION}").alias(name)

    by_day = hourly.groupBy(clock.measurement_date("measurement_time"), *CITY)
    return by_day.agg(*map(mean, VALUES)).withColumns(scoring.scores())


def city_hours_of(
    hours: DataFrame, key_columns: Sequence[str] = COORDINATES
) -> DataFrame:
    """Build the hourly city table from station hours; see `keys.location_key` for the key."""
    return aggregate_city_hours(*_build_facts_and_locations(hours, key_columns))


def city_days_of(
    hours: DataFrame, key_columns: Sequence[str] = COORDINATES
) -> DataFrame:
    """Build the daily city table from station hours; see `keys.location_key` for the key."""
    return aggregate_city_days(
        compute_city_hour_means(*_build_facts_and_locations(hours, key_columns))
    )


def _build_facts_and_locations(
    hours: DataFrame, key_columns: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    facts = hours.withColumn("location_fk", keys.location_key(key_columns))
    return facts, star.location_dim(hours, key_columns)


def _preaggregate_high_fanout_keys(facts: DataFrame, weights: DataFrame) -> DataFrame:
    """Add `n_rows`, and sum the facts of keys shared by many cities to one row per snapshot.

    Unknown coordinates are one such key; the join would duplicate each of their facts per city.
    All other facts pass through without a shuffle.
    """
    rows = facts.select(TIME, "location_fk", lit(1).alias("n_rows"), *VALUES)
    cities_per_key = weights.groupBy(col("location_pk").alias("location_fk")).count()
    high_fanout_keys = cities_per_key.where(col("count") > _MAX_CITY_FANOUT)
    if high_fanout_keys.isEmpty():
        return rows
    high_fanout_keys = broadcast_if_small(high_fanout_keys)
    per_snapshot = rows.join(high_fanout_keys, "location_fk", "semi").groupBy(
        TIME, "location_fk"
    )
    aggregated = per_snapshot.agg(*(F.sum(name).alias(name) for name in _SUM_COLUMNS))
    return rows.join(high_fanout_keys, "location_fk", "anti").unionByName(aggregated)


def _rounded_quotient(dividend: str, divisor: str) -> Column:
    """Divide an integer SQL expression by a positive one, rounding half away from zero."""
    # `div` truncates towards zero, and trunc(2x) - trunc(x) rounds x half away from zero.
    return expr(f"2 * ({dividend}) div ({divisor}) - ({dividend}) div ({divisor})")
