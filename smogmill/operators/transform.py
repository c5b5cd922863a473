"""Transform readings to station hours: one row of seven integer values per station and snapshot."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, replace, when, xxhash64

from smogmill.functions import clock, numbers, scoring
from smogmill.operators.partitions import repartition_by_keys
from smogmill.schema import LOCATION, POLLUTANTS, TIME, VALUES

# The hash comes first so that sorting by this key rarely needs string comparisons.
STATION_SNAPSHOT_KEY = ("_hash", TIME, *LOCATION)


def repartition_by_station_snapshot(readings: DataFrame) -> DataFrame:
    """Split readings into partitions of bounded size for grouping by `STATION_SNAPSHOT_KEY`.

    Rows are co-located by location and date, so names compress well in this and later shuffles.
    """
    location_day_hash = xxhash64(clock.measurement_date(), *LOCATION)
    return repartition_by_keys(readings.withColumn("_hash", location_day_hash), "_hash")


def pivot(readings: DataFrame) -> DataFrame:
    """Pivot to one row per snapshot and location, with each pollutant's raw string and `n_records`.

    Duplicates resolve to the *lexicographic* maximum: '9' over '100', and 'NA' over any number.
    Readings of unknown pollutants contribute no value, but still produce a row.
    """
    n_records = count("*").alias("n_records")
    groups = repartition_by_station_snapshot(readings).groupBy(*STATION_SNAPSHOT_KEY)
    return groups.agg(*pollutant_text_aggregates(), n_records).drop("_hash")


def pollutant_text_aggregates() -> list[Column]:
    """Return the aggregate expressions that `pivot` uses to select each pollutant's raw string."""
    pollutant_id = col("pollutant_id")
    average = col("pollutant_avg")
    return [
        F.max(when(pollutant_id == p.feed_id, average)).alias(p.column)
        for p in POLLUTANTS
    ]


def combine_pivots(pivots: DataFrame) -> DataFrame:
    """Merge per-batch pivots, giving the same result as pivoting all their readings at once."""
    groups = repartition_by_station_snapshot(pivots).groupBy(*STATION_SNAPSHOT_KEY)
    raw_values = (F.max(name).alias(name) for name in VALUES)
    return groups.agg(*raw_values, F.sum("n_records").alias("n_records")).drop("_hash")


def normalize_state() -> Column:
    """Replace underscores in the feed's state names with spaces."""
    return replace("state", lit("_"), lit(" ")).alias("state")


def station_hours(pivoted: DataFrame) -> DataFrame:
    """Drop pivoted rows with invalid values, fill missing values with 0 and round the rest.

    States are normalized after the pivot, so a station delivered with both spellings has two rows.
    """
    values = {name: numbers.reading_value(col(name)) for name in VALUES}
    return pivoted.where(has_valid_values()).withColumns(
        {"state": normalize_state(), **values}
    )


def unreadable_station_hours(pivoted: DataFrame) -> DataFrame:
    """Return the pivoted rows that `station_hours` rejects, unmodified."""
    return pivoted.where(~has_valid_values())


def numeric_readings(readings: DataFrame) -> DataFrame:
    """Parse each reading's min, max and average as integers, nulling and counting invalid ones."""
    source_cols = {
        f"{stat}_value": f"pollutant_{stat}" for stat in ("min", "max", "avg")
    }
    values = (
        numbers.reading_value(col(source)).alias(name)
        for name, source in source_cols.items()
    )
    parsed = readings.select("id", TIME, "station", "pollutant_id", *values)
    return parsed.withColumn(
        "n_unreadable", sum(isnull(name).cast("int") for name in source_cols)
    )


def scored_readings(hours: DataFrame) -> DataFrame:
    """Return station hours as a denormalized table with calendar parts, scores and colour."""
    return hours.select(
        TIME,
        *clock.calendar_parts(TIME, first_hour=0),
        *LOCATION,
        *VALUES,
        scoring.prominent_pollutant().alias("prominent_pollutant"),
        scoring.sufficiency().alias("sufficiency"),
        scoring.aqi().alias("aqi"),
    ).withColumn("color", scoring.color(col("aqi")))


def filter_with_aqi(hours: DataFrame) -> DataFrame:
    """Keep the station hours with enough data for an AQI, and add it as `aqi`."""
    return hours.where(scoring.has_sufficient_data()).withColumn(
        "aqi", scoring.largest_value()
    )


def has_valid_values() -> Column:
    """Return whether each of a pivoted row's seven raw values is either missing or numeric."""
    raw_values = map(col, VALUES)
    return reduce(
        and_,
        (numbers.is_missing(value) | numbers.is_numeric(value) for value in raw_values),
    )
