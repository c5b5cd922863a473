"""Queries for a single station's readings, and point lookups driven by request tables.

Names must match exactly, and nulls never match.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number

from smogmill.functions import clock
from smogmill.operators import star, transform
from smogmill.operators.joins import broadcast_if_small, join_as_of
from smogmill.operators.ordering import ascending, number_rows
from smogmill.schema import DATE, LOCATION, SCORES, STATE_CITY, STATION, TIME, VALUES

ROWS_PER_CITY_LOOKUP = 100

_STATION_SNAPSHOT_KEY = ["city", "station", TIME]


def filter_by_station(
    df: DataFrame, country: str, state: str, station: str
) -> DataFrame:
    """Return the rows for one station, regardless of city."""
    return df.where(
        (col("country") == country)
        & (col("state") == state)
        & (col("station") == station)
    )


def to_long_readings(readings: DataFrame) -> DataFrame:
    """Add the hour of day and `time_rank`, a dense rank by snapshot time and file id."""
    ranks = number_rows(
        readings.select(TIME, "id").distinct(), ascending(TIME, "id"), "time_rank"
    )
    ranked = readings.join(ranks, [TIME, "id"])
    return ranked.select("time_rank", clock.measurement_hour(), *readings.columns)


def to_wide_readings(readings: DataFrame) -> DataFrame:
    """Pivot readings without cleaning them, and add the hour of day."""
    return transform.pivot(readings).select(
        clock.measurement_hour(), TIME, *LOCATION, *VALUES
    )


def lookup_facts(requests: DataFrame, hours: DataFrame) -> DataFrame:
    """Return foreign keys, values and scores for each request's city, station and snapshot time."""
    facts = star.with_fact_columns(hours)
    matches = _select_requested_snapshots(requests).join(facts, _STATION_SNAPSHOT_KEY)
    return matches.select("request_id", "date_fk", "location_fk", *VALUES, *SCORES)


def lookup_foreign_keys(requests: DataFrame, hours: DataFrame) -> DataFrame:
    """Return the distinct foreign keys in each request's `lookup_facts` result."""
    facts = star.with_fact_columns(hours).select(
        *_STATION_SNAPSHOT_KEY, "date_fk", "location_fk"
    )
    requested = _select_requested_snapshots(requests)
    # Deduplicate facts before joining to the requests, so duplicates on both sides do not multiply.
    fact_keys = facts.join(
        requested.select(*_STATION_SNAPSHOT_KEY).distinct(),
        _STATION_SNAPSHOT_KEY,
        "semi",
    )
    matches = requested.join(fact_keys.distinct(), _STATION_SNAPSHOT_KEY)
    return matches.select("request_id", "date_fk", "location_fk")


def join_dimensions(
    fact_keys: DataFrame, dates: DataFrame, locations: DataFrame
) -> DataFrame:
    """Replace `date_fk` and `location_fk` with the dimension rows they reference."""
    other_cols = fact_keys.drop("date_fk", "location_fk").columns
    return (
        fact_keys.join(dates, col("date_fk") == col("date_pk"))
        .join(locations, col("location_fk") == col("location_pk"))
        .select(*other_cols, *dates.columns, "location_pk", *LOCATION)
    )


def get_facts_for_cities(
    hours: DataFrame, requests: DataFrame, periods: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the facts and locations needed to roll up the requested cities for `periods`.

    `periods` holds times or dates. Locations are built from all hours, because every station name
    at a site adds to the weight of its readings, regardless of when the name appears.
    """
    cities = requests.select("city").distinct()
    locations = star.location_dim(hours).join(cities, "city", "semi")
    facts = star.aqi_fact(hours).join(
        broadcast_if_small(periods.distinct()), periods.columns, "semi"
    )
    return facts, locations


def lookup_city_hours(
    requests: DataFrame, city_hours: DataFrame, limit: int = ROWS_PER_CITY_LOOKUP
) -> DataFrame:
    """Return the hourly rows for each request's city name and time, across all states."""
    join_keys = ["city", "measurement_time"]
    position = row_number().over(
        Window.partitionBy(*join_keys).orderBy(*ascending("state", "country"))
    )
    limited = (
        city_hours.join(requests.select(*join_keys).distinct(), join_keys, "semi")
        .withColumn("_position", position)
        .where(col("_position") <= limit)
    )
    matches = requests.select("request_id", *join_keys).join(limited, join_keys)
    return matches.select("request_id", *city_hours.columns)


def lookup_city_days(requests: DataFrame, city_days: DataFrame) -> DataFrame:
    """Return the daily rows for each request's state, city and date."""
    join_keys = [*STATE_CITY, DATE]
    matches = requests.select("request_id", *join_keys).join(city_days, join_keys)
    return matches.select("request_id", *city_days.columns)


def lookup_aqi_as_of(requests: DataFrame, hours: DataFrame) -> DataFrame:
    """Return the station's latest valid AQI as of each request's time, and its age in seconds."""
    readings = (
        transform.filter_with_aqi(hours)
        .groupBy(*STATION, col(TIME).alias("reading_time"))
        .agg(F.max("aqi").alias("aqi"))
    )
    age_micros = clock.epoch_micros("measurement_time") - clock.epoch_micros(
        "reading_time"
    )
    return join_as_of(
        requests, readings, STATION, "measurement_time", "reading_time"
    ).select(
        "request_id",
        "reading_time",
        "aqi",
        clock.micros_to_seconds(age_micros).alias("age_seconds"),
    )


def _select_requested_snapshots(requests: DataFrame) -> DataFrame:
    return requests.select(
        "request_id", "city", "station", col("measurement_time").alias(TIME)
    )
