"""Table previews, single-station queries and point lookups."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from smogmill.operators import lookups, rollups, star
from smogmill.operators.ordering import ascending, take_top_n
from smogmill.queries import sql
from smogmill.schema import DATE, TIME
from smogmill.sources import inputs

# Default (country, state, station name) for single-station queries.
DEFAULT_STATION = ("India", "Suvarnel_Territory", "Weaver's Gate, Suvarnel - QVAB")

_DEFAULT_STATION_READINGS = """(
    SELECT * FROM pollutant_readings
    WHERE country = 'India' AND state = 'Suvarnel_Territory'
      AND station = 'Weaver''s Gate, Suvarnel - QVAB')"""

_REQUESTED_SNAPSHOT_CONDITION = """r.city = h.city AND r.station = h.station
    AND measurement_time = idx_record_ts"""


def first_readings(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Return the first `n` readings by load ID, breaking ties on the remaining columns."""
    readings = inputs.POLLUTANT_READINGS.read(spark, data_dir)
    return take_top_n(readings, ascending(*readings.columns), n)


FIRST_READINGS_SQL = """
SELECT (row_number() OVER ())::INT AS list_position, *
FROM (SELECT * FROM pollutant_readings ORDER BY ALL NULLS LAST LIMIT 10)"""


def first_city_hours(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """Return the first `n` rows of the hourly city table, ordered by state, city and time."""
    city_hours = rollups.city_hours_of(inputs.STATION_HOURS.read(spark, data_dir))
    return take_top_n(
        city_hours, ascending("state", "city", "measurement_time", "country"), n
    )


FIRST_CITY_HOURS_SQL = f"""
SELECT (row_number() OVER (ORDER BY state, city, measurement_time, country))::INT
           AS list_position, *
FROM {sql.city_hours()} QUALIFY list_position <= 100"""


def preview_station_hours(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Return up to `n` arbitrary station hours as a preview."""
    return inputs.STATION_HOURS.read(spark, data_dir).limit(n)


def station_long_readings(
    spark: SparkSession, data_dir: str, station: tuple[str, str, str] = DEFAULT_STATION
) -> DataFrame:
    """Return one station's cleaned readings in long format, with time rank and hour of day."""
    readings = inputs.POLLUTANT_READINGS.read(spark, data_dir)
    return lookups.to_long_readings(lookups.filter_by_station(readings, *station))


LONG_READINGS_SQL = f"""
SELECT dense_rank() OVER (ORDER BY idx_record_ts, id) AS time_rank,
       hour(idx_record_ts)::INT AS measurement_hour, *
FROM {_DEFAULT_STATION_READINGS}"""


def station_wide_readings(
    spark: SparkSession, data_dir: str, station: tuple[str, str, str] = DEFAULT_STATION
) -> DataFrame:
    """Return one station's pivoted readings before cleaning, to show missing values."""
    readings = inputs.POLLUTANT_READINGS.read(spark, data_dir)
    return lookups.to_wide_readings(lookups.filter_by_station(readings, *station))


WIDE_READINGS_SQL = f"""
SELECT hour(idx_record_ts)::INT AS measurement_hour, * EXCLUDE (n_records)
FROM {sql.pivoted_readings(_DEFAULT_STATION_READINGS)}"""


def fact_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the foreign keys, values and scores for each requested station and snapshot."""
    requests = inputs.DASHBOARD_REQUESTS.read(spark, data_dir)
    return lookups.lookup_facts(requests, inputs.STATION_HOURS.read(spark, data_dir))


REQUESTED_FACTS_SQL = f"""
SELECT request_id, {sql.VALUES}, prominent_pollutant, aqi
FROM dashboard_requests r JOIN {sql.WITH_SCORES} h ON {_REQUESTED_SNAPSHOT_CONDITION}"""


def dimension_key_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each requested fact's foreign keys to the date and location dimensions."""
    station_hours = inputs.STATION_HOURS.read(spark, data_dir)
    fact_keys = lookups.lookup_foreign_keys(
        inputs.DASHBOARD_REQUESTS.read(spark, data_dir), station_hours
    )
    return lookups.join_dimensions(
        fact_keys, star.date_dim(station_hours), star.location_dim(station_hours)
    )


REQUESTED_DIMENSION_ROWS_SQL = f"""
SELECT request_id, measurement_time, {sql.calendar_columns("measurement_time", 1)}, l.*
FROM (
    SELECT DISTINCT request_id, measurement_time, latitude, longitude
    FROM dashboard_requests r JOIN station_hours h ON {_REQUESTED_SNAPSHOT_CONDITION}) found
JOIN {sql.LOCATIONS} l ON {sql.null_safe_equal(sql.COORDINATES, "found", "l")}"""


def city_hour_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the hourly city rows for each requested city and snapshot."""
    requests = inputs.DASHBOARD_REQUESTS.read(spark, data_dir)
    station_hours = inputs.STATION_HOURS.read(spark, data_dir)
    times = requests.select(col("measurement_time").alias(TIME))
    city_hours = rollups.aggregate_city_hours(
        *lookups.get_facts_for_cities(station_hours, requests, times)
    )
    return lookups.lookup_city_hours(requests, city_hours)


REQUESTED_CITY_HOURS_SQL = f"""
SELECT request_id, h.*
FROM dashboard_requests r
JOIN {sql.city_hours()} h ON r.city = h.city AND r.measurement_time = h.measurement_time
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY h.state, h.country) <= 100"""


def city_day_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the daily city row for each requested state, city and date."""
    requests = inputs.DASHBOARD_REQUESTS.read(spark, data_dir)
    station_hours = inputs.STATION_HOURS.read(spark, data_dir)
    rollup_inputs = lookups.get_facts_for_cities(
        station_hours, requests, requests.select(DATE)
    )
    city_days = rollups.aggregate_city_days(
        rollups.compute_city_hour_means(*rollup_inputs)
    )
    return lookups.lookup_city_days(requests, city_days)


REQUESTED_CITY_DAYS_SQL = f"""
SELECT request_id, d.*
FROM dashboard_requests JOIN {sql.city_days()} d USING (state, city, measurement_date)"""


def station_aqi_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each requested station's latest valid AQI as of the requested time, with its age."""
    requests = inputs.DASHBOARD_REQUESTS.read(spark, data_dir)
    return lookups.lookup_aqi_as_of(
        requests, inputs.STATION_HOURS.read(spark, data_dir)
    )


INDEX_AS_OF_SQL = f"""
SELECT request_id, idx_record_ts AS reading_time, aqi,
       (epoch_us(measurement_time) - epoch_us(idx_record_ts)) // 1000000 AS age_seconds
FROM dashboard_requests r
LEFT JOIN {sql.SCORED_ROWS} h
  ON r.state = h.state AND r.city = h.city AND r.station = h.station
 AND idx_record_ts <= measurement_time
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY idx_record_ts DESC, aqi DESC) = 1"""
