"""Queries that build the warehouse tables, individually or in a full rebuild."""

from pyspark.sql import DataFrame, SparkSession

from smogmill import adhoc
from smogmill.operators import rollups, star, transform
from smogmill.plans import derive, export, rebuild
from smogmill.queries import sql
from smogmill.queries.landing import unpack_landing
from smogmill.schema import DATE, LOCATION
from smogmill.sources import inputs, scratch, tables
from smogmill.sources.warehouse import Warehouse

PIVOT_TABLE = "pivoted_pollutants"


def _write_and_read_back(table: tables.Table, df: DataFrame) -> DataFrame:
    warehouse = Warehouse.temporary(df.sparkSession)
    warehouse.replace(table, df)
    return warehouse.read(table)


def build_cleaned_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each snapshot's latest file into the typed readings table."""
    warehouse = Warehouse.temporary(spark)
    derive.store_readings(warehouse, inputs.RAW_SNAPSHOTS.read(spark, data_dir))
    return warehouse.read(tables.READINGS)


CLEANED_READINGS_SQL = f"SELECT * FROM {sql.cleaned_readings('raw_snapshots')}"


def pivot_pollutants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot pollutants to string columns in the temp view `pivoted_pollutants` for inspection."""
    pivoted = transform.pivot(inputs.POLLUTANT_READINGS.read(spark, data_dir))
    return scratch.materialize_temp_view(pivoted.drop("n_records"), PIVOT_TABLE)


PIVOTED_POLLUTANTS_SQL = (
    f"SELECT * EXCLUDE (n_records) FROM {sql.pivoted_readings('pollutant_readings')}"
)


def numeric_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each reading's min, max and average as integers: 0 if missing, null if invalid."""
    return transform.numeric_readings(inputs.POLLUTANT_READINGS.read(spark, data_dir))


NUMERIC_READINGS_SQL = f"""
SELECT id, idx_record_ts, station, pollutant_id,
       {sql.reading_value("pollutant_min")} AS min_value,
       {sql.reading_value("pollutant_max")} AS max_value,
       {sql.reading_value("pollutant_avg")} AS avg_value,
       (3 - list_count([min_value, max_value, avg_value]))::INT AS n_unreadable
FROM pollutant_readings"""


def build_transformed_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot readings to station hours, zero-fill missing values and normalize state names."""
    warehouse = Warehouse.temporary(spark)
    derive.store_station_hours(
        warehouse, inputs.POLLUTANT_READINGS.read(spark, data_dir)
    )
    return warehouse.read(tables.STATION_HOURS).drop("delivered_at")


TRANSFORMED_READINGS_SQL = f"""
SELECT * EXCLUDE (n_records) FROM {sql.transformed_readings("pollutant_readings")}"""


def scored_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station hour with its calendar columns, scores, data sufficiency and colour."""
    return transform.scored_readings(inputs.STATION_HOURS.read(spark, data_dir))


SCORED_READINGS_SQL = f"""
SELECT idx_record_ts, {sql.calendar_columns("idx_record_ts", 0)}, {sql.LOCATION}, {sql.VALUES},
       prominent_pollutant,
       (pm25_avg > 0 OR pm10_avg > 0)::INT + least({sql.count_nonzero_gases()}, 2) AS sufficiency,
       aqi, {sql.COLOR} AS color
FROM {sql.WITH_SCORES}"""


def sql_aqi_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the SQL scoring functions and score each station hour's min, average and max."""
    return adhoc.score_ranges(inputs.POLLUTANT_READINGS.read(spark, data_dir))


SCORE_RANGES_SQL = f"""
WITH by_basis AS (
    SELECT idx_record_ts, {sql.LOCATION}, pollutant_id, unnest(['min', 'avg', 'max']) AS basis,
           unnest([pollutant_min, pollutant_avg, pollutant_max]) AS reading
    FROM pollutant_readings
), pivoted AS (
    SELECT idx_record_ts, {sql.LOCATION}, basis,
           {sql.for_each_pollutant(sql.reading_value("max(reading) FILTER (pollutant_id = '{id}')") + " AS {v}")}
    FROM by_basis GROUP BY ALL
)
SELECT idx_record_ts, {sql.LOCATION}, basis,
       CASE WHEN readable THEN {sql.prominent_pollutant()} END AS prominent_pollutant,
       CASE WHEN readable THEN (pm25_avg > 0 OR pm10_avg > 0)::INT + least({sql.count_nonzero_gases()}, 2) END
           AS sufficiency,
       CASE WHEN readable THEN {sql.aqi()} END AS aqi
FROM (SELECT *, {sql.for_each_pollutant("{v} IS NOT NULL", " AND ")} AS readable FROM pivoted)"""


def build_date_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension: each snapshot time with its key and calendar columns."""
    return _write_and_read_back(
        tables.DATE_DIM, star.date_dim(inputs.STATION_HOURS.read(spark, data_dir))
    )


DATE_DIM_SQL = f"""
SELECT DISTINCT idx_record_ts AS measurement_time, {sql.calendar_columns("idx_record_ts", 1)}
FROM station_hours"""


def build_location_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the location dimension: distinct station locations, keyed by coordinates."""
    station_hours = inputs.STATION_HOURS.read(spark, data_dir)
    return _write_and_read_back(tables.LOCATION_DIM, star.location_dim(station_hours))


LOCATION_DIM_SQL = f"SELECT * FROM {sql.LOCATIONS}"


def build_aqi_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table: keys, values, prominent pollutant and AQI per station hour."""
    station_hours = inputs.STATION_HOURS.read(spark, data_dir)
    return _write_and_read_back(tables.FACT, star.aqi_fact(station_hours)).drop(DATE)


AQI_FACT_SQL = f"SELECT * EXCLUDE (country, {sql.STATION}) FROM {sql.WITH_SCORES}"


def build_city_hour_aqi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the hourly city table: means per snapshot, with the AQI recomputed from them."""
    station_hours = inputs.STATION_HOURS.read(spark, data_dir)
    return _write_and_read_back(tables.CITY_HOURS, rollups.city_hours_of(station_hours))


CITY_HOUR_AQI_SQL = f"SELECT * FROM {sql.city_hours()}"


def build_city_day_aqi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily city table: rounded daily means, prominent pollutant and AQI."""
    station_hours = inputs.STATION_HOURS.read(spark, data_dir)
    return _write_and_read_back(tables.CITY_DAYS, rollups.city_days_of(station_hours))


CITY_DAY_AQI_SQL = f"SELECT * FROM {sql.city_days()}"


def city_day_aqi_counted_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily city table, counting each station hour once and only for its own city."""
    return rollups.city_days_of(
        inputs.STATION_HOURS.read(spark, data_dir), key_columns=LOCATION
    )


CITY_DAYS_COUNTED_ONCE_SQL = f"SELECT * FROM {sql.city_days(key=sql.LOCATION)}"


def rebuild_from_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the raw table and all seven derived tables, and return the daily city table."""
    landing_root = unpack_landing(spark, data_dir)
    warehouse = rebuild.rebuild(
        spark, landing_root, scratch.new_scratch_path(spark, "warehouse")
    )
    return warehouse.read(tables.CITY_DAYS)


CITY_DAYS_OF_LANDING_SQL = sql.city_days_from_raw(
    f"(SELECT *, 0 AS id, NULL AS _copy_data_ts FROM {sql.HEADERS} WHERE problem IS NULL)"
)


def sorted_star_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the facts joined to both dimensions, sorted by location and time."""
    star_schema = star.Star.of(inputs.STATION_HOURS.read(spark, data_dir))
    return export.export_sorted(star_schema, scratch.new_scratch_path(spark, "export"))


SORTED_STAR_SQL = f"""
SELECT row_number() OVER (
           ORDER BY country, {sql.STATION}, measurement_time, latitude, longitude, {sql.VALUES}
       ) AS sort_position,
       measurement_time, (hour(measurement_time) + 1)::INT AS aqi_hour,
       {sql.LOCATION}, {sql.VALUES}, {sql.aqi()} AS aqi
FROM {sql.join_locations("station_hours")}"""
