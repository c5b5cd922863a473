"""Streaming queries. Each one processes all available input and returns its output table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from smogmill.plans import derive, rebuild
from smogmill.queries import sql
from smogmill.queries.landing import unpack_landing
from smogmill.sources import inputs, landing, tables
from smogmill.sources.warehouse import Warehouse
from smogmill.streaming import cities, files, stations


def _run_stream_and_read(
    job: Callable[[DataFrame, Warehouse], StreamingQuery],
    stream: DataFrame,
    table: tables.Table,
) -> DataFrame:
    warehouse = Warehouse.temporary(stream.sparkSession)
    job(stream, warehouse).awaitTermination()
    return warehouse.read(table)


def stream_ingest_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each valid landing file to an empty raw table exactly once."""
    file_stream = landing.stream_files(spark, unpack_landing(spark, data_dir))
    return _run_stream_and_read(files.ingest_raw, file_stream, tables.RAW).drop(
        "json_data"
    )


VALID_FILES_SQL = f"""
SELECT * EXCLUDE (json_data, document, problem) FROM {sql.HEADERS} WHERE problem IS NULL"""


def stream_landing_to_city_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a warehouse, refresh all layers as files arrive and return the daily city table."""
    warehouse = Warehouse.temporary(spark)
    rebuild.import_raw(warehouse, inputs.RAW_SNAPSHOTS.read(spark, data_dir))
    derive.build(warehouse)
    file_stream = landing.stream_files(spark, unpack_landing(spark, data_dir))
    files.keep_all_layers(file_stream, warehouse).awaitTermination()
    return warehouse.read(tables.CITY_DAYS)


CITY_DAYS_OF_ALL_FILES_SQL = sql.city_days_from_raw(sql.RAW_WITH_NEW_FILES)


def stream_station_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate a stream of individual pollutant readings into scored station hours."""
    readings_stream = inputs.POLLUTANT_READINGS.stream(spark, data_dir)
    return _run_stream_and_read(
        stations.keep_station_scores, readings_stream, tables.STATION_SCORES
    )


STATION_SCORES_SQL = f"""
SELECT * EXCLUDE (n_records), {sql.SCORES}, n_records
FROM {sql.transformed_readings("pollutant_readings")}"""


def stream_city_hour_aqi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the hourly city table as station hours arrive."""
    hours_stream = inputs.STATION_HOURS.stream(spark, data_dir)
    return _run_stream_and_read(cities.keep_city_hours, hours_stream, tables.CITY_HOURS)


LIVE_CITY_HOURS_SQL = f"SELECT * FROM {sql.city_hours()}"


def stream_station_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of each station's latest measurement time, AQI and colour."""
    hours_stream = inputs.STATION_HOURS.stream(spark, data_dir)
    return _run_stream_and_read(
        stations.keep_station_board, hours_stream, tables.STATION_BOARD
    )


STATION_BOARD_SQL = f"""
SELECT {sql.STATION}, idx_record_ts AS measurement_time, aqi, {sql.COLOR} AS color
FROM {sql.WITH_SCORES}
QUALIFY row_number() OVER (PARTITION BY {sql.STATION} ORDER BY idx_record_ts DESC, aqi DESC) = 1"""


def stream_pollution_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create, extend and merge the episodes in which a station's AQI stays above 200."""
    hours_stream = inputs.STATION_HOURS.stream(spark, data_dir)
    return _run_stream_and_read(stations.keep_episodes, hours_stream, tables.EPISODES)


POLLUTION_EPISODES_SQL = f"""
WITH red AS (
    SELECT {sql.STATION}, idx_record_ts AS t, max(aqi) AS aqi
    FROM {sql.WITH_SCORES} WHERE aqi > 200 GROUP BY ALL
), pauses AS (
    SELECT *, t - lag(t) OVER (PARTITION BY {sql.STATION} ORDER BY t) AS pause FROM red
), numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 2 HOUR)
                  OVER (PARTITION BY {sql.STATION} ORDER BY t) AS episode
    FROM pauses
)
SELECT {sql.STATION}, min(t) AS episode_start, max(t) AS episode_end, count(*) AS n_snapshots,
       max(aqi) AS peak_aqi
FROM numbered GROUP BY {sql.STATION}, episode"""


def stream_sliding_city_pm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each city's mean PM2.5 over 24-hour windows that slide every six hours."""
    hours_stream = inputs.STATION_HOURS.stream(spark, data_dir)
    return _run_stream_and_read(
        cities.keep_sliding_pm, hours_stream, tables.CITY_PM_WINDOWS
    )


SLIDING_CITY_PM_SQL = """
SELECT state, city,
       time_bucket(INTERVAL 6 HOUR, idx_record_ts) - back * INTERVAL 6 HOUR AS window_start,
       window_start + INTERVAL 24 HOUR AS window_end,
       count(*) AS n_readings, avg(pm25_avg) AS mean_pm25, max(pm25_avg) AS max_pm25
FROM (SELECT *, unnest([0, 1, 2, 3]) AS back FROM station_hours WHERE pm25_avg > 0)
GROUP BY ALL"""
