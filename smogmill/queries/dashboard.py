"""Dashboard selector and panel queries, computed for all requests in one batch."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from smogmill.operators import dashboard
from smogmill.operators.star import Star
from smogmill.plans import derive, revise
from smogmill.queries import sql
from smogmill.queries.lookups import REQUESTED_CITY_HOURS_SQL
from smogmill.serving import Dashboard
from smogmill.sources import inputs, tables
from smogmill.sources.warehouse import Warehouse

_SELECTED_READINGS = f"""(
    SELECT request_id, h.idx_record_ts, hour(h.idx_record_ts)::INT AS measurement_hour,
           l.state, l.city, l.station, l.latitude, l.longitude,
           {sql.VALUES}, prominent_pollutant, aqi
    FROM dashboard_requests r
    JOIN {sql.LOCATIONS} l USING ({sql.STATION})
    JOIN {sql.WITH_SCORES} h
      ON {sql.null_safe_equal(sql.COORDINATES, "h", "l")} AND h.idx_record_ts::DATE = measurement_date)"""


def _build_star(spark: SparkSession, data_dir: str) -> Star:
    return Star.of(inputs.STATION_HOURS.read(spark, data_dir))


def _run_panel(
    panel: Callable[[DataFrame], DataFrame], spark: SparkSession, data_dir: str
) -> DataFrame:
    requests = inputs.DASHBOARD_REQUESTS.read(spark, data_dir)
    readings = dashboard.get_selected_readings(requests, _build_star(spark, data_dir))
    return dashboard.join_panel_to_requests(requests, panel(readings))


def list_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all states in ascending order for the state selector."""
    return dashboard.list_states(_build_star(spark, data_dir).locations)


STATES_SQL = """
SELECT state, row_number() OVER (ORDER BY state NULLS LAST) AS list_position
FROM station_hours GROUP BY state"""


def list_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each state's cities in descending order for the city selector."""
    return dashboard.list_cities(_build_star(spark, data_dir).locations)


CITIES_SQL = """
SELECT state, city,
       row_number() OVER (PARTITION BY state ORDER BY city DESC NULLS FIRST) AS list_position
FROM station_hours WHERE state IS NOT NULL GROUP BY state, city"""


def list_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each city's stations in descending order for the station selector."""
    return dashboard.list_stations(_build_star(spark, data_dir).locations)


STATIONS_SQL = """
SELECT state, city, station,
       row_number() OVER (PARTITION BY state, city ORDER BY station DESC NULLS FIRST)
           AS list_position
FROM station_hours WHERE state IS NOT NULL AND city IS NOT NULL GROUP BY state, city, station"""


def list_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the dates with data, newest first, for the date selector."""
    return dashboard.list_dates(_build_star(spark, data_dir).dates)


DATES_SQL = """
SELECT measurement_date, row_number() OVER (ORDER BY measurement_date DESC) AS list_position
FROM (SELECT DISTINCT idx_record_ts::DATE AS measurement_date FROM station_hours)"""


def station_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pollutant and AQI time series for each requested station and date."""
    return _run_panel(dashboard.trend, spark, data_dir)


STATION_TREND_SQL = f"""
SELECT request_id, idx_record_ts AS measurement_time, measurement_hour,
       (dense_rank() OVER (PARTITION BY request_id ORDER BY idx_record_ts))::INT AS time_rank,
       {sql.STATION}, TRY_CAST(latitude AS DECIMAL(10, 7)) AS latitude,
       TRY_CAST(longitude AS DECIMAL(10, 7)) AS longitude, {sql.VALUES}, prominent_pollutant, aqi
FROM {_SELECTED_READINGS}"""


def station_headline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest AQI for each requested station and date."""
    return _run_panel(dashboard.headline, spark, data_dir)


STATION_HEADLINE_SQL = f"""
SELECT request_id, station, idx_record_ts AS measurement_time, aqi
FROM {_SELECTED_READINGS}
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY idx_record_ts DESC, aqi DESC) = 1"""


def station_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings for each requested station and date, newest first."""
    return _run_panel(dashboard.history, spark, data_dir)


STATION_HISTORY_SQL = f"""
SELECT request_id,
       row_number() OVER (
           PARTITION BY request_id ORDER BY idx_record_ts DESC, {sql.for_each_pollutant("{v} DESC")}
       ) AS list_position,
       measurement_hour, {sql.VALUES}, prominent_pollutant, aqi
FROM {_SELECTED_READINGS}"""


def station_map_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the colour-coded points for each request's station map and hourly AQI chart."""
    return _run_panel(dashboard.map_points, spark, data_dir)


STATION_MAP_POINTS_SQL = f"""
SELECT request_id, measurement_hour, latitude::DOUBLE AS lat, longitude::DOUBLE AS lon, aqi,
       {sql.COLOR} AS color
FROM {_SELECTED_READINGS}"""


def station_pollutant_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seven hourly pollutant series for each request's bar and line charts."""
    return _run_panel(dashboard.pollutant_series, spark, data_dir)


POLLUTANT_SERIES_SQL = f"""
SELECT request_id, measurement_hour,
       unnest(['PM2.5', 'PM10', 'SO2', 'NO2', 'NH3', 'CO', 'O3']) AS pollutant,
       unnest([{sql.VALUES}]) AS reading
FROM {_SELECTED_READINGS}"""


def latest_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every station in the latest snapshot with its AQI and colour."""
    return dashboard.latest_map(_build_star(spark, data_dir))


LATEST_MAP_SQL = f"""
SELECT measurement_time, latitude::DOUBLE AS lat, longitude::DOUBLE AS lon, {sql.aqi()} AS aqi,
       {sql.COLOR} AS color
FROM {sql.join_locations("station_hours")}
WHERE measurement_time = (SELECT max(idx_record_ts) FROM station_hours)"""


def serve_dashboard_from_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the star schema and hourly city table once, then serve all panels from them."""
    warehouse = Warehouse.temporary(spark)
    revise.import_station_hours(warehouse, inputs.STATION_HOURS.read(spark, data_dir))
    derive.build(warehouse, through=tables.CITY_HOURS)
    return Dashboard(warehouse).all_panels(
        inputs.DASHBOARD_REQUESTS.read(spark, data_dir)
    )


ALL_PANELS_SQL = f"""
SELECT 'headline' AS panel, * FROM ({STATION_HEADLINE_SQL})
UNION ALL BY NAME SELECT 'station_map' AS panel, * FROM ({STATION_MAP_POINTS_SQL})
UNION ALL BY NAME SELECT 'history' AS panel, * FROM ({STATION_HISTORY_SQL})
UNION ALL BY NAME SELECT 'series' AS panel, * FROM ({POLLUTANT_SERIES_SQL})
UNION ALL BY NAME SELECT 'city_hour' AS panel, * FROM ({REQUESTED_CITY_HOURS_SQL})
UNION ALL BY NAME SELECT 'national_map' AS panel, * FROM ({LATEST_MAP_SQL})"""
