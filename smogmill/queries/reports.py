"""Reports on cities, stations and regions."""

from pyspark.sql import DataFrame, SparkSession

from smogmill.analytics import cities, nearest, sketches, spatial, stations
from smogmill.operators import rollups
from smogmill.queries import sql
from smogmill.sources import inputs
from smogmill.sources.scratch import checkpoint_rows

_MONTH = "date_trunc('month', idx_record_ts)::DATE AS month_start"
_HAS_VALID_COORDINATES = "abs(latitude) <= 90 AND abs(longitude) <= 180 AND (latitude <> 0 OR longitude <> 0)"
_DISTANCE_TO_POINT = """2 * 6371 * asin(sqrt(least(1,
    pow(sin(radians(point_lat::DOUBLE - latitude::DOUBLE) / 2), 2)
    + cos(radians(latitude)) * cos(radians(point_lat))
      * pow(sin(radians(point_lon::DOUBLE - longitude::DOUBLE) / 2), 2))))"""


def worst_cities_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most polluted cities per day, with their day-over-day change."""
    city_days_df = rollups.city_days_of(inputs.STATION_HOURS.read(spark, data_dir))
    return cities.rank_most_polluted_cities(checkpoint_rows(city_days_df))


WORST_CITIES_SQL = f"""
WITH ranked AS (
    SELECT measurement_date, country, state, city,
           (rank() OVER (PARTITION BY measurement_date ORDER BY aqi DESC))::INT AS day_rank,
           prominent_pollutant, aqi
    FROM {sql.city_days()} WHERE aqi > 0
)
SELECT today.*, today.aqi - before.aqi AS aqi_change, before.day_rank AS previous_rank
FROM ranked today
LEFT JOIN ranked before ON {sql.null_safe_equal("country, state, city", "today", "before")}
 AND before.measurement_date = today.measurement_date - 1
WHERE today.day_rank <= 10"""


def city_band_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the days in each AQI band per city and month."""
    return cities.count_days_per_band(
        rollups.city_days_of(inputs.STATION_HOURS.read(spark, data_dir))
    )


BAND_DAYS_SQL = f"""
WITH days AS (
    SELECT date_trunc('month', measurement_date)::DATE AS month_start, country, state, city,
           CASE WHEN aqi = 0 THEN 'insufficient' WHEN aqi <= 50 THEN '1-50'
                WHEN aqi <= 100 THEN '51-100' WHEN aqi <= 150 THEN '101-150'
                WHEN aqi <= 200 THEN '151-200' WHEN aqi <= 250 THEN '201-250'
                WHEN aqi <= 400 THEN '251-400' ELSE 'over 400' END AS band,
           day(measurement_date) - row_number() OVER (
               PARTITION BY month_start, country, state, city, band ORDER BY measurement_date
           ) AS streak
    FROM {sql.city_days()}
), streaks AS (SELECT *, count(*) AS n FROM days GROUP BY ALL)
SELECT month_start, country, state, city, band, sum(n)::BIGINT AS n_days,
       sum(n) / sum(sum(n)) OVER (PARTITION BY month_start, country, state, city) AS day_share,
       max(n) AS longest_streak
FROM streaks GROUP BY 1, 2, 3, 4, 5"""


def prominent_pollutant_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of prominent pollutants per state and month."""
    return cities.compute_pollutant_mix(inputs.STATION_HOURS.read(spark, data_dir))


POLLUTANT_MIX_SQL = f"""
SELECT {_MONTH}, state, prominent_pollutant, count(*) AS n_rows,
       count(*) / sum(count(*)) OVER (PARTITION BY month_start, state) AS row_share,
       avg(aqi) AS mean_aqi
FROM {sql.SCORED_ROWS} GROUP BY 1, 2, 3"""


def city_diurnal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's mean and median AQI by hour of day, ranking the cleanest hours first."""
    return cities.compute_diurnal_profile(inputs.STATION_HOURS.read(spark, data_dir))


DIURNAL_PROFILE_SQL = f"""
SELECT *, (row_number() OVER (PARTITION BY state, city ORDER BY median_aqi, measurement_hour))::INT
              AS clean_rank
FROM (
    SELECT state, city, hour(idx_record_ts)::INT AS measurement_hour, count(*) AS n_rows,
           avg(aqi) AS mean_aqi, median(aqi) AS median_aqi
    FROM {sql.SCORED_ROWS} GROUP BY ALL)"""


def region_month_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up readings by month at the city, state and country levels."""
    return cities.compute_monthly_summary(inputs.STATION_HOURS.read(spark, data_dir))


MONTH_SUMMARY_SQL = f"""
SELECT month_start,
       CASE grouping(state, city) WHEN 3 THEN 'country' WHEN 1 THEN 'state' ELSE 'city' END
           AS region_level,
       country, state, city, count(*) AS n_rows, count(nullif(aqi, 0)) AS n_scored,
       count(*) FILTER (aqi > 200) AS n_over_200, count(DISTINCT name) AS n_stations,
       avg(nullif(aqi, 0)) AS mean_aqi, max(nullif(aqi, 0)) AS max_aqi
FROM (SELECT *, {_MONTH}, [{sql.STATION}] AS name FROM {sql.WITH_SCORES})
GROUP BY month_start, country, ROLLUP (state, city)"""


def pollutant_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise pollutant correlations for each city."""
    return cities.pollutant_correlations(inputs.STATION_HOURS.read(spark, data_dir))


CORRELATIONS_SQL = f"""
WITH pairs AS (
    SELECT state, city, labels[i] AS pollutant_a, labels[j] AS pollutant_b,
           CASE WHEN v[i] > 0 AND v[j] > 0 THEN v[i] END AS a,
           CASE WHEN v[i] > 0 AND v[j] > 0 THEN v[j] END AS b
    FROM (SELECT *, [{sql.VALUES}] AS v, [{sql.for_each_pollutant("'{label}'")}] AS labels FROM station_hours),
         range(1, 8) firsts(i), range(1, 8) seconds(j)
    WHERE i < j
)
SELECT state, city, pollutant_a, pollutant_b, count(a) AS n_rows,
       CASE WHEN count(a) >= 3 AND min(a) < max(a) AND min(b) < max(b) THEN corr(a, b) END
           AS correlation
FROM pairs GROUP BY ALL"""


def rolling_station_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's rolling 24-hour PM means and 8-hour CO and ozone means."""
    return stations.compute_rolling_means(inputs.STATION_HOURS.read(spark, data_dir))


ROLLING_MEANS_SQL = f"""
SELECT now.*, avg(pm25_avg) FILTER (pm25_avg > 0) AS pm25_24h,
       avg(pm10_avg) FILTER (pm10_avg > 0) AS pm10_24h,
       avg(co_avg) FILTER (co_avg > 0 AND h.idx_record_ts > now.idx_record_ts - INTERVAL 8 HOUR)
           AS co_8h,
       avg(o3_avg) FILTER (o3_avg > 0 AND h.idx_record_ts > now.idx_record_ts - INTERVAL 8 HOUR)
           AS o3_8h,
       count(*) FILTER (pm25_avg > 0) AS n_pm25
FROM (SELECT DISTINCT {sql.STATION}, idx_record_ts FROM station_hours) now
JOIN station_hours h ON {sql.null_safe_equal(sql.STATION, "now", "h")}
 AND h.idx_record_ts <= now.idx_record_ts AND h.idx_record_ts > now.idx_record_ts - INTERVAL 24 HOUR
GROUP BY 1, 2, 3, 4"""


def fill_sensor_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each station's PM2.5 readings to an hourly series and interpolate short gaps."""
    return stations.fill_pm25_gaps(inputs.STATION_HOURS.read(spark, data_dir))


FILLED_PM25_SQL = f"""
WITH observed AS (
    SELECT {sql.STATION}, date_trunc('hour', idx_record_ts) AS hour_start, max(pm25_avg) AS v
    FROM station_hours WHERE pm25_avg > 0 GROUP BY ALL
), grid AS (
    SELECT {sql.STATION},
           unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start
    FROM observed GROUP BY {sql.STATION}
), framed AS (
    SELECT g.*, v, last(v IGNORE NULLS) OVER past AS v0, last(v IGNORE NULLS) OVER future AS v1,
           date_diff('hour', max(o.hour_start) OVER past, g.hour_start) AS behind,
           date_diff('hour', g.hour_start, min(o.hour_start) OVER future) AS ahead
    FROM grid g LEFT JOIN observed o ON {sql.null_safe_equal(sql.STATION + ", hour_start", "g", "o")}
    WINDOW past AS (PARTITION BY g.state, g.city, g.station ORDER BY g.hour_start),
           future AS (PARTITION BY g.state, g.city, g.station ORDER BY g.hour_start DESC)
)
SELECT {sql.STATION}, hour_start,
       CASE WHEN v IS NOT NULL THEN v
            WHEN behind + ahead <= 7 THEN (v0 * ahead + v1 * behind) / (behind + ahead) END AS pm25,
       CASE WHEN v IS NOT NULL THEN 'observed' WHEN behind + ahead <= 7 THEN 'interpolated'
            ELSE 'missing' END AS origin
FROM framed"""


def station_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each station to one identity across renames, spelling variants and relocations."""
    return stations.resolve_station_identities(
        inputs.STATION_HOURS.read(spark, data_dir)
    )


IDENTITIES_SQL = f"""
WITH RECURSIVE places AS (
    SELECT *, row_number() OVER (ORDER BY {sql.LOCATION}) AS id
    FROM (
        SELECT {sql.LOCATION}, min(idx_record_ts) AS t0, max(idx_record_ts) AS t1
        FROM station_hours GROUP BY ALL)
), links AS (
    SELECT a.id AS a, b.id AS b FROM places a, places b
    WHERE a.latitude = b.latitude AND a.longitude = b.longitude
          AND (a.latitude <> 0 OR a.longitude <> 0)
       OR a.state = b.state AND a.city = b.city AND a.station = b.station
), reach AS (
    SELECT id, id AS other FROM places UNION SELECT id, b FROM reach JOIN links ON other = a
)
SELECT {sql.LOCATION}, identity_id, count(*) OVER whole AS n_locations,
       min(t0) OVER whole AS first_seen, max(t1) OVER whole AS last_seen,
       first(station) OVER (whole ORDER BY t1 DESC, station DESC NULLS LAST) AS current_station
FROM places JOIN (SELECT id, min(other) AS identity_id FROM reach GROUP BY id) USING (id)
WINDOW whole AS (PARTITION BY identity_id)"""


def nearest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each site's three nearest neighbours, to use as fallbacks when it reports no data."""
    return nearest.find_nearest_sites(inputs.STATION_HOURS.read(spark, data_dir))


NEAREST_SITES_SQL = f"""
WITH sites AS (SELECT DISTINCT latitude, longitude FROM station_hours WHERE {_HAS_VALID_COORDINATES})
SELECT latitude, longitude,
       (row_number() OVER (
           PARTITION BY latitude, longitude ORDER BY distance_km, point_lat, point_lon
       ))::INT AS neighbour_rank,
       point_lat AS neighbour_latitude, point_lon AS neighbour_longitude, distance_km
FROM (SELECT *, {_DISTANCE_TO_POINT} AS distance_km FROM sites, sites others(point_lat, point_lon))
WHERE latitude <> point_lat OR longitude <> point_lon
QUALIFY neighbour_rank <= 3"""


def aqi_surface_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate a daily AQI grid between stations using inverse distance weighting."""
    return spatial.interpolate_aqi_grid(inputs.STATION_HOURS.read(spark, data_dir))


SURFACE_GRID_SQL = f"""
WITH days AS (
    SELECT idx_record_ts::DATE AS measurement_date, latitude, longitude, avg(aqi) AS value
    FROM {sql.SCORED_ROWS} WHERE {_HAS_VALID_COORDINATES} GROUP BY ALL
), near AS (
    SELECT *, r / 10 AS point_lat, c / 10 AS point_lon, {_DISTANCE_TO_POINT} AS km
    FROM (SELECT DISTINCT latitude, longitude FROM days)
    JOIN range(-900, 901) grid_rows(r) ON abs(r / 10 - latitude) < 0.3
    CROSS JOIN range(-1800, 1800) grid_columns(c)
    WHERE km <= 25
)
SELECT measurement_date, r::INT AS grid_row, c::INT AS grid_col, count(*) AS n_sites,
       sum(value / pow(greatest(km, 1), 2)) / sum(1 / pow(greatest(km, 1), 2)) AS aqi_estimate
FROM days JOIN near USING (latitude, longitude) GROUP BY ALL"""


def pollution_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find smog events as connected components of high-AQI grid cells across space and time."""
    return spatial.pollution_regions(inputs.STATION_HOURS.read(spark, data_dir))


POLLUTION_REGIONS_SQL = f"""
WITH RECURSIVE hot AS (
    SELECT *, row_number() OVER (ORDER BY d, r, c) AS id
    FROM (
        SELECT idx_record_ts::DATE AS d, floor(2 * latitude)::INT AS r,
               floor(2 * longitude)::INT AS c, max(aqi) AS peak
        FROM {sql.SCORED_ROWS} WHERE abs(latitude) + abs(longitude) > 0
        GROUP BY ALL HAVING avg(aqi) > 150)
), links AS (
    SELECT a.id AS a, b.id AS b FROM hot a, hot b
    WHERE abs(a.d - b.d) <= 1 AND abs(a.r - b.r) <= 1 AND abs(a.c - b.c) <= 1
), reach AS (
    SELECT id, id AS other FROM hot UNION SELECT id, b FROM reach JOIN links ON other = a
)
SELECT min(d) AS start_date, arg_min(r, id) AS seed_row, arg_min(c, id) AS seed_col,
       max(d) AS end_date, count(*) AS n_cell_days, count(DISTINCT (r, c)) AS n_cells,
       max(peak) AS peak_aqi
FROM hot JOIN (SELECT id, min(other) AS region FROM reach GROUP BY id) USING (id)
GROUP BY region"""


def approx_city_aqi_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 50th, 90th and 98th percentiles of station AQI per city and month."""
    return sketches.compute_city_percentiles(inputs.STATION_HOURS.read(spark, data_dir))


def approx_reporting_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of stations reporting each pollutant per day, per month and overall."""
    return sketches.estimate_reporting_stations(
        inputs.POLLUTANT_READINGS.read(spark, data_dir)
    )


def approx_frequent_exceeders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the cities that account for at least 1% of their state's readings above AQI 200."""
    return sketches.find_frequent_exceedance_cities(
        inputs.STATION_HOURS.read(spark, data_dir)
    )


FREQUENT_EXCEEDERS_SQL = f"""
SELECT state, city, count(*) AS n_exceedances,
       (sum(count(*)) OVER (PARTITION BY state))::BIGINT AS state_total
FROM {sql.WITH_SCORES} WHERE aqi > 200 GROUP BY state, city
QUALIFY 100 * n_exceedances >= state_total"""
