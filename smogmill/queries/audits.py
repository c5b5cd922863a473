"""Data quality checks for the raw table, individual readings and stations."""

from pyspark.sql import DataFrame, SparkSession

from smogmill.operators import cleaning, transform
from smogmill.quality import feed, layers, readings, stations
from smogmill.queries import sql
from smogmill.sources import inputs

_SENSOR_READINGS = f"""(
    SELECT idx_record_ts, {sql.STATION}, unnest([{sql.for_each_pollutant("'{label}'")}]) AS pollutant,
           unnest([{sql.VALUES}]) AS reading
    FROM station_hours)"""


def raw_load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the files and snapshots in the raw table, including superseded files."""
    return feed.summarize_loads(inputs.RAW_SNAPSHOTS.read(spark, data_dir))


LOAD_COUNTS_SQL = """
SELECT count(*) AS n_files, count(DISTINCT idx_record_ts) AS n_snapshots,
       n_files - n_snapshots AS n_superseded,
       coalesce(sum(record_count), 0)::BIGINT AS declared_records,
       max(idx_record_ts) AS newest_snapshot
FROM raw_snapshots"""


def file_rank_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most recent raw files, each with its rank within its snapshot."""
    return feed.get_recent_files(inputs.RAW_SNAPSHOTS.read(spark, data_dir))


RECENT_FILES_SQL = f"""
SELECT * EXCLUDE (json_data, file_rank), file_rank::INT AS latest_file_rank
FROM {sql.ranked_files("raw_snapshots")} ORDER BY idx_record_ts DESC, file_rank LIMIT 10"""


def snapshot_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check if each file has its declared record count, hit the fetch limit or mixes timestamps."""
    return feed.check_completeness(inputs.RAW_SNAPSHOTS.read(spark, data_dir))


COMPLETENESS_SQL = f"""
WITH counts AS (
    SELECT id, count(*) AS n, count(DISTINCT record ->> 'station') AS stations,
           count(*) FILTER (
               {sql.parse_feed_time("(record ->> 'last_update')")} IS DISTINCT FROM idx_record_ts
           ) AS strays
    FROM {sql.exploded_records("raw_snapshots")} GROUP BY id
)
SELECT id, idx_record_ts, record_count, coalesce(n, 0) AS n_records,
       record_count - n_records AS n_short, n_records >= 4000 AS at_limit,
       coalesce(stations, 0) AS n_stations, coalesce(strays, 0) AS n_other_time
FROM raw_snapshots LEFT JOIN counts USING (id)"""


def snapshot_correction_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff each snapshot's latest file against the file it superseded."""
    return feed.corrections(inputs.RAW_SNAPSHOTS.read(spark, data_dir))


CORRECTIONS_SQL = f"""
WITH files AS {sql.ranked_files("raw_snapshots")},
readings AS (
    SELECT idx_record_ts, file_rank, record ->> 'station' AS station,
           record ->> 'pollutant_id' AS pollutant_id, max(record ->> 'pollutant_avg') AS value
    FROM {sql.exploded_records("files")} WHERE station IS NOT NULL AND pollutant_id IS NOT NULL GROUP BY ALL
)
SELECT idx_record_ts, station, pollutant_id, old_id, new_id,
       CASE WHEN old.file_rank IS NULL THEN 'added' WHEN new.file_rank IS NULL THEN 'removed'
            WHEN old.value IS DISTINCT FROM new.value THEN 'changed' END AS change_type,
       old.value AS old_avg, new.value AS new_avg
FROM (FROM readings WHERE file_rank = 1) new
FULL JOIN (FROM readings WHERE file_rank = 2) old USING (idx_record_ts, station, pollutant_id)
JOIN (SELECT idx_record_ts, id AS new_id FROM files WHERE file_rank = 1) USING (idx_record_ts)
JOIN (SELECT idx_record_ts, id AS old_id FROM files WHERE file_rank = 2) USING (idx_record_ts)
WHERE change_type IS NOT NULL"""


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report record field names and types, so a renamed field is not silently read as zeros."""
    return feed.detect_schema_drift(inputs.RAW_SNAPSHOTS.read(spark, data_dir))


SCHEMA_DRIFT_SQL = f"""
WITH fields AS (
    SELECT id, idx_record_ts, json_version, unnest(json_keys(record)) AS field_name,
           unnest(json_type(record, '$.*')) AS kind
    FROM {sql.exploded_records("raw_snapshots")} WHERE json_type(record) = 'OBJECT'
)
SELECT json_version, field_name,
       CASE WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS json_type,
       count(*) AS n_records, count(DISTINCT id) AS n_files,
       min(idx_record_ts) AS first_seen, max(idx_record_ts) AS last_seen,
       field_name IN ('country', 'state', 'city', 'station', 'last_update', 'latitude', 'longitude',
                      'pollutant_id', 'pollutant_min', 'pollutant_max', 'pollutant_avg') AS is_known
FROM fields GROUP BY ALL"""


def missing_snapshot_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the hourly feed: ranges of hours with no snapshot."""
    return feed.find_missing_hours(inputs.RAW_SNAPSHOTS.read(spark, data_dir))


MISSING_HOURS_SQL = """
SELECT h + INTERVAL 1 HOUR AS gap_start, lead(h) OVER (ORDER BY h) - INTERVAL 1 HOUR AS gap_end,
       date_diff('hour', h, gap_end) AS n_hours
FROM (SELECT DISTINCT date_trunc('hour', idx_record_ts) AS h FROM raw_snapshots)
QUALIFY n_hours > 0"""


def load_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize daily landing-to-load latency against the 30-minute load interval."""
    return feed.load_latency(inputs.RAW_SNAPSHOTS.read(spark, data_dir))


LOAD_LATENCY_SQL = """
SELECT timezone('UTC', _stg_file_load_ts)::DATE AS landing_date, count(*) AS n_files,
       count(*) FILTER (wait > 1800) AS n_late,
       list(wait ORDER BY wait)[(50 * count(*) + 99) // 100] AS p50_seconds,
       list(wait ORDER BY wait)[(95 * count(*) + 99) // 100] AS p95_seconds,
       max(wait) AS max_seconds
FROM (
    SELECT *, floor((epoch_us(_copy_data_ts) - epoch_us(_stg_file_load_ts)) / 1e6)::BIGINT AS wait
    FROM raw_snapshots)
WHERE wait IS NOT NULL GROUP BY 1"""


def unreadable_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw records that cleaning rejects for invalid coordinates."""
    records = cleaning.current_records(inputs.RAW_SNAPSHOTS.read(spark, data_dir))
    return cleaning.unreadable_records(records)


UNREADABLE_RECORDS_SQL = f"""
SELECT * FROM {sql.current_records("raw_snapshots")} WHERE NOT ({sql.HAS_VALID_COORDINATES})"""


def unreadable_station_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the station hours rejected for an invalid value, with their raw strings."""
    pivoted = transform.pivot(inputs.POLLUTANT_READINGS.read(spark, data_dir))
    return transform.unreadable_station_hours(pivoted)


UNREADABLE_STATION_HOURS_SQL = f"""
SELECT * FROM {sql.pivoted_readings("pollutant_readings")}
WHERE {sql.for_each_pollutant(sql.reading_value("{v}") + " IS NULL", " OR ")}"""


def duplicate_reading_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find conflicting duplicate readings and flag where the string max is not the numeric max."""
    return readings.find_conflicts(inputs.POLLUTANT_READINGS.read(spark, data_dir))


READING_CONFLICTS_SQL = f"""
SELECT *, highest_value IS NOT NULL
          AND round({sql.as_number("kept_text")}) IS DISTINCT FROM highest_value AS loses_peak
FROM (
    SELECT idx_record_ts, {sql.LOCATION}, pollutant_id, count(*) AS n_rows,
           count(DISTINCT pollutant_avg) AS n_texts, max(pollutant_avg) AS kept_text,
           max(round({sql.as_number("pollutant_avg")}))::BIGINT AS highest_value
    FROM pollutant_readings GROUP BY ALL HAVING n_texts >= 2)"""


def sensor_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count numeric, missing, invalid and out-of-range readings per station, pollutant and day."""
    return readings.profile_sensors(inputs.POLLUTANT_READINGS.read(spark, data_dir))


SENSOR_PROFILE_SQL = f"""
SELECT idx_record_ts::DATE AS measurement_date, replace(state, '_', ' ') AS state, city, station,
       pollutant_id, count(*) AS n_records, count(mean) AS n_numeric,
       count(*) FILTER (pollutant_avg = 'NA') AS n_na,
       count(*) FILTER (pollutant_avg IS NULL) AS n_null,
       n_records - n_numeric - n_na - n_null AS n_junk,
       count(*) FILTER (low + high IS NOT NULL AND (mean < low OR mean > high)) AS n_out_of_range,
       count(DISTINCT hour(idx_record_ts)) FILTER (mean IS NOT NULL) AS n_hours
FROM (
    SELECT *, {sql.as_number("pollutant_min")} AS low, {sql.as_number("pollutant_avg")} AS mean,
           {sql.as_number("pollutant_max")} AS high
    FROM pollutant_readings)
GROUP BY 1, 2, 3, 4, 5"""


def location_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find coordinates with non-unique keys and measure the resulting join fan-out."""
    return stations.find_key_collisions(inputs.STATION_HOURS.read(spark, data_dir))


KEY_COLLISIONS_SQL = f"""
SELECT latitude, longitude, count(DISTINCT (country, {sql.STATION})) AS n_locations,
       count(*) AS n_facts, n_locations * n_facts AS n_joined,
       count(DISTINCT idx_record_ts) FILTER (n_at_time > 1) AS n_repeated_times
FROM (
    SELECT *, count(*) OVER (PARTITION BY latitude, longitude, idx_record_ts) AS n_at_time
    FROM station_hours)
GROUP BY 1, 2 HAVING n_locations > 1 OR n_repeated_times > 0"""


def insufficient_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count station hours with an AQI of 0 by reason, per city and day."""
    return stations.summarize_insufficient_data(
        inputs.STATION_HOURS.read(spark, data_dir)
    )


INSUFFICIENT_DATA_SQL = f"""
SELECT idx_record_ts::DATE AS measurement_date, state, city, count(*) AS n_rows,
       count(*) FILTER (pm AND gases >= 2) AS n_scored,
       count(*) FILTER (NOT pm AND gases >= 2) AS n_no_pm,
       count(*) FILTER (pm AND gases < 2) AS n_few_gases,
       count(*) FILTER (NOT pm AND gases < 2) AS n_neither,
       count(*) FILTER (pm25_avg > 0 AND pm10_avg > 0 AND gases = 1) AS n_near_miss
FROM (SELECT *, pm25_avg > 0 OR pm10_avg > 0 AS pm, {sql.count_nonzero_gases()} AS gases FROM station_hours)
GROUP BY ALL"""


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sensors that reported the same value for at least twelve consecutive hours."""
    return stations.find_stuck_runs(inputs.STATION_HOURS.read(spark, data_dir))


STUCK_RUNS_SQL = f"""
WITH hourly AS (
    SELECT {sql.STATION}, pollutant, date_trunc('hour', idx_record_ts) AS h, max(reading) AS reading
    FROM {_SENSOR_READINGS} GROUP BY ALL
), runs AS (
    SELECT *, h - INTERVAL 1 HOUR
              * row_number() OVER (PARTITION BY {sql.STATION}, pollutant, reading ORDER BY h) AS run
    FROM hourly WHERE reading > 0
)
SELECT {sql.STATION}, pollutant, min(h) AS run_start, max(h) AS run_end,
       count(*) AS n_hours, reading
FROM runs GROUP BY {sql.STATION}, pollutant, reading, run HAVING n_hours >= 12"""


def station_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods when a station did not report while the feed was running."""
    return stations.find_outages(inputs.STATION_HOURS.read(spark, data_dir))


OUTAGES_SQL = f"""
WITH present AS (SELECT DISTINCT {sql.STATION}, idx_record_ts AS t FROM station_hours),
grid AS (FROM (SELECT DISTINCT {sql.STATION} FROM present), (SELECT DISTINCT t FROM present)),
marked AS (
    SELECT g.*, p.t IS NULL AS is_missed,
           count(p.t) OVER (PARTITION BY g.state, g.city, g.station ORDER BY g.t) AS n_seen
    FROM grid g LEFT JOIN present p ON {sql.null_safe_equal(sql.STATION + ", t", "g", "p")}
)
SELECT {sql.STATION}, min(t) AS outage_start, max(t) AS outage_end, count(*) AS n_missed,
       max(t) = (SELECT max(t) FROM present) AS is_ongoing
FROM marked WHERE is_missed AND n_seen > 0 GROUP BY {sql.STATION}, n_seen HAVING n_missed >= 3"""


def zero_fill_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much zero-filling missing readings lowers each city's daily means."""
    return stations.zero_fill_bias(inputs.STATION_HOURS.read(spark, data_dir))


ZERO_FILL_BIAS_SQL = f"""
SELECT idx_record_ts::DATE AS measurement_date, state, city, pollutant, count(*) AS n_rows,
       count(*) FILTER (reading = 0) AS n_missing, avg(reading) AS mean_filled,
       avg(nullif(reading, 0)) AS mean_reported, mean_filled - mean_reported AS bias
FROM {_SENSOR_READINGS} GROUP BY 1, 2, 3, 4"""


def station_city_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find PM2.5 outliers relative to the city median in the same snapshot."""
    return stations.find_city_outliers(inputs.STATION_HOURS.read(spark, data_dir))


CITY_OUTLIERS_SQL = f"""
SELECT idx_record_ts, {sql.STATION}, pm25_avg, median(pm25_avg) OVER snapshot AS city_median,
       count(*) OVER snapshot AS n_readings,
       CASE WHEN pm25_avg > city_median THEN 'high' ELSE 'low' END AS direction
FROM station_hours WHERE pm25_avg > 0
WINDOW snapshot AS (PARTITION BY idx_record_ts, state, city)
QUALIFY n_readings >= 3 AND (pm25_avg > 2 * city_median OR 2 * pm25_avg < city_median)"""


def reconcile_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile loaded records with published facts per day, counting exclusions by reason."""
    return layers.count_record_outcomes(inputs.RAW_SNAPSHOTS.read(spark, data_dir))


RECORD_FATES_SQL = f"""
WITH readings AS MATERIALIZED {sql.cleaned_readings("raw_snapshots")}, chosen AS (
    SELECT *, coalesce(pollutant_id IN ({sql.for_each_pollutant("'{id}'")}), false) AS is_known,
           row_number() OVER (
               PARTITION BY idx_record_ts, {sql.LOCATION}, pollutant_id
               ORDER BY pollutant_avg DESC NULLS LAST) = 1 AS is_chosen
    FROM readings
), events AS (
    SELECT idx_record_ts, CASE
        WHEN NOT is_known THEN 'n_unknown_pollutant'
        WHEN bool_or(is_known AND is_chosen AND {sql.reading_value("pollutant_avg")} IS NULL)
             OVER (PARTITION BY idx_record_ts, {sql.LOCATION}) THEN 'n_in_unreadable_row'
        WHEN NOT is_chosen THEN 'n_repeated'
        WHEN coalesce(pollutant_avg, 'NA') = 'NA' THEN 'n_missing'
        ELSE 'n_published' END AS event
    FROM chosen
    UNION ALL SELECT idx_record_ts, 'n_files' FROM raw_snapshots
    UNION ALL SELECT idx_record_ts, 'n_records' FROM {sql.exploded_records("raw_snapshots")}
    UNION ALL SELECT idx_record_ts, 'n_superseded'
    FROM {sql.exploded_records(sql.ranked_files("raw_snapshots"))} WHERE file_rank > 1
    UNION ALL SELECT idx_record_ts, 'n_bad_coordinates'
    FROM {sql.current_records("raw_snapshots")} WHERE NOT ({sql.HAS_VALID_COORDINATES})
    UNION ALL SELECT idx_record_ts, unnest(['n_facts', if({sql.has_sufficient_data()}, 'n_scored', NULL)])
    FROM {sql.transformed_readings("readings")}
)
PIVOT (SELECT idx_record_ts::DATE AS measurement_date, event FROM events)
ON event IN ('n_files', 'n_records', 'n_superseded', 'n_bad_coordinates', 'n_unknown_pollutant',
             'n_in_unreadable_row', 'n_repeated', 'n_missing', 'n_published', 'n_facts', 'n_scored')
USING count(*)"""
