"""SQL fragments shared by the reference queries (DuckDB dialect).

The business rules are reimplemented here rather than imported, so that the tests compare two
independent implementations of each rule.
"""

LOCATION = "country, state, city, station, latitude, longitude"
COORDINATES = "latitude, longitude"
STATION = "state, city, station"
LINEAGE = "_stg_file_name, _stg_file_load_ts, _stg_file_md5, _copy_data_ts"
VALUES = "pm25_avg, pm10_avg, so2_avg, no2_avg, nh3_avg, co_avg, o3_avg"
LABELS = "PM25, PM10, SO2, NO2, NH3, CO, O3"
FEED_IDS = "PM2.5, PM10, SO2, NO2, NH3, CO, OZONE"

LATEST_FILE_ORDER = """_stg_file_load_ts DESC NULLS FIRST, _stg_file_name DESC NULLS FIRST,
    _stg_file_md5 DESC NULLS FIRST, id DESC"""


def for_each_pollutant(template: str, separator: str = ", ") -> str:
    """Render the template for each pollutant, substituting `{v}`, `{label}` and `{id}`."""
    pollutants = zip(*(names.split(", ") for names in (VALUES, LABELS, FEED_IDS)))
    return separator.join(
        template.replace("{v}", column)
        .replace("{label}", label)
        .replace("{id}", feed_id)
        for column, label, feed_id in pollutants
    )


def null_safe_equal(columns: str, left: str, right: str) -> str:
    """Build a null-safe join condition on `columns` between two table aliases."""
    return " AND ".join(
        f"{left}.{c} IS NOT DISTINCT FROM {right}.{c}" for c in columns.split(", ")
    )


def is_numeric(expr: str) -> str:
    """Build a predicate that checks whether a reading is numeric."""
    return rf"regexp_full_match({expr}, '-?[0-9]{{1,9}}(\.[0-9]+)?')"


def as_number(expr: str) -> str:
    """Return SQL that casts a reading to a decimal, or null if it is not numeric."""
    return f"CASE WHEN {is_numeric(expr)} THEN TRY_CAST({expr} AS DECIMAL(38, 25)) END"


def reading_value(expr: str) -> str:
    """Return SQL that rounds a reading to an integer, with 0 if missing and null if invalid."""
    rounded = f"round({as_number(expr)})::BIGINT"
    return f"CASE WHEN coalesce({expr}, 'NA') = 'NA' THEN 0 ELSE {rounded} END"


def parse_feed_time(expr: str) -> str:
    """Return SQL that parses a day-first timestamp, with null for invalid input."""
    pattern = r"\d{1,2}-\d{1,2}-\d{4} \d{1,2}:\d{1,2}:\d{1,2}"
    parsed = f"try_strptime({expr}, '%d-%m-%Y %H:%M:%S')"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN {parsed} END"


def calendar_columns(timestamp: str, hour_offset: int) -> str:
    """Build the year, month, quarter, day and hour columns for a timestamp."""
    parts = (
        f"{part}({timestamp})::INT AS aqi_{part}"
        for part in ("year", "month", "quarter", "day")
    )
    return f"{', '.join(parts)}, (hour({timestamp}) + {hour_offset})::INT AS aqi_hour"


def count_nonzero_gases(template: str = "{v}") -> str:
    """Return SQL that counts the gases with a nonzero value."""
    return " + ".join(
        f"({template} <> 0)::INT".replace("{v}", c) for c in VALUES.split(", ")[2:]
    )


def has_sufficient_data(template: str = "{v}") -> str:
    """Build a predicate that checks whether a row has enough data to compute the AQI."""
    pm25, pm10 = (template.replace("{v}", c) for c in ("pm25_avg", "pm10_avg"))
    return f"(({pm25} > 0 OR {pm10} > 0) AND {count_nonzero_gases(template)} >= 2)"


def prominent_pollutant(template: str = "{v}") -> str:
    """Return SQL for the label of the pollutant with the highest value."""
    branches = for_each_pollutant(f"WHEN {template} THEN '{{label}}'", " ")
    return f"CASE greatest({for_each_pollutant(template)}) {branches} END"


def aqi(template: str = "{v}") -> str:
    """Return SQL for the AQI. `template` applies only to the data sufficiency check."""
    return (
        f"CASE WHEN {has_sufficient_data(template)} THEN greatest({VALUES}) ELSE 0 END"
    )


SCORES = f"{prominent_pollutant()} AS prominent_pollutant, {aqi()} AS aqi"
COLOR = """CASE WHEN aqi <= 50 THEN '#00B150' WHEN aqi <= 100 THEN '#96CD5D'
    WHEN aqi <= 150 THEN '#FFFF00' WHEN aqi <= 200 THEN '#FFBF00' WHEN aqi <= 250 THEN '#FF0000'
    WHEN aqi <= 400 THEN '#771A83' ELSE '#96CD5D' END"""

WITH_SCORES = f"(SELECT *, {SCORES} FROM station_hours)"
SCORED_ROWS = f"(SELECT * FROM {WITH_SCORES} WHERE aqi > 0)"
LOCATIONS = f"(SELECT DISTINCT {LOCATION} FROM station_hours)"

HEADERS = f"""(
    SELECT *, CASE WHEN document IS NULL THEN 'not_json_object'
                   WHEN idx_record_ts IS NULL THEN 'bad_time'
                   WHEN record_count IS NULL THEN 'bad_total'
                   WHEN json_version IS NULL THEN 'no_version' END AS problem
    FROM (
        SELECT file_name AS _stg_file_name, modified_at AS _stg_file_load_ts,
               md5(body) AS _stg_file_md5, body AS json_data, document,
               {parse_feed_time("(document ->> '$.records[0].last_update')")} AS idx_record_ts,
               CASE WHEN regexp_full_match(document ->> 'total', '-?[0-9]+')
                    THEN TRY_CAST(document ->> 'total' AS BIGINT) END AS record_count,
               document ->> 'version' AS json_version
        FROM (
            SELECT *, CASE WHEN json_type(TRY_CAST(body AS JSON)) = 'OBJECT'
                           THEN TRY_CAST(body AS JSON) END AS document
            FROM landing_files)))"""

NEW_HEADERS = f"""(
    SELECT * FROM {HEADERS} ANTI JOIN raw_snapshots USING (_stg_file_name, _stg_file_md5))"""

HAS_VALID_COORDINATES = r"""
    regexp_full_match(coalesce(latitude, '0'), '-?[0-9]{1,4}(\.[0-9]+)?')
    AND regexp_full_match(coalesce(longitude, '0'), '-?[0-9]{1,4}(\.[0-9]+)?')"""

RAW_WITH_NEW_FILES = f"""(
    SELECT * FROM raw_snapshots
    UNION ALL BY NAME
    SELECT * EXCLUDE (document, problem) FROM {NEW_HEADERS} WHERE problem IS NULL)"""

REVISED_HOURS = """(
    SELECT * FROM station_hours ANTI JOIN snapshot_revisions USING (idx_record_ts)
    UNION ALL BY NAME
    SELECT * FROM snapshot_revisions
    QUALIFY delivered_at = max(delivered_at) OVER (PARTITION BY idx_record_ts))"""


def ranked_files(raw_table: str) -> str:
    """Build a subquery that ranks the raw files within each snapshot, latest first."""
    rank = (
        f"row_number() OVER (PARTITION BY idx_record_ts ORDER BY {LATEST_FILE_ORDER})"
    )
    return f"(SELECT *, {rank} AS file_rank FROM {raw_table})"


def exploded_records(raw_table: str) -> str:
    """Build a subquery that explodes each raw file's records array into a `record` column."""
    records_array = "json_extract(TRY_CAST(json_data AS JSON), '$.records[*]')"
    return f"(SELECT * EXCLUDE (json_data), unnest({records_array}) AS record FROM {raw_table})"


def current_records(raw_table: str) -> str:
    """Build a subquery for the records in each snapshot's latest file, with fields as strings."""

    def extract_fields(names: str) -> str:
        return ", ".join(f"record ->> '{name}' AS {name}" for name in names.split(", "))

    return f"""(
        SELECT id, idx_record_ts, {extract_fields(LOCATION)},
               {extract_fields("pollutant_id, pollutant_max, pollutant_min, pollutant_avg")}, {LINEAGE}
        FROM {exploded_records(f"(SELECT * FROM {ranked_files(raw_table)} WHERE file_rank = 1)")})"""


def cleaned_readings(raw_table: str) -> str:
    """Build a subquery for the current readings, with coordinates validated and cast to decimal."""
    return f"""(
        SELECT * REPLACE (round(latitude::DECIMAL(38, 25), 7)::DECIMAL(12, 7) AS latitude,
                          round(longitude::DECIMAL(38, 25), 7)::DECIMAL(12, 7) AS longitude)
        FROM {current_records(raw_table)} WHERE {HAS_VALID_COORDINATES})"""


def pivoted_readings(readings_table: str) -> str:
    """Build a subquery that pivots readings to a string column per pollutant and counts them."""
    pivot_columns = for_each_pollutant(
        "max(pollutant_avg) FILTER (pollutant_id = '{id}') AS {v}"
    )
    return f"""(
        SELECT idx_record_ts, {LOCATION}, {pivot_columns}, count(*) AS n_records
        FROM {readings_table} GROUP BY ALL)"""


def transformed_readings(readings_table: str) -> str:
    """Build a subquery that transforms readings into station hours, with a record count."""
    value_columns = for_each_pollutant(reading_value("{v}") + " AS {v}")
    return f"""(
        SELECT * FROM (
            SELECT * REPLACE (replace(state, '_', ' ') AS state, {value_columns}) FROM {pivoted_readings(readings_table)})
        WHERE {for_each_pollutant("{v} IS NOT NULL", " AND ")})"""


def join_locations(hours_table: str, key: str = COORDINATES) -> str:
    """Build a subquery that joins each station hour to every location with the same join key."""
    return f"""(
        SELECT h.idx_record_ts AS measurement_time, l.*, {VALUES}
        FROM {hours_table} h JOIN (SELECT DISTINCT {LOCATION} FROM {hours_table}) l ON {null_safe_equal(key, "h", "l")})"""


def _rounded_ratio(numerator: str, denominator: str) -> str:
    return f"(sign({numerator}) * ((2 * abs({numerator}) + {denominator}) // (2 * {denominator})))::BIGINT"


def _scaled_hourly_means(hours_table: str, key: str = COORDINATES) -> str:
    means = for_each_pollutant(
        _rounded_ratio("sum({v}) * 1000000", "count(*)") + " AS {v}"
    )
    return f"""(
        SELECT measurement_time, country, state, city, {means}
        FROM {join_locations(hours_table, key)} GROUP BY ALL)"""


def city_hours(hours_table: str = "station_hours") -> str:
    """Build the hourly city subquery. Means use integer arithmetic as DuckDB's `avg` is a float."""
    means = for_each_pollutant("({v} * 0.000001)::DECIMAL(22, 6) AS {v}")
    return f"""(
        SELECT *, {prominent_pollutant("round({v})")} AS prominent_pollutant,
               ({aqi("round({v})")})::DECIMAL(22, 6) AS aqi
        FROM (SELECT * REPLACE ({means}) FROM {_scaled_hourly_means(hours_table)}))"""


def city_days(hours_table: str = "station_hours", key: str = COORDINATES) -> str:
    """Build the daily city subquery."""
    means = for_each_pollutant(
        _rounded_ratio("sum({v})", "count(*) * 1000000") + " AS {v}"
    )
    return f"""(
        SELECT *, {SCORES}
        FROM (
            SELECT measurement_time::DATE AS measurement_date, country, state, city, {means}
            FROM {_scaled_hourly_means(hours_table, key)} GROUP BY ALL))"""


def city_days_from_raw(raw_table: str) -> str:
    """Build a complete query that computes the daily city table from a raw table."""
    hours_subquery = transformed_readings(cleaned_readings(raw_table))
    return f"WITH hours AS MATERIALIZED {hours_subquery} SELECT * FROM {city_days('hours')}"
