"""Schema definitions for the feed: pollutants, column groups and column types."""

from typing import NamedTuple


class Pollutant(NamedTuple):
    """A pollutant's feed ID, column name, result label and chart label."""

    feed_id: str
    column: str
    label: str
    chart_label: str
    is_particle: bool = False


# The seven AQI pollutants. Ties for the prominent pollutant go to the earlier entry.
POLLUTANTS = (
    Pollutant("PM2.5", "pm25_avg", "PM25", "PM2.5", is_particle=True),
    Pollutant("PM10", "pm10_avg", "PM10", "PM10", is_particle=True),
    Pollutant("SO2", "so2_avg", "SO2", "SO2"),
    Pollutant("NO2", "no2_avg", "NO2", "NO2"),
    Pollutant("NH3", "nh3_avg", "NH3", "NH3"),
    Pollutant("CO", "co_avg", "CO", "CO"),
    Pollutant("OZONE", "o3_avg", "O3", "O3"),
)

# The fields of one record in a snapshot document.
RECORD_FIELDS = (
    "country",
    "state",
    "city",
    "station",
    "last_update",
    "latitude",
    "longitude",
    "pollutant_id",
    "pollutant_min",
    "pollutant_max",
    "pollutant_avg",
)

TIME = "idx_record_ts"
DATE = "measurement_date"
VALUES = tuple(pollutant.column for pollutant in POLLUTANTS)
SCORES = ("prominent_pollutant", "aqi")
COORDINATES = ("latitude", "longitude")
CITY = ("country", "state", "city")
STATE_CITY = ("state", "city")
STATION = (*STATE_CITY, "station")
LOCATION = (*CITY, "station", *COORDINATES)
READING = ("pollutant_id", "pollutant_max", "pollutant_min", "pollutant_avg")
LINEAGE = ("_stg_file_name", "_stg_file_load_ts", "_stg_file_md5", "_copy_data_ts")

Columns = dict[str, str]
"""An ordered mapping of column names to Spark SQL types."""

TIME_COLUMN: Columns = {TIME: "timestamp_ntz"}
CITY_COLUMNS: Columns = dict.fromkeys(CITY, "string")
STATION_COLUMNS: Columns = dict.fromkeys(STATION, "string")
COORDINATE_COLUMNS: Columns = dict.fromkeys(COORDINATES, "decimal(12,7)")
LOCATION_COLUMNS: Columns = CITY_COLUMNS | STATION_COLUMNS | COORDINATE_COLUMNS
READING_COLUMNS: Columns = dict.fromkeys(READING, "string")
VALUE_COLUMNS: Columns = dict.fromkeys(VALUES, "bigint")
VALUE_TEXT_COLUMNS: Columns = dict.fromkeys(VALUES, "string")
SCORE_COLUMNS: Columns = {"prominent_pollutant": "string", "aqi": "bigint"}
LINEAGE_COLUMNS: Columns = dict(
    zip(LINEAGE, ("string", "timestamp", "string", "timestamp"))
)

MEAN_TYPE = "decimal(22,6)"


def ddl(columns: Columns) -> str:
    """Format the columns as a DDL schema string for Spark readers."""
    return ", ".join(f"{name} {sql_type}" for name, sql_type in columns.items())
