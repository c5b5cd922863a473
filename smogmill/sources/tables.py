"""Warehouse table definitions, grouped by layer."""

from dataclasses import dataclass

from smogmill.schema import (
    CITY_COLUMNS,
    COORDINATE_COLUMNS,
    DATE,
    LINEAGE_COLUMNS,
    LOCATION,
    LOCATION_COLUMNS,
    MEAN_TYPE,
    READING_COLUMNS,
    SCORE_COLUMNS,
    STATE_CITY,
    STATION_COLUMNS,
    TIME,
    TIME_COLUMN,
    VALUE_COLUMNS,
    VALUE_TEXT_COLUMNS,
    VALUES,
    Columns,
)
from smogmill.sources import inputs


@dataclass(frozen=True, eq=False)
class Table:
    """A Parquet table in a warehouse.

    Attributes:
        path: `<layer>/<name>`, relative to the warehouse root.
        columns: the declared schema.
        dated_by: the source column of the date partition; None for an unpartitioned table.
        sorted_by: the sort order within each file, which lets filters skip row groups.
        append_only: whether rows are appended in batches and never updated.
        is_compact: whether a date partition has at most a few rows per city, so fits in one file.
        holds_documents: whether rows contain documents, which can be megabytes each.
    """

    path: str
    columns: Columns
    dated_by: str | None = None
    sorted_by: tuple[str, ...] = ()
    append_only: bool = False
    is_compact: bool = False
    holds_documents: bool = False

    @property
    def layer(self) -> str:
        """The layer that the table belongs to."""
        return self.path.partition("/")[0]

    @property
    def name(self) -> str:
        """The table name without its layer prefix."""
        return self.path.partition("/")[2]


RAW = Table(
    "stage/raw_snapshots",
    inputs.RAW_SNAPSHOTS.columns,
    TIME,
    append_only=True,
    holds_documents=True,
)

READINGS = Table("clean/pollutant_readings", inputs.POLLUTANT_READINGS.columns, TIME)
STATION_HOURS = Table(
    "clean/station_hours",
    inputs.STATION_HOURS.columns | {"delivered_at": "timestamp"},
    TIME,
)

INVALID_FILES = Table(
    "quarantine/invalid_files",
    LINEAGE_COLUMNS | {"problem": "string"},
    append_only=True,
)
UNREADABLE_RECORDS = Table(
    "quarantine/unreadable_records",
    {"id": "bigint"}
    | TIME_COLUMN
    | dict.fromkeys(LOCATION, "string")
    | READING_COLUMNS
    | LINEAGE_COLUMNS,
    TIME,
)
UNREADABLE_STATION_HOURS = Table(
    "quarantine/unreadable_station_hours",
    TIME_COLUMN | LOCATION_COLUMNS | VALUE_TEXT_COLUMNS,
    TIME,
)

DATE_DIM = Table(
    "consumption/date_dim",
    {"date_pk": "bigint", "measurement_time": "timestamp_ntz"}
    | dict.fromkeys(
        ("aqi_year", "aqi_month", "aqi_quarter", "aqi_day", "aqi_hour"), "int"
    ),
    sorted_by=("date_pk",),
)
LOCATION_DIM = Table(
    "consumption/location_dim",
    {"location_pk": "bigint"} | COORDINATE_COLUMNS | CITY_COLUMNS | STATION_COLUMNS,
    sorted_by=STATE_CITY,
)
FACT = Table(
    "consumption/aqi_fact",
    dict.fromkeys(("aqi_pk", "date_fk", "location_fk"), "bigint")
    | TIME_COLUMN
    | COORDINATE_COLUMNS
    | VALUE_COLUMNS
    | SCORE_COLUMNS
    | {DATE: "date"},
    DATE,
    sorted_by=("location_fk",),
)
CITY_HOURS = Table(
    "consumption/city_hour_aqi",
    {"measurement_time": "timestamp_ntz"}
    | CITY_COLUMNS
    | dict.fromkeys(VALUES, MEAN_TYPE)
    | {"prominent_pollutant": "string", "aqi": MEAN_TYPE},
    "measurement_time",
    sorted_by=("city",),
)
CITY_DAYS = Table(
    "consumption/city_day_aqi",
    {DATE: "date"} | CITY_COLUMNS | VALUE_COLUMNS | SCORE_COLUMNS,
    DATE,
    is_compact=True,
)

STATION_SCORES = Table(
    "live/station_scores",
    inputs.STATION_HOURS.columns | SCORE_COLUMNS | {"n_records": "bigint"},
    TIME,
)
STATION_BOARD = Table(
    "live/station_board",
    STATION_COLUMNS
    | {"measurement_time": "timestamp_ntz", "aqi": "bigint", "color": "string"},
)
EPISODES = Table(
    "live/pollution_episodes",
    STATION_COLUMNS
    | dict.fromkeys(("episode_start", "episode_end"), "timestamp_ntz")
    | dict.fromkeys(("n_snapshots", "peak_aqi"), "bigint"),
    "episode_end",
)
CITY_PM_WINDOWS = Table(
    "live/city_pm_windows",
    dict.fromkeys(STATE_CITY, "string")
    | dict.fromkeys(("window_start", "window_end"), "timestamp_ntz")
    | {"n_readings": "bigint", "mean_pm25": "double", "max_pm25": "bigint"},
    "window_start",
    is_compact=True,
)

PUBLISHED = (
    *(RAW, READINGS, STATION_HOURS),
    *(INVALID_FILES, UNREADABLE_RECORDS, UNREADABLE_STATION_HOURS),
    *(DATE_DIM, LOCATION_DIM, FACT, CITY_HOURS, CITY_DAYS),
    *(STATION_SCORES, STATION_BOARD, EPISODES, CITY_PM_WINDOWS),
)

# The state layer persists incremental job state so that jobs need not rescan the full history.
SEEN_FILES = Table(
    "state/seen_files",
    {"file_name": "string", "modified_at": "timestamp", "stored_bytes": "bigint"},
    append_only=True,
)
LOCATION_DAYS = Table(
    "state/location_days", {DATE: "date"} | LOCATION_DIM.columns, DATE
)
PARTIAL_PIVOTS = Table(
    "state/partial_pivots",
    TIME_COLUMN | LOCATION_COLUMNS | VALUE_TEXT_COLUMNS | {"n_records": "bigint"},
    TIME,
    append_only=True,
)
ARRIVED_STATION_HOURS = Table(
    "state/arrived_station_hours",
    inputs.STATION_HOURS.columns | {"location_fk": "bigint"},
    TIME,
    append_only=True,
)
RED_READINGS = Table(
    "state/red_readings",
    STATION_COLUMNS | TIME_COLUMN | {"aqi": "bigint"},
    TIME,
    append_only=True,
)
EPISODE_PROGRESS = Table("state/episode_progress", EPISODES.columns, "episode_end")
CITY_PM_PANES = Table(
    "state/city_pm_panes",
    dict.fromkeys(STATE_CITY, "string")
    | {"pane_start": "timestamp_ntz"}
    | dict.fromkeys(("n_readings", "sum_pm25", "max_pm25"), "bigint"),
    "pane_start",
    append_only=True,
    is_compact=True,
)
