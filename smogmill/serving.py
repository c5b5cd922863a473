"""Serve dashboard requests, individually or in batches, using only the warehouse tables.

Panels are defined in `smogmill.operators.dashboard`. Only the partitions for the selected dates
are listed and read, and the location filters of a single request are pushed down to the scans.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from smogmill.functions import clock, scoring
from smogmill.operators import dashboard, lookups
from smogmill.operators.ordering import ascending, descending
from smogmill.operators.star import Star
from smogmill.schema import CITY_COLUMNS, DATE, VALUES
from smogmill.sources import tables
from smogmill.sources.warehouse import Dates, Warehouse, collect_distinct_dates

# Wide enough for both integer station values and decimal city means.
_PANEL_VALUE_TYPE = "decimal(25,6)"
PANEL_COLUMNS = (
    {"panel": "string", "request_id": "bigint", "list_position": "bigint"}
    | {"measurement_time": "timestamp_ntz", "measurement_hour": "int"}
    | CITY_COLUMNS
    | {"station": "string", "lat": "double", "lon": "double"}
    | {"pollutant": "string", "reading": "bigint"}
    | dict.fromkeys(VALUES, _PANEL_VALUE_TYPE)
    | {"prominent_pollutant": "string", "aqi": _PANEL_VALUE_TYPE, "color": "string"}
)


@dataclass(frozen=True)
class Dashboard:
    """Dashboard queries, sorted for display. Arguments are treated as literals, never as SQL."""

    warehouse: Warehouse
    bands: tuple[scoring.Band, ...] = scoring.BANDS

    def states(self) -> DataFrame:
        """Return the distinct states in ascending order."""
        return (
            self._rows(tables.LOCATION_DIM)
            .select("state")
            .distinct()
            .sort(ascending("state"))
        )

    def cities(self, state: str) -> DataFrame:
        """Return a state's cities in descending order."""
        locations_df = self._rows(tables.LOCATION_DIM, state=state)
        return locations_df.select("city").distinct().sort(descending("city"))

    def stations(self, state: str, city: str) -> DataFrame:
        """Return a city's stations in descending order."""
        locations_df = self._rows(tables.LOCATION_DIM, state=state, city=city)
        return locations_df.select("station").distinct().sort(descending("station"))

    def dates(self) -> DataFrame:
        """Return the dates with data for any station, latest first."""
        dates_df = self._rows(tables.DATE_DIM).select(
            clock.measurement_date("measurement_time")
        )
        return dates_df.distinct().sort(descending(DATE))

    def trend(self, state: str, city: str, station: str, day: date) -> DataFrame:
        """Return a station's pollutant values, scores and colours for a day, in time order."""
        trend_df = self._panel(dashboard.trend, state, city, station, day)
        colored_df = trend_df.withColumn("color", scoring.color(col("aqi"), self.bands))
        return colored_df.sort("measurement_time", "aqi")

    def headline(self, state: str, city: str, station: str, day: date) -> DataFrame:
        """Return the time, AQI and colour of the last row of `trend`, if any."""
        latest_df = self._panel(dashboard.headline, state, city, station, day)
        return latest_df.withColumn("color", scoring.color(col("aqi"), self.bands))

    def history(self, state: str, city: str, station: str, day: date) -> DataFrame:
        """Return a station's readings for a day, latest first."""
        return self._panel(dashboard.history, state, city, station, day).sort(
            "list_position"
        )

    def map_points(self, state: str, city: str, station: str, day: date) -> DataFrame:
        """Return the colour-coded points for a station's map and hourly AQI line chart."""
        panel_fn = partial(dashboard.map_points, bands=self.bands)
        return self._panel(panel_fn, state, city, station, day).sort("measurement_hour")

    def pollutant_series(
        self, state: str, city: str, station: str, day: date
    ) -> DataFrame:
        """Return the hourly series of all seven pollutants for a station and day."""
        series_df = self._panel(dashboard.pollutant_series, state, city, station, day)
        return series_df.sort("pollutant", "measurement_hour")

    def city_hour(self, city: str, time: datetime) -> DataFrame:
        """Return the hourly rows at a snapshot time for the first 100 cities with this name."""
        # Pass a string, because Spark would interpret a datetime in the local time zone.
        snapshot_ts = lit(time.isoformat()).cast("timestamp_ntz")
        df = self._rows(
            tables.CITY_HOURS, [time.date()], city=city, measurement_time=snapshot_ts
        )
        return df.sort(ascending("state", "country")).limit(
            lookups.ROWS_PER_CITY_LOOKUP
        )

    def city_day(self, city: str, day: date) -> DataFrame:
        """Return the daily rows on a date for all cities with this name."""
        return self._rows(tables.CITY_DAYS, [day], city=city).sort(
            ascending("state", "country")
        )

    def latest_map(self) -> DataFrame:
        """Return a colour-coded point for each station in the latest snapshot."""
        dates_df = self._rows(tables.DATE_DIM)
        (latest_date,) = dates_df.agg(
            F.max(clock.measurement_date("measurement_time"))
        ).first()
        facts_df = self._rows(tables.FACT, [latest_date] if latest_date else [])
        return dashboard.latest_map(
            Star(facts_df, dates_df, self._rows(tables.LOCATION_DIM)), self.bands
        )

    def all_panels(self, requests_df: DataFrame) -> DataFrame:
        """Return all panels for each request, plus one national map, as rows of `PANEL_COLUMNS`."""
        facts_df = self._rows(tables.FACT, collect_distinct_dates(requests_df, DATE))
        star = Star(
            facts_df, self._rows(tables.DATE_DIM), self._rows(tables.LOCATION_DIM)
        )
        readings_df = dashboard.get_selected_readings(requests_df, star)
        city_hours_df = self._rows(
            tables.CITY_HOURS, collect_distinct_dates(requests_df, "measurement_time")
        )
        panels = {
            "headline": dashboard.join_panel_to_requests(
                requests_df, dashboard.headline(readings_df)
            ),
            "station_map": dashboard.join_panel_to_requests(
                requests_df, dashboard.map_points(readings_df, self.bands)
            ),
            "history": dashboard.join_panel_to_requests(
                requests_df, dashboard.history(readings_df)
            ),
            "series": dashboard.join_panel_to_requests(
                requests_df, dashboard.pollutant_series(readings_df)
            ),
            "city_hour": lookups.lookup_city_hours(requests_df, city_hours_df),
            "national_map": self.latest_map(),
        }
        return reduce(
            DataFrame.union,
            (_align_to_panel_schema(*panel) for panel in panels.items()),
        )

    def _panel(
        self, panel_fn: Callable, state: str, city: str, station: str, day: date
    ) -> DataFrame:
        locations_df = self._rows(
            tables.LOCATION_DIM, state=state, city=city, station=station
        )
        readings_df = self._rows(tables.FACT, [day]).join(
            dashboard.get_sites(locations_df), "location_fk"
        )
        # One station-day is small, so use one partition to rank and sort it with a single shuffle.
        return panel_fn(dashboard.with_selection(readings_df).repartition(1)).drop(
            "selection"
        )

    def _rows(
        self, table: tables.Table, dates: Dates = None, **filters: object
    ) -> DataFrame:
        df = self.warehouse.read(table, dates)
        for name, value in filters.items():
            df = df.where(col(name) == value)
        return df


def _align_to_panel_schema(panel_name: str, df: DataFrame) -> DataFrame:
    missing_columns = {
        name: lit(None) for name in PANEL_COLUMNS if name not in df.columns
    }
    filled_df = df.withColumns(missing_columns | {"panel": lit(panel_name)})
    return filled_df.select(
        *(col(name).cast(sql_type) for name, sql_type in PANEL_COLUMNS.items())
    )
