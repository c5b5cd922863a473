"""Streaming jobs for city-level tables: hourly AQI and sliding-window PM2.5 averages."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, window
from pyspark.sql.streaming import StreamingQuery

from smogmill.functions import clock, keys
from smogmill.operators import star
from smogmill.plans import backlog, derive
from smogmill.schema import STATE_CITY, TIME
from smogmill.sources import tables
from smogmill.sources.warehouse import Warehouse, collect_distinct_dates
from smogmill.streaming import runner

WINDOW_LENGTH = "24 hours"
WINDOW_SLIDE = "6 hours"

_DAY = timedelta(days=1)


def keep_city_hours(
    hours: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain the hourly city table and the location dimension from a stream of station hours.

    A late-arriving location name also applies to earlier readings at the same coordinates, so
    previously written hours can change.
    """
    if warehouse.has(tables.STATION_HOURS):
        raise ValueError(
            f"the city hours in {warehouse.root} follow its stored station hours"
        )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        backlog.add(warehouse, collect_distinct_dates(batch))
        keyed = batch.withColumn("location_fk", keys.location_key())
        warehouse.append(tables.ARRIVED_STATION_HOURS, keyed, batch_id)

        dates = backlog.get_pending_dates(warehouse)
        station_hours = warehouse.read(tables.ARRIVED_STATION_HOURS, dates)
        warehouse.replace(
            tables.LOCATION_DAYS, star.get_location_days(station_hours), dates
        )
        locations = derive.build_current_locations(warehouse)
        derive.store_city_hours(
            warehouse, tables.ARRIVED_STATION_HOURS, locations, dates
        )
        derive.store_locations(warehouse, locations)
        backlog.clear(warehouse)

    return runner.start("city_hours", hours, warehouse, write_batch, interval)


def keep_sliding_pm(
    hours: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain each city's average PM2.5 over 24-hour windows that slide every six hours.

    Readings are pre-aggregated into six-hour panes, so only panes expand into their four windows.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        dates = collect_distinct_dates(batch)
        warehouse.append(tables.CITY_PM_PANES, _aggregate_panes(batch), batch_id)
        start_dates = dates | {day - _DAY for day in dates}
        pane_dates = start_dates | {day + _DAY for day in dates}
        windows = _aggregate_windows(warehouse.read(tables.CITY_PM_PANES, pane_dates))
        affected_windows = windows.where(
            clock.measurement_date("window_start").isin(*start_dates)
        )
        warehouse.replace(tables.CITY_PM_WINDOWS, affected_windows, start_dates)

    pm25_readings = hours.where(col("pm25_avg") > 0).select(
        TIME, *STATE_CITY, "pm25_avg"
    )
    return runner.start("sliding_pm", pm25_readings, warehouse, write_batch, interval)


def _aggregate_panes(readings: DataFrame) -> DataFrame:
    totals = readings.groupBy(*STATE_CITY, window(TIME, WINDOW_SLIDE)).agg(
        count("*").alias("n_readings"),
        F.sum("pm25_avg").alias("sum_pm25"),
        F.max("pm25_avg").alias("max_pm25"),
    )
    return totals.withColumn("pane_start", col("window.start"))


def _aggregate_windows(panes: DataFrame) -> DataFrame:
    totals = panes.groupBy(
        *STATE_CITY, window("pane_start", WINDOW_LENGTH, WINDOW_SLIDE)
    ).agg(
        F.sum("n_readings").alias("n_readings"),
        (F.sum("sum_pm25") / F.sum("n_readings")).alias("mean_pm25"),
        F.max("max_pm25").alias("max_pm25"),
    )
    return totals.withColumns(
        {"window_start": col("window.start"), "window_end": col("window.end")}
    )
