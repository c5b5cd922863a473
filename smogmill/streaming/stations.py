"""Streaming jobs for station-level tables: scores, latest readings and pollution episodes."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import StreamingQuery

from smogmill.functions import clock, scoring
from smogmill.operators import episodes, transform
from smogmill.operators.joins import broadcast_if_small, join_null_safe
from smogmill.schema import STATION, TIME
from smogmill.sources import tables
from smogmill.sources.scratch import checkpoint_rows
from smogmill.sources.warehouse import Dates, Warehouse, collect_distinct_dates
from smogmill.streaming import runner


def keep_station_scores(
    readings: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Pivot individual pollutant readings into scored station hours.

    A late-arriving reading can update an existing row, or delete it if the reading is invalid.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        dates = collect_distinct_dates(batch)
        warehouse.append(tables.PARTIAL_PIVOTS, transform.pivot(batch), batch_id)
        pivoted = transform.combine_pivots(warehouse.read(tables.PARTIAL_PIVOTS, dates))
        scored = transform.station_hours(pivoted).withColumns(scoring.scores())
        warehouse.replace(tables.STATION_SCORES, scored, dates)

    return runner.start("station_scores", readings, warehouse, write_batch, interval)


def keep_station_board(
    hours: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Upsert each station's latest measurement time, AQI and color into the station board.

    State is bounded to one row per station, so this job can use Spark's state store.
    """
    reading = struct(col(TIME).alias("measurement_time"), scoring.aqi().alias("aqi"))
    latest = (
        hours.groupBy(*STATION)
        .agg(F.max(reading).alias("latest"))
        .select(*STATION, "latest.*")
        .withColumn("color", scoring.color(col("aqi")))
    )

    def write_batch(batch: DataFrame, _batch_id: int) -> None:
        updates = checkpoint_rows(batch)
        warehouse.update(
            tables.STATION_BOARD,
            lambda board: join_null_safe(board, updates, STATION, "anti").unionByName(
                updates
            ),
        )

    return runner.start("station_board", latest, warehouse, write_batch, interval)


def keep_episodes(
    hours: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain the table of red-band pollution episodes, including ongoing ones.

    Each batch recomputes episodes for its stations from its earliest date onward, starting from the
    previous day's episode state, and rewrites only the date partitions that changed.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        red_readings = episodes.filter_red_band_readings(batch)
        start_date = min(collect_distinct_dates(red_readings), default=None)
        if start_date is None:
            return
        warehouse.append(tables.RED_READINGS, red_readings, batch_id)
        warehouse.recover(tables.EPISODE_PROGRESS, tables.EPISODES)

        store = _StationEpisodes(warehouse, red_readings)
        lookback_dates = {start_date - timedelta(days=1)}
        replay_dates = {
            day for day in warehouse.dates(tables.RED_READINGS) if day >= start_date
        }
        daily_states = episodes.compute_daily_states(
            store.read(tables.RED_READINGS, replay_dates),
            carried=store.read(tables.EPISODE_PROGRESS, lookback_dates),
        ).where(clock.measurement_date("episode_end") >= start_date)
        store.restate(tables.EPISODE_PROGRESS, daily_states, replay_dates)

        final_states = episodes.get_final_states(
            store.read(tables.EPISODE_PROGRESS, lookback_dates | replay_dates)
        )
        store.restate(tables.EPISODES, final_states, lookback_dates | replay_dates)

    return runner.start("episodes", hours, warehouse, write_batch, interval)


class _StationEpisodes:
    """Reads and updates the episode tables, restricted to the stations in one batch."""

    def __init__(self, warehouse: Warehouse, batch: DataFrame):
        self._warehouse = warehouse
        self._stations = broadcast_if_small(
            checkpoint_rows(batch.select(*STATION).distinct())
        )

    def read(self, table: tables.Table, dates: Dates) -> DataFrame:
        return join_null_safe(
            self._warehouse.read(table, dates), self._stations, STATION, "semi"
        )

    def restate(self, table: tables.Table, df: DataFrame, dates: Dates) -> None:
        new_df, old_df = checkpoint_rows(df.select(*table.columns)), self.read(
            table, dates
        )
        symmetric_diff = (
            new_df.union(old_df).groupBy(*table.columns).count().where("count = 1")
        )
        if changed_dates := collect_distinct_dates(symmetric_diff, "episode_end"):
            new_df = new_df.where(
                clock.measurement_date("episode_end").isin(*changed_dates)
            )

            def replace_station_rows(existing: DataFrame) -> DataFrame:
                return join_null_safe(existing, self._stations, STATION, "anti").union(
                    new_df
                )

            self._warehouse.update(table, replace_station_rows, changed_dates)
