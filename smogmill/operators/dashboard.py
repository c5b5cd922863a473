"""Dashboard queries: selector options, the panels for a selected station, and the national map.

Selections arrive as a table of requests, so they are treated as data and never as query text. Each
distinct selection is computed once and joined back to its requests, so duplicate selections only
add output rows. A selection without data returns no rows.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, dense_rank, lit, row_number, struct

from smogmill.functions import clock, scoring, shapes
from smogmill.operators.joins import fits_broadcast
from smogmill.operators.ordering import ascending, descending, number_rows
from smogmill.operators.partitions import repartition_by_keys
from smogmill.operators.star import Star
from smogmill.schema import COORDINATES, DATE, POLLUTANTS, SCORES, STATION, TIME, VALUES
from smogmill.sources.scratch import checkpoint_rows

SELECTION_KEY = [*STATION, DATE]
_SITE_DAY_KEY = ["location_fk", DATE]
_EXPECTED_READINGS_PER_DAY = 24


def list_states(locations: DataFrame) -> DataFrame:
    """Return the distinct states, numbered in ascending order."""
    return number_rows(
        locations.select("state").distinct(), ascending("state"), "list_position"
    )


def list_cities(locations: DataFrame) -> DataFrame:
    """Return the cities of each non-null state, numbered in descending order."""
    return _list_child_options(locations, ["state"], "city")


def list_stations(locations: DataFrame) -> DataFrame:
    """Return the stations of each non-null state and city, numbered in descending order."""
    return _list_child_options(locations, ["state", "city"], "station")


def list_dates(dates: DataFrame) -> DataFrame:
    """Return the dates with data for any station, numbered newest first."""
    days = dates.select(clock.measurement_date("measurement_time")).distinct()
    return number_rows(days, descending(DATE), "list_position")


def get_sites(locations: DataFrame) -> DataFrame:
    """Return each location's station name columns and its join key to the fact table."""
    return locations.select(*STATION, col("location_pk").alias("location_fk"))


def get_selected_readings(requests: DataFrame, star: Star) -> DataFrame:
    """Return the facts for each distinct selection, once per location that matches it by name.

    The station panels are derived from this result, so only selected rows are sorted or aggregated.
    It is partitioned by `selection`, so panel rows need no shuffle when joined to the requests.
    """
    selections = requests.select(*SELECTION_KEY).distinct()
    selected = checkpoint_rows(
        selections.join(get_sites(star.locations), list(STATION))
    )
    n_rows = selected.count() * _EXPECTED_READINGS_PER_DAY + requests.count()
    return repartition_by_keys(
        with_selection(_join_facts(selected, star.fact)), "selection", n_rows=n_rows
    )


def with_selection(df: DataFrame) -> DataFrame:
    """Add `selection`, a struct of station and date that panels use as their key."""
    return df.withColumn("selection", struct(*SELECTION_KEY))


def join_panel_to_requests(requests: DataFrame, panel: DataFrame) -> DataFrame:
    """Return a panel's rows for each request, replacing `selection` with `request_id`."""
    request_keys = with_selection(requests.dropna(subset=SELECTION_KEY)).select(
        "request_id", "selection"
    )
    # Use a shuffle hash join to avoid sorting the panel, which has far more rows than the requests.
    return request_keys.hint("shuffle_hash").join(panel, "selection").drop("selection")


def trend(readings: DataFrame) -> DataFrame:
    """Return the selected day's values and scores, with a dense rank by time as `time_rank`."""
    return readings.select(
        "selection",
        col(TIME).alias("measurement_time"),
        clock.measurement_hour(),
        dense_rank()
        .over(Window.partitionBy("selection").orderBy(TIME))
        .alias("time_rank"),
        *STATION,
        *(col(name).try_cast("decimal(10,7)").alias(name) for name in COORDINATES),
        *VALUES,
        *SCORES,
    )


def headline(readings: DataFrame) -> DataFrame:
    """Return the AQI of the selected day's latest reading, breaking ties by highest AQI."""
    latest = F.max(struct(col(TIME).alias("measurement_time"), "aqi")).alias("last")
    per_selection = readings.groupBy("selection").agg(latest)
    return per_selection.select("selection", "selection.station", "last.*")


def history(readings: DataFrame) -> DataFrame:
    """Return the selected day's readings, numbered newest first."""
    newest_first = Window.partitionBy("selection").orderBy(*descending(TIME, *VALUES))
    position = row_number().over(newest_first).cast("bigint").alias("list_position")
    return readings.select(
        "selection", position, clock.measurement_hour(), *VALUES, *SCORES
    )


def map_points(
    readings: DataFrame, bands: Sequence[scoring.Band] = scoring.BANDS
) -> DataFrame:
    """Return the coordinates, AQI and colour of each reading on the selected day."""
    return readings.select(
        "selection", clock.measurement_hour(), *_map_point_columns(bands)
    )


def pollutant_series(readings: DataFrame) -> DataFrame:
    """Unpivot the selected day to one row per reading and pollutant, with chart labels."""
    series = shapes.stack(
        {"pollutant": lit(p.chart_label), "reading": col(p.column)} for p in POLLUTANTS
    )
    return readings.select("selection", clock.measurement_hour(), series)


def get_latest_snapshot(dates: DataFrame) -> DataFrame:
    """Return a single row with the `measurement_time` of the latest snapshot."""
    return dates.agg(F.max("measurement_time").alias("measurement_time"))


def latest_map(star: Star, bands: Sequence[scoring.Band] = scoring.BANDS) -> DataFrame:
    """Return a map point per station in the latest snapshot, omitting stations absent from it."""
    latest_time = get_latest_snapshot(star.dates).scalar()
    # The date predicate is logically redundant, but enables partition pruning on a stored table.
    facts = star.fact.where(
        (col(TIME) == latest_time) & (col(DATE) == latest_time.cast("date"))
    )
    location_keys = star.locations.select(col("location_pk").alias("location_fk"))
    points = facts.join(location_keys, "location_fk")
    return points.select(
        col(TIME).alias("measurement_time"), *_map_point_columns(bands)
    )


def _join_facts(selected: DataFrame, facts: DataFrame) -> DataFrame:
    """Join the selected site days to their facts, using a hash join to avoid sorting the facts."""
    if fits_broadcast(selected):
        # Spark applies dynamic partition pruning to stored facts only if these dates are filtered.
        return (
            broadcast(selected).where(col(DATE) <= date.max).join(facts, _SITE_DAY_KEY)
        )
    n_rows = selected.count() + facts.count()
    selected, facts = (
        repartition_by_keys(side, *_SITE_DAY_KEY, n_rows=n_rows)
        for side in (selected, facts)
    )
    return selected.hint("shuffle_hash").join(facts, _SITE_DAY_KEY)


def _list_child_options(
    locations: DataFrame, parent_cols: list[str], child_col: str
) -> DataFrame:
    options = (
        locations.select(*parent_cols, child_col).dropna(subset=parent_cols).distinct()
    )
    return number_rows(
        options, descending(child_col), "list_position", within=parent_cols
    )


def _map_point_columns(bands: Sequence[scoring.Band]) -> list[Column]:
    return [
        col("latitude").cast("double").alias("lat"),
        col("longitude").cast("double").alias("lon"),
        col("aqi"),
        scoring.color(col("aqi"), bands).alias("color"),
    ]
