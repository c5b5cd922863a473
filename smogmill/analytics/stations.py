"""Per-station time series, and entity resolution for stations whose names change."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    lead,
    lit,
    posexplode,
    sequence,
    struct,
    try_divide,
    when,
)

from smogmill.functions import clock, geo
from smogmill.operators.components import label_components
from smogmill.operators.joins import join_null_safe
from smogmill.operators.ordering import ascending, number_rows
from smogmill.operators.partitions import repartition_by_keys
from smogmill.schema import COORDINATES, LOCATION, STATION, TIME

# Each entry is (output column, input column, window length in hours).
ROLLING_MEAN_SPECS = (
    ("pm25_24h", "pm25_avg", 24),
    ("pm10_24h", "pm10_avg", 24),
    ("co_8h", "co_avg", 8),
    ("o3_8h", "o3_avg", 8),
)
MAX_FILL_GAP_HOURS = 6

_BLOCK_HOURS = 14 * 24


def compute_rolling_means(station_hours: DataFrame) -> DataFrame:
    """Compute trailing means of positive values for each station and snapshot time.

    Each station's history is split into 14-day blocks, each with a copy of the preceding day, to
    bound the window partition size. A rolling sum is the difference of two cumulative sums,
    regardless of how many rows the window contains.
    """
    max_window_hours = max(window_hours for _, _, window_hours in ROLLING_MEAN_SPECS)
    first_block = floor(clock.hour_number() / _BLOCK_HOURS)
    last_block = floor((clock.hour_number() + max_window_hours) / _BLOCK_HOURS)
    blocks = posexplode(sequence(first_block, last_block)).alias("_copy", "_block")
    positive_values = {
        column: when(col(column) > 0, col(column))
        for _, column, _ in ROLLING_MEAN_SPECS
    }
    snapshot_totals = (
        repartition_by_keys(
            station_hours.select("*", blocks),
            *STATION,
            "_block",
            n_rows=station_hours.count(),
        )
        .groupBy(*STATION, "_block", "_copy", TIME)
        .agg(
            *(
                F.sum(expr).alias(f"{column}_sum")
                for column, expr in positive_values.items()
            ),
            *(
                count(expr).alias(f"{column}_count")
                for column, expr in positive_values.items()
            ),
        )
        .withColumn("_micros", clock.epoch_micros())
    )
    block_window = Window.partitionBy(*STATION, "_block").orderBy("_micros")

    def rolling_sum(name: str, window_hours: int) -> Column:
        def cumulative_sum(lag_micros: int) -> Column:
            frame = block_window.rangeBetween(Window.unboundedPreceding, -lag_micros)
            return coalesce(F.sum(name).over(frame), lit(0))

        return cumulative_sum(0) - cumulative_sum(window_hours * clock.MICROS_PER_HOUR)

    means = {
        name: try_divide(
            rolling_sum(f"{column}_sum", window_hours),
            rolling_sum(f"{column}_count", window_hours),
        )
        for name, column, window_hours in ROLLING_MEAN_SPECS
    }
    means["n_pm25"] = rolling_sum("pm25_avg_count", 24)
    return (
        snapshot_totals.withColumns(means)
        .where(col("_copy") == 0)
        .select(*STATION, TIME, *means)
    )


def fill_pm25_gaps(
    station_hours: DataFrame, max_gap_hours: int = MAX_FILL_GAP_HOURS
) -> DataFrame:
    """Resample PM2.5 hourly per station, interpolating short gaps and leaving long ones null."""
    observed = (
        station_hours.where(col("pm25_avg") > 0)
        .groupBy(*STATION, clock.hour_number())
        .agg(F.max("pm25_avg").alias("value"))
    )
    hour, value = col("hour_number"), col("value")
    station_window = Window.partitionBy(*STATION).orderBy(hour)
    segments = observed.withColumns(
        {
            "length": coalesce(lead(hour).over(station_window) - hour, lit(1)),
            "rise": coalesce(lead(value).over(station_window) - value, lit(0)),
        }
    )
    step, length = col("step"), col("length")
    is_observed = step == 0
    can_interpolate = length - 1 <= max_gap_hours
    origin = (
        when(is_observed, "observed")
        .when(can_interpolate, "interpolated")
        .otherwise("missing")
    )
    return segments.withColumn("step", explode(sequence(lit(0), length - 1))).select(
        *STATION,
        clock.hour_start(hour + step).alias("hour_start"),
        when(is_observed | can_interpolate, value + col("rise") * step / length).alias(
            "pm25"
        ),
        origin.alias("origin"),
    )


def resolve_station_identities(station_hours: DataFrame) -> DataFrame:
    """Group locations into stations by transitively matching on coordinates or names.

    `identity_id` is the row number of the identity's first location in name order.
    """
    time_ranges = station_hours.groupBy(*LOCATION).agg(
        F.min(TIME).alias("first"), F.max(TIME).alias("last")
    )
    locations = number_rows(time_ranges, ascending(*LOCATION), "node")
    site_edges = _build_star_edges(locations.where(geo.has_position()), COORDINATES)
    name_edges = _build_star_edges(locations.dropna(subset=list(STATION)), STATION)
    members = label_components(locations, site_edges.union(name_edges))
    summaries = members.groupBy("component").agg(
        F.min("node").alias("identity_id"),
        count("*").alias("n_locations"),
        F.min("first").alias("first_seen"),
        F.max("last").alias("last_seen"),
        F.max(struct("last", "station"))["station"].alias("current_station"),
    )
    labelled = members.select(*LOCATION, "component")
    return join_null_safe(labelled, summaries, ["component"]).drop("component")


def _build_star_edges(locations: DataFrame, join_keys: tuple[str, ...]) -> DataFrame:
    """Link each location to the lowest node ID with the same keys, avoiding all-pairs edges."""
    min_nodes = locations.groupBy(*join_keys).agg(F.min("node").alias("b"))
    return join_null_safe(locations, min_nodes, join_keys).select(
        col("node").alias("a"), "b"
    )
