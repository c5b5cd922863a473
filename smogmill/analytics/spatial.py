"""AQI interpolation and pollution region detection, using grid cells to avoid cross joins."""

import math
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asin,
    avg,
    col,
    cos,
    count,
    count_distinct,
    degrees,
    explode,
    floor,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    radians,
    sequence,
    try_divide,
    unix_date,
    when,
)

from smogmill.functions import clock, geo
from smogmill.operators import transform
from smogmill.operators.components import label_components
from smogmill.schema import COORDINATES, DATE
from smogmill.sources.scratch import checkpoint_rows

GRID_POINTS_PER_DEGREE = 10
GRID_RADIUS_KM = 25.0
GRID_MIN_DISTANCE_KM = 1.0

REGION_CELLS_PER_DEGREE = 2
REGION_AQI_THRESHOLD = 150

# Pad search bounds by a millimetre so that rounding cannot exclude a point on the boundary.
_TOLERANCE_KM = 1e-6
# Exceeds the range of a region cell's row or column index for any decimal(12,7) coordinate.
_AXIS_SIZE = 2**20


def interpolate_aqi_grid(
    station_hours: DataFrame, radius_km: float = GRID_RADIUS_KM
) -> DataFrame:
    """Interpolate daily AQI onto a 0.1-degree grid by inverse distance weighting (power 2).

    Each site's daily mean is exploded to the few grid points within `radius_km`, avoiding a join.
    """
    latitude, longitude = (col(name).cast("double") for name in COORDINATES)
    site_days = (
        transform.filter_with_aqi(station_hours.where(geo.is_valid_site()))
        .groupBy(clock.measurement_date(), *COORDINATES)
        .agg(avg("aqi").alias("site_aqi"))
    )

    scale = GRID_POINTS_PER_DEGREE
    angular_radius = (radius_km + _TOLERANCE_KM) / geo.EARTH_RADIUS_KM
    grid_rows = sequence(
        greatest(
            floor((latitude - math.degrees(angular_radius)) * scale), lit(-90 * scale)
        ),
        least(
            floor((latitude + math.degrees(angular_radius)) * scale), lit(90 * scale)
        ),
    )
    # A circle's longitude range widens towards the poles, and is 360 degrees if it covers a pole.
    sin_half_width = try_divide(lit(math.sin(angular_radius)), cos(radians(latitude)))
    half_width = when(sin_half_width < 1, degrees(asin(sin_half_width))).otherwise(180)
    west = floor((longitude - half_width) * scale)
    east = least(floor((longitude + half_width) * scale), west + 360 * scale - 1)

    row, column = col("grid_row"), col("grid_col")
    distance = col("distance")
    weight = 1 / F.pow(greatest(distance, lit(GRID_MIN_DISTANCE_KM)), 2)
    return (
        site_days.withColumn("grid_col", explode(sequence(west, east)))
        .withColumn("grid_row", explode(grid_rows))
        .withColumn(
            "grid_col", pmod(column + 180 * scale, lit(360 * scale)) - 180 * scale
        )
        .withColumn(
            "distance",
            geo.distance_km(latitude, longitude, row / scale, column / scale),
        )
        .where(distance <= radius_km)
        .groupBy(
            DATE,
            row.cast("int").alias("grid_row"),
            column.cast("int").alias("grid_col"),
        )
        .agg(
            count("*").alias("n_sites"),
            (F.sum(weight * col("site_aqi")) / F.sum(weight)).alias("aqi_estimate"),
        )
    )


def pollution_regions(
    station_hours: DataFrame, aqi_threshold: int = REGION_AQI_THRESHOLD
) -> DataFrame:
    """Find spatiotemporal connected components of half-degree cells with a high daily mean AQI."""
    row, column = (floor(col(name) * REGION_CELLS_PER_DEGREE) for name in COORDINATES)
    # Node IDs encode date, row and column, so each neighbour is at a fixed offset.
    epoch_day = unix_date(DATE).cast("bigint")
    node_id = (epoch_day * _AXIS_SIZE + col("row")) * _AXIS_SIZE + col("col")
    polluted_cells = checkpoint_rows(
        transform.filter_with_aqi(station_hours.where(geo.has_position()))
        .withColumns({"row": row.cast("int"), "col": column.cast("int")})
        .groupBy(clock.measurement_date(), "row", "col")
        .agg(
            F.sum("aqi").alias("total"),
            count("*").alias("n_rows"),
            F.max("aqi").alias("peak"),
        )
        .where(col("total") > col("n_rows") * aqi_threshold)
        .select(node_id.alias("node"), DATE, "row", "col", "peak")
    )

    offsets = (
        (d * _AXIS_SIZE + r) * _AXIS_SIZE + c
        for d, r, c in product((-1, 0, 1), repeat=3)
    )
    forward_neighbours = array(
        *(col("node") + offset for offset in offsets if offset > 0)
    )
    candidate_edges = polluted_cells.select(
        col("node").alias("a"), explode(forward_neighbours).alias("b")
    )
    edges = candidate_edges.join(polluted_cells.select(col("node").alias("b")), "b")
    return (
        label_components(polluted_cells, edges)
        .groupBy("component")
        .agg(
            F.min(DATE).alias("start_date"),
            min_by("row", "node").alias("seed_row"),
            min_by("col", "node").alias("seed_col"),
            F.max(DATE).alias("end_date"),
            count("*").alias("n_cell_days"),
            count_distinct("row", "col").alias("n_cells"),
            F.max("peak").alias("peak_aqi"),
        )
        .drop("component")
    )
