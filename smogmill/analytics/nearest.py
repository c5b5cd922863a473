"""K-nearest-neighbour search over sites, using a top-down traversal of a spatial index.

The index divides space into cubes, each with 16 x 16 x 16 children. Every site gets a search radius
guaranteed to contain its nearest neighbours, and starts from the few cubes of that size which the
radius overlaps. Candidate pairs come only from sparse cubes. A dense cube is expanded into the
children within range, and children with enough sites tighten the radius. An isolated site is thus
compared only with the edge of a distant cluster, and no cube becomes a hot join key.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    conv,
    explode,
    flatten,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    log2,
    row_number,
    sequence,
    shiftright,
    sort_array,
    sqrt,
    struct,
    when,
)

from smogmill.functions import geo
from smogmill.operators.ordering import ascending, number_rows
from smogmill.schema import COORDINATES
from smogmill.sources.scratch import Workspace, materialize_as_parquet

DEFAULT_N_NEIGHBOURS = 3
SITES_PER_CUBE = 64

_NEIGHBOUR_COLUMNS = ("neighbour_latitude", "neighbour_longitude")
_AXES = ("x", "y", "z")
_CUBE_KEY = ["level", *_AXES]
_BITS_PER_LEVEL = 4
# Sites in the same leaf cube are less than a millimetre apart; top-level cubes cover the globe.
_MIN_CUBE_SIDE_KM = 2.0**-21
_TOP_LEVEL = 9
# Pad search bounds by a millimetre so that rounding cannot exclude a point on the boundary.
_TOLERANCE_KM = 1e-6


def find_nearest_sites(
    station_hours: DataFrame, k: int = DEFAULT_N_NEIGHBOURS
) -> DataFrame:
    """Find each site's `k` nearest neighbours, with no distance limit, accurate to a millimetre."""
    sites = station_hours.select(*COORDINATES).where(geo.is_valid_site()).distinct()
    rank_window = Window.partitionBy(*COORDINATES).orderBy(
        "distance_km", *_NEIGHBOUR_COLUMNS
    )
    with Workspace(station_hours.sparkSession) as workspace:
        return materialize_as_parquet(
            find_candidate_pairs(workspace, sites, k)
            .withColumn("distance_km", _distance_to_neighbour())
            .withColumn("neighbour_rank", row_number().over(rank_window))
            .where(col("neighbour_rank") <= k)
            .select(*COORDINATES, "neighbour_rank", *_NEIGHBOUR_COLUMNS, "distance_km")
        )


def find_candidate_pairs(workspace: Workspace, sites: DataFrame, k: int) -> DataFrame:
    """Pair each distinct site with a superset of its `k` nearest neighbours."""
    sites = workspace.table(_with_search_radius(sites, k))
    cubes = workspace.table(_build_cube_index(sites, k))
    frontier = _find_initial_search_cubes(sites)
    sparse_matches = []
    while True:
        matches = workspace.table(
            frontier.join(cubes.select(*_CUBE_KEY, "is_crowded"), _CUBE_KEY)
        )
        sparse_matches.append(matches.where("NOT is_crowded"))
        if matches.where("is_crowded").isEmpty():
            break
        frontier = _expand_dense_cubes(matches.where("is_crowded"), cubes)
    return (
        reduce(DataFrame.unionByName, sparse_matches)
        .join(cubes.select(*_CUBE_KEY, "residents"), _CUBE_KEY)
        .select(*COORDINATES, inline("residents"))
        .where(struct(*COORDINATES) != struct(*_NEIGHBOUR_COLUMNS))
    )


def _build_cube_index(sites: DataFrame, k: int) -> DataFrame:
    """Index non-empty cubes: `children` for dense ones (`is_crowded`), `residents` for the rest."""
    leaf_coords = {
        name: floor(axis / _MIN_CUBE_SIDE_KM)
        for name, axis in _cartesian_position().items()
    }
    # Co-located sites (e.g. at a pole) tie on distance, so only the first k + 1 can be neighbours.
    rank_in_leaf = row_number().over(Window.partitionBy(*_AXES).orderBy(*COORDINATES))
    site_struct = struct(
        *(
            col(source).alias(target)
            for source, target in zip(COORDINATES, _NEIGHBOUR_COLUMNS)
        )
    )
    nodes = (
        sites.withColumns(leaf_coords)
        .withColumn("rank", rank_in_leaf)
        .where(col("rank") <= k + 1)
        .select(*_AXES, lit(1).alias("n_sites"), array(site_struct).alias("residents"))
    )
    is_dense = F.sum("n_sites") > max(SITES_PER_CUBE, k + 1)
    child = struct(*_AXES, (col("n_sites") > k).alias("holds_enough"))
    levels = []
    for level in range(_TOP_LEVEL + 1):
        parent_coords = {
            name: shiftright(name, _BITS_PER_LEVEL if level else 0) for name in _AXES
        }
        nodes = (
            nodes.withColumns({"child": child, **parent_coords})
            .groupBy(*_AXES)
            .agg(
                F.sum("n_sites").alias("n_sites"),
                is_dense.alias("is_crowded"),
                when(is_dense, collect_list("child")).alias("children"),
                when(~is_dense, flatten(collect_list("residents"))).alias("residents"),
            )
        )
        levels.append(nodes.withColumn("level", lit(level)))
    return reduce(DataFrame.union, levels)


def _find_initial_search_cubes(sites: DataFrame) -> DataFrame:
    radius = col("radius")
    level = ceil(log2(2 * radius / _MIN_CUBE_SIDE_KM) / _BITS_PER_LEVEL)
    frontier = sites.withColumn("level", least(level, lit(_TOP_LEVEL)).cast("int"))
    for name, axis in _cartesian_position().items():
        cube_range = sequence(
            floor((axis - radius) / _cube_side_km()),
            floor((axis + radius) / _cube_side_km()),
        )
        frontier = frontier.withColumn(name, explode(cube_range))
    return frontier


def _expand_dense_cubes(dense_matches: DataFrame, cubes: DataFrame) -> DataFrame:
    """Replace dense cubes with their children within range, and tighten the search radius.

    Uses Euclidean distance, which is a lower bound on great-circle distance with the same ordering.
    """
    offsets = [
        F.abs(axis - (col(name) + 0.5) * _cube_side_km())
        for name, axis in _cartesian_position().items()
    ]
    min_distance = sqrt(
        sum(greatest(offset - _cube_side_km() / 2, lit(0.0)) ** 2 for offset in offsets)
    )
    max_distance = sqrt(sum((offset + _cube_side_km() / 2) ** 2 for offset in offsets))
    site_window = Window.partitionBy(*COORDINATES)
    radius_bound = F.min(when(col("holds_enough"), max_distance + _TOLERANCE_KM))
    return (
        dense_matches.join(cubes.select(*_CUBE_KEY, "children"), _CUBE_KEY)
        .select(
            *COORDINATES,
            "radius",
            (col("level") - 1).alias("level"),
            inline("children")
        )
        .where(min_distance <= col("radius"))
        .withColumn("radius", least("radius", radius_bound.over(site_window)))
        .where(min_distance <= col("radius"))
        .drop("holds_enough")
    )


def _cartesian_position() -> dict[str, Column]:
    return dict(zip(_AXES, geo.to_cartesian_km(*map(col, COORDINATES))))


def _cube_side_km() -> Column:
    return _MIN_CUBE_SIDE_KM * F.pow(2**_BITS_PER_LEVEL, "level")


def _distance_to_neighbour() -> Column:
    return geo.distance_km(
        *(col(name).cast("double") for name in (*COORDINATES, *_NEIGHBOUR_COLUMNS))
    )


def _with_search_radius(sites: DataFrame, k: int) -> DataFrame:
    """Add `radius`: the distance to the k-th nearest of each site's Z-order curve neighbours."""
    ordered_sites = number_rows(_with_z_order(sites), ascending("z_order"), "position")
    offsets = [offset for offset in range(-k, k + 1) if offset]
    neighbour_position = explode(
        array(*(col("position") + offset for offset in offsets))
    )
    neighbours = ordered_sites.withColumnsRenamed(
        dict(zip(COORDINATES, _NEIGHBOUR_COLUMNS))
    )
    distances = sort_array(collect_list(_distance_to_neighbour()))
    max_radius = lit(math.pi * geo.EARTH_RADIUS_KM)
    return (
        ordered_sites.select(*COORDINATES, neighbour_position.alias("position"))
        .join(neighbours, "position")
        .groupBy(*COORDINATES)
        .agg(
            (coalesce(get(distances, k - 1), max_radius) + _TOLERANCE_KM).alias(
                "radius"
            )
        )
    )


def _with_z_order(sites: DataFrame) -> DataFrame:
    """Add `z_order` by interleaving the coordinates' bits, which preserves spatial locality."""
    # Parsing binary digits as base 4 moves bit i to bit 2i.
    lat_bits, lon_bits = (
        conv(F.bin(quantized), 4, 10) for quantized in geo.quantize_coordinates()
    )
    return sites.withColumn(
        "z_order", lat_bits.cast("bigint") * 2 + lon_bits.cast("bigint")
    )
