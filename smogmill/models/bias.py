"""Estimate each station's PM2.5 bias relative to its city.

The model is log(PM2.5) = city snapshot level + station effect, fitted by least squares, so gaps
during clean or polluted hours do not distort a station's estimate. Eliminating the levels leaves a
linear system in the station effects, which is solved by the conjugate gradient method.

The system matrix is aggregated in one pass over the readings, so the cost per iteration does not
depend on the length of the history. Only cities with too many stations for a pairwise matrix keep
their station-snapshot table, from which each iteration computes the same matrix-vector product.

Each connected component of stations is an independent system with its own step sizes, and drops
out once it converges. All components share the same joins and aggregations, regardless of size.
"""

import logging
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_and,
    ceil,
    col,
    count,
    count_if,
    exp,
    explode,
    first,
    least,
    lit,
    pmod,
    sequence,
    sqrt,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from smogmill.functions import keys
from smogmill.operators.components import label_components
from smogmill.operators.joins import broadcast_if_small, join_null_safe, join_skewed
from smogmill.operators.ordering import ascending, number_rows
from smogmill.operators.partitions import repartition_by_keys
from smogmill.schema import STATE_CITY, STATION
from smogmill.session import small_tasks, temporary_settings
from smogmill.sources.scratch import Workspace, materialize_as_parquet

log = logging.getLogger(__name__)

# A component has converged when its stations' mean residuals differ by no more than this.
TOLERANCE = 1e-11
# Approximate rows per salt bucket when joining a snapshot's level back to its stations.
CELLS_PER_PART = 10_000
# A city uses a pairwise matrix only within these limits on stations and on pairs per reading.
PAIRED_STATIONS = 2_000
PAIRS_PER_READING = 16
# Approximate number of readings that one task aggregates into matrix entries.
READINGS_PER_BLOCK = 500_000

# Stored ids compress to a few bytes a row, so Spark would broadcast millions through the driver.
_DISABLE_AUTO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
_SNAPSHOTS_PER_BLOCK = 256
_SNAPSHOT_KEY = ["city_id", "snapshot"]
_SOLVER_STATE_COLUMNS = [
    "node",
    "component",
    "n_rows",
    "effect",
    "residual",
    "direction",
    "response",
]


class ConvergenceError(ArithmeticError):
    """Raised when the solver does not converge within the iteration limit."""


def estimate_bias_factors(hours: DataFrame) -> DataFrame:
    """Return each station's bias factor and the size of its connected component.

    Stations are connected by shared snapshots and are only comparable within a component, so each
    component's factors are normalised to a product of 1.
    """
    spark = hours.sparkSession
    readings = hours.where(col("pm25_avg") > 0)
    with Workspace(spark) as workspace, small_tasks(spark):
        stations = workspace.table(_assign_node_ids(readings))
        keyed_readings = join_null_safe(
            readings, broadcast_if_small(stations), STATION
        ).withColumns({"snapshot": keys.date_key(), "value": F.log("pm25_avg")})
        with temporary_settings(spark, _DISABLE_AUTO_BROADCAST):
            return materialize_as_parquet(
                _compute_factors(_fit(workspace, stations, keyed_readings))
            )


@dataclass(frozen=True)
class _Pairs:
    """Sparse system matrix with one `entry` per co-occurring station pair (`node`, `other`)."""

    rows: DataFrame

    @classmethod
    def of(cls, workspace: Workspace, readings: DataFrame, n_rows: int) -> "_Pairs":
        bucketed_df = readings.withColumn(
            "block", pmod(xxhash64("snapshot"), col("n_blocks"))
        )
        cells = _aggregate_cells(
            repartition_by_keys(bucketed_df, "city_id", "block", n_rows=n_rows), "block"
        )
        partial_sums = cells.groupBy("city_id", "block").applyInArrow(
            _aggregate_block, "node bigint, other bigint, entry double, excess double"
        )
        sums = (F.sum(name).alias(name) for name in ("entry", "excess"))
        return cls(workspace.table(partial_sums.groupBy("node", "other").agg(*sums)))

    def links(self) -> DataFrame:
        return self.rows.select(col("node").alias("a"), col("other").alias("b"))

    def observed_excess(self) -> DataFrame:
        return self.rows.where(col("node") == col("other")).select("node", "excess")

    def excess(self, effects: DataFrame) -> DataFrame:
        joined_df = self.rows.join(effects.withColumnRenamed("node", "other"), "other")
        return joined_df.groupBy("node").agg(
            F.sum(col("entry") * col("scaled")).alias("excess")
        )


@dataclass(frozen=True)
class _Cells:
    """Matrix-free system, one row per station and snapshot, for cities too large for `_Pairs`."""

    rows: DataFrame

    @classmethod
    def of(cls, workspace: Workspace, readings: DataFrame) -> "_Cells":
        cells = workspace.table(_aggregate_cells(readings))
        snapshots = cells.groupBy(*_SNAPSHOT_KEY).agg(
            F.min("node").alias("first_node"),
            ceil(count("*") / CELLS_PER_PART).alias("n_parts"),
        )
        salt = pmod(xxhash64("node"), col("n_parts"))
        return cls(
            workspace.table(
                join_skewed(cells, snapshots, _SNAPSHOT_KEY).withColumn("part", salt)
            )
        )

    def links(self) -> DataFrame:
        return self.rows.select(col("node").alias("a"), col("first_node").alias("b"))

    def observed_excess(self) -> DataFrame:
        return _sum_deviations(self.rows, col("value"))

    def excess(self, effects: DataFrame) -> DataFrame:
        return _sum_deviations(self.rows.join(effects, "node"), col("scaled"))


def _step_limit(n_stations: int) -> int:
    # Exact arithmetic needs at most one iteration per station; allow extra for rounding error.
    return 10 * n_stations + 100


def _assign_node_ids(readings: DataFrame) -> DataFrame:
    """Assign each station a `node` id and add its city's id, `is_paired` flag and block count."""
    counts = readings.groupBy(*STATION).agg(count("*").alias("n_rows"))
    stations = number_rows(counts, ascending(*STATION), "node")
    max_paired_stations = least(
        lit(PAIRED_STATIONS), sqrt(F.sum("n_rows") * PAIRS_PER_READING)
    )
    cities = stations.groupBy(*STATE_CITY).agg(
        F.min("node").alias("city_id"),
        (count("*") <= max_paired_stations).alias("is_paired"),
        ceil(F.sum("n_rows") / READINGS_PER_BLOCK).alias("n_blocks"),
    )
    return join_null_safe(stations, cities, STATE_CITY)


def _fit(workspace: Workspace, stations: DataFrame, readings: DataFrame) -> DataFrame:
    """Return each station with its connected `component` and fitted `effect`."""
    n_readings = dict(stations.groupBy("is_paired").sum("n_rows").collect())
    systems = [
        _Pairs.of(workspace, readings.where("is_paired"), n_readings.get(True, 0))
    ]
    if n_readings.get(False):
        systems.append(_Cells.of(workspace, readings.where("NOT is_paired")))
    edges = reduce(DataFrame.union, (system.links() for system in systems))
    labelled_nodes = label_components(stations.select("node", "n_rows"), edges)
    return _solve_effects(workspace, systems, labelled_nodes).join(
        stations.select("node", *STATION), "node"
    )


def _compute_factors(effects: DataFrame) -> DataFrame:
    component_stats = effects.groupBy("component").agg(
        count("*").alias("n_linked"), avg("effect").alias("centre")
    )
    factor = exp(col("effect") - col("centre")).alias("bias_factor")
    joined_df = join_null_safe(effects, component_stats, ["component"])
    return joined_df.select(*STATION, "n_rows", "n_linked", factor)


def _aggregate_cells(readings: DataFrame, *extra_keys: str) -> DataFrame:
    by_cell = readings.groupBy("node", *_SNAPSHOT_KEY, *extra_keys)
    return by_cell.agg(count("*").alias("weight"), avg("value").alias("value"))


def _aggregate_block(cells: pa.Table) -> pa.Table:
    """Compute one block's contribution to the matrix and to each station's `_sum_deviations`.

    A block holds complete snapshots from a single city.
    """
    cells = cells.sort_by("snapshot")
    nodes, station_idx = np.unique(cells["node"].to_numpy(), return_inverse=True)
    _, snapshot_idx = np.unique(cells["snapshot"].to_numpy(), return_inverse=True)
    weight = cells["weight"].to_numpy()
    value = cells["value"].to_numpy()
    total_weight = np.bincount(snapshot_idx, weight)[snapshot_idx]
    snapshot_mean = (
        np.bincount(snapshot_idx, weight * value)[snapshot_idx] / total_weight
    )
    deviation_sums = np.bincount(station_idx, weight * (value - snapshot_mean))

    matrix = np.zeros((len(nodes), len(nodes)))
    split_points = np.flatnonzero(np.diff(snapshot_idx // _SNAPSHOTS_PER_BLOCK)) + 1
    for chunk in np.split(np.arange(len(snapshot_idx)), split_points):
        chunk_stations, col_idx = np.unique(station_idx[chunk], return_inverse=True)
        scaled_weights = np.zeros((_SNAPSHOTS_PER_BLOCK, len(chunk_stations)))
        scaled_weights[snapshot_idx[chunk] % _SNAPSHOTS_PER_BLOCK, col_idx] = weight[
            chunk
        ] / np.sqrt(total_weight[chunk])
        matrix[np.ix_(chunk_stations, chunk_stations)] -= (
            scaled_weights.T @ scaled_weights
        )
    # Each row sums to zero. Deriving the diagonal from that avoids catastrophic cancellation.
    np.fill_diagonal(matrix, 0)
    np.fill_diagonal(matrix, -matrix.sum(axis=1))

    i, j = np.nonzero((matrix != 0) | np.eye(len(nodes), dtype=bool))
    diagonal_excess = np.where(i == j, deviation_sums[i], 0.0)
    return pa.table(
        {
            "node": nodes[i],
            "other": nodes[j],
            "entry": matrix[i, j],
            "excess": diagonal_excess,
        }
    )


def _sum_deviations(cells: DataFrame, value: Column) -> DataFrame:
    """Return each station's weighted sum of deviations from the snapshot means."""
    weight = col("weight")
    snapshot_means = (
        cells.groupBy(*_SNAPSHOT_KEY, "n_parts")
        .agg((F.sum(weight * value) / F.sum(weight)).alias("level"))
        .withColumn("part", explode(sequence(lit(0), col("n_parts") - 1)))
    )
    deviation_sum = F.sum(weight * (value - col("level"))).alias("excess")
    return (
        cells.join(snapshot_means, [*_SNAPSHOT_KEY, "part"])
        .groupBy("node")
        .agg(deviation_sum)
    )


def _solve_effects(
    workspace: Workspace, systems: list[_Pairs | _Cells], stations: DataFrame
) -> DataFrame:
    """Solve for the station effects by the conjugate gradient method.

    Each iteration checkpoints one row per station and drops the previous checkpoint.
    """
    zero_cols = dict.fromkeys(("effect", "direction", "response"), lit(0.0))
    null_cols = dict.fromkeys(("energy", "stride"), lit(None).cast("double"))
    observed_excess = reduce(
        DataFrame.union, (system.observed_excess() for system in systems)
    )
    initial_df = stations.join(observed_excess.toDF("node", "residual"), "node")
    state = checkpoint = workspace.table(
        initial_df.withColumns(zero_cols | null_cols | {"is_open": lit(True)})
    )
    for step in range(_step_limit(state.count())):
        scaled_residual = (col("residual") / col("n_rows")).alias("scaled")
        active_residuals = state.where("is_open").select("node", scaled_residual)
        excess = reduce(
            DataFrame.union, (system.excess(active_residuals) for system in systems)
        )
        progress = Observation()
        joined_df = state.join(excess, "node", "left")
        previous_checkpoint = checkpoint
        checkpoint = workspace.table(
            joined_df.observe(progress, count_if("is_open").alias("n_open"))
        )
        workspace.drop(previous_checkpoint)
        log.info("step %d: %d stations unsolved", step, progress.get["n_open"])
        if not progress.get["n_open"]:
            return checkpoint.select("node", "component", "n_rows", "effect")
        state = _conjugate_gradient_step(checkpoint)
    raise ConvergenceError("no fit for the largest sets of linked stations")


def _conjugate_gradient_step(state: DataFrame) -> DataFrame:
    """Run one iteration of the single-reduction variant (Chronopoulos and Gear, 1989).

    A component's residuals should sum to zero. Rounding error in large snapshots introduces drift
    that further iterations cannot remove, so it is subtracted at every step.
    """
    residual = col("residual")
    n_rows = col("n_rows")
    excess = col("excess")
    scaled_residual = residual / n_rows
    drift = F.sum(residual) / F.sum(n_rows)
    squared_norm = F.sum(residual * scaled_residual) - drift * F.sum(residual)
    beta = try_divide(squared_norm, first("energy"))
    correction = zeroifnull(beta * try_divide(squared_norm, first("stride")))
    curvature = F.sum(excess * scaled_residual) - correction
    is_active = bool_and("is_open") & (
        F.max(scaled_residual) - F.min(scaled_residual) > TOLERANCE
    )
    component_stats = state.groupBy("component").agg(
        is_active.alias("is_open"),
        drift.alias("drift"),
        squared_norm.alias("energy"),
        zeroifnull(when(is_active, beta)).alias("turn"),
        zeroifnull(when(is_active, try_divide(squared_norm, curvature))).alias(
            "stride"
        ),
    )
    beta, step_size = col("turn"), col("stride")
    return (
        join_null_safe(
            state.drop("is_open", "energy", "stride"), component_stats, ["component"]
        )
        .withColumn("direction", scaled_residual + beta * col("direction"))
        .withColumn("response", zeroifnull(excess) + beta * col("response"))
        .withColumn("effect", col("effect") + step_size * col("direction"))
        .withColumn(
            "residual", residual - n_rows * col("drift") - step_size * col("response")
        )
        .select(*_SOLVER_STATE_COLUMNS, "is_open", "energy", "stride")
    )
