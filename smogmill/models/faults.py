"""Distinguish sensor faults from real pollution events.

Real pollution also affects neighbouring stations; a fault does not. A reading is therefore an
outlier only if it deviates in the same direction from both the sensor's own history and its
neighbours. Deviations are computed on a log scale and normalised by the sensor's dispersion.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    percentile,
    pmod,
    sequence,
    signum,
    try_divide,
    when,
)

from smogmill.functions import clock, shapes
from smogmill.operators.joins import broadcast_if_small, join_null_safe
from smogmill.operators.partitions import repartition_by_keys
from smogmill.quality.stations import compute_hourly_peaks, find_constant_runs
from smogmill.schema import POLLUTANTS, STATION, VALUES
from smogmill.session import small_tasks
from smogmill.sources.scratch import (
    WITH_DICTIONARIES,
    Workspace,
    materialize_as_parquet,
)

# A reading is flagged beyond this many standard deviations.
THRESHOLD = 4.0
# Lower bound on a sensor's log-scale dispersion; about 10%.
MIN_DISPERSION = 0.1
# With fewer days of history, the outlier cannot be identified.
MIN_HISTORY_DAYS = 3

# Co-locate the same hour of this many days, so repeated names and baselines compress in the shuffle.
_DAYS_PER_BLOCK = 32
_SENSOR_HOUR_KEY = (*STATION, "pollutant", "hour_number")
_MEAN_ABSOLUTE_TO_SIGMA = math.sqrt(math.pi / 2)


def detect_faults(hours: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Return the suspected faults among each sensor's hourly maximum and minimum readings.

    `fault` is 'negative', 'stuck' (part of a long constant run), 'spike' or 'drop'. For the last
    two, `expected` is the value predicted from history and neighbours, and `score` is the deviation
    in standard deviations.
    """
    spark = hours.sparkSession
    with Workspace(spark) as workspace, small_tasks(spark):
        peaks = workspace.table(
            _with_baselines(compute_hourly_peaks(hours)), WITH_DICTIONARIES
        )
        deviations = _with_deviations(peaks)
        dispersions = broadcast_if_small(
            workspace.table(_compute_dispersion(deviations))
        )
        scored_df = _score_sensor_hours(
            join_null_safe(deviations, dispersions, STATION)
        )
        outliers = scored_df.where((F.abs("score") > threshold) | (col("reading") < 0))
        return materialize_as_parquet(
            _classify_faults(
                outliers, find_constant_runs(repartition_by_keys(peaks, *STATION))
            )
        )


def _classify_faults(outliers: DataFrame, stuck_runs: DataFrame) -> DataFrame:
    score, reading = col("score"), col("reading")
    stuck_hours = stuck_runs.select(
        *STATION,
        "pollutant",
        explode(sequence("start", "end")).alias("hour_number"),
        reading,
        lit(True).alias("is_stuck"),
    )
    fault = (
        when(reading < 0, "negative")
        .when(col("is_stuck"), "stuck")
        .when(score > 0, "spike")
        .otherwise("drop")
    )
    is_spike_or_drop = fault.isin("spike", "drop")
    return join_null_safe(
        outliers, stuck_hours, [*_SENSOR_HOUR_KEY, "reading"], "full"
    ).select(
        *STATION,
        "pollutant",
        clock.hour_start(col("hour_number")).alias("hour_start"),
        reading,
        fault.alias("fault"),
        when(is_spike_or_drop, col("expected")).alias("expected"),
        when(is_spike_or_drop, score).alias("score"),
    )


def _with_baselines(peaks: DataFrame) -> DataFrame:
    """Add the baseline `<value>_normal`: the sensor's median log value for that hour of day."""
    hour_of_day_window = Window.partitionBy(pmod("hour_number", lit(24)), *STATION)

    def baseline(value: str) -> Column:
        # Use the median so that one fault does not distort the baseline for other days.
        median = percentile(log(value), 0.5).over(hour_of_day_window)
        return when(
            F.count(log(value)).over(hour_of_day_window) >= MIN_HISTORY_DAYS, median
        )

    return peaks.withColumns({f"{value}_normal": baseline(value) for value in VALUES})


def _with_deviations(peaks: DataFrame) -> DataFrame:
    """Add deviations from baseline: `<value>_own` for the station, `<value>_shared` for neighbours.

    Neighbours are the city's other stations in the same hour. The rest of the state counts as one
    extra neighbour, which covers single-station cities. Subtracting the station's contribution from
    regional sums avoids a self-join, and limits each window to one row per station in a state.

    Deviations compress poorly, unlike the integer readings and repeated baselines they derive from,
    so they are computed after the last shuffle and never materialised.
    """
    hour = col("hour_number")
    time_bucket = floor(hour / (24 * _DAYS_PER_BLOCK)) * 24 + pmod(hour, lit(24))
    deviations = repartition_by_keys(
        peaks.withColumn("_slot", time_bucket), "_slot", "state"
    ).withColumns(
        {f"{value}_own": log(value) - col(f"{value}_normal") for value in VALUES}
    )
    agg_exprs = {f"{value}_sum": F.sum(f"{value}_own") for value in VALUES}
    agg_exprs |= {f"{value}_count": F.count(f"{value}_own") for value in VALUES}

    def regional_totals(*region_keys: str) -> dict[str, Column]:
        window = Window.partitionBy(hour, "_slot", *region_keys)
        return {
            f"{region_keys[-1]}_{name}": expr.over(window)
            for name, expr in agg_exprs.items()
        }

    def neighbour_deviation(value: str) -> Column:
        city_sum = col(f"city_{value}_sum")
        city_count = col(f"city_{value}_count")
        rest_of_state_mean = try_divide(
            col(f"state_{value}_sum") - city_sum,
            col(f"state_{value}_count") - city_count,
        )
        total = city_sum - col(f"{value}_own") + coalesce(rest_of_state_mean, lit(0))
        count = city_count - 1 + rest_of_state_mean.isNotNull().cast("int")
        return coalesce(try_divide(total, count), lit(0)).alias(f"{value}_shared")

    totals_df = deviations.withColumns(regional_totals("state", "city")).withColumns(
        regional_totals("state")
    )
    return totals_df.select(*deviations.columns, *map(neighbour_deviation, VALUES))


def _compute_dispersion(deviations: DataFrame) -> DataFrame:
    """Estimate `<value>_scatter`, each station's standard deviation relative to its neighbours."""

    def dispersion(value: str) -> Column:
        abs_residual = F.abs(col(f"{value}_own") - col(f"{value}_shared"))
        sigma = avg(abs_residual) * _MEAN_ABSOLUTE_TO_SIGMA
        return greatest(sigma, lit(MIN_DISPERSION)).alias(f"{value}_scatter")

    return deviations.groupBy(*STATION).agg(*map(dispersion, VALUES))


def _score_sensor_hours(df: DataFrame) -> DataFrame:
    """Compute each sensor hour's expected value and score from its deviations and dispersion."""
    unpivot_expr = shapes.stack(
        {"pollutant": lit(p.label), "peak": col(p.column)}
        | {
            suffix: col(f"{p.column}_{suffix}")
            for suffix in ("low", "own", "shared", "scatter")
        }
        for p in POLLUTANTS
    )
    own_deviation = col("own")
    residual = col("own") - col("shared")
    min_deviation = signum(own_deviation) * least(F.abs(own_deviation), F.abs(residual))
    return (
        df.select(*STATION, "hour_number", unpivot_expr)
        .withColumn("reading", explode(array_distinct(array("peak", "low"))))
        .withColumn("own", own_deviation + log("reading") - log("peak"))
        .select(
            *_SENSOR_HOUR_KEY,
            "reading",
            (col("reading") * exp(-residual)).alias("expected"),
            when(own_deviation * residual > 0, min_deviation / col("scatter"))
            .otherwise(0)
            .alias("score"),
        )
    )
