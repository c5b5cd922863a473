"""Check station hours for key collisions, sparse data, stuck sensors, outages and outliers."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnotnull,
    isnull,
    lead,
    lit,
    nullif,
    try_divide,
    when,
)

from smogmill.functions import clock, scoring, shapes
from smogmill.operators import partitions, quantiles
from smogmill.operators.joins import broadcast_if_small, join_null_safe, join_skewed
from smogmill.operators.ordering import ascending, number_rows, with_successor
from smogmill.schema import (
    COORDINATES,
    DATE,
    LOCATION,
    POLLUTANTS,
    STATE_CITY,
    STATION,
    TIME,
    VALUES,
)
from smogmill.sources.scratch import checkpoint_rows

MIN_STUCK_HOURS = 12
MIN_OUTAGE_SNAPSHOTS = 3
OUTLIER_FACTOR = 2
MIN_OUTLIER_GROUP_SIZE = 3

_SNAPSHOTS_PER_TASK = 4096


def find_key_collisions(hours: DataFrame) -> DataFrame:
    """Find coordinates with a duplicate location key or fact key, and report the join fan-out."""
    fact_counts = (
        hours.groupBy(*COORDINATES, TIME)
        .agg(F.count("*").alias("n_rows"))
        .groupBy(*COORDINATES)
        .agg(
            F.sum("n_rows").alias("n_facts"),
            count_if(col("n_rows") > 1).alias("n_repeated_times"),
        )
    )
    locations = hours.select(*LOCATION).distinct()
    location_counts = locations.groupBy(*COORDINATES).agg(
        F.count("*").alias("n_locations")
    )
    n_joined = (col("n_facts") * col("n_locations")).alias("n_joined")
    return (
        join_null_safe(fact_counts, location_counts, COORDINATES)
        .where((col("n_locations") > 1) | (col("n_repeated_times") > 0))
        .select(*COORDINATES, "n_locations", "n_facts", n_joined, "n_repeated_times")
    )


def summarize_insufficient_data(hours: DataFrame) -> DataFrame:
    """Summarize per city and day why station hours got AQI 0, which a map shows as clean air."""
    n_particles = col("_particles")
    n_gases = col("_gases")
    has_pm = n_particles > 0
    has_enough_gases = n_gases >= scoring.MIN_REQUIRED_GASES
    with_counts = hours.withColumns(
        {
            "_particles": scoring.count_reported_particles(),
            "_gases": scoring.count_reported_gases(),
        }
    )
    return with_counts.groupBy(clock.measurement_date(), *STATE_CITY).agg(
        F.count("*").alias("n_rows"),
        count_if(has_pm & has_enough_gases).alias("n_scored"),
        count_if(~has_pm & has_enough_gases).alias("n_no_pm"),
        count_if(has_pm & ~has_enough_gases).alias("n_few_gases"),
        count_if(~has_pm & ~has_enough_gases).alias("n_neither"),
        count_if((n_particles == 2) & (n_gases == 1)).alias("n_near_miss"),
    )


def zero_fill_bias(hours: DataFrame) -> DataFrame:
    """Compare means with missing values zero-filled and excluded, per city, day and pollutant."""
    totals = hours.groupBy(clock.measurement_date(), *STATE_CITY).agg(
        F.count("*").alias("n_rows"),
        *(F.sum(name).alias(f"{name}_total") for name in VALUES),
        *(count_if(col(name) == 0).alias(f"{name}_missing") for name in VALUES),
    )
    per_pollutant = shapes.stack(
        {
            "pollutant": lit(p.label),
            "total": col(f"{p.column}_total"),
            "n_missing": col(f"{p.column}_missing"),
        }
        for p in POLLUTANTS
    )
    mean_filled = col("total") / col("n_rows")
    mean_reported = try_divide("total", col("n_rows") - col("n_missing"))
    return totals.select(DATE, *STATE_CITY, "n_rows", per_pollutant).select(
        DATE,
        *STATE_CITY,
        "pollutant",
        "n_rows",
        "n_missing",
        mean_filled.alias("mean_filled"),
        mean_reported.alias("mean_reported"),
        (mean_filled - mean_reported).alias("bias"),
    )


def compute_hourly_peaks(hours: DataFrame) -> DataFrame:
    """Compute each value's maximum and nonzero minimum (`<value>_low`) per station and hour.

    This caps each station at 8,760 rows a year, so the result is safe to window by station and is
    already partitioned for that. A second shuffle is needed only if a station has too many rows
    for one task and must first be aggregated in partitions keyed by station and date.
    """
    counts = hours.groupBy(*STATION).count().agg(F.sum("count"), F.max("count")).first()
    n_rows, max_station_rows = (count or 0 for count in counts)
    fits_task = max_station_rows <= partitions.ROWS_PER_TASK
    partition_keys = STATION if fits_task else (*STATION, DATE)
    with_date = hours.withColumn(DATE, clock.measurement_date())
    partitioned = partitions.repartition_by_keys(
        with_date, *partition_keys, n_rows=n_rows
    )
    by_hour = partitioned.groupBy(*partition_keys, clock.hour_number())
    min_aggs = (
        F.min(nullif(col(name), lit(0))).alias(f"{name}_low") for name in VALUES
    )
    peaks = by_hour.agg(*(F.max(name).alias(name) for name in VALUES), *min_aggs).drop(
        DATE
    )
    return (
        peaks
        if fits_task
        else partitions.repartition_by_keys(peaks, *STATION, n_rows=n_rows)
    )


def find_constant_runs(peaks: DataFrame, min_hours: int = MIN_STUCK_HOURS) -> DataFrame:
    """Find runs of a constant positive `reading` that last at least `min_hours`.

    `peaks` is the output of `compute_hourly_peaks`. Each run's `start` and `end` are epoch hours.
    """
    hour = col("hour_number")
    window = Window.partitionBy(*STATION).orderBy(hour)

    def hour_if_boundary(name: str, offset: int) -> Column:
        is_adjacent = lead(hour, offset).over(window) == hour + offset
        is_equal = lead(name, offset).over(window) == col(name)
        return when(is_adjacent & is_equal, None).otherwise(hour)

    offsets = {"start": -1, "end": 1}
    bounds = {
        f"{v}_{side}": hour_if_boundary(v, offset)
        for v in VALUES
        for side, offset in offsets.items()
    }
    run_starts = {f"{v}_start": F.max(f"{v}_start").over(window) for v in VALUES}
    per_pollutant = shapes.stack(
        {"pollutant": lit(p.label), "reading": col(p.column)}
        | {side: col(f"{p.column}_{side}") for side in offsets}
        for p in POLLUTANTS
    )
    return (
        peaks.withColumns(bounds)
        .withColumns(run_starts)
        .select(*STATION, per_pollutant)
        .withColumn("n_hours", (col("end") - col("start") + 1).cast("bigint"))
        .where((col("n_hours") >= min_hours) & (col("reading") > 0))
    )


def find_stuck_runs(hours: DataFrame, min_hours: int = MIN_STUCK_HOURS) -> DataFrame:
    """Find runs of consecutive hours in which a sensor reported the same positive value."""
    return find_constant_runs(compute_hourly_peaks(hours), min_hours).select(
        *STATION,
        "pollutant",
        clock.hour_start(col("start")).alias("run_start"),
        clock.hour_start(col("end")).alias("run_end"),
        "n_hours",
        "reading",
    )


def find_outages(hours: DataFrame, min_missed: int = MIN_OUTAGE_SNAPSHOTS) -> DataFrame:
    """Find runs of consecutive snapshots from which a previously seen station is missing.

    Outages are detected as gaps in each station's snapshot sequence numbers, which avoids a cross
    join of stations and snapshots.
    """
    snapshots = number_rows(hours.select(TIME).distinct(), ascending(TIME), "number")
    station_snapshots = join_skewed(hours.select(*STATION, TIME), snapshots, [TIME])
    latest_number = snapshots.agg(F.max("number")).scalar()
    gaps = checkpoint_rows(
        with_successor(station_snapshots, STATION, "number", _SNAPSHOTS_PER_TASK)
        .select(
            *STATION,
            (col("number") + 1).alias("first"),
            coalesce(col("successor") - 1, latest_number).alias("last"),
            isnull("successor").alias("is_ongoing"),
        )
        .withColumn("n_missed", col("last") - col("first") + 1)
        .where(col("n_missed") >= min_missed)
    )
    # Join keys are skewed: outages often start together, and ongoing ones share the same end.
    with_start = checkpoint_rows(
        join_skewed(gaps, snapshots.toDF("outage_start", "first"), ["first"])
    )
    outages = join_skewed(with_start, snapshots.toDF("outage_end", "last"), ["last"])
    return outages.select(
        *STATION, "outage_start", "outage_end", "n_missed", "is_ongoing"
    )


def find_city_outliers(
    hours: DataFrame,
    factor: float = OUTLIER_FACTOR,
    min_readings: int = MIN_OUTLIER_GROUP_SIZE,
) -> DataFrame:
    """Find PM2.5 readings more than `factor` times above or below their city's median.

    Outliers are identified in the value histogram, and only that small set is joined back to rows.
    """
    group_keys = (TIME, *STATE_CITY)
    value = col("pm25_avg")
    median = col("city_median")
    reported = hours.where(value > 0).select(*group_keys, "station", value)
    direction = when(value > median * factor, "high").when(
        value < median / factor, "low"
    )
    outlier_values = checkpoint_rows(
        quantiles.histogram(reported, group_keys, "pm25_avg")
        .withColumn(
            "city_median", quantiles.median("pm25_avg", Window.partitionBy(*group_keys))
        )
        .select(*group_keys, value, median, col("n_in_group").alias("n_readings"))
        .withColumn("direction", direction)
        .where(isnotnull("direction") & (col("n_readings") >= min_readings))
    )
    return join_null_safe(
        reported, broadcast_if_small(outlier_values), [*group_keys, "pm25_avg"]
    )
