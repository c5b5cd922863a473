"""Reports by city, state and country."""

from collections.abc import Callable
from itertools import combinations, combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    grouping,
    lag,
    least,
    lit,
    rint,
    sqrt,
    try_divide,
    when,
)

from smogmill.functions import clock, scoring, shapes
from smogmill.operators import quantiles, transform
from smogmill.operators.joins import join_null_safe
from smogmill.schema import CITY, DATE, POLLUTANTS, SCORES, STATE_CITY, VALUES

TOP_N_CITIES = 10
MIN_CORRELATION_ROWS = 3


def rank_most_polluted_cities(
    city_days: DataFrame, top_n: int = TOP_N_CITIES
) -> DataFrame:
    """Return each day's most polluted cities with their day-over-day change. Ties share a rank.

    Ranks are derived from an AQI histogram to avoid sorting a day's cities in one partition.
    """
    scored = city_days.where(col("aqi") > 0).select(DATE, *CITY, *SCORES)
    rank = (col("n_in_group") - col("n_up_to") + 1).cast("int").alias("day_rank")
    ranks = quantiles.histogram(scored, [DATE], "aqi").select(DATE, "aqi", rank)

    city_window = Window.partitionBy(*CITY).orderBy(DATE)

    def previous_day_value(name: str) -> Column:
        is_consecutive = lag(DATE).over(city_window) == date_sub(DATE, 1)
        return when(is_consecutive, lag(name).over(city_window))

    return (
        join_null_safe(scored, ranks, [DATE, "aqi"])
        .select(
            DATE,
            *CITY,
            "day_rank",
            *SCORES,
            (col("aqi") - previous_day_value("aqi")).alias("aqi_change"),
            previous_day_value("day_rank").alias("previous_rank"),
        )
        .where(col("day_rank") <= top_n)
    )


def count_days_per_band(city_days: DataFrame) -> DataFrame:
    """Compute the day count and longest streak for each AQI band, per city and month."""
    city_month_key = ("month_start", *CITY)
    daily_bands = city_days.select(
        clock.month_start(DATE),
        *CITY,
        DATE,
        scoring.band_name(col("aqi")).alias("band"),
    )
    # Gaps and islands: the date minus its row number is constant within a streak.
    row_number = F.row_number().over(
        Window.partitionBy(*city_month_key, "band").orderBy(DATE)
    )
    streaks = (
        daily_bands.withColumn(
            "days_in_month", count("*").over(Window.partitionBy(*city_month_key))
        )
        .withColumn("streak", date_sub(DATE, row_number))
        .groupBy(*city_month_key, "band", "days_in_month", "streak")
        .agg(count("*").alias("length"))
    )
    return streaks.groupBy(*city_month_key, "band").agg(
        F.sum("length").alias("n_days"),
        (F.sum("length") / F.max("days_in_month")).alias("day_share"),
        F.max("length").alias("longest_streak"),
    )


def compute_pollutant_mix(station_hours: DataFrame) -> DataFrame:
    """Compute the frequency and mean AQI of each prominent pollutant, per state and month."""
    prominent = scoring.prominent_pollutant().alias("prominent_pollutant")
    counts = (
        transform.filter_with_aqi(station_hours)
        .groupBy(clock.month_start(), "state", prominent)
        .agg(count("*").alias("n_rows"), avg("aqi").alias("mean_aqi"))
    )
    share = col("n_rows") / F.sum("n_rows").over(
        Window.partitionBy("month_start", "state")
    )
    return counts.withColumn("row_share", share).select(
        "month_start", "state", "prominent_pollutant", "n_rows", "row_share", "mean_aqi"
    )


def compute_diurnal_profile(station_hours: DataFrame) -> DataFrame:
    """Compute each city's mean and median AQI by hour of day, ranking hours by ascending median."""
    city_hour_key = (*STATE_CITY, "measurement_hour")
    scored = transform.filter_with_aqi(station_hours).select(
        *STATE_CITY, clock.measurement_hour(), "aqi"
    )
    rank_window = Window.partitionBy(*STATE_CITY).orderBy(
        "median_aqi", "measurement_hour"
    )
    return (
        quantiles.histogram(scored, city_hour_key, "aqi")
        .groupBy(*city_hour_key)
        .agg(
            F.sum("n_equal").alias("n_rows"),
            (F.sum(col("aqi") * col("n_equal")) / F.sum("n_equal")).alias("mean_aqi"),
            quantiles.median("aqi").alias("median_aqi"),
        )
        .withColumn("clean_rank", F.row_number().over(rank_window))
    )


def compute_monthly_summary(station_hours: DataFrame) -> DataFrame:
    """Aggregate readings by month at the city, state and country levels.

    Pre-aggregating to one row per station and month makes the three grouping sets cheap and
    turns the distinct station count into a plain count.
    """
    aqi = col("aqi")
    station_months = (
        station_hours.withColumn(
            "aqi", when(scoring.has_sufficient_data(), scoring.largest_value())
        )
        .groupBy(clock.month_start(), *CITY, "station")
        .agg(
            count("*").alias("n_rows"),
            count(aqi).alias("n_scored"),
            count_if(aqi > scoring.RED_BAND_THRESHOLD).alias("n_over_200"),
            F.sum(aqi).alias("total_aqi"),
            F.max(aqi).alias("max_aqi"),
        )
    )
    grouping_sets = [["month_start", *CITY[:depth]] for depth in (1, 2, 3)]
    region_level = (
        when(grouping("state") == 1, "country")
        .when(grouping("city") == 1, "state")
        .otherwise("city")
    )
    measures = {
        "n_rows": F.sum("n_rows"),
        "n_scored": F.sum("n_scored"),
        "n_over_200": F.sum("n_over_200"),
        "n_stations": count("*"),
        "mean_aqi": try_divide(F.sum("total_aqi"), F.sum("n_scored")),
        "max_aqi": F.max("max_aqi"),
    }
    return (
        station_months.groupingSets(grouping_sets, "month_start", *CITY)
        .agg(
            region_level.alias("region_level"),
            *(expr.alias(name) for name, expr in measures.items()),
        )
        .select("month_start", "region_level", *CITY, *measures)
    )


def pollutant_correlations(station_hours: DataFrame) -> DataFrame:
    """Compute the Pearson correlation per city and pollutant pair, over rows that report both.

    To avoid exploding each row per pair, rows are pre-aggregated by city and set of reporting
    sensors. Each pair then merges the partial aggregates of the sets that include it.
    """
    both_have_variance = (col("min_x") < col("max_x")) & (col("min_y") < col("max_y"))
    pearson = try_divide(
        _comoment("x", "y"), sqrt(_comoment("x", "x") * _comoment("y", "y"))
    )
    return _aggregate_moments_by_pair(
        _aggregate_moments_by_sensor_set(station_hours)
    ).select(
        *STATE_CITY,
        "pollutant_a",
        "pollutant_b",
        coalesce("n", lit(0)).alias("n_rows"),
        when((col("n") >= MIN_CORRELATION_ROWS) & both_have_variance, pearson).alias(
            "correlation"
        ),
    )


def _aggregate_moments_by_sensor_set(station_hours: DataFrame) -> DataFrame:
    """Compute count, min, max, sums and sums of products per city and set of reporting sensors."""
    double_cols = {name: col(name).cast("double") for name in VALUES}
    reporting_flags = [(col(name) > 0).alias(f"has_{name}") for name in VALUES]
    return station_hours.groupBy(*STATE_CITY, *reporting_flags).agg(
        count("*").alias("n"),
        *(F.min(name).alias(f"min_{name}") for name in VALUES),
        *(F.max(name).alias(f"max_{name}") for name in VALUES),
        *(F.sum(double_cols[name]).alias(f"sum_{name}") for name in VALUES),
        *(
            F.sum(double_cols[a] * double_cols[b]).alias(f"sum_{a}_{b}")
            for a, b in combinations_with_replacement(VALUES, 2)
        ),
    )


def _aggregate_moments_by_pair(moments: DataFrame) -> DataFrame:
    """Merge sensor-set moments per city and pollutant pair, aliasing the pollutants as x and y."""

    def get_aggregators(x: str, y: str) -> dict[str, Callable[[Column], Column]]:
        sum_cols = (
            "n",
            f"sum_{x}",
            f"sum_{y}",
            f"sum_{x}_{x}",
            f"sum_{x}_{y}",
            f"sum_{y}_{y}",
        )
        min_max_aggs = {
            f"min_{x}": F.min,
            f"max_{x}": F.max,
            f"min_{y}": F.min,
            f"max_{y}": F.max,
        }
        return dict.fromkeys(sum_cols, F.sum) | min_max_aggs

    aggregators = get_aggregators("x", "y")
    pairs = shapes.stack(
        {"pollutant_a": lit(a.label), "pollutant_b": lit(b.label)}
        | dict(zip(aggregators, map(col, get_aggregators(a.column, b.column))))
        for a, b in combinations(POLLUTANTS, 2)
    )
    has_both = least("min_x", "min_y") > 0
    agg_exprs = (
        agg_fn(when(has_both, col(name))).alias(name)
        for name, agg_fn in aggregators.items()
    )
    by_pair = moments.select(*STATE_CITY, pairs).groupBy(
        *STATE_CITY, "pollutant_a", "pollutant_b"
    )
    return by_pair.agg(*agg_exprs)


def _comoment(a: str, b: str) -> Column:
    """Compute the sum of products of deviations from the means, using the raw sums.

    Shifting by the rounded means first is exact for integers and limits catastrophic cancellation.
    """
    n = col("n")
    sum_a = col(f"sum_{a}")
    sum_b = col(f"sum_{b}")
    shift_a = rint(sum_a / n)
    shift_b = rint(sum_b / n)
    residual_a = sum_a - n * shift_a
    residual_b = sum_b - n * shift_b
    return (
        col(f"sum_{a}_{b}")
        - shift_a * sum_b
        - shift_b * residual_a
        - residual_a * residual_b / n
    )
