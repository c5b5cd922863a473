"""Reconcile record counts from the raw table through to the fact table."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from smogmill.functions import clock, documents, numbers, scoring
from smogmill.operators import cleaning, transform
from smogmill.schema import DATE, LOCATION, POLLUTANTS, TIME, VALUES

RECORD_OUTCOMES = (
    *(
        "n_superseded",
        "n_bad_coordinates",
        "n_unknown_pollutant",
        "n_in_unreadable_row",
    ),
    *("n_repeated", "n_missing", "n_published"),
)


def count_record_outcomes(raw: DataFrame) -> DataFrame:
    """Count files, records and fact rows per date, with records broken down by `RECORD_OUTCOMES`.

    Each record is counted under the first matching outcome, so the outcomes sum to `n_records`.
    """
    loaded = raw.select(
        clock.measurement_date(),
        lit(1).alias("n_files"),
        documents.count_records(col("json_data")).alias("n_records"),
    )
    counts = loaded.unionByName(_count_current_outcomes(raw), allowMissingColumns=True)
    totals = (
        coalesce(F.sum(name), lit(0)).alias(name) for name in counts.drop(DATE).columns
    )
    return (
        counts.groupBy(DATE)
        .agg(*totals)
        .withColumn("n_superseded", col("n_records") - col("n_current"))
        .select(DATE, "n_files", "n_records", *RECORD_OUTCOMES, "n_facts", "n_scored")
    )


def _count_current_outcomes(raw: DataFrame) -> DataFrame:
    """Count record outcomes per station hour, using the latest file of each snapshot."""
    pollutant = col("pollutant_id")
    records = cleaning.current_records(raw).withColumns(
        {"is_placed": ~cleaning.has_invalid_coordinate(), **cleaning.cast_coordinates()}
    )
    pivoted = records.groupBy(TIME, *LOCATION, "is_placed").agg(
        *transform.pollutant_text_aggregates(),
        count("*").alias("n_current"),
        count_if(pollutant.isin([p.feed_id for p in POLLUTANTS])).alias("n_known"),
        _count_true(count_if(pollutant == p.feed_id) > 0 for p in POLLUTANTS).alias(
            "n_sensors"
        ),
    )
    has_valid_coords = col("is_placed")
    is_fact = col("is_fact")
    n_current = col("n_current")
    n_known = col("n_known")
    n_sensors = col("n_sensors")
    classified = pivoted.withColumns(
        {
            "is_fact": has_valid_coords & transform.has_valid_values(),
            "n_values": _count_true(~numbers.is_missing(col(name)) for name in VALUES),
            **{name: numbers.reading_value(col(name)) for name in VALUES},
        }
    )
    return classified.select(
        clock.measurement_date(),
        n_current,
        when(~has_valid_coords, n_current).alias("n_bad_coordinates"),
        when(has_valid_coords, n_current - n_known).alias("n_unknown_pollutant"),
        when(has_valid_coords & ~is_fact, n_known).alias("n_in_unreadable_row"),
        when(is_fact, n_known - n_sensors).alias("n_repeated"),
        when(is_fact, n_sensors - col("n_values")).alias("n_missing"),
        when(is_fact, col("n_values")).alias("n_published"),
        is_fact.cast("int").alias("n_facts"),
        (is_fact & scoring.has_sufficient_data()).cast("int").alias("n_scored"),
    )


def _count_true(conditions: Iterable[Column]) -> Column:
    return sum(condition.cast("int") for condition in conditions)
