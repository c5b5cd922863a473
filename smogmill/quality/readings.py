"""Data quality checks for individual pollutant readings, before pivoting and cleaning."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    count_if,
    hour,
)

from smogmill.functions import clock, numbers
from smogmill.operators import transform
from smogmill.schema import TIME


def find_conflicts(readings: DataFrame) -> DataFrame:
    """Find conflicting duplicate readings and flag where the string max is not the numeric max.

    Readings are shuffled once, by station and snapshot, so repeated names compress well. Most are
    unique, so a count by hash selects candidate duplicates before grouping by full key and value.
    """
    reading_key = (*transform.STATION_SNAPSHOT_KEY, "pollutant_id")
    raw_value = col("pollutant_avg")
    selected_value = numbers.parse_rounded_integer(col("kept_text"))
    n_per_hash = count("*").over(Window.partitionBy("_hash", TIME, "pollutant_id"))
    return (
        transform.repartition_by_station_snapshot(readings)
        .withColumn("_n_alike", n_per_hash)
        .where(col("_n_alike") > 1)
        .groupBy(*reading_key, raw_value)
        .agg(count("*").alias("n_rows"))
        .groupBy(*reading_key)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            count(raw_value).alias("n_texts"),
            F.max(raw_value).alias("kept_text"),
            F.max(numbers.parse_rounded_integer(raw_value)).alias("highest_value"),
        )
        .where(col("n_texts") > 1)
        .withColumn("loses_peak", ~selected_value.eqNullSafe(col("highest_value")))
        .drop("_hash")
    )


def profile_sensors(readings: DataFrame) -> DataFrame:
    """Count numeric, missing, invalid and out-of-range readings per day, station and pollutant."""
    raw_value = col("pollutant_avg")
    minimum = col("_min")
    average = col("_avg")
    maximum = col("_max")
    parsed = readings.withColumns(
        {
            f"_{stat}": numbers.parse_number(col(f"pollutant_{stat}"))
            for stat in ("min", "avg", "max")
        }
    )
    has_range = minimum.isNotNull() & maximum.isNotNull()
    # Use an hour-of-day bitmask to count distinct hours without a second shuffle.
    hour_bit = call_function("shiftleft", average.isNotNull().cast("int"), hour(TIME))
    sensor_key = (transform.normalize_state(), "city", "station", "pollutant_id")
    return parsed.groupBy(clock.measurement_date(), *sensor_key).agg(
        count("*").alias("n_records"),
        count(average).alias("n_numeric"),
        count_if(raw_value == numbers.NOT_AVAILABLE).alias("n_na"),
        count_if(raw_value.isNull()).alias("n_null"),
        count_if(average.isNull() & ~numbers.is_missing(raw_value)).alias("n_junk"),
        count_if(has_range & ~average.between(minimum, maximum)).alias(
            "n_out_of_range"
        ),
        bit_count(bit_or(hour_bit)).cast("bigint").alias("n_hours"),
    )
