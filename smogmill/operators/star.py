"""The star schema: one fact row per station hour, a date dimension and a location dimension.

Locations are keyed by coordinates only. Renamed or co-located stations are separate dimension rows
with the same key, so a join on that key returns each fact once per station name.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from smogmill.functions import clock, keys, scoring
from smogmill.operators.joins import broadcast_if_small
from smogmill.operators.ordering import ascending, number_rows
from smogmill.schema import CITY, COORDINATES, DATE, LOCATION, SCORES, TIME, VALUES
from smogmill.sources.scratch import checkpoint_rows


def date_dim(hours: DataFrame) -> DataFrame:
    """Return each distinct snapshot time with its key and calendar parts (hours 1 to 24)."""
    times = hours.select(TIME).distinct()
    return times.select(
        keys.date_key().alias("date_pk"),
        col(TIME).alias("measurement_time"),
        *clock.calendar_parts(TIME, first_hour=1),
    )


def location_dim(
    hours: DataFrame, key_columns: Sequence[str] = COORDINATES
) -> DataFrame:
    """Return each distinct location with its key."""
    locations = hours.select(*COORDINATES, *CITY, "station").distinct()
    return locations.select(keys.location_key(key_columns).alias("location_pk"), "*")


def get_location_days(hours: DataFrame) -> DataFrame:
    """Return the distinct location and date pairs, which are enough to rebuild the dimension."""
    days = hours.select(clock.measurement_date(), *LOCATION).distinct()
    return days.withColumn("location_pk", keys.location_key())


def with_fact_columns(
    hours: DataFrame, key_columns: Sequence[str] = COORDINATES
) -> DataFrame:
    """Add foreign keys and scores to station hours."""
    foreign_keys = {
        "date_fk": keys.date_key(),
        "location_fk": keys.location_key(key_columns),
    }
    return hours.withColumns(foreign_keys | scoring.scores())


def aqi_fact(hours: DataFrame, key_columns: Sequence[str] = COORDINATES) -> DataFrame:
    """Return keys, values and scores per station hour, keeping duplicates. Needs no shuffle."""
    return with_fact_columns(hours, key_columns).select(
        keys.fact_key(col("date_fk"), col("location_fk")).alias("aqi_pk"),
        "date_fk",
        "location_fk",
        TIME,
        *COORDINATES,
        *VALUES,
        *SCORES,
        clock.measurement_date(),
    )


@dataclass(frozen=True)
class Star:
    """The fact table with its dimensions, either stored or derived on the fly."""

    fact: DataFrame
    dates: DataFrame
    locations: DataFrame

    @classmethod
    def of(cls, hours: DataFrame, key_columns: Sequence[str] = COORDINATES) -> "Star":
        """Build the star schema from station hours."""
        return cls(
            aqi_fact(hours, key_columns),
            date_dim(hours),
            location_dim(hours, key_columns),
        )

    def joined(self) -> DataFrame:
        """Join each fact to its date row and to every location row with a matching key."""
        dates, locations = (
            broadcast_if_small(checkpoint_rows(dim))
            for dim in (self.dates, self.locations)
        )
        return (
            self.fact.drop(TIME, DATE, *COORDINATES)
            .join(dates, col("date_fk") == col("date_pk"))
            .join(locations, col("location_fk") == col("location_pk"))
        )

    def sorted_by_place(self) -> DataFrame:
        """Return the joined rows sorted by location and time, numbered in `sort_position`."""
        columns = ("measurement_time", "aqi_hour", *LOCATION, *VALUES, "aqi")
        order_by = ascending(
            *CITY, "station", "measurement_time", *COORDINATES, *VALUES
        )
        numbered = number_rows(
            self.joined().select(*columns), order_by, "sort_position"
        )
        return numbered.select("sort_position", *columns)
