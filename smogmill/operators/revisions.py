"""Merge late-arriving and corrected snapshots, and report the resulting changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct, when

from smogmill.operators.joins import broadcast_if_small, join_null_safe
from smogmill.operators.rollups import CITY_DAY_KEY, CITY_HOUR_KEY, compute_city_weights
from smogmill.schema import CITY, LOCATION, SCORES, TIME, VALUES
from smogmill.sources.scratch import checkpoint_rows

_DELIVERY_KEY = (TIME, "delivered_at")


def mark_as_first_delivery(hours: DataFrame) -> DataFrame:
    """Mark station hours as unrevised with a null `delivered_at`, so any revision is newer."""
    return hours.withColumn("delivered_at", lit(None).cast("timestamp"))


def merge_deliveries(stored: DataFrame, revisions: DataFrame) -> DataFrame:
    """Upsert the latest delivery of each snapshot, replacing all of that snapshot's rows.

    A delivery is applied only if it is strictly newer than the stored one, so the merge is
    idempotent and deliveries can be applied in any order.
    """
    latest_incoming = revisions.groupBy(TIME).agg(
        F.max("delivered_at").alias("delivered_at")
    )
    latest_stored = stored.groupBy(TIME).agg(F.max("delivered_at").alias("_held"))
    is_newer = isnull("_held") | (col("delivered_at") > col("_held"))
    newer = (
        latest_incoming.join(latest_stored, TIME, "left")
        .where(is_newer)
        .select(*_DELIVERY_KEY)
    )
    upsert_keys = broadcast_if_small(checkpoint_rows(newer))
    unchanged = join_null_safe(stored, upsert_keys.select(TIME), [TIME], "anti")
    return unchanged.unionByName(
        join_null_safe(revisions, upsert_keys, _DELIVERY_KEY, "semi")
    )


def diff_locations(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two location dimension versions, labelling rows 'kept', 'added' or 'removed'."""
    columns = ("location_pk", *LOCATION)
    old = before.select(*columns, lit(True).alias("_before"))
    new = after.select(*columns, lit(True).alias("_after"))
    change_type = (
        when(isnull("_before"), "added")
        .when(isnull("_after"), "removed")
        .otherwise("kept")
    )
    return join_null_safe(old, new, columns, "full").select(
        *columns, change_type.alias("change_type")
    )


def find_reweighted_cities(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the location key and city pairs whose weight differs between dimension versions."""
    old = compute_city_weights(before).withColumn("weight", -col("weight"))
    return (
        old.unionByName(compute_city_weights(after))
        .groupBy("location_pk", *CITY)
        .agg(F.sum("weight").alias("change"))
        .where(col("change") != 0)
    )


def with_previous_aqi(before: DataFrame, after: DataFrame) -> DataFrame:
    """Add each row's AQI in `before`, if any, to the hourly city table `after`."""
    previous = before.select(*CITY_HOUR_KEY, col("aqi").alias("previous_aqi"))
    # Force a sort-merge join: based on size on disk, Spark would broadcast millions of rows.
    return join_null_safe(after, previous.hint("merge"), CITY_HOUR_KEY, "left")


def diff_city_days(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the rows that differ between two daily city table versions, with their new values."""
    previous = before.select(
        *CITY_DAY_KEY,
        struct(*VALUES).alias("_values"),
        col("aqi").alias("previous_aqi")
    )
    change_type = (
        when(isnull("previous_aqi"), "inserted")
        .when(isnull("aqi"), "deleted")
        .when(struct(*VALUES) != col("_values"), "updated")
    )
    return (
        join_null_safe(after, previous, CITY_DAY_KEY, "full")
        .select(
            *CITY_DAY_KEY,
            *VALUES,
            *SCORES,
            "previous_aqi",
            change_type.alias("change_type")
        )
        .where(isnotnull("change_type"))
    )
