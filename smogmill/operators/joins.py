"""Helpers for broadcast, null-safe, skewed and as-of joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    isnull,
    last,
    lead,
    octet_length,
    struct,
)

from smogmill.sources.scratch import checkpoint_rows

MAX_HOT_KEYS = 1000


def fits_broadcast(df: DataFrame) -> bool:
    """Whether rows are within `spark.sql.autoBroadcastJoinThreshold`. This reads them."""
    row_bytes = octet_length(struct("*").cast("string")) + 8 * len(df.columns)
    n_bytes = df.agg(F.sum(row_bytes)).first()[0] or 0
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return n_bytes <= threshold


def broadcast_if_small(df: DataFrame, fallback_hint: str | None = None) -> DataFrame:
    """Add a broadcast hint if the measured size of `df` is within the session's threshold.

    Spark cannot reliably estimate a derived table's size, and would shuffle the large side before
    learning it. Above `spark.sql.autoBroadcastJoinThreshold` the join is shuffled, using
    `fallback_hint` if given. Measuring scans `df`, so checkpoint it first if it is expensive.
    """
    if fits_broadcast(df):
        return broadcast(df)
    return df.hint(fallback_hint) if fallback_hint else df


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like `left.join(right, keys, how)`, but treat null keys as equal.

    This is still an equi-join, so adaptive query execution (AQE) can broadcast a small side or
    split a skewed key. That holds even if one side is aggregated by the same keys, where a plain
    join would be tied to the aggregate's partitioning.
    """
    right_keys = {key: f"_other_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(right_keys[key])) for key in keys]
    joined = left.join(right.withColumnsRenamed(right_keys), conditions, how)
    if how in ("full", "right"):
        joined = joined.withColumns(
            {key: coalesce(key, right_keys[key]) for key in keys}
        )
    return joined.drop(*right_keys.values())


def join_skewed(df: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join a possibly skewed DataFrame to a lookup table with one row per key.

    The `MAX_HOT_KEYS` most frequent keys use a broadcast join, so no shuffled key has more than a
    thousandth of the rows. AQE detects skew by compressed size instead, and misses hot keys when
    rows are narrow. `df` is scanned three times, so it should be materialized.
    """
    keys = list(keys)
    hot_keys = df.groupBy(keys).count().orderBy(desc("count")).limit(MAX_HOT_KEYS)
    hot_lookup = broadcast(
        checkpoint_rows(lookup.join(broadcast(hot_keys), keys, "semi"))
    )
    return df.join(hot_lookup, keys).unionByName(
        df.join(hot_lookup, keys, "anti").join(lookup, keys)
    )


def join_as_of(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    probe_time: str,
    event_time: str,
) -> DataFrame:
    """Join each probe to the latest matching event at or before its time, with unbounded lookback.

    `events` must be unique by keys and time. Probes with no matching event, or with a null key or
    time, are kept with null event columns.

    To avoid joining each probe to all earlier events, the distinct probes and the events are
    unioned and forward-filled per key and day. A second window, with one row per day, carries the
    last event across days. No window partition holds more than one day of a key's timeline.
    """
    payload = struct(*events.drop(*keys).columns)
    event_rows = events.select(
        *keys, col(event_time).alias("_time"), payload.alias("_event")
    )
    probe_rows = (
        probes.select(*keys, col(probe_time).alias("_time")).dropna().distinct()
    )
    timeline = event_rows.unionByName(probe_rows, allowMissingColumns=True).withColumns(
        {"_day": col("_time").cast("date"), "_is_probe": isnull("_event")}
    )

    day_window = Window.partitionBy(*keys, "_day").orderBy("_time", "_is_probe")
    probes_and_day_ends = checkpoint_rows(
        timeline.withColumns(
            {
                "_event": last("_event", ignorenulls=True).over(day_window),
                "_ends_day": lead("_time").over(day_window).isNull(),
            }
        ).where(col("_is_probe") | col("_ends_day"))
    )

    key_window = Window.partitionBy(*keys).orderBy("_day")
    last_prior_event = last("_event", ignorenulls=True).over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_events = probes_and_day_ends.where("_ends_day").select(
        *keys, "_day", last_prior_event.alias("_carried")
    )
    matches = (
        probes_and_day_ends.where("_is_probe")
        .join(prior_events, [*keys, "_day"])
        .withColumn("_event", coalesce("_event", "_carried"))
        .select(*keys, col("_time").alias(probe_time), "_event.*")
    )
    return probes.join(matches, [*keys, probe_time], "left")
