"""Pollution episodes: sessions of a station's red-band readings, with gaps of at most two hours."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lag, session_window

from smogmill.functions import clock, scoring
from smogmill.operators import transform
from smogmill.schema import STATION, TIME

MAX_EPISODE_GAP = "2 hours"


def filter_red_band_readings(hours: DataFrame) -> DataFrame:
    """Return the station, time and AQI of the station hours in the red bands."""
    scored = transform.filter_with_aqi(hours).select(*STATION, TIME, "aqi")
    return scored.where(col("aqi") > scoring.RED_BAND_THRESHOLD)


def compute_daily_states(
    red_readings: DataFrame, carried: DataFrame | None = None
) -> DataFrame:
    """Compute each episode's cumulative state at the end of every date it spans.

    Readings are first sessionized within each date, so only a few sessions per day need merging
    across midnight. `carried` holds the states for the date before the first reading, and lets
    episodes continue without reprocessing their earlier readings.
    """
    snapshots = red_readings.groupBy(*STATION, TIME).agg(F.max("aqi").alias("aqi"))
    sessions = (
        snapshots.groupBy(
            *STATION, clock.measurement_date(), session_window(TIME, MAX_EPISODE_GAP)
        )
        .agg(
            F.min(TIME).alias("episode_start"),
            F.max(TIME).alias("episode_end"),
            count("*").alias("n_snapshots"),
            F.max("aqi").alias("peak_aqi"),
        )
        .select(*STATION, "episode_start", "episode_end", "n_snapshots", "peak_aqi")
    )
    if carried is not None:
        sessions = sessions.unionByName(carried)

    station_window = Window.partitionBy(*STATION).orderBy("episode_end")
    gap = col("episode_start") - lag("episode_end").over(station_window)
    numbered = sessions.withColumn("_is_new", gap > expr(f"INTERVAL {MAX_EPISODE_GAP}"))
    numbered = numbered.withColumn("_episode", count_if("_is_new").over(station_window))
    episode_window = Window.partitionBy(*STATION, "_episode").orderBy("episode_end")
    return numbered.select(
        *STATION,
        F.min("episode_start").over(episode_window).alias("episode_start"),
        "episode_end",
        F.sum("n_snapshots").over(episode_window).alias("n_snapshots"),
        F.max("peak_aqi").over(episode_window).alias("peak_aqi"),
    )


def get_final_states(daily_states: DataFrame) -> DataFrame:
    """Return the final state of each episode from the output of `compute_daily_states`."""
    cumulative_cols = ("episode_end", "n_snapshots", "peak_aqi")
    by_episode = daily_states.groupBy(*STATION, "episode_start")
    return by_episode.agg(*(F.max(name).alias(name) for name in cumulative_cols))
