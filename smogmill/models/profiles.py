"""Cluster stations by the shape of their daily AQI profile."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    lit,
    size,
    sort_array,
    sqrt,
    struct,
    xxhash64,
    zip_with,
)

from smogmill.functions import clock
from smogmill.operators import transform
from smogmill.schema import STATION
from smogmill.sources.scratch import checkpoint_rows

NUM_CLUSTERS = 4
RESTARTS = 3

_HOURS_PER_DAY = 24


def build_daily_profiles(hours: DataFrame) -> DataFrame:
    """Return each station's 24 hourly AQI means, normalised by their average.

    Only stations with an AQI for every hour of the day are included.
    """
    sorted_by_hour = sort_array(collect_list(struct("measurement_hour", "mean")))
    return (
        transform.filter_with_aqi(hours)
        .groupBy(*STATION, clock.measurement_hour())
        .agg(count("*").alias("n_rows"), avg("aqi").alias("mean"))
        .groupBy(*STATION)
        .agg(F.sum("n_rows").alias("n_rows"), sorted_by_hour["mean"].alias("means"))
        .where(size("means") == _HOURS_PER_DAY)
        .withColumn(
            "average",
            aggregate("means", lit(0.0), lambda acc, x: acc + x) / _HOURS_PER_DAY,
        )
        .withColumn("profile", F.transform("means", lambda mean: mean / col("average")))
        .select(*STATION, "n_rows", "profile")
    )


def cluster_stations(
    hours: DataFrame, k: int = NUM_CLUSTERS, restarts: int = RESTARTS
) -> DataFrame:
    """Cluster the output of `build_daily_profiles` by k-means and add the distance to the centroid.

    K-means can converge to a poor local optimum, so the lowest-cost of `restarts` runs is kept.
    """
    clustered_df = _assign_clusters(
        checkpoint_rows(build_daily_profiles(hours)), k, restarts
    )
    mean_profile = array(*(avg(col("profile")[hour]) for hour in range(_HOURS_PER_DAY)))
    centroids = clustered_df.groupBy("cluster_id").agg(mean_profile.alias("centre"))
    squared_diffs = zip_with("profile", "centre", lambda a, b: (a - b) * (a - b))
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    # Safe to broadcast: there are at most k centroids.
    return clustered_df.join(broadcast(centroids), "cluster_id").select(
        *STATION, "n_rows", "cluster_id", distance.alias("profile_distance")
    )


def _assign_clusters(profiles: DataFrame, k: int, restarts: int) -> DataFrame:
    # Round so that profiles differing only by floating-point noise get the same hash.
    profile_hash = xxhash64(F.transform("profile", lambda x: F.round(x, 12)))
    distinct_hashes = sorted(
        row[0] for row in profiles.select(profile_hash).distinct().take(k + 1)
    )
    if len(distinct_hashes) <= k:
        # Each distinct profile is its own cluster. MLlib also fails on a single distinct point.
        position = array_position(
            lit(distinct_hashes).cast("array<bigint>"), profile_hash
        )
        return profiles.withColumn("cluster_id", position.cast("int") - 1)

    features_df = profiles.withColumn("features", array_to_vector(col("profile")))
    kmeans = KMeans(k=k, initSteps=k, maxIter=300, tol=1e-9, predictionCol="cluster_id")
    models = [kmeans.fit(features_df, {kmeans.seed: seed}) for seed in range(restarts)]
    return min(models, key=lambda model: model.summary.trainingCost).transform(
        features_df
    )
