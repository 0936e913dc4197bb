"""Cluster products by their hour-of-day browsing profiles."""

import warnings

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopheat.functions.times import HOUR, slot_index
from shopheat.jobs import job
from shopheat.sources.events import product_events
from shopheat.sources.tables import read_table
from shopheat.storage.scratch import materialize

_HOURS = range(24)


def build_hourly_profiles(browse_df: DataFrame, min_events: int) -> DataFrame:
    """Return each product's `peak_hour` and `profile`, its share of events per hour of day."""
    hour_of_day = F.pmod(slot_index("event_time", HOUR), F.lit(len(_HOURS)))
    product_counts = (
        product_events(browse_df)
        .groupBy("product_id")
        .agg(
            F.count("*").alias("event_count"),
            F.array(*(F.count_if(hour_of_day == hour) for hour in _HOURS)).alias(
                "counts"
            ),
        )
    )
    return product_counts.filter(F.col("event_count") >= min_events).select(
        "product_id",
        "event_count",
        (F.array_position("counts", F.array_max("counts")) - 1)
        .cast("int")
        .alias("peak_hour"),
        F.transform("counts", lambda count: count / F.col("event_count")).alias(
            "profile"
        ),
    )


def _assign_clusters(
    profiles: DataFrame, num_clusters: int, seeds: range, max_iterations: int
) -> DataFrame:
    """Add `cluster_id` using k-means, retrying with a new seed in the rare case of an empty cluster."""
    num_clusters = profiles.select("profile").distinct().limit(num_clusters).count()
    if num_clusters < 2:
        return profiles.withColumn("cluster_id", F.lit(0))
    features_df = profiles.withColumn("features", array_to_vector(F.col("profile")))
    kmeans = KMeans(k=num_clusters, maxIter=max_iterations, predictionCol="cluster_id")
    for seed in seeds:
        model = kmeans.setSeed(seed).fit(features_df)
        cluster_sizes = model.summary.clusterSizes
        if len(cluster_sizes) == num_clusters and all(cluster_sizes):
            break
    else:
        warnings.warn(f"a cluster stayed empty in {len(seeds)} starts", stacklevel=3)
    if model.summary.numIter >= max_iterations:
        warnings.warn(
            f"k-means did not converge in {max_iterations} iterations", stacklevel=3
        )
    return model.transform(features_df).drop("features")


def cluster_hourly_profiles(
    browse_df: DataFrame,
    num_clusters: int = 4,
    min_events: int = 20,
    seed: int = 0,
    max_attempts: int = 10,
    max_iterations: int = 50,
) -> DataFrame:
    """Return each product's cluster and the Euclidean distance from its profile to the centroid.

    Warns if a cluster is still empty after `max_attempts` or k-means reaches `max_iterations`.
    """
    profiles = materialize(build_hourly_profiles(browse_df, min_events))
    assignments = _assign_clusters(
        profiles, num_clusters, range(seed, seed + max_attempts), max_iterations
    )
    centroids = assignments.groupBy("cluster_id").agg(
        F.array(*(F.avg(F.col("profile")[hour]) for hour in _HOURS)).alias("centre")
    )
    squared_diffs = F.zip_with(
        "profile", "centre", lambda share, mean: (share - mean) * (share - mean)
    )
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    # There is only one centroid per cluster, so the table is safe to broadcast.
    return assignments.join(F.broadcast(centroids), "cluster_id").select(
        "product_id",
        "event_count",
        "peak_hour",
        "cluster_id",
        distance.alias("distance"),
    )


@job
def trend_shape_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products into four clusters by hourly browsing profile to help schedule promotions."""
    return cluster_hourly_profiles(read_table(spark, data_dir, "browse_events"))
