"""Clustering of currency pairs by their hourly quote activity."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickboard.functions import clock
from tickboard.operators.ticks import filter_usable
from tickboard.session import reliable_checkpoint

_HOURS = range(24)
_MAX_KMEANS_ATTEMPTS = 20


def build_hourly_profiles(ticks: DataFrame, min_ticks: int = 50) -> DataFrame:
    """Build each pair's ``profile``: the fraction of its usable ticks in each of the 24 UTC hours.

    Pairs with fewer than ``min_ticks`` usable ticks are excluded.
    """
    counts = F.col("counts")
    hourly_counts = [
        F.sum(F.when(F.col("hour") == hour, F.col("n")).otherwise(0)) for hour in _HOURS
    ]
    return (
        filter_usable(ticks)
        .groupBy("currency_pair", clock.utc_hour_of_day("event_time").alias("hour"))
        .agg(F.count("*").alias("n"))
        .groupBy("currency_pair")
        .agg(F.sum("n").alias("n_ticks"), F.array(*hourly_counts).alias("counts"))
        .filter(F.col("n_ticks") >= min_ticks)
        .select(
            "currency_pair",
            "n_ticks",
            (F.array_position(counts, F.array_max(counts)) - 1)
            .cast("int")
            .alias("peak_hour"),
            F.transform(counts, lambda count: count / F.col("n_ticks")).alias(
                "profile"
            ),
        )
    )


def cluster_pairs(
    ticks: DataFrame, n_clusters: int = 3, min_ticks: int = 50
) -> DataFrame:
    """Run k-means on the profiles and return each pair's ``cluster_no`` and centroid ``distance``.

    Clusters are non-empty and numbered in order of their alphabetically first pair.
    """
    assignments = _assign_clusters(
        reliable_checkpoint(build_hourly_profiles(ticks, min_ticks)), n_clusters
    )
    # There are at most n_clusters centroids, so the unpartitioned window and broadcast are cheap.
    centroids = (
        assignments.groupBy("cluster")
        .agg(
            F.min("currency_pair").alias("first_pair"),
            F.array(*[F.avg(F.col("profile")[hour]) for hour in _HOURS]).alias(
                "centre"
            ),
        )
        .withColumn("cluster_no", F.row_number().over(Window.orderBy("first_pair")))
    )
    squared_diffs = F.zip_with("profile", "centre", lambda x, mean: (x - mean) ** 2)
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    return assignments.join(F.broadcast(centroids), "cluster").select(
        "currency_pair",
        "n_ticks",
        "peak_hour",
        "cluster_no",
        distance.alias("distance"),
    )


def _assign_clusters(profiles: DataFrame, n_clusters: int) -> DataFrame:
    """Add a ``cluster`` column, retrying with a new seed if k-means leaves a cluster empty."""
    k = min(n_clusters, profiles.select("profile").distinct().count())
    if k < 2:
        return profiles.withColumn("cluster", F.lit(0))
    points = profiles.withColumn("features", array_to_vector(F.col("profile")))
    kmeans = KMeans(k=k, predictionCol="cluster", maxIter=300, tol=1e-9)
    for seed in range(_MAX_KMEANS_ATTEMPTS):
        model = kmeans.setSeed(seed).fit(points)
        if sum(size > 0 for size in model.summary.clusterSizes) == k:
            return model.transform(points).drop("features")
    raise RuntimeError(
        f"found no {k} non-empty groups in {_MAX_KMEANS_ATTEMPTS} attempts"
    )
