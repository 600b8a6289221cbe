"""Segment subscribers by daily activity pattern, using k-means on their hourly activity profiles."""

from __future__ import annotations

import json

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailgauge.functions.vectors import euclidean_distance
from trailgauge.learning import ROUNDING_DIGITS

HOURS = range(24)
PROFILES_PER_TASK = 100_000
MIN_TASKS = 8
# Precise enough for exact distances, but coarse enough to remove floating-point noise from summation order.
MEAN_DIGITS = 12

Centroids = list[list[float]]


def build_hourly_profiles(positions: DataFrame) -> DataFrame:
    """Return each subscriber's signal count (``signals``) and fraction of signals per hour of day (``profile``)."""
    hourly_df = positions.filter(F.col("imsi") != "").select(
        "imsi", F.hour("ts").alias("hour")
    )
    profile = F.array(
        *[F.expr(f"count_if(hour = {hour}) / count(*)") for hour in HOURS]
    )
    return hourly_df.groupBy("imsi").agg(
        F.count("*").alias("signals"), profile.alias("profile")
    )


def train(profiles: DataFrame, num_segments: int = 5, seed: int = 1) -> Centroids:
    """Fit k-means and return up to ``num_segments`` centroids, sorted by peak hour."""
    num_profiles = profiles.count()
    if not num_profiles:
        return []
    # Random initialization depends on the partition layout, so partition and sort by key for reproducible results.
    num_partitions = max(MIN_TASKS, num_profiles // PROFILES_PER_TASK)
    partitioned_df = profiles.repartition(num_partitions, "imsi").sortWithinPartitions(
        "imsi"
    )
    features_df = partitioned_df.select(array_to_vector("profile").alias("features"))
    # The block solver fails when there are fewer distinct profiles than segments.
    model = KMeans(k=num_segments, seed=seed, maxIter=60, tol=1e-3, solver="row").fit(
        features_df
    )
    centroids = [
        centroid.round(ROUNDING_DIGITS).tolist() for centroid in model.clusterCenters()
    ]
    return sorted(
        centroids, key=lambda centroid: (centroid.index(max(centroid)), centroid)
    )


def _centroid_distances(centroids: Centroids) -> Column:
    centroids_col = F.from_json(F.lit(json.dumps(centroids)), "array<array<double>>")
    return F.transform(
        centroids_col, lambda centroid: euclidean_distance("profile", centroid)
    )


def assign(profiles: DataFrame, centroids: Centroids) -> DataFrame:
    """Add a ``segment`` column with the index of the nearest centroid."""
    nearest_index = F.array_position("distances", F.array_min("distances")) - 1
    distances_df = profiles.withColumn("distances", _centroid_distances(centroids))
    return distances_df.withColumn("segment", nearest_index.cast("int")).drop(
        "distances"
    )


def recompute_centroids(assigned_df: DataFrame, centroids: Centroids) -> Centroids:
    """Recompute each centroid as the exact mean of its cluster. Empty clusters keep their centroid."""
    mean_profile = F.array(*[F.expr(f"avg(profile[{hour}])") for hour in HOURS])
    means_by_segment = dict(assigned_df.groupBy("segment").agg(mean_profile).collect())
    updated_centroids = [
        means_by_segment.get(segment, centroid)
        for segment, centroid in enumerate(centroids)
    ]
    return [
        [round(share, MEAN_DIGITS) for share in centroid]
        for centroid in updated_centroids
    ]


def with_distances(assigned_df: DataFrame, centroids: Centroids) -> DataFrame:
    """Return ``imsi``, ``signals``, ``segment`` and the ``distance`` to the assigned centroid."""
    return assigned_df.select(
        "imsi",
        "signals",
        "segment",
        _centroid_distances(centroids)[F.col("segment")].alias("distance"),
    )
