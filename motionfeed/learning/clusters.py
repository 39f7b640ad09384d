"""Unsupervised clustering of motion windows."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motionfeed.analytics.motion import WINDOW_KEY, WINDOW_STATISTICS, motion_windows
from motionfeed.functions.motion import snap_to_zero
from motionfeed.sources.datasets import read_dataset
from motionfeed.workspace import materialize

_WINDOWS_PER_TASK = 250_000
_MIN_TASKS = 8


def cluster_windows(
    windows: DataFrame, num_clusters: int = 6, seed: int = 1
) -> DataFrame:
    """Cluster motion windows with k-means on the z-scores of their means and standard deviations.

    Returns each window's ``cluster_id`` and its ``distance`` to the cluster centroid.
    """
    windows = materialize(windows.select(*WINDOW_KEY, *WINDOW_STATISTICS), "windows")
    count, means, stddevs = windows.agg(
        F.count("*"),
        F.array(*map(F.avg, WINDOW_STATISTICS)),
        F.array(*[snap_to_zero(F.stddev_pop(name)) for name in WINDOW_STATISTICS]),
    ).first()
    if not any(stddevs):
        return windows.select(
            *WINDOW_KEY, F.lit(0).alias("cluster_id"), F.lit(0.0).alias("distance")
        )

    z_scores = [
        (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, mean, stddev in zip(WINDOW_STATISTICS, means, stddevs)
    ]
    points = windows.select(*WINDOW_KEY, F.array(z_scores).alias("point"))
    points = points.withColumn("features", array_to_vector(F.col("point")))
    # K-means initialization samples by row position, so partition and sort deterministically for reproducibility.
    num_partitions = max(_MIN_TASKS, math.ceil(count / _WINDOWS_PER_TASK))
    partitioned = points.repartition(num_partitions, *WINDOW_KEY).sortWithinPartitions(
        *WINDOW_KEY
    )
    model = KMeans(
        k=num_clusters,
        seed=seed,
        maxIter=20,
        tol=0.0,
        solver="row",
        predictionCol="cluster_id",
    ).fit(partitioned)

    assigned = model.transform(points)
    dims = range(len(z_scores))
    centroids = assigned.groupBy("cluster_id").agg(
        F.array([F.avg(F.col("point")[i]) for i in dims]).alias("centre")
    )
    distance = F.sqrt(sum((F.col("point")[i] - F.col("centre")[i]) ** 2 for i in dims))
    # Broadcast the centroids, since there is only one row per cluster.
    with_centroids = assigned.join(F.broadcast(centroids), "cluster_id")
    return with_centroids.select(*WINDOW_KEY, "cluster_id", distance.alias("distance"))


def cluster_motion_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the five-second windows of the stored readings into six clusters."""
    return cluster_windows(motion_windows(read_dataset(spark, data_dir, "readings")))
