"""K-means clustering of numeric profiles, with no empty clusters and distances to the actual cluster means."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_min,
    array_position,
    avg,
    col,
    get,
    lit,
    posexplode,
    sqrt,
    transform,
    zip_with,
)

from reportflow.functions.literals import array_literal
from reportflow.runtime.scratch import materialize

# Clustering has converged once at most this fraction of rows is closer to another cluster's centroid.
CONVERGENCE_THRESHOLD = 0.02

Centroids = Sequence[Sequence[float]]


def cluster_profiles(df: DataFrame, k: int, seed: int = 0) -> DataFrame:
    """Replace each row's ``profile`` array with a ``cluster_id`` and its ``distance`` to that cluster's centroid.

    Produces exactly ``k`` non-empty clusters, or one per distinct profile if there are fewer than ``k``.
    MLlib's k-means finds the initial centroids but may leave a cluster empty or stop early, so its result
    is checked and refined. Only centroids are collected to the driver.
    """
    df = materialize(df)
    samples = [row.profile for row in df.select("profile").distinct().take(k + 1)]
    if len(samples) <= k:
        assigned_df = _assign_clusters(df, sorted(samples))
        centroids = sorted(samples)
    else:
        assigned_df, centroids = _run_kmeans(
            df, _k_means(df, k, seed) if k > 1 else samples[:1], k
        )
    distance = sqrt(get(_squared_distances(centroids), col("cluster_id")))
    return assigned_df.withColumn("distance", distance).drop("profile")


def _k_means(df: DataFrame, k: int, seed: int) -> Centroids:
    model = KMeans(k=k, seed=seed).fit(
        df.select(array_to_vector("profile").alias("features"))
    )
    return [centroid.tolist() for centroid in model.clusterCenters()]


def _run_kmeans(
    df: DataFrame, centroids: Centroids, k: int
) -> tuple[DataFrame, Centroids]:
    """Run Lloyd's algorithm until it converges with no empty clusters. Each step lowers the total squared distance."""
    while True:
        assigned_df = _assign_clusters(df, centroids)
        new_centroids = _compute_centroids(assigned_df)
        distances = _squared_distances(new_centroids)
        if len(new_centroids) < k:
            new_centroids.append(
                df.orderBy(array_min(distances).desc(), "profile").first().profile
            )
        else:
            is_misassigned = array_min(distances) < get(distances, col("cluster_id"))
            if (
                assigned_df.agg(avg(is_misassigned.cast("int"))).first()[0]
                <= CONVERGENCE_THRESHOLD
            ):
                return assigned_df, new_centroids
        centroids = new_centroids


def _assign_clusters(df: DataFrame, centroids: Centroids) -> DataFrame:
    distances = _squared_distances(centroids)
    return df.withColumn(
        "cluster_id", (array_position(distances, array_min(distances)) - 1).cast("int")
    )


def _compute_centroids(assigned_df: DataFrame) -> list[Sequence[float]]:
    """Return the mean profile of each non-empty cluster, ordered by ``cluster_id``."""
    means_df = (
        assigned_df.select("cluster_id", posexplode("profile"))
        .groupBy("cluster_id", "pos")
        .avg("col")
    )
    centroids: dict[int, list[float]] = {}
    for cluster_id, _, value in sorted(means_df.collect()):
        centroids.setdefault(cluster_id, []).append(value)
    return list(centroids.values())


def _squared_distances(centroids: Centroids) -> Column:
    def squared_distance(centroid: Column) -> Column:
        squared_diffs = zip_with("profile", centroid, lambda a, b: (a - b) * (a - b))
        return aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)

    return transform(array_literal(centroids, "array<double>"), squared_distance)
