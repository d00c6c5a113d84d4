"""Cluster offences with similar release curves using k-means.

K-means needs many restarts to find a good optimum. The restarts run on a coarse, fixed-size grid
of the profiles; the best centroids are then refined on the full set of profiles in Spark.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from cohortflow.session import materialize

THRESHOLDS = (12, 24, 36, 60, 120)
SHARE_COLUMNS = [f"over_{months}" for months in THRESHOLDS]
# A profile's five shares are non-increasing, so 21 levels each give at most C(25, 5) = 53,130 cells.
GRID_STEPS = 20
NUM_RESTARTS = 30
MAX_ITERATIONS = 300
TOLERANCE = 1e-4


def _fit_initial_centroids(
    points: np.ndarray, weights: np.ndarray, n_clusters: int
) -> np.ndarray:
    """Return the centroids with the lowest weighted squared error over several k-means++ restarts."""
    rng = np.random.default_rng(0)

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    def run_kmeans() -> np.ndarray:
        centroids, sampling_weights = points[:0], weights
        while len(centroids) < n_clusters and sampling_weights.any():
            centroids = np.vstack(
                [
                    centroids,
                    rng.choice(points, p=sampling_weights / sampling_weights.sum()),
                ]
            )
            sampling_weights = weights * squared_distances(centroids).min(axis=1)
        for _ in range(MAX_ITERATIONS):
            labels = squared_distances(centroids).argmin(axis=1)
            membership = (np.unique(labels)[:, None] == labels) * weights
            centroids, previous = (
                membership @ points / membership.sum(axis=1, keepdims=True),
                centroids,
            )
            if np.array_equal(centroids, previous):
                break
        return centroids

    runs = (run_kmeans() for _ in range(NUM_RESTARTS))
    return min(
        runs, key=lambda centroids: weights @ squared_distances(centroids).min(axis=1)
    )


def _mean_profile() -> Column:
    return F.array(*map(F.avg, SHARE_COLUMNS)).alias("mean")


def _nearest_centroid(centroids: np.ndarray) -> Column:
    """Return the index of the centroid closest to each row's profile."""
    distance_exprs = (
        " + ".join(
            f"pow({name} - {value:.17e}D, 2)"
            for name, value in zip(SHARE_COLUMNS, centroid)
        )
        for centroid in centroids
    )
    distances = F.expr(f"array({', '.join(distance_exprs)})")
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _refine_centroids(
    profiles: DataFrame, centroids: np.ndarray, n_clusters: int
) -> tuple[Column, list[Row]]:
    """Run Lloyd's algorithm to convergence; return the assignment column and cluster summaries.

    While there are fewer than ``n_clusters`` clusters, one with differing profiles is split in two.
    """
    for _ in range(MAX_ITERATIONS):
        assignment = _nearest_centroid(centroids)
        clusters = sorted(
            profiles.groupBy(assignment.alias("centre"))
            .agg(
                _mean_profile(),
                F.min("crime_type").alias("first_key"),
                F.min(F.array(*SHARE_COLUMNS)).alias("lowest"),
                F.max(F.array(*SHARE_COLUMNS)).alias("highest"),
            )
            .collect()
        )
        means = np.array([cluster.mean for cluster in clusters])
        splittable = next(
            (cluster for cluster in clusters if cluster.lowest != cluster.highest), None
        )
        if len(clusters) < n_clusters and splittable:
            other_means = [
                cluster.mean for cluster in clusters if cluster is not splittable
            ]
            means = np.array([*other_means, splittable.lowest, splittable.highest])
        elif (
            np.abs(means - centroids[[cluster.centre for cluster in clusters]]).max()
            < TOLERANCE
        ):
            break
        centroids = means
    return assignment, clusters


def cluster_offences(
    stays: DataFrame, n_clusters: int = 5, min_stays: int = 20
) -> DataFrame:
    """Assign a ``cluster`` to each offence with at least ``min_stays`` stays, by long-stay shares.

    The result includes those shares. Offences are weighted equally, and clusters are numbered from
    0 in order of their smallest offence key.
    """
    shares = (
        F.avg((F.col("los_months") > months).cast("int")) for months in THRESHOLDS
    )
    profiles = materialize(
        stays.groupBy("crime_type")
        .agg(
            F.count("*").alias("stays"),
            *(s.alias(name) for s, name in zip(shares, SHARE_COLUMNS)),
        )
        .where(F.col("stays") >= min_stays)
    )
    grid = profiles.groupBy(
        *(F.round(F.col(name) * GRID_STEPS) for name in SHARE_COLUMNS)
    )
    cells = sorted(grid.agg(_mean_profile(), F.count("*").alias("offences")).collect())
    if not cells:
        return profiles.withColumn("cluster", F.lit(0))

    points = np.array([cell.mean for cell in cells])
    weights = np.array([cell.offences for cell in cells], dtype=float)
    assignment, clusters = _refine_centroids(
        profiles, _fit_initial_centroids(points, weights, n_clusters), n_clusters
    )
    centroid_order = [
        cluster.centre for cluster in sorted(clusters, key=lambda c: c.first_key)
    ]
    cluster_id = F.array_position(F.lit(centroid_order), assignment) - 1
    return profiles.withColumn("cluster", cluster_id.cast("int"))
