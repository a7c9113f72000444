"""Clustering of towers by normalized daily load profile.

A single k-means run often converges to a poor local optimum, and each restart costs many passes over the data. Spark
therefore first summarizes the towers as a fixed number of micro-clusters, seeded as in k-means|| (Bahmani et al.,
2012). The restarts run on that summary, and the best result is then refined on all towers.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    avg,
    col,
    collect_list,
    count,
    get,
    lit,
    log,
    max_by,
    pmod,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from towerlake.functions import utc
from towerlake.functions.constants import constant_array
from towerlake.functions.values import is_finite
from towerlake.operators.history import History, busiest_hour_ordering
from towerlake.sources.scratch import materialize

# Number of sampling rounds, and towers sampled per round, used to seed the micro-clusters.
SAMPLING_ROUNDS = 3
SAMPLES_PER_ROUND = 24
NUM_RESTARTS = 200
# Refinement stops when an iteration reduces the squared error by less than this fraction.
MIN_IMPROVEMENT = 1e-3


class _ClusterStats(NamedTuple):
    """Cluster means, cluster sizes and total squared error from assigning towers to a set of centroids."""

    means: np.ndarray
    sizes: np.ndarray
    error: float


def load_profiles(history: History) -> DataFrame:
    """Return each tower's ``profile`` (median traffic per hour of day, normalized to sum to 1) and ``peak_hour``.

    Towers are excluded if any hour of day is missing or the sum of their medians is not positive and finite.
    """
    hour = col("hour")
    median = col("median")
    total = col("total")
    return (
        history.spread(history.tower_hours(), "tower_id")
        .groupBy("tower_id", utc.hour_of_day(col("epoch_hour")).alias("hour"))
        .agg(F.median("data_volume_mb").alias("median"))
        .groupBy("tower_id")
        .agg(
            sort_array(collect_list(struct(hour, median))).alias("hours"),
            F.sum(median).alias("total"),
            max_by(hour, busiest_hour_ordering(median, hour)).alias("peak_hour"),
        )
        .filter((size("hours") == utc.HOURS_PER_DAY) & (total > 0) & is_finite(total))
        .select(
            "tower_id",
            transform("hours.median", lambda value: value / total).alias("profile"),
            "peak_hour",
        )
    )


def cluster_towers(history: History, num_clusters: int = 4, seed: int = 0) -> DataFrame:
    """Run k-means on `load_profiles` and return each tower's ``cluster`` and ``distance`` from the cluster mean."""
    profiles = materialize(load_profiles(history))
    candidates = _sample_candidate_centroids(profiles, seed)
    if len(candidates):
        centroids, means = _refine_centroids(
            profiles,
            _select_initial_centroids(
                _compute_cluster_stats(profiles, candidates), num_clusters, seed
            ),
        )
    else:
        centroids = means = np.zeros((1, utc.HOURS_PER_DAY))
    distance = sqrt(get(_squared_distances(means), col("cluster")))
    return _assign_clusters(profiles, centroids).select(
        "tower_id", "cluster", distance.alias("distance"), "peak_hour"
    )


def _sample_candidate_centroids(profiles: DataFrame, seed: int) -> np.ndarray:
    """Sample profiles uniformly in the first round, then weighted by squared distance to the nearest candidate."""
    candidates = np.empty((0, utc.HOURS_PER_DAY))
    for round_index in range(SAMPLING_ROUNDS):
        weighted = (
            _assign_clusters(profiles, candidates)
            if len(candidates)
            else profiles.withColumn("error", lit(1.0))
        )
        uniform = (
            pmod(xxhash64("tower_id", lit(seed), lit(round_index)), lit(2**52)) + 1
        ) / 2**52
        sampled = (
            weighted.filter(col("error") > 0)
            .orderBy(-log(uniform) / col("error"))
            .limit(SAMPLES_PER_ROUND)
        )
        candidates = np.unique(
            np.vstack(
                [
                    candidates,
                    *(row.profile for row in sampled.select("profile").collect()),
                ]
            ),
            axis=0,
        )
    return candidates


def _select_initial_centroids(
    micro_clusters: _ClusterStats, num_clusters: int, seed: int
) -> np.ndarray:
    points = micro_clusters.means
    if len(points) <= num_clusters:
        return points
    rng = np.random.default_rng(seed)
    initializations = (
        _init_k_means_plus_plus(points, micro_clusters.sizes, num_clusters, rng)
        for _ in range(NUM_RESTARTS)
    )
    return min(
        (
            _weighted_k_means(points, micro_clusters.sizes, init)
            for init in initializations
        ),
        key=lambda fit: fit[0],
    )[1]


def _init_k_means_plus_plus(
    points: np.ndarray, weights: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    """Choose initial centroids with k-means++, which favors points far from those already chosen."""
    centroids, sampling_weights = [], weights
    for _ in range(num_clusters):
        centroids.append(
            rng.choice(points, p=sampling_weights / sampling_weights.sum())
        )
        sampling_weights = weights * ((points[:, None] - centroids) ** 2).sum(
            axis=2
        ).min(axis=1)
    return np.array(centroids)


def _weighted_k_means(
    points: np.ndarray, weights: np.ndarray, centroids: np.ndarray
) -> tuple[float, np.ndarray]:
    best = (np.inf, centroids)
    while True:
        distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        member_weights = (
            np.eye(len(centroids))[distances.argmin(axis=1)] * weights[:, None]
        )
        error = weights @ distances.min(axis=1)
        if error >= best[0] or not member_weights.sum(axis=0).all():
            return best
        best = (error, centroids)
        centroids = member_weights.T @ points / member_weights.sum(axis=0)[:, None]


def _refine_centroids(
    profiles: DataFrame, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run Lloyd's algorithm on all towers. Return the centroids used for assignment and the resulting cluster means."""
    stats = _compute_cluster_stats(profiles, centroids)
    if len(stats.means) < len(centroids):
        return _refine_centroids(profiles, stats.means)
    while True:
        next_stats = _compute_cluster_stats(profiles, stats.means)
        if len(next_stats.means) < len(centroids) or next_stats.error >= stats.error * (
            1 - MIN_IMPROVEMENT
        ):
            return centroids, stats.means
        centroids, stats = stats.means, next_stats


def _compute_cluster_stats(profiles: DataFrame, centroids: np.ndarray) -> _ClusterStats:
    mean_profile = array(
        *(avg(col("profile")[hour]) for hour in range(utc.HOURS_PER_DAY))
    )
    cluster_rows = (
        _assign_clusters(profiles, centroids)
        .groupBy("cluster")
        .agg(mean_profile, count("*"), F.sum("error"))
        .collect()
    )
    _, means, sizes, errors = zip(*sorted(cluster_rows), strict=True)
    return _ClusterStats(np.array(means), np.array(sizes, dtype=float), sum(errors))


def _assign_clusters(profiles: DataFrame, centroids: np.ndarray) -> DataFrame:
    return (
        profiles.withColumn("distances", _squared_distances(centroids))
        .withColumn("error", array_min("distances"))
        .withColumn(
            "cluster", (array_position("distances", col("error")) - 1).cast("int")
        )
    )


def _squared_distances(centroids: np.ndarray) -> Column:
    def squared_distance_to(centroid: Column) -> Column:
        squared_diffs = zip_with("profile", centroid, lambda x, y: (x - y) * (x - y))
        return aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)

    return transform(constant_array(centroids), squared_distance_to)
