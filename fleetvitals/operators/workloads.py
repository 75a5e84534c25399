"""Cluster runs by workload type, so that similar runs can be compared."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    lit,
    sqrt,
    stddev_pop,
    when,
)

from fleetvitals.catalog import RUN_KEYS, metrics
from fleetvitals.operators import series, skew
from fleetvitals.operators.percentiles import aggregate_with_percentiles
from fleetvitals.runtime import checkpoint, run_concurrently, join_lookup

# Each feature is the p95 of the corresponding metric.
_FEATURES = {
    "cpu_p95": metrics.CPU,
    "load_p95": metrics.LOAD,
    "connections_p95": metrics.CONNECTIONS,
    "read_latency_p95": metrics.READ_LATENCY,
    "write_latency_p95": metrics.WRITE_LATENCY,
}
_RUNS_PER_TASK = 100_000


def cluster_workloads(
    samples: DataFrame, num_clusters: int = 4, num_seeds: int = 8
) -> DataFrame:
    """Cluster runs with k-means on standardized features, and return each run's ``distance`` from its centroid.

    Clusters are numbered in ascending order of CPU. The best fit over several seeds is kept, since a single
    initialization often wastes a centroid on an outlier.
    """
    features = checkpoint(_build_features(samples))
    # Seeded sampling and floating-point sums depend on row order, so partitioning and ordering must be deterministic.
    num_partitions = features.count() // _RUNS_PER_TASK + 1
    features = checkpoint(
        features.repartition(num_partitions, *RUN_KEYS).sortWithinPartitions(*RUN_KEYS)
    )
    stats = features.agg(
        array(*(avg(name) for name in _FEATURES)).alias("means"),
        array(
            *(when(F.min(name) < F.max(name), stddev_pop(name)) for name in _FEATURES)
        ).alias("spreads"),
    ).first()
    z_scores = (
        (col(name) - mean) / stddev if stddev else lit(0.0)
        for name, mean, stddev in zip(_FEATURES, stats.means, stats.spreads)
    )
    standardized = features.withColumn("position", array(*z_scores))

    distinct_points = [
        row.position
        for row in standardized.select("position").distinct().take(num_clusters + 1)
    ]
    centroids = (
        _fit_centroids(standardized, num_clusters, num_seeds)
        if len(distinct_points) > num_clusters
        else distinct_points
    )
    distances = array(
        *(_euclidean_distance(lit(centroid)) for centroid in sorted(centroids))
    ).cast("array<double>")
    assigned = standardized.withColumn(
        "cluster", (array_position(distances, array_min(distances)) - 1).cast("int")
    )
    centroid = array(*(avg(col("position")[axis]) for axis in range(len(_FEATURES))))
    return join_lookup(
        assigned, assigned.groupBy("cluster").agg(centroid.alias("centre")), ["cluster"]
    ).select(
        *RUN_KEYS,
        "cpu_p95",
        "load_p95",
        "cluster",
        _euclidean_distance(col("centre")).alias("distance"),
    )


def _build_features(samples: DataFrame) -> DataFrame:
    percentile_specs = {
        name: (metrics.SOURCE_METRIC_COLUMNS[metric], 0.95)
        for name, metric in _FEATURES.items()
    }
    pivoted = series.pivot(samples, metrics.WORKLOAD_METRICS)
    return aggregate_with_percentiles(
        pivoted,
        RUN_KEYS,
        percentile_specs,
        sizes=skew.count_group_rows(samples, RUN_KEYS),
    ).dropna()


def _fit_centroids(
    standardized: DataFrame, num_clusters: int, num_seeds: int
) -> list[list[float]]:
    vectors = standardized.select(array_to_vector(col("position")).alias("features"))

    def fit(seed: int) -> tuple[int, float, list[list[float]]]:
        # One initialization step per cluster finds enough centroids even when a single outlier dominates the distances.
        model = KMeans(k=num_clusters, seed=seed, initSteps=num_clusters).fit(vectors)
        num_empty_clusters = num_clusters - sum(
            size > 0 for size in model.summary.clusterSizes
        )
        return (
            num_empty_clusters,
            model.summary.trainingCost,
            [centroid.tolist() for centroid in model.clusterCenters()],
        )

    *_, centroids = min(
        run_concurrently(
            standardized.sparkSession,
            *(partial(fit, seed) for seed in range(num_seeds)),
        )
    )
    return centroids


def _euclidean_distance(centroid: Column) -> Column:
    squared_diffs = [
        (col("position")[axis] - centroid[axis]) ** 2 for axis in range(len(_FEATURES))
    ]
    return sqrt(sum(squared_diffs[1:], squared_diffs[0]))
