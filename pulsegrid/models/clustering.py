"""K-means clustering of participant-days by their hourly step distribution."""

import json
import math
import warnings
from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    from_json,
    lit,
    map_from_entries,
    sequence,
    sqrt,
    struct,
    transform,
    zip_with,
)

from pulsegrid.errors import ConvergenceWarning
from pulsegrid.functions.numeric import sum_or_zero
from pulsegrid.operators.clean import (
    add_local_time,
    filter_by_sensors,
    filter_valid_time,
)
from pulsegrid.schema import PARTICIPANT
from pulsegrid.sensors import STEPS, Sensor
from pulsegrid.session import run_concurrently, materialize

_LOCAL_DAY_KEY = (PARTICIPANT, "date_local")
_HOURS_PER_DAY = 24
_MAX_ITERATIONS = 200
_PROFILES_PER_TASK = 25_000


def build_day_profiles(
    observations: DataFrame, sensor: Sensor = STEPS, min_hours: int = 12
) -> DataFrame:
    """Build each local day's ``profile``: the fraction of its steps in each of the 24 hours.

    Days with no steps or fewer than ``min_hours`` observed hours are excluded.
    """
    steps_by_hour = map_from_entries(collect_list(struct("hour_local", "steps")))

    def step_fraction(hour: Column) -> Column:
        return coalesce(col("by_hour")[hour], lit(0.0)) / col("total")

    return (
        add_local_time(filter_by_sensors(filter_valid_time(observations), sensor))
        .groupBy(*_LOCAL_DAY_KEY, "hour_local")
        .agg(sum_or_zero("steps").alias("steps"))
        .groupBy(*_LOCAL_DAY_KEY)
        .agg(steps_by_hour.alias("by_hour"), F.sum("steps").alias("total"))
        .where((F.size("by_hour") >= min_hours) & (col("total") > 0))
        .select(
            *_LOCAL_DAY_KEY,
            transform(sequence(lit(0), lit(_HOURS_PER_DAY - 1)), step_fraction).alias(
                "profile"
            ),
        )
    )


def cluster_day_profiles(
    profiles: DataFrame, n_clusters: int = 4, n_restarts: int = 4, seed: int = 0
) -> DataFrame:
    """Add each day's k-means ``cluster`` and its ``distance`` from that cluster's centroid."""
    days = materialize(profiles, "profiles")
    centroids_json = json.dumps(_fit_centroids(days, n_clusters, n_restarts, seed))
    distances = transform(
        from_json(lit(centroids_json), "array<array<double>>"), _euclidean_distance
    )
    nearest = array_position("distances", array_min("distances")) - 1
    assigned = days.withColumn("distances", distances).withColumn(
        "cluster", nearest.cast("int")
    )
    cluster_means = assigned.groupBy("cluster").agg(
        array(*(avg(col("profile")[hour]) for hour in range(_HOURS_PER_DAY))).alias(
            "centre"
        )
    )
    # Safe to broadcast: there is only one row per cluster.
    return assigned.join(broadcast(cluster_means), "cluster").select(
        *_LOCAL_DAY_KEY,
        "profile",
        "cluster",
        _euclidean_distance(col("centre")).alias("distance"),
    )


def _euclidean_distance(centre: Column) -> Column:
    squared_diffs = zip_with("profile", centre, lambda x, y: (x - y) * (x - y))
    return sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))


def _fit_centroids(
    days: DataFrame, n_clusters: int, n_restarts: int, seed: int
) -> list[list[float]]:
    """Fit k-means on distinct profiles weighted by count, and return the best run's centroids."""
    profile_counts = days.groupBy("profile").count()
    n_distinct = profile_counts.count()
    if n_distinct <= n_clusters:
        return sorted(row.profile for row in profile_counts.collect())
    # Initialisation depends on partitioning and row order, so derive both from the data alone.
    points = (
        profile_counts.repartition(
            math.ceil(n_distinct / _PROFILES_PER_TASK), "profile"
        )
        .sortWithinPartitions("profile")
        .select(array_to_vector(col("profile")).alias("features"), "count")
        .persist()
    )

    def fit_kmeans(restart: int) -> tuple[tuple[int, float], KMeansModel]:
        params = {"initSteps": 4, "maxIter": _MAX_ITERATIONS, "tol": 1e-6}
        model = KMeans(
            k=n_clusters, weightCol="count", seed=seed + restart, **params
        ).fit(points)
        n_nonempty = sum(size > 0 for size in model.summary.clusterSizes)
        return (-n_nonempty, round(model.summary.trainingCost, 9)), model

    try:
        runs = run_concurrently(
            days.sparkSession, *(partial(fit_kmeans, i) for i in range(n_restarts))
        )
    finally:
        points.unpersist()
    _, best_model = min(runs, key=lambda result: result[0])
    if best_model.summary.numIter >= _MAX_ITERATIONS:
        warnings.warn(
            f"The centres still move after {_MAX_ITERATIONS} steps",
            ConvergenceWarning,
            3,
        )
    return sorted(centroid.tolist() for centroid in best_model.clusterCenters())
