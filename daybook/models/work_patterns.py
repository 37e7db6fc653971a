"""Cluster workers by their mean daily start time, net hours and entry count."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, broadcast, col, get, lit, sqrt, stddev_pop

from daybook.functions.times import decimal_hours
from daybook.keys import WORKER_KEY
from daybook.workspace import run_concurrently, stage, stage_and_measure

FEATURES = ["mean_entry_hour", "mean_net_hours", "mean_entries"]


def cluster_work_patterns(
    attendance: DataFrame, num_clusters: int = 5, num_runs: int = 4
) -> DataFrame:
    """Run k-means on the standardized features, keeping the best of ``num_runs`` initializations.

    Clusters are numbered by mean start time, earliest first.
    """
    means = [decimal_hours(avg("entry_s")), decimal_hours(avg("net_s")), avg("entries")]
    workers, feature_stats = stage_and_measure(
        attendance.groupBy(WORKER_KEY).agg(
            *(expr.alias(name) for expr, name in zip(means, FEATURES))
        ),
        array(*(array(avg(name), stddev_pop(name)) for name in FEATURES)),
    )
    scaled = [
        (col(name) - mean) / stddev if stddev else lit(0.0)
        for name, (mean, stddev) in zip(FEATURES, feature_stats)
    ]
    points = workers.withColumn("point", array(*scaled))
    if not any(stddev for _, stddev in feature_stats):
        return workers.withColumns({"pattern_no": lit(1), "centre_distance": lit(0.0)})

    model = _fit_best_model(
        stage(points.groupBy("point").count()), num_clusters, num_runs
    )
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    pattern_numbers = [sorted(centroids).index(centroid) + 1 for centroid in centroids]
    clustered = model.transform(_with_vectors(points)).withColumn(
        "pattern_no", get(lit(pattern_numbers), "prediction")
    )
    axes = range(len(FEATURES))
    cluster_means = clustered.groupBy("pattern_no").agg(
        array(*(avg(col("point")[axis]) for axis in axes)).alias("centre")
    )
    distance = sqrt(
        sum((col("point")[axis] - col("centre")[axis]) ** 2 for axis in axes)
    )
    # Safe to broadcast: one row per cluster.
    return clustered.join(broadcast(cluster_means), "pattern_no").select(
        *WORKER_KEY, *FEATURES, "pattern_no", distance.alias("centre_distance")
    )


def _with_vectors(points: DataFrame) -> DataFrame:
    return points.withColumn("features", array_to_vector(col("point")))


def _fit_best_model(
    weighted_points: DataFrame, num_clusters: int, num_runs: int
) -> KMeansModel:
    def fit(seed: int) -> KMeansModel:
        estimator = KMeans(
            k=num_clusters,
            weightCol="count",
            seed=seed,
            initSteps=num_clusters,
            maxIter=200,
            tol=1e-3,
        )
        return estimator.fit(_with_vectors(weighted_points))

    def evaluate_model(model: KMeansModel) -> tuple[int, float]:
        num_nonempty = sum(size > 0 for size in model.summary.clusterSizes)
        return num_clusters - num_nonempty, model.summary.trainingCost

    fit_tasks = [partial(fit, seed) for seed in range(num_runs)]
    return min(
        run_concurrently(weighted_points.sparkSession, *fit_tasks), key=evaluate_model
    )
