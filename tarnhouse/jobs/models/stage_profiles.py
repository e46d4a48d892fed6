"""Cluster stages with similar task metrics into workload types that can be tuned together."""

import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.jobs.events.stages import STAGE_KEY, stage_metrics
from tarnhouse.sources.parquet import overwrite_folder
from tarnhouse.workspace import materialize, new_folder_path

log = logging.getLogger(__name__)

FEATURE_COLUMNS = ("run_ms", "input_bytes", "shuffle_read_bytes", "shuffle_write_bytes")

# k-means can converge to a poor local optimum, so keep the best of several initializations.
_NUM_INITIALIZATIONS = 4
_MAX_ITERATIONS = 100


def cluster_stages(stages: DataFrame, folder: str, k: int = 5) -> DataFrame:
    """Assign each stage attempt to a ``cluster`` and compute its ``distance`` to the centroid.

    Features are log-transformed per-task averages, so distances reflect ratios, not absolute sizes.
    Overwrites ``folder`` with each cluster's centroid and number of ``stages``.
    """
    log_features = (
        F.log1p(F.greatest(c, F.lit(0)) / F.col("tasks")).alias(c)
        for c in FEATURE_COLUMNS
    )
    features_df = materialize(stages.select(*STAGE_KEY, *log_features))
    if features_df.isEmpty():
        clustered = features_df.withColumn("cluster", F.lit(0))
    else:
        vectors = features_df.withColumn(
            "features", array_to_vector(F.array(*FEATURE_COLUMNS))
        )
        clustered = _fit_best_kmeans(vectors, k).transform(vectors)
    centroids = clustered.groupBy("cluster").agg(
        F.count("*").alias("stages"),
        *(F.avg(name).alias(f"mean_{name}") for name in FEATURE_COLUMNS),
    )
    squared_diffs = [
        F.pow(F.col(name) - F.col(f"mean_{name}"), 2) for name in FEATURE_COLUMNS
    ]
    # Safe to broadcast: there is one centroid per cluster, regardless of the number of stages.
    return clustered.join(
        F.broadcast(overwrite_folder(centroids, folder)), "cluster"
    ).select(*STAGE_KEY, "cluster", F.sqrt(sum(squared_diffs)).alias("distance"))


def stage_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the workload cluster of each stage attempt in the collected event logs."""
    return cluster_stages(
        stage_metrics(spark, data_dir), new_folder_path(spark, "stage-profiles")
    )


def _fit_best_kmeans(vectors: DataFrame, k: int) -> KMeansModel:
    @inheritable_thread_target(vectors.sparkSession)
    def fit(seed: int) -> KMeansModel:
        kmeans = KMeans(
            k=k, predictionCol="cluster", maxIter=_MAX_ITERATIONS, tol=1e-3, seed=seed
        )
        return kmeans.fit(vectors)

    with ThreadPoolExecutor(_NUM_INITIALIZATIONS) as pool:
        best = min(
            pool.map(fit, range(_NUM_INITIALIZATIONS)),
            key=lambda model: model.summary.trainingCost,
        )
    if best.summary.numIter == _MAX_ITERATIONS:
        log.warning("the clusters were still moving after %d passes", _MAX_ITERATIONS)
    return best
