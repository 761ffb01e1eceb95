"""Clustering of server load profiles into workload types."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, lit, stddev_pop

from rackpulse.functions.clock import MINUTE, floor_to_multiple
from rackpulse.model import METRICS
from rackpulse.plans.learning.training import RANDOM_SEED, feature_vector
from rackpulse.session import run_concurrently
from rackpulse.sources.archive import read_samples
from rackpulse.sources.workspace import materialize_with_metrics

_AVERAGE_COLUMNS = {
    "avg_cpu": "cpu_pct",
    "avg_mem": "mem_pct",
    "avg_net_in": "net_in",
    "avg_net_out": "net_out",
    "avg_disk_io": "disk_io",
}

# Relative variation below this is rounding noise in a constant metric.
_EPSILON = 1e-12


def cluster_profiles(
    samples: DataFrame,
    num_clusters: int = 5,
    bucket_sec: int = 10 * MINUTE,
    num_runs: int = 4,
) -> DataFrame:
    """Return each server's mean metrics per bucket, with a `cluster_no` from k-means on their z-scores.

    A poor initialisation can leave k-means in a bad local optimum, so the lowest-cost model of several runs is used.
    """
    profiles = (
        samples.dropna(subset=list(METRICS))
        .groupBy(
            "server_id",
            floor_to_multiple(col("sec"), bucket_sec).alias("bucket_start_sec"),
        )
        .agg(*(avg(metric).alias(name) for name, metric in _AVERAGE_COLUMNS.items()))
    )
    moments = {f"{name}_mean": avg(name) for name in _AVERAGE_COLUMNS}
    moments |= {f"{name}_spread": stddev_pop(name) for name in _AVERAGE_COLUMNS}
    profiles, fleet_stats = materialize_with_metrics(
        profiles, profiles=count("*"), **moments
    )
    if not fleet_stats["profiles"]:
        return profiles.withColumn("cluster_no", lit(0))

    z_scores = {}
    for name in _AVERAGE_COLUMNS:
        mean = fleet_stats[f"{name}_mean"]
        stddev = fleet_stats[f"{name}_spread"]
        z_scores[f"{name}_score"] = (
            (col(name) - mean) / stddev if stddev > _EPSILON * abs(mean) else lit(0.0)
        )
    features_df = profiles.withColumns(z_scores).select(
        *profiles.columns, feature_vector(list(z_scores)).alias("features")
    )

    def fit(seed: int):
        return KMeans(
            k=num_clusters, seed=seed, maxIter=50, tol=0.01, predictionCol="cluster_no"
        ).fit(features_df)

    models = run_concurrently(
        samples.sparkSession, fit, range(RANDOM_SEED, RANDOM_SEED + num_runs)
    )
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(features_df)
        .drop("features")
    )


def load_profile_clusters(spark: SparkSession, archive: str) -> DataFrame:
    """Cluster the servers' ten-minute load profiles into five workload types, so limits can be set per type."""
    return cluster_profiles(read_samples(spark, archive))
