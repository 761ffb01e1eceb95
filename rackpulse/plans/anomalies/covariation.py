"""Correlations and multivariate anomaly detection across each server's five metrics."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    covar_pop,
    get,
    greatest,
    inline,
    lit,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from rackpulse.functions.readings import exceeds_limit, reading
from rackpulse.model import METRICS
from rackpulse.operators.cleaning import clean_server_rows, with_columns_no_pushdown
from rackpulse.operators.skew import salted_join
from rackpulse.sources.archive import read_samples, read_table
from rackpulse.sources.workspace import materialize


def correlate_metrics(raw_df: DataFrame, min_samples: int = 3) -> DataFrame:
    """Compute Pearson correlation per server and metric pair from string-typed input, using pairwise-complete rows."""
    metric_pairs = list(combinations(sorted(METRICS), 2))
    pair_structs = (
        struct(
            lit(pair_index).alias("pair"),
            when(col(b).isNotNull(), col(a)).alias("a"),
            when(col(a).isNotNull(), col(b)).alias("b"),
        )
        for pair_index, (a, b) in enumerate(metric_pairs)
    )
    readings = clean_server_rows(
        raw_df, **{metric: reading(col(metric)) for metric in METRICS}
    )
    is_defined = (
        (count("a") >= min_samples)
        & (F.min("a") < F.max("a"))
        & (F.min("b") < F.max("b"))
    )
    coefficient = try_divide(covar_pop("a", "b"), stddev_pop("a") * stddev_pop("b"))
    correlations = (
        readings.select("server_id", inline(array(*pair_structs)))
        .groupBy("server_id", "pair")
        .agg(
            count("a").alias("samples"),
            when(is_defined, coefficient).alias("correlation"),
        )
    )
    name_a, name_b = (get(lit(list(names)), "pair") for names in zip(*metric_pairs))
    return correlations.select(
        "server_id",
        name_a.alias("metric_a"),
        name_b.alias("metric_b"),
        "samples",
        "correlation",
    )


def metric_correlations(spark: SparkSession, archive: str) -> DataFrame:
    """Return pairwise correlations between each server's five metrics, such as traffic and CPU."""
    return correlate_metrics(read_table(spark, archive, "server_metrics"))


def fit_covariance_models(
    samples: DataFrame, min_samples: int = 30, ridge: float = 1
) -> DataFrame:
    """Compute each server's metric means (`mean_i`) and the Cholesky factor (`l_i_j`) of its covariance matrix.

    Adding `ridge` to the diagonal keeps the matrix invertible when a stuck sensor reports a constant value.
    """
    lower_indices = [(i, j) for i in range(len(METRICS)) for j in range(i + 1)]
    models = samples.groupBy("server_id").agg(
        count("*").alias("samples"),
        *(avg(metric).alias(f"mean_{i}") for i, metric in enumerate(METRICS)),
        *(
            covar_pop(METRICS[i], METRICS[j]).alias(f"l_{i}_{j}")
            for i, j in lower_indices
        ),
    )
    models = models.filter(col("samples") >= min_samples)
    for i, j in lower_indices:
        residual = col(f"l_{i}_{j}") - sum(
            col(f"l_{i}_{k}") * col(f"l_{j}_{k}") for k in range(j)
        )
        factor = (
            sqrt(greatest(residual, lit(0.0)) + ridge)
            if i == j
            else residual / col(f"l_{j}_{j}")
        )
        models = models.withColumn(f"l_{i}_{j}", factor)
    return models


def score_samples(samples: DataFrame, models: DataFrame) -> DataFrame:
    """Add `score`, the squared Mahalanobis distance under the server's model, using forward substitution."""
    joined = salted_join(samples, materialize(models), "server_id", size="samples")
    for i, metric in enumerate(METRICS):
        explained = sum(col(f"l_{i}_{k}") * col(f"z_{k}") for k in range(i))
        joined = joined.withColumn(
            f"z_{i}", (col(metric) - col(f"mean_{i}") - explained) / col(f"l_{i}_{i}")
        )
    score = sum(col(f"z_{i}") * col(f"z_{i}") for i in range(len(METRICS)))
    return with_columns_no_pushdown(joined, score=score).select(
        *samples.columns, "score"
    )


def find_multivariate_anomalies(samples: DataFrame, min_score: float = 25) -> DataFrame:
    """Return samples with no missing metrics that score above `min_score` under their server's model."""
    complete_samples = samples.dropna(subset=list(METRICS))
    scored = score_samples(complete_samples, fit_covariance_models(complete_samples))
    return scored.filter(exceeds_limit(col("score"), min_score))


def multivariate_anomaly_scores(spark: SparkSession, archive: str) -> DataFrame:
    """Return samples whose metrics are jointly anomalous for their server, even if individually normal."""
    return find_multivariate_anomalies(read_samples(spark, archive))
