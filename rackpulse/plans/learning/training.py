"""Helpers for fitting an MLlib model on a training set and scoring the held-out set."""

from collections.abc import Sequence

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit

from rackpulse.functions.readings import finite
from rackpulse.sources.workspace import materialize_with_metrics

RANDOM_SEED = 7

# Fraction of the observed time range, from its start, used to train forecasting models.
_TRAIN_FRACTION = 0.75


def feature_vector(feature_cols: Sequence[str]) -> Column:
    """Assemble a feature vector. Features are deviations from a baseline, so null and non-finite values become 0."""
    return array_to_vector(
        array(*(coalesce(finite(col(name)), lit(0.0)) for name in feature_cols))
    )


def build_random_forest() -> RandomForestRegressor:
    """Build a random forest regressor. With 0/1 labels, its predictions are probabilities."""
    return RandomForestRegressor(
        numTrees=24, maxDepth=7, minInstancesPerNode=5, seed=RANDOM_SEED
    )


def hold_out_last_minutes(df: DataFrame) -> DataFrame:
    """Materialize the rows and flag as `held_out` those whose `minute` is in the last quarter of the time range."""
    df, bounds = materialize_with_metrics(
        df, first=F.min("minute"), last=F.max("minute")
    )
    first_minute = lit(bounds["first"])
    last_minute = lit(bounds["last"])
    return df.withColumn(
        "held_out",
        col("minute") > first_minute + _TRAIN_FRACTION * (last_minute - first_minute),
    )


def predict_held_out(
    examples: DataFrame,
    feature_cols: Sequence[str],
    target: Column,
    estimator: Estimator,
    untrained: float,
) -> DataFrame:
    """Fit a model and return the `held_out` rows with its `prediction`, or `untrained` if there is no training data."""
    features_df = examples.withColumn("features", feature_vector(feature_cols))
    train_df = features_df.filter(~col("held_out")).select(
        "features", target.cast("double").alias("label")
    )
    held_out_df = features_df.filter("held_out")
    if train_df.isEmpty():
        return held_out_df.withColumn("prediction", lit(float(untrained)))
    return estimator.fit(train_df).transform(held_out_df)
