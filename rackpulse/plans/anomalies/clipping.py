"""Per-server inbound traffic baselines computed by iterative sigma clipping.

Clipping removes values from the tails of the distribution. Each task therefore iterates on a bounded
summary: exact values for the tails, and the count, mean and variance of narrow histogram bins for the
rest. If a clipping bound falls inside a bin, another pass summarizes that server's remaining readings.
"""

import itertools

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    col,
    count_if,
    desc,
    least,
    lit,
    max_by,
    var_pop,
)

from rackpulse.functions.readings import finite
from rackpulse.model import NET
from rackpulse.operators.cleaning import clean_server_rows, union_tables
from rackpulse.operators.ranks import histogram_bin
from rackpulse.operators.series import rows_through_current
from rackpulse.operators.skew import salted_join
from rackpulse.sources.archive import read_table
from rackpulse.sources.workspace import (
    materialize,
    materialize_with_metrics,
    staging_folder,
)

READINGS_PER_TAIL = 500_000

# Widens the clipping bounds so floating-point error cannot discard readings from a constant series.
_TOLERANCE = 0.001

_PASS_RESULT_SCHEMA = (
    "server_id string, readings long, kept long, rounds int, baseline double, upper_limit double, "
    "low double, high double, settled boolean"
)


def _summarise(readings: DataFrame, readings_per_end: int) -> DataFrame:
    """Summarize each server's readings as disjoint bins with `count`, `mean`, `variance`, `low` and `high`."""
    binned = readings.withColumn("band", histogram_bin(col("value")))
    aggregations = {
        "count": F.count,
        "mean": avg,
        "variance": var_pop,
        "low": F.min,
        "high": F.max,
    }
    bins = binned.groupBy("server_id", "band").agg(
        *(agg_fn("value").alias(name) for name, agg_fn in aggregations.items())
    )
    window_specs = (
        Window.partitionBy("server_id").orderBy(direction("band"))
        for direction in (asc, desc)
    )
    tail_count = least(
        *(
            F.sum("count").over(rows_through_current(window_spec))
            for window_spec in window_specs
        )
    )
    bins = bins.withColumn("at_an_end", tail_count <= readings_per_end)

    value_counts = binned.groupBy("server_id", "band", "value").count()
    tail_values = value_counts.join(
        bins.where("at_an_end"), ["server_id", "band"], "left_semi"
    )
    single_value_bins = tail_values.withColumns(
        {"variance": lit(0.0), **dict.fromkeys(("mean", "low", "high"), col("value"))}
    )
    return union_tables(single_value_bins, bins.where("NOT at_an_end")).select(
        "server_id", *aggregations
    )


def _sigma_clip(bins: DataFrame, deviations: float) -> DataFrame:
    """Clip each server until it converges (`settled`) or needs another pass over its readings in [`low`, `high`]."""

    def clip_server(server_bins: pd.DataFrame) -> pd.DataFrame:
        remaining = server_bins[["count", "mean", "variance", "low", "high"]].to_numpy(
            float
        )
        for iteration in itertools.count():
            count, mean, variance, bin_min, bin_max = remaining.T
            baseline = np.average(mean, weights=count)
            margin = deviations * np.sqrt(
                np.average(variance + (mean - baseline) ** 2, weights=count)
            )
            lower = baseline - margin - _TOLERANCE
            upper = baseline + margin + _TOLERANCE
            has_outliers = (bin_min < lower) | (bin_max > upper)
            all_outliers = (bin_max < lower) | (bin_min > upper)
            if not has_outliers.any() or (has_outliers & ~all_outliers).any():
                totals = (
                    server_bins["count"].sum(),
                    int(count.sum()),
                    iteration + int(has_outliers.any()),
                )
                result = (
                    baseline,
                    baseline + margin,
                    max(lower, bin_min.min()),
                    min(upper, bin_max.max()),
                    not has_outliers.any(),
                )
                return pd.DataFrame(
                    [(server_bins["server_id"].iat[0], *totals, *result)]
                )
            remaining = remaining[~all_outliers]

    return bins.groupBy("server_id").applyInPandas(clip_server, _PASS_RESULT_SCHEMA)


def compute_clipped_baselines(
    net_df: DataFrame, deviations: float = 3, readings_per_end: int = READINGS_PER_TAIL
) -> DataFrame:
    """Compute each server's sigma-clipped mean and upper limit from the raw network rows."""
    if deviations < 1:
        raise ValueError(
            f"fewer than one deviation could discard every reading, got {deviations}"
        )
    remaining = readings = clean_server_rows(
        net_df, value=finite(col("net_in"))
    ).dropna(subset=["value"])
    pass_results = []
    with staging_folder(net_df.sparkSession) as staging_dir:
        while True:
            clipped, pass_dir = (
                _sigma_clip(_summarise(remaining, readings_per_end), deviations),
                f"{staging_dir}/{len(pass_results)}",
            )
            pass_result, metrics = materialize_with_metrics(
                clipped, pass_dir, open=count_if(~clipped.settled)
            )
            pass_results.append(pass_result)
            if not metrics["open"]:
                break
            bounds = pass_result.where("NOT settled").select("server_id", "low", "high")
            bounds_with_counts = bounds.join(
                pass_results[0].select("server_id", "readings"), "server_id"
            )
            remaining = salted_join(
                readings, bounds_with_counts, "server_id", "readings"
            ).where("value BETWEEN low AND high")

        converged_stats = (
            max_by(name, "settled").alias(name) for name in ("baseline", "upper_limit")
        )
        counts = F.max("readings").alias("readings"), F.min("kept").alias("kept")
        total_iterations = F.sum("rounds").cast("int").alias("rounds")
        return materialize(
            union_tables(*pass_results)
            .groupBy("server_id")
            .agg(*counts, total_iterations, *converged_stats)
        )


def clipped_net_baselines(spark: SparkSession, archive: str) -> DataFrame:
    """Return each server's inbound traffic baseline and upper limit after removing outliers."""
    return compute_clipped_baselines(read_table(spark, archive, NET.table))
