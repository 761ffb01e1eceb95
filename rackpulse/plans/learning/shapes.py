"""Discovery of recurring anomaly shapes, as candidates for new alert rules.

The method is unsupervised and needs no pairwise comparison of time series. Each excursion from a server's
baseline is encoded as a text pattern, such as "mem_pct ramp, then reset", and identical patterns are counted.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_max,
    avg,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    greatest,
    lead,
    lit,
    percentile,
    percentile_approx,
    regr_r2,
    regr_slope,
    size,
    struct,
    transform,
    when,
)

from rackpulse.functions.clock import floor_to_multiple
from rackpulse.functions.rules import any_of, first_match
from rackpulse.model import DEFAULT_LIMITS, METRICS, Limits
from rackpulse.operators.series import with_run_start
from rackpulse.sources.archive import read_samples

_STEP_SEC = 30
# A time step is anomalous if a metric is more than this many robust standard deviations above its server's median.
_ANOMALY_THRESHOLD = 4
# The distance from the lower quartile to the median of a normal distribution, in standard deviations.
_QUARTILE_Z_SCORE = 0.6745


def _compute_deviation_scores(samples: DataFrame) -> DataFrame:
    """Compute each metric's mean and robust z-score (`<metric>_height`) per server and time step."""
    means = samples.groupBy(
        "server_id", floor_to_multiple(col("sec"), _STEP_SEC).alias("sec")
    ).agg(*(avg(metric).alias(metric) for metric in METRICS))
    server_window = Window.partitionBy("server_id")
    quartiles = {
        f"{name}_usual": percentile(name, [0.25, 0.5]).over(server_window)
        for name in METRICS
    }

    def robust_z_score(metric: str) -> Column:
        # Incidents inflate readings, so estimate the scale from the unaffected lower half of the distribution.
        lower_quartile = col(f"{metric}_usual")[0]
        median = col(f"{metric}_usual")[1]
        scale = greatest(
            (median - lower_quartile) / _QUARTILE_Z_SCORE,
            F.abs(median) * 0.05,
            lit(1.0),
        )
        return ((col(metric) - median) / scale).alias(f"{metric}_height")

    return means.withColumns(quartiles).select(
        *means.columns, *(robust_z_score(metric) for metric in METRICS)
    )


def _metric_shape(metric: str) -> Column:
    """Return the metric's shape and peak within an excursion, or null if it is anomalous in under half the steps."""
    z_score = col(f"{metric}_height")
    second = col("sec")
    max_z_score = F.max(z_score)
    trend_slope = when(regr_r2(z_score, second) > 0.7, regr_slope(z_score, second))
    has_enough_points = count(z_score) >= 5
    has_sharp_drop = F.max(z_score - col(f"{metric}_later")) > 0.75 * max_z_score
    shape_label = first_match(
        [
            (count_if(z_score > _ANOMALY_THRESHOLD) == 1, "spike"),
            (
                has_enough_points & (trend_slope > 0) & has_sharp_drop,
                "ramp, then reset",
            ),
            (has_enough_points & (trend_slope > 0), "ramp"),
            (has_enough_points & (trend_slope < 0), "jump, then decay"),
        ]
    ).otherwise("plateau")
    is_sustained = 2 * count_if(z_score > _ANOMALY_THRESHOLD) >= count("*")
    peak = F.max(metric).alias("peak")
    return when(
        is_sustained,
        struct(
            max_z_score.alias("height"),
            lit(metric).alias("metric"),
            shape_label.alias("word"),
            peak,
        ),
    )


def describe_excursions(
    samples: DataFrame, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Return one row per run of anomalous steps: its `shape`, most anomalous metric and whether it exceeded a limit."""
    server_window = Window.partitionBy("server_id").orderBy("sec")
    # A drop usually happens mid-step, so look two steps ahead to measure it in full.
    lead_scores = {
        f"{name}_later": lead(f"{name}_height", 2).over(server_window)
        for name in METRICS
    }
    scored_steps = _compute_deviation_scores(samples).withColumns(lead_scores)
    anomalous_steps = scored_steps.filter(
        any_of(col(f"{metric}_height") > _ANOMALY_THRESHOLD for metric in METRICS)
    )
    exceeds_limit = any_of(
        col(metric) > limit for metric, limit in vars(limits).items()
    )
    excursions = (
        with_run_start(anomalous_steps, ["server_id"], "sec", max_step=2 * _STEP_SEC)
        .groupBy("server_id", col("run_start").alias("start_sec"))
        .agg(
            (F.max("sec") - F.min("sec") + _STEP_SEC).alias("duration_sec"),
            (count_if(exceeds_limit) > 0).alias("alerted"),
            array_compact(array(*(_metric_shape(metric) for metric in METRICS))).alias(
                "courses"
            ),
        )
    )
    shape_labels = transform(
        "courses", lambda shape: concat_ws(" ", shape["metric"], shape["word"])
    )
    leading_shape = array_max("courses")
    return excursions.filter(size("courses") > 0).select(
        "server_id",
        "start_sec",
        "duration_sec",
        "alerted",
        array_join(shape_labels, " + ").alias("shape"),
        leading_shape["metric"].alias("leading_metric"),
        leading_shape["peak"].alias("peak"),
    )


def find_recurring_shapes(
    samples: DataFrame, limits: Limits = DEFAULT_LIMITS, min_occurrences: int = 2
) -> DataFrame:
    """Return the frequency, an example and a suggested limit (25th percentile peak) per shape and leading metric."""
    first_occurrence = F.min(struct("start_sec", "server_id"))
    shape_stats = (
        describe_excursions(samples, limits)
        .groupBy("shape", "leading_metric")
        .agg(
            count("*").alias("occurrences"),
            count_distinct("server_id").alias("servers"),
            avg("duration_sec").alias("mean_duration_sec"),
            percentile_approx("peak", 0.25).alias("suggested_limit"),
            avg((~col("alerted")).cast("int")).alias("share_under_limits"),
            first_occurrence["server_id"].alias("example_server_id"),
            first_occurrence["start_sec"].alias("example_start_sec"),
        )
    )
    return shape_stats.filter(col("occurrences") >= min_occurrences)


def recurring_incident_shapes(spark: SparkSession, archive: str) -> DataFrame:
    """Report recurring multi-metric anomaly shapes across the fleet, and how often the current limits miss them."""
    return find_recurring_shapes(read_samples(spark, archive))
