"""Adaptive alert limits learned online for each server and metric."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    collect_list,
    greatest,
    inline,
    least,
    lit,
    sort_array,
    sqrt,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from rackpulse.model import FEEDS, METRICS, DEFAULT_WINDOW, SlidingWindow
from rackpulse.operators.cleaning import unpivot_metrics
from rackpulse.operators.messages import with_sample_columns
from rackpulse.operators.windows import (
    WINDOW_START,
    mean,
    partial_mean_aggregates,
    aggregate_panes,
)
from rackpulse.session import cached
from rackpulse.sources.tables import AppendTable, KeyedTable
from rackpulse.sources.topics import Topics
from rackpulse.streaming.job import StreamJob
from rackpulse.streaming.replay import replay_log
from rackpulse.streaming.timeliness import FinalWindowAggregator

_SERIES_KEY = ["server_id", "metric"]
_ANOMALY_SCHEMA = "bucket_start timestamp, reading double, baseline double, lower_limit double, upper_limit double"


@dataclass(frozen=True)
class AdaptiveLimitConfig:
    """Settings for anomaly detection using an exponentially weighted mean and variance of bucket means.

    After warm-up, residuals are clipped to `learned_deviations` standard deviations before updating the model.
    A short incident therefore barely moves the limits, while a sustained shift becomes the baseline within minutes.
    """

    bucket_sec: int = DEFAULT_WINDOW.slide
    rate: float = 0.02
    warm_up_buckets: int = 8
    alert_deviations: float = 5
    learned_deviations: float = 2
    min_relative_spread: float = 0.05

    def step(self, model: Column, bucket: Column) -> Column:
        """Update the model with one bucket, appending the bucket to `departures` if it is anomalous."""
        bucket_count = model["seen"]
        baseline = model["mean"]
        value = bucket["reading"]
        stddev = greatest(
            sqrt(model["variance"]),
            F.abs(baseline) * self.min_relative_spread,
            lit(1.0),
        )
        alert_margin = stddev * self.alert_deviations
        clip_bound = stddev * self.learned_deviations
        is_warmed_up = bucket_count >= self.warm_up_buckets
        residual = when(
            is_warmed_up, greatest(-clip_bound, least(value - baseline, clip_bound))
        ).otherwise(value - baseline)
        weight = greatest(1 / (bucket_count + 1), lit(self.rate))
        anomaly = struct(
            bucket["bucket_start"],
            value,
            baseline,
            baseline - alert_margin,
            baseline + alert_margin,
        )
        updated_anomalies = array_append(
            model["departures"], anomaly.cast(f"struct<{_ANOMALY_SCHEMA}>")
        )
        is_anomaly = is_warmed_up & (F.abs(value - baseline) > alert_margin)
        return struct(
            (bucket_count + 1).alias("seen"),
            (baseline + weight * residual).alias("mean"),
            ((1 - weight) * (model["variance"] + weight * residual * residual)).alias(
                "variance"
            ),
            when(is_anomaly, updated_anomalies)
            .otherwise(model["departures"])
            .alias("departures"),
        )


DEFAULT_ADAPTIVE_CONFIG = AdaptiveLimitConfig()


def anomaly_table(job: StreamJob) -> AppendTable:
    return job.append_table(
        "departures", f"server_id string, metric string, {_ANOMALY_SCHEMA}"
    )


def model_table(job: StreamJob) -> KeyedTable:
    schema = (
        "server_id string, metric string, seen bigint, mean double, variance double"
    )
    return job.keyed_table("normal_behaviour", schema, _SERIES_KEY)


def learn(
    models: DataFrame,
    buckets: DataFrame,
    learning: AdaptiveLimitConfig = DEFAULT_ADAPTIVE_CONFIG,
) -> DataFrame:
    """Update each series' model with its new buckets. The batch's time span bounds the size of the collected list."""
    sorted_buckets = sort_array(collect_list(struct("bucket_start", "reading")))
    series = buckets.groupBy(*_SERIES_KEY).agg(sorted_buckets.alias("new"))
    initial_state = struct(
        *(coalesce(name, lit(0)).alias(name) for name in ("seen", "mean", "variance")),
        array().cast(f"array<struct<{_ANOMALY_SCHEMA}>>").alias("departures"),
    )
    joined = models.join(series, _SERIES_KEY, "right")
    return joined.select(
        *_SERIES_KEY, inline(array(aggregate("new", initial_state, learning.step)))
    )


def _bucket_aggregator(
    job: StreamJob, learning: AdaptiveLimitConfig
) -> FinalWindowAggregator:
    bucket_window = SlidingWindow(learning.bucket_sec, learning.bucket_sec)
    partial_aggs = partial_mean_aggregates(*METRICS)

    def emit(per_second: DataFrame, is_closing: Column, batch_id: int) -> None:
        sums = aggregate_panes(
            per_second, bucket_window, {name: col(name) for name in partial_aggs}, {}
        ).withColumnRenamed("sec", WINDOW_START)
        means = sums.filter(is_closing).select(
            "server_id",
            timestamp_seconds(WINDOW_START).alias("bucket_start"),
            *(mean(name).alias(name) for name in METRICS),
        )
        state_table = model_table(job)
        with cached(
            learn(
                state_table.read(before=batch_id),
                unpivot_metrics(means, METRICS),
                learning,
            )
        ) as updated_models:
            anomaly_table(job).append(
                batch_id, updated_models.select(*_SERIES_KEY, inline("departures"))
            )
            state_table.upsert(batch_id, updated_models.drop("departures"))

    return FinalWindowAggregator(job, bucket_window, partial_aggs, {}, emit)


def start_adaptive_limits(
    topics: Topics,
    job: StreamJob,
    learning: AdaptiveLimitConfig = DEFAULT_ADAPTIVE_CONFIG,
) -> StreamingQuery:
    """Start a query that appends anomalous buckets and upserts the updated models.

    Buckets use the broker timestamp, so late messages are included and server clock skew has no effect.
    A bucket updates the model only after it closes, so buckets are processed in order and exactly once.
    """
    samples = with_sample_columns(topics.subscribe(job.spark, FEEDS), METRICS)
    broker_time_samples = samples.withColumns(
        {"sec": unix_seconds("logged_at"), "on_time": lit(True)}
    )
    return _bucket_aggregator(job, learning).start(
        broker_time_samples, [anomaly_table(job).folder, model_table(job).folder]
    )


def finish_adaptive_limits(
    job: StreamJob, learning: AdaptiveLimitConfig = DEFAULT_ADAPTIVE_CONFIG
) -> None:
    """Flush the open buckets at the end of the log, detecting anomalies and updating the models."""
    _bucket_aggregator(job, learning).finish()


def stream_adaptive_limits(spark: SparkSession, archive: str) -> DataFrame:
    """Replay the log and return the 10-second buckets in which a metric was outside the limits learned up to then."""
    job = replay_log(
        spark,
        archive,
        start_adaptive_limits,
        bytes_per_batch=None,
        finish=finish_adaptive_limits,
    )
    return anomaly_table(job).read()
