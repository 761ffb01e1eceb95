"""Seasonal baselines that distinguish daily patterns, such as nightly backups, from real load changes."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    lit,
    pmod,
    size,
    sort_array,
    timestamp_seconds,
    unix_seconds,
    when,
)

from rackpulse.functions.clock import (
    DAY,
    HOUR,
    floor_to_multiple,
    infer_sample_timestamp,
)
from rackpulse.model import FEEDS, METRICS
from rackpulse.operators.cleaning import unpivot_metrics
from rackpulse.operators.messages import extract_samples, filter_by_feeds
from rackpulse.operators.ranks import percentile_position, upper_middle, value_at
from rackpulse.sources.archive import read_table


def compare_with_seasonal_baseline(
    messages: DataFrame, lookback_days: int = 7, min_days: int = 2
) -> DataFrame:
    """Return hourly means per server and metric, the same-hour median over the prior `lookback_days`, and their ratio."""
    hour = floor_to_multiple(
        unix_seconds(infer_sample_timestamp(col("logged_at"), col("sec"))), HOUR
    ).alias("hour")
    samples = extract_samples(filter_by_feeds(messages, FEEDS), METRICS)
    hourly_means = samples.groupBy("server_id", hour).agg(
        *(avg(metric).alias(metric) for metric in METRICS)
    )

    same_hour_spec = Window.partitionBy(
        "server_id", "metric", pmod("hour", lit(DAY))
    ).orderBy("hour")
    prior_means = sort_array(
        collect_list("reading").over(
            same_hour_spec.rangeBetween(-lookback_days * DAY, -DAY)
        )
    )
    history = col("history")
    median = (
        value_at(history, percentile_position(50)) + value_at(history, upper_middle)
    ) / 2
    baseline = when(size(history) >= max(min_days, 1), median)
    return (
        unpivot_metrics(hourly_means, METRICS)
        .withColumn("history", prior_means)
        .select(
            "server_id",
            "metric",
            timestamp_seconds("hour").alias("hour_start"),
            col("reading").alias("avg_reading"),
            size(history).cast("long").alias("history_days"),
            baseline.alias("baseline"),
            when(baseline > 0, col("reading") / baseline).alias("ratio"),
        )
    )


def same_hour_baselines(spark: SparkSession, archive: str) -> DataFrame:
    """Compare each server's hourly load with its baseline for the same hour over the previous week."""
    return compare_with_seasonal_baseline(
        read_table(spark, archive, "multiday_messages")
    )
