"""Trend detection: sustained memory growth and CPU level shifts."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    greatest,
    lit,
    regr_intercept,
    regr_slope,
    timestamp_seconds,
    unix_micros,
)

from rackpulse.functions.clock import (
    MICROS_PER_SECOND,
    MINUTE,
    bucket_start,
    floor_to_multiple,
)
from rackpulse.functions.readings import exceeds_limit
from rackpulse.model import CPU, DEFAULT_LIMITS, MEM, Limits
from rackpulse.operators.tasks import portable
from rackpulse.sources.archive import read_valid_percentages, read_timestamped_readings


def find_memory_leaks(
    mem: DataFrame,
    limits: Limits = DEFAULT_LIMITS,
    bucket_sec: int = 5 * MINUTE,
    min_timestamps: int = 10,
    min_slope: float = 1,
) -> DataFrame:
    """Return the buckets whose least-squares slope exceeds `min_slope` percentage points per minute."""
    bucket_end = floor_to_multiple(col("sec"), bucket_sec) + bucket_sec
    # Measure time from the bucket end, so values stay small and the intercept is the fitted end value.
    offset_minutes = (unix_micros("ts") - bucket_end * MICROS_PER_SECOND) / (
        MINUTE * MICROS_PER_SECOND
    )
    regressions = (
        mem.withColumn("minutes", offset_minutes)
        .groupBy(
            "server_id", bucket_start(col("sec"), bucket_sec).alias("bucket_start")
        )
        .agg(
            count_distinct("ts").alias("instants"),
            count("*").alias("readings"),
            regr_slope("mem_pct", "minutes").alias("slope_per_min"),
            regr_intercept("mem_pct", "minutes").alias("fitted_end"),
        )
    )
    rising = regressions.where(
        (col("instants") >= min_timestamps)
        & exceeds_limit(col("slope_per_min"), min_slope)
    )
    minutes_to_limit = (limits.mem_pct - col("fitted_end")) / col("slope_per_min")
    return rising.withColumn(
        "minutes_to_limit", greatest(minutes_to_limit, lit(0.0))
    ).drop("instants")


def memory_leak_trends(spark: SparkSession, archive: str) -> DataFrame:
    """Find five-minute buckets with rising memory usage and estimate the minutes until the limit is reached."""
    return find_memory_leaks(read_valid_percentages(spark, archive, MEM))


@portable
def steady_segments(
    values: np.ndarray, min_points: int, min_gain: float
) -> list[tuple[int, int]]:
    """Split a series by binary segmentation on squared error and return half-open index ranges."""
    segments, pending = [], [(0, len(values))]
    while pending:
        start, end = pending.pop()
        size = end - start
        left_sizes = np.arange(min_points, size - min_points + 1)
        cusum = np.cumsum(values[start:end] - values[start:end].mean())[left_sizes - 1]
        gains = np.round(cusum**2 * size / (left_sizes * (size - left_sizes)), 6)
        if len(gains) and gains.max() > min_gain:
            change_point = start + int(left_sizes[gains.argmax()])
            pending += [(start, change_point), (change_point, end)]
        else:
            segments.append((start, end))
    return segments


def find_level_shifts(
    cpu: DataFrame, min_points: int = 5, min_gain: float = 1000
) -> DataFrame:
    """Split each server's CPU series into steady segments. Each pandas group has at most 1440 per-minute means."""

    def segment_series(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("minute")
        minutes = series["minute"].to_numpy()
        means = series["mean_cpu"].to_numpy()
        return pd.DataFrame(
            (
                series["server_id"].iat[0],
                minutes[start],
                minutes[end - 1],
                end - start,
                means[start:end].mean(),
            )
            for start, end in steady_segments(means, min_points, min_gain)
        )

    segments = (
        cpu.groupBy("server_id", floor_to_multiple(col("sec"), MINUTE).alias("minute"))
        .agg(avg("cpu_pct").alias("mean_cpu"))
        .groupBy("server_id")
        .applyInPandas(
            segment_series,
            "server_id string, first_minute long, last_minute long, points long, mean_cpu double",
        )
    )
    return segments.withColumns(
        {name: timestamp_seconds(name) for name in ("first_minute", "last_minute")}
    )


def cpu_level_shifts(spark: SparkSession, archive: str) -> DataFrame:
    """Segment each server's CPU history to detect level shifts, such as those after a release."""
    return find_level_shifts(read_timestamped_readings(spark, archive, CPU))
