"""Alignment, resampling and smoothing of irregularly sampled time series."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    explode,
    timestamp_micros,
    unix_micros,
    when,
)

from rackpulse.functions.clock import (
    MICROS_PER_SECOND,
    MINUTE,
    bucket_start,
    floor_to_multiple,
)
from rackpulse.model import CPU, MEM, DEFAULT_WINDOW
from rackpulse.operators.neighbours import asof_join, with_neighbour
from rackpulse.operators.series import with_ewma
from rackpulse.operators.windows import sequence_or_null
from rackpulse.sources.archive import read_timestamped_readings


def asof_join_memory(
    cpu: DataFrame, mem: DataFrame, max_age_sec: int = DEFAULT_WINDOW.size
) -> DataFrame:
    """Join each CPU row to the server's latest memory reading within `max_age_sec`, taking the maximum on ties."""
    points = mem.groupBy("server_id", "ts").agg(F.max("mem_pct").alias("mem_pct"))
    aligned = asof_join(cpu, points, "mem_pct", max_age_sec)
    return aligned.select(
        "server_id", "ts", "cpu_pct", col("point_ts").alias("mem_ts"), "mem_pct"
    )


def cpu_mem_asof_alignment(spark: SparkSession, archive: str) -> DataFrame:
    """Align CPU and memory readings per server with an as-of join, so timestamps need not match exactly."""
    return asof_join_memory(
        read_timestamped_readings(spark, archive, CPU),
        read_timestamped_readings(spark, archive, MEM),
    )


def resample(
    readings: DataFrame,
    metric: str,
    step_sec: int = DEFAULT_WINDOW.slide,
    max_gap_sec: int = MINUTE,
) -> DataFrame:
    """Resample each server's series to a regular grid, linearly interpolating gaps of up to `max_gap_sec`."""
    points = readings.groupBy("server_id", "ts").agg(avg(metric).alias("value"))
    step_us = step_sec * MICROS_PER_SECOND
    start = unix_micros("ts")
    end = unix_micros("neighbour_time")
    tick = col("tick")
    ticks = sequence_or_null(
        floor_to_multiple(start + step_us - 1, step_us),
        coalesce(end - 1, start),
        step_us,
    )
    is_observed = tick == start
    can_interpolate = end - start <= max_gap_sec * MICROS_PER_SECOND
    interpolated = col("value") + (col("neighbour_value") - col("value")) * (
        tick - start
    ) / (end - start)
    return (
        with_neighbour(points, ["server_id"], "ts", "value")
        .withColumn("tick", explode(ticks))
        .select(
            "server_id",
            timestamp_micros(tick).alias("grid_ts"),
            when(is_observed, col("value"))
            .when(can_interpolate, interpolated)
            .alias(metric),
            when(is_observed, "observed")
            .when(can_interpolate, "interpolated")
            .otherwise("missing")
            .alias("origin"),
        )
    )


def mem_resample_interpolated(spark: SparkSession, archive: str) -> DataFrame:
    """Resample memory readings to a 10-second grid, interpolating short gaps and leaving long ones null."""
    return resample(read_timestamped_readings(spark, archive, MEM), "mem_pct")


def smooth_cpu(
    cpu: DataFrame, bucket_sec: int = DEFAULT_WINDOW.slide, alpha: float = 0.1
) -> DataFrame:
    """Compute each server's bucket means and their EWMA. Empty buckets neither decay nor reset the average."""
    buckets = cpu.groupBy(
        "server_id", bucket_start(col("sec"), bucket_sec).alias("bucket_start")
    )
    bucket_means = buckets.agg(avg("cpu_pct").alias("avg_cpu"))
    return with_ewma(bucket_means, "bucket_start", "avg_cpu", alpha, "smoothed_cpu")


def smoothed_cpu_baseline(spark: SparkSession, archive: str) -> DataFrame:
    """Compute an exponentially weighted moving average of each server's CPU as a baseline for charts and alerts."""
    return smooth_cpu(read_timestamped_readings(spark, archive, CPU))
