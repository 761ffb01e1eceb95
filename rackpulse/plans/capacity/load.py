"""CPU and network link utilisation."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    floor,
    greatest,
    least,
    lit,
    sort_array,
    unix_micros,
    when,
)

from rackpulse.functions.clock import (
    MICROS_PER_SECOND,
    MINUTE,
    bucket_index,
    bucket_start,
)
from rackpulse.model import CPU, DEFAULT_LIMITS, NET, DEFAULT_WINDOW, Limits
from rackpulse.operators.neighbours import with_neighbour
from rackpulse.operators.ranks import percentile_position, value_at
from rackpulse.sources.archive import (
    read_feed,
    read_valid_percentages,
    read_timestamped_readings,
)


def compute_p95_bandwidth(net: DataFrame, bucket_sec: int = 5 * MINUTE) -> DataFrame:
    """Compute the p95 of bucket means per server and direction. A day has few enough buckets for `collect_list`."""
    bucket_means = (
        net.dropna(subset=["net_in", "net_out"])
        .groupBy("server_id", bucket_index(col("sec"), bucket_sec))
        .agg(avg("net_in").alias("in"), avg("net_out").alias("out"))
    )
    percentiles = bucket_means.groupBy("server_id").agg(
        count("*").alias("buckets"),
        *(
            value_at(
                sort_array(collect_list(direction)), percentile_position(95)
            ).alias(f"p95_{direction}")
            for direction in ("in", "out")
        ),
    )
    return percentiles.withColumn("p95_link", greatest("p95_in", "p95_out"))


def bandwidth_p95(spark: SparkSession, archive: str) -> DataFrame:
    """Compute each server's required link capacity as the 95th percentile of its five-minute traffic averages."""
    return compute_p95_bandwidth(read_feed(spark, archive, NET))


def compute_time_weighted_load(
    cpu: DataFrame,
    limits: Limits = DEFAULT_LIMITS,
    idle_threshold: float = 10,
    max_hold_sec: int = DEFAULT_WINDOW.size,
) -> DataFrame:
    """Compute CPU load per server, weighting each point by the time until the next, capped at `max_hold_sec`."""
    points = cpu.groupBy("server_id", "ts").agg(F.max("cpu_pct").alias("cpu_pct"))
    intervals = with_neighbour(points, ["server_id"], "ts", "cpu_pct").filter(
        col("neighbour_time").isNotNull()
    )
    duration_us = least(
        unix_micros("neighbour_time") - unix_micros("ts"),
        lit(max_hold_sec * MICROS_PER_SECOND),
    )
    load = F.round("cpu_pct", 2)
    return intervals.groupBy("server_id").agg(
        (F.sum(duration_us) / MICROS_PER_SECOND).alias("covered_sec"),
        (F.sum(duration_us * col("cpu_pct")) / F.sum(duration_us)).alias("mean_cpu"),
        (
            F.sum(when(load < idle_threshold, duration_us).otherwise(0))
            / MICROS_PER_SECOND
        ).alias("idle_sec"),
        (
            F.sum(when(load > limits.cpu_pct, duration_us).otherwise(0))
            / MICROS_PER_SECOND
        ).alias("hot_sec"),
    )


def time_weighted_cpu_load(spark: SparkSession, archive: str) -> DataFrame:
    """Compute time-weighted CPU load to identify idle and overloaded servers without bias from irregular sampling."""
    return compute_time_weighted_load(read_timestamped_readings(spark, archive, CPU))


def build_cpu_heatmap(cpu: DataFrame, band_width: int = 5) -> DataFrame:
    """Count readings and distinct servers per minute and utilisation band. The top band includes 100."""
    band = floor(least("cpu_pct", lit(99)) / band_width).cast("int") * band_width
    cells = cpu.groupBy(
        bucket_start(col("sec"), MINUTE).alias("minute_start"), band.alias("band_low")
    ).agg(count("*").alias("readings"), count_distinct("server_id").alias("servers"))
    return cells.withColumn(
        "share",
        col("readings") / F.sum("readings").over(Window.partitionBy("minute_start")),
    )


def fleet_cpu_heatmap(spark: SparkSession, archive: str) -> DataFrame:
    """Compute the per-minute distribution of the fleet's readings and servers across CPU utilisation bands."""
    return build_cpu_heatmap(read_valid_percentages(spark, archive, CPU))
