"""Impact of network floods across the fleet and on each affected server's CPU."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, min_by, struct, when

from rackpulse.functions.clock import bucket_index
from rackpulse.model import (
    CPU,
    DEFAULT_LIMITS,
    NET,
    DEFAULT_WINDOW,
    Limits,
    SlidingWindow,
)
from rackpulse.operators.series import onsets, peak_per_second
from rackpulse.operators.windows import (
    WINDOW_START,
    sliding_aggregate,
    sequence_or_null,
)
from rackpulse.sources.archive import read_readings


def find_flood_onsets(
    net_df: DataFrame,
    limits: Limits = DEFAULT_LIMITS,
    quiet_sec: int = DEFAULT_WINDOW.size,
) -> DataFrame:
    """Return the seconds at which a server's inbound traffic exceeds the limit after `quiet_sec` without a breach."""
    return onsets(net_df.filter(col("net_in") > limits.net_in), quiet_sec)


def find_fleet_floods(
    net_df: DataFrame,
    limits: Limits = DEFAULT_LIMITS,
    window: SlidingWindow = DEFAULT_WINDOW,
    min_servers: int = 3,
    min_percent: int = 20,
) -> DataFrame:
    """Return windows in which at least `min_servers` and at least `min_percent` of reporting servers are flooded."""
    peak = col("peak")
    is_flooded = peak > limits.net_in
    fleet_stats = (
        sliding_aggregate(net_df, window, maxima={"peak": col("net_in")})
        .groupBy(WINDOW_START)
        .agg(
            count("*").alias("reporting_servers"),
            count_if(is_flooded).alias("flooded_servers"),
            F.sum(when(is_flooded, peak)).alias("flood_volume"),
            min_by("server_id", when(is_flooded, struct(-peak, "server_id"))).alias(
                "worst_server"
            ),
        )
    )
    num_flooded = col("flooded_servers")
    return fleet_stats.filter(
        (num_flooded >= min_servers)
        & (100 * num_flooded >= min_percent * col("reporting_servers"))
    )


def fleet_flood_windows(spark: SparkSession, archive: str) -> DataFrame:
    """Return windows in which a network flood affects a large share of the fleet at once."""
    return find_fleet_floods(read_readings(spark, archive, NET))


def find_cascades(
    net_df: DataFrame,
    cpu_df: DataFrame,
    limits: Limits = DEFAULT_LIMITS,
    horizon_sec: int = 60,
) -> DataFrame:
    """Return the peak CPU and the delay to the first CPU breach within `horizon_sec` of each flood onset.

    The range join uses `horizon_sec`-wide time buckets, so each onset matches at most two buckets of per-second rows.
    """
    onset = col("onset_sec")
    buckets = sequence_or_null(
        bucket_index(onset + 1, horizon_sec),
        bucket_index(onset + horizon_sec, horizon_sec),
        1,
    )
    floods = (
        find_flood_onsets(net_df, limits)
        .withColumnRenamed("sec", "onset_sec")
        .withColumn("slot", explode(buckets))
    )
    cpu_peaks = peak_per_second(cpu_df, "cpu_pct").withColumn(
        "slot", bucket_index(col("sec"), horizon_sec)
    )
    delay = col("sec") - onset
    load = when(delay.between(1, horizon_sec), F.round("cpu_pct", 2))
    return (
        floods.join(cpu_peaks, ["server_id", "slot"], "left")
        .groupBy("server_id", onset)
        .agg(
            F.max(load).alias("peak_cpu"),
            F.min(when(load > limits.cpu_pct, delay)).alias("cpu_delay_sec"),
        )
    )


def flood_to_cpu_cascades(spark: SparkSession, archive: str) -> DataFrame:
    """Report whether and how soon a server's CPU exceeded its limit after each network flood onset."""
    return find_cascades(
        read_readings(spark, archive, NET), read_readings(spark, archive, CPU)
    )
