"""Outlier detection against a server's recent history or the rest of the fleet."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    explode,
    greatest,
    lit,
    stddev_samp,
)

from rackpulse.functions.clock import HOUR, MINUTE, bucket_index
from rackpulse.functions.readings import exceeds_limit
from rackpulse.model import DISK, NET
from rackpulse.operators.ranks import exact_median
from rackpulse.operators.series import peak_per_second
from rackpulse.operators.windows import sequence_or_null
from rackpulse.sources.archive import read_readings
from rackpulse.sources.workspace import materialize


def find_traffic_spikes(
    net_df: DataFrame,
    lookback_sec: int = 5 * MINUTE,
    min_history: int = 10,
    min_score: float = 4,
) -> DataFrame:
    """Return the seconds at which a server's inbound traffic has a rolling z-score above `min_score`.

    Dense series cost the most per point, so each is scored in time buckets that overlap by the lookback period.
    """
    event_sec = col("sec")
    bucket_sec = max(HOUR, lookback_sec)
    event_bucket = bucket_index(event_sec, bucket_sec)
    points = peak_per_second(net_df, "net_in").withColumn(
        "slice",
        explode(
            sequence_or_null(
                event_bucket, bucket_index(event_sec + lookback_sec, bucket_sec), 1
            )
        ),
    )
    lookback_frame = (
        Window.partitionBy("server_id", "slice")
        .orderBy(event_sec)
        .rangeBetween(-lookback_sec, -1)
    )
    rolling_stats = points.withColumns(
        {
            "history_points": count("*").over(lookback_frame),
            "baseline": avg("net_in").over(lookback_frame),
            "spread": greatest(stddev_samp("net_in").over(lookback_frame), lit(1.0)),
        }
    )
    scored = rolling_stats.withColumn(
        "score", (col("net_in") - col("baseline")) / col("spread")
    )
    is_eligible = (col("slice") == event_bucket) & (
        col("history_points") >= min_history
    )
    return scored.filter(is_eligible & exceeds_limit(col("score"), min_score)).drop(
        "slice"
    )


def rolling_net_anomalies(spark: SparkSession, archive: str) -> DataFrame:
    """Return inbound traffic spikes relative to each server's last five minutes, even below the static limit."""
    return find_traffic_spikes(read_readings(spark, archive, NET))


def find_fleet_outliers(
    disk_df: DataFrame, min_servers: int = 5, min_score: float = 5
) -> DataFrame:
    """Return per-minute server peaks more than `min_score` median absolute deviations (MAD) above the fleet median.

    The medians are broadcast because they have one row per minute, about 6,000 at most.
    """
    by_minute = disk_df.groupBy(
        bucket_index(col("sec"), MINUTE).alias("minute_no"), "server_id"
    )
    peaks = materialize(by_minute.agg(F.max("disk_io").alias("peak_disk_io")))
    medians = exact_median(peaks, ["minute_no"], "peak_disk_io").filter(
        col("size") >= min_servers
    )
    with_median = peaks.join(
        broadcast(medians.select("minute_no", col("median").alias("fleet_median"))),
        "minute_no",
    )
    deviation = col("peak_disk_io") - col("fleet_median")
    fleet_mad = exact_median(
        with_median.withColumn("distance", F.abs(deviation)), ["minute_no"], "distance"
    ).select("minute_no", greatest("median", lit(1.0)).alias("fleet_mad"))
    scored = with_median.join(broadcast(fleet_mad), "minute_no").withColumn(
        "score", deviation / col("fleet_mad")
    )
    return scored.filter(exceeds_limit(col("score"), min_score))


def fleet_disk_outliers(spark: SparkSession, archive: str) -> DataFrame:
    """Return servers whose disk I/O is far above the fleet median for the same minute."""
    return find_fleet_outliers(read_readings(spark, archive, DISK))
