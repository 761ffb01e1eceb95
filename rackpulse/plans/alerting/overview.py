"""Cross-report views: a combined health timeline, alert rollups and unreported breaches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count_if, get, grouping_id, lit, when

from rackpulse.functions.clock import hour_no
from rackpulse.functions.names import null_if_empty
from rackpulse.functions.rules import first_match
from rackpulse.model import DEFAULT_LIMITS, DEFAULT_WINDOW, Limits, SlidingWindow
from rackpulse.operators.pairing import pair_averages
from rackpulse.operators.series import rows_through_current
from rackpulse.operators.windows import (
    WINDOW_START,
    server_window_spec,
    partial_mean_aggregates,
    sliding_aggregate,
)
from rackpulse.plans.reports.net_disk import (
    has_both_feeds,
    read_net_and_disk,
    get_report_windows,
    compute_window_peaks,
)
from rackpulse.sources.archive import read_feeds


def build_health_timeline(
    readings: DataFrame,
    limits: Limits = DEFAULT_LIMITS,
    window: SlidingWindow = DEFAULT_WINDOW,
) -> DataFrame:
    """Aggregate the four metrics of the unioned feeds per server and window, listing breaches in `breached`."""
    peaks = {"max_net_in": col("net_in"), "max_disk_io": col("disk_io")}
    windows = sliding_aggregate(
        readings,
        window,
        sums=partial_mean_aggregates("cpu_pct", "mem_pct"),
        maxima=peaks,
    )
    breached_metrics = concat_ws(
        ",",
        when(col("avg_cpu") > limits.cpu_pct, "cpu"),
        when(col("avg_mem") > limits.mem_pct, "mem"),
        when(col("max_net_in") > limits.net_in, "net"),
        when(col("max_disk_io") > limits.disk_io, "disk"),
    )
    return windows.select(
        "server_id", WINDOW_START, *pair_averages(), *peaks
    ).withColumn("breached", null_if_empty(breached_metrics))


def server_health_timeline(spark: SparkSession, archive: str) -> DataFrame:
    """Combine CPU/memory and network/disk alerts into one timeline, including windows with missing metrics."""
    return build_health_timeline(
        read_feeds(spark, archive, metrics=("cpu_pct", "mem_pct", "net_in", "disk_io"))
    )


def roll_up_alerts(
    readings: DataFrame,
    limits: Limits = DEFAULT_LIMITS,
    window: SlidingWindow = DEFAULT_WINDOW,
) -> DataFrame:
    """Count network and disk alerts at four grains, deriving the totals from the hourly counts."""
    is_net_high = col("max_net_in") > limits.net_in
    is_disk_high = col("max_disk_io") > limits.disk_io
    counts = {
        "window_count": F.count("*"),
        "both_alerts": count_if(is_net_high & is_disk_high),
        "net_alerts": count_if(is_net_high & ~is_disk_high),
        "disk_alerts": count_if(~is_net_high & is_disk_high),
    }
    hourly = (
        get_report_windows(readings, window)
        .groupBy("server_id", hour_no(col(WINDOW_START)))
        .agg(*(count.alias(name) for name, count in counts.items()))
    )
    grain = get(
        lit(["server_hour", "server", "hour", "total"]), grouping_id().cast("int")
    )
    sums = (F.sum(name).alias(name) for name in counts)
    totals = hourly.cube("server_id", "hour_no").agg(grain.alias("grain"), *sums)
    return totals.select("grain", "server_id", "hour_no", *counts)


def net_disk_alert_rollup(spark: SparkSession, archive: str) -> DataFrame:
    """Count network and disk alerts by server and hour, with subtotals for each and a grand total."""
    return roll_up_alerts(read_net_and_disk(spark, archive))


def find_masked_breaches(
    readings: DataFrame,
    limits: Limits = DEFAULT_LIMITS,
    window: SlidingWindow = DEFAULT_WINDOW,
) -> DataFrame:
    """Return windows that exceed a limit but have no alert in the network and disk report, with the `reason`."""
    running_paired_count = count_if(has_both_feeds()).over(
        rows_through_current(server_window_spec())
    )
    reason = first_match(
        [
            (~has_both_feeds(), "one_sided"),
            (running_paired_count <= window.warm_up, "warm_up"),
            (col("max_net_in").isNull() | col("max_disk_io").isNull(), "null_partner"),
        ]
    )
    is_breached = (col("max_net_in") > limits.net_in) | (
        col("max_disk_io") > limits.disk_io
    )
    windows = compute_window_peaks(readings, window)
    classified = windows.select(
        "server_id", WINDOW_START, "max_net_in", "max_disk_io", reason.alias("reason")
    )
    return classified.filter(is_breached & col("reason").isNotNull())


def masked_net_disk_breaches(spark: SparkSession, archive: str) -> DataFrame:
    """Return windows with a network or disk breach that the report does not alert on, with the reason."""
    return find_masked_breaches(read_net_and_disk(spark, archive))
