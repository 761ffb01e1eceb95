"""Tune alert thresholds from the distribution of historical window aggregates."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    count_if,
    desc,
    floor,
    greatest,
    least,
    lit,
    sort_array,
    when,
)

from rackpulse.model import DEFAULT_LIMITS, DEFAULT_WINDOW, Limits, SlidingWindow
from rackpulse.operators.cleaning import unpivot_metrics, union_tables
from rackpulse.operators.ranks import (
    percentile_position,
    value_at,
    compute_order_statistics,
)
from rackpulse.operators.series import rows_through_current
from rackpulse.operators.windows import WINDOW_START, sliding_aggregate
from rackpulse.plans.reports.cpu_mem import (
    compute_panes_and_bounds,
    read_cpu_mem,
    compute_window_averages,
)
from rackpulse.plans.reports.net_disk import MONITORED_METRICS, read_net_and_disk


def sweep_limits(
    readings: DataFrame,
    min_limit: int = 50,
    max_limit: int = 99,
    window: SlidingWindow = DEFAULT_WINDOW,
) -> DataFrame:
    """Count the CPU and memory report's alerts for every pair of integer thresholds in a range.

    Each window is bucketed once, by the highest CPU and memory thresholds it exceeds. Cumulative sums over
    that small grid then give the counts for all pairs; `min_limit - 1` is a sentinel that matches any value.
    """

    def get_max_exceeded_limit(avg_col: str) -> Column:
        return (
            ceil(least(greatest(avg_col, lit(min_limit)), lit(max_limit + 1))).cast(
                "int"
            )
            - 1
        )

    panes, min_start, _ = compute_panes_and_bounds(readings, window)
    window_averages = (
        compute_window_averages(panes, window)
        .filter(col(WINDOW_START) >= min_start)
        .dropna(subset=["avg_cpu", "avg_mem"])
    )
    bucketed_windows = window_averages.select(
        get_max_exceeded_limit("avg_cpu").alias("cpu_limit"),
        get_max_exceeded_limit("avg_mem").alias("mem_limit"),
        lit(1).alias("hit"),
    )
    grid_width = max_limit - min_limit + 2
    grid = readings.sparkSession.range(grid_width * grid_width, numPartitions=1).select(
        (floor(col("id") / grid_width) + min_limit - 1).cast("int").alias("cpu_limit"),
        (col("id") % grid_width + min_limit - 1).cast("int").alias("mem_limit"),
    )
    cpu_desc_window = Window.partitionBy("mem_limit").orderBy(desc("cpu_limit"))
    mem_desc_window = Window.partitionBy("cpu_limit").orderBy(desc("mem_limit"))
    both_alerts = col("both_alerts")
    return (
        union_tables(bucketed_windows, grid)
        .groupBy("cpu_limit", "mem_limit")
        .agg(count("hit").alias("both_alerts"))
        .withColumn(
            "both_alerts",
            F.sum(both_alerts).over(rows_through_current(cpu_desc_window)),
        )
        .withColumn(
            "both_alerts",
            F.sum(both_alerts).over(rows_through_current(mem_desc_window)),
        )
        .withColumn(
            "cpu_alerts",
            F.max(both_alerts).over(Window.partitionBy("cpu_limit")) - both_alerts,
        )
        .withColumn(
            "mem_alerts",
            F.max(both_alerts).over(Window.partitionBy("mem_limit")) - both_alerts,
        )
        .filter((col("cpu_limit") >= min_limit) & (col("mem_limit") >= min_limit))
    )


def cpu_mem_threshold_sweep(spark: SparkSession, archive: str) -> DataFrame:
    """Count the CPU and memory report's alerts by type for every pair of thresholds from 50 to 99."""
    return sweep_limits(read_cpu_mem(spark, archive))


def calibrate_limits(
    readings: DataFrame,
    limits: Limits = DEFAULT_LIMITS,
    window: SlidingWindow = DEFAULT_WINDOW,
) -> DataFrame:
    """Compute the exact 95th and 99th percentiles of the window maxima, per server and fleet-wide."""
    windows = sliding_aggregate(
        readings, window, maxima={name: col(name) for name in MONITORED_METRICS}
    )
    window_maxima = unpivot_metrics(windows, MONITORED_METRICS)
    positions = {"p95": percentile_position(95), "p99": percentile_position(99)}
    exceeds_limit = col("reading") > when(
        col("metric") == "net_in", limits.net_in
    ).otherwise(limits.disk_io)

    # A server has at most one day of windows, few enough to sort in a single task. The fleet-wide count is unbounded.
    server_stats = window_maxima.groupBy("server_id", "metric").agg(
        count("*").alias("size"),
        count_if(exceeds_limit).alias("above_current"),
        sort_array(collect_list("reading")).alias("ascending"),
    )
    server_stats = server_stats.withColumns(
        {
            name: value_at(col("ascending"), position)
            for name, position in positions.items()
        }
    )
    fleet_stats = compute_order_statistics(
        window_maxima,
        ["metric"],
        "reading",
        positions,
        tallies={"above_current": exceeds_limit},
    )
    return union_tables(
        server_stats.withColumn("grain", lit("server")),
        fleet_stats.withColumn("grain", lit("fleet")),
    ).select(
        "grain",
        "server_id",
        "metric",
        col("size").alias("window_count"),
        *positions,
        "above_current"
    )


def net_disk_threshold_calibration(spark: SparkSession, archive: str) -> DataFrame:
    """Derive per-server and fleet-wide network and disk thresholds from history, alongside current breach counts."""
    return calibrate_limits(read_net_and_disk(spark, archive))
