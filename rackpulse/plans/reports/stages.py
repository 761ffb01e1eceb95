"""Intermediate results of both reports, for debugging unexpected output rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, timestamp_seconds, unix_seconds

from rackpulse.functions.clock import clock_seconds, clock_text, wall_clock_text
from rackpulse.functions.names import clean_name
from rackpulse.model import CPU, DISK, NET, DEFAULT_WINDOW, Feed
from rackpulse.operators.pairing import get_paired_instants, get_valid_cpu_mem_rows
from rackpulse.operators.windows import WINDOW_START, assign_windows, mean
from rackpulse.plans.reports.cpu_mem import compute_gap_filled_averages, read_cpu_mem
from rackpulse.plans.reports.net_disk import (
    has_both_feeds,
    read_landed_tables,
    get_report_windows,
    get_valid_rows,
    compute_window_peaks,
)
from rackpulse.plans.reports.window_stats import compute_window_statistics
from rackpulse.sources.archive import read_feed, read_feeds, read_table

_PEAK_COLUMNS = ("server_id", WINDOW_START, "max_net_in", "max_disk_io")


def metric_round(spark: SparkSession, archive: str) -> DataFrame:
    """Return the CPU and memory readings used for averaging: 32-bit precision, rounded to two decimals."""
    valid_rows = get_valid_cpu_mem_rows(read_cpu_mem(spark, archive))
    return valid_rows.select(
        "feed", "ts", "server_id", coalesce("cpu_pct", "mem_pct").alias("reading")
    )


def cpu_mem_join(spark: SparkSession, archive: str) -> DataFrame:
    """Return the pair count and means for each server and timestamp with matching CPU and memory rows."""
    return get_paired_instants(read_cpu_mem(spark, archive)).select(
        "server_id",
        "ts",
        (col("cpu_rows") * col("mem_rows")).alias("pairs"),
        mean("cpu_pct").alias("cpu_pct"),
        mean("mem_pct").alias("mem_pct"),
    )


def time_bounds(spark: SparkSession, archive: str) -> DataFrame:
    """Return the earliest and latest matched timestamps, which set the CPU and memory report's time range."""
    paired_instants = get_paired_instants(read_cpu_mem(spark, archive))
    return paired_instants.agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )


def server_list(spark: SparkSession, archive: str) -> DataFrame:
    """Return the servers in the CPU and memory report: those with at least one matched pair."""
    return (
        get_paired_instants(read_cpu_mem(spark, archive)).select("server_id").distinct()
    )


def window_avg_filled(spark: SparkSession, archive: str) -> DataFrame:
    """Return the gap-filled CPU and memory averages with full timestamps, before thresholds are applied."""
    return compute_gap_filled_averages(read_cpu_mem(spark, archive)).select(
        "server_id",
        timestamp_seconds(WINDOW_START).alias("window_start"),
        timestamp_seconds(col(WINDOW_START) + DEFAULT_WINDOW.size).alias("window_end"),
        "avg_cpu",
        "avg_mem",
    )


def window_grid(spark: SparkSession, archive: str) -> DataFrame:
    """Return every server and window combination that the CPU and memory report must contain."""
    return window_avg_filled(spark, archive).drop("avg_cpu", "avg_mem")


def time_format(spark: SparkSession, archive: str) -> DataFrame:
    """Return each CPU row's timestamp with its wall-clock time as formatted in the report."""
    formatted_time = wall_clock_text(unix_seconds("ts"))
    return read_table(spark, archive, CPU.table).select(
        "server_id", "ts", formatted_time.alias("clock")
    )


def server_clean(spark: SparkSession, archive: str) -> DataFrame:
    """Return each raw server ID in the network table with its normalised ID and row count."""
    grouped_by_raw_id = read_table(spark, archive, NET.table).groupBy(
        col("server_id").alias("raw_id")
    )
    return grouped_by_raw_id.agg(count("*").alias("row_count")).withColumn(
        "server_id", clean_name(col("raw_id"))
    )


def time_to_seconds(spark: SparkSession, archive: str) -> DataFrame:
    """Return each network row's time string with its seconds since midnight, or null if parsing fails."""
    return read_table(spark, archive, NET.table).select(
        "server_id", "ts", clock_seconds(col("ts")).alias("sec")
    )


def seconds_to_time(spark: SparkSession, archive: str) -> DataFrame:
    """Return each valid disk row's `sec` with its time as formatted in the report. Hours can exceed 23."""
    return read_feed(spark, archive, DISK, ()).withColumn(
        "clock", clock_text(col("sec"))
    )


def window_assign(spark: SparkSession, archive: str) -> DataFrame:
    """Explode each valid network row into its three overlapping windows."""
    return assign_windows(read_feed(spark, archive, NET))


def _feed_statistics(spark: SparkSession, archive: str, feed: Feed) -> DataFrame:
    return compute_window_statistics(read_feeds(spark, archive, (feed,)), (feed,))


def net_window_agg(spark: SparkSession, archive: str) -> DataFrame:
    """Compute the maximum and mean inbound and outbound traffic for each window with a network row."""
    return _feed_statistics(spark, archive, NET)


def disk_window_agg(spark: SparkSession, archive: str) -> DataFrame:
    """Compute the maximum and mean disk I/O for each window with a disk row."""
    return _feed_statistics(spark, archive, DISK)


def _read_report_input(spark: SparkSession, archive: str) -> DataFrame:
    return get_valid_rows(*read_landed_tables(spark, archive))


def net_disk_join(spark: SparkSession, archive: str) -> DataFrame:
    """Return the unrounded maxima of windows with both network and disk rows, including warm-up windows."""
    return (
        compute_window_peaks(_read_report_input(spark, archive))
        .filter(has_both_feeds())
        .select(*_PEAK_COLUMNS)
    )


def warmup_trim(spark: SparkSession, archive: str) -> DataFrame:
    """Return the unrounded window maxima after dropping each server's two earliest windows."""
    return get_report_windows(_read_report_input(spark, archive)).select(*_PEAK_COLUMNS)


def result_count(spark: SparkSession, archive: str) -> DataFrame:
    """Count the rows in the full network and disk report to show whether the row cap truncates it."""
    return get_report_windows(_read_report_input(spark, archive)).agg(
        count("*").alias("report_rows")
    )
