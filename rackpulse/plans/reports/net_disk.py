"""Network and disk report: per-server sliding-window maxima after warm-up, classified by two thresholds."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct

from rackpulse.functions.clock import clock_text, is_time_string
from rackpulse.functions.names import null_if_empty
from rackpulse.functions.rules import first_match, net_disk_alert
from rackpulse.model import (
    DISK,
    DEFAULT_LIMITS,
    NET,
    DEFAULT_WINDOW,
    Limits,
    SlidingWindow,
)
from rackpulse.operators.cleaning import clean_feed_readings, union_feeds
from rackpulse.operators.windows import WINDOW_START, drop_warm_up, sliding_aggregate
from rackpulse.session import cached, run_concurrently, observe_row_count
from rackpulse.sources.archive import read_feeds, read_table
from rackpulse.sources.csv_files import (
    read_csv,
    read_landed_csv,
    write_csv,
    write_first_rows_csv,
)
from rackpulse.sources.exports import exported_as_csv
from rackpulse.sources.screening import filter_to_suspect_files
from rackpulse.sources.workspace import materialize, create_result_folder

log = logging.getLogger(__name__)

# Default row limit for the single-file report.
ROW_CAP = 14400

# A single task writes that file. Larger reports should be written to a folder in parallel.
_MAX_ROW_CAP = 1_000_000

MONITORED_METRICS = ("net_in", "disk_io")
REPORT_SCHEMA = "server_id string, window_start string, window_end string, max_net_in double, max_disk_io double, alert string"


@dataclass(frozen=True)
class FullReport:
    rows: DataFrame
    quarantined: int


@dataclass(frozen=True)
class CappedReport:
    rows: DataFrame
    rows_before_cap: int


def read_landed_tables(spark: SparkSession, archive: str) -> list[DataFrame]:
    """Read the raw network and disk tables from the archive."""
    return [read_table(spark, archive, feed.table) for feed in (NET, DISK)]


def read_net_and_disk(spark: SparkSession, archive: str) -> DataFrame:
    """Read the cleaned network and disk rows into one DataFrame with the two monitored metrics."""
    return read_feeds(spark, archive, (NET, DISK), MONITORED_METRICS)


def peak_and_presence_columns() -> dict[str, Column]:
    """Return the inputs to the window max aggregation: both metrics and a presence flag per feed."""
    return {
        "max_net_in": col("net_in"),
        "max_disk_io": col("disk_io"),
        "has_net": col("feed") == NET.name,
        "has_disk": col("feed") == DISK.name,
    }


def has_both_feeds() -> Column:
    return col("has_net") & col("has_disk")


def compute_window_peaks(
    readings: DataFrame,
    window: SlidingWindow = DEFAULT_WINDOW,
    for_sorting: bool = False,
) -> DataFrame:
    """Compute the maxima of every window with a row from either feed, using one aggregation and no join."""
    return sliding_aggregate(
        readings, window, maxima=peak_and_presence_columns(), for_sorting=for_sorting
    )


def get_report_windows(
    readings: DataFrame,
    window: SlidingWindow = DEFAULT_WINDOW,
    for_sorting: bool = False,
) -> DataFrame:
    """Return the windows with rows from both feeds, excluding each server's warm-up windows."""
    return drop_warm_up(
        compute_window_peaks(readings, window, for_sorting).filter(has_both_feeds()),
        window,
    )


def stack_net_disk(net: DataFrame, disk: DataFrame) -> DataFrame:
    return union_feeds({NET.name: net, DISK.name: disk})


def get_valid_rows(net: DataFrame, disk: DataFrame) -> DataFrame:
    has_server_id = col("server_id") != ""
    return stack_net_disk(
        clean_feed_readings(net.filter(has_server_id), ["net_in"]),
        clean_feed_readings(disk.filter(has_server_id), ["disk_io"]),
    )


def get_invalid_rows(net: DataFrame, disk: DataFrame) -> DataFrame:
    """Return the raw rows that fail validation, unchanged, with their `feed` and rejection `reason`."""
    reason = first_match(
        [
            (~is_time_string(col("ts")).eqNullSafe(True), "bad_time"),
            (null_if_empty(col("server_id")).isNull(), "no_server"),
        ]
    )
    return (
        stack_net_disk(net, disk)
        .withColumn("reason", reason)
        .filter(col("reason").isNotNull())
    )


def _format_report(
    windows: DataFrame, limits: Limits, window: SlidingWindow
) -> DataFrame:
    return windows.orderBy("server_id", WINDOW_START).select(
        "server_id",
        clock_text(col(WINDOW_START)).alias("window_start"),
        clock_text(col(WINDOW_START) + window.size).alias("window_end"),
        F.round("max_net_in", 2).alias("max_net_in"),
        F.round("max_disk_io", 2).alias("max_disk_io"),
        net_disk_alert(limits),
    )


def net_disk_report(
    net: DataFrame,
    disk: DataFrame,
    limits: Limits = DEFAULT_LIMITS,
    window: SlidingWindow = DEFAULT_WINDOW,
) -> DataFrame:
    """Build the report, sorted by server and time. Thresholds apply before the maxima are rounded for display."""
    return _format_report(
        get_report_windows(get_valid_rows(net, disk), window, for_sorting=True),
        limits,
        window,
    )


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Read a saved report. Whitespace-only server IDs were cleaned to "", which CSV reads as null, so refill them."""
    return read_csv(
        spark, path, REPORT_SCHEMA, header=True, line_breaks_in_cells=True
    ).fillna("", ["server_id"])


def write_net_disk_report(
    spark: SparkSession,
    net_path: str,
    disk_path: str,
    report_folder: str,
    quarantine_folder: str,
    limits: Limits = DEFAULT_LIMITS,
    window: SlidingWindow = DEFAULT_WINDOW,
    line_breaks_in_cells: bool = False,
) -> FullReport:
    """Write the CSV report from raw CSV input and quarantine rows without a valid time or a server ID.

    Both outputs are overwritten. The quarantine scan skips files that passed validation on ingestion.
    """
    net, disk = read_landed_csv(
        spark,
        {NET: net_path, DISK: disk_path},
        line_breaks_in_cells=line_breaks_in_cells,
    )
    invalid_rows, get_quarantined_count = observe_row_count(
        get_invalid_rows(filter_to_suspect_files(net), filter_to_suspect_files(disk))
    )
    outputs = [
        (net_disk_report(net, disk, limits, window), report_folder),
        (invalid_rows, quarantine_folder),
    ]
    run_concurrently(spark, lambda output: write_csv(*output, header=True), outputs)
    log.info("quarantined %d network and disk rows", get_quarantined_count())
    return FullReport(read_report(spark, report_folder), get_quarantined_count())


def write_capped_report(
    net: DataFrame,
    disk: DataFrame,
    target_file: str,
    row_cap: int = ROW_CAP,
    limits: Limits = DEFAULT_LIMITS,
    window: SlidingWindow = DEFAULT_WINDOW,
) -> CappedReport:
    """Write the first `row_cap` report rows to a single CSV file, overwriting any existing file.

    Rows beyond the cap are counted but not sorted or formatted.
    """
    if not 1 <= row_cap <= _MAX_ROW_CAP:
        raise ValueError(f"a single file takes 1 to {_MAX_ROW_CAP} rows, got {row_cap}")
    with cached(get_report_windows(get_valid_rows(net, disk), window)) as windows:
        rows_before_cap = windows.count()
        write_first_rows_csv(
            _format_report(windows, limits, window), row_cap, target_file
        )
    log.info(
        "delivered %d of %d report rows", min(row_cap, rows_before_cap), rows_before_cap
    )
    return CappedReport(read_report(net.sparkSession, target_file), rows_before_cap)


def count_truncated_rows(
    net: DataFrame,
    disk: DataFrame,
    row_cap: int = ROW_CAP,
    limits: Limits = DEFAULT_LIMITS,
) -> DataFrame:
    """Count each server's rows and alerts in the full report, and how many the row cap truncates."""
    windows = materialize(
        get_report_windows(get_valid_rows(net, disk)).select(
            "server_id", WINDOW_START, net_disk_alert(limits)
        )
    )
    sort_key = struct("server_id", WINDOW_START)
    is_truncated = (
        sort_key
        > windows.orderBy("server_id", WINDOW_START)
        .limit(row_cap)
        .select(F.max(sort_key))
        .scalar()
    )
    return (
        windows.withColumn("is_cut", is_truncated)
        .groupBy("server_id")
        .agg(
            count("*").alias("report_rows"),
            count("alert").alias("alerts"),
            count_if("is_cut").alias("rows_cut"),
            count_if(col("is_cut") & col("alert").isNotNull()).alias("alerts_cut"),
        )
    )


def net_disk_alerts(spark: SparkSession, archive: str) -> DataFrame:
    """Build the network and disk report: per-server maxima and alerts for 30-second windows sliding by 10 seconds."""
    folder = create_result_folder(spark)
    with exported_as_csv(spark, archive, NET.table, DISK.table) as (
        paths,
        has_line_breaks,
    ):
        output_folders = (f"{folder}/report", f"{folder}/quarantine")
        return write_net_disk_report(
            spark, *paths, *output_folders, line_breaks_in_cells=has_line_breaks
        ).rows


def net_disk_alerts_capped(spark: SparkSession, archive: str) -> DataFrame:
    """Write the first 14400 rows of the network and disk report to a single CSV file and return them."""
    return write_capped_report(
        *read_landed_tables(spark, archive),
        f"{create_result_folder(spark)}/net_disk_alerts.csv",
    ).rows


def net_disk_cap_losses(spark: SparkSession, archive: str) -> DataFrame:
    """Count the windows and alerts per server that are omitted from the capped report."""
    return count_truncated_rows(*read_landed_tables(spark, archive))
