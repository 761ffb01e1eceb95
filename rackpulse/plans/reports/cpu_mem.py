"""The CPU and memory report: gap-filled sliding window averages per server, classified against two limits."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from rackpulse.functions.clock import (
    floor_to_multiple,
    parse_landed_timestamp,
    wall_clock_text,
)
from rackpulse.functions.rules import cpu_mem_alert
from rackpulse.model import (
    CPU,
    DEFAULT_LIMITS,
    MEM,
    DEFAULT_WINDOW,
    Limits,
    SlidingWindow,
)
from rackpulse.operators.cleaning import union_feeds, with_columns_no_pushdown
from rackpulse.operators.pairing import (
    PAIR_SUM_COLUMNS,
    aggregate_sides,
    is_paired,
    prepare_cpu_mem_rows,
    pair_averages,
    aggregate_pair_panes,
)
from rackpulse.operators.windows import WINDOW_START, fill_gaps, panes_to_windows
from rackpulse.sources.archive import read_table
from rackpulse.sources.csv_files import read_csv, read_landed_csv, write_csv
from rackpulse.sources.exports import exported_as_csv
from rackpulse.sources.workspace import materialize_with_metrics, create_result_folder

log = logging.getLogger(__name__)

REPORT_SCHEMA = "server_id string, window_start string, window_end string, avg_cpu double, avg_mem double, alert string"


def stack_cpu_mem(cpu: DataFrame, mem: DataFrame) -> DataFrame:
    return union_feeds({CPU.name: cpu, MEM.name: mem})


def read_cpu_mem(spark: SparkSession, archive: str) -> DataFrame:
    return stack_cpu_mem(
        read_table(spark, archive, CPU.table), read_table(spark, archive, MEM.table)
    )


def compute_panes_and_bounds(
    cpu_mem_df: DataFrame, window: SlidingWindow = DEFAULT_WINDOW
) -> tuple[DataFrame, Column, Column]:
    """Compute the panes of CPU/memory pairs and the report's first and last window start in a single pass.

    The same pass counts rows with unparseable timestamps, which are grouped into panes with a null `sec`.
    """
    window_start = floor_to_multiple(col("sec"), window.slide)
    is_time_missing = col("sec").isNull()
    per_timestamp = aggregate_sides(prepare_cpu_mem_rows(cpu_mem_df)).filter(
        is_paired() | col("ts").isNull()
    )
    skipped_count = F.sum(when(is_time_missing, col("rows")))
    panes = aggregate_pair_panes(per_timestamp, window)
    panes, stats = materialize_with_metrics(
        panes,
        first=F.min(window_start),
        last=F.max(window_start),
        skipped=skipped_count,
    )
    if stats["skipped"]:
        log.warning(
            "skipped %d CPU and memory rows whose time cannot be read", stats["skipped"]
        )
    return (
        panes.filter(~is_time_missing),
        lit(stats["first"]).cast("long"),
        lit(stats["last"]).cast("long"),
    )


def compute_window_averages(
    panes: DataFrame, window: SlidingWindow = DEFAULT_WINDOW, for_sorting: bool = False
) -> DataFrame:
    """Compute `avg_cpu` and `avg_mem` for every window that contains a CPU/memory pair."""
    return panes_to_windows(panes, window, PAIR_SUM_COLUMNS, (), for_sorting).select(
        "server_id", WINDOW_START, *pair_averages()
    )


def compute_gap_filled_averages(
    cpu_mem_df: DataFrame,
    window: SlidingWindow = DEFAULT_WINDOW,
    for_sorting: bool = False,
) -> DataFrame:
    """Compute averages for each server with pairs in every window of the observed time range, null for empty windows."""
    panes, first_start, last_start = compute_panes_and_bounds(cpu_mem_df, window)
    return fill_gaps(
        compute_window_averages(panes, window, for_sorting),
        first_start,
        last_start,
        window.slide,
    )


def cpu_mem_report(
    cpu: DataFrame,
    mem: DataFrame,
    limits: Limits = DEFAULT_LIMITS,
    window: SlidingWindow = DEFAULT_WINDOW,
) -> DataFrame:
    """Build the report, sorted by server and time. In both inputs `ts` is either a timestamp or an h:m:s string."""
    averages = compute_gap_filled_averages(
        stack_cpu_mem(cpu, mem), window, for_sorting=True
    )
    return averages.orderBy("server_id", WINDOW_START).select(
        "server_id",
        wall_clock_text(col(WINDOW_START)).alias("window_start"),
        wall_clock_text(col(WINDOW_START) + window.size).alias("window_end"),
        "avg_cpu",
        "avg_mem",
        cpu_mem_alert(limits),
    )


def write_cpu_mem_report(
    spark: SparkSession,
    cpu_path: str,
    mem_path: str,
    report_folder: str,
    limits: Limits = DEFAULT_LIMITS,
    window: SlidingWindow = DEFAULT_WINDOW,
    line_breaks_in_cells: bool = False,
    dated: bool = False,
) -> DataFrame:
    """Build the report from landed CSV, write it as CSV, overwriting any previous report, and return its rows.

    Landed files normally hold a time of day in whole seconds; `dated` also accepts dates and fractional seconds. Rows
    with unparseable timestamps are counted in a warning, and `quarantine_report_inputs` lists them.
    """
    landed_dfs = read_landed_csv(
        spark, {CPU: cpu_path, MEM: mem_path}, line_breaks_in_cells
    )
    cpu, mem = (
        with_columns_no_pushdown(df, ts=parse_landed_timestamp(col("ts"), dated))
        for df in landed_dfs
    )
    write_csv(cpu_mem_report(cpu, mem, limits, window), report_folder, header=True)
    return read_csv(
        spark, report_folder, REPORT_SCHEMA, header=True, line_breaks_in_cells=True
    )


def cpu_mem_alerts(spark: SparkSession, archive: str) -> DataFrame:
    """Build the CPU and memory report: 30-second averages every 10 seconds per server, each with an alert status."""
    with exported_as_csv(spark, archive, CPU.table, MEM.table) as (
        paths,
        has_line_breaks,
    ):
        return write_cpu_mem_report(
            spark,
            *paths,
            create_result_folder(spark),
            dated=True,
            line_breaks_in_cells=has_line_breaks
        )
