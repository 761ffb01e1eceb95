"""Merging consecutive alerting windows into episodes with start and end times."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    lag,
    row_number,
    timestamp_seconds,
    when,
)

from rackpulse.functions.clock import HOUR, floor_to_multiple
from rackpulse.functions.rules import all_of, cpu_mem_alert
from rackpulse.model import CPU, DEFAULT_LIMITS, DEFAULT_WINDOW, Limits, SlidingWindow
from rackpulse.operators.pairing import aggregate_pair_panes, get_paired_instants
from rackpulse.operators.series import (
    rows_before_current,
    rows_through_current,
    with_run_start,
)
from rackpulse.operators.windows import (
    WINDOW_START,
    server_window_spec,
    mean,
    partial_mean_aggregates,
    sliding_aggregate,
)
from rackpulse.plans.reports.cpu_mem import read_cpu_mem, compute_window_averages
from rackpulse.sources.archive import read_timestamped_readings


def build_alert_episodes(
    readings: DataFrame,
    limits: Limits = DEFAULT_LIMITS,
    window: SlidingWindow = DEFAULT_WINDOW,
) -> DataFrame:
    """Merge each server's consecutive CPU and memory windows with the same alert into one episode."""
    averages = compute_window_averages(
        aggregate_pair_panes(get_paired_instants(readings), window), window
    )
    alert_windows = averages.select("*", cpu_mem_alert(limits)).filter(
        col("alert").isNotNull()
    )
    runs = with_run_start(
        alert_windows,
        ["server_id"],
        WINDOW_START,
        same=["alert"],
        max_step=window.slide,
    )
    return runs.groupBy(
        "server_id", timestamp_seconds("run_start").alias("started_at")
    ).agg(
        timestamp_seconds(F.max(WINDOW_START) + window.size).alias("ended_at"),
        F.max("alert").alias("alert"),
        count("*").alias("window_count"),
        F.max("avg_cpu").alias("peak_cpu"),
        F.max("avg_mem").alias("peak_mem"),
    )


def cpu_mem_alert_episodes(spark: SparkSession, archive: str) -> DataFrame:
    """Group consecutive identical CPU and memory alerts into episodes with start, end and peak values."""
    return build_alert_episodes(read_cpu_mem(spark, archive))


def compute_cpu_loads(
    readings: DataFrame, window: SlidingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Compute `load`, the mean CPU per server and window rounded to two decimals, without pairing readings."""
    windows = sliding_aggregate(
        readings, window, sums=partial_mean_aggregates("cpu_pct")
    )
    return windows.select(
        "server_id", WINDOW_START, F.round(mean("cpu_pct"), 2).alias("load")
    )


def alert_with_hysteresis(
    readings: DataFrame,
    limits: Limits = DEFAULT_LIMITS,
    window: SlidingWindow = DEFAULT_WINDOW,
    min_breaches: int = 3,
    clear_threshold: float = 70,
) -> DataFrame:
    """Raise alerts after `min_breaches` consecutive high-CPU windows and clear them at or below `clear_threshold`."""
    if clear_threshold > limits.cpu_pct:
        raise ValueError(
            f"the clearing load {clear_threshold} must not exceed the CPU limit {limits.cpu_pct}"
        )
    window_spec = server_window_spec()
    start = col(WINDOW_START)
    load = col("load")
    breach_start = when(load > limits.cpu_pct, start)
    should_raise = all_of(
        lag(breach_start, offset).over(window_spec) == start - offset * window.slide
        for offset in range(min_breaches)
    )
    should_clear = load <= clear_threshold

    # At most one alert occurs between two clearing windows, and it stays active from the first raise.
    with_triggers = compute_cpu_loads(readings, window).withColumn(
        "raise_start", when(should_raise, start)
    )
    with_state = with_triggers.withColumns(
        {
            "last_clear": F.max(when(should_clear, start)).over(
                rows_before_current(window_spec)
            ),
            "last_raise": F.max("raise_start").over(rows_through_current(window_spec)),
        }
    )
    last_raise = col("last_raise")
    last_clear = col("last_clear")
    is_active = last_raise.isNotNull() & (
        last_clear.isNull() | (last_raise > last_clear)
    )
    alerts = with_state.filter(is_active).groupBy("server_id", "last_clear")
    return alerts.agg(
        timestamp_seconds(F.min(start) + window.size).alias("raised_at"),
        timestamp_seconds(F.max(when(should_clear, start)) + window.size).alias(
            "cleared_at"
        ),
        F.max(load).alias("peak_cpu"),
    ).drop("last_clear")


def cpu_hysteresis_alerts(spark: SparkSession, archive: str) -> DataFrame:
    """Return CPU alerts raised after three consecutive high windows and cleared at 70% or less to avoid flapping."""
    return alert_with_hysteresis(read_timestamped_readings(spark, archive, CPU))


def rank_hot_servers(
    readings: DataFrame,
    limits: Limits = DEFAULT_LIMITS,
    window: SlidingWindow = DEFAULT_WINDOW,
    places: int = 10,
) -> DataFrame:
    """Return the top servers per hour by number of windows above the CPU limit. Tasks emit only their local top N."""
    hourly = (
        compute_cpu_loads(readings, window)
        .filter(col("load") > limits.cpu_pct)
        .groupBy(
            "server_id",
            timestamp_seconds(floor_to_multiple(col(WINDOW_START), HOUR)).alias(
                "hour_start"
            ),
        )
        .agg(count("*").alias("hot_windows"), F.max("load").alias("peak_cpu"))
    )
    rank = row_number().over(
        Window.partitionBy("hour_start").orderBy(desc("hot_windows"), "server_id")
    )
    ranked = hourly.select(
        "hour_start", rank.alias("place"), "server_id", "hot_windows", "peak_cpu"
    )
    return ranked.filter(col("place") <= places)


def top_cpu_alerting_servers(spark: SparkSession, archive: str) -> DataFrame:
    """Return the ten servers with the most windows above the CPU limit in each hour."""
    return rank_hot_servers(read_timestamped_readings(spark, archive, CPU))
