"""Detection of reporting gaps and stuck sensors, during which a server cannot raise a valid alert."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    floor,
    greatest,
    last,
    lead,
    least,
    lit,
    struct,
    timestamp_seconds,
    when,
)

from rackpulse.functions.clock import HOUR, floor_to_multiple
from rackpulse.model import METRICS, DEFAULT_WINDOW, SlidingWindow
from rackpulse.operators.cleaning import unpivot_metrics
from rackpulse.operators.series import (
    rows_before_current,
    peak_per_second,
    rows_through_current,
)
from rackpulse.operators.windows import WINDOW_START, assign_windows, fill_gaps
from rackpulse.plans.reports.cpu_mem import compute_panes_and_bounds, read_cpu_mem
from rackpulse.sources.archive import read_samples
from rackpulse.sources.workspace import materialize_with_metrics


def find_gaps(samples: DataFrame, max_gap_sec: int = DEFAULT_WINDOW.size) -> DataFrame:
    """Find gaps longer than `max_gap_sec` per server. A gap still open at the end of the data has a null `back_sec`."""
    sample_times = samples.select("server_id", "sec").distinct()
    next_sec = lead("sec").over(Window.partitionBy("server_id").orderBy("sec"))
    intervals = sample_times.select(
        "server_id", col("sec").alias("last_seen_sec"), next_sec.alias("back_sec")
    )
    is_long_or_open = col("back_sec").isNull() | (
        col("back_sec") - col("last_seen_sec") > max_gap_sec
    )
    intervals, fleet_stats = materialize_with_metrics(
        intervals.filter(is_long_or_open), final_report=F.max("last_seen_sec")
    )
    gaps = intervals.withColumn(
        "silent_sec",
        coalesce("back_sec", lit(fleet_stats["final_report"])) - col("last_seen_sec"),
    )
    return gaps.filter(col("silent_sec") > max_gap_sec)


def reporting_gaps(spark: SparkSession, archive: str) -> DataFrame:
    """Return every period longer than a window in which a server sent no data, including open-ended gaps."""
    return find_gaps(read_samples(spark, archive, metrics=()))


def find_stuck_runs(samples: DataFrame, min_points: int = 6) -> DataFrame:
    """Find runs in which a metric's maximum reading per second stays constant.

    Metrics are unpivoted after the window functions, so they all share one sort per server.
    """
    server_window = Window.partitionBy("server_id").orderBy("sec")

    def tag_with_run_start(metric: str) -> Column:
        value = col(metric)
        previous = last(metric, ignorenulls=True).over(
            rows_before_current(server_window)
        )
        is_run_start = value.isNotNull() & ~value.eqNullSafe(previous)
        run_start = F.max(when(is_run_start, col("sec"))).over(
            rows_through_current(server_window)
        )
        return when(
            value.isNotNull(),
            struct(value.alias("reading"), run_start.alias("run_start")),
        )

    points = peak_per_second(samples, *METRICS).withColumns(
        {metric: tag_with_run_start(metric) for metric in METRICS}
    )
    runs = unpivot_metrics(points, METRICS).select(
        "server_id", "metric", "sec", "reading.*"
    )
    # Most points differ from the previous one, so dropping each run's first point keeps the aggregation small.
    return (
        runs.filter(col("sec") > col("run_start"))
        .groupBy("server_id", "metric", col("run_start").alias("start_sec"))
        .agg(
            F.max("sec").alias("end_sec"),
            (count("*") + 1).alias("points"),
            F.max("reading").alias("reading"),
        )
        .filter(col("points") >= min_points)
    )


def stuck_sensor_runs(spark: SparkSession, archive: str) -> DataFrame:
    """Find sensors with six or more identical consecutive readings, which can cause missed or false alerts."""
    return find_stuck_runs(read_samples(spark, archive))


def measure_coverage(
    cpu_mem_df: DataFrame, window: SlidingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Compute the fraction of report windows with a pair per server and hour, without generating empty windows."""
    panes, first_start, last_start = compute_panes_and_bounds(cpu_mem_df, window)
    windows = (
        assign_windows(panes.repartition("server_id"), window)
        .select("server_id", WINDOW_START)
        .distinct()
    )
    hourly_counts = windows.groupBy(
        "server_id", floor_to_multiple(col(WINDOW_START), HOUR).alias("hour")
    ).agg(count_if(col(WINDOW_START) >= first_start).alias("filled"))
    hour = col("hour")
    lower_bound = greatest(hour, first_start)
    upper_bound = least(hour + HOUR - 1, last_start)
    window_count = (
        floor(upper_bound / window.slide) - ceil(lower_bound / window.slide) + 1
    )
    filled_count = coalesce("filled", lit(0))
    all_hours = fill_gaps(
        hourly_counts,
        floor_to_multiple(first_start, HOUR),
        floor_to_multiple(last_start, HOUR),
        HOUR,
        time="hour",
    )
    return all_hours.filter(window_count > 0).select(
        "server_id",
        timestamp_seconds(hour).alias("hour_start"),
        window_count.alias("window_count"),
        filled_count.alias("filled_windows"),
        (filled_count / window_count).alias("coverage"),
    )


def server_window_coverage(spark: SparkSession, archive: str) -> DataFrame:
    """Return the fraction of the CPU and memory report's windows that contain data, per server and hour."""
    return measure_coverage(read_cpu_mem(spark, archive))
