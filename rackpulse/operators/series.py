"""Operators for time series with at most one row per second.

The time range bounds the length of each series, so it is safe to sort any server's series in a single task.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lag, last, lit, row_number, when

from rackpulse.functions.clock import clamp_to_clock_range
from rackpulse.functions.rules import all_of
from rackpulse.operators.cleaning import union_tables

# A weight of e ** -200 is negligible at double precision, and its inverse is still far from overflowing.
_NEGLIGIBLE_LOG_WEIGHT = -200


def rows_through_current(window_spec: WindowSpec) -> WindowSpec:
    return window_spec.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def rows_before_current(window_spec: WindowSpec) -> WindowSpec:
    return window_spec.rowsBetween(Window.unboundedPreceding, -1)


def peak_per_second(readings: DataFrame, *metrics: str) -> DataFrame:
    """Return the maximum of each metric per server and second."""
    return readings.groupBy("server_id", "sec").agg(
        *(F.max(metric).alias(metric) for metric in metrics)
    )


def with_run_start(
    points: DataFrame,
    keys: Sequence[str],
    time_col: str,
    same: Sequence[str] = (),
    max_step: int | None = None,
) -> DataFrame:
    """Add `run_start`, the start time of each point's run (gaps and islands).

    A run continues while the `same` columns are unchanged and consecutive points are at most `max_step` apart.
    """
    window_spec = Window.partitionBy(*keys).orderBy(time_col)
    run_conditions = [col(name) == lag(name).over(window_spec) for name in same]
    if max_step is not None:
        run_conditions.append(
            col(time_col) - lag(time_col).over(window_spec) <= max_step
        )
    with_boundaries = points.withColumn(
        "run_start", when(all_of(run_conditions), None).otherwise(col(time_col))
    )
    return with_boundaries.withColumn(
        "run_start", F.max("run_start").over(rows_through_current(window_spec))
    )


def onsets(breaches: DataFrame, quiet_sec: int) -> DataFrame:
    """Return the seconds at which a server has a breach and had none in the preceding `quiet_sec` seconds."""
    breach_seconds = breaches.select("server_id", "sec").distinct()
    previous_sec = lag("sec").over(Window.partitionBy("server_id").orderBy("sec"))
    with_gaps = breach_seconds.withColumn("pause", col("sec") - previous_sec)
    return with_gaps.filter(col("pause").isNull() | (col("pause") > quiet_sec)).drop(
        "pause"
    )


def with_interval_coverage(
    points: DataFrame, point_sec: Column, intervals: DataFrame
) -> DataFrame:
    """Add `covered`, true if `point_sec` falls in any [`start_sec`, `end_sec`) interval for the same server.

    Unions points with interval starts and tracks the running maximum of the interval ends.
    This avoids a range join, so overlapping intervals add no extra cost.
    """
    interval_starts = intervals.groupBy(
        "server_id", clamp_to_clock_range(col("start_sec")).alias("at")
    ).agg(F.max("end_sec").alias("reach"))
    timeline = union_tables(
        points.withColumns({"at": point_sec, "is_point": lit(True)}), interval_starts
    )
    window_spec = Window.partitionBy("server_id").orderBy(
        "at", col("is_point").asc_nulls_first()
    )
    is_covered = coalesce(
        F.max("reach").over(rows_through_current(window_spec)) > col("at"), lit(False)
    )
    return (
        timeline.withColumn("covered", is_covered)
        .filter("is_point")
        .select(*points.columns, "covered")
    )


def with_ewma(
    points: DataFrame, time_col: str, value_col: str, weight: float, output_col: str
) -> DataFrame:
    """Add a per-server exponentially weighted moving average (EWMA) with smoothing factor `weight`.

    Dividing each term by its decay turns the recurrence s = weight * x + (1 - weight) * s into a
    running sum. To avoid overflow, the series is split into blocks long enough that only the
    current and previous blocks contribute measurably to the average.
    """
    if not 0 < weight < 1:
        raise ValueError(f"weight must lie between 0 and 1, got {weight}")
    decay_factor = 1 - weight
    block_size = math.ceil(_NEGLIGIBLE_LOG_WEIGHT / math.log(decay_factor))
    window_spec = Window.partitionBy("server_id").orderBy(time_col)
    block_frame = rows_through_current(
        Window.partitionBy("server_id", "block").orderBy(time_col)
    )
    index = col("index")
    with_blocks = points.withColumn(
        "index", row_number().over(window_spec) - 1
    ).withColumns(
        {
            "block": floor(index / block_size),
            "decay": F.pow(lit(decay_factor), index % block_size),
        }
    )
    scaled_term = (
        when(index == 0, 1.0).otherwise(weight) * col(value_col) / col("decay")
    )
    partial_sums = with_blocks.withColumn(
        "own_part", F.sum(scaled_term).over(block_frame) * col("decay")
    )
    block_end_value = when(index % block_size == block_size - 1, col("own_part"))
    carryover = coalesce(
        last(block_end_value, ignorenulls=True).over(rows_before_current(window_spec)),
        lit(0.0),
    )
    return partial_sums.select(
        *points.columns,
        (col("own_part") + carryover * decay_factor * col("decay")).alias(output_col),
    )
