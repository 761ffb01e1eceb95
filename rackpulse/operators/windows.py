"""Per-server sliding window aggregation.

Rows are first pre-aggregated into panes, time slices that never cross a window boundary. This step
combines map-side and is keyed by server and pane, which distributes high-volume servers across the
cluster. A day has a fixed number of panes, so the result is small and balanced across servers. After
one repartition by server, windowing, ranking and gap filling need no further shuffle.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    row_number,
    sequence,
    try_divide,
    when,
)

from rackpulse.functions.clock import floor_to_multiple
from rackpulse.model import DEFAULT_WINDOW, SlidingWindow

WINDOW_START = "window_start_sec"


def server_window_spec() -> WindowSpec:
    return Window.partitionBy("server_id").orderBy(WINDOW_START)


def sequence_or_null(start: Column, stop: Column, step: int | Column) -> Column:
    """Return the sequence from `start` to `stop` inclusive, or null if `stop` is less than `start`."""
    return when(start <= stop, sequence(start, stop, lit(step).cast("long")))


def first_window_start(
    event_sec: Column, size: int | Column, slide: int | Column
) -> Column:
    """Return the start of the earliest window that ends after `event_sec`."""
    return floor_to_multiple(event_sec - size, slide) + slide


def assign_windows(df: DataFrame, window: SlidingWindow = DEFAULT_WINDOW) -> DataFrame:
    """Explode each row into one row per window containing its `sec`. Window starts before midnight are negative."""
    event_sec = col("sec")
    starts = sequence_or_null(
        first_window_start(event_sec, window.size, window.slide),
        floor_to_multiple(event_sec, window.slide),
        window.slide,
    )
    return df.withColumn(WINDOW_START, explode(starts))


def aggregate_panes(
    df: DataFrame,
    window: SlidingWindow,
    sums: Mapping[str, Column],
    maxima: Mapping[str, Column],
) -> DataFrame:
    """Aggregate to one row per server and pane, with `sec` set to the pane start."""
    return df.groupBy(
        "server_id", floor_to_multiple(col("sec"), window.pane).alias("sec")
    ).agg(
        *(F.sum(value).alias(name) for name, value in sums.items()),
        *(F.max(value).alias(name) for name, value in maxima.items()),
    )


def panes_to_windows(
    panes: DataFrame,
    window: SlidingWindow,
    sums: Sequence[str],
    maxima: Sequence[str],
    for_sorting: bool = False,
) -> DataFrame:
    """Merge panes into windows. `for_sorting` range-partitions by server so a final sort needs no shuffle."""
    partitioned = (
        panes.repartitionByRange("server_id")
        if for_sorting
        else panes.repartition("server_id")
    )
    return (
        assign_windows(partitioned, window)
        .groupBy("server_id", WINDOW_START)
        .agg(
            *(F.sum(name).alias(name) for name in sums),
            *(F.max(name).alias(name) for name in maxima),
        )
    )


def sliding_aggregate(
    df: DataFrame,
    window: SlidingWindow = DEFAULT_WINDOW,
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
    for_sorting: bool = False,
) -> DataFrame:
    """Compute the named sums and maxima for each server's non-empty windows."""
    sums, maxima = sums or {}, maxima or {}
    return panes_to_windows(
        aggregate_panes(df, window, sums, maxima),
        window,
        list(sums),
        list(maxima),
        for_sorting,
    )


def partial_mean_aggregates(*metrics: str) -> dict[str, Column]:
    """Return expressions that sum to each metric's total and non-null count, the mergeable inputs to `mean`."""
    totals = {f"{metric}_total": col(metric) for metric in metrics}
    return totals | {
        f"{metric}_weight": col(metric).isNotNull().cast("long") for metric in metrics
    }


def mean(metric: str) -> Column:
    """Return the mean from summed `partial_mean_aggregates`, or null if there are no readings."""
    return try_divide(f"{metric}_total", f"{metric}_weight")


def drop_warm_up(
    windows: DataFrame, window: SlidingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Drop each server's warm-up windows, which mostly precede its first reading."""
    ranked = windows.withColumn("place", row_number().over(server_window_spec()))
    return ranked.filter(col("place") > window.warm_up).drop("place")


def fill_gaps(
    df: DataFrame, start: Column, stop: Column, step: int, time: str = WINDOW_START
) -> DataFrame:
    """Return one row per server and `step` from `start` to `stop` inclusive, filling gaps with nulls.

    Each row is exploded to fill the gap after it, and a server's first row also fills the leading gap.
    This avoids building and joining a separate time grid, and preserves the partitioning.
    """
    window_spec = Window.partitionBy("server_id").orderBy(time)
    row_time = col(time)
    with_spans = df.withColumns(
        {
            "span_first": when(
                lag(row_time).over(window_spec).isNull(), start
            ).otherwise(greatest(row_time, start)),
            "span_last": least(lead(row_time).over(window_spec) - step, stop),
        }
    )
    exploded = with_spans.withColumn(
        "slot", explode(sequence_or_null(col("span_first"), col("span_last"), step))
    )
    value_cols = [name for name in df.columns if name not in ("server_id", time)]
    return exploded.select(
        "server_id",
        col("slot").alias(time),
        *(when(col("slot") == row_time, col(name)).alias(name) for name in value_cols),
    )
