"""Neighbour and as-of lookups on time series with microsecond timestamps.

Such a series can be almost arbitrarily long, so it is never sorted in full. Each task sorts one
short time slice, and only rows at slice boundaries need a lookup across slices.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    explode,
    lag,
    last,
    lead,
    lit,
    unix_micros,
    unix_seconds,
    when,
)

from rackpulse.functions.clock import MICROS_PER_SECOND, bucket_index
from rackpulse.operators.cleaning import union_tables
from rackpulse.operators.series import rows_before_current, rows_through_current
from rackpulse.operators.skew import ROWS_PER_TASK, salt_skewed_keys
from rackpulse.operators.windows import sequence_or_null

SLICE_SEC = 300


def _slice_index(time_col: str, slice_sec: int, offset_sec: int = 0) -> Column:
    return bucket_index(unix_seconds(time_col) + offset_sec, slice_sec)


def with_neighbour(
    points: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    earlier: bool = False,
) -> DataFrame:
    """Add `neighbour_time` and `neighbour_value` from the key's next point, or the previous one if `earlier`.

    Points must be unique by `keys` and `time_col`.
    """
    neighbour_fn, opposite_fn = (lag, lead) if earlier else (lead, lag)
    slice_window = Window.partitionBy(*keys, "slice").orderBy(time_col)
    within_slice_df = points.withColumn(
        "slice", _slice_index(time_col, SLICE_SEC)
    ).select(
        *points.columns,
        neighbour_fn(time_col).over(slice_window).alias("neighbour_time"),
        neighbour_fn(value_col).over(slice_window).alias("neighbour_value"),
        opposite_fn(time_col).over(slice_window).isNull().alias("is_entrance"),
    )
    is_unmatched = col("neighbour_time").isNull()
    boundary_window = Window.partitionBy(*keys).orderBy(time_col)
    boundary_df = within_slice_df.filter(col("is_entrance") | is_unmatched).select(
        *points.columns,
        is_unmatched.alias("is_exit"),
        neighbour_fn(time_col).over(boundary_window).alias("neighbour_time"),
        neighbour_fn(value_col).over(boundary_window).alias("neighbour_value"),
    )
    return union_tables(
        within_slice_df.filter(~is_unmatched), boundary_df.filter("is_exit")
    ).drop("is_entrance", "is_exit")


def asof_join(
    df: DataFrame,
    points: DataFrame,
    value_col: str,
    max_age_sec: int,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Add `point_ts` and `value_col` from the server's latest point at or before `ts`, if within `max_age_sec`.

    Points must be unique by `server_id` and `ts`. Both inputs are unioned and sorted per time slice instead of
    joined. Points near the end of a slice are replicated into the next, and skewed slices are salted.
    """
    slice_sec = max(SLICE_SEC, max_age_sec)
    keys = ["server_id", "slice"]
    left_df = df.withColumn("slice", _slice_index("ts", slice_sec))
    target_slices = sequence_or_null(
        _slice_index("ts", slice_sec), _slice_index("ts", slice_sec, max_age_sec), 1
    )
    right_df = points.select(
        "server_id",
        "ts",
        col("ts").alias("point_ts"),
        value_col,
        explode(target_slices).alias("slice"),
    )
    timeline = union_tables(
        *salt_skewed_keys(
            left_df, right_df, left_df.groupBy(*keys).count(), keys, rows_per_task
        )
    )

    running_window = rows_through_current(
        Window.partitionBy(*keys, "salt").orderBy(
            "ts", col("point_ts").asc_nulls_last()
        )
    )
    latest_values = {
        name: last(name, ignorenulls=True).over(running_window)
        for name in ("point_ts", value_col)
    }
    filled_df = (
        timeline.withColumn("is_question", col("point_ts").isNull())
        .withColumns(latest_values)
        .filter("is_question")
    )
    is_recent = (
        unix_micros("ts") - unix_micros("point_ts") <= max_age_sec * MICROS_PER_SECOND
    )
    return filled_df.select(
        *df.columns, *(when(is_recent, col(name)).alias(name) for name in latest_values)
    )


def running_maximum_at(
    events: DataFrame, probes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add to each probe the maximum `value` among its key's events at or before its `at` timestamp.

    Earlier seconds are pre-aggregated to one maximum each. Individual events are sorted only within
    the seconds that contain a probe.
    """
    second = unix_seconds("at")
    events = events.withColumn("second", second)
    probes = probes.withColumn("second", second)
    probe_seconds = probes.select(*keys, "second").distinct()

    max_per_second = (
        union_tables(events, probe_seconds)
        .groupBy(*keys, "second")
        .agg(F.max("value").alias("value"))
    )
    prior_max = F.max("value").over(
        rows_before_current(Window.partitionBy(*keys).orderBy("second"))
    )
    prior_max_df = max_per_second.withColumn("value", prior_max)
    max_per_timestamp = events.groupBy(*keys, "second", "at").agg(
        F.max("value").alias("value")
    )
    same_second_events = max_per_timestamp.join(
        probe_seconds, [*keys, "second"], "left_semi"
    )

    second_window = Window.partitionBy(*keys, "second").orderBy(
        asc_nulls_first("at"), asc_nulls_first("is_probe")
    )
    timeline = union_tables(
        probes.withColumn("is_probe", lit(True)), prior_max_df, same_second_events
    )
    return (
        timeline.withColumn(
            "value", F.max("value").over(rows_through_current(second_window))
        )
        .filter("is_probe")
        .drop("is_probe", "second")
    )
