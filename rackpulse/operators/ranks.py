"""Exact order statistics without interpolation."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    element_at,
    floor,
    lit,
    log1p,
    shiftright,
    signum,
    when,
)

from rackpulse.functions.rules import all_of, any_of
from rackpulse.operators.series import rows_through_current

# From the size of a group to a position in it, counted from 1 in ascending order.
PositionFn = Callable[[Column], Column]

# Values in one band differ by about a thousandth.
_BINS_PER_LOG_UNIT = 1024


def histogram_bin(number: Column) -> Column:
    """The number of a narrow band of values. Bands rise with the values, and all doubles need 1.5 million."""
    return coalesce(
        floor(signum(number) * log1p(F.abs(number)) * _BINS_PER_LOG_UNIT), lit(0)
    )


def percentile_position(percent: int) -> PositionFn:
    """The position `percent` hundredths into a group, rounded up, in exact whole-number arithmetic."""
    return lambda size: call_function("div", size.cast("long") * percent + 99, lit(100))


def upper_middle(size: Column) -> Column:
    return shiftright(size, 1) + 1


def value_at(ascending: Column, position: PositionFn) -> Column:
    """Pick from a sorted array. For groups whose size the clock bounds; see `values_at` for others."""
    return element_at(ascending, position(F.size(ascending)).cast("int"))


def compute_order_statistics(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    positions: Mapping[str, PositionFn],
    tallies: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Per group of any size: its `size`, the values at `positions`, and how many values meet each tally.

    No group is sorted. A histogram over narrow value bands shows which band holds each position,
    and only the distinct values of those few bands are put in order. Null keys and values are ignored.
    """
    tallies = tallies or {}
    number, copies = col(value), col("copies")
    # With nulls ruled out here, the join below pushes down no filter of its own. Both uses of
    # `counted` then stay identical and share one shuffle, instead of reading the input twice.
    filled = rows.filter(all_of(col(name).isNotNull() for name in (*keys, value)))
    counted = (
        filled.groupBy(*keys, value)
        .agg(count("*").alias("copies"))
        .withColumn("band", histogram_bin(number))
    )

    histogram = counted.groupBy(*keys, "band").agg(
        F.sum(copies).alias("in_band"),
        *(
            F.sum(when(condition, copies).otherwise(0)).alias(name)
            for name, condition in tallies.items()
        ),
    )
    by_band = Window.partitionBy(*keys).orderBy("band")
    whole_group = by_band.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    located = histogram.withColumns(
        {
            "below": F.sum("in_band").over(rows_through_current(by_band))
            - col("in_band"),
            "size": F.sum("in_band").over(whole_group),
            **{name: F.sum(name).over(whole_group) for name in tallies},
        }
    )
    wanted = {name: position(col("size")) for name, position in positions.items()}
    bands = located.filter(
        any_of(
            (place - col("below")).between(1, col("in_band"))
            for place in wanted.values()
        )
    )

    reached = col("below") + F.sum(copies).over(
        rows_through_current(Window.partitionBy(*keys, "band").orderBy(value))
    )
    return (
        counted.join(bands, [*keys, "band"])
        .withColumn("reached", reached)
        .groupBy(*keys, "size", *tallies)
        .agg(
            *(
                F.min(when(col("reached") >= place, number)).alias(name)
                for name, place in wanted.items()
            )
        )
    )


def exact_median(rows: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Per group of any size: its `size` and `median`, the mean of the middle two if the size is even."""
    middle = compute_order_statistics(
        rows, keys, value, {"lower": percentile_position(50), "upper": upper_middle}
    )
    return middle.select(
        *keys, "size", ((col("lower") + col("upper")) / 2).alias("median")
    )
