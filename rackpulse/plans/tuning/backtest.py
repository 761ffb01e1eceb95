"""Backtest a table of candidate alert rules against historical data.

Samples are read and shuffled once, and pre-aggregated per server and second. Windows are built once
per shape (window size and slide) and shared by all rules with that shape. Each task buffers its
servers' windows in memory, so the partition count scales with the number of samples and shapes.
"""

import math
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    call_function,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
)

from rackpulse.functions.clock import floor_to_multiple
from rackpulse.functions.readings import exceeds_limit
from rackpulse.functions.rules import first_match
from rackpulse.model import METRICS
from rackpulse.operators.cleaning import union_tables, with_columns_no_pushdown
from rackpulse.operators.skew import BUFFERED_ROWS_PER_TASK, repartition_by_keys
from rackpulse.operators.windows import (
    WINDOW_START,
    first_window_start,
    mean,
    partial_mean_aggregates,
    sequence_or_null,
)
from rackpulse.sources.archive import count_rows, read_samples, read_table

# Maximum window shapes per pass over the per-second aggregates. More shapes require additional passes.
SHAPES_PER_PASS = 32

# Approximate limit on how many rows a partial aggregate explodes into before being merged with its neighbours.
_FAN_OUT = 16

_SHAPE_COLUMNS = ["window_sec", "slide_sec"]


def filter_valid_rules(rules: DataFrame) -> DataFrame:
    return rules.filter(
        col("statistic").isin("avg", "max")
        & (col("window_sec") > 0)
        & (col("slide_sec") > 0)
        & col("metric_a").isin(*METRICS)
        & col("metric_b").isin(*METRICS)
    )


def _paginate_shapes(rules: DataFrame, page_size: int) -> Iterator[list[Row]]:
    """Yield the distinct window shapes in pages of up to `page_size`, or one empty page if there are no rules."""
    remaining = shapes = rules.select(*_SHAPE_COLUMNS).distinct()
    while True:
        page = remaining.orderBy(*_SHAPE_COLUMNS).take(page_size + 1)
        yield page[:page_size]
        if len(page) <= page_size:
            return
        next_page_start = struct(*(lit(duration).cast("long") for duration in page[-1]))
        remaining = shapes.filter(struct(*_SHAPE_COLUMNS) >= next_page_start)


def _max_aggregates() -> list[Column]:
    return [F.max(metric).alias(metric) for metric in METRICS]


def summarise_seconds(samples: DataFrame) -> DataFrame:
    """Compute each metric's maximum and partial mean aggregates per server and second."""
    sum_aggs = (
        F.sum(expr).alias(name)
        for name, expr in partial_mean_aggregates(*METRICS).items()
    )
    return samples.groupBy("server_id", "sec").agg(*sum_aggs, *_max_aggregates())


def _estimate_row_expansion(shapes: Sequence[Row]) -> int:
    """Estimate how many rows one per-second aggregate expands into when building windows of these shapes."""
    return sum(
        min(math.ceil(shape.window_sec / shape.slide_sec), _FAN_OUT) for shape in shapes
    )


def _run_lengths(overlap: int) -> list[int]:
    """Return descending powers of `_FAN_OUT`, from the largest below `overlap` down to 1."""
    lengths = [1]
    while lengths[0] * _FAN_OUT < overlap:
        lengths.insert(0, lengths[0] * _FAN_OUT)
    return lengths


def summarise_windows(per_second_stats: DataFrame, shapes: Sequence[Row]) -> DataFrame:
    """Roll up the per-second aggregates by server, window shape and window.

    Each row contributes to window indices `first` to `last`. That range is split into progressively shorter aligned
    runs, and rows with the same range are merged, so the cost grows only logarithmically with size / slide.
    """
    merge_aggs = [
        *(F.sum(name).alias(name) for name in partial_mean_aggregates(*METRICS)),
        *_max_aggregates(),
    ]
    shape_arrays = (
        lit([shape[name] for shape in shapes]).cast("array<long>").alias(name)
        for name in _SHAPE_COLUMNS
    )
    stats_with_shapes = per_second_stats.select("*", inline(arrays_zip(*shape_arrays)))
    second = col("sec")
    size = col("window_sec")
    slide = col("slide_sec")
    window_starts = {
        "first": first_window_start(second, size, slide),
        "last": floor_to_multiple(second, slide),
    }
    window_indices = {
        bound: call_function("div", start, slide)
        for bound, start in window_starts.items()
    }
    summaries = (
        stats_with_shapes.withColumns(window_indices)
        .groupBy("server_id", *_SHAPE_COLUMNS, *window_indices)
        .agg(*merge_aggs)
    )
    for length in _run_lengths(
        max((shape.window_sec // shape.slide_sec for shape in shapes), default=0)
    ):
        runs = summaries.withColumn(
            "run",
            explode(
                sequence_or_null(
                    floor_to_multiple(col("first"), length), col("last"), length
                )
            ),
        )
        clipped_bounds = {
            "first": greatest("first", "run"),
            "last": least("last", col("run") + (length - 1)),
        }
        summaries = (
            runs.withColumns(clipped_bounds)
            .groupBy("server_id", *_SHAPE_COLUMNS, *clipped_bounds)
            .agg(*merge_aggs)
        )
    return summaries.withColumn(WINDOW_START, col("first") * slide).drop(
        *window_indices
    )


def _exceeds_limit(side: str) -> Column:
    """Check whether a window exceeds its rule's threshold for side "a" or "b"; null if the metric has no reading."""
    uses_mean = col("statistic") == "avg"
    statistics = {
        metric: when(uses_mean, mean(metric)).otherwise(col(metric))
        for metric in METRICS
    }
    metric_value = first_match(
        (col(f"metric_{side}") == metric, value) for metric, value in statistics.items()
    )
    return exceeds_limit(metric_value, col(f"limit_{side}"))


def backtest(
    rules: DataFrame,
    samples: DataFrame,
    shapes_per_pass: int = SHAPES_PER_PASS,
    sample_count: int | None = None,
    rows_per_task: int = BUFFERED_ROWS_PER_TASK,
) -> DataFrame:
    """Count the windows evaluated per rule and server, and those exceeding both thresholds or only one.

    `sample_count` is only used to size partitions, so an estimate is enough. If omitted, the samples are counted.
    """
    rules = filter_valid_rules(rules)
    shape_pages = list(_paginate_shapes(rules, shapes_per_pass))
    buffered_row_count = (
        samples.count() if sample_count is None else sample_count
    ) * max(map(_estimate_row_expansion, shape_pages))
    per_second_stats = repartition_by_keys(
        summarise_seconds(samples), ["server_id"], buffered_row_count, rows_per_task
    )
    pass_results = (
        summarise_windows(per_second_stats, shapes) for shapes in shape_pages
    )
    windows = union_tables(*pass_results).join(rules, _SHAPE_COLUMNS)
    exceeds_a, exceeds_b = col("a"), col("b")
    return (
        with_columns_no_pushdown(windows, a=_exceeds_limit("a"), b=_exceeds_limit("b"))
        .filter(exceeds_a.isNotNull() & exceeds_b.isNotNull())
        .groupBy("rule_id", "server_id")
        .agg(
            count("*").alias("window_count"),
            count_if(exceeds_a & exceeds_b).alias("both_above"),
            count_if(exceeds_a & ~exceeds_b).alias("only_a"),
            count_if(~exceeds_a & exceeds_b).alias("only_b"),
        )
    )


def rule_backtest(spark: SparkSession, archive: str) -> DataFrame:
    """Count how often each candidate rule would have fired per server, using its statistic, window and thresholds."""
    rules = read_table(spark, archive, "alert_rules")
    samples = read_samples(spark, archive)
    return backtest(
        rules, samples, sample_count=count_rows(spark, archive, "server_metrics")
    )
