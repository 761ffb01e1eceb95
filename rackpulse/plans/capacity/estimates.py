"""Approximate dashboard metrics from mergeable sketches, whose size is independent of fleet size."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    call_function,
    col,
    count,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    struct,
    when,
    xxhash64,
)

from rackpulse.functions.clock import clock_seconds, floor_to_multiple, hour_no
from rackpulse.functions.readings import reading
from rackpulse.model import (
    DISK,
    DEFAULT_LIMITS,
    METRICS,
    DEFAULT_WINDOW,
    Limits,
    SlidingWindow,
)
from rackpulse.operators.cleaning import (
    clean_server_rows,
    unpivot_metrics,
    with_columns_no_pushdown,
)
from rackpulse.operators.messages import extract_samples
from rackpulse.operators.windows import WINDOW_START, assign_windows
from rackpulse.sources.archive import read_feed, read_messages, read_table
from rackpulse.sources.tables import replace_table
from rackpulse.sources.workspace import create_result_folder

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000
# 2 ** 14 registers give distinct counts a standard error of 0.8% in at most 16 KB.
_HLL_LG_CONFIG_K = 14
# Enough counters to keep the frequency error below 0.1% of the total row count.
_SKETCH_COUNTERS = 4096


def estimate_percentiles(source: DataFrame) -> DataFrame:
    """Compute exact reading counts and approximate p50/p95/p99 per metric and hour from the string-typed source."""
    readings = {metric: reading(col(metric)) for metric in METRICS}
    parsed = with_columns_no_pushdown(
        source, sec=clock_seconds(col("ts")), **readings
    ).filter(col("sec").isNotNull())
    quantiles = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
    agg_exprs = (
        struct(
            count(metric).alias("readings"),
            percentile_approx(
                metric, list(quantiles.values()), _QUANTILE_ACCURACY
            ).alias("values"),
        ).alias(metric)
        for metric in METRICS
    )
    hourly_stats = unpivot_metrics(
        parsed.groupBy(hour_no(col("sec"))).agg(*agg_exprs), METRICS
    )
    estimates = (
        col("reading.values")[index].alias(name) for index, name in enumerate(quantiles)
    )
    return hourly_stats.select(
        "metric", "hour_no", "reading.readings", *estimates
    ).filter(col("readings") > 0)


def approx_metric_percentiles(spark: SparkSession, archive: str) -> DataFrame:
    """Estimate the fleet-wide hourly median and tail percentiles of each metric."""
    return estimate_percentiles(read_table(spark, archive, "server_metrics"))


def _distinct_sketch(key: Column) -> Column:
    return hll_sketch_agg(key, _HLL_LG_CONFIG_K)


def _merged_estimate(sketch_col: str) -> Column:
    return hll_sketch_estimate(hll_union_agg(sketch_col))


def estimate_active_servers(
    disk: DataFrame,
    limits: Limits = DEFAULT_LIMITS,
    window: SlidingWindow = DEFAULT_WINDOW,
) -> DataFrame:
    """Estimate distinct active and thrashing servers per window by merging per-pane HyperLogLog sketches."""
    # Hash the server ID because HLL sketches ignore empty strings.
    server_hash = xxhash64("server_id")
    panes = disk.groupBy(floor_to_multiple(col("sec"), window.pane).alias("sec")).agg(
        count("*").alias("row_count"),
        _distinct_sketch(server_hash).alias("active"),
        _distinct_sketch(when(col("disk_io") > limits.disk_io, server_hash)).alias(
            "thrashing"
        ),
    )
    return (
        assign_windows(panes, window)
        .groupBy(WINDOW_START)
        .agg(
            F.sum("row_count").alias("row_count"),
            _merged_estimate("active").alias("active_servers"),
            _merged_estimate("thrashing").alias("thrashing_servers"),
        )
    )


def approx_active_servers(spark: SparkSession, archive: str) -> DataFrame:
    """Estimate how many servers report, and how many exceed the disk limit, in each sliding window."""
    return estimate_active_servers(read_feed(spark, archive, DISK))


def summarise_partitions(messages: DataFrame) -> DataFrame:
    """Count valid messages and build an HLL sketch of their samples for each topic partition."""
    return (
        extract_samples(messages)
        .groupBy("topic", "partition_no")
        .agg(
            count("*").alias("messages"),
            _distinct_sketch(xxhash64("server_id", "sec")).alias("samples"),
        )
    )


def combine_summaries(summaries: DataFrame) -> DataFrame:
    """Roll up partition summaries into distinct sample estimates per partition, per topic and overall."""
    grain = get(lit(["partition", "topic", "total"]), bit_count(grouping_id()))
    combined = summaries.rollup("topic", "partition_no").agg(
        grain.alias("grain"),
        F.sum("messages").alias("messages"),
        _merged_estimate("samples").alias("distinct_samples"),
    )
    return combined.select(
        "grain", "topic", "partition_no", "messages", "distinct_samples"
    )


def approx_distinct_samples(spark: SparkSession, archive: str) -> DataFrame:
    """Estimate the number of distinct samples in each partition, each topic and the whole log."""
    return combine_summaries(
        replace_table(
            summarise_partitions(read_messages(spark, archive)),
            create_result_folder(spark),
        )
    )


def find_heavy_hitters(df: DataFrame, min_share: float = 0.015) -> DataFrame:
    """Return servers whose estimated share of rows is at least `min_share`. Only sketches are shuffled."""
    top_k = call_function(
        "approx_top_k", col("server_id"), lit(int(2 / min_share)), lit(_SKETCH_COUNTERS)
    )
    summary = clean_server_rows(df).agg(
        top_k.alias("frequent"), count("*").alias("total_rows")
    )
    server_counts = summary.select(
        inline("frequent").alias("server_id", "estimated_rows"), "total_rows"
    )
    return server_counts.filter(col("estimated_rows") >= min_share * col("total_rows"))


def approx_heavy_senders(spark: SparkSession, archive: str) -> DataFrame:
    """Find server IDs with a disproportionate share of samples, such as a default name shared by many machines."""
    return find_heavy_hitters(read_table(spark, archive, "server_metrics"))
