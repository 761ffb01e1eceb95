"""Full sliding-window statistics, including the means and outbound traffic that the alerts do not show."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rackpulse.model import DISK, NET, DEFAULT_WINDOW, Feed, SlidingWindow, get_metrics
from rackpulse.operators.windows import (
    WINDOW_START,
    mean,
    partial_mean_aggregates,
    sliding_aggregate,
)
from rackpulse.sources.archive import read_feeds


def compute_window_statistics(
    readings: DataFrame, feeds: tuple[Feed, ...], window: SlidingWindow = DEFAULT_WINDOW
) -> DataFrame:
    """Aggregate unioned feeds by server and window into per-feed row counts and per-metric maxima and means."""
    metrics = get_metrics(feeds)
    row_counts = {
        f"{feed.name}_rows": (col("feed") == feed.name).cast("long") for feed in feeds
    }
    max_columns = {f"max_{metric}": col(metric) for metric in metrics}
    windows = sliding_aggregate(
        readings,
        window,
        sums=row_counts | partial_mean_aggregates(*metrics),
        maxima=max_columns,
    )
    stat_columns = [
        column
        for name in metrics
        for column in (f"max_{name}", mean(name).alias(f"avg_{name}"))
    ]
    window_end = (col(WINDOW_START) + window.size).alias("window_end_sec")
    return windows.select(
        "server_id", WINDOW_START, window_end, *row_counts, *stat_columns
    )


def net_disk_window_stats(spark: SparkSession, archive: str) -> DataFrame:
    """Compute network and disk statistics for every window, including single-feed and warm-up windows."""
    return compute_window_statistics(
        read_feeds(spark, archive, (NET, DISK)), (NET, DISK)
    )
