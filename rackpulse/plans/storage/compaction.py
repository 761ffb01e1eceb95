"""Compact the four feeds into one wide row per server and second."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from rackpulse.functions.clock import hour_no
from rackpulse.functions.rules import any_of
from rackpulse.model import FEEDS, METRICS, Feed
from rackpulse.operators.cleaning import union_tables
from rackpulse.operators.messages import ARRIVAL_ORDER, extract_samples, filter_by_feeds
from rackpulse.operators.skew import BUFFERED_ROWS_PER_TASK, repartition_by_keys
from rackpulse.sources.archive import count_rows, read_feed, read_messages
from rackpulse.sources.tables import replace_table
from rackpulse.sources.workspace import create_result_folder


def _unpivot_metrics(readings: DataFrame, feed: Feed) -> DataFrame:
    """Unpivot the feed's metrics into rows of `slot` (the index in `METRICS`) and `reading`, keeping nulls."""
    metric_structs = (
        struct(lit(METRICS.index(name)).alias("slot"), col(name).alias("reading"))
        for name in feed.metrics
    )
    return readings.select("server_id", "sec", inline(array(*metric_structs)))


def compact_feeds(
    tables: Mapping[Feed, DataFrame],
    row_count: int | None = None,
    rows_per_task: int = BUFFERED_ROWS_PER_TASK,
) -> DataFrame:
    """Average each metric's distinct readings per server and second across the cleaned feeds.

    Duplicates are rare, so deduplication runs after the single shuffle, where partition size is bounded.
    `row_count` is only used to size partitions, so an estimate is enough. If omitted, the tables are counted.
    """
    if row_count is None:
        row_count = sum(readings.count() for readings in tables.values())
    unpivoted = union_tables(
        *(_unpivot_metrics(readings, feed) for feed, readings in tables.items())
    )
    metric_values = {
        name: when(col("slot") == index, col("reading"))
        for index, name in enumerate(METRICS)
    }
    feed_presence_flags = (
        F.max(col("slot") == METRICS.index(feed.metrics[0])).cast("int")
        for feed in FEEDS
    )
    return (
        repartition_by_keys(unpivoted, ["server_id", "sec"], row_count, rows_per_task)
        .distinct()
        .groupBy("server_id", "sec")
        .agg(
            *(avg(value).alias(name) for name, value in metric_values.items()),
            sum(feed_presence_flags).alias("feeds"),
            any_of(count(value) > 1 for value in metric_values.values()).alias(
                "conflicting"
            ),
        )
    )


def write_compacted(
    tables: Mapping[Feed, DataFrame], table_folder: str, row_count: int | None = None
) -> DataFrame:
    """Overwrite the compacted table, partitioned by hour, and return it."""
    compacted = compact_feeds(tables, row_count).select("*", hour_no(col("sec")))
    return replace_table(compacted, table_folder, by_hour=True).drop("hour_no")


def compact_landed_tables(spark: SparkSession, archive: str) -> DataFrame:
    """Merge the four raw tables into one deduplicated wide table, flagging seconds with conflicting readings."""
    tables = {feed: read_feed(spark, archive, feed) for feed in FEEDS}
    return write_compacted(
        tables,
        create_result_folder(spark),
        count_rows(spark, archive, *(feed.table for feed in FEEDS)),
    )


def rebuild_samples(messages: DataFrame) -> DataFrame:
    """Return the readings from each topic's latest message and the number of topics seen, per server and second."""
    latest_message_aggs = (
        F.max(
            when(col("topic") == feed.topic, struct(*ARRIVAL_ORDER, *feed.metrics))
        ).alias(feed.name)
        for feed in FEEDS
    )
    samples = (
        extract_samples(filter_by_feeds(messages, FEEDS), METRICS)
        .groupBy("server_id", "sec")
        .agg(*latest_message_aggs)
    )
    return samples.select(
        "server_id",
        "sec",
        *(f"{feed.name}.{metric}" for feed in FEEDS for metric in feed.metrics),
        sum(col(feed.name).isNotNull().cast("int") for feed in FEEDS).alias(
            "topics_seen"
        ),
        greatest(*(f"{feed.name}.logged_at" for feed in FEEDS)).alias("last_logged_at"),
    )


def wide_samples_from_topics(spark: SparkSession, archive: str) -> DataFrame:
    """Rebuild wide samples from the retained messages, with a topic count to identify incomplete samples."""
    return rebuild_samples(read_messages(spark, archive))
