"""Read the archive: a folder with one Parquet table per dataset. All but one hold at most a day of fleet data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rackpulse.functions.names import clean_name
from rackpulse.model import FEEDS, METRICS, SOURCE_COLUMNS, Feed
from rackpulse.operators.cleaning import (
    clean_feed_readings,
    union_tables,
    union_feeds,
    clean_timestamped_readings,
    parse_source_samples,
)

_LOG_SCHEMA = "topic string, partition_no bigint, offset_no bigint, logged_at timestamp, payload string"

# Timestamps are stored as timezone-naive UTC; reading them as `timestamp` preserves their value.
SCHEMAS = {
    "server_metrics": ", ".join(f"{name} string" for name in SOURCE_COLUMNS),
    "topic_messages": _LOG_SCHEMA,
    "multiday_messages": _LOG_SCHEMA,
    "offset_commits": (
        "group_name string, topic string, partition_no bigint, next_offset bigint, committed_at timestamp"
    ),
    "cpu_data": "ts timestamp, server_id string, cpu_pct float",
    "mem_data": "ts timestamp, server_id string, mem_pct float",
    "net_data": "ts string, server_id string, net_in double, net_out double",
    "disk_data": "ts string, server_id string, disk_io double",
    "landed_lines": "file_name string, line_no bigint, feed string, line_text string",
    "incident_reports": "incident_id bigint, server_id string, start_sec bigint, end_sec bigint, cause string",
    "alert_rules": (
        "rule_id bigint, statistic string, window_sec bigint, slide_sec bigint, "
        "metric_a string, limit_a double, metric_b string, limit_b double"
    ),
}


def table_path(archive: str, table: str) -> str:
    return f"{archive}/{table}.parquet"


def read_table(spark: SparkSession, archive: str, table: str) -> DataFrame:
    """Read an archived table without cleaning it."""
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(archive, table))


def count_rows(spark: SparkSession, archive: str, *tables: str) -> int:
    """Count the rows across all given tables, including invalid rows, without reading any column data."""
    return union_tables(
        *(read_table(spark, archive, table).select() for table in tables)
    ).count()


def read_samples(
    spark: SparkSession, archive: str, metrics: Sequence[str] = METRICS
) -> DataFrame:
    """Read the wide source table and parse it into `server_id`, `sec` and finite readings."""
    return parse_source_samples(read_table(spark, archive, "server_metrics"), metrics)


def read_messages(spark: SparkSession, archive: str) -> DataFrame:
    """Read the broker's retained message log."""
    return read_table(spark, archive, "topic_messages")


def read_feed(
    spark: SparkSession, archive: str, feed: Feed, metrics: Sequence[str] = METRICS
) -> DataFrame:
    """Read a feed's landed table as `server_id`, `sec` since midnight and the requested `metrics` it contains."""
    return clean_feed_readings(
        read_table(spark, archive, feed.table),
        [name for name in feed.metrics if name in metrics],
    )


def read_readings(spark: SparkSession, archive: str, feed: Feed) -> DataFrame:
    """Like `read_feed`, but read only the feed's first metric and keep only rows where it is finite."""
    return read_feed(spark, archive, feed, feed.metrics[:1]).dropna(
        subset=feed.metrics[0]
    )


def read_feeds(
    spark: SparkSession,
    archive: str,
    feeds: Sequence[Feed] = FEEDS,
    metrics: Sequence[str] = METRICS,
) -> DataFrame:
    """Read several feeds with `read_feed` and union them, adding a `feed` column."""
    return union_feeds(
        {feed.name: read_feed(spark, archive, feed, metrics) for feed in feeds}
    )


def read_timestamped_readings(
    spark: SparkSession, archive: str, feed: Feed
) -> DataFrame:
    """Read the finite CPU or memory readings with their exact timestamps."""
    return clean_timestamped_readings(
        read_table(spark, archive, feed.table), feed.metrics[0]
    )


def read_valid_percentages(spark: SparkSession, archive: str, feed: Feed) -> DataFrame:
    """Like `read_timestamped_readings`, but drop out-of-range readings (below 0 or above 100)."""
    metric = feed.metrics[0]
    return clean_timestamped_readings(
        read_table(spark, archive, feed.table).filter(col(metric).between(0, 100)),
        metric,
    )


def read_incidents(spark: SparkSession, archive: str) -> DataFrame:
    """Read the incident reports with a non-null `server_id` and a positive duration, and normalize `server_id`."""
    reports = read_table(spark, archive, "incident_reports")
    valid_reports = reports.filter(
        col("server_id").isNotNull() & (col("end_sec") > col("start_sec"))
    )
    return valid_reports.withColumn("server_id", clean_name(col("server_id")))
