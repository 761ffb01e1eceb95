"""Status tables maintained by streaming aggregations: latest readings, ingest throughput and landed-file statistics."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    lit,
    octet_length,
    struct,
    unix_seconds,
)
from pyspark.sql.streaming import StreamingQuery

from rackpulse.functions.clock import MINUTE, bucket_index, bucket_start, clock_seconds
from rackpulse.functions.readings import reading
from rackpulse.model import FEEDS, METRICS, Feed
from rackpulse.operators.cleaning import clean_server_rows, unpivot_metrics, union_feeds
from rackpulse.operators.messages import ARRIVAL_ORDER, extract_samples
from rackpulse.sources.csv_files import (
    CORRUPT_RECORD_COLUMN,
    feed_folder,
    read_cell_stream,
)
from rackpulse.sources.filesystem import ensure_folder
from rackpulse.sources.tables import KeyedTable
from rackpulse.sources.topics import Topics
from rackpulse.streaming.job import StreamJob
from rackpulse.streaming.replay import replay_landed_files, replay_log


def latest_reading_table(job: StreamJob) -> KeyedTable:
    schema = "server_id string, metric string, sec bigint, reading double, logged_at timestamp"
    return job.keyed_table("latest_readings", schema, ["server_id", "metric"])


def start_latest_readings(topics: Topics, job: StreamJob) -> StreamingQuery:
    """Upsert the latest reading per server and metric. Late messages with an older event time have no effect."""
    readings = unpivot_metrics(
        extract_samples(topics.subscribe(job.spark, FEEDS), METRICS), METRICS
    )
    recency_key = struct("sec", *ARRIVAL_ORDER, "reading")
    latest = readings.groupBy("server_id", "metric").agg(
        F.max(recency_key).alias("newest")
    )
    status = latest.select(
        "server_id", "metric", "newest.sec", "newest.reading", "newest.logged_at"
    )
    return job.start_upserting(status, latest_reading_table(job))


def stream_latest_readings(spark: SparkSession, archive_path: str) -> DataFrame:
    """Replay the message log and return the latest reading per server and metric."""
    return latest_reading_table(
        replay_log(spark, archive_path, start_latest_readings)
    ).read()


def throughput_table(job: StreamJob) -> KeyedTable:
    schema = (
        "topic string, partition_no bigint, minute_start timestamp, "
        "messages bigint, payload_bytes bigint, max_payload_bytes bigint"
    )
    return job.keyed_table(
        "throughput", schema, ["topic", "partition_no", "minute_start"]
    )


def start_throughput(topics: Topics, job: StreamJob) -> StreamingQuery:
    """Upsert message and byte counts per partition and arrival minute for all topics."""
    payload_bytes = coalesce(octet_length("payload"), lit(0)).cast("long")
    minute_start = bucket_start(unix_seconds("logged_at"), MINUTE).alias("minute_start")
    throughput = (
        topics.subscribe(job.spark)
        .groupBy("topic", "partition_no", minute_start)
        .agg(
            count("*").alias("messages"),
            F.sum(payload_bytes).alias("payload_bytes"),
            F.max(payload_bytes).alias("max_payload_bytes"),
        )
    )
    return job.start_upserting(throughput, throughput_table(job))


def read_throughput(job: StreamJob) -> DataFrame:
    """Read the throughput table and add each partition's share of its topic's messages per minute.

    The share is computed on read because any new message would change it.
    """
    topic_total = F.sum("messages").over(Window.partitionBy("topic", "minute_start"))
    return (
        throughput_table(job)
        .read()
        .withColumn("topic_share", col("messages") / topic_total)
    )


def stream_topic_throughput(spark: SparkSession, archive_path: str) -> DataFrame:
    """Return message and byte counts per topic, partition and minute, with `topic_share` to show partition skew."""
    return read_throughput(replay_log(spark, archive_path, start_throughput))


def landed_statistics_table(job: StreamJob) -> KeyedTable:
    schema = "feed string, server_id string, minute_no bigint, readings bigint, avg_reading double, max_reading double"
    return job.keyed_table(
        "landed_statistics", schema, ["feed", "server_id", "minute_no"]
    )


def _read_feed_stream(
    spark: SparkSession, landed_folder: str, feed: Feed, line_breaks_in_cells: bool
) -> DataFrame:
    raw_rows = read_cell_stream(
        spark,
        ensure_folder(spark, feed_folder(landed_folder, feed)),
        feed,
        line_breaks_in_cells,
    )
    well_formed = raw_rows.filter(col(CORRUPT_RECORD_COLUMN).isNull())
    return clean_server_rows(
        well_formed, sec=clock_seconds(col("ts")), reading=reading(col(feed.metrics[0]))
    ).dropna()


def start_landed_statistics(
    landed_folder: str, job: StreamJob, line_breaks_in_cells: bool = False
) -> StreamingQuery:
    """Aggregate each CSV file that lands in the consumers' folders into per-minute statistics, exactly once.

    Unless `line_breaks_in_cells` is set, lines are parsed independently so an unbalanced quote corrupts only one record.
    """
    feeds = {
        feed.name: _read_feed_stream(
            job.spark, landed_folder, feed, line_breaks_in_cells
        )
        for feed in FEEDS
    }
    readings = union_feeds(feeds)
    statistics = readings.groupBy(
        "feed", "server_id", bucket_index(col("sec"), MINUTE).alias("minute_no")
    ).agg(
        count("*").alias("readings"),
        avg("reading").alias("avg_reading"),
        F.max("reading").alias("max_reading"),
    )
    return job.start_upserting(statistics, landed_statistics_table(job))


def stream_landed_files(spark: SparkSession, archive_path: str) -> DataFrame:
    """Replay the landed files as a stream and return per-minute statistics for each feed and server."""
    return landed_statistics_table(
        replay_landed_files(spark, archive_path, start_landed_statistics)
    ).read()
