"""Landing consumers: each group decodes its topics and writes them as headerless CSV, one folder per feed."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when
from pyspark.sql.streaming import StreamingQuery

from rackpulse.model import CPU_MEM_GROUP, NET_DISK_GROUP, ConsumerGroup, get_metrics
from rackpulse.operators.cleaning import union_feeds
from rackpulse.operators.messages import POSITION_COLUMNS, route_messages
from rackpulse.session import cached
from rackpulse.sources.csv_files import WRITE_OPTIONS, feed_folder, read_csv
from rackpulse.sources.filesystem import ensure_folder
from rackpulse.sources.screening import publish_screened
from rackpulse.sources.tables import AppendTable, publish_batch
from rackpulse.sources.topics import Topics
from rackpulse.streaming.job import StreamJob
from rackpulse.streaming.replay import replay_log


def undecodable_table(job: StreamJob, group: ConsumerGroup) -> AppendTable:
    schema = "topic string, partition_no bigint, offset_no bigint, reason string, payload string"
    return job.append_table(f"undecodable/{group.name}", schema)


def start_landing(
    topics: Topics, job: StreamJob, group: ConsumerGroup, screened: bool = False
) -> StreamingQuery:
    """Land the group's topics as CSV. Rows are readable as soon as their batch completes.

    Undecodable messages go to a dead-letter table and never fail the query.
    With `screened`, rows that may lack a timestamp or server ID are written to separate files.
    """
    folders = {
        feed: ensure_folder(job.spark, feed_folder(job.output, feed))
        for feed in group.feeds
    }
    dead_letter_sink = undecodable_table(job, group)
    decode_failed = col("reason").isNotNull()

    def process_batch(routed: DataFrame, batch_id: int) -> None:
        with cached(routed):
            for feed, folder in folders.items():
                rows = routed.filter(
                    ~decode_failed & (col("feed") == feed.name)
                ).select(*feed.fields)
                if screened:
                    publish_screened(rows, folder, batch_id)
                else:
                    publish_batch(rows, folder, batch_id, "csv", **WRITE_OPTIONS)
            dead_letter_sink.append(
                batch_id,
                routed.filter(decode_failed).select(
                    *POSITION_COLUMNS, "reason", "payload"
                ),
            )

    routed = route_messages(topics.subscribe(job.spark, group.feeds), group.feeds)
    pruned = routed.withColumn("payload", when(decode_failed, col("payload")))
    return job.for_group(group).start(pruned, process_batch, list(folders.values()))


def read_landed(job: StreamJob, group: ConsumerGroup) -> DataFrame:
    """Read the group's landed rows with a `feed` column, preserving the precision they were written with."""
    tables = {
        feed.name: read_csv(
            job.spark,
            feed_folder(job.output, feed),
            feed.csv_schema(reading_type="double"),
            line_breaks_in_cells=True,
        )
        for feed in group.feeds
    }
    return union_feeds(tables).select(
        "feed", "ts", "server_id", *get_metrics(group.feeds)
    )


def _land_archived_log(
    spark: SparkSession, archive: str, group: ConsumerGroup
) -> DataFrame:
    return read_landed(
        replay_log(spark, archive, partial(start_landing, group=group)), group
    )


def land_cpu_mem_topics(spark: SparkSession, archive: str) -> DataFrame:
    """Stream the CPU and memory topics to CSV and return the rows read back from those files."""
    landed = _land_archived_log(spark, archive, CPU_MEM_GROUP)
    return landed.select(
        "feed", "ts", "server_id", coalesce("cpu_pct", "mem_pct").alias("reading")
    )


def land_net_disk_topics(spark: SparkSession, archive: str) -> DataFrame:
    """Stream the network and disk topics to CSV and return the rows read back from those files."""
    return _land_archived_log(spark, archive, NET_DISK_GROUP)
