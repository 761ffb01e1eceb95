"""Resume stopped consumer groups from their last committed offsets."""

import itertools
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.streaming import StreamingQuery

from rackpulse.model import GROUPS, ConsumerGroup, get_topics
from rackpulse.operators.cleaning import union_tables
from rackpulse.operators.messages import POSITION_COLUMNS, filter_by_feeds
from rackpulse.sources.archive import read_table
from rackpulse.sources.tables import AppendTable, is_complete
from rackpulse.sources.topics import Topics
from rackpulse.streaming.job import StreamJob
from rackpulse.streaming.replay import replay_log

_PARTITION_KEY = ["topic", "partition_no"]

# The Kafka connector's sentinel value for the earliest retained offset of a partition.
_EARLIEST_OFFSET = -2


def delivered_table(job: StreamJob, group: ConsumerGroup) -> AppendTable:
    schema = "topic string, partition_no bigint, offset_no bigint, group_name string, resumed_from bigint, payload string"
    return job.append_table(f"{group.name}/messages", schema)


def offset_table(job: StreamJob, group: ConsumerGroup) -> AppendTable:
    """Return the offset table, whose batch n holds each partition's starting offset for batch n of delivered messages."""
    schema = (
        "topic string, partition_no bigint, resumed_from bigint, next_offset bigint"
    )
    return job.append_table(f"{group.name}/positions", schema)


def get_committed_offsets(commits: DataFrame, group: ConsumerGroup) -> DataFrame:
    """Return the group's latest commit per partition, even if an earlier commit had a higher offset."""
    latest_offset = max_by("next_offset", struct("committed_at", "next_offset"))
    group_commits = filter_by_feeds(
        commits.filter(col("group_name") == group.name), group.feeds
    )
    return group_commits.groupBy(*_PARTITION_KEY).agg(
        latest_offset.alias("resumed_from"), latest_offset.alias("next_offset")
    )


def starting_offsets(
    commits: DataFrame, group: ConsumerGroup, num_partitions: int
) -> dict[str, dict[int, int]]:
    """Build the starting offsets for the group's topics. The Kafka source requires an offset for every partition."""
    offsets = {
        topic: dict.fromkeys(range(num_partitions), _EARLIEST_OFFSET)
        for topic in get_topics(group.feeds)
    }
    committed_offsets = get_committed_offsets(commits, group).filter(
        col("partition_no").between(0, num_partitions - 1)
    )
    for row in committed_offsets.take(num_partitions * len(offsets)):
        offsets[row.topic][row.partition_no] = max(row.next_offset, 0)
    return offsets


def advance_offsets(offsets: DataFrame, delivered: DataFrame) -> DataFrame:
    """Advance each partition's offset past the delivered messages."""
    candidate_offsets = union_tables(
        offsets, delivered.withColumn("next_offset", col("offset_no") + 1)
    )
    return candidate_offsets.groupBy(*_PARTITION_KEY).agg(
        *(F.max(name).alias(name) for name in ("resumed_from", "next_offset"))
    )


def start_resuming(
    topics: Topics, job: StreamJob, group: ConsumerGroup, commits: DataFrame
) -> StreamingQuery:
    """Append the messages at or after the group's stored offsets to its output, then advance the offsets.

    The stored offsets determine what is delivered, so delivery remains exactly-once even if the checkpoint
    is lost. As on any broker, a partition's offsets must increase from one batch to the next. `commits`
    is used only on the first start.
    """
    message_sink = delivered_table(job, group)
    offset_store = offset_table(job, group)
    batch_ids = itertools.count(message_sink.next_number())

    def save_offsets(batch_id: int) -> None:
        """Write each partition's starting offset for `batch_id`, unless already written."""
        if is_complete(job.spark, offset_store.folder, batch_id):
            return
        if batch_id == 0:
            offset_store.append(0, get_committed_offsets(commits, group))
        else:
            offset_store.append(
                batch_id,
                advance_offsets(
                    offset_store.read_last(before=batch_id),
                    message_sink.read_last(before=batch_id),
                ),
            )

    def process_batch(messages: DataFrame, _: int) -> None:
        batch_id = next(batch_ids)
        save_offsets(batch_id)
        with_offsets = messages.join(
            offset_store.read_last(before=batch_id + 1), _PARTITION_KEY, "left"
        )
        unconsumed = with_offsets.filter(
            col("next_offset").isNull() | (col("offset_no") >= col("next_offset"))
        )
        with_group_name = unconsumed.withColumn("group_name", lit(group.name))
        message_sink.append(
            batch_id,
            with_group_name.select(
                *POSITION_COLUMNS, "group_name", "resumed_from", "payload"
            ),
        )
        save_offsets(batch_id + 1)

    return job.for_group(group).start(
        topics.subscribe(job.spark, group.feeds), process_batch, numbered_folders=[]
    )


def resume_from_committed_offsets(spark: SparkSession, archive: str) -> DataFrame:
    """Replay the log and return exactly the messages that the two stopped consumer groups had not yet consumed."""
    commits = read_table(spark, archive, "offset_commits")
    query_starters = (
        partial(start_resuming, group=group, commits=commits) for group in GROUPS
    )
    job = replay_log(spark, archive, *query_starters, bytes_per_batch=None)
    return union_tables(*(delivered_table(job, group).read() for group in GROUPS))
