"""Deduplicate messages that were resent by producer retries."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, sha2, unhex
from pyspark.sql.streaming import StreamingQuery

from rackpulse.model import FEEDS
from rackpulse.sources.tables import AppendTable
from rackpulse.sources.topics import Topics
from rackpulse.streaming.job import StreamJob
from rackpulse.streaming.replay import replay_log

_DEDUP_KEY = ["topic", "digest"]


def unique_message_table(job: StreamJob) -> AppendTable:
    return job.append_table(
        "unique_messages",
        "topic string, payload string, partition_no bigint, offset_no bigint",
    )


def start_dropping_resent(topics: Topics, job: StreamJob) -> StreamingQuery:
    """Append each distinct (topic, payload) in the first batch that contains it, however far apart duplicates arrive.

    The state stores only the topic and the payload's SHA-256. Each Arrow batch is deduplicated before the
    shuffle, so that a heavily retried message does not become a hot key and overload a single stateful task.
    """

    def deduplicate_within_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(
                {
                    "topic": batch["topic"],
                    "digest": batch["digest"],
                    "row": np.arange(len(batch)),
                }
            )
            first_occurrences = indexed_keys.group_by(
                _DEDUP_KEY, use_threads=False
            ).aggregate([("row", "min")])
            yield batch.take(first_occurrences["row_min"].combine_chunks())

    messages = (
        topics.subscribe(job.spark, FEEDS)
        .filter(col("payload").isNotNull())
        .drop("logged_at")
    )
    hashed = messages.withColumn("digest", unhex(sha2("payload", 256)))
    deduplicated = hashed.mapInArrow(
        deduplicate_within_batches, hashed.schema
    ).dropDuplicates(_DEDUP_KEY)
    return job.start_appending(deduplicated.drop("digest"), unique_message_table(job))


def stream_drop_resent(spark: SparkSession, archive: str) -> DataFrame:
    """Replay the log and return the metric messages with duplicates from producer retries removed."""
    return unique_message_table(
        replay_log(spark, archive, start_dropping_resent)
    ).read()
