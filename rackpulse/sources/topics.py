"""Metric topics backed by a Kafka cluster or a shared folder.

Both backends accept rows of `topic` and `payload`, and give subscribers a stream of `topic`,
`partition_no`, `offset_no`, `logged_at` and `payload`, so jobs are independent of the backend.
"""

import json
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    current_timestamp,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from rackpulse.model import FEEDS, Feed, get_topics
from rackpulse.session import unsorted_writes
from rackpulse.sources.archive import SCHEMAS
from rackpulse.sources.filesystem import ensure_folder, move_into_place, parent_folder
from rackpulse.sources.tables import next_batch_number, publish_batch

# Delivery settings for the metrics producer.
PRODUCER_OPTIONS = {
    "kafka.acks": "all",
    "kafka.retries": "3",
    "kafka.linger.ms": "5",
    "kafka.batch.size": "16384",
    "kafka.compression.type": "gzip",
}

_KAFKA_SCHEME = "kafka://"

# Partition column that splits a published batch into one folder per topic.
DESTINATION = "destination"
_OTHER, _WITHHELD = "other", "withheld"
_DESTINATIONS = (*get_topics(FEEDS), _OTHER, _WITHHELD)

# Each task buffers one row group per destination. This size keeps the total below Parquet's 128 MB row group default.
_FILE_OPTIONS = {"partitionBy": DESTINATION, "parquet.block.size": 16 * 1024**2}

# The low bits of monotonically_increasing_id hold the row number within a partition.
_ROW_NUMBER_BITS = 33


@dataclass(frozen=True)
class KafkaTopics:
    """Topics on a Kafka cluster, accessed through Spark's Kafka connector with at-least-once delivery."""

    servers: str
    messages_per_batch: int | None = None
    starting_offsets: Mapping[str, Mapping[int, int]] | None = None

    def writer_options(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **PRODUCER_OPTIONS}

    def reader_options(self, feeds: tuple[Feed, ...] | None) -> dict[str, str]:
        subscription = (
            {"subscribe": ",".join(get_topics(feeds))}
            if feeds
            else {"subscribePattern": "[^_].*"}
        )
        rate_limit = (
            {"maxOffsetsPerTrigger": str(self.messages_per_batch)}
            if self.messages_per_batch
            else {}
        )
        offset_options = {"startingOffsets": "earliest"}
        if self.starting_offsets:
            # A committed offset may be older than the broker's earliest retained message.
            offset_options = {
                "startingOffsets": json.dumps(self.starting_offsets),
                "failOnDataLoss": "false",
            }
        return {
            "kafka.bootstrap.servers": self.servers,
            **offset_options,
            **subscription,
            **rate_limit,
        }

    def publish(self, messages: DataFrame) -> None:
        records = messages.select("topic", col("payload").alias("value"))
        records.write.format("kafka").options(**self.writer_options()).save()

    def subscribe(
        self, spark: SparkSession, feeds: tuple[Feed, ...] | None = None
    ) -> DataFrame:
        """Stream the feeds' topics, or all topics. A new query starts at `starting_offsets` (default: earliest)."""
        return from_kafka_records(
            spark.readStream.format("kafka")
            .options(**self.reader_options(feeds))
            .load()
        )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Map the Kafka connector's columns to the message log schema."""
    return records.select(
        "topic",
        col("partition").cast("long").alias("partition_no"),
        col("offset").alias("offset_no"),
        col("timestamp").alias("logged_at"),
        col("value").cast("string").alias("payload"),
    )


def with_destination(messages: DataFrame, withholding: bool = False) -> DataFrame:
    """Add the partition column: one partition per metric topic, and a shared one for other, arbitrarily named topics.

    If `withholding` is set, messages with a null topic go to a separate quarantine partition.
    """
    topic = col("topic")
    destination = when(topic.isin(get_topics(FEEDS)), topic).when(
        topic.isNull() & lit(withholding), _WITHHELD
    )
    return messages.withColumn(DESTINATION, destination.otherwise(_OTHER))


def _stream_files(
    spark: SparkSession, pattern: str, bytes_per_batch: int | None
) -> DataFrame:
    rate_limit = {"maxBytesPerTrigger": str(bytes_per_batch)} if bytes_per_batch else {}
    return (
        spark.readStream.schema(SCHEMAS["topic_messages"])
        .options(**rate_limit)
        .parquet(pattern)
    )


@dataclass(frozen=True)
class FolderTopics:
    """Topics stored as Parquet files, for bulk loads and deployments without a broker.

    Each publish writes a numbered batch partitioned by topic, so a subscriber never reads files
    from other topics or from uncommitted batches. `bytes_per_batch` splits a backlog into
    micro-batches, oldest files first, which preserves message order within each published partition.
    """

    folder: str
    bytes_per_batch: int | None = None

    def publications(self, spark: SparkSession) -> int:
        """Return the number of committed batches."""
        return next_batch_number(spark, self.folder)

    def publish(
        self, messages: DataFrame, set_aside: Callable[[DataFrame], None] | None = None
    ) -> None:
        """Publish new messages. Each write task acts as a topic partition whose offsets increase across batches.

        If given, `set_aside` receives the messages with a null topic. The rest are published after it returns.
        """
        base_offset = self.publications(messages.sparkSession) << _ROW_NUMBER_BITS
        row_number = monotonically_increasing_id().bitwiseAND(
            (1 << _ROW_NUMBER_BITS) - 1
        )
        self.append(
            messages.select(
                "topic",
                spark_partition_id().cast("long").alias("partition_no"),
                (row_number + base_offset).alias("offset_no"),
                current_timestamp().alias("logged_at"),
                "payload",
            ),
            set_aside,
        )

    def append(
        self,
        logged_messages: DataFrame,
        set_aside: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Like `publish`, but for messages that already have a partition, offset and log timestamp."""
        spark = logged_messages.sparkSession

        def quarantine_messages(batch_folder: str) -> None:
            quarantine_path = f"{parent_folder(spark, batch_folder)}/{_WITHHELD}"
            move_into_place(
                spark,
                ensure_folder(spark, f"{batch_folder}/{DESTINATION}={_WITHHELD}"),
                quarantine_path,
            )
            set_aside(
                spark.read.schema(SCHEMAS["topic_messages"]).parquet(quarantine_path)
            )

        routed_df = with_destination(logged_messages, withholding=bool(set_aside))
        batch_number = self.publications(spark)
        with unsorted_writes(spark, len(_DESTINATIONS)):
            publish_batch(
                routed_df,
                self.folder,
                batch_number,
                before_rename=quarantine_messages if set_aside else None,
                **_FILE_OPTIONS,
            )

    def subscribe(
        self, spark: SparkSession, feeds: tuple[Feed, ...] | None = None
    ) -> DataFrame:
        """Stream the feeds' topics, or all topics. A new query starts at the earliest batch."""
        destination_glob = "{" + ",".join(get_topics(feeds)) + "}" if feeds else "*"
        return _stream_files(
            spark,
            f"{self.folder}/batch=*/{DESTINATION}={destination_glob}",
            self.bytes_per_batch,
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all published messages as a batch DataFrame."""
        return spark.read.schema(SCHEMAS["topic_messages"]).parquet(
            self.folder, recursiveFileLookup=True
        )


@dataclass(frozen=True)
class ArchivedLog:
    """A read-only archived message log that supports subscribing but not publishing."""

    path: str
    bytes_per_batch: int | None = None

    def subscribe(
        self, spark: SparkSession, feeds: tuple[Feed, ...] | None = None
    ) -> DataFrame:
        # The file stream source treats a plain path as a folder. A glob pattern can also match a single file.
        parent, name = self.path.rsplit("/", 1)
        messages = _stream_files(spark, f"{parent}/{{{name}}}", self.bytes_per_batch)
        return (
            messages.filter(col("topic").isin(get_topics(feeds))) if feeds else messages
        )


Topics = KafkaTopics | FolderTopics | ArchivedLog


def open_topics(address: str, batch_limit: int | None = None) -> Topics:
    """Return the Kafka backend for a `kafka://host:port[,host:port]` address, and the folder backend otherwise.

    `batch_limit` caps a subscriber's micro-batch size, in messages for Kafka and in bytes for a folder.
    """
    if address.startswith(_KAFKA_SCHEME):
        return KafkaTopics(address.removeprefix(_KAFKA_SCHEME), batch_limit)
    return FolderTopics(address, batch_limit)
