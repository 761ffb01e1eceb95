"""Producer that publishes each row of the wide source file as one message per metric topic."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json

from rackpulse.functions.readings import finite
from rackpulse.model import FEEDS, METRICS, SOURCE_COLUMNS, Feed
from rackpulse.operators.messages import (
    encode_messages,
    is_sendable,
    recover_unsendable_rows,
)
from rackpulse.session import observe_row_count
from rackpulse.sources.csv_files import read_source_csv, write_csv
from rackpulse.sources.exports import exported_source
from rackpulse.sources.filesystem import full_path, parent_folder
from rackpulse.sources.topics import FolderTopics, Topics
from rackpulse.sources.workspace import create_result_folder

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PublishResult:
    rows_read: int
    quarantined: int


def publish_source(
    spark: SparkSession,
    source_path: str,
    topics: Topics,
    quarantine_folder: str,
    feeds: tuple[Feed, ...] = FEEDS,
    line_breaks_in_cells: bool = False,
) -> PublishResult:
    """Publish the source file, blocking until all messages are written and raising on failure.

    Rows with a non-numeric metric are written to the quarantine folder in the source format, so they
    can be corrected and published later. This happens before any message is visible to subscribers.
    `FolderTopics` stages its messages until then, so a single scan of the source produces both outputs.
    A broker does not stage messages, so it requires one scan per output.
    """
    if full_path(spark, quarantine_folder) in (
        full_path(spark, source_path),
        parent_folder(spark, source_path),
    ):
        raise FileExistsError(
            f"{quarantine_folder} holds the source, which the quarantine would replace"
        )
    source = read_source_csv(spark, source_path, line_breaks_in_cells)
    observed_source, get_source_count = observe_row_count(source)
    quarantined_count = 0

    def quarantine_rows(df: DataFrame) -> None:
        nonlocal quarantined_count
        unsendable, get_unsendable_count = observe_row_count(df.filter(~is_sendable()))
        write_csv(unsendable, quarantine_folder, header=True)
        quarantined_count = get_unsendable_count()

    if isinstance(topics, FolderTopics):
        messages = encode_messages(observed_source, feeds, keep_unsendable=True)
        topics.publish(
            messages,
            set_aside=lambda rejected: quarantine_rows(
                recover_unsendable_rows(rejected)
            ),
        )
    else:
        quarantine_rows(observed_source)
        topics.publish(encode_messages(source, feeds))
    log.info(
        "read %d source rows and quarantined %d", get_source_count(), quarantined_count
    )
    return PublishResult(get_source_count(), quarantined_count)


def decode_published_messages(messages: DataFrame) -> DataFrame:
    """Decode JSON payloads into the source columns. The messages come from this producer and need no validation."""
    schema = ", ".join(
        f"{name} {'double' if name in METRICS else 'string'}" for name in SOURCE_COLUMNS
    )
    decoded = messages.withColumn("sample", from_json("payload", schema))
    readings = (finite(col("sample")[metric]).alias(metric) for metric in METRICS)
    return decoded.select(
        "topic", "sample.ts", "sample.server_id", *readings, "payload"
    )


def publish_metric_messages(spark: SparkSession, archive: str) -> DataFrame:
    """Publish the wide source file to the four topics and return the decoded messages that subscribers will receive."""
    folder = create_result_folder(spark)
    topics = FolderTopics(f"{folder}/topics")
    with exported_source(spark, archive) as (source_path, is_multiline):
        publish_source(
            spark,
            source_path,
            topics,
            f"{folder}/unsendable",
            line_breaks_in_cells=is_multiline,
        )
    return decode_published_messages(topics.read(spark))
