"""Topic partition statistics, derived from the message log rather than from broker metadata."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from rackpulse.functions.rules import first_match
from rackpulse.model import GROUPS, get_topics
from rackpulse.sources.archive import read_table


def describe_partitions(messages: DataFrame) -> DataFrame:
    """Return each topic partition's message count, offsets, log times and consumer group, without reading payloads."""
    first_offset = F.min("offset_no")
    last_offset = F.max("offset_no")
    consumer_group = first_match(
        (col("topic").isin(get_topics(group.feeds)), group.name) for group in GROUPS
    )
    return messages.groupBy("topic", "partition_no").agg(
        consumer_group.alias("group_name"),
        count("*").alias("messages"),
        first_offset.alias("first_offset"),
        last_offset.alias("last_offset"),
        (last_offset - first_offset + 1 - count("*")).alias("missing_offsets"),
        F.min("logged_at").alias("first_logged_at"),
        F.max("logged_at").alias("last_logged_at"),
    )


def topic_partition_summary(spark: SparkSession, archive: str) -> DataFrame:
    """Report the retained offset range of every topic partition, and which topics have no consumer group."""
    return describe_partitions(read_table(spark, archive, "topic_messages"))
