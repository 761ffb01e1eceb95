"""Dry runs that preview producer and consumer output without writing anything."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rackpulse.functions.readings import reading
from rackpulse.model import FEEDS, METRICS, SOURCE_COLUMNS
from rackpulse.operators.messages import (
    POSITION_COLUMNS,
    encode_messages,
    is_sendable,
    route_messages,
)
from rackpulse.plans.ingest.publishing import decode_published_messages
from rackpulse.sources.archive import read_messages, read_table


def metrics_scan(spark: SparkSession, archive: str) -> DataFrame:
    """Parse each source row's metrics as numbers and flag whether the producer would send it."""
    readings = (reading(col(metric)).alias(metric) for metric in METRICS)
    source = read_table(spark, archive, "server_metrics")
    return source.select("ts", "server_id", *readings, is_sendable().alias("sendable"))


def topic_fanout(spark: SparkSession, archive: str) -> DataFrame:
    """Preview the decoded content of the four messages that each sendable source row would produce."""
    return decode_published_messages(
        encode_messages(read_table(spark, archive, "server_metrics"))
    ).drop("payload")


def topic_route(spark: SparkSession, archive: str) -> DataFrame:
    """Return each retained metric message with its target feed and fields, or its rejection reason."""
    routed = route_messages(read_messages(spark, archive), FEEDS)
    return routed.select(*POSITION_COLUMNS, "feed", "reason", *SOURCE_COLUMNS)
