"""Payload validation and schema drift detection for topic messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    lit,
    map_keys,
    posexplode,
    reverse,
    size,
    substr,
    when,
)

from rackpulse.functions.clock import is_time_string
from rackpulse.functions.payloads import json_type, prefix_json_strings
from rackpulse.functions.readings import reading
from rackpulse.functions.rules import any_of, first_match
from rackpulse.model import FEEDS, METRICS, get_topics
from rackpulse.operators.cleaning import with_columns_no_pushdown
from rackpulse.operators.messages import (
    POSITION_COLUMNS,
    value_by_topic,
    decode_failure_reason,
    with_payload_fields,
    with_parsed_payload,
)
from rackpulse.sources.archive import read_messages
from rackpulse.sources.tables import replace_table
from rackpulse.sources.workspace import create_result_folder


def find_dead_letters(messages: DataFrame) -> DataFrame:
    """Return the position, first failure `reason` and payload of every message that is not a valid sample."""
    validation_error = first_match(
        [
            (~is_time_string(col("ts")).eqNullSafe(True), "bad_time"),
            (~col("server_id").rlike(r"\S").eqNullSafe(True), "no_server"),
            (
                value_by_topic(
                    lambda feed: any_of(
                        reading(col(name)).isNull() for name in feed.metrics
                    )
                ),
                "bad_reading",
            ),
        ]
    )
    unknown_topic = when(~col("topic").isin(get_topics(FEEDS)), "unknown_topic")
    reason = coalesce(unknown_topic, decode_failure_reason(FEEDS), validation_error)
    checked_df = with_columns_no_pushdown(
        with_payload_fields(messages, METRICS), reason=reason
    )
    return checked_df.filter(col("reason").isNotNull()).select(
        *POSITION_COLUMNS, "reason", "payload"
    )


def message_dead_letters(spark: SparkSession, archive: str) -> DataFrame:
    """Write every invalid message to the dead-letter table with its position and reason, for repair and replay."""
    return replace_table(
        find_dead_letters(read_messages(spark, archive)), create_result_folder(spark)
    )


def profile_payload_fields(messages: DataFrame) -> DataFrame:
    """Return the message count, first log time and an `expected` flag per topic, top-level key and JSON type."""
    prefixed_df = messages.withColumn("payload", prefix_json_strings(col("payload")))
    payload_fields = with_parsed_payload(prefixed_df, "map<string, string>").select(
        "topic",
        "logged_at",
        reverse(map_keys("members")).alias("keys_backwards"),
        posexplode("members").alias("index", "key", "value"),
    )
    last_index = size("keys_backwards") - array_position("keys_backwards", col("key"))
    field_stats = (
        payload_fields.filter(col("index") == last_index)
        .groupBy(
            "topic",
            substr("key", lit(2)).alias("field_name"),
            json_type(col("value")).alias("json_type"),
        )
        .agg(count("*").alias("messages"), F.min("logged_at").alias("first_logged_at"))
    )
    field = col("field_name")
    declared_type = value_by_topic(
        lambda feed: when(field.isin(*feed.metrics), "number").when(
            field.isin(*feed.fields), "string"
        )
    )
    return field_stats.withColumn(
        "expected", declared_type.eqNullSafe(col("json_type"))
    )


def message_schema_drift(spark: SparkSession, archive: str) -> DataFrame:
    """Report the fields and value types observed on each topic, and when unexpected ones first appeared."""
    return profile_payload_fields(read_messages(spark, archive))
