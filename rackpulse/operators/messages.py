"""Encode samples as topic messages and decode them. All transformations support batch and streaming DataFrames."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    from_json,
    inline,
    lit,
    struct,
    to_json,
    when,
)

from rackpulse.functions.clock import clock_seconds
from rackpulse.functions.names import clean_name, null_if_empty
from rackpulse.functions.payloads import (
    close_json_object,
    has_keys,
    open_json_object,
    parse_with_sentinel,
    unwrap_parsed_object,
)
from rackpulse.functions.readings import parse_number, reading, is_numeric_string
from rackpulse.functions.rules import all_of, first_match
from rackpulse.model import (
    FEEDS,
    METRICS,
    SOURCE_COLUMNS,
    Feed,
    get_metrics,
    get_topics,
)
from rackpulse.operators.cleaning import with_columns_no_pushdown

POSITION_COLUMNS = ("topic", "partition_no", "offset_no")
ARRIVAL_ORDER = ("logged_at", "partition_no", "offset_no")


def is_sendable() -> Column:
    """Return whether all five metric values of a source row are numeric."""
    return all_of(is_numeric_string(col(metric)) for metric in METRICS)


def _build_message(topic: str | None, payload: Column) -> Column:
    return struct(lit(topic).alias("topic"), payload.alias("payload"))


def encode_messages(
    source_df: DataFrame, feeds: tuple[Feed, ...] = FEEDS, keep_unsendable: bool = False
) -> DataFrame:
    """Emit one `topic` and JSON `payload` per sendable source row and feed, without a shuffle.

    With `keep_unsendable`, each unsendable row emits one null-topic message for `recover_unsendable_rows` to restore.
    """
    key_columns = {name: null_if_empty(col(name)) for name in ("ts", "server_id")}
    normalized_df = source_df.withColumns(
        {"cells": struct(*SOURCE_COLUMNS), **key_columns}
    )
    metric_columns = {metric: parse_number(col(metric)) for metric in METRICS}
    parsed_df = with_columns_no_pushdown(
        normalized_df, opening=open_json_object("ts", "server_id"), **metric_columns
    )
    messages = when(
        all_of(col(metric).isNotNull() for metric in METRICS),
        array(
            *(
                _build_message(
                    feed.topic, close_json_object(col("opening"), feed.metrics)
                )
                for feed in feeds
            )
        ),
    )
    if keep_unsendable:
        messages = messages.otherwise(array(_build_message(None, to_json("cells"))))
    return parsed_df.select(inline(messages))


def recover_unsendable_rows(messages: DataFrame) -> DataFrame:
    """Restore the original source rows from the null-topic messages emitted by `encode_messages`."""
    schema = ", ".join(f"{name} string" for name in SOURCE_COLUMNS)
    return messages.select(inline(array(from_json("payload", schema))))


def filter_by_feeds(messages: DataFrame, feeds: tuple[Feed, ...]) -> DataFrame:
    return messages.filter(col("topic").isin(get_topics(feeds)))


def value_by_topic(
    get_value: Callable[[Feed], object], feeds: tuple[Feed, ...] = FEEDS
) -> Column:
    """Return `get_value(feed)` for the feed matching the message's topic, or null if none matches."""
    return first_match((col("topic") == feed.topic, get_value(feed)) for feed in feeds)


def with_parsed_payload(messages: DataFrame, schema: str) -> DataFrame:
    """Parse the payload once into a `members` struct or map, which is null unless it is a single JSON object."""
    parsed_df = messages.withColumn(
        "members", parse_with_sentinel(col("payload"), schema)
    )
    return with_columns_no_pushdown(
        parsed_df, members=unwrap_parsed_object(col("members"), col("payload"))
    )


def with_payload_fields(messages: DataFrame, metrics: Sequence[str] = ()) -> DataFrame:
    """Add `is_object`, plus the payload's `ts`, `server_id` and `metrics` as string columns."""
    fields = ", ".join(f"{name}: string" for name in ("ts", "server_id", *metrics))
    decoded_df = with_parsed_payload(messages, f"struct<{fields}>")
    return decoded_df.select(
        *messages.columns, col("members").isNotNull().alias("is_object"), "members.*"
    )


def parse_topic_readings(metrics: Sequence[str]) -> dict[str, Column]:
    """Parse each metric, quoted or not, as a finite number on its own topic. Requires `with_payload_fields`."""
    return {
        metric: when(col("topic") == feed.topic, reading(col(metric)))
        for feed in FEEDS
        for metric in feed.metrics
        if metric in metrics
    }


def decode_failure_reason(feeds: tuple[Feed, ...]) -> Column:
    """Return why the payload violates its topic's schema, or null if it is valid. Requires `with_payload_fields`."""

    def is_missing_key(feed: Feed) -> Column:
        # A null field may be an explicit null or a missing key, so only those rare payloads are parsed again.
        all_non_null = all_of(col(name).isNotNull() for name in feed.fields)
        return ~all_non_null & ~has_keys(col("payload"), feed.fields)

    return first_match(
        [
            (null_if_empty(col("payload")).isNull(), "empty"),
            (~col("is_object"), "not_object"),
            (value_by_topic(is_missing_key, feeds), "missing_key"),
        ]
    )


def route_messages(messages: DataFrame, feeds: tuple[Feed, ...]) -> DataFrame:
    """Filter messages to `feeds` and add `feed`, the decoded fields, and a `reason` for any decode failure."""
    metrics = get_metrics(feeds)
    return with_payload_fields(filter_by_feeds(messages, feeds), metrics).withColumns(
        {
            "feed": value_by_topic(lambda feed: feed.name, feeds),
            "reason": decode_failure_reason(feeds),
            **{name: null_if_empty(col(name)) for name in ("ts", "server_id")},
            **parse_topic_readings(metrics),
        }
    )


def with_sample_columns(messages: DataFrame, metrics: Sequence[str] = ()) -> DataFrame:
    """Add each message's normalized `server_id`, `sec` and finite `metrics`. Missing values are null."""
    samples = with_columns_no_pushdown(
        with_payload_fields(messages, metrics),
        server_id=clean_name(col("server_id")),
        sec=clock_seconds(col("ts")),
        **parse_topic_readings(metrics),
    )
    return samples.drop("is_object", "ts")


def extract_samples(messages: DataFrame, metrics: Sequence[str] = ()) -> DataFrame:
    """Apply `with_sample_columns` and keep the messages with a non-null `server_id` and `sec`."""
    return with_sample_columns(messages, metrics).filter(
        col("server_id").isNotNull() & col("sec").isNotNull()
    )


def extract_feed_samples(
    messages: DataFrame, feeds: tuple[Feed, ...], metrics: Sequence[str]
) -> DataFrame:
    """Extract the samples for `feeds` and add a `feed` column, matching the layout of the unioned landing tables."""
    samples = extract_samples(filter_by_feeds(messages, feeds), metrics)
    return samples.withColumn("feed", value_by_topic(lambda feed: feed.name, feeds))


def extract_readings(messages: DataFrame, feed: Feed) -> DataFrame:
    """Extract the feed's samples that have a finite value for its first metric."""
    metric = feed.metrics[0]
    return extract_samples(filter_by_feeds(messages, (feed,)), [metric]).filter(
        col(metric).isNotNull()
    )
