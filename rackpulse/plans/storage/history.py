"""Persistent history of timestamped readings, loaded from the message log in daily increments.

Each sample date has its own table. A load upserts only readings that are new or arrived later than the stored ones,
so loads are idempotent, order-independent and safe to interrupt. Dates without changes are left untouched.
"""

from collections.abc import Sequence
from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from rackpulse.functions.clock import infer_sample_timestamp, utc_date
from rackpulse.functions.rules import any_of
from rackpulse.model import FEEDS, METRICS
from rackpulse.operators.cleaning import unpivot_metrics, union_tables
from rackpulse.operators.messages import (
    ARRIVAL_ORDER,
    POSITION_COLUMNS,
    filter_by_feeds,
    with_sample_columns,
)
from rackpulse.session import cached
from rackpulse.sources.archive import SCHEMAS, read_table
from rackpulse.sources.filesystem import list_child_names
from rackpulse.sources.tables import KeyedTable
from rackpulse.sources.workspace import create_result_folder, staging_folder

_KEY = ("server_id", "metric", "sampled_at")
_SCHEMA = (
    "server_id string, metric string, sampled_at timestamp, reading double, "
    "logged_at timestamp, partition_no bigint, offset_no bigint"
)


def quarantine_table(spark: SparkSession, history_folder: str) -> KeyedTable:
    """Return the table of loaded metric-topic messages that produced no valid reading."""
    return KeyedTable(
        spark,
        f"{history_folder}/set_aside",
        SCHEMAS["topic_messages"],
        POSITION_COLUMNS,
    )


def _day_table(spark: SparkSession, history_folder: str, day: date) -> KeyedTable:
    return KeyedTable(spark, f"{history_folder}/sample_date={day}", _SCHEMA, _KEY)


def _list_partition_dates(spark: SparkSession, folder: str) -> list[date]:
    partition_values = (
        name.partition("sample_date=")[2] for name in list_child_names(spark, folder)
    )
    return sorted(
        date.fromisoformat(value) for value in partition_values if value[:1].isdigit()
    )


def _log_date_filter(day: date) -> Column:
    """Match messages logged on a UTC date. A timestamp range, unlike a date comparison, allows file skipping."""
    midnight = datetime.combine(day, time(), timezone.utc)
    return (col("logged_at") >= midnight) & (
        col("logged_at") < midnight + timedelta(days=1)
    )


def _with_sample_date(messages: DataFrame) -> DataFrame:
    """Add `sample_date` to messages with a valid reading, and keep the payload only for invalid messages."""
    samples = with_sample_columns(filter_by_feeds(messages, FEEDS), METRICS)
    sampled_at = infer_sample_timestamp(col("logged_at"), col("sec"))
    day = when(
        col("server_id").isNotNull() & coalesce(*METRICS).isNotNull(),
        utc_date(sampled_at),
    )
    payload = when(day.isNull(), col("payload"))
    return samples.withColumns(
        {"sampled_at": sampled_at, "sample_date": day, "payload": payload}
    ).drop("sec")


def _upsert_changes(table: KeyedTable, changes: DataFrame) -> None:
    with cached(changes):
        if not changes.isEmpty():
            table.upsert(table.changes.next_number(), changes)


def _get_newer_readings(samples: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the latest reading per key if the key is new or the reading arrived later than the stored one."""
    latest_agg = F.max(struct(*ARRIVAL_ORDER, "reading")).alias("last")
    latest_readings = (
        unpivot_metrics(samples, METRICS)
        .groupBy(*_KEY)
        .agg(latest_agg)
        .select(*_KEY, "last.*")
    )
    joined = latest_readings.join(
        stored.select(*_KEY, struct(*ARRIVAL_ORDER).alias("stored")), list(_KEY), "left"
    )
    return joined.filter(
        col("stored").isNull() | (struct(*ARRIVAL_ORDER) > col("stored"))
    ).drop("stored")


def load_history(
    messages: DataFrame, history_folder: str, log_dates: Sequence[date] | None = None
) -> None:
    """Load the messages logged on the given UTC dates into the history. Defaults to all dates."""
    spark = messages.sparkSession
    if log_dates is not None:
        messages = messages.filter(
            any_of([lit(False), *map(_log_date_filter, log_dates)])
        )
    with staging_folder(spark) as staging:
        dated_samples = _with_sample_date(messages)
        decoded_path = f"{staging}/decoded"
        dated_samples.write.partitionBy("sample_date").parquet(decoded_path)
        samples = spark.read.schema(dated_samples.schema).parquet(decoded_path)
        for day in _list_partition_dates(spark, decoded_path):
            table = _day_table(spark, history_folder, day)
            _upsert_changes(
                table,
                _get_newer_readings(
                    samples.filter(col("sample_date") == day), table.read()
                ),
            )
        quarantine = quarantine_table(spark, history_folder)
        invalid_messages = samples.filter("sample_date IS NULL").select(
            *POSITION_COLUMNS, "logged_at", "payload"
        )
        _upsert_changes(
            quarantine,
            invalid_messages.join(
                quarantine.read(), list(POSITION_COLUMNS), "left_anti"
            ),
        )


def read_history(
    spark: SparkSession, history_folder: str, sample_dates: Sequence[date] | None = None
) -> DataFrame:
    """Return the stored readings for the given sample dates. Defaults to all dates."""
    # A date without a table reads as empty, so the placeholder date gives an empty history its schema.
    sample_dates = (
        _list_partition_dates(spark, history_folder)
        if sample_dates is None
        else sample_dates
    ) or [date.max]
    readings = union_tables(
        *(
            _day_table(spark, history_folder, day)
            .read()
            .withColumn("sample_date", lit(day))
            for day in sample_dates
        )
    )
    return readings.select(*_KEY, "sample_date", "reading", "logged_at")


def daily_reading_archive(spark: SparkSession, archive: str) -> DataFrame:
    """Load the multi-day message log into a history partitioned by sample date and return all its readings."""
    history_folder = create_result_folder(spark)
    load_history(read_table(spark, archive, "multiday_messages"), history_folder)
    return read_history(spark, history_folder)
