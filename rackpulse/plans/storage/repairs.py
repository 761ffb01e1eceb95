"""Upsert the broker's retained messages into tables built from the raw files.

Each repair is one `KeyedTable` batch. It writes only the keys affected by the log and commits
atomically, so an interrupted repair is safe to rerun.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct, when

from rackpulse.model import (
    DISK,
    DEFAULT_LIMITS,
    NET,
    DEFAULT_WINDOW,
    Limits,
    SlidingWindow,
)
from rackpulse.operators.messages import ARRIVAL_ORDER, extract_readings
from rackpulse.operators.series import peak_per_second
from rackpulse.operators.windows import WINDOW_START, sliding_aggregate
from rackpulse.sources.archive import read_messages, read_readings
from rackpulse.sources.tables import KeyedTable
from rackpulse.sources.workspace import create_result_folder


def disk_table(spark: SparkSession, folder: str) -> KeyedTable:
    schema = "server_id string, sec bigint, disk_io double, previous_disk_io double, outcome string"
    return KeyedTable(spark, folder, schema, ("server_id", "sec"))


def store_disk_readings(readings: DataFrame, table: KeyedTable) -> None:
    """Initialise a new table with the maximum ingested reading per server and second."""
    peaks = peak_per_second(readings, "disk_io")
    table.upsert(
        0,
        peaks.withColumns({"previous_disk_io": col("disk_io"), "outcome": lit("kept")}),
    )


def merge_disk_messages(messages: DataFrame, table: KeyedTable) -> None:
    """Upsert the reading from the latest message for each server and second."""
    latest_readings = (
        extract_readings(messages, DISK)
        .groupBy(*table.keys)
        .agg(max_by("disk_io", struct(*ARRIVAL_ORDER)).alias("disk_io"))
    )
    stored = table.read().select(*table.keys, col("disk_io").alias("previous_disk_io"))
    outcome = (
        when(col("previous_disk_io").isNull(), "inserted")
        .when(col("previous_disk_io") == col("disk_io"), "confirmed")
        .otherwise("updated")
    )
    changes = latest_readings.join(stored, list(table.keys), "left").withColumn(
        "outcome", outcome
    )
    table.upsert(table.changes.next_number(), changes)


def merge_log_into_disk_data(spark: SparkSession, archive: str) -> DataFrame:
    """Backfill the disk table from the message log and return it with the merge outcome for each key."""
    table = disk_table(spark, create_result_folder(spark))
    store_disk_readings(read_readings(spark, archive, DISK), table)
    merge_disk_messages(read_messages(spark, archive), table)
    return table.read()


def net_window_table(spark: SparkSession, folder: str) -> KeyedTable:
    schema = f"server_id string, {WINDOW_START} bigint, old_max double, new_max double"
    return KeyedTable(spark, folder, schema, ("server_id", WINDOW_START))


def _net_maxima(readings: DataFrame, window: SlidingWindow) -> DataFrame:
    return sliding_aggregate(readings, window, maxima={"new_max": col("net_in")})


def store_net_windows(
    readings: DataFrame, table: KeyedTable, window: SlidingWindow = DEFAULT_WINDOW
) -> None:
    """Initialise a new table with the window maxima of the ingested inbound traffic readings."""
    table.upsert(0, _net_maxima(readings, window))


def refresh_windows(
    messages: DataFrame,
    table: KeyedTable,
    limits: Limits = DEFAULT_LIMITS,
    window: SlidingWindow = DEFAULT_WINDOW,
) -> DataFrame:
    """Upsert and return windows that are new or have a higher maximum in the messages, without rereading raw rows."""
    stored = table.read().select(*table.keys, col("new_max").alias("old_max"))
    joined = _net_maxima(extract_readings(messages, NET), window).join(
        stored, list(table.keys), "left"
    )
    is_new = col("old_max").isNull()
    batch_number = table.changes.next_number()
    table.upsert(
        batch_number, joined.filter(is_new | (col("new_max") > col("old_max")))
    )
    is_new_breach = (col("new_max") > limits.net_in) & (
        is_new | (col("old_max") <= limits.net_in)
    )
    changed_windows = table.changes.read_last(before=batch_number + 1)
    return changed_windows.select(
        *table.keys, "old_max", "new_max", is_new_breach.alias("newly_above")
    )


def refresh_net_windows(spark: SparkSession, archive: str) -> DataFrame:
    """Return the network windows changed by late and replayed messages, flagging new threshold breaches."""
    table = net_window_table(spark, create_result_folder(spark))
    store_net_windows(read_readings(spark, archive, NET), table)
    return refresh_windows(read_messages(spark, archive), table)
