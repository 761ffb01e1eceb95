"""Clean stored rows for analysis: a normalized `server_id`, an integer `sec` and finite readings."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct, unix_seconds
from pyspark.sql.types import StringType

from rackpulse.functions.clock import clock_seconds, second_of_day
from rackpulse.functions.names import clean_name
from rackpulse.functions.readings import finite, reading


def with_columns_no_pushdown(rows: DataFrame, **columns: Column) -> DataFrame:
    """Like `withColumns`, for expressions that are too expensive to evaluate twice.

    Catalyst inlines a projection into every filter it pushes down through it. Filters are not pushed
    below a generator, so a single-row generator ensures each string is parsed exactly once.
    """
    passthrough_columns = [name for name in rows.columns if name not in columns]
    parsed = struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select(*passthrough_columns, inline(array(parsed)))


def has_string_ts(rows: DataFrame) -> bool:
    """Return whether `ts` is a time-of-day string rather than a timestamp."""
    return isinstance(rows.schema["ts"].dataType, StringType)


def clean_server_rows(rows: DataFrame, **columns: Column) -> DataFrame:
    """Drop rows with a null `server_id`, then select the normalized id and the given parsed columns."""
    non_null_df = rows.filter(col("server_id").isNotNull())
    return with_columns_no_pushdown(
        non_null_df, server_id=clean_name(col("server_id")), **columns
    ).select("server_id", *columns)


def _clean_timed_rows(
    rows: DataFrame, sec_expr: Column, **columns: Column
) -> DataFrame:
    return clean_server_rows(
        rows.filter(col("ts").isNotNull()), sec=sec_expr, **columns
    ).filter(col("sec").isNotNull())


def parse_source_samples(source_df: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Parse the string-typed source rows that have a server and a time. Invalid metric values become null."""
    readings = {metric: reading(col(metric)) for metric in metrics}
    return _clean_timed_rows(source_df, clock_seconds(col("ts")), **readings)


def clean_feed_readings(landed_df: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Clean the landed rows that have a server and a time, with `sec` as seconds since midnight."""
    to_seconds = clock_seconds if has_string_ts(landed_df) else second_of_day
    return _clean_timed_rows(
        landed_df,
        to_seconds(col("ts")),
        **{metric: finite(col(metric)) for metric in metrics}
    )


def clean_timestamped_readings(landed_df: DataFrame, metric: str) -> DataFrame:
    """Return the finite readings of a timestamped table, keeping `ts` and adding `sec` as epoch seconds."""
    value = finite(col(metric))
    valid_df = landed_df.filter(col(metric).isNotNull() & value.isNotNull())
    return _clean_timed_rows(
        valid_df, unix_seconds("ts"), ts=col("ts"), **{metric: value}
    )


def union_tables(*tables: DataFrame) -> DataFrame:
    """Union the tables by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def union_feeds(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the tables, tagging rows with a `feed` column so that a single aggregation can replace a join."""
    return union_tables(
        *(df.withColumn("feed", lit(name)) for name, df in tables.items())
    )


def unpivot_metrics(rows: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Unpivot metric columns into `metric` and `reading` rows, dropping null readings."""
    id_columns = [name for name in rows.columns if name not in metrics]
    metric_structs = (
        struct(lit(metric).alias("metric"), col(metric).alias("reading"))
        for metric in metrics
    )
    # Unlike unpivot, a generator keeps the partitioning of its input, which often saves a shuffle.
    return rows.select(*id_columns, inline(array(*metric_structs))).filter(
        col("reading").isNotNull()
    )
