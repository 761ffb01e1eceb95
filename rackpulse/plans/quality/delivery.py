"""Delivery checks that count lost, duplicated and unmatched samples."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from rackpulse.model import FEEDS
from rackpulse.operators.cleaning import union_tables
from rackpulse.operators.pairing import aggregate_sides, is_paired
from rackpulse.plans.reports.cpu_mem import read_cpu_mem
from rackpulse.sources.archive import read_feeds, read_samples


def reconcile(samples: DataFrame, landed_df: DataFrame) -> DataFrame:
    """Compare source and landed row counts per second for each feed, and sum the differences per server."""
    per_second = (
        union_tables(samples, landed_df)
        .groupBy("server_id", "sec")
        .agg(
            count_if(col("feed").isNull()).alias("source"),
            *(count_if(col("feed") == feed.name).alias(feed.name) for feed in FEEDS),
        )
    )
    feed_totals = (
        struct(
            lit(feed.name).alias("feed"),
            F.sum("source").alias("source_rows"),
            F.sum(feed.name).alias("landed_rows"),
            F.sum(greatest(col("source") - col(feed.name), lit(0))).alias("lost"),
            F.sum(greatest(col(feed.name) - col("source"), lit(0))).alias("surplus"),
        )
        for feed in FEEDS
    )
    per_server = per_second.groupBy("server_id").agg(
        array(*feed_totals).alias("balances")
    )
    return per_server.select("server_id", inline("balances")).filter(
        col("source_rows") + col("landed_rows") > 0
    )


def delivery_reconciliation(spark: SparkSession, archive: str) -> DataFrame:
    """Count missing and surplus landed rows relative to the source, per server and feed."""
    return reconcile(
        read_samples(spark, archive, metrics=()), read_feeds(spark, archive, metrics=())
    )


def audit_pairing(cpu_mem_df: DataFrame) -> DataFrame:
    """Count the CPU and memory rows that an exact-timestamp join drops or fans out, per raw server ID."""
    is_matched = col("ts").isNotNull() & is_paired()
    pair_count = when(is_matched, col("cpu_rows") * col("mem_rows")).otherwise(0)
    return (
        aggregate_sides(cpu_mem_df.filter(col("server_id") != ""))
        .groupBy("server_id")
        .agg(
            F.sum("cpu_rows").alias("cpu_rows"),
            F.sum("mem_rows").alias("mem_rows"),
            F.sum(pair_count).alias("pairs"),
            count_if(pair_count > 1).alias("multiplied_keys"),
            F.sum(when(is_matched, 0).otherwise(col("cpu_rows"))).alias("cpu_unpaired"),
            F.sum(when(is_matched, 0).otherwise(col("mem_rows"))).alias("mem_unpaired"),
        )
    )


def cpu_mem_pairing_audit(spark: SparkSession, archive: str) -> DataFrame:
    """Count the rows per server that the CPU and memory report drops or fans out by joining on exact timestamps."""
    return audit_pairing(read_cpu_mem(spark, archive))
