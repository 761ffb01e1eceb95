"""Downsample all metrics into progressively coarser tiers for dashboards and long-term storage."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from rackpulse.functions.clock import HOUR, MINUTE, floor_to_multiple
from rackpulse.model import METRICS
from rackpulse.operators.cleaning import unpivot_metrics, union_tables
from rackpulse.sources.archive import read_samples
from rackpulse.sources.tables import replace_table
from rackpulse.sources.workspace import create_result_folder

TIERS = (MINUTE, 5 * MINUTE, HOUR)


def build_base_tier(samples: DataFrame, tier_sec: int) -> DataFrame:
    """Aggregate wide samples by server and time bucket, then unpivot to one row per metric."""
    metric_aggs = (
        struct(
            count(metric).alias("readings"),
            F.min(metric).alias("min_reading"),
            F.max(metric).alias("max_reading"),
            F.sum(metric).alias("total"),
            F.max(
                when(
                    col(metric).isNotNull(), struct("sec", col(metric).alias("reading"))
                )
            ).alias("last"),
        ).alias(metric)
        for metric in METRICS
    )
    aggregated = samples.groupBy(
        "server_id", floor_to_multiple(col("sec"), tier_sec).alias("bucket_start_sec")
    ).agg(*metric_aggs)
    unpivoted = unpivot_metrics(aggregated, METRICS).select(
        "server_id", "metric", "bucket_start_sec", "reading.*"
    )
    return unpivoted.filter(col("readings") > 0)


def roll_up_tier(finer_tier: DataFrame, tier_sec: int) -> DataFrame:
    bucket = floor_to_multiple(col("bucket_start_sec"), tier_sec).alias(
        "bucket_start_sec"
    )
    return finer_tier.groupBy("server_id", "metric", bucket).agg(
        F.sum("readings").alias("readings"),
        F.min("min_reading").alias("min_reading"),
        F.max("max_reading").alias("max_reading"),
        F.sum("total").alias("total"),
        F.max("last").alias("last"),
    )


def write_tiers(
    samples: DataFrame, folder: str, tiers: Sequence[int] = TIERS
) -> DataFrame:
    """Overwrite one table per tier in `folder` and return their union. Only the first tier reads the samples."""
    if any(coarser_sec % finer_sec for finer_sec, coarser_sec in pairwise(tiers)):
        raise ValueError(f"each tier must be a multiple of the one before, got {tiers}")
    written_tiers = []
    for tier_sec in tiers:
        tier = (
            roll_up_tier(written_tiers[-1], tier_sec)
            if written_tiers
            else build_base_tier(samples, tier_sec)
        )
        enriched_tier = tier.withColumns(
            {
                "tier_sec": lit(tier_sec),
                "avg_reading": col("total") / col("readings"),
                "last_reading": col("last.reading"),
            }
        )
        written_tiers.append(
            replace_table(enriched_tier, f"{folder}/every_{tier_sec}_sec")
        )
    stat_columns = (
        "readings",
        "min_reading",
        "max_reading",
        "avg_reading",
        "last_reading",
    )
    return union_tables(*written_tiers).select(
        "tier_sec", "server_id", "metric", "bucket_start_sec", *stat_columns
    )


def metric_rollup_tiers(spark: SparkSession, archive: str) -> DataFrame:
    """Downsample all five metrics to one-minute, five-minute and hourly tiers."""
    return write_tiers(read_samples(spark, archive), create_result_folder(spark))
