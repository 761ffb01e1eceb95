"""Server registry and detection of inconsistent server IDs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, min_by, struct

from rackpulse.functions.names import clean_name
from rackpulse.model import FEEDS
from rackpulse.operators.cleaning import union_tables
from rackpulse.operators.skew import salted_join
from rackpulse.sources.archive import read_feeds, read_table
from rackpulse.sources.workspace import materialize


def build_server_registry(landed_df: DataFrame) -> DataFrame:
    return landed_df.groupBy("server_id").agg(
        F.min("sec").alias("first_sec"),
        F.max("sec").alias("last_sec"),
        *(
            count_if(col("feed") == feed.name).alias(f"{feed.name}_rows")
            for feed in FEEDS
        ),
    )


def server_registry(spark: SparkSession, archive: str) -> DataFrame:
    """List every server in the landed tables, with its first and last sample time and its row count per feed."""
    return build_server_registry(read_feeds(spark, archive, metrics=()))


def find_name_variants(df: DataFrame) -> DataFrame:
    """Return the raw ID variants of every server that has several, flagging the most frequent as `is_main`."""
    variant_counts = materialize(
        df.filter(col("server_id").isNotNull())
        .groupBy(col("server_id").alias("raw_id"))
        .agg(count("*").alias("row_count"))
        .withColumn("clean_id", clean_name(col("raw_id")))
    )
    servers = variant_counts.groupBy("clean_id").agg(
        count("*").alias("spellings"),
        min_by("raw_id", struct(-col("row_count"), "raw_id")).alias("main_id"),
    )
    servers_with_variants = materialize(servers.filter(col("spellings") > 1))
    return salted_join(
        variant_counts, servers_with_variants, "clean_id", size="spellings"
    ).select(
        "raw_id",
        "clean_id",
        "row_count",
        "spellings",
        (col("raw_id") == col("main_id")).alias("is_main"),
    )


def server_name_variants(spark: SparkSession, archive: str) -> DataFrame:
    """Find servers with several ID variants, which one report treats as separate servers and the other merges."""
    return find_name_variants(
        union_tables(
            *(
                read_table(spark, archive, feed.table).select("server_id")
                for feed in FEEDS
            )
        )
    )
