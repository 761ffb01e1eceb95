"""Message arrival delay and consumer lag metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from rackpulse.functions.clock import MICROS_PER_SECOND, arrival_delay_micros
from rackpulse.model import LATENESS_SEC
from rackpulse.operators.messages import extract_samples
from rackpulse.operators.neighbours import running_maximum_at, with_neighbour
from rackpulse.operators.ranks import percentile_position, compute_order_statistics
from rackpulse.sources.archive import read_messages, read_table


def profile_delays(messages: DataFrame, lateness_sec: int = LATENESS_SEC) -> DataFrame:
    """Compute exact delay percentiles in seconds and count early and late messages, per topic and server."""
    delay_sec = arrival_delay_micros(col("logged_at"), col("sec")) / MICROS_PER_SECOND
    delay_stats = compute_order_statistics(
        extract_samples(messages).withColumn("delay", delay_sec),
        ["topic", "server_id"],
        "delay",
        positions={
            "median_delay": percentile_position(50),
            "p99_delay": percentile_position(99),
            "max_delay": percentile_position(100),
        },
        tallies={"early": col("delay") < 0, "late": col("delay") > lateness_sec},
    )
    return delay_stats.withColumnRenamed("size", "messages")


def arrival_delay_profile(spark: SparkSession, archive: str) -> DataFrame:
    """Profile message arrival delays at the broker, to help set the allowed lateness and detect clock skew."""
    return profile_delays(read_messages(spark, archive))


def compute_lag_at_commits(commits: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the log end offset and consumer lag at each commit, and whether the group rewound its offset."""
    partition_keys = ["topic", "partition_no"]
    consumer_keys = ["group_name", *partition_keys]
    commit_time = col("committed_at").alias("at")
    deduplicated_commits = commits.groupBy(*consumer_keys, commit_time).agg(
        F.max("next_offset").alias("next_offset")
    )
    log_end_offsets = messages.select(
        *partition_keys,
        col("logged_at").alias("at"),
        (col("offset_no") + 1).alias("value"),
    )
    offset_history = running_maximum_at(
        log_end_offsets, deduplicated_commits, partition_keys
    )
    lag = col("value") - col("next_offset")
    return with_neighbour(
        offset_history, consumer_keys, "at", "next_offset", earlier=True
    ).select(
        *consumer_keys,
        col("at").alias("committed_at"),
        "next_offset",
        col("value").alias("end_offset"),
        when(lag < 0, 0).otherwise(lag).alias("lag_offsets"),
        (col("next_offset") < col("neighbour_value")).eqNullSafe(True).alias("rewound"),
    )


def consumer_lag_history(spark: SparkSession, archive: str) -> DataFrame:
    """Return each consumer group's lag at every offset commit."""
    return compute_lag_at_commits(
        read_table(spark, archive, "offset_commits"),
        read_table(spark, archive, "topic_messages"),
    )
