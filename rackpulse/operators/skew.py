"""Repartitioning and key salting for large tables and skewed keys."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    lit,
    sequence,
    spark_partition_id,
)

ROWS_PER_TASK = 5_000_000

# For tasks that buffer rows in hash tables instead of streaming them.
BUFFERED_ROWS_PER_TASK = 1_000_000

# Caps the broadcast size. Any key beyond the cap has less than 0.01% of the rows and is left unsalted.
_MAX_SALTED_KEYS = 10_000


def repartition_by_keys(
    df: DataFrame,
    keys: Sequence[str],
    num_buffered_rows: int,
    rows_per_task: int = BUFFERED_ROWS_PER_TASK,
) -> DataFrame:
    """Repartition by `keys` so each task holds about `rows_per_task` of the `num_buffered_rows` used downstream.

    By default, Spark sizes partitions by compressed shuffle bytes and caps the partition count.
    Aggregations and joins on these keys need no further shuffle, so they preserve this partitioning.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(
        max(parallelism, math.ceil(num_buffered_rows / rows_per_task)), *keys
    )


def salt_skewed_keys(
    df: DataFrame,
    other_df: DataFrame,
    key_counts: DataFrame,
    keys: Sequence[str],
    rows_per_task: int = ROWS_PER_TASK,
) -> tuple[DataFrame, DataFrame]:
    """Add `salt` to both join sides, splitting skewed keys in `df` and replicating their rows in `other_df`.

    `key_counts` holds the row `count` per key. The salt is derived from the input partition ID,
    so it also splits duplicate rows and is stable across task retries.
    """
    skewed_keys = (
        key_counts.filter(col("count") > rows_per_task)
        .orderBy(desc("count"), *keys)
        .limit(_MAX_SALTED_KEYS)
    )
    salt_counts = broadcast(
        skewed_keys.select(*keys, ceil(col("count") / rows_per_task).alias("salts"))
    )
    num_salts = coalesce("salts", lit(1))
    with_partition_id = df.withColumn("salt", spark_partition_id())
    salted = with_partition_id.join(salt_counts, list(keys), "left").withColumn(
        "salt", col("salt") % num_salts
    )
    replicated = other_df.join(salt_counts, list(keys), "left").withColumn(
        "salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted.drop("salts"), replicated.drop("salts")


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    size: str,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Inner join with salting. `lookup_df` has one row per key, with its row count in `df` in the `size` column.

    `lookup_df` is scanned three times, so it should be materialized.
    """
    salted, replicated = salt_skewed_keys(
        df,
        lookup_df,
        lookup_df.select(key, col(size).alias("count")),
        [key],
        rows_per_task,
    )
    return salted.join(replicated, [key, "salt"]).drop("salt")
