"""Shared DataFrame helpers for identifying documents, sampling rows and selecting labels."""

import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, lit, sha2, unhex, xxhash64


def broadcast_with_code(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast an object of bounded size together with its class, which executors may not have installed."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(model),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select only `doc_id` and `text` to avoid name collisions with the columns an operator adds."""
    return documents.select(col("doc_id").cast("long"), col("text").cast("string"))


def text_digest(text: Column) -> Column:
    """Return the text's SHA-256, used to distinguish rows with a duplicate or null `doc_id`. Null hashes as empty."""
    return unhex(sha2(coalesce(text.cast("string"), lit("")), 256))


def document_join_condition(documents: DataFrame, results: DataFrame) -> Column:
    """Build a null-safe condition that joins documents to their results on `doc_id` and `text_digest`."""
    same_id = documents["doc_id"].eqNullSafe(results["doc_id"])
    return same_id & text_digest(documents["text"]).eqNullSafe(results["text_digest"])


def bounded_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Sample up to `max_rows` rows by a hash of `key`, independent of row order and partitioning.

    The hash threshold is computed from the key column alone, so only sampled rows are shuffled.
    """
    key_hash = xxhash64(key)
    max_hash = (
        df.select(key_hash.alias("lot"))
        .orderBy("lot")
        .limit(max_rows)
        .agg(F.max("lot"))
        .first()[0]
    )
    return (
        df.filter(key_hash <= lit(max_hash))
        .orderBy(key_hash, *df.columns)
        .limit(max_rows)
    )


def held_out(doc_id: Column) -> Column:
    """Return whether a document is in the 20% holdout set reserved for model evaluation."""
    return coalesce(crc32(doc_id.cast("string").cast("binary")) % 5 == 0, lit(True))


def select_training_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Select `doc_id` and `label_col` (aliased to `label`), excluding held-out documents."""
    return labels.filter(~held_out(col("doc_id"))).select(
        "doc_id", col(label_col).alias("label")
    )


def sample_consistent_labels(labels: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to `max_rows` documents by hash from those with a non-conflicting `label` of 0 or 1."""
    valid = (
        labels.select(col("doc_id").cast("long"), col("label").cast("int"))
        .dropna()
        .filter("label IN (0, 1)")
    )
    per_doc = valid.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    )
    return (
        per_doc.filter("label = highest")
        .select("doc_id", "label")
        .orderBy(xxhash64("doc_id"))
        .limit(max_rows)
    )
