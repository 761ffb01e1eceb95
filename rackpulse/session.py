"""Recommended SparkSession configuration and helpers for managing session resources."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

# Streaming state grows with fleet size, so store it in RocksDB, off the executor heap.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Panes are compact but fan out into windows, so even a small shuffle benefits from full parallelism.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Parsing a megabyte of text costs more than opening a file.
    "spark.sql.files.openCostInBytes": "1m",
    # Streams and pipeline steps evaluate the same expressions repeatedly, so let them share the codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    **ROCKSDB_STATE_SETTINGS,
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, which affect performance but not results."""
    builder = SparkSession.builder.appName("rackpulse").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override SQL settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def unsorted_writes(spark: SparkSession, folders: int) -> AbstractContextManager[None]:
    """Temporarily enable concurrent output writers, so tasks writing to a few partition folders skip the sort."""
    # Add one because Spark falls back to sorting as soon as the limit is reached.
    return overridden(
        spark, {"spark.sql.maxConcurrentOutputFileWriters": str(folders + 1)}
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` and unpersist on exit. Lineage is preserved, so data can be recomputed after executor loss."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def observe_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, Observation]:
    """Return the DataFrame and an Observation that collects global aggregates during the write, in the same pass."""
    observation = Observation()
    return (
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        ),
        observation,
    )


def observe_row_count(rows: DataFrame) -> tuple[DataFrame, Callable[[], int]]:
    """Return the observed DataFrame and a callable that returns its row count once it has been written."""
    rows, observation = observe_metrics(rows, count=count("*"))
    return rows, lambda: observation.get["count"]


def run_concurrently(spark: SparkSession, action: Callable, items: Sequence) -> list:
    """Run a few independent Spark actions concurrently, one thread per item, and return the results in input order."""
    with ThreadPoolExecutor(len(items)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
