"""Scratch space that every executor can reach: the folder named by `spark.checkpoint.dir`."""

import tempfile
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession

from rackpulse.session import observe_metrics
from rackpulse.sources.filesystem import create_application_folder, temporary_folder


def get_shared_root(spark: SparkSession) -> str:
    """Return the configured checkpoint folder, falling back to a temporary folder in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(create_application_folder(spark, tempfile.gettempdir()))
    return sc.getCheckpointDir()


def create_result_folder(spark: SparkSession) -> str:
    """Create a folder for the files backing a returned DataFrame. It is deleted when the application exits."""
    return create_application_folder(spark, get_shared_root(spark))


def staging_folder(spark: SparkSession) -> AbstractContextManager[str]:
    """Create a staging folder that is deleted when the `with` block exits."""
    return temporary_folder(spark, get_shared_root(spark))


def materialize(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Write `rows` to a Parquet table on shared storage and read it back, so that it is computed only once.

    This truncates lineage and tolerates executor loss. It also gives the optimizer accurate size
    statistics, so a join broadcasts the table only if it is small and otherwise splits skewed keys.
    """
    spark = rows.sparkSession
    folder = folder or f"{create_result_folder(spark)}/rows"
    rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def materialize_with_metrics(
    rows: DataFrame, folder: str | None = None, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Like `materialize`, but also compute global aggregates in the same pass."""
    rows, observation = observe_metrics(rows, **metrics)
    return materialize(rows, folder), observation.get
