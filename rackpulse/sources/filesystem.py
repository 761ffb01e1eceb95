"""File operations that Spark's readers and writers do not provide, for any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def full_path(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def parent_folder(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).getParent().toString()


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of the folder's direct children, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, folder)
    return (
        [status.getPath().getName() for status in fs.listStatus(hadoop_path)]
        if fs.exists(hadoop_path)
        else []
    )


def ensure_file(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_path(spark, path)
    fs.createNewFile(hadoop_path)


def ensure_folder(spark: SparkSession, folder: str) -> str:
    fs, hadoop_path = _resolve_path(spark, folder)
    fs.mkdirs(hadoop_path)
    return folder


def move_into_place(spark: SparkSession, finished: str, target: str) -> None:
    """Atomically rename a completed file or folder to `target`, so that readers never see partial output."""
    fs, source = _resolve_path(spark, finished)
    hadoop = spark._jvm.org.apache.hadoop.fs
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    file_context = hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf())
    file_context.rename(
        fs.makeQualified(source), fs.makeQualified(hadoop.Path(target)), options
    )


def _make_unique_folder(spark: SparkSession, parent: str) -> str:
    return ensure_folder(spark, f"{parent.rstrip('/')}/rackpulse-{uuid.uuid4().hex}")


def create_application_folder(spark: SparkSession, parent: str) -> str:
    """Create a unique folder under `parent` that is deleted when the Spark application exits."""
    folder = _make_unique_folder(spark, parent)
    fs, hadoop_path = _resolve_path(spark, folder)
    fs.deleteOnExit(hadoop_path)
    return folder


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a temporary folder under `parent` and delete only that folder on exit."""
    folder = _make_unique_folder(spark, parent)
    try:
        yield folder
    finally:
        fs, hadoop_path = _resolve_path(spark, folder)
        fs.delete(hadoop_path, True)


def safe_overwrite_writer(rows: DataFrame, folder: str) -> DataFrameWriter:
    """Return a writer that overwrites `folder`. Raise if the folder contains anything other than previous output."""
    unexpected_names = [
        name
        for name in list_child_names(rows.sparkSession, folder)
        if not name.startswith(
            ("part-", "hour_no=", "_SUCCESS", "_temporary", ".spark-staging")
        )
    ]
    if unexpected_names:
        raise FileExistsError(
            f"{folder} holds {unexpected_names[0]}, which is not part of an earlier result"
        )
    return rows.write.mode("overwrite").options(
        path=folder, partitionOverwriteMode="static"
    )
