"""Task-level file I/O on any shared file system, for formats that Spark has no writer for.

A file is renamed to its final name only once it is complete, and that name includes a content digest,
so a retried task never corrupts another attempt's file. Readers rely on the folder's manifest,
a Parquet table that Spark commits last and that lists only the files of successful attempts.
"""

import os
import uuid
from collections.abc import Iterable

import pyarrow as pa
import xxhash
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from rackpulse.sources.filesystem import exists


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    if "://" not in path:
        return fs.LocalFileSystem(), os.path.abspath(path)
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def publish_file(
    folder: str, stem: str, extension: str, content: Iterable[bytes]
) -> tuple[str, int]:
    """Stream `content` to a new file in `folder` and return the file's name and size."""
    filesystem, base_path = _resolve_filesystem(folder)
    filesystem.create_dir(base_path)
    temp_path = f"{base_path}/.unfinished-{uuid.uuid4().hex}"
    digest = xxhash.xxh3_64()
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as file:
        for chunk in content:
            file.write(chunk)
            digest.update(chunk)
        size = file.tell()
    name = f"{stem}-{digest.hexdigest()}{extension}"
    filesystem.move(temp_path, f"{base_path}/{name}")
    return name, size


def open_file(folder: str, name: str) -> pa.NativeFile:
    filesystem, base_path = _resolve_filesystem(folder)
    return filesystem.open_input_file(f"{base_path}/{name}")


def ensure_no_existing_output(spark: SparkSession, folder: str) -> None:
    if exists(spark, f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds output")


def write_manifest(files: DataFrame, folder: str) -> DataFrame:
    """Write and return the manifest, making the listed files visible to readers."""
    files.write.parquet(f"{folder}/manifest")
    return read_manifest(files.sparkSession, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    if not exists(spark, f"{folder}/manifest/_SUCCESS"):
        raise FileNotFoundError(f"{folder} holds no finished output")
    return spark.read.parquet(f"{folder}/manifest")


def repartition_manifest(manifest: DataFrame, files_per_task: int) -> DataFrame:
    """Repartition by file count. Rows are tiny but represent whole files, so Spark would assign too many per task."""
    return manifest.repartition(max(1, -(-manifest.count() // files_per_task)))
