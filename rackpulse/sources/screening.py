"""Partition landed batches by row validity, so that scans for malformed rows can skip the valid files."""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from rackpulse.functions.clock import is_time_string
from rackpulse.session import unsorted_writes
from rackpulse.sources.csv_files import WRITE_OPTIONS
from rackpulse.sources.tables import publish_batch

_VALID_COLUMN = "sound"
_VALID_FILE_PATTERN = rf"/batch=\d+/{_VALID_COLUMN}=true/[^/]+$"

# Readers strip a byte order mark (BOM) at the start of a file, which would make a malformed time look valid.
# Setting the BOM as the comment character makes the writer quote it, which preserves it.
_FILE_OPTIONS = {**WRITE_OPTIONS, "partitionBy": _VALID_COLUMN, "comment": "\ufeff"}


def _is_valid_row() -> Column:
    """Check for a valid time and a non-empty server ID with no line break that could split the row. Never null."""
    server_id = col("server_id")
    is_valid_server_id = (
        (server_id != "") & ~server_id.contains("\n") & ~server_id.contains("\r")
    )
    return (is_time_string(col("ts")) & is_valid_server_id).eqNullSafe(True)


def publish_screened(df: DataFrame, folder: str, batch_number: int) -> None:
    """Publish all of a feed's rows as a headerless CSV batch, partitioned into `sound=true` and `sound=false`."""
    with unsorted_writes(df.sparkSession, folders=2):
        publish_batch(
            df.withColumn(_VALID_COLUMN, _is_valid_row()),
            folder,
            batch_number,
            "csv",
            **_FILE_OPTIONS,
        )


def filter_to_suspect_files(landed_df: DataFrame) -> DataFrame:
    """Prune a landed CSV scan to files that may have rows without a time or server ID, including unvalidated files."""
    if not any(re.search(_VALID_FILE_PATTERN, path) for path in landed_df.inputFiles()):
        return landed_df
    return landed_df.filter(~col("_metadata.file_path").rlike(_VALID_FILE_PATTERN))
