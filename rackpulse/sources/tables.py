"""Job output tables, either overwritten on each run or written incrementally in exactly-once batches.

Batches are numbered consecutively from zero. A stream can therefore derive the paths it needs from
its batch number, avoiding directory listings that slow down as batches accumulate.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by

from rackpulse.sources import filesystem

RowFilter = Callable[[DataFrame], DataFrame]


def replace_table(rows: DataFrame, folder: str, by_hour: bool = False) -> DataFrame:
    """Overwrite a Parquet table, optionally partitioned by `hour_no`, and read it back."""
    filesystem.safe_overwrite_writer(rows, folder).partitionBy(
        ["hour_no"] if by_hour else []
    ).save(format="parquet")
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(folder).select(*rows.columns)
    )


def batch_path(folder: str, number: int) -> str:
    return f"{folder}/batch={number}"


def is_complete(spark: SparkSession, folder: str, number: int) -> bool:
    return filesystem.exists(spark, f"{batch_path(folder, number)}/_SUCCESS")


def next_batch_number(spark: SparkSession, folder: str) -> int:
    """Return the number following the last committed batch. Only the latest batch can be incomplete."""
    names = filesystem.list_child_names(spark, folder)
    latest_batch = max(
        (
            int(name.removeprefix("batch="))
            for name in names
            if name.startswith("batch=")
        ),
        default=0,
    )
    return (
        latest_batch + 1 if is_complete(spark, folder, latest_batch) else latest_batch
    )


def write_batch(
    rows: DataFrame, folder: str, number: int, file_format: str = "parquet", **options
) -> None:
    """Write batch `number` idempotently. A committed batch is never rewritten, as readers may have seen its files."""
    if is_complete(rows.sparkSession, folder, number):
        # Still evaluate the batch: stateful streaming operators commit state only when their output is consumed.
        rows.write.save(format="noop", mode="append")
    else:
        writer = rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.save(
            batch_path(folder, number),
            file_format,
            "overwrite",
            partitionOverwriteMode="static",
            **options,
        )


def publish_batch(
    rows: DataFrame,
    folder: str,
    number: int,
    file_format: str = "parquet",
    before_rename: Callable[[str], None] | None = None,
    **options,
) -> None:
    """Like `write_batch`, but atomic, for folders whose readers do not check the `_SUCCESS` marker.

    The batch is staged in a folder that Spark's readers ignore, then published with a single rename.
    `before_rename` is called with the staged batch's path; if it raises, nothing is published.
    """
    spark = rows.sparkSession
    target = batch_path(folder, number)
    if not filesystem.exists(spark, target):
        with filesystem.temporary_folder(spark, f"{folder}/_unfinished") as staging:
            write_batch(rows, staging, number, file_format, **options)
            if before_rename:
                before_rename(batch_path(staging, number))
            filesystem.move_into_place(spark, batch_path(staging, number), target)
    filesystem.ensure_file(spark, f"{target}/_SUCCESS")


def _read_folders(
    spark: SparkSession, schema: str, folders: Sequence[str]
) -> DataFrame:
    if not folders:
        return (
            spark.range(0)
            .select(lit(None).cast(f"struct<{schema}>").alias("row"))
            .select("row.*")
            .limit(0)
        )
    return spark.read.schema(schema).parquet(*folders)


@dataclass(frozen=True)
class AppendTable:
    """An append-only Parquet table in which each numbered batch is written exactly once."""

    spark: SparkSession
    folder: str
    schema: str

    def next_number(self) -> int:
        return next_batch_number(self.spark, self.folder)

    def append(self, number: int, rows: DataFrame) -> None:
        write_batch(rows, self.folder, number)

    def read(self) -> DataFrame:
        """Read all committed batches."""
        end = self.next_number()
        if not end:
            return _read_folders(self.spark, self.schema, [])
        batches = _read_folders(
            self.spark, f"{self.schema}, batch bigint", [self.folder]
        )
        return batches.filter(col("batch") < end).drop("batch")

    def read_last(self, before: int | None = None) -> DataFrame:
        """Read only the latest batch, or the one preceding batch `before` (a streaming job's carried-over state)."""
        end = self.next_number() if before is None else before
        return _read_folders(
            self.spark, self.schema, [batch_path(self.folder, end - 1)] if end else []
        )


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read Parquet table with upserts: batches store only changes, and reads return the latest row per key.

    Every `merge_every` batches are compacted into an additional segment, and segments are compacted likewise.
    This tiered compaction keeps read and write amplification low, and files are immutable once written.
    """

    spark: SparkSession
    folder: str
    schema: str
    keys: tuple[str, ...]
    merge_every: int = 8

    @property
    def changes(self) -> AppendTable:
        return AppendTable(
            self.spark,
            self._folder_for(1),
            f"{self.schema}, deleted boolean, version bigint",
        )

    def upsert(self, number: int, rows: DataFrame) -> None:
        """Upsert batch `number`. Keys must be unique and non-null. A row with `deleted` set to true deletes its key."""
        self.changes.append(
            number, rows.withColumn("version", lit(number).cast("long"))
        )
        end, batch_count = number + 1, self.merge_every
        while end % batch_count == 0:
            compacted_df = self._newest_rows(
                end - batch_count, end
            ).sortWithinPartitions(*self.keys)
            write_batch(compacted_df, self._folder_for(batch_count), end - batch_count)
            batch_count *= self.merge_every

    def read(
        self, before: int | None = None, narrow: RowFilter | None = None
    ) -> DataFrame:
        """Read the current snapshot, or the snapshot just before batch `before`.

        `narrow` is a filter applied before the merge. If it keeps a row, it must also keep that key's later versions.
        """
        rows = self._newest_rows(
            0, self.changes.next_number() if before is None else before, narrow
        )
        return rows.filter(~col("deleted").eqNullSafe(True)).drop("deleted", "version")

    def _folder_for(self, batch_count: int) -> str:
        return (
            f"{self.folder}/changes"
            if batch_count == 1
            else f"{self.folder}/merged_{batch_count}"
        )

    def _parts(self, start: int, end: int) -> list[str]:
        """Return the paths of the fewest committed segments that cover batches `[start, end)`, oldest first."""
        if start == end:
            return []
        batch_count = 1
        while start + batch_count * self.merge_every <= end:
            batch_count *= self.merge_every
        while batch_count > 1 and not is_complete(
            self.spark, self._folder_for(batch_count), start
        ):
            batch_count //= self.merge_every
        return [
            batch_path(self._folder_for(batch_count), start),
            *self._parts(start + batch_count, end),
        ]

    def _newest_rows(
        self, start: int, end: int, narrow: RowFilter | None = None
    ) -> DataFrame:
        """Return the latest row per key in batches `[start, end)`.

        The oldest segment is the largest, so it is only anti-joined with the keys changed since.
        That avoids shuffling it when there are few changes.
        """

        def read_segments(folders: Sequence[str]) -> DataFrame:
            rows = _read_folders(self.spark, self.changes.schema, folders)
            return narrow(rows).select(*rows.columns) if narrow else rows

        segments = self._parts(start, end)
        base_df = read_segments(segments[:1])
        if len(segments) < 2:
            return base_df
        changes_df = latest_df = read_segments(segments[1:])
        if len(segments) > 2:
            latest_values = (
                max_by(name, "version").alias(name)
                for name in changes_df.columns
                if name not in self.keys
            )
            latest_df = changes_df.groupBy(*self.keys).agg(*latest_values)
        return (
            base_df.join(changes_df, list(self.keys), "left_anti")
            .unionByName(latest_df)
            .select(*base_df.columns)
        )
