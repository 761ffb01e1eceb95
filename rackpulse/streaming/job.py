"""Output location, checkpoint location and trigger configuration for streaming jobs."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rackpulse.model import ConsumerGroup
from rackpulse.sources.filesystem import list_child_names, ensure_file, exists
from rackpulse.sources.tables import AppendTable, KeyedTable


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that writes to `output` and checkpoints to `progress`.

    If `every` sets a trigger interval, such as "5 seconds", the job runs until stopped.
    Otherwise it processes the available data and terminates.
    """

    spark: SparkSession
    output: str
    progress: str
    every: str | None = None

    def for_group(self, group: ConsumerGroup) -> "StreamJob":
        """Return a copy with a per-group checkpoint location, so that groups start and stop independently."""
        return replace(self, progress=f"{self.progress}/{group.name}")

    def append_table(self, name: str, schema: str) -> AppendTable:
        return AppendTable(self.spark, f"{self.output}/{name}", schema)

    def keyed_table(self, name: str, schema: str, keys: Sequence[str]) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.output}/{name}", schema, tuple(keys))

    def start(
        self,
        stream: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        numbered_folders: Sequence[str],
        mode: str = "append",
    ) -> StreamingQuery:
        """Call `process_batch` with each micro-batch and its batch ID, under which it writes to `numbered_folders`.

        A new checkpoint requires those folders to be empty: batch IDs restart at zero, so existing
        batches would be mistaken for this query's output.
        """
        if self.is_finished():
            raise RuntimeError(
                f"the job with the progress in {self.progress} has been finished"
            )
        if not self._batches("offsets"):
            for folder in numbered_folders:
                if list_child_names(self.spark, folder):
                    raise FileExistsError(
                        f"{folder} was not written with the progress in {self.progress}"
                    )
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = (
            stream.writeStream.outputMode(mode)
            .foreachBatch(process_batch)
            .trigger(**trigger)
        )
        return writer.start(checkpointLocation=self.progress)

    def _batches(self, log_name: str) -> int:
        """Return the number of batches recorded in the checkpoint's `offsets` or `commits` log."""
        names = list_child_names(self.spark, f"{self.progress}/{log_name}")
        return max((int(name) + 1 for name in names if name.isdigit()), default=0)

    def is_finished(self) -> bool:
        return exists(self.spark, f"{self.progress}/finished")

    def finish(self) -> int:
        """Mark the stopped job's input as ended, and return the batch ID for flushing its remaining state.

        This is idempotent and always returns the same ID. The job cannot be restarted afterwards.
        """
        if self._batches("offsets") != self._batches("commits"):
            raise RuntimeError(
                "the job was stopped in the middle of a batch; let it catch up first"
            )
        ensure_file(self.spark, f"{self.progress}/finished")
        return self._batches("commits")

    def start_appending(self, stream: DataFrame, table: AppendTable) -> StreamingQuery:
        """Append every row that the stream emits to the table."""
        return self.start(
            stream,
            lambda batch_df, batch_id: table.append(batch_id, batch_df),
            [table.folder],
        )

    def start_upserting(
        self, aggregate: DataFrame, table: KeyedTable
    ) -> StreamingQuery:
        """Keep the table in sync with a streaming aggregate by upserting only the groups that each batch changed."""
        return self.start(
            aggregate,
            lambda batch_df, batch_id: table.upsert(batch_id, batch_df),
            [table.folder],
            "update",
        )
