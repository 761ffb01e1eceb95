"""Replay an archived day through a streaming job to backfill its output or test a change."""

from collections.abc import Callable

from pyspark.sql import SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from rackpulse.model import FEEDS
from rackpulse.sources.archive import read_table, table_path
from rackpulse.sources.topics import ArchivedLog, Topics
from rackpulse.sources.workspace import create_result_folder, staging_folder
from rackpulse.streaming.job import StreamJob

BYTES_PER_BATCH = 64 * 1024**3


def replay_log(
    spark: SparkSession,
    archive: str,
    *query_starters: Callable[[Topics, StreamJob], StreamingQuery],
    bytes_per_batch: int | None = BYTES_PER_BATCH,
    finish: Callable[[StreamJob], None] | None = None,
) -> StreamJob:
    """Stream the archived log files directly through the queries, then call `finish` if provided.

    Ordering across files is not guaranteed. A job that depends on arrival order must read them in a
    single batch (`bytes_per_batch=None`) and sort the messages itself.
    """
    source = ArchivedLog(table_path(archive, "topic_messages"), bytes_per_batch)
    with staging_folder(spark) as checkpoint_dir:
        job = StreamJob(spark, create_result_folder(spark), checkpoint_dir)
        for query in [start_query(source, job) for start_query in query_starters]:
            query.awaitTermination()
        if finish:
            finish(job)
    return job


def replay_landed_files(
    spark: SparkSession,
    archive: str,
    start_query: Callable[[str, StreamJob], StreamingQuery],
) -> StreamJob:
    """Restore the archived lines to a temporary landing folder partitioned by feed, and run the query on it."""
    lines = read_table(spark, archive, "landed_lines").filter(
        col("feed").isin([feed.name for feed in FEEDS])
    )
    with staging_folder(spark) as staging_dir:
        job = StreamJob(spark, create_result_folder(spark), f"{staging_dir}/progress")
        lines.select("feed", "line_text").write.partitionBy("feed").text(
            f"{staging_dir}/landed"
        )
        start_query(f"{staging_dir}/landed", job).awaitTermination()
    return job
