"""End-to-end pipelines from the wide source file to a report: publish, land, aggregate.

A pipeline keeps all its state in one work folder per source file. It can be stopped at any point and
rerun on that folder: a completed publish step is skipped, landing resumes from its checkpoint,
and the report is overwritten.
"""

from pyspark.sql import DataFrame, SparkSession

from rackpulse.model import (
    CPU_MEM_GROUP,
    DEFAULT_LIMITS,
    NET_DISK_GROUP,
    DEFAULT_WINDOW,
    ConsumerGroup,
    Limits,
    SlidingWindow,
)
from rackpulse.plans.ingest.publishing import publish_source
from rackpulse.plans.reports.cpu_mem import write_cpu_mem_report
from rackpulse.plans.reports.net_disk import write_net_disk_report
from rackpulse.sources.csv_files import feed_folder
from rackpulse.sources.exports import exported_source
from rackpulse.sources.topics import FolderTopics
from rackpulse.sources.workspace import create_result_folder, staging_folder
from rackpulse.streaming.job import StreamJob
from rackpulse.streaming.landing import start_landing

# Landing caches one batch on the executors, and an interruption loses at most one batch of work.
_BYTES_PER_LANDING_BATCH = 64 * 1024**3


def publish_and_land(
    spark: SparkSession,
    source_path: str,
    work_folder: str,
    group: ConsumerGroup,
    line_breaks_in_cells: bool = False,
    screened: bool = False,
) -> list[str]:
    """Publish the group's feeds from the source file, land them as CSV, and return each feed's folder."""
    topics = FolderTopics(
        f"{work_folder}/{group.name}/topics", _BYTES_PER_LANDING_BATCH
    )
    if not topics.publications(spark):
        quarantine_folder = f"{work_folder}/{group.name}/unsendable"
        publish_source(
            spark,
            source_path,
            topics,
            quarantine_folder,
            group.feeds,
            line_breaks_in_cells,
        )
    job = StreamJob(spark, f"{work_folder}/landed", f"{work_folder}/progress")
    start_landing(topics, job, group, screened).awaitTermination()
    return [feed_folder(job.output, feed) for feed in group.feeds]


def run_cpu_mem_chain(
    spark: SparkSession,
    source_path: str,
    work_folder: str,
    report_folder: str,
    limits: Limits = DEFAULT_LIMITS,
    window: SlidingWindow = DEFAULT_WINDOW,
    line_breaks_in_cells: bool = False,
) -> DataFrame:
    """Produce the CPU and memory report from the source file, and return its rows."""
    landed_folders = publish_and_land(
        spark, source_path, work_folder, CPU_MEM_GROUP, line_breaks_in_cells
    )
    return write_cpu_mem_report(
        spark, *landed_folders, report_folder, limits, window, line_breaks_in_cells
    )


def run_net_disk_chain(
    spark: SparkSession,
    source_path: str,
    work_folder: str,
    report_folder: str,
    limits: Limits = DEFAULT_LIMITS,
    window: SlidingWindow = DEFAULT_WINDOW,
    line_breaks_in_cells: bool = False,
) -> DataFrame:
    """Produce the uncapped network and disk report from the source file, and return its rows."""
    landed_folders = publish_and_land(
        spark,
        source_path,
        work_folder,
        NET_DISK_GROUP,
        line_breaks_in_cells,
        screened=True,
    )
    quarantine_folder = f"{work_folder}/{NET_DISK_GROUP.name}/unusable"
    return write_net_disk_report(
        spark,
        *landed_folders,
        report_folder,
        quarantine_folder,
        limits,
        window,
        line_breaks_in_cells,
    ).rows


def source_to_cpu_mem_alerts(spark: SparkSession, archive: str) -> DataFrame:
    """Build the CPU and memory report from the wide source file, via topics and landed files."""
    with exported_source(spark, archive) as (
        source_path,
        has_line_breaks,
    ), staging_folder(spark) as work_folder:
        return run_cpu_mem_chain(
            spark,
            source_path,
            work_folder,
            create_result_folder(spark),
            line_breaks_in_cells=has_line_breaks,
        )


def source_to_net_disk_alerts(spark: SparkSession, archive: str) -> DataFrame:
    """Build the network and disk report from the wide source file, via topics and landed files."""
    with exported_source(spark, archive) as (
        source_path,
        has_line_breaks,
    ), staging_folder(spark) as work_folder:
        return run_net_disk_chain(
            spark,
            source_path,
            work_folder,
            create_result_folder(spark),
            line_breaks_in_cells=has_line_breaks,
        )
