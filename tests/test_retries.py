"""Tests for jobs whose tasks fail after processing their input and are retried, as when an executor is lost."""

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame

from rackpulse.catalog import load_reference_sql
from rackpulse.operators.messages import POSITION_COLUMNS, encode_messages
from rackpulse.plans.ingest.typed_source import load_source, source_typed_load
from rackpulse.plans.reports.cpu_mem import cpu_mem_alerts, cpu_mem_report
from rackpulse.session import observe_row_count
from rackpulse.sources.archive import read_table
from rackpulse.sources.topics import FolderTopics
from tests.comparing import assert_same_table, run_sql


@pytest.fixture
def unreliable(spark, small_archive, tmp_path):
    """Yield a table reader that fails the first attempt of every task after its last row."""
    failure_marker = tmp_path / "a-task-died"

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            failure_marker.touch()
            raise ConnectionError("this failure is made up for the test")

    def read_with_failures(table_name: str) -> DataFrame:
        df = read_table(spark, small_archive, table_name)
        return df.mapInArrow(fail_first_attempt, df.schema)

    yield read_with_failures
    assert failure_marker.exists()


def test_messages_are_published_and_counted_exactly_once(
    spark, small_archive, unreliable, tmp_path
):
    source_df = read_table(spark, small_archive, "server_metrics")
    topics = FolderTopics(f"{tmp_path}/topics")
    observed_df, get_row_count = observe_row_count(unreliable("server_metrics"))
    topics.publish(encode_messages(observed_df))
    assert get_row_count() == source_df.count()
    published_df = topics.read(spark)
    assert_same_table(
        published_df["topic", "payload"], encode_messages(source_df).toArrow()
    )
    assert (
        published_df.select(*POSITION_COLUMNS).distinct().count()
        == published_df.count()
    )


def test_typed_load_writes_each_row_exactly_once(small_archive, unreliable, tmp_path):
    loaded_df = load_source(
        unreliable("server_metrics"), f"{tmp_path}/table", f"{tmp_path}/quarantine"
    )
    assert_same_table(
        loaded_df, run_sql(small_archive, load_reference_sql(source_typed_load))
    )


def test_report_is_unaffected_by_task_retries(small_archive, unreliable):
    report_df = cpu_mem_report(unreliable("cpu_data"), unreliable("mem_data"))
    assert_same_table(
        report_df, run_sql(small_archive, load_reference_sql(cpu_mem_alerts))
    )
