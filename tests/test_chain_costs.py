"""Read and memory costs of the source-to-report pipeline. All rows, valid or malformed, are synthetic."""

import csv
import json
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, get, lit, sha2, when

from rackpulse.model import FEEDS, NET_DISK_GROUP, SOURCE_COLUMNS, get_topics
from rackpulse.plans.ingest.publishing import PublishResult, publish_source
from rackpulse.plans.reports.chains import publish_and_land, run_net_disk_chain
from rackpulse.plans.reports.net_disk import write_net_disk_report
from rackpulse.sources.csv_files import read_csv
from rackpulse.sources.topics import FolderTopics, KafkaTopics
from tests.comparing import assert_same_table, read_csv_rows
from tests.made_up import EDGE_CASE_NAMES, clock

HEADER = list(SOURCE_COLUMNS)
VALID_ROWS = [[clock(second), "web", "1", "2", "3", "4", "5"] for second in range(1000)]
INVALID_ROWS = [
    [" 9:0:0", name or "", " 1. ", "n/a", "nan", "", "1e3"]
    for name in 2 * EDGE_CASE_NAMES
] + [[""] * 7]
EDGE_CASE_TIMES = [
    "\ufeff09:00:00",
    "#09:00:00",
    "09:00:00\n",
    " 9:0:0 ",
    "99:99:99",
    "noon",
    "",
]
EDGE_CASE_ROWS = [
    [time, name or "", "1", "2", "9000", "nan", "5"]
    for time in EDGE_CASE_TIMES
    for name in 2 * [*EDGE_CASE_NAMES, '""', "\0"]
]


@pytest.fixture
def recorded_tasks(spark, tmp_path_factory):
    """Return a context manager that yields a list and, on exit, fills it with task metrics from Spark's event log."""

    @contextmanager
    def record_task_metrics() -> Iterator[list[dict]]:
        sc = spark._jsc.sc()
        jvm = spark._jvm
        log_dir = tmp_path_factory.mktemp("events")
        task_metrics = []
        log_conf = (
            sc.getConf()
            .set("spark.eventLog.compress", "false")
            .set("spark.eventLog.rolling.enabled", "false")
        )
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "tasks",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(log_dir.as_uri()),
            log_conf,
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        try:
            yield task_metrics
        finally:
            sc.listenerBus().waitUntilEmpty()
            sc.removeSparkListener(listener)
            listener.stop()
        with (log_dir / "tasks").open() as log_file:
            task_metrics += (
                event["Task Metrics"]
                for event in map(json.loads, log_file)
                if "Task Metrics" in event
            )

    return record_task_metrics


def rows_read(task_metrics: list[dict]) -> int:
    return sum(task["Input Metrics"]["Records Read"] for task in task_metrics)


def write_source_csv(directory: Path, rows: list[list[str]]) -> str:
    with (directory / "source.csv").open("w", newline="", encoding="utf-8") as csv_file:
        csv.writer(csv_file, lineterminator="\n").writerows([HEADER, *rows])
    return f"{directory}/source.csv"


def test_publish_task_does_not_buffer_messages(spark, recorded_tasks, tmp_path):
    topic_names = [*get_topics(FEEDS), "topic-fan", "", None]
    topic_col = get(lit(topic_names), (col("id") % len(topic_names)).cast("int"))
    messages_df = spark.range(700, numPartitions=1).select(
        topic_col, when(col("id") % 2 == 0, "{}")
    )
    topics = FolderTopics(f"{tmp_path}/topics")
    original_conf = spark.conf.getAll
    with recorded_tasks() as tasks:
        topics.publish(messages_df.toDF("topic", "payload"))
    assert [
        (task["Peak Execution Memory"], task["Peak On Heap Execution Memory"])
        for task in tasks
    ] == [(0, 0)]
    assert spark.conf.getAll == original_conf

    published = topics.read(spark).orderBy("offset_no")["topic", "payload"].collect()
    assert published == [
        (topic_names[i % len(topic_names)], None if i % 2 else "{}") for i in range(700)
    ]
    file_offsets = [
        pq.ParquetFile(path).read()["offset_no"].to_pylist()
        for path in tmp_path.glob("topics/*/*/part-*")
    ]
    assert len(file_offsets) == len(FEEDS) + 1 and all(
        offsets == sorted(offsets) for offsets in file_offsets
    )


def test_open_topic_files_are_flushed_in_small_row_groups(spark, tmp_path):
    payload_col = sha2(col("id").cast("string"), 512)
    messages_df = spark.range(300_000, numPartitions=1).select(
        lit(FEEDS[0].topic), payload_col
    )
    FolderTopics(f"{tmp_path}/topics").publish(messages_df.toDF("topic", "payload"))
    (metadata,) = map(pq.read_metadata, tmp_path.glob("topics/*/*/part-*"))
    assert (
        max(
            metadata.row_group(i).total_byte_size
            for i in range(metadata.num_row_groups)
        )
        < 20 * 1024**2
    )


@pytest.mark.parametrize(
    ("sound", "unsendable"),
    [(VALID_ROWS, INVALID_ROWS), (VALID_ROWS, []), ([], INVALID_ROWS), ([], [])],
)
def test_publish_writes_topics_and_quarantine_in_single_scan(
    spark, recorded_tasks, tmp_path, sound, unsendable
):
    source = write_source_csv(tmp_path, unsendable + sound)
    topics = FolderTopics(f"{tmp_path}/topics")
    with recorded_tasks() as tasks:
        result = publish_source(
            spark, source, topics, f"{tmp_path}/unsendable", line_breaks_in_cells=True
        )
    assert result == PublishResult(len(sound + unsendable), len(unsendable))
    assert read_csv_rows(tmp_path / "unsendable", HEADER) == unsendable
    assert sorted(message.topic for message in topics.read(spark).collect()) == sorted(
        len(sound) * get_topics(FEEDS)
    )
    assert rows_read(tasks) <= 1 + result.rows_read + result.quarantined


def test_nothing_is_published_if_quarantine_write_fails(spark, tmp_path):
    (tmp_path / "taken").mkdir()
    (tmp_path / "taken" / "notes.txt").touch()
    topics = FolderTopics(f"{tmp_path}/topics")
    with pytest.raises(FileExistsError, match="notes.txt"):
        publish_source(
            spark, write_source_csv(tmp_path, VALID_ROWS), topics, f"{tmp_path}/taken"
        )
    assert topics.publications(spark) == 0 and not list(
        tmp_path.glob("topics/**/part-*")
    )


def test_quarantine_does_not_overwrite_source(spark, tmp_path):
    topics = FolderTopics(f"{tmp_path}/topics")
    quarantine_dir = tmp_path / "unsendable"
    publish_source(
        spark, write_source_csv(tmp_path, INVALID_ROWS[:1]), topics, str(quarantine_dir)
    )
    original_files = set(quarantine_dir.iterdir())
    with pytest.raises(FileExistsError, match="holds the source"):
        publish_source(spark, f"{quarantine_dir}/", topics, str(quarantine_dir))
    assert (
        set(quarantine_dir.iterdir()) == original_files
        and topics.publications(spark) == 1
    )


def test_kafka_receives_only_valid_rows_after_quarantine_write(
    spark, tmp_path, monkeypatch
):
    def fake_publish(_, messages_df):
        assert read_csv_rows(tmp_path / "unsendable", HEADER) == INVALID_ROWS[:1]
        sent_topics.extend(message.topic for message in messages_df.collect())

    sent_topics = []
    source = write_source_csv(tmp_path, INVALID_ROWS[:1] + VALID_ROWS[:1])
    monkeypatch.setattr(KafkaTopics, "publish", fake_publish)
    assert publish_source(
        spark, source, KafkaTopics("one.example:9092"), f"{tmp_path}/unsendable"
    ) == PublishResult(2, 1)
    assert sent_topics == get_topics(FEEDS)


def test_chain_scans_only_suspect_files_for_invalid_rows(
    spark, recorded_tasks, tmp_path
):
    rows = [
        *VALID_ROWS,
        ["noon", *VALID_ROWS[0][1:]],
        ["09:00:00", "", *VALID_ROWS[0][2:]],
    ]
    paths = (write_source_csv(tmp_path, rows), f"{tmp_path}/work", f"{tmp_path}/report")
    run_net_disk_chain(spark, *paths)
    with recorded_tasks() as report_tasks:
        run_net_disk_chain(spark, *paths)
    invalid_df = spark.read.csv(
        f"{tmp_path}/work/{NET_DISK_GROUP.name}/unusable", header=True
    )["feed", "reason"]
    expected = [
        (feed, reason)
        for feed in ("disk", "net")
        for reason in ("bad_time", "no_server")
    ]
    assert sorted(invalid_df.collect()) == expected
    assert rows_read(report_tasks) <= 2 * len(rows) + len(expected)


@pytest.mark.parametrize(
    ("line_breaks", "landed_earlier"), [(True, False), (False, False), (True, True)]
)
def test_chain_output_matches_full_scan(spark, tmp_path, line_breaks, landed_earlier):
    def read_quarantine(path: str) -> list[str]:
        return sorted(
            map(
                str,
                read_csv(
                    spark, path, schema, header=True, line_breaks_in_cells=True
                ).collect(),
            )
        )

    schema = ", ".join(f"cell_{i} string" for i in range(7))
    source = write_source_csv(tmp_path, VALID_ROWS[:50] + EDGE_CASE_ROWS)
    work_dir = f"{tmp_path}/work"
    group = NET_DISK_GROUP
    landed = publish_and_land(
        spark, source, work_dir if landed_earlier else f"{tmp_path}/plain", group, True
    )
    output_paths = (f"{tmp_path}/expected", f"{tmp_path}/unusable")
    expected = write_net_disk_report(
        spark, *landed, *output_paths, line_breaks_in_cells=line_breaks
    )

    if not landed_earlier:
        publish_source(
            spark,
            source,
            FolderTopics(f"{work_dir}/{group.name}/topics"),
            f"{work_dir}/bad",
            group.feeds,
            True,
        )
    report_df = run_net_disk_chain(
        spark, source, work_dir, f"{tmp_path}/report", line_breaks_in_cells=line_breaks
    )
    assert_same_table(report_df, expected.rows.toArrow())
    assert (
        read_quarantine(f"{work_dir}/{group.name}/unusable")
        == read_quarantine(output_paths[1])
        != []
    )
