"""Streaming jobs while they run, when messages come late, and when they die in the middle of a batch."""

import random
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    sort_array,
    unix_micros,
    unix_seconds,
)

from rackpulse.catalog import discover_queries, load_reference_sql
from rackpulse.model import (
    CPU,
    CPU_MEM_GROUP,
    DISK,
    FEEDS,
    GROUPS,
    MEM,
    NET,
    NET_DISK_GROUP,
    SlidingWindow,
    get_topics,
)
from rackpulse.operators.messages import filter_by_feeds, route_messages
from rackpulse.operators.pairing import aggregate_pair_panes, get_paired_instants
from rackpulse.plans.reports.cpu_mem import compute_window_averages
from rackpulse.session import overridden
from rackpulse.sources import filesystem
from rackpulse.sources.archive import SCHEMAS, read_table, table_path
from rackpulse.sources.topics import ArchivedLog, FolderTopics, KafkaTopics
from rackpulse.streaming import (
    adaptive_limits,
    closed_windows,
    final_alerts,
    landing,
    live_alerts,
    notifications,
    replay,
    resent,
    resuming,
    sessions,
    status,
    unpaired,
)
from rackpulse.streaming.job import StreamJob
from rackpulse.streaming.timeliness import batch_audit_table, quarantine_table
from tests.comparing import assert_same_table, read_csv_rows, run_sql
from tests.made_up import to_log_rows, at, make_message


def make_table_reader(open_table, *finalisers):
    """Return a function that finalises a job and reads its table. Finalisers run twice to check idempotency."""

    def read(job: StreamJob) -> DataFrame:
        for finalise in 2 * finalisers:
            finalise(job)
        return open_table(job).read()

    return read


land_cpu_mem = partial(landing.start_landing, group=CPU_MEM_GROUP)
land_net_disk = partial(landing.start_landing, group=NET_DISK_GROUP)

# Maps each query name to its (start function, result reader).
JOBS = {
    "land_net_disk_topics": (
        land_net_disk,
        partial(landing.read_landed, group=NET_DISK_GROUP),
    ),
    "stream_closed_net_windows": (
        closed_windows.start_closing_net_windows,
        make_table_reader(
            closed_windows.closed_window_table,
            closed_windows.finish_closing_net_windows,
        ),
    ),
    "stream_cpu_mem_alerts": (
        live_alerts.start_cpu_mem_alerts,
        make_table_reader(live_alerts.cpu_mem_alert_table),
    ),
    "stream_final_cpu_mem_alerts": (
        final_alerts.start_final_cpu_mem_alerts,
        make_table_reader(
            final_alerts.final_cpu_mem_table, final_alerts.finish_final_cpu_mem_alerts
        ),
    ),
    "stream_final_net_disk_alerts": (
        final_alerts.start_final_net_disk_alerts,
        make_table_reader(
            final_alerts.final_net_disk_table, final_alerts.finish_final_net_disk_alerts
        ),
    ),
    "stream_flood_notifications": (
        notifications.start_flood_notifications,
        make_table_reader(notifications.notification_table),
    ),
    "stream_latest_readings": (
        status.start_latest_readings,
        make_table_reader(status.latest_reading_table),
    ),
    "stream_net_disk_alerts": (
        live_alerts.start_net_disk_alerts,
        make_table_reader(live_alerts.net_disk_alert_table),
    ),
    "stream_reporting_sessions": (
        sessions.start_sessions,
        make_table_reader(sessions.session_table),
    ),
    "stream_topic_throughput": (status.start_throughput, status.read_throughput),
    "stream_unpaired_messages": (
        unpaired.start_unpaired,
        make_table_reader(unpaired.unpaired_table, unpaired.finish_unpaired),
    ),
}
ORDER_INDEPENDENT_JOBS = [
    name
    for name in JOBS
    if not name.startswith(("stream_closed", "stream_final", "stream_flood"))
]


@pytest.fixture
def job(spark, tmp_path):
    with overridden(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield StreamJob(spark, f"{tmp_path}/output", f"{tmp_path}/progress")


@pytest.fixture
def topics(tmp_path) -> FolderTopics:
    return FolderTopics(f"{tmp_path}/topics")


@pytest.fixture
def send(spark, topics, archive_of):
    def publish(*messages: tuple) -> None:
        log_rows = to_log_rows(
            list(messages), first_offset=1000 * topics.publications(spark)
        )
        topics.append(
            read_table(spark, archive_of(topic_messages=log_rows), "topic_messages")
        )

    return publish


def simulate_last_batch_crash(job: StreamJob, while_writing: bool) -> None:
    """Simulate a crash by deleting the last batch's commit and, if `while_writing`, its _SUCCESS markers."""
    (commits_dir,) = Path(job.progress).rglob("commits")
    batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    success_markers = (
        Path(job.output).rglob(f"batch={batch_id}/_SUCCESS") if while_writing else []
    )
    for path in [
        commits_dir / str(batch_id),
        commits_dir / f".{batch_id}.crc",
        *success_markers,
    ]:
        path.unlink(missing_ok=True)


def split_log_unevenly(spark, archive: str) -> list[DataFrame]:
    times = sorted(
        pq.read_table(table_path(archive, "topic_messages"))["logged_at"]
        .cast("int64")
        .to_pylist()
    )
    bounds = [
        times[0],
        times[len(times) // 3],
        times[len(times) // 3 + 150],
        times[-1] + 1,
    ]
    log_df = read_table(spark, archive, "topic_messages")
    return [
        log_df.filter(unix_micros("logged_at").between(start, end - 1))
        for start, end in zip(bounds, bounds[1:])
    ]


def run_with_crashes(start, archive: str, topics: FolderTopics, job: StreamJob) -> None:
    *crash_batches, final_batch = split_log_unevenly(job.spark, archive)
    for batch, while_writing in zip(crash_batches, (True, False)):
        topics.append(batch)
        start(topics, job).awaitTermination()
        simulate_last_batch_crash(job, while_writing)
    topics.append(final_batch)
    start(topics, job).awaitTermination()


@pytest.mark.parametrize("name", JOBS)
def test_results_are_unaffected_by_crashes_and_batch_sizes(
    awkward_archive, topics, job, name
):
    start, read_result = JOBS[name]
    run_with_crashes(start, awkward_archive, topics, job)
    assert_same_table(
        read_result(job),
        run_sql(awkward_archive, load_reference_sql(discover_queries()[name])),
    )


@pytest.fixture(scope="module")
def jumbled_topics(spark, awkward_archive, tmp_path_factory) -> ArchivedLog:
    """Return a log read one file per batch: later offsets first, with one memory and one disk partition delayed."""
    log_dir = tmp_path_factory.mktemp("jumbled")
    log_df = read_table(spark, awkward_archive, "topic_messages")
    is_delayed = col("topic").isin(MEM.topic, DISK.topic) & (col("partition_no") == 0)
    is_early_offset = col("offset_no") % 2**32 < 400
    for predicate in (
        ~is_delayed & ~is_early_offset,
        ~is_delayed & is_early_offset,
        is_delayed,
    ):
        log_df.filter(predicate).coalesce(1).write.parquet(str(log_dir), mode="append")
    return ArchivedLog(str(log_dir), bytes_per_batch=1)


@pytest.mark.parametrize("name", ORDER_INDEPENDENT_JOBS)
def test_results_are_independent_of_arrival_order(
    awkward_archive, jumbled_topics, job, name
):
    start, read_result = JOBS[name]
    query = start(jumbled_topics, job)
    query.awaitTermination()
    assert query.lastProgress.batchId == 2
    assert_same_table(
        read_result(job),
        run_sql(awkward_archive, load_reference_sql(discover_queries()[name])),
    )


def test_sessions_match_reference_with_many_small_batches(
    spark, awkward_archive, job, tmp_path
):
    read_table(spark, awkward_archive, "topic_messages").repartition(10).write.parquet(
        f"{tmp_path}/log"
    )
    sessions.start_sessions(
        ArchivedLog(f"{tmp_path}/log", bytes_per_batch=1), job
    ).awaitTermination()
    sessions_df = sessions.session_table(job).read()
    assert any("merged_8" in path for path in sessions_df.inputFiles())
    assert_same_table(
        sessions_df,
        run_sql(
            awkward_archive, load_reference_sql(sessions.stream_reporting_sessions)
        ),
    )


@pytest.mark.parametrize(
    ("start", "feeds"),
    [
        (final_alerts.start_final_cpu_mem_alerts, CPU_MEM_GROUP.feeds),
        (final_alerts.start_final_net_disk_alerts, NET_DISK_GROUP.feeds),
        (adaptive_limits.start_adaptive_limits, FEEDS),
    ],
)
def test_every_message_is_processed_or_quarantined(
    spark, awkward_archive, jumbled_topics, job, start, feeds
):
    start(jumbled_topics, job).awaitTermination()
    subscribed_df = filter_by_feeds(
        read_table(spark, awkward_archive, "topic_messages"), feeds
    )
    num_used, num_quarantined = (
        batch_audit_table(job).read().agg(F.sum("used"), F.sum("set_aside")).first()
    )
    quarantined_df = quarantine_table(job).read()
    assert (
        num_used
        and num_used + num_quarantined == subscribed_df.count()
        and quarantined_df.count() == num_quarantined
    )
    assert quarantined_df.drop("reason").exceptAll(subscribed_df).isEmpty()
    assert {"unreadable", "window_closed"} <= {
        row.reason for row in quarantined_df.select("reason").distinct().collect()
    }


def test_job_cannot_finish_mid_batch_or_restart_once_finished(topics, job, send):
    send(make_message(NET, "web", 5, 1.0, 1.0))
    closed_windows.start_closing_net_windows(topics, job).awaitTermination()
    simulate_last_batch_crash(job, while_writing=True)
    with pytest.raises(RuntimeError, match="middle of a batch"):
        closed_windows.finish_closing_net_windows(job)
    closed_windows.start_closing_net_windows(topics, job).awaitTermination()
    closed_windows.finish_closing_net_windows(job)
    with pytest.raises(RuntimeError, match="finished"):
        closed_windows.start_closing_net_windows(topics, job)


def test_publish_and_landing_writes_are_atomic(
    topics, job, send, tmp_path, monkeypatch
):
    stats_job = StreamJob(job.spark, f"{tmp_path}/statistics", f"{tmp_path}/watched")
    steps = [
        lambda: send(*(make_message(CPU, "web", second, 1.0) for second in range(10))),
        lambda: land_cpu_mem(topics, job).awaitTermination(),
        lambda: status.start_landed_statistics(
            job.output, stats_job
        ).awaitTermination(),
    ]
    for write, read in zip(steps, steps[1:]):

        def run_reader_then_fail(*_, read=read):
            monkeypatch.undo()
            read()
            raise InterruptedError("this failure is made up for the test")

        monkeypatch.setattr(filesystem, "move_into_place", run_reader_then_fail)
        with pytest.raises(Exception, match="made up"):
            write()
        write()
    steps[-1]()
    assert status.landed_statistics_table(stats_job).read().collect() == [
        ("cpu", "web", 0, 10, 1.0, 1.0)
    ]


def assert_messages_deduplicated(output_df: DataFrame, archive: str) -> None:
    log = pq.read_table(
        table_path(archive, "topic_messages"), columns=output_df.columns
    )
    input_rows = {
        row
        for row in zip(*log.to_pydict().values())
        if row[0] in get_topics(FEEDS) and row[1] is not None
    }
    output_rows = [tuple(row) for row in output_df.collect()]
    assert set(output_rows) < input_rows
    assert sorted(row[:2] for row in output_rows) == sorted(
        {input_row[:2] for input_row in input_rows}
    )


def test_resent_messages_are_deduplicated(spark, medium_archive):
    assert_messages_deduplicated(
        resent.stream_drop_resent(spark, medium_archive), medium_archive
    )


def test_resent_messages_are_deduplicated_in_any_order(
    awkward_archive, jumbled_topics, job
):
    resent.start_dropping_resent(jumbled_topics, job).awaitTermination()
    assert_messages_deduplicated(
        resent.unique_message_table(job).read(), awkward_archive
    )


def test_resent_messages_are_deduplicated_after_crashes(awkward_archive, topics, job):
    run_with_crashes(resent.start_dropping_resent, awkward_archive, topics, job)
    assert_messages_deduplicated(
        resent.unique_message_table(job).read(), awkward_archive
    )


def test_landed_rows_are_readable_while_query_is_active(topics, job, send):
    query = land_cpu_mem(
        topics, StreamJob(job.spark, job.output, job.progress, every="200 milliseconds")
    )
    try:
        # Synthetic messages; the second payload is deliberately truncated.
        send(
            make_message(CPU, ' Web,"1"', 5, 42.5),
            (MEM.topic, 6, '{"ts": "00:00'),
            make_message(NET, "web", 5, 1.0, 2.0),
        )
        query.processAllAvailable()
        assert query.isActive
        assert read_csv_rows(Path(job.output, "feed=cpu")) == [
            ["00:00:05", ' Web,"1"', "42.5"]
        ]
    finally:
        query.stop()
    undecodable_df = landing.undecodable_table(job, CPU_MEM_GROUP).read()
    assert undecodable_df.collect() == [
        (MEM.topic, 0, 1, "not_object", '{"ts": "00:00')
    ]


def test_consumer_groups_use_separate_checkpoints_and_new_files_are_counted_once(
    topics, job, send, tmp_path
):
    stats_job = StreamJob(job.spark, f"{tmp_path}/statistics", f"{tmp_path}/watched")
    for reading, consumers in (
        (10.0, [land_cpu_mem]),
        (30.0, [land_cpu_mem, land_net_disk]),
    ):
        send(
            make_message(CPU, "web", 5, reading), make_message(DISK, "web", 5, reading)
        )
        for start in consumers:
            start(topics, job).awaitTermination()
        status.start_landed_statistics(job.output, stats_job).awaitTermination()
        simulate_last_batch_crash(stats_job, while_writing=False)
    stats_df = status.landed_statistics_table(stats_job).read()
    assert sorted(stats_df.collect()) == [
        ("cpu", "web", 0, 2, 20.0, 30.0),
        ("disk", "web", 0, 2, 20.0, 30.0),
    ]


def test_server_id_with_newline_is_handled_end_to_end(topics, job, send, tmp_path):
    stats_job = StreamJob(job.spark, f"{tmp_path}/statistics", f"{tmp_path}/watched")
    send(make_message(CPU, "line\nbreak", 5, 1.0))
    land_cpu_mem(topics, job).awaitTermination()
    status.start_landed_statistics(
        job.output, stats_job, line_breaks_in_cells=True
    ).awaitTermination()
    assert status.landed_statistics_table(stats_job).read().collect() == [
        ("cpu", "linebreak", 0, 1, 1.0, 1.0)
    ]


def test_new_checkpoint_with_existing_output_is_rejected(topics, job, send, tmp_path):
    send(make_message(CPU, "web", 5, 1.0))
    land_cpu_mem(topics, job).awaitTermination()
    with pytest.raises(FileExistsError):
        land_cpu_mem(
            topics, StreamJob(job.spark, job.output, f"{tmp_path}/other-progress")
        )


def test_late_message_updates_only_affected_windows(topics, job, send):
    alert_table = live_alerts.cpu_mem_alert_table(job)
    send(make_message(CPU, "web", 61, 100.0))
    live_alerts.start_cpu_mem_alerts(topics, job).awaitTermination()
    assert alert_table.read().isEmpty()

    send(
        *(
            make_message(feed, "web", second, 70.0)
            for feed in (CPU, MEM)
            for second in (55, 900)
        )
    )
    live_alerts.start_cpu_mem_alerts(topics, job).awaitTermination()
    assert {row.alert for row in alert_table.read().collect()} == {None}

    send(make_message(MEM, "web", 61, 10.0, logged=5000))
    live_alerts.start_cpu_mem_alerts(topics, job).awaitTermination()
    updated_df = alert_table.changes.read_last()[
        "window_start_sec", "avg_cpu", "avg_mem"
    ]
    assert sorted(updated_df.collect()) == [(40, 85, 40), (50, 85, 40), (60, 100, 10)]
    assert alert_table.read().count() == 7


def test_streaming_matches_batch_for_custom_window(spark, awkward_archive):
    window = SlidingWindow(140, 45)
    feeds = CPU_MEM_GROUP.feeds
    start = partial(live_alerts.start_cpu_mem_alerts, window=window)
    streamed_df = live_alerts.cpu_mem_alert_table(
        replay.replay_log(spark, awkward_archive, start)
    ).read()
    paired_df = get_paired_instants(
        route_messages(read_table(spark, awkward_archive, "topic_messages"), feeds)
    )
    assert_same_table(
        streamed_df.drop("alert"),
        compute_window_averages(
            aggregate_pair_panes(paired_df, window), window
        ).toArrow(),
    )


def test_late_message_merges_two_sessions(topics, job, send):
    for seconds in ([0, 100, 160, 500], [130]):
        send(*(make_message(DISK, "web", second, 1.0) for second in seconds))
        sessions.start_sessions(topics, job).awaitTermination()
    sessions_df = sessions.session_table(job).read().drop("server_id")
    assert sorted(sessions_df.collect()) == [(0, 0, 1), (100, 160, 3), (500, 500, 1)]


def test_window_closes_55_seconds_after_start_and_late_messages_are_quarantined(
    topics, job, send
):
    snapshots = []
    for second in (134, 135):
        send(
            make_message(NET, "web", 100, 7.0, 0.0, logged=second - 14),
            make_message(NET, "other", second, 1.0, 0.0),
        )
        closed_windows.start_closing_net_windows(topics, job).awaitTermination()
        snapshots.append(closed_windows.closed_window_table(job).read().collect())
    assert snapshots == [[], [("web", 80, 1, 7.0, 7.0)]]
    assert [
        row.offset_no for row in closed_windows.off_time_table(job).read().collect()
    ] == [1000]


def test_unpaired_message_waits_for_slowest_partition_and_is_retracted_on_late_match(
    topics, job, send
):
    def publish_and_get_unpaired_servers(*messages: tuple) -> list[str]:
        send(*messages)
        unpaired.start_unpaired(topics, job).awaitTermination()
        return [row.server_id for row in unpaired.unpaired_table(job).read().collect()]

    pair_at_deadline = [
        make_message(CPU, "slow", 0, 1.0, logged=1),
        make_message(MEM, "slow", 0, 1.0, logged=21),
    ]
    newer_messages = [
        make_message(CPU, "waiting", 30, 1.0),
        make_message(CPU, "newest", 600, 1.0),
    ]
    assert publish_and_get_unpaired_servers(
        make_message(CPU, "alone", 0, 1.0), *pair_at_deadline, *newer_messages
    ) == ["alone"]
    assert publish_and_get_unpaired_servers(
        make_message(MEM, "alone", 0, 1.0), make_message(MEM, "newest", 600, 1.0)
    ) == ["waiting"]


def test_kafka_starting_offsets_cover_every_partition(spark):
    group = GROUPS[0]
    commits_df = spark.createDataFrame(
        [(group.name, CPU.topic, 1, 7, at(1))], SCHEMAS["offset_commits"]
    )
    kafka_source = KafkaTopics(
        "broker.example:9092",
        starting_offsets=resuming.starting_offsets(commits_df, group, 2),
    )
    expected = '{"topic-cpu": {"0": -2, "1": 7}, "topic-mem": {"0": -2, "1": -2}}'
    assert kafka_source.reader_options(group.feeds)["startingOffsets"] == expected


def test_resume_delivers_exactly_once_after_checkpoint_loss(
    spark, topics, job, send, tmp_path
):
    group = GROUPS[0]
    rewound_commits = [
        (group.name, CPU.topic, 0, 3, at(1)),
        (group.name, CPU.topic, 0, 2, at(2)),
    ]
    commits_df = spark.createDataFrame(rewound_commits, SCHEMAS["offset_commits"])
    send(*(make_message(CPU, "web", second, 1.0) for second in range(4)))
    resuming.start_resuming(topics, job, group, commits_df).awaitTermination()
    Path(resuming.offset_table(job, group).folder, "batch=1", "_SUCCESS").unlink()

    send(make_message(CPU, "web", 9, 1.0))
    restarted_job = StreamJob(spark, job.output, f"{tmp_path}/other-progress")
    resuming.start_resuming(topics, restarted_job, group, commits_df).awaitTermination()
    assert sorted(
        row.offset_no for row in resuming.delivered_table(job, group).read().collect()
    ) == [2, 3, 1000]
    assert resuming.offset_table(job, group).read_last().collect() == [
        (CPU.topic, 0, 2, 1001)
    ]


def test_adaptive_limits_flag_anomalies_and_adapt_to_level_shifts(topics, job, send):
    load_profiles = {
        "steady": lambda second: 30,
        "creeping": lambda second: 30 + second / 200,
        "spiking": lambda second: 60 if second == 1500 else 30,
        "shifted": lambda second: 60 if second >= 1500 else 30,
    }
    rng = random.Random(6)
    for seconds in (range(0, 1500, 10), range(1500, 3000, 10)):
        send(
            *(
                make_message(CPU, name, sec, rng.gauss(level(sec), 1))
                for sec in seconds
                for name, level in load_profiles.items()
            )
        )
        adaptive_limits.start_adaptive_limits(topics, job).awaitTermination()
        simulate_last_batch_crash(job, while_writing=False)

    anomalies_df = adaptive_limits.anomaly_table(job).read()
    seconds = sort_array(collect_list(unix_seconds("bucket_start") % 86400))
    flagged = dict(anomalies_df.groupBy("server_id").agg(seconds).collect())
    assert flagged.keys() == {"spiking", "shifted"}
    assert flagged["spiking"] == [1500]
    assert (
        flagged["shifted"][:3] == [1500, 1510, 1520] and flagged["shifted"][-1] < 2400
    )


def test_adaptive_limits_handle_clock_skew_through_last_message(spark, archive_of):
    messages = [
        make_message(CPU, "behind", sec, 30.0 if sec < 300 else 95.0, logged=sec + 90)
        for sec in range(0, 301, 10)
    ]
    anomalies_df = adaptive_limits.stream_adaptive_limits(
        spark, archive_of(topic_messages=to_log_rows(messages))
    )
    assert anomalies_df["server_id", "reading", "baseline"].collect() == [
        ("behind", 95.0, 30.0)
    ]
