"""Tests for idempotent table writes, recovery from interrupted writes and scratch directory handling."""

import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col

from rackpulse.functions.clock import DAY
from rackpulse.model import DISK, FEEDS, NET
from rackpulse.plans.storage import compaction, history, repairs, tiers
from rackpulse.sources import workspace
from rackpulse.sources.archive import (
    read_feed,
    read_messages,
    read_readings,
    read_samples,
)
from rackpulse.sources.filesystem import temporary_folder
from rackpulse.sources.tables import AppendTable, KeyedTable
from tests.comparing import assert_same_table
from tests.made_up import to_log_rows, at, make_message


def mark_batch_incomplete(batch_dir: Path) -> None:
    """Delete a batch's _SUCCESS marker to simulate a crash just before commit."""
    (batch_dir / "_SUCCESS").unlink()


def test_append_table_ignores_duplicate_and_incomplete_batches(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "id bigint")
    table.append(0, spark.range(2))
    table.append(0, spark.range(50))
    table.append(1, spark.range(2, 9))
    mark_batch_incomplete(tmp_path / "batch=1")
    assert table.read().count() == 2
    table.append(table.next_number(), spark.range(2, 4))
    assert sorted(row.id for row in table.read().collect()) == [0, 1, 2, 3]


def test_keyed_table_matches_reference_dict_despite_interrupted_compaction(
    spark, tmp_path
):
    table = KeyedTable(
        spark, str(tmp_path), "note string, id bigint", ("id",), merge_every=2
    )
    rng, snapshots = random.Random(4), [{}]
    for batch_id in range(11):
        changes = [
            (rng.choice([None, f"v{batch_id}"]), key, rng.random() < 0.3)
            for key in rng.sample(range(9), 5)
        ]
        table.upsert(
            batch_id,
            spark.createDataFrame(
                changes, "note string, id bigint, deleted boolean"
            ).coalesce(1),
        )
        if batch_id == 5:
            mark_batch_incomplete(tmp_path / "merged_2" / "batch=4")
        merged = snapshots[-1] | {key: note for note, key, _ in changes}
        snapshots.append(
            {
                key: note
                for key, note in merged.items()
                if (note, key, True) not in changes
            }
        )
    for batch_id, expected in enumerate(snapshots):
        assert sorted(
            (key, note) for note, key in table.read(before=batch_id).collect()
        ) == sorted(expected.items())
    scanned_dirs = {Path(path).parts[-3:-1] for path in table.read().inputFiles()}
    assert scanned_dirs == {
        ("merged_8", "batch=0"),
        ("merged_2", "batch=8"),
        ("changes", "batch=10"),
    }


def test_interrupted_merge_can_be_rerun(spark, small_archive, tmp_path):
    table = repairs.disk_table(spark, str(tmp_path))
    messages_df = read_messages(spark, small_archive)
    repairs.store_disk_readings(read_readings(spark, small_archive, DISK), table)
    before_merge = table.read().toArrow()
    repairs.merge_disk_messages(messages_df, table)
    after_merge = table.read().toArrow()

    mark_batch_incomplete(tmp_path / "changes" / "batch=1")
    assert_same_table(table.read(), before_merge)
    repairs.merge_disk_messages(messages_df, table)
    assert_same_table(table.read(), after_merge)

    repairs.merge_disk_messages(messages_df, table)
    assert_same_table(
        table.read()["server_id", "sec", "disk_io"],
        after_merge.select(["server_id", "sec", "disk_io"]),
    )


def test_window_refresh_is_idempotent(spark, awkward_archive, tmp_path):
    table = repairs.net_window_table(spark, str(tmp_path))
    messages_df = read_messages(spark, awkward_archive)
    repairs.store_net_windows(read_readings(spark, awkward_archive, NET), table)
    initial_count = table.read().count()
    inserted_count = (
        repairs.refresh_windows(messages_df, table)
        .filter(col("old_max").isNull())
        .count()
    )
    assert inserted_count and table.read().count() == initial_count + inserted_count
    assert repairs.refresh_windows(messages_df, table).isEmpty()


def test_compaction_and_tiers_overwrite_previous_output(
    spark, awkward_archive, small_archive, tmp_path
):
    for archive in (awkward_archive, small_archive):
        feed_dfs = {feed: read_feed(spark, archive, feed) for feed in FEEDS}
        compacted_df = compaction.write_compacted(feed_dfs, f"{tmp_path}/compacted")
        tiers.write_tiers(read_samples(spark, archive), f"{tmp_path}/tiers")
    for df in (compacted_df, spark.read.parquet(f"{tmp_path}/tiers/every_300_sec")):
        assert not df.isEmpty() and df.filter("server_id = 'shared-name'").isEmpty()


def test_history_load_is_order_independent_idempotent_and_restartable(
    spark, archive_of, tmp_path
):
    # Synthetic messages: the same time of day on three dates, a correction logged after midnight, and a malformed payload.
    messages = [
        make_message(DISK, "Web", DAY - 1, float(day), logged=(day + 1) * DAY - 1)
        for day in range(3)
    ]
    messages += [
        make_message(DISK, "web", DAY - 1, 9.0, logged=DAY + 5),
        (DISK.topic, DAY + 6, "{"),
    ]
    log_df = read_messages(spark, archive_of(topic_messages=to_log_rows(messages)))
    history_dir = str(tmp_path)
    first_day, second_day, third_day = (at(day * DAY).date() for day in range(3))

    history.load_history(log_df, history_dir, [third_day])
    third_day_files = sorted((tmp_path / f"sample_date={third_day}").rglob("*"))
    history.load_history(log_df, history_dir, [second_day])
    mark_batch_incomplete(tmp_path / f"sample_date={first_day}" / "changes" / "batch=0")
    for day in (second_day, first_day, second_day):
        history.load_history(log_df, history_dir, [day])
    assert sorted(
        history.read_history(spark, history_dir)["sample_date", "reading"].collect()
    ) == [
        (first_day, 9.0),
        (second_day, 1.0),
        (third_day, 2.0),
    ]
    assert sorted((tmp_path / f"sample_date={third_day}").rglob("*")) == third_day_files
    assert history.quarantine_table(spark, history_dir).read()[
        "offset_no", "payload"
    ].collect() == [(4, "{")]


def mock_cluster_session(conf: dict[str, str]) -> SimpleNamespace:
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )


def test_cluster_requires_shared_checkpoint_dir():
    assert (
        workspace.get_shared_root(
            mock_cluster_session({"spark.checkpoint.dir": "hdfs:///scratch"})
        )
        == "hdfs:///scratch"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_root(mock_cluster_session({}))


def test_temporary_folder_cleanup_preserves_sibling_files(spark, tmp_path):
    (tmp_path / "kept").touch()
    with pytest.raises(InterruptedError), temporary_folder(
        spark, str(tmp_path)
    ) as temp_dir:
        Path(temp_dir, "scratch").touch()
        raise InterruptedError
    assert [path.name for path in tmp_path.iterdir()] == ["kept"]
