"""End-to-end CLI tests, from a synthetic source file to both reports."""

from datetime import datetime, timedelta, timezone
from pathlib import Path

import pytest

from rackpulse.catalog import discover_queries
from rackpulse.cli import main
from rackpulse.streaming.job import StreamJob
from rackpulse.streaming.status import landed_statistics_table
from tests.comparing import read_csv_rows

SOURCE_CSV = """\
ts,server_id,cpu_pct,mem_pct,net_in,net_out,disk_io
09:00:00,web-1,60,10,9000,1,5
09:00:00,web-2,10,10,1,1,2000
09:00:00,web-3,n/a,10,1,1,1
"""


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Return a function that runs a CLI command, with @ replaced by tmp_path, and returns its stdout."""
    (tmp_path / "source.csv").write_text(SOURCE_CSV)

    def run_command(command: str) -> str:
        main([arg.replace("@", str(tmp_path)) for arg in command.split()])
        return capsys.readouterr().out

    return run_command


def test_publish_land_and_report_step_by_step(run, tmp_path):
    assert (
        run("publish --source @/source.csv --topics @/topics --quarantine @/bad")
        == "3 rows read, 1 quarantined\n"
    )
    for group in ("consumer-group-1", "consumer-group-2"):
        run(f"land {group} --topics @/topics --output @/landed --progress @/progress")

    run(
        "cpu-mem-report --cpu @/landed/feed=cpu --mem @/landed/feed=mem --report @/cpu-mem --cpu-limit 50"
    )
    assert [
        "web-1",
        "09:00:00",
        "09:00:30",
        "60.0",
        "10.0",
        "CPU spike suspected",
    ] in read_csv_rows(tmp_path / "cpu-mem")

    input_args = "--net @/landed/feed=net --disk @/landed/feed=disk"
    assert (
        run(f"net-disk-report {input_args} --report @/net-disk --quarantine @/unusable")
        == "0 rows quarantined\n"
    )
    assert (
        run(f"net-disk-file {input_args} --file @/first.csv --rows 1")
        == "1 of 2 rows written\n"
    )
    assert (tmp_path / "first.csv").read_text().splitlines()[1:] == [
        "web-1,09:00:00,09:00:30,9000.0,5.0,Possible DDoS"
    ]


def test_chain_and_stream_apply_job_specific_options(spark, run, tmp_path):
    run(
        "chain net-disk --source @/source.csv --work @/work --report @/report --window 60 --slide 60"
    )
    assert [
        "web-2",
        "09:00:00",
        "09:01:00",
        "1.0",
        "2000.0",
        "Disk thrash suspected",
    ] in read_csv_rows(tmp_path / "report")

    topics_arg = "--topics @/work/consumer-group-2/topics"
    run(
        f"stream flood-notifications {topics_arg} --output @/live --progress @/progress --net-limit 0.5"
    )
    assert spark.read.parquet(f"{tmp_path}/live/flood_notifications").count() == 2


def test_resume_without_committed_offsets_delivers_all_messages(
    spark, run, empty_archive, tmp_path
):
    run("publish --source @/source.csv --topics @/topics --quarantine @/bad")
    commits_arg = f"--commits {empty_archive}/offset_commits.parquet"
    run(
        f"resume consumer-group-2 --topics @/topics {commits_arg} --output @/resumed --progress @/progress"
    )
    assert (
        spark.read.parquet(f"{tmp_path}/resumed/consumer-group-2/messages").count() == 4
    )


def test_watch_ingests_file_from_external_writer(spark, run, tmp_path):
    feed_dir = tmp_path / "landed" / "feed=disk"
    feed_dir.mkdir(parents=True)
    (feed_dir / "disk.csv").write_bytes(b"09:00:00,Web 1,5\r\n09:00:30,web1,7\r\n")
    run("watch --landed @/landed --output @/live --progress @/progress")
    stats_df = landed_statistics_table(
        StreamJob(spark, f"{tmp_path}/live", f"{tmp_path}/progress")
    ).read()
    assert stats_df.collect() == [("disk", "web1", 540, 2, 6.0, 7.0)]


def test_query_writes_to_stdout_parquet_or_csv(spark, run, small_archive, tmp_path):
    assert "column_name" in run(f"query source_validation --archive {small_archive}")
    run(f"query source_validation --archive {small_archive} --parquet @/verdicts")
    assert spark.read.parquet(f"{tmp_path}/verdicts").columns == [
        "column_name",
        "verdict",
        "cells",
    ]
    run(f"query source_validation --archive {small_archive} --csv @/listed")
    assert ["ts", "ok"] in [
        row[:2]
        for row in read_csv_rows(
            tmp_path / "listed", ["column_name", "verdict", "cells"]
        )
    ]


def test_query_catalog_matches_docstrings():
    lines = (Path(__file__).parents[1] / "QUERIES.md").read_text().splitlines()
    rows = [line.strip("| `").split(" | ") for line in lines if line.startswith("| `")]
    descriptions = {name.rstrip("`"): description for name, _, description in rows}
    assert descriptions == {
        name: query.__doc__ for name, query in discover_queries().items()
    }


@pytest.mark.parametrize(
    "line",
    [
        "stream sessions --topics @/t --output @/o --progress @/p --window 60",
        "stream flood-notifications --topics @/t --output @/o --progress @/p --cpu-limit 1",
        "stream throughput --topics @/t --output @/o --progress @/p --end-of-log",
        "cpu-mem-report --cpu @/c --mem @/m --report @/r --net-limit 1",
    ],
)
def test_unsupported_job_options_are_rejected(run, line):
    with pytest.raises(SystemExit, match="--"):
        run(line)


def test_alert_stream_quarantines_stale_messages_with_warning(
    spark, run, tmp_path, caplog
):
    stale_time = datetime.now(timezone.utc) - timedelta(hours=3)
    (tmp_path / "source.csv").write_text(
        SOURCE_CSV.replace("09:00:00", f"{stale_time:%H:%M:%S}")
    )
    run("publish --source @/source.csv --topics @/topics --quarantine @/bad")
    run(
        "stream final-net-disk-alerts --topics @/topics --output @/live --progress @/progress --end-of-log"
    )
    assert "used 0 messages and set 4 aside" in caplog.text
    assert {
        row.reason
        for row in spark.read.parquet(f"{tmp_path}/live/set_aside_messages").collect()
    } == {"off_time"}


def test_skipped_report_rows_are_counted_and_quarantined_with_raw_values(
    spark, run, tmp_path, caplog
):
    cpu_lines = [
        "09:00:00,a,1",
        "2025-03-30 09:00:00,a,n/a",
        "09:00:00.5,a,3",
        "09:00:00,,4",
        "9:0:1,a,5",
    ]
    (tmp_path / "cpu.csv").write_text("\n".join(cpu_lines))
    (tmp_path / "mem.csv").write_text("9:0:0,a,1\n2025-03-30T11:00:00+02:00,a,2\n")
    stdout = run(
        "cpu-mem-report --cpu @/cpu.csv --mem @/mem.csv --report @/report --quarantine @/skipped"
    )
    assert stdout == "cpu: 1 rows used, 4 skipped\nmem: 1 rows used, 1 skipped\n"
    assert "skipped 3 CPU and memory rows" in caplog.text
    skipped_df = spark.read.parquet(f"{tmp_path}/skipped").filter("feed = 'cpu'")[
        "cpu_pct", "reason"
    ]
    assert dict(skipped_df.collect()) == {
        "n/a": "bad_time",
        "3": "bad_time",
        "4": "no_server",
        "5": "no_partner",
    }

    command = "check-inputs --cpu @/cpu.csv --mem @/mem.csv --net @/mem.csv --disk @/mem.csv --quarantine @/skipped"
    assert run(f"{command} --dated").startswith(
        "cpu: 2 rows used, 3 skipped\nmem: 2 rows used, 0 skipped\nnet: 1 rows"
    )
    with pytest.raises(ValueError, match="2 network or disk rows"):
        run(f"{command} --strict")


def test_unknown_query_is_rejected(run):
    with pytest.raises(SystemExit):
        run("query no_such_query --archive @")
