"""Tests for the CPU/memory and network/disk reports: behavioural differences, custom windows and output files.

All test rows, valid or malformed, are synthetic.
"""

import math
import random
from pathlib import Path
from statistics import fmean

import pytest

from rackpulse import Limits, SlidingWindow
from rackpulse.model import CPU, DISK, MEM, NET
from rackpulse.plans.reports import cpu_mem, net_disk
from tests.comparing import read_csv_rows
from tests.made_up import clock

CPU_MEM_HEADER = [
    "server_id",
    "window_start",
    "window_end",
    "avg_cpu",
    "avg_mem",
    "alert",
]
NET_DISK_HEADER = [
    "server_id",
    "window_start",
    "window_end",
    "max_net_in",
    "max_disk_io",
    "alert",
]
OTHER_WINDOWS = [SlidingWindow(45, 20), SlidingWindow(60, 60), SlidingWindow(7, 13)]


def landed(spark, feed, rows):
    """Build a DataFrame with the feed's landing schema from (server, second, reading) tuples."""
    records = [
        (clock(second), server, *[reading] * len(feed.metrics))
        for server, second, reading in rows
    ]
    return spark.createDataFrame(records, feed.csv_schema()).coalesce(1)


def cpu_mem_rows(spark, cpu, mem, **settings) -> list[tuple]:
    report_df = cpu_mem.cpu_mem_report(
        landed(spark, CPU, cpu), landed(spark, MEM, mem), **settings
    )
    return [tuple(row) for row in report_df.collect()]


def net_disk_rows(spark, net, disk, **settings) -> list[tuple]:
    report_df = net_disk.net_disk_report(
        landed(spark, NET, net), landed(spark, DISK, disk), **settings
    )
    return [tuple(row) for row in report_df.collect()]


def evaluate_readings(report_fn, spark, readings: list[tuple]) -> dict[tuple, tuple]:
    """Map each pair of readings to its reported metrics and alert, using a separate server for each pair."""
    left_rows, right_rows = (
        [(str(index), 20, pair[side]) for index, pair in enumerate(readings)]
        for side in (0, 1)
    )
    return {
        readings[int(row[0])]: row[3:]
        for row in report_fn(spark, left_rows, right_rows)
    }


def test_cpu_mem_thresholds_apply_to_rounded_values(spark):
    expected = {
        (81.73, 78.31): (81.73, 78.31, None),
        (81.734, 78.314): (81.73, 78.31, None),
        (81.736, 78.31): (81.74, 78.31, "CPU spike suspected"),
        (81.73, 78.32): (81.73, 78.32, "Memory saturation suspected"),
        (90.0, 90.0): (90.0, 90.0, "High CPU + Memory stress"),
        (90.0, None): (90.0, None, None),
        (math.nan, 90.0): (None, 90.0, None),
    }
    assert evaluate_readings(cpu_mem_rows, spark, list(expected)) == expected


def test_net_disk_thresholds_apply_to_unrounded_values(spark):
    expected = {
        (5534.73, 1737.83): (5534.73, 1737.83, None),
        (5534.731, 1.005): (5534.73, 1.01, "Possible DDoS"),
        (0.0, 1737.831): (0.0, 1737.83, "Disk thrash suspected"),
        (9000.0, 2000.0): (9000.0, 2000.0, "Network flood + Disk thrash suspected"),
        (9000.0, None): (9000.0, None, None),
        (math.inf, 2000.0): (None, 2000.0, None),
    }
    assert evaluate_readings(net_disk_rows, spark, list(expected)) == expected


def test_only_cpu_mem_report_includes_empty_windows(spark):
    rows = [("early", 5, 1.0), ("late", 35, 2.0)]
    assert [row[:2] + row[3:4] for row in cpu_mem_rows(spark, rows, rows)] == [
        ("early", "00:00:00", 1.0),
        ("early", "00:00:10", None),
        ("early", "00:00:20", None),
        ("early", "00:00:30", None),
        ("late", "00:00:00", None),
        ("late", "00:00:10", 2.0),
        ("late", "00:00:20", 2.0),
        ("late", "00:00:30", 2.0),
    ]
    assert [row[:2] for row in net_disk_rows(spark, rows, rows)] == [
        ("early", "00:00:00"),
        ("late", "00:00:30"),
    ]


def test_only_net_disk_normalises_server_ids_and_only_cpu_mem_wraps_at_midnight(spark):
    rows = [(" Web 1", 86395, 1.0), ("WEB1", 86395, 2.0)]
    assert cpu_mem_rows(spark, rows, rows) == [
        (" Web 1", "23:59:50", "00:00:20", 1.0, 1.0, None),
        ("WEB1", "23:59:50", "00:00:20", 2.0, 2.0, None),
    ]
    assert net_disk_rows(spark, rows, rows) == [
        ("web1", "23:59:50", "24:00:20", 2.0, 2.0, None)
    ]


def test_thresholds_are_configurable(spark):
    rows = [("web", 20, 5.0)]
    limits = Limits(cpu_pct=4, disk_io=4)
    assert (
        cpu_mem_rows(spark, rows, rows, limits=limits)[0][-1] == "CPU spike suspected"
    )
    assert (
        net_disk_rows(spark, rows, rows, limits=limits)[0][-1]
        == "Disk thrash suspected"
    )


def generate_random_rows(seed: int, unmatched_server: str) -> list[tuple]:
    """Generate readings with gaps, duplicate timestamps and one server that is missing from the other table."""
    rng = random.Random(seed)
    seconds = [*range(3, 90, 4), *range(300, 400, 9)]
    return [
        (
            rng.choice(["a", "a", "b", unmatched_server]),
            rng.choice(seconds),
            rng.randrange(400) / 4,
        )
        for _ in range(150)
    ]


@pytest.mark.parametrize("window", OTHER_WINDOWS, ids=str)
def test_window_averages_match_brute_force_join(spark, window):
    cpu = generate_random_rows(1, "no-mem")
    mem = generate_random_rows(2, "no-cpu")
    pairs = [
        (*left, right[2]) for left in cpu for right in mem if left[:2] == right[:2]
    ]
    seconds = [pair[1] for pair in pairs]
    expected = []
    for server in "ab":
        for start in range(
            min(seconds) // window.slide * window.slide, max(seconds) + 1, window.slide
        ):
            window_pairs = [
                pair[2:]
                for pair in pairs
                if pair[0] == server and start <= pair[1] < start + window.size
            ]
            means = [
                pytest.approx(fmean(values), abs=0.00501)
                for values in zip(*window_pairs)
            ] or [None, None]
            expected.append((server, clock(start), clock(start + window.size), *means))
    assert [row[:5] for row in cpu_mem_rows(spark, cpu, mem, window=window)] == expected


@pytest.mark.parametrize("window", OTHER_WINDOWS, ids=str)
def test_window_maxima_match_brute_force_search(spark, window):
    tables = (generate_random_rows(3, "no-disk"), generate_random_rows(4, "no-net"))
    expected = []
    for server in "ab":
        server_windows = []
        for start in range(-5 * window.slide, 400, window.slide):
            span = range(start, start + window.size)
            readings = [
                [
                    reading
                    for name, sec, reading in rows
                    if name == server and sec in span
                ]
                for rows in tables
            ]
            if all(readings):
                server_windows.append(
                    (server, clock(start), clock(span.stop), *map(max, readings))
                )
        expected += server_windows[window.warm_up :]
    assert [row[:5] for row in net_disk_rows(spark, *tables, window=window)] == expected


def test_window_rejects_zero_slide():
    with pytest.raises(ValueError, match="positive"):
        SlidingWindow(30, 0)


def write_landed_file(path: Path, *lines: str) -> str:
    path.write_text("".join(f"{line}\r\n" for line in lines))
    return str(path)


def test_cpu_mem_output_is_sorted_and_overwrites_previous_report(spark, tmp_path):
    report_dir = tmp_path / "report"
    fleet_csv = write_landed_file(
        tmp_path / "fleet.csv",
        *(f"{clock(7 * n)},web-{n % 20},50" for n in reversed(range(200))),
    )
    cpu_mem.write_cpu_mem_report(spark, fleet_csv, fleet_csv, str(report_dir))
    rows = read_csv_rows(report_dir, CPU_MEM_HEADER)
    assert len(rows) == 20 * 140 and rows == sorted(rows)

    single_csv = write_landed_file(
        tmp_path / "single.csv",
        '9:0:1,"a, ""b""",90',
        '09:00:02,"a, ""b""",nan',
        "junk,c,1",
    )
    cpu_mem.write_cpu_mem_report(spark, single_csv, single_csv, str(report_dir))
    expected_row = [
        'a, "b"',
        "09:00:00",
        "09:00:30",
        "90.0",
        "90.0",
        "High CPU + Memory stress",
    ]
    assert read_csv_rows(report_dir, CPU_MEM_HEADER) == [expected_row]

    cpu_mem.write_cpu_mem_report(spark, fleet_csv, single_csv, str(report_dir))
    assert read_csv_rows(report_dir, CPU_MEM_HEADER) == []


def test_net_disk_rows_without_time_or_server_are_quarantined(spark, tmp_path):
    net = write_landed_file(
        tmp_path / "net.csv", "09:00:00,B,1,1", "09:00:00,a,9000,1", "noon,a,2,2"
    )
    disk = write_landed_file(
        tmp_path / "disk.csv", "09:00:00,b,inf", "09:00:00,a,1", "09:00:00,,3"
    )
    for _ in range(2):
        result = net_disk.write_net_disk_report(
            spark, net, disk, f"{tmp_path}/report", f"{tmp_path}/quarantine"
        )
    assert result.quarantined == 2
    assert read_csv_rows(tmp_path / "report", NET_DISK_HEADER) == [
        ["a", "09:00:00", "09:00:30", "9000.0", "1.0", "Possible DDoS"],
        ["b", "09:00:00", "09:00:30", "1.0", "", ""],
    ]
    quarantined_df = spark.read.csv(f"{tmp_path}/quarantine", header=True)[
        "feed", "ts", "reason"
    ]
    assert sorted(quarantined_df.collect()) == [
        ("disk", "09:00:00", "no_server"),
        ("net", "noon", "bad_time"),
    ]


def test_capped_report_writes_single_file_and_leaves_no_temp_files(spark, tmp_path):
    rows = [(server, second, 9000.0) for server in "cab" for second in (0, 10)]
    net = landed(spark, NET, rows)
    disk = landed(spark, DISK, rows)
    output_path = tmp_path / "alerts.csv"
    net_disk.write_capped_report(net, disk, str(output_path))
    assert (
        net_disk.write_capped_report(
            net, disk, str(output_path), row_cap=3
        ).rows_before_cap
        == 6
    )
    header, *lines = output_path.read_text().splitlines()
    assert header.split(",") == NET_DISK_HEADER
    assert [line[:10] for line in lines] == ["a,00:00:00", "a,00:00:10", "b,00:00:00"]
    assert [path.name for path in tmp_path.iterdir() if path.suffix != ".crc"] == [
        "alerts.csv"
    ]

    truncation_df = net_disk.count_truncated_rows(net, disk, row_cap=3)
    assert sorted(truncation_df.collect()) == [
        ("a", 2, 2, 0, 0),
        ("b", 2, 2, 1, 1),
        ("c", 2, 2, 2, 2),
    ]


def test_directory_with_unrelated_files_is_not_overwritten(spark, tmp_path):
    samples_csv = write_landed_file(tmp_path / "samples.csv", "09:00:00,a,1")
    with pytest.raises(FileExistsError, match="samples.csv"):
        cpu_mem.write_cpu_mem_report(spark, samples_csv, samples_csv, str(tmp_path))
    assert Path(samples_csv).exists()
