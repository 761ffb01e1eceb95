"""Test data generators. All names, readings and malformed messages are synthetic."""

import csv
import io
import json
import math
import random
from collections import Counter
from collections.abc import Iterator
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from rackpulse.model import FEEDS, GROUPS, METRICS, Feed
from rackpulse.sources.archive import SCHEMAS, table_path

MIDNIGHT = datetime(2025, 3, 30)

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "timestamp": pa.timestamp("us"),
    "float": pa.float32(),
    "double": pa.float64(),
}

EDGE_CASE_NAMES = [
    "WEB-1 ",
    "we\tb-1",
    "line\nbreak",
    "carriage\r\nreturn",
    "form\f\vfeed",
    'spare,"b"',
    '"',
    "back\\slash\\",
    "#hash}",
    "ZÜRNÉ",
    "zürné",
    "no-break\xa0",
    "\U0001f525",
    "～",
    "null",
    "x" * 300,
    " ",
    "",
    None,
]
_EDGE_CASE_TIMES = [
    "0:0:3",
    " 00:00:17 ",
    "00:59:60",
    "23:59:59",
    "24:00:05",
    "99:99:99",
    "1:2",
    "1:2:3:4",
    "-1:00:00",
]
_EDGE_CASE_TIMES += [
    "001:00:00",
    "01:00:00\n",
    "\t01:00:00",
    "٠١:00:00",
    "01:00:00.5",
    "2025-03-30 01:00:00",
    "",
    None,
]
_EDGE_CASE_CELLS = [
    "nan",
    "-NaN",
    "+inf",
    "-Infinity",
    " 21. ",
    "-.5",
    "4.2e1",
    "1e999",
    "-0.0",
    "0",
    "1.005",
    "250",
]
_EDGE_CASE_CELLS += [
    "1d",
    "0x10",
    "\t5",
    "5\n",
    "57,3",
    "57%",
    "n/a",
    ".",
    "e3",
    " ",
    "",
    None,
]
_EDGE_CASE_READINGS = [None, math.nan, math.inf, -math.inf, -1.0, 0.0, 100.0]
_EDGE_CASE_READINGS += [81.73, 81.735, 78.31, 5534.73, 1737.83, 655350.0]
_EDGE_CASE_JSON_VALUES = [
    None,
    math.nan,
    -math.inf,
    "93.5",
    "n/a",
    "NaN",
    True,
    [1],
    {"v": 1},
    7,
]
_BASELINE_READINGS = {
    "cpu_pct": 45,
    "mem_pct": 50,
    "net_in": 2500,
    "net_out": 900,
    "disk_io": 800,
}


def at(seconds: float) -> datetime:
    return MIDNIGHT + timedelta(seconds=seconds)


def clock(second: int) -> str:
    return f"{second // 3600:02}:{second // 60 % 60:02}:{second % 60:02}"


def write_archive(archive_dir: str, tables: dict[str, list[tuple]]) -> str:
    for table, ddl in SCHEMAS.items():
        schema = pa.schema(
            (name, _ARROW_TYPES[dtype])
            for name, dtype in map(str.split, ddl.split(", "))
        )
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(table, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), table_path(archive_dir, table)
        )
    return archive_dir


def make_message(
    feed: Feed,
    server_id: str,
    second: int,
    *readings: float,
    logged: float | None = None,
) -> tuple:
    """Build a well-formed (topic, log time in seconds, payload) message, on time unless `logged` overrides it."""
    payload = json.dumps(
        dict(zip(feed.fields, (clock(second), server_id, *readings), strict=True))
    )
    return feed.topic, second + 0.5 if logged is None else logged, payload


def to_log_rows(messages: list[tuple], first_offset: int = 0) -> list[tuple]:
    """Convert messages to log rows with consecutive offsets in a single partition."""
    return [
        (topic, 0, first_offset + n, at(logged), payload)
        for n, (topic, logged, payload) in enumerate(messages)
    ]


def _generate_fleet_history(
    rng: random.Random,
) -> list[tuple[str, int, dict[str, float]]]:
    """Generate 30 minutes of readings spanning an hour boundary.

    Includes gaps, correlated and isolated incidents, memory leaks and stuck sensors.
    """
    history = []
    for server_id in (
        [f"web-{n}" for n in range(6)] + EDGE_CASE_NAMES + ["shared-name"] * 10
    ):
        interval = rng.choice([5, 7, 10, 15, 30, 31])
        first_second = 2700 + rng.randrange(200)
        gap_start, stuck_start, leak_start = (
            rng.randrange(2700, 4400) for _ in range(3)
        )
        spike_starts = {
            metric: [rng.randrange(2700, 4400) for _ in range(2)] for metric in METRICS
        }
        spike_starts["net_in"] += rng.choice(
            [[], [3000, 3500, 4100], [3008, 3508, 4108], [3200, 3900]]
        )
        readings = {}
        for second in range(first_second, 4500 - rng.randrange(200), interval):
            if not (readings and 0 <= second - stuck_start < 100):
                in_spike = {
                    metric: any(
                        0 <= second - start < 70 for start in spike_starts[metric]
                    )
                    for metric in METRICS
                }
                readings = {
                    metric: round(
                        baseline
                        * (
                            rng.gauss(1, 0.04)
                            + in_spike[metric] * (1.4 if baseline > 100 else 0.9)
                        ),
                        3,
                    )
                    for metric, baseline in _BASELINE_READINGS.items()
                }
                if 0 <= second - leak_start < 400:
                    readings["mem_pct"] = round(50 + (second - leak_start) / 10, 3)
            if not 0 <= second - gap_start < 90:
                history.append((server_id, second, readings))
    return history


def _maybe_inject_edge_case(
    rng: random.Random, value, edge_cases: list, probability: float = 0.03
):
    return rng.choice(edge_cases) if rng.random() < probability else value


def _generate_malformed_payload(rng: random.Random, record: dict) -> str | None:
    text = json.dumps(record)
    last_key = list(record)[-1]
    return rng.choice(
        [
            None,
            "",
            " ",
            "{}",
            "null",
            "17",
            f"[{text}]",
            text[: rng.randrange(1, len(text))],
            text + " trailing",
            text + text,
            f"{text},{text}",
            f" \n{text}\t",
            text.replace('"', "'"),
            text.replace(last_key, last_key.upper()),
            text.replace('"ts"', '"\\u0074s"'),
            json.dumps(
                {
                    key: value
                    for key, value in record.items()
                    if key != rng.choice(list(record))
                }
            ),
            json.dumps(
                {
                    "agent": {"ts": "09:09:09", "tags": []},
                    "resent": False,
                    **dict(reversed(record.items())),
                }
            ),
        ]
    )


def _generate_landed_line(rng: random.Random, cells: list) -> str:
    buffer = io.StringIO()
    csv.writer(buffer).writerow(
        str(cell).replace("\n", "").replace("\r", "") if cell else "" for cell in cells
    )
    line = buffer.getvalue().rstrip("\r\n")
    malformed_lines = [
        "",
        " ",
        line + ",7",
        line + ",",
        "ts,server_id,reading",
        "01:00:00,web",
        ",,",
        '"","",""',
    ]
    return _maybe_inject_edge_case(rng, line, malformed_lines)


def _assign_offsets(rng: random.Random, messages: list[tuple]) -> list[tuple]:
    offsets, log = Counter(), []
    for topic, logged, payload in sorted(
        messages, key=lambda message: message[1] + rng.uniform(-3, 3)
    ):
        partition = rng.choice([0, 0, 1, 2])
        offsets[topic, partition] += rng.choice([1, 1, 1, 3])
        log.append(
            (
                topic,
                partition,
                offsets[topic, partition] + partition * 2**32,
                at(logged),
                payload,
            )
        )
    return log


def _generate_commits(rng: random.Random, log: list[tuple]) -> list[tuple]:
    commits = []
    for topic, partition, offset, logged, _ in rng.sample(log[: len(log) // 2], 120):
        group = rng.choice([*(group.name for group in GROUPS), "Consumer-Group-1"])
        committed_at = logged + timedelta(
            seconds=rng.choice([0, 0, 0.001, -0.001, 2, -9000])
        )
        if partition != 2:
            for offset_delta in rng.choices([-40, 0, 1, 90], k=2):
                commits.append(
                    (group, topic, partition, offset + offset_delta, committed_at)
                )
    return commits


def _generate_landed_rows(
    rng: random.Random, feed: Feed, second: int, cells: list
) -> list[tuple]:
    time_str, server_id, *values = cells
    timestamp = _maybe_inject_edge_case(
        rng, at(second), [None, at(second + 0.25), at(second + 0.999999)], 0.1
    )
    readings = [
        _maybe_inject_edge_case(rng, value, _EDGE_CASE_READINGS) for value in values
    ]
    row = (
        timestamp if feed.reading_type == "float" else time_str,
        server_id,
        *readings,
    )
    return [row] * _maybe_inject_edge_case(rng, 1, [0, 0, 2], 0.1)


def _generate_messages(
    rng: random.Random, feed: Feed, second: int, cells: list
) -> Iterator[tuple]:
    record = dict(
        zip(
            feed.fields,
            [
                *cells[:2],
                *(
                    _maybe_inject_edge_case(rng, value, _EDGE_CASE_JSON_VALUES)
                    for value in cells[2:]
                ),
            ],
        )
    )
    payload = _maybe_inject_edge_case(
        rng,
        json.dumps(record, ensure_ascii=second % 2),
        [_generate_malformed_payload(rng, record)],
        0.06,
    )
    for _ in range(_maybe_inject_edge_case(rng, 1, [0, 2], 0.1)):
        delay = _maybe_inject_edge_case(
            rng,
            rng.choice([0, 0.5, 1.25]),
            [-5.001, -5, 20, 20.001, 20.5, 400, -400],
            0.15,
        )
        yield _maybe_inject_edge_case(
            rng, feed.topic, [feed.topic.upper(), "a/b=c", ""], 0.01
        ), second + delay, payload


def _generate_incident_report(rng: random.Random, report_id: int) -> tuple:
    start = _maybe_inject_edge_case(rng, rng.randrange(2600, 4500), [-50, -(10**12)])
    end = _maybe_inject_edge_case(
        rng, start + rng.randrange(1, 200), [None, start, start - 5, 10**12], 0.15
    )
    cause = rng.choice(
        [
            "flood",
            "flood",
            "disk_thrash",
            "overload",
            "cpu_spike",
            "memory_leak",
            "Flood",
            None,
        ]
    )
    return (
        report_id,
        rng.choice([*EDGE_CASE_NAMES, "web-2", "shared-name", "ghost"]),
        start,
        end,
        cause,
    )


def generate_dirty_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate all tables, with data quality issues, for a small fleet where a third of the servers share a name."""
    rng = random.Random(seed)
    tables = {table: [] for table in SCHEMAS}
    lines = tables["landed_lines"]
    messages = [("topic-probe", 4000, '{"ts": "1:6:40", "server_id": "probe"}')]
    for server_id, second, readings in _generate_fleet_history(rng):
        metric_cells = (
            _maybe_inject_edge_case(rng, str(readings[metric]), _EDGE_CASE_CELLS)
            for metric in METRICS
        )
        source_row = (
            _maybe_inject_edge_case(rng, clock(second), _EDGE_CASE_TIMES),
            server_id,
            *metric_cells,
        )
        tables["server_metrics"] += [source_row] * _maybe_inject_edge_case(
            rng, 1, [0, 2]
        )
        for feed in FEEDS:
            cells = [
                _maybe_inject_edge_case(rng, clock(second), _EDGE_CASE_TIMES),
                server_id,
                *(readings[metric] for metric in feed.metrics),
            ]
            tables[feed.table] += _generate_landed_rows(rng, feed, second, cells)
            if second < 3000:
                line = _generate_landed_line(
                    rng,
                    [
                        *cells[:2],
                        *(
                            _maybe_inject_edge_case(rng, cell, _EDGE_CASE_CELLS, 0.1)
                            for cell in cells[2:]
                        ),
                    ],
                )
                lines.append(
                    (
                        f"{feed.name}.csv",
                        len(lines) + 1,
                        _maybe_inject_edge_case(rng, feed.name, ["gpu"]),
                        line,
                    )
                )
            if second > 3800:
                messages += _generate_messages(rng, feed, second, cells)

    tables["topic_messages"] = _assign_offsets(rng, messages)
    tables["offset_commits"] = _generate_commits(rng, tables["topic_messages"])
    tables["incident_reports"] = [
        _generate_incident_report(rng, report_id) for report_id in range(150)
    ]
    tables["alert_rules"] = [
        (1, "avg", 30, 10, "cpu_pct", 81.73, "mem_pct", 78.31),
        (2, "max", 45, 20, "net_in", 5000.0, "cpu_pct", 60.0),
        (3, "avg", 7, 13, "disk_io", 800.0, "disk_io", 1500.0),
        (4, "max", 1, 1, "net_out", 900.0, "mem_pct", 50.0),
        (5, "min", 30, 10, "cpu_pct", 1.0, "mem_pct", 1.0),
        (6, "avg", 30, 0, "cpu_pct", 1.0, "mem_pct", 1.0),
        (7, "avg", -30, 10, "cpu_pct", 1.0, "mem_pct", 1.0),
        (8, "max", 30, 10, "cpu_pct", 1.0, "MEM_PCT", 1.0),
    ]
    tables["multiday_messages"] = [
        (
            *position,
            logged + timedelta(hours=rng.choice([0, 24, 24, 12, -12, 22, 8 * 24])),
            payload,
        )
        for *position, logged, payload in tables["topic_messages"]
    ]
    return tables


def generate_extreme_tables() -> dict[str, list[tuple]]:
    """Extend the dirty tables with two servers whose readings overflow sums and a topic that is an invalid filename."""
    rng = random.Random(7)
    tables = generate_dirty_tables()
    messages = [("ü" * 400, 4000, "{}")]
    for second in range(2700, 4500, 10):
        for server_id, readings in (
            ("huge", [1.7e308]),
            ("wild", [-1.7e308, 1.7e308, 1e200, 3e38, 5e-324, 50.0]),
        ):
            value = rng.choice(readings)
            tables["server_metrics"].append(
                (clock(second), server_id, *[str(value)] * len(METRICS))
            )
            for feed in FEEDS:
                values = [value] * len(feed.metrics)
                event_time = (
                    at(second) if feed.reading_type == "float" else clock(second)
                )
                tables[feed.table].append((event_time, server_id, *values))
                messages.append(make_message(feed, server_id, second, *values))
    tables["topic_messages"] += to_log_rows(messages, first_offset=2**62)
    tables["incident_reports"] += [
        (1000, "huge", 2800, 2**63 - 1, "flood"),
        (1001, "wild", 3400, 3500, "overload"),
    ]
    return tables
