"""Test queries on small synthetic edge-case datasets against manually calculated results."""

import math
from concurrent.futures import ThreadPoolExecutor

import pytest

from rackpulse.catalog import discover_queries
from rackpulse.model import CPU, NET
from tests.comparing import assert_rows
from tests.made_up import to_log_rows, at, clock, make_message


def make_metric_rows(server: str | None, *points: tuple) -> list[tuple]:
    """Build CPU or memory rows from (second, reading) pairs."""
    return [
        (None if second is None else at(second), server, reading)
        for second, reading in points
    ]


def net(server: str, *points: tuple) -> list[tuple]:
    return [(clock(second), server, reading, 0.0) for second, reading in points]


def disk(server: str, *points: tuple) -> list[tuple]:
    return [(clock(second), server, reading) for second, reading in points]


def source(server: str, *points: tuple) -> list[tuple]:
    """Build source rows from (second, raw CPU value) pairs, with the other metrics set to null."""
    return [
        (clock(second), server, raw_cpu, None, None, None, None)
        for second, raw_cpu in points
    ]


def payloads_to_log_rows(*payloads: str | None) -> list[tuple]:
    return to_log_rows(
        [(CPU.topic, index, payload) for index, payload in enumerate(payloads)]
    )


VALID_PAYLOAD = '{"ts":"01:00:00","server_id":"a","cpu_pct":5}'

# Maps each query name to (input tables, expected rows).
EXAMPLES = {
    # One high reading affects three windows. Exactly 70 clears an alert; 70.01 and missing data do not.
    "cpu_hysteresis_alerts": (
        {
            "cpu_data": make_metric_rows(
                "a",
                (100, 90),
                (200, 70.01),
                (300, 95),
                (400, 70),
                (500, 81.73),
                (600, 81.74),
            )
        },
        [("a", at(130), at(410), 95), ("a", at(630), None, 81.74)],
    ),
    # Windows 80 to 130 are consecutive; 140 is empty; 180 directly follows 170 but has a different alert type.
    "cpu_mem_alert_episodes": (
        {
            "cpu_data": make_metric_rows(
                "A", (100, 90), (130, 95), (170, 90), (200, 90)
            ),
            "mem_data": make_metric_rows(
                "A", (100, 20), (130, 10), (170, 78.31), (200, 78.32)
            ),
        },
        [
            ("A", at(80), at(160), "CPU spike suspected", 6, 95, 20),
            ("A", at(150), at(200), "CPU spike suspected", 3, 90, 78.31),
            ("A", at(180), at(230), "High CPU + Memory stress", 3, 90, 78.32),
        ],
    ),
    # Ten servers tie behind z, so the last by name falls outside the top 10. Two of z's later windows start in hour 0.
    "top_cpu_alerting_servers": (
        {
            "cpu_data": [(at(100), server, 90) for server in "jihgfedcba"]
            + make_metric_rows("z", (100, 85), (3600, 99))
        },
        [(at(0), 1, "z", 5, 99), (at(3600), 1, "z", 1, 99)]
        + [(at(0), rank, server, 3, 90) for rank, server in enumerate("abcdefghi", 2)],
    ),
    # Three of 15 servers is exactly 20%. A 16th server reports in the two later windows.
    "fleet_flood_windows": (
        {
            "net_data": net("b", (0, 7000))
            + net("a", (0, 7000), (1, 6000))
            + net("c", (0, 6000))
            + [(clock(0), f"calm-{index}", 5534.73, 0.0) for index in range(12)]
            + net("late", (10, 1))
        },
        [(-20, 15, 3, 20000, "a")],
    ),
    # A flood counts as a new onset 31 seconds after the previous one, but not 30 seconds after.
    "flood_to_cpu_cascades": (
        {
            "net_data": net("a", (100, 9000), (130, 9000), (161, 9000), (900, 9000)),
            "cpu_data": make_metric_rows(
                "a",
                (100.5, 99),
                (101, 81.734),
                (160, 90),
                (161, 95),
                (221, 10),
                (222, 99),
            ),
        },
        [("a", 100, 90, 60), ("a", 161, 10, None), ("a", 900, None, None)],
    ),
    "server_health_timeline": (
        {
            "cpu_data": make_metric_rows("A ", (9, 90), (9, 90), (9, 66)),
            "net_data": net("a", (10, 5534.731)),
            "disk_data": disk("a", (20, math.nan)),
        },
        [
            ("a", -20, 82, None, None, None, "cpu"),
            ("a", -10, 82, None, 5534.731, None, "cpu,net"),
            ("a", 0, 82, None, 5534.731, None, "cpu,net"),
            ("a", 10, None, None, 5534.731, None, "net"),
            ("a", 20, None, None, None, None, None),
        ],
    ),
    # Window 100 is the first after warm-up. Windows 3580 and 3590 belong to hour 0.
    "net_disk_alert_rollup": (
        {
            "net_data": net("a", (100, 9000), (3600, 9000)),
            "disk_data": disk("a", (100, 2000), (3600, 1737.83)),
        },
        [
            ("server_hour", "a", 0, 3, 1, 2, 0),
            ("server_hour", "a", 1, 1, 0, 1, 0),
            ("server", "a", None, 4, 1, 3, 0),
            ("hour", None, 0, 3, 1, 2, 0),
            ("hour", None, 1, 1, 0, 1, 0),
            ("total", None, None, 4, 1, 3, 0),
        ],
    ),
    "masked_net_disk_breaches": (
        {
            "net_data": net("a", (100, 9000), (110, 8000), (300, 9000)),
            "disk_data": disk("a", (110, None), (300, 1)),
        },
        [
            ("a", 80, 9000, None, "one_sided"),
            ("a", 90, 9000, None, "warm_up"),
            ("a", 100, 9000, None, "warm_up"),
            ("a", 110, 8000, None, "null_partner"),
        ],
    ),
    # Delays of -0.5, 0, 20 and, across midnight, 20.5 seconds.
    "arrival_delay_profile": (
        {
            "topic_messages": to_log_rows(
                [
                    make_message(CPU, "a", 86390, 1, logged=86390 + delay)
                    for delay in (-0.5, 0, 20, 20.5)
                ]
            )
        },
        [(CPU.topic, "a", 4, 1, 1, 0, 20.5, 20.5)],
    ),
    # Offset 12 was logged before offset 11, at the same timestamp as the second commit.
    "consumer_lag_history": (
        {
            "topic_messages": [
                (NET.topic, 0, offset, at(sec), None)
                for offset, sec in ((10, 5), (11, 9), (12, 7))
            ],
            "offset_commits": [
                ("g", NET.topic, 0, next_offset, at(sec))
                for next_offset, sec in ((9, 4), (3, 7), (8, 7), (20, 9))
            ],
        },
        [
            ("g", NET.topic, 0, at(4), 9, None, None, False),
            ("g", NET.topic, 0, at(7), 8, 13, 5, True),
            ("g", NET.topic, 0, at(9), 20, 13, 0, False),
        ],
    ),
    "cpu_mem_pairing_audit": (
        {
            "cpu_data": make_metric_rows(
                "a", (1, 0), (1, 0), (2, None), (3, 0), (None, 0)
            )
            + make_metric_rows("", (1, 0)),
            "mem_data": make_metric_rows(
                "a", (1, 0), (1, 0), (1, 0), (2, 0), (3.5, 0), (None, 0)
            )
            + make_metric_rows("A", (3, 0)),
        },
        [("a", 5, 6, 7, 1, 2, 2), ("A", 0, 1, 0, 0, 0, 1)],
    ),
    # The network feed's row count matches the source, but one record is still missing.
    "delivery_reconciliation": (
        {
            "server_metrics": source("A", (1, None), (2, None)),
            "cpu_data": make_metric_rows("a", (1.9, 0), (2, 0)),
            "net_data": net("a", (1, 0), (1, 0)),
            "disk_data": disk("b", (1, 0)),
        },
        [
            ("a", "cpu", 2, 2, 0, 0),
            ("a", "mem", 2, 0, 2, 0),
            ("a", "net", 2, 2, 1, 1),
            ("a", "disk", 2, 0, 2, 0),
            ("b", "disk", 0, 1, 0, 1),
        ],
    ),
    "message_dead_letters": (
        {
            "topic_messages": payloads_to_log_rows(
                VALID_PAYLOAD.replace("5", '"5"'),
                None,
                VALID_PAYLOAD + ",{}]",
                VALID_PAYLOAD + ",null] junk",
                VALID_PAYLOAD.replace("ts", "TS"),
                VALID_PAYLOAD.replace('"01:00:00"', "null"),
                VALID_PAYLOAD.replace('"a"', '" "'),
                VALID_PAYLOAD.replace("5", "NaN"),
            )
            + [("Topic-cpu", 0, 0, at(0), VALID_PAYLOAD)]
        },
        [
            (CPU.topic, 0, 1, "empty", None),
            (CPU.topic, 0, 2, "not_object", VALID_PAYLOAD + ",{}]"),
            (CPU.topic, 0, 3, "not_object", VALID_PAYLOAD + ",null] junk"),
            (
                CPU.topic,
                0,
                4,
                "missing_key",
                '{"TS":"01:00:00","server_id":"a","cpu_pct":5}',
            ),
            (CPU.topic, 0, 5, "bad_time", '{"ts":null,"server_id":"a","cpu_pct":5}'),
            (
                CPU.topic,
                0,
                6,
                "no_server",
                '{"ts":"01:00:00","server_id":" ","cpu_pct":5}',
            ),
            (
                CPU.topic,
                0,
                7,
                "bad_reading",
                '{"ts":"01:00:00","server_id":"a","cpu_pct":NaN}',
            ),
            ("Topic-cpu", 0, 0, "unknown_topic", VALID_PAYLOAD),
        ],
    ),
    # Duplicate keys in a nested object do not invalidate the message; for top-level duplicates, the last value is used.
    "message_schema_drift": (
        {
            "topic_messages": payloads_to_log_rows(
                '{"cpu_pct":"5","nest":{"x":1,"x":2}}',
                '{"cpu_pct":[],"cpu_pct":NaN,"\\u0074s":"{","\'\\"":true,"":null}',
                '{"cpu_pct":-1,"nest":["}"]}',
                VALID_PAYLOAD + ",null] junk",
            )
        },
        [
            (CPU.topic, "cpu_pct", "string", 1, at(0), False),
            (CPU.topic, "nest", "object", 1, at(0), False),
            (CPU.topic, "cpu_pct", "number", 2, at(1), True),
            (CPU.topic, "ts", "string", 1, at(1), True),
            (CPU.topic, "'\"", "boolean", 1, at(1), False),
            (CPU.topic, "", "null", 1, at(1), False),
            (CPU.topic, "nest", "array", 1, at(2), False),
        ],
    ),
    # An interval of exactly 30 seconds is not a gap, either between reports or at the end of the data.
    "reporting_gaps": (
        {
            "server_metrics": source("a", (0, ""), (30, ""), (61, ""))
            + source("b", (31, ""))
            + source("c", (30, ""))
        },
        [("a", 30, 61, 31), ("c", 30, None, 31)],
    ),
    "server_name_variants": (
        {
            "cpu_data": make_metric_rows("É 1", (None, 0))
            + make_metric_rows("é1", (1, 0), (1, 0))
            + make_metric_rows("é\xa01", (1, 0)),
            "disk_data": disk("É 1", (1, 0)),
        },
        [("É 1", "é1", 2, 2, True), ("é1", "é1", 2, 2, False)],
    ),
    "server_registry": (
        {
            "cpu_data": make_metric_rows("A", (5.9, None), (None, 1)),
            "net_data": net("a", (86405, 1)) + net(" ", (1, 1), (1, 1)),
        },
        [("a", 5, 86405, 1, 0, 1, 0), ("", 1, 1, 0, 0, 2, 0)],
    ),
    # Window starts range from 3570 to 3610. The CPU row at 5000 has no matching memory row.
    "server_window_coverage": (
        {
            "cpu_data": make_metric_rows("a", (3575, 1), (5000, 1))
            + make_metric_rows("b", (3610, 1)),
            "mem_data": make_metric_rows("a", (3575, None))
            + make_metric_rows("b", (3610, 1)),
        },
        [
            ("a", at(0), 3, 1, 1 / 3),
            ("a", at(3600), 2, 0, 0),
            ("b", at(0), 3, 1, 1 / 3),
            ("b", at(3600), 2, 2, 1),
        ],
    ),
    "source_validation": (
        {
            "server_metrics": [
                ("23:59:60", "\t", "100", "100.001", " -INF", "1e999", " ")
            ]
            * 2
        },
        [
            ("ts", "out_of_range", 2),
            ("server_id", "untidy", 2),
            ("cpu_pct", "ok", 2),
            ("mem_pct", "out_of_range", 2),
            ("net_in", "non_finite", 2),
            ("net_out", "malformed", 2),
            ("disk_io", "missing", 2),
        ],
    ),
    # Six equal readings form a run despite a malformed value and a long gap. The next five are too few.
    "stuck_sensor_runs": (
        {
            "server_metrics": source(
                "a",
                (0, "42"),
                (0, "7"),
                (1, "42.0"),
                (2, "n/a"),
                (3, "4.2e1"),
                (4, "42"),
            )
            + source(
                "a",
                (5, "42"),
                (900, "42"),
                *((second, "1") for second in range(901, 906)),
            )
        },
        [("a", "cpu_pct", 0, 900, 6, 42)],
    ),
    # When matching breaches, the incident's start is inclusive and its end is exclusive.
    "incident_detection_delay": (
        {
            "net_data": net("a", (100, 9000), (100, 9000), (105, 9000), (110, 9000)),
            "incident_reports": [
                (1, "A", 100, 110, "flood"),
                (2, "a", 90, 100, "flood"),
                (3, "a", 100, 110, "disk_thrash"),
                (4, "a", 100, None, "flood"),
                (5, "a", 100, 110, "overload"),
            ],
        },
        [
            (1, "a", "flood", 2, 110, 10),
            (2, "a", "flood", 0, None, None),
            (3, "a", "disk_thrash", 0, None, None),
        ],
    ),
    # One incident ends at window 90's start and another begins at window 100's end, so only window 80 overlaps one.
    "false_alarm_rates": (
        {
            "net_data": net("a", (100, 9000)),
            "incident_reports": [(1, "a", 0, 90, None), (2, "a", 130, 200, "flood")],
        },
        [("a", "net_in", 3, 2, 2 / 3)],
    ),
    "cpu_mem_threshold_sweep": (
        {
            "cpu_data": make_metric_rows("a", (100, 52.004)),
            "mem_data": make_metric_rows("a", (100, 51)),
        },
        [
            (
                cpu,
                mem,
                int(cpu <= 51 and mem == 50),
                int(cpu <= 51 and mem > 50),
                int(cpu > 51 and mem == 50),
            )
            for cpu in range(50, 100)
            for mem in range(50, 100)
        ],
    ),
    # The last three of 60 windows contain the peak, and rank 57 is the 95th percentile.
    "net_disk_threshold_calibration": (
        {
            "disk_data": disk(
                "a", *((second, 1737.83) for second in range(0, 570, 10)), (570, 2000)
            )
        },
        [
            ("server", "a", "disk_io", 60, 1737.83, 2000, 3),
            ("fleet", None, "disk_io", 60, 1737.83, 2000, 3),
        ],
    ),
    # Second 0 is just inside the lookback window for second 300. A score of exactly 4 is not an anomaly.
    "rolling_net_anomalies": (
        {
            "net_data": [
                (clock(second), server, 100, 0)
                for server in "abc"
                for second in range(10)
            ]
            + net("a", (300, 104.5))
            + net("b", (301, 900))
            + net("c", (300, 104))
        },
        [("a", 300, 104.5, 10, 100, 1, 4.5)],
    ),
    # The median is 13 and the absolute deviations are 3, 1, 1, 1, 10 and 11. Minute 1 has too few servers.
    "fleet_disk_outliers": (
        {
            "disk_data": [
                (clock(59), *server_peak)
                for server_peak in zip("abcdef", (10, 12, 12, 14, 23, 24))
            ]
            + [(clock(60), *server_peak) for server_peak in zip("abcd", (1, 1, 1, 999))]
        },
        [(0, "f", 24, 13, 2, 5.5)],
    ),
    # With 20 buckets, p95 is the second highest. A row with null outbound traffic is dropped entirely.
    "bandwidth_p95": (
        {
            "net_data": [
                (clock(300 * bucket), "a", bucket, 100 - bucket) for bucket in range(20)
            ]
            + [(clock(300 * 18 + 299), "a", 19, 0), (clock(0), "a", 9000, None)]
        },
        [("a", 20, 18.5, 99, 99)],
    ),
    "time_weighted_cpu_load": (
        {
            "cpu_data": make_metric_rows(
                "a", (0, 4), (2.5, 10), (10, 90), (10, 1), (500, 99)
            )
            + make_metric_rows("single", (0, 1))
        },
        [("a", 40, (2.5 * 4 + 7.5 * 10 + 30 * 90) / 40, 2.5, 30)],
    ),
    "fleet_cpu_heatmap": (
        {
            "cpu_data": make_metric_rows(
                "a", (0, 100), (1, 95), (2, 4.9), (3, 101), (60, 5)
            )
            + make_metric_rows("b", (59.9, 99), (4, -1))
        },
        [(at(0), 95, 3, 2, 0.75), (at(0), 0, 1, 1, 0.25), (at(60), 5, 1, 1, 1)],
    ),
    # On day 8, day 0 is outside the lookback window. Day 1's message was logged after midnight.
    "same_hour_baselines": (
        {
            "multiday_messages": to_log_rows(
                [
                    make_message(
                        CPU,
                        "a",
                        86399,
                        reading,
                        logged=86400 * day + 86399 + 5 * (day == 1),
                    )
                    for day, reading in ((0, 10), (1, 20), (7, 60), (8, 10))
                ]
            )
        },
        [
            ("a", "cpu_pct", at(82800), 10, 0, None, None),
            ("a", "cpu_pct", at(86400 + 82800), 20, 1, None, None),
            ("a", "cpu_pct", at(7 * 86400 + 82800), 60, 2, 15, 4),
            ("a", "cpu_pct", at(8 * 86400 + 82800), 10, 2, 40, 0.25),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, archive_of):
    """Yield a future for each selected example. Queries run concurrently because each leaves most cores idle."""

    def run_query(name: str, archive: str):
        return discover_queries()[name](spark, archive).toArrow()

    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(run_query, name, archive_of(**EXAMPLES[name][0]))
            for name in query_names
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(results, name):
    assert_rows(results[name].result(), EXAMPLES[name][1])
