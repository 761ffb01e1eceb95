"""Compare sketch-based estimates with exact results."""

import math

from rackpulse.plans.capacity import estimates
from tests.comparing import select
from tests.made_up import clock


def is_close_count(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(0.05 * exact, 2)


def test_approx_percentiles_within_rank_error_bound(spark, archive):
    exact = select(
        archive,
        """SELECT metric, sec // 3600 AS hour_no, list(reading ORDER BY reading) AS ascending
           FROM (UNPIVOT (FROM cleaned WHERE origin = 'source' AND sec IS NOT NULL)
                 ON cpu_pct, mem_pct, net_in, net_out, disk_io INTO NAME metric VALUE reading)
           GROUP BY ALL""",
    )
    groups = {
        (row["metric"], row["hour_no"]): row["ascending"] for row in exact.to_pylist()
    }
    rows = estimates.approx_metric_percentiles(spark, archive).collect()
    assert sorted((row.metric, row.hour_no) for row in rows) == sorted(groups)
    for row in rows:
        sorted_readings = groups[row.metric, row.hour_no]
        num_readings = len(sorted_readings)
        assert row.readings == num_readings
        for quantile, estimate in ((0.5, row.p50), (0.95, row.p95), (0.99, row.p99)):
            min_rank = max(1, math.floor((quantile - 0.002) * num_readings))
            max_rank = min(
                num_readings, math.ceil((quantile + 0.002) * num_readings + 1)
            )
            assert (
                sorted_readings[min_rank - 1]
                <= estimate
                <= sorted_readings[max_rank - 1]
            )


def assert_active_servers_are_close(spark, archive):
    exact = select(
        archive,
        """SELECT window_start_sec, count(*) AS row_count, count(DISTINCT server_id) AS active,
                  count(DISTINCT server_id) FILTER (disk_io > 1737.83) AS thrashing
           FROM windowed WHERE origin = 'landed' AND feed = 'disk' GROUP BY ALL""",
    )
    windows = {row["window_start_sec"]: row for row in exact.to_pylist()}
    rows = estimates.approx_active_servers(spark, archive).collect()
    assert sorted(row.window_start_sec for row in rows) == sorted(windows)
    for row in rows:
        expected = windows[row.window_start_sec]
        assert row.row_count == expected["row_count"]
        assert is_close_count(row.active_servers, expected["active"])
        assert is_close_count(row.thrashing_servers, expected["thrashing"])


def test_approx_active_servers_within_tolerance(spark, archive):
    assert_active_servers_are_close(spark, archive)


def test_approx_active_servers_within_tolerance_at_high_cardinality(spark, archive_of):
    disk_rows = [(clock(i % 40), f"node-{i}", i % 3 * 1000.0) for i in range(120_000)]
    assert_active_servers_are_close(spark, archive_of(disk_data=disk_rows))


def test_approx_distinct_samples_within_tolerance_at_every_grain(spark, archive):
    exact = select(
        archive,
        """SELECT topic, partition_no, count(*) AS messages, count(DISTINCT (server_id, sec)) AS samples
           FROM logged GROUP BY ROLLUP (topic, partition_no)""",
    )
    groups = {(row["topic"], row["partition_no"]): row for row in exact.to_pylist()}
    rows = estimates.approx_distinct_samples(spark, archive).collect()
    assert len(rows) == len(groups)
    for row in rows:
        expected = groups[row.topic, row.partition_no]
        assert row.grain == (
            "total"
            if row.topic is None
            else "topic" if row.partition_no is None else "partition"
        )
        assert row.messages == expected["messages"]
        assert is_close_count(row.distinct_samples, expected["samples"])


def assert_heavy_senders_are_found(spark, archive):
    exact = select(
        archive,
        "SELECT server_id, count(*) FROM cleaned WHERE origin = 'source' AND raw_id IS NOT NULL GROUP BY ALL",
    )
    counts = dict(zip(*exact.to_pydict().values()))
    total = sum(counts.values())
    rows = estimates.approx_heavy_senders(spark, archive).collect()
    assert {server for server, count in counts.items() if count >= 0.02 * total} <= {
        row.server_id for row in rows
    }
    for row in rows:
        assert row.total_rows == total
        assert counts[row.server_id] >= 0.01 * total
        assert abs(row.estimated_rows - counts[row.server_id]) <= 0.005 * total


def test_heavy_senders_are_found(spark, archive):
    assert_heavy_senders_are_found(spark, archive)


def test_heavy_senders_are_found_when_cardinality_exceeds_sketch_capacity(
    spark, archive_of
):
    def make_server_id(i: int) -> str:
        return "a third" if i % 3 == 0 else " " if i % 33 == 1 else f"node-{i}"

    source_rows = [("01:00:00", make_server_id(i), *["1"] * 5) for i in range(90_000)]
    assert_heavy_senders_are_found(spark, archive_of(server_metrics=source_rows))
