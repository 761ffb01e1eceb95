"""Tests that jobs which buffer rows in memory add partitions as the input grows, keeping rows per task bounded."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit, spark_partition_id

from rackpulse.model import CPU, FEEDS, MEM, METRICS
from rackpulse.plans.reports.quarantine import quarantine_report_inputs
from rackpulse.plans.storage.compaction import compact_feeds
from rackpulse.plans.tuning.backtest import backtest
from rackpulse.sources.archive import SCHEMAS
from tests.made_up import clock


def collect_rows_and_max_task_size(df: DataFrame) -> tuple[list[tuple], int]:
    pdf = df.withColumn("task", spark_partition_id()).toPandas()
    return (
        sorted(pdf.drop(columns="task").itertuples(index=False)),
        pdf["task"].value_counts().max(),
    )


@pytest.mark.parametrize("servers", [40, 160])
def test_backtest_bounds_servers_per_task(spark, servers):
    rules_df = spark.createDataFrame(
        [(1, "avg", 30, 10, "cpu_pct", 50.0, "mem_pct", 70.0)], SCHEMAS["alert_rules"]
    )
    metric_exprs = (f"60D AS {metric}" for metric in METRICS)
    samples_df = spark.range(servers * 10).selectExpr(
        "string(id div 10) AS server_id", "id % 10 * 10 AS sec", *metric_exprs
    )
    rows, max_task_size = collect_rows_and_max_task_size(
        backtest(broadcast(rules_df), samples_df, rows_per_task=120)
    )
    assert rows == sorted((1, str(server), 12, 0, 12, 0) for server in range(servers))
    assert max_task_size <= 12


@pytest.mark.parametrize("seconds", [500, 2000])
def test_compaction_bounds_rows_per_task_for_single_server(spark, seconds):
    duplicated_df = spark.range(2 * seconds).selectExpr(
        "'shared-name' AS server_id", "id div 2 AS sec"
    )
    feed_dfs = {
        feed: duplicated_df.withColumns(dict.fromkeys(feed.metrics, lit(5.0)))
        for feed in FEEDS
    }
    rows, max_task_size = collect_rows_and_max_task_size(
        compact_feeds(feed_dfs, rows_per_task=400)
    )
    assert rows == [
        ("shared-name", second, *[5.0] * len(METRICS), 4, False)
        for second in range(seconds)
    ]
    assert max_task_size <= 100


@pytest.mark.parametrize("seconds", [1000, 4000])
def test_quarantine_bounds_join_keys_per_task(spark, tmp_path, seconds):
    paths = {CPU: f"{tmp_path}/cpu.csv", MEM: f"{tmp_path}/mem.csv"}
    for path, step in zip(paths.values(), (1, 2)):
        Path(path).write_text(
            "".join(
                f"{clock(second)},shared-name,5\n" for second in range(0, seconds, step)
            )
        )
    result = quarantine_report_inputs(
        spark, paths, f"{tmp_path}/skipped", rows_per_task=150
    )
    skipped_rows = result.rows.select("feed", "ts", "reason").collect()
    assert sorted(skipped_rows) == sorted(
        ("cpu", clock(second), "no_partner") for second in range(1, seconds, 2)
    )
    assert (result.used, result.skipped) == (
        {"cpu": seconds // 2, "mem": seconds // 2},
        {"cpu": seconds // 2, "mem": 0},
    )
    assert (
        max(
            pq.read_metadata(part_file).num_rows
            for part_file in tmp_path.glob("skipped/part-*")
        )
        <= 100
    )
