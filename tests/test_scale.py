"""Scalability tests: physical plan structure and correctness of partitioned computations."""

import itertools
import random
import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, timestamp_seconds, when

from rackpulse.catalog import discover_queries, load_reference_sql
from rackpulse.model import CPU, MEM
from rackpulse.operators.neighbours import SLICE_SEC, asof_join, with_neighbour
from rackpulse.operators.ranks import percentile_position, compute_order_statistics
from rackpulse.operators.series import with_ewma
from rackpulse.operators.skew import salted_join
from rackpulse.plans.capacity.regular_series import cpu_mem_asof_alignment
from rackpulse.plans.reports.cpu_mem import cpu_mem_report
from rackpulse.plans.reports.net_disk import net_disk_report, read_landed_tables
from rackpulse.plans.tuning.backtest import backtest, rule_backtest
from rackpulse.session import overridden
from rackpulse.sources.archive import (
    read_samples,
    read_timestamped_readings,
    read_table,
)
from rackpulse.streaming.unpaired import flag_paired_messages, summarise_arrivals
from tests.comparing import assert_rows, assert_same_table, run_sql

LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df: DataFrame, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    with overridden(spark, LARGE_DATA_CONF):
        yield explain


def test_net_disk_report_uses_two_shuffles_and_no_join(spark, small_archive, plan_of):
    plan = plan_of(
        net_disk_report(*read_landed_tables(spark, small_archive)), "formatted"
    )
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == 2
    assert "Join" not in plan and "Python" not in plan
    assert "net_out" not in plan
    assert len(re.findall(r"PushedFilters: .*IsNotNull\(server_id\)", plan)) == 2


@pytest.mark.parametrize(
    ("name", "tables"),
    [
        ("arrival_delay_profile", 1),
        ("cpu_mem_alert_episodes", 2),
        ("mem_resample_interpolated", 1),
        ("net_disk_threshold_calibration", 2),
        ("rule_backtest", 2),
        ("server_health_timeline", 4),
        ("time_weighted_cpu_load", 1),
    ],
)
def test_each_table_is_scanned_once(spark, small_archive, plan_of, name, tables):
    plan = plan_of(discover_queries()[name](spark, small_archive))
    assert plan.count("FileScan") == tables
    assert not re.search("SinglePartition|CartesianProduct|NestedLoop|Python", plan)


def test_duplicate_join_keys_do_not_cause_row_explosion(spark):
    """A direct join on server and timestamp would produce 10^12 rows."""
    df = spark.range(1_000_000).select(
        lit("12:00:00"), lit("shared-name"), col("id") % 2 * 100.0
    )
    report_df = cpu_mem_report(
        df.toDF("ts", "server_id", "cpu_pct"), df.toDF("ts", "server_id", "mem_pct")
    )
    assert report_df.collect() == [
        ("shared-name", "12:00:00", "12:00:30", 50.0, 50.0, None)
    ]


def test_salted_join_spreads_hot_key_across_partitions(spark):
    df = spark.range(0, 9000, numPartitions=12).select(
        when(col("id") % 3 > 0, col("id")).otherwise(0)
    )
    df = df.toDF("key")
    with overridden(spark, LARGE_DATA_CONF | {"spark.sql.shuffle.partitions": "200"}):
        joined_df = salted_join(
            df, df.groupBy("key").count(), "key", size="count", rows_per_task=250
        )
        joined_pdf = joined_df.withColumn("task", spark_partition_id()).toPandas()
    hot_key_pdf = joined_pdf[joined_pdf["key"] == 0]
    assert len(joined_pdf) == 9000 and hot_key_pdf["count"].to_list() == [3000] * 3000
    assert hot_key_pdf["task"].value_counts().max() <= 500


def test_asof_join_matches_reference_when_slices_are_split(spark, awkward_archive):
    cpu = read_timestamped_readings(spark, awkward_archive, CPU).repartition(
        7, "cpu_pct"
    )
    mem = (
        read_timestamped_readings(spark, awkward_archive, MEM)
        .groupBy("server_id", "ts")
        .agg(F.max("mem_pct").alias("mem_pct"))
    )
    aligned_df = (
        asof_join(cpu, mem, "mem_pct", 30, rows_per_task=20)
        .drop("sec")
        .withColumnRenamed("point_ts", "mem_ts")
    )
    assert_same_table(
        aligned_df, run_sql(awkward_archive, load_reference_sql(cpu_mem_asof_alignment))
    )


def test_duplicate_messages_all_pair_with_single_matching_message(spark):
    messages_df = spark.range(0, 900, numPartitions=6).selectExpr(
        "if(id = 0, 'topic-mem', 'topic-cpu') AS topic",
        "0 AS partition_no",
        "id AS offset_no",
        "'00:00:00' AS ts",
        "if(id % 3 = 0, 'paired', 'alone') AS server_id",
        "timestamp_seconds(1) AS logged_at",
    )
    flagged_df = flag_paired_messages(
        messages_df,
        summarise_arrivals(messages_df, 20),
        patience_sec=20,
        rows_per_task=50,
    )
    assert sorted(flagged_df.groupBy("server_id", "paired").count().collect()) == [
        ("alone", False, 600),
        ("paired", True, 300),
    ]


def test_multi_pass_backtest_matches_reference(spark, awkward_archive):
    rules_df = read_table(spark, awkward_archive, "alert_rules")
    samples_df = read_samples(spark, awkward_archive)
    counts_df = backtest(rules_df, samples_df, shapes_per_pass=2)
    assert_same_table(
        counts_df, run_sql(awkward_archive, load_reference_sql(rule_backtest))
    )


def test_backtest_handles_heavily_overlapping_windows(spark, archive_of):
    window_specs = [(5000, 1), (3601, 7), (257, 1), (170, 10), (30, 10), (5, 60)]
    rules = [
        (rule_id, statistic, size, slide, "cpu_pct", 50.0, "mem_pct", 50.0)
        for rule_id, (statistic, (size, slide)) in enumerate(
            itertools.product(("avg", "max"), window_specs)
        )
    ]
    rng = random.Random(3)
    times = (
        f"{second // 3600}:{second // 60 % 60}:{second % 60}"
        for second in rng.choices(range(9000), k=200)
    )
    samples = [
        (time, rng.choice("ab"), *(str(rng.randrange(100)) for _ in range(5)))
        for time in times
    ]
    archive = archive_of(alert_rules=rules, server_metrics=samples)
    counts_df = rule_backtest(spark, archive)
    assert_same_table(counts_df, run_sql(archive, load_reference_sql(rule_backtest)))
    assert counts_df.count() == 2 * len(rules)


def test_percentiles_are_exact_with_ties_near_ties_and_extreme_values(spark):
    rng = random.Random(8)
    groups = {
        "spread": [
            rng.choice([-1, 1]) * 10 ** rng.uniform(-9, 300) for _ in range(500)
        ],
        "close": [1000 + rng.random() / 1000 for _ in range(500)],
        "tied": [rng.choice([0.0, 5.0, 5.0]) for _ in range(500)],
        "single": [7.0],
    }
    df = spark.createDataFrame(
        [(name, value) for name in groups for value in groups[name]], ["name", "value"]
    )
    percentiles = (1, 50, 99, 100)
    result_df = compute_order_statistics(
        df,
        ["name"],
        "value",
        {f"p{pct}": percentile_position(pct) for pct in percentiles},
    )
    expected = [
        (
            name,
            len(values),
            *(
                sorted(values)[(len(values) * pct + 99) // 100 - 1]
                for pct in percentiles
            ),
        )
        for name, values in groups.items()
    ]
    assert_rows(result_df, expected, tolerance=0)


@pytest.mark.parametrize("weight", [0.1, 0.9])
def test_ewma_matches_recurrence_across_blocks(spark, weight):
    rng, expected = random.Random(9), []
    for second in range(6000):
        value = rng.uniform(0, 100)
        expected.append(
            (
                "web",
                second,
                value,
                weight * value + (1 - weight) * expected[-1][3] if second else value,
            )
        )
    points_df = spark.createDataFrame(
        [row[:3] for row in expected], ["server_id", "sec", "value"]
    )
    assert_rows(with_ewma(points_df, "sec", "value", weight, "smoothed"), expected)


def test_neighbour_lookup_crosses_slice_boundaries(spark):
    seconds = [
        0,
        1,
        SLICE_SEC - 1,
        SLICE_SEC,
        5 * SLICE_SEC + 7,
        9 * SLICE_SEC,
        9 * SLICE_SEC + 1,
    ]
    points_df = spark.createDataFrame(
        [("web", second) for second in seconds], ["server_id", "sec"]
    )
    result_df = with_neighbour(
        points_df.withColumn("ts", timestamp_seconds("sec")), ["server_id"], "ts", "sec"
    )
    assert_rows(
        result_df["sec", "neighbour_value"], list(zip(seconds, [*seconds[1:], None]))
    )
