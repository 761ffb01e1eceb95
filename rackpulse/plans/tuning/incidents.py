"""Evaluate the network and disk thresholds against operator-reported incidents."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, desc, posexplode, when

from rackpulse.functions.clock import clamp_to_clock_range
from rackpulse.model import DEFAULT_LIMITS, DEFAULT_WINDOW, Limits, SlidingWindow
from rackpulse.operators.cleaning import unpivot_metrics, union_tables
from rackpulse.operators.series import rows_through_current, with_interval_coverage
from rackpulse.operators.windows import (
    WINDOW_START,
    first_window_start,
    sliding_aggregate,
)
from rackpulse.plans.reports.net_disk import MONITORED_METRICS, read_net_and_disk
from rackpulse.sources.archive import read_incidents


def find_breaches(readings: DataFrame, limits: Limits) -> DataFrame:
    """Filter the unioned network and disk readings to those that exceed their threshold."""
    return readings.filter(
        (col("net_in") > limits.net_in) | (col("disk_io") > limits.disk_io)
    )


def measure_detection(
    incidents: DataFrame,
    readings: DataFrame,
    limits: Limits = DEFAULT_LIMITS,
    window: SlidingWindow = DEFAULT_WINDOW,
) -> DataFrame:
    """Compute the breach seconds, first alert time and detection delay for each flood or disk incident.

    To avoid a range join between incidents and readings, the number of remaining breach seconds on the
    server's timeline is looked up at each incident's start and end. The difference is the incident's count.
    """
    series_keys = ["server_id", "cause"]
    exploded_bounds = posexplode(
        array(
            clamp_to_clock_range(col("start_sec")), clamp_to_clock_range(col("end_sec"))
        )
    )
    bounds = incidents.filter(col("cause").isin("flood", "disk_thrash")).select(
        "*", exploded_bounds.alias("edge", "sec")
    )
    cause = when(col("net_in").isNotNull(), "flood").otherwise("disk_thrash")
    breaches = find_breaches(readings, limits).select(
        "server_id", cause.alias("cause"), "sec", col("sec").alias("breach")
    )
    timeline = (
        union_tables(breaches, bounds.select(*series_keys, "sec"))
        .groupBy(*series_keys, "sec")
        .agg(F.max("breach").alias("breach"))
    )
    lookahead_window = rows_through_current(
        Window.partitionBy(*series_keys).orderBy(desc("sec"))
    )
    remaining_breaches = timeline.select(
        *series_keys,
        "sec",
        count("breach").over(lookahead_window).alias("to_come"),
        F.min("breach").over(lookahead_window).alias("next_breach"),
    )
    is_start = col("edge") == 0
    incident_stats = (
        bounds.join(remaining_breaches, [*series_keys, "sec"])
        .groupBy("incident_id", *series_keys, "start_sec")
        .agg(
            F.sum(when(is_start, 1).otherwise(-1) * col("to_come")).alias(
                "breach_seconds"
            ),
            F.min(when(col("next_breach") < col("end_sec"), col("next_breach"))).alias(
                "first_breach"
            ),
        )
    )
    alert_sec = (
        first_window_start(col("first_breach"), window.size, window.slide) + window.size
    )
    delay = (alert_sec - col("start_sec")).alias("delay_sec")
    return incident_stats.select(
        "incident_id",
        *series_keys,
        "breach_seconds",
        alert_sec.alias("alert_sec"),
        delay,
    )


def incident_detection_delay(spark: SparkSession, archive: str) -> DataFrame:
    """Report which flood and disk incidents the thresholds would have detected, and with what delay."""
    return measure_detection(
        read_incidents(spark, archive), read_net_and_disk(spark, archive)
    )


def measure_false_alarms(
    incidents: DataFrame,
    readings: DataFrame,
    limits: Limits = DEFAULT_LIMITS,
    window: SlidingWindow = DEFAULT_WINDOW,
) -> DataFrame:
    """Compute the fraction of breached windows that overlap no incident of any cause, per server and metric."""
    metric_cols = {name: col(name) for name in MONITORED_METRICS}
    windows = sliding_aggregate(
        find_breaches(readings, limits), window, maxima=metric_cols
    )
    padded_incidents = incidents.withColumn(
        "start_sec", clamp_to_clock_range(col("start_sec")) - window.size + 1
    )
    counts = (
        unpivot_metrics(
            with_interval_coverage(windows, col(WINDOW_START), padded_incidents),
            MONITORED_METRICS,
        )
        .groupBy("server_id", "metric")
        .agg(
            count("*").alias("breached_windows"),
            count_if(~col("covered")).alias("unexplained_windows"),
        )
    )
    return counts.withColumn(
        "false_alarm_rate", col("unexplained_windows") / col("breached_windows")
    )


def false_alarm_rates(spark: SparkSession, archive: str) -> DataFrame:
    """Report how many network and disk breaches overlap no reported incident, per server."""
    return measure_false_alarms(
        read_incidents(spark, archive), read_net_and_disk(spark, archive)
    )
