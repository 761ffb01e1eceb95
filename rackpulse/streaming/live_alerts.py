"""CPU/memory and network/disk alert tables, updated incrementally from the topics.

A window is updated whenever a message for it arrives, however late, so there is no watermark.
The state is still bounded: samples carry only a time of day, and a day has a fixed number of seconds.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    unix_seconds,
)
from pyspark.sql.streaming import StreamingQuery

from rackpulse.functions.clock import MINUTE, bucket_index, floor_to_multiple
from rackpulse.functions.rules import cpu_mem_alert, net_disk_alert
from rackpulse.model import (
    CPU_MEM_GROUP,
    DEFAULT_LIMITS,
    NET_DISK_GROUP,
    DEFAULT_WINDOW,
    Limits,
    SlidingWindow,
)
from rackpulse.operators.cleaning import union_tables
from rackpulse.operators.messages import extract_feed_samples, route_messages
from rackpulse.operators.pairing import (
    aggregate_sides,
    is_paired,
    pair_averages,
    pair_sum_terms,
    side_sum_terms,
    get_valid_cpu_mem_rows,
)
from rackpulse.operators.windows import (
    WINDOW_START,
    assign_windows,
    first_window_start,
    sliding_aggregate,
    sequence_or_null,
)
from rackpulse.plans.reports.net_disk import (
    MONITORED_METRICS,
    has_both_feeds,
    peak_and_presence_columns,
)
from rackpulse.session import cached
from rackpulse.sources.tables import KeyedTable, RowFilter
from rackpulse.sources.topics import Topics
from rackpulse.streaming.job import StreamJob
from rackpulse.streaming.replay import replay_log

_WINDOW_KEY = ["server_id", WINDOW_START]


def cpu_mem_alert_table(job: StreamJob) -> KeyedTable:
    schema = f"server_id string, {WINDOW_START} bigint, avg_cpu double, avg_mem double, alert string"
    return job.keyed_table("cpu_mem_alerts", schema, _WINDOW_KEY)


def _per_second_state_table(job: StreamJob) -> KeyedTable:
    """Return the job's only state table. The key starts with the minute to enable data skipping on time-range reads."""
    schema = (
        "minute_no bigint, server_id string, sec bigint, cpu_rows bigint, mem_rows bigint, cpu_pct_total double, "
        "mem_pct_total double, cpu_pct_weight bigint, mem_pct_weight bigint"
    )
    return job.keyed_table("cpu_mem_seconds", schema, ["minute_no", "server_id", "sec"])


def _affected_seconds_filter(updates: DataFrame, window: SlidingWindow) -> RowFilter:
    """Build a filter for the per-second state rows that share a window with a row in `updates`."""
    second = col("sec")
    window_minutes = math.ceil(window.size / MINUTE)
    first_start = first_window_start(second, window.size, window.slide)
    last_start = floor_to_multiple(second, window.slide)
    panes = array_append(
        coalesce(
            sequence_or_null(first_start, last_start + window.size - 1, window.pane),
            array(),
        ),
        second,
    )
    affected_panes = updates.select("server_id", explode(panes).alias("sec"))
    affected_panes = affected_panes.select(
        "server_id", floor_to_multiple(second, window.pane).alias("pane")
    ).distinct()
    (minutes,) = updates.agg(collect_set("minute_no")).first()
    candidate_minutes = sorted(
        {
            minute + offset
            for minute in minutes
            for offset in range(-window_minutes, window_minutes + 1)
        }
    )

    def filter_affected_rows(rows: DataFrame) -> DataFrame:
        candidates = rows.filter(col("minute_no").isin(candidate_minutes)).withColumn(
            "pane", floor_to_multiple(second, window.pane)
        )
        return candidates.join(affected_panes, ["server_id", "pane"], "left_semi").drop(
            "pane"
        )

    return filter_affected_rows


def start_cpu_mem_alerts(
    topics: Topics,
    job: StreamJob,
    limits: Limits = DEFAULT_LIMITS,
    window: SlidingWindow = DEFAULT_WINDOW,
) -> StreamingQuery:
    """Merge each batch into the stored counts and sums per server and second, and recompute the affected windows.

    A stream-stream join would keep every message in state and fan out rows for machines that share a server ID.
    """
    alert_sink = cpu_mem_alert_table(job)
    state_table = _per_second_state_table(job)

    def process_batch(readings: DataFrame, batch_id: int) -> None:
        per_second = aggregate_sides(readings, unix_seconds("ts").alias("sec"))
        with cached(
            per_second.withColumn("minute_no", bucket_index(col("sec"), MINUTE))
        ) as updates:
            stored = state_table.read(
                before=batch_id, narrow=_affected_seconds_filter(updates, window)
            )
            grouped = union_tables(
                stored, updates.withColumn("changed", lit(True))
            ).groupBy(*state_table.keys)
            sums = (F.sum(name).alias(name) for name in side_sum_terms())
            with cached(
                grouped.agg(*sums, F.max("changed").alias("changed"))
            ) as merged:
                state_table.upsert(batch_id, merged.filter("changed").drop("changed"))
                windows = sliding_aggregate(
                    merged.filter(is_paired()),
                    window,
                    pair_sum_terms(),
                    {"changed": merged.changed},
                )
                averages = windows.filter("changed").select(
                    *_WINDOW_KEY, *pair_averages()
                )
                alert_sink.upsert(batch_id, averages.select("*", cpu_mem_alert(limits)))

    messages = route_messages(
        topics.subscribe(job.spark, CPU_MEM_GROUP.feeds), CPU_MEM_GROUP.feeds
    )
    readings = get_valid_cpu_mem_rows(messages).select(
        "feed", "server_id", "ts", "cpu_pct", "mem_pct"
    )
    return job.start(readings, process_batch, [alert_sink.folder, state_table.folder])


def stream_cpu_mem_alerts(spark: SparkSession, archive: str) -> DataFrame:
    """Replay the log and return the contents of the live CPU and memory alert table."""
    return cpu_mem_alert_table(replay_log(spark, archive, start_cpu_mem_alerts)).read()


def net_disk_alert_table(job: StreamJob) -> KeyedTable:
    schema = f"server_id string, {WINDOW_START} bigint, max_net_in double, max_disk_io double, alert string"
    return job.keyed_table("net_disk_alerts", schema, _WINDOW_KEY)


def start_net_disk_alerts(
    topics: Topics,
    job: StreamJob,
    limits: Limits = DEFAULT_LIMITS,
    window: SlidingWindow = DEFAULT_WINDOW,
) -> StreamingQuery:
    """Compute network and disk window maxima in one aggregation, and upsert the windows that have both feeds."""
    feeds = NET_DISK_GROUP.feeds
    samples = extract_feed_samples(
        topics.subscribe(job.spark, feeds), feeds, MONITORED_METRICS
    )
    peaks = (
        F.max(value).alias(name) for name, value in peak_and_presence_columns().items()
    )
    windows = (
        assign_windows(samples, window)
        .groupBy(*_WINDOW_KEY)
        .agg(*peaks)
        .filter(has_both_feeds())
    )
    alerts = windows.select(
        *_WINDOW_KEY, "max_net_in", "max_disk_io", net_disk_alert(limits)
    )
    return job.start_upserting(alerts, net_disk_alert_table(job))


def stream_net_disk_alerts(spark: SparkSession, archive: str) -> DataFrame:
    """Replay the log and return the contents of the live network and disk alert table."""
    return net_disk_alert_table(
        replay_log(spark, archive, start_net_disk_alerts)
    ).read()
