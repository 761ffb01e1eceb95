"""Append-only CPU/memory and network/disk alerts for paging: each window is emitted once, with full timestamps.

Early and late messages go to a side table. This bounds the state to about one minute of data per
server, so these jobs can run for weeks.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, timestamp_seconds, unix_seconds
from pyspark.sql.streaming import StreamingQuery

from rackpulse.functions.clock import wall_clock_seconds
from rackpulse.functions.readings import normalize_percent
from rackpulse.functions.rules import cpu_mem_alert, net_disk_alert
from rackpulse.model import (
    CPU_MEM_GROUP,
    DEFAULT_LIMITS,
    NET_DISK_GROUP,
    DEFAULT_WINDOW,
    Limits,
    SlidingWindow,
    get_metrics,
)
from rackpulse.operators.cleaning import with_columns_no_pushdown
from rackpulse.operators.messages import (
    value_by_topic,
    route_messages,
    with_sample_columns,
)
from rackpulse.operators.pairing import (
    is_paired,
    pair_averages,
    pair_sum_terms,
    side_sum_terms,
)
from rackpulse.operators.windows import WINDOW_START, sliding_aggregate
from rackpulse.plans.reports.net_disk import (
    MONITORED_METRICS,
    has_both_feeds,
    peak_and_presence_columns,
)
from rackpulse.sources.tables import AppendTable
from rackpulse.sources.topics import Topics
from rackpulse.streaming.job import StreamJob
from rackpulse.streaming.replay import replay_log
from rackpulse.streaming.timeliness import FinalWindowAggregator, with_timeliness

_WINDOW_SCHEMA = "server_id string, window_start timestamp, window_end timestamp"


def _with_event_time(samples: DataFrame) -> DataFrame:
    return with_timeliness(samples).withColumn("sec", unix_seconds("sampled_at"))


def _window_columns(window: SlidingWindow) -> list[Column]:
    start, end = (
        timestamp_seconds(col(WINDOW_START) + offset) for offset in (0, window.size)
    )
    return [col("server_id"), start.alias("window_start"), end.alias("window_end")]


def final_cpu_mem_table(job: StreamJob) -> AppendTable:
    return job.append_table(
        "final_cpu_mem_alerts",
        f"{_WINDOW_SCHEMA}, avg_cpu double, avg_mem double, alert string",
    )


def _cpu_mem_aggregator(
    job: StreamJob, limits: Limits, window: SlidingWindow
) -> FinalWindowAggregator:
    def emit(per_second: DataFrame, is_closing: Column, batch_id: int) -> None:
        windows = sliding_aggregate(
            per_second.filter(is_paired()), window, sums=pair_sum_terms()
        ).filter(is_closing)
        averages = windows.select(*_window_columns(window), *pair_averages())
        final_cpu_mem_table(job).append(
            batch_id, averages.select("*", cpu_mem_alert(limits))
        )

    return FinalWindowAggregator(job, window, side_sum_terms(), {}, emit)


def start_final_cpu_mem_alerts(
    topics: Topics,
    job: StreamJob,
    limits: Limits = DEFAULT_LIMITS,
    window: SlidingWindow = DEFAULT_WINDOW,
) -> StreamingQuery:
    """Pair CPU and memory readings by server and second, and append each window once it has closed."""
    feeds = CPU_MEM_GROUP.feeds
    messages = route_messages(topics.subscribe(job.spark, feeds), feeds).drop("reason")
    metric_columns = {
        metric: normalize_percent(col(metric)) for metric in get_metrics(feeds)
    }
    samples = with_columns_no_pushdown(
        messages, sec=wall_clock_seconds(col("ts")), **metric_columns
    )
    return _cpu_mem_aggregator(job, limits, window).start(
        _with_event_time(samples), [final_cpu_mem_table(job).folder]
    )


def finish_final_cpu_mem_alerts(
    job: StreamJob,
    limits: Limits = DEFAULT_LIMITS,
    window: SlidingWindow = DEFAULT_WINDOW,
) -> None:
    """Flush the open windows at the end of the log."""
    _cpu_mem_aggregator(job, limits, window).finish()


def stream_final_cpu_mem_alerts(spark: SparkSession, archive: str) -> DataFrame:
    """Replay the log and return the final, timestamped CPU and memory alerts used for paging."""
    start = start_final_cpu_mem_alerts
    finish = finish_final_cpu_mem_alerts
    return final_cpu_mem_table(
        replay_log(spark, archive, start, bytes_per_batch=None, finish=finish)
    ).read()


def final_net_disk_table(job: StreamJob) -> AppendTable:
    schema = f"{_WINDOW_SCHEMA}, max_net_in double, max_disk_io double, alert string"
    return job.append_table("final_net_disk_alerts", schema)


def _net_disk_aggregator(
    job: StreamJob, limits: Limits, window: SlidingWindow
) -> FinalWindowAggregator:
    def emit(per_second: DataFrame, is_closing: Column, batch_id: int) -> None:
        peaks = {name: col(name) for name in ("max_net_in", "max_disk_io")}
        presence_flags = {name: col(name) > 0 for name in ("has_net", "has_disk")}
        windows = sliding_aggregate(
            per_second, window, maxima=peaks | presence_flags
        ).filter(is_closing & has_both_feeds())
        alerts = windows.select(
            *_window_columns(window), *peaks, net_disk_alert(limits)
        )
        final_net_disk_table(job).append(batch_id, alerts)

    return FinalWindowAggregator(job, window, {}, peak_and_presence_columns(), emit)


def start_final_net_disk_alerts(
    topics: Topics,
    job: StreamJob,
    limits: Limits = DEFAULT_LIMITS,
    window: SlidingWindow = DEFAULT_WINDOW,
) -> StreamingQuery:
    """Append each window that has both network and disk messages once it has closed."""
    messages = topics.subscribe(job.spark, NET_DISK_GROUP.feeds)
    samples = with_sample_columns(messages, MONITORED_METRICS).withColumn(
        "feed", value_by_topic(lambda feed: feed.name)
    )
    return _net_disk_aggregator(job, limits, window).start(
        _with_event_time(samples), [final_net_disk_table(job).folder]
    )


def finish_final_net_disk_alerts(
    job: StreamJob,
    limits: Limits = DEFAULT_LIMITS,
    window: SlidingWindow = DEFAULT_WINDOW,
) -> None:
    """Flush the open windows at the end of the log."""
    _net_disk_aggregator(job, limits, window).finish()


def stream_final_net_disk_alerts(spark: SparkSession, archive: str) -> DataFrame:
    """Replay the log and return the final, timestamped network and disk alerts used for paging."""
    start = start_final_net_disk_alerts
    finish = finish_final_net_disk_alerts
    return final_net_disk_table(
        replay_log(spark, archive, start, bytes_per_batch=None, finish=finish)
    ).read()
