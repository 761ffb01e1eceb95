"""Network window aggregates emitted once they are final, with late messages routed to a side table.

A watermark would drop those messages silently. Instead, each batch writes them out explicitly and carries
the open windows, about one minute of data per server, over to the next batch as state.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_seconds, when
from pyspark.sql.streaming import StreamingQuery

from rackpulse.model import NET, DEFAULT_WINDOW, SlidingWindow
from rackpulse.operators.cleaning import union_tables
from rackpulse.operators.messages import POSITION_COLUMNS, extract_readings
from rackpulse.operators.windows import WINDOW_START, assign_windows
from rackpulse.session import cached
from rackpulse.sources.archive import SCHEMAS
from rackpulse.sources.tables import AppendTable
from rackpulse.sources.topics import Topics
from rackpulse.streaming.job import StreamJob
from rackpulse.streaming.replay import replay_log
from rackpulse.streaming.timeliness import MAX_OUT_OF_ORDER_SEC, with_timeliness


def closed_window_table(job: StreamJob) -> AppendTable:
    schema = f"server_id string, {WINDOW_START} bigint, messages bigint, max_net_in double, avg_net_in double"
    return job.append_table("closed_net_windows", schema)


def off_time_table(job: StreamJob) -> AppendTable:
    return job.append_table("off_time_messages", SCHEMAS["topic_messages"])


def _open_window_table(job: StreamJob) -> AppendTable:
    schema = (
        f"server_id string, {WINDOW_START} bigint, midnight bigint, "
        "messages bigint, total double, max_net_in double, sec bigint"
    )
    return job.append_table("open_net_windows", schema)


def _window_close_conditions(
    windows: DataFrame, window: SlidingWindow
) -> tuple[Column, Column]:
    """Return time-of-day and epoch predicates for whether the latest sample has reached a window's lateness cutoff.

    The two differ only around midnight, when the first windows of the new day appear expired by time of day
    although their messages are still arriving. The latest sample is always in an open window.
    """
    max_sec_of_day, max_epoch_sec = windows.agg(
        F.max("sec"), F.max(col("midnight") + col("sec"))
    ).first()
    cutoff_sec = col(WINDOW_START) + window.size + MAX_OUT_OF_ORDER_SEC
    return cutoff_sec <= lit(max_sec_of_day), col("midnight") + cutoff_sec <= lit(
        max_epoch_sec
    )


def _window_statistics(windows: DataFrame) -> DataFrame:
    mean = col("total") / col("messages")
    return windows.select(
        "server_id", WINDOW_START, "messages", "max_net_in", mean.alias("avg_net_in")
    )


def start_closing_net_windows(
    topics: Topics, job: StreamJob, window: SlidingWindow = DEFAULT_WINDOW
) -> StreamingQuery:
    """Append network windows as they close, and write early and late messages to a side table."""
    closed_sink = closed_window_table(job)
    state_table = _open_window_table(job)
    off_time_sink = off_time_table(job)

    def process_batch(readings: DataFrame, batch_id: int) -> None:
        new_partials = assign_windows(readings.filter("on_time"), window).select(
            "server_id",
            WINDOW_START,
            (unix_seconds("sampled_at") - col("sec")).alias("midnight"),
            lit(1).alias("messages"),
            col("net_in").alias("total"),
            col("net_in").alias("max_net_in"),
            "sec",
        )
        partials = union_tables(state_table.read_last(before=batch_id), new_partials)
        windows = partials.groupBy("server_id", WINDOW_START).agg(
            *(F.sum(name).alias(name) for name in ("messages", "total")),
            *(F.max(name).alias(name) for name in ("midnight", "max_net_in", "sec")),
        )
        with cached(readings):
            off_time_sink.append(
                batch_id,
                readings.filter(~col("on_time")).select(
                    *POSITION_COLUMNS, "logged_at", "payload"
                ),
            )
            closed_by_time_of_day, closed_by_epoch = _window_close_conditions(
                partials, window
            )
            closed_sink.append(
                batch_id,
                _window_statistics(
                    windows.filter(closed_by_time_of_day & closed_by_epoch)
                ),
            )
            state_table.append(
                batch_id, windows.filter(~(closed_by_time_of_day & closed_by_epoch))
            )

    readings = with_timeliness(
        extract_readings(topics.subscribe(job.spark, (NET,)), NET)
    )
    pruned = readings.withColumn("payload", when(~col("on_time"), col("payload")))
    return job.start(
        pruned,
        process_batch,
        [closed_sink.folder, state_table.folder, off_time_sink.folder],
    )


def finish_closing_net_windows(
    job: StreamJob, window: SlidingWindow = DEFAULT_WINDOW
) -> None:
    """At the end of the log, flush the windows that are closed by time of day but not yet by epoch time."""
    batch_id = job.finish()
    open_windows = _open_window_table(job).read_last(before=batch_id)
    closed_by_time_of_day, _ = _window_close_conditions(open_windows, window)
    closed_window_table(job).append(
        batch_id, _window_statistics(open_windows.filter(closed_by_time_of_day))
    )


def stream_closed_net_windows(spark: SparkSession, archive: str) -> DataFrame:
    """Replay the log and return each closed network window once, allowing 20 seconds of lateness."""
    job = replay_log(
        spark,
        archive,
        start_closing_net_windows,
        bytes_per_batch=None,
        finish=finish_closing_net_windows,
    )
    return closed_window_table(job).read()
