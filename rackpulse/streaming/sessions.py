"""Sessionize each server's messages into periods of continuous reporting.

Spark's built-in session windows can emit a session only once it is final. Here open sessions are
also visible, and a late message can still extend a session or merge two sessions.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    collect_list,
    count,
    explode,
    lit,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from rackpulse.model import FEEDS, DEFAULT_WINDOW
from rackpulse.operators.cleaning import union_tables
from rackpulse.operators.messages import extract_samples
from rackpulse.operators.series import rows_before_current, rows_through_current
from rackpulse.session import cached
from rackpulse.sources.tables import KeyedTable
from rackpulse.sources.topics import Topics
from rackpulse.streaming.job import StreamJob
from rackpulse.streaming.replay import replay_log


def session_table(job: StreamJob) -> KeyedTable:
    schema = "server_id string, start_sec bigint, end_sec bigint, messages bigint"
    return job.keyed_table("sessions", schema, ["server_id", "start_sec"])


def to_one_second_sessions(samples: DataFrame) -> DataFrame:
    """Count messages per server and second, and return each group as a one-second session."""
    per_second = samples.groupBy("server_id", col("sec").alias("start_sec")).agg(
        count("*").alias("messages")
    )
    return per_second.withColumn("end_sec", col("start_sec"))


def find_mergeable_sessions(
    stored_sessions: DataFrame, new_sessions: DataFrame, max_silence_sec: int
) -> DataFrame:
    """Return the stored sessions that end no earlier than `max_silence_sec` before their server's first new session."""
    cutoffs = new_sessions.groupBy("server_id").agg(
        (F.min("start_sec") - max_silence_sec).alias("horizon")
    )
    return (
        stored_sessions.join(cutoffs, "server_id")
        .filter(col("end_sec") >= col("horizon"))
        .drop("horizon")
    )


def compute_session_changes(
    stored_sessions: DataFrame, new_sessions: DataFrame, max_silence_sec: int
) -> DataFrame:
    """Return new and updated sessions, plus `deleted` tombstones for stored sessions that were merged into others."""
    intervals = union_tables(
        stored_sessions.withColumn("is_new", lit(False)),
        new_sessions.withColumn("is_new", lit(True)),
    )
    window_spec = Window.partitionBy("server_id").orderBy("start_sec", "is_new")
    start = col("start_sec")
    continues_session = (
        start - F.max("end_sec").over(rows_before_current(window_spec))
        <= max_silence_sec
    )
    sessions = (
        intervals.withColumn("session", when(continues_session, None).otherwise(start))
        .withColumn("session", F.max("session").over(rows_through_current(window_spec)))
        .groupBy("server_id", "session")
        .agg(
            F.max("end_sec").alias("end_sec"),
            F.sum("messages").alias("messages"),
            F.max("is_new").alias("changed"),
            collect_list(when(~col("is_new") & (start > col("session")), start)).alias(
                "absorbed"
            ),
        )
    )
    changes = sessions.filter("changed").withColumn(
        "start_sec", explode(array_append("absorbed", col("session")))
    )
    return changes.select(
        "server_id",
        start,
        "end_sec",
        "messages",
        (start != col("session")).alias("deleted"),
    )


def start_sessions(
    topics: Topics, job: StreamJob, max_silence_sec: int = DEFAULT_WINDOW.size
) -> StreamingQuery:
    """Upsert sessions as messages arrive. A gap of more than `max_silence_sec` across all topics ends a session."""
    state_table = session_table(job)

    def process_batch(samples: DataFrame, batch_id: int) -> None:
        with cached(to_one_second_sessions(samples)) as new_sessions:
            stored_sessions = state_table.read(
                before=batch_id,
                narrow=lambda rows: find_mergeable_sessions(
                    rows, new_sessions, max_silence_sec
                ),
            )
            state_table.upsert(
                batch_id,
                compute_session_changes(stored_sessions, new_sessions, max_silence_sec),
            )

    samples = extract_samples(topics.subscribe(job.spark, FEEDS)).select(
        "server_id", "sec"
    )
    return job.start(samples, process_batch, [state_table.folder])


def stream_reporting_sessions(spark: SparkSession, archive: str) -> DataFrame:
    """Replay the log and return each server's sessions, including the open one, split at gaps of over 30 seconds."""
    return session_table(replay_log(spark, archive, start_sessions)).read()
