"""Emit one notification when a server's inbound traffic exceeds its limit, and one when it recovers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, lag, lead, struct, when
from pyspark.sql.streaming import StreamingQuery

from rackpulse.model import DEFAULT_LIMITS, NET, Limits
from rackpulse.operators.cleaning import union_tables
from rackpulse.operators.messages import ARRIVAL_ORDER, extract_readings
from rackpulse.operators.series import rows_before_current
from rackpulse.session import cached
from rackpulse.sources.tables import AppendTable
from rackpulse.sources.topics import Topics
from rackpulse.streaming.job import StreamJob
from rackpulse.streaming.replay import replay_log


def notification_table(job: StreamJob) -> AppendTable:
    return job.append_table(
        "flood_notifications",
        "server_id string, sec bigint, transition string, net_in double",
    )


def detect_traffic_transitions(
    last_accepted: DataFrame, readings: DataFrame, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Return the new readings that cause a `transition` or are the latest for their server (`is_newest`).

    A reading is accepted only if its second is later than that of every earlier arrival from its server.
    Only the first arrival in each second can qualify, so even the busiest server is deduplicated to one
    row per second before its messages are sorted.
    """
    arrival = struct(*ARRIVAL_ORDER, "net_in")
    first_arrivals = readings.groupBy("server_id", "sec").agg(
        F.min(arrival).alias("arrival")
    )
    rows = union_tables(
        last_accepted, first_arrivals.withColumn("net_in", col("arrival.net_in"))
    )
    window_spec = Window.partitionBy("server_id").orderBy(asc_nulls_first("arrival"))
    is_stale = col("sec") <= F.max("sec").over(rows_before_current(window_spec))
    accepted = rows.withColumn("overtaken", is_stale.eqNullSafe(True)).filter(
        ~col("overtaken")
    )

    exceeds_limit = col("net_in") > limits.net_in
    state_changed = exceeds_limit != lag(exceeds_limit, default=False).over(window_spec)
    flagged = accepted.withColumns(
        {
            "transition": when(
                state_changed, when(exceeds_limit, "raised").otherwise("cleared")
            ),
            "is_newest": lead("sec").over(window_spec).isNull(),
        }
    )
    should_emit = col("arrival").isNotNull() & (
        col("transition").isNotNull() | col("is_newest")
    )
    return flagged.filter(should_emit).select(
        "server_id", "sec", "transition", "net_in", "is_newest"
    )


def start_flood_notifications(
    topics: Topics, job: StreamJob, limits: Limits = DEFAULT_LIMITS
) -> StreamingQuery:
    """Append transitions as they happen. Each server's state is its last accepted reading."""
    notification_sink = notification_table(job)
    state_table = job.keyed_table(
        "flood_state", "server_id string, sec bigint, net_in double", ["server_id"]
    )

    def process_batch(readings: DataFrame, batch_id: int) -> None:
        with cached(
            detect_traffic_transitions(
                state_table.read(before=batch_id), readings, limits
            )
        ) as events:
            notification_sink.append(
                batch_id, events.filter(col("transition").isNotNull()).drop("is_newest")
            )
            state_table.upsert(
                batch_id,
                events.filter("is_newest").select("server_id", "sec", "net_in"),
            )

    readings = extract_readings(topics.subscribe(job.spark, (NET,)), NET).drop(
        "payload"
    )
    return job.start(
        readings, process_batch, [notification_sink.folder, state_table.folder]
    )


def stream_flood_notifications(spark: SparkSession, archive: str) -> DataFrame:
    """Replay the log and return the transitions where a server's inbound traffic exceeded its limit or recovered."""
    return notification_table(
        replay_log(spark, archive, start_flood_notifications, bytes_per_batch=None)
    ).read()
