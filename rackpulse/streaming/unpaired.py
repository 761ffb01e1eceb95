"""Detect CPU and memory messages whose matching message from the same sample does not arrive in time.

Partitions may be consumed at different rates. The slowest one determines when an unpaired message is reported, and a
match read after that retracts the report, so the result is independent of batch boundaries and order.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, unix_micros, when
from pyspark.sql.streaming import StreamingQuery

from rackpulse.functions.clock import MICROS_PER_SECOND, floor_to_multiple
from rackpulse.model import CPU, CPU_MEM_GROUP, LATENESS_SEC, MEM
from rackpulse.operators.cleaning import union_tables
from rackpulse.operators.messages import POSITION_COLUMNS, with_payload_fields
from rackpulse.operators.skew import ROWS_PER_TASK, salt_skewed_keys
from rackpulse.session import cached
from rackpulse.sources.tables import AppendTable, KeyedTable
from rackpulse.sources.topics import Topics
from rackpulse.streaming.job import StreamJob
from rackpulse.streaming.replay import replay_log

_COLUMNS = (*POSITION_COLUMNS, "ts", "server_id", "logged_at")
_SCHEMA = "topic string, partition_no bigint, offset_no bigint, ts string, server_id string, logged_at timestamp"
_SLOT_KEY = ["slot", "ts", "server_id", "topic"]


def unpaired_table(job: StreamJob) -> KeyedTable:
    return job.keyed_table("unpaired_messages", _SCHEMA, POSITION_COLUMNS)


def _pending_message_table(job: StreamJob) -> AppendTable:
    return job.append_table("waiting_messages", _SCHEMA)


def summarise_arrivals(messages: DataFrame, patience_sec: int) -> DataFrame:
    """Return the `first` and `last` arrival time per sample, topic and time slot of `patience_sec` seconds."""
    logged_us = unix_micros("logged_at")
    by_slot = messages.withColumn(
        "slot", floor_to_multiple(logged_us, patience_sec * MICROS_PER_SECOND)
    ).groupBy(*_SLOT_KEY)
    return by_slot.agg(F.min(logged_us).alias("first"), F.max(logged_us).alias("last"))


def flag_paired_messages(
    messages: DataFrame,
    arrivals: DataFrame,
    patience_sec: int,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Add `paired`: whether the same sample was logged on the other topic within `patience_sec` of the message.

    An arrival can match messages in its own slot, the start of the next and the end of the previous one. These
    ranges reduce to two bounds per slot, so each message joins at most one row instead of every matching message.
    """
    timeout_us = patience_sec * MICROS_PER_SECOND
    logged_us = unix_micros("logged_at")
    shift = col("shift").cast("long")
    other_topic = when(col("topic") == CPU.topic, MEM.topic).otherwise(CPU.topic)
    match_bounds = (
        arrivals.withColumn("shift", explode(lit([-1, 0, 1])))
        .withColumns({"slot": col("slot") + shift * timeout_us, "topic": other_topic})
        .groupBy(*_SLOT_KEY)
        .agg(
            F.max(when(shift >= 0, col("last") + timeout_us)).alias("until"),
            F.min(when(shift <= 0, col("first") - timeout_us)).alias("since"),
        )
    )
    is_paired = ((logged_us <= col("until")) | (logged_us >= col("since"))).eqNullSafe(
        True
    )
    slotted = messages.withColumn("slot", floor_to_multiple(logged_us, timeout_us))
    salted, replicated = salt_skewed_keys(
        slotted,
        match_bounds,
        slotted.groupBy(*_SLOT_KEY).count(),
        _SLOT_KEY,
        rows_per_task,
    )
    return salted.join(replicated, [*_SLOT_KEY, "salt"], "left").select(
        *messages.columns, is_paired.alias("paired")
    )


def start_unpaired(
    topics: Topics, job: StreamJob, patience_sec: int = LATENESS_SEC
) -> StreamingQuery:
    """Maintain the table of unpaired messages. Each batch reads history only for slots near its own time range."""
    unpaired = unpaired_table(job)
    pending = _pending_message_table(job)
    partitions = job.append_table(
        "partitions", "topic string, partition_no bigint, newest bigint"
    )
    schema = "slot bigint, ts string, server_id string, topic string, first bigint, last bigint"
    arrivals = job.keyed_table("sightings", schema, [*_SLOT_KEY, "first", "last"])
    timeout_us = patience_sec * MICROS_PER_SECOND
    logged_us = unix_micros("logged_at")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            arrivals.upsert(batch_id, summarise_arrivals(batch, patience_sec))
            progress = union_tables(
                partitions.read_last(before=batch_id),
                batch.withColumn("newest", logged_us),
            )
            partitions.append(
                batch_id,
                progress.groupBy("topic", "partition_no").agg(
                    F.max("newest").alias("newest")
                ),
            )
            (watermark_us,) = (
                partitions.read_last(before=batch_id + 1).agg(F.min("newest")).first()
            )
            start_us, end_us = map(
                lit,
                batch.agg(
                    F.min(logged_us) - timeout_us, F.max(logged_us) + timeout_us
                ).first(),
            )

            overlaps_batch = (col("last") >= start_us) & (col("first") <= end_us)
            nearby_arrivals = arrivals.read(
                before=batch_id + 1, narrow=lambda df: df.filter(overlaps_batch)
            )
            retractable = unpaired.read(
                before=batch_id,
                narrow=lambda df: df.filter(logged_us.between(start_us, end_us)),
            )
            candidates = union_tables(
                batch,
                pending.read_last(before=batch_id),
                retractable.withColumn("reported", lit(True)),
            )
            with cached(
                flag_paired_messages(candidates, nearby_arrivals, patience_sec)
            ) as flagged:
                is_pending = col("reported").isNull() & ~col("paired")
                is_expired = (logged_us + timeout_us < lit(watermark_us)).eqNullSafe(
                    True
                )
                changes = flagged.filter(
                    is_pending & is_expired | col("reported") & col("paired")
                )
                unpaired.upsert(
                    batch_id, changes.select(*_COLUMNS, col("paired").alias("deleted"))
                )
                pending.append(
                    batch_id, flagged.filter(is_pending & ~is_expired).select(*_COLUMNS)
                )

    messages = with_payload_fields(
        topics.subscribe(job.spark, CPU_MEM_GROUP.feeds)
    ).select(*_COLUMNS)
    folders = [table.folder for table in (unpaired, pending, partitions, arrivals)]
    return job.start(
        messages.dropna(subset=["ts", "server_id"]), process_batch, folders
    )


def finish_unpaired(job: StreamJob) -> None:
    """Report all pending messages as unpaired at the end of the log."""
    batch_id = job.finish()
    unpaired_table(job).upsert(
        batch_id, _pending_message_table(job).read_last(before=batch_id)
    )


def stream_unpaired_messages(spark: SparkSession, archive_path: str) -> DataFrame:
    """Return the CPU and memory messages with no match logged on the other topic within 20 seconds."""
    return unpaired_table(
        replay_log(spark, archive_path, start_unpaired, finish=finish_unpaired)
    ).read()
