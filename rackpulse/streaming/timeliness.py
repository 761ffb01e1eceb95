"""Telling the messages that are on time from those that are not, and closing windows without losing any."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, lit, when
from pyspark.sql.streaming import StreamingQuery

from rackpulse.functions.clock import (
    MICROS_PER_SECOND,
    arrival_delay_micros,
    infer_sample_timestamp,
)
from rackpulse.functions.rules import first_match
from rackpulse.model import CLOCK_LEAD_SEC, LATENESS_SEC, SlidingWindow
from rackpulse.operators.cleaning import union_tables
from rackpulse.operators.messages import POSITION_COLUMNS
from rackpulse.operators.windows import WINDOW_START, first_window_start
from rackpulse.session import cached
from rackpulse.sources.archive import SCHEMAS
from rackpulse.sources.tables import AppendTable
from rackpulse.streaming.job import StreamJob

log = logging.getLogger(__name__)

# An on-time sample can be older than one logged before it by at most this much.
MAX_OUT_OF_ORDER_SEC = LATENESS_SEC + CLOCK_LEAD_SEC


def with_timeliness(samples: DataFrame) -> DataFrame:
    """Add `on_time`, and `sampled_at`: the sample's time of day on the date that lies nearest its arrival."""
    arrival = col("logged_at"), col("sec")
    on_time = arrival_delay_micros(*arrival).between(
        -CLOCK_LEAD_SEC * MICROS_PER_SECOND, LATENESS_SEC * MICROS_PER_SECOND
    )
    return samples.withColumns(
        {"on_time": on_time, "sampled_at": infer_sample_timestamp(*arrival)}
    )


def quarantine_table(job: StreamJob) -> AppendTable:
    """The messages that a job with `ClosingWindows` did not use: `unreadable`, `off_time` or `window_closed`."""
    return job.append_table(
        "set_aside_messages", f"{SCHEMAS['topic_messages']}, reason string"
    )


def batch_audit_table(job: StreamJob) -> AppendTable:
    """Per batch: how many messages were `used` and `set_aside`, and the `newest` second used so far."""
    return job.append_table("ledger", "used bigint, set_aside bigint, newest bigint")


@dataclass(frozen=True)
class FinalWindowAggregator:
    """Hands each window to `emit` once: when the stream is safely past it, or when its log has ended.

    A watermark would drop late messages without a trace and hold the last windows back for ever. Here each batch
    files what it cannot use, and carries the `sums` and `maxima` per server and second, about a minute of the
    fleet, to the next. `emit` gets those seconds, the condition that a window closes now, and the batch's number.
    """

    job: StreamJob
    window: SlidingWindow
    sums: Mapping[str, Column]
    maxima: Mapping[str, Column]
    emit: Callable[[DataFrame, Column, int], None]

    @property
    def _open_seconds(self) -> AppendTable:
        values = ", ".join(f"{name} double" for name in (*self.sums, *self.maxima))
        return self.job.append_table(
            "open_seconds", f"server_id string, sec bigint, {values}"
        )

    def _closed(self, start: Column, newest: int | None) -> Column:
        return (
            start + self.window.size + MAX_OUT_OF_ORDER_SEC <= lit(newest)
        ).eqNullSafe(True)

    def _newest_before(self, number: int) -> int | None:
        return (
            batch_audit_table(self.job).read_last(before=number).first()["newest"]
            if number
            else None
        )

    def _advance(self, samples: DataFrame, number: int) -> None:
        earlier = self._newest_before(number)
        second = col("sec")
        reasons = [
            (col("server_id").isNull() | second.isNull(), "unreadable"),
            (~col("on_time"), "off_time"),
            (
                self._closed(
                    first_window_start(second, self.window.size, self.window.slide),
                    earlier,
                ),
                "window_closed",
            ),
        ]
        judged = samples.withColumn("reason", first_match(reasons))
        usable = col("reason").isNull()
        with cached(
            judged.withColumn("payload", when(~usable, col("payload")))
        ) as batch:
            newest = greatest(F.max(when(usable, second)), lit(earlier)).alias("newest")
            ledger = batch.agg(
                count_if(usable).alias("used"),
                count("reason").alias("set_aside"),
                newest,
            )
            used, set_aside, newest = ledger.first()
            unused = batch.filter(~usable).select(
                *POSITION_COLUMNS, "logged_at", "payload", "reason"
            )
            quarantine_table(self.job).append(number, unused)

            values = (
                value.cast("double").alias(name)
                for name, value in {**self.sums, **self.maxima}.items()
            )
            arrived = batch.filter(usable).select("server_id", "sec", *values)
            seconds = (
                union_tables(self._open_seconds.read_last(before=number), arrived)
                .groupBy("server_id", "sec")
                .agg(
                    *(F.sum(name).alias(name) for name in self.sums),
                    *(F.max(name).alias(name) for name in self.maxima),
                )
            )
            self.emit(
                seconds,
                self._closed(col(WINDOW_START), newest)
                & ~self._closed(col(WINDOW_START), earlier),
                number,
            )
            self._open_seconds.append(
                number, seconds.filter(~self._closed(second, newest))
            )
            batch_audit_table(self.job).append(number, ledger)
        level = logging.WARNING if set_aside > used else logging.INFO
        log.log(
            level,
            "used %d messages and set %d aside in %s",
            used,
            set_aside,
            quarantine_table(self.job).folder,
        )

    def start(self, samples: DataFrame, outputs: Sequence[str]) -> StreamingQuery:
        """Follow a stream of all subscribed messages, with `server_id`, `sec` since the epoch and `on_time`."""
        own = [
            table.folder
            for table in (
                self._open_seconds,
                quarantine_table(self.job),
                batch_audit_table(self.job),
            )
        ]
        return self.job.start(samples, self._advance, [*outputs, *own])

    def finish(self) -> None:
        number = self.job.finish()
        still_open = ~self._closed(col(WINDOW_START), self._newest_before(number))
        self.emit(self._open_seconds.read_last(before=number), still_open, number)
