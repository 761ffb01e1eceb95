"""Time-of-day parsing, formatting and bucketing, independent of the session time zone and the current date."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_from_unix_date,
    floor,
    greatest,
    least,
    lit,
    pmod,
    substring,
    substring_index,
    timestamp_micros,
    timestamp_seconds,
    trim,
    unix_micros,
    unix_seconds,
    when,
)

MINUTE = 60
HOUR = 3600
DAY = 86400
MICROS_PER_SECOND = 1_000_000

# The largest value a time string can represent is 99:99:99. This bounds the length of a series
# with one row per second, regardless of how many samples its server sends.
MAX_CLOCK_SECONDS = 99 * HOUR + 99 * MINUTE + 99

_TIME_PATTERN = r"^ *\d\d?:\d\d?:\d\d? *\z"
_TIMESTAMP_PATTERN = (
    r"^ *(\d{4}-\d\d-\d\d[ T])?\d\d?:\d\d?:\d\d?(\.\d{1,9})?(Z|[+-]\d\d:\d\d)? *\z"
)


def _parse_time_parts(text: Column) -> tuple[Column, Column, Column]:
    hours = substring_index(text, ":", 1)
    minutes = substring_index(substring_index(text, ":", 2), ":", -1)
    seconds = substring_index(text, ":", -1)
    return hours.try_cast("long"), minutes.try_cast("long"), seconds.try_cast("long")


def is_time_string(text: Column) -> Column:
    """Check whether the string is h:m:s with one or two digits per field, ignoring surrounding spaces."""
    return text.rlike(_TIME_PATTERN)


def is_valid_time_of_day(text: Column) -> Column:
    """Check whether a time string has hours below 24, and minutes and seconds below 60."""
    hours, minutes, seconds = _parse_time_parts(text)
    return (hours < 24) & (minutes < 60) & (seconds < 60)


def clock_seconds(text: Column) -> Column:
    """Parse h:m:s into seconds since midnight, or null if malformed. Hour 24 and second 60 carry over."""
    hours, minutes, seconds = _parse_time_parts(text)
    return when(is_time_string(text), hours * HOUR + minutes * MINUTE + seconds)


def wall_clock_seconds(text: Column) -> Column:
    """Parse like `clock_seconds`, but return null beyond hour 23, minute 59 or second 59."""
    return when(is_valid_time_of_day(text), clock_seconds(text))


def parse_landed_timestamp(text: Column, dated: bool) -> Column:
    """Parse the timestamp of a landed CPU or memory row, or return null. The date defaults to 1970-01-01.

    With `dated`, the string may also include a date, fractional seconds and a zone offset (UTC by default).
    """
    if not dated:
        return timestamp_seconds(wall_clock_seconds(text))
    trimmed = trim(text)
    with_date = when(substring(trimmed, 5, 1) == "-", trimmed).otherwise(
        concat(lit("1970-01-01 "), trimmed)
    )
    utc_ts = concat(with_date, lit("Z")).try_cast("timestamp")
    zoned_ts = with_date.try_cast("timestamp")
    return when(text.rlike(_TIMESTAMP_PATTERN), coalesce(utc_ts, zoned_ts))


def clock_text(seconds: Column) -> Column:
    """Format non-negative seconds as HH:mm:ss without wrapping at midnight: 86410 is 24:00:10."""
    parts = (
        bucket_index(seconds, HOUR),
        bucket_index(seconds % HOUR, MINUTE),
        seconds % MINUTE,
    )
    hh, mm, ss = (
        concat(when(part < 10, "0").otherwise(""), part.cast("string"))
        for part in parts
    )
    return concat(hh, lit(":"), mm, lit(":"), ss)


def wall_clock_text(seconds: Column) -> Column:
    """Format seconds as HH:mm:ss, wrapping at midnight: 86410 is 00:00:10."""
    return clock_text(pmod(seconds, lit(DAY)))


def second_of_day(instant: Column) -> Column:
    """Convert a timestamp to whole seconds since midnight UTC."""
    return pmod(unix_seconds(instant), lit(DAY))


def utc_date(instant: Column) -> Column:
    return date_from_unix_date(bucket_index(unix_seconds(instant), DAY).cast("int"))


def floor_to_multiple(value: Column, step: int | Column) -> Column:
    """Round `value` down (towards negative infinity) to a multiple of `step`."""
    return value - pmod(value, lit(step))


def bucket_index(seconds: Column, bucket_seconds: int) -> Column:
    """Return the index of the time bucket containing `seconds`."""
    return floor(seconds / bucket_seconds)


def bucket_start(epoch_seconds: Column, bucket_seconds: int) -> Column:
    """Return the start timestamp of the time bucket containing `epoch_seconds`."""
    return timestamp_seconds(floor_to_multiple(epoch_seconds, bucket_seconds))


def hour_no(seconds: Column) -> Column:
    return bucket_index(seconds, HOUR).cast("int").alias("hour_no")


def clamp_to_clock_range(seconds: Column) -> Column:
    """Clamp user-entered seconds to within a day of the time string range, preserving order relative to any sample."""
    return least(greatest(seconds, lit(-DAY)), lit(MAX_CLOCK_SECONDS + DAY))


def arrival_delay_micros(logged_at: Column, sample_second: Column) -> Column:
    """Return the delay from sample time to log time in microseconds; negative if the producer's clock is ahead.

    Samples have no date, so the delay is wrapped to within 12 hours in either direction.
    """
    half_day = DAY * MICROS_PER_SECOND // 2
    return (
        pmod(
            unix_micros(logged_at) - sample_second * MICROS_PER_SECOND + half_day,
            lit(2 * half_day),
        )
        - half_day
    )


def infer_sample_timestamp(logged_at: Column, sample_second: Column) -> Column:
    """Infer a sample's timestamp from its time of day, using the date that puts it closest to `logged_at`."""
    return timestamp_micros(
        unix_micros(logged_at) - arrival_delay_micros(logged_at, sample_second)
    )
