"""Alert rules and helpers for combining conditions."""

from collections.abc import Iterable
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql.functions import array, col, get, lit, when

from rackpulse.model import (
    CPU_MEM_ALERTS,
    DEFAULT_LIMITS,
    NET_DISK_ALERTS,
    AlertTexts,
    Limits,
)


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions)


def first_match(cases: Iterable[tuple[Column, object]]) -> Column:
    """Return the value of the first matching (condition, value) pair, or null if none matches."""
    first, *rest = cases
    return reduce(lambda acc, case: acc.when(*case), rest, when(*first))


def two_metric_alert(
    first_high: Column, second_high: Column, messages: AlertTexts
) -> Column:
    """Select the alert message based on which metrics are high. Return null if neither is high or either is null."""
    message_lookup = array(
        lit(None), lit(messages.first), lit(messages.second), lit(messages.both)
    )
    return get(message_lookup, first_high.cast("int") + 2 * second_high.cast("int"))


def cpu_mem_alert(limits: Limits = DEFAULT_LIMITS) -> Column:
    """Build the `alert` column from `avg_cpu` and `avg_mem`."""
    breaches = (col("avg_cpu") > limits.cpu_pct, col("avg_mem") > limits.mem_pct)
    return two_metric_alert(*breaches, CPU_MEM_ALERTS).alias("alert")


def net_disk_alert(limits: Limits = DEFAULT_LIMITS) -> Column:
    """Build the `alert` column from `max_net_in` and `max_disk_io`."""
    breaches = (col("max_net_in") > limits.net_in, col("max_disk_io") > limits.disk_io)
    return two_metric_alert(*breaches, NET_DISK_ALERTS).alias("alert")
