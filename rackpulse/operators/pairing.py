"""Aggregate CPU and memory row pairs by server and timestamp without materializing the join.

Machines that share a name can produce c CPU rows and m memory rows for one join key, which a join
would fan out to c * m rows. Each CPU reading would appear m times and each memory reading c times,
so per-key counts and sums give the same averages in linear time.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_seconds

from rackpulse.functions.clock import parse_landed_timestamp
from rackpulse.functions.readings import normalize_percent
from rackpulse.model import CPU, MEM, SlidingWindow
from rackpulse.operators.cleaning import has_string_ts, with_columns_no_pushdown
from rackpulse.operators.windows import mean, partial_mean_aggregates, aggregate_panes

PAIR_SUM_COLUMNS = (
    "cpu_pct_total",
    "cpu_pct_weight",
    "mem_pct_total",
    "mem_pct_weight",
)


def prepare_cpu_mem_rows(cpu_mem_df: DataFrame) -> DataFrame:
    """Normalize the unioned CPU and memory rows that have a non-empty `server_id`. Server ids are compared verbatim.

    Time-of-day values are anchored to the epoch date, so results do not depend on the run date.
    """
    timestamp = (
        parse_landed_timestamp(col("ts"), dated=False)
        if has_string_ts(cpu_mem_df)
        else col("ts")
    )
    readings = {
        metric: normalize_percent(col(metric)) for metric in ("cpu_pct", "mem_pct")
    }
    return with_columns_no_pushdown(
        cpu_mem_df.filter(col("server_id") != ""), ts=timestamp, **readings
    )


def get_valid_cpu_mem_rows(cpu_mem_df: DataFrame) -> DataFrame:
    """Apply `prepare_cpu_mem_rows` and keep the rows with a valid timestamp."""
    return prepare_cpu_mem_rows(cpu_mem_df).filter(col("ts").isNotNull())


def side_sum_terms() -> dict[str, Column]:
    """Return each row's contribution to `cpu_rows`, `mem_rows` and the partial aggregates for each side's mean."""
    count_terms = {
        f"{feed.name}_rows": (col("feed") == feed.name).cast("long")
        for feed in (CPU, MEM)
    }
    return count_terms | partial_mean_aggregates("cpu_pct", "mem_pct")


def aggregate_sides(cpu_mem_df: DataFrame, time_col: Column | str = "ts") -> DataFrame:
    """Sum the `side_sum_terms` by `server_id` and `time_col`."""
    return cpu_mem_df.groupBy("server_id", time_col).agg(
        *(F.sum(term).alias(name) for name, term in side_sum_terms().items())
    )


def is_paired() -> Column:
    return (col("cpu_rows") > 0) & (col("mem_rows") > 0)


def get_paired_instants(cpu_mem_df: DataFrame) -> DataFrame:
    """Return `aggregate_sides` for the timestamps at which a server has both valid CPU and valid memory rows."""
    return aggregate_sides(get_valid_cpu_mem_rows(cpu_mem_df)).filter(is_paired())


def pair_sum_terms() -> dict[str, Column]:
    """Return each `aggregate_sides` row's contribution to `PAIR_SUM_COLUMNS`, scaled by the other side's row count."""
    other_side_counts = {
        "cpu_pct": col("mem_rows").cast("double"),
        "mem_pct": col("cpu_rows").cast("double"),
    }
    return {
        f"{metric}_{suffix}": col(f"{metric}_{suffix}") * multiplier
        for metric, multiplier in other_side_counts.items()
        for suffix in ("total", "weight")
    }


def aggregate_pair_panes(paired_df: DataFrame, window: SlidingWindow) -> DataFrame:
    """Aggregate the `PAIR_SUM_COLUMNS` and the input row count (`rows`) by server and pane."""
    sum_terms = pair_sum_terms() | {"rows": col("cpu_rows") + col("mem_rows")}
    return aggregate_panes(
        paired_df.withColumn("sec", unix_seconds("ts")), window, sum_terms, {}
    )


def pair_averages() -> list[Column]:
    """Return `avg_cpu` and `avg_mem` rounded to two decimals. Alert thresholds apply to these rounded values."""
    return [
        F.round(mean("cpu_pct"), 2).alias("avg_cpu"),
        F.round(mean("mem_pct"), 2).alias("avg_mem"),
    ]
