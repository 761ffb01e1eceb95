"""Quarantine and count the raw rows that the two reports reject before windowing."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from rackpulse.functions.clock import is_time_string, parse_landed_timestamp
from rackpulse.functions.names import null_if_empty
from rackpulse.functions.rules import first_match
from rackpulse.model import CPU, FEEDS, MEM, Feed
from rackpulse.operators.cleaning import (
    union_tables,
    union_feeds,
    with_columns_no_pushdown,
)
from rackpulse.operators.skew import BUFFERED_ROWS_PER_TASK, repartition_by_keys
from rackpulse.session import observe_metrics
from rackpulse.sources.csv_files import read_csv
from rackpulse.sources.exports import exported_as_csv
from rackpulse.sources.tables import replace_table
from rackpulse.sources.workspace import (
    materialize_with_metrics,
    create_result_folder,
    staging_folder,
)


@dataclass(frozen=True)
class QuarantineResult:
    """The quarantined `rows`, with `used` and `skipped` row counts keyed by feed name."""

    rows: DataFrame
    used: dict[str, int]
    skipped: dict[str, int]


def _with_rejection_reason(feed_rows: DataFrame, dated: bool) -> DataFrame:
    """Add `sampled_at` for CPU and memory rows, and a `reason` for rows that fail row-level validation."""
    raw_ts = col("ts")
    is_cpu_or_mem = col("feed").isin(CPU.name, MEM.name)
    parsed = with_columns_no_pushdown(
        feed_rows,
        ts=null_if_empty(raw_ts),
        server_id=null_if_empty(col("server_id")),
        sampled_at=when(is_cpu_or_mem, parse_landed_timestamp(raw_ts, dated)),
    )
    has_valid_time = when(is_cpu_or_mem, col("sampled_at").isNotNull()).otherwise(
        is_time_string(raw_ts).eqNullSafe(True)
    )
    return parsed.withColumn(
        "reason",
        first_match(
            [(~has_valid_time, "bad_time"), (parsed.server_id.isNull(), "no_server")]
        ),
    )


def _find_unmatched_rows(
    flagged_rows: DataFrame, cpu_mem_row_count: int, rows_per_task: int
) -> DataFrame:
    """Return valid CPU and memory rows with no match in the other feed. Tasks buffer only join keys and stream rows."""
    join_keys = ["server_id", "sampled_at"]
    is_cpu = col("feed") == CPU.name
    valid_rows = repartition_by_keys(
        flagged_rows.filter("reason IS NULL AND sampled_at IS NOT NULL"),
        join_keys,
        cpu_mem_row_count,
        rows_per_task,
    )
    unmatched_keys = (
        valid_rows.groupBy(*join_keys)
        .agg((F.min(is_cpu) == F.max(is_cpu)).alias("alone"))
        .filter("alone")
    )
    return valid_rows.join(
        unmatched_keys.hint("shuffle_hash"), join_keys, "left_semi"
    ).withColumn("reason", lit("no_partner"))


def quarantine_report_inputs(
    spark: SparkSession,
    paths: Mapping[Feed, str],
    quarantine_folder: str,
    line_breaks_in_cells: bool = False,
    dated: bool = True,
    strict: bool = False,
    rows_per_task: int = BUFFERED_ROWS_PER_TASK,
) -> QuarantineResult:
    """Overwrite a Parquet table with the feeds' rejected CSV rows, preserving raw values and adding a `reason`.

    `dated` has the same meaning as in the CPU and memory report. With `strict`, an invalid network or disk time
    raises a ValueError after the table is written, so the rows can still be inspected.
    """
    tables = {
        feed.name: read_csv(
            spark,
            path,
            feed.csv_schema("string"),
            line_breaks_in_cells=line_breaks_in_cells,
        )
        for feed, path in paths.items()
    }
    feed_count_exprs = {name: count_if(col("feed") == name) for name in tables}
    fatal_count_expr = count_if(
        (col("reason") == "bad_time") & ~col("feed").isin(CPU.name, MEM.name)
    )
    with staging_folder(spark) as staging:
        flagged_rows = _with_rejection_reason(union_feeds(tables), dated)
        flagged_rows, total_counts = materialize_with_metrics(
            flagged_rows, f"{staging}/rows", **feed_count_exprs
        )
        cpu_mem_row_count = total_counts.get(CPU.name, 0) + total_counts.get(
            MEM.name, 0
        )
        rejected_rows = union_tables(
            flagged_rows.filter("reason IS NOT NULL"),
            _find_unmatched_rows(flagged_rows, cpu_mem_row_count, rows_per_task),
        )
        rejected_rows, counts = observe_metrics(
            rejected_rows, fatal=fatal_count_expr, **feed_count_exprs
        )
        quarantined_rows = replace_table(rejected_rows, quarantine_folder)
    if strict and counts.get["fatal"]:
        raise ValueError(
            f"{counts.get['fatal']} network or disk rows have a bad time; see {quarantine_folder}"
        )
    skipped_counts = {name: counts.get[name] for name in tables}
    return QuarantineResult(
        quarantined_rows,
        {name: total_counts[name] - skipped_counts[name] for name in tables},
        skipped_counts,
    )


def report_input_quarantine(spark: SparkSession, archive: str) -> DataFrame:
    """Return the raw rows rejected for an invalid time, a missing server ID or no join match, with the reason."""
    with exported_as_csv(spark, archive, *(feed.table for feed in FEEDS)) as (
        paths,
        has_line_breaks,
    ):
        result = quarantine_report_inputs(
            spark, dict(zip(FEEDS, paths)), create_result_folder(spark), has_line_breaks
        )
    ts_text = when(~col("feed").isin(CPU.name, MEM.name), col("ts"))
    return result.rows.select(
        "feed", "sampled_at", ts_text.alias("ts_text"), "server_id", "reason"
    )
