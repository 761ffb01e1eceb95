"""Cell-level validation of the source file before it is published."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, trim

from rackpulse.functions.clock import is_time_string, is_valid_time_of_day
from rackpulse.functions.names import clean_name
from rackpulse.functions.readings import reading, is_non_finite_string
from rackpulse.functions.rules import first_match
from rackpulse.model import METRICS, SOURCE_COLUMNS
from rackpulse.operators.cleaning import with_columns_no_pushdown
from rackpulse.sources.archive import read_table

_PERCENTAGE_METRICS = ("cpu_pct", "mem_pct")


def _validation_checks(column_name: str) -> list[tuple[Column, str]]:
    raw_value = col(column_name)
    if column_name == "ts":
        return [
            (~is_time_string(raw_value), "malformed"),
            (~is_valid_time_of_day(raw_value), "out_of_range"),
        ]
    if column_name == "server_id":
        return [(clean_name(raw_value) != raw_value, "untidy")]
    parsed_value = col(f"{column_name}_value")
    in_range = (
        parsed_value.between(0, 100)
        if column_name in _PERCENTAGE_METRICS
        else parsed_value >= 0
    )
    return [
        (parsed_value.isNull() & is_non_finite_string(raw_value), "non_finite"),
        (parsed_value.isNull(), "malformed"),
        (~in_range, "out_of_range"),
    ]


def _validation_status(column_name: str) -> Column:
    is_missing = col(column_name).isNull() | (trim(column_name) == "")
    return (
        first_match([(is_missing, "missing"), *_validation_checks(column_name)])
        .otherwise("ok")
        .alias(column_name)
    )


def count_validation_results(source_df: DataFrame) -> DataFrame:
    """Count `cells` per column and validation status. Rows with identical statuses are aggregated before unpivoting."""
    parsed_df = with_columns_no_pushdown(
        source_df, **{f"{metric}_value": reading(col(metric)) for metric in METRICS}
    )
    status_counts = parsed_df.groupBy(
        *(_validation_status(name) for name in SOURCE_COLUMNS)
    ).count()
    unpivoted_df = status_counts.unpivot(
        "count", list(SOURCE_COLUMNS), "column_name", "verdict"
    )
    return unpivoted_df.groupBy("column_name", "verdict").agg(
        F.sum("count").alias("cells")
    )


def source_validation(spark: SparkSession, archive: str) -> DataFrame:
    """Count the valid, missing, malformed and out-of-range values in each source column."""
    return count_validation_results(read_table(spark, archive, "server_metrics"))
