"""Load the string-typed source into a typed table partitioned by hour."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rackpulse.functions.clock import clock_text, hour_no, is_time_string
from rackpulse.functions.rules import first_match
from rackpulse.model import METRICS
from rackpulse.operators.cleaning import parse_source_samples
from rackpulse.sources.archive import read_table
from rackpulse.sources.tables import replace_table
from rackpulse.sources.workspace import create_result_folder


def load_source(
    source: DataFrame, table_folder: str, quarantine_folder: str
) -> DataFrame:
    """Overwrite and return the typed table. Rows with an invalid time or a null server ID are quarantined unchanged."""
    reject_reason = first_match(
        [
            (~is_time_string(col("ts")).eqNullSafe(True), "bad_time"),
            (col("server_id").isNull(), "no_server"),
        ]
    )
    replace_table(
        source.withColumn("reason", reject_reason).filter(col("reason").isNotNull()),
        quarantine_folder,
    )
    second = col("sec")
    typed = parse_source_samples(source, METRICS).select(
        "server_id",
        second,
        hour_no(second),
        clock_text(second).alias("clock"),
        *METRICS,
    )
    return replace_table(typed, table_folder, by_hour=True)


def source_typed_load(spark: SparkSession, archive: str) -> DataFrame:
    """Load the source into a typed table with normalised server IDs and times, partitioned by hour."""
    folder = create_result_folder(spark)
    return load_source(
        read_table(spark, archive, "server_metrics"),
        f"{folder}/samples",
        f"{folder}/quarantine",
    )
