"""Load raw lines from landed CSV files into one typed table per feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from rackpulse.functions.readings import reading
from rackpulse.functions.rules import any_of
from rackpulse.model import FEEDS, Feed
from rackpulse.operators.cleaning import union_tables, with_columns_no_pushdown
from rackpulse.session import run_concurrently
from rackpulse.sources.archive import read_table
from rackpulse.sources.csv_files import CORRUPT_RECORD_COLUMN, parse_csv_line
from rackpulse.sources.tables import replace_table
from rackpulse.sources.workspace import create_result_folder

_LINEAGE_COLUMNS = ("file_name", "line_no", "feed")


def parse_lines(lines: DataFrame, feed: Feed) -> DataFrame:
    """Parse the feed's lines by field position. `damaged_text` holds lines with a wrong field count or invalid reading."""
    feed_lines = lines.filter((col("feed") == feed.name) & (col("line_text") != ""))
    parsed = with_columns_no_pushdown(
        feed_lines, cells=parse_csv_line(col("line_text"), feed)
    )
    fields = col("cells")
    has_invalid_reading = any_of(
        fields[metric].isNotNull() & reading(fields[metric]).isNull()
        for metric in feed.metrics
    )
    return parsed.select(
        *_LINEAGE_COLUMNS,
        "cells.ts",
        "cells.server_id",
        *(reading(fields[metric]).alias(metric) for metric in feed.metrics),
        when(
            fields[CORRUPT_RECORD_COLUMN].isNotNull() | has_invalid_reading,
            col("line_text"),
        ).alias("damaged_text"),
    )


def load_lines(lines: DataFrame, folder: str) -> DataFrame:
    """Overwrite the feed tables and the malformed lines table in `folder`, and return the union of all feeds."""
    tables = run_concurrently(
        lines.sparkSession,
        lambda feed: replace_table(parse_lines(lines, feed), f"{folder}/{feed.table}"),
        FEEDS,
    )
    loaded = union_tables(
        *(
            table.withColumnRenamed(feed.metrics[0], "reading")
            for feed, table in zip(FEEDS, tables)
        )
    )
    is_malformed = col("damaged_text").isNotNull()
    replace_table(
        loaded.filter(is_malformed).select(*_LINEAGE_COLUMNS, "damaged_text"),
        f"{folder}/malformed_lines",
    )
    return loaded.select(
        *_LINEAGE_COLUMNS,
        "ts",
        "server_id",
        "reading",
        "net_out",
        is_malformed.alias("malformed"),
    )


def landed_csv_load(spark: SparkSession, archive: str) -> DataFrame:
    """Load landed CSV lines as typed rows, setting invalid values to null and flagging malformed lines."""
    return load_lines(
        read_table(spark, archive, "landed_lines"), create_result_folder(spark)
    )
