"""Export archived tables as CSV input for the file-based jobs, so that any archived day can be reprocessed."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.functions import col, count_if

from rackpulse.functions.rules import any_of
from rackpulse.session import run_concurrently, observe_metrics
from rackpulse.sources.archive import read_table
from rackpulse.sources.csv_files import write_csv
from rackpulse.sources.workspace import staging_folder


@contextmanager
def exported_as_csv(
    spark: SparkSession, archive: str, *tables: str, header: bool = False
) -> Iterator[tuple[list[str], bool]]:
    """Export the tables unchanged to temporary CSV. Yield their paths and whether any field contains a line break.

    Readers need multiline mode, which makes files unsplittable, only when that flag is true.
    """
    with staging_folder(spark) as folder:

        def export_table(table: str) -> bool:
            df = read_table(spark, archive, table)
            string_cols = [col(name) for name, dtype in df.dtypes if dtype == "string"]
            has_line_break = any_of(
                column.contains(newline) for column in string_cols for newline in "\r\n"
            )
            df, observation = observe_metrics(df, broken=count_if(has_line_break))
            write_csv(df, f"{folder}/{table}", header)
            return observation.get["broken"] > 0

        yield [f"{folder}/{table}" for table in tables], any(
            run_concurrently(spark, export_table, tables)
        )


@contextmanager
def exported_source(spark: SparkSession, archive: str) -> Iterator[tuple[str, bool]]:
    """Export the wide source table as CSV with a header. Yield its path and whether any field contains a line break."""
    with exported_as_csv(spark, archive, "server_metrics", header=True) as (
        (path,),
        has_line_breaks,
    ):
        yield path, has_line_breaks
