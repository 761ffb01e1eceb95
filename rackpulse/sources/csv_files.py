"""Read and write the monitoring tools' CSV dialect: fields are never trimmed, and quotes are escaped by doubling."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import from_csv

from rackpulse.model import SOURCE_COLUMNS, Feed
from rackpulse.sources import filesystem

DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timeZone": "UTC",
}

CORRUPT_RECORD_COLUMN = "misshapen_line"

# Accidentally concatenated lines can exceed the parser's default column limit.
_LINE_OPTIONS = {
    **DIALECT,
    "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
    "maxColumns": "1000000",
}

# Keep files small enough for one task, because they are not splittable when read in multiline mode.
WRITE_OPTIONS = {
    **DIALECT,
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "maxRecordsPerFile": "2000000",
}


def feed_folder(landing_folder: str, feed: Feed) -> str:
    """Return the partition folder where consumers write a feed's files."""
    return f"{landing_folder}/feed={feed.name}"


def _multiline_options(line_breaks_in_cells: bool) -> dict[str, str]:
    """Return multiline reader options if needed. Multiline files are not splittable, and records must end in LF.

    Without an explicit `lineSep`, the parser infers the separator from the first line break, even one inside a field.
    """
    return {"multiLine": "true", "lineSep": "\n"} if line_breaks_in_cells else {}


def _reader(spark: SparkSession, line_breaks_in_cells: bool) -> DataFrameReader:
    return spark.read.options(**DIALECT, **_multiline_options(line_breaks_in_cells))


def read_source_csv(
    spark: SparkSession, path: str, line_breaks_in_cells: bool = False
) -> DataFrame:
    """Read the wide metrics file as strings. Columns are matched by header name and may be in any order."""
    df = _reader(spark, line_breaks_in_cells).csv(
        path, header=True, enforceSchema=False
    )
    missing_columns = [name for name in SOURCE_COLUMNS if name not in df.columns]
    if missing_columns:
        raise ValueError(f"the header of {path} lacks {', '.join(missing_columns)}")
    return df.select(*SOURCE_COLUMNS)


def _cell_schema(feed: Feed) -> str:
    return ", ".join(f"{name} string" for name in (*feed.fields, CORRUPT_RECORD_COLUMN))


def parse_csv_line(line: Column, feed: Feed) -> Column:
    """Parse a line into a struct of strings. `CORRUPT_RECORD_COLUMN` holds the raw line if the field count is wrong."""
    return from_csv(line, _cell_schema(feed), _LINE_OPTIONS)


def read_cell_stream(
    spark: SparkSession, folder: str, feed: Feed, line_breaks_in_cells: bool = False
) -> DataFrame:
    """Stream CSV files from `folder` recursively, with the same schema as `parse_csv_line`."""
    # Disable column pruning so that the parser detects rows with too many fields.
    reader = spark.readStream.options(
        **_LINE_OPTIONS, **_multiline_options(line_breaks_in_cells), columnPruning=False
    )
    return reader.csv(folder, _cell_schema(feed), recursiveFileLookup=True)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str,
    header: bool = False,
    line_breaks_in_cells: bool = False,
) -> DataFrame:
    """Read a CSV file, or a folder recursively, matching columns by position. Unparseable values become null."""
    return _reader(spark, line_breaks_in_cells).csv(
        path, schema, header=header, recursiveFileLookup=True
    )


def read_landed_csv(
    spark: SparkSession, paths: Mapping[Feed, str], line_breaks_in_cells: bool = False
) -> list[DataFrame]:
    """Read each feed's headerless CSV files with its declared schema."""
    return [
        read_csv(
            spark, path, feed.csv_schema(), line_breaks_in_cells=line_breaks_in_cells
        )
        for feed, path in paths.items()
    ]


def write_csv(df: DataFrame, folder: str, header: bool = False, **options) -> None:
    """Write CSV files in parallel, overwriting previous output. Sort order is preserved across part file names."""
    filesystem.safe_overwrite_writer(df, folder).options(
        header=header, **WRITE_OPTIONS | options
    ).format("csv").save()


def write_first_rows_csv(sorted_df: DataFrame, max_rows: int, target_file: str) -> None:
    """Write the first `max_rows` rows to one file with a header. The limit bounds the load on the single write task."""
    spark = sorted_df.sparkSession
    if filesystem.is_folder(spark, target_file):
        raise IsADirectoryError(target_file)
    with filesystem.temporary_folder(
        spark, filesystem.parent_folder(spark, target_file)
    ) as staging:
        write_csv(
            sorted_df.limit(max_rows).coalesce(1),
            staging,
            header=True,
            maxRecordsPerFile=max_rows,
        )
        (part_file,) = (
            name
            for name in filesystem.list_child_names(spark, staging)
            if name.startswith("part-")
        )
        filesystem.move_into_place(spark, f"{staging}/{part_file}", target_file)
