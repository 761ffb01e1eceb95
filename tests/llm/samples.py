"""Small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "text_digest",
    "score",
    "strength",
    "spans",
    "group",
    "count",
    "node",
    "label",
    "lot",
    "row",
    "bucket",
)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def create_test_df(
    spark: SparkSession, rows: Iterable[tuple], **column_types: pa.DataType
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns whose names collide with the operators' internal ones."""
    table = pa.Table.from_pylist(
        [dict(zip(column_types, row)) for row in rows], pa.schema(column_types)
    )
    return with_conflicting_columns(spark.createDataFrame(table).repartition(3))


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_test_df(spark, rows, doc_id=pa.int64(), text=pa.string())


def generate_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def edge_case_rows() -> list[tuple]:
    """Return rows with nulls, empty and very long texts, unusual whitespace and characters, and duplicate rows and IDs."""
    return [
        (1001, None),
        (1002, ""),
        (1003, " \t\n\v\f\r "),
        (1004, "alone"),
        (1005, "ALONE"),
        (1006, "x" * 5000 + " " + "x" * 4999 + "y"),
        (1007, "née Ünï 😀 漢字\x00nul\x1fsep line " * 9),
        (1008, generate_text(1, 60_000)),
        (1009, generate_text(2, 40)),
        (1009, generate_text(2, 40)),
        (1009, generate_text(3, 40)),
        (1010, "  " + generate_text(2, 40).replace(" ", " \r\n\t") + "\n"),
        (-(2**63), generate_text(4, 30)),
        (None, generate_text(4, 30)),
        (None, generate_text(5, 30)),
        (None, None),
    ]


def sort_rows(rows: DataFrame | Iterable[tuple]) -> list[tuple]:
    """Return the rows as tuples in a deterministic, null-safe order for comparison."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )


def format_spans(positions: set[int]) -> str:
    """Format runs of consecutive positions the way Spark prints an array of (start, end) structs."""
    starts, ends = (
        sorted(n + shift for n in positions if n + step not in positions)
        for step, shift in ((-1, 0), (1, 1))
    )
    return (
        "[" + ", ".join(f"{{{start}, {end}}}" for start, end in zip(starts, ends)) + "]"
    )
