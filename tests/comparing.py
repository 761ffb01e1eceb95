"""Helpers for querying an archive with DuckDB and comparing results regardless of row order."""

import csv
from collections import defaultdict
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rackpulse.catalog import with_cleaned_table_ctes
from rackpulse.sources.archive import SCHEMAS, table_path


def run_sql(archive_path: str, query: str) -> pa.Table:
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            conn.execute(
                f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{table_path(archive_path, table)}')"
            )
        return pa.table(conn.sql(query))


def select(archive_path: str, query: str) -> pa.Table:
    """Run a query against the archive's cleaned tables."""
    return run_sql(archive_path, with_cleaned_table_ctes(query))


def query_values_by_server(archive_path: str, query: str) -> dict[str, np.ndarray]:
    """Run a query that selects a server ID and numeric columns, and return a 2D array of sorted rows per server."""
    rows_by_server = defaultdict(list)
    for server_id, *values in zip(*select(archive_path, query).to_pydict().values()):
        rows_by_server[server_id].append(values)
    return {
        server_id: np.array(sorted(rows)) for server_id, rows in rows_by_server.items()
    }


def read_csv_rows(folder: Path, header: list[str] | None = None) -> list[list[str]]:
    """Read the rows of all CSV part files under `folder` in file order, as a non-Spark consumer would."""
    rows = []
    for part_path in sorted(folder.rglob("part-*")):
        with part_path.open(newline="", encoding="utf-8") as csv_file:
            reader = csv.reader(csv_file)
            if header:
                assert next(reader) == header
            rows += reader
    return rows


def _normalize_table(data: DataFrame | pa.Table) -> pa.Table:
    """Make timestamps timezone-naive and sort rows by all columns, floating-point columns last."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    types = (
        pa.timestamp("us") if pa.types.is_timestamp(dtype) else dtype
        for dtype in table.schema.types
    )
    fields = list(zip(table.column_names, types))
    sort_fields = sorted(fields, key=lambda field: pa.types.is_floating(field[1]))
    return table.cast(pa.schema(fields)).sort_by(
        [(name, "ascending") for name, _ in sort_fields]
    )


def assert_same_table(
    actual: DataFrame | pa.Table, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert that schemas and rows match, comparing floating-point values within `tolerance`."""
    actual = _normalize_table(actual)
    expected = _normalize_table(expected)
    assert (
        actual.schema == expected.schema
    ), f"{actual.schema}\nis not\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for name in actual.column_names:
        actual_col, expected_col = actual[name], expected[name]
        if pa.types.is_floating(actual_col.type):
            matches = np.isclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=tolerance,
                atol=tolerance,
                equal_nan=True,
            )
            matches &= (
                actual_col.is_null().to_numpy() == expected_col.is_null().to_numpy()
            )
        elif actual_col.equals(expected_col):
            continue
        else:
            matches = np.array(
                [
                    left == right
                    for left, right in zip(
                        actual_col.to_pylist(), expected_col.to_pylist()
                    )
                ]
            )
        mismatch_indices = np.flatnonzero(~matches)
        assert not len(mismatch_indices), (
            f"{name} differs in {len(mismatch_indices)} rows, first {actual.take(mismatch_indices[:1]).to_pylist()}"
            f" instead of {expected.take(mismatch_indices[:1]).to_pylist()}"
        )


def assert_rows(
    actual: DataFrame | pa.Table, expected: list[tuple], tolerance: float = 1e-9
) -> None:
    """Like `assert_same_table`, but with the expected rows given as Python tuples."""
    table = _normalize_table(actual)
    expected_rows = [
        dict(zip(table.column_names, row, strict=True)) for row in expected
    ]
    assert_same_table(
        table, pa.Table.from_pylist(expected_rows, table.schema), tolerance
    )
