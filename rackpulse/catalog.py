"""Query discovery and the reference SQL that defines each query's expected result."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from rackpulse import plans, streaming

Query = Callable[[SparkSession, str], DataFrame]

_CLEANED_TABLES_SQL_PATH = Path(__file__).parent / "sources" / "cleaned_tables.sql"


def discover_queries() -> dict[str, Query]:
    """Find all public `name(spark, archive)` functions in `plans` and `streaming`, excluding `read_*` functions."""
    modules = (
        importlib.import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        )
    )
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith(("_", "read_"))
        and list(inspect.signature(function).parameters) == ["spark", "archive"]
    }


def with_cleaned_table_ctes(statement: str) -> str:
    """Wrap a DuckDB statement with the CTEs that define the cleaned archive tables."""
    return f"{_CLEANED_TABLES_SQL_PATH.read_text()}SELECT * FROM (\n{statement})"


def load_reference_sql(query: Query) -> str | None:
    """Load the query's DuckDB reference SQL from the file next to its module, or return None if there is none.

    Reference SQL favours clarity over performance. The tests compare each query's output against it.
    """
    sql_path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return with_cleaned_table_ctes(sql_path.read_text()) if sql_path.exists() else None
