"""Compare each query with its reference SQL on realistic, edge-case and empty tables."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest

from rackpulse.catalog import discover_queries, load_reference_sql
from tests.comparing import assert_same_table, run_sql

QUERIES = discover_queries()
SQL_STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (statement := load_reference_sql(query))
}
QUERIES_WITHOUT_SQL = [name for name in QUERIES if name not in SQL_STATEMENTS]


@pytest.fixture(scope="module")
def results(request, spark) -> Iterator[dict[tuple[str, str], Future]]:
    """Yield a future for each selected test case. Queries run concurrently because small ones leave most cores idle."""

    def run_query(name: str, archive: str) -> pa.Table:
        return QUERIES[name](spark.newSession(), archive).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (case["name"], case["tables"]): pool.submit(
                run_query, case["name"], request.getfixturevalue(case["tables"])
            )
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "tables", ["medium_archive", "awkward_archive", "empty_archive"]
)
@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_reference_sql(request, results, name, tables):
    assert_same_table(
        results[name, tables].result(),
        run_sql(request.getfixturevalue(tables), SQL_STATEMENTS[name]),
    )


@pytest.mark.parametrize("tables", ["empty_archive"])
@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_query_without_sql_handles_empty_tables(results, name, tables):
    assert results[name, tables].result().num_rows == 0


@pytest.mark.parametrize("tables", ["extreme_archive"])
@pytest.mark.parametrize("name", [*QUERIES_WITHOUT_SQL, "stream_topic_throughput"])
def test_query_handles_extreme_values(results, name, tables):
    assert results[name, tables].result().num_rows > 0
