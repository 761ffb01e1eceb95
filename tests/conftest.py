import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from rackpulse import build_session
from tests.made_up import generate_dirty_tables, generate_extreme_tables, write_archive


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Yield a session with an unusual time zone to catch timezone-dependent results, and cluster-like task retries."""
    config = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
    }
    session = build_session("local[*,2]", config)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _sample_archive_path(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def small_archive() -> str:
    return _sample_archive_path("sf0.001")


@pytest.fixture(scope="session")
def medium_archive() -> str:
    return _sample_archive_path("sf0.01")


@pytest.fixture(scope="session")
def large_archive() -> str:
    return _sample_archive_path("sf0.1")


@pytest.fixture(scope="session")
def archive_of(tmp_path_factory) -> Callable[..., str]:
    """Return a factory that writes an archive from rows keyed by table name. Omitted tables are empty."""
    return lambda **tables: write_archive(
        str(tmp_path_factory.mktemp("archive")), tables
    )


@pytest.fixture(scope="session")
def awkward_archive(archive_of) -> str:
    return archive_of(**generate_dirty_tables())


@pytest.fixture(scope="session")
def extreme_archive(archive_of) -> str:
    return archive_of(**generate_extreme_tables())


@pytest.fixture(scope="session")
def empty_archive(archive_of) -> str:
    return archive_of()


@pytest.fixture(params=["medium_archive", "awkward_archive"])
def archive(request) -> str:
    """Parametrize a test over realistic data and dirty, edge-case data."""
    return request.getfixturevalue(request.param)
