import os
from pathlib import Path

import pytest

from starsift.session import build_session, session_settings
from starsift.sources.workspace import clear_work_folders
from tests import made_up
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "starsift-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "8",
            # Use a zone with daylight saving time, since results must be time zone independent.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    clear_work_folders(session)


@pytest.fixture
def spread_out(spark):
    """Disable partition coalescing and automatic broadcast joins to simulate large inputs."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings):
        yield


def get_tables_path(name: str) -> str:
    if not (root := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return str(Path(root, name))


@pytest.fixture(scope="session")
def sample_tables() -> str:
    return get_tables_path("sf0.01")


@pytest.fixture(scope="session")
def large_tables() -> str:
    return get_tables_path("sf0.1")


@pytest.fixture(scope="session")
def odd_tables() -> str:
    """Return the path to sample tables with extra nulls, duplicate rows and duplicate keys."""
    if not Path(tables_path := get_tables_path("odd")).is_dir():
        pytest.skip("TEST_DATA_DIR has no odd tables")
    return tables_path


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **made_up.generate_edge_case_rows()
    )


@pytest.fixture(scope="session")
def cafe_tables(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("cafes"), **made_up.CAFE_ROWS)


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_tables", "large_tables"])
def sized_tables(request) -> str:
    """Return the path to tables large enough to evaluate model quality."""
    return request.getfixturevalue(request.param)
