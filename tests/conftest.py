"""Shared pytest fixtures."""

import pytest

from tests.awkward import generate_edge_case_tables, write_tables
from tests.support import (
    LARGE_DATA_SETTINGS,
    get_data_folder,
    clone_session,
    start_session,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return start_session(tmp_path_factory.mktemp("spark"))


@pytest.fixture(scope="session")
def large(spark):
    """Return a session configured to use large-data query plans on small inputs."""
    return clone_session(spark, LARGE_DATA_SETTINGS)


@pytest.fixture(scope="session")
def sample():
    return str(get_data_folder("sf0.01"))


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    return str(
        write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return str(write_tables(tmp_path_factory.mktemp("empty"), {}))
