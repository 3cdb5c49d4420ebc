"""Shared pytest fixtures for the Spark session and test datasets."""

from __future__ import annotations

import os

import pytest

from cartpulse.session import build_session, session_settings
from tests.shops import write_edge_case_shop, write_shop


@pytest.fixture(scope="session")
def spark():
    return build_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"}
    )


@pytest.fixture
def without_broadcast(spark):
    """Disable auto-broadcast to test large-table code paths, and use a time zone far from UTC."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    with session_settings(spark, settings):
        yield


def get_sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_shop():
    return get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_shop():
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_shop(tmp_path_factory):
    return write_edge_case_shop(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory):
    return write_shop(tmp_path_factory.mktemp("empty"))
