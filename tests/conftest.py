"""Shared fixtures for the Spark session and the edge-case study."""

import pytest

from pulsegrid.session import build_session
from tests.awkward_study import write_edge_case_study


@pytest.fixture(scope="session")
def spark():
    """Yield a local Spark session. Its non-UTC time zone exposes any dependence on that setting."""
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.default.parallelism": "2",
            "spark.sql.session.timeZone": "America/Denver",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "3g",
            "spark.buffer.pageSize": "1m",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def awkward_study(tmp_path_factory):
    """Write a small edge-case study and return its data folder."""
    return write_edge_case_study(tmp_path_factory.mktemp("awkward"))
