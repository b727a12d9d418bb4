"""Shared test fixtures."""

import os
from pathlib import Path

import pytest

from samefolk.operators import joins
from samefolk.session import build_session, configured
from tests.odd_tables import generate_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    options = {
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a large UTC offset to verify that results do not depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    # Use four cores and retry failed tasks, as a cluster would.
    session = build_session("local[4,2]", options)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny_data() -> str:
    """Return the path of the provided dataset with about 500 records."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def small_data() -> str:
    """Return the path of the provided dataset with about 5,000 records."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory) -> str:
    """Write tables in which nearly every value is an edge case, and return their directory."""
    return write_tables(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture
def output_dir(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def no_broadcasts(spark, monkeypatch):
    """Disable broadcast joins and lower size thresholds so small tables use the same query plans as large ones."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", -1)
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", -1)
    monkeypatch.setattr(joins, "ROWS_PER_PART", 2)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
