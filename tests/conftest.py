"""Shared fixtures for the Spark session and test tables."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from tallygrid.operators import skew
from tallygrid.operators.graph import components
from tallygrid.session import build_session
from tests.odd_rows import write_with_edge_cases


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "3g",
        # Retain enough history for tests to read the shuffle metrics of their own stages.
        "spark.ui.retainedStages": "3000",
        "spark.ui.retainedJobs": "3000",
        "spark.sql.ui.retainedExecutions": "50",
        # Use a zone with daylight saving time; results must not depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("tallygrid tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Yield a function that overrides session settings for the duration of one test."""
    original_settings = {}

    def override_settings(settings: dict[str, object]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture
def without_broadcasts(configure, monkeypatch):
    """Disable auto-broadcast and lower the hot key threshold so small inputs use the large-input join paths."""
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    monkeypatch.setattr(skew, "MIN_SLICE_ROWS", 10)


@pytest.fixture
def as_if_large(without_broadcasts, configure, monkeypatch):
    """Like ``without_broadcasts``, but also split the work across many tasks."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    monkeypatch.setattr(components, "EDGES_PER_PASS", 500)


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sample tables at three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_tables(data_dir, tmp_path_factory) -> str:
    """Write the smallest sample tables plus the edge cases from ``tests.odd_rows``, and return the directory."""
    folder = tmp_path_factory.mktemp("tables")
    write_with_edge_cases(data_dir / "sf0.001", folder)
    return str(folder)
