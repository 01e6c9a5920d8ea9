"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from tests.made_up import make_edge_case_tables, write_tables
from wardtally import files
from wardtally.operators.groups import MAX_GROUP_ROWS_SETTING
from wardtally.session import build_session


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        # Use a time zone with daylight saving time; results must not depend on it.
        "spark.sql.session.timeZone": "America/Santiago",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to a sample network dataset large enough to evaluate estimates and models."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Return the path to the sample network dataset at the smallest scale factor."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Write edge-case tables with nulls, ties, duplicates, hot keys, cycles and unusual text."""
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture
def make_data(tmp_path):
    """Return a function that writes the given tables and empty ones for the rest. Calls append."""
    return lambda **tables: write_tables(tmp_path / "data", **tables)


@pytest.fixture
def out_dir(tmp_path) -> str:
    return str(tmp_path / "informes del año")


@pytest.fixture
def configure(spark):
    """Override session settings for the duration of one test."""
    original_settings = {}

    def set_conf(key: str, value) -> None:
        original_settings.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def heavy_groups(configure):
    """Treat all but the smallest groups as too large for one task; disable partition coalescing."""
    configure(MAX_GROUP_ROWS_SETTING, 5)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)


@pytest.fixture
def stop_before_commit(monkeypatch):
    """Inject a single failure after a table's rows are written but before they are committed."""
    create_text = files.create_text

    def inject_failure(table: str, skip: int = 0) -> None:
        remaining = [skip]

        def failing_create_text(spark, path, text):
            if f"/{table}/" in path:
                remaining[0] -= 1
                if remaining[0] == -1:
                    raise InterruptedError("stopped for the test")
            create_text(spark, path, text)

        monkeypatch.setattr(files, "create_text", failing_create_text)

    return inject_failure
