"""Shared test fixtures for the Spark session and data directories."""

from __future__ import annotations

import pytest
from pyspark.errors import StreamingQueryException

from pigeonhole.operators.skew import SLICE_ROWS_SETTING
from pigeonhole.scratch import SHARED_FOLDER_SETTING
from pigeonhole.session import build_session
from pigeonhole.sinks.writes import Table
from tests.sample_data import make_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A session in a time zone with daylight saving, since results must not depend on the zone."""
    base_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.default.parallelism": "3",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        SHARED_FOLDER_SETTING: str(base_dir / "shared"),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def tiny_slices(spark):
    """Lower the hot-key threshold so that small tables exercise the skew-handling code path."""
    spark.conf.set(SLICE_ROWS_SETTING, "3")
    yield
    spark.conf.unset(SLICE_ROWS_SETTING)


@pytest.fixture
def despite_crashes(monkeypatch):
    """Retry a job until it succeeds, injecting a crash after its first write to each table."""
    original_publish = Table._publish

    def run_with_crashes(job):
        written_paths = set()

        def publish_and_crash(table, *args):
            original_publish(table, *args)
            if table.path not in written_paths:
                written_paths.add(table.path)
                raise InterruptedError("stopped by the test")

        with monkeypatch.context() as patch:
            patch.setattr(Table, "_publish", publish_and_crash)
            while True:
                crash_count = len(written_paths)
                try:
                    result = job()
                except (InterruptedError, StreamingQueryException):
                    if len(written_paths) == crash_count:
                        raise
                else:
                    assert (
                        written_paths
                    ), "the job wrote nothing, so it was never stopped"
                    return result

    return run_with_crashes


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """A data directory of small tables made up mostly of edge cases."""
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """A data directory in which every table is empty."""
    return write_tables(tmp_path_factory.mktemp("empty"))
