"""Shared fixtures: the Spark session, the sample tables and an edge-case snapshot."""

import os
from pathlib import Path

import pytest

from clickloom.session import build_session
from clickloom.sinks.tables import Database
from clickloom.streaming.live_job import LOCAL_DISK_SETTINGS
from tests.odd_snapshot import write_edge_case_snapshot


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    folder = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": f"-XX:+UseParallelGC -Dderby.system.home={folder}",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.log.level": "ERROR",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(folder / "warehouse"),
        # A large, half-hour UTC offset with DST exposes results that depend on the time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
        **LOCAL_DISK_SETTINGS,
    }
    # Retry failed tasks once to mimic a cluster.
    return build_session("tests", "local[*,2]", settings=settings)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_edge_case_snapshot(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session", params=["sample_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def database(spark) -> Database:
    return Database.scratch(spark, "test")
