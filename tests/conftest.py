"""Shared pytest fixtures."""

import os
from pathlib import Path

import pytest

from kinfold.session import build_session
from kinfold.sources.warehouse import Warehouse
from tests import awkward
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages",
            "spark.ui.showConsoleProgress": "false",
            # Use a time zone with DST to expose unintended dependencies on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    """Return the directory containing the generated tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(data_dir, tmp_path_factory):
    """Return a directory containing the sf0.001 tables plus handwritten edge-case rows."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), awkward.ROWS, data_dir / "sf0.001"
    )


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def session_options(spark):
    """Yield a function that overrides Spark session config, and restore it on teardown."""
    original_values = {}

    def set_options(options):
        for name, value in options.items():
            original_values.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_options
    for name, value in original_values.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
