"""Shared pytest fixtures for the Spark session and input datasets."""

import os
from pathlib import Path

import pytest

from tallyloom.session import build_session
from tests.messy_shop import generate_messy_rows
from tests.support import planned_as_if_huge, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.sql.shuffle.partitions": "4",
            # Use a zone with daylight saving time to catch results that depend on the time zone.
            "spark.sql.session.timeZone": "America/New_York",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_tables(data_dir):
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def medium_tables(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def messy_tables(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("messy"), **generate_messy_rows())


@pytest.fixture(scope="session")
def empty_tables(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def as_if_huge(spark):
    with planned_as_if_huge(spark):
        yield
