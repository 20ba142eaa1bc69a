"""Shared Spark session and sample table fixtures."""

from __future__ import annotations

import os

import pytest

from tests import samples
from wickline.session import session_builder


@pytest.fixture(scope="session")
def spark():
    """Yield a session in a timezone with DST and a half-hour offset to catch timezone bugs."""
    session = (
        session_builder()
        .master("local[*]")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def setting(spark):
    """Override Spark config values for the duration of one test."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="session")
def typical() -> str:
    """Return the directory of standard sample tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01.", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Write small edge-case tables and return their directory."""
    return samples.write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    """Write empty tables and return their directory."""
    return samples.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["typical", "awkward"])
def folder(request) -> str:
    """Parametrize a test over the standard and edge-case table directories."""
    return request.getfixturevalue(request.param)
