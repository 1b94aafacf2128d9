"""Shared fixtures: one Spark session, the test-data folders and a fresh shared folder."""

from __future__ import annotations

import os
import uuid

import pytest

from ledgerlint.session import build_session

DATA_DIR = os.environ["TEST_DATA_DIR"]


def data_path(name: str) -> str:
    return os.path.join(DATA_DIR, name)


@pytest.fixture(scope="session")
def spark():
    # A session zone with daylight saving, so any dependence on it shows up.
    session = build_session(
        master="local[4]",
        shuffle_partitions=4,
        extra_conf={"spark.sql.session.timeZone": "America/New_York"},
    )
    yield session


@pytest.fixture
def workspace(spark) -> str:
    """A fresh folder of its own under the session's shared folder."""
    from ledgerlint.sources.warehouse import shared_root

    return f"{shared_root(spark)}/ledgerlint-tests/{uuid.uuid4().hex}"


@pytest.fixture(scope="session")
def small_dir() -> str:
    return data_path("sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    path = data_path("odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-row copy of the tables")
    return path
