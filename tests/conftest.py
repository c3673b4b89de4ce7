"""Shared fixtures: one local Spark session and a scratch folder per test."""

from __future__ import annotations

import tempfile

import pytest

from vitrine.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("vitrine-tests", "local[4]", {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
    })
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="vitrine-tests-"))
    yield session
    session.stop()


@pytest.fixture()
def workdir():
    return tempfile.mkdtemp(prefix="vitrine-test-")
