"""Session and data fixtures for the test suite."""

from __future__ import annotations

import os
import tempfile
import time
from datetime import datetime, timezone

import pytest

from fleetclock.session import build_session

# Collected Spark timestamps are naive Python datetimes in the process zone.
os.environ["TZ"] = "UTC"
time.tzset()

#: A fixed report instant for tests: just after the logs end.
AS_OF = datetime(2024, 12, 1, tzinfo=timezone.utc)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", **{"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="fleetclock-test-"))
    yield session


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="fleetclock-t-")
