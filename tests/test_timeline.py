"""Interval jobs against plain SQL, and the approximate jobs against exact answers."""

from __future__ import annotations

import math
import os
from datetime import datetime

import pytest
from conftest import AS_OF
from helpers import data_dir, duckdb_rows
from pyspark.sql import functions as F
from fleetclock.plans import analysis
from fleetclock.plans import duckdb_sql as S


def _by_key(rows, width):
    return {tuple(r[:width]): r[width:] for r in rows}


def test_approx_distinct_users_within_five_percent(spark):
    tables = data_dir("odd")
    got = _by_key(analysis.approx_distinct_users(spark, tables, AS_OF).collect(), 2)
    _, exact = duckdb_rows(S.EXACT_DISTINCT_USERS_SQL, tables, AS_OF)
    exact = _by_key(exact, 2)
    assert got.keys() == exact.keys()
    for k, (users,) in exact.items():
        est = got[k][0]
        assert (est == 0) if users == 0 else abs(est - users) <= 0.05 * users


def test_approx_daily_active_machines_within_five_percent(spark):
    tables = data_dir("odd")
    got = _by_key(analysis.approx_daily_active_machines(spark, tables, AS_OF).collect(), 2)
    _, exact = duckdb_rows(S.EXACT_DAILY_ACTIVE_MACHINES_SQL, tables, AS_OF)
    exact = _by_key(exact, 2)
    assert got.keys() == exact.keys()
    for k, (machines,) in exact.items():
        assert abs(got[k][0] - machines) <= 0.05 * machines


SESSIONS = "project_id string, instance_id string, instance_name string, start_ts timestamp_ntz, stop_ts timestamp_ntz"


def _long_and_short_runs(spark):
    """Sessions and acts made up for the test: a machine that runs for weeks, and one for two hours."""
    sessions = spark.createDataFrame([
        ("p", "1", "a", datetime(2024, 1, 1, 0, 30), datetime(2024, 1, 22, 0, 30)),
        ("p", None, "b", datetime(2024, 1, 1, 10), datetime(2024, 1, 1, 12)),
    ], SESSIONS)
    acts = spark.createDataFrame([
        ("p", "1", "a", datetime(2024, 1, 1, 0, 30)), ("p", "1", "a", datetime(2024, 1, 9, 5, 59)),
        ("p", "1", "a", datetime(2024, 1, 9, 5, 1)), ("p", "1", "a", datetime(2024, 2, 1, 5)),
        ("p", None, "b", datetime(2024, 1, 1, 11, 59)), ("p", None, "b", datetime(2024, 1, 1, 12)),
    ], "project_id string, instance_id string, instance_name string, ts timestamp_ntz")
    return sessions, acts, F.lit("2024-03-01 00:00:00").cast("timestamp_ntz")
