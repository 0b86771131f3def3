"""The session and daily reports against plain SQL over the same tables."""

from __future__ import annotations

import pytest
from conftest import AS_OF
from helpers import assert_same_rows, data_dir

from fleetclock.plans import duckdb_sql as S
from fleetclock.plans import reports

CASES = [
    ("normalized_events", reports.normalized_events, S.NORMALIZED_EVENTS_SQL),
    ("collapsed_event_history", reports.collapsed_event_history, S.COLLAPSED_EVENT_HISTORY_SQL),
    ("instance_lifecycle", reports.instance_lifecycle, S.INSTANCE_LIFECYCLE_SQL),
    ("session_audit", reports.session_audit, S.SESSION_AUDIT_SQL),
    ("daily_uptime", reports.daily_uptime, S.DAILY_UPTIME_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, scale, name, job, sql):
    tables = data_dir(scale)
    assert assert_same_rows(job(spark, tables, AS_OF), sql, tables, AS_OF) > 0
