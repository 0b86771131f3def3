"""Identity components against a union-find, and properties of the learned jobs."""

from __future__ import annotations

from collections import defaultdict

from conftest import AS_OF
from helpers import data_dir, duckdb_rows
from pyspark.sql import functions as F

from fleetclock.plans import duckdb_sql as S
from fleetclock.plans import insights, reports


def test_identity_components_match_union_find(spark):
    tables = data_dir("odd")
    got = {(r.project_id, r.instance_id, r.instance_name): (r.identity, r.ids, r.names)
           for r in insights.machine_identity_components(spark, tables, AS_OF).collect()}
    _, rows = duckdb_rows(S.NORMALIZED_EVENTS_SQL, tables, AS_OF)
    pairs = {(p, i, n) for p, i, n, *_ in rows if p is not None and i is not None and n is not None}
    parent: dict = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for p, i, n in pairs:
        parent[find((p, "id", i))] = find((p, "name", n))
    members = defaultdict(lambda: (set(), set()))
    for p, i, n in pairs:
        ids, names = members[find((p, "id", i))]
        ids.add(i)
        names.add(n)
    expected = {}
    for p, i, n in pairs:
        ids, names = members[find((p, "id", i))]
        expected[(p, i, n)] = (min(ids), len(ids), len(names))
    assert got == expected
    assert any(v[1] > 1 or v[2] > 1 for v in expected.values())


def test_forecast_covers_horizon_without_negatives(spark):
    tables = data_dir("sf0.001")
    fc = insights.forecast_project_uptime(spark, tables, AS_OF, horizon_days=14)
    projects = reports.daily_uptime(spark, tables, AS_OF).select("project_id").distinct().count()
    assert fc.count() == 14 * projects
    assert fc.where((F.col("forecast_hr") < 0) | (F.col("lower_hr") > F.col("forecast_hr"))
                    | (F.col("upper_hr") < F.col("forecast_hr"))).count() == 0


def test_anomalies_are_far_from_typical(spark):
    rows = insights.anomalous_uptime_days(spark, data_dir("sf0.01"), AS_OF).collect()
    assert rows
    for r in rows:
        assert abs(r.score) > 4.0
        assert (r.kind == "runaway") == (r.uptime_hr > r.typical_hr)


def test_stop_windows_never_meet_a_start(spark):
    tables = data_dir("sf0.001")
    plan = insights.idle_shutdown_schedule(spark, tables, AS_OF).collect()
    assert plan
    starts = defaultdict(set)
    for s in reports.session_audit(spark, tables, AS_OF).collect():
        starts[(s.project_id, s.instance_id, s.instance_name)].add(s.start_ts.hour)
    for r in plan:
        window = {(r.stop_hour + k) % 24 for k in range(r.window_hours)}
        assert not window & starts[(r.project_id, r.instance_id, r.instance_name)]
        assert r.saved_hr > 0 and (r.stop_hour + r.window_hours) % 24 == r.start_hour
