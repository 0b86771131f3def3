"""Single steps of the session pipeline over the whole tables."""

from __future__ import annotations

import pytest
from conftest import AS_OF
from helpers import assert_same_rows, data_dir, normalized
from pyspark.sql import functions as F

from fleetclock.plans import duckdb_sql as S
from fleetclock.plans import reports, storage
from fleetclock.sources.tables import TableStore


@pytest.mark.parametrize("job,sql", [
    (reports.scan_audit_log, S.SCAN_AUDIT_LOG_SQL),
    (reports.scan_activity_shards, S.SCAN_ACTIVITY_SHARDS_SQL),
])
def test_scans_match_sql(spark, job, sql):
    tables = data_dir("odd")
    assert_same_rows(job(spark, tables), sql, tables)


@pytest.mark.parametrize("job,sql", [
    (reports.audit_events, S.AUDIT_EVENTS_SQL),
    (reports.activity_events, S.ACTIVITY_EVENTS_SQL),
])
def test_per_log_events_match_sql(spark, job, sql):
    tables = data_dir("odd")
    assert_same_rows(job(spark, tables, AS_OF), sql, tables, AS_OF)


def test_completed_records_pass_their_tests(spark):
    tables = data_dir("odd")
    audit = reports.completed_audit_records(spark, tables, AS_OF)
    assert audit.where((F.col("resource_type") != "gce_instance") | ~F.col("op_last")).count() == 0
    assert audit.count() == reports.audit_events(spark, tables, AS_OF).count()
    activity = reports.completed_activity_records(spark, tables, AS_OF)
    assert activity.where(F.col("event_type") != "GCE_OPERATION_DONE").count() == 0


def test_classes_and_ignored_verbs(spark):
    tables = data_dir("odd")
    every = reports.ignored_verbs_kept(spark, tables, AS_OF)
    kept = reports.classified_events(spark, tables, AS_OF)
    ignored = every.where(F.col("action") == "filter_out")
    assert ignored.where(F.col("event") != "setMetadata").count() == 0
    assert every.count() == kept.count() + ignored.count()
    assert {r[0] for r in kept.select("action").distinct().collect()} <= {"start", "stop", "OTHER"}


def test_endpoints_give_the_sessions(spark):
    tables = data_dir("sf0.001")
    ends = reports.session_endpoints(spark, tables, AS_OF).where(F.col("uptime_sec").isNotNull())
    cols = ["project_id", "instance_id", "instance_name", "start_by", "start_ts", "stop_by", "stop_ts", "uptime_sec"]
    assert normalized(ends.select(*cols).collect()) == normalized(
        reports.session_audit(spark, tables, AS_OF).select(*cols).collect())


def test_day_split_numbers_and_sums(spark):
    tables = data_dir("sf0.001")
    split = reports.session_day_split(spark, tables, AS_OF)
    per_session = split.groupBy("project_id", "instance_id", "instance_name", "start_ts").agg(
        F.min("day_from_start").alias("a"), F.min("day_from_end").alias("b"),
        F.max("day_from_start").alias("n"), F.count(F.lit(1)).alias("rows"), F.sum("seconds").alias("sec"))
    assert per_session.where((F.col("a") != 1) | (F.col("b") != 1) | (F.col("n") != F.col("rows"))).count() == 0
    sessions = reports.session_audit(spark, tables, AS_OF).select(
        "project_id", "instance_id", "instance_name", "start_ts", "uptime_sec")
    joined = per_session.join(sessions, ["start_ts"]).where(
        F.col("sec").isNotNull() & ~(F.col("sec") - F.col("uptime_sec")).isin(0, -1))
    assert joined.count() == 0


def test_stamp_is_the_run_clock(spark):
    stamped = storage.stamped_sessions(spark, data_dir("sf0.001"), AS_OF)
    assert {r[0] for r in stamped.select("last_updated_ts").distinct().collect()} == {
        __import__("datetime").datetime(2024, 11, 30, 16, 0)}


def test_sql_over_views(spark):
    tables = data_dir("sf0.001")
    text = """
        WITH done AS (SELECT project_id, count(*) AS n FROM normalized_events GROUP BY project_id)
        SELECT d.project_id, d.n, (SELECT count(*) FROM session_audit s WHERE s.project_id = d.project_id) AS sessions
        FROM done d WHERE d.n > (SELECT min(n) FROM done)
    """
    got = {r.project_id: (r.n, r.sessions) for r in reports.sql_over_views(spark, tables, text, AS_OF).collect()}
    events = reports.normalized_events(spark, tables, AS_OF).groupBy("project_id").count().collect()
    counts = {r.project_id: r["count"] for r in events}
    assert set(got) == {p for p, n in counts.items() if n > min(counts.values())}
    assert reports.sql_over_views(spark, tables, "SELECT count(*) AS c FROM audit_log").first().c > 0
    assert reports.sql_over_views(spark, tables, as_of=AS_OF).count() > 0


def test_sql_text_into_a_destination(spark, scratch):
    store, text = TableStore(spark, scratch), "SELECT DATE'2024-05-01' AS d, count(*) AS n FROM audit_log"
    for overwrite, rows in ((True, 1), (False, 2), (True, 1)):
        got = reports.sql_over_views(spark, data_dir("sf0.001"), text, store=store, destination="x.counts", overwrite=overwrite,
                                     time_partitioning=True, partition_field="d")
        assert got.count() == rows and set(got.columns) == {"d", "n"}
