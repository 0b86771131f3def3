"""Generated histories against the plain SQL, and plan checks."""

from __future__ import annotations

import io
import os
import tempfile
from contextlib import redirect_stdout
from datetime import datetime, timedelta, timezone

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from helpers import assert_same_rows, data_dir

from fleetclock.plans import duckdb_sql as S
from fleetclock.plans import reports
from fleetclock.sources.schemas import ACTIVITY_LOG_SCHEMA, AUDIT_LOG_SCHEMA

BASE = datetime(2024, 11, 2, 20, 0, tzinfo=timezone.utc)
AS_OF = BASE + timedelta(days=3)
VERBS = ["start", "stop", "insert", "delete", "setMetadata", "reset", None]

event = st.tuples(
    st.sampled_from(["vm-1", "vm-2", None]),
    st.sampled_from(VERBS),
    st.integers(min_value=0, max_value=4 * 24 * 60),
    st.sampled_from(["a", "b", None]),
    st.booleans(),
)


def _write(spark, folder, events):
    audit, activity = [], []
    for i, (name, verb, minutes, user, in_audit) in enumerate(events):
        when = BASE + timedelta(minutes=minutes)
        method = f"v1.compute.instances.{verb}" if verb else None
        if in_audit:
            path = f"projects/p/zones/z/instances/{name}" if name else "projects/p/zones/z"
            audit.append((f"a{i}", "audit", ("gce_instance", ("p", "42")), (method, path, (user,), None),
                          (f"op{i}", True, True), when, when))
        else:
            subtype = f"compute.instances.{verb}" if verb else None
            activity.append((f"b{i}", "activity", ("gce_instance", ("p", "42")),
                             ("GCE_OPERATION_DONE", subtype, (name,), (user,), (f"op{i}",), None),
                             when, when, when.strftime("%Y%m%d")))
    spark.createDataFrame(audit, AUDIT_LOG_SCHEMA).write.mode("overwrite").parquet(
        os.path.join(folder, "audit_log.parquet"))
    spark.createDataFrame(activity, ACTIVITY_LOG_SCHEMA).write.mode("overwrite").parquet(
        os.path.join(folder, "activity_log.parquet"))


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(event, min_size=1, max_size=40))
def test_generated_histories_match_sql(spark, events):
    folder = tempfile.mkdtemp(prefix="fleetclock-h-")
    _write(spark, folder, events)
    assert_same_rows(reports.session_audit(spark, folder, AS_OF), S.SESSION_AUDIT_SQL, folder, AS_OF)
    assert_same_rows(reports.daily_uptime(spark, folder, AS_OF), S.DAILY_UPTIME_SQL, folder, AS_OF)


def test_filters_and_pruning_reach_the_scan(spark):
    out = io.StringIO()
    with redirect_stdout(out):
        reports.normalized_events(spark, data_dir("sf0.001"), AS_OF).explain("formatted")
    plan = out.getvalue()
    read_schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert "EqualTo(resource.type,gce_instance)" in plan
    assert "EqualTo(operation.last,true)" in plan
    assert "EqualTo(jsonPayload.event_type,GCE_OPERATION_DONE)" in plan
    assert "LessThanOrEqual(timestamp," in plan
    assert len(read_schemas) == 2
    for schema in read_schemas:
        assert "insertId" not in schema and "receiveTimestamp" not in schema and "status" not in schema


def test_partition_count_does_not_change_sessions(spark):
    tables = data_dir("sf0.001")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = sorted(map(tuple, reports.session_audit(spark, tables, AS_OF).collect()), key=repr)
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = sorted(map(tuple, reports.session_audit(spark, tables, AS_OF).collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b


def test_copies_and_metadata_edits_change_no_session(spark):
    from pyspark.sql import functions as F

    tables = data_dir("sf0.001")
    folder = tempfile.mkdtemp(prefix="fleetclock-dup-")
    audit = spark.read.parquet(os.path.join(tables, "audit_log.parquet"))
    # Extra rows made up for the test: every record delivered again, plus a metadata edit after each one.
    edits = audit.withColumn("insertId", F.concat(F.col("insertId"), F.lit("-edit"))).withColumn(
        "protopayload_auditlog", F.col("protopayload_auditlog").withField(
            "methodName", F.lit("v1.compute.instances.setMetadata"))).withColumn(
        "timestamp", F.col("timestamp") + F.expr("INTERVAL 1 SECOND"))
    audit.unionByName(audit).unionByName(edits).write.parquet(os.path.join(folder, "audit_log.parquet"))
    spark.read.parquet(os.path.join(tables, "activity_log.parquet")).write.parquet(
        os.path.join(folder, "activity_log.parquet"))
    before = sorted(map(tuple, reports.session_audit(spark, tables, AS_OF).collect()), key=repr)
    after = sorted(map(tuple, reports.session_audit(spark, folder, AS_OF).collect()), key=repr)
    assert before == after


def test_daily_report_reads_the_stored_sessions(spark):
    from fleetclock.plans.run import Run

    run = Run.start(spark, data_dir("sf0.001"), AS_OF)
    daily = run.daily()
    out = io.StringIO()
    with redirect_stdout(out):
        daily.explain("formatted")
    plan = out.getvalue()
    scans = [line for line in plan.splitlines() if line.startswith("Location")]
    assert scans and all("sessions" in line for line in scans)
    assert "audit_log" not in plan and "activity_log" not in plan
