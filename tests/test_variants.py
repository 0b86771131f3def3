"""Report comparisons, idle hours, habits, publications and SQL into tables, mostly on small histories worked out by hand.

The log rows are made up for the tests; times are Los Angeles wall clock unless marked Z.
"""

from __future__ import annotations

import hashlib
import hmac
import os
from collections import Counter
from datetime import datetime, timedelta

import pytest
from conftest import AS_OF
from helpers import data_dir, normalized
from pyspark.sql import functions as F
from test_golden import DEFAULT_AS_OF, audit_row, local, tables, utc

from fleetclock.operators import modeling
from fleetclock.plans import insights, quality, reports, storage, variants
from fleetclock.sources.schemas import AUDIT_LOG_SCHEMA
from fleetclock.sources.tables import TableStore

SMALL = "sf0.001"


def received(row: tuple, when: datetime) -> tuple:
    return (*row[:-1], when)


def test_late_rows_add_remove_and_change_sessions(spark, scratch):
    day = lambda n, hour: local(f"2024-01-{n:02} {hour:02}:00")
    at = [audit_row(i, verb, when, name=name) for i, (verb, when, name) in enumerate([
        ("start", day(2, 9), "grows"), ("start", day(2, 9), "stops"), ("start", day(2, 9), "fades"), ("start", day(2, 9), "stays"), ("stop", day(2, 10), "stays")])]
    late = [audit_row(10 + i, verb, when, name=name) for i, (verb, when, name) in enumerate([
        ("stop", day(2, 12), "stops"), ("start", day(2, 8), "comes"), ("start", day(2, 8), "fades")])]
    rows = at + [received(r, day(6, 0)) for r in late]
    tables(spark, scratch, [])
    spark.createDataFrame(rows, AUDIT_LOG_SCHEMA).write.mode("overwrite").parquet(os.path.join(scratch, "audit_log.parquet"))
    found = variants.session_report_changes(spark, scratch, day(7, 0), earlier_as_of=day(5, 0)).collect()
    nine, eight = datetime(2024, 1, 2, 9), datetime(2024, 1, 2, 8)
    assert {(r.instance_name, r.start_ts, r.change, r.old_stop_ts, r.new_stop_ts) for r in found} == {
        ("stops", nine, "changed", None, datetime(2024, 1, 2, 12)), ("comes", eight, "added", None, None),
        ("fades", eight, "added", None, None), ("fades", nine, "removed", None, None)}
    assert {r.instance_name: (r.old_uptime_sec, r.new_uptime_sec) for r in found}["stops"] == (63 * 3600, 3 * 3600)


def test_a_machine_in_use_is_not_told_to_stop(spark, scratch):
    start = local("2024-01-01 00:30")
    acts = [("start", start, "a", "busy"), ("start", start, "a", "quiet")]
    acts += [("setMetadata", start + timedelta(hours=h), "a", "busy") for h in range(1, 9 * 24)]
    acts += [("setMetadata", start + timedelta(hours=h), "a", "quiet") for h in range(1, 9 * 24) if h % 24 in range(8, 18)]
    (plan,) = insights.idle_shutdown_schedule(spark, tables(spark, scratch, acts), DEFAULT_AS_OF - timedelta(hours=12)).collect()
    # It was started in hour 0, so the quiet hours after work end at midnight and those before work begin at 1.
    assert (plan.instance_name, plan.stop_hour, plan.start_hour, plan.window_hours) == ("quiet", 1, 8, 7)


def test_planted_misuse_ranks_first(spark):
    rows = []
    for day in range(60):
        for who, machine in (("ann", "m1"), ("bob", "m2"), ("cy", "m3")):
            rows += [("p", "1", machine, who, datetime(2024, 1, 1, 9) + timedelta(days=day), verb) for verb in ("start", "stop")]
    rows += [("p", "1", "m3", "ann", datetime(2024, 2, 20, 3), "delete"), ("p", "1", "m1", "newcomer", datetime(2024, 2, 20, 9), "start")]
    events = spark.createDataFrame(rows, "project_id string, instance_id string, instance_name string, username string, ts timestamp_ntz, event string")
    found = modeling.unusual_operations(events, threshold=1.0).orderBy(F.col("score").desc()).collect()
    assert (found[0].account, found[0].instance_name, found[0].event, found[0].hour) == ("ann", "m3", "delete", 3)
    assert all(r.account != "newcomer" for r in found) and modeling.unusual_operations(events.limit(0)).count() == 0


def test_unknown_verbs_cost_uptime(spark, scratch):
    found = variants.missed_uptime(spark, tables(spark, scratch, [
        ("start", local("2024-01-05 09:00"), "a", "x"), ("resize", local("2024-01-05 10:00"), "a", "x"), ("stop", local("2024-01-05 11:00"), "a", "x"),
        ("start", local("2024-01-05 09:00"), "a", "y"), ("stop", local("2024-01-05 10:00"), "a", "y")]), DEFAULT_AS_OF).collect()
    assert {(r.instance_name, r.reported_sec, r.full_sec, r.missed_sec) for r in found} == {("x", 0, 7200, 7200), ("y", 3600, 3600, 0)}


def test_pseudonyms_replace_names_only(spark):
    names = ("start_by", "stop_by", "insert_by", "delete_by")
    public, real = (normalized(df.collect()) for df in (
        variants.pseudonymized_session_audit(spark, data_dir(SMALL), AS_OF, secret="s" * 70),
        reports.session_audit(spark, data_dir(SMALL), AS_OF)))
    columns = reports.session_audit(spark, data_dir(SMALL), AS_OF).columns
    coded = lambda v: None if v is None else hmac.new(b"s" * 70, v.encode(), hashlib.sha256).hexdigest()
    assert public == Counter(tuple(coded(v) if c in names else v for c, v in zip(columns, row)) for row in real.elements())


def test_operations_of_both_logs(spark, scratch):
    tables(spark, scratch, [("start", utc("2024-01-05T09:00:00"), "a")])
    payload = lambda kind, code: (kind, "compute.instances.start", None, ("gce_instance", "vm-1", "1", "z"), ("zed",), ("op0", "z"), (code, None), None)
    shape = lambda i, kind, when, code=None: (f"x{i}", "l", ("gce_instance", ("p", None, "z")), payload(kind, code), "INFO", when, when, "20240105")
    schema = spark.read.parquet(os.path.join(data_dir(SMALL), "activity_log.parquet")).schema
    rows = [shape(1, "GCE_API_CALL", utc("2024-01-05T08:59:58")), shape(2, "GCE_OPERATION_DONE", utc("2024-01-05T09:00:01.500000"), 7)]
    spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(os.path.join(scratch, "activity_log.parquet"))
    assert [tuple(r) for r in quality.operation_history(spark, scratch).collect()] == [(
        "op0", "p", "1234567890", "vm-1", "zed", "start", datetime(2024, 1, 5, 8, 59, 58), datetime(2024, 1, 5, 9), True)]
    assert [(r.operation_id, r.event_subtype, r.latency_sec) for r in quality.session_start_latency(spark, scratch).collect()] == [
        ("op0", "compute.instances.start", 3.5)]


def test_deduplicated_logs_hold_every_shard(spark, scratch):
    source = data_dir(SMALL)
    audit, activity = (spark.read.parquet(os.path.join(source, f"{n}.parquet")) for n in ("audit_log", "activity_log"))
    audit.write.parquet(os.path.join(scratch, "audit_log.parquet"))
    half = F.xxhash64("insertId") % 2 == 0
    activity.where(half).write.parquet(os.path.join(scratch, "activity_log.parquet"))
    activity.where(~half).withColumn("more", F.lit("own")).drop("shard").write.parquet(os.path.join(scratch, "activity_log_20240301.parquet"))
    found, whole = quality.dedupe_log_records(spark, scratch), quality.dedupe_log_records(spark, source)
    assert normalized(found.collect()) == normalized(whole.collect()) and found.count() > 0
    folder = next(f for f in found.inputFiles() if "activity_log" in f).rsplit("/", 1)[0]
    stored = spark.read.parquet(folder)
    assert stored.count() == found.where("log = 'activity'").count() and stored.where("shard is null").count() == 0
    assert stored.where("more = 'own'").count() == activity.where(~half).select("logName", "insertId", "timestamp").distinct().count()


def test_exports_become_tables_of_their_reports(spark, scratch):
    published = storage.publish_exported_reports(spark, data_dir(SMALL), AS_OF, scratch)
    snapshot = storage.stamped_sessions(spark, data_dir(SMALL), AS_OF)
    assert published.dtypes == snapshot.dtypes and normalized(published.collect()) == normalized(snapshot.collect())
    root = os.path.join(scratch, "published")
    assert sorted(os.listdir(os.path.join(root, "reports"))) == ["daily_uptime_t", "session_audit_t"]
    empty = tables(spark, os.path.join(scratch, "no-events"), [])
    assert storage.publish_exported_reports(spark, empty, AS_OF, scratch).count() == 0


def test_sql_into_a_table(spark, scratch):
    counts = reports.query_into_table(spark, data_dir(SMALL), AS_OF, scratch)
    want = Counter((r.project_id, r.ts.date(), r.event) for r in reports.normalized_events(spark, data_dir(SMALL), AS_OF).collect())
    assert Counter(tuple(r) for r in counts.collect()) == Counter({(*k, n): 2 for k, n in want.items()})
    store = TableStore(spark, scratch)
    fails = "SELECT project_id, to_date(ts) AS dt, event, 1 / (CASE WHEN event = 'start' THEN 0 ELSE 1 END) AS operations FROM normalized_events"
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        reports.sql_over_views(spark, data_dir(SMALL), fails, AS_OF, store, "reports.operations", time_partitioning=True, partition_field="dt")
    assert store.read("reports.operations").count() == 2 * len(want)
