"""Archive, erasure, checked refreshes, proposed schemas, weekly profiles and alerts.

The log rows and files are made up for the tests; times are Los Angeles wall clock unless marked Z.
"""

from __future__ import annotations

import os
from datetime import datetime, timedelta

import pytest
from conftest import AS_OF
from helpers import data_dir, normalized
from pyspark.sql import functions as F
from test_golden import DEFAULT_AS_OF, audit_row, local, tables, utc

from fleetclock.operators.archive import HistoryArchive
from fleetclock.operators.arrivals import parsed_files, proposed_schemas
from fleetclock.plans import insights, reports, upkeep, variants
from fleetclock.sources.logs import logs
from fleetclock.sources.schemas import AUDIT_LOG_SCHEMA
from fleetclock.streaming import alerts


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_archive_gives_the_same_report(spark, scale):
    want = normalized(reports.session_audit(spark, data_dir(scale), AS_OF).collect())
    for cuts in (("2024-06-01", "2024-11-03T09:00"), ("2024-03-02", "2024-03-10T10:00", "2024-07-01", "2024-11-30T23:59")):
        assert normalized(upkeep.archive_log_history(spark, data_dir(scale), AS_OF, cuts).collect()) == want


def test_archive_cut_in_the_repeated_hour(spark, scratch):
    # 8:30Z is 1:30 before the clock falls back, 9:10Z is 1:10 after it: the later row sorts first.
    acts = [("start", utc("2024-11-03T07:00"), "a"), ("start", utc("2024-11-03T08:30"), "b"), ("setMetadata", utc("2024-11-03T08:40"), "b"),
            ("stop", utc("2024-11-03T09:10"), "c"), ("stop", utc("2024-11-03T12:00"), "d")]
    folder, as_of = tables(spark, scratch, acts), utc("2024-11-04T00:00")
    want = normalized(reports.session_audit(spark, folder, as_of).collect())
    assert len(want) == 2
    for cut in ("2024-11-03T08:50", "2024-11-03T09:00", "2024-11-03T09:10", "2024-11-03T09:50"):
        assert normalized(upkeep.archive_log_history(spark, folder, as_of, [cut]).collect()) == want


def test_archive_leaves_out_repeats_and_survives_a_failed_run(spark, scratch):
    acts = [("start", local("2024-01-02 09:00") + timedelta(minutes=n), "a") for n in range(50)]
    audit, activity = logs(spark, tables(spark, scratch, acts + [("stop", local("2024-01-06 09:00"), "b")]))
    archive = HistoryArchive(spark, os.path.join(scratch, "archive"))
    cut = local("2024-01-03 00:00")
    archive.carry_on(audit, activity, cut)
    old = audit.where("timestamp < '2024-01-04'")
    assert archive.events(old, activity, cut).count() == 1
    broken = audit.withColumn("insertId", F.raise_error(F.lit("lost executor")).cast("string")).where("insertId IS NOT NULL")
    with pytest.raises(Exception, match="lost executor"):
        archive.carry_on(broken, activity, local("2024-01-07 00:00"))
    assert archive.upto == cut and archive.events(audit, activity, local("2024-01-07 00:00")).count() == 2
    with pytest.raises(ValueError):
        archive.carry_on(audit, activity, cut)


def test_time_lost_between_names(spark, scratch):
    nine, ten = local("2024-01-05 09:00"), local("2024-01-05 10:00")
    folder = tables(spark, scratch, [("start", nine, "a", "old"), ("stop", ten, "a", "new")])
    (row,) = variants.split_history_uptime(spark, folder, local("2024-01-05 12:00")).collect()
    assert tuple(row)[2:] == (2, 3 * 3600, 3600, 2 * 3600)
    (row,) = variants.split_history_uptime(spark, tables(spark, scratch, [("start", nine), ("stop", ten)]), DEFAULT_AS_OF).collect()
    assert tuple(row)[2:] == (1, 3600, 3600, 0)


def test_erasing_an_account(spark, scratch):
    when = local("2024-01-05 09:00")
    folder = tables(spark, scratch, [("start", when, " Ann "), ("stop", when, "ANN"), ("start", when, "annie"), ("stop", when, None)])
    out = os.path.join(scratch, "out")
    found = upkeep.erase_accounts(spark, folder, DEFAULT_AS_OF, ["ann "], output_dir=out)
    assert sorted((r.insert_id, r.username) for r in found.collect()) == [("id0", "erased"), ("id1", "erased"), ("id2", "annie"), ("id3", None)]
    (version,) = [os.path.join(out, d) for d in os.listdir(out) if d.startswith("version-")]
    account = "protopayload_auditlog.authenticationInfo"
    before, after = (spark.read.parquet(os.path.join(d, "audit_log.parquet")) for d in (folder, version))
    assert after.dtypes == before.dtypes
    rest = lambda df: normalized(df.withColumn("protopayload_auditlog", F.col("protopayload_auditlog").dropFields("authenticationInfo")).collect())
    assert rest(after) == rest(before) and before.where(f"{account}.principalEmail = 'ANN'").count() == 1
    sessions = spark.read.parquet(os.path.join(version, "reports", "session_audit_t"))
    assert {r.start_by for r in sessions.collect()} <= {"erased", "annie"}
    exported = [f for f in os.listdir(os.path.join(version, "reports", "session_audit_t_csv")) if f.startswith("part-")]
    assert exported and all(f.endswith(".csv.gz") for f in exported)
    again = upkeep.erase_accounts(spark, version, DEFAULT_AS_OF, ["ann "])
    assert normalized(again.collect()) == normalized(found.collect())


def test_a_lost_log_never_reaches_the_dashboard(spark, scratch):
    acts = [("start", local("2024-01-05 09:00"), "a"), ("stop", local("2024-01-05 10:00"), "a")]
    whole, out = tables(spark, os.path.join(scratch, "whole"), acts), os.path.join(scratch, "out")
    empty = tables(spark, os.path.join(scratch, "empty"), acts[:1])
    assert upkeep.published_snapshot(spark, out, "session_audit_t") is None
    assert all(r.published for r in upkeep.gated_refresh(spark, whole, DEFAULT_AS_OF, out).collect())
    first = upkeep.published_snapshot(spark, out, "session_audit_t").collect()
    held = upkeep.gated_refresh(spark, empty, DEFAULT_AS_OF + timedelta(days=1), out).collect()
    assert {r.check: r.violations for r in held} == {"missing_events": 1, "negative_uptime": 0, "overlap": 0, "long_day": 0}
    assert not any(r.published for r in held) and upkeep.published_snapshot(spark, out, "session_audit_t").collect() == first
    assert all(r.published for r in upkeep.gated_refresh(spark, whole, DEFAULT_AS_OF + timedelta(days=1), out).collect())
    assert upkeep.published_snapshot(spark, out, "daily_uptime_t").first().last_updated_ts > first[0].last_updated_ts


@pytest.mark.parametrize("cells,wanted", [
    (["1", "-0", "9223372036854775807"], "INTEGER"), (["9223372036854775808"], "STRING"), (["01"], "STRING"), (["1", "2.50"], "FLOAT"),
    (["1."], "STRING"), (["1", "Yes", "FALSE"], "BOOLEAN"), (["1", "0"], "INTEGER"), (["2024-02-29"], "DATE"), (["2023-02-29"], "STRING"),
    (["2024-02-29", "2024-03-01T23:59:59.123456"], "TIMESTAMP"), (["2024-03-01 24:00:00"], "STRING"), ([" 1"], "STRING"), (['"1\n"'], "STRING"),
    (["", ""], "STRING"), (["", "7"], "INTEGER"), (["١"], "STRING"),
])
def test_proposed_type(spark, cells, wanted):
    text = "x,other\n" + "".join(f"{c},\n" for c in cells) + "odd\n"
    files = spark.createDataFrame([("b", "f.csv", 1, text), ("b", "open.csv", 1, 'x\n"1')], "bucket string, name string, generation bigint, content string")
    found = proposed_schemas(parsed_files(files)).orderBy("position").collect()
    assert [tuple(r) for r in found] == [("b", "f.csv", 1, 1, "x", wanted), ("b", "f.csv", 1, 2, "other", "STRING")]


def test_machines_with_equal_habits_share_a_profile(spark, scratch):
    acts = []
    for day in range(1, 29):
        midnight = local("2024-01-01 00:00") + timedelta(days=day - 1)
        for n in range(3):
            if day % 7 in (1, 2, 3, 4, 5):  # the month begins on a Monday
                acts += [("start", midnight + timedelta(hours=8), "a", f"office-{n}"), ("stop", midnight + timedelta(hours=18), "a", f"office-{n}")]
            acts += [("start", midnight + timedelta(hours=1), "a", f"batch-{n}"), ("stop", midnight + timedelta(hours=5), "a", f"batch-{n}")]
    acts += [("start", local("2024-01-01 00:00"), "a", f"server-{n}") for n in range(4)]
    found = insights.machine_usage_profiles(spark, tables(spark, scratch, acts), local("2024-01-29 00:00")).collect()
    assert {(r.instance_name.split("-")[0], r.pattern) for r in found} == {("office", "office hours"), ("batch", "nights"), ("server", "always on")}
    assert len({r.profile for r in found}) == 3 and {r.profile for r in found if r.pattern == "always on"} == {1}
    assert {round(r.weekly_hr) for r in found if r.pattern == "always on"} == {168}
    assert insights.machine_usage_profiles(spark, tables(spark, scratch, []), DEFAULT_AS_OF).count() == 0


def test_alerts_come_when_due_once_and_are_withdrawn(spark, scratch):
    start, store = local("2024-01-05 09:00"), os.path.join(scratch, "store")
    folder = tables(spark, scratch, [("start", start, "a", "left"), ("start", start, "a", "used")])
    notices = lambda: sorted((r.machine.instance_name, r.notice) for r in alerts.notices(spark, os.path.join(store, "alerts")).collect())
    run = lambda hours: alerts.stream_runaway_alerts(spark, folder, start + timedelta(hours=hours), store_dir=store).collect()
    assert run(23) == [] and notices() == []
    due = run(24)  # no new record has come
    assert {(r.instance_name, r.alert_ts, r.still_running) for r in due} == {(n, datetime(2024, 1, 6, 9), True) for n in ("left", "used")}
    assert len(run(25)) == 2 and notices() == [("left", "raised"), ("used", "raised")]
    late = spark.createDataFrame([audit_row(9, "stop", start + timedelta(hours=2), "a", "used")], AUDIT_LOG_SCHEMA)
    late.write.mode("append").parquet(os.path.join(folder, "audit_log.parquet"))
    assert [r.instance_name for r in run(26)] == ["left"]
    assert notices() == [("left", "raised"), ("used", "raised"), ("used", "withdrawn")]
