"""Steps whose work must not grow with the days that a session lasts or the folders that a table has."""

from __future__ import annotations

import os
from collections import Counter
from datetime import datetime

from pyspark.sql import functions as F

from fleetclock.operators import daily, modeling
from fleetclock.streaming.sessions import SessionStore

MACHINE = "'p' project_id, 'i' instance_id, 'n' instance_name"


def _spans(spark):
    return spark.sql(f"""select {MACHINE}, date'2024-01-01' first_dt, date'2024-01-20' last_dt, 86400L seconds
                         union all select {MACHINE}, date'2024-01-21', date'2024-01-21', 3600L""")


def test_stop_schedule_needs_no_join(spark):
    running = spark.sql(f"select {MACHINE}, 1 weekday, cast(id as int) hour, 2D hours from range(24)")
    sessions = spark.sql(f"select {MACHINE}, timestamp_ntz'2024-01-01 09:10:00' start_ts")
    schedule = modeling.idle_stop_schedule(running, running.where("hour not between 9 and 17"), sessions)
    assert [(r.stop_hour, r.start_hour, r.window_hours, r.saved_hr) for r in schedule.collect()] == [(18, 9, 15, 30.0)]
    assert "Join" not in schedule._jdf.queryExecution().optimizedPlan().toString()


def test_anomalies_are_found_in_spans_of_days(spark):
    found = modeling.anomalous_days(_spans(spark), F.lit("2024-03-01 12:00:00").cast("timestamp_ntz")).collect()
    assert [(str(r.dt), r.uptime_hr, r.typical_hr, r.kind) for r in found] == [("2024-01-21", 1.0, 24.0, "unusually_short")]


def test_days_are_listed_after_they_are_dealt_out(spark):
    spans = _spans(spark)
    by_week = daily.daily_by_week(spans).withColumn("task", F.spark_partition_id()).collect()
    assert Counter(r[:-1] for r in by_week) == Counter(tuple(r) for r in daily.listed_days(spans).collect())
    assert len({(r.dt, r.task) for r in by_week}) == len(by_week) == 21


def test_a_batch_adds_one_file_to_a_folder(spark, scratch):
    rows = spark.range(0, 400, 1, 8).selectExpr("id", "cast(id % 5 as int) mb", "0L ingest_batch")
    SessionStore(spark, scratch)._add(rows, "events", "mb")
    files = [f for _, _, names in os.walk(scratch) for f in names if f.endswith(".parquet")]
    assert len(files) == 5
