"""Streaming and incremental jobs: several micro-batches, late rows and restarts.

The logs are cut into files by receive time; each trigger reads one file
per log, so rows arrive in receive order and late rows land in later
batches than their neighbours in time.
"""

from __future__ import annotations

import os
import shutil
from datetime import datetime, timezone

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from conftest import AS_OF
from helpers import assert_same_rows, data_dir

from pyspark.sql import functions as F

from fleetclock.functions.columns import wall_clock
from fleetclock.sources.published import published_table
from fleetclock.plans import duckdb_sql as S
from fleetclock.streaming import publish, records, sessions

PARTS = 4


def _split(source: str, name: str, target: str, parts: int, key: str, upto: int | None = None) -> None:
    table = pq.read_table(os.path.join(source, f"{name}.parquet"))
    table = table.take(pc.sort_indices(table, sort_keys=[(key, "ascending")]))
    size = -(-table.num_rows // parts)
    for i in range(parts if upto is None else upto):
        path = os.path.join(target, f"{name}_{i:02d}.parquet")
        if not os.path.exists(path):
            pq.write_table(table.slice(i * size, size), path)
            os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


def _arrive(target: str, upto: int | None = None) -> None:
    source = data_dir("sf0.001")
    for name in ("audit_log", "activity_log"):
        _split(source, name, target, PARTS, "receiveTimestamp", upto)


def _latest_receipt(folder: str) -> datetime:
    latest = None
    for f in os.listdir(folder):
        if f.endswith(".parquet") and "_log_" in f:
            m = pc.max(pq.read_table(os.path.join(folder, f), columns=["receiveTimestamp"])["receiveTimestamp"]).as_py()
            latest = m if latest is None or m > latest else latest
    return latest.astimezone(timezone.utc)


@pytest.fixture
def arrivals_dir(scratch):
    folder = os.path.join(scratch, "in")
    os.makedirs(folder)
    return folder


def test_incremental_sessions_resume_and_match(spark, arrivals_dir, scratch):
    store = os.path.join(scratch, "store")
    _arrive(arrivals_dir, upto=2)
    partial = sessions.incremental_session_refresh(spark, arrivals_dir, store, max_files=1)
    assert_same_rows(partial, S.SESSION_AUDIT_SQL, arrivals_dir, _latest_receipt(arrivals_dir))
    again = sessions.incremental_session_refresh(spark, arrivals_dir, store, max_files=1)
    assert_same_rows(again, S.SESSION_AUDIT_SQL, arrivals_dir, _latest_receipt(arrivals_dir))
    _arrive(arrivals_dir)
    final = sessions.incremental_session_refresh(spark, arrivals_dir, store, max_files=1)
    assert_same_rows(final, S.SESSION_AUDIT_SQL, arrivals_dir, _latest_receipt(arrivals_dir))
    daily = sessions.upsert_daily_uptime(spark, arrivals_dir, store, max_files=1)
    assert_same_rows(daily, S.DAILY_UPTIME_SQL, arrivals_dir, _latest_receipt(arrivals_dir))


def test_stream_reports_at_fixed_as_of(spark, arrivals_dir, scratch):
    _arrive(arrivals_dir)
    store = os.path.join(scratch, "store")
    got = sessions.stream_session_audit(spark, arrivals_dir, AS_OF, store, max_files=1)
    assert_same_rows(got, S.SESSION_AUDIT_SQL, arrivals_dir, AS_OF)
    daily = sessions.stream_daily_uptime(spark, arrivals_dir, AS_OF, store, max_files=1)
    assert_same_rows(daily, S.DAILY_UPTIME_SQL, arrivals_dir, AS_OF)
    running = sessions.stream_open_sessions(spark, arrivals_dir, AS_OF, store, max_files=1)
    assert_same_rows(running, S.RUNNING_AT_AS_OF_SQL, arrivals_dir, AS_OF)


def test_stored_sessions_serve_any_report_time(spark, arrivals_dir, scratch):
    _arrive(arrivals_dir)
    store = os.path.join(scratch, "store")
    for as_of in (datetime(2024, 7, 3, 12, tzinfo=timezone.utc), AS_OF, datetime(2024, 12, 24, tzinfo=timezone.utc)):
        assert_same_rows(sessions.stream_session_audit(spark, arrivals_dir, as_of, store, max_files=2), S.SESSION_AUDIT_SQL, arrivals_dir, as_of)
        assert_same_rows(sessions.stream_daily_uptime(spark, arrivals_dir, as_of, store, max_files=2), S.DAILY_UPTIME_SQL, arrivals_dir, as_of)


def _batch(spark, *rows):
    """Made-up completed records: machine, verb, time and receive time."""
    values = [("p", "1234567", m, "ann", verb, at, received) for m, verb, at, received in rows]
    found = spark.createDataFrame(values, "project_id string, instance_id string, instance_name string, username string, "
                                  "event string, at string, got string")
    instant = F.to_timestamp("at")
    return found.select("*", instant.alias("raw_ts"), wall_clock(instant).alias("ts"), F.to_timestamp("got").alias("received"),
                        F.lit(True).alias("completed"))


def _lengths(report):
    return {(r.instance_name, r.uptime_sec, r.stop_ts is None) for r in report.collect()}


def test_a_stopped_batch_is_invisible_and_written_again(spark, scratch, monkeypatch):
    store = sessions.SessionStore(spark, scratch)
    store.apply_batch(_batch(spark, ("a", "start", "2024-05-01 10:00:00", "2024-05-01 10:01:00"),
                             ("b", "start", "2024-05-01 12:00:00", "2024-05-01 10:01:00")), 0)  # b is stamped ahead of its receipt
    assert _lengths(store.sessions()) == {("a", 60, True)}
    before = {os.path.join(d, f) for d, _, files in os.walk(scratch) for f in files if f.endswith(".parquet")}

    late = _batch(spark, ("a", "stop", "2024-05-01 11:00:00", "2024-05-01 13:00:00"))
    add = store._add

    def fails(df, name, *parts):
        if name == "days":
            raise OSError("disk lost")
        add(df, name, *parts)

    monkeypatch.setattr(store, "_add", fails)
    with pytest.raises(OSError):
        store.apply_batch(late, 1)
    assert _lengths(store.sessions()) == {("a", 60, True)}
    monkeypatch.setattr(store, "_add", add)
    store.apply_batch(late, 1)
    store.apply_batch(late, 1)
    assert _lengths(store.sessions()) == {("a", 3600, False), ("b", 3600, True)}
    assert {(r.instance_name, r.uptime_hr) for r in store.daily().collect()} == {("a", 1.0), ("b", 1.0)}
    assert all(map(os.path.exists, before))


def test_stream_dedupe_across_batches(spark, arrivals_dir, scratch):
    _arrive(arrivals_dir, upto=2)
    out = os.path.join(scratch, "dedupe")
    records.stream_dedupe_log_records(spark, arrivals_dir, out, max_files=1)
    _arrive(arrivals_dir)
    # Copies of records already seen arrive again in a later file.
    shutil.copy(os.path.join(arrivals_dir, "audit_log_00.parquet"), os.path.join(arrivals_dir, "audit_log_09.parquet"))
    got = records.stream_dedupe_log_records(spark, arrivals_dir, out, max_files=1)
    assert_same_rows(got, S.DISTINCT_LOG_RECORDS_SQL, arrivals_dir)


def test_shard_ingest_loads_each_row_once(spark, arrivals_dir, scratch):
    _arrive(arrivals_dir, upto=1)
    out = os.path.join(scratch, "shards")
    records.incremental_shard_ingest(spark, arrivals_dir, out, max_files=1)
    _arrive(arrivals_dir)
    got = records.incremental_shard_ingest(spark, arrivals_dir, out, max_files=1)
    again = records.incremental_shard_ingest(spark, arrivals_dir, out, max_files=1)
    total = sum(pq.read_metadata(os.path.join(arrivals_dir, f)).num_rows
                for f in os.listdir(arrivals_dir) if f.startswith("activity_log_"))
    assert got.count() == total == again.count()
    assert got.where("dt <> to_date(shard, 'yyyyMMdd')").count() == 0


def test_hourly_counts_corrected_by_late_rows(spark, arrivals_dir, scratch):
    _arrive(arrivals_dir)
    got = records.stream_hourly_operation_counts(spark, arrivals_dir, os.path.join(scratch, "c"), max_files=1)
    assert_same_rows(got, S.HOURLY_OPERATION_COUNTS_SQL, arrivals_dir)


def test_publish_arrivals_keeps_newest_and_restarts(spark, scratch):
    source = data_dir("sf0.01")
    folder = os.path.join(scratch, "bucket")
    os.makedirs(folder)
    table = pq.read_table(os.path.join(source, "bucket_events.parquet"))
    table = table.take(pc.sort_indices(table, sort_keys=[("event_time", "ascending")]))
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half), os.path.join(folder, "bucket_events_00.parquet"))
    out = os.path.join(scratch, "published")
    publish.publish_csv_arrivals(spark, folder, out)
    before = sorted(map(tuple, publish.publish_csv_arrivals(spark, folder, out).collect()))
    pq.write_table(table.slice(half), os.path.join(folder, "bucket_events_01.parquet"))
    index = {r.table_name: r for r in publish.publish_csv_arrivals(spark, folder, out).collect()}
    rows = table.to_pylist()
    newest = {}
    for r in rows:
        if r["event_type"] == "OBJECT_FINALIZE" and r["name"].endswith(".csv"):
            t = r["name"].rsplit("/", 1)[-1][:-4]
            if t not in newest or r["generation"] > newest[t]["generation"]:
                newest[t] = r
    assert {t: (r["name"], r["generation"]) for t, r in newest.items()} == {
        t: (r.source_name, r.source_generation) for t, r in index.items()}
    assert len(before) <= len(index)
    from fleetclock.functions.csvtext import split_records
    for t, r in newest.items():
        recs = split_records(r["content"])[0][1:]
        got = sorted((x.record_no, tuple(x.cells)) for x in published_table(spark, out, t).collect())
        assert got == [(i, tuple(c)) for i, c in enumerate(recs, start=1)]


def test_a_batch_is_read_once(spark, scratch):
    read = spark.sparkContext.accumulator(0)

    def counted(rows):
        for part in rows:
            read.add(part.num_rows)
            yield part

    columns = "project_id string, instance_id string, instance_name string, username string, ts timestamp_ntz, event string, raw_ts timestamp, received timestamp, completed boolean"
    stamps = [datetime(2024, 1, day, 12) for day in (1, 4)]
    # Events made up for the test: one machine that runs for three days.
    made_up = [("p", "1", "m", "u", t, verb, t, t, True) for t, verb in zip(stamps, ("start", "stop"))]
    store = sessions.SessionStore(spark, scratch)
    store.apply_batch(spark.createDataFrame(made_up, columns).mapInArrow(counted, columns), 0)
    assert read.value == 2 and store.last_batch() == 0
    assert store.latest_receipt() == datetime(2024, 1, 4, 12, tzinfo=timezone.utc)
    assert [r.uptime_hr for r in store.daily().orderBy("dt").collect()] == [12.0, 24.0, 24.0, 12.0]
