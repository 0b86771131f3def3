"""Table writes, copies, day partitions and exports."""

from __future__ import annotations

import os
from collections import Counter
from datetime import date, datetime

import pytest
from conftest import AS_OF
from helpers import data_dir, normalized
from pyspark.sql import functions as F

from fleetclock.plans import reports, storage
from fleetclock.sources import exports
from fleetclock.sources.tables import TableStore, WriteRefused

TABLES = "sf0.001"


@pytest.fixture(scope="module")
def events(spark):
    return normalized(r for r in reports.normalized_events(spark, data_dir(TABLES), AS_OF).collect())


def rows(df, cols=None):
    return normalized(df.select(*(cols or df.columns)).collect())


def test_overwrite_keeps_one_copy(spark, events):
    assert rows(storage.overwrite_events_table(spark, data_dir(TABLES), AS_OF)) == events


def test_append_doubles(spark, events):
    got = rows(storage.append_events_table(spark, data_dir(TABLES), AS_OF))
    assert got == Counter({k: 2 * v for k, v in events.items()})


def test_partition_by_day(spark, events):
    df = storage.partition_events_by_day(spark, data_dir(TABLES), AS_OF)
    assert rows(df, ["project_id", "instance_id", "instance_name", "username", "ts", "event"]) == events
    assert df.where(F.to_date("ts") != F.col("dt")).count() == 0


def test_partition_by_load_day(spark, events):
    df = storage.partition_by_load_day(spark, data_dir(TABLES), AS_OF)
    days = {r[0] for r in df.select("load_dt").distinct().collect()}
    assert days == {date(2024, 11, 30), date(2024, 12, 1)}
    for d in days:
        part = df.where(F.col("load_dt") == F.lit(d)).drop("load_dt")
        assert rows(part) == events


def test_overwrite_one_day_replaces_only_that_day(spark, events):
    day = date(2024, 11, 15)
    df = storage.overwrite_one_day(spark, data_dir(TABLES), AS_OF, day=day)
    cols = ["project_id", "instance_id", "instance_name", "username", "ts", "event"]
    other = Counter({k: v for k, v in events.items() if k[4].date() != day})
    same_day = Counter({k: v for k, v in events.items() if k[4].date() == day and k[5] == "start"})
    assert rows(df, cols) == other + same_day
    assert sum(same_day.values()) > 0


def test_one_day_write_refuses_rows_of_other_days(spark, scratch):
    store = TableStore(spark, scratch)
    df = spark.createDataFrame([(1, date(2024, 1, 5)), (2, date(2024, 1, 6))], "id long, dt date")
    store.write(df, "d.t", time_partitioning=True, partition_field="dt")
    with pytest.raises(WriteRefused):
        store.write(df, "d.t$20240106", time_partitioning=True, partition_field="dt")
    assert sorted(r.id for r in store.read("d.t").collect()) == [1, 2]
    one = spark.createDataFrame([(3, date(2024, 1, 6))], "id long, dt date")
    assert sorted(r.id for r in store.write(one, "d.t$20240106", True, True, "dt").collect()) == [1, 3]
    none = one.limit(0)
    assert sorted(r.id for r in store.write(none, "d.t$20240106", True, True, "dt").collect()) == [1]


def test_copy_overwrite_and_append(spark, scratch):
    store = TableStore(spark, scratch)
    df = spark.createDataFrame([(1, date(2024, 1, 5)), (2, date(2024, 1, 6))], "id long, dt date")
    store.write(df, "a.src", time_partitioning=True, partition_field="dt")
    store.copy("a.src", "a.dst")
    assert store.copy("a.src", "a.dst").count() == 2
    assert store.copy("a.src", "a.dst", overwrite=False).count() == 4
    assert os.path.isdir(os.path.join(store.path("a.dst"), "dt=2024-01-05"))
    with pytest.raises(WriteRefused):
        store.copy("a.src", "a.src")


def test_copy_table_job(spark):
    tables = data_dir(TABLES)
    sessions = rows(reports.session_audit(spark, tables, AS_OF))
    assert rows(storage.copy_table(spark, tables, AS_OF)) == sessions
    doubled = rows(storage.copy_table(spark, tables, AS_OF, overwrite=False))
    assert doubled == Counter({k: 2 * v for k, v in sessions.items()})


# Awkward text made up for the test: delimiters, quotes, line breaks, spaces, non-ASCII.
AWKWARD = [
    (1, "a,b", 1.5, datetime(2024, 1, 5, 1, 2, 3, 456789), date(2024, 1, 5)),
    (2, 'say "hi"', 0.1, datetime(2024, 1, 5, 23, 59, 59, 999999), date(2024, 1, 5)),
    (3, "two\nlines", -2.0, datetime(2024, 1, 6, 0, 0, 0, 1), date(2024, 1, 6)),
    (4, "  padded  ", 1e-12, datetime(2024, 1, 6, 12, 0), date(2024, 1, 6)),
    (5, "Zürich ☃ tab\there", 123456.789, datetime(2024, 1, 7, 8, 30), date(2024, 1, 7)),
    (6, None, None, None, date(2024, 1, 7)),
]


@pytest.mark.parametrize("fmt,delimiter,header", [
    ("csv", ",", True), ("csv", ",", False), ("csv", "\t", True), ("json", ",", True), ("parquet", ",", True),
])
def test_export_round_trip(spark, scratch, fmt, delimiter, header):
    df = spark.createDataFrame(AWKWARD, "id long, note string, amount double, ts timestamp_ntz, dt date")
    target = os.path.join(scratch, "export")
    exports.export(df, target, fmt, delimiter, header)
    back = exports.read_export(spark, target, df.schema, fmt, delimiter, header)
    assert rows(back) == rows(df)


def test_exported_files_do_not_grow_with_the_table(spark, scratch, monkeypatch):
    monkeypatch.setattr(exports, "ROWS_PER_FILE", 100)
    df = spark.range(1000, numPartitions=1).selectExpr("id", "'two\\nlines' as text")
    exports.export(df, f"{scratch}/export")
    files = [f for f in os.listdir(f"{scratch}/export") if f.endswith(".csv")]
    assert len(files) == 10
    assert exports.read_export(spark, f"{scratch}/export", df.schema).exceptAll(df).isEmpty()


def test_refreshed_reports_are_exported_compressed(spark, scratch):
    storage.refresh_reports(spark, data_dir(TABLES), AS_OF, output_dir=scratch)
    for name in ("session_audit_t", "daily_uptime_t"):
        target = os.path.join(scratch, f"{name}_csv")
        parts = [f for f in os.listdir(target) if f.startswith("part-")]
        assert parts and all(f.endswith(".csv.gz") for f in parts)
        stored = TableStore(spark, scratch).read(name)
        assert rows(exports.read_export(spark, target, stored.schema)) == rows(stored)


def test_export_jobs_round_trip(spark):
    tables = data_dir(TABLES)
    daily = storage.export_delimited(spark, tables, AS_OF, delimiter="\t", header=False)
    assert rows(daily.drop("last_updated_ts")) == rows(reports.daily_uptime(spark, tables, AS_OF))
    assert all(f.endswith(".csv.gz") for f in daily.inputFiles())
    sessions = storage.export_json_parquet(spark, tables, AS_OF, fmt="json")
    assert rows(sessions.drop("last_updated_ts")) == rows(reports.session_audit(spark, tables, AS_OF))


def test_preview_rows_are_snapshot_rows(spark):
    tables = data_dir(TABLES)
    preview = rows(storage.preview_rows(spark, tables, AS_OF, n=20))
    assert sum(preview.values()) == 20
    snapshot = rows(reports.session_audit(spark, tables, AS_OF))
    for row, count in preview.items():
        assert snapshot[row[:-1]] >= count


def test_backfill_replaces_one_day(spark):
    tables = data_dir(TABLES)
    day = date(2024, 11, 20)
    earlier = datetime.fromisoformat("2024-11-20T20:00:00+00:00")
    got = rows(storage.backfill_daily_partition(spark, tables, AS_OF, day=day, earlier_as_of=earlier))
    before = rows(reports.daily_uptime(spark, tables, earlier))
    after = rows(reports.daily_uptime(spark, tables, AS_OF))
    expected = Counter({k: v for k, v in before.items() if k[4] != day})
    expected += Counter({k: v for k, v in after.items() if k[4] == day})
    assert got == expected


def test_refresh_reports(spark, scratch):
    tables = data_dir(TABLES)
    summary = {r.table_name: r for r in storage.refresh_reports(spark, tables, AS_OF, output_dir=scratch).collect()}
    assert summary["session_audit_t"].row_count == reports.session_audit(spark, tables, AS_OF).count()
    assert summary["daily_uptime_t"].row_count == reports.daily_uptime(spark, tables, AS_OF).count()
    assert summary["daily_uptime_t"].last_updated_ts == datetime(2024, 11, 30, 16, 0)
    again = storage.refresh_reports(spark, tables, AS_OF, output_dir=scratch).collect()
    assert {r.table_name: r.row_count for r in again} == {k: v.row_count for k, v in summary.items()}
    exported = spark.read.option("header", "true").csv(os.path.join(scratch, "daily_uptime_t_csv"))
    assert exported.count() == summary["daily_uptime_t"].row_count
