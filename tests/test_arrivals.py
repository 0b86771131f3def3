"""Object notifications, CSV splitting, publishing and schema-declared loads."""

from __future__ import annotations

import os
import threading
from datetime import date, datetime, timezone

import pytest
from helpers import assert_same_rows, data_dir, normalized
from pyspark.sql import functions as F

from fleetclock.functions.csvtext import split_records
from fleetclock.operators import loads
from fleetclock.plans import arrivals, reports
from fleetclock.plans import duckdb_sql as S
from fleetclock.sources.schemas import BUCKET_EVENTS_SCHEMA, LOAD_JOBS_SCHEMA
from fleetclock.sources.tables import TableStore


@pytest.mark.parametrize("text,records,open_quote", [
    ("a,b\n1,2\n", [["a", "b"], ["1", "2"]], False),
    ("a,b\r\n1,2", [["a", "b"], ["1", "2"]], False),
    ("﻿a,b\n", [["a", "b"]], False),
    ('a,"x, y"\n', [["a", "x, y"]], False),
    ('"say ""hi""",2\n', [['say "hi"', "2"]], False),
    ('"two\nlines",z\n', [["two\nlines", "z"]], False),
    ('a,,""\n', [["a", None, ""]], False),
    ("  a , b \n", [["  a ", " b "]], False),
    ("a,b\n1\n", [["a", "b"], ["1"]], False),
    ('a,"open\n', [["a", "open\n"]], True),
    ("", [], False),
    ("x\r y\n", [["x\r y"]], False),
])
def test_split_records(text, records, open_quote):
    assert split_records(text) == (records, open_quote)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_arrival_audit_matches_sql(spark, scale):
    tables = data_dir(scale)
    assert_same_rows(arrivals.arrival_audit(spark, tables), S.ARRIVAL_AUDIT_SQL, tables) > 0


def test_parse_errors_agree_with_splitter(spark):
    tables = data_dir("sf0.01")
    got = {(r.bucket, r.name, r.generation, r.record_no): (r.cells, r.expected)
           for r in arrivals.csv_parse_errors(spark, tables).collect()}
    events = spark.read.parquet(os.path.join(tables, "bucket_events.parquet")).where(
        "event_type = 'OBJECT_FINALIZE' AND content IS NOT NULL").collect()
    expected = {}
    for e in events:
        recs, open_quote = split_records(e.content)
        if not recs:
            continue
        width = len(recs[0])
        for i, rec in enumerate(recs[1:], start=1):
            if len(rec) != width:
                expected[(e.bucket, e.name, e.generation, i)] = (len(rec), width)
        if open_quote:
            expected[(e.bucket, e.name, e.generation, None)] = (None, width)
    assert got == expected


def test_publish_one_object(spark, scratch):
    tables = data_dir("sf0.01")
    events = spark.read.parquet(os.path.join(tables, "bucket_events.parquet"))
    row = events.where("event_type = 'OBJECT_FINALIZE' AND name LIKE '%.csv'").orderBy("event_id").first()
    out = arrivals.publish_csv_object(spark, tables, row.bucket, row.name, row.generation, output_dir=scratch)
    recs = split_records(row.content)[0][1:]
    assert sorted((r.record_no, tuple(r.cells)) for r in out.collect()) == [
        (i, tuple(c)) for i, c in enumerate(recs, start=1)]


def _ts(s: str) -> datetime:
    return datetime.fromisoformat(s).replace(tzinfo=timezone.utc)


@pytest.fixture
def load_tables(spark, scratch):
    """Notification and load-request tables made up for the test."""
    good = "id,name,day\n1,alpha,2024-01-05\n2,,2024-01-05\n"
    other_day = "id,name,day\n3,gamma,2024-01-06\n"
    bad = "id,name,day\nx,beta,2024-01-05\n"
    short = "id,name,day\n4,delta\n"
    files = [("b", "in/good.csv", 1, good), ("b", "in/other.csv", 2, other_day),
             ("b", "in/bad.csv", 3, bad), ("b", "in/short.csv", 4, short)]
    events = [(i, "OBJECT_FINALIZE", b, n, g, 1, len(c), _ts("2024-01-07T00:00"), _ts("2024-01-07T00:00"), c)
              for i, (b, n, g, c) in enumerate(files)]
    spark.createDataFrame(events, BUCKET_EVENTS_SCHEMA).write.parquet(os.path.join(scratch, "bucket_events.parquet"))
    schema = [("id", "INT64"), ("name", "string"), ("day", "DATE")]
    jobs = [
        (1, _ts("2024-01-07T01:00"), "b", "in/good.csv", 1, "ds.t", schema, True, True, "day"),
        (2, _ts("2024-01-07T02:00"), "b", "in/missing.csv", 9, "ds.t", schema, True, False, None),
        (3, _ts("2024-01-07T03:00"), "b", "in/good.csv", 1, "ds.u", [("id", "GEOGRAPHY"), ("name", "STRING"),
                                                                     ("day", "DATE")], True, False, None),
        (4, _ts("2024-01-07T04:00"), "b", "in/good.csv", 1, "ds.u", [("id", "INT64"), ("id", "STRING"),
                                                                     ("day", "DATE")], True, False, None),
        (5, _ts("2024-01-07T05:00"), "b", "in/short.csv", 4, "ds.u", schema, True, False, None),
        (6, _ts("2024-01-07T06:00"), "b", "in/bad.csv", 3, "ds.u", schema, True, False, None),
        (7, _ts("2024-01-07T07:00"), "b", "in/other.csv", 2, "ds.t$20240105", schema, False, True, "day"),
        (8, _ts("2024-01-07T08:00"), "b", "in/good.csv", 1, "ds.t$20240105", schema, False, True, "day"),
    ]
    spark.createDataFrame(jobs, LOAD_JOBS_SCHEMA).write.parquet(os.path.join(scratch, "load_jobs.parquet"))
    return scratch


def test_load_rejections(spark, load_tables):
    got = {r.job_id: (r.reason, r.column) for r in arrivals.load_rejections(spark, load_tables).collect()}
    assert got == {
        2: ("missing_source", None),
        3: ("unknown_type", "id"),
        4: ("duplicate_name", "id"),
        5: ("cell_count", None),
        6: ("bad_cast", "id"),
        7: ("other_day", None),
    }


def test_load_declared_schema_writes_accepted(spark, load_tables, scratch):
    out = os.path.join(scratch, "warehouse")
    result = {r.job_id: (r.accepted, r.rows) for r in
              arrivals.load_declared_schema(spark, load_tables, output_dir=out).collect()}
    assert result[1] == (True, 2) and result[8] == (True, 2) and result[7] == (False, 0)
    table = spark.read.parquet(os.path.join(out, "ds", "t"))
    rows = sorted((r.id, r.name, r.day) for r in table.collect())
    assert rows == [(1, "alpha", date(2024, 1, 5)), (1, "alpha", date(2024, 1, 5)),
                    (2, None, date(2024, 1, 5)), (2, None, date(2024, 1, 5))]
    assert dict(table.dtypes)["id"] == "bigint"


from hypothesis import given, settings
from hypothesis import strategies as st

cell_text = st.text(alphabet=st.sampled_from(list('ab ,"\n\r\tZü☃')), max_size=8)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.lists(cell_text, min_size=1, max_size=5), min_size=1, max_size=6),
       st.sampled_from(["\n", "\r\n"]), st.booleans())
def test_split_records_round_trips_csv_writer(rows, line_end, final_break):
    import csv
    import io

    out = io.StringIO()
    csv.writer(out, lineterminator=line_end, quoting=csv.QUOTE_MINIMAL).writerows(rows)
    text = out.getvalue()
    if not final_break:
        text = text[: -len(line_end)]
    records, open_quote = split_records(text)
    # The writer quotes a lone empty field, so only empty cells next to others come back NULL.
    expected = [row if row == [""] else [c if c != "" else None for c in row] for row in rows]
    assert not open_quote
    assert records == expected


def test_bad_partition_field_is_refused(spark, load_tables, scratch):
    import os

    from fleetclock.sources.schemas import LOAD_JOBS_SCHEMA

    # A request made up for the test: day-partitioned on a text column.
    schema = [("id", "INT64"), ("name", "string"), ("day", "DATE")]
    jobs = [(1, _ts("2024-01-07T01:00"), "b", "in/good.csv", 1, "ds.t", schema, True, True, "name")]
    folder = os.path.join(scratch, "bad-field")
    os.makedirs(folder)
    spark.createDataFrame(jobs, LOAD_JOBS_SCHEMA).write.parquet(os.path.join(folder, "load_jobs.parquet"))
    spark.read.parquet(os.path.join(load_tables, "bucket_events.parquet")).write.parquet(
        os.path.join(folder, "bucket_events.parquet"))
    got = [(r.job_id, r.reason) for r in arrivals.load_rejections(spark, folder).collect()]
    assert got == [(1, "bad_partition_field")]


def test_rerun_loads_nothing_twice(spark, load_tables, scratch):
    import os

    out = os.path.join(scratch, "warehouse-rerun")
    arrivals.load_declared_schema(spark, load_tables, output_dir=out)

    def files():
        return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns
                for d, _, fs in os.walk(os.path.join(out, "ds")) for f in fs}

    before = files()
    arrivals.load_declared_schema(spark, load_tables, output_dir=out)
    assert files() == before
    assert spark.read.parquet(os.path.join(out, "ds", "t")).count() == 4
    assert sorted(r.job_id for r in spark.read.parquet(os.path.join(out, "_loaded_requests")).collect()) == [1, 8]


def test_targets_types_and_joint_writes(spark, load_tables, scratch):
    # Requests made up for the test: one-day targets without the partitioning flag, SQL type names, requests written together.
    schema = [("id", "INT64"), ("name", "string"), ("day", "DATE")]
    typed = lambda kind: [("id", kind), ("name", "STRING"), ("day", "DATE")]
    good, other = ("b", "in/good.csv", 1), ("b", "in/other.csv", 2)
    jobs = [
        (1, _ts("2024-01-07T01:00"), *other, "ds.v$20240105", schema, True, False, "day"),
        (2, _ts("2024-01-07T02:00"), *good, "ds.v$20240105", schema, True, False, "day"),
        (3, _ts("2024-01-07T03:00"), *good, "ds.v$20241399", schema, True, False, None),
        (4, _ts("2024-01-07T04:00"), *good, "ds.w", typed("Decimal"), True, False, None),
        (5, _ts("2024-01-07T05:00"), *good, "ds.w", typed("DECIMAL(50,2)"), True, False, None),
        (6, _ts("2024-01-07T06:00"), *good, "ds.w", typed("ARRAY<INT>"), True, False, None),
        (7, _ts("2024-01-07T07:00"), *good, "ds.w", typed("decimal"), False, False, None),
        (8, _ts("2024-01-07T08:00"), *good, "ds.v$20240105", schema, False, False, "name"),
    ]
    folder = os.path.join(scratch, "more")
    spark.createDataFrame(jobs, LOAD_JOBS_SCHEMA).write.parquet(os.path.join(folder, "load_jobs.parquet"))
    spark.read.parquet(os.path.join(load_tables, "bucket_events.parquet")).write.parquet(os.path.join(folder, "bucket_events.parquet"))
    assert {(r.job_id, r.reason, r.column) for r in arrivals.load_rejections(spark, folder).collect()} == {
        (1, "other_day", None), (3, "other_day", None), (5, "unknown_type", "id"), (6, "unknown_type", "id"),
        (8, "bad_partition_field", None)}
    out = os.path.join(scratch, "more-out")
    assert {r.job_id for r in arrivals.load_declared_schema(spark, folder, output_dir=out).collect() if r.accepted} == {2, 4, 7}
    assert sorted(r.id for r in spark.read.parquet(os.path.join(out, "ds", "v")).collect()) == [1, 2]
    w = spark.read.parquet(os.path.join(out, "ds", "w"))
    assert sorted(r.id for r in w.collect()) == [1, 1, 2, 2] and dict(w.dtypes)["id"] == "decimal(10,0)"


def test_awkward_names_and_a_write_that_fails(spark, load_tables, scratch):
    # Requests made up for the test: names that the partitioning or Parquet could trip over, and a table whose folder cannot be made.
    good = ("b", "in/good.csv", 1)
    named = lambda *names: [(names[0], "INT64"), (names[1], "STRING"), (names[2], "DATE")]
    jobs = [
        (1, _ts("2024-01-07T01:00"), *good, "a.t", named("id", "partition_date", "day"), True, True, None),
        (2, _ts("2024-01-07T02:00"), *good, "b.t", named("id", "ID", "day"), True, False, None),
        (3, _ts("2024-01-07T03:00"), *good, "blocked.t", named("id", "name", "day"), True, False, None),
        (4, _ts("2024-01-07T04:00"), *good, "c.t", named("id", "name", "day"), True, False, None),
    ]
    folder, out = os.path.join(scratch, "awkward"), os.path.join(scratch, "awkward-out")
    spark.createDataFrame(jobs, LOAD_JOBS_SCHEMA).write.parquet(os.path.join(folder, "load_jobs.parquet"))
    spark.read.parquet(os.path.join(load_tables, "bucket_events.parquet")).write.parquet(os.path.join(folder, "bucket_events.parquet"))
    os.makedirs(out)
    with open(os.path.join(out, "blocked"), "w"):
        pass
    found = {r.job_id: (r.accepted, r.rows) for r in arrivals.load_declared_schema(spark, folder, output_dir=out).collect()}
    assert found == {1: (True, 2), 2: (True, 2), 3: (False, 0), 4: (True, 2)}
    read = lambda name: spark.read.parquet(os.path.join(out, name, "t"))
    assert {r.partition_date for r in read("a").collect()} == {"alpha", None}
    assert {(r.id, r.ID_2) for r in read("b").collect()} == {(1, "alpha"), (2, None)} and read("c").count() == 2


def test_a_frame_is_checked_before_the_table_changes(spark, scratch):
    store = TableStore(spark, scratch)
    frame = spark.createDataFrame([("2024-01-05", "1", "x"), ("2024-01-06", None, "y")], "day string, id string, other string")
    schema = [("id", "int64"), ("day", "DATE")]
    arrivals.load_frame(store, frame, "d.t", schema, time_partitioning=True, partition_field="day")
    rows = {(1, date(2024, 1, 5)), (None, date(2024, 1, 6))}
    table = lambda: [(r.id, r.day) for r in store.read("d.t").collect()]
    assert set(table()) == rows and len(table()) == 2
    wrong = frame.withColumn("id", F.lit("1x"))
    for bad, declared in ((wrong, schema), (frame, [*schema, ("none", "STRING")]), (frame, [*schema, ("id", "STRING")]), (frame, [("id", "GEOGRAPHY")])):
        with pytest.raises(ValueError):
            arrivals.load_frame(store, bad, "d.t", declared, time_partitioning=True, partition_field="day")
    assert set(table()) == rows
    arrivals.load_frame(store, frame.limit(1), "d.t", schema, overwrite=False, time_partitioning=True, partition_field="day")
    arrivals.load_frame(store, frame.where("id is null"), "d.t$20240106", schema, time_partitioning=True, partition_field="day")
    assert sorted(table(), key=str) == [(1, date(2024, 1, 5)), (1, date(2024, 1, 5)), (None, date(2024, 1, 6))]


def test_the_activity_log_as_a_declared_table(spark, scratch):
    loaded = arrivals.load_frame_declared_schema(spark, data_dir("sf0.001"), scratch)
    rows = reports.scan_activity_shards(spark, data_dir("sf0.001"))
    assert dict(loaded.dtypes)["error_code"] == "decimal(38,9)"
    assert normalized(loaded.collect()) == normalized(rows.withColumn("error_code", F.col("error_code").cast("decimal(38,9)")).collect())


def test_tables_are_loaded_side_by_side(spark, load_tables, scratch, monkeypatch):
    # Requests made up for the test: neither write ends before the other one has begun.
    schema = [("id", "INT64"), ("name", "STRING"), ("day", "DATE")]
    jobs = [(i, _ts(f"2024-01-07T0{i}:00"), "b", "in/good.csv", 1, table, schema, True, False, None) for i, table in ((1, "a.t"), (2, "b.t"))]
    folder, out = os.path.join(scratch, "two"), os.path.join(scratch, "two-out")
    spark.createDataFrame(jobs, LOAD_JOBS_SCHEMA).write.parquet(os.path.join(folder, "load_jobs.parquet"))
    spark.read.parquet(os.path.join(load_tables, "bucket_events.parquet")).write.parquet(os.path.join(folder, "bucket_events.parquet"))
    both, save = threading.Barrier(2, timeout=60), TableStore.save

    def save_together(*args, **kwargs):
        both.wait()
        save(*args, **kwargs)

    monkeypatch.setattr(TableStore, "save", save_together)
    assert {(r.job_id, r.accepted, r.rows) for r in arrivals.load_declared_schema(spark, folder, out).collect()} == {(1, True, 2), (2, True, 2)}


def test_tables_inside_each_other_are_loaded_in_turn():
    path_of = lambda name: "/root/" + name.replace(".", "/")
    assert loads.tables_apart(["d.t.x", "d.u", "d.t-1", "d.t", "d/t"], path_of) == [["d.t", "d/t", "d.t.x"], ["d.t-1"], ["d.u"]]
