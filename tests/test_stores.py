"""Stores that tell a missing table from a failing one, published file names, and long rename chains (made-up rows)."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from fleetclock.operators import identity, modeling
from fleetclock.sources.published import published_index, published_table, write_published
from fleetclock.sources.tables import read_stored


def test_only_a_missing_table_reads_as_missing(spark, scratch):
    assert read_stored(spark, f"{scratch}/none") is None
    os.makedirs(f"{scratch}/empty")
    assert read_stored(spark, f"{scratch}/empty") is None
    os.makedirs(f"{scratch}/broken")
    with open(f"{scratch}/broken/part-0.parquet", "w") as file:
        file.write("not a parquet file")
    with pytest.raises(Exception):
        read_stored(spark, f"{scratch}/broken")


def test_published_names_keep_their_own_tables(spark, scratch):
    names = ["007", "7", "a.b", "a_b", "r$20240105", ""]

    def publish(pairs, generation):
        files = spark.createDataFrame([(n, f"x/{n}.csv", generation) for n, _ in pairs], "table_name string, name string, generation bigint")
        rows = [(n, i + 1, [c]) for n, cells in pairs for i, c in enumerate(cells)]
        write_published(scratch, files, spark.createDataFrame(rows, "table_name string, record_no bigint, cells array<string>"))

    publish([(n, [n, "second"]) for n in names], 1)
    publish([("007", [])], 2)  # a newer file with a header only
    assert published_table(spark, scratch, "007").count() == 0
    for name in names[1:]:
        assert [r.cells for r in published_table(spark, scratch, name).orderBy("record_no").collect()] == [[name], ["second"]]
    assert {(r.table_name, r.source_generation) for r in published_index(spark, scratch).collect()} == {(n, 2 if n == "007" else 1) for n in names}


def test_a_long_rename_chain_is_one_identity(spark):
    rows = [("p", f"id{i:04}", f"name{i + step}") for i in range(300) for step in (0, 1)]
    found = identity.identity_components(spark.createDataFrame(rows, "project_id string, instance_id string, instance_name string")).collect()
    assert {(r.identity, r.ids, r.names) for r in found} == {("id0000", 300, 301)} and len(found) == len(rows)


def test_forecast_starts_after_today_from_the_projects_own_days(spark):
    days = spark.createDataFrame([("old", f"2024-01-{d:02}", 10.0) for d in range(1, 31)] + [("new", f"2024-01-{d:02}", 24.0) for d in range(20, 31)],
                                 "project_id string, dt string, uptime_hr double").withColumn("dt", F.to_date("dt"))
    found = modeling.forecast_project_hours(days, F.lit("2024-01-31").cast("date"), 7).collect()
    assert {r.dt.isoformat() for r in found} == {f"2024-02-0{d}" for d in range(1, 8)}
    assert all(r.forecast_hr == pytest.approx({"old": 10, "new": 24}[r.project_id], abs=1e-3) for r in found)
