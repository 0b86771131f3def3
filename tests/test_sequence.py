"""The bucketed neighbour operators against one plain window per key."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest
from conftest import AS_OF
from helpers import data_dir, normalized
from pyspark.sql import functions as F

from fleetclock.functions.columns import hour_bucket
from fleetclock.operators.sequence import neighbours, neighbours_in_one_window, running_total
from fleetclock.plans.run import Run


@pytest.fixture(scope="module")
def skewed(spark):
    """One hot key with most rows spread over many hours, a few small keys, ties and NULLs."""
    rng = random.Random(7)
    base = datetime(2024, 3, 1)
    rows = []
    for i in range(3000):
        key = "hot" if i % 10 else rng.choice(["a", "b", None])
        ts = base + timedelta(minutes=rng.randrange(0, 60 * 24 * 5))
        rank = rng.randrange(3)
        tag = rng.choice(["x", "y", None])
        rows.append((key, ts, rank, tag, rng.randrange(100)))
    rows += [("hot", base, 0, "x", 1)] * 3
    df = spark.createDataFrame(rows, "k string, ts timestamp_ntz, r int, tag string, v int")
    return df.withColumn("key", F.struct("k")).withColumn("bucket", hour_bucket("ts", 1))


@pytest.mark.parametrize("hours", [1, 24])
def test_neighbours_match_one_window(spark, skewed, hours):
    df = skewed.withColumn("bucket", hour_bucket("ts", hours))
    order = ["ts", "r", "tag", "v"]
    kmax = {"top": F.max("v")}
    got = neighbours(df, "key", "bucket", order, prev=["v"], nxt=["v", "tag"], position="pos", key_max=kmax)
    want = neighbours_in_one_window(df, "key", order, prev=["v"], nxt=["v", "tag"], position="pos",
                                    key_max={"top": F.max("v")})
    cols = ["k", "ts", "r", "tag", "v", "prev_v", "next_v", "next_tag", "pos", "top"]
    assert normalized(got.select(*cols).collect()) == normalized(want.select(*cols).collect())


def test_running_total_matches_one_window(spark, skewed):
    from pyspark.sql import Window

    order = ["ts", "r", "tag", "v"]
    rows = skewed.dropDuplicates(["k", *order])
    got = running_total(rows, "key", "bucket", order, "v", "total")
    w = Window.partitionBy("key").orderBy(*[F.col(c).asc_nulls_first() for c in order])
    want = rows.withColumn("total", F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    cols = ["k", *order, "total"]
    assert normalized(got.select(*cols).collect()) == normalized(want.select(*cols).collect())


def test_session_build_scans_each_log_once(spark):
    run = Run.start(spark, data_dir("sf0.001"), AS_OF)
    sessions = run.sessions()
    sessions.write.format("noop").mode("overwrite").save()
    plan = sessions._jdf.queryExecution().executedPlan().toString()
    assert "FileScan parquet" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
