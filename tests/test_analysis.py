"""Analysis jobs against plain SQL over the same tables."""

from __future__ import annotations

import pytest
from conftest import AS_OF
from helpers import assert_same_rows, data_dir
from pyspark.sql import functions as F

from fleetclock.operators import daily, rollups
from fleetclock.plans import analysis
from fleetclock.plans import duckdb_sql as S

NAMES = sorted(n for n in dir(analysis) if hasattr(S, n.upper() + "_SQL"))


def test_every_analysis_job_has_sql():
    assert len(NAMES) >= 26


@pytest.mark.parametrize("name", NAMES)
def test_analysis_matches_sql(spark, name):
    tables = data_dir("odd")
    job = getattr(analysis, name)
    sql = getattr(S, name.upper() + "_SQL")
    assert_same_rows(job(spark, tables, AS_OF), sql, tables, AS_OF)


def test_running_totals_carry_full_days_as_one_span(spark):
    # A session made up for the test: noon to noon over eleven dates.
    sessions = spark.sql("""SELECT 'p' project_id, '1' instance_id, 'a' instance_name, 864000L uptime_sec,
        timestamp_ntz'2024-01-01 12:00:00' start_ts, timestamp_ntz'2024-01-11 12:00:00' stop_ts""")
    spans = daily.day_spans(sessions, F.lit("2024-02-01 00:00:00").cast("timestamp_ntz"))
    assert spans.count() == 3
    totals = [r.cum_uptime_hr for r in rollups.cumulative_uptime(spans).orderBy("dt").collect()]
    assert totals == [12.0 + 24 * n for n in range(10)] + [240.0]
