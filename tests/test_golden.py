"""Small machine histories worked out by hand: pairing, repeats, lifecycle, days, daylight saving.

Times are Los Angeles wall clock unless marked Z (UTC).  The log rows are
made up for the test.
"""

from __future__ import annotations

import os
from datetime import datetime, timedelta, timezone

import pytest

from fleetclock.plans import reports
from fleetclock.sources.schemas import ACTIVITY_LOG_SCHEMA, AUDIT_LOG_SCHEMA

PST = timezone(timedelta(hours=-8))
DEFAULT_AS_OF = datetime(2024, 1, 10, 20, 0, tzinfo=timezone.utc)


def local(text: str) -> datetime:
    """A January (PST) wall-clock time as an instant."""
    return datetime.fromisoformat(text).replace(tzinfo=PST).astimezone(timezone.utc)


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def audit_row(i: int, verb: str, when: datetime, user: str = "u", name: str | None = "vm-1"):
    resource_name = f"projects/p/zones/z/instances/{name}" if name is not None else "projects/p/zones/z"
    return (
        f"id{i}", "projects/p/logs/audit%2Factivity",
        ("gce_instance", ("p", "1234567890")),
        (f"v1.compute.instances.{verb}", resource_name, (user,), None),
        (f"op{i}", True, True),
        when, when,
    )


def tables(spark, folder: str, events) -> str:
    rows = [audit_row(i, *e) for i, e in enumerate(events)]
    spark.createDataFrame(rows, AUDIT_LOG_SCHEMA).write.mode("overwrite").parquet(
        os.path.join(folder, "audit_log.parquet"))
    spark.createDataFrame([], ACTIVITY_LOG_SCHEMA).write.mode("overwrite").parquet(
        os.path.join(folder, "activity_log.parquet"))
    return folder


def run(spark, scratch, events, as_of=DEFAULT_AS_OF):
    folder = tables(spark, scratch, events)
    sessions = sorted(reports.session_audit(spark, folder, as_of).collect(), key=lambda r: r.start_ts)
    days = {str(r.dt): round(r.uptime_hr * 3600) for r in reports.daily_uptime(spark, folder, as_of).collect()}
    return sessions, days


def test_simple_pair(spark, scratch):
    (s,), days = run(spark, scratch, [("start", local("2024-01-05 09:00"), "a"), ("stop", local("2024-01-05 10:30"), "b")])
    assert (s.uptime_sec, s.uptime, s.start_by, s.stop_by) == (5400, "0 day 1 hr 30 min 0 sec", "a", "b")
    assert s.last_action_ts == datetime(2024, 1, 5, 10, 30) and s.insert_by is None and s.delete_ts is None
    assert s.instance == "vm-1:123456"
    assert days == {"2024-01-05": 5400}


def test_repeats_first_wins(spark, scratch):
    (s,), days = run(spark, scratch, [("start", local("2024-01-05 09:00")), ("start", local("2024-01-05 09:10")),
                                      ("stop", local("2024-01-05 10:00")), ("stop", local("2024-01-05 10:05"))])
    assert (s.start_ts, s.stop_ts, s.uptime_sec) == (datetime(2024, 1, 5, 9), datetime(2024, 1, 5, 10), 3600)
    assert days == {"2024-01-05": 3600}


def test_full_life(spark, scratch):
    sessions, days = run(spark, scratch, [
        ("insert", local("2024-01-05 08:00"), "a"), ("stop", local("2024-01-05 09:00"), "b"),
        ("start", local("2024-01-05 10:00"), "c"), ("stop", local("2024-01-05 10:30"), "d"),
        ("delete", local("2024-01-05 11:00"), "e")])
    assert [s.uptime_sec for s in sessions] == [3600, 1800]
    for s in sessions:
        assert (s.insert_by, s.insert_ts, s.delete_by, s.delete_ts) == (
            "a", datetime(2024, 1, 5, 8), "e", datetime(2024, 1, 5, 11))
    assert days == {"2024-01-05": 5400}


def test_delete_closes(spark, scratch):
    (s,), _ = run(spark, scratch, [("insert", local("2024-01-05 08:00"), "a"), ("start", local("2024-01-05 08:01"), "b"),
                                   ("delete", local("2024-01-05 09:00"), "c")])
    assert (s.uptime_sec, s.start_by, s.stop_by) == (3600, "a", "c")


@pytest.mark.parametrize("middle,expected", [("setMetadata", 1), ("reset", 0)])
def test_ignored_and_unknown_verbs(spark, scratch, middle, expected):
    sessions, _ = run(spark, scratch, [("start", local("2024-01-05 09:00")), (middle, local("2024-01-05 09:30")),
                                       ("stop", local("2024-01-05 10:00"))])
    assert len(sessions) == expected


def test_unknown_verb_erases_open_session_and_lone_stop(spark, scratch):
    assert run(spark, scratch, [("start", local("2024-01-05 09:00")), ("reset", local("2024-01-05 09:30"))])[0] == []
    assert run(spark, scratch, [("stop", local("2024-01-05 09:00"))])[0] == []


def test_two_inserts(spark, scratch):
    (s,), days = run(spark, scratch, [("insert", local("2024-01-05 08:00:00"), "z"),
                                      ("insert", local("2024-01-05 08:00:02"), "a"),
                                      ("stop", local("2024-01-05 09:00"))])
    assert (s.uptime_sec, s.start_by, s.insert_by, s.insert_ts) == (3598, "a", "z", datetime(2024, 1, 5, 8, 0, 2))
    assert days == {"2024-01-05": 3598}


def test_several_days(spark, scratch):
    (s,), days = run(spark, scratch, [("start", local("2024-01-05 22:00")), ("stop", local("2024-01-08 01:30"))])
    assert (s.uptime_sec, s.uptime) == (185400, "2 day 3 hr 30 min 0 sec")
    assert days == {"2024-01-05": 7200, "2024-01-06": 86400, "2024-01-07": 86400, "2024-01-08": 5400}


def test_open_for_days_and_open_today(spark, scratch):
    (s,), days = run(spark, scratch, [("start", local("2024-01-08 18:00"))])
    assert (s.uptime_sec, s.stop_ts, s.last_action_ts) == (151200, None, datetime(2024, 1, 8, 18))
    assert days == {"2024-01-08": 21600, "2024-01-09": 86400, "2024-01-10": 43200}
    (s,), days = run(spark, scratch, [("start", local("2024-01-10 09:00"))])
    assert s.uptime_sec == 10800 and days == {"2024-01-10": 10800}


def test_midnight_stop_and_fractions(spark, scratch):
    _, days = run(spark, scratch, [("start", local("2024-01-05 23:00")), ("stop", local("2024-01-06 00:00"))])
    assert days == {"2024-01-05": 3600, "2024-01-06": 0}
    (s,), days = run(spark, scratch, [("start", local("2024-01-05 23:59:58.600000")),
                                      ("stop", local("2024-01-06 00:00:01.700000"))])
    assert s.uptime_sec == 3 and days == {"2024-01-05": 1, "2024-01-06": 1}


def test_daylight_saving_changes(spark, scratch):
    (s,), days = run(spark, scratch, [("start", utc("2024-03-10 09:30")), ("stop", utc("2024-03-10 10:30"))],
                     utc("2024-03-11 19:00"))
    assert (s.start_ts, s.stop_ts, s.uptime_sec) == (datetime(2024, 3, 10, 1, 30), datetime(2024, 3, 10, 3, 30), 7200)
    assert days == {"2024-03-10": 7200}
    (s,), _ = run(spark, scratch, [("start", utc("2024-11-03 07:30")), ("stop", utc("2024-11-03 10:30"))],
                  utc("2024-11-03 20:00"))
    assert (s.start_ts, s.stop_ts, s.uptime_sec) == (datetime(2024, 11, 3, 0, 30), datetime(2024, 11, 3, 2, 30), 7200)


def test_repeated_hour_swaps_order_and_goes_negative(spark, scratch):
    (s,), days = run(spark, scratch, [("start", utc("2024-11-03 08:45")), ("stop", utc("2024-11-03 09:15"))],
                     utc("2024-11-03 20:00"))
    assert (s.start_ts, s.stop_ts, s.uptime_sec) == (datetime(2024, 11, 3, 1, 45), None, 36900)
    assert days == {"2024-11-03": 36900}
    (s,), days = run(spark, scratch, [("start", utc("2024-11-03 08:45"))], utc("2024-11-03 09:15"))
    assert (s.uptime_sec, s.uptime) == (-1800, "-1 day -1 hr -30 min 0 sec")
    assert days == {"2024-11-03": -1800}


def test_null_name_and_rename(spark, scratch):
    (s,), days = run(spark, scratch, [("start", local("2024-01-05 09:00"), "a", None),
                                      ("stop", local("2024-01-05 10:30"), "b", None)])
    assert (s.instance_name, s.instance, s.uptime_sec) == (None, None, 5400)
    sessions, _ = run(spark, scratch, [("start", local("2024-01-10 09:00"), "a", "vm-1"),
                                       ("stop", local("2024-01-10 10:00"), "a", "vm-2")])
    assert [(s.instance_name, s.stop_ts, s.uptime_sec) for s in sessions] == [("vm-1", None, 10800)]


@pytest.mark.parametrize("order", [("stop", "start"), ("start", "stop")])
def test_same_instant_reads_start_then_stop(spark, scratch, order):
    t = local("2024-01-05 09:00")
    (s,), days = run(spark, scratch, [(order[0], t), (order[1], t)])
    assert (s.uptime_sec, s.stop_ts) == (0, datetime(2024, 1, 5, 9)) and days == {"2024-01-05": 0}


def test_records_after_as_of_are_ignored(spark, scratch):
    (s,), _ = run(spark, scratch, [("start", local("2024-01-10 09:00")), ("stop", local("2024-01-10 13:00"))])
    assert (s.stop_ts, s.uptime_sec) == (None, 10800)
