"""Analysis jobs over the event history, the session report and the daily report.

Every job takes the session, a folder of input tables and ``as_of`` (now
when not given).  Jobs built on the daily report read the session table
stored for the run, as the daily report itself does.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetclock.operators import activity, rollups
from fleetclock.operators import sessions as session_ops
from fleetclock.plans.run import Run

AsOf = datetime | str | None


def _run(spark: SparkSession, tables_dir: str, as_of: AsOf) -> Run:
    return Run.start(spark, tables_dir, as_of)


# -- from the daily report -----------------------------------------------------

def monthly_uptime(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Machine hours per machine and calendar month."""
    return rollups.monthly_uptime(_run(spark, tables_dir, as_of).daily())


def weekly_uptime(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Machine hours per machine and Monday-based week."""
    return rollups.weekly_uptime(_run(spark, tables_dir, as_of).daily())


def cumulative_uptime(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Running total of each machine's hours up to each reported day."""
    return rollups.cumulative_uptime(_run(spark, tables_dir, as_of).day_spans())


def rolling_7day_uptime(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Each machine's hours over the seven days ending on each reported day."""
    return rollups.rolling_7day_uptime(_run(spark, tables_dir, as_of).daily())


def uptime_by_project_day(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Machines running and machine hours per project and local day."""
    return rollups.uptime_by_project_day(_run(spark, tables_dir, as_of).daily())


# -- from the session report ---------------------------------------------------

def running_at_as_of(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Machines running at ``as_of``: since when, started by whom, for how long."""
    return rollups.running_at_as_of(_run(spark, tables_dir, as_of).sessions())


def instance_state_at(spark: SparkSession, tables_dir: str, as_of: AsOf = None,
                      at: str | None = None) -> DataFrame:
    """Which machines were running at local wall-clock time ``at`` (default: now) and since when."""
    run = _run(spark, tables_dir, as_of)
    when = F.lit(at).cast("timestamp_ntz") if at else run.now
    return rollups.instance_state_at(run.sessions(), when)


def uptime_by_user(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Sessions, machines and seconds per starting user or service account."""
    return rollups.uptime_by_user(_run(spark, tables_dir, as_of).sessions())


def restarts_per_day(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Starts per machine and local day, to spot flapping machines."""
    return rollups.restarts_per_day(_run(spark, tables_dir, as_of).sessions())


def stop_by_other_user(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Sessions stopped by someone other than their starter."""
    return rollups.stop_by_other_user(_run(spark, tables_dir, as_of).sessions())


def downtime_gaps(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Idle time between a session's stop and the machine's next start."""
    return rollups.downtime_gaps(_run(spark, tables_dir, as_of).sessions())


def longest_sessions(spark: SparkSession, tables_dir: str, as_of: AsOf = None, n: int = 100) -> DataFrame:
    """The ``n`` longest running periods across all machines."""
    return rollups.longest_sessions(_run(spark, tables_dir, as_of).sessions(), n)


def top_instances_by_uptime(spark: SparkSession, tables_dir: str, as_of: AsOf = None, k: int = 10) -> DataFrame:
    """The ``k`` machines with the most running time in each project."""
    return rollups.top_instances_by_uptime(_run(spark, tables_dir, as_of).sessions(), k)


def session_length_histogram(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Sessions per project in fixed length buckets."""
    return rollups.session_length_histogram(_run(spark, tables_dir, as_of).sessions())


def label_collisions(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Labels that name more than one machine."""
    return rollups.label_collisions(_run(spark, tables_dir, as_of).sessions())


def idle_instances(spark: SparkSession, tables_dir: str, as_of: AsOf = None, days: int = 30) -> DataFrame:
    """Machines never deleted and not started for ``days`` days: clean-up candidates."""
    run = _run(spark, tables_dir, as_of)
    collapsed = run.collapsed()
    sessions = session_ops.sessions_from_collapsed(collapsed, run.now)
    return rollups.idle_instances(session_ops.lifecycle(collapsed), sessions, run.now, days)


def instance_lifetime(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Lifetime of created-and-deleted machines next to the time they ran."""
    run = _run(spark, tables_dir, as_of)
    collapsed = run.collapsed()
    sessions = session_ops.sessions_from_collapsed(collapsed, run.now)
    return rollups.instance_lifetime(session_ops.lifecycle(collapsed), sessions)


# -- from the collapsed history -----------------------------------------------

def erased_sessions(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Starts that yield no session because an unknown verb follows them."""
    return rollups.erased_sessions(_run(spark, tables_dir, as_of).collapsed())


def orphan_stops(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Stops and deletions that close no session."""
    return rollups.orphan_stops(_run(spark, tables_dir, as_of).collapsed())


# -- from the event history ------------------------------------------------------

def machine_first_last_seen(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Inventory of machines: first and last event, event count, last verb."""
    return activity.machine_first_last_seen(_run(spark, tables_dir, as_of).events())


def user_activity_summary(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """What each user did: operations per verb, machines, first and last time."""
    return activity.user_activity_summary(_run(spark, tables_dir, as_of).events())


def operations_heatmap(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Operations by project, local weekday and hour."""
    return activity.operations_heatmap(_run(spark, tables_dir, as_of).events())


def project_verb_daily(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Operations per project, local day and verb."""
    return activity.project_verb_daily(_run(spark, tables_dir, as_of).events())


def null_key_events(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Events by which machine-key parts are missing."""
    return activity.null_key_events(_run(spark, tables_dir, as_of).events())


def unknown_verb_census(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Unknown verbs, each of which can erase a running session."""
    return activity.unknown_verb_census(_run(spark, tables_dir, as_of).events())


def renamed_instances(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Machine ids that appear under more than one name."""
    return activity.renamed_instances(_run(spark, tables_dir, as_of).events())


def approx_distinct_users(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Estimated distinct operators per project and month."""
    return activity.approx_distinct_users(_run(spark, tables_dir, as_of).events())


def approx_daily_active_machines(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Estimated distinct active machines per project and local day."""
    return activity.approx_daily_active_machines(_run(spark, tables_dir, as_of).events())
