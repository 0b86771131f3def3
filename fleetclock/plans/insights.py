"""Jobs that learn from the reports: identities, forecasts, anomalies, stop schedules."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetclock.operators import identity, intervals, modeling, profiles, rollups
from fleetclock.plans.run import Run

AsOf = datetime | str | None


def machine_identity_components(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Group machine names and ids linked through renames and reused names into identities."""
    return identity.identity_components(Run.start(spark, tables_dir, as_of).events())


def forecast_project_uptime(spark: SparkSession, tables_dir: str, as_of: AsOf = None,
                            horizon_days: int = 28) -> DataFrame:
    """Each project's daily machine hours for the next ``horizon_days`` days, with a spread."""
    run = Run.start(spark, tables_dir, as_of)
    return modeling.forecast_project_hours(rollups.uptime_by_project_day(run.daily()), run.today, horizon_days)


def anomalous_uptime_days(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Machine-days far from the machine's usual running hours: forgotten or runaway machines."""
    run = Run.start(spark, tables_dir, as_of)
    return modeling.anomalous_days(run.day_spans(), run.now)


def idle_shutdown_schedule(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Per machine, the daily stop window that would have saved the most hours in which operators leave it alone."""
    run = Run.start(spark, tables_dir, as_of)
    sessions, acts = run.stored_sessions(), run.events().where(F.col("username").isNotNull())
    return modeling.idle_stop_schedule(
        intervals.weekly_hours(sessions, run.now), intervals.weekly_hours(sessions, run.now, acts), sessions)


def unusual_operator_activity(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Operations that depart from their account's usual machines, verbs and hours, to catch misused accounts."""
    return modeling.unusual_operations(Run.start(spark, tables_dir, as_of).events())


def machine_usage_profiles(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """A few typical weeks, such as office hours or nights, and the one that each machine follows, for schedules and sizing."""
    run = Run.start(spark, tables_dir, as_of)
    return profiles.usage_profiles(run.stored_sessions(), run.now)
