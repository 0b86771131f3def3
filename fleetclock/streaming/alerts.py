"""Alerts for machines that were left running, from logs that stream in.

Whether a session has run too long depends on the clock as well as on the log,
so every run compares the long sessions of the moment with the notices given so
far, whether or not new records came.  Run it every few minutes: a session gets its notice
when it is due, once, and loses it if late records show that it was
shorter.  Notices are only added, each run's in one write, so a stopped run is made up by the next.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetclock.functions.columns import MACHINE_COLUMNS, machine_key
from fleetclock.session import apply_settings, resolve_as_of, run_dir
from fleetclock.sources.tables import read_stored
from fleetclock.streaming.sessions import SessionStore

_NOTICES = ("machine struct<project_id: string, instance_id: string, instance_name: string>, start_ts timestamp_ntz, "
            "notice string, noticed_at timestamp")


def runaway_sessions(sessions: DataFrame, hours: int) -> DataFrame:
    """Sessions of at least ``hours``, and the wall-clock time at which each became that long."""
    return sessions.where(F.col("uptime_sec") >= hours * 3600).select(
        *MACHINE_COLUMNS, "start_ts", "start_by", F.timestamp_add("HOUR", F.lit(hours), "start_ts").alias("alert_ts"),
        F.col("stop_ts").isNull().alias("still_running"))


def notices(spark: SparkSession, path: str) -> DataFrame:
    """Every notice given so far: ``raised`` or ``withdrawn``, by machine and session start."""
    stored = read_stored(spark, path, _NOTICES)
    return spark.createDataFrame([], _NOTICES) if stored is None else stored


def give_notices(alerts: DataFrame, path: str) -> None:
    """Raise alerts that have no notice yet and withdraw those that are gone."""
    key = ["machine", "start_ts"]
    last = notices(alerts.sparkSession, path).groupBy(*key).agg(F.max_by("notice", "noticed_at").alias("last"))
    standing = last.where("last = 'raised'").select(*key, F.lit(True).alias("standing"))
    due = alerts.select(machine_key().alias("machine"), "start_ts", F.lit(True).alias("due"))
    change = F.when(F.col("standing").isNull(), "raised").when(F.col("due").isNull(), "withdrawn")
    due.join(standing, key, "full").select(*key, change.alias("notice"), F.current_timestamp().alias("noticed_at")).where(
        "notice IS NOT NULL").write.mode("append").parquet(path)


def stream_runaway_alerts(spark: SparkSession, tables_dir: str, as_of: datetime | str | None = None, hours: int = 24,
                          store_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """Sessions that have run for ``hours`` or longer at ``as_of`` (default: now), each alerted once.

    Records are consumed from both log streams first; a rerun with the same ``store_dir`` goes on after
    the last one.  Notices to send on are added under ``alerts`` in that folder.
    """
    apply_settings(spark)
    store = SessionStore(spark, store_dir or run_dir(spark, "session-store")).follow(tables_dir, max_files)
    alerts = runaway_sessions(store.sessions(resolve_as_of(as_of)), hours).checkpoint()
    give_notices(alerts, store.path("alerts"))
    return alerts
