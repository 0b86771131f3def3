"""Spark session settings and run-wide parameters.

Every job in this package computes wall-clock times with explicit zone
conversions, so the session zone is pinned to UTC.  The shared folder for
tables a job materializes is the cluster's checkpoint directory.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

#: Settings every job relies on.  AQE re-plans shuffles at run time and
#: splits skewed join partitions; the UTC zone makes instant <-> wall-clock
#: conversions exact.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


#: Settings fixed when the context starts: checkpoint files of DataFrames
#: that are no longer referenced are removed, so long-lived sessions do not
#: fill the shared folder.
CONTEXT_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "fleetclock", **extra: str) -> SparkSession:
    """Create or reuse a session configured for the jobs in this package."""
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    for key, value in CONTEXT_SETTINGS.items():
        builder = builder.config(key, value)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_SETTINGS, **extra}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_settings(spark)
    return spark


def apply_settings(spark: SparkSession) -> None:
    """Apply the runtime settings to an existing session (no restart needed)."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)


def resolve_as_of(as_of: datetime | str | None) -> datetime:
    """One zone-aware instant for a whole run; ``None`` means now."""
    if as_of is None:
        return datetime.now(timezone.utc)
    if isinstance(as_of, str):
        as_of = datetime.fromisoformat(as_of.replace("Z", "+00:00"))
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=timezone.utc)
    return as_of.astimezone(timezone.utc)


def shared_dir(spark: SparkSession) -> str:
    """Folder shared by all executors where jobs may write tables.

    This is the checkpoint directory the cluster names.  Only a local
    session without one gets a fresh folder of its own, because a local
    master has no other machines that would need to see it.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder all executors share")
    folder = tempfile.mkdtemp(prefix="fleetclock-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir() or folder


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder under the shared folder for one run of one job."""
    base = shared_dir(spark)
    if base.startswith("file:"):
        base = base[len("file:"):]
    return os.path.join(base, "runs", f"{name}-{uuid.uuid4().hex[:12]}")
