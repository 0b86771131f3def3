"""Jobs that check the raw logs before they feed the reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetclock.operators import quality
from fleetclock.plans.run import Run
from fleetclock.sources import logs as log_sources
from fleetclock.sources.tables import unused_name


def dedupe_log_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records delivered more than once: every record with its number of copies.

    The deduplicated logs (one row per record with all its columns, and its
    number of ``copies``) are written under ``dedup/audit_log`` and
    ``dedup/activity_log`` of the run, and the result is read from them.
    """
    run = Run.start(spark, tables_dir)
    records = []
    for log, name in (("audit", log_sources.AUDIT_LOG), ("activity", log_sources.ACTIVITY_LOG)):
        rows = log_sources.all_columns(spark, tables_dir, name)
        copies = unused_name("copies", rows.columns)
        stored = run.store(quality.deduplicated(rows, copies), f"dedup/{name}")
        records.append(stored.select(F.lit(log).alias("log"), F.col("logName").alias("log_name"), F.col("insertId").alias("insert_id"),
                                     F.col("timestamp").alias("ts"), F.col(copies).alias("copies")))
    return records[0].unionByName(records[1])


def quarantine_log_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed records that cannot be placed in a machine history, with the reason.

    Quarantined rows are written to their own table; the placeable rows are
    written, unchanged, to ``placeable_events``.
    """
    run = Run.start(spark, tables_dir)
    traced = run.traced_events(cut=False)
    run.store(quality.placeable(traced), "placeable_events")
    return run.store(quality.quarantined(traced), "quarantine")


def log_delivery_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per log and UTC day: rows, rows over an hour late, and the largest lag."""
    audit, activity = Run.start(spark, tables_dir).raw_logs()
    return quality.delivery_lag(audit, activity)


def log_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Operations matched across the two logs, to see which one misses a finish."""
    audit, activity = Run.start(spark, tables_dir).raw_logs()
    return quality.reconcile_operations(audit, activity)


def operation_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long each long-running operation took, first to last audit record."""
    audit, _ = Run.start(spark, tables_dir).raw_logs()
    return quality.operation_durations(audit)


def failed_operations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed operations that ended in an error yet count as done in the reports."""
    return quality.failed_operations(Run.start(spark, tables_dir).traced_events(cut=False))


def session_start_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long each operation took from its call to its completion in the activity log."""
    return quality.operation_latency(Run.start(spark, tables_dir).raw_logs()[1])


def operation_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record per machine operation, merged from both logs."""
    return quality.operation_history(*Run.start(spark, tables_dir).raw_logs())
