"""Checks on the raw logs: copies, unplaceable records, lateness, gaps between logs.

A record is identified by its log, ``logName``, ``insertId`` and
``timestamp``; rows equal in these are copies of one delivery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetclock.functions.columns import exact_seconds_between, wall_clock
from fleetclock.operators.events import MACHINE_RESOURCE_TYPE, OPERATION_DONE, events_with_status


def deduplicated(log: DataFrame, copies: str) -> DataFrame:
    """A log with one row per record (copies are identical rows), and how many there were in the column ``copies``."""
    keys = ["logName", "insertId", "timestamp"]
    rest = [F.first(F.col(f"`{c}`")).alias(c) for c in log.columns if c not in keys]
    return log.groupBy(*keys).agg(*rest, F.count(F.lit(1)).alias(copies)).select(*[F.col(f"`{c}`") for c in log.columns], copies)


#: Reasons a completed record cannot be placed in a machine history, in test order.
QUARANTINE_REASONS = (
    ("no_project", "project_id"),
    ("no_instance_id", "instance_id"),
    ("no_name", "instance_name"),
    ("no_verb", "event"),
)


def quarantine_reason(traced: DataFrame) -> DataFrame:
    """Traced events with ``reason``: the first failing check, NULL when placeable."""
    reason = None
    for label, column in QUARANTINE_REASONS:
        test = F.col(column).isNull()
        reason = F.when(test, F.lit(label)) if reason is None else reason.when(test, F.lit(label))
    blank_user = F.col("username").isNull() | (F.trim(F.col("username")) == F.lit(""))
    reason = reason.when(blank_user, F.lit("no_user"))
    return traced.withColumn("reason", reason)


def quarantined(traced: DataFrame) -> DataFrame:
    """Records set aside, with their reason."""
    return quarantine_reason(traced).where(F.col("reason").isNotNull()).select(
        "log", "insert_id", F.col("raw_ts").alias("ts"), "reason"
    )


def placeable(traced: DataFrame) -> DataFrame:
    """Records that pass every check, unchanged."""
    return quarantine_reason(traced).where(F.col("reason").isNull()).drop("reason")


def delivery_lag(audit: DataFrame, activity: DataFrame, late_after_sec: float = 3600.0) -> DataFrame:
    """Rows, late rows and largest lag per log and UTC day of the record time."""
    def rows(df: DataFrame, log: str) -> DataFrame:
        return df.select(F.lit(log).alias("log"), "timestamp", "receiveTimestamp")
    both = rows(audit, "audit").unionByName(rows(activity, "activity"))
    lag = exact_seconds_between("timestamp", "receiveTimestamp")
    return (
        both.withColumn("day", wall_clock("timestamp", "UTC").cast("date"))
        .withColumn("lag", lag)
        .groupBy("log", "day")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(F.col("lag") > F.lit(late_after_sec), 1)).alias("late_rows"),
            F.max("lag").alias("max_lag_sec"),
        )
    )


def reconcile_operations(audit: DataFrame, activity: DataFrame) -> DataFrame:
    """Per operation id: rows in each log and whether each log saw it finish."""
    a = audit.where(F.col("operation.id").isNotNull()).select(
        F.col("operation.id").alias("operation_id"),
        F.lit(1).alias("audit_row"), F.lit(0).alias("activity_row"),
        F.coalesce(F.col("operation.last") == F.lit(True), F.lit(False)).alias("audit_done"),
        F.lit(False).alias("activity_done"),
    )
    b = activity.where(F.col("jsonPayload.operation.id").isNotNull()).select(
        F.col("jsonPayload.operation.id").alias("operation_id"),
        F.lit(0).alias("audit_row"), F.lit(1).alias("activity_row"),
        F.lit(False).alias("audit_done"),
        F.coalesce(F.col("jsonPayload.event_type") == F.lit("GCE_OPERATION_DONE"), F.lit(False)).alias("activity_done"),
    )
    return a.unionByName(b).groupBy("operation_id").agg(
        F.sum("audit_row").cast("long").alias("audit_rows"),
        F.sum("activity_row").cast("long").alias("activity_rows"),
        F.max("audit_done").alias("audit_done"),
        F.max("activity_done").alias("activity_done"),
    )


def operation_durations(audit: DataFrame) -> DataFrame:
    """Time from an operation's first audit record to its last one."""
    ops = audit.where(F.col("operation.id").isNotNull())
    return (
        ops.groupBy(F.col("operation.id").alias("operation_id"))
        .agg(
            F.min(F.when(F.col("operation.first") == F.lit(True), F.col("timestamp"))).alias("first_ts"),
            F.min(F.when(F.col("operation.last") == F.lit(True), F.col("timestamp"))).alias("last_ts"),
            F.max("protopayload_auditlog.methodName").alias("method_name"),
        )
        .where(F.col("first_ts").isNotNull() & F.col("last_ts").isNotNull())
        .select("operation_id", "method_name", "first_ts", "last_ts",
                exact_seconds_between("first_ts", "last_ts").alias("duration_sec"))
    )


def failed_operations(traced: DataFrame) -> DataFrame:
    """Completed records carrying a non-zero error code, one row per record."""
    failed = traced.where(F.col("error_code").isNotNull() & (F.col("error_code") != F.lit(0)))
    return failed.select(
        "log", "insert_id", F.col("raw_ts").alias("ts"), "project_id", "instance_id", "event",
        F.col("error_code").alias("code"),
    ).dropDuplicates(["log", "insert_id", "ts"])


def operation_latency(activity: DataFrame) -> DataFrame:
    """Per operation id, the seconds from its first call record to its first completion record."""
    j = F.col("jsonPayload")
    first = lambda kind: F.min(F.when(j["event_type"] == kind, F.col("timestamp")))
    return activity.where(j["operation"]["id"].isNotNull()).groupBy(j["operation"]["id"].alias("operation_id")).agg(
        F.max(j["event_subtype"]).alias("event_subtype"), first("GCE_API_CALL").alias("called_ts"), first(OPERATION_DONE).alias("done_ts"),
    ).where("called_ts is not null and done_ts is not null").withColumn("latency_sec", exact_seconds_between("called_ts", "done_ts"))


def operation_history(audit: DataFrame, activity: DataFrame) -> DataFrame:
    """One row per machine operation, merged field by field from the records of both logs.

    Each text column is the largest value that any record of the operation
    has.  ``done_ts`` and ``failed`` come from completed records alone and are NULL without one.
    """
    audit = audit.where((F.col("resource.type") == MACHINE_RESOURCE_TYPE) & F.col("operation.id").isNotNull())
    activity = activity.where(F.col("jsonPayload.operation.id").isNotNull())
    # The normalizing steps keep no operation id, so it takes the place of the record id.
    records = events_with_status(audit.withColumn("insertId", F.col("operation.id")),
                                 activity.withColumn("insertId", F.col("jsonPayload.operation.id")))
    done = F.col("completed")
    return records.groupBy(F.col("insert_id").alias("operation_id")).agg(
        *[F.max(c).alias(c) for c in ("project_id", "instance_id", "instance_name", "username", "event")],
        F.min("raw_ts").alias("begun_ts"), F.min(F.when(done, F.col("raw_ts"))).alias("done_ts"),
        F.max(F.when(done, F.coalesce(F.col("error_code") != 0, F.lit(False)))).alias("failed"),
    ).where(F.col("event").isNotNull())
