"""From raw log records to one normalized event history.

A record counts when its operation completed: an audit record of a
``gce_instance`` resource whose ``operation.last`` is true, or an activity
record of type ``GCE_OPERATION_DONE``.  Both are flattened to the same
shape and concatenated; the same operation seen in both logs, and records
delivered twice, stay separate rows.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetclock.functions.columns import (
    LOCAL_ZONE,
    classify_action,
    instant_literal,
    text_after,
    verb_rank,
    wall_clock,
)

EVENT_COLUMNS = ("project_id", "instance_id", "instance_name", "username", "ts", "event")

#: Resource type of virtual machines in the audit log.
MACHINE_RESOURCE_TYPE = "gce_instance"
#: Activity-log event type of a finished operation.
OPERATION_DONE = "GCE_OPERATION_DONE"


def completed_audit(audit: DataFrame) -> DataFrame:
    """Audit records of machines whose operation finished; NULL fails the test."""
    return audit.where(
        (F.col("resource.type") == F.lit(MACHINE_RESOURCE_TYPE)) & (F.col("operation.last") == F.lit(True))
    )


def completed_activity(activity: DataFrame) -> DataFrame:
    """Activity records of finished operations; there is no resource-type test."""
    return activity.where(F.col("jsonPayload.event_type") == F.lit(OPERATION_DONE))


def cut_at(df: DataFrame, as_of: datetime | None) -> DataFrame:
    """Drop records stamped after ``as_of`` (instants are compared)."""
    if as_of is None:
        return df
    return df.where(F.col("timestamp") <= instant_literal(as_of))


def normalize_audit(audit: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Audit records as events, plus their origin columns."""
    p = F.col("protopayload_auditlog")
    return audit.select(
        F.col("resource.labels.project_id").alias("project_id"),
        F.col("resource.labels.instance_id").alias("instance_id"),
        text_after(p["resourceName"], "instances/").alias("instance_name"),
        p["authenticationInfo"]["principalEmail"].alias("username"),
        wall_clock("timestamp", zone).alias("ts"),
        text_after(p["methodName"], "instances.").alias("event"),
        F.lit("audit").alias("log"),
        F.col("insertId").alias("insert_id"),
        F.col("timestamp").alias("raw_ts"),
        p["status"]["code"].alias("error_code"),
        F.col("receiveTimestamp").alias("received"),
        F.coalesce(
            (F.col("resource.type") == F.lit(MACHINE_RESOURCE_TYPE)) & (F.col("operation.last") == F.lit(True)),
            F.lit(False),
        ).alias("completed"),
    )


def normalize_activity(activity: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Activity records as events, plus their origin columns."""
    j = F.col("jsonPayload")
    return activity.select(
        F.col("resource.labels.project_id").alias("project_id"),
        F.col("resource.labels.instance_id").alias("instance_id"),
        j["resource"]["name"].alias("instance_name"),
        j["actor"]["user"].alias("username"),
        wall_clock("timestamp", zone).alias("ts"),
        text_after(j["event_subtype"], "instances.").alias("event"),
        F.lit("activity").alias("log"),
        F.col("insertId").alias("insert_id"),
        F.col("timestamp").alias("raw_ts"),
        j["error"]["code"].alias("error_code"),
        F.col("receiveTimestamp").alias("received"),
        F.coalesce(j["event_type"] == F.lit(OPERATION_DONE), F.lit(False)).alias("completed"),
    )


def traced_events(audit: DataFrame, activity: DataFrame, as_of: datetime | None = None,
                  zone: str = LOCAL_ZONE) -> DataFrame:
    """Completed records of both logs as events, keeping log, record id, raw instant and error code."""
    a = normalize_audit(completed_audit(cut_at(audit, as_of)), zone)
    b = normalize_activity(completed_activity(cut_at(activity, as_of)), zone)
    return a.unionByName(b)


def events_with_status(audit: DataFrame, activity: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Every record of both logs as an event; ``completed`` tells whether it counts.

    Used where incomplete records still matter, e.g. to track the latest receipt time.
    """
    return normalize_audit(audit, zone).unionByName(normalize_activity(activity, zone))


def normalized_events(audit: DataFrame, activity: DataFrame, as_of: datetime | None = None,
                      zone: str = LOCAL_ZONE) -> DataFrame:
    """One event per completed record: machine, user, local wall-clock time and verb."""
    return traced_events(audit, activity, as_of, zone).select(*EVENT_COLUMNS)


def classified(events: DataFrame) -> DataFrame:
    """Events with their ``action``, ignored verbs removed, and the tie-break rank."""
    return (
        events.withColumn("action", classify_action("event"))
        .where(F.col("action") != F.lit("filter_out"))
        .withColumn("verb_rank", verb_rank("event"))
    )


#: Order of a machine's events: time, then verb rank, verb and user (NULLs first).
EVENT_ORDER = ("ts", "verb_rank", "event", "username")
