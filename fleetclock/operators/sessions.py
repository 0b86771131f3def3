"""Running periods of machines from their event histories.

A machine is (project_id, instance_id, instance_name) with NULL parts equal.
Its events, with metadata edits removed, are ordered by wall-clock time and
the verb tie-break.  A row repeating the previous row's action is dropped
unless its verb is insert or delete.  Each remaining start followed by a
stop, or by nothing, is a running period; a start followed by an unknown
verb yields none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetclock.functions.columns import (
    MACHINE_COLUMNS,
    format_duration,
    hour_bucket,
    instance_label,
    machine_key,
    seconds_between,
)
from fleetclock.operators.events import EVENT_ORDER, classified
from fleetclock.operators.sequence import neighbours

SESSION_COLUMNS = (
    "project_id", "instance_id", "instance_name", "instance", "last_action_ts", "uptime", "uptime_sec",
    "start_by", "start_ts", "stop_by", "stop_ts", "insert_by", "insert_ts", "delete_by", "delete_ts",
)

HISTORY_COLUMNS = (
    "project_id", "instance_id", "instance_name", "seq", "username", "ts", "event", "action",
    "prev_action", "next_action", "next_ts", "next_username",
)


def lifecycle_maxima() -> dict[str, Column]:
    """Creator and deleter, each field a separate maximum over the machine's rows."""
    is_insert = F.col("event") == F.lit("insert")
    is_delete = F.col("event") == F.lit("delete")
    return {
        "insert_by": F.max(F.when(is_insert, F.col("username"))),
        "insert_ts": F.max(F.when(is_insert, F.col("ts"))),
        "delete_by": F.max(F.when(is_delete, F.col("username"))),
        "delete_ts": F.max(F.when(is_delete, F.col("ts"))),
    }


def sequenced(df: DataFrame, key: str, bucket: str, order: tuple[str, ...]) -> DataFrame:
    """``df`` hash-partitioned by (key, bucket), sorted along ``order``, and checkpointed.

    Both the per-bucket windows and their summaries read this one copy; the
    checkpoint keeps its partitioning and order, so neither needs another
    shuffle or sort, and it cuts the lineage in the cluster's shared folder.
    """
    return df.repartition(key, bucket).sortWithinPartitions(key, bucket, *order).checkpoint()


def collapsed_events(events: DataFrame, bucket_hours: int = 1) -> DataFrame:
    """Kept events with neighbours and lifecycle attribution.

    Each row carries ``machine`` (key struct), ``seq``, ``prev_action`` (the
    row before collapsing), ``next_username``/``next_ts``/``next_action``/
    ``next_event`` of the next kept row, and the machine-wide
    ``insert_by``/``insert_ts``/``delete_by``/``delete_ts``.
    """
    ev = (
        classified(events)
        .withColumn("machine", machine_key())
        .withColumn("bucket", hour_bucket("ts", bucket_hours))
    )
    ev = sequenced(ev, "machine", "bucket", EVENT_ORDER)
    with_prev = neighbours(ev, "machine", "bucket", EVENT_ORDER, prev=["action"])
    keep = (
        F.col("prev_action").isNull()
        | (F.col("action") != F.col("prev_action"))
        | F.coalesce(F.col("event").isin("insert", "delete"), F.lit(False))
    )
    kept = sequenced(with_prev.where(keep), "machine", "bucket", EVENT_ORDER)
    return neighbours(
        kept, "machine", "bucket", EVENT_ORDER,
        nxt=["username", "ts", "action", "event"], position="seq", key_max=lifecycle_maxima(),
    )


def event_history(collapsed: DataFrame) -> DataFrame:
    """A machine's ordered, collapsed action sequence with neighbouring actions."""
    return collapsed.select(*HISTORY_COLUMNS)


def sessions_from_collapsed(collapsed: DataFrame, now: Column) -> DataFrame:
    """Running periods; ``now`` (wall clock) closes open ones for their length."""
    is_start = F.col("action") == F.lit("start")
    closed = is_start & (F.col("next_action") == F.lit("stop"))
    still_open = is_start & F.col("next_action").isNull()
    uptime_sec = (
        F.when(closed, seconds_between("ts", "next_ts"))
        .when(still_open, seconds_between("ts", now))
    )
    return (
        collapsed.withColumn("uptime_sec", uptime_sec)
        .where(F.col("uptime_sec").isNotNull())
        .select(
            *MACHINE_COLUMNS,
            instance_label().alias("instance"),
            F.coalesce(F.when(closed, F.col("next_ts")), F.col("ts")).alias("last_action_ts"),
            format_duration("uptime_sec").alias("uptime"),
            F.col("uptime_sec").cast("long").alias("uptime_sec"),
            F.col("username").alias("start_by"),
            F.col("ts").alias("start_ts"),
            F.when(closed, F.col("next_username")).alias("stop_by"),
            F.when(closed, F.col("next_ts")).alias("stop_ts"),
            "insert_by", "insert_ts", "delete_by", "delete_ts",
        )
    )


def endpoints(collapsed: DataFrame, now: Column) -> DataFrame:
    """Every kept event with ``start_by``/``start_ts`` (its own, if it opens a session),
    ``stop_by``/``stop_ts`` (the next kept event's, if that closes it) and ``uptime_sec``."""
    is_start = F.col("action") == F.lit("start")
    closed = is_start & (F.col("next_action") == F.lit("stop"))
    still_open = is_start & F.col("next_action").isNull()
    return collapsed.select(
        *MACHINE_COLUMNS, "seq", "ts", "event", "action", "next_action",
        F.when(is_start, F.col("username")).alias("start_by"),
        F.when(is_start, F.col("ts")).alias("start_ts"),
        F.when(closed, F.col("next_username")).alias("stop_by"),
        F.when(closed, F.col("next_ts")).alias("stop_ts"),
        F.when(closed, seconds_between("ts", "next_ts")).when(still_open, seconds_between("ts", now))
        .cast("long").alias("uptime_sec"),
    )


def sessions(events: DataFrame, now: Column, bucket_hours: int = 1) -> DataFrame:
    """The session report from normalized events."""
    return sessions_from_collapsed(collapsed_events(events, bucket_hours), now)


def lifecycle(collapsed: DataFrame) -> DataFrame:
    """One row per machine: creator, deleter and their times, and kept-event count."""
    return (
        collapsed.groupBy(*MACHINE_COLUMNS)
        .agg(*[agg.alias(n) for n, agg in lifecycle_maxima().items()], F.count(F.lit(1)).alias("events"))
        .select(*MACHINE_COLUMNS, "insert_by", "insert_ts", "delete_by", "delete_ts", "events")
    )
