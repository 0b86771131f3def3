"""Reports derived from the session and daily tables.

Grouping is on the machine key with NULL parts equal, which ``groupBy``
gives directly.  Aggregations combine partially before the shuffle, so a
machine or project that holds many rows does not load one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetclock.functions.columns import (
    MACHINE_COLUMNS,
    hour_bucket,
    instance_label,
    machine_key,
    seconds_between,
)
from fleetclock.operators.sequence import neighbours
from fleetclock.operators.sessions import sequenced
from fleetclock.operators.topk import top_k_per_group

# -- daily rollups -------------------------------------------------------------


def monthly_uptime(daily: DataFrame) -> DataFrame:
    """Hours per machine and calendar month."""
    return (
        daily.withColumn("month", F.trunc("dt", "month"))
        .groupBy(*MACHINE_COLUMNS, "month")
        .agg(F.count(F.lit(1)).alias("days"), F.sum("uptime_hr").alias("uptime_hr"))
        .select(*MACHINE_COLUMNS, instance_label().alias("instance"), "month", "days", "uptime_hr")
    )


def weekly_uptime(daily: DataFrame) -> DataFrame:
    """Hours per machine and week; a week starts on the Monday on or before a date."""
    return (
        daily.withColumn("week", F.trunc("dt", "week"))
        .groupBy(*MACHINE_COLUMNS, "week")
        .agg(F.count(F.lit(1)).alias("days"), F.sum("uptime_hr").alias("uptime_hr"))
    )


def _day_number(dt: Column | str) -> Column:
    return F.datediff(F.col(dt) if isinstance(dt, str) else dt, F.lit("1970-01-01").cast("date"))


def cumulative_uptime(spans: DataFrame) -> DataFrame:
    """Running total of a machine's hours up to each reported day.

    ``spans`` comes from ``daily.day_spans``.  Totals are carried from span to span, and only
    then is each span listed day by day, so the days themselves are neither shuffled nor sorted.
    """
    w = Window.partitionBy(machine_key()).orderBy("first_dt").rowsBetween(Window.unboundedPreceding, -1)
    length = F.datediff("last_dt", "first_dt") + 1
    before = F.coalesce(F.sum(F.col("seconds") * length).over(w), F.lit(0))
    days = spans.withColumn("before", before).withColumn("dt", F.explode(F.sequence("first_dt", "last_dt")))
    total = F.col("before") + F.col("seconds") * (F.datediff("dt", "first_dt") + 1)
    return days.select(*MACHINE_COLUMNS, "dt", (total / F.lit(3600)).alias("cum_uptime_hr"))


def rolling_7day_uptime(daily: DataFrame) -> DataFrame:
    """A machine's hours over the seven days ending on each reported day."""
    w = Window.partitionBy(machine_key()).orderBy(_day_number("dt")).rangeBetween(-6, 0)
    return daily.select(*MACHINE_COLUMNS, "dt", F.sum("uptime_hr").over(w).alias("uptime_hr_7d"))


def uptime_by_project_day(daily: DataFrame) -> DataFrame:
    """Machines running and their total hours per project and day."""
    return daily.groupBy("project_id", "dt").agg(
        F.count(F.lit(1)).alias("machines"), F.sum("uptime_hr").alias("uptime_hr")
    )


# -- session rollups -------------------------------------------------------------


def running_at_as_of(sessions: DataFrame) -> DataFrame:
    """Open sessions: who started them, when, and for how long so far."""
    return sessions.where(F.col("stop_ts").isNull()).select(
        *MACHINE_COLUMNS, "instance", "start_ts", "start_by", F.col("uptime_sec").alias("running_sec")
    )


def instance_state_at(sessions: DataFrame, at: Column) -> DataFrame:
    """Per machine with any session: running at wall-clock time ``at``, and since when."""
    covers = (F.col("start_ts") <= at) & (F.col("stop_ts").isNull() | (at < F.col("stop_ts")))
    return sessions.groupBy(*MACHINE_COLUMNS).agg(
        F.coalesce(F.max(covers), F.lit(False)).alias("running"),
        F.max(F.when(covers, F.col("start_ts"))).alias("since"),
    )


def uptime_by_user(sessions: DataFrame) -> DataFrame:
    """Sessions, distinct machines and total seconds per starter."""
    return sessions.groupBy("start_by").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_distinct(machine_key()).alias("machines"),
        F.sum("uptime_sec").alias("total_sec"),
    )


def restarts_per_day(sessions: DataFrame) -> DataFrame:
    """Starts per machine and start date, how many closed, and their seconds."""
    return (
        sessions.withColumn("dt", F.to_date("start_ts"))
        .groupBy(*MACHINE_COLUMNS, "dt")
        .agg(
            F.count(F.lit(1)).alias("starts"),
            F.count("stop_ts").alias("closed"),
            F.sum("uptime_sec").alias("uptime_sec"),
        )
    )


def stop_by_other_user(sessions: DataFrame) -> DataFrame:
    """Sessions stopped by someone other than their starter (exact text)."""
    return sessions.where(
        F.col("start_by").isNotNull() & F.col("stop_by").isNotNull() & (F.col("start_by") != F.col("stop_by"))
    ).select(*MACHINE_COLUMNS, "start_ts", "start_by", "stop_by", "uptime_sec")


def downtime_gaps(sessions: DataFrame, bucket_hours: int = 24) -> DataFrame:
    """Idle time between a closed session's stop and the machine's next start."""
    s = sessions.select(*MACHINE_COLUMNS, "start_ts", "stop_ts").withColumn("machine", machine_key()) \
        .withColumn("bucket", hour_bucket("start_ts", bucket_hours))
    s = sequenced(s, "machine", "bucket", ("start_ts",))
    paired = neighbours(s, "machine", "bucket", ["start_ts"], nxt=["start_ts"])
    return paired.where(F.col("stop_ts").isNotNull() & F.col("next_start_ts").isNotNull()).select(
        *MACHINE_COLUMNS, "stop_ts", "next_start_ts",
        seconds_between("stop_ts", "next_start_ts").alias("gap_sec"),
    )


def longest_sessions(sessions: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` longest sessions with their rank.

    ``orderBy(...).limit(n)`` plans as a distributed top-k: each task keeps
    its best ``n`` and only those are merged.
    """
    order = [
        F.col("uptime_sec").desc(), F.col("start_ts").asc_nulls_first(),
        F.col("project_id").asc_nulls_first(), F.col("instance_id").asc_nulls_first(),
        F.col("instance_name").asc_nulls_first(),
    ]
    top = sessions.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        *MACHINE_COLUMNS, "start_ts", "stop_ts", "start_by", "uptime_sec",
    )


def top_instances_by_uptime(sessions: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` machines with the most running time in each project."""
    totals = sessions.groupBy(*MACHINE_COLUMNS).agg(F.sum("uptime_sec").alias("total_sec"))
    order = [F.col("total_sec").desc(), F.col("instance_id").asc_nulls_last(),
             F.col("instance_name").asc_nulls_last()]
    ranked = top_k_per_group(totals, ["project_id"], order, k, rank_col="rank")
    return ranked.select(
        "project_id", F.col("rank").cast("int").alias("rank"), "instance_id", "instance_name",
        instance_label().alias("instance"), "total_sec",
    )


#: Session length buckets: label and exclusive upper bound in seconds, in order.
LENGTH_BUCKETS = (("negative", 0), ("<1m", 60), ("<1h", 3600), ("<1d", 86400), ("<7d", 604800))
LONGEST_BUCKET = ">=7d"


def session_length_histogram(sessions: DataFrame) -> DataFrame:
    """Sessions and open sessions per project and length bucket."""
    s = F.col("uptime_sec")
    label = F.when(s < LENGTH_BUCKETS[0][1], F.lit(LENGTH_BUCKETS[0][0]))
    for name, bound in LENGTH_BUCKETS[1:]:
        label = label.when(s < bound, F.lit(name))
    label = label.otherwise(F.lit(LONGEST_BUCKET))
    return sessions.withColumn("bucket", label).groupBy("project_id", "bucket").agg(
        F.count(F.lit(1)).alias("sessions"), F.count(F.when(F.col("stop_ts").isNull(), 1)).alias("open"),
    )


def label_collisions(sessions: DataFrame) -> DataFrame:
    """Labels carried by sessions of two or more machines."""
    return (
        sessions.where(F.col("instance").isNotNull())
        .groupBy("instance")
        .agg(F.count_distinct(machine_key()).alias("machines"))
        .where(F.col("machines") >= 2)
    )


def _per_machine_sessions(sessions: DataFrame) -> DataFrame:
    return sessions.groupBy(*MACHINE_COLUMNS).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("uptime_sec").alias("uptime_sec"),
        F.max("start_ts").alias("last_start_ts"),
        F.max("stop_ts").alias("last_stop_ts"),
        F.max(F.col("stop_ts").isNull()).alias("has_open"),
    )


def _join_machine(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    """Join two per-machine tables on the machine key, NULL parts equal."""
    r = right.withColumn("machine", machine_key()).drop(*MACHINE_COLUMNS)
    return left.withColumn("machine", machine_key()).join(r, "machine", how).drop("machine")


def idle_instances(lifecycle: DataFrame, sessions: DataFrame, now: Column, days: int = 30) -> DataFrame:
    """Machines never deleted, with no open session and no start in the last ``days`` days."""
    alive = lifecycle.where(F.col("delete_ts").isNull()).select(*MACHINE_COLUMNS)
    per = _per_machine_sessions(sessions)
    cutoff = F.timestamp_add("DAY", F.lit(-days), now)
    joined = _join_machine(alive, per, "left")
    return joined.where(
        ~F.coalesce(F.col("has_open"), F.lit(False))
        & (F.col("last_start_ts").isNull() | (F.col("last_start_ts") <= cutoff))
    ).select(*MACHINE_COLUMNS, "last_start_ts", "last_stop_ts")


def instance_lifetime(lifecycle: DataFrame, sessions: DataFrame) -> DataFrame:
    """For created and deleted machines: lifetime next to total running time."""
    ended = lifecycle.where(F.col("insert_ts").isNotNull() & F.col("delete_ts").isNotNull()).select(
        *MACHINE_COLUMNS, "insert_ts", "delete_ts"
    )
    per = _per_machine_sessions(sessions).select(*MACHINE_COLUMNS, "sessions", "uptime_sec")
    joined = _join_machine(ended, per, "left")
    return joined.select(
        *MACHINE_COLUMNS, "insert_ts", "delete_ts",
        seconds_between("insert_ts", "delete_ts").alias("lifetime_sec"),
        F.coalesce(F.col("uptime_sec"), F.lit(0)).cast("long").alias("uptime_sec"),
        F.coalesce(F.col("sessions"), F.lit(0)).cast("long").alias("sessions"),
    )


# -- collapsed-history checks ----------------------------------------------------


def erased_sessions(collapsed: DataFrame) -> DataFrame:
    """Starts whose next kept event is an unknown verb, so they yield no session."""
    return collapsed.where((F.col("action") == "start") & (F.col("next_action") == "OTHER")).select(
        *MACHINE_COLUMNS,
        F.col("ts").alias("start_ts"),
        F.col("username").alias("start_by"),
        F.col("next_event").alias("next_event"),
        F.col("next_ts").alias("next_ts"),
    )


def orphan_stops(collapsed: DataFrame) -> DataFrame:
    """Stops and deletions that close nothing: first kept row, or not right after a start.

    The kept row before a kept row always has the same action as the row
    right before it in the uncollapsed sequence, so ``prev_action`` decides.
    """
    orphan = (F.col("action") == "stop") & (
        F.col("prev_action").isNull() | (F.col("prev_action") != "start")
    )
    return collapsed.where(orphan).select(*MACHINE_COLUMNS, "ts", "username", "event")
