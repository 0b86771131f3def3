"""Split running periods across the local calendar days they touch.

A period covers every date from its start date to its stop date, or to
today when still open.  The first day gets the seconds from the start to
the next midnight, the last day those from midnight to the stop (or to now),
and days in between 86400.  A period that starts today, or starts and stops
on the same date, puts its whole length on that day.  Seconds are whole and
truncated; the hours of a machine-day are the sum of its seconds / 60 / 60.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetclock.functions.columns import (
    MACHINE_COLUMNS,
    SECONDS_PER_DAY,
    instance_label,
    midnight,
    seconds_between,
)

DAILY_COLUMNS = ("project_id", "instance_id", "instance_name", "instance", "dt", "uptime_hr")

#: Machine-days that one task lists when they are stored by day.
ROWS_PER_TASK = 500_000


def session_days(sessions: DataFrame, now: Column) -> DataFrame:
    """One row per session and covered date with the seconds it ran that day."""
    today = now.cast("date")
    d0 = F.to_date("start_ts")
    stop_day = F.to_date("stop_ts")
    d1 = F.coalesce(stop_day, today)
    first_sec = seconds_between("start_ts", midnight(F.date_add(d0, 1)))
    last_sec = F.when(F.col("stop_ts").isNull(), seconds_between(midnight(today), now)).otherwise(
        seconds_between(midnight(stop_day), "stop_ts")
    )
    days = F.when(d0 <= d1, F.sequence(d0, d1))
    exploded = sessions.select(
        *MACHINE_COLUMNS, "start_ts", "stop_ts", "uptime_sec",
        d0.alias("d0"), d1.alias("d1"), stop_day.alias("stop_day"),
        first_sec.alias("first_sec"), last_sec.alias("last_sec"),
        F.explode(days).alias("dt"),
    )
    whole = (F.col("d0") == today) | F.coalesce(F.col("d0") == F.col("stop_day"), F.lit(False))
    seconds = (
        F.when(whole, F.col("uptime_sec"))
        .when(F.col("dt") == F.col("d0"), F.col("first_sec"))
        .when(F.col("dt") == F.col("d1"), F.col("last_sec"))
        .otherwise(F.lit(SECONDS_PER_DAY).cast("long"))
    )
    return exploded.select(*MACHINE_COLUMNS, "start_ts", "stop_ts", "dt", seconds.cast("long").alias("seconds"))


def session_day_detail(sessions: DataFrame, now: Column) -> DataFrame:
    """Every session and covered date with its numbers from both ends and the seconds rules.

    ``day_from_start`` and ``day_from_end`` are 1 on the first and last day;
    they come from date arithmetic, since a session covers consecutive dates.
    """
    today = now.cast("date")
    d0 = F.to_date("start_ts")
    d1 = F.coalesce(F.to_date("stop_ts"), today)
    first_sec = seconds_between("start_ts", midnight(F.date_add(d0, 1)))
    last_sec = F.when(F.col("stop_ts").isNull(), seconds_between(midnight(today), now)).otherwise(
        seconds_between(midnight(F.to_date("stop_ts")), "stop_ts"))
    days = session_days(sessions, now)
    return days.select(
        *MACHINE_COLUMNS, "start_ts", "stop_ts", "dt",
        (F.datediff("dt", d0) + 1).alias("day_from_start"),
        (F.datediff(d1, "dt") + 1).alias("day_from_end"),
        first_sec.alias("first_dt_sec"), last_sec.alias("last_dt_sec"), "seconds",
    )


def day_spans(sessions: DataFrame, now: Column) -> DataFrame:
    """The machine-days of ``daily_uptime`` as spans: ``seconds`` on each date from ``first_dt`` to ``last_dt``.

    Full days inside one session are a single row, however many they are.
    """
    d0, d1 = F.to_date("start_ts"), F.coalesce(F.to_date("stop_ts"), now.cast("date"))
    edges = session_days(sessions, now).where((F.col("dt") == d0) | (F.col("dt") == d1)).groupBy(*MACHINE_COLUMNS, "dt").agg(
        F.sum("seconds").alias("seconds"))
    inner = sessions.where(F.datediff(d1, d0) >= 2).select(
        *MACHINE_COLUMNS, F.date_add(d0, 1).alias("first_dt"), F.date_sub(d1, 1).alias("last_dt"),
        F.lit(SECONDS_PER_DAY).cast("long").alias("seconds"))
    return edges.select(*MACHINE_COLUMNS, F.col("dt").alias("first_dt"), F.col("dt").alias("last_dt"), "seconds").unionByName(inner)


def listed_days(spans: DataFrame) -> DataFrame:
    """The rows of ``daily_uptime``, from ``day_spans``."""
    return spans.select(*MACHINE_COLUMNS, F.explode(F.sequence("first_dt", "last_dt")).alias("dt"), "seconds").select(
        *MACHINE_COLUMNS, instance_label().alias("instance"), "dt", (F.col("seconds") / F.lit(60) / F.lit(60)).alias("uptime_hr"))


def daily_by_week(spans: DataFrame) -> DataFrame:
    """The rows of ``daily_uptime`` with each day in one task, or in a few if it has very many, for storing them by day.

    Spans are dealt out by week and listed day by day afterwards, so a full day is no row of its own in the
    shuffle.  The number of tasks follows the number of rows.
    """
    week = lambda day: F.floor(F.datediff(day, F.lit("1970-01-01").cast("date")) / 7)
    rows, weeks = spans.agg(F.sum(F.datediff("last_dt", "first_dt") + 1), F.max(week("last_dt")) - F.min(week("first_dt")) + 1).first()
    tasks, shares = (rows or 0) // ROWS_PER_TASK + 1, (rows or 0) // (weeks or 1) // ROWS_PER_TASK + 1
    start = F.date_add(F.lit("1970-01-01").cast("date"), (F.col("week") * 7).cast("int"))
    pieces = spans.withColumn("week", F.explode(F.sequence(week("first_dt"), week("last_dt")))).select(
        *MACHINE_COLUMNS, "week", F.greatest("first_dt", start).alias("first_dt"), F.least("last_dt", F.date_add(start, 6)).alias("last_dt"), "seconds")
    dealt = pieces.repartition(tasks, "week", F.pmod(F.xxhash64(*MACHINE_COLUMNS), F.lit(shares)))
    return listed_days(dealt).sortWithinPartitions("dt", *MACHINE_COLUMNS)


def daily_uptime(sessions: DataFrame, now: Column) -> DataFrame:
    """Hours each machine ran on each local date; no rounding, no zero fill.

    A machine's sessions never overlap, so a day strictly inside a session
    belongs to that session alone and is a full 86400 seconds.  Only the
    first and last day of each session can meet another session's edge;
    just those rows are summed per (machine, day), and the inner days skip
    the shuffle.
    """
    days = session_days(sessions, now)
    edge = (F.col("dt") == F.to_date("start_ts")) | (F.col("dt") == F.coalesce(F.to_date("stop_ts"), now.cast("date")))
    edges = days.where(edge).groupBy(*MACHINE_COLUMNS, "dt").agg(F.sum("seconds").alias("seconds"))
    inner = days.where(~edge).select(*MACHINE_COLUMNS, "dt", "seconds")
    return edges.unionByName(inner).select(
        *MACHINE_COLUMNS,
        instance_label().alias("instance"),
        "dt",
        (F.col("seconds") / F.lit(60) / F.lit(60)).alias("uptime_hr"),
    )
