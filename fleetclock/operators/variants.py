"""Comparisons and variants of the session report."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetclock.functions.columns import MACHINE_COLUMNS, machine_key

#: Columns that tell whether a session was corrected; lengths of open sessions grow by themselves.
REPORTED = ("start_by", "stop_by", "stop_ts", "insert_by", "insert_ts", "delete_by", "delete_ts")
NAMES = ("start_by", "stop_by", "insert_by", "delete_by")


def session_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Sessions that only one of two reports has, or that differ in more than the length of an open session.

    Sessions match by machine (NULL parts equal) and start time.
    """
    def side(report: DataFrame, name: str) -> DataFrame:
        return report.select(machine_key().alias("machine"), "start_ts", F.struct(*REPORTED).alias(f"{name}_facts"),
                             F.col("stop_ts").alias(f"{name}_stop_ts"), F.col("uptime_sec").alias(f"{name}_uptime_sec"))

    change = (F.when(F.col("old_facts").isNull(), "added").when(F.col("new_facts").isNull(), "removed")
              .when(~F.col("old_facts").eqNullSafe(F.col("new_facts")), "changed"))
    return side(old, "old").join(side(new, "new"), ["machine", "start_ts"], "full").withColumn("change", change).where(
        F.col("change").isNotNull()).select(
        *[F.col("machine")[c].alias(c) for c in MACHINE_COLUMNS], "start_ts", "change",
        "old_stop_ts", "new_stop_ts", "old_uptime_sec", "new_uptime_sec")


def uptime_gain(reported: DataFrame, full: DataFrame) -> DataFrame:
    """Seconds per machine in two sets of sessions, and how many more the second has."""
    sums = reported.withColumn("set", F.lit("reported")).unionByName(full.withColumn("set", F.lit("full"))).groupBy(*MACHINE_COLUMNS).agg(
        *[F.coalesce(F.sum(F.when(F.col("set") == s, F.col("uptime_sec"))), F.lit(0)).alias(f"{s}_sec") for s in ("reported", "full")])
    return sums.withColumn("missed_sec", F.col("full_sec") - F.col("reported_sec"))


def name_splits(events: DataFrame, reported: DataFrame, joined: DataFrame) -> DataFrame:
    """Seconds per machine id in sessions paired by name and in sessions paired whatever the name, and the number of names."""
    machine = ["project_id", "instance_id"]
    names = events.groupBy(*machine).agg(F.count_distinct("instance_name").alias("names"))
    total = lambda wanted: F.coalesce(F.sum(F.when(F.col("set") == wanted, F.col("uptime_sec"))), F.lit(0))
    sums = reported.withColumn("set", F.lit("reported")).unionByName(joined.withColumn("set", F.lit("joined"))).groupBy(*machine).agg(
        total("reported").alias("reported_sec"), total("joined").alias("joined_sec"))
    return sums.join(names, machine).select(
        *machine, "names", "reported_sec", "joined_sec", (F.col("reported_sec") - F.col("joined_sec")).alias("excess_sec"))


def pseudonym(name: Column, secret: str) -> Column:
    """HMAC-SHA256 of a name in hexadecimal digits; NULL stays NULL."""
    key = secret.encode("utf-8")
    key = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(64, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, name.cast("binary")), 256))), 256)


def pseudonymized(sessions: DataFrame, secret: str) -> DataFrame:
    """The session report with pseudonyms in place of account names."""
    return sessions.withColumns({c: pseudonym(F.col(c), secret) for c in NAMES})
