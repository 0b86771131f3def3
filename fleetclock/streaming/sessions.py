"""Keeping the session and daily reports current as log records stream in.

The store holds only facts that no later report time can change.  How long an
open session has run, and which records lie ahead of a report's ``as_of``, is
worked out when the report is read, so a restart with a later ``as_of`` needs
no new records to be right.

Every micro-batch adds its own files and changes none of the earlier ones:

* ``events``    completed events, by machine bucket and month;
* ``lifecycle`` the insert and delete events alone, for creator and deleter;
* ``redone``    machines with new events, and from which time on their
  sessions were built again (NULL: from the beginning);
* ``periods``   the sessions built again;
* ``days``      seconds of closed sessions per machine and local date, summed again;
* ``receipts``  the batch's latest receive time, written last.

A machine's sessions before the last one that starts ahead of its earliest new
event cannot change, so only events from that start on are read and paired
again.  A stored session or day counts until a later batch has redone its
machine from that time or earlier.  A batch without a receipt does not count:
one that was stopped midway is invisible, and is written again on restart.
"""

from __future__ import annotations

import os
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from fleetclock.functions.columns import (
    LOCAL_ZONE,
    MACHINE_COLUMNS,
    format_duration,
    instance_label,
    instant_literal,
    machine_key,
    seconds_between,
    wall_clock_literal,
)
from fleetclock.operators import rollups
from fleetclock.operators import sessions as session_ops
from fleetclock.operators.daily import DAILY_COLUMNS, day_spans, listed_days, session_days
from fleetclock.operators.events import EVENT_COLUMNS, events_with_status
from fleetclock.operators.sessions import SESSION_COLUMNS
from fleetclock.session import apply_settings, resolve_as_of, run_dir
from fleetclock.sources.tables import read_stored, rebalanced
from fleetclock.streaming.sources import activity_stream, audit_stream, run_until_caught_up

_NAMES = "project_id string, instance_id string, instance_name string"
_MACHINE = f"machine struct<{_NAMES.replace(' string', ': string')}>"
_EVENTS = f"{_NAMES}, username string, ts timestamp_ntz, event string, raw_ts timestamp, ingest_batch bigint, mb int"

SCHEMAS = {
    "events": f"{_EVENTS}, month date",
    "lifecycle": _EVENTS,
    "redone": f"{_MACHINE}, mb int, redo_from timestamp_ntz, ingest_batch bigint",
    "periods": f"{_MACHINE}, start_by string, start_ts timestamp_ntz, stop_by string, stop_ts timestamp_ntz, ingest_batch bigint",
    "days": f"{_MACHINE}, dt date, seconds bigint, ingest_batch bigint",
    "receipts": "received timestamp, ingest_batch bigint",
}
PERIOD_COLUMNS = ("machine", "start_by", "start_ts", "stop_by", "stop_ts")


def _month(day: Column) -> Column:
    return F.trunc(day, "month")


def _unpacked(df: DataFrame) -> DataFrame:
    return df.select("*", *[F.col(f"machine.{c}").alias(c) for c in MACHINE_COLUMNS])


class SessionStore:
    """Session and daily reports maintained from a stream of log records."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = 64, zone: str = LOCAL_ZONE, bucket_hours: int = 24):
        self.spark = spark
        self.root = root
        self.buckets = buckets
        self.zone = zone
        self.bucket_hours = bucket_hours

    def path(self, name: str) -> str:
        return os.path.join(self.root, name)

    def _read(self, name: str, upto: int | None = None) -> DataFrame:
        """Rows of a table that batches up to ``upto`` (default: the last finished one) brought."""
        stored = read_stored(self.spark, self.path(name), SCHEMAS[name])
        if stored is None:
            return self.spark.createDataFrame([], SCHEMAS[name])
        return stored.where(F.col("ingest_batch") <= (self.last_batch() if upto is None else upto))

    def _add(self, df: DataFrame, name: str, *parts: str) -> None:
        """Store a batch's rows; a batch that is repeated replaces its own.

        Rows of one folder are brought together first: otherwise every task would add a file to every folder.
        """
        ((rebalanced(df, *parts) if parts else df).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("ingest_batch", *parts).parquet(self.path(name)))

    def last_batch(self) -> int:
        """The last finished micro-batch, -1 before the first."""
        receipts = read_stored(self.spark, self.path("receipts"), SCHEMAS["receipts"])
        last = None if receipts is None else receipts.agg(F.max("ingest_batch")).first()[0]
        return -1 if last is None else last

    def latest_receipt(self) -> datetime:
        """The latest receive time seen so far; now, if nothing was received."""
        micros = self._read("receipts").agg(F.max(F.unix_micros("received"))).first()[0]
        return datetime.now(timezone.utc) if micros is None else datetime.fromtimestamp(micros / 1_000_000, tz=timezone.utc)

    # -- writing ---------------------------------------------------------------
    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Store one micro-batch of records and redo the machines it touches."""
        if batch_id <= self.last_batch():
            return
        # A batch is read anew whenever it is used, so its latest receive time is noted while its events are stored.
        seen = Observation()
        batch = batch.observe(seen, F.count(F.lit(1)).alias("records"), F.max(F.unix_micros("received")).alias("received")).withColumn(
            "ingest_batch", F.lit(batch_id).cast("long"))
        completed = batch.where("completed and raw_ts is not null").select(
            *EVENT_COLUMNS, "raw_ts", "ingest_batch",
            F.pmod(F.xxhash64(*MACHINE_COLUMNS), F.lit(self.buckets)).cast("int").alias("mb"))
        self._add(completed.withColumn("month", _month(F.to_date("ts"))), "events", "mb", "month")
        events = self._read("events", batch_id).withColumn("machine", machine_key())
        new = events.where(F.col("ingest_batch") == batch_id)
        self._add(new.where(F.col("event").isin("insert", "delete")).drop("machine", "month"), "lifecycle")
        self._add(self._to_redo(new, batch_id), "redone")
        redone = self._read("redone", batch_id).where(F.col("ingest_batch") == batch_id)
        self._add(self._rebuilt_periods(events, redone, batch_id), "periods")
        self._add(self._rebuilt_days(redone, batch_id), "days")
        self._add(self.spark.range(min(seen.get["records"], 1), numPartitions=1).select(
            F.timestamp_micros(F.lit(seen.get["received"]).cast("long")).alias("received"),
            F.lit(batch_id).cast("long").alias("ingest_batch")), "receipts")

    def _to_redo(self, new: DataFrame, batch_id: int) -> DataFrame:
        """Machines with new events, and the start of the session from which each is built again."""
        first = new.groupBy("machine", "mb").agg(F.min("ts").alias("first_new"))
        starts = self._current("periods", "start_ts", batch_id - 1).select("machine", "start_ts")
        anchors = first.join(starts, "machine").where("start_ts < first_new").groupBy("machine").agg(
            F.max("start_ts").alias("anchor"))
        known = self._read("redone", batch_id - 1).select("machine", F.lit(True).alias("known")).distinct()
        return first.join(anchors, "machine", "left").join(known, "machine", "left").select(
            "machine", "mb", F.coalesce("anchor", F.when(F.col("known").isNull(), F.col("first_new"))).alias("redo_from"),
            F.lit(batch_id).cast("long").alias("ingest_batch"))

    def _rebuilt_periods(self, events: DataFrame, redone: DataFrame, batch_id: int) -> DataFrame:
        bounds = redone.groupBy("mb").agg(
            F.min(_month(F.to_date("redo_from"))).alias("since"), F.max(F.col("redo_from").isNull()).alias("whole"))
        needed = F.lit(False)
        for mb, since, whole in bounds.collect():  # one row per machine bucket
            part = F.col("mb") == mb
            needed = needed | (part if whole else part & (F.col("month") >= F.lit(since)))
        history = events.where(needed).join(redone.select("machine", "redo_from"), "machine").where(
            "redo_from is null or ts >= redo_from")
        return self._periods(history).withColumn("ingest_batch", F.lit(batch_id).cast("long"))

    def _periods(self, history: DataFrame) -> DataFrame:
        """Start and stop of every session; the moment that measures open ones does not matter here."""
        built = session_ops.sessions(history.select(*EVENT_COLUMNS), F.col("ts"), self.bucket_hours)
        return built.withColumn("machine", machine_key()).select(*PERIOD_COLUMNS)

    def _rebuilt_days(self, redone: DataFrame, batch_id: int) -> DataFrame:
        since = redone.select("machine", F.to_date("redo_from").alias("since"))
        closed = self._current("periods", "start_ts", batch_id).where("stop_ts is not null").join(since, "machine").where(
            "since is null or to_date(stop_ts) >= since")
        return self._day_seconds(closed, F.lit("0001-01-01").cast("timestamp_ntz")).join(since, "machine").where(
            "since is null or dt >= since").groupBy("machine", "dt").agg(F.sum("seconds").alias("seconds")).withColumn(
            "ingest_batch", F.lit(batch_id).cast("long"))

    @staticmethod
    def _lengths(periods: DataFrame, now: Column) -> DataFrame:
        return _unpacked(periods.select(*PERIOD_COLUMNS)).withColumn(
            "uptime_sec", seconds_between("start_ts", F.coalesce("stop_ts", now)))

    def _day_seconds(self, periods: DataFrame, now: Column) -> DataFrame:
        return session_days(self._lengths(periods, now), now).select(machine_key().alias("machine"), "dt", "seconds")

    # -- reading ---------------------------------------------------------------
    def _current(self, name: str, time: str, upto: int | None = None) -> DataFrame:
        """Stored rows that no later batch has redone."""
        later = Window.partitionBy("machine").orderBy("ingest_batch").rowsBetween(1, Window.unboundedFollowing)
        beginning = F.lit("0001-01-01").cast("timestamp_ntz")
        until = self._read("redone", upto).select(
            "machine", "ingest_batch", F.min(F.coalesce("redo_from", beginning)).over(later).alias("until"))
        limit = F.col("until") if time == "start_ts" else F.to_date("until")
        return self._read(name, upto).join(until, ["machine", "ingest_batch"]).where(
            F.col("until").isNull() | (F.col(time) < limit)).drop("until", "ingest_batch")

    def _at(self, as_of: datetime) -> tuple[DataFrame, DataFrame]:
        """Sessions at ``as_of``, and seconds per day of those closed sessions that are not marked ``moving``.

        Machines with events after ``as_of`` are paired again from their earlier ones.
        """
        cut = F.col("raw_ts") <= instant_literal(as_of)
        events = self._read("events").withColumn("machine", machine_key())
        day_before = (as_of - timedelta(days=1)).date()
        ahead = events.where(~cut & (F.col("month") >= _month(F.lit(day_before)))).select("machine").distinct().checkpoint()
        periods = self._current("periods", "start_ts").select(*PERIOD_COLUMNS, F.col("stop_ts").isNull().alias("moving"))
        days = self._current("days", "dt")
        if not ahead.isEmpty():
            again = self._periods(events.where(cut).join(ahead, "machine", "left_semi"))
            periods = periods.join(ahead, "machine", "left_anti").unionByName(again.withColumn("moving", F.lit(True)))
            days = days.join(ahead, "machine", "left_anti")
        return periods, days

    def sessions(self, as_of: datetime | None = None) -> DataFrame:
        """The session report at ``as_of`` (default: the latest receive time)."""
        as_of = as_of or self.latest_receipt()
        now = wall_clock_literal(as_of, self.zone)
        periods, _ = self._at(as_of)
        life = self._read("lifecycle").where(F.col("raw_ts") <= instant_literal(as_of)).groupBy(
            machine_key().alias("machine")).agg(*[agg.alias(name) for name, agg in session_ops.lifecycle_maxima().items()])
        return _unpacked(periods.join(life, "machine", "left")).withColumn(
            "uptime_sec", seconds_between("start_ts", F.coalesce("stop_ts", now)).cast("long")).withColumns({
                "instance": instance_label(), "last_action_ts": F.coalesce("stop_ts", "start_ts"),
                "uptime": format_duration("uptime_sec")}).select(*SESSION_COLUMNS)

    def daily(self, as_of: datetime | None = None) -> DataFrame:
        """The daily report at ``as_of`` (default: the latest receive time).

        A day strictly inside a session belongs to that session alone, so only first and last days are summed.
        """
        as_of = as_of or self.latest_receipt()
        periods, days = self._at(as_of)
        now = wall_clock_literal(as_of, self.zone)
        spans = day_spans(self._lengths(periods.where("moving"), now), now)
        single = spans.where("first_dt = last_dt").select(machine_key().alias("machine"), F.col("first_dt").alias("dt"), "seconds")
        summed = days.select("machine", "dt", "seconds").unionByName(single).groupBy("machine", "dt").agg(F.sum("seconds").alias("seconds"))
        return listed_days(_unpacked(summed).select(
            *MACHINE_COLUMNS, F.col("dt").alias("first_dt"), F.col("dt").alias("last_dt"), "seconds").unionByName(
                spans.where("first_dt < last_dt"))).select(*DAILY_COLUMNS)

    def follow(self, tables_dir: str, max_files: int | None = None) -> "SessionStore":
        """Consume both log streams under ``tables_dir`` until caught up."""
        records = events_with_status(audit_stream(self.spark, tables_dir, max_files),
                                     activity_stream(self.spark, tables_dir, max_files), self.zone)
        run_until_caught_up(records, self.apply_batch, self.path("_checkpoint"))
        return self


def _followed(spark: SparkSession, tables_dir: str, store_dir: str | None, max_files: int | None) -> SessionStore:
    apply_settings(spark)
    return SessionStore(spark, store_dir or run_dir(spark, "session-store")).follow(tables_dir, max_files)


def incremental_session_refresh(spark: SparkSession, tables_dir: str, store_dir: str | None = None,
                                max_files: int | None = None) -> DataFrame:
    """Keep a stored session table current from arriving log files, restartable.

    After each micro-batch the table equals the session report over all
    records received so far, at the latest receive time.  Rerunning with the
    same ``store_dir`` resumes after the last consumed file.
    """
    return _followed(spark, tables_dir, store_dir, max_files).sessions()


def upsert_daily_uptime(spark: SparkSession, tables_dir: str, store_dir: str | None = None,
                        max_files: int | None = None) -> DataFrame:
    """Keep a stored daily table current as late log rows change past days."""
    return _followed(spark, tables_dir, store_dir, max_files).daily()


def stream_session_audit(spark: SparkSession, tables_dir: str, as_of: datetime | str | None = None,
                         store_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """The session report at ``as_of`` (default: now), maintained while records stream in."""
    moment = resolve_as_of(as_of)
    return _followed(spark, tables_dir, store_dir, max_files).sessions(moment)


def stream_daily_uptime(spark: SparkSession, tables_dir: str, as_of: datetime | str | None = None,
                        store_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """The daily report at ``as_of`` (default: now), maintained while records stream in."""
    moment = resolve_as_of(as_of)
    return _followed(spark, tables_dir, store_dir, max_files).daily(moment)


def stream_open_sessions(spark: SparkSession, tables_dir: str, as_of: datetime | str | None = None,
                         store_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """Machines running at ``as_of``, kept current from streaming records."""
    moment = resolve_as_of(as_of)
    return rollups.running_at_as_of(_followed(spark, tables_dir, store_dir, max_files).sessions(moment))
