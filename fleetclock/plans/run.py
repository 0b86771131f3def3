"""One run of the reporting jobs: inputs, as_of and the shared intermediate results.

Every job of a run sees the same ``as_of`` instant.  ``now`` is its
Los Angeles wall clock and ``today`` that clock's date.  The session table
is stored once per run and the daily report is derived from the stored
table, so the logs are read once for both reports.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetclock.functions.columns import LOCAL_ZONE, instant_literal, wall_clock_literal
from fleetclock.operators import daily as daily_ops
from fleetclock.operators import events as event_ops
from fleetclock.operators import sessions as session_ops
from fleetclock.session import apply_settings, resolve_as_of, run_dir
from fleetclock.sources import logs as log_sources
from fleetclock.sources.tables import PARTITION_CODEC, rebalanced


@dataclass
class Run:
    spark: SparkSession
    tables_dir: str
    as_of: datetime
    zone: str = LOCAL_ZONE
    bucket_hours: int = 24
    received_only: bool = False  # leave out log rows that arrived after ``as_of``
    _folder: str | None = field(default=None, repr=False)
    _sessions: DataFrame | None = field(default=None, repr=False)
    _daily: DataFrame | None = field(default=None, repr=False)

    @classmethod
    def start(cls, spark: SparkSession, tables_dir: str, as_of: datetime | str | None = None,
              **kwargs) -> "Run":
        apply_settings(spark)
        return cls(spark, tables_dir, resolve_as_of(as_of), **kwargs)

    # -- clock ---------------------------------------------------------------
    @property
    def now(self) -> Column:
        return wall_clock_literal(self.as_of, self.zone)

    @property
    def today(self) -> Column:
        return self.now.cast("date")

    # -- inputs --------------------------------------------------------------
    def raw_logs(self) -> tuple[DataFrame, DataFrame]:
        logs = log_sources.logs(self.spark, self.tables_dir)
        if not self.received_only:
            return logs
        arrived = F.col("receiveTimestamp") <= instant_literal(self.as_of)
        return logs[0].where(arrived), logs[1].where(arrived)

    def table(self, name: str) -> str:
        return log_sources.table_path(self.tables_dir, name)

    def traced_events(self, cut: bool = True) -> DataFrame:
        audit, activity = self.raw_logs()
        return event_ops.traced_events(audit, activity, self.as_of if cut else None, self.zone)

    def events(self) -> DataFrame:
        return self.traced_events().select(*event_ops.EVENT_COLUMNS)

    # -- derived -------------------------------------------------------------
    def collapsed(self) -> DataFrame:
        return session_ops.collapsed_events(self.events(), self.bucket_hours)

    def sessions(self) -> DataFrame:
        return session_ops.sessions_from_collapsed(self.collapsed(), self.now)

    @property
    def folder(self) -> str:
        if self._folder is None:
            self._folder = run_dir(self.spark, "run")
        return self._folder

    def path(self, name: str) -> str:
        return os.path.join(self.folder, name)

    def store(self, df: DataFrame, name: str, partition_by: list[str] | None = None, grouped: bool = False) -> DataFrame:
        """Write ``df`` as a table of this run, replacing it, and read it back.

        ``grouped`` rows lie together by partition already.
        """
        target = self.path(name)
        if partition_by:
            writer = (df if grouped else rebalanced(df, *partition_by)).write.mode("overwrite").option(
                "compression", PARTITION_CODEC).partitionBy(*partition_by)
        else:
            writer = df.write.mode("overwrite")
        writer.parquet(target)
        return self.spark.read.parquet(target)

    def stored_sessions(self) -> DataFrame:
        """The session report, stored once per run."""
        if self._sessions is None:
            self._sessions = self.store(self.sessions(), "sessions")
        return self._sessions

    def use_sessions(self, stored: DataFrame) -> None:
        """Take a session report that a job has stored itself as this run's."""
        self._sessions = stored

    def daily(self) -> DataFrame:
        """The daily report derived from the stored session table (not stored)."""
        return daily_ops.daily_uptime(self.stored_sessions(), self.now)

    def day_spans(self) -> DataFrame:
        """The days of the daily report, with full days in a row as one span."""
        return daily_ops.day_spans(self.stored_sessions(), self.now)

    def stored_daily(self) -> DataFrame:
        if self._daily is None:
            self._daily = self.store(self.daily(), "daily_uptime")
        return self._daily
