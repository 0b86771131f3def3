"""A condensed event history that stands in for old log rows.

The archive holds what the session report needs of the logs up to a cut:
each machine's events without metadata edits and without repeated actions.
Leaving repeats out changes no later result, because a row left out has the
action of the kept row before it.

Log rows are archived by instant, but ordered by wall clock, which falls back
by an hour once a year.  Rows of the last hour before a cut are therefore kept
whole as the ``tail``, until a later cut settles them.  Carrying the archive on
reads that tail and the newer log rows, adds one part and rewrites none.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetclock.functions.columns import LOCAL_ZONE, classify_action, instant_literal, wall_clock_literal
from fleetclock.operators.events import EVENT_COLUMNS, normalized_events
from fleetclock.operators.sessions import collapsed_events
from fleetclock.session import resolve_as_of
from fleetclock.sources.versions import VersionedFolder

_ROWS = "project_id string, instance_id string, instance_name string, username string, ts timestamp_ntz, event string, tail boolean"


class HistoryArchive:
    """Event history up to ``upto``, stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str, zone: str = LOCAL_ZONE, bucket_hours: int = 24):
        self.spark = spark
        self.zone = zone
        self.bucket_hours = bucket_hours
        self._parts = VersionedFolder(spark, root)

    @property
    def upto(self) -> datetime | None:
        """The instant up to which log rows are covered; None for an empty archive."""
        parts = self._parts.committed()
        return datetime.fromisoformat(parts[-1][1]["upto"]) if parts else None

    def _read(self, folders: list[str], tail: bool) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], _ROWS).select(*EVENT_COLUMNS)
        return self.spark.read.schema(_ROWS).parquet(*folders).where(F.col("tail") == tail).select(*EVENT_COLUMNS)

    def _newer(self, audit: DataFrame, activity: DataFrame, upto: datetime) -> DataFrame:
        """Events after the archive's cut up to ``upto``."""
        since = self.upto
        if since is not None:
            audit, activity = (log.where(F.col("timestamp") > instant_literal(since)) for log in (audit, activity))
        return normalized_events(audit, activity, upto, self.zone)

    def carry_on(self, audit: DataFrame, activity: DataFrame, upto: datetime) -> None:
        """Cover log rows up to ``upto`` as well; rows that are covered already are not read again."""
        upto, since = resolve_as_of(upto), self.upto
        if since is not None and upto <= since:
            raise ValueError(f"the archive already covers the logs up to {since.isoformat()}")
        last = [folder for folder, _ in self._parts.committed()][-1:]
        part = self._parts.new()
        events = self._read(last, tail=True).unionByName(self._newer(audit, activity, upto)).where(
            classify_action("event") != F.lit("filter_out")).checkpoint()
        moving = F.col("ts") >= wall_clock_literal(upto, self.zone) - F.expr("INTERVAL 1 HOUR")
        settled = collapsed_events(events.where(~moving), self.bucket_hours).select(*EVENT_COLUMNS, F.lit(False).alias("tail"))
        settled.unionByName(events.where(moving).withColumn("tail", F.lit(True))).write.parquet(part)
        self._parts.commit(part, upto=upto.isoformat())

    def events(self, audit: DataFrame, activity: DataFrame, as_of: datetime) -> DataFrame:
        """The history up to ``as_of``: archived events, and those of log rows after the archive's cut."""
        if self.upto is not None and resolve_as_of(as_of) < self.upto:
            raise ValueError(f"the archive reaches past {as_of}")
        folders = [folder for folder, _ in self._parts.committed()]
        return self._read(folders, tail=False).unionByName(self._read(folders[-1:], tail=True)).unionByName(
            self._newer(audit, activity, as_of))
