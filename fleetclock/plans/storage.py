"""Jobs that store, copy, partition, export and preview report tables.

Each job writes into a fresh folder of the run under the cluster's shared
folder (``spark.checkpoint.dir``) and returns what it stored, read back.
"""

from __future__ import annotations

import logging
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from fleetclock.operators.daily import DAILY_COLUMNS, daily_by_week, day_spans, listed_days
from fleetclock.operators.sessions import SESSION_COLUMNS
from fleetclock.plans.run import Run
from fleetclock.sources import exports
from fleetclock.sources.published import publish_report, published_report
from fleetclock.sources.tables import TableStore, WriteRefused

log = logging.getLogger(__name__)

AsOf = datetime | str | None


def _store(run: Run) -> TableStore:
    return TableStore(run.spark, run.path("tables"))


def stamp(df: DataFrame, run: Run) -> DataFrame:
    """Append ``last_updated_ts``: the run's local wall clock, the same on every row."""
    return df.withColumn("last_updated_ts", run.now)


# -- writes of the event history -------------------------------------------------

def overwrite_events_table(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Store the event history twice in replace mode; the table holds it once."""
    run = Run.start(spark, tables_dir, as_of)
    store = _store(run)
    store.write(run.events(), "logs.events", overwrite=True)
    return store.write(run.events(), "logs.events", overwrite=True)


def append_events_table(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Append the event history twice to a new table; every row is there twice."""
    run = Run.start(spark, tables_dir, as_of)
    store = _store(run)
    store.write(run.events(), "logs.events", overwrite=False)
    return store.write(run.events(), "logs.events", overwrite=False)


def partition_events_by_day(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Store the event history in one partition per wall-clock date of ``ts`` (column ``dt``)."""
    run = Run.start(spark, tables_dir, as_of)
    return _store(run).write(run.events(), "logs.events_by_day", time_partitioning=True, partition_field="ts")


def partition_by_load_day(spark: SparkSession, tables_dir: str, as_of: AsOf = None,
                          loads: tuple[datetime, datetime] | None = None) -> DataFrame:
    """Append the event history under two load instants; rows land in their load day (``load_dt``).

    The default loads are one day before ``as_of`` and ``as_of`` itself.
    """
    run = Run.start(spark, tables_dir, as_of)
    first, second = loads or (run.as_of - timedelta(days=1), run.as_of)
    store = _store(run)
    store.write(run.events(), "logs.loaded", overwrite=False, time_partitioning=True, load_time=first)
    return store.write(run.events(), "logs.loaded", overwrite=False, time_partitioning=True, load_time=second)


def overwrite_one_day(spark: SparkSession, tables_dir: str, as_of: AsOf = None,
                      day: date | str | None = None) -> DataFrame:
    """Replace one day of the day-partitioned event table with that day's start events.

    ``day`` defaults to the latest day in the table.  A replacement holding a
    row of another day is refused before anything changes.
    """
    run = Run.start(spark, tables_dir, as_of)
    store = _store(run)
    table = store.write(run.events(), "logs.events_by_day", time_partitioning=True, partition_field="ts")
    if day is None:
        day = table.agg(F.max("dt")).first()[0]
    if isinstance(day, str):
        day = date.fromisoformat(day)
    if day is None:
        return table
    events = run.events().withColumn("dt", F.to_date("ts"))
    replacement = events.where((F.col("dt") == F.lit(day)) & (F.col("event") == F.lit("start")))
    return store.write_day(replacement, "logs.events_by_day", day)


def copy_table(spark: SparkSession, tables_dir: str, as_of: AsOf = None, overwrite: bool = True) -> DataFrame:
    """Copy the stored session table onto a destination that holds an earlier copy."""
    run = Run.start(spark, tables_dir, as_of)
    store = _store(run)
    store.write(run.sessions(), "reports.session_audit")
    store.copy("reports.session_audit", "reports.session_audit_copy")
    try:
        store.copy("reports.session_audit", "reports.session_audit")
    except WriteRefused:
        log.info("copying a table onto itself was refused, as it must be")
    return store.copy("reports.session_audit", "reports.session_audit_copy", overwrite=overwrite).select(
        *SESSION_COLUMNS
    )


# -- snapshots and exports ---------------------------------------------------------

def _daily_snapshot(run: Run) -> DataFrame:
    return stamp(run.daily(), run)


def _session_snapshot(run: Run) -> DataFrame:
    return stamp(run.stored_sessions(), run)


def export_delimited(spark: SparkSession, tables_dir: str, as_of: AsOf = None, delimiter: str = ",",
                     header: bool = True) -> DataFrame:
    """Export the stamped daily report as gzipped delimited text and read it back."""
    run = Run.start(spark, tables_dir, as_of)
    snapshot = run.store(_daily_snapshot(run), "daily_uptime_t")
    target = run.path("exports/daily_uptime_t")
    exports.export(snapshot, target, "csv", delimiter, header, exports.REPORT_CODEC)
    return exports.read_export(spark, target, snapshot.schema, "csv", delimiter, header)


def export_json_parquet(spark: SparkSession, tables_dir: str, as_of: AsOf = None, fmt: str = "json") -> DataFrame:
    """Export the stamped session report as JSON lines or Parquet and read it back."""
    run = Run.start(spark, tables_dir, as_of)
    snapshot = run.store(_session_snapshot(run), "session_audit_t")
    target = run.path(f"exports/session_audit_t.{fmt}")
    exports.export(snapshot, target, fmt)
    return exports.read_export(spark, target, snapshot.schema, fmt)


def preview_rows(spark: SparkSession, tables_dir: str, as_of: AsOf = None, n: int = 20) -> DataFrame:
    """Up to ``n`` rows of the stored, stamped session report."""
    run = Run.start(spark, tables_dir, as_of)
    return run.store(_session_snapshot(run), "session_audit_t").limit(n)


def partitioned_daily_snapshot(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """The stamped daily report stored with one partition per day."""
    run = Run.start(spark, tables_dir, as_of)
    stored = run.store(stamp(daily_by_week(run.day_spans()), run), "daily_uptime_t", partition_by=["dt"], grouped=True)
    return stored.select(*DAILY_COLUMNS, "last_updated_ts")


def backfill_daily_partition(spark: SparkSession, tables_dir: str, as_of: AsOf = None,
                             day: date | str | None = None, earlier_as_of: AsOf = None) -> DataFrame:
    """Recompute the daily report for one day and replace only that day's partition.

    The table is first stored at ``earlier_as_of`` (default: a week before
    ``as_of``); ``day`` (default: the local date at ``earlier_as_of``) is then
    replaced by the rows of that day at ``as_of``.
    """
    later = Run.start(spark, tables_dir, as_of)
    earlier = Run.start(spark, tables_dir, earlier_as_of or later.as_of - timedelta(days=7))
    store = _store(later)
    store.write(daily_by_week(earlier.day_spans()), "reports.daily_uptime", time_partitioning=True, partition_field="dt", grouped=True)
    if day is None:
        day = spark.range(1).select(earlier.today).first()[0]
    if isinstance(day, str):
        day = date.fromisoformat(day)
    first, last = F.to_date("start_ts"), F.coalesce(F.to_date("stop_ts"), later.today)
    covering = later.stored_sessions().where(F.lit(day).between(F.least(first, last), F.greatest(first, last)))
    that_day = day_spans(covering, later.now).where(F.lit(day).between(F.col("first_dt"), F.col("last_dt")))
    fresh = listed_days(that_day.withColumns({"first_dt": F.lit(day), "last_dt": F.lit(day)}))
    return store.write_day(fresh, "reports.daily_uptime", day).select(*DAILY_COLUMNS)


def stamped_sessions(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """The session report with the run's ``last_updated_ts`` on every row."""
    return _session_snapshot(Run.start(spark, tables_dir, as_of))


REFRESH_SCHEMA = StructType([
    StructField("table_name", StringType()),
    StructField("row_count", LongType()),
    StructField("last_updated_ts", TimestampNTZType()),
])


def refresh_reports(spark: SparkSession, tables_dir: str, as_of: AsOf = None, output_dir: str | None = None,
                    preview: int = 20) -> DataFrame:
    """The scheduled refresh: rebuild both reports for one ``as_of`` and publish them.

    Sessions are stored once and the daily report is derived from them.
    Both stamped snapshots replace their tables under ``output_dir``
    (default: the run's folder), ``preview`` rows of each are logged, and
    each is exported as gzipped comma-separated text with a header.  Returns one
    row per snapshot with its row count and stamp.
    """
    run = Run.start(spark, tables_dir, as_of)
    store = TableStore(spark, output_dir or run.path("snapshots"))
    stamp_value = spark.range(1).select(run.now).first()[0]
    summary = []
    for name, snapshot in (("session_audit_t", _session_snapshot(run)), ("daily_uptime_t", _daily_snapshot(run))):
        stored = store.write(snapshot, name, overwrite=True)
        for row in store.preview(name, preview).collect():
            log.info("%s: %s", name, row)
        exports.export(stored, store.path(name) + "_csv", codec=exports.REPORT_CODEC)
        summary.append((name, stored.count(), stamp_value))
    return spark.createDataFrame(summary, REFRESH_SCHEMA)


def publish_exported_reports(spark: SparkSession, tables_dir: str, as_of: AsOf = None, output_dir: str | None = None) -> DataFrame:
    """From logs to dashboard: refresh both reports, export them, and publish each export as one table of the report's name.

    An export is a folder of part files, all read under the report's types, so no
    part becomes a table and no header a row.  Published tables lie in ``published`` under
    ``output_dir`` (default: the run's folder).  Returns the published session report.
    """
    run = Run.start(spark, tables_dir, as_of)
    store = TableStore(spark, output_dir or run.path("snapshots"))
    refresh_reports(spark, tables_dir, run.as_of, store.root)
    root = store.path("published")
    for name in ("session_audit_t", "daily_uptime_t"):
        publish_report(exports.read_export(spark, store.path(name) + "_csv", store.read(name).schema), root, name)
    return published_report(spark, root, "session_audit_t")
