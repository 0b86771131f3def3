"""Jobs that keep stored logs and reports in order over the years: archive, erasure and checked refreshes."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetclock.operators import accounts, intervals
from fleetclock.operators import sessions as session_ops
from fleetclock.operators.archive import HistoryArchive
from fleetclock.plans.run import Run
from fleetclock.plans.storage import refresh_reports, stamp
from fleetclock.session import resolve_as_of
from fleetclock.sources import exports
from fleetclock.sources.logs import ACTIVITY_LOG, AUDIT_LOG, all_columns, table_path
from fleetclock.sources.tables import TableStore
from fleetclock.sources.versions import VersionedFolder

log = logging.getLogger(__name__)

AsOf = datetime | str | None


def archive_log_history(spark: SparkSession, tables_dir: str, as_of: AsOf = "2024-12-01T00:00:00Z",
                        cuts: Iterable[datetime | str] = ("2024-06-01T00:00:00Z", "2024-11-03T09:00:00Z"),
                        archive_dir: str | None = None) -> DataFrame:
    """The session report from a condensed archive and the log rows after it alone.

    The archive is carried on to each of ``cuts`` that it does not cover yet.  Raw log rows up to its
    last cut can then be deleted, and every later report still comes out the same.  It lies in
    ``archive_dir`` (default: the run's folder).
    """
    run = Run.start(spark, tables_dir, as_of)
    archive = HistoryArchive(spark, archive_dir or run.path("archive"), run.zone, run.bucket_hours)
    for cut in sorted(resolve_as_of(c) for c in cuts):
        if archive.upto is None or cut > archive.upto:
            archive.carry_on(*run.raw_logs(), cut)
    return session_ops.sessions(archive.events(*run.raw_logs(), run.as_of), run.now, run.bucket_hours)


def _most_frequent_account(audit: DataFrame) -> list[str]:
    names = audit.select(accounts.account(AUDIT_LOG).alias("name")).where("name IS NOT NULL").groupBy("name").count()
    return [r.name for r in names.orderBy(F.col("count").desc(), "name").limit(1).collect()]


def erase_accounts(spark: SparkSession, tables_dir: str, as_of: AsOf = None, names: Iterable[str] | None = None,
                   replacement: str = "erased", output_dir: str | None = None) -> DataFrame:
    """Erase people's account names from both logs and from the reports built on them.

    Both logs are written anew with all their columns, the reports are rebuilt from them, and only then
    does the result become the current version under ``output_dir`` (default: the run's folder).  The logs read
    are not touched, so a run that fails loses nothing; delete them once the new version is in use.
    Without ``names``, the account of most audit records is erased.  Returns one row per record of both logs.
    """
    run = Run.start(spark, tables_dir, as_of)
    logs = {name: all_columns(spark, tables_dir, name) for name in (AUDIT_LOG, ACTIVITY_LOG)}
    names = _most_frequent_account(logs[AUDIT_LOG]) if names is None else list(names)
    versions = VersionedFolder(spark, output_dir or run.path("erased"))
    version = versions.new()
    for name, records in logs.items():
        accounts.erased(records, name, names, replacement).write.parquet(table_path(version, name))
    refresh_reports(spark, version, run.as_of, f"{version}/reports")
    versions.commit(version)
    rows = [spark.read.parquet(table_path(version, name)).select(
        F.lit(name.removesuffix("_log")).alias("log"), F.col("logName").alias("log_name"), F.col("insertId").alias("insert_id"),
        F.col("timestamp").alias("ts"), accounts.account(name).alias("username")) for name in logs]
    return rows[0].unionAll(rows[1])


CHECKS = "check string, violations bigint, published boolean"


def gated_refresh(spark: SparkSession, tables_dir: str, as_of: AsOf = None, output_dir: str | None = None) -> DataFrame:
    """Refresh both reports, but publish them only if they pass every check.

    Checks: events that the last published run found and this one does not, sessions of negative length,
    sessions of one machine that overlap, and days of more than 24 hours.  Both snapshots
    become current together, and only then are they exported; a run that is held back changes nothing
    that readers see.  Returns the violations of each check and whether the run published.
    """
    run = Run.start(spark, tables_dir, as_of)
    versions = VersionedFolder(spark, output_dir or run.path("published"))
    store = TableStore(spark, versions.new())
    sessions = store.write(stamp(run.sessions(), run), "session_audit_t")
    run.use_sessions(sessions.drop("last_updated_ts"))
    daily = store.write(stamp(run.daily(), run), "daily_uptime_t")
    missing = 0
    for _, facts in versions.committed()[-1:]:
        before = Run.start(spark, tables_dir, facts["as_of"])
        missing = max(0, facts["events"] - before.events().count())
    violations = {
        "missing_events": missing,
        "negative_uptime": sessions.where("uptime_sec < 0").count(),
        "overlap": intervals.overlapping_sessions(run.stored_sessions(), run.now).count(),
        "long_day": daily.where("uptime_hr > 24").count(),
    }
    passed = not any(violations.values())
    if passed:
        versions.commit(store.root, as_of=run.as_of.isoformat(), events=run.events().count())
        for name in ("session_audit_t", "daily_uptime_t"):
            exports.export(store.read(name), store.path(name) + "_csv", codec=exports.REPORT_CODEC)
    else:
        log.warning("reports held back: %s", {check: n for check, n in violations.items() if n})
    return spark.createDataFrame([(check, n, passed) for check, n in violations.items()], CHECKS)


def published_snapshot(spark: SparkSession, output_dir: str, name: str) -> DataFrame | None:
    """A report as the last ``gated_refresh`` that passed its checks published it; None before the first."""
    committed = VersionedFolder(spark, output_dir).committed()
    return TableStore(spark, committed[-1][0]).read(name) if committed else None
