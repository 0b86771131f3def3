"""Jobs that compare or rewrite the session report."""

from __future__ import annotations

import secrets
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetclock.functions.columns import IGNORED_VERBS, START_VERBS, STOP_VERBS
from fleetclock.operators import sessions as session_ops
from fleetclock.operators import variants
from fleetclock.plans.run import Run

AsOf = datetime | str | None


def session_report_changes(spark: SparkSession, tables_dir: str, as_of: AsOf = None, earlier_as_of: AsOf = None) -> DataFrame:
    """Sessions that were added, removed or corrected between two refreshes.

    Each report is rebuilt from the log rows that had been received by its instant.
    ``as_of`` defaults to the latest receipt in the logs, ``earlier_as_of`` to a week before ``as_of``.
    """
    if as_of is None:
        receipts = [log.select("receiveTimestamp") for log in Run.start(spark, tables_dir).raw_logs()]
        last = receipts[0].unionAll(receipts[1]).agg(F.unix_micros(F.max("receiveTimestamp"))).first()[0]
        as_of = None if last is None else datetime.fromtimestamp(0, timezone.utc) + timedelta(microseconds=last)
    new = Run.start(spark, tables_dir, as_of, received_only=True)
    old = Run.start(spark, tables_dir, earlier_as_of or new.as_of - timedelta(days=7), received_only=True)
    return variants.session_changes(old.stored_sessions(), new.stored_sessions())


def missed_uptime(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Running time per machine that the report would gain if unknown verbs were ignored like metadata edits."""
    run = Run.start(spark, tables_dir, as_of)
    events = run.store(run.events(), "events")
    known = F.coalesce(F.col("event").isin(*START_VERBS, *STOP_VERBS, *IGNORED_VERBS), F.lit(False))
    reported, full = (session_ops.sessions(e, run.now, run.bucket_hours) for e in (events, events.where(known)))
    return variants.uptime_gain(reported, full)


def split_history_uptime(spark: SparkSession, tables_dir: str, as_of: AsOf = None) -> DataFrame:
    """Running time counted too much or too little because a machine's log rows carry several names.

    A start under one name and the stop under another never meet in the report: the first seems to run on.
    """
    run = Run.start(spark, tables_dir, as_of)
    events = run.store(run.events().where("project_id IS NOT NULL AND instance_id IS NOT NULL"), "events")
    nameless = events.withColumn("instance_name", F.lit(None).cast("string"))
    reported, joined = (session_ops.sessions(e, run.now, run.bucket_hours) for e in (events, nameless))
    return variants.name_splits(events, reported, joined)


def pseudonymized_session_audit(spark: SparkSession, tables_dir: str, as_of: AsOf = None, secret: str | None = None,
                                output_dir: str | None = None) -> DataFrame:
    """The session report for the public, with stable pseudonyms in place of account names.

    Equal names get equal pseudonyms in all runs with the same ``secret``.  Without one, the run draws its own and forgets it.
    Only the public table is written to ``output_dir`` (default: the run's folder).
    """
    run = Run.start(spark, tables_dir, as_of)
    public = variants.pseudonymized(run.sessions(), secret or secrets.token_hex(32))
    target = output_dir or run.path("public/session_audit")
    public.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)
