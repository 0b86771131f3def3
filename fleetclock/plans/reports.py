"""The two reports and their event inputs, as jobs over a folder of tables.

Each job takes the session and a folder holding ``audit_log.parquet`` and
``activity_log.parquet`` (the activity log may be a folder of shards), plus
``as_of``: the instant the run reports at, now when not given.
"""

from __future__ import annotations

import re
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fleetclock.functions.columns import classify_action
from fleetclock.operators import daily as daily_ops
from fleetclock.operators import events as event_ops
from fleetclock.operators import sessions as session_ops
from fleetclock.plans.run import Run
from fleetclock.sources import logs as log_sources
from fleetclock.sources.tables import TableStore


def scan_audit_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every audit record, leaves as flat columns, read under the declared schema."""
    audit, _ = Run.start(spark, tables_dir).raw_logs()
    return log_sources.flatten_audit_log(audit)


def scan_activity_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record of every activity-log shard as one relation, leaves as flat columns."""
    _, activity = Run.start(spark, tables_dir).raw_logs()
    return log_sources.flatten_activity_log(activity)


def normalized_events(spark: SparkSession, tables_dir: str, as_of: datetime | str | None = None) -> DataFrame:
    """Both logs flattened to one event history: machine, user, local time, verb."""
    return Run.start(spark, tables_dir, as_of).events()


def session_audit(spark: SparkSession, tables_dir: str, as_of: datetime | str | None = None) -> DataFrame:
    """Per running period: who started and stopped it, when, how long, and the machine's
    creator and deleter.  The table is written (replacing it) and read back."""
    return Run.start(spark, tables_dir, as_of).stored_sessions()


def daily_uptime(spark: SparkSession, tables_dir: str, as_of: datetime | str | None = None) -> DataFrame:
    """Hours each machine ran per local date, from the stored session table; the daily
    table is written (replacing it) and read back."""
    return Run.start(spark, tables_dir, as_of).stored_daily()


def collapsed_event_history(spark: SparkSession, tables_dir: str,
                            as_of: datetime | str | None = None) -> DataFrame:
    """Each machine's ordered actions after dropping metadata edits and repeats."""
    return session_ops.event_history(Run.start(spark, tables_dir, as_of).collapsed())


def instance_lifecycle(spark: SparkSession, tables_dir: str, as_of: datetime | str | None = None) -> DataFrame:
    """Creator, deleter and their times per machine, as the session report attributes them."""
    return session_ops.lifecycle(Run.start(spark, tables_dir, as_of).collapsed())


#: An example over the views: projects whose machines run longer than the fleet average.
LONG_RUNNING_PROJECTS_SQL = """
WITH per_machine AS (
  SELECT project_id, instance_id, instance_name, count(*) AS sessions, sum(uptime_sec) AS uptime_sec
  FROM session_audit
  GROUP BY project_id, instance_id, instance_name
)
SELECT project_id, count(*) AS machines, sum(sessions) AS sessions, sum(uptime_sec) AS uptime_sec
FROM per_machine
WHERE uptime_sec > (SELECT avg(uptime_sec) FROM per_machine)
GROUP BY project_id
"""


VIEW_NAMES = ("audit_log", "activity_log", "bucket_events", "load_jobs", "normalized_events", "session_audit",
              "daily_uptime")


def register_views(spark: SparkSession, tables_dir: str, as_of: datetime | str | None = None,
                   names: tuple[str, ...] = VIEW_NAMES) -> list[str]:
    """Name the inputs and reports as temporary views for SQL text.

    Views: ``audit_log``, ``activity_log``, ``bucket_events``, ``load_jobs``,
    ``normalized_events``, ``session_audit`` and ``daily_uptime`` (or the
    subset in ``names``).  The reports are plans, computed when a query
    reads them; the session views share one session build.
    """
    run = Run.start(spark, tables_dir, as_of)
    audit, activity = run.raw_logs()
    builders = {
        "audit_log": lambda: audit,
        "activity_log": lambda: activity,
        "bucket_events": lambda: log_sources.read_bucket_events(spark, run.table(log_sources.BUCKET_EVENTS)),
        "load_jobs": lambda: log_sources.read_load_jobs(spark, run.table(log_sources.LOAD_JOBS)),
        "normalized_events": run.events,
    }
    if {"session_audit", "daily_uptime"} & set(names):
        sessions = run.sessions()
        builders["session_audit"] = lambda: sessions
        builders["daily_uptime"] = lambda: daily_ops.daily_uptime(sessions, run.now)
    for name in names:
        builders[name]().createOrReplaceTempView(name)
    return list(names)


def sql_over_views(spark: SparkSession, tables_dir: str, query: str = LONG_RUNNING_PROJECTS_SQL,
                   as_of: datetime | str | None = None, store: TableStore | None = None, destination: str | None = None,
                   **options) -> DataFrame:
    """Run caller-supplied Spark SQL (CTEs and subqueries allowed) over the named views.

    Only the views the text mentions are set up, so SQL over the raw logs
    does not build the reports.  With a ``destination``, the result is written
    to that table of ``store`` (``options`` as in ``TableStore.save``) and the stored table is returned;
    SQL that fails, even on its last row, leaves the table as it was.
    """
    wanted = tuple(n for n in VIEW_NAMES if re.search(rf"\b{n}\b", query))
    register_views(spark, tables_dir, as_of, wanted)
    result = spark.sql(query)
    return result if store is None or destination is None else store.write(result, destination, aside=True, **options)


#: Completed operations by project, local day and verb.
DAILY_OPERATIONS_SQL = """
WITH dated AS (SELECT project_id, to_date(ts) AS dt, event FROM normalized_events)
SELECT project_id, dt, event, count(*) AS operations
FROM dated
GROUP BY project_id, dt, event
"""


def query_into_table(spark: SparkSession, tables_dir: str, as_of: datetime | str | None = None, output_dir: str | None = None) -> DataFrame:
    """Store daily operation counts from SQL text in a table by day, once in place of its old rows and once in addition to them.

    Before that the table gets the projects' first days only, which the first run replaces.  Returns the table.
    """
    run = Run.start(spark, tables_dir, as_of)
    store = TableStore(spark, output_dir or run.path("tables"))
    earlier = f"SELECT project_id, min(dt) AS dt, '' AS event, count(*) AS operations FROM ({DAILY_OPERATIONS_SQL}) GROUP BY project_id"
    for text, overwrite in ((earlier, True), (DAILY_OPERATIONS_SQL, True), (DAILY_OPERATIONS_SQL, False)):
        table = sql_over_views(spark, tables_dir, text, run.as_of, store, "reports.operations", overwrite=overwrite,
                               time_partitioning=True, partition_field="dt")
    return table.select("project_id", "dt", "event", "operations")


# -- single steps of the session pipeline, each over the whole tables -----------

def completed_audit_records(spark: SparkSession, tables_dir: str, as_of: datetime | str | None = None) -> DataFrame:
    """Audit records of machines whose operation finished (flat columns)."""
    run = Run.start(spark, tables_dir, as_of)
    audit, _ = run.raw_logs()
    return log_sources.flatten_audit_log(event_ops.completed_audit(event_ops.cut_at(audit, run.as_of)))


def completed_activity_records(spark: SparkSession, tables_dir: str,
                               as_of: datetime | str | None = None) -> DataFrame:
    """Activity records of finished operations, all shards (flat columns)."""
    run = Run.start(spark, tables_dir, as_of)
    _, activity = run.raw_logs()
    return log_sources.flatten_activity_log(event_ops.completed_activity(event_ops.cut_at(activity, run.as_of)))


def audit_events(spark: SparkSession, tables_dir: str, as_of: datetime | str | None = None) -> DataFrame:
    """Completed audit records as events: machine from labels and resource path, verb from method."""
    run = Run.start(spark, tables_dir, as_of)
    audit, _ = run.raw_logs()
    done = event_ops.completed_audit(event_ops.cut_at(audit, run.as_of))
    return event_ops.normalize_audit(done, run.zone).select(*event_ops.EVENT_COLUMNS)


def activity_events(spark: SparkSession, tables_dir: str, as_of: datetime | str | None = None) -> DataFrame:
    """Completed activity records as events: machine from labels and resource name, verb from subtype."""
    run = Run.start(spark, tables_dir, as_of)
    _, activity = run.raw_logs()
    done = event_ops.completed_activity(event_ops.cut_at(activity, run.as_of))
    return event_ops.normalize_activity(done, run.zone).select(*event_ops.EVENT_COLUMNS)


def classified_events(spark: SparkSession, tables_dir: str, as_of: datetime | str | None = None,
                      keep_ignored: bool = False) -> DataFrame:
    """Events with their action class; ignored verbs removed unless ``keep_ignored``."""
    events = Run.start(spark, tables_dir, as_of).events()
    if keep_ignored:
        return events.withColumn("action", classify_action("event"))
    return event_ops.classified(events).drop("verb_rank")


def ignored_verbs_kept(spark: SparkSession, tables_dir: str, as_of: datetime | str | None = None) -> DataFrame:
    """Every event with its action class, metadata edits included (class ``filter_out``)."""
    return classified_events(spark, tables_dir, as_of, keep_ignored=True)


def session_endpoints(spark: SparkSession, tables_dir: str, as_of: datetime | str | None = None) -> DataFrame:
    """Each kept event with the endpoints and length it gives if it opens a session."""
    run = Run.start(spark, tables_dir, as_of)
    return session_ops.endpoints(run.collapsed(), run.now)


def session_day_split(spark: SparkSession, tables_dir: str, as_of: datetime | str | None = None) -> DataFrame:
    """Every session and local date it covers: day numbers from both ends, edge-day and allotted seconds."""
    run = Run.start(spark, tables_dir, as_of)
    return daily_ops.session_day_detail(run.stored_sessions(), run.now)
