"""Plain SQL statements of what the jobs compute, for DuckDB.

They read the input tables as views named after them (``audit_log``,
``activity_log``, ``bucket_events``, ``load_jobs``) and state each result
the simple way: one window over a machine's whole history.  Tests run them
next to the Spark jobs and compare the rows.  ``as_of`` is the DuckDB
variable ``as_of`` (a TIMESTAMPTZ); unset, it is the current time.
"""

from __future__ import annotations

_AS_OF = "coalesce(getvariable('as_of')::TIMESTAMPTZ, now())"
_NOW = f"timezone('America/Los_Angeles', {_AS_OF})"


def _after(text: str, marker: str) -> str:
    return (f"nullif(CASE WHEN strpos({text}, '{marker}') > 0 "
            f"THEN substr({text}, strpos({text}, '{marker}') + {len(marker)}) END, '')")


#: Completed machine records of both logs, with log, record id, raw instant and error code.
TRACED_EVENTS_SQL = f"""
SELECT resource.labels.project_id AS project_id,
       resource.labels.instance_id AS instance_id,
       {_after('protopayload_auditlog.resourceName', 'instances/')} AS instance_name,
       protopayload_auditlog.authenticationInfo.principalEmail AS username,
       timezone('America/Los_Angeles', "timestamp") AS ts,
       {_after('protopayload_auditlog.methodName', 'instances.')} AS event,
       'audit' AS log, insertId AS insert_id, "timestamp" AS raw_ts,
       protopayload_auditlog.status.code AS error_code
FROM audit_log
WHERE resource.type = 'gce_instance' AND operation."last" = TRUE AND "timestamp" <= {_AS_OF}
UNION ALL
SELECT resource.labels.project_id,
       resource.labels.instance_id,
       jsonPayload.resource.name,
       jsonPayload.actor."user",
       timezone('America/Los_Angeles', "timestamp"),
       {_after('jsonPayload.event_subtype', 'instances.')},
       'activity', insertId, "timestamp", jsonPayload.error.code
FROM activity_log
WHERE jsonPayload.event_type = 'GCE_OPERATION_DONE' AND "timestamp" <= {_AS_OF}
"""

#: One row per completed record: machine, user, local wall-clock time and verb.
NORMALIZED_EVENTS_SQL = f"""
SELECT project_id, instance_id, instance_name, username, ts, event FROM ({TRACED_EVENTS_SQL})
"""

_MACHINE = "project_id, instance_id, instance_name"
_ORDER = "ts ASC NULLS FIRST, verb_rank, event ASC NULLS FIRST, username ASC NULLS FIRST"

#: Kept events (after dropping metadata edits and repeats) with neighbours and lifecycle.
COLLAPSED_EVENTS_SQL = f"""
WITH classified AS (
  SELECT *,
         CASE WHEN event IN ('start', 'insert') THEN 'start'
              WHEN event IN ('stop', 'delete') THEN 'stop'
              WHEN event = 'setMetadata' THEN 'filter_out'
              ELSE 'OTHER' END AS action,
         CASE event WHEN 'insert' THEN 0 WHEN 'start' THEN 1 WHEN 'stop' THEN 2
                    WHEN 'delete' THEN 3 ELSE 4 END AS verb_rank
  FROM ({NORMALIZED_EVENTS_SQL})
),
lagged AS (
  SELECT *, lag(action) OVER (PARTITION BY {_MACHINE} ORDER BY {_ORDER}) AS prev_action
  FROM classified WHERE action <> 'filter_out'
),
kept AS (
  SELECT * FROM lagged
  WHERE prev_action IS NULL OR action <> prev_action OR event IN ('insert', 'delete')
)
SELECT *,
       row_number() OVER w AS seq,
       lead(username) OVER w AS next_username,
       lead(ts) OVER w AS next_ts,
       lead(action) OVER w AS next_action,
       lead(event) OVER w AS next_event,
       max(CASE WHEN event = 'insert' THEN username END) OVER m AS insert_by,
       max(CASE WHEN event = 'insert' THEN ts END) OVER m AS insert_ts,
       max(CASE WHEN event = 'delete' THEN username END) OVER m AS delete_by,
       max(CASE WHEN event = 'delete' THEN ts END) OVER m AS delete_ts
FROM kept
WINDOW w AS (PARTITION BY {_MACHINE} ORDER BY {_ORDER}), m AS (PARTITION BY {_MACHINE})
"""

#: A machine's collapsed action sequence with neighbouring actions.
COLLAPSED_EVENT_HISTORY_SQL = f"""
SELECT project_id, instance_id, instance_name, seq, username, ts, event, action,
       prev_action, next_action, next_ts, next_username
FROM ({COLLAPSED_EVENTS_SQL})
"""

#: The session report.
SESSION_AUDIT_SQL = f"""
WITH paired AS (
  SELECT *,
         CASE WHEN action = 'start' AND next_action = 'stop' THEN date_sub('second', ts, next_ts)
              WHEN action = 'start' AND next_action IS NULL THEN date_sub('second', ts, {_NOW})
         END AS uptime_sec,
         action = 'start' AND next_action = 'stop' AS closed
  FROM ({COLLAPSED_EVENTS_SQL})
)
SELECT project_id, instance_id, instance_name,
       instance_name || ':' || substr(instance_id, 1, 6) AS instance,
       CASE WHEN closed THEN next_ts ELSE ts END AS last_action_ts,
       CAST(CAST(floor(uptime_sec / 86400) AS BIGINT) AS VARCHAR) || ' day '
         || CAST(CAST(floor(uptime_sec / 3600) AS BIGINT) % 24 AS VARCHAR) || ' hr '
         || CAST(CAST(floor(uptime_sec / 60) AS BIGINT) % 60 AS VARCHAR) || ' min '
         || CAST(uptime_sec % 60 AS VARCHAR) || ' sec' AS uptime,
       uptime_sec,
       username AS start_by, ts AS start_ts,
       CASE WHEN closed THEN next_username END AS stop_by,
       CASE WHEN closed THEN next_ts END AS stop_ts,
       insert_by, insert_ts, delete_by, delete_ts
FROM paired
WHERE uptime_sec IS NOT NULL
"""

#: Seconds of each session on each local date it covers.
SESSION_DAYS_SQL = f"""
WITH s AS (
  SELECT *, CAST(start_ts AS DATE) AS d0, CAST(stop_ts AS DATE) AS stop_day,
         CAST({_NOW} AS DATE) AS today, {_NOW} AS now_ts
  FROM ({SESSION_AUDIT_SQL})
),
b AS (
  SELECT *, coalesce(stop_day, today) AS d1,
         date_sub('second', start_ts, CAST(d0 + 1 AS TIMESTAMP)) AS first_sec,
         CASE WHEN stop_ts IS NULL THEN date_sub('second', CAST(today AS TIMESTAMP), now_ts)
              ELSE date_sub('second', CAST(stop_day AS TIMESTAMP), stop_ts) END AS last_sec
  FROM s
),
x AS (
  SELECT *, CAST(unnest(generate_series(CAST(d0 AS TIMESTAMP), CAST(d1 AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS dt
  FROM b WHERE d0 <= d1
)
SELECT project_id, instance_id, instance_name, start_ts, stop_ts, dt,
       CASE WHEN d0 = today OR d0 = stop_day THEN uptime_sec
            WHEN dt = d0 THEN first_sec
            WHEN dt = d1 THEN last_sec
            ELSE 86400 END AS seconds
FROM x
"""

#: The daily report.
DAILY_UPTIME_SQL = f"""
SELECT project_id, instance_id, instance_name,
       instance_name || ':' || substr(instance_id, 1, 6) AS instance, dt,
       CAST(sum(seconds) AS BIGINT) / 60 / 60 AS uptime_hr
FROM ({SESSION_DAYS_SQL})
GROUP BY ALL
"""

#: Creator, deleter and kept-event count per machine.
INSTANCE_LIFECYCLE_SQL = f"""
SELECT project_id, instance_id, instance_name,
       max(CASE WHEN event = 'insert' THEN username END) AS insert_by,
       max(CASE WHEN event = 'insert' THEN ts END) AS insert_ts,
       max(CASE WHEN event = 'delete' THEN username END) AS delete_by,
       max(CASE WHEN event = 'delete' THEN ts END) AS delete_ts,
       count(*) AS events
FROM ({COLLAPSED_EVENTS_SQL})
GROUP BY ALL
"""

_DAILY = f"({DAILY_UPTIME_SQL})"
_SESSIONS = f"({SESSION_AUDIT_SQL})"
_EVENTS = f"({NORMALIZED_EVENTS_SQL})"
_COLLAPSED = f"({COLLAPSED_EVENTS_SQL})"

#: Hours per machine and calendar month.
MONTHLY_UPTIME_SQL = f"""
SELECT project_id, instance_id, instance_name,
       instance_name || ':' || substr(instance_id, 1, 6) AS instance,
       CAST(date_trunc('month', dt) AS DATE) AS month, count(*) AS days, sum(uptime_hr) AS uptime_hr
FROM {_DAILY} GROUP BY ALL
"""

#: Hours per machine and Monday-based week.
WEEKLY_UPTIME_SQL = f"""
SELECT project_id, instance_id, instance_name, CAST(date_trunc('week', dt) AS DATE) AS week,
       count(*) AS days, sum(uptime_hr) AS uptime_hr
FROM {_DAILY} GROUP BY ALL
"""

#: Running total of a machine's hours up to each day.
CUMULATIVE_UPTIME_SQL = f"""
SELECT project_id, instance_id, instance_name, dt,
       sum(uptime_hr) OVER (PARTITION BY {_MACHINE} ORDER BY dt
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_uptime_hr
FROM {_DAILY}
"""

#: A machine's hours over the seven days ending on each day.
ROLLING_7DAY_UPTIME_SQL = f"""
SELECT a.project_id, a.instance_id, a.instance_name, a.dt, sum(b.uptime_hr) AS uptime_hr_7d
FROM {_DAILY} a JOIN {_DAILY} b
  ON a.project_id IS NOT DISTINCT FROM b.project_id AND a.instance_id IS NOT DISTINCT FROM b.instance_id
 AND a.instance_name IS NOT DISTINCT FROM b.instance_name AND b.dt BETWEEN a.dt - 6 AND a.dt
GROUP BY ALL
"""

#: Machines and hours per project and day.
UPTIME_BY_PROJECT_DAY_SQL = f"""
SELECT project_id, dt, count(*) AS machines, sum(uptime_hr) AS uptime_hr FROM {_DAILY} GROUP BY ALL
"""

#: Open sessions.
RUNNING_AT_AS_OF_SQL = f"""
SELECT project_id, instance_id, instance_name, instance, start_ts, start_by, uptime_sec AS running_sec
FROM {_SESSIONS} WHERE stop_ts IS NULL
"""

#: Machine state at the report's own wall clock.
INSTANCE_STATE_AT_SQL = f"""
SELECT project_id, instance_id, instance_name,
       coalesce(bool_or(start_ts <= {_NOW} AND (stop_ts IS NULL OR {_NOW} < stop_ts)), FALSE) AS running,
       max(CASE WHEN start_ts <= {_NOW} AND (stop_ts IS NULL OR {_NOW} < stop_ts) THEN start_ts END) AS since
FROM {_SESSIONS} GROUP BY ALL
"""

#: Sessions, machines and seconds per starter.
UPTIME_BY_USER_SQL = f"""
SELECT start_by, count(*) AS sessions, count(DISTINCT ({_MACHINE})) AS machines, sum(uptime_sec) AS total_sec
FROM {_SESSIONS} GROUP BY ALL
"""

#: Starts per machine and start date.
RESTARTS_PER_DAY_SQL = f"""
SELECT project_id, instance_id, instance_name, CAST(start_ts AS DATE) AS dt, count(*) AS starts,
       count(stop_ts) AS closed, sum(uptime_sec) AS uptime_sec
FROM {_SESSIONS} GROUP BY ALL
"""

#: Sessions stopped by another user.
STOP_BY_OTHER_USER_SQL = f"""
SELECT project_id, instance_id, instance_name, start_ts, start_by, stop_by, uptime_sec
FROM {_SESSIONS} WHERE start_by <> stop_by
"""

#: Gaps between a stop and the machine's next start.
DOWNTIME_GAPS_SQL = f"""
SELECT project_id, instance_id, instance_name, stop_ts, next_start_ts,
       date_sub('second', stop_ts, next_start_ts) AS gap_sec
FROM (SELECT *, lead(start_ts) OVER (PARTITION BY {_MACHINE} ORDER BY start_ts) AS next_start_ts FROM {_SESSIONS})
WHERE stop_ts IS NOT NULL AND next_start_ts IS NOT NULL
"""

#: The hundred longest sessions.
LONGEST_SESSIONS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY uptime_sec DESC, start_ts ASC NULLS FIRST, project_id ASC NULLS FIRST,
                               instance_id ASC NULLS FIRST, instance_name ASC NULLS FIRST) AS INTEGER) AS rank,
       project_id, instance_id, instance_name, start_ts, stop_ts, start_by, uptime_sec
FROM {_SESSIONS}
QUALIFY rank <= 100
"""

#: Ten machines with the most running time per project.
TOP_INSTANCES_BY_UPTIME_SQL = f"""
SELECT project_id, CAST(rank AS INTEGER) AS rank, instance_id, instance_name,
       instance_name || ':' || substr(instance_id, 1, 6) AS instance, total_sec
FROM (SELECT *, row_number() OVER (PARTITION BY project_id ORDER BY total_sec DESC,
                                   instance_id ASC NULLS LAST, instance_name ASC NULLS LAST) AS rank
      FROM (SELECT {_MACHINE}, sum(uptime_sec) AS total_sec FROM {_SESSIONS} GROUP BY ALL))
WHERE rank <= 10
"""

#: Sessions per project and length bucket.
SESSION_LENGTH_HISTOGRAM_SQL = f"""
SELECT project_id,
       CASE WHEN uptime_sec < 0 THEN 'negative' WHEN uptime_sec < 60 THEN '<1m' WHEN uptime_sec < 3600 THEN '<1h'
            WHEN uptime_sec < 86400 THEN '<1d' WHEN uptime_sec < 604800 THEN '<7d' ELSE '>=7d' END AS bucket,
       count(*) AS sessions, count(*) FILTER (WHERE stop_ts IS NULL) AS open
FROM {_SESSIONS} GROUP BY ALL
"""

#: Labels naming two or more machines.
LABEL_COLLISIONS_SQL = f"""
SELECT instance, count(DISTINCT ({_MACHINE})) AS machines FROM {_SESSIONS}
WHERE instance IS NOT NULL GROUP BY ALL HAVING count(DISTINCT ({_MACHINE})) >= 2
"""

_PER_MACHINE = f"""
SELECT {_MACHINE}, count(*) AS sessions, sum(uptime_sec) AS uptime_sec, max(start_ts) AS last_start_ts,
       max(stop_ts) AS last_stop_ts, bool_or(stop_ts IS NULL) AS has_open
FROM {_SESSIONS} GROUP BY ALL
"""

#: Machines never deleted and idle for 30 days.
IDLE_INSTANCES_SQL = f"""
SELECT l.project_id, l.instance_id, l.instance_name, p.last_start_ts, p.last_stop_ts
FROM ({INSTANCE_LIFECYCLE_SQL}) l LEFT JOIN ({_PER_MACHINE}) p
  ON l.project_id IS NOT DISTINCT FROM p.project_id AND l.instance_id IS NOT DISTINCT FROM p.instance_id
 AND l.instance_name IS NOT DISTINCT FROM p.instance_name
WHERE l.delete_ts IS NULL AND NOT coalesce(p.has_open, FALSE)
  AND (p.last_start_ts IS NULL OR p.last_start_ts <= {_NOW} - INTERVAL 30 DAY)
"""

#: Lifetime next to running time for created and deleted machines.
INSTANCE_LIFETIME_SQL = f"""
SELECT l.project_id, l.instance_id, l.instance_name, l.insert_ts, l.delete_ts,
       date_sub('second', l.insert_ts, l.delete_ts) AS lifetime_sec,
       CAST(coalesce(p.uptime_sec, 0) AS BIGINT) AS uptime_sec, coalesce(p.sessions, 0) AS sessions
FROM ({INSTANCE_LIFECYCLE_SQL}) l LEFT JOIN ({_PER_MACHINE}) p
  ON l.project_id IS NOT DISTINCT FROM p.project_id AND l.instance_id IS NOT DISTINCT FROM p.instance_id
 AND l.instance_name IS NOT DISTINCT FROM p.instance_name
WHERE l.insert_ts IS NOT NULL AND l.delete_ts IS NOT NULL
"""

#: Starts followed by an unknown verb.
ERASED_SESSIONS_SQL = f"""
SELECT project_id, instance_id, instance_name, ts AS start_ts, username AS start_by, next_event, next_ts
FROM {_COLLAPSED} WHERE action = 'start' AND next_action = 'OTHER'
"""

#: Stops that close nothing.
ORPHAN_STOPS_SQL = f"""
SELECT project_id, instance_id, instance_name, ts, username, event
FROM (SELECT *, lag(action) OVER (PARTITION BY {_MACHINE} ORDER BY seq) AS prev_kept FROM {_COLLAPSED})
WHERE action = 'stop' AND (prev_kept IS NULL OR prev_kept <> 'start')
"""

#: Inventory of machines.
MACHINE_FIRST_LAST_SEEN_SQL = f"""
SELECT {_MACHINE}, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS events,
       arg_max_null(event, (ts, verb_rank, event IS NOT NULL, event, username IS NOT NULL, username)) AS last_event
FROM (SELECT *, CASE event WHEN 'insert' THEN 0 WHEN 'start' THEN 1 WHEN 'stop' THEN 2
                           WHEN 'delete' THEN 3 ELSE 4 END AS verb_rank FROM {_EVENTS})
GROUP BY ALL
"""

#: Operations per user and verb.
USER_ACTIVITY_SUMMARY_SQL = f"""
SELECT username, event, count(*) AS operations, count(DISTINCT ({_MACHINE})) AS machines,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM {_EVENTS} GROUP BY ALL
"""

#: Operations by project, ISO weekday and local hour.
OPERATIONS_HEATMAP_SQL = f"""
SELECT project_id, CAST(isodow(ts) AS INTEGER) AS weekday, CAST(hour(ts) AS INTEGER) AS hour,
       count(*) AS operations, count(DISTINCT username) AS users
FROM {_EVENTS} GROUP BY ALL
"""

#: Operations per project, day and verb.
PROJECT_VERB_DAILY_SQL = f"""
SELECT project_id, CAST(ts AS DATE) AS dt, event, count(*) AS operations FROM {_EVENTS} GROUP BY ALL
"""

#: Events by missing key parts.
NULL_KEY_EVENTS_SQL = f"""
SELECT project_id IS NULL AS project_null, instance_id IS NULL AS instance_id_null,
       instance_name IS NULL AS name_null, count(*) AS events
FROM {_EVENTS} GROUP BY ALL
"""

#: Unknown verbs with their event and machine counts.
UNKNOWN_VERB_CENSUS_SQL = f"""
SELECT event, count(*) AS events, count(DISTINCT ({_MACHINE})) AS machines
FROM {_EVENTS}
WHERE event IS NULL OR event NOT IN ('start', 'insert', 'stop', 'delete', 'setMetadata')
GROUP BY ALL
"""

#: Ids seen under several names.
RENAMED_INSTANCES_SQL = f"""
SELECT project_id, instance_id, list_sort(list(DISTINCT instance_name)) AS names,
       count(DISTINCT instance_name) AS name_count
FROM {_EVENTS}
WHERE project_id IS NOT NULL AND instance_id IS NOT NULL AND instance_name IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT instance_name) >= 2
"""

_ALL_TRACED = TRACED_EVENTS_SQL.replace(f' AND "timestamp" <= {_AS_OF}', "")

#: Every record of both logs with its number of copies.
DEDUPE_LOG_RECORDS_SQL = """
SELECT log, log_name, insert_id, ts, count(*) AS copies FROM (
  SELECT 'audit' AS log, logName AS log_name, insertId AS insert_id, "timestamp" AS ts FROM audit_log
  UNION ALL
  SELECT 'activity', logName, insertId, "timestamp" FROM activity_log)
GROUP BY ALL
"""

#: Completed records that cannot be placed, with the first failing check.
QUARANTINE_LOG_RECORDS_SQL = f"""
SELECT log, insert_id, raw_ts AS ts,
       CASE WHEN project_id IS NULL THEN 'no_project' WHEN instance_id IS NULL THEN 'no_instance_id'
            WHEN instance_name IS NULL THEN 'no_name' WHEN event IS NULL THEN 'no_verb'
            WHEN username IS NULL OR trim(username, ' ') = '' THEN 'no_user' END AS reason
FROM ({_ALL_TRACED})
WHERE reason IS NOT NULL
"""

#: Rows, late rows and largest lag per log and UTC day.
LOG_DELIVERY_LAG_SQL = """
SELECT log, CAST(timezone('UTC', "timestamp") AS DATE) AS day, count(*) AS rows,
       count(*) FILTER (WHERE epoch_us(receiveTimestamp) - epoch_us("timestamp") > 3600000000) AS late_rows,
       max(epoch_us(receiveTimestamp) - epoch_us("timestamp")) / 1000000.0 AS max_lag_sec
FROM (SELECT 'audit' AS log, "timestamp", receiveTimestamp FROM audit_log
      UNION ALL SELECT 'activity', "timestamp", receiveTimestamp FROM activity_log)
GROUP BY ALL
"""

#: Operations matched across the two logs.
LOG_RECONCILIATION_SQL = """
SELECT operation_id, sum(a) AS audit_rows, sum(b) AS activity_rows, bool_or(ad) AS audit_done,
       bool_or(bd) AS activity_done
FROM (SELECT operation.id AS operation_id, 1 AS a, 0 AS b, coalesce(operation."last", FALSE) AS ad, FALSE AS bd
      FROM audit_log WHERE operation.id IS NOT NULL
      UNION ALL
      SELECT jsonPayload.operation.id, 0, 1, FALSE, coalesce(jsonPayload.event_type = 'GCE_OPERATION_DONE', FALSE)
      FROM activity_log WHERE jsonPayload.operation.id IS NOT NULL)
GROUP BY ALL
"""

#: First-to-last audit record time of each operation.
OPERATION_DURATIONS_SQL = """
SELECT operation_id, method_name, first_ts, last_ts,
       (epoch_us(last_ts) - epoch_us(first_ts)) / 1000000.0 AS duration_sec
FROM (SELECT operation.id AS operation_id,
             min("timestamp") FILTER (WHERE operation."first") AS first_ts,
             min("timestamp") FILTER (WHERE operation."last") AS last_ts,
             max(protopayload_auditlog.methodName) AS method_name
      FROM audit_log WHERE operation.id IS NOT NULL GROUP BY ALL)
WHERE first_ts IS NOT NULL AND last_ts IS NOT NULL
"""

#: Completed records with a non-zero error code.
FAILED_OPERATIONS_SQL = f"""
SELECT DISTINCT log, insert_id, raw_ts AS ts, project_id, instance_id, event, error_code AS code
FROM ({_ALL_TRACED})
WHERE error_code IS NOT NULL AND error_code <> 0
"""

_PERIODS = f"(SELECT *, coalesce(stop_ts, {_NOW}) AS end_ts FROM {_SESSIONS})"


def _slot_overlap(slot: str) -> str:
    return f"""
SELECT project_id, instance_id, instance_name, s AS slot_start,
       epoch_us(least(end_ts, s + INTERVAL 1 {slot})) - epoch_us(greatest(start_ts, s)) AS us
FROM (SELECT *, unnest(generate_series(date_trunc('{slot}', start_ts),
                                       date_trunc('{slot}', end_ts - INTERVAL 1 MICROSECOND),
                                       INTERVAL 1 {slot})) AS s
      FROM {_PERIODS} WHERE end_ts > start_ts)
"""


#: Seconds each machine ran in each local clock hour.
HOURLY_UPTIME_SQL = f"""
SELECT project_id, instance_id, instance_name, slot_start AS hour, sum(us) / 1000000.0 AS running_sec
FROM ({_slot_overlap('HOUR')}) GROUP BY ALL HAVING sum(us) > 0
"""

#: Sessions running at each hour mark, per project.
HOURLY_RUNNING_COUNT_SQL = f"""
SELECT project_id, h AS hour, count(*) AS running
FROM (SELECT project_id,
             unnest(generate_series(date_trunc('hour', start_ts - INTERVAL 1 MICROSECOND) + INTERVAL 1 HOUR,
                                    CASE WHEN stop_ts IS NULL THEN date_trunc('hour', end_ts)
                                         ELSE date_trunc('hour', end_ts - INTERVAL 1 MICROSECOND) END,
                                    INTERVAL 1 HOUR)) AS h
      FROM {_PERIODS})
GROUP BY ALL
"""

#: Most sessions of a project running at one instant, and the first such instant.
PEAK_CONCURRENCY_SQL = f"""
WITH p AS (SELECT * FROM {_PERIODS}
           WHERE (stop_ts IS NOT NULL AND stop_ts > start_ts) OR (stop_ts IS NULL AND start_ts <= end_ts)),
c AS (SELECT a.project_id, a.start_ts AS t, count(*) AS n
      FROM (SELECT DISTINCT project_id, start_ts FROM p) a JOIN p b
        ON a.project_id IS NOT DISTINCT FROM b.project_id AND b.start_ts <= a.start_ts
       AND (a.start_ts < b.end_ts OR (b.stop_ts IS NULL AND a.start_ts <= b.end_ts))
      GROUP BY ALL)
SELECT project_id, max(n) AS peak, arg_max(t, (n, -epoch_us(t))) AS peak_at FROM c GROUP BY ALL
"""

#: Overlapping session pairs of one machine.
SESSION_OVERLAP_CHECK_SQL = f"""
SELECT a.project_id, a.instance_id, a.instance_name, a.start_ts AS start_a, b.start_ts AS start_b
FROM {_PERIODS} a JOIN {_PERIODS} b
  ON a.project_id IS NOT DISTINCT FROM b.project_id AND a.instance_id IS NOT DISTINCT FROM b.instance_id
 AND a.instance_name IS NOT DISTINCT FROM b.instance_name
WHERE a.end_ts > a.start_ts AND b.end_ts > b.start_ts AND a.start_ts < b.start_ts AND b.start_ts < a.end_ts
"""

_UTC_PERIODS = _PERIODS.replace("America/Los_Angeles", "UTC")

#: Real running seconds per machine and UTC day, sessions built on UTC time.
DAILY_UPTIME_UTC_SQL = f"""
SELECT project_id, instance_id, instance_name, CAST(slot_start AS DATE) AS day, sum(us) / 1000000.0 AS running_sec
FROM ({_slot_overlap('DAY').replace(_PERIODS, _UTC_PERIODS)}) GROUP BY ALL HAVING sum(us) > 0
"""

#: Exact distinct non-NULL users per project and month.
EXACT_DISTINCT_USERS_SQL = f"""
SELECT project_id, CAST(date_trunc('month', ts) AS DATE) AS month, count(DISTINCT username) AS users
FROM {_EVENTS} GROUP BY ALL
"""

#: Exact distinct machines per project and local day.
EXACT_DAILY_ACTIVE_MACHINES_SQL = f"""
SELECT project_id, CAST(ts AS DATE) AS dt, count(DISTINCT ({_MACHINE})) AS machines FROM {_EVENTS} GROUP BY ALL
"""

#: Every project's session lengths in ascending order with their ranks.
RANKED_SESSION_LENGTHS_SQL = f"""
SELECT project_id, uptime_sec, row_number() OVER (PARTITION BY project_id ORDER BY uptime_sec) AS rnk,
       count(*) OVER (PARTITION BY project_id) AS n
FROM {_SESSIONS}
"""

#: Exact share of each starter in its project's sessions.
STARTER_SHARES_SQL = f"""
SELECT project_id, start_by, n / sum(n) OVER (PARTITION BY project_id) AS share
FROM (SELECT project_id, start_by, count(*) AS n FROM {_SESSIONS} GROUP BY ALL)
"""

#: What the publisher does with each notification.
ARRIVAL_AUDIT_SQL = """
WITH n AS (SELECT DISTINCT ON (event_id) event_id, event_type, name, generation FROM bucket_events),
o AS (
  SELECT *, CASE WHEN event_type <> 'OBJECT_FINALIZE' THEN 'ignored_type'
                 WHEN NOT ends_with(name, '.csv') THEN 'ignored_name' ELSE 'published' END AS outcome
  FROM n
),
t AS (
  SELECT *, CASE WHEN outcome = 'published'
                 THEN left(string_split(name, '/')[-1], length(string_split(name, '/')[-1]) - 4) END AS table_name
  FROM o
)
SELECT event_id, name, outcome, table_name,
       CASE WHEN outcome = 'published' THEN coalesce(
         max(generation) FILTER (WHERE outcome = 'published') OVER (PARTITION BY table_name) > generation, FALSE)
       END AS superseded
FROM t
"""

#: Completed operations per UTC hour, project and verb, with no as_of cut.
HOURLY_OPERATION_COUNTS_SQL = f"""
SELECT date_trunc('hour', raw_ts) AS window_start, project_id, event, count(*) AS operations
FROM ({_ALL_TRACED}) GROUP BY ALL
"""

#: One row per distinct record of either log.
DISTINCT_LOG_RECORDS_SQL = f"SELECT log, log_name, insert_id, ts FROM ({DEDUPE_LOG_RECORDS_SQL})"

_LATEST_RECEIPT = """(SELECT max(r) FROM (SELECT max(receiveTimestamp) AS r FROM audit_log
                                   UNION ALL SELECT max(receiveTimestamp) FROM activity_log))"""

#: The session report at the latest receive time of any log row.
SESSIONS_AT_LATEST_RECEIPT_SQL = SESSION_AUDIT_SQL.replace(_AS_OF, _LATEST_RECEIPT)

#: The daily report at the latest receive time of any log row.
DAILY_AT_LATEST_RECEIPT_SQL = DAILY_UPTIME_SQL.replace(_AS_OF, _LATEST_RECEIPT)

#: Every audit record with its leaves as flat columns.
SCAN_AUDIT_LOG_SQL = """
SELECT insertId AS insert_id, resource.type AS resource_type, resource.labels.project_id AS project_id,
       resource.labels.instance_id AS instance_id, protopayload_auditlog.resourceName AS resource_name,
       protopayload_auditlog.methodName AS method_name,
       protopayload_auditlog.authenticationInfo.principalEmail AS principal_email,
       operation."first" AS op_first, operation."last" AS op_last, "timestamp" AS ts
FROM audit_log
"""

#: Every activity record of every shard with its leaves as flat columns.
SCAN_ACTIVITY_SHARDS_SQL = """
SELECT shard, insertId AS insert_id, resource.labels.project_id AS project_id,
       resource.labels.instance_id AS instance_id, jsonPayload.event_type AS event_type,
       jsonPayload.event_subtype AS event_subtype, jsonPayload.resource.name AS resource_name,
       jsonPayload.actor."user" AS actor_user, jsonPayload.error.code AS error_code, "timestamp" AS ts
FROM activity_log
"""

#: Completed audit records as events.
AUDIT_EVENTS_SQL = f"""
SELECT project_id, instance_id, instance_name, username, ts, event FROM ({TRACED_EVENTS_SQL}) WHERE log = 'audit'
"""

#: Completed activity records as events.
ACTIVITY_EVENTS_SQL = f"""
SELECT project_id, instance_id, instance_name, username, ts, event FROM ({TRACED_EVENTS_SQL}) WHERE log = 'activity'
"""

#: Completed audit records, leaves as flat columns.
COMPLETED_AUDIT_RECORDS_SQL = f"""
SELECT * FROM ({SCAN_AUDIT_LOG_SQL}) WHERE resource_type = 'gce_instance' AND op_last = TRUE AND ts <= {_AS_OF}
"""

#: Completed activity records of all shards, leaves as flat columns.
COMPLETED_ACTIVITY_RECORDS_SQL = f"""
SELECT * FROM ({SCAN_ACTIVITY_SHARDS_SQL}) WHERE event_type = 'GCE_OPERATION_DONE' AND ts <= {_AS_OF}
"""

_ACTION = """CASE WHEN event IN ('start', 'insert') THEN 'start' WHEN event IN ('stop', 'delete') THEN 'stop'
              WHEN event = 'setMetadata' THEN 'filter_out' ELSE 'OTHER' END"""

#: Every event with its action class, metadata edits included.
EVENTS_WITH_ACTION_SQL = f"SELECT *, {_ACTION} AS action FROM ({NORMALIZED_EVENTS_SQL})"

#: Events with their action class, metadata edits removed.
CLASSIFIED_EVENTS_SQL = f"SELECT * FROM ({EVENTS_WITH_ACTION_SQL}) WHERE action <> 'filter_out'"

#: The event history written twice by appending.
EVENTS_TWICE_SQL = f"SELECT * FROM ({NORMALIZED_EVENTS_SQL}) UNION ALL SELECT * FROM ({NORMALIZED_EVENTS_SQL})"

#: The event history with its wall-clock date.
EVENTS_BY_DAY_SQL = f"SELECT *, CAST(ts AS DATE) AS dt FROM ({NORMALIZED_EVENTS_SQL})"

#: The day-partitioned event history after its latest day is replaced by that day's starts.
EVENTS_LATEST_DAY_REPLACED_SQL = f"""
WITH e AS ({EVENTS_BY_DAY_SQL}), last AS (SELECT max(dt) AS d FROM e)
SELECT e.* FROM e, last WHERE e.dt <> last.d OR e.event = 'start'
"""

#: Every activity-log row, flattened, with its shard as a date.
ACTIVITY_ROWS_BY_SHARD_SQL = f"SELECT *, strptime(shard, '%Y%m%d')::DATE AS dt FROM ({SCAN_ACTIVITY_SHARDS_SQL})"

#: Names and ids linked per project through shared pairs; identity = smallest id of the component.
MACHINE_IDENTITY_COMPONENTS_SQL = f"""
WITH RECURSIVE pairs AS (
  SELECT DISTINCT project_id, instance_id, instance_name FROM ({NORMALIZED_EVENTS_SQL})
  WHERE project_id IS NOT NULL AND instance_id IS NOT NULL AND instance_name IS NOT NULL
),
links AS (
  SELECT DISTINCT a.project_id, a.instance_id AS src, b.instance_id AS dst
  FROM pairs a JOIN pairs b ON a.project_id = b.project_id AND a.instance_name = b.instance_name
),
reach(project_id, src, dst) AS (
  SELECT project_id, src, dst FROM links
  UNION
  SELECT r.project_id, r.src, l.dst FROM reach r JOIN links l ON r.project_id = l.project_id AND r.dst = l.src
),
labels AS (SELECT project_id, src AS instance_id, min(dst) AS identity FROM reach GROUP BY ALL),
sized AS (
  SELECT l.project_id, l.identity, count(DISTINCT p.instance_id) AS ids, count(DISTINCT p.instance_name) AS names
  FROM pairs p JOIN labels l ON p.project_id = l.project_id AND p.instance_id = l.instance_id
  GROUP BY ALL
)
SELECT p.project_id, p.instance_id, p.instance_name, l.identity, s.ids, s.names
FROM pairs p JOIN labels l ON p.project_id = l.project_id AND p.instance_id = l.instance_id
JOIN sized s ON s.project_id = l.project_id AND s.identity = l.identity
"""
