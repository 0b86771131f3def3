"""Column expressions shared by the jobs.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Wall-clock zone of every local time in the reports.
LOCAL_ZONE = "America/Los_Angeles"

#: Verbs (the text after ``instances.``) that open a running period.
START_VERBS = ("start", "insert")
#: Verbs that close a running period.
STOP_VERBS = ("stop", "delete")
#: Verbs dropped before any ordering logic (metadata edits).
IGNORED_VERBS = ("setMetadata",)
#: Tie-break order of verbs that share a timestamp; every other verb ranks last.
VERB_TIE_ORDER = ("insert", "start", "stop", "delete")

#: Machine key columns; NULL parts compare equal.
MACHINE_COLUMNS = ("project_id", "instance_id", "instance_name")

SECONDS_PER_DAY = 86400


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def wall_clock(instant: Column | str, zone: str = LOCAL_ZONE) -> Column:
    """An instant as the wall-clock time of ``zone`` (``timestamp_ntz``).

    The instant is first read as session-zone clock time and then moved to
    ``zone``, which is exact when the session zone is UTC.
    """
    return F.convert_timezone(F.current_timezone(), F.lit(zone), col(instant).cast("timestamp_ntz"))


def instant_literal(moment: datetime) -> Column:
    """A zone-aware Python datetime as a Spark ``timestamp`` literal."""
    return F.lit(moment.isoformat()).cast("timestamp")


def wall_clock_literal(moment: datetime, zone: str = LOCAL_ZONE) -> Column:
    """The wall clock of ``zone`` at ``moment`` as a ``timestamp_ntz`` literal."""
    return wall_clock(instant_literal(moment), zone)


def text_after(text: Column | str, marker: str) -> Column:
    """Everything after the first ``marker`` in ``text``; NULL when absent or empty."""
    c = col(text)
    pos = F.instr(c, marker)
    rest = c.substr(pos + F.lit(len(marker)), F.lit(1 << 30))
    return F.when(pos > 0, F.nullif(rest, F.lit("")))


def classify_action(event: Column | str) -> Column:
    """``start`` / ``stop`` / ``filter_out`` / ``OTHER`` (NULL verbs are OTHER)."""
    e = col(event)
    return (
        F.when(e.isin(*START_VERBS), F.lit("start"))
        .when(e.isin(*STOP_VERBS), F.lit("stop"))
        .when(e.isin(*IGNORED_VERBS), F.lit("filter_out"))
        .otherwise(F.lit("OTHER"))
    )


def verb_rank(event: Column | str) -> Column:
    """Rank used to order events that share a timestamp."""
    e = col(event)
    expr = F.when(e == VERB_TIE_ORDER[0], F.lit(0))
    for i, verb in enumerate(VERB_TIE_ORDER[1:], start=1):
        expr = expr.when(e == verb, F.lit(i))
    return expr.otherwise(F.lit(len(VERB_TIE_ORDER)))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end``, truncated toward zero."""
    return F.timestamp_diff("SECOND", col(start), col(end))


def exact_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Seconds from ``start`` to ``end`` with microsecond precision (double)."""
    return F.timestamp_diff("MICROSECOND", col(start), col(end)) / F.lit(1_000_000)


def format_duration(seconds: Column | str) -> Column:
    """``'<d> day <h> hr <m> min <s> sec'`` from floor-based parts of ``seconds``.

    Remainders keep the sign of the dividend, so negative lengths print every
    part negative.
    """
    s = col(seconds)
    days = F.floor(s / F.lit(SECONDS_PER_DAY))
    hours = F.floor(s / F.lit(3600)) % F.lit(24)
    minutes = F.floor(s / F.lit(60)) % F.lit(60)
    secs = s % F.lit(60)
    return F.concat(
        days.cast("string"), F.lit(" day "),
        hours.cast("string"), F.lit(" hr "),
        minutes.cast("string"), F.lit(" min "),
        secs.cast("string"), F.lit(" sec"),
    )


def instance_label(name: Column | str = "instance_name", instance_id: Column | str = "instance_id") -> Column:
    """``name:first-six-of-id``; NULL when either part is NULL."""
    return F.concat(col(name), F.lit(":"), F.substring(col(instance_id).cast("string"), 1, 6))


def machine_key() -> Column:
    """The machine key as one non-null struct; NULL parts group and join as equal."""
    return F.struct(*[F.col(c) for c in MACHINE_COLUMNS])


def midnight(day: Column | str) -> Column:
    """Midnight at the start of a date, as wall-clock ``timestamp_ntz``."""
    return col(day).cast("timestamp_ntz")


def hour_bucket(ts: Column | str, hours: int = 1) -> Column:
    """Hours since 1970-01-01 00:00 of a wall-clock time, in steps of ``hours``.

    Monotone in ``ts``, so ordered sequences can be cut into buckets that
    keep their order.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    n = F.timestamp_diff("HOUR", epoch, col(ts))
    return n if hours == 1 else F.floor(n / F.lit(hours))
