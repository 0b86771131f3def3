"""Object notifications of the export bucket, and the CSV files they carry.

The publisher reacts to ``OBJECT_FINALIZE`` notifications whose object
name ends in ``.csv`` (case-sensitive); the file replaces a table named
after the last path segment of the name without ``.csv``.  Repeated
notifications share an ``event_id`` and count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetclock.functions.csvtext import parse_csv

FINALIZE = "OBJECT_FINALIZE"
CSV_SUFFIX = ".csv"
FILE_KEY = ("bucket", "name", "generation")


def base_name(name: Column | str) -> Column:
    """Last path segment of an object name."""
    c = F.col(name) if isinstance(name, str) else name
    return F.element_at(F.split(c, "/", -1), -1)


def table_name(name: Column | str) -> Column:
    """Table a ``.csv`` object publishes to: its base name minus ``.csv``, unchanged otherwise."""
    seg = base_name(name)
    return seg.substr(F.lit(1), F.length(seg) - F.lit(len(CSV_SUFFIX)))


def is_publishable(event_type: Column, name: Column) -> Column:
    """A finalized object whose name ends in ``.csv``."""
    return (event_type == F.lit(FINALIZE)) & name.endswith(CSV_SUFFIX)


def notifications(bucket_events: DataFrame) -> DataFrame:
    """One row per notification (``event_id``); repeats are identical rows."""
    return bucket_events.dropDuplicates(["event_id"])


def arrival_audit(bucket_events: DataFrame) -> DataFrame:
    """What the publisher does with each notification, and whether a newer file replaced it."""
    n = notifications(bucket_events)
    published = is_publishable(F.col("event_type"), F.col("name"))
    outcome = (
        F.when(F.col("event_type") != F.lit(FINALIZE), F.lit("ignored_type"))
        .when(~F.col("name").endswith(CSV_SUFFIX), F.lit("ignored_name"))
        .otherwise(F.lit("published"))
    )
    with_table = n.withColumn("outcome", outcome).withColumn(
        "table_name", F.when(published, table_name("name"))
    )
    newest = with_table.where("outcome = 'published'").groupBy("table_name").agg(F.max("generation").alias("newest"))
    return with_table.join(newest, "table_name", "left").select(
        "event_id", "name", "outcome", "table_name",
        F.when(F.col("outcome") == "published", F.coalesce(F.col("newest") > F.col("generation"), F.lit(False)))
        .alias("superseded"),
    )


def finalized_files(bucket_events: DataFrame) -> DataFrame:
    """One row per finalized file (bucket, name, generation) that has content."""
    return (
        bucket_events.where((F.col("event_type") == F.lit(FINALIZE)) & F.col("content").isNotNull())
        .select(*FILE_KEY, "content")
        .dropDuplicates(list(FILE_KEY))
    )


def parsed_files(files: DataFrame) -> DataFrame:
    """Files with ``header`` (first record), ``records`` (the rest) and ``open_quote``."""
    p = files.withColumn("__p", parse_csv("content")).drop("content")
    recs = F.col("__p.records")
    return p.select(
        *[c for c in files.columns if c != "content"],
        F.when(F.size(recs) > 0, recs[0]).alias("header"),
        F.when(F.size(recs) > 1, F.slice(recs, 2, F.size(recs))).otherwise(F.array()).alias("records"),
        F.col("__p.open_quote").alias("open_quote"),
    )


def records(parsed: DataFrame) -> DataFrame:
    """One row per data record: ``record_no`` from 1 in file order and its ``cells``."""
    keep = [c for c in parsed.columns if c not in ("records", "header", "open_quote")]
    return parsed.select(*keep, F.posexplode("records").alias("pos", "cells")).select(
        *keep, (F.col("pos") + F.lit(1)).cast("long").alias("record_no"), "cells"
    )


def parse_errors(parsed: DataFrame) -> DataFrame:
    """Records whose cell count differs from the header's, and files ending inside a quote."""
    expected = F.size("header").cast("int")
    recs = records(parsed.where(F.col("header").isNotNull())).join(
        parsed.select(*FILE_KEY, expected.alias("expected")), list(FILE_KEY)
    )
    bad = recs.where(F.size("cells") != F.col("expected")).select(
        *FILE_KEY, "record_no", F.size("cells").cast("int").alias("cells"), "expected"
    )
    open_files = parsed.where(F.col("open_quote")).select(
        *FILE_KEY, F.lit(None).cast("long").alias("record_no"), F.lit(None).cast("int").alias("cells"),
        expected.alias("expected"),
    )
    return bad.unionByName(open_files)


_WHOLE = r"-?(0|[1-9][0-9]*)"
_DAY = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?"


def _fits(cell: Column) -> dict[str, Column]:
    """Whether a whole cell reads as each type, the narrowest type first; NULL for a NULL cell."""
    def form(pattern: str) -> Column:
        return cell.rlike(rf"\A({pattern})\z")

    in_range = F.substring_index(cell, ".", 1).try_cast("bigint").isNotNull()
    real_day = F.substring(cell, 1, 10).try_cast("date").isNotNull()
    return {
        "INTEGER": form(_WHOLE) & in_range,
        "FLOAT": form(rf"{_WHOLE}(\.[0-9]+)?") & in_range,
        "BOOLEAN": form("(?i:true|false|yes|no|1|0)"),
        "DATE": form(_DAY) & real_day,
        "TIMESTAMP": form(rf"{_DAY}([ T]{_TIME})?") & real_day,
    }


def proposed_schemas(parsed: DataFrame) -> DataFrame:
    """One row per file and column: the narrowest type that all its cells fit, STRING if none does or all are NULL.

    Records that do not fit the header are left out, and so are files that end inside a quote.
    """
    whole = parsed.where(F.col("header").isNotNull() & ~F.col("open_quote"))
    width = F.size("header")
    lines = whole.select(*FILE_KEY, F.posexplode(F.concat(
        F.array("header"), F.filter("records", lambda r: F.size(r) == width))).alias("line", "cells"))
    cells = lines.select(*FILE_KEY, "line", F.posexplode("cells").alias("pos", "cell"))
    value = F.when(F.col("line") > 0, F.col("cell"))
    fits = _fits(F.col("value"))
    columns = cells.withColumn("value", value).groupBy(*FILE_KEY, "pos").agg(
        F.max(F.when(F.col("line") == 0, F.col("cell"))).alias("column_name"),
        *[F.bool_and(F.when(F.col("value").isNotNull(), fit)).alias(name) for name, fit in fits.items()])
    return columns.select(
        *FILE_KEY, (F.col("pos") + 1).cast("int").alias("position"), "column_name",
        F.coalesce(*[F.when(F.col(name), F.lit(name)) for name in fits], F.lit("STRING")).alias("field_type"))
