"""Loading arrived CSV files under a declared schema.

A load request names a file (bucket, name, generation), a destination
table, a schema of (name, type name) pairs, a write mode and day
partitioning.  All requests are validated together in one distributed
pass; the first failing check gives the reason:

``missing_source``  no finalized file with that key;
``unknown_type``    a type name that is neither a declared name nor a Spark SQL type;
``duplicate_name``  a column name twice;
``cell_count``      a record whose cell count differs from the schema;
``bad_cast``        a non-NULL cell that a strict cast rejects;
``other_day``       a ``$YYYYMMDD`` target receiving a row of another day, or naming no real day;
``bad_partition_field``  a day-partitioned request whose partition field is
                    not a DATE, TIMESTAMP or DATETIME column of the schema.

Only then is anything written, so a refused request leaves its
destination untouched.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

from pyspark.errors import AnalysisException, ArithmeticException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from fleetclock.functions.columns import wall_clock
from fleetclock.operators.arrivals import FILE_KEY

#: Declared type names (compared in upper case) and the Spark type each loads as.
DECLARED_TYPES = {
    "STRING": "string",
    "BYTES": "binary",
    "INTEGER": "bigint",
    "INT64": "bigint",
    "FLOAT": "double",
    "FLOAT64": "double",
    "NUMERIC": "decimal(38,9)",
    "BOOL": "boolean",
    "BOOLEAN": "boolean",
    "TIMESTAMP": "timestamp",
    "DATETIME": "timestamp_ntz",
    "DATE": "date",
}

#: Types that Spark knows but Parquet cannot hold.
NOT_STORED = ("void", "interval")

REASONS = ("missing_source", "unknown_type", "duplicate_name", "cell_count", "bad_cast", "other_day",
           "bad_partition_field")

#: Types a day-partitioning field may have.
DAY_TYPES = ("date", "timestamp", "timestamp_ntz")

_DECORATED = r"^(.+)\$(\d{8})$"


def accepted_types(spark: SparkSession, names: Iterable[str]) -> dict[str, str]:
    """Spark type text for every name (upper case) that cells can be loaded as.

    Names outside ``DECLARED_TYPES`` are left to Spark's own type parser.
    """
    found = {}
    nothing = spark.range(0)
    for name in {*names, *DECLARED_TYPES}:
        try:
            kind = nothing.select(F.lit("").try_cast(DECLARED_TYPES.get(name, name)).alias("cell")).dtypes[0][1]
        except (AnalysisException, ArithmeticException):  # no such type, or not one that text casts to
            continue
        if kind not in NOT_STORED:
            found[name] = kind
    return found


def _typed_ok(cell: Column, type_col: Column, types: list[str]) -> Column:
    """Whether ``cell`` casts strictly to the type named in ``type_col`` (one of ``types``)."""
    expr = None
    for t in types:
        ok = cell.try_cast(t).isNotNull() if t not in ("string", "binary") else F.lit(True)
        expr = F.when(type_col == F.lit(t), ok) if expr is None else expr.when(type_col == F.lit(t), ok)
    return cell.isNull() | (expr if expr is not None else F.lit(False))


def _day_of_cell(cell: Column, type_col: Column) -> Column:
    as_instant = wall_clock(cell.try_cast("timestamp"), "UTC").cast("date")
    return (
        F.when(type_col == "date", cell.try_cast("date"))
        .when(type_col == "timestamp", as_instant)
        .when(type_col == "timestamp_ntz", cell.try_cast("timestamp_ntz").cast("date"))
    )


def validate(jobs: DataFrame, parsed: DataFrame, types: dict[str, str]) -> DataFrame:
    """One row per request with ``reason`` and ``column`` of its first failing check, ``rows`` and ``fields``.

    ``parsed`` holds parsed files (see ``arrivals.parsed_files``);
    ``types`` comes from ``accepted_types`` over all type names of the requests.
    """
    files = parsed.select(
        *[F.col(c).alias(f"src_{c}") for c in FILE_KEY], "records", F.lit(True).alias("found")
    )
    cond = [jobs[f"source_{c}"] == files[f"src_{c}"] for c in FILE_KEY]
    j = jobs.join(files, cond, "left").drop(*[f"src_{c}" for c in FILE_KEY])

    type_of = F.create_map(*[F.lit(x) for pair in types.items() for x in pair])
    fields = F.transform("schema", lambda f: F.struct(
        f["name"].alias("name"), F.try_element_at(type_of, F.upper(f["field_type"])).alias("type")))
    j = j.withColumn("fields", fields).withColumn("n_fields", F.size("schema"))
    names = F.transform("schema", lambda f: f["name"])
    unknown = F.try_element_at(F.filter("fields", lambda f: f["type"].isNull()), F.lit(1))["name"]
    dup = F.try_element_at(
        F.filter(F.transform("schema", lambda f, i: F.struct(
            f["name"].alias("name"), (F.array_position(names, f["name"]) - F.lit(1) != i).alias("again"))),
            lambda x: x["again"]),
        F.lit(1),
    )["name"]
    j = (
        j.withColumn("unknown_col", unknown)
        .withColumn("dup_col", dup)
        .withColumn("bad_count", F.exists(F.coalesce("records", F.array()), lambda r: F.size(r) != F.col("n_fields")))
        .withColumn("target_day", F.try_to_date(F.nullif(F.regexp_extract("destination_table", _DECORATED, 2), F.lit("")), "yyyyMMdd"))
        .withColumn("one_day", F.col("destination_table").rlike(_DECORATED))
        .withColumn("by_day", F.col("one_day") | F.coalesce("time_partitioning", F.lit(False)))
        .withColumn("part_idx", F.array_position(names, F.col("partition_field")).cast("int"))
        .withColumn("rows", F.coalesce(F.size("records"), F.lit(0)).cast("long"))
    )

    shape_ok = (
        F.col("found").isNotNull() & F.col("unknown_col").isNull() & F.col("dup_col").isNull() & ~F.col("bad_count")
    )
    cells = (
        j.where(shape_ok)
        .select("job_id", "fields", "part_idx", "target_day", "one_day", F.explode("records").alias("cells"))
        .select("job_id", "fields", "part_idx", "target_day", "one_day", F.posexplode("cells").alias("idx", "cell"))
        .withColumn("type", F.try_element_at("fields", F.col("idx") + 1)["type"])
    )
    bad_cast = cells.where(~_typed_ok(F.col("cell"), F.col("type"), sorted(set(types.values())))).groupBy("job_id").agg(
        F.min("idx").alias("bad_idx")
    )
    day_checked = cells.where(
        F.col("one_day") & (F.col("idx") + 1 == F.col("part_idx")) & F.col("type").isin(*DAY_TYPES)
    )
    other_day = day_checked.where(
        F.coalesce(_day_of_cell(F.col("cell"), F.col("type")) != F.col("target_day"), F.lit(True))
    ).groupBy("job_id").agg(F.lit(True).alias("other_day"))

    v = j.join(bad_cast, "job_id", "left").join(other_day, "job_id", "left")
    reason = (
        F.when(F.col("found").isNull(), F.lit("missing_source"))
        .when(F.col("unknown_col").isNotNull(), F.lit("unknown_type"))
        .when(F.col("dup_col").isNotNull(), F.lit("duplicate_name"))
        .when(F.col("bad_count"), F.lit("cell_count"))
        .when(F.col("bad_idx").isNotNull(), F.lit("bad_cast"))
        .when(F.col("other_day").isNotNull() | (F.col("one_day") & F.col("target_day").isNull()), F.lit("other_day"))
        .when(F.col("by_day") & F.col("partition_field").isNotNull()
              & ~F.coalesce(F.when(F.col("part_idx") > 0, F.try_element_at("fields", F.col("part_idx"))["type"]
                                   .isin(*DAY_TYPES)), F.lit(False)),
              F.lit("bad_partition_field"))
    )
    column = (
        F.when(F.col("unknown_col").isNotNull(), F.col("unknown_col"))
        .when(F.col("dup_col").isNotNull(), F.col("dup_col"))
        .when(~F.col("bad_count") & F.col("bad_idx").isNotNull(), F.try_element_at("fields", F.col("bad_idx") + 1)["name"])
    )
    return v.select(
        "job_id", "submitted_at", "destination_table", "overwrite", "time_partitioning", "partition_field",
        "fields", "rows", reason.alias("reason"),
        F.when(reason.isin("unknown_type", "duplicate_name", "bad_cast"), column).alias("column"),
    )


def column_names(fields: Iterable[tuple[str, str]]) -> list[str]:
    """The names under which declared columns are stored.

    Tables are read without regard to letter case, so a name that differs from an
    earlier one only in case gets a number: ``id, ID`` become ``id, ID_2``.
    """
    names: list[str] = []
    for name, _ in fields:
        stored, number = name, 1
        while stored.lower() in {n.lower() for n in names}:
            number += 1
            stored = f"{name}_{number}"
        names.append(stored)
    return names


def typed_records(records: DataFrame, fields: list[tuple[str, str]]) -> DataFrame:
    """Records (``cells``) as columns of their declared types, named by ``column_names``."""
    return records.select(*[F.col("cells")[i].cast(t).alias(name) for i, ((_, t), name) in enumerate(zip(fields, column_names(fields)))])


def with_declared_types(df: DataFrame, schema: Iterable[tuple[str, str]], refused: str) -> DataFrame:
    """The columns of ``df`` that ``schema`` names, under their declared types, and ``refused``.

    ``refused`` holds the first column whose value a strict cast rejects, NULL
    if all are accepted.  Columns match by exact name; unknown types, repeated names and names that
    ``df`` lacks raise a ``ValueError``.
    """
    schema = list(schema)
    types = accepted_types(df.sparkSession, {kind.upper() for _, kind in schema})
    for fault, names in (
            ("unknown types", [kind for _, kind in schema if kind.upper() not in types]),
            ("repeated names", [n for i, (n, _) in enumerate(schema) if n in [m for m, _ in schema[:i]]]),
            ("missing columns", [n for n, _ in schema if df.columns.count(n) != 1])):
        if names:
            raise ValueError(f"{fault}: {names}")
    given = df.toDF(*[f"c{i}" for i in range(len(df.columns))])  # by place, as names may differ in case alone
    cells = [(name, F.col(f"c{df.columns.index(name)}"), types[kind.upper()]) for name, kind in schema]
    first = F.coalesce(*[F.when(c.isNotNull() & c.try_cast(t).isNull(), F.lit(name)) for name, c, t in cells])
    return given.select(*[c.try_cast(t).alias(stored) for (_, c, t), stored in zip(cells, column_names(schema))], first.alias(refused))


def joint_writes(requests: Iterable[Row]) -> Iterator[list[Row]]:
    """Requests that can be written together, in an order that gives the same tables.

    ``requests`` are sorted by table and time.  Requests in a row that add
    records of one schema to one destination are one write.
    """
    together: list[Row] = []
    for job in requests:
        if together and (job["overwrite"] or any(job[c] != together[0][c] for c in (
                "destination_table", "fields", "time_partitioning", "partition_field", "load_day"))):
            yield together
            together = []
        together.append(job)
    if together:
        yield together


def tables_apart(names: Iterable[str], path_of: Callable[[str], str]) -> list[list[str]]:
    """Tables in groups that can be written at the same time.

    Tables that share a folder, or of which one lies inside another's folder, are in one group.
    """
    groups: list[list[str]] = []
    outer = None
    for folder, name in sorted((path_of(name).split("/"), name) for name in names):
        if outer is None or folder[:len(outer)] != outer:
            groups.append([])
            outer = folder
        groups[-1].append(name)
    return groups
