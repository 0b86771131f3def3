"""Stored tables: folders of Parquet files under one root on a shared filesystem.

A table name is ``dataset.table`` (or a path relative to the root).  A
suffix ``$YYYYMMDD`` names one day partition of a day-partitioned table.
Writes replace (``overwrite=True``) or append; day partitioning derives a
date column from a DATE or TIMESTAMP field, or uses the day of the load.
A one-day write checks every row's day in its own Spark action before the
old day is cleared, so a refused write changes nothing.  A write with
``aside`` computes all rows into a folder of its own first and only then
touches the table, so a computation that fails leaves the table as it was.
"""

from __future__ import annotations

import os
import re
from datetime import date, datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, TimestampNTZType, TimestampType

from fleetclock.functions.columns import wall_clock
from fleetclock.session import run_dir

_DECORATOR = re.compile(r"^(?P<table>.+)\$(?P<day>\d{8})$")


#: A day holds each machine once, so its names do not repeat and need a stronger compression than other tables.
PARTITION_CODEC = "zstd"


class WriteRefused(ValueError):
    """A write was refused before anything was changed."""


def split_decorator(name: str) -> tuple[str, date | None]:
    """``'d.t$20240106'`` -> ``('d.t', date(2024, 1, 6))``; no suffix gives ``None``."""
    m = _DECORATOR.match(name)
    if not m:
        return name, None
    return m.group("table"), datetime.strptime(m.group("day"), "%Y%m%d").date()


def unused_name(wanted: str, columns: list[str]) -> str:
    """``wanted``, with underscores in front until no column has that name in any case."""
    while wanted.lower() in {c.lower() for c in columns}:
        wanted = "_" + wanted
    return wanted


def written_aside(df: DataFrame) -> DataFrame:
    """The rows of ``df``, computed and kept in a new folder of the shared one."""
    path = run_dir(df.sparkSession, "aside")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def partition_columns(spark: SparkSession, path: str) -> list[str]:
    """Partition columns of a stored table, from the ``name=value`` folders of one of its files."""
    first = spark.read.parquet(path).select("_metadata.file_path").first()
    if first is None:
        return []
    root = path.rstrip("/")
    sample = first[0]
    rel = sample[sample.find(root) + len(root):] if root in sample else sample
    return [seg.split("=", 1)[0] for seg in rel.strip("/").split("/")[:-1] if "=" in seg]


def day_of(column: str, dtype) -> Column:
    """The day a DATE or TIMESTAMP value falls on; instants by their UTC date."""
    if isinstance(dtype, DateType):
        return F.col(column)
    if isinstance(dtype, TimestampType):
        return wall_clock(F.col(column), "UTC").cast("date")
    if isinstance(dtype, TimestampNTZType):
        return F.col(column).cast("date")
    return F.to_date(column)


def rebalanced(df: DataFrame, *columns: str) -> DataFrame:
    """Group rows by the partition columns before a partitioned write.

    The rebalance hint lets adaptive execution split a day that holds very
    many rows and merge small ones, so each partition gets few, full files.
    """
    return df.hint("rebalance", *columns)


def read_stored(spark: SparkSession, path: str, schema: str | None = None, **options: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing was stored there yet.

    Only a missing path or a folder without data files means that; any other
    error is raised, so a storage or permission fault never looks like an empty store.
    """
    try:
        reader = (spark.read if schema is None else spark.read.schema(schema)).options(**options)
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


class TableStore:
    """Tables stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def path(self, name: str) -> str:
        table, _ = split_decorator(name)
        return os.path.join(self.root, *table.split("."))

    def exists(self, name: str) -> bool:
        return read_stored(self.spark, self.path(name)) is not None

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def write(self, df: DataFrame, name: str, *options, **named_options) -> DataFrame:
        """Store ``df`` as table ``name`` and return the stored table; the options are those of ``save``."""
        self.save(df, name, *options, **named_options)
        return self.read(name)

    def save(
        self,
        df: DataFrame,
        name: str,
        overwrite: bool = True,
        time_partitioning: bool = False,
        partition_field: str | None = None,
        day_column: str | None = None,
        load_time: datetime | None = None,
        aside: bool = False,
        grouped: bool = False,
    ) -> None:
        """Store ``df`` as table ``name``.

        Without ``time_partitioning`` the table is unpartitioned.  With it,
        rows go to one partition per day: of ``partition_field`` when named,
        else of ``load_time`` (UTC, default now).  The day is stored in
        ``day_column`` (default ``dt``, or ``load_dt`` for load days, with an underscore
        in front if the rows have such a column), unless
        the field is itself a DATE, which is then the partition column.
        ``grouped`` rows lie together by day already.
        """
        if aside:
            df = written_aside(df)
        table, one_day = split_decorator(name)
        path = self.path(table)
        mode = "overwrite" if overwrite else "append"
        if not time_partitioning:
            if one_day is not None:
                raise WriteRefused("a day partition needs a day-partitioned table")
            df.write.mode(mode).parquet(path)
            return

        if partition_field:
            dtype = df.schema[partition_field].dataType
            if isinstance(dtype, DateType) and day_column in (None, partition_field):
                day_column = partition_field
                staged = df
            else:
                day_column = day_column or unused_name("dt", df.columns)
                staged = df.withColumn(day_column, day_of(partition_field, dtype))
        else:
            day_column = day_column or unused_name("load_dt", df.columns)
            loaded = (load_time or datetime.now(timezone.utc)).astimezone(timezone.utc).date()
            staged = df.withColumn(day_column, F.lit(one_day or loaded).cast("date"))

        if one_day is not None:
            self._save_day(staged, table, one_day, day_column, overwrite)
        else:
            (staged if grouped else rebalanced(staged, day_column)).write.mode(mode).option(
                "compression", PARTITION_CODEC).partitionBy(day_column).parquet(path)

    def write_day(self, df: DataFrame, table: str, day: date, day_column: str = "dt",
                  overwrite: bool = True) -> DataFrame:
        """Replace (or add to) exactly one day partition; other days stay untouched.

        Every row must belong to ``day``; this is checked in a separate action
        before the partition is cleared.  No rows leave the day empty.
        """
        self._save_day(df, table, day, day_column, overwrite)
        return self.read(table)

    def _save_day(self, df: DataFrame, table: str, day: date, day_column: str, overwrite: bool) -> None:
        others = df.where(F.col(day_column).isNull() | (F.col(day_column) != F.lit(day))).limit(1).count()
        if others:
            raise WriteRefused(f"rows of another day than {day.isoformat()} in a write to that day")
        target = os.path.join(self.path(table), f"{day_column}={day.isoformat()}")
        df.drop(day_column).write.mode("overwrite" if overwrite else "append").parquet(target)

    def copy(self, source: str, destination: str, overwrite: bool = True) -> DataFrame:
        """Copy a table, replacing or appending, with the source's partition columns."""
        src, dst = self.path(source), self.path(destination)
        if os.path.normpath(src) == os.path.normpath(dst):
            raise WriteRefused("source and destination are the same table")
        parts = partition_columns(self.spark, src)
        source_df = self.spark.read.parquet(src)
        writer = (rebalanced(source_df, *parts) if parts else source_df).write.mode(
            "overwrite" if overwrite else "append")
        if parts:
            writer = writer.partitionBy(*parts)
        writer.parquet(dst)
        return self.read(destination)

    def preview(self, name: str, n: int = 20) -> DataFrame:
        """Up to ``n`` rows of a table, in no set order."""
        return self.read(name).limit(n)
