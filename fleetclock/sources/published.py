"""Storage of published CSV files: one partition of a dataset per table.

The partition is named after the table with a letter in front, so an empty name,
``007`` or ``a.b`` each keep a partition of their own and no name can point
outside the dataset.  Each publication also writes one row without a record
number; it replaces the old partition even when the new file has no records.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetclock.sources.tables import read_stored

RECORDS = "table_key string, table_name string, record_no bigint, cells array<string>"
INDEX = "table_key string, table_name string, source_name string, source_generation bigint"


def _key(name):
    return F.concat(F.lit("t"), name)


def _replace(df: DataFrame, path: str) -> None:
    (df.withColumn("table_key", _key(F.col("table_name"))).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("table_key").parquet(path))


def write_published(root: str, files: DataFrame, records: DataFrame) -> None:
    """Replace the tables of ``files`` (table_name, name, generation) by ``records`` (table_name, record_no, cells)."""
    marks = files.select("table_name", F.lit(None).cast("bigint").alias("record_no"), F.lit(None).cast("array<string>").alias("cells"))
    _replace(records.select("table_name", "record_no", "cells").unionAll(marks), os.path.join(root, "tables"))
    _replace(files.select("table_name", F.col("name").alias("source_name"), F.col("generation").alias("source_generation")),
             os.path.join(root, "index"))


def published_index(spark: SparkSession, root: str) -> DataFrame | None:
    """Which file each table was published from; None before the first publication."""
    index = read_stored(spark, os.path.join(root, "index"), INDEX)
    return None if index is None else index.drop("table_key")


def published_table(spark: SparkSession, root: str, table_name: str) -> DataFrame:
    """Records of one published table."""
    stored = spark.read.schema(RECORDS).parquet(os.path.join(root, "tables"))
    return stored.where((F.col("table_key") == _key(F.lit(table_name))) & F.col("record_no").isNotNull()).select("record_no", "cells")


VERSIONS = "name string, version string, published_at timestamp"


def publish_report(rows: DataFrame, root: str, name: str) -> None:
    """Make ``rows`` the content of the published table ``name``; no rows empty it."""
    spark, version = rows.sparkSession, uuid.uuid4().hex
    rows.write.parquet(os.path.join(root, "reports", name, version))
    spark.createDataFrame([(name, version)], "name string, version string").coalesce(1).withColumn(
        "published_at", F.current_timestamp()).write.mode("append").parquet(os.path.join(root, "versions"))


def published_report(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """The current version of a published report; None if it was never published."""
    versions = read_stored(spark, os.path.join(root, "versions"), VERSIONS)
    if versions is None:
        return None
    last = versions.where(F.col("name") == name).orderBy(F.col("published_at").desc()).first()
    return None if last is None else spark.read.parquet(os.path.join(root, "reports", name, last.version))
