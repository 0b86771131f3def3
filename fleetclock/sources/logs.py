"""Readers of the two machine logs and their flat views.

Both logs are read under a declared nested schema.  The activity log comes
in daily shards; ``read_activity_log`` takes a folder, a file or a glob
such as ``.../activity_log_*`` and reads every shard as one relation, so
new shards are picked up by the same read.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetclock.sources.schemas import (
    ACTIVITY_LOG_SCHEMA,
    AUDIT_LOG_SCHEMA,
    BUCKET_EVENTS_SCHEMA,
    LOAD_JOBS_SCHEMA,
)

AUDIT_LOG = "audit_log"
ACTIVITY_LOG = "activity_log"
BUCKET_EVENTS = "bucket_events"
LOAD_JOBS = "load_jobs"


def table_path(tables_dir: str, name: str) -> str:
    """Location of a named input table inside a folder of Parquet tables."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_audit_log(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The audit log under its declared schema."""
    return spark.read.schema(AUDIT_LOG_SCHEMA).format(fmt).load(path)


def _shard_of_file() -> Column:
    """The ``YYYYMMDD`` in the name of a shard, which is a file or a folder of files; NULL without one."""
    of_folder = F.regexp_extract(F.col("_metadata.file_path"), rf"{ACTIVITY_LOG}[^/]*?(\d{{8}})", 1)
    of_file = F.regexp_extract(F.col("_metadata.file_name"), r"(\d{8})", 1)
    return F.coalesce(F.nullif(of_folder, F.lit("")), F.nullif(of_file, F.lit("")))


def read_activity_log(spark: SparkSession, path: str, fmt: str = "parquet",
                      shard_from_file_name: bool = False) -> DataFrame:
    """All activity-log shards under ``path`` (a folder, file or glob) as one relation.

    With ``shard_from_file_name``, shards written without a ``shard`` column
    take it from the ``YYYYMMDD`` in their file name.
    """
    df = spark.read.schema(ACTIVITY_LOG_SCHEMA).format(fmt).load(path)
    if not shard_from_file_name:
        return df
    return df.withColumn("shard", F.coalesce(F.col("shard"), _shard_of_file()))


def read_bucket_events(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(BUCKET_EVENTS_SCHEMA).parquet(path)


def read_load_jobs(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(LOAD_JOBS_SCHEMA).parquet(path)


def logs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """The audit log and all activity-log shards of a tables folder, found by their name's beginning."""
    return (
        read_audit_log(spark, table_path(tables_dir, AUDIT_LOG)),
        read_activity_log(spark, os.path.join(tables_dir, f"{ACTIVITY_LOG}*"), shard_from_file_name=True),
    )


def all_columns(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Every row of a log, all shards of it, with the columns its files have, declared or not.

    Shards without a ``shard`` column take it from their file name.
    """
    df = spark.read.option("mergeSchema", "true").parquet(
        os.path.join(tables_dir, f"{name}*") if name == ACTIVITY_LOG else table_path(tables_dir, name))
    if name != ACTIVITY_LOG:
        return df
    return df.withColumn("shard", F.coalesce("shard", _shard_of_file()) if "shard" in df.columns else _shard_of_file())


def flatten_audit_log(audit: DataFrame) -> DataFrame:
    """Every audit record with its leaves as flat columns; nothing filtered."""
    p = F.col("protopayload_auditlog")
    return audit.select(
        F.col("insertId").alias("insert_id"),
        F.col("resource.type").alias("resource_type"),
        F.col("resource.labels.project_id").alias("project_id"),
        F.col("resource.labels.instance_id").alias("instance_id"),
        p["resourceName"].alias("resource_name"),
        p["methodName"].alias("method_name"),
        p["authenticationInfo"]["principalEmail"].alias("principal_email"),
        F.col("operation.first").alias("op_first"),
        F.col("operation.last").alias("op_last"),
        F.col("timestamp").alias("ts"),
    )


def flatten_activity_log(activity: DataFrame) -> DataFrame:
    """Every activity record of every shard with its leaves as flat columns."""
    j = F.col("jsonPayload")
    return activity.select(
        F.col("shard"),
        F.col("insertId").alias("insert_id"),
        F.col("resource.labels.project_id").alias("project_id"),
        F.col("resource.labels.instance_id").alias("instance_id"),
        j["event_type"].alias("event_type"),
        j["event_subtype"].alias("event_subtype"),
        j["resource"]["name"].alias("resource_name"),
        j["actor"]["user"].alias("actor_user"),
        j["error"]["code"].alias("error_code"),
        F.col("timestamp").alias("ts"),
    )
