"""Streaming reads of the logs and of the bucket notifications.

Each source is a file stream over a folder, file or glob: a file that
lands there later is picked up by the next trigger, and the query's
checkpoint remembers which files were consumed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from fleetclock.sources.logs import ACTIVITY_LOG, AUDIT_LOG, BUCKET_EVENTS
from fleetclock.sources.schemas import ACTIVITY_LOG_SCHEMA, AUDIT_LOG_SCHEMA, BUCKET_EVENTS_SCHEMA


def stream_glob(tables_dir: str, name: str) -> str:
    """Every file or folder in ``tables_dir`` whose name starts with ``name``."""
    return os.path.join(tables_dir, f"{name}*")


def _reader(spark: SparkSession, schema, max_files: int | None):
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader


def audit_stream(spark: SparkSession, tables_dir: str, max_files: int | None = None) -> DataFrame:
    return _reader(spark, AUDIT_LOG_SCHEMA, max_files).parquet(stream_glob(tables_dir, AUDIT_LOG))


def activity_stream(spark: SparkSession, tables_dir: str, max_files: int | None = None) -> DataFrame:
    return _reader(spark, ACTIVITY_LOG_SCHEMA, max_files).parquet(stream_glob(tables_dir, ACTIVITY_LOG))


def bucket_stream(spark: SparkSession, tables_dir: str, max_files: int | None = None) -> DataFrame:
    return _reader(spark, BUCKET_EVENTS_SCHEMA, max_files).parquet(stream_glob(tables_dir, BUCKET_EVENTS))


def run_until_caught_up(df: DataFrame, batch_fn, checkpoint: str, name: str | None = None) -> None:
    """Process everything available now through ``batch_fn(batch, batch_id)``, then stop.

    The checkpoint makes a rerun resume after the last committed batch.
    """
    writer = df.writeStream.foreachBatch(batch_fn).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer.trigger(availableNow=True).start().awaitTermination()
