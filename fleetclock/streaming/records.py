"""Streams of raw log records: deduplication, shard ingestion and live counts.

Every micro-batch function is idempotent, so a batch that is replayed
after a failure leaves the same output as one that ran once:

* deduplication appends only records not yet in the output table (the
  output itself is the memory of what was seen, pruned to the days the
  batch touches);
* shard ingestion writes each batch into its own partition, overwritten
  on replay;
* live counts keep running totals in Spark's state store and rewrite the
  output days that changed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetclock.functions.columns import wall_clock
from fleetclock.operators.events import events_with_status
from fleetclock.session import apply_settings, run_dir
from fleetclock.sources.logs import flatten_activity_log
from fleetclock.sources.tables import read_stored
from fleetclock.streaming.sources import activity_stream, audit_stream, run_until_caught_up

RECORD_COLUMNS = ("log", "log_name", "insert_id", "ts")


def record_stream(spark: SparkSession, tables_dir: str, max_files: int | None = None) -> DataFrame:
    """Identifying columns of every record of both logs, as one stream."""
    def keys(df: DataFrame, log: str) -> DataFrame:
        return df.select(F.lit(log).alias("log"), F.col("logName").alias("log_name"),
                         F.col("insertId").alias("insert_id"), F.col("timestamp").alias("ts"))
    return keys(audit_stream(spark, tables_dir, max_files), "audit").unionByName(
        keys(activity_stream(spark, tables_dir, max_files), "activity"))


def stream_dedupe_log_records(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                              max_files: int | None = None) -> DataFrame:
    """Append each record once to the output, however far apart its copies arrive."""
    apply_settings(spark)
    root = output_dir or run_dir(spark, "dedupe")
    table = os.path.join(root, "records")

    def batch_fn(batch: DataFrame, batch_id: int) -> None:
        new = batch.dropDuplicates(list(RECORD_COLUMNS)).withColumn("day", wall_clock("ts", "UTC").cast("date"))
        seen = read_stored(spark, table)
        if seen is not None:
            days = [r[0] for r in new.select("day").distinct().collect()]
            new = new.join(seen.where(F.col("day").isin(days)), [*RECORD_COLUMNS, "day"], "left_anti")
        new.write.mode("append").partitionBy("log", "day").parquet(table)

    run_until_caught_up(record_stream(spark, tables_dir, max_files), batch_fn, os.path.join(root, "_checkpoint"))
    out = read_stored(spark, table)
    return out.select(*RECORD_COLUMNS) if out is not None else spark.createDataFrame(
        [], "log string, log_name string, insert_id string, ts timestamp")


def incremental_shard_ingest(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                             max_files: int | None = None) -> DataFrame:
    """Load every activity-log row once into a table partitioned by shard day (``dt``)."""
    apply_settings(spark)
    root = output_dir or run_dir(spark, "shards")
    table = os.path.join(root, "activity")

    def batch_fn(batch: DataFrame, batch_id: int) -> None:
        rows = (flatten_activity_log(batch)
                .withColumn("dt", F.to_date("shard", "yyyyMMdd"))
                .withColumn("ingest_batch", F.lit(batch_id)))
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("dt", "ingest_batch").parquet(table))

    run_until_caught_up(activity_stream(spark, tables_dir, max_files), batch_fn, os.path.join(root, "_checkpoint"))
    return spark.read.parquet(table).drop("ingest_batch")


def stream_hourly_operation_counts(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                                   max_files: int | None = None) -> DataFrame:
    """Completed operations per UTC hour, project and verb, corrected when late records arrive.

    The running counts live in the streaming state store (no watermark, so
    however late a record is it still counts); each batch rewrites only the
    output days whose counts changed.
    """
    apply_settings(spark)
    root = output_dir or run_dir(spark, "hourly-counts")
    table = os.path.join(root, "counts")
    records = events_with_status(audit_stream(spark, tables_dir, max_files),
                                 activity_stream(spark, tables_dir, max_files))
    counts = (records.where("completed")
              .withColumn("window_start", F.date_trunc("hour", F.col("raw_ts")))
              .groupBy("window_start", "project_id", "event")
              .agg(F.count(F.lit(1)).alias("operations")))

    def batch_fn(changed: DataFrame, batch_id: int) -> None:
        changed = changed.withColumn("day", wall_clock("window_start", "UTC").cast("date"))
        old = read_stored(spark, table)
        merged = changed
        if old is not None:
            days = [r[0] for r in changed.select("day").distinct().collect()]
            kept = old.where(F.col("day").isin(days)).join(
                changed.select("window_start", "project_id", "event"),
                [old["window_start"] == changed["window_start"],
                 old["project_id"].eqNullSafe(changed["project_id"]),
                 old["event"].eqNullSafe(changed["event"])], "left_anti")
            merged = kept.unionByName(changed).checkpoint()
        (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("day").parquet(table))

    (counts.writeStream.outputMode("update").foreachBatch(batch_fn)
     .option("checkpointLocation", os.path.join(root, "_checkpoint"))
     .trigger(availableNow=True).start().awaitTermination())
    return spark.read.parquet(table).select("window_start", "project_id", "event", "operations")
