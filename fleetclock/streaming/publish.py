"""Publishing arriving CSV files as tables, as a stream of bucket notifications.

Only finalized objects whose name ends in ``.csv`` count; each replaces the
table named after its base name, if it is newer (larger generation) than
the file the table was last published from.  Published tables are
partitions of one dataset, so one micro-batch rewrites all
the tables it touches in a single write and leaves the others alone.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetclock.operators import arrivals
from fleetclock.session import apply_settings, run_dir
from fleetclock.sources.published import published_index, write_published
from fleetclock.streaming.sources import bucket_stream, run_until_caught_up

def publish_csv_arrivals(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                         max_files: int | None = None) -> DataFrame:
    """Publish arriving ``.csv`` objects; returns which file each table was published from.

    ``published_table`` reads the records (``record_no``, ``cells``) of a
    table's newest file.  Rerunning with the same
    ``output_dir`` resumes from the stream checkpoint.
    """
    apply_settings(spark)
    root = output_dir or run_dir(spark, "published")

    def batch_fn(batch: DataFrame, batch_id: int) -> None:
        candidates = (
            arrivals.notifications(batch)
            .where(arrivals.is_publishable(F.col("event_type"), F.col("name")))
            .withColumn("table_name", arrivals.table_name("name"))
            .groupBy("table_name")
            .agg(F.max_by(F.struct("bucket", "name", "generation", "content"), F.col("generation")).alias("f"))
            .select("table_name", "f.*")
        )
        index = published_index(spark, root)
        if index is not None:
            candidates = candidates.join(index, "table_name", "left").where(
                F.col("source_generation").isNull() | (F.col("generation") > F.col("source_generation"))
            ).drop("source_name", "source_generation")
        chosen = candidates.checkpoint()
        if chosen.isEmpty():
            return
        recs = arrivals.records(arrivals.parsed_files(chosen.select("table_name", *arrivals.FILE_KEY, "content")))
        write_published(root, chosen, recs)

    run_until_caught_up(bucket_stream(spark, tables_dir, max_files), batch_fn, os.path.join(root, "_checkpoint"))
    index = published_index(spark, root)
    if index is None:
        return spark.createDataFrame([], "table_name string, source_name string, source_generation bigint")
    return index

