"""Jobs over the export bucket's notifications: audit, publish, parse checks and loads."""

from __future__ import annotations

import logging
import os
import uuid
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from py4j.protocol import Py4JError
from pyspark import inheritable_thread_target
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetclock.operators import arrivals, loads
from fleetclock.plans.run import Run
from fleetclock.sources import logs as log_sources
from fleetclock.sources.published import published_table, write_published
from fleetclock.sources.tables import TableStore, WriteRefused, read_stored, split_decorator, unused_name, written_aside

log = logging.getLogger(__name__)

#: Tables that load requests fill at the same time.  Most files are small, so a write alone leaves the cluster idle.
TABLES_AT_ONCE = 8

#: Folder of a table store that lists the load requests already written.
LEDGER = "_loaded_requests"


def _bucket_events(run: Run) -> DataFrame:
    return log_sources.read_bucket_events(run.spark, run.table(log_sources.BUCKET_EVENTS))


def arrival_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per notification: published or ignored, the target table, and whether a newer file replaced it."""
    return arrivals.arrival_audit(_bucket_events(Run.start(spark, tables_dir)))


def csv_parse_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of arrived CSV files that do not fit their header, and files ending inside a quote."""
    events = _bucket_events(Run.start(spark, tables_dir))
    return arrivals.parse_errors(arrivals.parsed_files(arrivals.finalized_files(events)))


def propose_load_schemas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A declared schema for every arrived CSV file, so that load requests need not be written by hand."""
    events = _bucket_events(Run.start(spark, tables_dir))
    return arrivals.proposed_schemas(arrivals.parsed_files(arrivals.finalized_files(events)))


def publish_csv_object(spark: SparkSession, tables_dir: str, bucket: str | None = None, name: str | None = None,
                       generation: int | None = None, output_dir: str | None = None) -> DataFrame:
    """Publish one CSV object as a table named after the file: its records in order, cells as text.

    Without a key, the newest publishable object (largest generation) is taken.
    The table replaces any earlier content; the stored rows are returned.
    """
    run = Run.start(spark, tables_dir)
    events = _bucket_events(run)
    files = arrivals.finalized_files(events)
    if bucket is None or name is None or generation is None:
        pick = (files.where(F.col("name").endswith(arrivals.CSV_SUFFIX))
                .orderBy(F.col("generation").desc(), "bucket", "name").select(*arrivals.FILE_KEY).first())
        if pick is None:
            return spark.createDataFrame([], "record_no bigint, cells array<string>")
        bucket, name, generation = pick
    one = files.where((F.col("bucket") == bucket) & (F.col("name") == name) & (F.col("generation") == generation))
    table = name.rsplit("/", 1)[-1].removesuffix(arrivals.CSV_SUFFIX)
    recs = arrivals.records(arrivals.parsed_files(one)).withColumn("table_name", F.lit(table))
    root = output_dir or run.path("published")
    write_published(root, one.select(F.lit(table).alias("table_name"), "name", "generation"), recs)
    return published_table(spark, root, table)


def _validated(run: Run) -> tuple[DataFrame, DataFrame]:
    events = _bucket_events(run)
    jobs = log_sources.read_load_jobs(run.spark, run.table(log_sources.LOAD_JOBS))
    parsed = run.store(arrivals.parsed_files(arrivals.finalized_files(events)), "parsed_files")  # each file is split once
    names = jobs.select(F.explode("schema.field_type").alias("t")).select(F.upper("t")).distinct().collect()  # type names only
    return loads.validate(jobs, parsed, loads.accepted_types(run.spark, {t for (t,) in names if t})), parsed


def load_rejections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Why each refused load request was refused, and the first offending column."""
    validated, _ = _validated(Run.start(spark, tables_dir))
    return validated.where(F.col("reason").isNotNull()).select("job_id", "reason", "column")


def _load_tables(store: TableStore, staged: DataFrame, requests: DataFrame) -> list[int]:
    """Write requests one after the other, table by table in order of time; returns those that could not be written."""
    failed: list[int] = []
    for together in loads.joint_writes(requests.orderBy("table", "submitted_at", "job_id").toLocalIterator()):
        job, ids = together[0], [r["job_id"] for r in together]
        fields = [(f["name"], f["type"]) for f in job["fields"]]
        typed = loads.typed_records(staged.where(F.col("job_id").isin(ids)), fields)
        decorated = split_decorator(job["destination_table"])[1] is not None
        by_day = bool(job["time_partitioning"]) or decorated
        declared = job["partition_field"] if by_day else None
        field = dict(zip(dict(fields), typed.columns)).get(declared)
        day_column = field if dict(fields).get(declared) == "date" else unused_name("partition_date", typed.columns)
        try:
            store.save(typed, job["destination_table"], overwrite=job["overwrite"], time_partitioning=by_day,
                       partition_field=field, day_column=day_column, load_time=job["submitted_at"])
        except (PySparkException, Py4JError, WriteRefused):
            log.exception("requests %s could not be written to %s", ids, job["destination_table"])
            failed += ids
            continue
        # An entry has a folder of its own, as writes that end at the same time must not share one.
        store.spark.createDataFrame([(i,) for i in ids], "job_id bigint").coalesce(1).write.parquet(
            os.path.join(store.root, LEDGER, f"entry={uuid.uuid4().hex}"))
        log.info("loaded %s requests into %s", len(ids), job["destination_table"])
    return failed


def load_declared_schema(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run every load request: validate all of them, then write the accepted files, each table's in request order.

    Files are cast to their declared schema and written with the requested
    mode and day partitioning (by the day of ``partition_field``, else by
    load day) into tables under ``output_dir`` (default: the run's folder).
    A ``$YYYYMMDD`` target touches only that day.  Several tables are written at once.  Each written request is
    recorded under ``_loaded_requests``, so a rerun into the same
    ``output_dir`` after a stop skips what was already loaded.  A write that
    fails is logged and concerns its own requests only; a rerun tries them again.  Returns one
    row per request: accepted and written, and the records loaded.
    """
    run = Run.start(spark, tables_dir)
    validated, parsed = _validated(run)
    validated = run.store(validated, "load_validation")
    accepted = validated.where(F.col("reason").isNull())
    files = parsed.select(*[F.col(c).alias(f"source_{c}") for c in arrivals.FILE_KEY], "records")
    jobs = log_sources.read_load_jobs(spark, run.table(log_sources.LOAD_JOBS))
    staged = run.store(
        accepted.select("job_id").join(jobs, "job_id").join(
            files, [f"source_{c}" for c in arrivals.FILE_KEY]
        ).select("job_id", F.explode("records").alias("cells")),
        "load_records", partition_by=["job_id"],
    )
    store = TableStore(spark, output_dir or run.path("loaded"))
    loaded = read_stored(spark, os.path.join(store.root, LEDGER), recursiveFileLookup="true")
    pending = accepted if loaded is None else accepted.join(loaded, "job_id", "left_anti")
    requests = pending.select(
        "job_id", "destination_table", "overwrite", "time_partitioning", "partition_field", "fields", "submitted_at",
        F.to_date("submitted_at").alias("load_day"), F.regexp_replace("destination_table", r"\$\d{8}$", "").alias("table"))
    names = [table for (table,) in requests.select("table").distinct().collect()]  # names of tables only
    with ThreadPoolExecutor(TABLES_AT_ONCE) as pool:
        writes = [pool.submit(inheritable_thread_target(spark)(_load_tables), store, staged, requests.where(F.col("table").isin(tables)))
                  for tables in loads.tables_apart(names, store.path)]
        failed = [job_id for write in writes for job_id in write.result()]
    done = F.col("reason").isNull() & ~F.col("job_id").isin(failed)
    return validated.select("job_id", "destination_table", done.alias("accepted"),
                            F.when(done, F.col("rows")).otherwise(F.lit(0)).cast("long").alias("rows"))


def load_frame(store: TableStore, frame: DataFrame, destination: str, schema: Iterable[tuple[str, str]], overwrite: bool = True,
               time_partitioning: bool = False, partition_field: str | None = None) -> None:
    """Load rows that a job already holds into a table under a declared schema.

    Columns match by name.  All rows are cast and checked in a folder of their own
    before the destination is touched; a refused frame raises a ``ValueError`` and changes nothing.
    """
    schema = list(schema)
    refused = unused_name("refused", [name for name, _ in schema])
    typed = written_aside(loads.with_declared_types(frame, schema, refused))
    if (fault := typed.where(F.col(refused).isNotNull()).select(refused).first()) is not None:
        raise WriteRefused(f"a value of {fault[0]!r} does not fit its declared type")
    rows = typed.drop(refused)
    field = dict(zip([name for name, _ in schema], rows.columns))[partition_field] if partition_field else None
    store.save(rows, destination, overwrite=overwrite, time_partitioning=time_partitioning, partition_field=field)


def load_frame_declared_schema(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Load the flattened activity log under declared types, replacing the table of an earlier load, and return the table."""
    run = Run.start(spark, tables_dir)
    rows = log_sources.flatten_activity_log(run.raw_logs()[1])
    schema = [(c, {"error_code": "NUMERIC", "ts": "TIMESTAMP"}.get(c, "STRING")) for c in rows.columns]
    store = TableStore(spark, output_dir or run.path("loaded"))
    for _ in range(2):
        load_frame(store, rows, "logs.activity", schema, time_partitioning=True, partition_field="ts")
    return store.read("logs.activity").select(*rows.columns)
