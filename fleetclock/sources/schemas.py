"""Declared schemas of the inputs.

Only the fields some job reads are declared.  Parquet and JSON readers then
read just these leaves, and nested schema pruning narrows each job further
to the leaves it selects.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _s(*fields: StructField) -> StructType:
    return StructType(list(fields))


def _f(name: str, dtype) -> StructField:
    return StructField(name, dtype, True)


_LABELS = _s(_f("project_id", StringType()), _f("instance_id", StringType()))
_RESOURCE = _s(_f("type", StringType()), _f("labels", _LABELS))
_ERROR = _s(_f("code", LongType()), _f("message", StringType()))

#: Admin-activity audit records.
AUDIT_LOG_SCHEMA = _s(
    _f("insertId", StringType()),
    _f("logName", StringType()),
    _f("resource", _RESOURCE),
    _f(
        "protopayload_auditlog",
        _s(
            _f("methodName", StringType()),
            _f("resourceName", StringType()),
            _f("authenticationInfo", _s(_f("principalEmail", StringType()))),
            _f("status", _ERROR),
        ),
    ),
    _f("operation", _s(_f("id", StringType()), _f("first", BooleanType()), _f("last", BooleanType()))),
    _f("timestamp", TimestampType()),
    _f("receiveTimestamp", TimestampType()),
)

#: Compute activity-log records; one shard per UTC day, ``shard`` = ``YYYYMMDD``.
ACTIVITY_LOG_SCHEMA = _s(
    _f("insertId", StringType()),
    _f("logName", StringType()),
    _f("resource", _RESOURCE),
    _f(
        "jsonPayload",
        _s(
            _f("event_type", StringType()),
            _f("event_subtype", StringType()),
            _f("resource", _s(_f("name", StringType()))),
            _f("actor", _s(_f("user", StringType()))),
            _f("operation", _s(_f("id", StringType()))),
            _f("error", _ERROR),
        ),
    ),
    _f("timestamp", TimestampType()),
    _f("receiveTimestamp", TimestampType()),
    _f("shard", StringType()),
)

#: Object notifications of the export bucket; ``content`` is the whole file.
BUCKET_EVENTS_SCHEMA = _s(
    _f("event_id", LongType()),
    _f("event_type", StringType()),
    _f("bucket", StringType()),
    _f("name", StringType()),
    _f("generation", LongType()),
    _f("metageneration", LongType()),
    _f("size", LongType()),
    _f("time_created", TimestampType()),
    _f("event_time", TimestampType()),
    _f("content", StringType()),
)

#: Requests to load an arrived file under a declared schema.
LOAD_JOBS_SCHEMA = _s(
    _f("job_id", LongType()),
    _f("submitted_at", TimestampType()),
    _f("source_bucket", StringType()),
    _f("source_name", StringType()),
    _f("source_generation", LongType()),
    _f("destination_table", StringType()),
    _f("schema", ArrayType(_s(_f("name", StringType()), _f("field_type", StringType())))),
    _f("overwrite", BooleanType()),
    _f("time_partitioning", BooleanType()),
    _f("partition_field", StringType()),
)
