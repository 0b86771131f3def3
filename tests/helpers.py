"""Shared test helpers: DuckDB views over a tables folder and row comparison."""

from __future__ import annotations

import math
import os
from collections import Counter
from datetime import date, datetime, timezone
from decimal import Decimal

import duckdb

TABLES = ("audit_log", "activity_log", "bucket_events", "load_jobs")


def data_dir(scale: str) -> str:
    """Folder of one scale of the test tables (``TEST_DATA_DIR`` holds them)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_connection(tables_dir: str, as_of: datetime | None = None) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
        elif any(f.startswith(name + "_") for f in os.listdir(tables_dir)):
            pattern = os.path.join(tables_dir, f"{name}_*.parquet")
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{pattern}')")
    if as_of is not None:
        con.execute(f"SET VARIABLE as_of = TIMESTAMPTZ '{as_of.isoformat()}'")
    return con


def duckdb_rows(sql: str, tables_dir: str, as_of: datetime | None = None) -> tuple[list[str], list[tuple]]:
    con = duckdb_connection(tables_dir, as_of)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, Decimal):
        return float(f"{float(v):.9g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, date):
        return v
    return v


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(spark_df, sql: str, tables_dir: str, as_of: datetime | None = None) -> int:
    """The Spark result and the SQL result hold the same rows, as multisets."""
    cols, expected = duckdb_rows(sql, tables_dir, as_of)
    got = [tuple(r) for r in spark_df.select(*cols).collect()]
    a, b = normalized(got), normalized(expected)
    missing, extra = b - a, a - b
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"missing e.g. {list(missing)[:3]}; extra e.g. {list(extra)[:3]}"
    )
    return len(got)
