"""Sets of tables that change as a whole.

Tables of a new version are written into a folder of their own.  Readers see
them all at once when the version is committed, which adds one row to a
ledger.  A version that is never committed stays unseen, so a job that stops
midway, or holds its result back, leaves the current version as it was.
"""

from __future__ import annotations

import json
import os
import uuid

from pyspark.sql import SparkSession

from fleetclock.sources.tables import read_stored

_LEDGER = "position bigint, folder string, facts string"


class VersionedFolder:
    """Versions under ``root``, oldest first, each with the facts noted at its commit."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def new(self) -> str:
        """Path of a new version that nobody sees yet."""
        return os.path.join(self.root, f"version-{uuid.uuid4().hex}")

    def committed(self) -> list[tuple[str, dict]]:
        """Path and facts of every committed version."""
        ledger = read_stored(self.spark, os.path.join(self.root, "committed"), _LEDGER)
        rows = [] if ledger is None else ledger.orderBy("position").collect()
        return [(os.path.join(self.root, r.folder), json.loads(r.facts)) for r in rows]

    def commit(self, version: str, **facts) -> None:
        """Make a finished version the current one."""
        row = (len(self.committed()) + 1, os.path.basename(version), json.dumps(facts))
        self.spark.createDataFrame([row], _LEDGER).coalesce(1).write.mode("append").parquet(os.path.join(self.root, "committed"))
