"""Machine identities: names and ids linked through renames and reused names.

Per project, every instance id and every instance name is a node, and each
(id, name) pair seen in the logs links the two.  A connected component is
one identity, labelled by its smallest instance id (code-point order).

The components come from alternating star steps, whose number grows with the
logarithm of the longest rename chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetclock.operators.components import connected_components


def identity_components(events: DataFrame) -> DataFrame:
    """One row per (project_id, instance_id, instance_name) pair with its identity and its size."""
    pairs = (
        events.where(F.col("project_id").isNotNull() & F.col("instance_id").isNotNull()
                     & F.col("instance_name").isNotNull())
        .select("project_id", "instance_id", "instance_name")
        .distinct()
        .checkpoint()
    )
    node = lambda kind, column: F.struct("project_id", F.lit(kind).alias("kind"), F.col(column).alias("value"))
    # Ids sort before names, so the smallest node of a component is its smallest id.
    parts = connected_components(pairs.select(node(0, "instance_id").alias("a"), node(1, "instance_name").alias("b")))
    labels = parts.where("node.kind = 0").select(
        "node.project_id", F.col("node.value").alias("instance_id"), F.col("component.value").alias("label"))
    labelled = pairs.join(labels, ["project_id", "instance_id"])
    sizes = labelled.groupBy("project_id", "label").agg(
        F.count_distinct("instance_id").alias("ids"), F.count_distinct("instance_name").alias("names"))
    return labelled.join(sizes, ["project_id", "label"]).select(
        "project_id", "instance_id", "instance_name", F.col("label").alias("identity"), "ids", "names")
