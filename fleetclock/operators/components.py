"""Connected components of a link table, by alternating star steps.

Each round points every node at the smallest node it knows (first its larger
neighbours, then its smaller ones), which about halves the distance to the
smallest node of the component.  A chain of thousands of links therefore
settles in a dozen rounds.  A round is two grouped minimums with map-side
combine and two equi-joins, so a node with very many links is pre-aggregated
before the shuffle and split by the skew join; no neighbour list is built.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetclock.session import shared_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (its first two columns).

    ``component`` is the smallest node reachable.  Links with a NULL end and
    links of a node to itself connect nothing and are left out.
    """
    shared_dir(links.sparkSession)
    a, b = (F.col(f"`{c}`") for c in links.columns[:2])
    edges = (
        links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
        .where(a.isNotNull() & b.isNotNull() & (a != b))
        .select("a", "b").distinct().checkpoint()
    )
    before = None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            break
        before = state
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = small.unionAll(least.select("a", F.col("m").alias("b"))).distinct().checkpoint()
    members = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return members.unionAll(members.select(F.col("component").alias("node"), "component").distinct())
