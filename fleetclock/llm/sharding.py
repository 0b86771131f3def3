"""Shuffle of a corpus into training shards, in two passes over the texts.

The first pass scatters the records over buckets small enough for a task's
memory, by a seeded hash of their content.  The second shuffles each bucket
in memory (Spark's ``shuffle`` is a seeded Fisher-Yates) and writes it, dealt
to the shards in turn.  A record's place in the global order is its bucket's
offset plus its place in the bucket, so shards differ by at most one row and
their rows are numbered without gaps.  The offsets come from a table with one
row per bucket, counted from hashes alone before any text moves.

Identical rows share a hash.  Where more than ``copies`` of them, or copies that
together hold over a quarter of ``bucket_bytes``, would meet in one bucket, they are folded to one row with a count and dealt out again by
copy number, so a record repeated millions of times spreads like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetclock.llm.common import prepare, stored


def write_shards(docs: DataFrame, path: str, shards: int = 8, seed: int = 42,
                 bucket_bytes: int = 8 << 20, copies: int = 10_000) -> DataFrame:
    """Write ``docs`` to ``path`` as Parquet, one ``shard=N`` folder per shard, and read it back.

    Adds ``shard`` (0 to ``shards - 1``) and ``slot``, the row's place in its
    shard from 0.  All values may be NULL and rows may repeat; an empty table
    gives no folders and an empty result.  Columns must be of types that can
    be hashed and ordered, which leaves out maps.  A column already called
    ``shard`` or ``slot`` is refused.
    """
    spark = docs.sparkSession
    prepare(spark)
    if clash := {"shard", "slot"} & {c.lower() for c in docs.columns}:
        raise ValueError(f"columns {sorted(clash)} would be overwritten")
    columns = [F.col(f"`{c}`") for c in docs.columns]
    place = F.xxhash64(F.lit(seed), *columns)
    size = sum((F.coalesce(F.octet_length(F.col(f"`{c}`")), F.lit(0)) for c, t in docs.dtypes if t in ("string", "binary")),
               F.lit(8 * len(columns)))
    rows = docs.select(place.alias("place"), F.struct(*columns).alias("record"))
    places = stored(docs.select(place.alias("place"), size.alias("size")).groupBy("place").agg(
        F.count("*").alias("n"), F.sum("size").alias("size")), "places")
    heavy = (F.col("n") > copies) | ((F.col("n") > 1) & (F.col("size") > bucket_bytes / 4))
    total, any_heavy = places.agg(F.coalesce(F.sum("size"), F.lit(0)), F.coalesce(F.bool_or(heavy), F.lit(False))).first()

    if any_heavy:
        often = places.where(heavy).select("place")
        folded = rows.join(often, "place", "left_semi").groupBy("place").agg(
            F.count("*").alias("n"), F.min("record").alias("record"))
        folded = folded.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("n"))))
        rows = rows.join(often, "place", "left_anti").unionByName(
            folded.select(F.xxhash64("place", "copy").alias("place"), "record"))
        numbered = places.withColumn("copy", F.explode(F.sequence(F.lit(1), F.when(heavy, F.col("n")).otherwise(1))))
        places = numbered.select(
            F.when(heavy, F.xxhash64("place", "copy")).otherwise(F.col("place")).alias("place"),
            F.when(heavy, 1).otherwise(F.col("n")).alias("n"))

    bucket = F.pmod("place", F.lit(max(1, -(-total // bucket_bytes))))
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = places.groupBy(bucket.alias("bucket")).agg(F.sum("n").alias("n")).select(
        "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    buckets = rows.groupBy(bucket.alias("bucket")).agg(F.sort_array(F.collect_list(F.struct("place", "record"))).alias("rows"))
    order = buckets.join(offsets, "bucket").select("offset", F.posexplode(F.shuffle("rows", F.lit(seed))).alias("at", "row"))
    position = F.col("offset") + F.col("at")
    dealt = order.select("row.record.*", F.floor(position / shards).alias("slot"), F.pmod(position, F.lit(shards)).cast("int").alias("shard"))
    dealt.write.partitionBy("shard").parquet(path)
    return spark.read.schema(dealt.schema).parquet(path)
