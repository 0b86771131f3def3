"""Near-duplicate groups by SimHash fingerprints a few bits apart.

Fingerprint.  A text is lower-cased (A-Z), split into words at ASCII white
space and read as overlapping shingles of ``shingle_words`` words, repeats
included.  A fingerprint bit is set when more than half of the shingles'
64-bit hashes have it set.

Links.  Cut a fingerprint into 32 segments of two bits and keep only how many
bits of each segment are set.  The Manhattan distance between two such count
vectors never exceeds the number of differing bits, so it is a lower bound
that can discard pairs.  The vector is held in unary (0 -> 00, 1 -> 01,
2 -> 11), which makes the distance one XOR and one bit count.  The 32 counts
are dealt to ``bands`` bands.  Vectors within distance ``max_bits`` differ in
at most ``max_bits`` bands, so they agree on some ``bands - max_bits`` of
them: the grid cells are the values of every such choice of bands, and only
fingerprints that meet in a cell are compared, first by the bound and then
exactly.  No pair within ``max_bits`` bits can be missed.

Scale.  Copies collapse to one row per distinct fingerprint before any
comparison.  A cell with more than ``cell_rows`` fingerprints is cut into
blocks and every pair of blocks becomes its own small group, so no task holds
a whole hot cell.  A group returns at most one link per member (a spanning
forest), never all its pairs.  More ``bands`` give smaller cells and more
copies of each fingerprint, so their number follows the number of distinct
fingerprints: cells grow with the corpus only until the next step.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetclock.llm.common import beside, prepare, stored, text_key, whole_groups
from fleetclock.operators.components import connected_components

SEED = 42


def fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """Unsigned 64-bit SimHash of one text; 0 without words, the whole text when it is shorter than a shingle."""
    words = text.encode("utf-8").lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    starts = [0, *accumulate(len(w) + 1 for w in words)]
    digest = xxhash.xxh64_digest
    if len(words) <= shingle_words:
        digests = digest(joined, SEED)
    else:
        digests = b"".join([digest(joined[s:e - 1], SEED) for s, e in zip(starts, starts[shingle_words:])])
    bits = np.unpackbits(np.frombuffer(digests, np.uint8).reshape(-1, 8), axis=1)
    set_in = bits.sum(axis=0, dtype=np.uint32)
    return int.from_bytes(np.packbits(2 * set_in > len(bits)).tobytes(), "big")


def with_fingerprints(docs: DataFrame, shingle_words: int = 4, text: str = "text") -> DataFrame:
    """``docs`` with a signed 64-bit ``fingerprint`` column."""
    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    return docs.withColumn("fingerprint", simhash(F.col(text)))


def segment_counts(x: np.ndarray) -> np.ndarray:
    """Set bits per two-bit segment, in unary: the XOR of two results has as many bits as their Manhattan distance."""
    low = np.uint64(0x5555555555555555)
    half = x >> np.uint64(1)
    return ((x | half) & low) | (((x & half) & low) << np.uint64(1))


def cell_masks(bands: int, max_bits: int) -> list[int]:
    """One 64-bit mask for every choice of the bands on which two near vectors may agree."""
    edges = [round(i * 32 / bands) * 2 for i in range(bands + 1)]
    masks = [(1 << hi) - (1 << lo) for lo, hi in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(masks, bands - max_bits)]


def links_within(group: np.ndarray, prints: np.ndarray, max_bits: int) -> np.ndarray:
    """Index of a nearby fingerprint for each row, itself if none; rows of a group are adjacent.

    Following the indices from any row leads to the same row for all rows
    that are linked, directly or through others, within their group.
    """
    counts = segment_counts(prints)
    label = np.arange(len(prints))
    pairs = []
    left = np.arange(len(prints) - 1)
    step = 1
    while len(left := left[left + step < len(prints)]):
        left = left[group[left] == group[left + step]]
        right = left + step
        near = np.bitwise_count(counts[left] ^ counts[right]) <= max_bits
        i, j = left[near], right[near]
        near = (np.bitwise_count(prints[i] ^ prints[j]) <= max_bits) & (label[i] != label[j])
        if near.any():
            i, j = i[near], j[near]
            pairs.append((i, j))
            least = np.minimum(label[i], label[j])
            np.minimum.at(label, i, least)
            np.minimum.at(label, j, least)
        step += 1
    if pairs:
        i, j = (np.concatenate(side) for side in zip(*pairs))
        while True:
            label = label[label]
            a, b = label[i], label[j]
            if (a == b).all():
                break
            np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
    return label


def suitable_bands(distinct: int, max_bits: int = 4) -> int:
    """Bands that leave about a thousand fingerprints in a usual cell; results do not depend on them."""
    return max_bits + (2 if distinct <= 10**8 else 4 if distinct <= 10**10 else 6)


def near_links(prints: DataFrame, max_bits: int = 4, bands: int = 6, cell_rows: int = 2048) -> DataFrame:
    """Links ``a, b`` whose components are those of all pairs within ``max_bits`` bits.

    ``prints`` has one signed 64-bit column of distinct fingerprints.
    """
    if not max_bits < bands:
        raise ValueError("bands must exceed max_bits")
    low, x = F.lit(0x5555555555555555), F.col("fingerprint")
    half = F.shiftrightunsigned(x, 1)
    unary = x.bitwiseOR(half).bitwiseAND(low).bitwiseOR(
        F.shiftleft(x.bitwiseAND(half).bitwiseAND(low), 1))
    masks = [m - (1 << 64) if m >> 63 else m for m in cell_masks(bands, max_bits)]
    rows = prints.select("fingerprint", unary.alias("counts")).select(
        "fingerprint", F.posexplode(F.array(*[F.col("counts").bitwiseAND(F.lit(m)) for m in masks])).alias("grid", "cell"))
    crowded = rows.groupBy("grid", "cell").count().where(F.col("count") > cell_rows).select(
        "grid", "cell", F.ceil(F.col("count") / cell_rows).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    dealt = rows.join(crowded, ["grid", "cell"], "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    dealt = dealt.withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    groups = dealt.select(
        F.xxhash64("grid", "cell", F.least("block", "other"), F.greatest("block", "other")).alias("group"), "fingerprint")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches):
            value = table["fingerprint"].to_numpy()
            root = links_within(table["group"].to_numpy(), value.view(np.uint64), max_bits)
            linked = root != np.arange(len(root))
            yield pa.RecordBatch.from_arrays([pa.array(value[linked]), pa.array(value[root[linked]])], ["a", "b"])

    return groups.repartition("group").sortWithinPartitions("group").mapInArrow(link, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4, bands: int | None = None,
                    id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc_id, text_key, fingerprint, component_id, group``.

    Documents are in one group when a chain of fingerprints at most
    ``max_bits`` bits apart joins them; ``component_id`` is the group's
    smallest id.  NULL and empty texts have fingerprint 0, which links like
    any other.  Repeated rows stay; a group without any id has a NULL
    ``component_id``, so ``group`` (a fingerprint of the group) tells groups apart.  Other columns of ``docs`` are not used.
    """
    prepare(docs.sparkSession)
    narrow = docs.select(F.col(id_column).alias("doc_id"), text_key(text).alias("text_key"), F.col(text).alias("text"))
    prints = stored(with_fingerprints(narrow, shingle_words).drop("text"), "fingerprints")
    nodes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    if bands is None:
        bands = suitable_bands(prints.agg(F.approx_count_distinct("fingerprint")).first()[0], max_bits)
    parts = connected_components(near_links(nodes.select("fingerprint"), max_bits, bands))
    named = nodes.join(parts, nodes.fingerprint == parts.node, "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    least = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = named.join(least, "component").select("fingerprint", "component_id", F.col("component").alias("group"))
    return prints.join(groups, "fingerprint").select("doc_id", "text_key", "fingerprint", "component_id", "group")


def hex_fingerprint(column: str = "fingerprint"):
    """The fingerprint as 16 lowercase hexadecimal digits."""
    return F.lpad(F.lower(F.hex(F.col(column))), 16, "0")


def keep_one_per_group(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with one document of every near-duplicate group: the one with the smallest id.

    Of several texts under that id the one with the smallest hash stays, and
    of identical rows one.  The columns are those of ``docs``.
    """
    found = near_duplicates(docs, **options)
    first = found.groupBy("group").agg(
        F.min(F.struct(F.isnull("doc_id"), "doc_id", "text_key")).alias("first")).select("first.doc_id", "first.text_key")
    rows = beside(docs, doc_id=F.col("doc_id"), text_key=text_key("text"))
    kept = rows.join(first, rows.doc_id.eqNullSafe(first.doc_id) & (rows.text_key == first.text_key), "left_semi")
    return kept.dropDuplicates(["doc_id", "text_key"]).select("own.*")
