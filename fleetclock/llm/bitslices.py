"""Exact top-k search by inner product over a bit-sliced index.

Index.  Vectors are held as small whole numbers.  A block of rows keeps, for
every dimension and every bit of its numbers, one bitmap with a bit per row
(a slice).

Search.  A score is a weighted sum of dimensions.  Doubling a dimension moves
its slices up by one place, so a query adds up those slices that the bits of
its own numbers choose, and logic on whole bitmaps adds them for all rows of a
block at once.  The sums are slices again.  From the highest down, each slice
parts the rows that are surely among the best from those still tied; rows
tied to the end have equal scores, and the smaller ids win.

Scale.  Blocks of rows and groups of queries meet in cells of bounded size,
each a task's worth of work, and a cell returns only its best rows per query.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetclock.llm.common import as_matrix, fixed_point, prepare, stored

BLOCK_ROWS = 1 << 15
GROUP_QUERIES = 1 << 8
ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def bitmaps(flags: np.ndarray) -> np.ndarray:
    """Rows of truth values as bitmaps of 64-bit words."""
    packed = np.packbits(flags, axis=-1, bitorder="little")
    return np.pad(packed, [(0, 0)] * (flags.ndim - 1) + [(0, -packed.shape[-1] % 8)]).view("<u8")


def places(bitmap: np.ndarray) -> np.ndarray:
    """Places of the set bits, ascending."""
    return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))


def count(bitmap: np.ndarray) -> int:
    return int(np.bitwise_count(bitmap).sum())


def add(by_place: list[np.ndarray]) -> np.ndarray:
    """Sum of slices: ``by_place[s]`` stacks those that stand for ``2 ** s``.

    Three slices of a place become one there and one at the next place, until
    each place has one left.
    """
    total, carried = [], by_place[0][:0]
    while len(total) < len(by_place) or len(carried):
        stack, above = np.concatenate([carried, *by_place[len(total):len(total) + 1]]), [carried[:0]]
        while len(stack) > 1:
            third = max(1, len(stack) // 3)
            a, b, c, rest = np.split(stack, [third, 2 * third, 3 * third])
            c = c if len(c) else np.zeros_like(a)
            either = a ^ b
            above.append(a & b | either & c)
            stack = np.concatenate([either ^ c, rest])
        total.append(stack[0] if len(stack) else np.zeros(stack.shape[1], "<u8"))
        carried = np.concatenate(above)
    return np.array(total)


class SlicedBlock:
    """A block of rows (ids ascending) as bit slices."""

    def __init__(self, ids: np.ndarray, low: np.ndarray, widths: np.ndarray, slices: np.ndarray):
        self.ids, self.low, self.slices = ids, low, slices
        self.highest = (1 << widths) - 1
        self.dimension = np.repeat(np.arange(len(widths)), widths)
        self.bit = np.arange(len(slices)) - np.repeat(np.cumsum(widths) - widths, widths)
        self.rows = bitmaps(np.ones(len(ids), bool))

    def sums(self, wish: np.ndarray) -> tuple[np.ndarray, int]:
        """Slices of every row's inner product with ``wish``, less the constant returned with them.

        A negative weight adds the slices' complements: what a row lacks of the highest number.
        """
        weight = np.abs(wish)[self.dimension]
        turned = np.where(wish < 0, ALL, np.uint64(0))[self.dimension]
        by_place = []
        for place in range(int(weight.max(initial=0)).bit_length() + int(self.bit.max(initial=0)) + 1):
            chosen = np.flatnonzero((place >= self.bit) & (weight >> np.maximum(place - self.bit, 0) & 1 == 1))
            by_place.append(self.slices[chosen] ^ turned[chosen, None])
        return add(by_place), int((wish * (self.low + np.where(wish < 0, self.highest, 0))).sum())

    def best(self, wish: np.ndarray, own: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``wanted`` rows with the highest scores, leaving out the id ``own``."""
        total, constant = self.sums(wish)
        sure, tied = np.zeros_like(self.rows), self.rows.copy()
        for row in range(*np.searchsorted(self.ids, [own, own + 1])):
            tied[row // 64] &= ~(np.uint64(1) << np.uint64(row % 64))
        for plane in total[::-1]:
            above = sure | tied & plane
            if count(above) > wanted:
                tied &= plane
            else:
                sure, tied = above, tied & ~plane
        rows = places(sure)
        rows = np.concatenate([rows, places(tied)[:wanted - len(rows)]])
        bits = total[:, rows // 64] >> (rows % 64).astype(np.uint64) & np.uint64(1)
        return self.ids[rows], (bits.astype(np.int64) << np.arange(len(total))[:, None]).sum(axis=0) + constant


def sliced(ids: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, ...]:
    """The parts of a ``SlicedBlock``; each dimension gets as many slices as its range of numbers needs."""
    low = values.min(axis=0)
    raised = (values - low).T
    widths = np.array([int(x).bit_length() for x in raised.max(axis=1)], np.int64)
    flags = [number >> bit & 1 == 1 for number, width in zip(raised, widths) for bit in range(width)]
    return ids, low, widths, bitmaps(np.array(flags, bool).reshape(-1, len(ids)))


def highest_scores(rows: DataFrame, is_query: Column, wanted: int = 20, scale: int = 64, id_column: str = "vec_id",
                   vector: str = "embedding", block_rows: int = BLOCK_ROWS, group_queries: int = GROUP_QUERIES) -> DataFrame:
    """The ``wanted`` rows with the highest integer inner product for every row that meets ``is_query``.

    Each component x counts as ``floor(scale * x)``.  Columns: ``query_id``,
    ``rank`` from 1, ``vec_id``, ``score``; equal scores go by the smaller id.
    Rows without an id take no part, nor do those whose vector is NULL or
    holds a component that is NULL, not finite or 2**26 and more in size.
    Identical rows count once, rows that share the query's id are not its
    candidates, and short vectors count as ending in zeros.
    """
    prepare(rows.sparkSession)
    points = stored(fixed_point(
        rows.where(F.col(id_column).isNotNull()), F.col(id_column).cast("long").alias("vec_id"),
        F.coalesce(is_query, F.lit(False)).alias("asks"), scale=scale, vector=vector).distinct(), "points")
    size, asking, width = points.agg(F.count("*"), F.count_if("asks"), F.max(F.size("values"))).first()
    blocks, groups = max(1, -(-size // block_rows)), max(1, -(-asking // group_queries))
    dealt = lambda parts: F.pmod(F.xxhash64("vec_id", "values"), F.lit(parts)).cast("int")

    def index(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("vec_id")
        parts = sliced(rows["vec_id"].to_numpy(), as_matrix(rows["values"], width or 0))
        return pa.table({"block": rows["block"][:1]} | {n: [p.tobytes()] for n, p in zip(("ids", "low", "widths", "slices"), parts)})

    def search(block: pa.Table, queries: pa.Table) -> pa.Table:
        found = []
        if block.num_rows and queries.num_rows:
            ids, low, widths = (np.frombuffer(block[n][0].as_py(), "<i8") for n in ("ids", "low", "widths"))
            slices = np.frombuffer(block["slices"][0].as_py(), "<u8").reshape(int(widths.sum()), -(-len(ids) // 64))
            held = SlicedBlock(ids, low, widths, slices)
            asked = queries["asked"].combine_chunks().flatten()
            for query, wish in zip(asked.field("query_id").to_pylist(), as_matrix(asked.field("values"), width)):
                found += [(query, *pair) for pair in zip(*(x.tolist() for x in held.best(wish, query, wanted)))]
        return pa.table([pa.array(c, pa.int64()) for c in zip(*found)] if found else [pa.array([], pa.int64())] * 3, ["query_id", "vec_id", "score"])

    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    slices = stored(points.withColumn("block", dealt(blocks)).groupBy("block").applyInArrow(
        index, "block int, ids binary, low binary, widths binary, slices binary"), "slices")
    asked = points.where("asks").groupBy(dealt(groups).alias("group")).agg(
        F.collect_list(F.struct(F.col("vec_id").alias("query_id"), "values")).alias("asked"))
    cells = slices.withColumn("group", every(groups)).groupBy("block", "group").cogroup(
        asked.withColumn("block", every(blocks)).groupBy("block", "group"))
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return cells.applyInArrow(search, "query_id long, vec_id long, score long").withColumn("rank", F.row_number().over(order)).where(
        F.col("rank") <= wanted).select("query_id", "rank", "vec_id", "score")
