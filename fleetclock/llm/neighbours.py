"""Approximate nearest neighbours by inner product, over a graph built by NN-descent.

Build.  Every vector starts with neighbours from a few random blocks.  Then
rounds of joins improve the graph: each vector gathers its neighbours and the
vectors that list it, compares all of these with one another, and tells each
the best it found.  Neighbours of neighbours are likely neighbours, so a few
rounds do; they end when few lists still change.

Search.  A query starts from its own neighbours in the graph and from the
longest vectors, which large inner products favour.  It scores them, expands the best unexpanded ones through the
graph, and repeats.  The result is scored anew in double precision.

The graph compares directions, held in one signed byte a component; lengths
count in the search.

Scale.  A vector takes part in at most ``2 * width`` groups a round, however popular it is; equal vectors are one node.  Messages are one
row per edge with the vector in it, so no task sees more than its share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetclock.llm.common import prepare, stored, whole_groups

GRAPH = "node long, code binary, near array<long>, scores array<float>, changed int"
FOUND = "node long, near array<long>, scores array<float>"
BLOCK = 512
#: Longest vectors, from which every query starts as well.
STARTS = 64


def usable_vectors(rows: DataFrame, id_column: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``vec_id, vector`` (doubles) of the rows with an id and a vector of finite numbers that are not all zero."""
    v = F.col(vector).cast("array<double>")
    finite = ~F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return rows.select(F.col(id_column).cast("long").alias("vec_id"), v.alias("vector")).where(
        F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & finite & F.exists("vector", lambda x: x != 0))


def inner_product(a: str, b: str):
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)


def _lists(owner: np.ndarray, values: np.ndarray, kind: pa.DataType) -> pa.Array:
    """One list per distinct owner; owners are sorted."""
    edges = np.r_[np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]]), len(owner)] if len(owner) else np.zeros(1)
    return pa.ListArray.from_arrays(pa.array(edges.astype(np.int32)), pa.array(values, kind))


def compare(group: np.ndarray, node: np.ndarray, code: np.ndarray, worst: np.ndarray, best: int) -> tuple[np.ndarray, ...]:
    """For every member of every group, its ``best`` nearest other members that beat its worst neighbour.

    Returns node, found node and score, ordered by the row of the member.
    """
    start = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
    sizes = np.diff(np.r_[start, len(group)])
    out = []
    widest = int(sizes.max())
    step = max(1, (1 << 22) // (widest * widest))
    for i in range(0, len(start), step):
        width = int(sizes[i:i + step].max())
        at = start[i:i + step, None] + np.arange(width)
        real = np.arange(width) < sizes[i:i + step, None]
        at = np.where(real, at, 0)
        vectors, ids = code[at], node[at]
        scores = vectors @ vectors.transpose(0, 2, 1)
        scores[~real[:, None, :] | (ids[:, :, None] == ids[:, None, :]) | ~real[:, :, None]] = -np.inf
        top = np.argpartition(-scores, min(best, width - 1), axis=2)[:, :, :best]
        value = np.take_along_axis(scores, top, 2)
        good = value > worst[at][:, :, None]
        g, member, k = np.nonzero(good)
        out.append((ids[g, member], ids[g, top[g, member, k]], value[g, member, k]))
    return tuple(np.concatenate(c) for c in zip(*out))


def best_of(node: np.ndarray, near: np.ndarray, score: np.ndarray, width: int) -> tuple[np.ndarray, ...]:
    """The ``width`` nearest distinct neighbours of each node, nodes ascending."""
    order = np.lexsort((-score, near, node))
    node, near, score = node[order], near[order], score[order]
    first = np.r_[True, (node[1:] != node[:-1]) | (near[1:] != near[:-1])]
    node, near, score = node[first], near[first], score[first]
    order = np.lexsort((near, -score, node))
    node, near, score = node[order], near[order], score[order]
    places = np.arange(len(node))
    begin = np.maximum.accumulate(np.where(np.r_[True, node[1:] != node[:-1]], places, 0))
    kept = places - begin < width
    return node[kept], near[kept], score[kept]


def _codes(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.int8).reshape(len(column), -1).astype(np.float32) / 127


def _flat(table: pa.Table, name: str) -> np.ndarray:
    return table[name].combine_chunks().flatten().to_numpy(zero_copy_only=False)


def build_graph(vectors: DataFrame, width: int = 64, best: int = 4, settled: float = 0.06, starts: int = 3) -> DataFrame:
    """Neighbour graph of ``vectors`` (columns ``node`` and ``vector``, nodes and vectors distinct).

    Each node gets up to ``width`` neighbours in ``near``, nearest first.
    Rounds end when less than the share ``settled`` of all entries is new.
    """
    def quantise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = np.array(batch.column(1).to_pylist())
                peak = np.abs(x).max(axis=1, keepdims=True)
                code = np.round(x / np.maximum(peak, 1e-300) * 127).astype(np.int8)
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([c.tobytes() for c in code], pa.binary())], ["node", "code"])

    nodes = stored(vectors.select("node", "vector").mapInArrow(quantise, "node long, code binary"), "vectors")
    count = nodes.count()

    def meet(found: int):
        """Compare the members of whole groups; rows are group, node, code, worst."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for t in whole_groups(batches):
                code = _codes(t["code"])
                code /= np.linalg.norm(code, axis=1, keepdims=True)
                node, near, score = compare(*(t[c].to_numpy() for c in ("group", "node")), code, t["worst"].to_numpy(), found)
                order = np.argsort(node, kind="stable")
                node, near, score = node[order], near[order], score[order]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(node[np.r_[True, node[1:] != node[:-1]]] if len(node) else node),
                     _lists(node, near, pa.int64()), _lists(node, score, pa.float32())], ["node", "near", "scores"])
        return run

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows of one node: its own (with code and old neighbours), and what others found for it."""
        for t in whole_groups(batches):
            sizes = np.diff(np.r_[0, np.cumsum([len(x) for x in t["near"].to_pylist()])])
            own = np.array(t["code"].is_valid())
            all_nodes = t["node"].to_numpy()
            node, near, score = best_of(np.repeat(all_nodes, sizes), _flat(t, "near"), _flat(t, "scores"), width)
            keys = all_nodes[own]
            edges = np.r_[np.searchsorted(node, keys), len(node)].astype(np.int32)
            pair = lambda a, b: np.array(list(zip(a.tolist(), b.tolist())), dtype="i8,i8") if len(a) else np.empty(0, "i8,i8")
            was = np.repeat(own, sizes)
            new = ~np.isin(pair(node, near), pair(np.repeat(all_nodes, sizes)[was], _flat(t, "near")[was]))
            changed = np.add.reduceat(np.r_[new, False].astype(np.int32), edges[:-1]) * (np.diff(edges) > 0) if len(keys) else new
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys), t["code"].filter(t["code"].is_valid()).combine_chunks(), pa.ListArray.from_arrays(pa.array(edges), pa.array(near)),
                 pa.ListArray.from_arrays(pa.array(edges), pa.array(score)), pa.array(changed.astype(np.int32))],
                ["node", "code", "near", "scores", "changed"])

    def merged(graph: DataFrame, found: DataFrame) -> DataFrame:
        rows = graph.select("node", "code", "near", "scores").unionByName(found.withColumn("code", F.lit(None).cast("binary")))
        return stored(rows.repartition("node").sortWithinPartitions("node").mapInArrow(merge, GRAPH), "graph")

    lowest = F.lit(float("-inf")).cast("float")
    blocks = max(1, -(-count // BLOCK))
    dealt = nodes.withColumn("deal", F.explode(F.array(*map(F.lit, range(starts))))).select(
        (F.col("deal") * blocks + F.pmod(F.xxhash64("node", "deal"), F.lit(blocks))).cast("long").alias("group"),
        "node", "code", lowest.alias("worst"))
    first = dealt.repartition("group").sortWithinPartitions("group").mapInArrow(meet(-(-width // starts)), FOUND)
    empty = nodes.withColumn("near", F.array().cast("array<long>")).withColumn("scores", F.array().cast("array<float>"))
    graph = merged(empty, first)

    while count > BLOCK:
        out = graph.select("node", F.explode("near").alias("other"))
        popular = Window.partitionBy("other").orderBy(F.xxhash64("node", "other"), "node")
        back = out.withColumn("at", F.row_number().over(popular)).where(F.col("at") <= width)
        groups = out.select(F.col("node").alias("group"), F.col("other").alias("node")).unionAll(
            back.select(F.col("other").alias("group"), "node"))
        members = graph.select("node", "code", F.when(F.size("near") < width, lowest).otherwise(F.element_at("scores", -1)).alias("worst"))
        gathered = groups.join(members, "node").select("group", "node", "code", "worst")
        graph = merged(graph, gathered.repartition("group").sortWithinPartitions("group").mapInArrow(meet(best), FOUND))
        if graph.agg(F.sum("changed")).first()[0] < settled * count * width:
            break
    return graph.select("node", "near")


def search(graph: DataFrame, vectors: DataFrame, queries: DataFrame, wanted: int = 20, rounds: int = 2, expand: int = 20) -> DataFrame:
    """``query, node, score``: the best nodes that greedy search finds for every query.

    ``queries`` has ``query``, ``wish`` (a vector) and ``near``, nodes to start from.
    """
    best = Window.partitionBy("query").orderBy(F.col("score").desc(), "node")
    ask = queries.select("query", "wish")

    def scored(pairs: DataFrame) -> DataFrame:
        return pairs.distinct().join(vectors, "node").join(ask, "query").select(
            "query", "node", inner_product("wish", "vector").alias("score"))

    seen = stored(scored(queries.select("query", F.explode("near").alias("node"))).withColumn("expanded", F.lit(False)), "search")
    for _ in range(rounds):
        open_ = seen.where("not expanded").withColumn("at", F.row_number().over(best)).where(F.col("at") <= expand)
        fresh = open_.join(graph, "node").select("query", F.explode("near").alias("node")).distinct().join(
            seen.select("query", "node"), ["query", "node"], "left_anti")
        done = open_.select("query", "node", F.lit(True).alias("now"))
        seen = stored(seen.join(done, ["query", "node"], "left").select(
            "query", "node", "score", (F.col("expanded") | F.coalesce("now", F.lit(False))).alias("expanded")).unionByName(
            scored(fresh).withColumn("expanded", F.lit(False))).withColumn("at", F.row_number().over(best)).where(
            F.col("at") <= wanted + rounds * expand).drop("at"), "search")
    return seen.select("query", "node", "score")


def nearest(rows: DataFrame, is_query, wanted: int = 20, id_column: str = "vec_id", vector: str = "embedding", **options) -> DataFrame:
    """The ``wanted`` rows with the largest inner product for every row that meets ``is_query``.

    Columns: ``query_id``, ``rank`` from 1, ``vec_id``, ``score``; equal scores
    go by the smaller id.  Rows without an id or with a vector that is NULL, all zero or holds a
    NULL or non-finite number take no part.  Rows that share the query's id
    are not its neighbours.  Vectors must have one length.
    """
    prepare(rows.sparkSession)
    points = stored(usable_vectors(rows, id_column, vector).distinct().withColumn("node", F.xxhash64("vector")), "points")
    by_id = Window.partitionBy("node").orderBy("vec_id")
    holders = points.select("node", "vec_id").withColumn("at", F.row_number().over(by_id)).where(F.col("at") <= wanted + 1).drop("at")
    vectors = points.groupBy("node").agg(F.first("vector").alias("vector"))
    graph = build_graph(vectors, **options)
    longest = [r.node for r in vectors.orderBy(inner_product("vector", "vector").desc(), "node").limit(STARTS).collect()]
    asked = points.where(is_query).select(F.col("node"), F.col("vec_id").alias("query_id"))
    queries = asked.select("node").distinct().join(vectors, "node").join(graph, "node").select(
        F.col("node").alias("query"), F.col("vector").alias("wish"), F.concat("near", F.array("node", *map(F.lit, longest))).alias("near"))
    found = search(graph, vectors, queries, wanted + 1)
    pairs = found.withColumnRenamed("query", "q").join(asked.withColumnRenamed("node", "q"), "q").join(holders, "node").where(
        "vec_id <> query_id")
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return pairs.dropDuplicates(["query_id", "vec_id"]).withColumn("rank", F.row_number().over(order)).where(
        F.col("rank") <= wanted).select("query_id", "rank", "vec_id", "score")
