"""Document fingerprints from locally consistent parsing.

A text is cut into short phrases whose ends depend only on the few bytes
around them, each phrase gets a name, and the names are parsed again in the same way.
Equal passages therefore get equal names except near their ends, wherever
they stand in a text.

One level: runs of one symbol become one symbol.  Deterministic coin tossing
then gives each symbol the place and value of the lowest bit in which it
differs from its left neighbour; repeated three times this leaves labels
below 6, still different between neighbours.  Phrases begin at local maxima,
so they have two to about a dozen symbols.  A phrase's name is a hash of its symbols.

A fingerprint sketches the set of names from the second level up (phrases of
about ten bytes and more): the names fall into 64 bins, and two hexadecimal
digits of the smallest in each bin are kept, ``00`` for an empty bin.  The
share of equal bins estimates how much two texts have in common.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetclock.llm.common import prepare, stored, text_key

BINS, LEVELS = 64, 5
#: Bytes parsed at a time; many texts share the cost of an array operation.
TOGETHER = 1 << 20

_POWERS = np.cumprod(np.full(4096, 0x9E3779B97F4A7C15, np.uint64))
NONE = np.uint64(0xFFFFFFFFFFFFFFFF)


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def toss(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Place and value of the lowest bit that differs from the left neighbour; texts begin at ``first``."""
    before = np.empty_like(values)
    before[1:] = values[:-1]
    before[first] = values[first] ^ values.dtype.type(1)
    differs = values ^ before
    place = np.bitwise_count((differs & (~differs + values.dtype.type(1))) - values.dtype.type(1))
    return (place * np.uint8(2) + ((values >> place.astype(values.dtype)) & values.dtype.type(1)).astype(np.uint8))


def parse(symbols: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names of the phrases of the next level, and where each text begins among them."""
    change = np.empty(len(symbols), bool)
    change[0] = True
    np.not_equal(symbols[1:], symbols[:-1], out=change[1:])
    change[first] = True
    at = np.flatnonzero(change)
    if len(at) < len(symbols):
        runs = np.diff(np.r_[at, len(symbols)])
        first = np.searchsorted(at, first)
        symbols = symbols[at]
        long = runs > 1
        symbols[long] = mix(symbols[long] + runs[long].astype(np.uint64) * _POWERS[1])
    labels = toss(symbols, first)
    for _ in range(3):
        labels = toss(labels, first)
    right = np.r_[labels[1:], np.uint8(255)]
    right[first[1:] - 1] = 255  # a text's last symbol begins no phrase, whatever text comes after it
    starts = labels > right
    starts[1:] &= labels[1:] > labels[:-1]
    starts[first] = True
    at = np.flatnonzero(starts)
    place = np.arange(len(symbols)) - np.repeat(at, np.diff(np.r_[at, len(symbols)]))
    names = mix(np.add.reduceat(mix(symbols) * _POWERS[place % len(_POWERS)], at))
    return names, np.searchsorted(at, first)


def fingerprints(texts: list[str]) -> list[str]:
    """One fingerprint per text; equal texts have equal ones, empty texts all ``0``."""
    out, group, held = [], [], 0
    for text in texts:
        data = text.encode("utf-8")
        if group and held + len(data) > TOGETHER:
            out += _sketch(group)
            group, held = [], 0
        group.append(data)
        held += len(data)
    return out + _sketch(group)


def _sketch(texts: list[bytes]) -> list[str]:
    least = np.full(len(texts) * BINS, NONE)
    full = np.flatnonzero([len(t) > 0 for t in texts])
    if len(full):
        lengths = np.array([len(texts[i]) for i in full])
        first = np.cumsum(lengths) - lengths
        names = mix(np.frombuffer(b"".join(texts), np.uint8).astype(np.uint64) + np.uint64(1))
        for level in range(1, LEVELS + 1):
            names, first = parse(names, first)
            if level > 1:
                owner = np.repeat(full, np.diff(np.r_[first, len(names)]))
                value = mix(names + np.uint64(level))
                np.minimum.at(least, owner * BINS + (value & np.uint64(BINS - 1)).astype(np.int64), value)
    digits = np.where(least == NONE, 0, (least >> np.uint64(8)) % np.uint64(255) + np.uint64(1)).astype(np.uint8)
    return [digits[i * BINS:(i + 1) * BINS].tobytes().hex() for i in range(len(texts))]


def likeness(a: str, b: str) -> float:
    """Estimated share of phrases that two fingerprints' texts have in common, 0 to 1."""
    if a == b:
        return 1.0
    x, y = (np.frombuffer(bytes.fromhex(s), np.uint8) for s in (a, b))
    used = (x > 0) | (y > 0)
    same = float(((x == y) & used).sum() / used.sum())
    return max(0.0, (same - 1 / 255) / (1 - 1 / 255))


def with_tail_of(text: str, other: str) -> str:
    """``text`` with its last third replaced by as much of the beginning of ``other``."""
    cut = len(text) // 3
    return text[:len(text) - cut] + other[:cut]


RESULT = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
          "near_edited double, near_next double")


def compare_with_next(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprints of every text, of an edited copy, and how alike they are.

    The documents are taken in descending order of id (then of text hash,
    NULL ids last) and in a circle.  The edited copy has its last third replaced by the
    beginning of the next document.  NULL texts count as empty; repeated rows each give a row.

    The texts move once, into ranges of ids.  A range's first row has its neighbour
    in another range; only those rows, one per partition, are finished in a second step.
    """
    prepare(docs.sparkSession)
    names = [c.split()[0] for c in RESULT.split(", ")]
    schema = RESULT + ", part int, first string, last string"

    def rows(ids: list, texts: list[str], following: list[str]) -> list[list]:
        edited = [with_tail_of(t, o) for t, o in zip(texts, following)]
        own, changed, beside = fingerprints(texts), fingerprints(edited), fingerprints(following[:1])
        beside += own[:-1]
        return [ids, [len(t) for t in texts], [hashlib.sha256(t.encode("utf-8")).hexdigest() for t in edited], own, changed,
                [likeness(a, b) for a, b in zip(own, changed)], [likeness(a, b) for a, b in zip(own, beside)]]

    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before, start = TaskContext.get().partitionId(), None, None
        blank = [pa.int64(), pa.int64(), *[pa.string()] * 3, *[pa.float64()] * 2]

        def batch_of(columns, first=None, last=None):
            n = len(columns[0])
            return pa.RecordBatch.from_arrays(
                [*(pa.array(c, t) for c, t in zip(columns, blank)), pa.array([part] * n, pa.int32()),
                 pa.array([first] * n, pa.string()), pa.array([last] * n, pa.string())], [*names, "part", "first", "last"])

        for batch in batches:
            ids, texts = batch.column(0).to_pylist(), [t or "" for t in batch.column(1).to_pylist()]
            if not texts:
                continue
            if before is None:  # its neighbour is in the range below
                start, before, ids, texts = (ids[0], texts[0]), texts[0], ids[1:], texts[1:]
            if texts:
                yield batch_of(rows(ids, texts, [before, *texts[:-1]]))
                before = texts[-1]
        if start:
            yield batch_of([[start[0]], *[[None]] * 6], start[1], before)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = [rows([i], [t], [o]) for i, t, o in zip(*(c.to_pylist() for c in batch.columns))]
            if done:
                yield pa.RecordBatch.from_arrays(
                    [pa.array([d[k][0] for d in done], t) for k, t in enumerate(
                        [pa.int64(), pa.int64(), *[pa.string()] * 3, *[pa.float64()] * 2])], names)

    ordered = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text).alias("text")).withColumn("key", text_key("text"))
    found = stored(ordered.repartitionByRange("doc_id", "key").sortWithinPartitions("doc_id", "key").select(
        "doc_id", "text").mapInArrow(ranges, schema), "fingerprints")
    edges = found.where("first is not null")
    around = Window.orderBy("part")
    whole = Window.partitionBy()
    below = edges.select("part", F.coalesce(F.lag("part").over(around), F.max("part").over(whole)).alias("below"))
    pairs = edges.select("part", "doc_id", "first").join(below, "part").join(
        edges.select(F.col("part").alias("below"), "last"), "below").select("doc_id", "first", "last")
    return found.where("first is null").select(*names).unionAll(pairs.mapInArrow(finish, RESULT))
