"""Token-id files compressed by a grammar (Re-Pair), with random access.

Encoding.  Texts are sorted by document id over the partitions of the write.
Each partition writes blocks of about ``block_tokens`` ids, every document
followed by an end id, so a block is decoded alone and fits in memory.

Compression.  The most frequent pairs of adjacent ids are replaced by new ids
(nonterminals), round after round, until no pair pays for its rule: a rule
takes three numbers and each use saves one, so it pays from the fourth use on.
A round replaces many pairs at once.  A block stores the
pair behind each nonterminal, the number of ids it expands to, and the shortened sequence.
Running totals of those lengths find the place of any id range, so a reader
expands only the symbols that cover it.

Files.  Blocks are rows of Parquet, so they can be written to and read from
any store that Spark reaches:

    shard int, block int       partition and block in it, in document order
    doc_ids, lengths           per document: its id, its ids with the end id
    terminals int              ids below this stand for themselves
    left, right, sizes binary  32-bit arrays, one entry per nonterminal
    sequence binary            32-bit array of symbols
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetclock.llm.bpe import LETTER, PLAIN, byte_symbols
from fleetclock.llm.common import prepare
from fleetclock.llm.pieces import PieceEncoder, gather, library_encoder, once_per_worker

BLOCK_SCHEMA = ("shard int, block int, doc_ids array<long>, lengths array<long>, terminals int, "
                "left binary, right binary, sizes binary, sequence binary")
PAYS = 4


def compress(ids: np.ndarray, terminals: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``left, right, sizes, sequence``: a grammar whose only string is ``ids`` (all below ``terminals``).

    In the end no pair occurs ``PAYS`` times without overlap.
    """
    sequence = ids.astype(np.uint32)
    left, right, sizes = np.empty((3, 0), np.uint32)
    # Places whose pair may be frequent.  A rare pair stays rare, so only places beside a new symbol are added.
    live = np.arange(len(sequence) - 1)
    while len(live):
        pairs = (sequence[live].astype(np.uint64) << np.uint64(32)) | sequence[live + 1]
        which, distinct = pd.factorize(pairs)
        free = np.ones(len(live), bool)  # in a run of one id, every second pair counts
        again = np.flatnonzero((which[1:] == which[:-1]) & (np.diff(live) == 1)) + 1
        first = np.maximum.accumulate(np.where(np.diff(again, prepend=-1) > 1, again, 0))
        free[again] = (again - first) % 2 == 1
        counts = np.bincount(which[free], minlength=len(distinct))
        frequent = counts[which] >= PAYS
        live, which, free = live[frequent], which[frequent], free[frequent]
        if not len(live):
            break
        # Where pairs overlap the more frequent one wins, so the most frequent of all is replaced everywhere.
        rank, common = np.empty(len(distinct), np.int64), np.flatnonzero(counts >= PAYS)
        rank[common[np.lexsort((distinct[common] * np.uint64(0x9E3779B97F4A7C15), counts[common]))]] = np.arange(len(common))
        at, which = live[free], which[free]
        mine, beside = rank[which], np.diff(live[free]) == 1
        wins = np.r_[True, ~beside | (mine[1:] > mine[:-1])] & np.r_[~beside | (mine[:-1] > mine[1:]), True]
        at, which = at[wins], which[wins]
        used = np.flatnonzero(np.bincount(which, minlength=len(distinct)) >= PAYS)
        used = used[np.argsort(distinct[used])]
        rule = np.full(len(distinct), -1, np.int64)
        rule[used] = np.arange(len(used))
        at, which = at[rule[which] >= 0], rule[which[rule[which] >= 0]]
        a, b = (distinct[used] >> np.uint64(32)).astype(np.uint32), distinct[used].astype(np.uint32)
        known = np.r_[sizes, np.uint32(1)]  # the last entry serves the terminals
        size = sum(known[np.where(s < terminals, len(sizes), s.astype(np.int64) - terminals)] for s in (a, b))
        sequence[at] = terminals + len(left) + which
        left, right, sizes = np.r_[left, a], np.r_[right, b], np.r_[sizes, size]
        keep, look = np.ones(len(sequence), bool), np.zeros(len(sequence), bool)
        keep[at + 1] = False
        look[live] = look[at] = look[at[at > 0] - 1] = True
        sequence = sequence[keep]
        live = np.flatnonzero(look[keep][:-1])
    return left, right, sizes, sequence


def expansions(left: np.ndarray, right: np.ndarray, sizes: np.ndarray, terminals: int) -> tuple[np.ndarray, np.ndarray]:
    """All ids' expansions in one array, and where each id's expansion starts."""
    sizes = sizes.astype(np.int64)
    starts = np.r_[np.arange(terminals), terminals + np.cumsum(sizes) - sizes]
    flat = np.empty(terminals + int(sizes.sum()), np.uint32)
    flat[:terminals] = np.arange(terminals)
    every = np.r_[np.ones(terminals, np.int64), sizes]
    done = 0
    while done < len(left):  # rules refer to earlier ones only: take as many as need none of these
        needs = np.maximum(left[done:], right[done:]) >= terminals + done
        stop = done + int(np.argmax(needs)) if needs.any() else len(left)
        pair = np.stack([left[done:stop], right[done:stop]], 1).ravel().astype(np.int64)
        at = int(starts[terminals + done])
        text = gather(flat, starts[pair], every[pair])
        flat[at:at + len(text)] = text
        done = stop
    return flat, starts


def expand(left: np.ndarray, right: np.ndarray, sizes: np.ndarray, sequence: np.ndarray, terminals: int) -> np.ndarray:
    """The ids that ``compress`` was given."""
    flat, starts = expansions(left, right, sizes, terminals)
    return gather(flat, starts[sequence.astype(np.int64)], np.r_[np.ones(terminals, np.int64), sizes.astype(np.int64)][sequence])


def expand_range(left: np.ndarray, right: np.ndarray, sizes: np.ndarray, sequence: np.ndarray, terminals: int,
                 start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` of what ``compress`` was given; only symbols that cover them are expanded."""
    length = lambda symbols: np.where(symbols < terminals, 1, np.r_[sizes, np.uint32(1)][np.maximum(symbols, terminals) - terminals]).astype(np.int64)
    symbols, at = sequence.astype(np.int64), 0
    while True:
        ends = at + np.cumsum(length(symbols))
        lo, hi = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop, "left") + 1
        at = int(ends[lo - 1]) if lo else at
        symbols = symbols[lo:hi] if start < stop else symbols[:0]
        rules = symbols >= terminals
        if not rules.any():
            return symbols.astype(np.uint32)
        places = np.cumsum(1 + rules) - 1 - rules
        out = np.repeat(symbols, 1 + rules)
        out[places[rules]], out[places[rules] + 1] = left[symbols[rules] - terminals], right[symbols[rules] - terminals]
        symbols = out


def split_encoder(definition: str) -> Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]:
    """New pieces encoded by the tokenizers library, most of them split into words beforehand.

    The library spends most of its time on normalizing and splitting.  Pieces
    of plain letters, digits and signs are lower-cased and split here, all in one text, and the
    library only merges.  A token with the word-end suffix ends each word, which tells
    the ids of the pieces apart.  Other pieces, and those that hold a special token, take the library's whole way.
    """
    spec = json.loads(definition)
    whole = library_encoder(Tokenizer.from_str(definition))
    merger = Tokenizer.from_str(json.dumps(spec | {
        "normalizer": None, "pre_tokenizer": {"type": "WhitespaceSplit"}, "post_processor": None, "added_tokens": []}))
    suffix, vocabulary = spec["model"].get("end_of_word_suffix") or "", spec["model"]["vocab"]
    ends = np.zeros(max(vocabulary.values()) + 1, bool)
    ends[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True
    words_of = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{LETTER}]+|[0-9]|\n|[^{LETTER}0-9\n]+").findall
    shown, beyond_ascii = byte_symbols(), re.compile("[^\0-\x7F]")
    symbols = {letter: "".join(shown[b] for b in letter.encode("utf-8")) for letter in map(chr, range(128, 0x250))}
    special = [t["content"] for t in spec["added_tokens"]]

    def encode_new(pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        together = b"\n".join(pieces).decode("utf-8")
        texts, found = together.split("\n"), [s for s in special if s in together]
        plain = np.array([m is not None for m in map(PLAIN.fullmatch, texts)])
        if found:
            plain &= np.array([not any(s in t for s in found) for t in texts])
        words = words_of("\n".join([t for t, p in zip(texts, plain) if p]).lower() + "\n")
        joined = beyond_ascii.sub(lambda letter: symbols[letter[0]], " ".join(words))
        ids = np.array(merger.encode_batch_fast([joined], add_special_tokens=False)[0].ids, np.uint32)
        stops = np.r_[0, np.flatnonzero(ends[ids]) + 1]
        breaks = np.flatnonzero(np.fromiter(map("\n".__eq__, words), bool, len(words)))
        if not plain.any() or len(stops) - 1 != len(words) - len(breaks):  # a vocabulary without an end token for every word
            return whole(pieces)
        sizes = np.zeros(len(pieces), np.int64)
        sizes[plain] = np.diff(stops[np.r_[0, breaks - np.arange(len(breaks))]])
        if plain.all():
            return ids, sizes
        others, sizes[~plain] = whole([p for p, is_plain in zip(pieces, plain) if not is_plain])
        out = np.empty(int(sizes.sum()), np.uint32)
        is_own = np.repeat(plain, sizes)
        out[is_own], out[~is_own] = ids, others
        return out, sizes

    return encode_new


def write_token_files(docs: DataFrame, path: str, definition: str, end_id: int = 1, block_tokens: int = 1 << 20,
                      id_column: str = "doc_id", text: str = "text") -> None:
    """Encode every whole text with the tokenizers library and write the ids in ascending document order.

    NULL and empty texts are written as the end id alone.  Rows with a NULL
    id come first; repeated ids keep all their rows.  Other columns of
    ``docs`` are not written.
    """
    prepare(docs.sparkSession)

    def make():
        return PieceEncoder(split_encoder(definition), 1_200_000), Tokenizer.from_str(definition).get_vocab_size()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, terminals = once_per_worker(("library", hash(definition)), make)
        terminals = max(terminals, end_id + 1)
        end = np.array([end_id], "<u4").tobytes()
        shard, block, doc_ids, lengths, parts, held = TaskContext.get().partitionId(), 0, [], [], [], 0

        def row():
            grammar = compress(np.frombuffer(b"".join(parts), "<u4"), terminals)
            cells = [shard, block, doc_ids, lengths, terminals, *(a.astype("<u4").tobytes() for a in grammar)]
            return pa.RecordBatch.from_arrays([pa.array([c], t) for c, t in zip(cells, types)], names)

        types = [pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int32(), *[pa.binary()] * 4]
        names = [c.split()[0] for c in BLOCK_SCHEMA.split(", ")]
        for batch in batches:
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1).to_pylist())):
                doc_ids.append(doc_id), lengths.append(len(ids) // 4 + 1)
                parts += (ids, end)
                held += lengths[-1]
                if held >= block_tokens:
                    yield row()
                    block, doc_ids, lengths, parts, held = block + 1, [], [], [], 0
        if doc_ids:
            yield row()

    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text).alias("text"))
    rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(pack, BLOCK_SCHEMA).write.option(
        "compression", "zstd").parquet(path)


def read_documents(blocks: DataFrame, doc_ids: list[int]) -> DataFrame:
    """``doc_id, ids`` of a few documents, from the blocks that hold them and without expanding the rest of these."""
    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in chain.from_iterable(b.to_pylist() for b in batches):
            arrays, ends = [np.frombuffer(row[c], "<u4") for c in ("left", "right", "sizes", "sequence")], np.cumsum(row["lengths"])
            found = [(i, expand_range(*arrays, row["terminals"], int(end) - n, int(end)).astype("<u4").tobytes())
                     for i, n, end in zip(row["doc_ids"], row["lengths"], ends) if i in doc_ids]
            yield pa.RecordBatch.from_arrays([pa.array([i for i, _ in found], pa.int64()), pa.array([t for _, t in found], pa.binary())], ["doc_id", "ids"])

    held = F.arrays_overlap("doc_ids", F.array(*map(F.lit, doc_ids)).cast("array<long>"))
    return blocks.where(held).mapInArrow(unpack, "doc_id long, ids binary")


def read_token_files(blocks: DataFrame) -> DataFrame:
    """Every document of the files: ``shard, block, doc_id, at, n_tokens, ids``.

    ``at`` counts the ids of the documents before it in its block; ``ids`` holds the
    document's ids with the end id, as little-endian 32-bit integers.
    """
    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                arrays = [np.frombuffer(row[c], "<u4") for c in ("left", "right", "sizes", "sequence")]
                data = memoryview(expand(*arrays, row["terminals"]).astype("<u4").tobytes())
                lengths = np.array(row["lengths"], np.int64)
                ends = np.cumsum(lengths)
                starts = ends - lengths
                for i in range(0, len(ends), 1000):
                    part = slice(i, i + 1000)
                    n = len(ends[part])
                    ids = [bytes(data[4 * a:4 * b]) for a, b in zip(starts[part].tolist(), ends[part].tolist())]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([row["shard"]] * n, pa.int32()), pa.array([row["block"]] * n, pa.int32()),
                         pa.array(row["doc_ids"][part], pa.int64()), pa.array(starts[part]), pa.array(lengths[part]),
                         pa.array(ids, pa.binary())], ["shard", "block", "doc_id", "at", "n_tokens", "ids"])

    return blocks.mapInArrow(unpack, "shard int, block int, doc_id long, at long, n_tokens long, ids binary")


def block_starts(blocks: DataFrame) -> DataFrame:
    """``shard, block, before``: ids in all earlier blocks.  Only the shard totals are ordered as a whole."""
    sizes = blocks.select("shard", "block", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x).alias("n"))
    earlier = lambda *by: Window.partitionBy(*by[:-1]).orderBy(by[-1]).rowsBetween(Window.unboundedPreceding, -1)
    shards = sizes.groupBy("shard").agg(F.sum("n").alias("n")).select(
        "shard", F.coalesce(F.sum("n").over(earlier("shard")), F.lit(0)).alias("shard_before"))
    return sizes.join(shards, "shard").select(
        "shard", "block", (F.col("shard_before") + F.coalesce(F.sum("n").over(earlier("shard", "block")), F.lit(0))).alias("before"))
