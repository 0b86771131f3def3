"""Language-model scores from a weighted backoff automaton over word pairs.

Model.  Tokens are lower-cased words and one end token per text.  Every word
has a smoothed probability of its own, and every pair of words seen in
training has one that leans on how often the second follows the first:

    p(w)     = (c(w) + 1) / (N + V + 1)
    p(w | h) = LEAN * c(h, w) / c(h) + (1 - LEAN) * p(w)

As an automaton, each word that begins such a pair is a state with an arc per
pair.  A failure arc of weight ``1 - LEAN`` leads from it to the root, whose arcs are
the single words.  A text is scored in one traversal from left to right that
carries the state and adds up the logarithms.  Probabilities after a word add
up to at most 1, since the counts of its pairs add up to its own.

Scale.  The automaton of a large corpus fits no single machine, so no task
gets all of it.  Texts are cut into blocks of about a million tokens.  A block
asks for the counts of the distinct words and pairs it holds and gives its
own training counts with them.  Keys are 64-bit hashes, and an owner answers
for a range of them: it adds up what the blocks bring and replies with the totals, in
the order asked.  A block writes only to owners of its own keys, so messages grow in proportion to the texts.  Each block then builds the parts of the automaton that its
texts can reach, one run of texts after another to save memory.  A frequent word or pair is one key per block, so no owner
is hot, and shuffles carry packed arrays instead of one row per token.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetclock.llm.common import prepare, stored

BLOCK_TOKENS = 1 << 20
RUN_TOKENS = 1 << 16
LEAN = 0.1
END = b""  # no word is empty

BLOCKS = ("block long, tokens long, train_tokens long, doc_ids array<long>, trained array<boolean>, lengths array<long>, "
          "words binary, codes binary")
ASKED = "owner long, block long, words binary, word_counts binary, pairs binary, pair_counts binary"
ANSWERS = "owner long, block long, vocabulary long, word_bytes long, word_counts binary, pair_bytes long, pair_counts binary"
SCORES = "doc_id long, trained boolean, n_tokens long, n_known long, base_score double, score double"


def _record(schema: str, rows: list[list]) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "double": pa.float64(), "boolean": pa.bool_(), "binary": pa.binary(),
             "array<long>": pa.list_(pa.int64()), "array<boolean>": pa.list_(pa.bool_())}
    fields = [c.split() for c in schema.split(", ")]
    columns = zip(*rows) if rows else [[]] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[k]) for c, (_, k) in zip(columns, fields)], [n for n, _ in fields])


def pack(keys: np.ndarray) -> bytes:
    """Sorted 64-bit keys as differences, equal bytes of all of them side by side so that they compress."""
    return np.diff(keys, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack(data: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(data, np.uint8).reshape(8, -1).T.copy().view(np.uint64).ravel(), dtype=np.uint64)


def owner_of(keys: np.ndarray, owners: int) -> np.ndarray:
    return ((keys >> np.uint64(32)) * np.uint64(owners) >> np.uint64(32)).astype(np.int64)


def block_keys(words: np.ndarray, codes: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, ...]:
    """Keys of a block's words and pairs in ascending order, and each token's place in both.

    ``codes`` index ``words``; code 0 is the end token, which also stands
    before a text's first word.
    """
    before = np.r_[np.int64(0), codes[:-1]]
    pairs, pair_at = np.unique(before * len(words) + codes, return_inverse=True)
    first, second = np.divmod(pairs, len(words))
    mixed = (words[first] ^ (words[first] >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + words[second]
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    out = []
    for keys, at in ((words, codes), (mixed ^ (mixed >> np.uint64(32)), pair_at)):
        order = np.argsort(keys)
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        out += [keys[order], rank[at]]
    return tuple(out)


def traverse(codes: list[int], stops: list[int], arcs: dict[int, float], size: int, root: list[float], failure: float) -> list[float]:
    """Log-probability of each text: ``stops`` are the positions after their end tokens.

    ``arcs`` maps ``state * size + word`` to a weight; the state after a word is that word.
    """
    scores, state, at = [], 0, 0
    find = arcs.get
    for stop in stops:
        total = 0.0
        for word in codes[at:stop]:
            weight = find(state * size + word)
            total += failure + root[word] if weight is None else weight
            state = word
        scores.append(total)
        at = stop
    return scores


def score_texts(docs: DataFrame, trained: Column, id_column: str = "doc_id", text: str = "text",
                block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """Scores of all texts under a model of those for which ``trained`` is true.

    Columns: ``doc_id``, ``trained``, ``n_tokens`` (with the end token),
    ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score``
    (log10 probability by single words alone) and ``score`` (by the
    automaton).  NULL texts count as empty, which leaves the end token.
    NULL conditions count as false.  Repeated rows each count and each give a row.
    """
    prepare(docs.sparkSession)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, made, ids, flags, texts, held = TaskContext.get().partitionId(), 0, [], [], [], 0

        def block():
            code = {END: 0}
            code.update(zip(set().union(*texts), range(1, 1 << 62)))
            lengths = [len(t) + 1 for t in texts]
            codes = np.fromiter(map(code.__getitem__, chain.from_iterable(chain(t, (END,)) for t in texts)), np.uint32, sum(lengths))
            words = np.frombuffer(b"".join([xxhash.xxh64_digest(w, 7) for w in code]), ">u8").astype("<u8")
            seen = sum(n for n, f in zip(lengths, flags) if f)
            return _record(BLOCKS, [[(part << 24) + made, sum(lengths), seen, ids, flags, lengths, words.tobytes(), codes.tobytes()]])

        for batch in batches:
            for doc_id, flag, body in zip(*(c.to_pylist() for c in batch.columns)):
                ids.append(doc_id), flags.append(bool(flag))
                texts.append(body.encode("utf-8").lower().split() if body else [])
                held += len(texts[-1]) + 1
                if held >= block_tokens:
                    yield block()
                    made, ids, flags, texts, held = made + 1, [], [], [], 0
        if ids:
            yield block()

    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), trained.alias("trained"), F.col(text).alias("text"))
    blocks = stored(rows.mapInArrow(cut, BLOCKS), "token-blocks")
    tokens, train_tokens = (x or 0 for x in blocks.agg(F.sum("tokens"), F.sum("train_tokens")).first())
    owners = max(1, -(-tokens // block_tokens))

    def arrays(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return (np.frombuffer(row["words"], "<u8"), np.frombuffer(row["codes"], "<u4").astype(np.int64),
                np.array(row["lengths"], np.int64))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in chain.from_iterable(b.to_pylist() for b in batches):
            words, codes, lengths = arrays(row)
            sides, used = block_keys(words, codes, lengths), np.repeat(np.array(row["trained"], bool), lengths)
            columns, used_by = [], [owner_of(keys, owners) for keys in sides[::2]]
            needed = np.union1d(*used_by)  # owners without a key of this block get no row
            for keys, at, owner in zip(sides[::2], sides[1::2], used_by):
                counts = np.bincount(at[used], minlength=len(keys)).astype("<u4")
                edge = np.r_[np.searchsorted(owner, needed), len(keys)].tolist()
                columns += [[pack(keys[a:b]) for a, b in pairwise(edge)], [counts[a:b].tobytes() for a, b in pairwise(edge)]]
            out = list(zip(needed.tolist(), [row["block"]] * len(needed), *columns))
            for i in range(0, len(out), 1000):
                yield _record(ASKED, out[i:i + 1000])

    def answer(asked: pa.Table) -> pa.Table:
        replies, vocabulary = [], None
        for kind in ("word", "pair"):
            keys = [unpack(k) for k in asked[f"{kind}s"].to_pylist()]
            counts = np.frombuffer(b"".join(asked[f"{kind}_counts"].to_pylist()), "<u4")
            distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
            totals = np.bincount(at, counts, len(distinct)).astype(np.int64)
            vocabulary = int((totals > 0).sum()) if vocabulary is None else vocabulary
            size = 4 if totals.max(initial=0) < 1 << 32 else 8
            totals = totals.astype(f"<u{size}")
            replies += [[size] * len(keys), [r.tobytes() for r in np.split(totals[at], np.cumsum([len(k) for k in keys])[:-1])]]
        n = asked.num_rows
        return pa.Table.from_batches([_record(ANSWERS, list(map(list, zip(
            asked["owner"].to_pylist(), asked["block"].to_pylist(), [vocabulary, *[0] * (n - 1)], *replies))))])

    answers = stored(blocks.mapInArrow(ask, ASKED).groupBy("owner").applyInArrow(answer, ANSWERS), "token-counts")
    vocabulary = answers.agg(F.sum("vocabulary")).first()[0] or 0
    whole = train_tokens + vocabulary + 1

    def score(texts: pa.Table, counts: pa.Table) -> pa.Table:
        counts = counts.sort_by("owner")
        out = []
        for row in texts.to_pylist():
            words, codes, lengths = arrays(row)
            _, word_at, _, pair_at = block_keys(words, codes, lengths)
            single, pair = (np.concatenate([np.frombuffer(c, f"<u{size}").astype(np.float64) for size, c in zip(
                counts[f"{k}_bytes"].to_pylist(), counts[f"{k}_counts"].to_pylist())]) for k in ("word", "pair"))
            count = np.zeros(len(words))
            count[codes] = single[word_at]
            root = np.log10((count + 1) / whole)
            before = np.r_[np.int64(0), codes[:-1]]
            _, one = np.unique(pair_at, return_index=True)
            h, w = before[one], codes[one]
            arc = h * len(words) + w
            weight = np.log10(LEAN * pair / np.maximum(count[h], 1) + (1 - LEAN) * (count[w] + 1) / whole)
            stops = np.cumsum(lengths)
            starts = stops - lengths
            scores, singles = [], root.tolist()
            runs = np.unique(np.r_[0, np.searchsorted(stops, np.arange(RUN_TOKENS, stops[-1], RUN_TOKENS)), len(stops)])
            for i, j in pairwise(runs.tolist()):
                run = slice(starts[i], stops[j - 1])
                near = np.unique(pair_at[run])
                near = near[pair[near] > 0]
                arcs = dict(zip(arc[near].tolist(), weight[near].tolist()))
                scores += traverse(codes[run].tolist(), (stops[i:j] - starts[i]).tolist(), arcs, len(words), singles, float(np.log10(1 - LEAN)))
            out += zip(row["doc_ids"], row["trained"], lengths.tolist(), np.add.reduceat((count > 0)[codes], starts, dtype=np.int64).tolist(),
                       np.add.reduceat(root[codes], starts).tolist(), scores)
        return pa.Table.from_batches([_record(SCORES, out)])

    scored = blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(score, SCORES)
    return scored.withColumn("train_tokens", F.lit(train_tokens).cast("long"))
