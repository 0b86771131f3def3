"""How the sources of a language differ in the words they use.

1. Texts are cut into terms, and every language keeps the terms that stand in
   enough of its documents.
2. The kept terms are sorted and numbered.  A minimal acyclic transducer per
   language maps a term to its number.
3. The texts stream through the transducers, which gives each source's count
   of every kept term as numbers instead of words.
4. A chi-square-like sum compares each source with every other one, and term by
   term with the whole language.  All arithmetic is on whole numbers; ties go by
   the terms' numbers, which are in the order of their bytes.

Scale.  Tasks count before they shuffle, so a frequent term or source is one
row per task.  Workers hold transducers of at most ``held_terms`` terms, the most
widespread ones; the texts' other terms are counted in the same pass and
matched with the rest of the vocabulary by a join.  Sources are compared in blocks of
terms of bounded size.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetclock.llm.common import prepare, stored
from fleetclock.llm.transducer import Transducer

#: Terms of all transducers together, about 100 MB at most, and the bytes of the longest.
HELD_TERMS = 1 << 20
HELD_BYTES = 64
#: Distinct terms that a task counts before it passes them on.
COUNTED_TERMS = 1 << 19
#: Sources times terms compared at a time.
BLOCK_CELLS = 1 << 20
#: Letters A-Z become small, other letters and all bytes beyond ASCII stay, the rest separates terms.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
PER_BILLION = 1_000_000_000


def term_runs(text: bytes | None, size: int = 1 << 20) -> Iterator[list[bytes]]:
    """The terms of a text in order, in lists for about ``size`` bytes of it each."""
    letters, at = (text or b"").translate(LETTERS), 0
    while at < len(letters):
        end = letters.find(b" ", at + size)
        end = len(letters) if end < 0 else end
        yield letters[at:end].split()
        at = end


def share(counts: np.ndarray, whole: np.ndarray | int) -> np.ndarray:
    """``1 + floor(10**9 * (counts + 1) / whole)``, divided in three steps so that no product leaves 64 bits."""
    rest, out = counts + 1, np.int64(0)
    for _ in range(3):
        digit, rest = np.divmod(rest * 1000, whole)
        out = out * 1000 + digit
    return out + 1


def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def vocabulary_of(texts: DataFrame, least_documents: int) -> DataFrame:
    """``lang, term, documents, ordinal``: the kept terms of every language, numbered from 0 in the order of their bytes."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, Counter] = defaultdict(Counter)

        def flush() -> Iterator[pa.RecordBatch]:
            for lang, terms in seen.items():
                yield pa.RecordBatch.from_arrays([pa.repeat(lang, len(terms)), pa.array(terms, pa.binary()), pa.array(terms.values(), pa.int64())],
                                                 ["lang", "term", "documents"])
            seen.clear()

        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
                seen[lang].update(set().union(*term_runs(text)))
                if len(seen[lang]) > COUNTED_TERMS:
                    yield from flush()
            if sum(map(len, seen.values())) > COUNTED_TERMS:
                yield from flush()
        yield from flush()

    kept = texts.select("lang", "text").mapInArrow(count, "lang string, term binary, documents long").repartition("lang", "term").groupBy("lang", "term").agg(
        F.sum("documents").alias("documents")).where(F.col("documents") >= least_documents)
    # Ids rise within each sorted part; what the parts before hold of a language gives its numbers.
    ranked = stored(kept.repartitionByRange("lang", "term").sortWithinPartitions("lang", "term").withColumn(
        "at", F.monotonically_increasing_id()).withColumn("part", F.shiftright("at", 33)), "terms")
    earlier = Window.partitionBy("lang").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = ranked.groupBy("lang", "part").agg(F.min("at").alias("first"), F.count("*").alias("n")).select(
        "lang", "part", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"))
    return ranked.join(parts, ["lang", "part"]).select("lang", "term", "documents", (F.col("at") + F.col("shift")).alias("ordinal"))


def widespread(vocabulary: DataFrame, held_terms: int) -> int:
    """The power of two such that at most ``held_terms`` terms stand in that many documents or more."""
    sizes = vocabulary.groupBy(F.floor(F.log2("documents")).alias("power")).count().orderBy(F.col("power").desc()).collect()
    held = np.cumsum([r["count"] for r in sizes]) <= held_terms
    return 1 << int(sizes[int(held.sum()) - 1].power) if held.any() else 1 << 62


def recount(texts: DataFrame, vocabulary: DataFrame, held_terms: int) -> DataFrame:
    """``lang, source, ordinal, n``: how often every source uses every kept term that it uses at all."""
    is_held = (F.col("documents") >= widespread(vocabulary, held_terms)) & (F.length("term") <= HELD_BYTES)

    def build(terms: pa.Table) -> pa.Table:
        terms = terms.sort_by("ordinal")
        made = Transducer.of(terms["term"].to_pylist())
        parts = [made.keys, made.targets, made.skips, made.ends, np.array([made.root]), terms["ordinal"].to_numpy()]
        return pa.table({"lang": terms["lang"][:1], "parts": pa.array([[p.tobytes() for p in parts]], pa.list_(pa.binary()))})

    kinds = (np.int64, np.int32, np.int64, np.bool_, np.int64, np.int64)
    made = {}
    for row in vocabulary.where(is_held).select("lang", "term", "ordinal").groupBy("lang").applyInArrow(build, "lang string, parts array<binary>").collect():
        *arrays, root, ordinals = (np.frombuffer(p, k) for p, k in zip(row.parts, kinds))
        made[row.lang] = Transducer(*arrays, int(root[0])), ordinals
    held = texts.sparkSession.sparkContext.broadcast(made)
    rest = vocabulary.where(~is_held)
    has_rest = not rest.isEmpty()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[tuple[str, str], Counter] = defaultdict(Counter)

        def flush() -> Iterator[pa.RecordBatch]:
            for (lang, source), terms in seen.items():
                words, counts = list(terms), np.fromiter(terms.values(), np.int64, len(terms))
                transducer, ordinals = held.value.get(lang, (None, None))
                places = transducer.places(words) if transducer else np.full(len(words), -1)
                known = places >= 0
                rows = [(pa.array(ordinals[places[known]] if known.any() else [], pa.int64()), pa.nulls(int(known.sum()), pa.binary()), counts[known])]
                if has_rest:
                    rows.append((pa.nulls(int((~known).sum()), pa.int64()), pa.array(words, pa.binary()).filter(pa.array(~known)), counts[~known]))
                for ordinal, term, n in rows:
                    yield pa.RecordBatch.from_arrays([pa.repeat(lang, len(n)), pa.repeat(source, len(n)), ordinal, term, pa.array(n)],
                                                     ["lang", "source", "ordinal", "term", "n"])
            seen.clear()

        for batch in batches:
            for lang, source, text in zip(*(batch[c].to_pylist() for c in ("lang", "source", "text"))):
                for run in term_runs(text):
                    seen[lang, source].update(run)
                    if len(seen[lang, source]) > COUNTED_TERMS:
                        yield from flush()
            if sum(map(len, seen.values())) > COUNTED_TERMS:
                yield from flush()
        yield from flush()

    found = texts.mapInArrow(count, "lang string, source string, ordinal long, term binary, n long")
    if has_rest:
        found = stored(found, "counted-terms")
        others = found.where("ordinal is null").groupBy("lang", "source", "term").agg(F.sum("n").alias("n")).join(
            rest.select("lang", "term", "ordinal"), ["lang", "term"])
        found = found.where("ordinal is not null").select("lang", "source", "ordinal", "n").unionByName(others.select("lang", "source", "ordinal", "n"))
    # The tasks have counted already, so rows are dealt out first and added up once.
    return found.repartition("lang", "source", "ordinal").groupBy("lang", "source", "ordinal").agg(F.sum("n").alias("n"))


def source_divergence(docs: DataFrame, least_documents: int = 3, top_terms: int = 200, held_terms: int = HELD_TERMS,
                      block_cells: int = BLOCK_CELLS) -> DataFrame:
    """Distance of every source from the others of its language, and the terms that set it apart.

    Columns: ``lang``, ``source``, ``part``, ``item``, ``value``, ``rank``.  Part ``pair``
    has a row for each other source of the language, part ``term`` the ``top_terms``
    terms that the source uses more than its language does.  A term's share is
    ``p = 1 + floor(10**9 * (count + 1) / (all counts + terms))``, and a value is ``floor((p - q)**2 / q)``,
    for pairs summed over all kept terms.

    NULL in ``text``, ``lang`` or ``source`` counts as the empty string.  Repeated
    rows each count.  A language without kept terms has pairs of value 0; a table without rows gives none.
    """
    prepare(docs.sparkSession)
    texts = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")), F.col("text").cast("binary").alias("text"))
    vocabulary = stored(vocabulary_of(texts, least_documents), "vocabulary")
    counts = stored(recount(texts, vocabulary, held_terms), "term-counts")
    groups = stored(texts.select("lang", "source").distinct().join(
        counts.groupBy("lang", "source").agg(F.sum("n").alias("words")), ["lang", "source"], "left").fillna(0, "words"), "groups")
    langs = groups.groupBy("lang").agg(F.greatest(F.lit(1), F.floor(F.lit(block_cells) / F.count("*"))).cast("long").alias("step")).join(
        vocabulary.groupBy("lang").agg(F.count("*").alias("terms")), "lang")

    def compare(used: pa.Table, sides: pa.Table) -> pa.Table:
        sides = sides.sort_by("source")
        names, words = sides["source"].combine_chunks(), sides["words"].to_numpy()
        block, step, terms = (sides[c][0].as_py() for c in ("block", "step", "terms"))
        n = np.zeros((len(names), min(step, terms - block * step)), np.int64)
        n[pc.index_in(used["source"], names).to_numpy(), used["ordinal"].to_numpy() - block * step] = used["n"].to_numpy()
        p, q = share(n, words[:, None] + terms), share(n.sum(axis=0), int(words.sum()) + terms)
        rows = []
        for i, name in enumerate(names.to_pylist()):
            values = distance(p, p[i]).sum(axis=1)
            rows += [(other, "pair", name, None, v) for j, (other, v) in enumerate(zip(names.to_pylist(), values.tolist())) if i != j]
            more = np.flatnonzero((n[i] > 0) & (p[i] > q))
            values = distance(p[i, more], q[more])
            best = np.lexsort((more, -values))[:top_terms]
            rows += [(name, "term", None, block * step + t, v) for t, v in zip(more[best].tolist(), values[best].tolist())]
        columns = list(zip(*rows)) or [[]] * 5
        return pa.table([pa.repeat(sides["lang"][0], len(rows)), *(pa.array(c, k) for c, k in zip(
            columns, (pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64())))], ["lang", "source", "part", "item", "ordinal", "value"])

    sides = groups.join(langs, "lang").withColumn("block", F.explode(F.expr("sequence(0L, (terms - 1) div step)")))
    used = counts.join(langs, "lang").withColumn("block", F.expr("ordinal div step")).select("lang", "block", "source", "ordinal", "n")
    compared = stored(used.groupBy("lang", "block").cogroup(sides.groupBy("lang", "block")).applyInArrow(
        compare, "lang string, source string, part string, item string, ordinal long, value long"), "compared")

    def ranked(rows: DataFrame, ties: str) -> DataFrame:
        return rows.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), ties)))

    sums = compared.where("part = 'pair'").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    pairs = groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("item")), "lang").where("source <> item").join(
        sums, ["lang", "source", "item"], "left").fillna(0, "value")
    terms = ranked(compared.where("part = 'term'"), "ordinal").where(F.col("rank") <= top_terms).drop("item").join(
        vocabulary.select("lang", "ordinal", F.col("term").cast("string").alias("item")), ["lang", "ordinal"])
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return ranked(pairs.withColumn("part", F.lit("pair")), "item").select(columns).unionByName(terms.select(columns))
