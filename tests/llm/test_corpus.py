"""The corpus operators on small made-up rows: brute force, exact round trips and held-out accuracy."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from fleetclock.llm import (
    bpe, common, grammar, language, mixing, neighbours, phrases, pieces, quality, scoring, sharding, simhash,
)
from pyspark.sql import functions as F

DOCS = "doc_id long, text string, lang string, source string, text_key string"  # text_key clashes with a name used inside


def invented(seed: int, words: int) -> str:
    """Prose of made-up words."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("ka lo mi ten ver su".split()) for _ in range(rng.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    base = invented(1, 300)
    texts = [base, base, base + " tail", invented(2, 40), "", None, "  \n", "one", "Ünï çödé 日本 😀 don't", invented(3, 3000),
             "x" * 20000, "Same", "same", invented(4, 80), invented(4, 80)]
    out = [(i, t, ("en", "de", None)[i % 3], ("a", "b", None)[i % 3], "own") for i, t in enumerate(texts)]
    return [*out, out[3], out[3], (None, "no id", None, None, None), (7, "other text, same id", "en", "a", None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


@pytest.fixture(scope="module")
def definition():
    return pieces.tokenizer_json()


def by_text(rows):
    return sorted(rows, key=repr)


# -- near duplicates -----------------------------------------------------------
def plain_simhash(text: str | None) -> int:
    words = [w for w in "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").replace("\n", " ").split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups(docs, rows, empty):
    found = simhash.near_duplicates(docs).select("doc_id", simhash.hex_fingerprint(), "component_id").collect()
    prints = [plain_simhash(r[1]) for r in rows]
    group = list(range(len(rows)))
    for _ in rows:
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= 4:
                    group[i] = group[j] = min(group[i], group[j])
    first = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    assert by_text(map(tuple, found)) == by_text((r[0], f"{p:016x}", first[g]) for r, p, g in zip(rows, prints, group))
    assert simhash.near_duplicates(empty).count() == 0
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(group))


@pytest.mark.parametrize("distinct", [1000, 10**9, 10**12])
def test_no_close_pair_is_missed(spark, distinct):
    rng = np.random.default_rng(0)
    centre = rng.integers(0, 1 << 63, 40)
    near = [int(c) ^ sum(1 << int(b) for b in rng.choice(63, rng.integers(0, 5), replace=False)) for c in centre for _ in range(20)]
    values = sorted(set(near))
    links = simhash.near_links(spark.createDataFrame([(v,) for v in values], "fingerprint long"), bands=simhash.suitable_bands(distinct), cell_rows=4)
    parts = {r.node: r.component for r in simhash.connected_components(links).collect()}
    for i, a in enumerate(values):
        for b in values[i + 1:]:
            if (a ^ b).bit_count() <= 4:
                assert parts[a] == parts[b]


# -- mix and shards ------------------------------------------------------------
def test_mix_reaches_targets(spark, docs, rows, empty):
    many = spark.createDataFrame([(i, invented(i, 20 + i % 50), "en", "abcd"[0 if i % 2 else i % 4], None) for i in range(800)], DOCS)
    used = mixing.per_row(mixing.mix(many)).collect()
    assert len(used) == 800 and all(0 <= r.uses <= 3 for r in used)
    for source in {r.source for r in used}:
        own = [r for r in used if r.source == source]
        assert abs(sum(r.uses * r.size for r in own) / own[0].target - 1) < 0.02
    assert by_text(used) == by_text(mixing.per_row(mixing.mix(many.repartition(5))).collect())
    few = spark.createDataFrame([(i, invented(i, 5 + 37 * i % 400), "en", "ab"[i % 2], None) for i in range(60)], DOCS)
    few = few.unionByName(spark.createDataFrame([(100 + i, "", "en", "a", None) for i in range(50)], DOCS))
    taken = mixing.per_row(mixing.mix(few, weights=(3, 1))).collect()
    for source in "ab":
        own = [r for r in taken if r.source == source]
        assert abs(sum(r.uses * r.size for r in own) / own[0].target - 1) < 0.005
    assert max(r.uses for r in taken) <= 3
    assert mixing.per_row(mixing.mix(docs)).count() == len(rows)
    assert mixing.mix(empty).count() == 0 and mixing.mixed_documents(docs).columns == docs.columns


def test_targets_by_filling_up(spark):
    sizes = {"a": 10.0, "b": 1000.0, "c": 20.0, None: 500.0}
    found = {r.source: r.target for r in mixing.source_targets(
        spark.createDataFrame([(k, int(v)) for k, v in sizes.items()], "source string, source_size long"), (1, 2, 3), 3).collect()}
    weights, capped = dict(zip(["a", "b", "c", None], (1, 2, 3, 1))), set()
    while True:
        rest = sum(sizes.values()) - sum(3 * sizes[k] for k in capped)
        share = {k: 3 * sizes[k] if k in capped else rest * w / sum(v for j, v in weights.items() if j not in capped) for k, w in weights.items()}
        if not (over := {k for k in share if share[k] > 3 * sizes[k] + 1e-9}):
            break
        capped |= over
    assert found == pytest.approx(share)


@pytest.mark.parametrize("copies", [10_000, 2])
def test_shards_hold_all_rows_evenly(docs, rows, empty, scratch, copies):
    found = sharding.write_shards(docs, f"{scratch}/shards", shards=4, bucket_bytes=5000, copies=copies).collect()
    assert by_text(tuple(r)[:5] for r in found) == by_text(rows)
    slots = [sorted(r.slot for r in found if r.shard == s) for s in range(4)]
    assert all(s == list(range(len(s))) for s in slots) and max(map(len, slots)) - min(map(len, slots)) <= 1
    assert sharding.write_shards(empty, f"{scratch}/none").count() == 0


def test_copies_of_a_long_text_spread_over_buckets(spark, scratch):
    docs = spark.createDataFrame([(1, "long " * 1000, "en", "a", None)] * 60 + [(n, f"short {n}", "en", "a", None) for n in range(2, 42)], DOCS)
    found = sharding.write_shards(docs, f"{scratch}/shards", shards=4, bucket_bytes=40_000).orderBy("slot", "shard").collect()
    order = [r.doc_id for r in found]
    assert sorted(order) == [1] * 60 + list(range(2, 42))
    assert max(len(run) for run in "".join("x" if i == 1 else " " for i in order).split()) < 30  # in one bucket, all 60 could be neighbours


# -- tokens --------------------------------------------------------------------
def test_bpe_equals_the_library(docs, rows, definition):
    library = Tokenizer.from_str(definition)
    ids = bpe.encoded(F.col("text"), definition)
    found = docs.select("doc_id", ids.alias("ids")).select("doc_id", "ids", bpe.decoded(F.col("ids"), definition)).collect()
    want = [(r[0], library.encode(r[1] or "", add_special_tokens=False).ids) for r in rows]
    assert by_text((r[0], np.frombuffer(r[1], "<u4").tolist(), r[2]) for r in found) == by_text(
        (i, t, library.decode(t, skip_special_tokens=False)) for i, t in want)


def test_odd_pieces(definition):
    library, own = Tokenizer.from_str(definition), bpe.SpeculativeBpe(definition)
    odd = ["<|endoftext|>x<|startoftext|>", "DON'T'LL''s", "x́é", "İstanbul", "ΣΑΣ", "½٣", "a\x1cb\x00", "ﬁ", "Å", "#" * 999, "ab" * 999, "\u0085a​",
           "Ça", "ŒUVRE", "naïve's", "it'stoo", "x1y22", "a_b", "¿qué?", "ǅ"]
    for encode in (own.encode_pieces, pieces.library_encoder(library), grammar.split_encoder(definition)):
        texts = pieces.PieceEncoder(encode).encode([*odd, None, " ".join(odd)])
        assert [np.frombuffer(t, "<u4").tolist() for t in texts] == [
            library.encode(t, add_special_tokens=False).ids for t in [*odd, "", " ".join(odd)]]


def test_forgetting_changes_no_ids(definition, monkeypatch):
    monkeypatch.setattr(pieces, "REMEMBERED", 5)
    encoder, whole = (pieces.PieceEncoder(bpe.SpeculativeBpe(definition).encode_pieces) for _ in range(2))
    texts = [invented(i % 7, 30) for i in range(20)]
    assert [encoder.encode([t])[0] for t in texts] == whole.encode(texts)


def test_grammar_round_trip_and_ranges():
    rng = np.random.default_rng(1)
    for ids in (np.empty(0), np.array([3]), np.ones(999), rng.integers(0, 9, 4000), np.tile(rng.integers(0, 900, 200), 30)):
        ids = ids.astype(np.uint32)
        rules = grammar.compress(ids, 1000)
        assert (grammar.expand(*rules, 1000) == ids).all()
        if len(ids) > 500:
            assert all((grammar.expand_range(*rules, 1000, a, b) == ids[a:b]).all() for a, b in ((123, 456), (0, 1), (7, 7), (0, len(ids))))
    assert len(rules[3]) < len(ids) / 5


def test_grammar_goes_on_while_a_pair_pays():
    rng = np.random.default_rng(3)
    passage = rng.integers(0, 50_000, 300)
    ids = np.concatenate([np.r_[passage, rng.integers(0, 50_000, 2000)] for _ in range(4)]).astype(np.uint32)
    *rules, sequence = grammar.compress(ids, 50_000)
    assert len(sequence) == 4 * 2001 and len(rules[0]) == 299
    assert (grammar.expand(*rules, sequence, 50_000) == ids).all()


def test_token_files(spark, docs, rows, empty, scratch, definition):
    grammar.write_token_files(docs, f"{scratch}/t", definition, block_tokens=500)
    blocks = spark.read.schema(grammar.BLOCK_SCHEMA).parquet(f"{scratch}/t")
    found = grammar.read_token_files(blocks).join(grammar.block_starts(blocks), ["shard", "block"]).collect()
    library = Tokenizer.from_str(definition)
    assert by_text((r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in found) == by_text(
        (r[0], [*library.encode(r[1] or "", add_special_tokens=False).ids, 1]) for r in rows)
    found.sort(key=lambda r: r.before + r["at"])
    assert [r.doc_id or -1 for r in found] == sorted(r.doc_id or -1 for r in found)
    assert [r.before + r["at"] for r in found] == [sum(r.n_tokens for r in found[:i]) for i in range(len(found))]
    some = grammar.read_documents(blocks, [4, 9, 77]).collect()
    assert by_text((r.doc_id, r.ids) for r in some) == by_text((r.doc_id, r.ids) for r in found if r.doc_id in (4, 9))
    grammar.write_token_files(empty, f"{scratch}/e", definition)


# -- scores, languages, fingerprints -------------------------------------------
@pytest.mark.parametrize("block_tokens", [10, 400, 1 << 20])
def test_language_model(docs, rows, empty, block_tokens):
    trained = F.coalesce(F.col("doc_id") % 3 != 0, F.lit(False))
    found = scoring.score_texts(docs, trained, block_tokens=block_tokens).collect()
    texts = [((r[0] or 0) % 3 != 0, [*(r[1] or "").lower().encode().split(), b""], r[0]) for r in rows]
    seen = Counter(w for t, words, _ in texts if t for w in words)
    pairs = Counter(p for t, words, _ in texts if t for p in zip([b"", *words], words))
    n, v = sum(seen.values()), len(seen)

    def weight(h, w):
        single = (seen[w] + 1) / (n + v + 1)
        return 0.1 * pairs[h, w] / seen[h] + 0.9 * single if pairs[h, w] else 0.9 * single

    want = [(i, t, len(words), sum(seen[w] > 0 for w in words), n, round(sum(math.log10((seen[w] + 1) / (n + v + 1)) for w in words), 6),
             round(sum(math.log10(weight(*p)) for p in zip([b"", *words], words)), 6)) for t, words, i in texts]
    assert by_text((r.doc_id, r.trained, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6), round(r.score, 6)) for r in found) == by_text(want)
    assert scoring.score_texts(empty, trained).count() == 0


def test_a_passage_seen_once_in_training_counts(spark):
    texts = [invented(i, 50) for i in range(20)]
    table = spark.createDataFrame([*enumerate(texts), (100, texts[3]), (101, " ".join(reversed(texts[3].split())))], DOCS.split(", lang")[0])
    found = {r.doc_id: r for r in scoring.score_texts(table, F.col("doc_id") < 100).collect()}
    assert found[100].score == pytest.approx(found[3].score) and found[100].score > found[101].score + 10


def test_no_task_sorts_a_whole_label(spark):
    labels = spark.range(3000).select("id", (F.col("id") % 3 == 0).cast("int").alias("label"))
    ranked = labels.withColumn("h", F.xxhash64(F.lit(7), "id")).collect()
    want = {r.id for label in (0, 1) for r in sorted((r for r in ranked if r.label == label), key=lambda r: r.h)[:40]}
    found = common.first_per_label(labels, 40, seed=7, shares=4)
    assert {r.id for r in found.collect()} == want and found.count() == 80
    assert re.search(r"hashpartitioning\(label#\d+, share#", found._jdf.queryExecution().executedPlan().toString())


def test_quality_on_held_out_texts(spark, docs, rows, empty):
    good = [invented(i, 60) for i in range(200)]
    bad = [" ".join(w + "###" for w in invented(i, 60).split()) if i % 2 else (invented(i, 1) + " ") * 50 for i in range(200)]
    table = spark.createDataFrame([(i, t) for i, t in enumerate(good + bad)], "doc_id long, text string")
    labels = table.select("doc_id", (F.col("doc_id") < 200).cast("int").alias("quality"))
    net = quality.train(table, labels, keep=F.col("doc_id") % 4 != 0)
    scored = table.where("doc_id % 4 = 0").select("doc_id", quality.quality_score(F.col("text"), net).alias("s")).collect()
    assert np.mean([(r.s >= 0.5) == (r.doc_id < 200) for r in scored]) > 0.9
    assert all(0 <= r[0] <= 1 for r in docs.select(quality.quality_score(F.col("text"), net)).collect())
    assert quality.score(quality.train(empty, labels.limit(0)), "x") == pytest.approx(0.5)


def test_language_from_all_evidence(spark, docs, rows, empty):
    words = {"aa": "the and with from this that", "bb": "der und mit von dies das"}
    texts = [(i, " ".join(random.Random(i).choices(words[lang].split(), k=30)), lang, lang + str(i % 3)) for i, lang in enumerate(["aa", "bb"] * 40)]
    table = spark.createDataFrame([*texts, (100, "", None, "aa0"), (101, "漢字" * 40, None, "bb0")], "doc_id long, text string, lang string, source string")
    model = language.train(table)
    found = {r.doc_id: r for r in language.identify(table, model, F.col("lang"), F.col("source"), F.lit(None).cast("string")).withColumn(
        "ok", language.is_accepted()).collect()}
    assert all(found[i].language == lang and found[i].ok for i, _, lang, _ in texts)
    assert found[100].language == "aa" and not found[100].ok and found[101].language == language.UNKNOWN
    assert language.identify(docs, model, F.col("lang"), F.col("source"), F.lit("x")).count() == len(rows)
    learned = language.train(table.where("doc_id % 4 > 0"))
    unseen = table.where("doc_id % 4 = 0 and doc_id < 100")
    alone = language.identify(unseen, learned, F.lit(None).cast("string"), F.lit(None).cast("string"), F.lit(None).cast("string"), kept=F.col("lang"))
    assert alone.where("kept = language").count() == unseen.count() == 20
    few = spark.createDataFrame([*table.limit(80).collect(), (200, "olen ja ei se mutta kun " * 9, "cc", "z")], table.schema)
    assert language.train(few).languages == ["aa", "bb", "cc", language.UNKNOWN]
    assert language.identify(empty, language.train(empty), F.col("lang"), F.col("source"), F.lit("x")).count() == 0


def test_equal_passages_share_phrases(docs, rows, empty):
    passage = invented(5, 400)
    a, b, c = phrases.fingerprints([passage, "moved along " + passage, invented(6, 400).upper()])
    assert phrases.likeness(a, b) > 0.9 and phrases.likeness(a, c) < 0.1
    assert phrases.fingerprints(["x", passage])[1] == a == phrases.fingerprints([passage, "y" * 99])[0]
    found = phrases.compare_with_next(docs).collect()
    order = sorted(((r[0] if r[0] is not None else -1, r[1] or "") for r in rows), key=lambda r: -r[0])
    unique = [i for i, r in enumerate(order) if [x[0] for x in order].count(r[0]) == 1 and [x[0] for x in order].count(order[(i + 1) % len(order)][0]) == 1]
    got = {r.doc_id if r.doc_id is not None else -1: r for r in found}
    for i in unique:
        edited = phrases.with_tail_of(order[i][1], order[(i + 1) % len(order)][1])
        assert got[order[i][0]].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert len(found) == len(rows) and phrases.compare_with_next(empty).count() == 0


def test_nearest_against_brute_force(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(1500, 24)) * rng.uniform(0.5, 2, (1500, 1))
    x[700:720] = x[0]  # twins
    odd = [(2000, None), (2001, [0.0] * 24), (2002, [float("nan")] * 24), (None, [1.0] * 24), (2003, [None] * 24)]
    table = spark.createDataFrame([*((i, v.tolist()) for i, v in enumerate(x)), *odd], "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, F.col("vec_id") % 20 == 0, wanted=10, width=32).collect()
    hits = 0
    for q in range(0, 1500, 20):
        scores = x @ x[q]
        scores[q] = -np.inf
        rows = sorted((r for r in found if r.query_id == q), key=lambda r: r.rank)
        assert [r.rank for r in rows] == list(range(1, 11)) and [(-r.score, r.vec_id) for r in rows] == sorted((-r.score, r.vec_id) for r in rows)
        hits += len({r.vec_id for r in rows} & set(np.lexsort((np.arange(1500), -scores))[:10].tolist()))
    assert hits / 750 >= 0.9 and {r.query_id for r in found} == set(range(0, 1500, 20))
    assert neighbours.nearest(table.limit(0), F.lit(True)).count() == 0
