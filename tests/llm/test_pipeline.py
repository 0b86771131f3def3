"""The five stages on small made-up tables whose own columns have the names that the operators use inside."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

OWN = ["i", "k", "s", "t", "uses", "text_key", "shard", "slot", "own", "use", "gap", "size"]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{c} string" for c in OWN)


def prose(seed: int, lang: str, count: int = 60) -> str:
    words = {"en": "the and with from this that have were", "de": "der und mit von dies das haben waren"}[lang].split()
    rng = random.Random(seed)
    return " ".join(rng.choice(words) + rng.choice(["", "ra", "lo", "mi"]) for _ in range(count))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    texts = [(i, prose(i, lang), lang, "ab"[i % 5 == 0]) for i, lang in enumerate(["en", "de"] * 60)]
    texts += [(200 + i, "#### 0x" * 40, "en", "a") for i in range(40)] + [(300, None, None, None), (301, "", "en", "a"), (302, texts[3][1], "de", "b")]
    rows = [(i, t, lang, source, len(t or ""), *[f"{c}-{i}" for c in OWN]) for i, t, lang, source in texts]
    docs = spark.createDataFrame([*rows, rows[5]], SCHEMA)
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i < 200)) for i, *_ in texts if i < 300], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_stages_keep_every_column(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    known = {r.doc_id: r for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, tables)
        found = docs.collect()
        assert docs.columns == SCHEMA.replace(" long", "").replace(" string", "").split(", "), name
        assert found and all(r == known[r.doc_id] for r in found), name
        docs = spark.createDataFrame(found, SCHEMA)
    ids = {r.doc_id for r in found}
    assert not ids & set(range(200, 302)) and len({3, 302} & ids) <= 1 and len(ids) > 60
    encoded = corpus_pipeline.STAGES[-1][1](spark, docs, tables).collect()
    assert len(encoded) == len(found) and all(r.n_tokens == len(r.ids) // 4 > 0 for r in encoded)


def test_stages_without_documents(spark, tables):
    docs = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, tables)
        assert docs.count() == 0
        docs = spark.createDataFrame([], docs.schema)
