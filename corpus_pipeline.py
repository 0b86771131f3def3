"""From raw documents to token ids: five stages, each working on what the one before kept.

Every stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame.  ``run``
writes each result as Parquet to the cluster's shared folder and hands it on, so a stage
that fails can be repeated from the stage before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetclock.llm import bpe, language, mixing, quality, simhash
from fleetclock.llm.common import stored, table, without
from fleetclock.llm.pieces import tokenizer_json


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with text in one of the corpus's languages."""
    found = language.identify(docs, language.train(docs), F.col("lang"), F.col("source"), F.lit(None).cast("string"))
    return without(docs, found.where(~language.is_accepted()))


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality network does not take for junk."""
    net = quality.train(docs, table(spark, sf_dir, "labels"))
    return docs.where(quality.quality_score(F.col("text"), net) >= 0.3)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near duplicates."""
    return simhash.keep_one_per_group(docs, shingle_words=4, max_bits=4)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that the sources have their target shares."""
    return mixing.mixed_documents(docs, weights=(1, 2, 3), max_epochs=3)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, as little-endian unsigned 32-bit integers."""
    ids = docs.select("doc_id", "source", "lang", bpe.encoded(F.col("text"), tokenizer_json()).alias("ids"))
    return ids.withColumn("n_tokens", F.floor(F.length("ids") / 4))


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near duplicates", one_of_each),
    ("mix", mixed_sources),
    ("tokens", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
