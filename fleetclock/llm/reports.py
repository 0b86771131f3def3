"""The corpus operators applied to a folder of tables, one query each.

Every query takes ``(spark, tables_dir)``, reads whole tables and returns one
row per document (or per neighbour found).  Where an operator makes texts or
files, the query reports their lengths and checksums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetclock.llm import (
    bitslices, bpe, divergence, grammar, language, mixing, neighbours, phrases, quality, scoring, sharding, simhash, whitening,
)
from fleetclock.llm.common import table
from fleetclock.llm.pieces import tokenizer_json
from fleetclock.session import run_dir


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its SimHash fingerprint and the smallest id of its near-duplicate group."""
    found = simhash.near_duplicates(table(spark, tables_dir, "documents"), shingle_words=4, max_bits=4)
    return found.select("doc_id", simhash.hex_fingerprint().alias("fingerprint"), "component_id")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words the mix takes from every document, with the size and target of its source."""
    used = mixing.per_row(mixing.mix(table(spark, tables_dir, "documents"), weights=(1, 2, 3), max_epochs=3))
    return used.select("doc_id", "size", "source_size", "target", (F.col("uses") * F.col("size")).alias("taken"))


def training_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document after the corpus is shuffled into 8 shards of equal row counts."""
    written = sharding.write_shards(table(spark, tables_dir, "documents"), run_dir(spark, "shards"), shards=8)
    return written.select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"), F.lit("rows").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place, length and checksum of every document in the grammar-compressed token files, read back from them."""
    path = run_dir(spark, "tokens")
    grammar.write_token_files(table(spark, tables_dir, "documents"), path, tokenizer_json(), end_id=1)
    blocks = spark.read.schema(grammar.BLOCK_SCHEMA).parquet(path)
    read = grammar.read_token_files(blocks).select("shard", "block", "doc_id", "at", "n_tokens", F.crc32("ids").alias("ids_crc32"))
    return read.join(grammar.block_starts(blocks), ["shard", "block"]).select(
        "doc_id", (F.col("before") + F.col("at")).alias("start"), "n_tokens", "ids_crc32")


def token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, with checksums of its ids and of the text decoded from them."""
    definition = tokenizer_json()
    ids = table(spark, tables_dir, "documents").select("doc_id", bpe.encoded(F.col("text"), definition).alias("ids"))
    return ids.select("doc_id", F.floor(F.length("ids") / 4).alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                      F.sha2(bpe.decoded(F.col("ids"), definition).cast("binary"), 256).alias("decoded_sha256"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Phrase fingerprints of every document and of an edited copy, with their likeness."""
    return phrases.compare_with_next(table(spark, tables_dir, "documents"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, from a network that never saw a fifth of the labels."""
    docs, labels = table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    net = quality.train(docs, labels, keep=~held_out)
    return docs.select("doc_id", held_out.alias("held_out"), quality.quality_score(F.col("text"), net).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.3).cast("int"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, from its text, the markup and first address in it, and its source as host.

    A fifth of the labelled documents is held out of training, and ``agrees``
    tells whether a document's own label is the language found; the label is no evidence.
    """
    docs = table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    text = F.col("text")
    found = language.identify(docs, language.train(docs.where(~held_out)), language.page_language(text), F.col("source"),
                              language.address_suffix(language.first_address(text)), kept=F.lower("lang"))
    return found.select("doc_id", "language", "probability", language.is_accepted().alias("accepted"),
                        held_out.alias("held_out"), (F.col("kept") == F.col("language")).alias("agrees"))


def page_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every web page, from its text, its html tag, its address suffix and its host."""
    model = language.train(table(spark, tables_dir, "documents"))
    html, url = F.col("html"), F.col("url")
    pages = table(spark, tables_dir, "pages").select(
        "page_id", language.page_text(html).alias("text"), language.page_language(html).alias("declared"),
        language.page_host(url).alias("host"), language.address_suffix(url).alias("suffix"))
    found = language.identify(pages, model, F.col("declared"), F.col("host"), F.col("suffix"), id_column="page_id")
    return found.select(F.col("doc_id").alias("page_id"), "language", "probability", language.is_accepted().alias("accepted"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of every document under a word-pair model that never saw a seventh of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    found = scoring.score_texts(table(spark, tables_dir, "documents"), trained=~held_out)
    return found.select("doc_id", (~F.col("trained")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return neighbours.nearest(table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0, wanted=20)


def highest_inner_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 embeddings with the highest integer inner product for every twentieth one, exactly."""
    return bitslices.highest_scores(table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0, wanted=20)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding on the first 8 principal components, one row per component."""
    found = whitening.whitened(table(spark, tables_dir, "embeddings"), components=8)
    rows = found.select("*", F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "of"))
    return rows.select("vec_id", (F.col("at") + 1).alias("component"), "n", F.expr("try_cast(deviation as long)").alias("deviation"),
                       F.col("of.whitened").alias("whitened"), F.col("of.explained").alias("explained"), "identity_error")


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distances between the sources of each language, and the terms that set each source apart."""
    return divergence.source_divergence(table(spark, tables_dir, "documents"), least_documents=3, top_terms=200)
