"""Language of documents and web pages by fusing several kinds of evidence.

Bayes' rule combines, for every language,

* the text: how likely its byte trigrams are, from counts over labelled texts.
  Overlapping trigrams are not independent, so a text counts as ``WORTH`` of
  them at most;
* the language that the markup or metadata declares, which is weighed by how
  often each declaration goes with each language in this very corpus;
* the host, as the prior.  Hosts with few rows lean on the prior of their
  address suffix (``.de``), and rare suffixes on the whole corpus.

The declared languages, suffixes and hosts are counted by grouped
aggregation over all rows, each row counting for the language its text alone
points to.  One further class, ``und``, gives all trigrams the same
likelihood, so text in no known language is recognised as such.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetclock.llm.common import labelled_sample, prepare, stored, text_key

TRIGRAMS = 1 << 15
WORTH = 64
UNKNOWN = "und"
#: Numbers, keys and addresses belong to no language.
WITH_DIGIT = re.compile(r"\S*[0-9]\S*")


@dataclass
class TrigramModel:
    languages: list[str]  # the last is UNKNOWN
    table: np.ndarray     # TRIGRAMS x languages, natural logarithms


def trigrams(text: str | None) -> np.ndarray:
    """Hashed byte trigrams of the lower-cased text without words that hold digits, with a space on either side."""
    data = np.frombuffer(f" {WITH_DIGIT.sub('', text or '').strip().lower()} ".encode("utf-8"), np.uint8).astype(np.uint32)
    if len(data) < 3:
        return np.empty(0, np.uint32)
    return ((data[:-2] | (data[1:-1] << np.uint32(8)) | (data[2:] << np.uint32(16))) * np.uint32(2654435761)) >> np.uint32(17)


def train(docs: DataFrame, language: str = "lang", per_language: int = 500, languages: int = 256,
          id_column: str = "doc_id", text: str = "text") -> TrigramModel:
    """Trigram likelihoods of the languages that label the documents, however few.

    Whole texts of at most ``per_language`` documents of each language are counted, by
    the tasks that read them.  A model has room for ``languages`` languages; if a
    table has more labels, those with the most documents are learned.
    """
    prepare(docs.sparkSession)
    label = F.lower(F.col(language))
    known = sorted(r.label for r in docs.where(label != UNKNOWN).groupBy(label.alias("label")).count().orderBy(
        F.col("count").desc(), "label").limit(languages).collect())
    labels = docs.select(F.col(id_column).alias("id"), label.alias("label")).where(F.col("label").isin(known))

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: dict[str, np.ndarray] = {}
            for name, body in zip(batch["label"].to_pylist(), batch["text"].to_pylist()):
                seen[name] = seen.get(name, 0) + np.bincount(trigrams(body), minlength=TRIGRAMS)
            for name, counts in seen.items():
                codes = np.flatnonzero(counts)
                yield pa.RecordBatch.from_arrays([pa.repeat(name, len(codes)), pa.array(codes), pa.array(counts[codes])], ["label", "code", "n"])

    counts = np.full((TRIGRAMS, len(known) + 1), 0.05)
    if known:
        sums = labelled_sample(docs, labels, per_language, 0, id_column, text).select("label", "text").mapInArrow(
            tally, "label string, code long, n long").groupBy("label", "code").agg(F.sum("n").alias("n")).toPandas()
        counts[sums["code"], [known.index(x) for x in sums["label"]]] += sums["n"]
    counts[:, -1] = 1
    return TrigramModel([*known, UNKNOWN], np.log(counts / counts.sum(axis=0)).astype(np.float32))


def text_evidence(text: Column, model: TrigramModel) -> Column:
    """Log-likelihood of a text for each language; all 0 without text."""
    @F.pandas_udf("array<double>")
    def run(texts: pd.Series) -> pd.Series:
        rows = []
        for t in texts:
            codes = trigrams(t)
            total = sum((model.table[codes[i:i + 65536]].sum(axis=0, dtype=np.float64) for i in range(0, len(codes), 65536)),
                        np.zeros(len(model.languages)))
            rows.append(total * min(1.0, WORTH / max(len(codes), 1)))
        return pd.Series(rows, dtype=object)

    return run(text)


def identify(docs: DataFrame, model: TrigramModel, declared: Column, host: Column, suffix: Column,
             strength: float = 20.0, id_column: str = "doc_id", text: str = "text", kept: Column | None = None) -> DataFrame:
    """``doc_id, text_key, language, probability, has_text`` for every row of ``docs``, and ``kept``, a column of ``docs`` that is no evidence.

    ``declared``, ``host`` and ``suffix`` are columns over ``docs``; NULL is a
    value like any other.  ``strength`` is the number of rows that a level of
    the prior is worth against the level below.  Texts that are NULL or blank
    are judged by the other evidence alone.
    """
    prepare(docs.sparkSession)
    n = range(len(model.languages))
    rows = stored(docs.select(
        F.col(id_column).alias("doc_id"), text_key(text).alias("text_key"), F.lower(declared).alias("declared"),
        F.lower(host).alias("host"), F.lower(suffix).alias("suffix"),
        (F.length(F.trim(F.coalesce(F.col(text), F.lit("")))) > 0).alias("has_text"), text_evidence(F.col(text), model).alias("text"),
        (F.lit(None) if kept is None else kept).cast("string").alias("kept")),
        "languages")
    best = F.array_position("text", F.array_max("text")) - 1
    guess = rows.select("declared", "host", "suffix", F.when(F.col("has_text"), best).alias("guess"))
    tallies = [F.count_if(F.col("guess") == i).cast("double").alias(f"n{i}") for i in n]
    groups = stored(guess.groupBy("declared", "host", "suffix").agg(*tallies), "language-counts")

    def level(by: list[str]) -> DataFrame:
        return groups.groupBy(*by).agg(*[F.sum(f"n{i}").alias(f"{by[0]}{i}") for i in n])

    def total(name: str) -> Column:
        return sum((F.col(f"{name}{i}") for i in n), F.lit(0.0))

    def smoothed(name: str, i: int, lower: Column) -> Column:
        return (F.col(f"{name}{i}") + strength * lower) / (total(name) + strength)

    joined = groups.select("declared", "host", "suffix")
    for by in (["suffix"], ["host", "suffix"], ["declared"]):
        right = level(by).select(*[F.col(c).alias(f"{c}_") for c in by], *[f"{by[0]}{i}" for i in n])
        joined = joined.join(right, [F.col(c).eqNullSafe(F.col(f"{c}_")) for c in by]).drop(*[f"{c}_" for c in by])
    everywhere = [x or 0.0 for x in groups.agg(*[F.sum(f"n{i}") for i in n]).first()]  # one number per language
    logs = []
    for i in n:
        whole = F.lit((everywhere[i] + 1) / (sum(everywhere) + len(model.languages)))
        prior = smoothed("host", i, smoothed("suffix", i, whole))
        says = (F.col(f"declared{i}") + 1) / (everywhere[i] + len(model.languages))
        logs.append(F.log(prior) + F.when(F.col("declared").isNotNull(), F.log(says)).otherwise(0.0))
    evidence = joined.select(*[F.col(c).alias(f"{c}_") for c in ("declared", "host", "suffix")], F.array(*logs).alias("other"))

    rows = rows.join(evidence, [F.col(c).eqNullSafe(F.col(f"{c}_")) for c in ("declared", "host", "suffix")])
    joint = rows.withColumn("joint", F.zip_with("text", "other", lambda a, b: a + b)).withColumn("top", F.array_max("joint"))
    names = F.array(*[F.lit(x) for x in model.languages])
    spread = F.aggregate("joint", F.lit(0.0), lambda a, x: a + F.exp(x - F.col("top")))
    return joint.select("doc_id", "text_key", F.element_at(names, F.array_position("joint", F.col("top")).cast("int")).alias("language"),
                        (1 / spread).alias("probability"), "has_text", "kept")


def is_accepted(minimum: float = 0.5) -> Column:
    """Whether a row of ``identify`` has text in a known language."""
    return F.col("has_text") & (F.col("language") != UNKNOWN) & (F.col("probability") >= minimum)


# -- evidence in pages and texts ---------------------------------------------------------------
def page_text(html: Column) -> Column:
    """The page without scripts, styles, tags and entities."""
    bare = F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1>|<[^>]*>|&[#\w]+;", " ")
    return F.trim(F.regexp_replace(bare, r"\s+", " "))


def page_language(html: Column) -> Column:
    """Main part of the language that the html tag declares, NULL without one."""
    found = F.regexp_extract(html, r"""(?i)<html\b[^>]*\blang\s*=\s*["']?([a-z]+)""", 1)
    return F.when(found != "", found)


def page_host(url: Column) -> Column:
    found = F.regexp_extract(url, r"(?i)^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)
    return F.when(found != "", found)


def address_suffix(url: Column) -> Column:
    """Last part of an address's host name, such as ``de``."""
    return F.element_at(F.split(page_host(url), r"\."), -1)


def first_address(text: Column) -> Column:
    """The first web address that a text mentions, NULL without one."""
    found = F.regexp_extract(text, r"https?://[^\s<>\"']+", 0)
    return F.when(found != "", found)
