"""Mix of sources at target weights, by weighted sampling without replacement.

Targets.  The sources, in code-point order with NULL last, share the corpus's
total size by their weights.  No source may be used more than ``max_epochs``
times, so the excess of a small source goes to the others by weight.  With
the sources ordered by size per weight, the capped ones are the first few;
running totals over that order give the shares at once, without iterating.

Choice.  A target of 2.3 times a source takes every document twice and then a
sample worth 0.3 of the source.  The sample is Efraimidis and Spirakis's: each
document draws an exponential key, divided by its quality weight, and the
smallest keys are taken until the budget is used.  Further documents, each
with the size nearest to what is left, close the gap.

Scale.  No source is ever sorted as a whole, since one may hold a third of all
rows.  Keys fall into ``slices`` slices for each doubling, so that none holds more than 0.2% of
the documents expected of any quality weight; slice totals
(combined before the shuffle) show in which slice the budget runs out, and
only that slice is put in order.  Draws come from a seeded hash of the id and
the text, so a rerun, a retry or another partitioning takes the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetclock.llm.common import beside, prepare, stored, text_key

WORD = r"[^\x20\x09-\x0D]+"
#: Characters that prose uses sparingly; markup, tables and noise are full of them.
NOISE = r"#$%&*+/0123456789<=>@[\]^_`{|}~"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def prose_weight(text: Column) -> Column:
    """Sampling weight from 0.1 to 1: the share of characters that are not noise, squared."""
    share = F.length(F.translate(text, NOISE, "")) / F.greatest(F.length(text), F.lit(1))
    return F.greatest(F.lit(0.1), F.coalesce(share, F.lit(0.0)) ** 2)


def source_targets(sizes: DataFrame, weights: tuple[int, ...], max_epochs: int) -> DataFrame:
    """``source, source_size, target`` from one row per source; the table is as long as the list of sources."""
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    given = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                         (F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1).cast("int"))
    everything = Window.partitionBy()
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), "weight", F.col("source").asc_nulls_last())
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_cap.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    total = F.sum("source_size").over(everything)
    spent = F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    return (
        sizes.withColumn("weight", given)
        .withColumn("cap", F.col("source_size") * F.lit(float(max_epochs)))
        .withColumn("rate", (total - spent) / F.sum("weight").over(onward))
        .withColumn("place", F.row_number().over(by_cap))
        .withColumn("capped", F.col("cap") <= F.col("rate") * F.col("weight"))
        .withColumn("level", F.min(F.when(~F.col("capped"), F.struct("place", "rate"))).over(everything))
        .select("source", "source_size",
                F.when(F.col("capped"), F.col("cap")).otherwise(F.col("level.rate") * F.col("weight")).alias("target"))
    )


def mix(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_epochs: int = 3, seed: int = 42,
        slices: int = 128, id_column: str = "doc_id", text: str = "text", source: str = "source", quality: Column | None = None,
        closers: int = 3) -> DataFrame:
    """How often the mix uses each document.

    One row per distinct (id, source, text) with ``copies``, the number of
    input rows that hold it, and ``uses``, how often the mix takes it over
    all those rows (at most ``max_epochs`` times ``copies``); also ``size`` in words,
    ``source_size`` and ``target``.  ``quality`` is the sampling weight of a document, above 0; without it
    the share of prose in the text decides.  NULL and empty texts have size 0 and are
    used once per full epoch.  NULL sources form one source.
    """
    prepare(docs.sparkSession)
    body = F.col(text)
    draw = (F.pmod(F.xxhash64(F.lit(seed), F.col(id_column), text_key(body)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(source).alias("source"), text_key(body).alias("text_key"),
                       word_count(body).alias("size"), (-F.log(draw) / (prose_weight(body) if quality is None else quality)).alias("key"))
    rows = stored(rows.groupBy("doc_id", "source", "text_key", "size", "key").agg(F.count("*").alias("copies")), "mix")
    rows = rows.withColumn("bucket", F.floor(F.log2("key") * slices))

    sums = rows.groupBy("source", "bucket").agg(F.sum(F.col("size") * F.col("copies")).alias("slice_size"))
    sizes = sums.groupBy("source").agg(F.sum("slice_size").alias("source_size"))
    plan = source_targets(sizes, weights, max_epochs).withColumn(
        "epochs", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-9)).otherwise(1))
    plan = plan.withColumn("budget", F.greatest(F.col("target") - F.col("epochs") * F.col("source_size"), F.lit(0.0)))
    so_far = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    last = (
        sums.withColumn("before", F.coalesce(F.sum("slice_size").over(so_far), F.lit(0)))
        .join(plan.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")))
        .where(F.col("before") <= F.col("budget"))
        .groupBy("source", "source_size", "target", "epochs", "budget")
        .agg(F.max(F.struct("bucket", "before")).alias("last"))
        .select(F.col("source").alias("s"), "source_size", "target", "epochs",
                F.col("last.bucket").alias("last_bucket"), (F.col("budget") - F.col("last.before")).alias("left"))
    )
    rows = rows.join(last, F.col("source").eqNullSafe(F.col("s"))).drop("s")

    in_order = Window.partitionBy("source").orderBy("key", "doc_id", "text_key").rowsBetween(Window.unboundedPreceding, -1)
    room = F.col("left") - F.coalesce(F.sum(F.col("size") * F.col("copies")).over(in_order), F.lit(0))
    fits = F.when(F.col("size") > 0, F.floor(room / F.col("size"))).otherwise(F.col("copies"))
    edge = rows.where("bucket = last_bucket").withColumn("sampled", F.greatest(F.lit(0), F.least(fits, "copies")))
    rest = rows.where("bucket <> last_bucket").withColumn(
        "sampled", F.when(F.col("bucket") < F.col("last_bucket"), F.col("copies")).otherwise(F.lit(0)))
    rows = edge.unionByName(rest)

    gaps = stored(edge.groupBy("source").agg((F.max("left") - F.sum(F.col("size") * F.col("sampled"))).alias("gap")).select(
        F.col("source").alias("s"), "gap"), "gaps")
    spare = rows.where(F.expr(f"size > 0 and sampled < copies and bucket >= last_bucket and epochs < {max_epochs}")).select(
        "source", "doc_id", "text_key", "size", "key")
    # Each turn takes the document nearest in size to the gap, of each source, as long as that narrows the gap.
    closing = None
    for _ in range(closers):
        miss = F.abs(F.col("size") - F.col("gap"))
        one = stored(spare.join(gaps, F.col("source").eqNullSafe(F.col("s"))).where(miss < F.abs("gap")).groupBy("source").agg(
            F.min(F.struct(miss.alias("miss"), "key", "doc_id", "text_key", "size", "gap")).alias("one")).select(
            F.col("source").alias("s"), F.col("one.doc_id").alias("i"), F.col("one.text_key").alias("t"), (F.col("one.gap") - F.col("one.size")).alias("gap")), "closing")
        same = F.col("source").eqNullSafe(F.col("s")) & F.col("doc_id").eqNullSafe(F.col("i")) & (F.col("text_key") == F.col("t"))
        closing, gaps = one if closing is None else closing.unionByName(one), one.select("s", "gap")
        spare = spare.join(one, same, "left_anti")
    uses = F.col("epochs") * F.col("copies") + F.col("sampled") + F.when(F.col("t").isNotNull(), 1).otherwise(0)
    return rows.join(closing, same, "left").select(
        "doc_id", "source", "text_key", "size", "source_size", "target", "copies",
        F.least(uses, F.lit(max_epochs) * F.col("copies")).cast("long").alias("uses"))


def per_row(mixed: DataFrame) -> DataFrame:
    """The result of ``mix`` with one row per input row: ``uses`` dealt evenly over a document's ``copies``."""
    copy = F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
    each = F.floor(F.col("uses") / F.col("copies")) + F.when(F.col("copy") < F.col("uses") % F.col("copies"), 1).otherwise(0)
    return mixed.withColumn("copy", copy).withColumn("uses", each).drop("copy", "copies")


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """``docs`` as the mix uses them: each row repeated as often as it is taken, or gone if it is not."""
    uses = mix(docs, **options).where("uses > 0").select("doc_id", "source", "text_key", "uses")
    rows = beside(docs, doc_id=F.col("doc_id"), source=F.col("source"), text_key=text_key("text")).dropDuplicates(["doc_id", "source", "text_key"])
    same = rows.doc_id.eqNullSafe(uses.doc_id) & rows.source.eqNullSafe(uses.source) & (rows.text_key == uses.text_key)
    return rows.join(uses, same).withColumn("use", F.explode(F.sequence(F.lit(1), F.col("uses")))).select("own.*")
