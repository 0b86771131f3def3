"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetclock.session import apply_settings, run_dir

#: Documents handed to a Python worker at a time.  Texts may be long, so the
#: batch is kept small enough for a worker's memory.
BATCH_ROWS = 1000


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of the folder, read with the session settings the operators rely on."""
    prepare(spark)
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def prepare(spark: SparkSession) -> None:
    """Session settings: UTC, adaptive plans and small Arrow batches."""
    apply_settings(spark)
    if int(spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")) != BATCH_ROWS:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows written once to the cluster's shared folder and read back.

    Unlike a checkpoint the copy is compressed and columnar, so later steps
    read only the columns they need and a lost executor recomputes nothing.
    """
    spark = df.sparkSession
    path = run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def text_key(text: Column | str) -> Column:
    """64-bit hash that stands for a text (NULL has its own) when rows are matched again."""
    text = F.col(text) if isinstance(text, str) else text
    return F.when(text.isNull(), F.lit(0)).otherwise(F.xxhash64(text))


def first_per_label(labels: DataFrame, per_label: int, seed: int = 0, shares: int = 256) -> DataFrame:
    """The ``per_label`` rows of every label whose ids have the smallest seeded hashes.

    They are chosen in each of a label's ``shares`` first and then among those,
    so no task sorts all ids of a common label.
    """
    rows = labels.withColumn("share", F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(shares)))
    for group in (["label", "share"], ["label"]):
        order = Window.partitionBy(*group).orderBy(F.xxhash64(F.lit(seed), "id"), "id")
        rows = rows.withColumn("at", F.row_number().over(order)).where(F.col("at") <= per_label).drop("at")
    return rows.drop("share")


def labelled_sample(docs: DataFrame, labels: DataFrame, per_label: int, seed: int = 0,
                    id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``id, label, text`` of at most ``per_label`` documents of every label, with their whole texts.

    ``labels`` has the columns ``id`` and ``label``; rows with NULL in either are
    left out, and of several labels of an id the greatest counts.  A seeded hash of the id
    chooses the documents, so labels times ``per_label`` bounds the rows.
    """
    picked = first_per_label(labels.where("id is not null and label is not null").groupBy("id").agg(F.max("label").alias("label")),
                             per_label, seed)
    bodies = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    return bodies.join(F.broadcast(picked), "id").groupBy("id", "label").agg(F.max("text").alias("text"))


def whole_groups(batches: Iterator[pa.RecordBatch], rows: int = 1 << 14) -> Iterator[pa.Table]:
    """Tables of about ``rows`` rows that never cut a group: rows of one value in the first column, which is sorted."""
    held: list[pa.RecordBatch | pa.Table] = []
    count = 0
    for batch in batches:
        held.append(pa.Table.from_batches([batch]))
        count += batch.num_rows
        if count >= rows:
            table = pa.concat_tables(held)
            keys = table.column(0).to_numpy()
            cut = int(np.searchsorted(keys, keys[-1]))
            if cut:
                yield table.slice(0, cut)
            held = [table.slice(cut)]
            count = table.num_rows - cut
    if count:
        yield pa.concat_tables(held)


def beside(docs: DataFrame, **columns: Column) -> DataFrame:
    """``columns`` next to the whole rows of ``docs`` as one column ``own``, so that no names clash; ``own.*`` gives the rows back."""
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("own"), *[c.alias(n) for n, c in columns.items()])


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the documents in ``dropped`` (columns ``doc_id`` and ``text_key``).

    The list of dropped documents is stored first, so Spark knows its size:
    a short one is sent to the documents, for a long one both sides are shuffled.
    """
    gone = stored(dropped.select("doc_id", "text_key").distinct(), "dropped")
    rows = beside(docs, doc_id=F.col("doc_id"), text_key=text_key("text"))
    return rows.join(gone, rows.doc_id.eqNullSafe(gone.doc_id) & (rows.text_key == gone.text_key), "left_anti").select("own.*")


def fixed_point(rows: DataFrame, *columns: Column, scale: int, vector: str = "embedding", limit: int = 1 << 26) -> DataFrame:
    """``columns`` and ``values``: ``floor(scale * x)`` of every component of the vector, as whole numbers.

    Rows whose vector is NULL, or holds a component that is NULL, not finite
    or at ``limit`` and beyond in size, are left out.
    """
    v = F.col(vector).cast("array<double>")
    usable = v.isNotNull() & F.forall(v, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < limit), F.lit(False)))
    return rows.where(usable).select(*columns, F.transform(v, lambda x: F.floor(x * scale)).alias("values"))


def as_matrix(values: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """Lists of whole numbers as the rows of a matrix; short lists end in zeros."""
    column = values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy()
    return out
