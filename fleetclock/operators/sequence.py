"""Previous and next rows in very long ordered sequences.

A machine's history is one ordered sequence.  A plain window partitioned by
machine sends a whole history to one task, and one busy machine can hold a
large share of all rows.  Here each sequence is cut into buckets that keep
the order (for example the hour of the timestamp).  The window runs per
(key, bucket), so a hot key spreads over many tasks, and the rows at bucket
edges take their neighbour from a per-bucket summary: the last row of the
previous non-empty bucket and the first row of the next one.

The summary has one row per (key, bucket), far fewer than the rows, and it
is the only side that is shuffled again: the rows keep the (key, bucket)
partitioning of the window for the join back.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def neighbours(
    df: DataFrame,
    key: str,
    bucket: str,
    order: Sequence[str],
    prev: Sequence[str] = (),
    nxt: Sequence[str] = (),
    position: str | None = None,
    key_max: Mapping[str, Column] | None = None,
    prefix: str = "",
) -> DataFrame:
    """Attach neighbour values within each ``key``'s sequence.

    ``order`` lists columns sorted ascending with NULLs first; ``bucket`` must
    be non-decreasing along that order.  Adds ``{prefix}prev_<c>`` for each
    column in ``prev`` (value in the preceding row), ``{prefix}next_<c>`` for
    each in ``nxt`` (value in the following row), ``position`` (1-based rank in
    the whole sequence) when named, and one column per entry of ``key_max``
    (name -> aggregate) holding its maximum over the whole key.

    The per-bucket summary is read off the windowed rows themselves (first
    and last row of each bucket), so no aggregation is needed.  Both the rows
    and the summary read ``df``; hand in a checkpointed input partitioned by
    (key, bucket) and sorted along the order (see ``sessions.sequenced``) so
    that neither recomputes it nor shuffles it again.
    """
    tmp = "__nb_"
    w = Window.partitionBy(key, bucket).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    whole_bucket = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    cols = [F.row_number().over(w).alias(tmp + "rn")]
    if prev:
        cols.append(F.lag(F.struct(*prev)).over(w).alias(tmp + "p"))
        cols.append(F.last(F.struct(*prev)).over(whole_bucket).alias(tmp + "last"))
    if nxt:
        cols.append(F.lead(F.struct(*nxt)).over(w).alias(tmp + "n"))
        cols.append(F.first(F.struct(*nxt)).over(whole_bucket).alias(tmp + "first"))
    if position:
        cols.append(F.count(F.lit(1)).over(whole_bucket).alias(tmp + "cnt"))
    key_max = dict(key_max or {})
    for name, agg in key_max.items():
        cols.append(agg.over(whole_bucket).alias(tmp + "max_" + name))
    rows = df.select("*", *cols)

    sw = Window.partitionBy(key).orderBy(F.col(bucket).asc_nulls_first())
    whole_key = Window.partitionBy(key)
    scols = [F.col(key), F.col(bucket)]
    if prev:
        scols.append(F.lag(tmp + "last").over(sw).alias(tmp + "bp"))
    if nxt:
        scols.append(F.lead(tmp + "first").over(sw).alias(tmp + "bn"))
    if position:
        before = F.sum(tmp + "cnt").over(sw.rowsBetween(Window.unboundedPreceding, -1))
        scols.append(F.coalesce(before, F.lit(0)).alias(tmp + "off"))
    scols.extend(F.max(tmp + "max_" + n).over(whole_key).alias(tmp + "key_" + n) for n in key_max)
    summary = rows.where(F.col(tmp + "rn") == 1).select(*scols)

    out = rows.join(summary, [key, bucket], "left")
    for c in prev:
        out = out.withColumn(f"{prefix}prev_{c}", F.coalesce(F.col(tmp + "p"), F.col(tmp + "bp"))[c])
    for c in nxt:
        out = out.withColumn(f"{prefix}next_{c}", F.coalesce(F.col(tmp + "n"), F.col(tmp + "bn"))[c])
    if position:
        out = out.withColumn(position, (F.col(tmp + "rn") + F.col(tmp + "off")).cast("long"))
    for n in key_max:
        out = out.withColumn(n, F.col(tmp + "key_" + n))
    return out.drop(*[c for c in out.columns if c.startswith(tmp)])


def neighbours_in_one_window(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    prev: Sequence[str] = (),
    nxt: Sequence[str] = (),
    position: str | None = None,
    key_max: Mapping[str, Column] | None = None,
    prefix: str = "",
) -> DataFrame:
    """The same result from one window per key; a plain version to test against."""
    w = Window.partitionBy(key).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    out = df
    for c in prev:
        out = out.withColumn(f"{prefix}prev_{c}", F.lag(c).over(w))
    for c in nxt:
        out = out.withColumn(f"{prefix}next_{c}", F.lead(c).over(w))
    if position:
        out = out.withColumn(position, F.row_number().over(w).cast("long"))
    if key_max:
        summary = df.groupBy(key).agg(*[agg.alias(n) for n, agg in key_max.items()])
        out = out.join(summary, key, "left")
    return out


def running_total(
    df: DataFrame,
    key: str,
    bucket: str,
    order: Sequence[str],
    value: str,
    name: str,
) -> DataFrame:
    """Cumulative sum of ``value`` along each ``key``'s order, up to and including each row.

    Computed per (key, bucket) and shifted by the totals of earlier buckets,
    so a key with very many rows is spread over many tasks.  ``order`` must
    break all ties within a key.
    """
    w = (Window.partitionBy(key, bucket).orderBy(*[F.col(c).asc_nulls_first() for c in order])
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rows = df.withColumn("__rt_local", F.sum(value).over(w))
    totals = df.groupBy(key, bucket).agg(F.sum(value).alias("__rt_total"))
    sw = (Window.partitionBy(key).orderBy(F.col(bucket).asc_nulls_first())
          .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select(key, bucket, F.coalesce(F.sum("__rt_total").over(sw), F.lit(0)).alias("__rt_off"))
    return (
        rows.join(offsets, [key, bucket], "left")
        .withColumn(name, F.col("__rt_local") + F.col("__rt_off"))
        .drop("__rt_local", "__rt_off")
    )


def prior_max(
    df: DataFrame,
    key: str,
    bucket: str,
    order: Sequence[str],
    value: str,
    name: str,
) -> DataFrame:
    """Largest ``value`` among the rows before each row in its ``key``'s order (NULL for the first).

    Computed per (key, bucket) and combined with the maxima of earlier
    buckets, so a key with very many rows is spread over many tasks.
    """
    w = Window.partitionBy(key, bucket).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    rows = df.withColumn("__pm_local", F.max(value).over(w.rowsBetween(Window.unboundedPreceding, -1)))
    tops = df.groupBy(key, bucket).agg(F.max(value).alias("__pm_top"))
    sw = (Window.partitionBy(key).orderBy(F.col(bucket).asc_nulls_first())
          .rowsBetween(Window.unboundedPreceding, -1))
    earlier = tops.select(key, bucket, F.max("__pm_top").over(sw).alias("__pm_before"))
    return (
        rows.join(earlier, [key, bucket], "left")
        .withColumn(name, F.greatest("__pm_local", "__pm_before"))
        .drop("__pm_local", "__pm_before")
    )
