"""Whitening of embeddings from an exact covariance.

Variances of single dimensions and of sums of two give every covariance:

    cov(a, b) = (var(a + b) - var(a) - var(b)) / 2

So the corpus is only asked for sums of squares, one for each dimension and
each pair.  Components are whole numbers, centred on the nearest whole number
to their mean before they are squared, and all sums are exact.  What rounding
the centre leaves over is taken off exactly, too, and the covariance becomes a
matrix of doubles only when the eigenvectors are computed.

Scale.  Every task returns one row of sums and one row for each pair of dimensions,
however many vectors it reads; the driver sees the square of the
dimensions and no vector.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetclock.llm.common import as_matrix, fixed_point, prepare, stored

#: Added to every whole number; a shift that no result but the numbers themselves can show.
SHIFT = 100_000
#: A component with a smaller share of the variance than this counts as constant.
LEAST_SHARE = 1e-11


def exact_dot(a: np.ndarray, b: np.ndarray, axis: int) -> np.ndarray:
    """Sums of products of whole numbers, in 64 bits where these hold them and in Python's integers elsewhere."""
    if a.size and int(np.abs(a).max()) * int(np.abs(b).max()) * a.shape[axis] >= 1 << 62:
        a = a.astype(object)
    return (a * b).sum(axis=axis)


def pair_squares(values: np.ndarray) -> list[int]:
    """For each pair of columns i <= j the sum of squares of column i plus column j, or of column i alone where i = j."""
    out = []
    for i in range(values.shape[1]):
        sums = values[:, i:] + values[:, i:i + 1]
        sums[:, 0] = values[:, i]
        out += exact_dot(sums, sums, 0).tolist()
    return out


def covariance(count: int, left: list[int], squares: list[int]) -> np.ndarray:
    """Covariance (divisor ``count``) from the sums ``left`` and the ``pair_squares`` of columns centred near their means."""
    d = len(left)
    places = dict(zip(((i, j) for i in range(d) for j in range(i, d)), squares))
    spread = [count * places[i, i] - left[i] ** 2 for i in range(d)]
    out = np.empty((d, d))
    for (i, j), square in places.items():
        both = count * square - (left[i] + left[j]) ** 2
        out[i, j] = out[j, i] = spread[i] / count ** 2 if i == j else (both - spread[i] - spread[j]) / (2 * count ** 2)
    return out


def whitened(rows: DataFrame, components: int = 8, scale: int = 1024, id_column: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Every vector on the first principal components, each scaled to variance 1.

    A component c of a vector counts as ``x = floor(scale * c) + 100000``.  One row
    per vector: ``vec_id``, ``n`` (vectors), ``deviation`` (sum over dimensions of ``(n * x - sum of x) ** 2``, exact;
    NULL beyond 38 digits), ``whitened`` and ``explained`` (arrays with a
    number per component, largest variance first) and ``identity_error``, the largest
    entry by which the covariance of all ``whitened`` differs from the identity.

    Vectors that are NULL or hold a component that is NULL, not finite or 2**26 and
    more in size are left out.  Short vectors count as ending in zeros; repeated rows and
    rows without an id count like any other.  Components without variance have NULL in ``whitened``.
    """
    prepare(rows.sparkSession)
    points = stored(fixed_point(rows, F.col(id_column).alias("vec_id"), scale=scale, vector=vector), "whole-numbers")
    width = points.agg(F.max(F.size("values"))).first()[0] or 0
    read = lambda batch: as_matrix(batch["values"], width) + SHIFT

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, sums = 0, np.zeros(width, np.int64)
        for batch in batches:
            count, sums = count + batch.num_rows, sums + read(batch).sum(axis=0)
        yield pa.RecordBatch.from_pydict({"n": [count], "sums": [sums.tolist()]}, pa.schema({"n": pa.int64(), "sums": pa.list_(pa.int64())}))

    totals = points.mapInArrow(add_up, "n long, sums array<long>").select("n", F.posexplode("sums").alias("at", "value")).groupBy("at").agg(
        F.sum("n").alias("n"), F.sum(F.col("value").cast("decimal(38,0)")).alias("value")).orderBy("at").collect()
    n, sums = totals[0].n if totals else 0, [int(r.value) for r in totals]
    centre = np.array([(2 * s + n) // (2 * n) for s in sums], np.int64)
    left = [s - n * int(c) for s, c in zip(sums, centre)]

    def square(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = [0] * (width * (width + 1) // 2)
        for batch in batches:
            totals = [a + b for a, b in zip(totals, pair_squares(read(batch) - centre))]
        yield pa.RecordBatch.from_arrays([pa.array(range(len(totals)), pa.int32()), pa.array(map(Decimal, totals), pa.decimal128(38, 0))], ["pair", "value"])

    squares = [int(r.value) for r in points.mapInArrow(square, "pair int, value decimal(38,0)").groupBy("pair").agg(
        F.sum("value").alias("value")).orderBy("pair").collect()] if n else []
    variance, vectors = np.linalg.eigh(covariance(n, left, squares)) if width else (np.zeros(0), np.zeros((0, 0)))
    variance, vectors = variance[::-1][:components], vectors[:, ::-1][:, :components]
    whole = sum(n * squares[i * width - i * (i - 1) // 2] - r ** 2 for i, r in enumerate(left)) / max(n, 1) ** 2
    share = [float(v) / whole if whole else 0.0 for v in variance]
    scales = np.array([v ** -0.5 if s > LEAST_SHARE else np.nan for v, s in zip(variance, share)])
    rest = np.array([r / n for r in left])

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = read(batch) - centre
            own, crossed = exact_dot(values, values, 1).tolist(), exact_dot(values, np.array(left, object), 1).tolist()
            away = [n * n * a - 2 * n * b + sum(r * r for r in left) for a, b in zip(own, crossed)]
            found = (values - rest) @ vectors * scales
            yield pa.RecordBatch.from_arrays([
                batch["vec_id"], pa.array([Decimal(a) if a < 10 ** 38 else None for a in away], pa.decimal128(38, 0)),
                pa.array([[None if np.isnan(x) else x for x in row] for row in found.tolist()], pa.list_(pa.float64()))], ["vec_id", "deviation", "whitened"])

    kind = points.schema["vec_id"].dataType.simpleString()
    out = stored(points.mapInArrow(project, f"vec_id {kind}, deviation decimal(38,0), whitened array<double>"), "whitened")
    used = np.flatnonzero(~np.isnan(scales)).tolist()
    wrong = [F.abs(F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]) - float(i == j)) for i in used for j in used if i <= j]
    error = out.agg(F.greatest(F.lit(0.0), F.lit(0.0), *wrong)).first()[0]
    return out.select("vec_id", F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                      F.array(*map(F.lit, share)).cast("array<double>").alias("explained"), F.lit(error).cast("double").alias("identity_error"))
