"""Exact search and whitening against plain computations over small made-up vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetclock.llm import bitslices, whitening

VECTORS = "vec_id long, embedding array<double>, score string"  # score clashes with a column of the result


def made_up(count: int, width: int, seed: int = 0) -> list[tuple]:
    """Random vectors with repeated ones, a constant, a large and a short one."""
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(count, width)) / 4
    x[10:40] = x[3]
    x[50] *= 1000
    return [*((i, v.tolist(), "own") for i, v in enumerate(x)), (count, x[5, :3].tolist(), None)]


ODD = [(900, None, "own"), (901, [float("nan")] * 6, "own"), (902, [1.0, None], "own"), (903, [float("inf"), 0.0], None), (904, [1e300], None)]


@pytest.fixture(scope="module")
def rows():
    return made_up(300, 6)


def test_exact_search_against_brute_force(spark, rows):
    table = spark.createDataFrame([*rows, rows[7], *ODD, (None, [1.0] * 6, None)], VECTORS)
    found = bitslices.highest_scores(table, F.col("vec_id") % 20 == 0, wanted=8, block_rows=70, group_queries=4).collect()
    whole = {i: [math.floor(64 * c) for c in v] for i, v, _ in rows}
    want = []
    for query in range(0, 301, 20):
        scores = sorted((-sum(a * b for a, b in zip(whole[query], v)), i) for i, v in whole.items() if i != query)
        want += [(query, rank, i, -s) for rank, (s, i) in enumerate(scores[:8], 1)]
    assert sorted(map(tuple, found)) == want


def test_exact_search_with_few_rows(spark, rows):
    table = spark.createDataFrame(rows[:3], VECTORS)
    assert bitslices.highest_scores(table, F.lit(True)).count() == 6
    assert bitslices.highest_scores(table.limit(0), F.lit(True)).count() == 0
    assert bitslices.highest_scores(table.limit(1), F.lit(True)).count() == 0


def test_sums_of_slices():
    rng = np.random.default_rng(1)
    values = rng.integers(-40, 40, (200, 5))
    block = bitslices.SlicedBlock(*bitslices.sliced(np.arange(200), values))
    for wish in (*rng.integers(-90, 90, (20, 5)), np.zeros(5, np.int64)):
        ids, scores = block.best(wish, own=-1, wanted=200)
        assert sorted(ids.tolist()) == list(range(200)) and (scores == values[ids] @ wish).all()


def plain_whitening(rows: list[tuple], width: int) -> tuple[np.ndarray, list[int], np.ndarray]:
    x = np.array([[math.floor(1024 * c) + 100_000 for c in [*v, *[0.0] * (width - len(v))]] for _, v, _ in rows], object)
    n, sums = len(x), x.sum(axis=0)
    deviation = [sum((n * a - s) ** 2 for a, s in zip(r, sums)) for r in x]
    centred = (x - sums / n).astype(float)
    return centred, deviation, np.linalg.eigh(centred.T @ centred / n)


def test_whitening_against_plain_covariance(spark, rows):
    found = whitening.whitened(spark.createDataFrame([*rows, *ODD], VECTORS).repartition(3), components=4).collect()
    centred, deviation, (variance, vectors) = plain_whitening(rows, 6)
    found.sort(key=lambda r: r.vec_id)
    assert [r.vec_id for r in found] == [r[0] for r in rows] and {r.n for r in found} == {len(rows)}
    assert [int(r.deviation) for r in found] == deviation
    got = np.array([r.whitened for r in found])
    for k in range(4):
        want = centred @ vectors[:, -1 - k] / math.sqrt(variance[-1 - k])
        assert np.abs(got[:, k] * np.sign(got[0, k] * want[0]) - want).max() < 1e-6
    assert found[0].explained == pytest.approx((variance[::-1] / variance.sum())[:4].tolist())
    assert np.abs(got.T @ got / len(got) - np.eye(4)).max() == pytest.approx(found[0].identity_error, abs=1e-9) and found[0].identity_error < 1e-6


def test_whitening_without_variance(spark, rows):
    table = spark.createDataFrame([(1, [1.0, 2.0], None), (1, [2.0, 2.0], None)], VECTORS)
    assert [r.whitened for r in whitening.whitened(table).orderBy("whitened").collect()] == [[-1.0, None], [1.0, None]]
    alone = whitening.whitened(table.limit(1)).collect()
    assert [(r.whitened, r.deviation, r.identity_error) for r in alone] == [([None, None], 0, 0.0)]
    assert whitening.whitened(table.limit(0)).count() == 0


def test_large_numbers_stay_exact():
    values = np.array([[1 << 40, 3], [-(1 << 40), 5]])
    assert whitening.pair_squares(values) == [2 << 80, ((1 << 40) + 3) ** 2 + ((1 << 40) - 5) ** 2, 34]
