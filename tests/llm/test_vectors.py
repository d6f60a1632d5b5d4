"""Whitening and hard negatives against plain computations on small vectors, made up for the test."""

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from eodlake.llm import hard_negatives as mining, whitening


def frame(spark, matrix):
    return spark.createDataFrame([(i, "x", row) for i, row in enumerate(matrix.tolist())], "id long, at string, vector array<long>")


@pytest.mark.parametrize("scale", [1, 10**9])
def test_whitening_is_that_of_the_exact_covariance(spark, scale):
    draw = np.random.default_rng(2)
    matrix = (draw.integers(-40, 40, (300, 5)) @ draw.integers(-3, 4, (5, 7)) + 1_000_000) * scale  # of rank 5
    model = whitening.fit(frame(spark, matrix), components=6)
    centred = (matrix - matrix.astype(object).sum(0) / 300).astype(float)
    values, vectors = np.linalg.eigh(centred.T @ centred / 300)
    assert np.allclose(model.eigenvalues, values[::-1][:5]) and len(model.eigenvalues) == 5
    assert np.allclose(np.abs((model.components * vectors[:, ::-1][:, :5]).sum(0)), 1)
    assert abs(model.explained.sum() - 1) < 1e-12 and whitening.identity_error(frame(spark, matrix), model) < 1e-9
    rows = whitening.whiten(frame(spark, matrix), model, F.col("id"), F.col("at"), F.lit(1).alias("vector")).collect()
    totals = matrix.astype(object).sum(0)
    for row in rows:
        exact = int(((matrix[row.id].astype(object) * 300 - totals)**2).sum())
        assert row.deviation == (exact if exact < 2**63 else None)
        assert np.allclose(row.whitened, centred[row.id] @ model.components / np.sqrt(model.eigenvalues))


def test_jacobi_finds_small_eigenvalues():
    draw = np.random.default_rng(3)
    factor = np.linalg.qr(draw.normal(size=(9, 9)))[0] * 10.0**-np.arange(9)
    turned = whitening.orthogonal(whitening.cholesky(factor @ factor.T))
    found = np.sort((turned**2).sum(0))[::-1]
    assert np.allclose(found[:6], 10.0**(-2 * np.arange(6)), rtol=1e-3)
    assert np.allclose(turned @ turned.T, factor @ factor.T, atol=1e-15)


def test_whitening_of_nothing_and_of_equal_vectors(spark):
    for matrix in (np.zeros((0, 3), int), np.full((4, 3), 7)):
        rows = frame(spark, matrix)
        model = whitening.fit(rows)
        assert len(model.eigenvalues) == 0 and whitening.identity_error(rows, model) == 0
        assert [r.whitened for r in whitening.whiten(rows, model).collect()] == [[]] * len(matrix)
    with pytest.raises(ValueError):
        whitening.fit(spark.createDataFrame([([1],), ([1, 2],)], "vector array<long>"))


def mined(rows, anchors, size, share):
    """Hard negatives by looking at all pairs."""
    whole = {i: np.floor(np.array(vector) * 256).astype(np.int64) for i, (_, vector) in rows.items()}
    wanted = set()
    for anchor in anchors:
        scored = sorted(((int(whole[i] @ whole[anchor]), i) for i in rows), key=lambda x: (-x[0], x[1]))
        same = [(s, i) for s, i in scored if rows[i][0] == rows[anchor][0] and i != anchor][:size]
        for score, positive in same:
            fits = [(s, i) for s, i in scored if rows[i][0] != rows[anchor][0] and share * score <= 100 * s <= 100 * score]
            wanted |= {(anchor, positive, rank, i, score, s) for rank, (s, i) in enumerate(fits[:size], 1)}
    return wanted


@pytest.mark.parametrize("scale", [1, 3_000, 10**6])
def test_hard_negatives_are_those_of_all_pairs(spark, monkeypatch, scale):
    monkeypatch.setattr(mining, "ANCHORS", 7)
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(6, 4))
    rows = {i: (int(draw.integers(3)), (scale * (centres[i % 6] + draw.normal(size=4) * 0.05)).tolist()) for i in range(1_500)}
    rows |= {i: (i % 2, rows[3][1]) for i in range(1_500, 1_530)}  # many ties
    rows |= {1_600: (9, rows[1][1]), 1_650: (1, [0.0] * 4)}  # a label of its own, no direction
    odd = [(1_700, None, [1.0] * 4), (1_750, 1, None), (1_800, 1, [1.0, None, 1.0, 1.0]), (1_850, 1, [float("nan")] * 4), (1_900, 1, [float("inf")] * 4),
           (None, 1, [1.0] * 4), (5, *rows[5])]
    frame = spark.createDataFrame([(*row, 1) for row in [(i, *row) for i, row in rows.items()] + odd],
                                  "vec_id long, label int, vector array<double>, angles int")
    found = mining.hard_negatives(frame, F.col("vec_id") % 50 == 0, 3, 3).collect()
    wanted = mined(rows, [i for i in rows if i % 50 == 0], 3, 80)
    assert {tuple(r) for r in found} == wanted and len(found) == len(wanted) > 50


def test_bounds_hold_every_score():
    draw = np.random.default_rng(7)
    for spread, _ in itertools.product((0.01, 1), range(20)):
        centre = draw.normal(size=8)
        vectors, anchors, directions = (np.floor(200 * (centre + spread * draw.normal(size=(n, 8)))) for n in (10, 6, 4))
        low, high = mining.score_bounds(mining._angles(anchors, directions), np.linalg.norm(anchors, axis=1),
                                        mining._angles(vectors, directions).astype(np.float32), np.linalg.norm(vectors, axis=1))
        scores = anchors @ vectors.T
        assert (low <= scores.min(1)).all() and (scores.max(1) <= high).all()
        if spread < 1:
            assert (low > 0).all()


def test_no_vectors_or_anchors(spark):
    empty = spark.createDataFrame([], "vec_id long, label int, vector array<float>")
    one = spark.createDataFrame([(1, 1, [1.0])], empty.schema)
    assert mining.hard_negatives(empty, F.lit(True)).count() == mining.hard_negatives(one, F.lit(False)).count() == 0
