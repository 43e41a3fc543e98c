"""Whitened embeddings against numpy's eigenvalue routine."""

import numpy as np
import pytest

from eventlake.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, n long"


def _symmetric(values, seed=1):
    turned = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(values), len(values))))[0]
    return turned @ np.diag(values) @ turned.T


@pytest.mark.parametrize(
    "values",
    [
        np.linspace(40, 70, 64),
        np.r_[400.0, 130.0, np.linspace(45, 69, 62)],
        np.r_[1e6, 5.0, np.full(50, 3.0), np.full(12, 1.0)],
        np.r_[np.linspace(1, 9, 10), np.zeros(54)],
        np.ones(1),
        np.ones(40),
    ],
)
def test_leading_eigenvectors(values):
    matrix = _symmetric(values)
    matrix = (matrix + matrix.T) / 2
    found, vectors = whitening.leading_eigenvectors(matrix, 32)
    expected = np.sort(values[values > 0])[::-1][:32]
    np.testing.assert_allclose(found, expected, rtol=1e-9)
    np.testing.assert_allclose(matrix @ vectors, vectors * found, atol=1e-11 * values.max())
    np.testing.assert_allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-12)


def test_count_above_counts_eigenvalues():
    rng = np.random.default_rng(3)
    for width in (1, 2, 3, 10, 40):
        matrix = rng.standard_normal((width, width))
        matrix += matrix.T
        for value in (-1.0, 0.0, 2.5):
            assert whitening.count_above(matrix, value) == (np.linalg.eigvalsh(matrix) > value).sum()
    assert whitening.count_above(np.array([[0.0, 1.0], [1.0, 0.0]]), 0.0) == 1
    assert whitening.count_above(np.zeros((3, 3)), 0.0) == 0


def test_whitened_vectors_equal_numpy(spark):
    rng = np.random.default_rng(8)
    vectors = (rng.standard_normal((300, 40)) @ rng.standard_normal((40, 40))).astype(np.float32)
    frame = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(vectors)], SCHEMA).repartition(5)
    learned = whitening.fit(frame)
    x = np.floor(64 * vectors.astype(float)).astype(int) + 1_000_000
    centred = x - x.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / 300)
    values, directions = values[::-1][:32], directions[:, ::-1][:, :32]
    np.testing.assert_allclose(learned.variances, values, rtol=1e-10)
    np.testing.assert_allclose(learned.explained, values / centred.var(axis=0).sum(), rtol=1e-10)
    rows = {r.vec_id: r for r in whitening.whiten(frame, learned).collect()}
    expected = centred @ directions / np.sqrt(values)
    signs = np.sign(np.sum(directions * learned.directions, axis=0))
    np.testing.assert_allclose(np.array([rows[i].whitened for i in range(300)]) * signs, expected, atol=1e-8)
    assert [rows[i].deviation for i in range(300)] == [sum((300 * a - b) ** 2 for a, b in zip(v, x.sum(axis=0).tolist())) for v in x.tolist()]
    assert learned.error < 1e-9
    again = whitening.fit(frame.repartition(2))
    assert (again.variances == learned.variances).all()


def test_odd_and_no_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 2.0]), (1, [1.0, 2.0]), (2, None), (3, []), (4, [1.0, None]), (5, [nan, 1.0]), (6, [inf, 1.0]), (None, [3.0, 1.0]), (8, [1.0, 2.0, 3.0]), (9, [1e30, 0.0])]
    frame = spark.createDataFrame([(*row, 7) for row in rows], SCHEMA)
    learned = whitening.fit(frame)
    assert learned.n == 4
    assert sorted((r.vec_id or 0, len(r.whitened)) for r in whitening.whiten(frame, learned).collect()) == [(0, 1), (1, 1), (1, 1), (9, 1)]
    for few in (frame.limit(0), frame.where("vec_id = 1"), frame.where("vec_id = 2")):
        learned = whitening.fit(few)
        assert len(learned.variances) == 0
        assert all(r.whitened == [] for r in whitening.whiten(few, learned).collect())
