"""Whitening against an eigendecomposition of the exact covariance matrix."""

from __future__ import annotations

from fractions import Fraction

import numpy as np

from daybook.llm.whitening import whiten_embeddings

SCHEMA = "vec_id long, embedding array<float>, steps int"


def whole(vector) -> tuple[int, ...]:
    return tuple(int(np.floor(64 * float(np.float32(v)))) + 1_000_000 for v in vector)


def test_components_equal_an_eigendecomposition(spark):
    draw = np.random.default_rng(4)
    size = 12
    vectors = draw.normal(size=(600, size)) @ np.diag(np.logspace(1.5, 0, size)) @ draw.normal(size=(size, size)) + 40
    vectors[:200] = vectors[0]  # a third are copies
    vectors[:, 3] = 7  # no spread
    vectors[:, 5] = vectors[:, 6]  # one dimension twice
    odd = [None, [], [float("nan")] * size, [float("inf")] * size, [None] * size, [1e30] * size, [1.0, 2.0]]
    rows = [(i, [float(v) for v in vector], 0) for i, vector in enumerate(vectors)] + [(1000 + i, vector, 0) for i, vector in enumerate(odd)]
    found = {r.vec_id: r for r in whiten_embeddings(spark.createDataFrame(rows, SCHEMA).repartition(4), components=size).collect()}
    assert sorted(found) == list(range(600))
    fit = np.array(sorted({whole(v) for v in vectors}), dtype=object)
    count, sums = len(fit), fit.sum(0)
    spread = count * fit - sums
    covariance = np.array([[float(Fraction(int(v), count**3)) for v in row] for row in spread.T @ spread])
    values, axes = np.linalg.eigh(covariance)
    values, axes = values[::-1][: size - 2], axes[:, ::-1][:, : size - 2]
    for i, vector in enumerate(vectors):
        deviation = np.array([count * x - s for x, s in zip(whole(vector), sums, strict=True)], dtype=object)
        want = (deviation / count).astype(float) @ axes / np.sqrt(values)
        assert (found[i].n, found[i].deviation) == (count, (deviation**2).sum())
        assert np.allclose(np.abs(found[i].whitened), np.abs(want), atol=1e-6)
        assert np.allclose(found[i].explained, values / np.trace(covariance), rtol=1e-9)
        assert found[i].identity_error < 1e-9


def test_vectors_without_spread(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0], 0), (2, [1.0, 2.0], 0)], SCHEMA)
    assert [(r.n, r.deviation, r.whitened) for r in whiten_embeddings(same).collect()] == [(1, 0, [])] * 2
    assert whiten_embeddings(spark.createDataFrame([], SCHEMA)).count() == 0
