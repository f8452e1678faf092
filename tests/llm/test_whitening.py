"""Whitened vectors against numpy's eigenvectors, on vectors made up for the test."""

import math

import numpy as np
import pytest

from gradewise.llm.whitening import bidiagonal, whitened

SCHEMA = "vec_id long, embedding array<float>, n string"


def expected(vectors, components):
    x = np.floor(np.array(vectors, np.float32).astype(float) * 64).astype(int) + 1_000_000
    n, sums = len(x), x.sum(axis=0)
    centred = x - sums / n
    e, v = np.linalg.eigh(centred.T @ centred / n)
    order = np.argsort(-e)[:components]
    return ((n * x.astype(object) - sums) ** 2).sum(axis=1), centred @ v[:, order] / np.sqrt(e[order]), e[order] / e.sum()


def test_matches_eigenvectors(spark):
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(500, 12)) @ rng.normal(size=(12, 12)) * np.linspace(0.2, 3, 12) + 5).tolist()
    odd = [None, [None] * 12, [1.0] * 11 + [math.nan], [math.inf] * 12, [1.0] * 3, []]
    rows = [(i, v, "x") for i, v in enumerate([*vectors, *odd])]
    found = whitened(spark.createDataFrame(rows, SCHEMA).repartition(6), components=5).collect()
    deviation, white, explained = expected(vectors, 5)
    assert len(found) == 500 * 5 and {r.n for r in found} == {500}
    got = np.zeros((500, 5))
    for r in found:
        got[r.vec_id, r.component - 1] = r.whitened
        assert int(r.deviation) == deviation[r.vec_id] and r.explained == pytest.approx(explained[r.component - 1], rel=1e-9)
        assert r.identity_error < 1e-9
    got *= np.sign((got * white).sum(axis=0))
    assert np.abs(got - white).max() < 1e-7


def test_flat_repeated_and_missing_directions(spark):
    square = [(i, [float(a), float(b), 2.0, float(a)], "x") for i, (a, b) in enumerate([(1, 1), (1, -1), (-1, 1), (-1, -1)] * 3)] + [(None, [0.0, 0.0, 2.0, 0.0], "x")]
    found = whitened(spark.createDataFrame(square, SCHEMA)).collect()
    assert {r.component for r in found} == {1, 2} and len(found) == 26 and sum(r.vec_id is None for r in found) == 2
    assert found[0].identity_error < 1e-9
    assert whitened(spark.createDataFrame(square[:1] * 4, SCHEMA)).count() == 0
    assert whitened(spark.createDataFrame([], SCHEMA)).count() == 0


def test_equal_singular_values_and_early_end():
    rng = np.random.default_rng(2)
    q = np.linalg.qr(rng.normal(size=(300, 300)))[0][:, :60]
    turn = np.linalg.qr(rng.normal(size=(60, 60)))[0]
    for sizes in ([5.0] * 3 + [1.0] * 57, (2.0 ** -np.arange(60)).tolist()):
        x, passes = q * sizes @ turn, []

        def multiply(w, x=x, passes=passes):
            passes.append(1)
            return (x @ w) @ (x @ w), x.T @ (x @ w)

        values, vectors = bidiagonal(multiply, 60, 4)
        assert values == pytest.approx(sizes[:4], rel=1e-10) and np.abs(vectors.T @ vectors - np.eye(4)).max() < 1e-10
        assert np.abs(x.T @ (x @ vectors) - vectors * values**2).max() < 1e-8
    assert len(passes) < 60
