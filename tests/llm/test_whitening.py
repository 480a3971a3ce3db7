import math

import numpy as np
import pytest

from touchline.llm.tables import read_table
from touchline.llm.whitening import leading_components, whiten_embeddings

SCHEMA = "vec_id long, embedding array<float>, x string, n int"


def covariance(eigenvalues, seed=3):
    q, _ = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(eigenvalues),) * 2))
    return q * eigenvalues @ q.T


@pytest.mark.parametrize("eigenvalues", [
    np.geomspace(100, 0.01, 30), np.full(12, 3.0), np.array([5, 5, 5, 2, 2, 1e-14, 0, 0]),
    np.array([4.0, 4.0 - 1e-9, 4.0 - 2e-9, 1.0]), np.array([7.0]), np.array([3.0, 1.0]),
])
def test_components_are_eigenvectors(eigenvalues):
    for matrix in (covariance(eigenvalues), np.diag(eigenvalues)):
        values, vectors = leading_components(matrix, 6)
        assert len(values) == min(6, (eigenvalues > 1e-9).sum())
        assert values == pytest.approx(np.sort(eigenvalues)[::-1][: len(values)], rel=1e-12)
        assert np.abs(vectors @ vectors.T - np.eye(len(values))).max() < 1e-13
        assert np.abs(vectors @ matrix - values[:, None] * vectors).max() < 1e-13 * eigenvalues.max() * 10


def test_no_variance_has_no_components():
    assert len(leading_components(np.zeros((4, 4)), 3)[0]) == 0


def check(rows, given, components=16):
    """``rows`` against the same figures computed in memory."""
    x = {i: np.array([math.floor(64 * float(np.float32(c))) + 1_000_000 for c in v]) for i, v in given.items()}
    fit = np.array(sorted({tuple(v.tolist()) for v in x.values()}))
    n, mean = len(fit), fit.mean(axis=0)
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, vectors = values[::-1], vectors.T[::-1]
    assert {r.vec_id for r in rows} == set(given) and len({r.identity_error for r in rows}) == 1
    signs = {}
    for r in rows:
        k = r.component - 1
        plain = (x[r.vec_id] - mean) @ vectors[k] / np.sqrt(values[k])
        if abs(plain) > 1e-3:
            signs.setdefault(k, np.sign(plain * r.whitened))
        assert r.n == n and r.whitened * signs.get(k, 1) == pytest.approx(plain, abs=1e-7)
        assert r.explained == pytest.approx(values[k] / values.sum(), rel=1e-9)
        assert r.deviation == sum((n * int(a) - int(s)) ** 2 for a, s in zip(x[r.vec_id], fit.sum(axis=0)))
        assert r.identity_error < 1e-9
    assert len(rows) == len(given) * components


def test_embedding_table(spark, sf_small):
    table = read_table(spark, sf_small, "embeddings")
    check(whiten_embeddings(table).collect(), {r.vec_id: r.embedding for r in table.collect()})


def test_odd_vectors(spark):
    pick = np.random.default_rng(1)
    good = {i: pick.normal(size=3).astype(np.float32).tolist() for i in range(30)}
    good |= {30: good[0], 31: good[0], 32: [1e3, -1e3, 0.5]}
    bad = [None, [], [None, 1.0, 2.0], [math.nan, 1.0, 2.0], [math.inf, 0.0, 0.0], [1e30, 0.0, 0.0], [1.0, 2.0]]
    rows = [(i, v, "x", None) for i, v in good.items()] + [(100 + i, v, None, 1) for i, v in enumerate(bad)]
    table = spark.createDataFrame(rows, SCHEMA)
    check(whiten_embeddings(table).collect(), good, components=3)
    assert whiten_embeddings(table.filter("vec_id IN (0, 30, 31)")).count() == 0
    assert whiten_embeddings(table.filter("vec_id >= 100 AND vec_id < 106")).count() == 0
    assert whiten_embeddings(table.limit(0)).count() == 0
    flat = spark.createDataFrame([(i % 5, [1.0, float(i % 4), 2.0], None, i) for i in range(20)], SCHEMA)
    assert {r.component for r in whiten_embeddings(flat).collect()} == {1}
