"""Whitening and clustering of embeddings against plain numpy, on made-up vectors."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from marketframe.llm import clustering, whitening

SCHEMA = "vec_id long, embedding array<float>, x string, cluster int"


def frame(spark, vectors):
    """Rows with two further columns whose names the operators use themselves."""
    return spark.createDataFrame([(k, v, "a", 7) for k, v in enumerate(vectors)], SCHEMA)


def usable(vectors, size):
    return [(k, v) for k, v in enumerate(vectors)
            if v is not None and len(v) == size and all(c is not None and np.isfinite(c) for c in v)]


def made_up(count, size, seed=0):
    """Vectors around a few centres, a third of them equal, and unusable ones in between."""
    rng = np.random.default_rng(seed)
    x = (rng.normal(size=(5, size))[rng.integers(0, 5, count)] + rng.normal(size=(count, size))).astype("float32")
    x[rng.random(count) < 0.3] = x[0]
    odd = [None, [], [None] * size, [float("nan")] + [0.0] * (size - 1), [float("inf")] * size, [1.0] * (size + 1)]
    return [*x.astype(float).tolist(), *odd]


@pytest.mark.parametrize("seed", range(30))
def test_singular_values_and_directions(seed):
    rng = np.random.default_rng(seed)
    n = int(rng.integers(1, 40))
    r = np.triu(rng.normal(size=(n, n)) * 10.0 ** rng.integers(-3, 4, n))
    if seed % 3 == 0:
        r[:, rng.integers(n)] = 0
    if seed % 5 == 0:
        r = np.eye(n) * 3
    values, directions, total = whitening.main_directions(r, n)
    expected = np.linalg.svd(r, compute_uv=False) ** 2
    assert np.allclose(values, expected[:len(values)], rtol=1e-9) and total == pytest.approx(expected.sum())
    assert len(values) >= np.linalg.matrix_rank(r, tol=1e-10 * np.sqrt(expected[0]))
    assert np.abs(directions.T @ directions - np.eye(len(values))).max(initial=0) < 1e-9
    assert np.abs(r.T @ (r @ directions) - directions * values).max(initial=0) <= 1e-9 * expected[0]


def test_whitening_equals_the_eigenvectors(spark):
    vectors = made_up(700, 12)
    rows = whitening.whiten(frame(spark, vectors), 4, 1024, 100_000).collect()
    kept = usable(vectors, 12)
    x = np.floor(1024 * np.array([v for _, v in kept])).astype(np.int64) + 100_000
    centred = x - x.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / len(x))
    white = centred @ directions[:, ::-1] / np.sqrt(values[::-1])
    assert len(rows) == 4 * len(kept) and {r.n for r in rows} == {len(x)}
    found = np.zeros((len(x), 4))
    place = {k: i for i, (k, _) in enumerate(kept)}
    for r in rows:
        found[place[r.vec_id], r.component - 1] = r.whitened
        away = len(x) * x[place[r.vec_id]] - x.sum(axis=0)
        assert r.deviation == sum(int(a) ** 2 for a in away)
        assert r.explained == pytest.approx(values[-r.component] / values.sum(), rel=1e-9)
    signs = np.sign((found * white[:, :4]).sum(axis=0))
    assert np.abs(found * signs - white[:, :4]).max() < 1e-8
    error = np.abs(found.T @ found / len(x) - np.eye(4)).max()
    assert max(error, rows[0].identity_error) < 1e-9


def test_whitening_of_odd_tables(spark):
    assert whitening.whiten(frame(spark, [None, []])).count() == 0
    assert whitening.whiten(frame(spark, [[1.0, 2.0]] * 3)).count() == 0
    line = whitening.whiten(frame(spark, [[1.0, 2.0], [2.0, 4.0], [3.0, 6.0]]), steps=1).collect()
    assert sorted(abs(round(r.whitened, 6)) for r in line) == [0.0, 1.224745, 1.224745]
    assert {r.component for r in line} == {1} and line[0].explained == pytest.approx(1)


def plain_clusters(vectors, clusters, rounds, size):
    kept = usable(vectors, size)
    x = np.floor(64 * np.array([v for _, v in kept])).astype(np.int64)
    order = sorted(range(len(x)), key=lambda k: hashlib.sha256(f"1:{kept[k][0]}".encode()).hexdigest())
    centroids = x[order[:clusters]]
    for turn in range(rounds + 1):
        far = ((x[:, None] - centroids) ** 2).sum(axis=2)
        near = far.argmin(axis=1)
        if turn < rounds:
            centroids = np.array([x[near == k].sum(axis=0) // max((near == k).sum(), 1) if (near == k).any() else c
                                  for k, c in enumerate(centroids)])
    least = far.min(axis=1)
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted((kept[k][0], int(c), int(least[k]), int(least[near == c].sum()), int(least.sum()), digest[c])
                  for k, c in enumerate(near))


@pytest.mark.parametrize("count,clusters", [(900, 16), (40, 3), (5, 16), (30, 1)])
def test_clusters_equal_all_distances(spark, count, clusters):
    vectors = made_up(count, 6, count)
    out = clustering.cluster_vectors(frame(spark, vectors), clusters, size=6)
    assert sorted(map(tuple, out.collect())) == plain_clusters(vectors, clusters, 3, 6)


def test_no_vectors_no_clusters(spark):
    assert clustering.cluster_vectors(frame(spark, [None, [1.0]])).count() == 0


def test_bounds_save_distances_and_keep_ties():
    rng = np.random.default_rng(2)
    centroids = rng.integers(-40, 40, (16, 2))
    x = centroids[rng.integers(0, 16, 5000)] + rng.integers(-6, 7, (5000, 2))
    near, second = np.zeros(5000, int), np.ones(5000, int)
    upper, lower = np.full(5000, np.inf), np.zeros(5000)
    clustering.nearest_centroids(x, centroids, near, second, upper, lower)
    assert (near == ((x[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)).all()
    assert clustering.nearest_centroids(x, centroids, near, second, upper, lower) < 5000
