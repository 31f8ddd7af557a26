"""Centroid clustering against distances to every centroid."""

from __future__ import annotations

from hashlib import sha256
from math import floor

import numpy as np
import pytest

from skyrisk.llm.threshold_clusters import cluster, nearest


@pytest.mark.parametrize("spread", [2, 1000])
def test_threshold_search_equals_all_distances(spread):
    pick = np.random.default_rng(spread)
    vectors = pick.integers(-spread, spread, (700, 5))
    centroids = np.concatenate([pick.integers(-spread, spread, (40, 5)), vectors[:3], vectors[:3]])
    found, distance = nearest(vectors, centroids)
    every = ((vectors[:, None] - centroids[None]) ** 2).sum(2)
    assert (distance == every.min(1)).all() and (found == every.argmin(1)).all()


def test_clusters_equal_plain_rounds(spark):
    pick = np.random.default_rng(3)
    rows = [(i, [float(x) for x in pick.normal(size=3)], 7) for i in range(120)] + [(i, [0.5, -0.25, 1.0], 7) for i in range(200, 260)]
    odd = [(300, None, 0), (301, [1.0, None, 2.0], 0), (302, [1.0, float("nan"), 2.0], 0), (303, [float("-inf"), 1.0, 1.0], 0), (304, [1.0], 0), (305, [], 0)]
    table = spark.createDataFrame(rows + odd, "vec long, v array<double>, cluster int")
    got = {r["id"]: r for r in cluster(table, "vec", "v", dims=3, k=5).collect()}

    ids, whole = [r[0] for r in rows], np.array([[floor(64 * x) for x in r[1]] for r in rows])
    first = sorted(range(len(ids)), key=lambda i: sha256(f"1:{ids[i]}".encode()).hexdigest())[:5]
    centroids = whole[first]
    for _ in range(3):
        at = ((whole[:, None] - centroids[None]) ** 2).sum(2).argmin(1)
        centroids = np.array([whole[at == c].sum(0) // (at == c).sum() if (at == c).any() else centroids[c] for c in range(5)])
    distances = ((whole[:, None] - centroids[None]) ** 2).sum(2)
    assert set(got) == set(ids)
    for i, vec in enumerate(ids):
        r = got[vec]
        assert (r["cluster"], r["distance"], r["inertia"]) == (distances[i].argmin(), distances[i].min(), distances.min(1).sum())
        assert r["centroid"] == centroids[r["cluster"]].tolist()
    assert sum({r["cluster"]: r["cluster_inertia"] for r in got.values()}.values()) == distances.min(1).sum()


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "id long, v array<double>")
    assert [r["distance"] for r in cluster(table, "id", "v", dims=2).collect()] == [0, 0]
    assert cluster(table.limit(0), "id", "v", dims=2).count() == 0
