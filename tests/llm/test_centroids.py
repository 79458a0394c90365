"""Clusters of vectors against a full comparison in plain Python integers."""

import hashlib
import math
import random

import numpy as np

from hidromet.llm import centroids
from hidromet.llm.centroids import cluster_vectors, nearest, transform

SCHEMA = "vec_id long, embedding array<float>, id string, cluster string"


def expected(rows, k=8, rounds=10):
    kept = [(i, [math.floor(1024 * float(np.float32(x))) for x in v]) for i, v in rows if usable(v)]
    middle = [v for _, v in sorted(kept, key=lambda r: hashlib.sha256(f"3:{r[0]}".encode()).hexdigest())[:k]]

    def assign():
        return [min((sum((a - b) ** 2 for a, b in zip(v, m)), c) for c, m in enumerate(middle)) for _, v in kept]

    for _ in range(rounds):
        found = assign()
        for c in range(len(middle)):
            mine = [v for (_, v), (_, at) in zip(kept, found) if at == c]
            if mine:
                middle[c] = [sum(x) // len(mine) for x in zip(*mine)]
    return {i: (c, d) for (i, _), (d, c) in zip(kept, assign())}, middle


def usable(v):
    return v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)


def vectors(n, groups=5, seed=2):
    rng = random.Random(seed)
    centres = [[rng.uniform(-1, 1) for _ in range(64)] for _ in range(groups)]
    return [(i, [x + rng.gauss(0, 0.3) for x in centres[i % groups]]) for i in range(n)]


def test_clusters_equal_a_full_comparison(spark):
    rows = vectors(150)
    copies = [(1000 + i, rows[0][1]) for i in range(40)]
    odd = [(2000, None), (2001, [0.5] * 63), (2002, [0.5] * 63 + [None]), (2003, [float("nan")] * 64), (2004, [float("inf")] * 64), (2005, [0.0] * 64), (2006, [])]
    rows += copies + odd
    members, clusters = cluster_vectors(spark.createDataFrame([(*r, "x", None) for r in rows], SCHEMA).repartition(5))
    want, middle = expected(rows)
    assert {r.vec_id: (r.cluster, r.distance) for r in members.collect()} == want
    found = {r.cluster: r for r in clusters.collect()}
    assert [found[c].centroid for c in range(8)] == middle
    for c, r in found.items():
        assert r.cluster_inertia == sum(d for at, d in want.values() if at == c)
        assert r.n_vectors == sum(at == c for at, _ in want.values())
        assert r.inertia == sum(d for _, d in want.values())


def test_few_and_no_vectors(spark):
    docs = spark.createDataFrame([(1, [0.25] * 64, None, None), (1, [0.25] * 64, None, None), (None, [1.0] * 64, None, None)], SCHEMA)
    members, clusters = cluster_vectors(docs)
    assert sorted(r.distance for r in members.collect()) == [0, 0, 0] and clusters.count() == 3
    members, clusters = cluster_vectors(docs.limit(0))
    assert members.count() == 0 and clusters.count() == 0


def test_ties_go_to_the_smaller_number_and_no_centroid_is_dropped_too_early():
    rng = np.random.default_rng(4)
    rows = rng.integers(-3, 4, (3000, 64))
    middle = np.vstack([rng.integers(-3, 4, (6, 64)), rows[:1], rows[:1]])
    number, distance = nearest(transform(rows), transform(middle))
    full = ((rows[:, None] - middle[None]) ** 2).sum(axis=2)
    assert (number == full.argmin(axis=1)).all() and (distance == full.min(axis=1)).all()
    assert number[0] == 6


def test_coefficients_are_ordered_from_coarse_to_fine():
    changes = (np.diff(centroids.WALSH, axis=1) != 0).sum(axis=1)
    assert changes.tolist() == list(range(64))
    assert (centroids.WALSH @ centroids.WALSH.T == 64 * np.eye(64, dtype=int)).all()
