"""Clusters against a direct calculation in whole numbers."""

import hashlib
import itertools
import math

import numpy as np

from cabstar.llm.centroids import cluster_vectors, hilbert_places, possible_centroids

SCHEMA = "vec_id long, embedding array<float>, cluster int"


def direct(rows, clusters, width, rounds):
    kept = [(i, [math.floor(64 * x) for x in v]) for i, v, _ in rows
            if v is not None and len(v) == width and all(x is not None and math.isfinite(x) for x in v)]
    by_hash = sorted(kept, key=lambda row: (row[0] is None, hashlib.sha256(f"1:{row[0]}".encode()).hexdigest(), row[1]))
    centroids = [v for _, v in by_hash[:clusters]]

    def near(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids))

    for _ in range(rounds):
        groups = [[v for _, v in kept if near(v)[1] == k] if k in {near(v)[1] for _, v in kept} else [] for k in range(len(centroids))]
        centroids = [[sum(column) // len(group) for column in zip(*group)] if group else c for group, c in zip(groups, centroids)]
    found = [(i, *near(v)[::-1]) for i, v in kept]
    totals = {k: sum(d for _, c, d in found if c == k) for k in range(len(centroids))}

    def long(x):
        return x if x < 1 << 63 else None

    return sorted(((i, k, long(d), long(totals[k]), long(sum(totals.values())),
                    hashlib.sha256(",".join(map(str, centroids[k])).encode()).hexdigest()) for i, k, d in found), key=repr)


def test_clusters_equal_a_direct_calculation(spark):
    rng = np.random.default_rng(5)
    # Few distinct values, so that distances tie.
    rows = [(i, [float(x) for x in rng.integers(-3, 4, size=4) / 32], 9) for i in range(150)]
    rows += rows[:30] + [(None, [0.5] * 4, 9), (300, None, 9), (301, [0.5] * 3, 9), (302, [0.5, None, 0.0, 0.0], 9),
                         (303, [math.nan] * 4, 9), (304, [math.inf] * 4, 9), (305, [], 9)]
    found = cluster_vectors(spark.createDataFrame(rows, SCHEMA), clusters=5, width=4)
    assert sorted(map(tuple, found.collect()), key=repr) == direct(rows, 5, 4, 3)


def test_any_finite_component_is_exact(spark):
    rng = np.random.default_rng(6)
    for size in (1e7, 3e8, 2.0 ** 127):
        rows = [(i, [float(np.float32(x)) for x in rng.normal(size=3)], 0) for i in range(40)]
        rows += [(100 + i, [float(np.float32(size * (1 + i / 8))), 1.0, -float(np.float32(size))], 0) for i in range(4)]
        found = cluster_vectors(spark.createDataFrame(rows, SCHEMA), clusters=4, width=3)
        assert sorted(map(tuple, found.collect()), key=repr) == direct(rows, 4, 3, 3)


def test_few_and_no_vectors(spark):
    pair = [(1, [1.0, 2.0], 0), (2, [5.0, 2.0], 0)]
    assert sorted(map(tuple, cluster_vectors(spark.createDataFrame(pair, SCHEMA), width=2).collect())) == direct(pair, 16, 2, 3)
    empty = cluster_vectors(spark.createDataFrame([], SCHEMA))
    assert empty.isEmpty() and empty.columns == [
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]


def test_neighbours_on_the_curve_are_neighbours_in_space():
    for axes, bits in ((2, 4), (3, 3), (4, 2)):
        cells = np.array(list(itertools.product(range(1 << bits), repeat=axes)))
        places = hilbert_places(cells, bits)
        assert sorted(places) == list(range(len(cells)))
        assert (np.abs(np.diff(cells[np.argsort(places)], axis=0)).sum(axis=1) == 1).all()


def test_far_centroids_are_ruled_out_and_near_ones_never():
    rng = np.random.default_rng(8)
    centroids = np.round(rng.normal(size=(12, 6)) * 60)
    for middle in centroids:
        vectors = np.round(middle + rng.normal(size=(50, 6)) * 8)
        left = possible_centroids(vectors.min(axis=0), vectors.max(axis=0), centroids)
        true = ((vectors[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        assert set(true) <= set(left) and len(left) < 12
