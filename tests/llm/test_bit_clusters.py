"""Clustering by bit counts against plain whole-number arithmetic."""

import hashlib

import numpy as np
import pytest

from forkyard.llm import bit_clusters


def _clustered(ids, vectors, clusters, rounds, seed):
    """The same clustering with ordinary products."""
    marks = sorted(range(len(ids)), key=lambda i: (hashlib.sha256(f"{seed}:{ids[i]}".encode()).hexdigest(), i))
    centroids = [vectors[i].tolist() for i in marks[:clusters]]
    for last in [False] * rounds + [True]:
        distances = np.array([[sum((v - c) ** 2) for c in np.array(centroids)] for v in vectors])
        found = distances.argmin(axis=1)
        if last:
            return found, distances.min(axis=1), centroids
        for cluster in set(found.tolist()):
            own = vectors[found == cluster]
            centroids[cluster] = [int(total) // len(own) for total in own.sum(axis=0)]


@pytest.mark.parametrize("largest", [1, 700, 1 << 26])
def test_planes_keep_dot_products_and_sums(largest):
    vectors = np.random.default_rng(largest).integers(-largest, largest + 1, (50, 64))
    planes = bit_clusters.to_planes(vectors)
    other = vectors[7] // 3
    assert (bit_clusters.dot_products(planes, bit_clusters.to_planes(other[None])[0]) == vectors @ other).all()
    assert (bit_clusters.component_sums(planes) == vectors.sum(axis=0)).all()


def test_clusters_equal_plain_arithmetic(spark):
    rng = np.random.default_rng(4)
    middles = rng.normal(size=(5, 64))
    vectors = (middles[rng.integers(0, 5, 300)] + rng.normal(size=(300, 64)) / 2).astype(np.float32)
    vectors[20:40] = vectors[20]  # ties
    vectors[200:] *= 40  # needs more planes than the others
    rows = [(i, [float(x) for x in v], "c") for i, v in enumerate(vectors)]
    odd = [None, [], [1.0] * 63, [1.0] * 65, [None] + [1.0] * 63, [float("nan")] * 64, [float("inf")] * 64, [1e300] * 64]
    table = spark.createDataFrame(rows + [(1000 + i, v, "c") for i, v in enumerate(odd)],
                                  "vec_id long, embedding array<float>, cluster string").repartition(5)
    got = {r.vec_id: r for r in bit_clusters.cluster_vectors(table, clusters=6, rounds=4).collect()}
    whole = np.floor(vectors.astype(float) * 1024).astype(np.int64)
    clusters, distances, centroids = _clustered(range(300), whole, 6, 4, 3)
    assert [got.pop(i)[1:3] for i in range(300)] == list(zip(clusters.tolist(), distances.tolist()))
    assert not got


def test_summaries_and_small_tables(spark):
    rows = [(5, [0.5] * 64), (5, [0.5] * 64), (None, [0.25] * 64), (7, [-0.5] * 64)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = bit_clusters.cluster_vectors(table, clusters=2, rounds=3).collect()
    assert len(found) == 4 and len({r.inertia for r in found}) == 1
    for r in found:
        own = [s for s in found if s.cluster == r.cluster]
        assert r.cluster_inertia == sum(s.distance for s in own) and all(s.centroid == r.centroid for s in own)
    assert found[0].inertia == sum(r.distance for r in found)
    assert bit_clusters.cluster_vectors(table.limit(0)).count() == 0
    assert len({r.cluster for r in bit_clusters.cluster_vectors(table.limit(1)).collect()}) == 1
