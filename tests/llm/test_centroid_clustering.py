from __future__ import annotations

import hashlib
import math
from collections import defaultdict

import numpy as np
import pytest

from clinstar.llm import queries
from clinstar.llm.centroid_clustering import cluster_vectors, nearest_centroids

SCHEMA = "vec_id long, embedding array<float>, label int, cluster int, distance string, point string, centroid int"


def plain_clusters(rows, clusters, rounds, seed=1):
    """The same clusters by comparing every vector with every centroid in whole Python numbers."""
    points = [(i, [math.floor(64 * x) for x in v]) for i, v in rows]
    order = sorted(points, key=lambda p: hashlib.sha256(f"{seed}:{p[0]}".encode()).hexdigest())
    centroids = [p for _, p in order[:clusters]]

    def assign():
        return [min((sum((a - b) ** 2 for a, b in zip(p, c)), k) for k, c in enumerate(centroids)) for _, p in points]

    for _ in range(rounds):
        members = defaultdict(list)
        for (_, point), (_, k) in zip(points, assign()):
            members[k].append(point)
        for k, found in members.items():
            centroids[k] = [sum(c) // len(found) for c in zip(*found)]
    return {i: (k, d) for (i, _), (d, k) in zip(points, assign())}, centroids


@pytest.mark.parametrize("clusters,rounds", [(16, 3), (5, 1), (3, 0)])
def test_clusters_equal_a_plain_version(spark, clusters, rounds):
    random = np.random.default_rng(3)
    near = random.normal(random.integers(0, 4, (300, 1)), 0.3, (300, 6)).astype(np.float32)
    rows = [*enumerate(near.tolist()), (300, near[0].tolist()), *((i, [0.25] * 6) for i in range(301, 400))]
    df = spark.createDataFrame([(i, v, 0, 9, "x", "y", 1) for i, v in rows], SCHEMA).repartition(5)
    found = cluster_vectors(df, clusters, rounds, dimensions=6).collect()
    expected, centroids = plain_clusters(rows, clusters, rounds)
    assert {r.vec_id: (r.cluster, r.distance) for r in found} == expected
    assert all(r.centroid == centroids[r.cluster] for r in found)
    assert {r.inertia for r in found} == {sum(d for _, d in expected.values())}
    for r in found:
        assert r.cluster_inertia == sum(d for k, d in expected.values() if k == r.cluster)


def test_pivot_differences_never_rule_out_the_nearest_centroid():
    random = np.random.default_rng(5)
    for size in (2, 40, 1 << 27):
        points, centroids, pivots = (random.integers(-size, size, (n, 8)) for n in (500, 12, 4))
        points[:12] = centroids
        apart = np.stack([np.sqrt(((points - p) ** 2).sum(axis=1)) for p in pivots], axis=1).astype(np.float32)
        all_distances = np.stack([((points - c) ** 2).sum(axis=1) for c in centroids], axis=1)
        best, distance = nearest_centroids(points, apart, centroids, pivots)
        assert (best == all_distances.argmin(axis=1)).all() and (distance == all_distances.min(axis=1)).all()


def test_odd_vectors(spark):
    good = [0.5, -0.5]
    odd = [None, [], [1.0], [1.0, None], [math.nan, 1.0], [math.inf, 0.0], [1.0, 2.0, 3.0]]
    rows = [(1, good), (1, good), (None, good), (2, [3e38, -3e38]), *((9, v) for v in odd)]
    df = spark.createDataFrame([(i, v, 0, 9, None, None, None) for i, v in rows], SCHEMA)
    found = cluster_vectors(df, dimensions=2).collect()
    assert sorted((str(r.vec_id), r.distance) for r in found) == [("1", 0), ("1", 0), ("2", 0), ("None", 0)]
    assert cluster_vectors(df.limit(0), dimensions=2).count() == 0


def test_stored_table(spark, small_dir):
    """All vectors of the given table, with the digest of each final centroid."""
    rows = spark.read.parquet(f"{small_dir}/embeddings.parquet").where("size(embedding) = 64").collect()
    expected, centroids = plain_clusters([(r.vec_id, r.embedding) for r in rows], 16, 3)
    found = queries.clustered_vectors(spark, small_dir).collect()
    assert {r.vec_id: (r.cluster, r.distance) for r in found} == expected
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    assert all(r.centroid_sha256 == digests[r.cluster] for r in found)
