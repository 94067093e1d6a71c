import hashlib
import math

import numpy as np

from fleetwatch.llm.centroids import NearestCentroid, cluster_embeddings

DDL = "vec_id long, embedding array<float>, cluster string"


def brute_force(points, centroids):
    distances = ((points[:, None] - centroids[None]) ** 2).sum(axis=2)
    return distances.argmin(axis=1), distances.min(axis=1)


def test_search_equals_brute_force():
    rng = np.random.default_rng(3)
    for spread in (2, 5, 300):  # few values make many ties and equal centroids
        points, centroids = rng.integers(-spread, spread, (500, 4)), rng.integers(-spread, spread, (30, 4))
        for got, want in zip(NearestCentroid(centroids).find(points), brute_force(points, centroids)):
            assert (got == want).all()


def test_clusters_equal_a_plain_loop(spark):
    rng = np.random.default_rng(4)
    vectors = (rng.normal(size=(12, 6))[rng.integers(0, 12, 700)] + 0.2 * rng.normal(size=(700, 6))).astype(np.float32)
    rows = [(i, v.tolist(), "kept apart") for i, v in enumerate(vectors)]
    odd = [None, [], [1.0] * 5, [1.0] * 5 + [None], [1.0] * 5 + [math.nan], [math.inf] + [1.0] * 5, [1e30] + [1.0] * 5]
    docs = spark.createDataFrame(rows + [(1000 + i, v, None) for i, v in enumerate(odd)], DDL)

    points = np.floor(vectors.astype(float) * 256).astype(int)
    first = sorted(range(700), key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())[:9]
    centroids = points[first]
    for _ in range(3):
        cluster, _ = brute_force(points, centroids)
        for c in set(cluster):
            centroids[c] = points[cluster == c].sum(axis=0) // (cluster == c).sum()
    cluster, distance = brute_force(points, centroids)
    want = {
        (i, c, d, distance[cluster == c].sum(), distance.sum(), hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest())
        for i, (c, d) in enumerate(zip(cluster, distance))
    }
    got = cluster_embeddings(docs.repartition(3), clusters=9, rounds=3, dimensions=6).collect()
    assert len(got) == 700 and {tuple(r) for r in got} == want


def test_few_repeated_and_no_rows(spark):
    rows = [(1, [0.5, -0.5], None), (1, [0.5, -0.5], None), (None, [0.5, 0.5], None)]
    docs = spark.createDataFrame(rows, DDL)
    got = cluster_embeddings(docs, dimensions=2).collect()
    assert sorted((r.vec_id or 0, r.cluster, r.distance, r.inertia) for r in got) == [(0, 2, 0, 0), (1, 0, 0, 0), (1, 0, 0, 0)]
    assert cluster_embeddings(docs.limit(0), dimensions=2).count() == 0
    assert cluster_embeddings(docs, dimensions=3).count() == 0
