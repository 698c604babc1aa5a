"""Clustering by lookup tables against a plain integer k-means."""

import hashlib
import math
import random

from regiostat.llm import table_clustering

VECTORS = "vec_id long, embedding array<float>, cluster string"


def plain_clusters(rows, k, dims, rounds, scale=1024):
    kept = [(i, [math.floor(scale * x) for x in v]) for i, v in rows]
    order = sorted(kept, key=lambda r: hashlib.sha256(f"3:{r[0]}".encode()).hexdigest())
    centroids = [v for _, v in order[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(centroids))

    for _ in range(rounds):
        groups = [[] for _ in centroids]
        for _, v in kept:
            groups[nearest(v)[1]].append(v)
        centroids = [[sum(col) // len(g) for col in zip(*g)] if g else c for g, c in zip(groups, centroids)]
    found = {i: nearest(v) for i, v in kept}
    inertia = [sum(d for d, c in found.values() if c == j) for j in range(k)]
    return {i: (c, d, inertia[c], sum(inertia), centroids[c]) for i, (d, c) in found.items()}


def found_clusters(df):
    return {r["vec_id"]: (r["cluster"], r["distance"], r["cluster_inertia"], r["inertia"], r["centroid"])
            for r in df.collect()}


def test_clusters_equal_plain_kmeans(spark, monkeypatch):
    monkeypatch.setattr(table_clustering, "BLOCK_ROWS", 40)
    rng = random.Random(4)
    rows = [(i, [rng.randrange(-8, 8) / 8 + (i % 5) for _ in range(6)]) for i in range(300)]
    rows += [(1000 + i, rows[3][1]) for i in range(20)]                      # ties and copies
    odd = [(2000, None), (2001, []), (2002, [1.0] * 5), (2003, [1.0] * 5 + [None]), (2004, [float("nan")] * 6),
           (2005, [float("-inf")] * 6)]
    df = spark.createDataFrame([(i, v, "x") for i, v in rows + odd], VECTORS).repartition(5)
    found = table_clustering.cluster_vectors(df, k=4, dims=6, rounds=7)
    assert found_clusters(found) == plain_clusters(rows, 4, 6, 7)


def test_empty_few_and_huge_vectors(spark):
    empty = spark.createDataFrame([], VECTORS)
    assert table_clustering.cluster_vectors(empty).count() == 0
    rows = [(None, [3e38] * 64, "a"), (5, [-3e38] * 64, "b"), (5, [-3e38] * 64, "c")]
    found = table_clustering.cluster_vectors(spark.createDataFrame(rows, VECTORS)).collect()
    assert len(found) == 3 and {r["distance"] for r in found} == {0}
