"""Centroid clustering against a plain computation without bounds."""

from __future__ import annotations

import hashlib
import math
from collections import Counter

import numpy as np
import pytest

from tidemark.llm import centroids, queries


def plainly_clustered(rows: list[tuple[int, list | None]], clusters: int, rounds: int, scale: float, width: int, order) -> Counter:
    """Every distance in every round, with Python's own integers."""
    kept = [(i, [math.floor(scale * x) for x in v]) for i, v in rows
            if v is not None and len(v) == width and all(x is not None and math.isfinite(x) for x in v)]
    middles = [v for _, v in sorted(kept, key=lambda r: (order(r[0]), r))[:clusters]]

    def nearest(v: list[int]) -> tuple[int, int]:
        return min((sum((a - b) ** 2 for a, b in zip(v, m)), j) for j, m in enumerate(middles))

    for _ in range(rounds):
        members = [[] for _ in middles]
        for _, v in kept:
            members[nearest(v)[1]].append(v)
        middles = [[sum(c) // len(vs) for c in zip(*vs)] if vs else m for vs, m in zip(members, middles)]
    found = [(i, *nearest(v)[::-1]) for i, v in kept]
    inertia = Counter()
    for _, cluster, distance in found:
        inertia[cluster] += distance
    digests = [hashlib.sha256(",".join(map(str, m)).encode()).hexdigest() for m in middles]
    return Counter((i, c, d, inertia[c], inertia.total(), digests[c]) for i, c, d in found)


def _sha(i: int) -> str:
    return hashlib.sha256(f"3:{i}".encode()).hexdigest()


@pytest.mark.parametrize("size", ["odd", "sf0.01"])
def test_the_query_matches_a_plain_computation(spark, data_dir, size):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{data_dir}/{size}/embeddings.parquet").collect()]
    found = queries.vector_clusters(spark, f"{data_dir}/{size}")
    assert found.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    assert Counter(map(tuple, found.collect())) == plainly_clustered(rows, 8, 10, 1024.0, 64, _sha)


def test_odd_vectors_ties_and_few_rows(spark):
    schema = "vec_id long, embedding array<double>, cluster string"
    rows = [(1, [0.0, 0.0]), (2, [4.0, 0.0]), (3, [2.0, 0.0]), (3, [2.0, 0.0]), (4, None), (5, [1.0]), (6, [1.0, None]),
            (7, [math.nan, 1.0]), (8, [math.inf, 1.0]), (9, [-1e30, 1.0]), (10, [])]
    frame = spark.createDataFrame([(*r, "x") for r in rows], schema)
    found = centroids.cluster_vectors(frame, clusters=2, rounds=0, width=2, scale=1.0, first=frame["vec_id"])
    assert sorted(map(tuple, found.vectors.collect())) == [(1, 0, 0), (2, 1, 0), (3, 0, 4), (3, 0, 4)]
    assert len(centroids.cluster_vectors(frame, clusters=9, width=2).centroids) == 4
    assert centroids.cluster_vectors(frame.limit(0), width=2).vectors.count() == 0


def test_bounds_spare_distances_and_never_change_a_result():
    random = np.random.default_rng(5)
    rows = np.concatenate([random.normal(m, 40, (300, 6)) for m in (-900, -200, 300, 1000)]).astype(np.int32)
    history = rows[[0, 300, 600, 900, 901]][None].astype(np.int64)
    squares = np.stack([centroids._squared(rows, c) for c in history[0]], 1)
    cluster, at, spent = squares.argmin(1), np.zeros(squares.shape, np.int64), []
    for _ in range(12):
        middles = history[-1].copy()
        for j in range(5):
            if (cluster == j).any():
                middles[j] = rows[cluster == j].sum(0, dtype=np.int64) // (cluster == j).sum()
        history = np.concatenate((history, middles[None]))
        cluster, computed = centroids.assign(rows, cluster, squares, at, history)
        spent.append(computed)
        assert (cluster == np.stack([centroids._squared(rows, c) for c in middles], 1).argmin(1)).all()
    assert sum(spent) < 0.5 * 12 * rows.shape[0] * 5
