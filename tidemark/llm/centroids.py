"""Clustering of vectors around centroids, with bounds that spare most distance computations.

Every vector keeps, for each centroid, the distance when it was last computed and the round of that.
Since then a centroid has moved by some total displacement, and the distance has changed by no more
than its length. That length is taken from the retained history of all centroids, so a centroid that
wandered and came back loosens no bound, which adding up its moves round by round would. A vector
stays with its centroid while the upper bound on that distance is below the lower bounds on all
others; where this fails, the failed distances are computed again, exactly.

All arithmetic is on integers, so results don't depend on the order of rows or on partitions.
Vectors stay on the executors; a round sends only the sums of each cluster to the driver. Each
round's vectors and bounds are stored, and those of the round before deleted.

Defined results: only vectors of exactly ``width`` finite components take part, and none with a
component of 2**27 or more after scaling, whose squared distances no 64-bit number holds; equal
distances go to the centroid with the smaller number; repeated rows count each; fewer vectors than
``clusters`` make fewer centroids; a cluster without vectors keeps its centroid.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.sources.tables import WorkFolder

MOST = 2.0**27
_STATE = "key long, v array<int>, cluster int, squares array<long>, at array<int>"


def _rows(lists: pa.Array, width: int) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), width)


def _squared(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((vectors.astype(np.int64) - centroids) ** 2).sum(1)


def assign(vectors: np.ndarray, cluster: np.ndarray, squares: np.ndarray, at: np.ndarray,
           history: np.ndarray) -> tuple[np.ndarray, int]:
    """The nearest centroid of ``history[-1]`` for each vector, and how many distances that took.

    ``squares`` and ``at`` (the squared distances last computed, and in which round) are brought up to date.
    """
    now, count, places = len(history) - 1, history.shape[1], np.arange(len(vectors))
    moved = np.sqrt(((history - history[-1]) ** 2).sum(2, dtype=float))  # by round and centroid: the total since then
    numbers = np.arange(count)

    def bounds(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        distance, drift = np.sqrt(squares[rows].astype(float)), moved[at[rows], numbers]
        slack = 1e-9 * (distance + drift) + 1e-9  # never tighter than the truth by rounding
        return distance - drift - slack, distance + drift + slack

    def measure(rows: np.ndarray, which: np.ndarray) -> None:
        squares[rows, which], at[rows, which] = _squared(vectors[rows], history[-1][which]), now

    lower, upper = bounds(places)
    mine = upper[places, cluster]
    lower[places, cluster] = np.inf
    failed = np.flatnonzero(lower.min(1, initial=np.inf) <= mine)
    computed = 0
    if len(failed):
        stale = failed[at[failed, cluster[failed]] < now]
        measure(stale, cluster[stale])  # first the own centroid's distance, which may settle it
        computed += len(stale)
        own = np.sqrt(squares[failed, cluster[failed]].astype(float)) * (1 + 1e-9) + 1e-9
        open_ = (lower[failed] <= own[:, None]) & (at[failed] < now)
        for number in numbers:
            rows = failed[open_[:, number]]
            measure(rows, np.full(len(rows), number))
            computed += len(rows)
        exact = np.where(at[failed] == now, squares[failed], np.iinfo(np.int64).max)  # the others are farther for certain
        cluster = cluster.copy()
        cluster[failed] = exact.argmin(1)
    return cluster, computed


@dataclass
class Clustering:
    vectors: DataFrame  # ``key``, ``cluster`` and ``distance`` (squared)
    centroids: list[list[int]]


def cluster_vectors(vectors: DataFrame, *, key: str = "vec_id", vector: str = "embedding", clusters: int = 8, rounds: int = 10,
                    width: int = 64, scale: float = 1024.0, first: Column | None = None) -> Clustering:
    """Assign every vector to one of ``clusters`` centroids, after ``rounds`` of moving these to the floor
    of their vectors' mean.

    Components are compared as floor(``scale`` * x). The centroids start as the vectors that come first
    by ``first`` (default: a hash of the key).
    """
    spark, work = vectors.sparkSession, WorkFolder(vectors.sparkSession, "centroids")
    whole = F.transform(vector, lambda x: F.floor(F.lit(scale) * x.cast("double")))
    fits = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double") * scale) < MOST - 1))
    usable = F.coalesce((F.size(vector) == width) & fits, F.lit(False)) & F.col(key).isNotNull()
    order = F.xxhash64(key) if first is None else first
    kept = vectors.where(usable).select(F.col(key).alias("key"), order.alias("first"), F.transform(whole, lambda x: x.cast("int")).alias("v"))
    start = [list(r.v) for r in kept.orderBy("first", "key", "v").limit(clusters).collect()]
    if not start:
        return Clustering(spark.createDataFrame([], "key long, cluster int, distance long"), [])
    history = np.array([start], np.int64)

    def moved_on(history: np.ndarray):
        shared = spark.sparkContext.broadcast(history)  # rounds x clusters x width numbers

        def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            history = shared.value
            count = history.shape[1]
            for batch in batches:
                rows = _rows(batch["v"], width)
                if "cluster" in batch.schema.names:
                    old, squares, at = batch["cluster"].to_numpy(), _rows(batch["squares"], count).copy(), _rows(batch["at"], count).copy()
                else:  # the first round computes all distances
                    squares = np.stack([_squared(rows, c) for c in history[-1]], 1)
                    old, at = squares.argmin(1), np.zeros(squares.shape, np.int64)
                cluster, _ = assign(rows, old, squares, at, history)
                yield pa.RecordBatch.from_arrays(
                    [batch["key"], pa.array(list(rows), pa.list_(pa.int32())), pa.array(cluster, pa.int32()),
                     pa.array(list(squares), pa.list_(pa.int64())), pa.array(list(at), pa.list_(pa.int32()))], ["key", "v", "cluster", "squares", "at"])

        return step

    state = kept.select("key", "v")
    for number in range(rounds + 1):
        state = work.write(state.mapInArrow(moved_on(history), _STATE), f"round-{number}")
        if number:
            work.drop(f"round-{number - 1}")
        if number < rounds:
            sums = state.groupBy("cluster").agg(F.count("*").alias("n"), *(F.sum(F.col("v")[i]).alias(f"s{i}") for i in range(width)))
            centroids = history[-1].copy()
            for row in sums.collect():  # one row per cluster
                centroids[row.cluster] = [row[f"s{i}"] // row.n for i in range(width)]
            history = np.concatenate((history, centroids[None]))

    last = [list(map(int, c)) for c in history[-1]]
    table = F.array(*(F.array(*map(F.lit, c)) for c in last))
    distance = F.aggregate(F.zip_with("v", table[F.col("cluster")], lambda a, b: (a.cast("long") - b) * (a.cast("long") - b)), F.lit(0).cast("long"), lambda t, x: t + x)
    return Clustering(state.select("key", "cluster", distance.alias("distance")), last)
