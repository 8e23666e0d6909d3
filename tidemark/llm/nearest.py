"""Exact top-k search by inner product, with a table of distances to pivots.

Every vector is stored with its distances to a few dozen pivots. By the triangle inequality the
largest difference of two vectors' pivot distances is a lower bound on their own distance, and so
an upper bound on their inner product. A query evaluates candidates in the order of that bound
and stops once no remaining bound reaches its k-th best score, so the result is exact.

Queries are a stated set. They go to the tasks in blocks of bounded size, each of which meets all
stored vectors; a task keeps k candidates for each query of the block.

Defined results: vectors that are null or hold null or non-finite components take no part; shorter
vectors count as padded with zeros; ties go to the smaller id; a query has fewer results if there
are fewer candidates; rows with the query's own id are not its candidates; scores beyond a 64-bit
number count as the largest or smallest one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.sources.tables import WorkFolder

PIVOTS = 32
#: Queries that meet the stored vectors in one pass.
QUERY_BLOCK = 20_000
#: Candidates evaluated before the bound is looked at again; grows fourfold from there.
FIRST_STEP = 64
#: Scores beyond this count as it.
LARGEST = 2**63 - 1


def _matrix(lists: pa.Array, width: int = 0) -> np.ndarray:
    """Lists of numbers as rows of one matrix, padded with zeros."""
    lengths = np.diff(lists.offsets.to_numpy())
    width = max(width, int(lengths.max(initial=0)))
    out = np.zeros((len(lists), width))
    out[np.arange(width) < lengths[:, None]] = lists.flatten().to_numpy()
    return out


def _distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(((vectors[:, None, :] - pivots[None]) ** 2).sum(2))


def _scores(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Exact integer inner products."""
    if len(query) * np.abs(vectors).max(initial=0) * np.abs(query).max(initial=0) < 2**53:
        return (vectors @ query).astype(np.int64)
    whole = [int(x) for x in query]
    return np.array([max(-LARGEST, min(LARGEST, sum(int(a) * b for a, b in zip(v, whole)))) for v in vectors], np.int64)


class Queries:
    """A block of queries with their pivot distances and the best candidates so far."""

    def __init__(self, ids: list[int], vectors: np.ndarray, pivots: np.ndarray, k: int):
        self.ids, self.vectors, self.k = ids, vectors, k
        self.distances, self.squares = _distances(vectors, pivots), (vectors**2).sum(1)

    def start(self) -> list[list[tuple[int, int]]]:
        return [[] for _ in self.ids]

    def meet(self, best: list[list[tuple[int, int]]], ids: np.ndarray, vectors: np.ndarray,
             distances: np.ndarray) -> None:
        """Update each query's best (score, -id) with the candidates it can't rule out."""
        squares = (vectors**2).sum(1)
        for q, query in enumerate(self.vectors):
            apart = np.abs(distances - self.distances[q]).max(1, initial=0)
            bound = (squares + self.squares[q] - apart**2) / 2
            bound += 1e-9 * (squares + self.squares[q]) + 1  # never below the true score by rounding
            bound[np.isnan(bound)] = np.inf  # squares that no double holds rule nothing out
            kept = best[q]
            possible = np.arange(len(ids)) if len(kept) < self.k else np.flatnonzero(bound >= kept[-1][0])
            possible = possible[np.argsort(-bound[possible])]
            at, step = 0, FIRST_STEP
            while at < len(possible) and (len(kept) < self.k or bound[possible[at]] >= kept[-1][0]):
                some = possible[at:at + step]
                at, step = at + step, step * 4
                scores = _scores(vectors[some], query)
                if len(kept) == self.k:
                    good = scores >= kept[-1][0]
                    some, scores = some[good], scores[good]
                new = [(int(s), -int(i)) for s, i in zip(scores, ids[some]) if i != self.ids[q]]
                kept = sorted(kept + new, reverse=True)[: self.k]
            best[q] = kept


def top_k(vectors: DataFrame, is_query: Column, *, key: str = "vec_id", vector: str = "embedding", k: int = 5,
          scale: float = 256.0) -> DataFrame:
    """The ``k`` best candidates of each query row: ``query_id``, ``rank``, ``key``, ``score``.

    Components are compared as floor(``scale`` * x).
    """
    spark = vectors.sparkSession

    def whole(v: Column) -> Column:
        v = F.lit(scale) * v.cast("double")
        return F.when(F.abs(v) < 2.0**53, F.floor(v).cast("double")).otherwise(v)  # larger ones have no fraction

    x = F.transform(vector, whole)
    finite = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = vectors.where(F.coalesce(finite, F.lit(False)) & F.col(key).isNotNull())
    plain = usable.select(F.col(key).alias("id"), is_query.alias("is_query"), x.alias("v"))
    chosen = plain.orderBy(F.xxhash64("id"), "id").limit(PIVOTS).select("v").collect()
    width = max([len(r.v) for r in chosen], default=0)
    shared_pivots = spark.sparkContext.broadcast([list(r.v) for r in chosen])

    def pivot_matrix(least: int) -> np.ndarray:
        return _matrix(pa.array(shared_pivots.value, pa.list_(pa.float64())), least)

    def measure(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for lists in batches:
            rows = _matrix(lists, width)
            table = _distances(rows, pivot_matrix(rows.shape[1]))
            yield pa.array(list(table), pa.list_(pa.float64()))

    work = WorkFolder(spark, "top-k")
    stored = work.write(plain.withColumn("d", F.arrow_udf(measure, "array<double>")("v")), "pivot-table")
    queries = stored.where("is_query").select("id", "v")
    blocks = -(-queries.count() // QUERY_BLOCK)
    schema = "query_id long, place long, id long, score long"
    found = spark.createDataFrame([], schema)
    for block in range(blocks):
        mine = queries.where(F.pmod(F.xxhash64("id", F.lit(7)), F.lit(blocks)) == block).toArrow()
        ids = mine["id"].to_pylist()
        shared = spark.sparkContext.broadcast((ids, mine["v"].to_pylist()))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            ids, lists = shared.value
            rows = _matrix(pa.array(lists, pa.list_(pa.float64())), width)
            state, best = Queries(ids, rows, pivot_matrix(rows.shape[1]), k), None
            best = state.start()
            for batch in batches:
                state.meet(best, batch["id"].to_numpy(), _matrix(batch["v"], rows.shape[1]),
                           np.array(batch["d"].to_pylist()))
            out = [(ids[q], q, -i, s) for q, kept in enumerate(best) for s, i in kept]
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)],
                                                 ["query_id", "place", "id", "score"])

        # stored, so that one block of queries at a time is held by the driver and the tasks
        found = found.union(work.write(stored.select("id", "v", "d").mapInArrow(search, schema), f"block-{block}"))
        shared.destroy()
    order = Window.partitionBy("query_id", "place").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(key), "score"))
