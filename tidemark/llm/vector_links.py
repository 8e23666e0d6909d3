"""Near-duplicate vectors by spherical-cap filters.

A filter is a direction; it takes every vector within a cap around it. Close vectors are likely to
share a cap, distant ones are not, so only vectors that share one are compared, exactly.

The directions form random product codes: the components, once rotated, are dealt to two halves, and
every pair of one code word per half is a direction. A vector's score in it is the sum of two numbers,
so all directions that it exceeds are listed from 2 * n numbers instead of n * n. Many small codes,
each with its own halves, behave almost like independent directions. The caps shrink as the table
grows, so that a filter holds about as many unrelated vectors at any size, and the number of
directions grows with it; both follow from the wanted number of filters that a pair at the limit
shares (:data:`SHARED`).

Equal vectors are compared once and counted. A filter with many different vectors is cut into blocks,
and every two blocks meet in a task of their own; what leaves a task is a count and one link per
vector, not its pairs. A pair that shares several filters counts in the first of them.

Defined results: vectors that are null, zero, empty or hold null or non-finite components, and rows
with a null label or key, link with nothing; shorter vectors count as padded with zeros; rows that
share a key share their links; vectors of fewer than ``PLAIN_WIDTH`` components are all compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.sources.tables import WorkFolder

#: Filters that a pair at the limit shares on average: it misses all of them about once in 200 times.
SHARED = 8.0
#: Unrelated vectors that a filter holds on average, and the codes that the directions are dealt to.
FELLOWS, CODES = 64, 64
#: Different vectors of one filter that are compared in one go with as many others.
BLOCK = 1_000
PLAIN_WIDTH = 16


def _tail(width: int) -> tuple[np.ndarray, np.ndarray]:
    """Cosines with a fixed direction, and the part of all directions beyond each."""
    grid = np.linspace(-1, 1, 200_001)[1:-1]
    density = (1 - grid**2) ** ((width - 3) / 2)
    beyond = np.cumsum(density[::-1])[::-1]
    return grid, beyond / beyond[0]


class CapFilters:
    """The directions for about ``number`` vectors of ``width`` components and a least cosine."""

    def __init__(self, width: int, number: int, least: float, seed: int = 11):
        random, part = np.random.default_rng(seed), min(0.02, max(1e-12, FELLOWS / max(number, 1)))
        grid, beyond = _tail(width)
        self.height = float(np.interp(-part, -beyond, grid))  # the cosine beyond which a cap begins
        x = grid[grid > self.height]
        density = (1 - x**2) ** ((width - 3) / 2)
        beside = np.interp((self.height - least * x) / np.sqrt((1 - least**2) * (1 - x**2)), *_tail(width - 1))
        together = float((density * beside).sum() / density.sum())  # the chance that a cap holds a vector's partner too
        self.words = max(2, math.ceil(math.sqrt(SHARED / together / part / CODES)))
        self.rotation = np.linalg.qr(random.normal(size=(width, width)))[0]
        self.codes = []
        for _ in range(CODES):
            order, half = random.permutation(width), width // 2
            self.codes.append([(at, self._words(random, len(at), width)) for at in (order[:half], order[half:])])

    def _words(self, random: np.random.Generator, size: int, width: int) -> np.ndarray:
        words = random.normal(size=(size, self.words))
        return words / np.linalg.norm(words, axis=0) * math.sqrt(size / width)  # two of them make a direction

    def exceeded(self, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows and filters of all scores above the caps' height, in order of the rows."""
        turned, rows, filters = unit @ self.rotation, [], []
        for number, ((left, a), (right, b)) in enumerate(self.codes):
            first, second = turned[:, left] @ a, turned[:, right] @ b
            row, i = np.nonzero(first > self.height - second.max(1)[:, None])
            at, j = np.nonzero(second[row] > self.height - first[row, i][:, None])
            rows.append(row[at])
            filters.append((number * self.words + i[at]) * self.words + j)
        rows, filters = np.concatenate(rows), np.concatenate(filters)
        order = np.lexsort((filters, rows))
        return rows[order], filters[order]


def unit_rows(lists: pa.Array, width: int) -> np.ndarray:
    """Vectors scaled to length 1, in double precision."""
    lengths, out = np.diff(lists.offsets.to_numpy()), np.zeros((len(lists), width))
    out[np.arange(width) < lengths[:, None]] = lists.flatten().to_numpy()
    out /= np.abs(out).max(1, initial=0)[:, None]  # first, so that no square overflows or vanishes
    return out / np.sqrt((out**2).sum(1))[:, None]


def links_in(unit: np.ndarray, copies: np.ndarray, lists: list[np.ndarray], chosen: int, across: np.ndarray | None,
             least: float) -> tuple[np.ndarray, np.ndarray]:
    """For each vector of a filter: the linked vectors that it shares no earlier filter with, and the
    lowest place reachable by links. ``across`` parts two blocks of which only links between them count."""
    linked = unit @ unit.T >= least
    np.fill_diagonal(linked, False)
    low = np.arange(len(unit))
    if not linked.any():
        return np.zeros(len(unit), np.int64), low
    new = linked
    earlier = [f[f < chosen] for f in lists]
    if any(map(len, earlier)):
        names, place = np.unique(np.concatenate(earlier), return_inverse=True)
        holds = np.zeros((len(unit), len(names)), np.float32)
        holds[np.repeat(np.arange(len(unit)), [len(f) for f in earlier]), place] = 1
        new = linked & (holds[:, holds.sum(0) > 1] @ holds[:, holds.sum(0) > 1].T == 0)
    if across is not None:
        new = new & (across[:, None] != across)
    before = None
    while before is None or (low != before).any():
        before = low
        low = np.minimum(low, np.where(linked, low, len(low)).min(1))
        low = low[low]
    return new @ copies, low


def linked_vectors(vectors: DataFrame, *, key: str = "vec_id", vector: str = "embedding", label: str = "label",
                   least: float = 0.93) -> DataFrame:
    """One row per vector: ``key``, ``n_links`` (other vectors of its label at a cosine of ``least`` or
    more), ``component_id`` (the smallest key reachable by links) and ``kept`` (whether that is its own)."""
    spark, work = vectors.sparkSession, WorkFolder(vectors.sparkSession, "vector-links")
    rows = vectors.select(F.col(key).alias("id"), F.col(label).alias("label"), F.col(vector).alias("v"))
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0)
    usable = F.coalesce(finite, F.lit(False)) & F.col("label").isNotNull() & F.col("id").isNotNull()
    each = work.write(rows.where(usable).groupBy("label", "v").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "different")
    number, width = each.agg(F.count("*"), F.coalesce(F.max(F.size("v")), F.lit(0))).first()
    filters = CapFilters(width, number, least) if width >= PLAIN_WIDTH else None
    shared = spark.sparkContext.broadcast(filters)

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for lists in batches:
            if shared.value is None:
                yield pa.array([[0]] * len(lists), pa.list_(pa.int64()))
                continue
            rows, found = shared.value.exceeded(unit_rows(lists, width))
            offsets = np.searchsorted(rows, np.arange(len(lists) + 1))
            yield pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(found, pa.int64()))

    dealt = work.write(each.withColumn("filters", F.arrow_udf(decode, "array<long>")("v")), "dealt")
    entries = dealt.withColumn("filter", F.explode("filters"))
    large = entries.groupBy("label", "filter").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")).where("blocks > 1")
    large = work.write(large, "large")
    blocks = F.coalesce("blocks", F.lit(1))
    mine = F.pmod(F.xxhash64("id", "v"), blocks).cast("int")
    placed = entries.join(large, ["label", "filter"], "left").withColumns({"block": mine, "other": F.explode(F.sequence(F.lit(0), blocks - 1))})
    cell = ["label", "filter", "low_block", "high_block"]
    placed = placed.select("label", "filter", F.least("block", "other").alias("low_block"), F.greatest("block", "other").alias("high_block"),
                           "block", "id", "copies", "v", "filters")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        last = None

        def compared() -> Iterator[pa.RecordBatch]:
            part = pa.Table.from_batches(held).combine_chunks()
            if len(part) < 2:
                return
            one = {name: part[name].chunk(0) for name in part.column_names}
            lists = np.split(one["filters"].flatten().to_numpy(), np.cumsum(np.diff(one["filters"].offsets.to_numpy()))[:-1])
            across = None if one["low_block"][0] == one["high_block"][0] else one["block"].to_numpy()
            n, low = links_in(unit_rows(one["v"], width), one["copies"].to_numpy(), lists, one["filter"][0].as_py(), across, least)
            ids = one["id"].to_numpy()
            low = ids[low]
            some = (n > 0) | (low != ids)
            if some.any():
                yield pa.RecordBatch.from_arrays([pa.array(ids[some]), pa.array(n[some], pa.int64()), pa.array(low[some])], ["id", "n", "low"])

        for batch in batches:
            marks = np.stack([batch[c].to_numpy().astype(np.int64) for c in cell], 1)
            starts = [0, *(np.flatnonzero((marks[1:] != marks[:-1]).any(1)) + 1).tolist(), len(batch)]
            for start, end in zip(starts, starts[1:]):
                if start == end:
                    continue
                if held and last != tuple(marks[start]):
                    yield from compared()
                    held = []
                held.append(batch.slice(start, end - start))
                last = tuple(marks[start])
        if held:
            yield from compared()

    found = work.write(placed.repartition(*cell).sortWithinPartitions(*cell).mapInArrow(compare, "id long, n long, low long"), "found")
    links = found.groupBy("id").agg(F.sum("n").alias("n"))
    lowest = connected_components(found.select(F.col("id").alias("a"), F.col("low").alias("b")))
    copied = each.where("copies > 1").select("label", "v", F.col("id").alias("first"), "copies")
    mine = F.when(usable, F.coalesce("first", "id"))
    out = (rows.join(copied, ["label", "v"], "left").select("id", F.coalesce("copies", F.lit(1)).alias("copies"), mine.alias("first"))
           .join(links.select(F.col("id").alias("first"), "n"), "first", "left")
           .join(lowest.select(F.col("node").alias("first"), "component"), "first", "left"))
    component = F.coalesce("component", "first", "id")
    return out.select(F.col("id").alias(key), (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      component.alias("component_id"), component.eqNullSafe(F.col("id")).alias("kept"))
