"""Links between near-equal vectors against the comparison of all pairs."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tidemark.llm import queries, vector_links


def all_links(rows: list[tuple[int, list | None, int | None]], least: float) -> list[tuple]:
    """Every row against every other of its label; groups by following links."""
    good = [v is not None and label is not None and any(v) and all(x is not None and math.isfinite(x) for x in v) for _, v, label in rows]
    unit = [np.array(v, float) / np.linalg.norm(np.array(v, float)) if g else None for (_, v, _), g in zip(rows, good)]
    links = {i: [j for j in range(len(rows)) if j != i and good[i] and good[j] and rows[i][2] == rows[j][2] and unit[i] @ unit[j] >= least]
             for i in range(len(rows))}
    out = []
    for i, (key, _, _) in enumerate(rows):
        seen, todo = {i}, [i]
        while todo:
            new = set(links[todo.pop()]) - seen
            seen |= new
            todo += new
        low = min(rows[j][0] for j in seen)
        out.append((key, len(links[i]), low, low == key))
    return sorted(out)


@pytest.fixture(scope="module")
def clouds() -> list[tuple[int, list[float], int]]:
    """Made-up vectors: loose ones, and groups whose members lie at cosines around the limit."""
    random, rows = np.random.default_rng(3), []
    for group in range(60):
        centre = random.normal(size=32)
        for _ in range(random.integers(1, 12)):
            rows.append(centre + random.normal(size=32) * random.choice([0.05, 0.25, 0.35]))
    rows += [rows[0]] * 5 + [rows[0] * 3.0]
    return [(int(i), v.tolist(), int(random.integers(0, 2)) if k < 300 else 1) for k, (i, v) in enumerate(zip(random.permutation(len(rows)), rows))]


@pytest.mark.parametrize("block", [vector_links.BLOCK, 4])
def test_links_and_groups_match_all_pairs(spark, monkeypatch, clouds, block):
    monkeypatch.setattr(vector_links, "BLOCK", block)
    monkeypatch.setattr(vector_links, "SHARED", 25.0)  # so many shared filters that no pair is missed here
    frame = spark.createDataFrame(clouds, "vec_id long, embedding array<double>, label int")
    found = sorted(map(tuple, vector_links.linked_vectors(frame).collect()))
    assert found == all_links(clouds, 0.93)


def test_odd_vectors_link_with_nothing(spark):
    rows = [(1, [1.0, 0.0], 1), (2, [2.0, 0.0], 1), (3, [1.0], 1), (4, [1.0, 0.0], 2), (5, [1.0, 0.0], None), (6, [0.0, 0.0], 1), (7, None, 1),
            (8, [], 1), (9, [math.nan, 1.0], 1), (10, [math.inf, 1.0], 1), (11, [None, 1.0], 1), (12, [1e200, 1e190], 1), (13, [1e-200, 0.0], 1), (1, [1.0, 0.0], 1)]
    frame = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, label int, copies string")
    found = sorted(map(tuple, vector_links.linked_vectors(frame).collect()))
    alone = [(i, 0, i, True) for i in (4, 5, 6, 7, 8, 9, 10, 11)]
    assert found == sorted([(1, 5, 1, True), (1, 5, 1, True), *((i, 5, 1, False) for i in (2, 3, 12, 13)), *alone])
    assert vector_links.linked_vectors(frame.limit(0)).count() == 0


def test_pairs_at_the_limit_share_a_filter():
    random = np.random.default_rng(8)
    x, y = random.normal(size=(2, 3000, 64))
    x /= np.linalg.norm(x, axis=1)[:, None]
    y -= (x * y).sum(1)[:, None] * x
    y = 0.93 * x + math.sqrt(1 - 0.93**2) * y / np.linalg.norm(y, axis=1)[:, None]
    for number in (500, 50_000, 2_000_000):
        filters = vector_links.CapFilters(64, number, 0.93)
        mine, partner = (set(zip(*map(np.ndarray.tolist, filters.exceeded(v)))) for v in (x, y))
        assert len({row for row, _ in mine & partner}) >= 0.97 * len(x)
        assert len(mine) < 25 * len(x)


def test_the_query_finds_nearly_all_links(spark, data_dir):
    rows = [(r.vec_id, r.embedding, r.label) for r in spark.read.parquet(f"{data_dir}/odd/embeddings.parquet").collect()]
    found = queries.linked_embeddings(spark, f"{data_dir}/odd")
    assert found.columns == ["vec_id", "n_links", "component_id", "kept"]
    assert sorted(map(tuple, found.collect())) == all_links(rows, 0.93)
