"""Repeated passages against counting every passage."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from tidemark.llm import repeats


def removed(texts: list[str | None], length: int) -> list[tuple[int, int, bytes]]:
    """Removed bytes, runs and what is left, by counting every passage of ``length`` bytes."""
    raw = [(t or "").encode() for t in texts]
    seen = Counter(r[i:i + length] for r in raw for i in range(len(r) - length + 1))
    out = []
    for r in raw:
        covered = bytearray(len(r))
        for i in range(len(r) - length + 1):
            if seen[r[i:i + length]] > 1:
                covered[i:i + length] = b"\1" * length
        runs = sum(1 for run in bytes(covered).split(b"\0") if run)
        out.append((sum(covered), runs, bytes(b for b, c in zip(r, covered) if not c)))
    return out


def test_sorted_suffixes_find_every_repeated_passage(monkeypatch):
    draw = random.Random(2)
    for in_memory in (repeats.IN_MEMORY, 50):  # the second keeps the queue on disk
        monkeypatch.setattr(repeats, "IN_MEMORY", in_memory)
        for _ in range(150):
            length, kinds = draw.choice([2, 3, 8, 9, 16, 33]), draw.choice([1, 2, 5])
            text = np.array([65 + draw.randrange(kinds) for _ in range(draw.randint(length, 300))], np.uint8)
            starts = np.arange(len(text) - length + 1)
            seen = Counter(bytes(text[i:i + length]) for i in starts)
            wanted = [i for i in starts if seen[bytes(text[i:i + length])] > 1]
            assert repeats.repeated_starts(text, starts, length).tolist() == wanted


def test_removal_equals_counting_on_made_up_texts(spark):
    draw = random.Random(5)
    pool = ["".join(draw.choices("abcdé \n", k=draw.randint(50, 400))) for _ in range(12)]
    texts = ["".join(draw.choices(pool, k=draw.randint(0, 4))) for _ in range(60)]
    texts += [None, "", "x" * 64, "x" * 65, "ab" * 5000, texts[3], "".join(draw.choices("abc", k=20000))]
    rows = spark.createDataFrame([(i, t, "other") for i, t in enumerate(texts)], "doc_id long, text string, kept string")
    found = {r["doc_id"]: (r["n_removed"], r["n_spans"], bytes(r["kept"]))
             for r in repeats.remove_repeats(rows, length=64).collect()}
    assert [found[i] for i in range(len(texts))] == removed(texts, 64)


@pytest.mark.parametrize(("kinds", "filtered"), [(repeats.SORTED_KINDS, 0), (3, repeats.FILTERED), (3, 0)])
def test_a_footer_of_many_texts_spreads_over_tasks(spark, monkeypatch, kinds, filtered):
    monkeypatch.setattr(repeats, "SORTED_KINDS", kinds)
    monkeypatch.setattr(repeats, "FILTERED", filtered)
    draw = random.Random(9)
    footer = "".join(draw.choices("abcdefgh ", k=90))
    texts = ["".join(draw.choices("abcdefgh ", k=draw.randint(0, 200))) + (footer if i % 3 == 0 else "") + "".join(draw.choices("xyz", k=i % 50))
             for i in range(90)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: (r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in repeats.remove_repeats(rows, length=64).collect()}
    assert [found[i] for i in range(len(texts))] == removed(texts, 64)


def test_empty_table_and_repeated_rows(spark):
    schema = "doc_id long, text string"
    assert repeats.remove_repeats(spark.createDataFrame([], schema), length=64).count() == 0
    twice = spark.createDataFrame([(1, "y" * 64), (1, "y" * 64), (None, "z" * 64)], schema)
    rows = sorted((r["doc_id"] or 0, r["n_removed"]) for r in repeats.remove_repeats(twice, length=64).collect())
    assert rows == [(0, 0), (1, 64), (1, 64)]
