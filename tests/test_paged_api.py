"""The paged API source fetches every planned page on the executors.

The pages are served from files through ``file://`` URLs; their bodies are made up for the
test (an offset-dialect table of 250 rows, pages of 99).
"""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tidemark.sources import pages as pg
from tidemark.sources.paged_api import read_pages


def test_offset_pages_round_trip(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = [{"ID": i, "NAME": f"n{i}"} for i in range(250)]
    os.makedirs(f"{root}/T")
    for off in range(0, 250, 99):
        chunk = rows[off:off + 99]
        body = {"data": {"row": chunk if len(chunk) > 1 else chunk[0], "count": 250, "top": 99}}
        with open(f"{root}/T/{off}.json", "w") as f:
            f.write(json.dumps(body))
    pages = read_pages(spark, f"file://{root}/{{table}}/{{offset}}.json", "T", page_size=99,
                       pages_per_partition=1)
    assert pages.rdd.getNumPartitions() == 3
    recs = pg.unnest_pages(pages)
    assert recs.where(F.col("error").isNotNull()).count() == 0
    got = sorted(int(r.id) for r in pg.conform_records(recs, ["id", "name"]).collect())
    assert got == list(range(250))
    check = pg.page_count_check(pages).collect()[0]
    assert (check.pages, check.rows_received, check.announced, check.complete) == (3, 250, 250, True)
    # The count can also be read from the first page.
    assert read_pages(spark, f"file://{root}/{{table}}/{{offset}}.json", "T").count() == 3


def test_missing_page_fails_the_read(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    os.makedirs(f"{root}/T")
    with open(f"{root}/T/0.json", "w") as f:
        f.write(json.dumps({"data": {"row": [{"ID": 1}], "count": 150, "top": 99}}))
    pages = read_pages(spark, f"file://{root}/{{table}}/{{offset}}.json", "T", count=150)
    with pytest.raises(Exception, match="could not be read"):
        pages.collect()


def test_ordered_pages_read_until_a_short_page(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    os.makedirs(f"{root}/W")
    rows = [{"pspnr": i} for i in range(12)]
    for off in range(0, 15, 5):
        with open(f"{root}/W/{off}.json", "w") as f:
            f.write(json.dumps(rows[off:off + 5]))
    pages = read_pages(spark, f"file://{root}/{{table}}/{{offset}}.json", "W", dialect="ordered", page_size=5)
    assert pages.count() == 3
    recs = pg.unnest_pages(pages)
    assert recs.where(F.col("record").isNotNull()).count() == 12
