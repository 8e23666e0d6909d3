"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import new_run_dir
from tidemark.sources.tables import write_table


def _digest(links: DataFrame) -> tuple:
    """Tells two sets of links apart without bringing them together."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node of ``links`` (a, b)
    that isn't itself the smallest of its component.

    Every node in turn points its larger neighbours, then its smaller ones, at the smallest node
    it knows of, until nothing changes; this takes few turns even for long chains. A node's
    smallest neighbour is found by grouped minimum, so one with very many neighbours is no
    burden, and each turn's links are stored, so a lost executor costs one turn at most.
    """
    folder = new_run_dir(links.sparkSession, "components")
    larger = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    larger, turn = write_table(larger, f"{folder}/0"), 0
    before, now = None, _digest(larger)
    while now != before:
        both = larger.union(larger.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        up = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        up = up.where("a <> b").distinct()
        lowest = up.groupBy("a").agg(F.min("b").alias("low"))
        down = up.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b")
        turn += 1
        larger = write_table(down.union(lowest).distinct(), f"{folder}/{turn}")
        before, now = now, _digest(larger)
    return larger.select(F.col("a").alias("node"), F.col("b").alias("component"))
