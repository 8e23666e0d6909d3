"""SimHash near-duplicates: fingerprints of word shingles, linked through BK-trees.

Fingerprints of 64 bits are cut into 8 blocks. Two that differ in at most 2 bits agree in at
least 6 blocks, so they meet in one of the 28 shards that leave a pair of blocks out. A shard
holds fingerprints that differ in those two blocks only: 65,536 at most, whatever the input. For
each shard a BK-tree is built (a child's key is its Hamming distance to its parent), and a search
follows only the edges within the radius.

Equal fingerprints are brought down to one before any of this, so a text repeated a million times
takes part once.

Defined results: a null or empty text has fingerprint 0 and is linked like any other; a text of
fewer words than a shingle is one shingle.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.session import new_run_dir
from tidemark.sources.tables import write_table

SEED = 42
BLOCKS, BLOCK_BITS = 8, 8

ALL_BITS = (1 << 64) - 1

_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def signed(bits: int) -> int:
    """64 bits as the signed number that a long column holds."""
    bits &= ALL_BITS
    return bits - (1 << 64) if bits >> 63 else bits


def fingerprint_of(text: str | None, shingle: int = 3) -> int:
    """Bit i is set if it is set in over half the hashes of the text's word shingles."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(_LOWER).split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    count = max(1, len(words) - shingle + 1)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), np.uint64, count)
    votes = np.zeros(64, np.int64)
    for i in range(0, count, 16384):
        part = hashes[i:i + 16384]
        votes += np.unpackbits(part.view(np.uint8).reshape(len(part), 8), axis=1, bitorder="little").sum(0, np.int32)
    return int(np.packbits(votes * 2 > count, bitorder="little").view(np.uint64)[0])


def fingerprint(text: Column | str, shingle: int = 3) -> Column:
    """The SimHash of a text as a long (the 64 bits, signed)."""

    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = np.array([fingerprint_of(t.as_py(), shingle) for t in texts], np.uint64)
            yield pa.array(found.view(np.int64))

    return F.arrow_udf(compute, "long")(text)


class BKTree:
    """Integers by Hamming distance."""

    def __init__(self):
        self.root: int | None = None
        self.children: dict[int, dict[int, int]] = {}

    def within(self, value: int, radius: int) -> list[int]:
        """All members at most ``radius`` bits from ``value``."""
        found, open_nodes = [], [] if self.root is None else [self.root]
        while open_nodes:
            node = open_nodes.pop()
            distance = (node ^ value).bit_count()
            if distance <= radius:
                found.append(node)
            open_nodes += [child for edge, child in self.children[node].items() if abs(edge - distance) <= radius]
        return found

    def add(self, value: int) -> None:
        if self.root is None:
            self.root = value
        elif value not in self.children:
            node = self.root
            while (child := self.children[node].get(distance := (node ^ value).bit_count())) is not None:
                node = child
            self.children[node][distance] = value
        self.children.setdefault(value, {})


def links_within(members: list[int], radius: int) -> list[tuple[int, int]]:
    """Links that join the members as all pairs within ``radius`` would, one per joined member."""
    tree, leader = BKTree(), {m: m for m in members}

    def lead(m: int) -> int:
        while leader[m] != m:
            leader[m] = m = leader[leader[m]]
        return m

    for member in members:
        for near in tree.within(member & ALL_BITS, radius):
            low, high = sorted((lead(signed(near)), lead(member)))
            leader[high] = low
        tree.add(member & ALL_BITS)
    return [(m, lead(m)) for m in members if lead(m) != m]


def near_links(fingerprints: DataFrame, radius: int = 2) -> DataFrame:
    """Links (a, b) between distinct fingerprints (column ``fp``) that join exactly those that a
    chain of pairs within ``radius`` bits joins."""
    if not 0 <= radius <= 2:
        raise ValueError("two blocks are left out, which covers a radius of up to 2 bits")
    shards = []
    for number, (i, j) in enumerate(combinations(range(BLOCKS), 2)):
        kept = ~((2**BLOCK_BITS - 1) << BLOCK_BITS * i | (2**BLOCK_BITS - 1) << BLOCK_BITS * j)
        shards.append(F.struct(F.lit(number).alias("blocks"), F.col("fp").bitwiseAND(F.lit(signed(kept))).alias("rest")))

    def link(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pair = pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())]))
        for groups in batches:
            yield pa.array([[{"a": a, "b": b} for a, b in links_within(g.as_py(), radius)] for g in groups], pair)

    trees = (fingerprints.select("fp", F.explode(F.array(*shards)).alias("shard"))
             .groupBy("shard").agg(F.collect_list("fp").alias("members"))
             .where(F.size("members") > 1))
    links = F.arrow_udf(link, "array<struct<a:long,b:long>>")("members")
    return trees.select(F.explode(links).alias("link")).select("link.a", "link.b").distinct()


def _fingerprinted(docs: DataFrame, key: str, text: str, shingle: int, folder: str) -> DataFrame:
    """``key`` and ``fp`` of every document, stored."""
    return write_table(docs.select(F.col(key).alias("key"), fingerprint(text, shingle).alias("fp")), f"{folder}/rows")


def _grouped(marked: DataFrame, radius: int, folder: str) -> DataFrame:
    """Fingerprinted documents with their group's smallest fingerprint and key."""
    distinct = write_table(marked.groupBy("fp").agg(F.min("key").alias("first_key")), f"{folder}/fingerprints")
    groups = connected_components(near_links(distinct, radius))
    grouped = (distinct.join(groups, distinct["fp"] == groups["node"], "left")
               .select("fp", "first_key", F.coalesce("component", "fp").alias("component")))
    lowest = grouped.groupBy("component").agg(F.min("first_key").alias("component_id"))
    ids = grouped.join(lowest, "component").select("fp", "component", "component_id")
    return marked.join(ids, "fp").select("key", "fp", "component", "component_id")


def near_duplicate_groups(docs: DataFrame, *, key: str = "doc_id", text: str = "text", shingle: int = 3,
                          radius: int = 2) -> DataFrame:
    """``key``, ``fp`` (the fingerprint), ``component`` (the smallest fingerprint of the document's
    group) and ``component_id`` (the smallest key). Documents are in one group if a chain of
    fingerprints at most ``radius`` bits apart joins them."""
    folder = new_run_dir(docs.sparkSession, "near-duplicates")
    return _grouped(_fingerprinted(docs, key, text, shingle, folder), radius, folder).withColumnRenamed("key", key)


def one_per_group(docs: DataFrame, *, key: str = "doc_id", text: str = "text", shingle: int = 3,
                  radius: int = 2) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: that with the smallest key.

    Repeated rows of that key and fingerprint count as one. A group whose keys are all null keeps
    one row. Where every row has a key of its own, the key alone tells which rows stay, and no text
    is fingerprinted again.
    """
    folder = new_run_dir(docs.sparkSession, "near-duplicates")
    marked = _fingerprinted(docs, key, text, shingle, folder)
    shared = marked.groupBy("key").count().where("key is null or count > 1")
    groups = _grouped(marked, radius, folder)
    first = groups.where(F.col("key").eqNullSafe(F.col("component_id")))
    if shared.isEmpty():
        return docs.join(first, docs[key] == first["key"], "left_semi")

    def row(key: Column) -> Column:
        return F.concat_ws("/", F.coalesce(key.cast("string"), F.lit("")), F.hex("_fp"))

    kept = (first.withColumnRenamed("fp", "_fp").groupBy("component").agg(F.min(row(F.col("key"))).alias("_row")).select("_row"))
    return (docs.withColumn("_fp", fingerprint(text, shingle)).withColumn("_row", row(F.col(key)))
            .join(kept, "_row", "left_semi").dropDuplicates(["_row"]).select(*docs.columns))
