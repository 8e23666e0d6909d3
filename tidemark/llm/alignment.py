"""Which tokens of one vocabulary stand for which tokens of another, counted over a corpus.

Both encodings of a text are laid over the same bytes. Offsets where a token of A and a token of B
both end cut the text into groups; within a group every two tokens that share a byte are linked.
Most groups are one token against one token of the same bytes. What B token that is follows from
the A id alone, so a table made once (:attr:`Aligner.same`) settles them: they are counted in a
vector as long as the vocabulary. Only pairs of the other, irregular groups are counted as pairs
and shuffled.

A text's links are then weighed by how many texts hold their pair. The counts of same-bytes pairs,
and those of the most frequent irregular ones, go to every task: the first are bounded by the
vocabulary, the second by :data:`FREQUENT` (a pair in more than one of so many of all pair
sightings). The remaining pairs are rare, each by this bound, so that a join on them has no hot key.

Defined results: a null or empty text, or one whose tokens don't spell the text byte by byte, has
no tokens and no links; strings of special tokens are ordinary text; repeated rows count as
different texts.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.texts import blocks_of_texts
from tidemark.llm.vocabulary import WHITE_SPACE
from tidemark.session import new_run_dir
from tidemark.sources.tables import write_table

#: Characters of text that are encoded and aligned together.
BLOCK = 1_000_000
#: Pairs that hold more than this part of all pair sightings are sent to every task; there are fewer than this.
FREQUENT = 200_000
#: Different pairs that a task counts before it passes them on.
HELD_PAIRS = 1_000_000
#: Runs of so much white space are encoded for themselves, since the splitter can't hold endless ones.
LONG_BLANK = 50_000

#: How vocabulary A cuts a text into words.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_LONG_BLANKS = re.compile(f"([{WHITE_SPACE}]{{{LONG_BLANK},}}(?![^{WHITE_SPACE}]))")


class Aligner:
    """Two vocabularies: A from byte-level merge ranks, B from a sentence-piece model."""

    def __init__(self, ranks: bytes, pieces: bytes):
        tokens = {base64.b64decode(t): int(i) for t, i in map(bytes.split, ranks.splitlines())}
        self.encoding = tiktoken.Encoding("a", pat_str=WORDS, mergeable_ranks=tokens, special_tokens={})
        self.one_word = tiktoken.Encoding("word", pat_str="(?s).+", mergeable_ranks=tokens, special_tokens={})
        self.model = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.a_bytes = [b""] * (max(tokens.values()) + 1)
        for token, i in tokens.items():
            self.a_bytes[i] = token
        names = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.b_bytes = [bytes([int(n[3:5], 16)]) if self.model.is_byte(i) else n.replace("▁", " ").encode()
                        for i, n in enumerate(names)]
        by_bytes = {t: i for i, t in enumerate(self.b_bytes) if self.model.is_byte(i)}
        by_bytes |= {t: i for i, t in enumerate(self.b_bytes) if not self.model.is_byte(i) and not self.model.is_control(i)}
        self.same = np.array([by_bytes.get(t, -1) for t in self.a_bytes])  # the B id with the bytes of each A id
        self.a_sizes, self.b_sizes = (np.array([len(t) for t in table]) for table in (self.a_bytes, self.b_bytes))
        ids = ((self.a_bytes, b","), (self.a_bytes, b"|"), (self.b_bytes, b","), (self.b_bytes, b";"))
        self.written = np.array([b"%d%s" % (i, mark) for table, mark in ids for i in range(len(table))], object)

    def a_ids(self, text: str) -> list[int]:
        if len(text) < LONG_BLANK:
            return self.encoding.encode_ordinary(text)
        parts = _LONG_BLANKS.split(text)  # every other part is a run of white space
        return [i for k, part in enumerate(parts) for i in (self.encoding, self.one_word)[k % 2].encode_ordinary(part)]

    def encoded(self, text: str | None) -> tuple[list[int], list[int]]:
        """The ids of both vocabularies, or none where they don't spell a blank and the text."""
        if not text:
            return [], []
        raw = b" " + text.encode("utf-8", "surrogatepass")
        a, b = self.a_ids(" " + text), self.model.encode(text, num_threads=1)
        spelt = all(b"".join(map(table.__getitem__, ids)) == raw for table, ids in ((self.a_bytes, a), (self.b_bytes, b)))
        return (a, b) if spelt else ([], [])

    def align(self, texts: list[str | None]) -> dict[str, pa.Array]:
        """The columns of :data:`ALIGNED` for some texts."""
        both = [self.encoded(t) for t in texts]
        n_a, n_b = (np.array([len(ids[side]) for ids in both]) for side in (0, 1))
        a, b = (np.fromiter(chain.from_iterable(ids[side] for ids in both), np.int64, n.sum()) for side, n in ((0, n_a), (1, n_b)))
        a_ends, b_ends = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        at, b_last = np.searchsorted(b_ends, a_ends), np.zeros(len(b), bool)
        a_last = b_ends[at] == a_ends if len(b) else np.zeros(0, bool)  # both sides end at the same byte
        b_last[at[a_last]] = True
        # each stretch between two ends, of whichever side, lies in one token of A and one of B: a link
        cuts = np.sort(np.concatenate((a_ends, b_ends[~b_last])), kind="stable")
        left, right = a[np.searchsorted(a_ends, cuts)], b[np.searchsorted(b_ends, cuts)]
        text_of = np.repeat(np.arange(len(texts)), n_a)[np.searchsorted(a_ends, cuts)]
        same = self.same[left] == right
        wide = len(self.b_bytes)
        same_ids, same_n, same_at = _per_text(text_of[same], left[same], len(self.a_bytes), len(texts))
        pairs, pairs_n, pairs_at = _per_text(text_of[~same], left[~same] * wide + right[~same], len(self.a_bytes) * wide, len(texts))
        return {
            "n_a": pa.array(n_a), "n_b": pa.array(n_b),
            "n_groups": pa.array(np.bincount(np.repeat(np.arange(len(texts)), n_a)[a_last], minlength=len(texts))),
            "n_links": pa.array(np.bincount(text_of, minlength=len(texts))),
            "groups_sha256": pa.array([hashlib.sha256(g).hexdigest() if g else "" for g in self._written(a, b, a_last, b_last, n_a + n_b)]),
            "same": _lists(same_at, same_ids, pa.int32()), "same_n": _lists(same_at, same_n, pa.int32()),
            "pairs": _lists(pairs_at, pairs, pa.int64()), "pairs_n": _lists(pairs_at, pairs_n, pa.int32()),
        }

    def groups(self, text: str | None) -> list[tuple[list[int], list[int]]]:
        """The groups of one text: A ids and B ids that cover the same bytes."""
        a, b = map(np.array, self.encoded(text))
        if not len(a):
            return []
        a_ends, b_ends = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        ends = np.intersect1d(a_ends, b_ends)[:-1]
        parts = (np.split(ids, np.searchsorted(at, ends, "right")) for ids, at in ((a, a_ends), (b, b_ends)))
        return [(x.tolist(), y.tolist()) for x, y in zip(*parts)]

    def _written(self, a: np.ndarray, b: np.ndarray, a_last: np.ndarray, b_last: np.ndarray, sizes: np.ndarray) -> Iterator[bytes]:
        """Each text's groups as ``a1,a2|b1;a3|b2``: a group's A tokens go before its B tokens."""
        a_group, b_group = (np.cumsum(last) - last for last in (a_last, b_last))
        out = np.empty(len(a) + len(b), np.int64)
        out[np.arange(len(a)) + np.searchsorted(b_group, a_group)] = a + a_last * len(self.a_bytes)
        out[np.arange(len(b)) + np.searchsorted(a_group, b_group, "right")] = (
            2 * len(self.a_bytes) + b + b_last * len(self.b_bytes))
        parts, at = self.written[out].tolist(), 0
        for size in sizes.tolist():
            yield b"".join(parts[at:at + size])[:-1]
            at += size


def _per_text(texts: np.ndarray, codes: np.ndarray, wide: int, number: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different codes of each text, how often it has each, and where each text's begin."""
    keys, times = np.unique(texts * wide + codes, return_counts=True)
    return keys % wide, times, np.searchsorted(keys, np.arange(number + 1) * wide)


def _lists(offsets: np.ndarray, values: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values, kind))


@functools.lru_cache(maxsize=1)
def worker_aligner(ranks: bytes, pieces: bytes) -> Aligner:
    """The aligner of this process, which its next task takes over."""
    return Aligner(ranks, pieces)


#: ``same``: A ids linked to the B id of the same bytes; ``pairs``: all other links, as a number made of both ids.
ALIGNED = ("n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
           "same array<int>, same_n array<int>, pairs array<long>, pairs_n array<int>")


class Alignment:
    """Texts in two vocabularies, and how many texts hold each linked pair of ids.

    ``texts`` has a number ``row``, the key and the columns of :data:`ALIGNED`; ``pairs`` has
    ``a_id``, ``b_id``, ``texts`` and ``same_bytes``: the table by which tokens of one vocabulary translate into the other.
    """

    def __init__(self, docs: DataFrame, ranks_path: str, pieces_path: str, *, key: str = "doc_id", text: str = "text"):
        spark, self.folder = docs.sparkSession, new_run_dir(docs.sparkSession, "alignment")
        files = []
        for path in (ranks_path, pieces_path):
            with open(path, "rb") as f:
                files.append(f.read())
        aligner, shared = Aligner(*files), spark.sparkContext.broadcast(files)
        self.same, self.wide = aligner.same, len(aligner.b_bytes)

        def align(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            mine = worker_aligner(*shared.value)
            for texts in batches:
                blocks = [pa.RecordBatch.from_pydict(mine.align(block)) for block in blocks_of_texts(texts, BLOCK)]
                table = pa.Table.from_batches(blocks).combine_chunks()
                yield pa.StructArray.from_arrays([c.chunk(0) for c in table.columns], table.column_names)

        rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"),
                           F.arrow_udf(align, f"struct<{ALIGNED.replace(' ', ':').replace(',:', ',')}>")(text).alias("found"))
        self.texts = write_table(rows.select("row", "key", "found.*"), f"{self.folder}/texts")
        self.pairs = write_table(self._counted(), f"{self.folder}/pairs")

    def _counted(self) -> DataFrame:
        same, wide = self.same, self.wide

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            vector, held, size = np.zeros(len(same), np.int64), [], 0

            def counted(a: np.ndarray, b: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
                return pa.RecordBatch.from_arrays([pa.array(a, pa.int32()), pa.array(b, pa.int32()), pa.array(n, pa.int64()),
                                                   pa.array(same[a] == b)], ["a_id", "b_id", "texts", "same_bytes"])

            for batch in batches:
                vector += np.bincount(batch["same"].flatten().to_numpy(), minlength=len(same))
                held.append(batch["pairs"].flatten().to_numpy())
                size += len(held[-1])
                if size >= HELD_PAIRS:
                    pairs, n = np.unique(np.concatenate(held), return_counts=True)
                    yield counted(pairs // wide, pairs % wide, n)
                    held, size = [], 0
            if held:
                pairs, n = np.unique(np.concatenate(held), return_counts=True)
                yield counted(pairs // wide, pairs % wide, n)
            seen = np.flatnonzero(vector)
            yield counted(seen, same[seen], vector[seen])

        parts = self.texts.select("same", "pairs").mapInArrow(count, "a_id int, b_id int, texts long, same_bytes boolean")
        return parts.groupBy("a_id", "b_id", "same_bytes").agg(F.sum("texts").alias("texts"))

    def weighed(self) -> DataFrame:
        """``key``, the numbers of :data:`ALIGNED`, ``n_best`` (links whose pair is the most common one
        of its A id) and ``count_sum`` (the texts with a link's pair, summed over links)."""
        spark, same, wide = self.texts.sparkSession, self.same, self.wide
        highest = self.pairs.groupBy("a_id").agg(F.max("texts").alias("most"))
        best = np.zeros(len(same), np.int64)
        for row in highest.collect():  # one row per vocabulary entry at most
            best[row.a_id] = row.most
        pairs = self.pairs.withColumn("pair", F.col("a_id").cast("long") * wide + F.col("b_id"))
        regular_counts = np.zeros(len(same), np.int64)
        for row in pairs.where("same_bytes").select("a_id", "texts").collect():
            regular_counts[row.a_id] = row.texts
        sightings = self.pairs.agg(F.sum("texts")).first()[0] or 0
        is_frequent = F.col("texts") * FREQUENT > sightings
        frequent = pairs.where(is_frequent).select("pair", "texts").orderBy("pair").toArrow()  # fewer than FREQUENT rows
        shared = spark.sparkContext.broadcast((best, regular_counts, frequent["pair"].to_numpy(), frequent["texts"].to_numpy()))

        def weigh(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
            best, regular, known, texts = shared.value
            for ids, ids_n, pairs, pairs_n in batches:
                total, top = np.zeros(len(ids), np.int64), np.zeros(len(ids), np.int64)

                def add(lists: pa.Array, mine: np.ndarray, a: np.ndarray, counts: np.ndarray, times: np.ndarray) -> None:
                    owner = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))[mine]
                    np.add.at(total, owner, counts * times)
                    np.add.at(top, owner, (counts == best[a]) * times)

                a = ids.flatten().to_numpy()
                add(ids, np.ones(len(a), bool), a, regular[a], ids_n.flatten().to_numpy())
                codes, times = pairs.flatten().to_numpy(), pairs_n.flatten().to_numpy()
                at = np.minimum(np.searchsorted(known, codes), max(0, len(known) - 1))
                found = known[at] == codes if len(known) else np.zeros(len(codes), bool)
                add(pairs, found, codes[found] // wide, texts[at[found]] if len(known) else codes[:0], times[found])
                left = np.concatenate(([0], np.cumsum(~found)))[pairs.offsets.to_numpy() - pairs.offsets[0].as_py()]
                rest = pa.StructArray.from_arrays([pa.array(codes[~found]), pa.array(times[~found])], ["pair", "n"])
                yield pa.StructArray.from_arrays([pa.array(total), pa.array(top), pa.ListArray.from_arrays(pa.array(left, pa.int32()), rest)],
                                                 ["count_sum", "n_best", "rest"])

        sums = F.arrow_udf(weigh, "count_sum long, n_best long, rest array<struct<pair:long,n:int>>")("same", "same_n", "pairs", "pairs_n")
        numbers = ["n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
        texts = write_table(self.texts.select("row", "key", *numbers, sums.alias("s")).select("row", "key", *numbers, "s.*"),
                            f"{self.folder}/weighed")
        rare = pairs.where(~is_frequent).join(highest, "a_id").select("pair", "texts", (F.col("texts") == F.col("most")).alias("is_best"))
        rest = texts.select("row", F.explode("rest").alias("r")).select("row", "r.*").join(rare, "pair").groupBy("row").agg(
            F.sum(F.col("n") * F.col("texts")).alias("more_sum"), F.sum(F.when(F.col("is_best"), F.col("n")).otherwise(0)).alias("more_best"))
        zero = F.lit(0).cast("long")
        return texts.join(rest, "row", "left").select(
            "key", *numbers[:4], (F.col("n_best") + F.coalesce("more_best", zero)).alias("n_best"),
            (F.col("count_sum") + F.coalesce("more_sum", zero)).alias("count_sum"), "groups_sha256")
