"""Removal of long passages that stand elsewhere too, found by sorting suffixes on disk.

A passage of ``length`` bytes is repeated if the same bytes start anywhere else, in the same text
or another. The search has three steps.

1. Every passage picks its anchor: the lowest hash among the short strings inside it. Equal
   passages pick equal anchors, so texts fall into segments (all passages around one anchor), and
   only segments with the same anchor can share a passage. Most anchors occur once, so anchors are
   counted alone first, and a Bloom filter of the others decides which segments leave their task. A
   segment that it lets through by mistake changes nothing. Beyond :data:`FILTERED` such anchors
   all segments go on.
2. Segments that are equal as a whole are settled by counting. One copy of each different segment
   of a shared anchor goes on, so a passage copied a million times is sorted once.
3. The suffixes of these segments are sorted by induction: the order by the first n bytes, with
   the suffix n bytes on, gives the order by 2n bytes, and so on up to ``length``. Tuples of ranks
   and suffixes go through a queue that hands them back in order and moves to disk once it
   outgrows memory; suffixes that share no prefix with another any more drop out.

An anchor with very many different segments, such as one in a footer that ends a third of all texts,
isn't sorted in one task. There every passage's 128-bit hash is counted over the cluster.

Defined results: a null or short text keeps all its bytes; overlapping passages merge; repeated
rows count as different texts; bytes are judged on the input, not on what is left.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.sources.tables import WorkFolder

#: Length of the strings whose hashes serve as anchors; a power of two.
ANCHOR_BYTES = 32
#: Bytes of segments sorted together, and tuples that a queue holds in memory.
SORTED_BYTES, IN_MEMORY = 1_500_000, 6_000_000

#: Shared anchors that a filter of about a byte each still holds.
FILTERED = 100_000_000
#: Different segments of one anchor that one task sorts at most.
SORTED_KINDS = 10_000

_MIX, _UPPER = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xFFFFFFFF00000000)


def anchored_segments(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, first passage and number of passages of each segment of a text."""
    if len(text) < length:
        return (np.zeros(0, np.int64),) * 3
    hashes, span, factor = np.frombuffer(text, np.uint8).astype(np.uint64) + np.uint64(1), 1, _MIX
    while span < ANCHOR_BYTES:
        hashes = hashes[:-span] * factor + hashes[span:]
        hashes ^= hashes >> np.uint64(29)
        span *= 2
    # the upper half of a hash with its place: the lowest is a single string, the leftmost among equals
    lowest = hashes & _UPPER | np.arange(len(hashes), dtype=np.uint64)
    span, wanted = 1, length - ANCHOR_BYTES + 1
    while span * 2 <= wanted:
        lowest = np.minimum(lowest[:-span], lowest[span:])
        span *= 2
    if wanted > span:
        lowest = np.minimum(lowest[: len(lowest) - wanted + span], lowest[wanted - span:])
    start = np.flatnonzero(np.concatenate(([True], lowest[1:] != lowest[:-1])))
    anchor = hashes[(lowest[start] & ~_UPPER).astype(np.int64)]
    return anchor.view(np.int64), start, np.diff(np.append(start, len(lowest)))


class TupleQueue:
    """Suffixes with keys, given back in order of the keys, range by range.

    With more than ``IN_MEMORY`` tuples to come, ranges are kept in files of a temporary folder.
    ``fences`` part the ranges; tuples that must come together share the key's upper half.
    """

    def __init__(self, total: int, some_keys: np.ndarray):
        ranges = -(-total // IN_MEMORY)
        at = np.sort(some_keys >> np.uint64(32))[:: max(1, len(some_keys) // ranges)][1:]
        self.fences = np.unique(at) << np.uint64(32) if ranges > 1 else at[:0]
        self.held: list[list[np.ndarray]] = [[]]
        self.files = [tempfile.TemporaryFile() for _ in range(len(self.fences) + 1)] if ranges > 1 else []

    def push(self, keys: np.ndarray, suffixes: np.ndarray) -> None:
        tuples = np.stack([keys, suffixes.astype(np.uint64)], 1)
        if not self.files:
            self.held[0].append(tuples)
            return
        part = np.searchsorted(self.fences, keys, "right")
        for p in np.unique(part):
            self.files[p].write(tuples[part == p].tobytes())

    def pop(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for p in range(max(1, len(self.files))):
            if self.files:
                self.files[p].seek(0)
                tuples = np.frombuffer(self.files[p].read(), np.uint64).reshape(-1, 2)
                self.files[p].close()
            else:
                tuples = np.concatenate(self.held.pop()) if self.held[0] else np.zeros((0, 2), np.uint64)
            order = np.argsort(tuples[:, 0])
            yield tuples[order, 0], tuples[order, 1].astype(np.int64)


def _group_starts(keys: np.ndarray) -> np.ndarray:
    return np.concatenate(([True], keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, bool)


def _blocks(positions: np.ndarray) -> Iterator[np.ndarray]:
    return (positions[i:i + IN_MEMORY] for i in range(0, len(positions), IN_MEMORY))


def repeated_starts(text: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Which of the passages at ``starts`` occur at two or more of them."""
    size = len(text)
    text = np.concatenate((text, np.zeros(2 * length, np.uint8)))
    file = tempfile.TemporaryFile() if size > IN_MEMORY else None
    rank = np.memmap(file, np.uint32, "w+", shape=len(text)) if file else np.zeros(len(text), np.uint32)

    def first_bytes(at: np.ndarray) -> np.ndarray:
        key = np.zeros(len(at), np.uint64)
        for i in range(min(8, length)):
            key = key << np.uint64(8) | text[at + i]
        return key

    shared, tied = 0, np.arange(size)  # every tied suffix shares its first ``shared`` bytes with another
    while len(tied):
        if shared == 0:
            make, reach = first_bytes, min(8, length)
        else:
            step = min(shared, length - shared)
            reach = shared + step

            def make(at: np.ndarray, step: int = step) -> np.ndarray:
                return rank[at].astype(np.uint64) << np.uint64(32) | rank[at + step]

        if reach == length:
            tied = starts if shared == 0 else np.intersect1d(starts, tied, assume_unique=True)
        queue = TupleQueue(len(tied), make(tied[:: max(1, len(tied) // 4096)]))
        for block in _blocks(tied):
            queue.push(make(block), block)
        still, before = [], 0
        changes = []
        for keys, suffixes in queue.pop():
            new, place = _group_starts(keys), np.arange(len(keys))
            group = np.maximum.accumulate(np.where(new, place, 0))
            if shared:  # ranks grow within the group that shared the shorter prefix
                old = np.maximum.accumulate(np.where(_group_starts(keys >> np.uint64(32)), place, 0))
                value = (keys >> np.uint64(32)) + (group - old).astype(np.uint64)
            else:
                value = (before + group).astype(np.uint64)
            changes.append((suffixes, value.astype(np.uint32)))
            still.append(suffixes[~(new & np.concatenate((new[1:], [True])))] if len(new) else suffixes)
            before += len(keys)
        for suffixes, value in changes:
            rank[suffixes] = value
        tied, shared = np.sort(np.concatenate(still)), reach
        if reach == length:
            break
    return tied


def _spans(starts: np.ndarray, length: int) -> list[dict[str, int]]:
    """Merged spans covered by the passages at sorted ``starts``."""
    if not len(starts):
        return []
    cut = np.flatnonzero(np.diff(starts) > length)
    return [{"start": int(a), "end": int(b) + length}
            for a, b in zip(starts[np.append(0, cut + 1)], starts[np.append(cut, len(starts) - 1)])]


class BloomFilter:
    """A set of 64-bit hashes in bits; it holds all that were added, and a few per cent of others."""

    def __init__(self, number: int):
        self.bits = np.zeros(1 << max(10, (8 * number - 1).bit_length() - 3), np.uint8)

    def _places(self, hashes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        hashes, last = hashes.view(np.uint64), np.uint64(8 * len(self.bits) - 1)
        for turn in (1, 2, 3):
            at = (hashes * (_MIX + np.uint64(2 * turn)) >> np.uint64(20)) & last
            yield (at >> np.uint64(3)).astype(np.int64), np.uint8(1) << (at & np.uint64(7)).astype(np.uint8)

    def add(self, hashes: np.ndarray) -> None:
        for at, bit in self._places(hashes):
            np.bitwise_or.at(self.bits, at, bit)

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        found = np.ones(len(hashes), bool)
        for at, bit in self._places(hashes):
            found &= self.bits[at] & bit != 0
        return found


def _filter_of(hashes: DataFrame, number: int) -> Broadcast:
    """A filter of the one column of ``hashes``, or None where there are too many; filled piece by piece."""
    held = None
    if number <= FILTERED:
        held = BloomFilter(number)
        parts = -(-number // 4_000_000) or 1
        column = F.col(hashes.columns[0])
        for part in range(parts):
            held.add(hashes.where(F.pmod(column, F.lit(parts)) == part).toArrow()[0].to_numpy())
    return hashes.sparkSession.sparkContext.broadcast(held)


_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def _anchors(text: Column, length: int) -> Column:
    """The anchor of each segment of a text."""

    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([anchored_segments((t.as_py() or "").encode("utf-8", "surrogatepass"), length)[0] for t in texts], pa.list_(pa.int64()))

    return F.arrow_udf(find, "array<long>")(text)


def _segments(text: Column, length: int, shared: Broadcast, places: Broadcast | None = None) -> Column:
    """An array per text: anchor, digest, start and size (in passages) of each segment whose anchor may be shared.

    With ``places``, only those at places that it may hold, with their bytes.
    """
    kind = pa.struct([("anchor", pa.int64()), ("content", pa.int64()), ("start", pa.int32()), ("size", pa.int32()), ("bytes", pa.binary())])

    def cut(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            columns, offsets = [[], [], [], [], []], [0]
            for text in texts:
                raw = (text.as_py() or "").encode("utf-8", "surrogatepass")
                anchor, start, size = anchored_segments(raw, length)
                if shared.value is not None:
                    some = shared.value.may_hold(anchor)
                    anchor, start, size = anchor[some], start[some], size[some]
                parts = [raw[a:b] for a, b in zip(start.tolist(), (start + size + length - 1).tolist())]
                content = np.array([xxhash.xxh3_64_intdigest(p) for p in parts], np.uint64).view(np.int64)
                if places is not None and places.value is not None:
                    some = places.value.may_hold(_place(content, start))
                    anchor, start, size, content = anchor[some], start[some], size[some], content[some]
                    parts = [parts[i] for i in np.flatnonzero(some)]
                for column, values in zip(columns, (anchor, content, start, size)):
                    column.append(values)
                columns[4] += parts if places is not None else [None] * len(parts)
                offsets.append(offsets[-1] + len(start))
            flat = [np.concatenate(c) if c else np.zeros(0, np.int64) for c in columns[:4]] + [columns[4]]
            arrays = [pa.array(c, field.type) for c, field in zip(flat, kind)]
            yield pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(arrays, fields=list(kind)))

    return F.arrow_udf(cut, "array<struct<anchor:long,content:long,start:int,size:int,bytes:binary>>")(text)


def _place(content: np.ndarray, start: np.ndarray) -> np.ndarray:
    """One number for a segment's content and start; that of another segment only costs some work."""
    return content ^ (start.astype(np.int64) << 24)


def _hash_passages(segments: DataFrame, length: int) -> DataFrame:
    """The spans of repeated passages in segments of very common anchors, by counting passages."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, more, start, part in zip(*(c.to_pylist() for c in batch.columns)):
                count = len(part) - length + 1
                digests = b"".join(xxhash.xxh3_128_digest(part[i:i + length]) for i in range(count))
                one, two = np.frombuffer(digests, np.int64).reshape(-1, 2).T
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(count, row)), pa.array(np.full(count, more, np.int32)), pa.array(np.arange(start, start + count)),
                     pa.array(np.ascontiguousarray(one)), pa.array(np.ascontiguousarray(two))], ["row", "more", "start", "one", "two"])

    passages = segments.select("row", "more", "start", "bytes").mapInArrow(hashed, "row long, more int, start long, one long, two long")
    repeated = passages.groupBy("one", "two").count().where("count > 1")
    return passages.join(repeated, ["one", "two"], "left_semi").select(
        "row", "more", F.array(F.struct("start", (F.col("start") + length).alias("end"))).alias("spans"))


def _sort_segments(segments: DataFrame, length: int) -> DataFrame:
    """The spans of repeated passages in segments, which are sorted together by their anchors."""

    def solve(held: list[tuple]) -> pa.RecordBatch:
        rows, more, starts, parts = zip(*held)
        sizes = np.array([len(p) for p in parts])
        begins = np.cumsum(sizes) - sizes
        windows = sizes - length + 1
        at = np.repeat(begins - (np.cumsum(windows) - windows), windows) + np.arange(windows.sum())
        found = repeated_starts(np.frombuffer(b"".join(parts), np.uint8), at, length)
        edges = np.searchsorted(found, np.append(begins, sizes.sum()))
        spans = [_spans(found[a:b] - begin + start, length)
                 for a, b, begin, start in zip(edges, edges[1:], begins, starts)]
        return pa.RecordBatch.from_arrays([pa.array(rows, pa.int64()), pa.array(more, pa.int32()), pa.array(spans, _SPANS)], ["row", "more", "spans"])

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, last = [], 0, None
        for batch in batches:
            for row, more, anchor, start, part in zip(*(c.to_pylist() for c in batch.columns)):
                if anchor != last and size >= SORTED_BYTES:
                    yield solve(held)
                    held, size = [], 0
                held.append((row, more, start, part))
                size, last = size + len(part), anchor
        if held:
            yield solve(held)

    ordered = segments.select("row", "more", "anchor", "start", "bytes").repartition("anchor").sortWithinPartitions("anchor")
    return ordered.mapInArrow(sort, "row long, more int, spans array<struct<start:long,end:long>>")


def repeated_spans(texts: DataFrame, length: int) -> DataFrame:
    """``row``, ``more`` and merged ``spans`` of bytes of the texts (``row``, ``more``, ``text``) that hold repeated passages.

    ``row`` and ``more`` number equal texts alike only if they are to get one result.
    """
    work, mine = WorkFolder(texts.sparkSession, "repeats"), ["row", "more"]
    anchors = texts.select(F.explode(_anchors(F.col("text"), length)).alias("anchor")).groupBy("anchor").count()
    anchors = work.write(anchors.where("count > 1").select("anchor"), "anchors")
    shared = _filter_of(anchors, anchors.count())
    segments = texts.select(*mine, F.explode(_segments(F.col("text"), length, shared)).alias("s"))
    segments = work.write(segments.select(*mine, "s.anchor", "s.content", "s.start", "s.size"), "segments")
    contents = segments.groupBy("anchor", "content").agg(F.count("*").alias("n"), F.min(F.struct(*mine, "start")).alias("place"))
    contents = work.write(contents, "contents")
    # a segment that occurs twice as a whole is repeated from end to end
    end = (F.col("start") + F.col("size") + length - 1).cast("long")
    whole = segments.join(contents.where("n > 1").select("anchor", "content"), ["anchor", "content"], "left_semi").select(
        *mine, F.array(F.struct(F.col("start").cast("long").alias("start"), end.alias("end"))).alias("spans"))
    whole = work.write(whole, "whole")
    # one copy of each different segment of an anchor is compared with the others
    kinds = work.write(contents.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1"), "kinds")
    wanted = work.write(contents.join(kinds, "anchor").select(
        "content", "place.*", F.expr("content ^ shiftleft(cast(place.start as bigint), 24)").alias("at")), "wanted")
    places = _filter_of(wanted.select("at"), wanted.count())
    parts = texts.select(*mine, F.explode(_segments(F.col("text"), length, shared, places)).alias("s")).select(*mine, "s.*")
    parts = work.write(parts.join(wanted.drop("at"), [*mine, "content", "start"], "left_semi"), "parts")
    work.drop("anchors", "segments", "contents", "wanted")
    common = work.write(kinds.where(F.col("kinds") > SORTED_KINDS).select("anchor"), "common")
    found = (_sort_segments(parts.join(common, "anchor", "left_anti"), length)
             .union(_hash_passages(parts.join(common, "anchor", "left_semi"), length)))
    spans = whole.union(found).where(F.size("spans") > 0)
    spans = work.write(spans.groupBy(*mine).agg(F.flatten(F.collect_list("spans")).alias("spans")), "spans")
    work.drop("parts", "kinds", "whole", "common")
    return spans


def remove_repeats(docs: DataFrame, *, key: str = "doc_id", text: str = "text", length: int = 200) -> DataFrame:
    """``key``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` (the bytes left) of each document."""
    if length < 2 * ANCHOR_BYTES:
        raise ValueError(f"passages of {2 * ANCHOR_BYTES} bytes or more can be found")
    # rows with equal key and text get one number, and one result
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.xxhash64(key, text).alias("row"), F.hash(text, key).alias("more"))
    found = repeated_spans(texts.select("row", "more", "text"), length)

    def cut(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, spans in batches:
            rows = []
            for text, given in zip(texts, spans):
                raw, at, removed, count, kept = (text.as_py() or "").encode("utf-8", "surrogatepass"), 0, 0, 0, []
                for span in sorted(given.as_py() or [], key=lambda s: s["start"]):
                    if span["start"] > at or not count:
                        kept.append(raw[at:span["start"]])
                        count += 1
                        at = span["start"]
                    removed += max(0, span["end"] - at)
                    at = max(at, span["end"])
                rows.append({"n_bytes": len(raw), "n_removed": removed, "n_spans": count, "kept": b"".join([*kept, raw[at:]])})
            yield pa.array(rows, pa.struct([("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()),
                                            ("kept", pa.binary())]))

    left = F.arrow_udf(cut, "struct<n_bytes:long,n_removed:long,n_spans:long,kept:binary>")("text", "spans")
    return texts.join(found, ["row", "more"], "left").select(F.col("key").alias(key), left.alias("left")).select(key, "left.*")
