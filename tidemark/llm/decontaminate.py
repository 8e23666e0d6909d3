"""Benchmark decontamination with an FM-index per block of training texts.

The phrases to find are windows of consecutive benchmark words. Each task cuts its texts into
blocks, indexes a block's words (suffix array, Burrows-Wheeler transform, wavelet tree), searches
all phrases backwards through the tree's ranks, and finds where they occur from sampled suffix
positions. Overlapping occurrences merge into spans to remove.

Only runs of benchmark words that are as long as the shortest phrase can hold one, so only those
runs enter the index, each closed by a stop of its own. Texts are never shuffled, and a block is
indexed in bounded memory whatever the partition's size.

The benchmark goes to the tasks in parts of bounded size; each part is one pass over the texts.

Defined results: a null text has no words; a null or empty benchmark text holds no phrase; a
repeated item counts once; an item with a null id marks words but is not listed.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.texts import blocks_of_texts
from tidemark.session import new_run_dir
from tidemark.sources.tables import write_table

#: Benchmark text that one pass over the documents searches for.
PASS_BYTES = 16_000_000

#: Every how many positions of the indexed words a suffix position is kept.
SAMPLED = 8

#: Lower-cases A-Z and blanks every ASCII character that is no letter or digit.
_WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32
                    for c in range(256))


def words_of(text: str | None) -> list[bytes]:
    """The words of a text: runs of ASCII letters and digits and all other characters from 128 on."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split()


class Phrases:
    """The distinct word windows of a set of benchmark items."""

    def __init__(self, items: Sequence[tuple[str | None, str | None]], window: int):
        self.ids: dict[bytes, int] = {}
        found: dict[tuple[int, ...], set[str]] = {}
        for item, text in items:
            words = [self.ids.setdefault(w, len(self.ids) + 1) for w in words_of(text)]
            for i in range(max(1, len(words) - window + 1) if words else 0):
                found.setdefault(tuple(words[i:i + window]), set()).update([item] if item is not None else [])
        self.items = list(found.values())
        self.lengths = np.array([len(p) for p in found], np.int64)
        self.shortest = int(self.lengths.min()) if found else 0
        self.words = np.zeros((len(found), window), np.int64)  # each phrase ends in the last column
        for row, phrase in enumerate(found):
            self.words[row, window - len(phrase):] = phrase


def suffix_order(symbols: np.ndarray, stops: int) -> np.ndarray:
    """The suffixes of ``symbols`` in order. The lowest ``stops`` symbols occur once each and one
    of them stands last, so a comparison never runs past the end.

    Prefix doubling: suffixes ordered by their first n symbols are ordered by 2n next, and only
    those still tied take part.
    """
    counts = np.bincount(symbols)
    rank = (np.cumsum(counts) - counts)[symbols]
    tied = np.flatnonzero(counts[symbols] > 1)
    step = 1
    while len(tied):
        first, second = rank[tied], rank[tied + step]
        order = np.lexsort((second, first))
        tied, first, second = tied[order], first[order], second[order]
        at = np.arange(len(tied))
        new_first = np.concatenate(([True], first[1:] != first[:-1]))
        new = new_first | np.concatenate(([True], second[1:] != second[:-1]))
        group = np.maximum.accumulate(np.where(new, at, 0))
        rank[tied] = first + group - np.maximum.accumulate(np.where(new_first, at, 0))
        alone = new & np.concatenate((new[1:], [True]))
        tied = tied[~alone]
        step *= 2
    order = np.empty(len(symbols), np.int64)
    order[rank] = np.arange(len(symbols))
    return order


class WaveletTree:
    """How often a symbol occurs before a position, from one bit of the symbols per level."""

    def __init__(self, symbols: np.ndarray):
        self.levels = []
        for bit in range(int(symbols.max(initial=1)).bit_length() - 1, -1, -1):
            set_bits = (symbols >> bit & 1).astype(bool)
            ones = np.zeros(len(symbols) + 1, np.int32)
            np.cumsum(set_bits, out=ones[1:])
            self.levels.append((bit, ones, len(symbols) - int(ones[-1])))
            symbols = np.concatenate((symbols[~set_bits], symbols[set_bits]))

    def rank(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        starts = np.zeros_like(ends)
        for bit, ones, zeros in self.levels:
            right = (symbols >> bit & 1).astype(bool)
            starts, ends = (np.where(right, zeros + ones[x], x - ones[x]) for x in (starts, ends))
        return ends - starts


class FMIndex:
    """A full-text index over a sequence of words in which stops (0) part the runs."""

    def __init__(self, words: np.ndarray):
        stop = words == 0
        stops = int(stop.sum())
        symbols = np.where(stop, np.cumsum(stop) - 1, words + stops - 1)
        order = suffix_order(symbols, stops)
        self.before = words[order - 1]  # the word before each suffix: the transform of the text
        self.tree = WaveletTree(self.before)
        counts = np.bincount(words, minlength=2)
        self.first = np.cumsum(counts) - counts  # where the suffixes of each word begin
        sampled = (order % SAMPLED == 0) | (self.before == 0)
        self.kept = np.where(sampled, order, -1)

    def find(self, phrases: Phrases) -> tuple[np.ndarray, np.ndarray]:
        """All occurrences: the number of the phrase, and the position of its first word."""
        alive = np.arange(len(phrases.words))
        low, high = np.zeros(len(alive), np.int64), np.full(len(alive), len(self.before))
        ended = []
        for column in range(phrases.words.shape[1] - 1, -1, -1):
            word = phrases.words[alive, column]
            over = word == 0
            ended.append((alive[over], low[over], high[over]))
            alive, low, high, word = alive[~over], low[~over], high[~over], word[~over]
            known = word < len(self.first)
            alive, low, high, word = alive[known], low[known], high[known], word[known]
            low, high = (self.first[word] + self.tree.rank(word, x) for x in (low, high))
            some = low < high
            alive, low, high = alive[some], low[some], high[some]
        phrase, low, high = map(np.concatenate, zip(*ended, (alive, low, high)))
        size = high - low
        rows = np.repeat(low - (np.cumsum(size) - size), size) + np.arange(size.sum())
        return np.repeat(phrase, size), self._locate(rows)

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffixes: walk back word by word to a kept position."""
        positions, steps = self.kept[rows], 0
        waiting = np.flatnonzero(positions < 0)
        rows = rows[waiting]
        while len(waiting):
            word = self.before[rows]
            rows = self.first[word] + self.tree.rank(word, rows)
            steps += 1
            reached = self.kept[rows] >= 0
            positions[waiting[reached]] = self.kept[rows[reached]] + steps
            waiting, rows = waiting[~reached], rows[~reached]
        return positions


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping or touching spans (start, end) as one each."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def hits_in(texts: list[str | None], phrases: Phrases) -> list[tuple[int, list[tuple[int, int]], list[str]]]:
    """For each text: its number of words, merged spans of words inside phrases, and the items."""
    lengths, runs, offsets = [], [], []
    for text in texts:
        words = words_of(text)
        lengths.append(len(words))
        if not phrases.shortest:
            continue
        ids = np.fromiter(map(phrases.ids.get, words, repeat(0)), np.int64, len(words))
        edges = np.flatnonzero(np.diff(np.concatenate(([0], ids != 0, [0])))).reshape(-1, 2)
        for start, end in edges[edges[:, 1] - edges[:, 0] >= phrases.shortest]:
            runs += [ids[start:end], np.zeros(1, np.int64)]
            offsets.append((len(lengths) - 1, start, end - start + 1))
    spans: list[list[tuple[int, int]]] = [[] for _ in texts]
    items: list[set[str]] = [set() for _ in texts]
    if runs:
        phrase, position = FMIndex(np.concatenate(runs)).find(phrases)
        owner, start, size = np.array(offsets).T
        begin = np.cumsum(size) - size
        run = np.searchsorted(begin, position, "right") - 1
        first = position - begin[run] + start[run]
        for text, p, a in zip(owner[run].tolist(), phrase.tolist(), first.tolist()):
            spans[text].append((a, a + int(phrases.lengths[p])))
            items[text] |= phrases.items[p]
    return [(n, merged(s), sorted(i)) for n, s, i in zip(lengths, spans, items)]


HITS = "struct<n_words:long,spans:array<struct<start:int,end:int>>,items:array<string>,left:string>"
_HITS_ARROW = pa.struct([("n_words", pa.int64()),
                         ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                         ("items", pa.list_(pa.string())), ("left", pa.string())])


def _search(part: Broadcast, text: Column, earlier: Column) -> Column:
    """The hits of one part of the benchmark, joined with those of earlier parts."""

    def search(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, before in batches:
            hits = [h for block in blocks_of_texts(texts) for h in hits_in(block, part.value)]
            rows = []
            for text, (n, spans, items), old in zip(texts, hits, before):
                if old.is_valid:
                    old = old.as_py()
                    spans = merged(spans + [(s["start"], s["end"]) for s in old["spans"]])
                    items = sorted({*items, *old["items"]})
                rows.append({"n_words": n, "spans": [{"start": a, "end": b} for a, b in spans], "items": items,
                             "left": without_spans(text.as_py(), spans) if spans else None})
            yield pa.array(rows, _HITS_ARROW)

    return F.arrow_udf(search, HITS)(text, earlier)


def _parts(benchmark: DataFrame, item: str, text: str, window: int) -> Iterator[Broadcast]:
    """The benchmark's phrases in parts of bounded size."""
    part, size, given = [], 0, 0
    for row in benchmark.select(F.col(item).cast("string"), F.col(text)).toLocalIterator():
        part.append(tuple(row))
        size += len(row[1] or "")
        if size >= PASS_BYTES:
            yield benchmark.sparkSession.sparkContext.broadcast(Phrases(part, window))
            part, size, given = [], 0, given + 1
    if part or not given:
        yield benchmark.sparkSession.sparkContext.broadcast(Phrases(part, window))


def find_benchmark_hits(docs: DataFrame, benchmark: DataFrame, *, text: str = "text", item: str = "item_id",
                        item_text: str = "text", window: int = 10, hits: str = "benchmark_hits") -> DataFrame:
    """``docs`` with a struct column ``hits``: the number of words, the spans of words (end
    exclusive) that lie inside a phrase of ``window`` benchmark words, the items concerned, and what
    is left of the text without those spans (null where there are none).

    An item of fewer words is one phrase.
    """
    found, passes = F.lit(None).cast(HITS), 0
    for part in _parts(benchmark, item, item_text, window):
        if passes:  # a stored pass frees the workers of the earlier part
            docs = write_table(docs, new_run_dir(docs.sparkSession, "benchmark-pass"))
            found = F.col(hits)
        docs = docs.withColumn(hits, _search(part, F.col(text), found))
        passes += 1
    return docs


def without_spans(text: str, spans: list[tuple[int, int]]) -> str:
    """The text without the given spans of words; what follows a removed span starts a new line."""
    raw = text.encode("utf-8", "surrogatepass")
    inside = np.frombuffer(raw.translate(_WORD_BYTES), np.uint8) != 32
    starts, ends = np.flatnonzero(np.diff(np.concatenate(([0], inside, [0])))).reshape(-1, 2).T
    out, at = [], 0
    for first, end in spans:
        out.append(raw[at:starts[first]])
        at = ends[end - 1]
    return b"\n".join([*out, raw[at:]]).decode("utf-8", "surrogatepass")
