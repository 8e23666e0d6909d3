"""Exact token counts of every prefix of a text, by dynamic programming over prefixes.

For a word, the count of a prefix is one more than the count of the prefix that its last token
leaves. For a text, the counts of its words add up. The stored counts answer how many tokens a
text has, whether it keeps to a budget, and where to cut it, without encoding anything again.

Defined results: a null text counts as empty (0 tokens, nothing to cut); a special token's string
inside a text is one token; texts of any length are counted whole.
"""

from __future__ import annotations

import functools
from array import array
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.texts import WORD_BLOCK_BYTES, blocks_of_texts, broadcast_file
from tidemark.llm.vocabulary import Vocabulary

#: Words whose prefix counts a worker remembers; beyond that it starts again.
REMEMBERED_WORDS = 150_000


class PrefixCounter:
    """Prefix token counts with one vocabulary that keeps white space (no word-end marks)."""

    def __init__(self, tokenizer_json: str):
        self.vocabulary = Vocabulary(tokenizer_json)
        if self.vocabulary.suffix:
            raise ValueError("prefix counts need a vocabulary without word ends")
        self.totals: dict[str, int] = {t: 1 for t in self.vocabulary.special}

    def word_counts(self, word: str) -> array:
        """The token count after each character of one word, starting with 0."""
        raw, last, starts = word.encode(), [-1], [0]
        self.vocabulary.extend(raw, len(raw), last, starts)
        counts = array("I", [0])
        for start in starts[1:]:
            counts.append(counts[start] + 1)
        if len(raw) == len(word):
            return counts
        return array("I", [0, *(counts[end] for end in accumulate(len(c.encode()) for c in word))])

    def words(self, text: str) -> list[str]:
        v = self.vocabulary
        if "<|" not in text:
            return v.words(text)
        return [w for part in v.special_split.split(text) for w in ([part] if part in v.special else v.words(part))]

    def learn(self, words: set[str]) -> None:
        """Remember the total of each word: sorted, so that a common start is counted once."""
        new = words.difference(self.totals)
        if len(self.totals) + len(new) > REMEMBERED_WORDS:
            self.totals = {t: 1 for t in self.vocabulary.special}
            new = words.difference(self.totals)
        last, starts, counts, path = [-1], [0], [0], b""
        for raw, word in sorted((w.encode(), w) for w in new):
            shared, most = 0, min(len(path), len(raw))
            while shared < most and path[shared] == raw[shared]:
                shared += 1
            del last[shared + 1:], starts[shared + 1:], counts[shared + 1:]
            self.vocabulary.extend(raw, len(raw), last, starts)
            for start in starts[shared + 1:]:
                counts.append(counts[start] + 1)
            self.totals[word] = counts[-1]
            path = raw

    def totals_of(self, texts: list[str | None]) -> list[tuple[int, list[str]]]:
        """Each text's token count, with its words."""
        words = [self.words(t or "") for t in texts]
        self.learn(set().union(*words))
        return [(sum(map(self.totals.__getitem__, w)), w) for w in words]

    def prefix_counts(self, text: str) -> array:
        """The token count of ``text[:i]``, encoded alone, for every i from 0 to its length."""
        return self._counts_of(self.words(text))

    def _counts_of(self, words: list[str]) -> array:
        out, before, blank_from, blanks = array("I", [0]), 0, 0, ""
        for k, word in enumerate(words):
            if word in self.vocabulary.special:
                # until it is complete, its characters belong to the ordinary words around them
                lead = "" if k and words[k - 1] in self.vocabulary.special else "".join(words[max(0, k - 2):k])
                lead = self.vocabulary.special_split.split(lead)[-1]
                start = before - self._total(lead)
                out.extend(start + self._total(lead + word[:i]) for i in range(1, len(word)))
                out.append(before + 1)
                before, blanks = before + 1, ""
                continue
            counts = self.word_counts(word)
            if word in ("'re", "'ve", "'ll"):  # a contraction cut short is a mark and a letter
                counts[2] = 2
            if word.isspace():  # a cut inside white space ends in one run of it
                blank_from, blanks = (blank_from, blanks + word) if blanks else (before, word)
                run = self.word_counts(blanks)
                out.extend(blank_from + c for c in run[len(blanks) - len(word) + 1:])
            elif blanks and word[0] == " ":
                out.append(blank_from + self.word_counts(blanks + " ")[-1])
                out.extend(before + c for c in counts[2:])
            else:
                out.extend(before + c for c in counts[1:])
            before += counts[-1]
            if not word.isspace():
                blanks = ""
        return out

    def _total(self, text: str) -> int:
        return sum(self.word_counts(w)[-1] for w in self.vocabulary.words(text))

    def longest_within(self, words: list[str], limit: int) -> int:
        """How many characters at the start of the text hold ``limit`` tokens at most.

        Counts grow from word to word, so only prefixes that end in the last words before the
        limit are compared.
        """
        before = [0, *accumulate(map(self.totals.__getitem__, words[: limit + 1]))]
        over = next((k for k, total in enumerate(before) if total > limit), len(before))
        first = max(0, over - 4)
        while first and (words[first].isspace() or words[first - 1].isspace()):
            first -= 1
        counts = self._counts_of(words[first:over])
        return sum(map(len, words[:first])) + max(i for i, c in enumerate(counts) if before[first] + c <= limit)


@functools.lru_cache(maxsize=1)
def worker_counter(tokenizer_json: str) -> PrefixCounter:
    """The counter of this process: the next task in the same worker takes it over, with the words it knows."""
    return PrefixCounter(tokenizer_json)


COUNTED = "n_tokens long, cut_at long"


def token_budget(spark: SparkSession, text: Column | str, tokenizer_path: str, limit: int) -> Column:
    """A struct per text: its token count, and after how many characters to cut it so that
    ``limit`` tokens at most remain (null where the text fits)."""
    source = broadcast_file(tokenizer_path, spark)

    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = worker_counter(source.value)
        for texts in batches:
            totals, cuts = [], []
            for block in blocks_of_texts(texts, WORD_BLOCK_BYTES):
                for total, words in counter.totals_of(block):
                    totals.append(total)
                    cuts.append(counter.longest_within(words, limit) if total > limit else None)
            yield pa.StructArray.from_arrays([pa.array(totals, pa.int64()), pa.array(cuts, pa.int64())],
                                             ["n_tokens", "cut_at"])

    return F.arrow_udf(count, COUNTED)(text)


def prefix_token_counts(spark: SparkSession, text: Column | str, tokenizer_path: str) -> Column:
    """An array per text: the exact token count of each of its prefixes, from the empty one on."""
    source = broadcast_file(tokenizer_path, spark)

    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = worker_counter(source.value)
        for texts in batches:
            yield pa.array([counter.prefix_counts(t.as_py() or "").tolist() for t in texts], pa.list_(pa.int32()))

    return F.arrow_udf(count, "array<int>")(text)
