"""BPE vocabularies read from a tokenizer file, and the state that encodes a word prefix by prefix.

A merge-ranked BPE encoding has a property that both users of this module rest on: a sequence
of tokens is the encoding of its text exactly when every two neighbours are *stable*, that is,
when no merge would have joined a part at the end of the left token with a part at the start of
the right one before those parts were absorbed. So the encoding of a prefix is known from its
last token alone: the last token of ``w[:i]`` is the one vocabulary entry ``t`` ending at ``i``
that is stable after the last token of ``w[:i - len(t)]``.
"""

from __future__ import annotations

import functools
import json
import re
import sys
import unicodedata

NEVER = float("inf")


def _byte_letters() -> dict[str, int]:
    """The printable stand-ins that byte-level vocabularies use for the 256 bytes."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


#: Letters (L) and numbers (N) of Unicode 16 that Python's own tables don't have yet: first and last code points.
NEWER = {
    "L": [(0x1C89, 0x1C8A), (0xA7CB, 0xA7CD), (0xA7DA, 0xA7DC), (0x105C0, 0x105F3), (0x10D4A, 0x10D65), (0x10D6F, 0x10D85),
          (0x10EC2, 0x10EC4), (0x11380, 0x11389), (0x1138B, 0x1138B), (0x1138E, 0x1138E), (0x11390, 0x113B5), (0x113B7, 0x113B7),
          (0x113D1, 0x113D1), (0x113D3, 0x113D3), (0x11BC0, 0x11BE0), (0x13460, 0x143FA), (0x16100, 0x1611D), (0x16D40, 0x16D6C),
          (0x18CFF, 0x18CFF), (0x1E5D0, 0x1E5ED), (0x1E5F0, 0x1E5F0)],
    "N": [(0x10D40, 0x10D49), (0x116D0, 0x116E3), (0x11BF0, 0x11BF9), (0x16130, 0x16139), (0x16D70, 0x16D79), (0x1CCF0, 0x1CCF9),
          (0x1E5F1, 0x1E5FA)],
}


@functools.cache
def char_class(first_letter: str, last: int) -> str:
    """A regular-expression character set of the code points up to ``last`` of one Unicode major
    category."""
    spans, start = [], None
    newer = {c for first, end in NEWER.get(first_letter, []) for c in range(first, end + 1)}
    for c in range(last + 2):
        inside = c <= last and (unicodedata.category(chr(c))[0] == first_letter or c in newer)
        if inside and start is None:
            start = c
        elif not inside and start is not None:
            spans.append((start, c - 1))
            start = None
    return "".join(f"\\U{a:08x}-\\U{b:08x}" for a, b in spans)


WHITE_SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"


BEYOND_16_BITS = re.compile("[\U00010000-\U0010ffff]")


@functools.cache
def word_pattern(kind: str, last: int) -> re.Pattern:
    """How a vocabulary cuts text into words: ``spaced`` keeps white space, ``bare`` drops it.

    The pattern is right for texts whose code points end at ``last``; smaller sets match faster.
    """
    letter, number, white = char_class("L", last), char_class("N", last), WHITE_SPACE
    short = "'(?:[stmd]|re|ve|ll)"
    if kind == "spaced":
        return re.compile(f"{short}| ?[{letter}]+| ?[{number}]+| ?[^{white}{letter}{number}]+"
                          f"|[{white}]+(?![^{white}])|[{white}]+")
    return re.compile(f"{short}|[{letter}]+|[{number}]|[^{white}{letter}{number}]+")


#: Tokens are looked up by their last bytes, which say what lengths to try.
ENDING = 4
#: Pairs of tokens whose stability is remembered; beyond that it is found anew.
REMEMBERED_PAIRS = 200_000
SHORT = (3, 2, 1)


def _lengths_by_ending(tokens: dict[bytes, int]) -> dict[bytes, tuple[int, ...]]:
    """For each ending of ``ENDING`` bytes, the lengths of the tokens that have it, longest first."""
    found: dict[bytes, set[int]] = {}
    for token in tokens:
        if len(token) >= ENDING:
            found.setdefault(token[-ENDING:], set(SHORT)).add(len(token))
    return {ending: tuple(sorted(lengths, reverse=True)) for ending, lengths in found.items()}


class Vocabulary:
    """Tokens, merge ranks and special tokens of a byte-level BPE tokenizer file.

    ``inner`` maps the bytes of a token inside a word to its id; ``final`` does so for tokens
    that end a word (the same map where the vocabulary marks no word ends).
    """

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        model, letters = spec["model"], _byte_letters()
        self.suffix = model.get("end_of_word_suffix") or ""
        self.names = {i: t for t, i in model["vocab"].items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.names |= {i: t for t, i in self.special.items()}
        self.lower_case = spec["normalizer"] is not None
        self.kind = "bare" if self.suffix else "spaced"
        self.special_split = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None

        def raw(token: str) -> bytes:
            return bytes(letters[c] for c in token)

        self.inner: dict[bytes, int] = {}
        self.final: dict[bytes, int] = {} if self.suffix else self.inner
        for token, i in model["vocab"].items():
            if self.suffix and token.endswith(self.suffix) and len(token) > len(self.suffix):
                self.final[raw(token[: -len(self.suffix)])] = i
            elif token not in self.special:
                self.inner[raw(token)] = i
        self.inner_lengths, self.final_lengths = map(_lengths_by_ending, (self.inner, self.final))
        self.ranks: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        cut = len(self.suffix)
        for rank, merge in enumerate(model["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            whole = model["vocab"][left + right]
            a, b = model["vocab"][left], model["vocab"][right]
            self.ranks[a, b] = rank
            self.parts.setdefault(whole, (rank, a, b))
        assert cut == 0 or self.final
        self._stable: dict[tuple[int, int], bool] = {}
        self._edges: dict[tuple[int, int], list[tuple[int, float]]] = {}

    def words(self, text: str) -> list[str]:
        """The words that are encoded each for itself."""
        last = 0x7F if text.isascii() else sys.maxunicode if BEYOND_16_BITS.search(text) else 0xFFFF
        return word_pattern(self.kind, last).findall(text)

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """The parts that ``token`` had at its start (side 1) or end (side 2) while it was built,
        each with the rank of the merge that absorbed it."""
        known = self._edges.get((token, side))
        if known is None:
            known = self._edges[token, side] = [(token, NEVER)]
            while token in self.parts:
                absorbed, *halves = self.parts[token]
                token = halves[side - 1]
                known.append((token, absorbed))
        return known

    def stable(self, left: int, right: int) -> bool:
        """Whether the two tokens stay apart when their joined text is encoded."""
        known = self._stable.get((left, right))
        if known is None:
            known = True
            for a, a_until in self._edge(left, 2):
                for b, b_until in self._edge(right, 1):
                    rank = self.ranks.get((a, b), NEVER)
                    if rank < a_until and rank <= b_until and rank != NEVER:
                        known = False
            if len(self._stable) >= REMEMBERED_PAIRS:
                self._stable.clear()
            self._stable[left, right] = known
        return known

    def extend(self, word: bytes, upto: int, last: list[int], starts: list[int], final: bool = False) -> None:
        """Carry the state of a prefix on to the prefix of ``upto`` bytes.

        ``last[i]`` is the last token of the encoding of ``word[:i]`` and ``starts[i]`` where it
        starts; both hold the prefixes known so far. ``final`` says that the word ends at ``upto``.
        """
        tokens = self.final if final else self.inner
        lengths = self.final_lengths if final else self.inner_lengths
        stable = self._stable
        for end in range(len(last), upto + 1):
            for length in lengths.get(word[max(0, end - ENDING):end], SHORT):
                start = end - length
                if start < 0 or (token := tokens.get(word[start:end])) is None:
                    continue
                if start == 0 or ((known := stable.get((last[start], token))) is None
                                  and self.stable(last[start], token)) or known:
                    last.append(token)
                    starts.append(start)
                    break
            else:
                raise ValueError(f"no token of the vocabulary ends {word[:end]!r}")
