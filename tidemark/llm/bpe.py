"""BPE encoding and decoding of whole texts by a depth-first walk over a trie of distinct words.

The distinct words of a block of texts are inserted into a trie. The walk carries, for each
node on the path from the root, the last token of the encoding of the prefix that the node
stands for, so a prefix shared by many words is encoded once. A word's ids are read off by
following last tokens back from its end.

Defined results: a null text counts as empty and has no tokens; strings of special tokens
inside a text become their special id; texts of any length are handled whole, since the trie is
built per block of bounded size and the ids of known words are remembered.
"""

from __future__ import annotations

import functools
import hashlib
import os
import re
import unicodedata
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.texts import WORD_BLOCK_BYTES, blocks_of_texts, broadcast_file
from tidemark.llm.vocabulary import Vocabulary

#: Words whose ids a worker remembers; beyond that it forgets all of them and starts again.
REMEMBERED_WORDS = 150_000


def walk_trie(vocabulary: Vocabulary, words: list[bytes]) -> Iterator[tuple[bytes, list[int]]]:
    """Each distinct word with its token ids.

    Sorted words are the leaves of their trie in depth-first order: between two neighbours the
    walk goes up to the node of their common prefix and down again, so only the path is held.
    """
    last, starts, path = [-1], [0], b""
    for word in sorted(words):
        shared = len(os.path.commonprefix((path, word[:-1])))
        del last[shared + 1:], starts[shared + 1:]
        path = word[:-1]
        vocabulary.extend(word, len(path), last, starts)
        vocabulary.extend(word, len(word), last, starts, final=True)
        ids, at = [], len(word)
        while at:
            ids.append(last[at])
            at = starts[at]
        yield word, ids[::-1]


#: Capital letters that Python's own tables don't have yet: first and last code point, and how far on the small letter is.
NEWER_CAPITALS = [(0x1C89, 0x1C89, 1), (0xA7CB, 0xA7CB, -42343), (0xA7CC, 0xA7CC, 1), (0xA7CE, 0xA7CE, 1), (0xA7D2, 0xA7D2, 1), (0xA7D4, 0xA7D4, 1),
                  (0xA7DA, 0xA7DA, 1), (0xA7DC, 0xA7DC, -42561), (0x10D50, 0x10D65, 32), (0x16EA0, 0x16EB8, 27)]
_SMALL = {chr(c): chr(c + on) for first, last, on in NEWER_CAPITALS for c in range(first, last + 1)}
_CAPITAL = re.compile(f"[{''.join(_SMALL)}]")


class TrieEncoder:
    """Encodes and decodes texts with one vocabulary."""

    def __init__(self, tokenizer_json: str):
        self.vocabulary = Vocabulary(tokenizer_json)
        self.known: dict[str, bytes] = {}

    def _prepare(self, text: str) -> str:
        if not self.vocabulary.lower_case:
            return text
        if not text.isascii():
            # a capital sigma becomes the same small letter wherever it stands
            text = _CAPITAL.sub(lambda c: _SMALL[c[0]], unicodedata.normalize("NFC", text).replace("Σ", "σ"))
        return text.lower()

    def _pieces(self, text: str) -> list[list[str] | int]:
        """Words of the text, broken at special tokens, which stand as their ids."""
        v, out = self.vocabulary, []
        parts = v.special_split.split(text) if v.special_split and "<|" in text else [text]
        for part in parts:
            out.append(v.special[part] if part in v.special else v.words(self._prepare(part)))
        return out

    def encode(self, texts: list[str | None]) -> list[array]:
        """Token ids of each text, as unsigned 32-bit integers."""
        pieces = [self._pieces(t or "") for t in texts]
        words = set().union(*(part for p in pieces for part in p if isinstance(part, list)))
        new = words.difference(self.known)
        if len(self.known) + len(new) > REMEMBERED_WORDS:
            self.known, new = {}, words
        by_bytes = {w.encode("utf-8", "surrogatepass"): w for w in new}
        for raw, ids in walk_trie(self.vocabulary, list(by_bytes)):
            self.known[by_bytes[raw]] = array("I", ids).tobytes()
        out = []
        for p in pieces:
            ids = array("I")
            for part in p:
                if isinstance(part, int):
                    ids.append(part)
                else:
                    ids.frombytes(b"".join(map(self.known.__getitem__, part)))
            out.append(ids)
        return out

    def decode(self, ids: array) -> str:
        """The text of the ids; a vocabulary with word ends joins its tokens with blanks."""
        v = self.vocabulary
        if v.suffix:
            return " ".join(map(v.names.__getitem__, ids))
        raw = {i: t for t, i in v.inner.items()} | {i: t.encode() for t, i in v.special.items()}
        return b"".join(map(raw.__getitem__, ids)).decode("utf-8", "replace")


@functools.lru_cache(maxsize=1)
def worker_encoder(tokenizer_json: str) -> TrieEncoder:
    """The encoder of this process: the next task in the same worker takes it over, with the words it knows."""
    return TrieEncoder(tokenizer_json)


CODED = "n_tokens long, ids_sha256 string, decoded_sha256 string"


def coded_digests(spark: SparkSession, text: Column | str, tokenizer_path: str) -> Column:
    """A struct per text: token count, digest of the ids (little-endian unsigned 32-bit
    integers), and digest of the text decoded from them."""
    source = broadcast_file(tokenizer_path, spark)

    def code(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = worker_encoder(source.value)
        for texts in batches:
            rows = []
            for block in blocks_of_texts(texts, WORD_BLOCK_BYTES):
                for ids in encoder.encode(block):
                    decoded = encoder.decode(ids)
                    rows.append((len(ids), hashlib.sha256(ids.tobytes()).hexdigest(),
                                 hashlib.sha256(decoded.encode("utf-8")).hexdigest()))
            count, of_ids, of_text = map(list, zip(*rows)) if rows else ([], [], [])
            yield pa.StructArray.from_arrays(
                [pa.array(count, pa.int64()), pa.array(of_ids, pa.string()), pa.array(of_text, pa.string())],
                ["n_tokens", "ids_sha256", "decoded_sha256"])

    return F.arrow_udf(code, CODED)(text)


def token_ids(spark: SparkSession, text: Column | str, tokenizer_path: str) -> Column:
    """The token ids of each text as an array of integers."""
    source = broadcast_file(tokenizer_path, spark)

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = worker_encoder(source.value)
        for texts in batches:
            rows = [np.frombuffer(ids, np.int32) for block in blocks_of_texts(texts, WORD_BLOCK_BYTES)
                    for ids in encoder.encode(block)]
            ends = np.cumsum([0, *map(len, rows)]).astype(np.int32)
            yield pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int32), *rows])))

    return F.arrow_udf(encode, "array<int>")(text)
