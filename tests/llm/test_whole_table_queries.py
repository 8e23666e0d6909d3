"""The whole-table queries against plain Python, on tables with nulls and repeated rows."""

from __future__ import annotations

import base64
import hashlib
import os
import re
import struct
import zlib
from collections import Counter

import pytest
import xxhash
from tokenizers import Tokenizer

from tidemark.llm import queries
from tidemark.llm.bpe import TrieEncoder
from tidemark.llm.token_counts import PrefixCounter


@pytest.fixture(scope="module")
def odd(data_dir) -> str:
    return f"{data_dir}/odd"


@pytest.fixture(scope="module")
def documents(spark, odd) -> list[tuple[int, str]]:
    return [(r.doc_id, r.text or "") for r in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()]


def _lower(text: str) -> str:
    return re.sub("[A-Z]", lambda c: c[0].lower(), text)


def test_benchmark_contamination(spark, odd, documents):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows: dict[tuple, set] = {}
    for r in spark.read.parquet(f"{odd}/benchmark.parquet").collect():
        words = word.findall(_lower(r.text or ""))
        for i in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[i:i + 10]), set()).update({str(r.item_id)} - {"None"})
    sizes, wanted = {len(w) for w in windows}, Counter()
    for key, text in documents:
        words, hit, items = word.findall(_lower(text)), set(), set()
        for size in sizes:
            for i in range(len(words) - size + 1):
                if (found := windows.get(tuple(words[i:i + size]))) is not None:
                    hit.update(range(i, i + size))
                    items |= found
        wanted[key, len(words), len(hit), len(items), hashlib.sha256(",".join(sorted(items)).encode()).hexdigest(), bool(hit)] += 1
    assert Counter(map(tuple, queries.benchmark_contamination(spark, odd).collect())) == wanted


def test_near_duplicates(spark, odd, documents):
    prints = []
    for _, text in documents:
        words = re.findall(r"[^\x20\x09-\x0D]+", _lower(text))
        shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    group, different = {p: min(k for (k, _), q in zip(documents, prints) if q == p) for p in set(prints)}, sorted(set(prints))
    links = [(a, b) for i, a in enumerate(different) for b in different[:i] if (a ^ b).bit_count() <= 2]
    for _ in different:  # as often as the longest chain could need
        before = dict(group)
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
        if before == group:
            break
    got = Counter((r.doc_id, r.fingerprint, r.component_id) for r in queries.near_duplicates(spark, odd).collect())
    assert got == Counter((k, f"{p:016x}", group[p]) for (k, _), p in zip(documents, prints))


def test_plain_secrets(spark, odd, documents):
    kinds = {"assign": (re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 12),
             "access": (re.compile("(AKIA[A-Z0-9]+)"), 18), "hex": (re.compile("([0-9a-f]+)"), 16)}
    wanted = Counter()
    for key, text in documents:
        spans = [(m.start(1) if kind != "assign" else m.start(), number, kind, m) for number, (kind, (pattern, least)) in enumerate(kinds.items())
                 for m in pattern.finditer(text) if len(m[1]) >= least]
        listed = ",".join(f"{kind}:{m.start()}:{m.end()}" for _, _, kind, m in sorted(spans, key=lambda s: s[:2]))
        wanted[key, *(sum(s[2] == kind for s in spans) for kind in kinds), hashlib.sha256(listed.encode()).hexdigest()] += 1
    assert Counter(tuple(r)[:5] for r in queries.secret_spans(spark, odd).collect()) == wanted


def test_shards(spark, odd, documents):
    rows = queries.document_shards(spark, odd).collect()
    assert Counter((r.doc_id, r["size"], r.text_crc32) for r in rows) == Counter((k, len(t.encode()) + 1, zlib.crc32(t.encode())) for k, t in documents)
    assert all(r.grown_shard in (r.shard, queries.SHARDS) and 0 <= r.shard < queries.SHARDS for r in rows)
    for shard in range(queries.SHARDS):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))


def test_archived_pages(spark, odd):
    pages = [(r.page_id, (r.html or "").encode()) for r in spark.read.parquet(f"{odd}/pages.parquet").collect()]
    last: dict[bytes, int] = {}
    for key, payload in pages:
        last[payload] = max(key, last.get(payload, key))
    rows = {(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in queries.archived_pages(spark, odd).collect()}
    assert rows == {(k, len(p), base64.b32encode(hashlib.sha1(p).digest()).decode(), *(("response", None) if last[p] == k else ("revisit", last[p])))
                    for k, p in pages}


def test_tokens(spark, odd, documents):
    folder = os.environ["TOKENIZER_DIR"]
    counter, coder = (Tokenizer.from_file(f"{folder}/{name}") for name in ("byte_bpe_50k.json", "word_bpe_49k.json"))
    coder.no_truncation()
    coder.no_padding()
    totals, codes = Counter(), Counter()
    for key, text in documents:
        n = len(counter.encode(text, add_special_tokens=False).ids)
        totals[key, len(text.encode()), n, n > 512] += 1
        ids = coder.encode(text, add_special_tokens=False).ids
        back = coder.decode(ids, skip_special_tokens=False)
        codes[key, len(ids), hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest(), hashlib.sha256(back.encode()).hexdigest()] += 1
    assert Counter(tuple(r)[:4] for r in queries.token_counts(spark, odd).collect()) == totals
    assert Counter(map(tuple, queries.encoded_documents(spark, odd).collect())) == codes


def test_every_letter_is_cut_and_coded_as_the_library_does():
    folder = os.environ["TOKENIZER_DIR"]
    blocks = [range(0x80, 0x3400), range(0xA000, 0xAC00), range(0xF900, 0x11C00), range(0x13000, 0x14500), range(0x16000, 0x18D00, 3), range(0x1CC00, 0x1FC00)]
    texts = [f"a{chr(c)}b 1{chr(c)}2 {chr(c)}" for block in blocks for c in block]
    sources = {}
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        with open(f"{folder}/{name}", encoding="utf-8") as f:
            sources[name] = f.read()
    counts = [total for total, _ in PrefixCounter(sources["byte_bpe_50k.json"]).totals_of(texts)]
    assert counts == [len(e.ids) for e in Tokenizer.from_str(sources["byte_bpe_50k.json"]).encode_batch(texts)]
    library = Tokenizer.from_str(sources["word_bpe_49k.json"])
    library.no_truncation()
    library.no_padding()
    coded = [list(ids) for ids in TrieEncoder(sources["word_bpe_49k.json"]).encode(texts)]
    assert coded == [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
