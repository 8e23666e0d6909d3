"""Corpus operators against plain Python on small rows, odd ones included.

The credentials, insults and web pages in this file are made up for the tests.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import os
import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import components, decontaminate, nearest, secret_scan, sharding, simhash, toxicity, warc
from tidemark.llm.bpe import TrieEncoder, coded_digests
from tidemark.llm.token_counts import PrefixCounter, token_budget

TEXTS = "doc_id long, text string, key string, fp string, row string"


def texts_of(spark, texts: list[str | None]):
    """Texts with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "k", "f", None) for i, t in enumerate(texts)], TEXTS)


def folder() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.environ["TOKENIZER_DIR"]


def odd_texts(seed: int, count: int) -> list[str]:
    draw = random.Random(seed)
    parts = ["the ", "and", " ", "\n", "  ", "\t", "'s", "'re", "é", "ß", "Σ", "12", "²", "你好", "😀", "<|endoftext|>", "--", "A", "\xa0"]
    return ["".join(draw.choices(parts, k=draw.randint(0, 16))) for _ in range(count)] + ["", "a" * 5000, " " * 300]


# phrases

def test_phrases_are_found_wherever_they_stand():
    draw = random.Random(1)
    for _ in range(100):
        letters, window = "abcde"[: draw.randint(1, 5)], draw.choice([1, 2, 3, 4])
        texts = [" ".join(draw.choices(letters + "x", k=draw.randint(0, 40))) for _ in range(5)] + [None, ""]
        items = [(str(i), " ".join(draw.choices(letters, k=draw.randint(0, 7)))) for i in range(4)]
        phrases: dict[tuple, set[str]] = {}
        for item, text in items:
            words = text.encode().split()
            for i in range(max(1, len(words) - window + 1) if words else 0):
                phrases.setdefault(tuple(words[i:i + window]), set()).add(item)
        wanted = []
        for text in texts:
            words, hit, found = (text or "").encode().split(), set(), set()
            for phrase, owners in phrases.items():
                for i in range(len(words) - len(phrase) + 1):
                    if tuple(words[i:i + len(phrase)]) == phrase:
                        hit |= set(range(i, i + len(phrase)))
                        found |= owners
            wanted.append((len(words), len(hit), sorted(found)))
        got = decontaminate.hits_in(texts, decontaminate.Phrases(items, window))
        assert [(n, sum(b - a for a, b in spans), found) for n, spans, found in got] == wanted


def test_benchmark_in_several_passes_and_removal(spark, monkeypatch):
    docs = texts_of(spark, ["Keep one two three, keep", "four FIVE six", None, "", "nothing here"])
    benchmark = spark.createDataFrame([(1, "one two three"), (2, "four five six"), (2, "four five six"), (3, None)], "item_id long, text string")
    found = {}
    for size in (decontaminate.PASS_BYTES, 5):
        monkeypatch.setattr(decontaminate, "PASS_BYTES", size)
        hits = decontaminate.find_benchmark_hits(docs, benchmark, window=3)
        rows = hits.select("doc_id", "benchmark_hits.items", "benchmark_hits.left")
        found[size] = {r.doc_id: (r["items"], r["left"]) for r in rows.collect()}
        assert found[size] == {0: (["1"], "Keep \n, keep"), 1: (["2"], "\n"), 2: ([], None), 3: ([], None), 4: ([], None)}


# near duplicates

def test_links_and_trees_join_what_all_pairs_join(spark):
    draw = random.Random(3)
    seeds = [draw.getrandbits(64) for _ in range(20)]
    values = {s ^ sum(1 << b for b in draw.sample(range(64), draw.randint(0, 3))) for s in seeds for _ in range(12)} | {0, 1, 3, 7}
    frame = spark.createDataFrame([(simhash.signed(v),) for v in values], "fp long")
    leader = {v: v for v in map(simhash.signed, values)}

    def lead(v: int) -> int:
        return v if leader[v] == v else lead(leader[v])

    for a, b in combinations(values, 2):
        if (a ^ b).bit_count() <= 2:
            low, high = sorted((lead(simhash.signed(a)), lead(simhash.signed(b))))
            leader[high] = low
    groups = {r.node: r.component for r in components.connected_components(simhash.near_links(frame, 2)).collect()}
    assert {v: groups.get(v, v) for v in leader} == {v: lead(v) for v in leader}


def test_a_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(5, 5), (300, 301)], "a long, b long")
    got = {r.node: r.component for r in components.connected_components(links).collect()}
    assert got == {i: 0 for i in range(1, 201)} | {301: 300}


def test_one_row_of_each_group_stays(spark):
    docs = texts_of(spark, ["a b c d", "A  b\nc d", None, "", "other words stand here"])
    docs = docs.union(docs.where("doc_id = 0"))
    assert sorted(r.doc_id for r in simhash.one_per_group(docs).collect()) == [0, 2, 4]
    assert simhash.one_per_group(docs.limit(0)).count() == 0
    assert simhash.one_per_group(docs).columns == docs.columns


def test_one_document_of_a_group_stays_where_every_key_is_unique(spark):
    texts = ["the quick brown fox jumps", "The quick brown FOX jumps", "quite another text about boats", None, ""]
    docs = spark.createDataFrame([(i, t, "kept", i) for i, t in enumerate(texts)], "doc_id long, text string, key string, fp long")
    kept = simhash.one_per_group(docs)
    assert sorted(tuple(r) for r in kept.collect()) == [(0, texts[0], "kept", 0), (2, texts[2], "kept", 2), (3, None, "kept", 3)]


def test_scores_beyond_64_bits_count_as_the_largest(spark):
    vectors = {0: [1e30, 1.0], 1: [2e30, 0.0], 2: [-1e30, 5.0], 3: [0.5, -3.0], 4: [1e-3, 2.0], 50: [-2.0, 1e25], 6: [1e200, 0.0]}
    frame = spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<double>")
    got = [tuple(r) for r in nearest.top_k(frame, F.col("vec_id") % 50 == 0, k=3).orderBy("query_id", "rank").collect()]
    whole = {i: [int(256 * x // 1) for x in v] for i, v in vectors.items()}
    wanted = []
    for q in (0, 50):
        scores = sorted((-max(1 - 2**63, min(2**63 - 1, sum(a * b for a, b in zip(whole[q], v)))), i) for i, v in whole.items() if i != q)
        wanted += [(q, rank, i, -score) for rank, (score, i) in enumerate(scores[:3], 1)]
    assert got == wanted


# toxicity

def test_telling_words_are_learned(spark):
    draw = random.Random(4)
    words = [f"word{i}" for i in range(200)]
    rows = []
    for i in range(1500):
        text = draw.choices(words, k=60)
        rows.append((i, " ".join(text + ["meanword"] * 2 if i % 5 == 0 else text), int(i % 5 == 0)))
    docs = spark.createDataFrame(rows + [(9001, None, None), (9002, "", None)], "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(docs, docs.where("doc_id < 1000").select("doc_id", "toxic"))
    scores = toxicity.with_toxicity(docs, model).select("doc_id", "toxic", "score").collect()
    assert len(scores) == len(rows) + 2
    new = [r for r in scores if 1000 <= r.doc_id < 9000]
    assert np.mean([(r.score >= 0.5) == (r.toxic == 1) for r in new]) > 0.97
    assert all(0 <= r.score < 0.5 for r in scores if r.doc_id > 9000)
    nothing = toxicity.fit_toxicity(docs.limit(0), docs.limit(0).select("doc_id", "toxic"))
    assert 0 <= toxicity.with_toxicity(texts_of(spark, ["anything"]), nothing).first().score <= 1


def test_rare_expressions_count(spark):
    draw = random.Random(6)
    words, rows = [f"word{i}" for i in range(3000)], []
    for i in range(6000):
        text = draw.choices(words, k=50)
        if i % 6 == 0:  # each made-up insult stands in about four labelled toxic texts and nowhere else
            text[draw.randrange(50)] = text[draw.randrange(50)] = f"insult{i // 6 % 203}"
        rows.append((i, " ".join(text), int(i % 6 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(docs, docs.where("doc_id % 5 > 0").select("doc_id", "toxic"))
    new = toxicity.with_toxicity(docs.where("doc_id % 5 = 0"), model).select("toxic", "score").collect()
    assert np.mean([r.score >= 0.5 for r in new if r.toxic]) > 0.7
    assert np.mean([r.score >= 0.5 for r in new if not r.toxic]) < 0.02


def test_weights_in_several_parts_give_the_same_scores(spark, monkeypatch):
    rows = [(i, f"common w{i % 7} w{i % 11} " + ("bad awful" if i % 3 == 0 else "fine"), int(i % 3 == 0)) for i in range(90)] + [(90, None, None), (91, "", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(docs, docs.select("doc_id", "toxic"))
    whole = {r.doc_id: r.score for r in toxicity.with_toxicity(docs, model).collect()}
    monkeypatch.setattr(toxicity, "PART_WORDS", 8)
    parts = {r.doc_id: r.score for r in toxicity.with_toxicity(docs, model).collect()}
    assert parts == pytest.approx(whole) and len(whole) == 92
    one_kind = toxicity.fit_toxicity(docs, docs.where("toxic = 1").select("doc_id", "toxic"))
    assert {r.score for r in toxicity.with_toxicity(docs, one_kind).collect()} == {0.0}


def test_words_are_counted_by_themselves(spark):
    # "w94" and "w6800" are made up; their CRC-32 is equal in its lower 18 bits
    first, second = "w94", "w6800"
    rows = [(f"{first} x{i}", 1) for i in range(30)] + [(f"{second} y{i}", 0) for i in range(50)] + [(None, None)]
    counts = toxicity._count_texts(spark.createDataFrame(rows, "text string, label int"))
    got = {bytes(r.word).decode(): tuple(r)[1:] for r in counts.where("texts > 1").collect()}
    assert got == {first: (30, 0, 30), second: (0, 50, 50)}


# secrets

def test_secrets_under_layers_of_encoding():
    secret = 'password = "hunter2hunter2"'
    once = base64.b64encode(secret.encode()).decode()
    for hidden in (once, base64.b64encode(once.encode()).decode(), base64.b64encode(gzip.compress(secret.encode())).decode(),
                   "%70assword%3Dhunter2hunter2", "%2570assword%253Dhunter2hunter2", "\\u0070assword:hunter2hunter2"):
        base, spans = secret_scan.find_secrets(f"é {hidden} end")
        assert base == [] and spans == [(2, 2 + len(hidden), "assign")], hidden
    text = "AKIA" + "A" * 14 + " " + "f" * 16 + " " + "f" * 15 + " token=short"
    assert secret_scan.find_secrets(text)[0] == [(0, 18, "access"), (19, 35, "hex")]
    assert secret_scan.find_secrets(None) == ([], [])


def test_a_secret_hidden_twice_is_found_twice():
    hidden = base64.b64encode(b"password=hunter2hunter2").decode()
    spans = secret_scan.find_secrets(f"{hidden} and {hidden}")[1]
    assert spans == [(0, len(hidden), "assign"), (len(hidden) + 5, 2 * len(hidden) + 5, "assign")]


def test_compressed_data_is_read_to_its_end():
    secret, packed = b"password=hunter2hunter2", gzip.compress(b"password=hunter2hunter2")
    for data in (gzip.compress(b". " * 33_000_000 + secret), gzip.compress(b"first") + packed, gzip.compress(packed),
                 gzip.compress("é".encode() * secret_scan.WINDOW + b" " + secret)):
        hidden = base64.b64encode(data).decode()
        assert secret_scan.find_secrets(hidden)[1] == [(0, len(hidden), "assign")]
    for hidden in ("".join(f"%{b:02X}" for b in packed), "".join(f"\\x{b:02x}" for b in packed)):
        assert secret_scan.find_secrets(hidden)[1] == [(0, len(hidden), "assign")]


def test_compressed_data_inside_long_compressed_data(monkeypatch):
    monkeypatch.setattr(secret_scan, "WINDOW", 4_000)
    monkeypatch.setattr(secret_scan, "OVERLAP", 1_000)
    inner = gzip.compress(random.Random(8).randbytes(20_000) + b" password=hunter2hunter2")
    for data in (inner, base64.b64encode(inner), "".join(f"%{b:02X}" for b in inner).encode()):
        hidden = base64.b64encode(gzip.compress(b". " * 700 + data)).decode()
        assert (0, len(hidden), "assign") in secret_scan.find_secrets(hidden)[1]


def test_base64_after_other_characters_over_lines_and_in_utf16():
    secret = "password=hunter2hunter2"
    once = base64.b64encode(secret.encode()).decode()
    for before in ("https://example.com/login/", "session-", "id_", "a/", "ab/", "abc/"):
        assert [s[1:] for s in secret_scan.find_secrets(before + once)[1]] == [(len(before + once), "assign")], before
    wrapped = base64.encodebytes(b"." * 45 + b" " + secret.encode() + b" " + b"." * 90).decode()
    assert secret_scan.find_secrets(wrapped)[1] == [(0, 153, "assign")]
    packed = base64.encodebytes(gzip.compress(random.Random(9).randbytes(200).hex().upper().encode() + b" " + secret.encode())).decode()
    assert (0, len(packed.rstrip()), "assign") in secret_scan.find_secrets(packed)[1]
    for code in ("utf-16", "utf-16-le", "utf-16-be"):
        hidden = base64.b64encode(secret.encode(code)).decode()
        assert secret_scan.find_secrets(hidden)[1] == [(0, len(hidden), "assign")]


def test_secrets_are_redacted(spark):
    docs = texts_of(spark, ['x api_key: "abcdefabcdef1234" y', None, "plain"])
    got = docs.select("doc_id", secret_scan.redacted("text").alias("t"))
    assert {r.doc_id: r.t for r in got.collect()} == {0: 'x [assign]" y', 1: None, 2: "plain"}


# shards

def test_shards_keep_their_rows_when_one_is_added(spark):
    rows = texts_of(spark, ["a", None, ""] * 400).union(texts_of(spark, ["same"] * 50).withColumn("doc_id", F.lit(None).cast("long")))
    got = sharding.assign_shards(rows, "doc_id", "text", 5).toPandas()
    assert len(got) == 1250 and ((got.grown_shard == got.shard) | (got.grown_shard == 5)).all()
    for _, shard in got.groupby("shard"):
        assert sorted(shard.slot) == list(range(len(shard)))
    shares = rows.select(sharding.shard_of("doc_id", [1.0, 3.0]).alias("s")).where("doc_id is not null").groupBy("s").count().collect()
    assert 0.65 < max(r["count"] for r in shares) / 1200 < 0.85
    assert sharding.assign_shards(rows.limit(0), "doc_id", "text", 5).count() == 0


# nearest vectors

def test_top_k_equals_all_scores(spark):
    draw = np.random.default_rng(5)
    vectors = [list(map(float, v)) for v in draw.normal(size=(300, 6)).round(1)]
    vectors += [vectors[0]] * 8 + [None, [1.0, None], [float("nan")], [float("inf")]]
    frame = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>")
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in nearest.top_k(frame, F.col("vec_id") % 50 == 0, k=5).collect()}
    whole = np.array([[np.floor(256 * float(np.float32(x))) for x in v] for v in vectors[:308]], np.int64)
    wanted = {}
    for q in range(0, 308, 50):
        order = sorted((-int(whole[i] @ whole[q]), i) for i in range(308) if i != q)[:5]
        wanted |= {(q, rank): (i, -score) for rank, (score, i) in enumerate(order, 1)}
    assert got == wanted
    assert nearest.top_k(frame.limit(0), F.col("vec_id") % 50 == 0).count() == 0


# tokens

def test_encoding_equals_the_tokenizer_library():
    from tokenizers import Tokenizer

    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        path = os.path.join(folder(), name)
        library, own = Tokenizer.from_file(path), TrieEncoder(open(path, encoding="utf-8").read())
        texts = odd_texts(6, 400)
        for text, ids in zip(texts, own.encode(texts)):
            wanted = library.encode(text, add_special_tokens=False).ids
            assert ids.tolist() == wanted
            assert own.decode(ids) == library.decode(wanted, skip_special_tokens=False)


def test_every_prefix_count_equals_encoding_the_prefix():
    from tokenizers import Tokenizer

    path = os.path.join(folder(), "byte_bpe_50k.json")
    library, counter = Tokenizer.from_file(path), PrefixCounter(open(path, encoding="utf-8").read())
    for text in [t[:200] for t in odd_texts(7, 250)]:
        wanted = [len(library.encode(text[:i], add_special_tokens=False).ids) for i in range(len(text) + 1)]
        assert counter.prefix_counts(text).tolist() == wanted
        (total, words), = counter.totals_of([text])
        assert total == wanted[-1]
        if total > 5:
            assert counter.longest_within(words, 5) == max(i for i, n in enumerate(wanted) if n <= 5)


def test_token_columns_on_odd_rows(spark):
    docs = texts_of(spark, [None, "", "one two"])
    budget = docs.select(token_budget(spark, "text", os.path.join(folder(), "byte_bpe_50k.json"), 1).alias("b")).select("b.*")
    assert [tuple(r) for r in budget.collect()] == [(0, None), (0, None), (2, 3)]
    empty = hashlib.sha256(b"").hexdigest()
    coded = docs.select(coded_digests(spark, "text", os.path.join(folder(), "word_bpe_49k.json")).alias("c")).select("c.*")
    assert [tuple(r)[:2] for r in coded.collect()][:2] == [(0, empty), (0, empty)]


# web archives

def test_archives_return_what_was_written(spark):
    pages = [(1, "http://a/é b", "same"), (2, None, "same"), (3, "http://c", None), (4, "http://d", ""), (5, "http://e", "x" * 200_000)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = {r.key: (r.payload_bytes, r.record_type, r.refers_to) for r in warc.read_archives(warc.write_archives(frame)).collect()}
    assert got == {1: (4, "revisit", 2), 2: (4, "response", None), 3: (0, "revisit", 4), 4: (0, "response", None),
                   5: (200_000, "response", None)}
    assert warc.read_archives(warc.write_archives(frame.limit(0))).count() == 0


def test_damaged_records_are_refused():
    good = warc.record_bytes(1, "http://a", b"payload", None, False, "2024-01-01T00:00:00Z")
    assert [r[1] for r in warc.read_archive(io.BytesIO(good * 3))] == [7, 7, 7]
    changed = gzip.compress(gzip.decompress(good).replace(b"payload\r\n", b"Payload\r\n"))
    for bad in (changed, good[:-20], gzip.compress(gzip.decompress(good)[:-6])):
        with pytest.raises((ValueError, EOFError)):
            list(warc.read_archive(io.BytesIO(good + bad)))
