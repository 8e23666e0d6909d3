"""Links between the tokens of two vocabularies, against a plain computation with the tokenizers' own libraries."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm import alignment, queries

FOLDER = os.environ.get("TOKENIZER_DIR", "")
A_FILE, B_FILE = f"{FOLDER}/byte_bpe_50k.json", f"{FOLDER}/piece_bpe_32k.model"
COLUMNS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]


def _letters() -> dict[str, int]:
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


def expected(texts: list[str | None]) -> list[tuple]:
    """Links by comparing every token of one side with those of the other that overlap it."""
    first, second, letters = Tokenizer.from_file(A_FILE), sentencepiece.SentencePieceProcessor(model_file=B_FILE), _letters()
    first.encode_special_tokens = True

    def spans(ids: list[int], spelt: list[bytes]) -> list[tuple[int, int, int]]:
        out, at = [], 0
        for i, token in zip(ids, spelt):
            out.append((i, at, at + len(token)))
            at += len(token)
        return out

    rows, holding = [], Counter()
    for text in texts:
        a = first.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        a_bytes = [bytes(letters[c] for c in first.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if any(b"".join(x) != f" {text}".encode() for x in (a_bytes, b_bytes)):
            a, b = [], []
        x, y = spans(a, a_bytes), spans(b, b_bytes)
        links = [(i, j) for i, s, e in x for j, t, u in y if s < u and t < e]
        holding.update(set(links))
        groups, ends = [], sorted({e for _, _, e in x} & {e for _, _, e in y})
        for start, end in zip([0, *ends], ends):
            groups.append("|".join(",".join(str(i) for i, s, e in side if start <= s and e <= end) for side in (x, y)))
        rows.append((len(a), len(b), len(groups), links, hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""))
    best = defaultdict(int)
    for (i, _), n in holding.items():
        best[i] = max(best[i], n)
    return [(n_a, n_b, n_groups, len(links), sum(holding[p] == best[p[0]] for p in links), sum(holding[p] for p in links), digest)
            for n_a, n_b, n_groups, links, digest in rows]


TEXTS = ["The cat sat.", "The cat sat.", "Zürich  straße\n\nnaïve", "", None, " ", "aaaaaaaaaa ababab", "<|endoftext|> <s> </s>", "🙂🙃 日本語のテキスト",
         "it's we're 12345 \t\t x", "\n", "unbelievable misunderstandings", "a▁b", " 　x", "\x00\x01"]


@pytest.mark.parametrize("frequent", [alignment.FREQUENT, 1, 20])
def test_links_match_a_plain_computation(spark, monkeypatch, frequent):
    monkeypatch.setattr(alignment, "FREQUENT", frequent)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, row string").repartition(3)
    found = alignment.Alignment(docs, f"{FOLDER}/byte_bpe_50k.tiktoken", B_FILE).weighed().orderBy("key").select(COLUMNS).collect()
    assert [tuple(r) for r in found] == expected(TEXTS)


def test_the_query_matches_on_odd_tables(spark, data_dir):
    base = f"{data_dir}/odd"
    docs = spark.read.parquet(f"{base}/documents.parquet").where(F.coalesce(F.length("text"), F.lit(0)) < 400)
    rows = docs.select("doc_id", "text").collect()
    aligned = alignment.Alignment(docs, f"{FOLDER}/byte_bpe_50k.tiktoken", B_FILE)
    found = Counter((r.key, *(r[c] for c in COLUMNS)) for r in aligned.weighed().collect())
    assert found == Counter((r.doc_id, *e) for r, e in zip(rows, expected([r.text for r in rows])))


def test_no_texts_give_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    aligned = alignment.Alignment(docs, f"{FOLDER}/byte_bpe_50k.tiktoken", B_FILE)
    assert aligned.weighed().count() == 0 and aligned.pairs.count() == 0


def test_groups_and_endless_white_space():
    with open(f"{FOLDER}/byte_bpe_50k.tiktoken", "rb") as a, open(B_FILE, "rb") as b:
        aligner = alignment.Aligner(a.read(), b.read())
    groups = aligner.groups("Zürich")
    assert [b"".join(aligner.a_bytes[i] for i in a) for a, _ in groups] == [b"".join(aligner.b_bytes[i] for i in b) for _, b in groups]
    whole = Tokenizer.from_file(A_FILE)
    for text in (" " * 60_000 + "a b", "x" + "\n" * 50_000, "a" + " " * 49_999 + "b " + "\t" * 70_000 + "c"):
        assert aligner.a_ids(text) == whole.encode(text).ids
    assert len(aligner.a_ids("a" + " " * 2_000_000 + "b")) == 2_000_001


def test_the_query_returns_one_row_per_document(spark, data_dir):
    found = queries.aligned_documents(spark, f"{data_dir}/sf0.001")
    assert found.columns == ["doc_id", *COLUMNS]
    assert found.count() == spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").count()
