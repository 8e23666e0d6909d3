"""Toxicity by two Kneser-Ney language models, one of toxic and one of ordinary texts.

In the manner of Kneser and Ney a word weighs by how many different contexts it appears in, here
texts, and not by how often. A discount below one is taken from what a class has seen of a word, and
what is taken goes to a backoff distribution that both models share. Its counts cover every text,
labelled or not, so a word that many texts hold needs more evidence than a rare one, and a word that
no labelled text holds says nothing.

A text's score compares its two log-likelihoods, divided by its length. Toxic passages are short, so
that mean drowns them in long texts; the same comparison is therefore also made for the text's most
telling expressions alone. How much each counts is learned from labelled texts kept apart.

Every word is counted by itself, in a table that grows with the texts. Texts are never moved: labels
go to them, of at most :data:`LABELLED` texts, and so do the weights of words, in parts of bounded size.

Defined results: null and empty texts get the score of a text without words; repeated labels of a
text count as the highest one, null labels not at all; if the labels are all of one kind, nothing can
be learned and every score is 0.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tidemark.llm.decontaminate import words_of
from tidemark.llm.texts import blocks_of_texts
from tidemark.sources.tables import WorkFolder

#: Labelled texts that the models learn from at most; those with the lowest hash of their key.
LABELLED = 200_000
#: Different words that a task counts before it passes them on.
HELD_WORDS = 200_000
#: Words whose weights go to the tasks in one pass over the texts.
PART_WORDS = 4_000_000
#: What is taken from each count, and the part of a word's shared count that backs both classes.
DISCOUNT, SHARED_PART = 0.75, 0.05
#: Words beyond this log-ratio count as telling.
TELLING = 1.5


@dataclass
class ToxicityModel:
    words: DataFrame  # ``word`` and ``weight``: its log-probability in toxic texts less that in ordinary ones
    count: int
    slopes: list[float] = field(default_factory=list)  # of the score's curve, by :data:`_COMPARED`; none if nothing was learned
    offset: float = 0.0


def _count_texts(rows: DataFrame) -> DataFrame:
    """For each word, how many texts hold it: toxic ones, ordinary ones, all.

    ``rows`` has ``text`` and ``label`` (1, 0 or null).
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = {1: Counter(), 0: Counter(), None: Counter()}

        def counted() -> pa.RecordBatch:
            words = list(set().union(*counts.values()))
            toxic, ordinary, others = ([counts[label][w] for w in words] for label in (1, 0, None))
            for c in counts.values():
                c.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(words, pa.binary()), *(pa.array(c, pa.int64()) for c in (toxic, ordinary, others))],
                ["word", "toxic", "ordinary", "others"])

        for batch in batches:
            for text, label in zip(batch["text"], batch["label"].to_pylist()):
                counts[label].update(set(words_of(text.as_py())))
                if sum(map(len, counts.values())) >= HELD_WORDS:
                    yield counted()
        yield counted()

    parts = rows.mapInArrow(count, "word binary, toxic long, ordinary long, others long")
    return parts.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"),
                                     F.sum(F.col("toxic") + F.col("ordinary") + F.col("others")).alias("texts"))


_EVIDENCE = ["words", "total", "top", "telling", "often"]


def _compared() -> list[Column]:
    """What a text is judged by: the mean comparison, its most telling word, its telling words once each and each time, its length."""
    words = F.greatest(F.lit(1.0), "_e.words")
    return [F.col("_e.total") / words, F.col("_e.top"), F.col("_e.telling"), F.col("_e.often"), F.log(words)]


def _weights(model: ToxicityModel) -> Iterator[Broadcast]:
    """Hashes of words, in order, and their weights, in parts of about ``PART_WORDS``."""
    hashed, parts = model.words.select(F.xxhash64("word").alias("hash"), F.col("weight").cast("float")), max(1, -(-model.count // PART_WORDS))
    for part in range(parts):
        mine = hashed.where(F.pmod("hash", F.lit(parts)) == part).orderBy("hash").toArrow()
        yield model.words.sparkSession.sparkContext.broadcast((mine["hash"].to_numpy(), mine["weight"].to_numpy()))


def _weighed(texts: list[str | None], known: np.ndarray, weights: np.ndarray) -> list[np.ndarray]:
    """The columns of ``_EVIDENCE`` for some texts."""
    ids: dict[bytes, int] = {}
    held = [Counter(words_of(t)) for t in texts]
    places = np.fromiter((ids.setdefault(w, len(ids)) for c in held for w in c), np.int64)
    times = np.fromiter((n for c in held for n in c.values()), float)
    hashes = np.fromiter((xxhash.xxh64_intdigest(w, 42) for w in ids), np.uint64, len(ids)).view(np.int64)
    at = np.minimum(np.searchsorted(known, hashes), max(0, len(known) - 1))
    value = (np.where(known[at] == hashes, weights[at], 0.0) if len(known) else np.zeros(len(ids)))[places]
    telling, owner = np.maximum(value - TELLING, 0), np.repeat(np.arange(len(texts)), [len(c) for c in held])
    top = np.zeros(len(texts))
    np.maximum.at(top, owner, value)
    return [np.bincount(owner, x, len(texts)) for x in (times, value * times)] + [top] + [
        np.bincount(owner, x, len(texts)) for x in (telling, telling * times)]


_KIND = "struct<" + ",".join(f"{c}:double" for c in _EVIDENCE) + ">"


def _weigh(part: Broadcast, text: Column, earlier: Column) -> Column:
    """What one part of the words says of a text, with what earlier parts said."""

    def weigh(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, before in batches:
            blocks = [_weighed(block, *part.value) for block in blocks_of_texts(texts)]
            words, total, top, telling, often = map(np.concatenate, zip(*blocks)) if blocks else [np.zeros(0)] * 5
            if len(texts) and before[0].is_valid:
                old = [x.to_numpy() for x in before.flatten()]
                total, top, telling, often = total + old[1], np.maximum(top, old[2]), telling + old[3], often + old[4]
            yield pa.StructArray.from_arrays([pa.array(x) for x in (words, total, top, telling, often)], _EVIDENCE)

    return F.arrow_udf(weigh, _KIND)(text, earlier)


def _with_evidence(docs: DataFrame, text: str, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``_e``, what the words of each text say."""
    for number, part in enumerate(_weights(model)):
        if number:  # a stored pass frees the workers of the earlier part
            docs = WorkFolder(docs.sparkSession, "toxicity-pass").write(docs, "texts")
        docs = docs.withColumn("_e", _weigh(part, F.col(text), F.col("_e") if number else F.lit(None).cast(_KIND)))
    return docs


def fit_toxicity(docs: DataFrame, labels: DataFrame, *, key: str = "doc_id", text: str = "text",
                 label: str = "toxic") -> ToxicityModel:
    """Learn both models from the labelled texts, and how to weigh them from a fifth of them that is
    kept apart by a hash of the key."""
    work = WorkFolder(docs.sparkSession, "toxicity")
    known = (labels.where(F.col(label).isNotNull() & F.col(key).isNotNull())
             .groupBy(F.col(key).alias("_key")).agg(F.max(label).cast("int").alias("label"))
             .orderBy(F.xxhash64("_key"), "_key").limit(LABELLED)
             .withColumn("apart", F.pmod(F.xxhash64("_key", F.lit(1)), F.lit(5)) == 0))
    known = F.broadcast(work.write(known, "labelled"))  # LABELLED keys at most
    texts = docs.select(F.col(key).alias("_key"), F.col(text).alias("text")).join(known, "_key", "left")
    seen = Observation("words")
    counts = _count_texts(texts.select("text", F.when(~F.col("apart"), F.col("label")).alias("label"))).observe(
        seen, *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("toxic", "ordinary", "texts")), F.count_if(F.expr("toxic + ordinary > 0")).alias("labelled"))
    counts = work.write(counts.where(F.expr("toxic + ordinary > 0")), "counts")
    n = seen.get
    if not n["toxic"] or not n["ordinary"]:
        return ToxicityModel(counts.select("word", F.lit(0.0).alias("weight")), 0)

    def odds(column: str) -> Column:
        """A class's discounted count of a word and its share of the backoff, over what the backoff alone gives it."""
        backoff = (DISCOUNT + SHARED_PART * F.col("texts")) * (n[column] / n["texts"])
        return (F.greatest(F.col(column) - DISCOUNT, F.lit(0.0)) + backoff) / backoff

    model = ToxicityModel(work.write(counts.select("word", F.log(odds("toxic") / odds("ordinary")).alias("weight")), "words"), n["labelled"])
    apart = _with_evidence(texts.where("apart").select("text", "label"), "text", model)
    _learn(model, apart.select("label", F.array(*_compared()).alias("x")).toArrow())  # a fifth of LABELLED rows
    return model


def _learn(model: ToxicityModel, judged: pa.Table) -> None:
    """Fit the logistic curve that tells toxic from ordinary texts by what they are judged by."""
    y = judged["label"].to_numpy().astype(float)
    if len(y) < 2 or y.min() == y.max():  # too few texts to tell: the most telling word decides
        model.slopes, model.offset = [0.0, 2.0, 0.0, 0.0, 0.0], -4.0
        return
    x = np.array(judged["x"].to_pylist())
    middle, unit = x.mean(0), x.std(0) + 1e-9
    z, a = np.column_stack(((x - middle) / unit, np.ones(len(x)))), np.zeros(x.shape[1] + 1)
    for _ in range(60):  # Newton's method, with each step held in bounds
        p = 1 / (1 + np.exp(-np.clip(z @ a, -30, 30)))
        curve = (z * (p * (1 - p))[:, None]).T @ z + 0.1 * np.eye(len(a))
        a += np.clip(np.linalg.solve(curve, z.T @ (y - p) - 0.1 * a), -3, 3)
    model.slopes, model.offset = (a[:-1] / unit).tolist(), float(a[-1] - (a[:-1] * middle / unit).sum())


def with_toxicity(docs: DataFrame, model: ToxicityModel, *, text: str = "text", score: str = "score") -> DataFrame:
    """``docs`` with the chance, from 0 to 1, that a text is toxic."""
    if not model.slopes:
        return docs.withColumn(score, F.lit(0.0))
    x = F.lit(model.offset)
    for slope, value in zip(model.slopes, _compared()):
        x = x + slope * value
    return _with_evidence(docs, text, model).withColumn(score, 1 / (1 + F.exp(-x))).drop("_e")
