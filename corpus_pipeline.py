"""From raw documents to tokens: the stages that make a training corpus.

Each stage takes what the one before kept. Its result is written as Parquet in the session's
shared folder and read again, so a stage never repeats the work of an earlier one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.bpe import token_ids
from tidemark.llm.decontaminate import find_benchmark_hits
from tidemark.llm.queries import table
from tidemark.llm.secret_scan import redacted
from tidemark.llm.simhash import one_per_group
from tidemark.llm.texts import tokenizer_file
from tidemark.llm.toxicity import fit_toxicity, with_toxicity
from tidemark.session import new_run_dir
from tidemark.sources.tables import write_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are likelier ordinary than toxic."""
    model = fit_toxicity(docs, table(spark, sf_dir, "labels"))
    return with_toxicity(docs, model, score="_toxicity").where("_toxicity < 0.5").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return one_per_group(docs, shingle=3, radius=2)


def _with_text(docs: DataFrame, text: Column) -> DataFrame:
    """``docs`` with a new text, and its length where it changed."""
    length = F.when(F.col("_new").eqNullSafe(F.col("text")), F.col("n_chars")).otherwise(F.length("_new").cast("long"))
    return docs.withColumn("_new", text).withColumns({"n_chars": length, "text": F.col("_new")})


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that they share with the benchmark."""
    found = find_benchmark_hits(docs, table(spark, sf_dir, "benchmark"), hits="_hits")
    return _with_text(found, F.coalesce("_hits.left", "text")).select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their secrets, plain or encoded, replaced by the kind of secret."""
    return _with_text(docs, redacted("text")).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's token ids."""
    return docs.select("doc_id", "source", token_ids(spark, "text", tokenizer_file("word_bpe_49k.json")).alias("token_ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", remove_benchmark_passages),
    ("secret scans", redact_secrets),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table of documents."""
    docs, folder = table(spark, sf_dir, "documents"), new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        docs = write_table(stage(spark, docs, sf_dir), f"{folder}/{number}")
    return docs
