"""The corpus operators applied to whole tables, with production parameters.

Every function takes the session and the folder holding the input tables, and returns one row per
document, page or query.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.alignment import Alignment
from tidemark.llm.bpe import coded_digests
from tidemark.llm.centroids import cluster_vectors
from tidemark.llm.decontaminate import find_benchmark_hits
from tidemark.llm.nearest import top_k
from tidemark.llm.repeats import remove_repeats
from tidemark.llm.secret_scan import KINDS, secrets_in
from tidemark.llm.sharding import assign_shards
from tidemark.llm.simhash import near_duplicate_groups
from tidemark.llm.texts import tokenizer_file
from tidemark.llm.token_counts import token_budget
from tidemark.llm.toxicity import fit_toxicity, with_toxicity
from tidemark.llm.vector_links import linked_vectors
from tidemark.llm.warc import read_archives, write_archives
from tidemark.sources.tables import read_table

SHARDS = 8
TOKEN_LIMIT = 512
REPEATED_BYTES = 200


#: Rows that go to a task's Python at a time. Texts are long, so this keeps a task's memory small.
BATCH_ROWS = 1_000


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """An input table, in a session that hands texts to Python in small batches."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    return read_table(spark, folder, name)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document lies inside ten-word passages of the benchmark, and of which items."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = find_benchmark_hits(docs, table(spark, folder, "benchmark")).select("doc_id", "benchmark_hits.*")
    n_hit = F.aggregate("spans", F.lit(0), lambda n, s: n + s["end"] - s["start"]).cast("long")
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (n_hit > 0).alias("contaminated"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint of each document and the smallest id of its near-duplicate group."""
    groups = near_duplicate_groups(table(spark, folder, "documents"), shingle=3, radius=2)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of each document, learned from four fifths of the labels."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = table(spark, folder, "labels").where(~held_out).select("doc_id", "toxic")
    return (with_toxicity(docs, fit_toxicity(docs, labels))
            .select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score")
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """The plain secrets of each document by kind, and all its secrets with those under encodings."""
    found = table(spark, folder, "documents").select("doc_id", secrets_in("text").alias("found")).select("doc_id", "found.*")

    def joined(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, KINDS), F.sha2(joined("base"), 256).alias("base_sha256"),
                        joined("spans").alias("spans"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The training shard of each document, and where it would go if there were one more."""
    return assign_shards(table(spark, folder, "documents"), "doc_id", "text", SHARDS)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    return top_k(table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the passages of 200 bytes or more that stand elsewhere too."""
    return remove_repeats(table(spark, folder, "documents"), length=REPEATED_BYTES).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The number of tokens of each document, and where to cut those over the limit."""
    text = F.coalesce("text", F.lit(""))
    counted = token_budget(spark, text, tokenizer_file("byte_bpe_50k.json"), TOKEN_LIMIT)
    docs = table(spark, folder, "documents").select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"),
                                                    counted.alias("counted"))
    return docs.select("doc_id", "n_bytes", "counted.n_tokens", (F.col("counted.n_tokens") > TOKEN_LIMIT).alias("over_limit"),
                       "counted.cut_at")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written as web archives, and what the archives hold when read back."""
    return read_archives(write_archives(table(spark, folder, "pages"))).withColumnRenamed("key", "page_id")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them."""
    coded = coded_digests(spark, "text", tokenizer_file("word_bpe_49k.json"))
    return table(spark, folder, "documents").select("doc_id", coded.alias("coded")).select("doc_id", "coded.*")


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How each document's tokens in one vocabulary correspond to those in another, weighed by the whole corpus."""
    docs = table(spark, folder, "documents")
    aligned = Alignment(docs, tokenizer_file("byte_bpe_50k.tiktoken"), tokenizer_file("piece_bpe_32k.model"))
    return aligned.weighed().withColumnRenamed("key", "doc_id")


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of each embedding after ten rounds, and how compact the clusters are."""
    first = F.sha2(F.concat(F.lit("3:"), F.col("vec_id").cast("string")), 256)
    found = cluster_vectors(table(spark, folder, "embeddings"), clusters=8, rounds=10, first=first)
    inertia = found.vectors.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    digests = [(i, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for i, c in enumerate(found.centroids)]
    each = (inertia.join(inertia.agg(F.sum("cluster_inertia").alias("inertia")))
            .join(spark.createDataFrame(digests, "cluster int, centroid_sha256 string"), "cluster"))
    return (found.vectors.join(F.broadcast(each), "cluster")  # one row per cluster
            .select(F.col("key").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"))


def linked_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """How many embeddings of its label each one nearly equals, and the smallest id of its group."""
    return linked_vectors(table(spark, folder, "embeddings"), least=0.93)
