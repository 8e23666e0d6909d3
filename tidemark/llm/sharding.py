"""Weighted rendezvous hashing: every record key ranks the shards, and goes to the first.

A shard's rank for a key is drawn from a hash of key and shard alone, so adding a shard moves
only the keys that rank the new one first, and removing one moves only its own keys. A shard of
twice the weight gets twice the keys.

Defined results: a null key hashes like any other value, equal keys share a shard, an empty table
gives an empty result, and slots number the rows of a shard from 0 without gaps.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.session import new_run_dir
from tidemark.sources.tables import write_table

#: Parts into which the rows of one shard are numbered side by side.
SLOT_PARTS = 1024


def shard_of(key: Column | str, weights: Sequence[float]) -> Column:
    """The shard (0, 1, ...) of a key among shards of the given positive weights."""
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a positive weight")
    key = F.col(key) if isinstance(key, str) else key
    ranks = []
    for shard, weight in enumerate(weights):
        # 53 bits of the hash as a number strictly between 0 and 1
        draw = (F.shiftrightunsigned(F.xxhash64(key.cast("string"), F.lit(shard)), 11) + F.lit(0.5)) / F.lit(2.0**53)
        ranks.append(F.struct((F.lit(float(weight)) / -F.log(draw)).alias("rank"), F.lit(-shard).alias("shard")))
    return -F.greatest(*ranks)["shard"] if len(ranks) > 1 else F.lit(0)


def number_rows(rows: DataFrame, shard: str, order: Sequence[str], slot: str = "slot") -> DataFrame:
    """Number the rows of each shard from 0 without gaps.

    A shard is cut into parts by a hash of the ordering columns and a row's place, rows are
    numbered within parts, and each part starts where the parts before it end; only the parts'
    sizes are brought together. ``rows`` must be stored, as it is read twice.
    """
    part = F.pmod(F.xxhash64(*order, F.col("_salt")), F.lit(SLOT_PARTS)).cast("int")
    parted = rows.withColumn("_part", part)
    sizes = parted.groupBy(shard, "_part").count()
    before = Window.partitionBy(shard).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(shard, "_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    within = F.row_number().over(Window.partitionBy(shard, "_part").orderBy(*order, "_salt"))
    return (parted.withColumn("_within", within)
            .join(F.broadcast(starts), [shard, "_part"])  # at most SLOT_PARTS rows for each shard
            .withColumn(slot, F.col("_start") + F.col("_within") - 1)
            .drop("_salt", "_part", "_start", "_within"))


def assign_shards(rows: DataFrame, key: str, text: str, shards: int) -> DataFrame:
    """Key, size, text checksum, shard, slot, and the shard if there were one more.

    ``size`` is the text's UTF-8 length plus 1; a null text counts as empty.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    sized = rows.select(
        F.col(key),
        (F.octet_length(body) + 1).cast("long").alias("size"),
        F.crc32(body.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        shard_of(key, [1.0] * shards).cast("int").alias("shard"),
        shard_of(key, [1.0] * (shards + 1)).cast("int").alias("grown_shard"),
        F.pmod(F.monotonically_increasing_id(), F.lit(SLOT_PARTS)).alias("_salt"),  # parts repeated rows
    )
    stored = write_table(sized, new_run_dir(rows.sparkSession, "shard-rows"))
    numbered = number_rows(stored, "shard", [key, "size", "text_crc32"])
    return numbered.select(key, "size", "text_crc32", "law", "shard", "slot", "grown_shard")
