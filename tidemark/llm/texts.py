"""Small helpers shared by the text operators."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession

#: Bytes of text that an operator works on at a time inside a task.
BLOCK_BYTES = 4_000_000
#: The same for operators that hold every word as an object of its own.
WORD_BLOCK_BYTES = 500_000


def blocks_of_texts(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[list[str | None]]:
    """The texts in order, in lists of about ``block_bytes`` (one longer text makes its own list)."""
    block, size = [], 0
    for text in texts:
        block.append(text.as_py())
        size += len(block[-1] or "")
        if size >= block_bytes:
            yield block
            block, size = [], 0
    if block:
        yield block


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file; the folder defaults to the environment's TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_file(path: str, spark: SparkSession, most_bytes: int = 64_000_000) -> Broadcast:
    """The text of a small file on the driver's machine, for all tasks; larger files are refused."""
    if os.path.getsize(path) > most_bytes:
        raise ValueError(f"{path} is larger than {most_bytes} bytes")
    with open(path, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())
