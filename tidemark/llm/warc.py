"""Web archives (WARC 1.1): written record by record, read back as a stream.

Every record is a gzip member of its own. Records with equal payloads are stored once: the one
with the largest key is the response, the others are revisits that refer to it. The reader goes
through an archive in order, unpacks one member at a time in small pieces, takes the record's
block by its content length, and checks the payload's SHA-1 digest, so an archive of any size is
read in constant memory.

Archives are written to the session's shared folder by the tasks; only files that a finished task
reported are read, so what a lost executor left behind does no harm.

Defined results: a null payload counts as empty; a null address is left out of the record; a
repeated row of a response is a response too; a record with a null key is a revisit if an equal
payload has a key.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import new_run_dir
from tidemark.sources.tables import write_table

ARCHIVE_BYTES = 256_000_000
PIECE = 1 << 16
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
END = b"\r\n\r\n"


def _name(key: int | None) -> str:
    return f"<urn:record:{'' if key is None else key}>"


def _key(name: str | None) -> int | None:
    digits = re.search(r"-?\d+", name or "")
    return int(digits[0]) if digits else None


def record_bytes(key: int | None, url: str | None, payload: bytes, refers_to: int | None, revisit: bool,
                 date: str) -> bytes:
    """One record as a gzip member. A revisit has no payload of its own but tells its size."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    block = HTTP_HEAD + (b"" if revisit else payload)
    head = {"WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": _name(key), "WARC-Date": date,
            "WARC-Target-URI": url and quote(url, safe=";/?:@&=+$,#%[]!'()*~"),
            "WARC-Payload-Digest": f"sha1:{digest}", "Payload-Length": len(payload),
            "WARC-Refers-To": _name(refers_to) if revisit else None, "WARC-Profile": SAME_PAYLOAD if revisit else None,
            "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    lines = ["WARC/1.1", *(f"{name}: {value}" for name, value in head.items() if value is not None)]
    return gzip.compress("\r\n".join(lines).encode() + END + block + END, 6, mtime=0)


def members(stream: BinaryIO) -> Iterator[Iterator[bytes]]:
    """The gzip members of a stream, each as pieces of its content."""
    waiting = stream.read(PIECE)

    def pieces() -> Iterator[bytes]:
        nonlocal waiting
        unpack = zlib.decompressobj(zlib.MAX_WBITS | 16)
        while not unpack.eof:
            if not waiting:
                raise ValueError("the archive ends inside a record")
            if piece := unpack.decompress(waiting, PIECE):
                yield piece
            waiting = unpack.unconsumed_tail or unpack.unused_data or (b"" if unpack.eof else stream.read(PIECE))
        waiting = waiting or stream.read(PIECE)

    while waiting:
        member = pieces()
        yield member
        for _ in member:  # what the caller left unread
            pass


def read_record(pieces: Iterator[bytes]) -> tuple[dict[str, str], int, str]:
    """A record's header, and its payload's length and digest as found in its block."""
    start = b""
    while END not in start:
        start += next(pieces, None) or _fail("a record has no end of its header")
    head, _, rest = start.partition(END)
    version, *lines = head.decode().split("\r\n")
    if not version.startswith("WARC/"):
        _fail(f"not a record: {version[:40]!r}")
    fields = dict(line.split(": ", 1) for line in lines)
    left, before, digest, length = int(fields["Content-Length"]), b"", hashlib.sha1(), 0
    http = "application/http" in fields.get("Content-Type", "")
    while True:
        piece, rest = rest[:left], rest[left:]
        left -= len(piece)
        if http:  # the payload starts after the response's own header
            before += piece
            _, found, piece = before.partition(END)
            http = not found
        digest.update(piece)
        length += len(piece)
        if not left:
            break
        rest = next(pieces, None) or _fail("a record is shorter than its content length")
    if (rest + b"".join(pieces)) != END:
        _fail("a record is longer than its content length")
    return fields, length, base64.b32encode(digest.digest()).decode()


def _fail(why: str) -> None:
    raise ValueError(why)


def read_archive(stream: BinaryIO) -> Iterator[tuple[int | None, int, str, str, int | None]]:
    """Key, payload length, payload digest, type and reference of each record, in order."""
    for member in members(stream):
        fields, length, digest = read_record(member)
        said = fields["WARC-Payload-Digest"].removeprefix("sha1:")
        revisit = fields["WARC-Type"] == "revisit"
        if not revisit and (digest, length) != (said, int(fields["Payload-Length"])):
            _fail(f"the payload of {fields['WARC-Record-ID']} doesn't match its digest")
        yield (_key(fields["WARC-Record-ID"]), int(fields["Payload-Length"]), said, fields["WARC-Type"],
               _key(fields.get("WARC-Refers-To")))


def write_archives(pages: DataFrame, *, key: str = "page_id", url: str = "url", payload: str = "html",
                   date: str = "2024-01-01T00:00:00Z", least_shared: int = 0) -> DataFrame:
    """Write all rows as archives; returns one row per archive: ``path``, ``records``.

    Payloads of at least ``least_shared`` bytes are stored once.
    """
    body = F.coalesce(F.col(payload), F.lit("")).cast("binary")
    rows = pages.select(F.col(key).cast("long").alias("key"), F.col(url).alias("url"), body.alias("body"),
                        F.sha1(body).alias("digest"))
    shared = (rows.where(F.octet_length("body") >= least_shared).groupBy("digest")
              .agg(F.max("key").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    linked = rows.join(shared, "digest", "left").select("key", "url", "body", "first")
    folder = new_run_dir(pages.sparkSession, "archives")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = fs.FileSystem.from_uri(folder)
        files.create_dir(root, recursive=True)
        out, done = None, []
        for batch in batches:
            for row_key, row_url, body, first in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None or out.tell() >= ARCHIVE_BYTES:
                    if out:
                        out.close()
                    name = f"{uuid.uuid4().hex}.warc.gz"
                    out = files.open_output_stream(f"{root}/{name}", compression=None)
                    done.append([name, 0])
                revisit = first is not None and first != row_key
                out.write(record_bytes(row_key, row_url, body, first, revisit, date))
                done[-1][1] += 1
        if out:
            out.close()
            yield pa.RecordBatch.from_arrays(
                [pa.array([f"{folder}/{n}" for n, _ in done]), pa.array([c for _, c in done], pa.int64())],
                ["path", "records"])

    return write_table(linked.mapInArrow(write, "path string, records long"), f"{folder}-written")


def read_archives(archives: DataFrame) -> DataFrame:
    """The records of the archives at ``path``, one task for a few archives: ``key``,
    ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["key", "payload_bytes", "payload_digest", "record_type", "refers_to"]
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
        for batch in batches:
            for path in batch["path"].to_pylist():
                files, at = fs.FileSystem.from_uri(path)
                rows = []
                with files.open_input_stream(at, compression=None) as stream:
                    for row in read_archive(stream):
                        rows.append(row)
                        if len(rows) == 10_000:
                            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)
                            rows = []
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)

    tasks = max(1, archives.count())
    return archives.select("path").repartition(tasks).mapInArrow(
        read, "key long, payload_bytes long, payload_digest string, record_type string, refers_to long")
