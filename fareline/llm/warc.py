"""WARC archives of web pages: a writer that stores equal payloads once, and a sequential reader.

Each record is a gzip member of its own. The reader inflates an archive piece
by piece, frames records by their content length and verifies their digests, so
it holds one record at a time. Archives go to a folder that all executors
reach; the list of archives comes from the tasks that Spark accepted, so those
of lost or repeated attempts are never read.
"""

from __future__ import annotations

import gzip
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from hashlib import sha256
from typing import BinaryIO, NamedTuple
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.llm.scratch import saved
from fareline.session import fresh_dir

#: Payloads of at least so many bytes are stored once.
REVISITED_FROM = 100
#: Bytes after which a task starts its next archive.
ARCHIVE_BYTES = 64 << 20
READ_BYTES = 1 << 16
_RECORD_URI = "urn:page:"


class Record(NamedTuple):
    """A record's header fields, by lower-case name, and its content."""

    fields: dict[str, str]
    content: bytes


def record_bytes(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One record, compressed: a response, or a revisit of the page ``refers_to``."""
    content = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    content += payload if refers_to is None else b""
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{_RECORD_URI}{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "Content-Type": "application/http; msgtype=response",
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Block-Digest": f"sha256:{sha256(content).hexdigest()}",
    }
    if url:
        fields["WARC-Target-URI"] = quote(url, safe="!#$%&'()*+,/:;=?@[]~")
    if refers_to is not None:
        fields["WARC-Refers-To"] = f"<{_RECORD_URI}{refers_to}>"
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return gzip.compress(f"WARC/1.1\r\n{head}Content-Length: {len(content)}\r\n\r\n".encode() + content + b"\r\n\r\n", 6, mtime=0)


def inflated(stream: BinaryIO) -> Iterator[bytes]:
    """The content of a file of gzip members, in pieces of bounded size."""
    member, began = zlib.decompressobj(31), False
    while data := stream.read(READ_BYTES):
        while data:
            began = True
            yield member.decompress(data)
            data = member.unused_data
            if member.eof:
                member, began = zlib.decompressobj(31), False
    if began:
        raise ValueError("the archive ends inside a record")


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """The records of an archive in order; a wrong frame or digest raises ValueError."""
    pieces, held = inflated(stream), bytearray()

    def take(n: int) -> bytes:
        while len(held) < n:
            piece = next(pieces, None)
            if piece is None:
                raise ValueError("the archive ends inside a record")
            held.extend(piece)
        out = bytes(held[:n])
        del held[:n]
        return out

    while True:
        while b"\r\n\r\n" not in held:
            piece = next(pieces, None)
            if piece is None:
                if held:
                    raise ValueError("the archive ends inside a record")
                return
            held.extend(piece)
        version, *lines = take(held.index(b"\r\n\r\n") + 4).decode().strip().split("\r\n")
        if not version.startswith("WARC/"):
            raise ValueError(f"no record starts with {version[:20]!r}")
        fields = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
        content = take(int(fields["content-length"]))
        if take(4) != b"\r\n\r\n":
            raise ValueError("a record is longer than its content length")
        if fields.get("warc-block-digest", "sha256:") not in ("sha256:", f"sha256:{sha256(content).hexdigest()}"):
            raise ValueError(f"the digest of {fields.get('warc-record-id')} is wrong")
        yield Record(fields, content)


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record for each row of ``pages`` (page_id, url, html) under ``folder``.

    Of pages with equal payloads of 100 bytes or more, the one with the smallest
    page_id is stored and the others revisit it. A null html counts as empty. A
    row without page_id is stored whole; rows that share the smallest page_id
    are each stored. Returns the archives, as path and records.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        "url",
        F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"),
    ).withColumn("digest", F.sha2("payload", 256))
    firsts = saved(
        rows.where(F.octet_length("payload") >= REVISITED_FROM)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first"), F.count("*").alias("copies"))
        .where("copies > 1 and first is not null")
        .select("digest", "first"),
        "repeated-payloads",
    )
    known = rows.join(firsts, "digest", "left").withColumn("refers_to", F.expr("if(page_id > first, first, null)")).drop("first")

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = FileSystem.from_uri(folder)
        files.create_dir(base)
        out, path, size, records = None, "", 0, 0
        for batch in batches:
            for row in batch.to_pylist():
                if out is None:
                    path, size, records = f"pages-{uuid4().hex}.warc.gz", 0, 0
                    out = files.open_output_stream(f"{base}/{path}", compression=None)
                member = record_bytes(row["page_id"], row["url"], row["payload"], row["digest"], row["refers_to"], date)
                out.write(member)
                size, records = size + len(member), records + 1
                if size >= ARCHIVE_BYTES:
                    out.close()
                    out = None
                    yield pa.RecordBatch.from_pylist([{"path": f"{folder}/{path}", "records": records}])
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pylist([{"path": f"{folder}/{path}", "records": records}])

    return saved(known.mapInArrow(written, "path string, records long"), "archives")


def read_archives(archives: DataFrame) -> DataFrame:
    """The page records of ``archives`` (path), one task per archive where there are enough cores.

    Returns page_id, payload_bytes and payload_digest (of the full payload, also
    for revisits), record_type and refers_to.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch.column("path").to_pylist()):
            files, at = FileSystem.from_uri(path)
            rows: list[dict] = []
            with files.open_input_stream(at, compression=None) as stream:
                for fields, content in read_records(stream):
                    head, _, payload = content.partition(b"\r\n\r\n")
                    size = int(head.lower().partition(b"content-length:")[2].split()[0])
                    digest = fields["warc-payload-digest"].removeprefix("sha256:")
                    if fields["warc-type"] == "response" and (len(payload), sha256(payload).hexdigest()) != (size, digest):
                        raise ValueError(f"the payload of {fields['warc-record-id']} is not the one written")
                    page, first = (fields.get(k, "").strip("<>").removeprefix(_RECORD_URI) for k in ("warc-record-id", "warc-refers-to"))
                    rows.append({
                        "page_id": int(page) if page else None, "payload_bytes": size, "payload_digest": digest,
                        "record_type": fields["warc-type"], "refers_to": int(first) if first else None,
                    })
                    if len(rows) == 10_000:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows = []
            yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema({
        "page_id": pa.int64(), "payload_bytes": pa.int64(), "payload_digest": pa.string(),
        "record_type": pa.string(), "refers_to": pa.int64(),
    })
    spread = archives.select("path").repartition(max(1, archives.count()), F.xxhash64("path"))
    return spread.mapInArrow(read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Every page written to archives and read back."""
    folder = fresh_dir(spark, "llm", "warc")
    return read_archives(write_archives(spark.read.parquet(f"{tables}/pages.parquet"), folder))
