"""Web archives (WARC, one gzip member per record): written and read in parallel.

Gzip files are usually read by one task each.  Here every task scans its own byte range
for the gzip signature, accepts a position only if a WARC header decodes from it, and then
reads all records that start inside its range, the last one possibly to beyond its end.

Tasks reach the archives through Arrow's file systems: local and mounted folders, S3,
GCS, Azure, and HDFS where its client library is installed.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MAGIC = b"\x1f\x8b\x08"
READ_BYTES = 1 << 18
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD = "record_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def _archive_record(record_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record, compressed on its own; a revisit keeps the HTTP headers but no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{record_id}>"]
    if url is not None:
        lines.append("WARC-Target-URI: " + re.sub(r"[\x00-\x1f\x7f]", lambda m: f"%{ord(m[0]):02X}", url))
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {_PROFILE}"]
    lines += [
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def write_archives(
    pages: DataFrame, folder: str, min_shared_bytes: int = 1000, date: str = "1970-01-01T00:00:00Z",
    id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
) -> list[tuple[str, int]]:
    """Write one record per page below ``folder`` and return the archives' paths and sizes.

    Of pages with the same payload of at least ``min_shared_bytes``, the one with the largest
    id is stored and the others refer to it.  A null page is an empty payload, a null address
    is left out, and a page without an id is an error.  Each task writes an archive under a new
    name, so an archive left by a lost task is never listed.
    """
    payload = F.encode(F.coalesce(F.col(html_col).cast("string"), F.lit("")), "UTF-8")
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).cast("string").alias("url"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    shared = (
        rows.where(F.octet_length("payload") >= min_shared_bytes)
        .groupBy("digest").agg(F.max("id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    )
    rows = rows.join(shared, "digest", "left").select(
        "id", "url", "payload", "digest", F.when(F.col("first") != F.col("id"), F.col("first")).alias("refers_to")
    )
    folder = folder.rstrip("/")

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        name, size, out = f"{uuid.uuid4().hex}.warc.gz", 0, None
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("id", "url", "payload", "digest", "refers_to"))):
                if row[0] is None:
                    raise ValueError("a page without an id cannot be archived")
                if out is None:
                    store.create_dir(root, recursive=True)
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                record = _archive_record(*row, date)
                out.write(record)
                size += len(record)
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "size": [size]})

    return [(r.path, r.size) for r in rows.mapInArrow(write, "path string, size long").collect()]


class _Members:
    """Gzip members of an open archive, from any position on."""

    def __init__(self, file: pa.NativeFile):
        self.file, self.at, self.held = file, 0, b""

    def read(self, position: int, n: int) -> bytes:
        if not self.at <= position <= position + n <= self.at + len(self.held):
            self.file.seek(position)
            self.at, self.held = position, self.file.read(max(n, READ_BYTES))
        return self.held[position - self.at : position - self.at + n]

    def _is_record(self, position: int) -> bool:
        try:
            return zlib.decompressobj(31).decompress(self.read(position, 1024), 5) == b"WARC/"
        except zlib.error:
            return False

    def next_start(self, position: int, end: int) -> int:
        """The first record that starts in position..end - 1, or end."""
        while position < end:
            block = self.read(position, READ_BYTES // 2)
            found = block.find(MAGIC)
            if found < 0:
                if len(block) < len(MAGIC):
                    return end
                position += len(block) - len(MAGIC) + 1
            elif self._is_record(position + found):
                return min(position + found, end)
            else:
                position += found + 1
        return end

    def content(self, position: int) -> tuple[bytes, int]:
        """A member's content and where the next one begins."""
        unpack, parts = zlib.decompressobj(31), []
        while not unpack.eof:
            block = self.read(position, 1 << 14)
            if not block:
                raise ValueError("the archive ends within a record")
            parts.append(unpack.decompress(block))
            position += len(block)
        return b"".join(parts), position - len(unpack.unused_data)


def _parse(content: bytes) -> tuple:
    """A record's fields in the order of ``_RECORD``; checks the payload against its digest."""
    head, _, block = content.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    n_bytes = int(re.search(rb"(?i)\r\nContent-Length: (\d+)", http)[1])
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    number = lambda name: int(fields[name].strip("<>").rpartition(":")[2]) if name in fields else None
    stored = fields["WARC-Type"] == "response"
    if stored and (len(payload) != n_bytes or hashlib.sha1(payload).hexdigest() != digest):
        raise ValueError(f"the payload of {fields['WARC-Record-ID']} is damaged")
    return (
        number("WARC-Record-ID"), fields.get("WARC-Target-URI"), fields["WARC-Type"], number("WARC-Refers-To"),
        n_bytes, digest, payload if stored else None,
    )


def read_archives(spark: SparkSession, archives: list[tuple[str, int]], split_bytes: int = 32 << 20) -> DataFrame:
    """All records of the archives (path and size each), read in ranges of ``split_bytes``.

    Columns: record_id, url, record_type (response or revisit), refers_to, payload_bytes and
    payload_digest (SHA-1, hexadecimal) of the full payload, and payload (null for a revisit).
    """
    ranges = [(path, a, min(a + split_bytes, size)) for path, size in archives for a in range(0, size, split_bytes)]

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in _RECORD.split(", ")]
        kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
        batch_of = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
        for path, begin, end in (ranges[i] for batch in batches for i in batch.column(0).to_pylist()):
            store, name = fs.FileSystem.from_uri(path)
            with store.open_input_file(name) as file:
                members, rows, held = _Members(file), [], 0
                position = members.next_start(begin, end)
                while position < end:
                    content, position = members.content(position)
                    rows.append(_parse(content))
                    held += len(content)
                    if held > 4 << 20:
                        yield batch_of(rows)
                        rows, held = [], 0
                    position = members.next_start(position, end)
                if rows:
                    yield batch_of(rows)

    return spark.range(0, len(ranges), 1, max(1, len(ranges))).mapInArrow(read, _RECORD)
